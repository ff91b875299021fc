"""Removal of lines that many documents share, found through two Bloom filters.

The first scan marks every line in a filter of lines seen once and, when it
comes again, in a filter of lines seen twice.  The second filter has a fixed
size, so every task can hold it.  Only lines that it knows leave their task in
the second scan, as 16-byte digests; they are counted exactly, and a line seen
in enough documents goes.  A fuller filter lets more lines through to the exact
count but changes no result.

Filters are cut into pages by line digest, and each page is filled where its
digests are shuffled to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.words import slices
from martforge.sources.tables import read_table
from martforge.workspace import files_path

#: A filter has ``PAGES`` pages of ``1 << PAGE_BITS`` bits, 64 MB in all; a line sets ``MARKS`` bits of one page.
PAGES, PAGE_BITS, MARKS = 2048, 18, 3
#: Line digests a task gathers before it sends them to their pages.
GATHERED = 1 << 20
#: Lines held by more than this part of all rows with suspects are joined by broadcast.
COMMON = 10_000
_BLANK = " \t\n\v\f\r"


class Lines:
    """The lines of some texts: ``code`` numbers each line's key among ``keys``, ``text`` is the line's text."""

    def __init__(self, texts: pa.Array):
        lists = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
        self.lines = lists.flatten()
        self.counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, _BLANK)).dictionary_encode()
        self.code, self.keys = keys.indices.to_numpy(), keys.dictionary
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def digests(self) -> np.ndarray:
        """128-bit digest of each key, as two integers."""
        found = b"".join(xxhash.xxh3_128_digest(k) for k in self.keys.cast(pa.large_binary()).to_pylist())
        return np.frombuffer(found, "<u8").reshape(-1, 2)

    def held(self, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, code) of the keys that each text holds, once each; shorter keys are left out."""
        long_enough = pc.utf8_length(self.keys).to_numpy(zero_copy_only=False) >= min_chars
        both = np.unique(self.text * len(self.keys) + self.code)
        text, code = np.divmod(both, max(len(self.keys), 1))
        return text[long_enough[code]], code[long_enough[code]]


def _bits(digests: np.ndarray) -> np.ndarray:
    """The bits that each digest sets in its page."""
    return np.stack([digests >> np.uint64(PAGE_BITS * i) & np.uint64((1 << PAGE_BITS) - 1) for i in range(MARKS)]).astype(np.int64)


def _sent(digests: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """A task's digests by page; ``again`` holds those it met in several documents."""
    page = digests[:, 1] % np.uint64(PAGES)
    order = np.lexsort((digests[:, 0], page))
    page, value, times = page[order], digests[order, 0], times[order]
    first = np.flatnonzero(np.append(True, (page[1:] != page[:-1]) | (value[1:] != value[:-1])))
    again = np.add.reduceat(times, first) > 1
    page, value = page[first].astype(np.int32), value[first]
    bounds = np.append(np.flatnonzero(np.diff(page, prepend=-1)), len(page))
    parts = [slice(*b) for b in zip(bounds, bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(page[bounds[:-1]]), pa.array([value[p].tobytes() for p in parts]), pa.array([value[p][again[p]].tobytes() for p in parts])],
        ["page", "seen", "again"])


def seen_twice(docs: DataFrame, min_chars: int = 1) -> dict[int, bytes]:
    """The filter of lines that more than one document may hold: compressed pages by number."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for part in slices(batches):
            lines = Lines(part.column("text"))
            n_docs = np.bincount(lines.held(min_chars)[1], minlength=len(lines.keys))
            found.append((lines.digests()[n_docs > 0], n_docs[n_docs > 0]))
            size += len(found[-1][0])
            if size >= GATHERED:
                yield _sent(*map(np.concatenate, zip(*found)))
                found, size = [], 0
        if size:
            yield _sent(*map(np.concatenate, zip(*found)))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, once, twice = None, None, None

        def full() -> Iterator[pa.RecordBatch]:
            if page is not None and twice.any():
                bits = zstandard.compress(np.packbits(twice).tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([page], pa.int32()), pa.array([bits])], ["page", "bits"])

        for batch in batches:
            for number, seen, again in zip(*(batch.column(c).to_pylist() for c in ("page", "seen", "again"))):
                if number != page:
                    yield from full()
                    page, once, twice = number, *np.zeros((2, 1 << PAGE_BITS), bool)
                marks = _bits(np.frombuffer(seen, np.uint64))
                twice[marks[:, once[marks].all(axis=0)]] = True
                twice[_bits(np.frombuffer(again, np.uint64))] = True
                once[marks] = True
        yield from full()

    pages = docs.select("text").mapInArrow(gather, "page int, seen binary, again binary").repartition("page").sortWithinPartitions("page")
    return {r.page: bytes(r.bits) for r in pages.mapInArrow(fill, "page int, bits binary").collect()}


def _opened(pages: dict[int, bytes]) -> np.ndarray:
    bits = np.zeros((PAGES, (1 << PAGE_BITS) // 8), np.uint8)
    for page, data in pages.items():
        bits[page] = np.frombuffer(zstandard.decompress(data), np.uint8)
    return bits


def _suspects(rows: DataFrame, min_chars: int) -> DataFrame:
    """(row_key, doc, line) of the lines that the filter knows, once for each row; ``line`` is a digest."""
    known = rows.sparkSession.sparkContext.broadcast(seen_twice(rows, min_chars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = _opened(known.value)
        for part in slices(batches):
            lines = Lines(part.column("text"))
            digests = lines.digests()
            marks, page = _bits(digests[:, 0]), (digests[:, 1] % np.uint64(PAGES)).astype(np.int64)
            inside = (pages[page, marks >> 3] >> (7 - (marks & 7)) & 1).all(axis=0)
            text, code = lines.held(min_chars)
            text, code = pa.array(text[inside[code]]), code[inside[code]]
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key").take(text), part.column("doc").take(text), _binary(digests).take(pa.array(code))], ["row_key", "doc", "line"])

    return rows.select("row_key", "doc", "text").mapInArrow(run, "row_key long, doc long, line binary")


def _binary(digests: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(digests), [None, pa.py_buffer(digests.tobytes())]).cast(pa.binary())


def _repeated(suspects: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """(row_key, repeated): per row its lines found in at least ``min_docs`` rows, and whether it keeps the first of each."""
    n_suspects = suspects.count()
    counted = suspects.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct("doc", "row_key")).alias("first")).where(F.col("n") >= min_docs)
    # At most COMMON lines can hold more than this share of all rows, so they can be broadcast; the others are spread by line.
    common = F.broadcast(counted.where(F.col("n") * COMMON > n_suspects))
    others = suspects.join(common, "line", "left_anti").join(counted.where(F.col("n") * COMMON <= n_suspects), "line")
    keeps = F.lit(keep_first) & (F.col("first.doc") == F.col("doc")) & (F.col("first.row_key") == F.col("row_key"))
    found = suspects.join(common, "line").unionByName(others).select("row_key", F.struct("line", keeps.alias("keeps")).alias("repeated"))
    return found.groupBy("row_key").agg(F.collect_set("repeated").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them hold; adds ``n_lines`` (before) and ``n_dropped``.

    Lines count as equal without regard to ASCII case and to white space at
    their ends; those of fewer than ``min_chars`` characters then stay.  With
    ``keep_first`` the document with the smallest ``doc_id`` keeps the first of
    each line (NULL ids come last).  Every row is a document, repeated rows
    too; equal rows keep the same lines.  A NULL text counts as one empty line
    and stays NULL.  Existing columns of the added names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), "text",
        F.struct(*(c for c in columns if c != "text")).alias("others"))
    path = files_path(docs.sparkSession, "lines", uuid.uuid4().hex)
    _suspects(rows, min_chars).write.parquet(path)
    repeated = _repeated(docs.sparkSession.read.parquet(path), min_docs, keep_first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines, lists = Lines(part.column("text")), part.column("repeated")
            found, digests = lists.flatten(), _binary(lines.digests())
            gone = pc.is_in(digests, value_set=found.field("line")).to_numpy(zero_copy_only=False)[lines.code]
            keeps = found.field("keeps").to_numpy(zero_copy_only=False).astype(bool)
            text = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            for i, key in zip(text[keeps].tolist(), pc.index_in(found.field("line").filter(pa.array(keeps)), value_set=digests).to_pylist()):
                start = int(lines.counts[:i].sum())
                gone[start + int(np.argmax(lines.code[start : start + lines.counts[i]] == key))] = False
            stay = np.bincount(lines.text[~gone], minlength=part.num_rows)
            offsets = pa.array(np.append(0, np.cumsum(stay)), pa.int32())
            kept = pc.binary_join(pa.ListArray.from_arrays(offsets, lines.lines.filter(pa.array(~gone)).cast(pa.string())), "\n")
            kept = pc.if_else(part.column("text").is_valid(), kept, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [part.column("others"), kept, pa.array(lines.counts), pa.array(lines.counts - stay)], ["others", "text", "n_lines", "n_dropped"])

    joined = rows.join(repeated, "row_key", "left").select("others", "text", "repeated")
    schema = rows.select("others", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    return joined.mapInArrow(run, schema).select(*(c if c == "text" else F.col("others")[c].alias(c) for c in columns), "n_lines", "n_dropped")


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` without lines that ten or more of them share, as digests."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


#: Each kept text in DuckDB SQL; ``kept`` stands for the column ``kept_sha256``.
LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, UNNEST(string_split(COALESCE(text, ''), chr(10))) AS line, generate_subscripts(string_split(COALESCE(text, ''), chr(10)), 1) AS n
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
gone AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING COUNT(DISTINCT doc_id) >= 10)
SELECT doc_id, COUNT(*) AS n_lines, COUNT(gone.key) AS n_dropped,
       sha256(COALESCE(string_agg(line, chr(10) ORDER BY n) FILTER (WHERE gone.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN gone USING (key)
GROUP BY doc_id
"""
