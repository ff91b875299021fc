"""Alignment of two tokenizers over one corpus, with corpus-wide counts of linked ids.

Both tokenizers cut the same bytes.  Where tokens of both end at one place the
text is cut into groups; tokens of one group are linked, each with each.  An
id pair's count is the number of documents that hold it linked.

Counting works as an external sort.  Tasks gather (pair, document) records,
sort them, and write them as zstd-compressed runs, one for each class (radix)
of A ids.  A k-way heap merge adds up the runs of a class pair by pair, A ids
first, so an A id's highest count is known as soon as its pairs have passed.
The runs are then read once more beside the merged counts, and each document's
share is added up.  Runs are rows of a table in the shared folder, so a lost
executor costs only its tasks.  A frequent A id makes its class larger, but
merging takes ``FAN_IN`` runs at a time, and the second reading deals a class
over as many tasks as its runs need.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm.prefix_bpe import byte_letters
from martforge.sources.tables import read_table
from martforge.workspace import files_path

#: Classes of A ids, and runs merged at once.
CLASSES, FAN_IN = 32, 64
#: Links gathered by a task before it writes runs, and documents at most.
RUN_LINKS, RUN_DOCS = 1 << 22, 1 << 16
#: From this length on, texts go to the library that takes white space of any length.
LONG_TEXT = 200_000
#: Groups with more links are counted by distinct id.
LARGE_GROUP = 1 << 16

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevel:
    """Ids and token bytes of a byte-level BPE vocabulary (a ``tokenizers`` JSON file)."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.library.no_padding()
        self.library.no_truncation()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, special = byte_letters(), {t["id"] for t in spec.get("added_tokens", [])}
        ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes[i] = token
        self.fast = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return self.fast.encode_ordinary(text)
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids


class Pieces:
    """Ids and token bytes of a ``sentencepiece`` model."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.encode = model.encode
        self.bytes = [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def _written(size: int) -> np.ndarray:
    """Each id in decimal, in the upper seven bytes of an integer; the lowest is left for a separator."""
    return np.array([int.from_bytes(b"\0" + str(i).encode(), "little") for i in range(size)], np.uint64)


class Aligner:
    """Aligns texts, and numbers id pairs so that the pairs of one A id, and one class, are neighbours."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevel(a_path), Pieces(b_path)
        self.a_length, self.b_length = (np.array([len(b) for b in t.bytes]) for t in (self.a, self.b))
        self.a_text, self.b_text = _written(len(self.a.bytes)), _written(len(self.b.bytes))
        self.width = len(self.b.bytes)
        self.class_size = -(-len(self.a.bytes) // CLASSES) * self.width

    def groups(self, text: str | None) -> tuple[np.ndarray, ...] | None:
        """(A ids, group of each, B ids, group of each), or nothing where a tokenizer changes the text."""
        if not text:
            return None
        whole = (" " + text).encode()
        a, b = self.a.encode(" " + text), self.b.encode(text)
        if b"".join(map(self.a.bytes.__getitem__, a)) != whole or b"".join(map(self.b.bytes.__getitem__, b)) != whole:
            return None
        a, b = np.array(a), np.array(b)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        ends = np.zeros(len(whole) + 1, np.int8)
        ends[a_end] += 1
        ends[b_end] += 1
        a_last, b_last = ends[a_end] == 2, ends[b_end] == 2
        return a, np.cumsum(a_last) - a_last, b, np.cumsum(b_last) - b_last

    def written(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> bytes:
        """The groups as text: ids joined by commas, a bar between the sides, semicolons between groups."""
        a_first, b_first = np.diff(a_group, prepend=-1) > 0, np.diff(b_group, prepend=-1) > 0
        out = np.empty(len(a) + len(b), np.uint64)
        out[np.arange(len(a)) + np.flatnonzero(b_first)[a_group]] = self.a_text[a] + np.where(a_first, ord(";"), ord(",")).astype(np.uint64)
        b_before = np.append(np.flatnonzero(a_first)[1:], len(a))
        out[np.arange(len(b)) + b_before[b_group]] = self.b_text[b] + np.where(b_first, ord("|"), ord(",")).astype(np.uint64)
        letters = out.astype("<u8").view(np.uint8)
        return letters[letters != 0][1:].tobytes()

    def links(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pair, times) of the linked ids; a pair may appear more than once."""
        a = (a % CLASSES) * (self.class_size // self.width) + a // CLASSES
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        found = []
        for g in np.flatnonzero(n_a * n_b > LARGE_GROUP):
            (x, x_times), (y, y_times) = (np.unique(s[o == g], return_counts=True) for s, o in ((a, a_group), (b, b_group)))
            found.append(((x[:, None] * self.width + y).ravel(), (x_times[:, None] * y_times).ravel()))
        partners = np.where(n_a * n_b > LARGE_GROUP, 0, n_b)[a_group]
        first = (np.cumsum(n_b) - n_b)[a_group]
        at = np.arange(partners.sum()) + np.repeat(first - np.cumsum(partners) + partners, partners)
        pairs = np.repeat(a, partners) * self.width + b[at]
        found.append((pairs, np.ones(len(pairs), np.int64)))
        return tuple(map(np.concatenate, zip(*found)))


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``docs`` with ``token_groups``: its groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids.

    NULL and empty texts, and texts that a tokenizer changes (for example by
    normalising characters), have an empty string.  An existing column of that
    name is replaced.
    """
    docs = docs.drop("token_groups")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(a_path, b_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = (own.groups(t.as_py()) for t in part.column("text"))
                texts = pa.array([own.written(*g) if g else b"" for g in found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "token_groups"])

    return docs.mapInArrow(run, docs.withColumn("token_groups", F.lit("")).schema)


def _pack(values: np.ndarray, kind: str = "<u4") -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


_DOCUMENT = {"number": "int", "doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
_RUN = {"class": "int", "pairs": "binary", "n_docs": "binary", "docs": "binary", "times": "binary"}
_RECORDS = {"part": "long"} | _DOCUMENT | _RUN
_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def _rows(schema: dict[str, str], values: list[tuple]) -> pa.RecordBatch:
    columns = zip(*values) if values else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[kind]) for c, kind in zip(columns, schema.values())], list(schema))


def _runs(own: Aligner, links: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
    """The links of a task's documents as one run for each class: sorted pairs, and for each pair its documents."""
    keys = np.concatenate([pairs * RUN_DOCS + number for number, (pairs, _) in enumerate(links)])
    times = np.concatenate([times for _, times in links])
    if (times == 1).all():
        keys, times = np.unique(keys, return_counts=True)
    else:
        keys, inverse = np.unique(keys, return_inverse=True)
        times = np.bincount(inverse, times)
    pairs, docs = np.divmod(keys, RUN_DOCS)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    bound = np.append(first, len(pairs))
    for c in range(CLASSES):
        low, high = np.searchsorted(pairs[first], [c * own.class_size, (c + 1) * own.class_size])
        if low < high:
            inside = slice(bound[low], bound[high])
            yield (c, _pack(pairs[first[low:high]] - c * own.class_size), _pack(np.diff(bound[low : high + 1])),
                   _pack(docs[inside], "<u2"), _pack(times[inside]))


def _records(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row for each document, and one for each run; ``part`` and ``number`` name the documents that a run speaks of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        about, links, size = [], [], 0

        def written() -> Iterator[pa.RecordBatch]:
            if links:
                yield _rows(_RECORDS, [(part, *a, *[None] * len(_RUN)) for a in about])
                yield _rows(_RECORDS, [(part, *[None] * len(_DOCUMENT), *r) for r in _runs(own, links)])

        for doc_id, text in ((i, t) for batch in batches for i, t in zip(batch.column("doc_id"), batch.column("text"))):
            groups = own.groups(text.as_py())
            if groups:
                found, digest = own.links(*groups), hashlib.sha256(own.written(*groups)).hexdigest()
                about.append((len(links), doc_id.as_py(), len(groups[0]), len(groups[2]), int(groups[1][-1]) + 1, int(found[1].sum()), digest))
            else:
                found = np.zeros((2, 0), np.int64)
                about.append((len(links), doc_id.as_py(), 0, 0, 0, 0, ""))
            links.append(found)
            size += len(found[0])
            if size >= RUN_LINKS or len(links) == RUN_DOCS:
                yield from written()
                part, about, links, size = part + 1, [], [], 0
        yield from written()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ddl(_RECORDS))


def _merged(runs: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of all runs in order, each with its number of documents, by a k-way heap merge."""

    def stream(pairs: bytes, n_docs: bytes) -> Iterator[int]:
        both = _unpack(pairs).astype(np.int64) << 31 | _unpack(n_docs)
        return chain.from_iterable(both[i : i + 4096].tolist() for i in range(0, len(both), 4096))

    pairs, totals, last = array("q"), array("q"), -1
    for both in heapq.merge(*(stream(*r) for r in runs)):
        pair = both >> 31
        if pair == last:
            totals[-1] += both & 0x7FFFFFFF
        else:
            pairs.append(pair)
            totals.append(both & 0x7FFFFFFF)
            last = pair
    return np.frombuffer(pairs, np.int64), np.frombuffer(totals, np.int64)


def _in_turn(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())


def _pair_counts(runs: DataFrame, n_runs: int) -> DataFrame:
    """(class, pairs, n_docs): one row for each class with the corpus-wide counts of its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (c, part), rows in groupby(_in_turn(batches), lambda r: (r["class"], r["part"])):
            pairs, totals = _merged([(r["pairs"], r["n_docs"]) for r in rows])
            yield _rows(schema, [(c, part, _pack(pairs), _pack(totals))])

    schema = {"class": "int", "part": "long", "pairs": "binary", "n_docs": "binary"}
    counts = runs.select(*schema)
    while True:
        n_runs = -(-n_runs // FAN_IN)
        counts = counts.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(n_runs)))
        counts = counts.repartition("class", "part").sortWithinPartitions("class", "part").mapInArrow(run, _ddl(schema))
        if n_runs <= 1:
            return counts.drop("part")


def _shares(runs: DataFrame, counts: DataFrame, n_runs: int, width: int) -> DataFrame:
    """(part, number, n_best, count_sum) of each document that has links."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = totals = best = None
        for row in _in_turn(batches):
            if row["part"] is None:  # the counts of a class come before its runs
                pairs, totals = _unpack(row["pairs"]), _unpack(row["n_docs"]).astype(np.int64)
                side = pairs // width
                first = np.flatnonzero(np.diff(side, prepend=side[0] + 1))
                best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(side))))
                continue
            at = np.repeat(np.searchsorted(pairs, _unpack(row["pairs"])), _unpack(row["n_docs"]))
            docs, times = _unpack(row["docs"], "<u2"), _unpack(row["times"])
            n_best, count_sum = (np.zeros(docs.max() + 1, np.int64) for _ in range(2))
            np.add.at(n_best, docs, times * best[at])
            np.add.at(count_sum, docs, times * totals[at])
            yield _rows(parts, [(row["part"], _pack(n_best, "<i8"), _pack(count_sum, "<i8"))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(_in_turn(batches), lambda r: r["part"]):
            total = np.zeros((2, RUN_DOCS), np.int64)
            for row in rows:
                for side, column in zip(total, ("n_best", "count_sum")):
                    values = _unpack(row[column], "<i8")
                    side[: len(values)] += values
            number = np.flatnonzero(total[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(number), part)), pa.array(number.astype(np.int32)), *(pa.array(side[number]) for side in total)],
                ["part", "number", "n_best", "count_sum"])

    parts = {"part": "long", "n_best": "binary", "count_sum": "binary"}
    slices = -(-n_runs // FAN_IN)
    counts = counts.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).withColumn("part", F.lit(None).cast("long"))
    runs = runs.withColumn("slice", F.pmod(F.xxhash64("part"), F.lit(slices)).cast("int"))
    both = runs.select("class", "slice", "part", "pairs", "n_docs", "docs", "times").unionByName(counts, allowMissingColumns=True)
    both = both.repartition("class", "slice").sortWithinPartitions("class", "slice", F.asc_nulls_first("part"))
    shares = both.mapInArrow(look_up, _ddl(parts)).repartition("part").sortWithinPartitions("part")
    return shares.mapInArrow(add_up, "part long, number int, n_best long, count_sum long")


def alignment_counts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Token, group and link counts of each document, and how common its links are in the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose count is
    the highest of their A id, ties included), count_sum (over all links) and
    groups_sha256 (of the groups as :func:`align` writes them).  NULL and empty
    texts, and texts that a tokenizer changes, have zeros and an empty digest.
    Repeated rows count as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    path = files_path(spark, "alignment", uuid.uuid4().hex)
    _records(docs, a_path, b_path).write.parquet(path)
    records = spark.read.schema(_ddl(_RECORDS)).parquet(path)
    runs = records.where("class is not null").select("part", *_RUN)
    about = records.where("number is not null").select("part", *_DOCUMENT)
    n_runs = runs.select("part").distinct().count()
    if n_runs:
        shares = _shares(runs, _pair_counts(runs, n_runs), n_runs, len(Pieces(b_path).bytes))
        about = about.join(shares, ["part", "number"], "left")
    else:
        about = about.withColumns({"n_best": F.lit(0), "count_sum": F.lit(0)})
    return about.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *(
        F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment counts of all documents in ``folder``, between the two vocabularies in ``TOKENIZER_DIR``."""
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment_counts(read_table(spark, folder, "documents"), a_path, b_path)
