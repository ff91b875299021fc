"""Removal of long passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words of one document.  Every word covered
by a window whose words also start in a document with a smaller ``doc_id`` is
removed; windows are judged on the input.

An operator supplies *marks*: places that are chosen by the words around them
alone, at least one in every window, so equal windows choose equal marks.
The windows that chose one mark form a *section*.  Sections of equal words are
settled as a whole, so copies cost one row for each mark.  Only where one mark
has different sections are their windows compared word for word (by hash), once
for each distinct section.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import Words, ngrams, pieces

WINDOW = 50
#: Where an id is NULL the document counts as the last one.
_LAST = (1 << 63) - 1

#: key: hash of the words around a mark; section: hash of all words of the ``n`` windows from ``first`` on that chose it.
MARKS = "key long, section long, row_key long, doc long, first int, n int"


def leftmost_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the leftmost smallest value in ``values[i : i + size]``, for every full span."""
    at, span = np.arange(len(values)), 1

    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    while span * 2 <= size:
        at, span = better(at[:-span], at[span:]), span * 2
    rest = size - span
    return better(at[: len(at) - rest], at[rest:]) if rest else at


def keyed(docs: DataFrame) -> DataFrame:
    """(row_key, doc, text): ``row_key`` is a hash of id and text, ``doc`` the id, or the largest number for NULL."""
    return docs.select(
        F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        F.col("text").cast("binary").alias("text"))


def marks(rows: DataFrame, choose: Callable[[Words, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The marks of every text: ``choose`` gives the key chosen by each window, and the place of the mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in pieces(batches):
            windows = words.whole(WINDOW)
            if not len(windows):
                continue
            key, place = choose(words, windows)
            text = words.text[windows]
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
            first = np.flatnonzero(new)
            n, start, rows_of = np.diff(np.append(first, len(windows))), windows[first], pa.array(text[first])
            section = ngrams(words.hashes(), start, n + WINDOW - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[first].view(np.int64)), pa.array(section.view(np.int64)),
                 part.column("row_key").take(rows_of), part.column("doc").take(rows_of),
                 pa.array((start - words.first[text[first]]).astype(np.int32)), pa.array(n.astype(np.int32))],
                ["key", "section", "row_key", "doc", "first", "n"])

    return rows.select("row_key", "doc", "text").mapInArrow(run, MARKS)


def _windows(rows: DataFrame, sections: DataFrame) -> DataFrame:
    """(window, doc, section, at) of each window of ``sections``; ``at`` counts from the section's first."""
    sought = sections.groupBy("row_key").agg(F.collect_set(F.struct("section", "first", "n")).alias("sections"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in pieces(batches):
            lists = part.column("sections")
            flat = lists.flatten()
            first, n = flat.field("first").to_numpy().astype(np.int64), flat.field("n").to_numpy()
            text = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            windows = ngrams(words.hashes(), np.repeat(words.first[text] + first, n) + at, WINDOW)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.view(np.int64)), part.column("doc").take(pa.array(np.repeat(text, n))),
                 flat.field("section").take(pa.array(np.repeat(np.arange(len(n)), n))), pa.array(at.astype(np.int32))],
                ["window", "doc", "section", "at"])

    found = rows.join(sought, "row_key").select("row_key", "doc", "text", "sections")
    return found.mapInArrow(run, "window long, doc long, section long, at int")


def _repeated_windows(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """(row_key, runs): per row the runs (first, n) of windows that a smaller document holds too."""
    sections = shared.groupBy("section").agg(
        F.min("key").alias("key"), F.min(F.struct("doc", "row_key", "first", "n")).alias("model"), F.max("doc").alias("most"))
    differ = sections.groupBy("key").agg(F.min("section").alias("a"), F.max("section").alias("b")).where("a < b").select("key")
    windows = _windows(rows, sections.join(differ, "key").select("section", "model.*"))
    least = windows.groupBy("window").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    earlier = windows.join(least.drop("most"), "window").where("doc > least").groupBy("section").agg(F.collect_set("at").alias("at"))
    known = sections.select("section", F.col("model.doc").alias("least"), "most").join(earlier, "section", "left")
    known = known.where("most > least or at is not null").drop("most")
    # A section's first document keeps what no other section's document holds; all later ones lose the whole section.
    runs = F.when(F.col("doc") > F.col("least"), F.array(F.struct("first", "n"))).otherwise(
        F.transform("at", lambda at: F.struct((F.col("first") + at).alias("first"), F.lit(1).alias("n"))))
    return shared.join(known, "section").select("row_key", runs.alias("runs")).where("runs is not null").groupBy("row_key").agg(
        F.flatten(F.collect_set("runs")).alias("runs"))


def remove_repeats(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row; ``kept`` holds the words that stay, joined by spaces.

    ``rows`` come from :func:`keyed`, ``shared`` are the marks found in several
    documents.  NULL and empty texts have no words; rows with one id never
    remove each other's words, and NULL ids count as last.
    """
    again = _repeated_windows(rows, shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, removed, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                if runs.is_valid:
                    first, n = (runs.values.field(c).to_numpy() for c in ("first", "n"))
                    cover = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + n + WINDOW - 1, minlength=len(words) + 1)
                    words = [w for w, c in zip(words, np.cumsum(cover).tolist()) if not c]
                removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    # Both joins read the same columns of ``rows``, so texts are shuffled once.
    joined = rows.join(again, "row_key", "left").select(F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "text", "runs")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def digests(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
