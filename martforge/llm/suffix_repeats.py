"""Long repeats found by a sparse suffix array.

Of the suffixes of all texts only those are retained that start at a
minimiser: the start of the smallest 16-word sequence, by hash, of some
window.  The suffixes are sorted by their first words over the whole cluster;
neighbours that begin alike are matches.  A match is then extended to the left
and right: the windows around it are compared word for word, which gives the
exact ends of the repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martforge.llm.repeats import MARKS, WINDOW, digests, keyed, leftmost_minima, marks, remove_repeats
from martforge.llm.words import Words, ngrams
from martforge.sources.tables import read_table

#: Words by which suffixes are chosen and sorted.
HEAD = 16


def _choose(words: Words, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the smallest ``HEAD``-word sequence inside it, the leftmost of equals."""
    value = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    whole = words.whole(HEAD)
    value[whole] = ngrams(words.hashes(), whole, HEAD)
    place = leftmost_minima(value, WINDOW - HEAD + 1)[windows]
    return value[place], place


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition that begin like a neighbour.

    The first and last row have neighbours in other partitions and are always returned.
    """
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        if held is not None:
            yield _with_neighbours(held, before, key[0])
            before = held.column("key")[-1].as_py()
        held = batch
    if held is not None:
        yield _with_neighbours(held, before, None)


def _with_neighbours(batch: pa.RecordBatch, before: int | None, after: int | None) -> pa.RecordBatch:
    key = batch.column("key").to_numpy()
    same = key[1:] == key[:-1]
    left = np.concatenate([[before is None or before == key[0]], same])
    right = np.concatenate([same, [after is None or after == key[-1]]])
    return batch.filter(pa.array(left | right))


def remove_repeated_suffixes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): ``docs`` without passages of ``WINDOW`` words or more that an earlier one holds."""
    rows = keyed(docs)
    order = ["key", "doc", "row_key", "first"]
    suffixes = marks(rows, _choose).repartitionByRange(*order).sortWithinPartitions(*order)
    return remove_repeats(rows, suffixes.mapInArrow(_alike, MARKS))


def repeated_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document in ``folder``, and a digest of what stays."""
    return digests(remove_repeated_suffixes(read_table(spark, folder, "documents")))
