"""Long repeats found by recompression.

Words are renamed in rounds: a run of one symbol becomes one symbol, then
neighbours are paired where the first falls on the left side of a fixed coin
toss and the second on the right.  Names are hashes of what they stand for, so
every task gives equal text equal names without exchanging a dictionary.  Only
symbols of a few words take part in a round.  Whether a border between symbols
stays thus depends on a few words beside it, and equal passages are cut into
equal symbols everywhere but at their ends.

A high-level border together with the words that fix it is a mark.  Spark finds
marks that several documents share, which reveals the long repeats, and then
compares the windows around them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.repeats import WINDOW, digests, keyed, leftmost_minima, marks, remove_repeats
from martforge.llm.words import Words, mix, ngrams
from martforge.sources.tables import read_table

#: The longest symbol, in words, that takes part in each round.
ROUNDS = (1, 1, 2)
#: Words on either side that decide whether a border stays; a round looks twice at its neighbours.
REACH = 2 * sum(ROUNDS)


def borders(words: Words) -> np.ndarray:
    """Indexes of the words at which the last round's symbols start."""
    name, start = words.hashes(), np.arange(len(words))
    text = words.text
    for turn, longest in enumerate(ROUNDS):
        for step in ("runs", "pairs"):
            size = np.diff(np.append(start, len(words)))
            same_text = text[start[1:]] == text[start[:-1]]
            free = (size[1:] <= longest) & (size[:-1] <= longest) & same_text
            if step == "runs":
                joined = free & (name[1:] == name[:-1])
            else:
                right = (mix(name + np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
                joined = free & right[1:] & ~right[:-1]
            stays = np.flatnonzero(np.concatenate([[True], ~joined]))[: len(start)]
            count = np.diff(np.append(stays, len(start)))
            last = name[stays + count - 1]
            name = np.where(count > 1, mix(name[stays] * np.uint64(3) + mix(last + count.astype(np.uint64))), name[stays])
            start = start[stays]
    return start


def _choose(words: Words, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the border with the smallest surroundings among those that the window fixes.

    Inside a long run there is no border; its windows take the words in their
    middle, which repeat with a period of two at most.
    """
    around = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    whole = words.whole(2 * REACH)
    around[whole] = ngrams(words.hashes(), whole, 2 * REACH)
    value = np.full(len(words) + 1, np.iinfo(np.uint64).max, np.uint64)
    start = borders(words)
    start = start[start >= REACH]
    value[start] = around[start - REACH]
    place = leftmost_minima(value, WINDOW - 2 * REACH + 1)[windows + REACH]
    key = value[place]
    in_run = key == np.iinfo(np.uint64).max
    middle = windows[in_run] + REACH
    key[in_run] = np.minimum(around[middle], around[middle + 1])
    return key, np.where(in_run, -1, place)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): ``docs`` without passages of ``WINDOW`` words or more that an earlier one holds."""
    rows = keyed(docs)
    found = marks(rows, _choose)
    shared = found.groupBy("key").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    return remove_repeats(rows, found.join(shared.select("key"), "key"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document in ``folder``, and a digest of what stays."""
    return digests(remove_repeated_passages(read_table(spark, folder, "documents")))
