"""Quality rules with a likelihood ratio between trusted and raw text.

Word unigrams and bigrams are hashed into buckets.  Two multinomials over the
buckets are counted, one from trusted documents and one from the whole corpus,
and a document's score is the mean over its n-grams of
``log(p_trusted / p_raw)``: the log-likelihood ratio divided by the length.
A document is kept when it passes the plain rules below and its score reaches
a fixed threshold, so the verdict on a text never depends on chance or on the
other texts' ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.words import Words, ngrams, per_text, pieces
from martforge.sources.tables import read_table

BUCKETS = 1 << 14
#: Documents whose mean log ratio is below this read unlike trusted text.
THRESHOLD = -0.08

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

_RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every unigram and bigram."""
    hashes, text, pairs = words.hashes(), words.text, words.whole(2)
    buckets = np.concatenate([hashes, ngrams(hashes, pairs, 2)]) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int64), np.concatenate([text, text[pairs]])


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside 5-word windows found at least twice in it."""
    starts = words.whole(WINDOW)
    keys = ngrams(words.hashes(), starts, WINDOW) + words.text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = starts[np.union1d(order[1:][same], order[:-1][same])]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW, -1)
    return per_text(words, np.cumsum(cover)[:-1] > 0)


def _repeated_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _bytes_in(words: Words, flags: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[words.bounds[1:]] - total[words.bounds[:-1]]


def ngram_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Count hashed n-grams over all documents: (bucket, trusted, raw).

    ``trusted`` holds the ``doc_id`` of trusted documents.  It grows with the
    corpus, so both sides are shuffled by ``doc_id`` and nothing is broadcast.
    Each task adds its counts up before the last shuffle.
    """
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(True)).hint("shuffle_hash"), "doc_id", "left"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part, words in pieces(batches):
            buckets, text = _features(words)
            is_good = part.column("is_trusted").is_valid().to_numpy(zero_copy_only=False)
            raw += np.bincount(buckets, minlength=BUCKETS)
            good += np.bincount(buckets[is_good[text]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, good[seen], raw[seen])], ["bucket", "trusted", "raw"])

    partial = marked.select("text", "is_trusted").mapInArrow(count, "bucket long, trusted long, raw long")
    return partial.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """``log(p_trusted / p_raw)`` of each bucket, smoothed by half a count; all 0 without trusted text."""
    table = counts.toPandas()  # one row for each of BUCKETS at most
    good, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    good[table["bucket"]], raw[table["bucket"]] = table["trusted"], table["raw"]
    if not good.sum():
        return np.zeros(BUCKETS)
    return np.log((good + 0.5) / (good.sum() + BUCKETS / 2)) - np.log((raw + 0.5) / (raw.sum() + BUCKETS / 2))


def judge(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its rule counts, its score and whether it is kept.

    A NULL or empty text has no words, fails the plain rules and scores 0.
    Repeated rows give repeated results; other columns of ``docs`` are ignored.
    """
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in pieces(batches):
            n = words.counts
            buckets, text = _features(words)
            total = np.bincount(text, ratios[buckets], len(n))
            value = total / np.maximum(np.bincount(text, minlength=len(n)), 1)
            head = (words.data & 0xC0) != 0x80  # the first byte of a code point
            blank = np.isin(words.data, [9, 10, 11, 12, 13, 32])
            repeated = _repeated_words(words)
            failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
            lines = [_repeated_lines(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x) for x in (
                    n, _bytes_in(words, head & ~blank), _bytes_in(words, is_symbol[words.data]),
                    np.array(lines, np.int64), repeated, failed, ~failed & (value >= threshold), value))],
                [f.split()[0] for f in _RESULT.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(score, _RESULT)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """``doc_id`` of all documents labelled good."""
    return labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``folder`` against the documents labelled good there."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return judge(docs, log_ratios(ngram_counts(docs, trusted_documents(labels))))
