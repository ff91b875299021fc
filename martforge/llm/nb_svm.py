"""Quality classifier: naive Bayes features under a support vector machine.

A document is the set of its word unigrams and bigrams, hashed into buckets.
Each indicator is scaled by the log ratio of its smoothed counts in good and
bad documents, the row is brought to length 1, and a linear model with hinge
loss is fitted by dual coordinate descent.  A logistic curve fitted on rows
kept out of the descent turns margins into scores between 0 and 1.

The model is fitted on a bounded sample of labelled documents
(``SAMPLE_ROWS``); scoring runs over every document.  A score depends on the
text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.words import Words, ngrams, pieces
from martforge.sources.tables import read_table

BUCKETS = 1 << 16
#: Labelled documents used for the fit, chosen by hash where there are more.
SAMPLE_ROWS = 8_000
#: Score from which a document counts as good.
ACCEPT = 0.3
COST, ROUNDS, SMOOTHING = 1.0, 20, 1.0
_REPEAT = np.uint64(0x5EED)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text, and where each text's begin.

    A word equal to the one before it is read as one common "repeat" symbol,
    so runs of any word look alike.
    """
    hashes, text = words.hashes(), words.text
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    hashes = np.where(again, _REPEAT, hashes)
    pairs = words.whole(2)
    keys = np.concatenate([hashes, ngrams(hashes, pairs, 2)]) & np.uint64(BUCKETS - 1)
    found = np.unique(np.concatenate([text, text[pairs]]) * BUCKETS + keys.astype(np.int64))
    return found % BUCKETS, np.searchsorted(found, np.arange(len(words.first)) * BUCKETS)


@dataclass(frozen=True)
class Model:
    """``ratio``: log count ratio of each bucket; ``weight``, ``bias``: the plane; ``slope``, ``shift``: the curve."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        text, ratio = np.repeat(np.arange(len(first) - 1), np.diff(first)), self.ratio[buckets]
        total = np.bincount(text, ratio * self.weight[buckets], len(first) - 1)
        length = np.sqrt(np.bincount(text, ratio * ratio, len(first) - 1))
        return total / np.maximum(length, 1e-12) + self.bias

    def scores(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*_features(words)) + self.shift, -50, 50)))


def _descend(rows: list[np.ndarray], ratio: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Plane of least hinge loss, one dual variable at a time in a seeded order."""
    weight, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    sign, order = np.where(good, 1.0, -1.0), np.random.default_rng(11)
    values = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-12) for r in rows]
    for _ in range(ROUNDS):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * (values[i] @ weight[rows[i]] + bias) - 1
            step = min(max(dual[i] - slack / (values[i] @ values[i] + 1), 0.0), COST) - dual[i]
            if step:
                dual[i] += step
                weight[rows[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weight, bias


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through (margin, label), by damped Newton steps."""
    up, down = good.sum(), (~good).sum()
    want = np.where(good, (up + 1) / (up + 2), 1 / (down + 2))  # keeps the curve finite where classes don't overlap
    x, theta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -50, 50)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (p - want) + 1e-3 * theta)
        theta = theta - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(max(theta[0], 0.0)), float(theta[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Model from the distinct buckets and the label of each row; every fifth row only sets the curve.

    With rows of one class, or none, every text scores that class's smoothed share.
    """
    aside = np.arange(len(rows)) % 5 == 4
    if min(good[~aside].sum(), (~good[~aside]).sum()) == 0:
        share = (good.sum() + 0.5) / (len(good) + 1)
        return Model(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([r for r, g, a in zip(rows, good, aside) if g == side and not a]), minlength=BUCKETS)
              + SMOOTHING for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    weight, bias = _descend([r for r, a in zip(rows, aside) if not a], ratio, good[~aside])
    plain = Model(ratio, weight, bias, 1.0, 0.0)
    held = [r for r, a in zip(rows, aside) if a] or rows
    margins = plain.margins(np.concatenate(held), np.concatenate([[0], np.cumsum([len(r) for r in held])]))
    return Model(ratio, weight, bias, *_curve(margins, good[aside] if aside.any() else good))


def is_held_out(doc_id: str = "doc_id"):
    """One document in five, by a checksum of its id, never serves for learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents that are not held out.

    Labels that are NULL, or belong to no id, are ignored; of contradictory
    labels for one id the mean decides, in favour of good.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~is_held_out())
        .groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in pieces(batches):
            buckets, first = _features(words)
            sets = [buckets[a:b].astype("<i4").tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("good"), pa.array(sets, pa.binary())],
                                             ["doc_id", "good", "buckets"])

    marked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id")
    sample = marked.mapInArrow(extract, "doc_id long, good boolean, buckets binary").toArrow()
    sample = sample.take(pc.sort_indices(sample, [("doc_id", "ascending"), ("buckets", "ascending")]))
    sets = [np.frombuffer(b, "<i4") for b in sample["buckets"].to_pylist()]
    order = np.random.default_rng(5).permutation(len(sets))
    return fit([sets[i] for i in order], np.array(sample["good"].to_pylist(), bool)[order])


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; NULL and empty texts score by the bias."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in pieces(batches):
            found = model.scores(words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(found), pa.array((found >= ACCEPT).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long"), is_held_out().alias("held_out"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text the model accepts."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in pieces(batches):
            yield part.filter(pa.array(model.scores(words) >= ACCEPT))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labels in ``folder`` and score all its documents."""
    docs = read_table(spark, folder, "documents")
    return classify(docs, train(docs, read_table(spark, folder, "labels")))
