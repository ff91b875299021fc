"""Mix sources to target weights by fitting each source's word budget exactly.

A source's budget is first met with whole passes over its documents.  What is
left is a subset-sum problem over document lengths: documents are counted by
exact length, every length gives its even share, and bounded-knapsack dynamic
programming over the counts that remain fits the rest of the budget.  Which
documents of a length are taken is decided by a seeded hash.

Only counts by length reach the fitting step; documents are never gathered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.sources.tables import read_table
from martforge.workspace import shared_dir

#: Weights of the sources in code point order, over and over; a NULL source comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most passes over a source.
TOTAL, MOST_PASSES = 1.5, 2.0
SEED = 17
#: Documents of one source and length are ranked in so many parts.
_SALTS = 64


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``: the words in the text, 0 for NULL."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST_PASSES) -> DataFrame:
    """(source, unnamed, source_size, target): words that the mix should take from each source.

    ``total`` times all words is shared by weight; a share stops at ``most``
    times the source, and what it leaves goes to the others by weight.  In
    order of the share at which sources stop, the first that stays below its
    limit fixes the common level of all that follow.
    """
    sizes = sized.groupBy("source", "unnamed").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("unnamed", "source")) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    before = Window.orderBy("stops_at", "unnamed", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(total)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = weighed.withColumns({"limit": limit, "stops_at": limit / F.col("weight")}).withColumn("level", level)
    common = F.min(F.when(F.col("stops_at") > F.col("level"), F.struct("stops_at", "level"))).over(everything)["level"]
    return levels.withColumn("common", common).select(
        "source", "unnamed", "source_size",
        F.when(F.col("stops_at") <= F.coalesce("common", "stops_at"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).alias("target"))


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as can be from below.

    ``sizes`` are distinct, ascending and above 0.  Even shares are rounded along the lengths, so they miss
    their sum by less than the longest document; they aim that much lower, and the knapsack fits what is left.
    """
    have = int((sizes * counts).sum())
    if budget >= have:
        return counts.copy()
    aim = max(budget - int(sizes[-1]), 0)
    upto = [0, *(n * aim // have for n in np.cumsum(counts).tolist())]
    taken = np.diff(np.array(upto, np.int64))
    return taken + _knapsack(sizes, counts - taken, budget - int((sizes * taken).sum()))


def _knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: counts of each length whose sum is the largest that can be reached up to ``budget``.

    ``last[s]`` is the length added last on the way to the sum ``s``, so steps back from a sum list its parts.
    """
    last = np.full(budget + 1, -1, np.int64)
    last[0] = len(sizes)
    for i, size in enumerate(sizes.tolist()):
        if last[budget] >= 0 or size > budget:
            break
        ends = np.flatnonzero(last >= 0)
        for _ in range(int(counts[i])):
            ends = ends[ends + size <= budget] + size
            ends = ends[last[ends] < 0]
            if not len(ends):
                break
            last[ends] = i
    taken, at = np.zeros(len(sizes), np.int64), int(np.flatnonzero(last >= 0)[-1])
    while at:
        taken[last[at]] += 1
        at -= int(sizes[last[at]])
    return taken


_PLAN = "source string, unnamed boolean, size long, source_size long, target double, passes long, extra long"


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    """Passes over all documents of one source, and the documents of each length taken once more."""
    group = group.sort_values("size")
    total, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    passes, real = (int(target // total) if total else 0), (group["size"] > 0).to_numpy()
    extra = np.zeros(len(group), np.int64)
    if real.any():
        extra[real] = fit_counts(group["size"].to_numpy()[real], group["n"].to_numpy()[real], round(target - passes * total))
    return group.assign(passes=passes, extra=extra)[[c.split()[0] for c in _PLAN.split(", ")]]


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, row_key, size, source_size, target, times): how often the mix takes each row of ``docs``.

    ``row_key`` is a hash of id and text.  Documents without words are taken
    as often as there are whole passes, at no cost.  Rows with equal id and
    text are taken one by one; they tie, and either choice gives the same mix.
    """
    spark = docs.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = with_sizes(docs).select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("unnamed"),
        "size", F.xxhash64("doc_id", "text").alias("row_key"), draw.alias("draw"), F.pmod(draw, F.lit(_SALTS)).alias("salt"),
    ).checkpoint()
    source, length = ["source", "unnamed"], ["source", "unnamed", "size"]
    salted = sized.groupBy(*length, "salt").agg(F.count(F.lit(1)).alias("n"))
    counts = salted.groupBy(*length).agg(F.sum("n").alias("n"))
    plan = counts.join(source_targets(sized), source).groupBy(*source).applyInPandas(_plan, _PLAN)
    before = Window.partitionBy(*length).orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    quota = salted.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(plan, length)
    rank = F.row_number().over(Window.partitionBy(*length, "salt").orderBy("draw", "row_key"))
    return sized.join(quota.drop("n"), [*length, "salt"]).withColumn("rank", rank).select(
        "doc_id", "row_key", "size", "source_size", "target",
        (F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")).alias("times"))


def mixed_rows(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    times = mix(docs, seed).groupBy(F.col("row_key").alias("_row_key")).agg(F.sum("times").alias("_times")).where("_times > 0")
    same = Window.partitionBy("_row_key").orderBy("_row_key")
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(times, "_row_key").withColumn("_same", F.row_number().over(same))
    copies = keyed.where("_same = 1").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times")))
    return copies.select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document in ``folder``, repeats counted."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
