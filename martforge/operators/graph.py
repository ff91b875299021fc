"""Graph operators over edge DataFrames.

Both run as rounds of joins and aggregates.  Every round's result is cut
from its lineage with ``DataFrame.checkpoint()`` into the session's shared
checkpoint folder, so plans stay small and a lost executor recomputes one
round, not all of them.  Only scalars (a changed-label count, a rank delta,
the dangling mass) come back to the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.workspace import shared_dir


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(least, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    down = e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(least, "u").select("v", "m")
    centre = least.select(F.col("u").alias("v"), "m")
    return (
        spokes.unionByName(centre)
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _is_star_forest(e: DataFrame) -> bool:
    """Whether every component is a star around its smallest node.

    True when each larger endpoint has exactly one edge and is never a
    smaller endpoint: then each edge joins a leaf to a centre smaller than
    it, and a centre is the smallest node of its star.  One aggregate.
    """
    ends = e.select(F.col("hi").alias("node"), F.lit(1).alias("h"), F.lit(0).alias("l")).unionByName(
        e.select(F.col("lo").alias("node"), F.lit(0).alias("h"), F.lit(1).alias("l"))
    )
    per_node = ends.groupBy("node").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))
    return per_node.where((F.col("h") > 1) | ((F.col("h") > 0) & (F.col("l") > 0))).limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """Undirected connected components: (node, component_id, component_size).

    ``component_id`` is the smallest node id of the component.  Edges are
    kept as (larger, smaller) pairs and rewritten by alternating large-star
    and small-star steps (joins and min-aggregates over the edge list); both
    keep every component connected, and together they reach, in a number of
    rounds polylogarithmic in the node count, a fixed point where every
    component is a star around its smallest node; rounds stop as soon as the
    edges form such stars.  Unlike label propagation, the rounds do not grow
    with the length of paths.  A hub node's edges are
    spread by the partial aggregates and adaptive skew-join splitting.
    """
    _ensure_checkpoint_dir(edges)
    e = edges.select(
        F.greatest(F.col(src), F.col(dst)).alias("hi"), F.least(F.col(src), F.col(dst)).alias("lo")
    ).where(F.col("hi").isNotNull() & F.col("lo").isNotNull() & (F.col("hi") != F.col("lo")))
    e = e.distinct().checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node")))
    nodes = nodes.where(F.col("node").isNotNull()).distinct()
    centre = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("lo"))
    labels = nodes.join(centre, "node", "left").select("node", F.coalesce(F.col("lo"), F.col("node")).alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component_id"), "component_size"
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 500,
) -> DataFrame:
    """Weighted PageRank: (node, rank), ranks summing to 1.

    Uniform teleport; a node without out-edges spreads its rank evenly over
    all nodes.  Iterates to the fixed point (L1 change below ``tol``).
    """
    _ensure_checkpoint_dir(edges)
    e = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"), F.col(weight).cast("double").alias("w"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    )
    out_w = e.groupBy("a").agg(F.sum("w").alias("out"))
    trans = e.join(out_w, "a").select("a", "b", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    nodes = e.select(F.col("a").alias("node")).unionByName(e.select(F.col("b").alias("node"))).distinct()
    nodes = nodes.join(out_w.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.col("out").isNotNull().alias("has_out")
    ).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            trans.join(ranks.select(F.col("node").alias("a"), "rank"), "a")
            .groupBy("b")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        new = (
            ranks.select("node", "has_out", F.col("rank").alias("old"))
            .join(contrib.withColumnRenamed("b", "node"), "node", "left")
            .select(
                "node",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
                "old",
            )
            .checkpoint()
        )
        # One pass gives both the change of this round and the next round's dangling mass.
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    return ranks.select("node", "rank")
