"""Near-duplicates by SimHash fingerprints, linked through BK-trees.

A fingerprint has one bit for each bit of a 64-bit hash: 1 where over half of
the text's word shingles set it.  Two texts are linked when their fingerprints
differ in at most ``DISTANCE`` bits.

Fingerprints that differ in at most 4 bits agree on at least two of six bit
blocks, so every pair of blocks deals them into shards that hold all links.
Each shard is a tree whose children are keyed by their distance to the parent;
by the triangle inequality a search follows only edges within the distance
sought.  A search skips subtrees already linked to it, so a large group of
copies costs little more than its size, and a shard returns a few links that
connect its groups, not all pairs.  Connected components over these links
give the groups of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.words import Words, slices
from martforge.operators.graph import connected_components
from martforge.sources.tables import read_table
from martforge.workspace import shared_dir

SHINGLE, SEED, DISTANCE = 4, 42, 4
#: Bit blocks as (first bit, bits); any two of them name a shard.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Fingerprints of one shard that a task takes at once; larger shards are split into pairs of parts.
SHARD_ROWS = 50_000
#: Comparisons made in one array step.
_STEP = 2_000_000


def _text_fingerprints(texts: list[bytes | None], shingle: int) -> np.ndarray:
    joined = [b" ".join((t or b"").lower().split()) for t in texts]  # bytes.lower() changes A to Z only
    words = Words(pa.array(joined, pa.binary()))
    starts = words.whole(shingle)
    ends = starts + shingle - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    starts, ends = np.concatenate([starts, words.first[short]]), np.concatenate([ends, words.first[short + 1] - 1])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], SEED) for a, b in zip(words.starts[starts].tolist(), words.ends[ends].tolist())], np.uint64)
    first = np.searchsorted(starts, words.first)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in = np.add.reduceat(bits, first[some], axis=0, dtype=np.int64)
        major = 2 * set_in > np.diff(first)[some][:, None]
        out[some] = np.packbits(major, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, row_key, fingerprint) of every row; texts without words have fingerprint 0.

    ``row_key`` is a hash of id and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _text_fingerprints(part.column("text").to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), pa.array(found.view(np.int64))],
                                             ["doc_id", "row_key", "fingerprint"])

    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, row_key long, fingerprint long")


class Forest:
    """One BK-tree for each shard; node ``i`` holds ``values[i]``.

    ``shard`` is sorted.  Children stand in ``child`` sorted by parent and
    distance, with ``key = parent * 65 + distance``.
    """

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        self.values, n = values, len(values)
        starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        self.root = np.repeat(starts, np.diff(np.append(starts, n)))
        self.levels, keys, nodes = [starts], [], []
        rest = np.setdiff1d(np.arange(n), starts, assume_unique=True)
        parent = self.root[rest]
        while len(rest):
            key = parent * 65 + np.bitwise_count(values[rest] ^ values[parent])
            order = np.argsort(key, kind="stable")
            rest, key = rest[order], key[order]
            head = np.concatenate([[True], key[1:] != key[:-1]])
            heads = rest[head]
            keys.append(key[head])
            nodes.append(heads)
            self.levels.append(heads)
            parent, rest = heads[np.cumsum(head) - 1][~head], rest[~head]
        self.key = np.concatenate([*keys, np.empty(0, np.int64)])
        self.child = np.concatenate([*nodes, np.empty(0, np.int64)])
        order = np.argsort(self.key)
        self.key, self.child = self.key[order], self.child[order]
        self.parent = np.arange(n)
        self.parent[self.child] = self.key // 65

    def groups(self, distance: int) -> np.ndarray:
        """For each node the smallest node linked to it, directly or through others of its shard."""
        group, n = np.arange(len(self.values)), len(self.values)
        size = np.bincount(self.root, minlength=n)[self.root]
        asking = np.flatnonzero(size > 1)
        work = np.cumsum(size[asking])
        low = 0
        while low < len(asking):
            high = max(low + 1, int(np.searchsorted(work, (work[low - 1] if low else 0) + _STEP, "right")))
            one = self._one_group(group)
            group = _join(group, *self._search(asking[low:high], distance, group, one))
            low = high
        return group

    def _one_group(self, group: np.ndarray) -> np.ndarray:
        """The group of each node's whole subtree, or -1 where it holds several."""
        low, high = group.copy(), group.copy()
        for nodes in self.levels[:0:-1]:
            np.minimum.at(low, self.parent[nodes], low[nodes])
            np.maximum.at(high, self.parent[nodes], high[nodes])
        return np.where(low == high, low, -1)

    def _search(self, asking: np.ndarray, distance: int, group: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, query, node = [], asking, self.root[asking]
        while len(query):
            new = one[node] != group[query]
            query, node = query[new], node[new]
            apart = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            hit = apart <= distance
            near.append((query[hit], node[hit]))
            first = np.searchsorted(self.key, node * 65 + np.maximum(apart - distance, 0))
            count = np.searchsorted(self.key, node * 65 + np.minimum(apart + distance, 64), "right") - first
            query = np.repeat(query, count)
            node = self.child[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(query))]
        return np.concatenate([a for a, _ in near]), np.concatenate([b for _, b in near])


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of every linked pair, keeping the smallest node as a group's name."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (group[group] != group).any():
            group = group[group]


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within sorted shards; a shard that runs over a batch's end waits for the next batch."""
    names = ["shard", "left", "right"]

    def link(table: pa.Table) -> pa.RecordBatch:
        key = np.stack([table[c].to_numpy() for c in names])
        shard = np.cumsum(np.concatenate([[0], (key[:, 1:] != key[:, :-1]).any(0)]))
        values = table["fingerprint"].to_numpy()
        group = Forest(values.view(np.uint64), shard).groups(distance)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[group[linked]])], ["src", "dst"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(c).to_numpy() for c in names])
        same_as_last = (key == key[:, -1:]).all(0)
        cut = 0 if same_as_last.all() else int(np.flatnonzero(~same_as_last)[-1]) + 1
        if cut or waiting and any(waiting[-1].column(c)[-1] != batch.column(c)[0] for c in names):
            yield link(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield link(pa.Table.from_batches(waiting))


def links(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(src, dst) pairs that connect all distinct fingerprints within ``distance`` bits, 4 at most."""
    if distance > 4:
        raise ValueError("shards are laid out for distances up to 4")
    bits = [F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << n) - 1)) for at, n in BLOCKS]
    shards = F.array(*(
        F.lit(i << 32).cast("long") + F.shiftleft(bits[a], 11) + bits[b] for i, (a, b) in enumerate(combinations(range(6), 2))
    ))
    dealt = values.select("fingerprint", F.explode(shards).alias("shard"))
    counts = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / SHARD_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    spread = dealt.join(counts, "shard").select(
        "shard", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")
    ).select("shard", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "fingerprint")
    shard = ["shard", "left", "right"]
    return spread.repartition(*shard).sortWithinPartitions(*shard, "fingerprint").mapInArrow(
        lambda batches: _links(batches, distance), "src long, dst long"
    ).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, row_key, fingerprint, component_id, group_key) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents reachable
    over links; it is NULL where all of them have a NULL id.  ``group_key`` is
    equal for rows of one component.  Repeated rows stay.
    """
    spark = docs.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    marked = fingerprints(docs, shingle).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    joined = connected_components(links(values.select("fingerprint"), distance).checkpoint())
    grouped = values.join(joined.select(F.col("node").alias("fingerprint"), F.col("component_id").alias("centre")), "fingerprint", "left")
    grouped = grouped.select("fingerprint", "least", F.coalesce("centre", "fingerprint").alias("group_key"))
    least = grouped.groupBy("group_key").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.join(least, "group_key").select("fingerprint", "component_id", "group_key"), "fingerprint").select(
        "doc_id", "row_key", "fingerprint", "component_id", "group_key"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each component: one with the smallest ``doc_id``, NULL ids last.

    Rows are recognised by a hash of id and text, so only this hash is joined
    and repeated rows count as one.
    """
    best = near_duplicates(docs, shingle, distance).groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key").alias("_row_key"))
    repeats = Window.partitionBy("_row_key").orderBy("_row_key")
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    kept = keyed.join(best.select("_row_key"), "_row_key").withColumn("_repeat", F.row_number().over(repeats))
    return kept.where("_repeat = 1").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of every document in ``folder``."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
