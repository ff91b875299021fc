"""Document fingerprints that follow edit distance: order MinHash in SQL functions.

Every two consecutive words form a k-mer, numbered by occurrence where it
repeats.  Hashes deal the k-mers into ``SLOTS`` slots; in each slot the two
smallest are selected, put in text order, and hashed as a tuple.  Texts that
share words but not their order get different tuples, so the share of equal
slots falls with the edits between two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.sources.tables import read_table

SLOTS_BITS = 6
SLOTS = 1 << SLOTS_BITS
_PLACE_BITS = 28  # a word's place in its text fits the low bits of a packed k-mer
_BLANKS = " \t\n\x0b\f\r"


def _slots(text: Column) -> Column:
    """Sorted array of ``slot << 16 | tuple hash``, one for each slot with a k-mer; [] without words."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS))
    words = F.when(bare != "", F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))

    def let(value: Column, body) -> Column:
        """Bind a value once for use inside a lambda."""
        return F.transform(F.array(value), body)[0]

    def kmers(w: Column) -> Column:
        low = F.lit(~((1 << _PLACE_BITS) - 1))
        return F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)).bitwiseAND(low).bitwiseOR(i.cast("long")))

    def slot(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - SLOTS_BITS)

    def key(x: Column) -> Column:
        return F.shiftright(x, _PLACE_BITS)

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))

    def numbered(s: Column) -> Column:
        """Hash each k-mer anew with its number among equal ones, which follow each other in text order."""
        low = F.lit((1 << _PLACE_BITS) - 1)
        first = F.filter(
            F.transform(s, lambda x, i: F.when((i == 0) | (key(F.get(s, i - 1)) != key(x)), i)), lambda i: i.isNotNull())

        def count(start: Column, after: Column) -> Column:
            equal = F.slice(s, start + 1, F.coalesce(after, F.size(s)) - start)
            return F.transform(equal, lambda x, n: F.xxhash64(key(x), n).bitwiseAND(F.bitwise_not(low)).bitwiseOR(place(x)))

        return let(first, lambda f: F.flatten(F.transform(f, lambda start, j: count(start, F.get(f, j + 1)))))

    def select(s: Column) -> Column:
        def first_two(x: Column, i: Column) -> Column:
            after = F.get(s, i + 1)
            both = F.when(slot(after) != slot(x), F.xxhash64(key(x))).when(
                place(after) < place(x), F.xxhash64(key(after), key(x))).otherwise(F.xxhash64(key(x), key(after)))
            starts = (i == 0) | (slot(F.get(s, i - 1)) != slot(x))
            return F.when(starts, F.shiftleft(slot(x), 16).bitwiseOR(both.bitwiseAND(F.lit(0xFFFF))).cast("int"))

        return F.array_sort(F.filter(F.transform(s, first_two), lambda v: v.isNotNull()))

    equal_together = let(words, lambda w: F.sort_array(kmers(w)))
    return let(let(equal_together, lambda s: F.sort_array(numbered(s))), select)


def _string(slots: Column) -> Column:
    return F.array_join(F.transform(slots, lambda v: F.lower(F.lpad(F.hex(v), 6, "0"))), "")


def _likeness(a: Column, b: Column) -> Column:
    """Equal slots among the slots that either fingerprint fills; 1 for two empty texts."""
    same = F.size(F.array_intersect(a, b))
    shared = F.size(F.array_intersect(F.transform(a, lambda v: F.shiftright(v, 16)), F.transform(b, lambda v: F.shiftright(v, 16))))
    return F.coalesce(same / F.nullif(F.size(a) + F.size(b) - shared, F.lit(0)), F.lit(1.0))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with an array of slot values for ``text``; NULL and empty texts get an empty array."""
    return docs.withColumn(name, _slots(F.col(text)))


def with_next(docs: DataFrame, columns: list[str], blocks: int) -> DataFrame:
    """Rows of (doc_id, *columns) with ``next_<column>`` of the following ``doc_id``; the last is followed by the first.

    Ids are cut at quantiles into blocks that are sorted apart.  The first row
    of each block is also handed to the block before it, so no row is looked up
    over the whole table.  Rows with equal ids follow each other by text hash,
    NULL ids come first.
    """
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)))
    bounds = F.array(*(F.lit(int(c)) for c in cuts)).cast("array<long>")
    rows = docs.select(
        F.size(F.filter(bounds, lambda c: c <= F.col("doc_id"))).alias("block"), F.lit(False).alias("handed"),
        "doc_id", F.xxhash64("text").alias("tie"), *columns)
    heads = rows.groupBy("block").agg(F.min_by(F.struct("doc_id", "tie", *columns), F.struct("doc_id", "tie")).alias("head"))
    order = Window.orderBy("block")  # one row for each block
    before = F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy()))
    handed = heads.select(before.alias("block"), F.lit(True).alias("handed"), "head.*")
    follow = Window.partitionBy("block").orderBy("handed", "doc_id", "tie")
    both = rows.unionByName(handed).select("*", *(F.lead(c).over(follow).alias(f"next_{c}") for c in columns))
    return both.where(~F.col("handed")).drop("block", "handed", "tie")


def edit_fingerprints(docs: DataFrame, blocks: int) -> DataFrame:
    """Fingerprint each text, and the text with its second half replaced by the start of the next document.

    ``near_edited`` and ``near_next`` tell how like the fingerprint is to that
    of the edited text and of the next document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(texts), ["text", "fingerprint"], blocks)
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = rows.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    rows = with_fingerprint(rows, "edited", "edited_fingerprint")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        _string(F.col("fingerprint")).alias("fingerprint"), _string(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        _likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        _likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents in ``folder`` and of their edited texts."""
    blocks = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return edit_fingerprints(read_table(spark, folder, "documents"), blocks)
