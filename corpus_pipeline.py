"""From raw documents to token ids: filter, de-duplicate, pseudonymise, mix, encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  ``run`` applies them in order and keeps
each result as Parquet in the shared folder, so a lost executor costs one
stage's tasks and not the stages before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import budget_mix, nb_svm, prefix_bpe, pseudonyms, simhash_tree
from martforge.sources.tables import read_table
from martforge.workspace import files_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return nb_svm.keep_good(docs, nb_svm.train(docs, read_table(spark, folder, "labels")))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_tree.keep_one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; ``n_chars`` follows the new text."""
    changed = pseudonyms.pseudonymise(docs, pseudonyms.private_key(spark))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("n_replaced") > 0, length).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, each source near its target."""
    return budget_mix.mixed_rows(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = prefix_bpe.encode(docs.select("doc_id", "source", "text"), prefix_bpe.default_vocabulary(), "decoded")
    return coded.select(
        "doc_id", "source", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_near_duplicate),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``sf_dir``."""
    docs, own = read_table(spark, sf_dir, "documents"), uuid.uuid4().hex
    for number, (_, stage) in enumerate(STAGES):
        path = files_path(spark, "corpus", own, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
