"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm import factorisation, mixing, neardup, packing, rules
from pulsekit.plans.outputs import stage
from pulsekit.sources.tables import read_table, table_path


def _judged(spark: SparkSession, docs: DataFrame, judge: Callable[[DataFrame], DataFrame], kept: str) -> DataFrame:
    """``docs`` without the rows whose verdict isn't ``kept``.

    Where every row has a doc_id of its own, verdicts go by it.  Otherwise ``judge`` sees each row
    under a number as doc_id, so rows with a null or repeated doc_id are judged one by one; only
    that needs a numbered copy of the texts.  Verdicts are written first: Spark then knows the
    size of the rejected ids and picks the join.
    """
    key, rows = "doc_id", docs
    if not neardup.id_counts(docs).where("n > 1 OR doc_id IS NULL").isEmpty():
        key = "number" + "_" * max(map(len, docs.columns), default=0)  # no column of docs is called so
        rows = stage(spark, docs.withColumn(key, F.monotonically_increasing_id()), "corpus", "numbered")
    verdicts = stage(spark, judge(rows.withColumn("doc_id", F.col(key)).select(*docs.columns)), "corpus", "verdicts")
    rejected = stage(spark, verdicts.where(f"NOT ({kept})").select(F.col("doc_id").alias(key)), "corpus", "rejected")
    return rows.join(rejected, key, "left_anti").select(*docs.columns)


def apply_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules."""
    return _judged(spark, docs, lambda rows: rules.judge(spark, rows), "kept")


def apply_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that the quality classifier scores below 0.3."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return _judged(spark, docs, lambda rows: factorisation.score_quality(spark, rows, labels, labelled=docs), "score >= 0.3")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document."""
    docs = neardup.once_each(spark, docs)
    groups = stage(spark, neardup.near_duplicates(spark, docs), "corpus", "verdicts")
    rejected = stage(spark, groups.where("NOT kept").select("doc_id"), "corpus", "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents by source weight, some more than once."""
    return mixing.take_mixed(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 1024 tokens, with the token ids of every piece."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each reads what the one before it wrote."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, step in STAGES[:-1]:
        docs = stage(spark, step(spark, docs, base_dir), "corpus", name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, base_dir)
