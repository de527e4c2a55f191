"""Where jobs put side outputs and sink tables: under the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.session import work_dir


def write_side_output(spark: SparkSession, df: DataFrame, job: str, name: str) -> str:
    """Write ``df`` as a Parquet table for this run of ``job``; returns its path."""
    path = f"{work_dir(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def derby_url(spark: SparkSession, job: str, name: str = "db") -> str:
    """An embedded database inside this run's work folder (visible to this JVM only)."""
    path = work_dir(spark, job)
    path = path[len("file:"):] if path.startswith("file:") else path
    return f"jdbc:derby:{path}/{name};create=true"


def stage(spark: SparkSession, df: DataFrame, job: str, name: str = "staged") -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage where a costly input (JSON parsing) feeds several
    branches of one plan: every branch then scans the columnar copy, and a
    lost executor recomputes from the copy rather than from the raw records.
    """
    return spark.read.parquet(write_side_output(spark, df, job, name))


def reliable_checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the cluster's checkpoint folder.

    Used where a parsed input feeds several branches of one plan (an
    aggregate and a join back): the JSON is parsed once, and a lost executor
    recomputes from the checkpoint files, not from the raw records.
    """
    from pulsekit.session import checkpoint_root
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
