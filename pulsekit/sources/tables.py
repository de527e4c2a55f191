"""Warehouse tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False,
               min_partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``; column pruning and filters reach the scan.

    With ``spread`` (for tables whose rows need heavy per-row work such as
    JSON parsing): when the files give fewer scan splits than
    ``min_partitions`` (default: the cluster's default parallelism), rows are
    spread round-robin so that work uses every core.  Large tables already
    have more splits than cores and are left as they are.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if not spread:
        return df
    floor = min_partitions or spark.sparkContext.defaultParallelism
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(floor) if splits < floor else df
