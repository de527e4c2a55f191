"""Append-once landing tables: rows whose id is already stored are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.sinks.keyed import _fs


def land_once(spark: SparkSession, rows: DataFrame, path: str, id_col: str, partition_col: str) -> DataFrame:
    """Append ``rows`` not yet in the table at ``path`` (partitioned by ``partition_col``).

    Existing rows are matched on (partition, id), so only the partitions the
    batch touches are read.  Returns the whole table.
    """
    fs, p, _ = _fs(spark, path)
    new = rows
    if fs.exists(p):
        touched = [r[0] for r in rows.select(partition_col).distinct().collect()]  # a batch's few partitions
        existing = (spark.read.schema(rows.schema).parquet(path).where(F.col(partition_col).isin(touched))
                    .select(partition_col, id_col))
        new = rows.join(existing, [partition_col, id_col], "left_anti")
    new.write.mode("append").partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
