"""Hourly traffic per domain from log files that keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators.parse import tag_traffic_lines


def start_hourly_traffic(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each batch's sums per (hour, domain) go to ``root/sums``, lines that don't parse to ``root/rejects``.

    A batch that runs again replaces its own folder, so a restart counts nothing twice.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_traffic_lines(batch, "value").persist()
        sums = tagged.where("parsed").groupBy(F.substring("minute", 1, 10).alias("hour"), "domain").agg(
            F.count("*").alias("lines"), F.sum("traffic").alias("traffic"))
        sums.write.mode("overwrite").parquet(f"{root}/sums/batch={batch_id}")
        tagged.where("NOT parsed").select("value").write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        tagged.unpersist()

    return (lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Totals of all batches so far: hour (yyyyMMddHH), domain, lines and traffic."""
    return spark.read.parquet(f"{root}/sums").groupBy("hour", "domain").agg(F.sum("lines").alias("lines"), F.sum("traffic").alias("traffic"))
