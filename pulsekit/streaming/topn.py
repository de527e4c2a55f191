"""Streaming sliding-window top-N with per-row lateness.

State between micro-batches is two small tables published under the batch
id: the open window counts and the largest event time seen so far.  In each
batch a row's lateness bound is the largest time among rows strictly earlier
in arrival order: the stored maximum, or an earlier row of the same batch.
A row counts in one of its windows only when the window ends after that
bound minus the allowed disorder.  Windows that end at or before the new
maximum minus the disorder can never count again; their top-N is emitted
and their counts leave the state.  ``flush_top_n`` emits what is still open
once the input has ended.

Replaying batch ``b`` reads the state published by ``b - 1`` and overwrites
the outputs of ``b``, so the result is the same after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators.parse import parse_app_events
from pulsekit.operators.windows import assign_windows, top_n
from pulsekit.streaming.ordered import ARRIVAL, latest_earlier
from pulsekit.streaming.versioned import version_path
from pulsekit.sinks.keyed import versions

GROUP = ["event", "category"]


def _prev_state(spark: SparkSession, root: str, batch_id: int):
    vs = [v for v in versions(spark, f"{root}/counts") if v <= batch_id]
    if not vs:
        return None, None
    counts = spark.read.parquet(version_path(f"{root}/counts", vs[-1]))
    row = spark.read.parquet(version_path(f"{root}/maxtime", vs[-1])).first()
    return counts, (row["max_time"] if row else None)


def _ranked(counts: DataFrame, n: int) -> DataFrame:
    return (top_n(counts, ["window_start", *GROUP], "product", n)
            .select("window_start", "window_end", *GROUP, F.col("rank").cast("int").alias("rank"), "product", "count"))


def start_top_products(messages: DataFrame, root: str, checkpoint: str, size_ms: int = 300_000,
                       slide_ms: int = 60_000, disorder_ms: int = 20_000, n: int = 3,
                       trigger: dict | None = None) -> StreamingQuery:
    """Top ``n`` products per (sliding window, event, category) from a message stream.

    Outputs under ``root``: ``emitted/batch=<id>`` (closed windows' ranks),
    ``counts`` and ``maxtime`` (state versions).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts0, max0 = _prev_state(spark, root, batch_id)
        parsed = parse_app_events(batch, keep=ARRIVAL).select(*GROUP, "product", "time", *ARRIVAL).cache()
        ev = latest_earlier(batch, parsed, "_mb")
        bound = F.greatest(F.col("_mb"), F.lit(max0).cast("bigint")) if max0 is not None else F.col("_mb")
        rows = ev.where(~F.col("event").eqNullSafe(F.lit("startup"))
                        & F.col("category").isNotNull() & F.col("product").isNotNull())
        rows = assign_windows(rows.select(*GROUP, "product", "time", bound.alias("_bound")), "time", size_ms, slide_ms)
        rows = rows.where(F.col("_bound").isNull() | (F.col("window_end") > F.col("_bound") - F.lit(disorder_ms)))
        fresh = rows.groupBy("window_start", "window_end", *GROUP, "product").agg(F.count(F.lit(1)).alias("count"))
        merged = fresh if counts0 is None else (
            counts0.unionByName(fresh).groupBy("window_start", "window_end", *GROUP, "product")
            .agg(F.sum("count").alias("count")))
        batch_max = parsed.agg(F.max("time")).first()[0]
        new_max = max(v for v in (max0, batch_max) if v is not None) if (max0 is not None or batch_max is not None) else None
        closed = F.lit(False) if new_max is None else F.col("window_end") <= F.lit(new_max - disorder_ms)
        merged = merged.cache()
        _ranked(merged.where(closed), n).write.mode("overwrite").parquet(f"{root}/emitted/batch={batch_id:08d}")
        merged.where(~closed).write.mode("overwrite").parquet(version_path(f"{root}/counts", batch_id + 1))
        spark.createDataFrame([(new_max,)], "max_time bigint").write.mode("overwrite").parquet(
            version_path(f"{root}/maxtime", batch_id + 1))
        merged.unpersist()
        parsed.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def flush_top_n(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """At end of input: ranks of every window emitted so far plus those still open."""
    vs = versions(spark, f"{root}/counts")
    emitted = spark.read.parquet(f"{root}/emitted").drop("batch")
    if not vs:
        return emitted
    open_counts = spark.read.parquet(version_path(f"{root}/counts", vs[-1]))
    return emitted.unionByName(_ranked(open_counts, n))
