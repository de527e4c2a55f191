"""Order-dependent stream jobs built from the batch operators.

Each micro-batch applies the batch operator to the carry of the previous
batches plus the new rows, and publishes its output and the new carry under
its batch id.  Replaying batch ``b`` reads the carry published by ``b - 1``
and overwrites the files of ``b``.

* ``start_late_split``: the late-data rule by arrival order.  The carry is the
  largest event time seen; a row is late when its window ended at or before
  the largest time of all earlier rows.  On-time partial counts and late rows
  are written per batch; ``late_split_counts`` sums the partial counts.
* ``start_failure_pairs``: adjacent failed logins in event-time order, with
  arrival at most ``delay`` seconds out of order.  Rows wait in a buffer until
  no later arrival can precede them (time at or below the largest time seen
  minus the delay), are then released in (time, seq) order after each user's
  last released row, and the pairs among them are emitted.  ``flush`` at end
  of input releases the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators.ordered import max_before, order_cuts
from pulsekit.operators.parse import parse_app_events
from pulsekit.operators.sequence import match_pairs
from pulsekit.operators.windows import tumbling_agg, window_start
from pulsekit.sinks.keyed import versions
from pulsekit.streaming.versioned import version_path

ARRIVAL = ["msg_time", "topic", "partition", "offset"]


def _latest_before(spark: SparkSession, table: str, version: int) -> DataFrame | None:
    vs = [v for v in versions(spark, table) if v <= version]
    return spark.read.parquet(version_path(table, vs[-1])) if vs else None


def _start(df: DataFrame, process, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_earlier(batch: DataFrame, rows: DataFrame, out: str) -> DataFrame:
    """``rows`` parsed from ``batch`` with the largest ``time`` that arrived before each; only the records are read to cut them up."""
    slices = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max_before(rows, ARRIVAL, "time", out, record_key=ARRIVAL[1:], cuts=order_cuts(batch, ARRIVAL[0], slices))


def start_late_split(messages: DataFrame, root: str, checkpoint: str, size_ms: int = 5000,
                     trigger: dict | None = None) -> StreamingQuery:
    """Late rows to ``root/late``, on-time partial counts per (window, event) to ``root/counts``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _latest_before(spark, f"{root}/maxtime", batch_id)
        max0 = prev.first()["max_time"] if prev is not None else None
        ev = parse_app_events(batch, keep=ARRIVAL).select("id", "event", "time", *ARRIVAL)
        ev = latest_earlier(batch, ev, "_mb")
        bound = F.greatest(F.col("_mb"), F.lit(max0).cast("bigint")) if max0 is not None else F.col("_mb")
        end = window_start("time", size_ms) + F.lit(size_ms)
        tagged = ev.select("id", "event", "time", F.coalesce(end <= bound, F.lit(False)).alias("late")).cache()
        tagged.where("late").drop("late").write.mode("overwrite").parquet(f"{root}/late/batch={batch_id:08d}")
        (tumbling_agg(tagged.where(~F.col("late")), ["event"], "time", size_ms, F.count(F.lit(1)).alias("count"))
         .write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id:08d}"))
        batch_max = tagged.agg(F.max("time")).first()[0]
        tagged.unpersist()
        new_max = max([v for v in (max0, batch_max) if v is not None], default=None)
        spark.createDataFrame([(new_max,)], "max_time bigint").write.mode("overwrite").parquet(
            version_path(f"{root}/maxtime", batch_id + 1))

    return _start(messages, process, checkpoint, trigger)


def late_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """On-time counts per (window, event) once the input has ended."""
    parts = spark.read.parquet(f"{root}/counts")
    return (parts.groupBy("window_start", "window_end", "event").agg(F.sum("count").alias("count"))
            .select("window_start", "window_end", "event", F.col("count").cast("bigint")))


PAIR_COLS = ["user_id", "ip", "result", "time", "seq"]


def _release(spark: SparkSession, root: str, pending: DataFrame, last: DataFrame | None, step: str,
             within: int, batch_id: int, release_upto) -> tuple[DataFrame, DataFrame]:
    released = pending if release_upto is None else pending.where(F.col("time") <= F.lit(release_upto))
    keep = pending.where(F.lit(False)) if release_upto is None else pending.where(F.col("time") > F.lit(release_upto))
    seen = released.withColumn("_carry", F.lit(False))
    if last is not None:
        seen = last.withColumn("_carry", F.lit(True)).unionByName(seen)
    pairs = match_pairs(seen, ["user_id"], ["time", "seq"], step, within, carry=["ip"], width=3600)
    pairs.where(~F.col("_carry")).drop("_carry").write.mode("overwrite").parquet(
        f"{root}/pairs/batch={batch_id:08d}")
    newest = (seen.groupBy("user_id").agg(F.max_by(F.struct(*PAIR_COLS), F.struct("time", "seq")).alias("_l"))
              .select(*[F.col("_l")[c].alias(c) for c in PAIR_COLS]))
    return keep, newest


def start_failure_pairs(logins: DataFrame, root: str, checkpoint: str, within: int = 3, delay: int = 5,
                        step: str = "result = 'failure'", trigger: dict | None = None) -> StreamingQuery:
    """Adjacent failures per user as ``root/pairs/batch=*``; carry in ``root/pending`` and ``root/last``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = _latest_before(spark, f"{root}/pending", batch_id)
        last = _latest_before(spark, f"{root}/last", batch_id)
        maxt = _latest_before(spark, f"{root}/maxtime", batch_id)
        max0 = maxt.first()["max_time"] if maxt is not None else None
        rows = batch.select(*PAIR_COLS)
        allp = rows if pending is None else pending.unionByName(rows)
        batch_max = rows.agg(F.max("time")).first()[0]
        new_max = max([v for v in (max0, batch_max) if v is not None], default=None)
        upto = None if new_max is None else new_max - delay
        keep, newest = _release(spark, root, allp, last, step, within, batch_id,
                                upto if upto is not None else -(1 << 62))
        keep.write.mode("overwrite").parquet(version_path(f"{root}/pending", batch_id + 1))
        newest.write.mode("overwrite").parquet(version_path(f"{root}/last", batch_id + 1))
        spark.createDataFrame([(new_max,)], "max_time bigint").write.mode("overwrite").parquet(
            version_path(f"{root}/maxtime", batch_id + 1))

    return _start(logins, process, checkpoint, trigger)


def flush_failure_pairs(spark: SparkSession, root: str, within: int = 3, step: str = "result = 'failure'") -> DataFrame:
    """At end of input: release every buffered row; returns all pairs."""
    vs = versions(spark, f"{root}/pending")
    if vs:
        pending = spark.read.parquet(version_path(f"{root}/pending", vs[-1]))
        last = _latest_before(spark, f"{root}/last", vs[-1])
        _release(spark, root, pending, last, step, within, 99_999_999, None)
    return spark.read.parquet(f"{root}/pairs").drop("batch")


def _null_safe_left(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        t = left[k].eqNullSafe(r["_r_" + k])
        cond = t if cond is None else cond & t
    return left.join(r, cond, "left").drop(*["_r_" + k for k in keys])


def start_running_totals(rows: DataFrame, keys: list[str], order: str, value: str, root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Per-row running totals and their retract/add changelog from a stream ordered by ``order``.

    Carry: the last total per key.  Outputs ``root/totals/batch=*`` (order,
    *keys, value, total) and ``root/changelog/batch=*`` (order, step, is_add,
    *keys, value).
    """
    from pulsekit.operators.ordered import changelog, running_total

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry = _latest_before(spark, f"{root}/carry", batch_id)
        local = running_total(batch.select(order, *keys, value), keys, order, value, "_run")
        if carry is not None:
            local = _null_safe_left(local, carry.withColumnRenamed("total", "_c"), keys)
        else:
            local = local.withColumn("_c", F.lit(None).cast("double"))
        totals = local.withColumn("total", F.coalesce(F.col("_c"), F.lit(0.0)) + F.col("_run")).cache()
        totals.select(order, *keys, value, "total").write.mode("overwrite").parquet(
            f"{root}/totals/batch={batch_id:08d}")
        # Seed each key's previous total with the carry, as a row just before the batch.
        seeds = (totals.where(F.col("_c").isNotNull()).groupBy(*keys)
                 .agg(F.min(order).alias("_first"), F.first("_c").alias("total"))
                 .select(*keys, (F.col("_first") - F.lit(1)).alias(order), "total", F.lit(True).alias("_seed")))
        seq = totals.select(*keys, order, "total", F.lit(False).alias("_seed")).unionByName(seeds)
        ch = changelog(seq, keys, order, "total", value)
        seed_orders = seeds.select(*keys, F.col(order).alias("_so"))
        ch = _null_safe_left(ch, seed_orders, keys).where(F.col("_so").isNull() | (F.col(order) != F.col("_so")))
        ch.drop("_so").write.mode("overwrite").parquet(f"{root}/changelog/batch={batch_id:08d}")
        newest = (totals.groupBy(*keys).agg(F.max_by("total", order).alias("total")))
        merged = newest if carry is None else (
            carry.join(newest.select(*keys), keys, "left_anti").unionByName(newest))
        merged.write.mode("overwrite").parquet(version_path(f"{root}/carry", batch_id + 1))
        totals.unpersist()

    return _start(rows, process, checkpoint, trigger)


def start_first_seen(events: DataFrame, scope: list[str], id_col: str, order: list[str], out_col: str,
                     root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """First-seen flags over a stream: the first row per (scope, id) across all batches gets 1.

    Carry: the (scope, id) pairs already seen (exact state).  Batches must
    arrive in arrival order.  Outputs ``root/rows/batch=*``.  A batch is kept
    while it is flagged, so its rows are parsed once.
    """
    from pulsekit.operators.firsts import flag_first_seen

    keys = [*scope, id_col]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _latest_before(spark, f"{root}/seen", batch_id)
        batch = batch.persist()
        rows = batch.withColumn("_orig", F.col(out_col))
        flagged = flag_first_seen(rows, scope, id_col, order, out_col)
        if seen is not None:
            flagged = _null_safe_left(flagged, seen.withColumn("_seen", F.lit(True)), keys)
            flagged = (flagged.withColumn(out_col, F.when(F.col("_seen").isNotNull(), F.col("_orig"))
                                          .otherwise(F.col(out_col))).drop("_seen"))
        flagged.drop("_orig").write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id:08d}")
        fresh = batch.select(*keys).dropDuplicates()
        merged = fresh if seen is None else seen.unionByName(fresh).dropDuplicates()
        merged.write.mode("overwrite").parquet(version_path(f"{root}/seen", batch_id + 1))
        batch.unpersist()

    return _start(events, process, checkpoint, trigger)


def start_every_n(rows: DataFrame, keys: list[str], order: str, value: str, n: int, root: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Mean of each consecutive group of ``n`` rows per key from a stream ordered by ``order``.

    Carry: rows seen per key and the rows of each key's open group (fewer
    than ``n``).  Outputs ``root/groups/batch=*`` (*keys, group_no,
    last_<order>, avg).
    """
    from pulsekit.operators.ordered import row_index

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _latest_before(spark, f"{root}/seen", batch_id)
        pending = _latest_before(spark, f"{root}/pending", batch_id)
        local = row_index(batch.select(*keys, order, value), keys, order, "_i")
        if seen is not None:
            local = _null_safe_left(local, seen.withColumnRenamed("n", "_n0"), keys)
        else:
            local = local.withColumn("_n0", F.lit(0).cast("bigint"))
        local = local.select(*keys, order, value, (F.coalesce(F.col("_n0"), F.lit(0)) + F.col("_i")).alias("_idx"))
        allrows = local if pending is None else pending.unionByName(local)
        grouped = allrows.withColumn("group_no", F.floor((F.col("_idx") - 1) / n) + 1).cache()
        sizes = grouped.groupBy(*keys, "group_no").agg(F.count(F.lit(1)).alias("_size"))
        full = (grouped.groupBy(*keys, "group_no")
                .agg(F.count(F.lit(1)).alias("_size"), F.max(order).alias("last_" + order), F.sum(value).alias("_s"))
                .where(F.col("_size") == n)
                .select(*keys, F.col("group_no").cast("bigint"), "last_" + order, (F.col("_s") / F.lit(n)).alias("avg")))
        full.write.mode("overwrite").parquet(f"{root}/groups/batch={batch_id:08d}")
        open_rows = (grouped.join(sizes.where(F.col("_size") < n).drop("_size"), [*keys, "group_no"], "left_semi")
                     .drop("group_no"))
        open_rows.write.mode("overwrite").parquet(version_path(f"{root}/pending", batch_id + 1))
        counts = local.groupBy(*keys).agg(F.max("_idx").alias("n"))
        merged = counts if seen is None else seen.join(counts.select(*keys), keys, "left_anti").unionByName(counts)
        merged.write.mode("overwrite").parquet(version_path(f"{root}/seen", batch_id + 1))
        grouped.unpersist()

    return _start(rows, process, checkpoint, trigger)
