"""Device behaviour over time: retention, purchase funnels, event order and delivery delay.

Input: ``app_messages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.operators.general import window_lists
from pulsekit.plans.common import PARSED_EVENTS_CTE, events, startups

DAY_MS = 86_400_000
#: Events of a funnel are first read in stretches of so much event time, which splits busy devices.
STRETCH_MS = 300_000
FUNNEL = ("browse", "click", "addCart", "purchase")


def _day(number: Column) -> Column:
    return F.date_format(F.date_from_unix_date(number.cast("int")), "yyyyMMdd")


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many devices of each first-startup day start the app again on each later day.

    A device shrinks to its set of days before the shuffle, however often it starts.
    """
    rows = startups(spark, base_dir).where("device IS NOT NULL AND time > 0")
    days = rows.groupBy("device").agg(F.collect_set(F.floor(F.col("time") / DAY_MS)).alias("days"))
    seen = days.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counts = seen.groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("day_no")).agg(F.count("*").alias("devices"))
    cohort = F.max("devices").over(Window.partitionBy("first"))  # day 0 has all devices of a cohort
    return counts.withColumn("cohort_devices", cohort).select(
        _day(F.col("first")).alias("cohort_day"), "day_no", "devices", "cohort_devices",
        (F.col("devices") / F.col("cohort_devices")).alias("retention"))


DEVICE_RETENTION_SQL = f"""
WITH {PARSED_EVENTS_CTE},
d AS (SELECT DISTINCT device, time // 86400000 AS day FROM ev WHERE event = 'startup' AND device IS NOT NULL AND time > 0),
c AS (SELECT device, min(day) AS first FROM d GROUP BY device),
n AS (SELECT first, count(*) AS cohort_devices FROM c GROUP BY first)
SELECT strftime(DATE '1970-01-01' + CAST(first AS INTEGER), '%Y%m%d') AS cohort_day, CAST(day - first AS INTEGER) AS day_no,
       count(*) AS devices, cohort_devices, count(*) / cohort_devices AS retention
FROM d JOIN c USING (device) JOIN n USING (first) GROUP BY first, day, cohort_devices"""


def purchase_funnel(spark: SparkSession, base_dir: str, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Devices per day and product category that reach each of ``steps`` (distinct names) in order.

    Each stretch of a device's day gives, for every number of steps done before it, the number
    done after it.  These short lists are then followed from the first stretch to the last.
    """
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event")).cast("int")
    rows = events(spark, base_dir).where(F.col("event").isin(*steps) & F.col("device").isNotNull() & F.col("category").isNotNull())
    keys = ["day", "category", "device"]
    stretches = rows.withColumn("day", F.floor(F.col("time") / DAY_MS)).groupBy(*keys, F.floor(F.col("time") / STRETCH_MS).alias("stretch")).agg(
        F.array_sort(F.collect_set(F.struct("time", step.alias("step")))).alias("found"))
    after = [F.aggregate("found", F.lit(done), lambda reached, row: F.when(row["step"] == reached + 1, row["step"]).otherwise(reached))
             for done in range(len(steps) + 1)]
    devices = stretches.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("stretch", F.array(*after).alias("after")))).alias("found"))
    reached = F.aggregate("found", F.lit(0), lambda done, row: F.get(row["after"], done))
    # Counted by the last step reached first, so few rows are copied to the steps before it.
    last = devices.select("day", "category", reached.alias("last")).where("last > 0").groupBy("day", "category", "last").count()
    return (last.withColumn("step_no", F.explode(F.sequence(F.lit(1), "last")))
            .groupBy("day", "category", "step_no").agg(F.sum("count").alias("devices"))
            .select(_day(F.col("day")).alias("day"), "category", "step_no",
                    F.get(F.array(*map(F.lit, steps)), F.col("step_no") - 1).alias("step"), "devices"))


PURCHASE_FUNNEL_SQL = f"""
WITH {PARSED_EVENTS_CTE},
e AS (SELECT time // 86400000 - CASE WHEN time % 86400000 < 0 THEN 1 ELSE 0 END AS day, category, device, event, time
      FROM ev WHERE device IS NOT NULL AND category IS NOT NULL),
s1 AS (SELECT day, category, device, min(time) AS t FROM e WHERE event = 'browse' GROUP BY ALL),
s2 AS (SELECT day, category, device, min(time) AS t FROM e JOIN s1 USING (day, category, device) WHERE event = 'click' AND time >= t GROUP BY ALL),
s3 AS (SELECT day, category, device, min(time) AS t FROM e JOIN s2 USING (day, category, device) WHERE event = 'addCart' AND time >= t GROUP BY ALL),
s4 AS (SELECT day, category, device, min(time) AS t FROM e JOIN s3 USING (day, category, device) WHERE event = 'purchase' AND time >= t GROUP BY ALL),
s AS (SELECT *, 1 AS step_no, 'browse' AS step FROM s1 UNION ALL SELECT *, 2, 'click' FROM s2
      UNION ALL SELECT *, 3, 'addCart' FROM s3 UNION ALL SELECT *, 4, 'purchase' FROM s4)
SELECT strftime(DATE '1970-01-01' + CAST(day AS INTEGER), '%Y%m%d') AS day, category, step_no, step, count(*) AS devices
FROM s GROUP BY ALL"""


def followers(rows: Column) -> Column:
    """(from_event, to_event) for each row of a window but the last."""
    return F.zip_with(F.slice(rows, 1, F.size(rows) - 1), F.slice(rows, 2, F.size(rows)),
                      lambda a, b: F.struct(a["event"].alias("from_event"), b["event"].alias("to_event")))


def event_transitions(spark: SparkSession, base_dir: str, size_ms: int = 300_000) -> DataFrame:
    """How often one event follows another on a device within windows of ``size_ms``, copies aside."""
    position = ["topic", "partition", "offset"]
    rows = events(spark, base_dir, keep=position).where("device IS NOT NULL AND event IS NOT NULL")
    pairs = window_lists(rows, ["device"], "time", size_ms, [*position, "event"], lambda window, found: followers(found))
    return pairs.groupBy("window_start", "result.from_event", "result.to_event").agg(F.count("*").alias("count"))


EVENT_TRANSITIONS_SQL = f"""
WITH {PARSED_EVENTS_CTE},
e AS (SELECT DISTINCT ON (topic, "partition", "offset") *, time - (time % 300000 + 300000) % 300000 AS window_start
      FROM ev WHERE device IS NOT NULL AND event IS NOT NULL),
p AS (SELECT window_start, event AS from_event, lead(event) OVER (
        PARTITION BY device, window_start ORDER BY time, topic, "partition", "offset") AS to_event FROM e)
SELECT window_start, from_event, to_event, count(*) AS count FROM p WHERE to_event IS NOT NULL GROUP BY ALL"""


def delay_profile(delay: Column) -> dict[str, Column]:
    """Row count, largest delay, and percentiles within a hundredth of a percentage point of rank."""
    ranks = {f"p{p}": F.percentile_approx(delay, p / 100, 10_000) for p in (50, 95, 99)}
    return {"events": F.count("*"), **ranks, "max_delay": F.max(delay)}


def event_delay_profile(spark: SparkSession, base_dir: str, profile=delay_profile) -> DataFrame:
    """How long events take to reach the message log, per day of arrival and event type.

    ``profile`` maps the delay in milliseconds to named aggregates.  Spark merges their partial
    results, so no task sees a whole group.
    """
    rows = events(spark, base_dir, keep=["msg_time"]).where("time > 0")
    rows = rows.select(F.date_format("msg_time", "yyyyMMdd").alias("day"), "event", (F.unix_millis("msg_time") - F.col("time")).alias("delay"))
    return rows.groupBy("day", "event").agg(*[value.alias(name) for name, value in profile(F.col("delay")).items()])
