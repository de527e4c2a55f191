"""App-event jobs: parsing, startup counts, first-seen devices, IP regions,
sliding-window top products and late-data routing.

Input: ``app_messages`` (message-log records carrying one JSON app event each)
and ``ip_ranges`` (IPv4 region blocks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.text import composite_key
from pulsekit.functions.timefmt import day_of, hour_of
from pulsekit.operators.aggregates import approx_distinct_by, count_by
from pulsekit.operators.enrich import enrich_ip
from pulsekit.operators.firsts import flag_first_seen, flag_first_seen_approx
from pulsekit.operators.late import split_late
from pulsekit.operators.ordered import max_before, order_cuts
from pulsekit.operators.parse import APP_EVENT_COLUMNS, KNOWN_PATHS, json_objects, message_id, quarantine_app_events
from pulsekit.operators.shapes import count_field_types
from pulsekit.operators.windows import assign_windows, session_parts, sliding_count, top_n, tumbling_agg, window_top_n
from pulsekit.plans.common import PARSED_EVENTS_CTE, STARTUP, events, ip_number_sql, startups
from pulsekit.plans.outputs import reliable_checkpoint, write_side_output
from pulsekit.session import work_dir
from pulsekit.sinks.keyed import write_documents, write_hash
from pulsekit.sinks.landing import land_once
from pulsekit.sources.tables import read_table

ARRIVAL = ["msg_time", "topic", "partition", "offset"]
TOP_WINDOW_MS = 300_000
TOP_SLIDE_MS = 60_000
TOP_N = 3


# ---------------------------------------------------------------- parsing

def app_event_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed app events, one per record whose value is a JSON object.

    Records that are not JSON objects are written to a quarantine table with
    topic, partition, offset and value.
    """
    write_side_output(spark, app_event_quarantine(spark, base_dir), "app_event_parse", "quarantine")
    return events(spark, base_dir).select(*APP_EVENT_COLUMNS)


def app_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose value is not a JSON object: topic, partition, offset, value."""
    return quarantine_app_events(read_table(spark, base_dir, "app_messages", spread=True))


APP_EVENT_PARSE_SQL = f"WITH {PARSED_EVENTS_CTE} SELECT {', '.join(APP_EVENT_COLUMNS)} FROM ev"


def event_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the fields and value types that event messages carry, and whether the parser reads them.

    A new or renamed field, or a number that becomes text, shows on the day it first occurs.
    Redelivered records count once.
    """
    records = json_objects(read_table(spark, base_dir, "app_messages", spread=True)).dropDuplicates(["topic", "partition", "offset"])
    records = records.select(F.date_format("msg_time", "yyyyMMdd").alias("day"), F.col("value").cast("string").alias("value"))
    return count_field_types(records, "day").withColumn("known", F.col("path").isin(*KNOWN_PATHS))


EVENT_SCHEMA_DRIFT_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", strftime(msg_time, '%Y%m%d') AS day, value::JSON AS j
  FROM app_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
f AS (
  SELECT topic, "partition", "offset", day, k AS path, json_extract(j, '$."' || k || '"') AS j FROM (SELECT *, unnest(json_keys(j)) AS k FROM m)
  UNION ALL
  SELECT topic, "partition", "offset", day, path || '.' || k, json_extract(j, '$."' || k || '"')
  FROM (SELECT *, unnest(json_keys(j)) AS k FROM f WHERE json_type(j) = 'OBJECT'))
SELECT day, path, CASE json_type(j) WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type,
       count(*) AS messages,
       path IN ('device', 'deviceType', 'os', 'event', 'net', 'channel', 'uid', 'nu', 'nu2', 'ip', 'time', 'version',
                'province', 'city', 'product', 'product.category', 'product.name') AS known
FROM f GROUP BY ALL"""


def message_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with its ``topic_partition_offset`` id and its value as text."""
    return read_table(spark, base_dir, "app_messages").select(
        message_id().alias("id"), F.col("value").cast("string").alias("value"))


MESSAGE_IDS_SQL = """
SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS id, value
FROM app_messages"""


def events_day_hour(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """UTC day (yyyyMMdd) and hour (HH) of every event's epoch-ms time."""
    ev = events(spark, base_dir)
    ts = F.timestamp_millis("time")
    return ev.select("id", "time", day_of(ts, zone).alias("day"), hour_of(ts, zone).alias("hour"))


EVENTS_DAY_HOUR_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT id, time, strftime(make_timestamp(time * 1000), '%Y%m%d') AS day,
       strftime(make_timestamp(time * 1000), '%H') AS hour
FROM ev"""


# ---------------------------------------------------------------- startup counts

def startup_counts_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    """Startup events (not devices) per (os, nu)."""
    return count_by(startups(spark, base_dir).select("os", "nu"), ["os", "nu"])


STARTUP_COUNTS_BY_OS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT os, nu, count(*) AS count FROM ev WHERE event = 'startup' GROUP BY os, nu"""


def startup_counts_by_newness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Startup events per new-user flag."""
    return count_by(startups(spark, base_dir).select("nu"), ["nu"])


STARTUP_COUNTS_BY_NEWNESS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT nu, count(*) AS count FROM ev WHERE event = 'startup' GROUP BY nu"""


def startups_with_province(spark: SparkSession, base_dir: str) -> DataFrame:
    ranges = read_table(spark, base_dir, "ip_ranges")
    return enrich_ip(startups(spark, base_dir), ranges)


def startup_counts_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Startup events per (province looked up from the IP, nu); '-' when not found."""
    return count_by(startups_with_province(spark, base_dir).select("province", "nu"), ["province", "nu"])


_IP_PROVINCE_CTE = f"""
evp AS (
  SELECT ev.*, COALESCE(r.province, '-') AS lprovince, CASE WHEN r.range_id IS NULL THEN '-' ELSE r.city END AS lcity
  FROM (SELECT *, {ip_number_sql('ip')} AS ipn FROM ev) ev
  LEFT JOIN ip_ranges r ON ev.ipn BETWEEN r.ip_from AND r.ip_to
)"""

STARTUP_COUNTS_BY_PROVINCE_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_IP_PROVINCE_CTE}
SELECT lprovince AS province, nu, count(*) AS count FROM evp WHERE event = 'startup' GROUP BY 1, 2"""


def ip_region_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with province and city from the IP ranges ('-' when not found)."""
    ranges = read_table(spark, base_dir, "ip_ranges")
    ev = events(spark, base_dir).select("id", "device", "event", "time", "ip")
    return enrich_ip(ev, ranges).select("id", "device", "event", "time", "ip", "province", "city")


IP_REGION_ENRICH_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_IP_PROVINCE_CTE}
SELECT id, device, event, time, ip, lprovince AS province, lcity AS city FROM evp"""


def province_startup_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly startups and new-user startups per (day, hour, province, os)."""
    ev = startups_with_province(spark, base_dir)
    ts = F.timestamp_millis("time")
    return (ev.select(day_of(ts).alias("day"), hour_of(ts).alias("hour"), "province", "os", "nu")
            .groupBy("day", "hour", "province", "os")
            .agg(F.count(F.lit(1)).alias("startups"),
                 F.count(F.when(F.col("nu") == 1, F.lit(1))).alias("new_startups")))


PROVINCE_STARTUP_DASHBOARD_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_IP_PROVINCE_CTE}
SELECT strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, strftime(make_timestamp(time * 1000), '%H') AS hour,
       lprovince AS province, os, count(*) AS startups, count(*) FILTER (WHERE nu = 1) AS new_startups
FROM evp WHERE event = 'startup' GROUP BY 1, 2, 3, 4"""


# ---------------------------------------------------------------- first-seen devices

def first_seen_device_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Startups with nu = 1 on each (device_type, device)'s first startup in arrival order."""
    st = startups(spark, base_dir, keep=ARRIVAL).select("id", "device", "device_type", "nu", *ARRIVAL)
    flagged = flag_first_seen(reliable_checkpoint(spark, st), ["device_type"], "device", ARRIVAL, "nu")
    return flagged.select("id", "device", "device_type", "msg_time", "nu")


_FIRST_SEEN_CTE = """
st AS (SELECT * FROM ev WHERE event = 'startup'),
fs AS (
  SELECT *, row_number() OVER (PARTITION BY device_type, device ORDER BY msg_time, topic, "partition", "offset") AS rn
  FROM st
)"""

FIRST_SEEN_DEVICE_FLAGS_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_FIRST_SEEN_CTE}
SELECT id, device, device_type, msg_time, CASE WHEN rn = 1 THEN 1 ELSE nu END AS nu FROM fs"""


def new_device_startup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Startups per (os, nu) after flagging first startups per (device_type, device)."""
    st = startups(spark, base_dir, keep=ARRIVAL).select("id", "device", "device_type", "os", "nu", *ARRIVAL)
    flagged = flag_first_seen(reliable_checkpoint(spark, st), ["device_type"], "device", ARRIVAL, "nu")
    return count_by(flagged.select("os", "nu"), ["os", "nu"])


NEW_DEVICE_STARTUP_COUNTS_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_FIRST_SEEN_CTE}
SELECT os, CASE WHEN rn = 1 THEN 1 ELSE nu END AS nu, count(*) AS count FROM fs GROUP BY 1, 2"""


# ---------------------------------------------------------------- sliding windows

def _windowed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = events(spark, base_dir).select("event", "category", "product", "time")
    return ev.where(~F.col("event").eqNullSafe(F.lit(STARTUP))
                    & F.col("category").isNotNull() & F.col("product").isNotNull())


def window_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 products by events per (5-minute window sliding by 1 minute, event, category)."""
    return window_top_n(_windowed_products(spark, base_dir), ["event", "category"], "product", "time",
                        TOP_WINDOW_MS, TOP_SLIDE_MS, TOP_N).select(
        "window_start", "window_end", "event", "category", F.col("rank").cast("int").alias("rank"),
        "product", "count")


_PRODUCT_COUNTS_CTE = f"""
pe AS (SELECT * FROM ev WHERE event IS DISTINCT FROM 'startup' AND category IS NOT NULL AND product IS NOT NULL),
pw AS (SELECT (time - (time % 60000 + 60000) % 60000) - k * 60000 AS window_start, event, category, product
       FROM pe, range(5) t(k)),
pc AS (SELECT window_start, window_start + 300000 AS window_end, event, category, product, count(*) AS count
       FROM pw GROUP BY ALL)"""

PRODUCT_WINDOW_COUNTS_SQL = f"WITH {PARSED_EVENTS_CTE}, {_PRODUCT_COUNTS_CTE} SELECT * FROM pc"

WINDOW_TOP_PRODUCTS_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_PRODUCT_COUNTS_CTE},
rk AS (SELECT *, row_number() OVER (PARTITION BY window_start, event, category
                                    ORDER BY count DESC, product COLLATE "C" ASC) AS rank FROM pc)
SELECT window_start, window_end, event, category, CAST(rank AS INTEGER) AS rank, product, count
FROM rk WHERE rank <= 3"""


def product_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per (5-minute window sliding by 1 minute, event, category, product)."""
    return sliding_count(_windowed_products(spark, base_dir), ["event", "category", "product"], "time",
                         TOP_WINDOW_MS, TOP_SLIDE_MS)


# ---------------------------------------------------------------- distinct devices

def approx_daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per (UTC day, os); HyperLogLog++ at 1% relative error."""
    ev = events(spark, base_dir).where(F.col("device").isNotNull())
    daily = ev.select(day_of(F.timestamp_millis("time")).alias("day"), "os", "device")
    return approx_distinct_by(daily, ["day", "os"], "device", "devices", rsd=0.01)


EXACT_DAILY_ACTIVE_DEVICES_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, os, count(DISTINCT device) AS devices
FROM ev WHERE device IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------- receive-time windows

def ingest_rate_per_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per (5-second window of receive time, topic, partition)."""
    msgs = read_table(spark, base_dir, "app_messages").select("msg_time", "topic", "partition")
    w = F.window("msg_time", "5 seconds")
    return (msgs.groupBy(w.alias("w"), "topic", "partition").agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "topic", "partition", "records"))


INGEST_RATE_PER_PARTITION_SQL = """
SELECT to_timestamp(floor(epoch_us(msg_time) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(msg_time) / 5000000) * 5 + 5) AS window_end,
       topic, "partition", count(*) AS records
FROM app_messages GROUP BY 1, 2, 3, 4"""


def ingest_window_max_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest event time per 5-second receive-time window, with a ``Max value:N`` label."""
    ev = events(spark, base_dir, keep=["msg_time"]).select("msg_time", "time")
    w = F.window("msg_time", "5 seconds")
    return (ev.groupBy(w.alias("w")).agg(F.max("time").alias("max_time"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_time",
                    F.concat(F.lit("Max value:"), F.col("max_time").cast("string")).alias("label")))


INGEST_WINDOW_MAX_EVENT_TIME_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT to_timestamp(floor(epoch_us(msg_time) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(msg_time) / 5000000) * 5 + 5) AS window_end,
       max(time) AS max_time, 'Max value:' || CAST(max(time) AS VARCHAR) AS label
FROM ev GROUP BY 1, 2"""


# ---------------------------------------------------------------- raw feeds

def raw_message_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """App-event and change-capture records as one raw feed (bag union)."""
    app = read_table(spark, base_dir, "app_messages").select(
        F.lit("app").alias("source"), "topic", "msg_key", F.col("value").cast("string").alias("value"))
    cdc = read_table(spark, base_dir, "cdc_records").select(
        F.lit("cdc").alias("source"), "topic", "msg_key", F.col("value").cast("string").alias("value"))
    return app.unionByName(cdc)


RAW_MESSAGE_UNION_SQL = """
SELECT 'app' AS source, topic, msg_key, value FROM app_messages
UNION ALL SELECT 'cdc' AS source, topic, msg_key, value FROM cdc_records"""


def startup_counts_hash_rows(spark: SparkSession, base_dir: str, hash_name: str = "os-user-cnt:20301002") -> DataFrame:
    counts = startup_counts_by_os(spark, base_dir)
    return counts.select(F.lit(hash_name).alias("hash"), composite_key("os", "nu").alias("field"),
                         F.col("count").cast("string").alias("value"))


def province_counts_hash_rows(spark: SparkSession, base_dir: str,
                              hash_name: str = "province-user-cnt:20301002") -> DataFrame:
    counts = startup_counts_by_province(spark, base_dir)
    return counts.select(F.lit(hash_name).alias("hash"), composite_key("province", "nu").alias("field"),
                         F.col("count").cast("string").alias("value"))


def first_seen_device_flags_approx(spark: SparkSession, base_dir: str, capacity: int = 1_000_000,
                                   fpp: float = 0.03) -> DataFrame:
    """Startups with nu2 = 1 on first startups tested against per-device-type Bloom filters."""
    st = startups(spark, base_dir, keep=ARRIVAL).select("id", "device", "device_type", "nu2", *ARRIVAL)
    flagged = flag_first_seen_approx(reliable_checkpoint(spark, st), ["device_type"], "device", ARRIVAL, "nu2", capacity, fpp)
    return flagged.select("id", "device", "device_type", "msg_time", "nu2")


# ---------------------------------------------------------------- lateness by arrival order

LATE_WINDOW_MS = 5000
STREAM_DISORDER_MS = 20_000


def events_with_max_before(spark: SparkSession, base_dir: str,
                           columns: tuple[str, ...] = ("id", "event", "category", "product", "time")) -> DataFrame:
    """Parsed events (``columns`` and the arrival key) with ``max_before``: the largest time
    among rows strictly earlier in arrival order (msg_time, topic, partition, offset); null
    for the first row."""
    ev = events(spark, base_dir, keep=ARRIVAL).select(*columns, *ARRIVAL)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = order_cuts(read_table(spark, base_dir, "app_messages"), "msg_time", slices)
    return max_before(ev, ARRIVAL, "time", "max_before", slices, ["topic", "partition", "offset"], cuts)


def late_event_split_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with ``late``: its 5-second window ended at or before the largest time of earlier arrivals."""
    ev = events(spark, base_dir, keep=ARRIVAL).select("id", "event", "time", *ARRIVAL)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = order_cuts(read_table(spark, base_dir, "app_messages"), "msg_time", slices)
    tagged = split_late(ev, "time", LATE_WINDOW_MS, ARRIVAL, record_key=["topic", "partition", "offset"], cuts=cuts)
    return tagged.select("id", "event", "time", "late")


def late_event_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time events per (5-second window, event); rows whose window had closed go to a late output.

    The tagged rows are written once, partitioned by the late flag: the
    ``late=true`` folder is the side output (id, event, time) and the counts
    read the ``late=false`` folder.
    """
    path = f"{work_dir(spark, 'late_event_split')}/tagged"
    late_event_split_tagged(spark, base_dir).write.partitionBy("late").parquet(path)
    on_time = spark.read.parquet(f"{path}/late=false")
    return tumbling_agg(on_time, ["event"], "time", LATE_WINDOW_MS, F.count(F.lit(1)).alias("count"))


_MAX_BEFORE_CTE = """
mb AS (SELECT *, max(time) OVER (ORDER BY msg_time, topic, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM ev)"""

LATE_EVENT_SPLIT_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_MAX_BEFORE_CTE},
t AS (SELECT *, time - (time % 5000 + 5000) % 5000 AS ws FROM mb)
SELECT ws AS window_start, ws + 5000 AS window_end, event, count(*) AS count
FROM t WHERE max_before IS NULL OR ws + 5000 > max_before GROUP BY 1, 2, 3"""


def window_top_products_stream_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final result of the streaming top-3 with 20 s of allowed disorder, computed in batch.

    A row counts in one of its windows only when that window's end exceeds
    the largest earlier event time minus 20 s.
    """
    ev = events_with_max_before(spark, base_dir)
    ev = ev.where(~F.col("event").eqNullSafe(F.lit(STARTUP))
                  & F.col("category").isNotNull() & F.col("product").isNotNull())
    windows = assign_windows(ev.select("event", "category", "product", "time", "max_before"), "time",
                             TOP_WINDOW_MS, TOP_SLIDE_MS)
    kept = windows.where(F.col("max_before").isNull()
                         | (F.col("window_end") > F.col("max_before") - F.lit(STREAM_DISORDER_MS)))
    counts = (kept.groupBy("window_start", "window_end", "event", "category", "product")
              .agg(F.count(F.lit(1)).alias("count")))
    return (top_n(counts, ["window_start", "event", "category"], "product", TOP_N)
            .select("window_start", "window_end", "event", "category", F.col("rank").cast("int").alias("rank"),
                    "product", "count"))


WINDOW_TOP_PRODUCTS_STREAM_BATCH_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_MAX_BEFORE_CTE},
pe AS (SELECT * FROM mb WHERE event IS DISTINCT FROM 'startup' AND category IS NOT NULL AND product IS NOT NULL),
pw AS (SELECT (time - (time % 60000 + 60000) % 60000) - k * 60000 AS window_start, event, category, product, max_before
       FROM pe, range(5) t(k)),
pc AS (SELECT window_start, window_start + 300000 AS window_end, event, category, product, count(*) AS count
       FROM pw WHERE max_before IS NULL OR window_start + 300000 > max_before - 20000 GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY window_start, event, category
                                    ORDER BY count DESC, product COLLATE "C" ASC) AS rank FROM pc)
SELECT window_start, window_end, event, category, CAST(rank AS INTEGER) AS rank, product, count
FROM rk WHERE rank <= 3"""


# ---------------------------------------------------------------- sinks

def startup_counts_to_hash(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Startup counts per (os, nu) written into hash ``os-user-cnt:20301002``; returns the hash."""
    store = store or f"{work_dir(spark, 'startup_counts_to_hash')}/hash"
    return write_hash(spark, startup_counts_hash_rows(spark, base_dir), store)


STARTUP_COUNTS_TO_HASH_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT 'os-user-cnt:20301002' AS hash, COALESCE(os, 'null') || '_' || CAST(nu AS VARCHAR) AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM ev WHERE event = 'startup' GROUP BY os, nu"""


def province_startup_counts_to_hash(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Startup counts per (province, nu) written into hash ``province-user-cnt:20301002``."""
    store = store or f"{work_dir(spark, 'province_startup_counts_to_hash')}/hash"
    return write_hash(spark, province_counts_hash_rows(spark, base_dir), store)


PROVINCE_STARTUP_COUNTS_TO_HASH_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_IP_PROVINCE_CTE}
SELECT 'province-user-cnt:20301002' AS hash, lprovince || '_' || CAST(nu AS VARCHAR) AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM evp WHERE event = 'startup' GROUP BY lprovince, nu"""


def top_products_documents_rows(top: DataFrame) -> DataFrame:
    """One document per (window_start, event, category): its ranked products as a JSON array."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "product", "count")))
    data = F.to_json(F.transform(ranked, lambda x: F.struct(x["product"].alias("product"), x["count"].alias("count"))))
    return (top.groupBy("window_start", "event", "category").agg(data.alias("data"))
            .select(F.lit("top_products").alias("index"),
                    F.concat_ws("|", "event", "category", F.col("window_start").cast("string")).alias("doc_id"),
                    "data"))


def top_products_to_documents(spark: SparkSession, base_dir: str, index_path: str | None = None) -> DataFrame:
    """Each window's top-3 products per (event, category) published as one document."""
    index_path = index_path or f"{work_dir(spark, 'top_products_to_documents')}/index"
    docs = top_products_documents_rows(window_top_products(spark, base_dir))
    return write_documents(spark, docs, index_path, ["index", "doc_id"])


def raw_message_landing(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Each record once, in a raw table partitioned by receive day (UTC ``yyyyMMdd``).

    Redelivered copies collapse to one row; records whose id is already in the
    table are not appended again, so re-running a load leaves it unchanged.
    """
    table_path = table_path or f"{work_dir(spark, 'raw_message_landing')}/raw"
    msgs = (read_table(spark, base_dir, "app_messages")
            .dropDuplicates(["topic", "partition", "offset"])
            .select(message_id().alias("id"), "topic", "partition", "offset", "msg_key",
                    F.col("value").cast("string").alias("value"), "msg_time",
                    day_of(F.col("msg_time")).alias("day")))
    return land_once(spark, msgs, table_path, "id", "day")


RAW_MESSAGE_LANDING_SQL = """
SELECT DISTINCT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS id,
       topic, "partition", "offset", msg_key, value, msg_time, strftime(msg_time, '%Y%m%d') AS day
FROM app_messages"""


APP_EVENT_QUARANTINE_SQL = """
SELECT topic, "partition", "offset", value FROM app_messages
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'"""

LATE_EVENT_SPLIT_TAGGED_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_MAX_BEFORE_CTE}
SELECT id, event, time, COALESCE(time - (time % 5000 + 5000) % 5000 + 5000 <= max_before, false) AS late FROM mb"""

SESSION_GAP_MS = 1_800_000


def device_sessions(spark: SparkSession, base_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per-device sessions: events at most ``gap_ms`` apart in event time share a session."""
    ev = events(spark, base_dir).where(F.col("device").isNotNull()).select("device", "time")
    in_order = Window.partitionBy("device").orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("end").over(in_order) > gap_ms, F.lit(True))
    parts = session_parts(ev, gap_ms).withColumn("opens", opens.cast("int"))
    return (parts.withColumn("session", F.sum("opens").over(in_order)).groupBy("device", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"))
            .drop("session"))


DEVICE_SESSIONS_SQL = f"""
WITH {PARSED_EVENTS_CTE},
g AS (SELECT device, time, CASE WHEN time - lag(time) OVER (PARTITION BY device ORDER BY time) <= 1800000
                               THEN 0 ELSE 1 END AS brk FROM ev WHERE device IS NOT NULL),
s AS (SELECT device, time, sum(brk) OVER (PARTITION BY device ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT device, min(time) AS session_start, max(time) AS session_end, count(*) AS events FROM s GROUP BY device, sid"""


TOP_PRODUCTS_TO_DOCUMENTS_SQL = f"""
WITH top AS ({WINDOW_TOP_PRODUCTS_SQL})
SELECT 'top_products' AS "index", event || '|' || category || '|' || CAST(window_start AS VARCHAR) AS doc_id,
       CAST(to_json(list(struct_pack(product := product, count := count) ORDER BY rank)) AS VARCHAR) AS data
FROM top GROUP BY window_start, event, category"""
