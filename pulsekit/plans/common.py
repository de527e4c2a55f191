"""Shared reading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.parse import parse_app_events, parse_traffic_lines
from pulsekit.sources.tables import read_table
from pulsekit.session import apply_conf

STARTUP = "startup"


def events(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Parsed app events (every record, redelivered copies included)."""
    apply_conf(spark)
    return parse_app_events(read_table(spark, base_dir, "app_messages", spread=True), keep=keep)


def startups(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Parsed events whose event is exactly ``startup``."""
    return events(spark, base_dir, keep).where(F.col("event") == F.lit(STARTUP))


def traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid traffic log rows: line_no, time, domain, traffic."""
    apply_conf(spark)
    return parse_traffic_lines(read_table(spark, base_dir, "traffic_lines"), keep=["line_no"])


# DuckDB: the same parsing of message values, as a CTE for reference statements.
PARSED_EVENTS_CTE = """
ev AS (
  SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS id,
         value->>'$.device' AS device, value->>'$.deviceType' AS device_type, value->>'$.os' AS os,
         value->>'$.event' AS event, value->>'$.net' AS net, value->>'$.channel' AS channel,
         value->>'$.uid' AS uid,
         COALESCE(TRY_CAST(value->>'$.nu' AS INTEGER), 0) AS nu,
         COALESCE(TRY_CAST(value->>'$.nu2' AS INTEGER), 0) AS nu2,
         value->>'$.ip' AS ip,
         COALESCE(TRY_CAST(value->>'$.time' AS BIGINT), 0) AS time,
         value->>'$.version' AS version, value->>'$.province' AS province, value->>'$.city' AS city,
         value->>'$.product.category' AS category, value->>'$.product.name' AS product,
         topic, "partition", "offset", msg_time
  FROM app_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
)"""

# DuckDB: IPv4 number, null when not a dotted quad of parts 0-255.
def ip_number_sql(col: str) -> str:
    parts = [f"TRY_CAST(regexp_extract({col}, '^([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})$', {i}) AS BIGINT)"
             for i in range(1, 5)]
    ok = " AND ".join(f"{p} <= 255" for p in parts)
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}$') AND {ok} "
            f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END")


# DuckDB: traffic lines split and trimmed like the Spark parser.
PARSED_TRAFFIC_CTE = r"""
tf AS (
  SELECT line_no, list_transform(
           CASE WHEN length(line) > 0 AND length(regexp_replace(line, ',+$', '')) = 0 THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END,
           lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM traffic_lines
),
tr AS (
  SELECT line_no, CAST(f[1] AS BIGINT) AS time, f[2] AS domain, CAST(f[3] AS DOUBLE) AS traffic
  FROM tf
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
)"""
