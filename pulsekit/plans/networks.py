"""Activity per network: which operator's address blocks app events and login attempts come from.

Input: ``app_messages``, ``login_attempts`` and ``ip_networks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.net import ipv4_to_number
from pulsekit.operators.enrich import narrowest_block
from pulsekit.plans.common import PARSED_EVENTS_CTE, events, ip_number_sql
from pulsekit.sources.tables import read_table


def network_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, devices, logins and failures per most specific network; addresses in no network share a row.

    Rows shrink to one per address, device and failing user before anything is joined.
    """
    failed = F.coalesce(F.col("result") == "failure", F.lit(False))
    nobody = F.lit(None)
    app = events(spark, base_dir).select("ip", "device", nobody.cast("string").alias("failed_user"), F.lit(1).alias("event"), F.lit(0).alias("login"), F.lit(0).alias("failure"))
    logins = read_table(spark, base_dir, "login_attempts").select(
        "ip", nobody.cast("string").alias("device"), F.when(failed, F.col("user_id").cast("string")).alias("failed_user"),
        F.lit(0).alias("event"), F.lit(1).alias("login"), failed.cast("int").alias("failure"))
    # Rows without an address get negative numbers, spread so that they don't meet in one task.
    address = F.coalesce(ipv4_to_number("ip"), -1 - F.pmod(F.xxhash64("device", "failed_user"), F.lit(1024)))
    rows = app.unionByName(logins).withColumn("address", address)
    usage = rows.groupBy("address", "device", "failed_user").agg(
        F.sum("event").alias("events"), F.sum("login").alias("logins"), F.sum("failure").alias("failures"))
    blocks = read_table(spark, base_dir, "ip_networks")
    found = narrowest_block(rows.where("address >= 0").select("address").distinct(), "address", blocks, ["network_id", "operator"])
    # A row names a device or a failing user, never both, so one grouping makes both distinct.
    once = usage.join(found, "address", "left").groupBy("network_id", "operator", "device", "failed_user").agg(
        F.sum("events").alias("events"), F.sum("logins").alias("logins"), F.sum("failures").alias("failures"))
    return once.groupBy("network_id", "operator").agg(
        F.sum("events").alias("events"), F.count("device").alias("devices"), F.sum("logins").alias("logins"),
        F.sum("failures").alias("failures"), F.count("failed_user").alias("failed_users"))


NETWORK_ACTIVITY_REPORT_SQL = f"""
WITH {PARSED_EVENTS_CTE},
u AS (SELECT {ip_number_sql('ip')} AS n, device, NULL AS user_id, 1 AS e, 0 AS l, 0 AS f FROM ev
      UNION ALL SELECT {ip_number_sql('ip')}, NULL, user_id, 0, 1, CASE WHEN result = 'failure' THEN 1 ELSE 0 END FROM login_attempts),
a AS (SELECT DISTINCT n FROM u WHERE n IS NOT NULL),
b AS (SELECT n, network_id, operator FROM a JOIN ip_networks ON n BETWEEN ip_from AND ip_to
      QUALIFY row_number() OVER (PARTITION BY n ORDER BY ip_to - ip_from, network_id) = 1)
SELECT network_id, operator, sum(e) AS events, count(DISTINCT device) AS devices, sum(l) AS logins, sum(f) AS failures,
       count(DISTINCT CASE WHEN f = 1 THEN user_id END) AS failed_users
FROM u LEFT JOIN b USING (n) GROUP BY network_id, operator"""
