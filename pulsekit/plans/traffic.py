"""Traffic-log jobs: parsing with a reject output, filters, partition routing,
per-domain totals (aggregate, SQL, running, changelog), every-three averages,
first lines per domain, and exports to a key-value hash, a database table and
CSV tables.

Input: ``traffic_lines`` (raw ``yyyyMMddHHmm,domain,traffic`` lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.operators.accumulate import accumulate, heavy_hitters
from pulsekit.operators.aggregates import keyed_reduce, keyed_sum
from pulsekit.operators.ordered import average_every_n, changelog, first_n, running_total
from pulsekit.operators.parse import reject_traffic_lines, tag_traffic_lines
from pulsekit.operators.partitioning import route_partitions
from pulsekit.plans.common import PARSED_TRAFFIC_CTE, traffic
from pulsekit.plans.outputs import derby_url, write_side_output
from pulsekit.session import apply_conf, work_dir
from pulsekit.sinks.files import write_csv_table
from pulsekit.sources.files import read_csv_table
from pulsekit.sinks.jdbc import execute_sql, read_jdbc, upsert_jdbc
from pulsekit.sinks.keyed import write_hash
from pulsekit.sources.tables import read_table

TRAFFIC_COLUMNS = ["line_no", "time", "domain", "traffic"]


def traffic_parse_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows; lines that do not parse are written to a reject table (line_no, line)."""
    lines = read_table(spark, base_dir, "traffic_lines")
    write_side_output(spark, reject_traffic_lines(lines).select("line_no", "line"), "traffic_parse_lines", "rejects")
    return traffic(spark, base_dir).select(*TRAFFIC_COLUMNS)


TRAFFIC_PARSE_LINES_SQL = f"WITH {PARSED_TRAFFIC_CTE} SELECT line_no, time, domain, traffic FROM tr"


def traffic_heavy_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose traffic is strictly above 4000."""
    return traffic(spark, base_dir).where(F.col("traffic") > 4000).select(*TRAFFIC_COLUMNS)


TRAFFIC_HEAVY_LINES_SQL = f"WITH {PARSED_TRAFFIC_CTE} SELECT line_no, time, domain, traffic FROM tr WHERE traffic > 4000"

DEFAULT_ROUTES = {"bakahan.cdn.example": 0, "hanwen.cdn.example": 1}


def traffic_partition_routes(spark: SparkSession, base_dir: str, routes: dict | None = None,
                             default: int = 2) -> DataFrame:
    """Rows of two named domains in partitions 0 and 1, all others in partition 2."""
    rows = traffic(spark, base_dir).select("line_no", "domain", "traffic")
    return route_partitions(rows, "domain", routes or DEFAULT_ROUTES, default)


TRAFFIC_PARTITION_ROUTES_SQL = f"""
WITH {PARSED_TRAFFIC_CTE}
SELECT line_no, domain, traffic,
       CASE domain WHEN 'bakahan.cdn.example' THEN 0 WHEN 'hanwen.cdn.example' THEN 1 ELSE 2 END AS partition
FROM tr"""


def traffic_average_every_three(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean traffic of each consecutive group of three lines per domain."""
    return average_every_n(traffic(spark, base_dir), ["domain"], "line_no", "traffic", 3)


TRAFFIC_AVERAGE_EVERY_THREE_SQL = f"""
WITH {PARSED_TRAFFIC_CTE},
ix AS (SELECT *, (row_number() OVER (PARTITION BY domain ORDER BY line_no) - 1) // 3 + 1 AS group_no FROM tr)
SELECT domain, CAST(group_no AS BIGINT) AS group_no, max(line_no) AS last_line_no, sum(traffic) / 3 AS avg
FROM ix GROUP BY domain, group_no HAVING count(*) = 3"""


def traffic_first_two_per_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two lowest-numbered lines of each domain."""
    return first_n(traffic(spark, base_dir), ["domain"], "line_no", 2).select("line_no", "domain", "time", "traffic")


TRAFFIC_FIRST_TWO_PER_DOMAIN_SQL = f"""
WITH {PARSED_TRAFFIC_CTE}
SELECT line_no, domain, time, traffic FROM tr
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY line_no) <= 2"""


def traffic_per_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total traffic per domain and the time of its first line."""
    return keyed_sum(traffic(spark, base_dir), ["domain"], "traffic", order="line_no", first_cols=["time"])


TRAFFIC_PER_DOMAIN_SQL = f"""
WITH {PARSED_TRAFFIC_CTE}
SELECT domain, sum(traffic) AS traffic, arg_min(time, line_no) AS time FROM tr GROUP BY domain"""

TRAFFIC_VIEW = "traffic_log"
TRAFFIC_BY_DOMAIN_STATEMENT = f"SELECT domain, SUM(traffic) AS traffics FROM {TRAFFIC_VIEW} GROUP BY domain"


def sql_traffic_per_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total traffic per domain answered by a SQL statement over a registered view."""
    traffic(spark, base_dir).createOrReplaceTempView(TRAFFIC_VIEW)
    return spark.sql(TRAFFIC_BY_DOMAIN_STATEMENT)


SQL_TRAFFIC_PER_DOMAIN_SQL = f"WITH {PARSED_TRAFFIC_CTE} SELECT domain, sum(traffic) AS traffics FROM tr GROUP BY domain"


def domain_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines and the largest traffic per domain."""
    return keyed_reduce(traffic(spark, base_dir), ["domain"], F.count(F.lit(1)).alias("lines"),
                        F.max("traffic").alias("max_traffic"))


DOMAIN_LINE_COUNTS_SQL = f"""
WITH {PARSED_TRAFFIC_CTE} SELECT domain, count(*) AS lines, max(traffic) AS max_traffic FROM tr GROUP BY domain"""


def traffic_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each domain's updated total after every line, in line order."""
    rows = traffic(spark, base_dir).select("line_no", "domain", "traffic")
    return running_total(rows, ["domain"], "line_no", "traffic", "total")


TRAFFIC_RUNNING_TOTAL_SQL = f"""
WITH {PARSED_TRAFFIC_CTE}
SELECT line_no, domain, traffic, sum(traffic) OVER (PARTITION BY domain ORDER BY line_no
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM tr"""


def traffic_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retract-and-add changelog of per-domain totals as lines arrive."""
    rows = traffic(spark, base_dir).select("line_no", "domain", "traffic")
    totals = running_total(rows, ["domain"], "line_no", "traffic", "total", prev_out="prev_total")
    return changelog(totals, ["domain"], "line_no", "total", "traffic", prev_total="prev_total")


TRAFFIC_CHANGELOG_SQL = f"""
WITH {PARSED_TRAFFIC_CTE},
rt AS (SELECT line_no, domain, sum(traffic) OVER (PARTITION BY domain ORDER BY line_no
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM tr),
lg AS (SELECT *, lag(total) OVER (PARTITION BY domain ORDER BY line_no) AS prev FROM rt)
SELECT line_no, 1 AS step, true AS is_add, domain, total AS traffic FROM lg WHERE prev IS NULL OR prev <> total
UNION ALL
SELECT line_no, 0 AS step, false AS is_add, domain, prev AS traffic FROM lg WHERE prev IS NOT NULL AND prev <> total"""


def traffic_hash_rows(spark: SparkSession, base_dir: str, hash_name: str = "pk-traffic") -> DataFrame:
    totals = traffic_per_domain(spark, base_dir)
    return totals.select(F.lit(hash_name).alias("hash"), F.col("domain").alias("field"),
                         F.round("traffic", 3).cast("string").alias("value"))


def traffic_hash_export(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Per-domain totals written into the ``pk-traffic`` hash (total as text); returns the hash."""
    store = store or f"{work_dir(spark, 'traffic_hash_export')}/hash"
    return write_hash(spark, traffic_hash_rows(spark, base_dir), store)


def traffic_total_upsert(spark: SparkSession, base_dir: str, url: str | None = None,
                         table: str = "TRAFFIC_TOTAL") -> DataFrame:
    """Per-domain totals updated-or-inserted into a database table keyed by domain."""
    url = url or derby_url(spark, "traffic_total_upsert")
    totals = sql_traffic_per_domain(spark, base_dir).select("domain", F.col("traffics").alias("traffic"))
    for ddl in (f"CREATE TABLE {table} (domain VARCHAR(4000) PRIMARY KEY, traffic DOUBLE)",
                f"CREATE TABLE {table}_STAGE (domain VARCHAR(4000), traffic DOUBLE)"):
        try:
            execute_sql(spark, url, [ddl])
        except Exception:  # the table is already there
            pass
    execute_sql(spark, url, [f"DELETE FROM {table}_STAGE"])
    upsert_jdbc(spark, totals, url, table, ["domain"], staging=f"{table}_STAGE")
    stored = read_jdbc(spark, url, table)
    return stored.join(totals.select("domain"), "domain", "left_semi").select("domain", "traffic")


TRAFFIC_TOTAL_UPSERT_SQL = f"WITH {PARSED_TRAFFIC_CTE} SELECT domain, sum(traffic) AS traffic FROM tr GROUP BY domain"


def traffic_csv_table(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Traffic stored as headerless CSV, read back by schema, totals inserted into a CSV table."""
    folder = folder or work_dir(spark, "traffic_csv_table")
    write_csv_table(traffic(spark, base_dir).select("time", "domain", "traffic"), f"{folder}/traffic")
    read_csv_table(spark, f"{folder}/traffic", "time BIGINT, domain STRING, traffic DOUBLE", view="traffic_csv")
    totals = spark.sql("SELECT domain, SUM(traffic) AS traffics FROM traffic_csv GROUP BY domain")
    write_csv_table(totals, f"{folder}/totals", ["domain", "traffics"])
    return read_csv_table(spark, f"{folder}/totals", "domain STRING, traffics DOUBLE")


TRAFFIC_CSV_TABLE_SQL = SQL_TRAFFIC_PER_DOMAIN_SQL


def traffic_reject_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that do not parse as traffic rows: line_no, line."""
    return reject_traffic_lines(read_table(spark, base_dir, "traffic_lines")).select("line_no", "line")


TRAFFIC_REJECT_LINES_SQL = f"""
WITH {PARSED_TRAFFIC_CTE} SELECT line_no, line FROM traffic_lines WHERE line_no NOT IN (SELECT line_no FROM tr)"""


# Java-style double text: plain below 1e7, otherwise d.dddE<exp> from the shortest digits.
TRAFFIC_HASH_EXPORT_SQL = f"""
WITH {PARSED_TRAFFIC_CTE},
t AS (SELECT domain, round(sum(traffic), 3) AS v FROM tr GROUP BY domain),
s AS (SELECT domain, v, CAST(v AS VARCHAR) AS r, ltrim(CAST(v AS VARCHAR), '-') AS a FROM t)
SELECT 'pk-traffic' AS hash, domain AS field,
       CASE WHEN abs(v) >= 1e7 THEN
              (CASE WHEN v < 0 THEN '-' ELSE '' END) || substr(replace(a, '.', ''), 1, 1) || '.' ||
              coalesce(nullif(rtrim(substr(replace(a, '.', ''), 2), '0'), ''), '0') || 'E' ||
              CAST(length(split_part(a, '.', 1)) - 1 AS VARCHAR)
            ELSE r END AS value
FROM s"""


def daily_top_talkers(spark: SparkSession, base_dir: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Domains that carry at least ``share`` of a day's traffic, found in bounded memory (traffic is off by ``error`` of the day's at most)."""
    apply_conf(spark)
    rows = tag_traffic_lines(read_table(spark, base_dir, "traffic_lines")).where("parsed AND traffic > 0")
    rows = rows.select(F.substring("minute", 1, 8).alias("day"), "domain", "traffic")
    found = accumulate(spark, rows, ["day"], heavy_hitters("domain", "traffic", share, error), "domain string, traffic double, total double")
    return found.withColumnRenamed("total", "day_traffic")


def traffic_spikes(spark: SparkSession, base_dir: str, factor: float = 3.0, hours: int = 24) -> DataFrame:
    """Hours in which a domain's traffic exceeds ``factor`` times its average over the ``hours`` before."""
    apply_conf(spark)
    rows = tag_traffic_lines(read_table(spark, base_dir, "traffic_lines")).where("parsed")
    minute = F.try_to_timestamp("minute", F.lit("yyyyMMddHHmm"))
    rows = rows.select("domain", F.substring("minute", 1, 10).alias("hour"), F.floor(F.unix_seconds(minute) / 3600).alias("at"), "traffic")
    sums = rows.where("at IS NOT NULL").groupBy("domain", "hour", "at").agg(F.sum("traffic").alias("traffic"))
    by_time = Window.partitionBy("domain").orderBy("at")  # one row an hour, however many lines it had
    sums = sums.withColumn("baseline", F.sum("traffic").over(by_time.rangeBetween(-hours, -1)) / hours)
    sums = sums.withColumn("known_for", F.col("at") - F.min("at").over(Window.partitionBy("domain")))
    return sums.where((F.col("known_for") >= hours) & (F.col("baseline") > 0) & (F.col("traffic") > factor * F.col("baseline"))).select(
        "domain", "hour", "traffic", "baseline")


TRAFFIC_SPIKES_SQL = f"""
WITH {PARSED_TRAFFIC_CTE},
h AS (SELECT f[2] AS domain, substr(f[1], 1, 10) AS hour, epoch(date_trunc('hour', try_strptime(f[1], '%Y%m%d%H%M'))) / 3600 AS n,
             sum(CAST(f[3] AS DOUBLE)) AS traffic
      FROM tf WHERE len(f) >= 3 AND regexp_full_match(f[1], '[0-9]{{12}}') AND regexp_full_match(f[3], '-?[0-9]+(\\.[0-9]+)?')
        AND try_strptime(f[1], '%Y%m%d%H%M') IS NOT NULL GROUP BY ALL),
b AS (SELECT *, sum(traffic) OVER (PARTITION BY domain ORDER BY n RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) / 24 AS baseline,
             min(n) OVER (PARTITION BY domain) AS since FROM h)
SELECT domain, hour, traffic, baseline FROM b WHERE n - since >= 24 AND baseline > 0 AND traffic > 3 * baseline"""
