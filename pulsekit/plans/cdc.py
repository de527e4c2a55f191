"""Change-capture jobs: normalised change rows, current state of the captured
user table (versioned, with tombstones), its retract/add changelog, the
snapshot-then-changes feed, and JSON rendering of binlog inserts.

Input: ``cdc_records`` (change envelopes from a log) and ``binlog_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.asof import latest_as_of
from pulsekit.operators.cdc import (binlog_row_json, cdc_normalize as normalize, changes_of, key_touches,
                                    latest_per_key, live_rows, retract_stream, version_history)
from pulsekit.operators.cdc_state import merge_state_version
from pulsekit.plans.common import PARSED_EVENTS_CTE, events
from pulsekit.session import apply_conf, work_dir
from pulsekit.sources.tables import read_table

USER_DB, USER_TABLE = "pk_cdc", "user"
USER_COLS = ["name", "address"]


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_conf(spark)
    return normalize(read_table(spark, base_dir, "cdc_records"))


def cdc_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniform change rows from raw change records (tombstones dropped)."""
    return _changes(spark, base_dir)


_NORMALIZED_CTE = """
raw AS (SELECT seq, topic, CAST(value AS JSON) AS j FROM cdc_records WHERE value IS NOT NULL),
nc AS (
  SELECT split_part(topic, '.', 2) AS db_name, split_part(topic, '.', 3) AS table_name,
         CASE WHEN json_type(j->'before') = 'OBJECT' THEN map_from_entries(list_filter(
              list_transform(json_keys(j->'before'), lambda k: {'key': k, 'value': j->'before'->>k}),
              lambda e: e.value IS NOT NULL)) ELSE MAP {} END AS before,
         CASE WHEN json_type(j->'after') = 'OBJECT' THEN map_from_entries(list_filter(
              list_transform(json_keys(j->'after'), lambda k: {'key': k, 'value': j->'after'->>k}),
              lambda e: e.value IS NOT NULL)) ELSE MAP {} END AS after,
         CASE j->>'op' WHEN 'r' THEN 'READ' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' END AS op,
         seq
  FROM raw)"""

CDC_NORMALIZE_SQL = f"WITH {_NORMALIZED_CTE} SELECT db_name, table_name, before, after, op, seq FROM nc"


def _user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes_of(_changes(spark, base_dir), [USER_DB], [USER_TABLE])


def user_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deciding change per user id, deletes kept as tombstones."""
    return latest_per_key(key_touches(_user_changes(spark, base_dir), "id", USER_COLS), "id")


def cdc_current_state(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Current user rows, stored as a new version of a keyed table (tombstones kept in it).

    A new batch is merged with the stored state by largest ``seq`` per key, so
    a deleted key stays deleted against older changes.
    """
    table_path = table_path or f"{work_dir(spark, 'cdc_current_state')}/user"
    state = merge_state_version(spark, user_state(spark, base_dir), table_path, "id")
    return live_rows(state).select("id", "name", "address", "seq")


_USER_CHANGES_CTE = f"""
{_NORMALIZED_CTE},
uc AS (SELECT DISTINCT ON (seq) * FROM nc WHERE db_name = 'pk_cdc' AND table_name = 'user'),
tch AS (
  SELECT after['id'] AS id, seq, false AS deleted, after['name'] AS name, after['address'] AS address
  FROM uc WHERE op IN ('READ', 'CREATE', 'UPDATE')
  UNION ALL
  SELECT before['id'], seq, true, NULL, NULL FROM uc
  WHERE op = 'DELETE' OR (op = 'UPDATE' AND before['id'] IS NOT NULL AND before['id'] <> after['id']))"""

CDC_CURRENT_STATE_SQL = f"""
WITH {_USER_CHANGES_CTE},
w AS (SELECT * FROM tch WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id, name, address, seq FROM w WHERE NOT deleted"""


def user_table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past and current version of the user table's rows with its range of log positions and times."""
    apply_conf(spark)
    changes = changes_of(normalize(read_table(spark, base_dir, "cdc_records"), changed_ms="ms"), [USER_DB], [USER_TABLE])
    return version_history(key_touches(changes, "id", USER_COLS, keep=["ms"]), "id", USER_COLS, "ms")


USER_TABLE_HISTORY_SQL = f"""
WITH {_USER_CHANGES_CTE},
ms AS (SELECT seq, any_value(CAST(j->'source'->>'ts_ms' AS BIGINT)) AS ms FROM raw GROUP BY seq),
v AS (SELECT *, lead(seq) OVER w AS to_seq, lead(ms) OVER w AS to_ms FROM tch JOIN ms USING (seq) WHERE id IS NOT NULL
      WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, name, address, seq AS from_seq, to_seq, ms AS from_ms, to_ms FROM v WHERE NOT deleted"""


def user_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of the user table as the rows that it writes and deletes."""
    return key_touches(_user_changes(spark, base_dir), "id", USER_COLS)


def capture_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of the user table beside the row as earlier changes left it; inconsistent ones point to lost changes."""
    changes, written = _user_changes(spark, base_dir), F.col("op").isin("READ", "CREATE")
    rows = changes.select("seq", "op", F.when(written, F.col("after")["id"]).otherwise(F.col("before")["id"]).alias("id"),
                          F.struct(*(F.col("before")[c].alias(c) for c in USER_COLS)).alias("claimed"))
    touches = key_touches(changes, "id", USER_COLS).withColumnRenamed("seq", "prior_seq")
    found = latest_as_of(rows, "seq", touches, "prior_seq", "prior_seq", "id", ["deleted", *USER_COLS], stretch=65536, before=True)
    live = ~F.coalesce("deleted", F.lit(True))
    found = found.select("seq", "op", "id", "claimed", *(F.when(live, F.col(c)).alias(c) for c in ("prior_seq", *USER_COLS)))
    same = F.col("prior_seq").isNotNull() & F.col("claimed").eqNullSafe(F.struct(*USER_COLS))
    return found.select("seq", "op", "id", "prior_seq", *USER_COLS, F.when(written, F.col("prior_seq").isNull()).otherwise(same).alias("consistent"))


CAPTURE_GAP_AUDIT_SQL = f"""
WITH {_USER_CHANGES_CTE},
c AS (SELECT seq, op, before, CASE WHEN op IN ('READ', 'CREATE') THEN after['id'] ELSE before['id'] END AS id FROM uc),
p AS (SELECT c.*, CASE WHEN NOT t.deleted THEN t.seq END AS prior_seq, CASE WHEN NOT t.deleted THEN t.name END AS name,
             CASE WHEN NOT t.deleted THEN t.address END AS address
      FROM c ASOF LEFT JOIN (SELECT * FROM tch WHERE id IS NOT NULL) t ON c.id = t.id AND c.seq > t.seq)
SELECT seq, op, id, prior_seq, name, address,
       CASE WHEN op IN ('READ', 'CREATE') THEN prior_seq IS NULL
            ELSE prior_seq IS NOT NULL AND before['name'] IS NOT DISTINCT FROM name AND before['address'] IS NOT DISTINCT FROM address
       END AS consistent FROM p"""


def event_user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every app event with its user's name and address as they stood at the time of the event."""
    apply_conf(spark)
    changes = changes_of(normalize(read_table(spark, base_dir, "cdc_records"), changed_ms="ms"), [USER_DB], [USER_TABLE])
    touches = key_touches(changes, "id", USER_COLS, keep=["ms"]).withColumnsRenamed({"id": "uid", "seq": "user_seq"})
    found = latest_as_of(events(spark, base_dir).select("id", "uid", "time"), "time", touches, "ms", "user_seq", "uid", ["deleted", *USER_COLS], stretch=3_600_000)
    live = ~F.coalesce("deleted", F.lit(True))
    return found.select("id", "uid", "time", *(F.when(live, F.col(c)).alias(c) for c in (*USER_COLS, "user_seq")))


EVENT_USER_PROFILE_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_USER_CHANGES_CTE},
ms AS (SELECT seq, any_value(CAST(j->'source'->>'ts_ms' AS BIGINT)) AS ms FROM raw GROUP BY seq),
t AS (SELECT * FROM tch JOIN ms USING (seq)),
e AS (SELECT id, uid, time, row_number() OVER () AS n FROM ev),
w AS (SELECT e.id, e.uid, e.time, e.n, t.name, t.address, t.seq, t.deleted FROM e LEFT JOIN t ON t.id = e.uid AND t.ms <= e.time
      QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY t.seq DESC NULLS LAST) = 1)
SELECT id, uid, time, CASE WHEN NOT deleted THEN name END AS name, CASE WHEN NOT deleted THEN address END AS address,
       CASE WHEN NOT deleted THEN seq END AS user_seq FROM w"""


def cdc_retract_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table's changes as retract (step 0) and add (step 1) rows in log order."""
    return retract_stream(_user_changes(spark, base_dir), "id", USER_COLS)


CDC_RETRACT_STREAM_SQL = f"""
WITH {_USER_CHANGES_CTE}
SELECT seq, 1 AS step, true AS is_add, after['id'] AS id, after['name'] AS name, after['address'] AS address
FROM uc WHERE op IN ('READ', 'CREATE', 'UPDATE')
UNION ALL
SELECT seq, 0, false, before['id'], before['name'], before['address'] FROM uc WHERE op IN ('UPDATE', 'DELETE')"""


def cdc_snapshot_then_changes(spark: SparkSession, base_dir: str, databases: list[str] | None = None,
                              tables: list[str] | None = None, after_seq: int = 0) -> DataFrame:
    """Snapshot rows of the listed tables, then their changes after ``after_seq``.

    The snapshot's partitions come first in the result, so a sink fed in
    partition order is seeded before later changes arrive.
    """
    ch = changes_of(_changes(spark, base_dir), databases or [USER_DB], tables or [USER_TABLE])
    cols = ["seq", "op", "before", "after"]
    snapshot = ch.where(F.col("op") == "READ").select(*cols)
    later = ch.where((F.col("op") != "READ") & (F.col("seq") > F.lit(after_seq))).select(*cols)
    return snapshot.unionByName(later)


CDC_SNAPSHOT_THEN_CHANGES_SQL = f"""
WITH {_NORMALIZED_CTE}, uc AS (SELECT DISTINCT ON (seq) * FROM nc WHERE db_name = 'pk_cdc' AND table_name = 'user')
SELECT seq, op, before, after FROM uc WHERE op = 'READ' OR seq > 0"""


def binlog_insert_json(spark: SparkSession, base_dir: str, database: str = "pkdb") -> DataFrame:
    """Inserted rows of ``database.*`` as JSON objects with camelCase names and string values."""
    apply_conf(spark)
    rows = read_table(spark, base_dir, "binlog_rows")
    return (rows.where((F.col("db_name") == database) & (F.col("event_type") == "INSERT"))
            .select("log_pos", "row_index", "table_name", binlog_row_json(F.col("after_columns")).alias("json")))


BINLOG_INSERT_JSON_SQL = """
SELECT log_pos, row_index, table_name,
       '{' || array_to_string(list_transform(after_columns, lambda c:
           CAST(to_json(lower(split_part(c.name, '_', 1)) || array_to_string(list_transform(
               string_split(c.name, '_')[2:], lambda p: upper(substr(p, 1, 1)) || lower(substr(p, 2))), ''))
               AS VARCHAR)
           || ':' || CAST(to_json(CASE WHEN c.is_null THEN '' ELSE coalesce(c.value, '') END) AS VARCHAR)), ',')
       || '}' AS json
FROM binlog_rows WHERE db_name = 'pkdb' AND event_type = 'INSERT'"""
