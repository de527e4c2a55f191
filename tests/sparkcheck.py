"""Helpers shared by the test suites: sessions and bag comparison with DuckDB."""

import math
import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import duckdb
from pulsekit.session import build_session

TABLES = ["app_messages", "login_attempts", "traffic_lines", "shop_orders", "order_items", "ip_ranges",
          "cdc_records", "binlog_rows", "text_lines", "ip_networks"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_spark():
    ckpt = tempfile.mkdtemp(prefix="pulsekit-test-ckpt-")
    s = build_session("local[4]", "pulsekit-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g",
                             "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    return s


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql):
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; {sum(extra.values())} extra e.g. {list(extra)[:3]}")
