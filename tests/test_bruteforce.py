"""Jobs without a reference statement, checked against brute-force Python over the same tables."""

import json
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from sparkcheck import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_products_documents(spark, folder):
    from pulsekit.plans import app_events
    base = data_dir(folder)
    top = app_events.window_top_products(spark, base).collect()
    want = {}
    for r in sorted(top, key=lambda r: r["rank"]):
        key = f"{r.event}|{r.category}|{r.window_start}"
        want.setdefault(key, []).append({"product": r["product"], "count": r["count"]})
    docs = app_events.top_products_to_documents(spark, base).collect()
    got = {d.doc_id: json.loads(d.data) for d in docs}
    assert {d["index"] for d in docs} == {"top_products"}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_partition_resource_map_equals_join(spark, folder):
    from pulsekit.plans import app_events, resources
    base = data_dir(folder)
    got = sorted(tuple(r) for r in resources.partition_resource_map(spark, base).collect())
    want = sorted(tuple(r) for r in app_events.ip_region_enrich(spark, base).select("id", "ip", "province", "city")
                  .collect())
    assert got == want


def _camel(name):
    parts = name.split("_")
    return parts[0].lower() + "".join(p[:1].upper() + p[1:].lower() for p in parts[1:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_binlog_insert_json(spark, folder):
    from pulsekit.plans import cdc
    base = data_dir(folder)
    rows = duckdb.sql(f"SELECT log_pos, row_index, db_name, table_name, event_type, after_columns "
                      f"FROM '{base}/binlog_rows.parquet'").fetchall()
    want = {}
    for log_pos, row_index, db, table, ev, cols in rows:
        if db == "pkdb" and ev == "INSERT":
            obj = {_camel(c["name"]): ("" if c["is_null"] else (c["value"] or "")) for c in cols}
            want[(log_pos, row_index)] = (table, obj)
    got = {(r.log_pos, r.row_index): (r.table_name, json.loads(r.json))
           for r in cdc.binlog_insert_json(spark, base).collect()}
    assert got == want


def _java_double(x: float) -> str:
    """Double.toString: shortest round-trip digits, exponent form outside [1e-3, 1e7)."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        return s if "." in s else s + ".0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    return f"{'-' if sign else ''}{ds[0]}.{ds[1:] or '0'}E{len(digits) + exp - 1}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traffic_hash_values(spark, folder):
    from pulsekit.plans import traffic
    base = data_dir(folder)
    totals = {r.domain: r.traffic for r in traffic.traffic_per_domain(spark, base).collect()}
    got = {r.field: r.value for r in traffic.traffic_hash_export(spark, base).collect()}
    assert got.keys() == totals.keys()
    for k, v in totals.items():
        rounded = float(Decimal(repr(v)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
        assert float(got[k]) == rounded and got[k] == _java_double(rounded), (k, got[k], rounded)
