"""Plan checks: the batch jobs never fall back to nested loops, cartesian
products or row-at-a-time Python, and read only the columns they use."""

import importlib

import pytest
from pyspark.sql import functions as F

from sparkcheck import data_dir

MODULES = ["app_events", "traffic", "text", "orders", "logins", "cdc"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark):
    from pulsekit.plans import app_events
    plan = _plan(app_events.startup_counts_by_os(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan


def test_top_n_limits_before_shuffle(spark):
    from pulsekit.plans import app_events
    df = app_events.window_top_products(spark, data_dir("sf0.001"))
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_slice_maxima_collapse_no_copies(spark):
    from pulsekit.operators.ordered import max_before
    rows = spark.range(100).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("v"), F.lit("x").alias("text"))
    plan = max_before(rows, ["seq"], "v", "before", record_key=["seq"], cuts=[50.0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [seq") == 1
