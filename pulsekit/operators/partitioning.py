"""Explicit placement of rows in partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_partitions(df: DataFrame, key: str, routes: dict, default: int, out: str = "partition") -> DataFrame:
    """Add ``out`` = the route of ``key`` (``default`` otherwise) and place each row in
    that partition of a ``max + 1``-partition result.  Keys compare exactly."""
    expr = F.lit(default)
    for value, part in routes.items():
        expr = F.when(F.col(key) == F.lit(value), F.lit(part)).otherwise(expr)
    n = max([default, *routes.values()]) + 1
    return df.withColumn(out, expr.cast("int")).repartitionById(n, F.col(out))
