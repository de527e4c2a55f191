"""Keyed aggregations.  All are partial-then-final hash aggregates, so a hot key
is combined inside each map task before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key; null is a key value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keyed_sum(df: DataFrame, keys: list[str], value: str, order: str | None = None,
              first_cols: list[str] | None = None, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per key; ``first_cols`` keep the values of the key's first row by ``order``."""
    aggs = [F.sum(value).alias(name or value)]
    for c in first_cols or []:
        aggs.append(F.min_by(F.col(c), F.col(order)).alias(c))
    return df.groupBy(*keys).agg(*aggs)


def keyed_reduce(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Pairwise-associative reduction per key, written with built-in aggregates."""
    return df.groupBy(*keys).agg(*aggs)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def approx_distinct_by(df: DataFrame, keys: list[str], value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate per key: fixed-size sketches merged across tasks."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))
