"""Windowed joins and co-groups.

The event-time window becomes part of the equi-join key, so two rows meet only
when they share the key and the window; Spark plans an ordinary hash or
sort-merge join on (key, window_start) with no nested loop, and rows with a
null key spread over partitions by their window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.windows import window_start

NULL_KEY_SPREAD = 1024


def _null_spread(df: DataFrame, key: str) -> DataFrame:
    """Add ``_spread``: 0 for rows with a key, a hash bucket 1..N for null keys.

    Null keys never match, but they would all hash to one shuffle partition;
    joining on (key, _spread) against a right side whose _spread is 0 spreads
    them while leaving every match unchanged.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(NULL_KEY_SPREAD)) + 1
    return df.withColumn("_spread", F.when(F.col(key).isNull(), bucket).otherwise(F.lit(0)))


def window_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, size_ms: int,
                how: str = "left", right_prefix: str = "r_") -> DataFrame:
    """Rows of ``left`` paired with rows of ``right`` of equal ``key`` in the same tumbling window.

    Right columns other than the key are renamed with ``right_prefix``; the
    result carries ``window_start`` of the left row.
    """
    lw = _null_spread(left.withColumn("window_start", window_start(left_time, size_ms)), key)
    rcols = [c for c in right.columns if c != key]
    rw = right.select(F.col(key).alias("_rk"), window_start(right_time, size_ms).alias("_rw"),
                      F.lit(0).alias("_rs"), *[F.col(c).alias(right_prefix + c) for c in rcols])
    cond = (lw[key] == rw["_rk"]) & (lw["window_start"] == rw["_rw"]) & (lw["_spread"] == rw["_rs"])
    return lw.join(rw, cond, how).drop("_rk", "_rw", "_rs", "_spread")


def window_cogroup(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, size_ms: int,
                   left_value: str, right_value: str, left_out: str, right_out: str) -> DataFrame:
    """One row per (key, window) holding rows of either side: sorted lists of each side's value.

    Rows with a null key are left out.  Either list may be empty, never null.
    """
    tagged = (left.where(F.col(key).isNotNull())
              .select(F.col(key).alias(key), window_start(left_time, size_ms).alias("window_start"),
                      F.col(left_value).cast("bigint").alias("_l"), F.lit(None).cast("bigint").alias("_r"))
              .unionByName(right.where(F.col(key).isNotNull())
                           .select(F.col(key).alias(key), window_start(right_time, size_ms).alias("window_start"),
                                   F.lit(None).cast("bigint").alias("_l"), F.col(right_value).cast("bigint").alias("_r"))))
    return (tagged.groupBy(key, "window_start")
            .agg(F.array_sort(F.collect_list("_l")).alias(left_out), F.array_sort(F.collect_list("_r")).alias(right_out)))


def lookup_join(left: DataFrame, right: DataFrame, key: str, right_prefix: str = "r_", how: str = "left") -> DataFrame:
    """Every left row with every right row of equal ``key`` (left outer by default)."""
    rcols = [c for c in right.columns if c != key]
    lw = _null_spread(left, key)
    r = right.select(F.col(key).alias("_rk"), F.lit(0).alias("_rs"), *[F.col(c).alias(right_prefix + c) for c in rcols])
    return lw.join(r, (lw[key] == r["_rk"]) & (lw["_spread"] == r["_rs"]), how).drop("_rk", "_rs", "_spread")
