"""Event-time windows over epoch-millisecond time columns.

Windows are half-open ``[start, start + size)`` and aligned to the epoch.
Window bounds stay ``BIGINT`` milliseconds: a row is expanded to the starts of
the windows that contain it (``size / slide`` of them) with plain arithmetic,
so the expansion is a codegen'd ``Generate`` and the counting a partial plus
final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_start(time: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` that holds ``time``."""
    time = F.col(time) if isinstance(time, str) else time
    return time - F.pmod(time, F.lit(size_ms))


def sliding_starts(time: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window that holds ``time``."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start(time, slide_ms)
    return F.array(*[last - F.lit(k * slide_ms) for k in range(size_ms // slide_ms)])


def assign_windows(df: DataFrame, time: str, size_ms: int, slide_ms: int | None = None,
                   start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """One row per (input row, window containing it), with BIGINT bounds."""
    if slide_ms is None or slide_ms == size_ms:
        start = window_start(time, size_ms)
        out = df.withColumn(start_col, start)
    else:
        out = df.withColumn(start_col, F.explode(sliding_starts(time, size_ms, slide_ms)))
    return out.withColumn(end_col, F.col(start_col) + F.lit(size_ms))


def sliding_count(df: DataFrame, keys: list[str], time: str, size_ms: int, slide_ms: int) -> DataFrame:
    """Rows per (window, *keys) for sliding windows; columns window_start, window_end, *keys, count."""
    return (assign_windows(df.select(time, *keys), time, size_ms, slide_ms)
            .groupBy("window_start", "window_end", *keys).agg(F.count(F.lit(1)).alias("count")))


def tumbling_agg(df: DataFrame, keys: list[str], time: str, size_ms: int, *aggs: Column) -> DataFrame:
    """Aggregates per (tumbling window, *keys); columns window_start, window_end, *keys, aggs."""
    return (assign_windows(df, time, size_ms)
            .groupBy("window_start", "window_end", *keys).agg(*aggs))


def top_n(counts: DataFrame, group: list[str], item: str, n: int, score: str = "count",
          rank_col: str = "rank") -> DataFrame:
    """The ``n`` best items per group by ``score`` descending, ties by ``item`` ascending.

    ``row_number`` with a ``<= n`` filter lets Spark insert a per-partition
    group limit before the shuffle, so each task ships at most ``n`` rows per
    group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(item).asc())
    return (counts.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def window_top_n(events: DataFrame, group: list[str], item: str, time: str, size_ms: int,
                 slide_ms: int, n: int) -> DataFrame:
    """Top ``n`` items by row count per (sliding window, *group).

    Columns: window_start, window_end, *group, rank, item, count.
    """
    counts = sliding_count(events, [*group, item], time, size_ms, slide_ms)
    ranked = top_n(counts, ["window_start", *group], item, n)
    return ranked.select("window_start", "window_end", *group, "rank", item, "count")


def session_parts(events: DataFrame, gap_ms: int) -> DataFrame:
    """First and last time and number of each device's events within one slot of ``gap_ms``.

    Events of one slot always share a session, so a busy device shrinks to one row a slot before the shuffle.
    """
    return (events.groupBy("device", F.floor(F.col("time") / gap_ms).alias("slot"))
            .agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("events"))
            .drop("slot"))
