"""Late-data routing by arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.ordered import max_before
from pulsekit.operators.windows import window_start


def split_late(df: DataFrame, time: str, size_ms: int, order: list[str], delay_ms: int = 0,
               record_key: list[str] | None = None, cuts: list[float] | None = None,
               out: str = "late") -> DataFrame:
    """Tag each row ``late`` when its tumbling window had closed on arrival.

    A window closes once the largest ``time`` among rows strictly earlier in
    ``order``, minus ``delay_ms``, reaches the window's end; the first row is
    never late.  An out-of-order row whose window is still open is on time.
    ``record_key`` and ``cuts`` are passed to ``max_before``.
    """
    tagged = max_before(df, order, time, "_mb", record_key=record_key, cuts=cuts)
    end = window_start(time, size_ms) + F.lit(size_ms)
    return (tagged.withColumn(out, F.coalesce(end <= F.col("_mb") - F.lit(delay_ms), F.lit(False)))
            .drop("_mb"))
