"""Time rendering.  Day and hour strings are rendered in an explicit zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_ts(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(col)


def _local(ts: Column, zone: str) -> Column:
    # The session renders in UTC; shift the instant so its UTC rendering is the
    # wall-clock time in ``zone``.
    return ts if zone in ("UTC", "Z", "+00:00") else F.from_utc_timestamp(ts, zone)


def day_of(ts: Column, zone: str = "UTC") -> Column:
    """Calendar date as ``yyyyMMdd``."""
    return F.date_format(_local(ts, zone), "yyyyMMdd")


def hour_of(ts: Column, zone: str = "UTC") -> Column:
    """Hour of day as two digits."""
    return F.date_format(_local(ts, zone), "HH")


def window_label(start: Column, end: Column, key: Column, value: Column) -> Column:
    """``[yyyy-MM-dd HH:mm:ss==>yyyy-MM-dd HH:mm:ss],key==>value``."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return F.concat(F.lit("["), F.date_format(start, fmt), F.lit("==>"), F.date_format(end, fmt),
                    F.lit("],"), key, F.lit("==>"), value)
