"""Network address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dotted-quad IPv4: exactly four groups of one to three ASCII digits.
_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_number(col: Column | str) -> Column:
    """``a.b.c.d`` (each part 0-255) to ``a*2^24 + b*2^16 + c*2^8 + d``; otherwise null.

    Null, empty, IPv6, ``unknown`` and out-of-range parts all give null.
    """
    col = F.col(col) if isinstance(col, str) else col
    parts = [F.regexp_extract(col, _IPV4, i).try_cast("bigint") for i in range(1, 5)]
    ok = col.rlike(_IPV4)
    for p in parts:
        ok = ok & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, number)
