"""String functions with the semantics of the log formats the jobs read."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020 inclusive: what a classic string trim removes
# (tabs and other control characters too, but not U+00A0).
_CTRL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_split(col: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop empty fields from the end only.

    ``'A,,a,,'`` gives ``['A', '', 'a']``, an empty string gives ``['']`` and a
    string made only of separators gives ``[]``.
    """
    col = F.col(col) if isinstance(col, str) else col
    esc = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{esc})+\\z", "")
    return (F.when(col.isNull(), F.lit(None))
            .when((F.length(col) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def ctrl_trim(col: Column | str) -> Column:
    """Trim characters up to U+0020 (spaces, tabs, control characters) at both ends."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, _CTRL_EDGES, "")


def normalize_text(col: Column | str, case: str | None = None, trim: bool = False) -> Column:
    """Optionally lower- or upper-case, then optionally trim control characters."""
    col = F.col(col) if isinstance(col, str) else col
    if case == "lower":
        col = F.lower(col)
    elif case == "upper":
        col = F.upper(col)
    if trim:
        col = ctrl_trim(col)
    return col


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Join key parts with ``sep``; a null part is written as ``null``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    return F.concat_ws(sep, *parts)


def camel_case_name(col: Column | str) -> Column:
    """``user_id`` -> ``userId``, ``PAY_TIME`` -> ``payTime``, ``addr_line_2`` -> ``addrLine2``."""
    col = F.col(col) if isinstance(col, str) else col
    parts = F.split(col, "_", -1)
    first = F.lower(F.get(parts, 0))
    rest = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
                       lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.concat(first, F.array_join(rest, ""))
