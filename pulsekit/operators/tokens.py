"""Tokenising text columns and counting tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.text import ctrl_trim, java_split


def tokenize(df: DataFrame, col: str, sep: str = ",", lower: bool = False, trim: bool = False,
             drop_empty: bool = False, lower_line: bool = False, out: str = "word") -> DataFrame:
    """One row per token of ``col`` split on ``sep`` (trailing empty fields dropped).

    ``lower_line`` lower-cases the whole line before splitting; ``lower`` and
    ``trim`` apply per token; ``drop_empty`` removes tokens empty after that.
    """
    src: Column = F.lower(F.col(col)) if lower_line else F.col(col)
    tok = F.explode(java_split(src, sep)).alias(out)
    rows = df.select(tok)
    t = F.col(out)
    if lower:
        t = F.lower(t)
    if trim:
        t = ctrl_trim(t)
    rows = rows.select(t.alias(out))
    if drop_empty:
        rows = rows.where(F.length(out) > 0)
    return rows


def word_count(df: DataFrame, col: str = "value", **kw) -> DataFrame:
    """Occurrences per token (partial counts per task, then one shuffle)."""
    return tokenize(df, col, **kw).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def quarantine_split(df: DataFrame, bad: Column, mode: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows).  In ``fail`` mode the good side raises on the first bad row."""
    if mode == "fail":
        good = df.where(F.when(bad, F.raise_error(F.concat(F.lit("rejected row: "),
                                                            F.to_json(F.struct(*df.columns))))).otherwise(F.lit(True)))
        return good, df.where(F.lit(False))
    return df.where(~F.coalesce(bad, F.lit(False))), df.where(F.coalesce(bad, F.lit(False)))
