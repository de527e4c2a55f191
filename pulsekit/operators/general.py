"""General-purpose operators: typed parsing by position, filters, casts,
event time, processing-time windows, two-input maps, per-window functions and
SQL over registered frames."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pulsekit.functions.text import camel_case_name, ctrl_trim, java_split
from pulsekit.session import ship_package


def _schema(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else DataType.fromDDL(schema)


def parse_delimited(df: DataFrame, col: str, schema: str | StructType, sep: str = ",", trim: bool = True,
                    lenient: bool = False) -> DataFrame:
    """Split ``col`` on ``sep`` and cast field i to the schema's field i (extra fields ignored).

    Strict mode fails the job on a short or non-numeric row (ANSI casts);
    lenient mode gives nulls instead.
    """
    st = _schema(schema)
    parts = java_split(F.col(col), sep)
    out = []
    for i, field in enumerate(st.fields):
        raw = F.get(parts, i) if lenient else parts[i]
        if trim:
            raw = ctrl_trim(raw)
        typed = raw.try_cast(field.dataType) if lenient else raw.cast(field.dataType)
        out.append(typed.alias(field.name))
    return df.select(*out)


def json_fields(df: DataFrame, col: str, *names: str) -> DataFrame:
    """Add the named top-level fields of the JSON text in ``col`` as string columns
    (one parse per row; a field holding an object or number keeps its JSON text)."""
    parsed = df.select("*", F.json_tuple(F.col(col), *names))
    return parsed.toDF(*df.columns, *names)


def keep_differs(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` is not ``value``; a null passes (it differs from any value)."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def cast_fields(df: DataFrame, schema: str | StructType, lenient: bool = True) -> DataFrame:
    """Cast columns to the schema's types by name (``try_cast`` when lenient)."""
    st = _schema(schema)
    cols = []
    for c in df.columns:
        f = next((x for x in st.fields if x.name == c), None)
        cols.append(F.col(c) if f is None else
                    (F.col(c).try_cast(f.dataType) if lenient else F.col(c).cast(f.dataType)).alias(c))
    return df.select(*cols)


def camel_case_keys(map_col: Column | str) -> Column:
    """Map with ``snake_case`` keys renamed to ``camelCase``."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    return F.transform_keys(m, lambda k, v: camel_case_name(k))


def with_event_time(df: DataFrame, col: str, unit: str = "ms", delay: str | None = None,
                    out: str = "event_time") -> DataFrame:
    """Event-time timestamp from epoch ``ms`` or ``s``; with ``delay`` a watermark of that disorder."""
    ts = F.timestamp_millis(col) if unit == "ms" else F.timestamp_seconds(col)
    df = df.withColumn(out, ts)
    return df.withWatermark(out, delay) if delay is not None else df


def processing_window_agg(df: DataFrame, keys: list[str], size: str, *aggs: Column,
                          clock: Column | None = None) -> DataFrame:
    """Aggregates per (window of the processing clock, *keys).

    ``clock`` defaults to ``current_timestamp()``; pass a column (for example
    a receive time) to make the result reproducible.
    """
    clock = clock if clock is not None else F.current_timestamp()
    w = F.window(clock, size)
    grouped = df.groupBy(w.alias("w"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c not in ("w", *keys)]
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *keys, *rest)


def co_map(a: DataFrame, b: DataFrame, exprs_a: list[Column], exprs_b: list[Column]) -> DataFrame:
    """Map two differently shaped inputs to one shape, each side on its own, then bag-union them."""
    return a.select(*exprs_a).unionByName(b.select(*exprs_b))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a frame unioned with itself doubles every row."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def flat_map(df: DataFrame, array_expr: Column, out: str) -> DataFrame:
    """Any number of rows per input row: one per element of ``array_expr``."""
    return df.select("*", F.explode(array_expr).alias(out))


def custom_aggregate(df: DataFrame, keys: list[str], value: str, fn: Callable[[pd.Series], float],
                     out: str, return_type: str = "double") -> DataFrame:
    """A user aggregate per key as a grouped-aggregate pandas UDF (batch only).

    Prefer built-in aggregates: they combine partially before the shuffle,
    while this one receives each group whole.
    """
    ship_package()
    return df.groupBy(*keys).agg(_grouped(fn, return_type)(F.col(value)).alias(out))


def _grouped(fn, return_type):
    @F.pandas_udf(return_type)
    def agg(s: pd.Series) -> float:
        return fn(s)
    return agg


def window_apply(df: DataFrame, keys: list[str], time: str, size_ms: int,
                 fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn(key, rows)`` over each (tumbling window, *keys); ``key`` ends with the window's
    start and end.  Each group is handed to Python whole, so keep windows small."""
    from pulsekit.operators.windows import assign_windows
    ship_package()
    w = assign_windows(df, time, size_ms)
    return w.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


def window_lists(df: DataFrame, keys: list[str], time: str, size_ms: int, cols: list[str],
                 fn: Callable[[Column, Column], Column]) -> DataFrame:
    """``fn(window, rows)`` over each (tumbling window, *keys), inside the JVM: one row per element of its array.

    ``window`` has the keys, window_start and window_end; ``rows`` are the window's distinct
    (time, *cols) in that order.  Elements stand in column ``result`` beside the window's columns.
    """
    from pulsekit.operators.windows import assign_windows
    bounds = [*keys, "window_start", "window_end"]
    found = assign_windows(df, time, size_ms).groupBy(*bounds).agg(F.array_sort(F.collect_set(F.struct(time, *cols))).alias("_rows"))
    return found.select(*bounds, F.explode(fn(F.struct(*bounds), F.col("_rows"))).alias("result"))


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with ``{name}`` placeholders bound to the given frames."""
    return spark.sql(query, **frames)


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str) -> None:
    """Register a vectorised scalar function for SQL."""
    ship_package()
    spark.udf.register(name, F.pandas_udf(fn, return_type))


def preview(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print up to ``n`` rows, each prefixed with ``label>``."""
    for r in df.take(n):
        print(f"{label}> {r}" if label else str(r))
