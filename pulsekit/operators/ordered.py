"""Order-dependent per-key computations as two-level bucketed scans.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key
to one task; with a key owning a sixth of the data that task is the whole
job.  Here rows are cut into buckets of the order column (``order div
width``): the scan runs per (key, bucket) with a window function, one row per
(key, bucket) summarises each bucket with a partial/final aggregate, a window
over that small summary carries the state of earlier buckets, and the carry
is joined back on (key, bucket), which is already how the scanned rows are
partitioned.  A bucket holds at most ``width`` rows when the order column is a
unique integer (line numbers, sequence numbers).

All carries are exact: sums and counts are added, lags take the last row of the
previous non-empty bucket, maxima take the maximum of all earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 65536
_UNB = Window.unboundedPreceding


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(c).alias("_j_" + c) for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        t = left[c].eqNullSafe(r["_j_" + c])
        cond = t if cond is None else cond & t
    return left.join(r, cond, how).drop(*["_j_" + c for c in cols])


def _bucketed(df: DataFrame, order: str, width: int) -> DataFrame:
    return df.withColumn("_b", F.floor(F.col(order) / F.lit(width)))


def hot_key_widths(df: DataFrame, keys: list[str], hot_rows: int, hot_width: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows, each with ``_w`` = ``hot_width``; Spark picks the join by their size."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
            .select(*keys, F.lit(hot_width).alias("_w")))


def running_total(df: DataFrame, keys: list[str], order: str, value: str, out: str = "total",
                  width: int = DEFAULT_WIDTH, prev_out: str | None = None) -> DataFrame:
    """Sum of ``value`` over the key's rows with ``order`` up to and including this row.

    With ``prev_out``, also the previous row's total (null on the key's first
    row), equal to the total emitted on that row.  A bucket's carry is built
    from the running sums at the last rows of the earlier buckets, so totals
    and previous totals agree exactly across bucket boundaries.
    """
    b = _bucketed(df, order, width)
    w = Window.partitionBy(*keys, "_b").orderBy(order)
    local = (b.withColumn("_local", F.sum(value).over(w.rowsBetween(_UNB, Window.currentRow)))
             .withColumn("_prev_local", F.lag("_local").over(w)))
    carry = (local.groupBy(*keys, "_b").agg(F.max_by("_local", order).alias("_bt"))
             .withColumn("_seen", F.count(F.lit(1)).over(
                 Window.partitionBy(*keys).orderBy("_b").rowsBetween(_UNB, -1)))
             .withColumn("_carry", F.coalesce(F.sum("_bt").over(
                 Window.partitionBy(*keys).orderBy("_b").rowsBetween(_UNB, -1)), F.lit(0.0)))
             .drop("_bt"))
    out_df = _null_safe_join(local, carry, [*keys, "_b"]).withColumn(out, F.col("_carry") + F.col("_local"))
    if prev_out:
        prev = (F.when(F.col("_prev_local").isNotNull(), F.col("_carry") + F.col("_prev_local"))
                .when(F.col("_seen") > 0, F.col("_carry")))
        out_df = out_df.withColumn(prev_out, prev)
    return out_df.drop("_b", "_local", "_prev_local", "_carry", "_seen")


def row_index(df: DataFrame, keys: list[str], order: list[str] | str, out: str = "row_index",
              width: int = DEFAULT_WIDTH) -> DataFrame:
    """1-based position of each row within its key by ``order`` (first column buckets)."""
    order = [order] if isinstance(order, str) else order
    b = _bucketed(df, order[0], width)
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(*order)))
    carry = (b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bt"))
             .withColumn("_carry", F.coalesce(F.sum("_bt").over(
                 Window.partitionBy(*keys).orderBy("_b").rowsBetween(_UNB, -1)), F.lit(0)))
             .drop("_bt"))
    return (_null_safe_join(local, carry, [*keys, "_b"])
            .withColumn(out, (F.col("_carry") + F.col("_local")).cast("bigint"))
            .drop("_b", "_local", "_carry"))


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                  prefix: str = "prev_", width: int = DEFAULT_WIDTH, hot: DataFrame | None = None) -> DataFrame:
    """Adds ``prefix + c`` holding ``c`` of the previous row of the same key by ``order``
    (null on the key's first row).

    ``hot`` (from ``hot_key_widths``) gives busy keys a finer bucket width; a
    key's width is fixed, so its buckets still follow ``order``.
    """
    if hot is None:
        b = _bucketed(df, order[0], width)
    else:
        b = (_null_safe_join(df, hot, keys)
             .withColumn("_b", F.floor(F.col(order[0]) / F.coalesce(F.col("_w"), F.lit(width))))
             .drop("_w"))
    wl = Window.partitionBy(*keys, "_b").orderBy(*order)
    local = b
    for c in cols:
        local = local.withColumn("_l_" + c, F.lag(c).over(wl))
    local = local.withColumn("_pos", F.row_number().over(wl))
    last = (b.groupBy(*keys, "_b")
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
            .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
            .drop("_last"))
    out = _null_safe_join(local, last, [*keys, "_b"])
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_pos") == 1, F.col("_prev_last")[c])
                             .otherwise(F.col("_l_" + c)))
    return out.drop("_b", "_pos", "_prev_last", *["_l_" + c for c in cols])


def first_n(df: DataFrame, keys: list[str], order: list[str] | str, n: int) -> DataFrame:
    """The ``n`` first rows per key.  ``row_number() <= n`` is planned with a partial
    group limit before the shuffle, so each map task ships at most ``n`` rows per key."""
    order = [order] if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def average_every_n(df: DataFrame, keys: list[str], order: str, value: str, n: int = 3,
                    width: int = DEFAULT_WIDTH) -> DataFrame:
    """Mean of each consecutive group of ``n`` rows per key; a partial last group gives nothing.

    Columns: *keys, group_no, last_<order>, avg.
    """
    idx = row_index(df, keys, order, "_idx", width)
    return (idx.withColumn("group_no", F.floor((F.col("_idx") - 1) / n) + 1)
            .groupBy(*keys, "group_no")
            .agg(F.count(F.lit(1)).alias("_n"), F.max(order).alias("last_" + order),
                 F.sum(value).alias("_s"))
            .where(F.col("_n") == n)
            .select(*keys, F.col("group_no").cast("bigint").alias("group_no"), "last_" + order,
                    (F.col("_s") / F.lit(n)).alias("avg")))


def changelog(df: DataFrame, keys: list[str], order: str, total: str, value_out: str,
              prev_total: str | None = None) -> DataFrame:
    """Retract/add rows from running totals: a key's first row adds; a changed total
    retracts the previous total (step 0) and adds the new one (step 1).

    ``prev_total`` names a column already holding the previous row's total
    (from ``running_total(prev_out=...)``); otherwise it is looked up.
    """
    if prev_total:
        prev, p = df, F.col(prev_total)
    else:
        prev = with_previous(df, keys, [order], [total], prefix="_p_")
        p = F.col("_p_" + total)
    first = p.isNull()
    changed = p.isNotNull() & (p != F.col(total))
    rows = F.when(first, F.array(F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"),
                                          F.col(total).alias("v"))))
    rows = rows.when(changed, F.array(
        F.struct(F.lit(0).alias("step"), F.lit(False).alias("is_add"), p.alias("v")),
        F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"), F.col(total).alias("v"))))
    return (prev.withColumn("_e", F.explode(rows))
            .select(order, F.col("_e.step").alias("step"), F.col("_e.is_add").alias("is_add"), *keys,
                    F.col("_e.v").alias(value_out)))


def order_cuts(df: DataFrame, col: str, slices: int) -> list[float]:
    """Approximate ``slices``-quantile cut points of ``col`` (numeric or timestamp)."""
    key = F.unix_micros(F.col(col)) if dict(df.dtypes)[col] == "timestamp" else F.col(col)
    probe = df.select(key.cast("double").alias("_k"))
    return sorted(set(probe.approxQuantile("_k", [i / slices for i in range(1, slices)], 0.001))) if slices > 1 else []


def _slice_by(df: DataFrame, col: str, cuts: list[float], out: str) -> DataFrame:
    """``out`` = number of cut points at or below ``col`` (binary search in the JVM)."""
    from pyspark.ml.feature import Bucketizer
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    b = Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep")
    return b.transform(df).withColumn(out, F.col(out).cast("int"))


def max_before(df: DataFrame, order: list[str], value: str, out: str, slices: int | None = None,
               record_key: list[str] | None = None, cuts: list[float] | None = None) -> DataFrame:
    """Largest ``value`` among rows strictly earlier by ``order`` (null for the first row).

    A global prefix maximum without a single-partition window over the data
    (``cuts`` may be given, from ``order_cuts`` over any frame with the same
    leading column -- the raw records, say, to skip parsing):

    1. cut the order into ``slices`` ranges at approximate quantiles of the
       leading order column (a busy second is cut too); a row's slice is the
       number of cut points at or below it (a binary search), a pure function
       of the row;
    2. a window per slice gives the maximum of the earlier rows of the slice;
    3. one row per slice feeds a prefix over slices -- at most ``slices`` rows,
       broadcast back; copies don't change a maximum, so it takes the rows as they come.

    With ``record_key``, rows sharing it must be identical copies: copies are
    collapsed by a partial/final aggregate (so a record delivered very many
    times shrinks inside each map task), the scan runs over one row per
    record, and each record is re-emitted as often as it was delivered.
    Rows tied on ``order`` see each other; only identical copies may tie.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lead = order[0]
    base = df
    if record_key:
        base = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    key = F.col(lead).cast("double") if dict(base.dtypes)[lead] != "timestamp" else F.unix_micros(F.col(lead)).cast("double")
    cuts = order_cuts(base, lead, n) if cuts is None else cuts
    local = _slice_by(base.withColumn("_k", key), "_k", cuts, "_b").drop("_k")
    local = local.withColumn("_lm", F.max(value).over(
        Window.partitionBy("_b").orderBy(*order).rowsBetween(_UNB, -1)))
    carry = (_slice_by(df.select(value, key.alias("_k")), "_k", cuts, "_b").groupBy("_b").agg(F.max(value).alias("_bm"))
             .withColumn("_cm", F.max("_bm").over(Window.orderBy("_b").rowsBetween(_UNB, -1)))
             .drop("_bm"))
    scanned = (local.join(F.broadcast(carry), "_b", "left")
               .withColumn(out, F.greatest(F.col("_lm"), F.col("_cm")))
               .drop("_b", "_lm", "_cm"))
    if not record_key:
        return scanned
    return (scanned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_copy", "_copies"))
