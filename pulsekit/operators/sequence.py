"""Event-sequence matching per key in event-time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.operators.ordered import DEFAULT_WIDTH, hot_key_widths, with_previous


def match_pairs(df: DataFrame, keys: list[str], order: list[str], step: str, within: int,
                carry: list[str], width: int = DEFAULT_WIDTH, hot_rows: int | None = None,
                hot_width: int | None = None) -> DataFrame:
    """Adjacent row pairs per key (by ``order``) where both rows satisfy ``step`` and the
    second's ``order[0]`` minus the first's is below ``within``.

    ``step`` is a SQL boolean expression over the row; a row failing it between
    two matching rows breaks adjacency.  Matches overlap.  Columns ``prev_<c>``
    hold the first row's values of ``order`` and ``carry``.  With ``hot_rows``,
    keys holding more rows than that are scanned in buckets of ``hot_width``.
    """
    marked = df.withColumn("_ok", F.coalesce(F.expr(step), F.lit(False)))
    cols = list(dict.fromkeys([*order, *carry, "_ok"]))
    hot = None
    if hot_rows is not None:
        hot = hot_key_widths(marked, keys, hot_rows, hot_width or max(1, width // 60))
    pairs = with_previous(marked, keys, order, cols, prefix="prev_", width=width, hot=hot)
    t = order[0]
    hit: Column = (F.col("_ok") & F.coalesce(F.col("prev__ok"), F.lit(False))
                   & ((F.col(t) - F.col("prev_" + t)) < F.lit(within)))
    return pairs.where(hit).drop("_ok", "prev__ok")


def match_steps(df: DataFrame, keys: list[str], order: list[str], steps: list[tuple[str, int]], within: int,
                forbidden: str | None = None) -> DataFrame:
    """Rows that complete an ordered sequence of steps, less than ``within`` after it began.

    ``steps`` lists (condition, how often at least); the last step is one row.  Other rows may lie
    between, but a row where ``forbidden`` holds, or one that takes the last step, ends what was
    begun before it.  Rows are ordered by ``order``, the first of which is a whole number.

    Returns each completing row with ``first``, the value of ``order[0]`` at the earliest row of
    the first step still in time, and ``repeats``, the number of these rows.  A match reaches back
    less than ``within``, so rows are read in stretches of that length, each with the one
    before it, and a busy key spreads over many tasks.
    """
    at, last = F.col(order[0]), len(steps) - 1
    hit = lambda condition: F.coalesce(F.expr(condition), F.lit(False))
    rows = df.select("*", *(hit(condition).alias(f"_s{i}") for i, (condition, _) in enumerate(steps)),
                     (hit(forbidden) if forbidden else F.lit(False)).alias("_bad"))
    rows = rows.where(" OR ".join(["_bad", *(f"_s{i}" for i in range(last + 1))]))
    own = F.floor(at / within)
    rows = rows.withColumn("_own", own).withColumn("_stretch", F.explode(F.array(own, own + 1)))

    part = [*keys, "_stretch"]
    ends = F.sum((F.col("_bad") | F.col(f"_s{last}")).cast("int"))
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_run", F.coalesce(ends.over(before), F.lit(0)))

    # The latest moment at which the steps so far can have begun, for a run of rows that ends here.
    part.append("_run")
    earlier = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    begun = at
    for i, (_, times) in enumerate(steps[:-1]):
        step = Window.partitionBy(*part, f"_s{i}").orderBy(*order)
        rows = rows.withColumn("_begun", F.when(F.col(f"_s{i}"), F.lag(begun, times - 1).over(step)))
        rows = rows.withColumn(f"_before{i}", F.max("_begun").over(earlier))
        begun = F.col(f"_before{i}")

    in_time = Window.partitionBy(*part).orderBy(order[0]).rangeBetween(1 - within, 0)
    rows = rows.withColumn("first", F.min(F.when(F.col("_s0"), at)).over(in_time))
    rows = rows.withColumn("repeats", F.count(F.when(F.col("_s0"), at)).over(in_time))
    done = F.col(f"_s{last}") & ~F.col("_bad") & (F.col("_own") == F.col("_stretch")) & (at - begun < within)
    return rows.where(done).select(*df.columns, "first", "repeats")
