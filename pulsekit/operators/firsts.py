"""First occurrence of an id within a scope, in arrival order.

The first arrival key per (scope, id) is found with a partial/final aggregate,
so a device that owns a large share of the rows is reduced inside each map
task.  The key is joined back on (scope, id, arrival key): the join key holds
the record position, so a hot device spreads over many shuffle partitions.
Redelivered copies share their arrival key; among the copies of a first record
exactly one is flagged, by counting them and re-emitting the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_first_seen(df: DataFrame, scope: list[str], id_col: str, order: list[str], out_col: str) -> DataFrame:
    """Set ``out_col`` to 1 on the first row per (scope, id) by ``order``; other
    rows keep their input ``out_col`` (0 when the column is new).  Null scope
    or id values are values of their own.

    Rows that tie on ``order`` must be identical copies.
    """
    if out_col not in df.columns:
        df = df.withColumn(out_col, F.lit(0))
    flag_col = out_col
    keys = [*scope, id_col]
    firsts = (df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
              .select(*[F.col(k).alias("_f_" + k) for k in keys],
                      *[F.col("_first")[c].alias("_f_" + c) for c in order], F.lit(True).alias("_hit")))
    cond = None
    for c in [*keys, *order]:
        term = df[c].eqNullSafe(firsts["_f_" + c])
        cond = term if cond is None else cond & term
    joined = (df.join(firsts, cond, "left")
              .withColumn("_is_first", F.coalesce(F.col("_hit"), F.lit(False)))
              .drop("_hit", *[f"_f_{c}" for c in [*keys, *order]]))
    cols = df.columns
    rest = joined.where(~F.col("_is_first")).select(*cols).withColumn(out_col, F.col(flag_col))
    first_rows = (joined.where(F.col("_is_first")).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
                  .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_c"))))
                  .withColumn(out_col, F.when(F.col("_i") == 1, F.lit(1)).otherwise(F.col(flag_col)))
                  .drop("_c", "_i"))
    return rest.unionByName(first_rows)


def bloom_parameters(capacity: int, fpp: float) -> tuple[int, int]:
    """(bits, hash count) of a Bloom filter holding ``capacity`` items at rate ``fpp``."""
    import math
    bits = max(8, int(math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2))))
    hashes = max(1, int(round(bits / capacity * math.log(2))))
    return bits, hashes


def flag_first_seen_approx(df: DataFrame, scope: list[str], id_col: str, order: list[str], out_col: str,
                           capacity: int = 1_000_000, fpp: float = 0.03, buckets: int = 16) -> DataFrame:
    """Like ``flag_first_seen`` but with bounded membership state per scope.

    Each scope's ids are spread over ``buckets`` hash buckets, each holding a
    Bloom filter sized for ``capacity / buckets`` ids.  Only the first row of
    each (scope, id) is tested, in arrival order within its bucket: it gets 1
    when the filter has not seen the id, else keeps its flag (a false
    positive).  Repeat rows always keep their flag.  The filters are built by
    a grouped-map function over (scope, bucket); the groups hold distinct ids
    only, so a hot id costs one row.
    """
    import numpy as np
    import pandas as pd

    from pulsekit.session import ship_package
    if out_col not in df.columns:
        df = df.withColumn(out_col, F.lit(0))
    flag_col = out_col
    ship_package()
    bits, hashes = bloom_parameters(max(1, capacity // buckets), fpp)
    keys = [*scope, id_col]
    firsts = (df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
              .select(*keys, *[F.col("_first")[c].alias(c) for c in order],
                      F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).alias("_bucket"),
                      F.xxhash64(F.lit("a"), F.col(id_col)).alias("_h1"),
                      F.xxhash64(F.lit("b"), F.col(id_col)).alias("_h2")))
    out_schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in firsts.schema.fields
                            if f.name in keys + order] + ["_unseen boolean"])

    def mark_unseen(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        filt = np.zeros(bits, dtype=bool)
        h1 = pdf["_h1"].to_numpy(dtype=np.int64).astype(np.uint64)
        h2 = pdf["_h2"].to_numpy(dtype=np.int64).astype(np.uint64) | np.uint64(1)
        steps = np.arange(hashes, dtype=np.uint64)
        unseen = np.empty(len(pdf), dtype=bool)
        for i in range(len(pdf)):
            pos = ((h1[i] + steps * h2[i]) % np.uint64(bits)).astype(np.int64)
            unseen[i] = not filt[pos].all()
            filt[pos] = True
        out = pdf[[*keys, *order]].copy()
        out["_unseen"] = unseen
        return out

    marked = firsts.groupBy(*scope, "_bucket").applyInPandas(mark_unseen, out_schema)
    joined = (df.join(marked.select(*[F.col(c).alias("_f_" + c) for c in [*keys, *order]], "_unseen"),
                      [df[c].eqNullSafe(F.col("_f_" + c)) for c in [*keys, *order]], "left")
              .drop(*["_f_" + c for c in [*keys, *order]]))
    cols = df.columns
    rest = joined.where(F.col("_unseen").isNull()).select(*cols).withColumn(out_col, F.col(flag_col))
    first_rows = (joined.where(F.col("_unseen").isNotNull()).groupBy(*cols, "_unseen")
                  .agg(F.count(F.lit(1)).alias("_c"))
                  .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_c"))))
                  .withColumn(out_col, F.when((F.col("_i") == 1) & F.col("_unseen"), F.lit(1))
                              .otherwise(F.col(flag_col)))
                  .drop("_c", "_i", "_unseen"))
    return rest.unionByName(first_rows)
