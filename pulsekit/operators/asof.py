"""As-of lookups: what a side table that changes over time said at the moment of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(rows: DataFrame, at: str, versions: DataFrame, since: str, by: str, key: str, cols: list[str],
                 stretch: int, before: bool = False) -> DataFrame:
    """Adds ``by`` and ``cols`` of the version that decides for each row; null where there is none.

    Of the versions with the row's ``key`` whose ``since`` is at most the row's ``at`` (less than it,
    with ``before``), the one with the largest ``by`` decides.  ``at`` and ``since`` are whole numbers.

    Rows and versions of a key are read together in stretches of ``stretch``; what earlier
    stretches decided is carried over, so neither a busy key nor one with many versions meets
    in one task.  Rows without a key or a moment take no part in the scan.
    """
    version = F.struct(by, *cols)
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    both = (rows.where(known).select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
            .unionByName(versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
                         .select(F.col(key).alias("_key"), F.col(since).alias("_at"), version.alias("_version")), allowMissingColumns=True)
            .withColumn("_stretch", F.floor(F.col("_at") / stretch)))
    upto = Window.partitionBy("_key", "_stretch").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1 if before else 0)
    here = both.withColumn("_found", F.max("_version").over(upto)).where(F.col("_row").isNotNull())
    earlier = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_key", "_stretch").agg(F.max("_version").alias("_last"))
               .select("_key", "_stretch", F.max("_last").over(earlier).alias("_carried")))
    found = here.join(carried, ["_key", "_stretch"]).select("_row.*", F.greatest("_found", "_carried").alias("_found"))
    none = rows.where(~known).withColumn("_found", F.lit(None).cast(found.schema["_found"].dataType))
    return found.unionByName(none).select(*rows.columns, *(F.col("_found")[c].alias(c) for c in (by, *cols)))
