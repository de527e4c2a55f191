"""Copying a table range by range while it changes, corrected by its change log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.cdc import latest_per_key
from pulsekit.sinks.keyed import is_written


@dataclass
class KeyRange:
    """Keys from ``low`` up to but not including ``high`` (null: open), read after log position ``begun`` and before ``ended``."""

    low: str | None
    high: str | None
    begun: int
    ended: int

    def holds(self, key: Column) -> Column:
        from_low = F.lit(True) if self.low is None else key >= self.low
        return from_low if self.high is None else from_low & (key < self.high)


def copy_while_changing(spark: SparkSession, read_range: Callable[[KeyRange], DataFrame], ranges: list[KeyRange], touches: DataFrame,
                        key: str, cols: list[str], root: str) -> DataFrame:
    """A feed that leads to the table's current rows: each range as it stood at its end, then all later changes.

    ``read_range`` returns the range's rows (``key``, ``cols``), each as of any moment while the range was
    read; it needs no lock.  ``touches`` (key, seq, deleted, cols) is the change log.  A change logged
    while its range was read decides over what was read, so neither an old value nor a deleted row
    survives.  Each range is written under ``root`` once it is done; a copy that starts again goes on
    with the first range that isn't.  Returns key, seq, op (READ, UPSERT or DELETE) and cols.
    """
    later = touches.where(F.lit(False))
    for place, part in enumerate(ranges):
        path = f"{root}/range={place:05d}"
        own = touches.where(part.holds(F.col(key)))
        if not is_written(spark, path):
            logged = latest_per_key(own.where((F.col("seq") > part.begun) & (F.col("seq") <= part.ended)), key)
            found = read_range(part).select(key, *cols).join(logged.select(key, F.struct("deleted", *cols).alias("logged")), key, "full_outer")
            value = lambda name: F.when(F.col("logged").isNotNull(), F.col("logged")[name]).otherwise(F.col(name)).alias(name)
            live = found.where(F.col("logged").isNull() | ~F.col("logged.deleted"))
            live.select(key, F.lit(part.ended).cast("bigint").alias("seq"), F.lit("READ").alias("op"), *map(value, cols)).write.mode("overwrite").parquet(path)
        later = later.unionByName(own.where(F.col("seq") > part.ended))
    changes = later.select(key, "seq", F.when(F.col("deleted"), "DELETE").otherwise("UPSERT").alias("op"),
                           *(F.when(~F.col("deleted"), F.col(c)).alias(c) for c in cols))
    return spark.read.parquet(*(f"{root}/range={place:05d}" for place in range(len(ranges)))).unionByName(changes)
