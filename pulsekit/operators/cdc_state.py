"""Versioned keyed state for change capture: newest change (largest ``seq``) wins per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.sinks.keyed import read_keyed, versions


def merge_state_version(spark: SparkSession, batch_state: DataFrame, path: str, key: str, version: int | None = None) -> DataFrame:
    """Merge a batch's deciding changes into the stored state and publish a new version.

    ``batch_state`` has one row per key with ``seq`` and ``deleted``.  A key
    keeps whichever of the stored and new rows has the larger ``seq``; an equal
    ``seq`` is the same change replayed.  With ``version`` given, the state
    below it is the base and that version is (re)written, so replaying the
    same batch yields the same table.  Returns the new version as read back.
    """
    if version is None:
        current = read_keyed(spark, path)
    else:
        older = [v for v in versions(spark, path) if v < version]
        current = spark.read.parquet(f"{path.rstrip('/')}/v{older[-1]:08d}") if older else None
    merged = batch_state
    if current is not None:
        both = current.select(*batch_state.columns).unionByName(batch_state)
        rest = [c for c in batch_state.columns if c != key]
        merged = (both.groupBy(key).agg(F.max_by(F.struct(*rest), F.col("seq")).alias("_w"))
                  .select(key, *[F.col("_w")[c].alias(c) for c in rest]))
    if version is None:
        vs = versions(spark, path)
        version = vs[-1] + 1 if vs else 1
    target = f"{path.rstrip('/')}/v{version:08d}"
    merged.repartition(key).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
