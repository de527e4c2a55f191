"""Per-batch versions of keyed tables written from ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.sinks.keyed import versions


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v{version:08d}"


def previous(spark: SparkSession, table: str, version: int) -> DataFrame | None:
    """The newest published version below ``version``."""
    vs = [v for v in versions(spark, table) if v < version]
    return spark.read.parquet(version_path(table, vs[-1])) if vs else None


def publish_counts(spark: SparkSession, changed: DataFrame, table: str, keys: list[str], batch_id: int) -> None:
    """Replace the rows of ``changed``'s keys in the version before ``batch_id + 1`` and publish it.

    ``changed`` is kept while it is used twice, so that a stateful batch runs once.
    """
    changed = changed.persist()
    prev = previous(spark, table, batch_id + 1)
    merged = changed
    if prev is not None:
        kept = prev.join(changed.select(*keys), [prev[k].eqNullSafe(changed[k]) for k in keys], "left_anti")
        merged = kept.select(*changed.columns).unionByName(changed)
    merged.repartition(*keys).write.mode("overwrite").parquet(version_path(table, batch_id + 1))
    changed.unpersist()
