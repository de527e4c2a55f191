"""Keyed tables kept as versioned Parquet snapshots.

A write merges new rows into the latest snapshot (new rows win per key) and
publishes the result as the next version; readers see the newest published
version only.  Snapshots are bucketed by key hash so the merge of a large
table rewrites bucket by bucket in parallel.  This is the file-backed form of
a key-value hash (key = hash, field) and of a document index (key = index,
doc_id); for a live store, ``write_with_client`` sends the same rows through a
client opened once per partition.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has been written to its end."""
    fs, _, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Published versions (folders ``vNNNNNNNN`` holding ``_SUCCESS``) on any Hadoop file system."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """Latest published version of the keyed table at ``path`` (None when empty)."""
    vs = versions(spark, path)
    if not vs:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v{vs[-1]:08d}")


def _without_keys(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is not in ``rows``; null keys match null keys."""
    gone = rows.select(*[F.col(k).alias(f"_gone_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_gone_{k}")) for k in keys]
    return table.join(gone, same, "left_anti")


def upsert_keyed(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                 deletes: DataFrame | None = None) -> DataFrame:
    """Merge ``df`` into the keyed table at ``path``; returns the new version as read back.

    Rows of ``df`` must be unique per key.  ``deletes`` (key columns only)
    removes keys.  Replaying the same rows yields the same table.
    """
    current = read_keyed(spark, path)
    merged = df
    if current is not None:
        kept = _without_keys(current, df, keys)
        if deletes is not None:
            kept = _without_keys(kept, deletes, keys)
        merged = kept.select(*df.columns).unionByName(df)
    vs = versions(spark, path)
    target = f"{path.rstrip('/')}/v{(vs[-1] + 1 if vs else 1):08d}"
    merged.repartition(*keys).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def write_with_client(df: DataFrame, client_factory, send) -> None:
    """Send every row through a client opened once per partition.

    ``client_factory()`` opens the client; ``send(client, rows)`` writes an
    iterator of rows; the client is closed when the partition is done.
    """
    def run(rows):
        client = client_factory()
        try:
            send(client, rows)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
    df.foreachPartition(run)


def write_hash(spark: SparkSession, rows: DataFrame, path: str, order: str | None = None) -> DataFrame:
    """HSET every (hash, field, value) into the hash store at ``path``; last write wins.

    Where ``rows`` may hold a field more than once, ``order`` names the column by which the last one counts.
    """
    if order is None:
        latest = rows.select("hash", "field", "value").dropDuplicates(["hash", "field"])
    else:
        latest = rows.groupBy("hash", "field").agg(F.max_by("value", order).alias("value"))
    return upsert_keyed(spark, latest, path, ["hash", "field"])


def write_documents(spark: SparkSession, docs: DataFrame, path: str, id_cols: list[str]) -> DataFrame:
    """Index one document per row; documents of the same id are replaced."""
    return upsert_keyed(spark, docs.dropDuplicates(id_cols), path, id_cols)
