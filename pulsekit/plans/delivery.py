"""Results delivered into live stores."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.plans import app_events, traffic
from pulsekit.sinks.live import deliver


def deliver_reports(spark: SparkSession, base_dir: str, open_hashes: Callable[[], Any], open_documents: Callable[[], Any], **options) -> None:
    """Startup counts and traffic totals as hash fields, top products as documents."""
    entry = lambda rows, name, key, value: rows.select(F.col(name).alias("name"), F.col(key).alias("id"), F.col(value).alias("value"))
    fields: DataFrame = app_events.startup_counts_hash_rows(spark, base_dir).unionByName(traffic.traffic_hash_rows(spark, base_dir))
    deliver(entry(fields, "hash", "field", "value"), open_hashes, **options)
    documents = app_events.top_products_documents_rows(app_events.window_top_products(spark, base_dir))
    deliver(entry(documents, "index", "doc_id", "data"), open_documents, **options)


DELIVERED_REPORTS_SQL = f"""
SELECT 'hash' AS store, hash AS name, field AS id, value FROM ({app_events.STARTUP_COUNTS_TO_HASH_SQL})
UNION ALL SELECT 'hash', hash, field, value FROM ({traffic.TRAFFIC_HASH_EXPORT_SQL})
UNION ALL SELECT 'document', "index", doc_id, data FROM ({app_events.TOP_PRODUCTS_TO_DOCUMENTS_SQL})"""
