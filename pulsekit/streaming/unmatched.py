"""Rows of two live streams that found no partner in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.functions.text import ctrl_trim


def unmatched(left: DataFrame, right: DataFrame, key: str, wait_ms: int, disorder_ms: int = 1000) -> DataFrame:
    """``side`` ('left' or 'right') and ``row`` of every row without a partner on the other side.

    Two rows belong together when their ``key`` is equal and their ``time`` (epoch ms) differs by at
    most ``wait_ms``.  A row comes out once both streams have passed its time by ``wait_ms`` and
    ``disorder_ms``, by which rows of one stream may arrive out of order; no row is kept
    longer than that.  The columns of a row stay together in a struct of their side.
    """
    timed = lambda rows, side: rows.select(F.col(key).alias(f"{side}_key"), F.timestamp_millis("time").alias(f"{side}_ts"),
                                           F.struct(*rows.columns).alias(side)).withWatermark(f"{side}_ts", f"{disorder_ms} milliseconds")
    wait = F.expr(f"INTERVAL {wait_ms / 1000} SECONDS")
    together = ((F.col("left_key") == F.col("right_key")) & (F.col("left_ts") >= F.col("right_ts") - wait)
                & (F.col("left_ts") <= F.col("right_ts") + wait))
    return timed(left, "left").join(timed(right, "right"), together, "full_outer").where("left IS NULL OR right IS NULL").select("left", "right")


def start_unmatched_orders(items: DataFrame, orders: DataFrame, table: str, checkpoint: str, wait_ms: int = 10_000,
                           trigger: dict | None = None) -> StreamingQuery:
    """Items whose order never arrives and orders whose items never arrive, appended to ``table`` as soon as that is certain."""
    keyed = lambda rows, *cols: rows.select(ctrl_trim(F.col("order_id")).alias("key"), "order_id", "time", "money", *cols)
    alone = unmatched(keyed(items, "item_id"), keyed(orders), "key", wait_ms)
    of = lambda name: F.coalesce(F.col(f"left.{name}"), F.col(f"right.{name}")).alias(name)
    rows = alone.select(F.when(F.col("left").isNotNull(), "item").otherwise("order").alias("kind"),
                        of("order_id"), F.col("left.item_id").alias("item_id"), of("time"), of("money"))
    writer = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


UNMATCHED_ORDERS_SQL = r"""
WITH i AS (SELECT *, regexp_replace(order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k FROM order_items),
     o AS (SELECT *, regexp_replace(order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k FROM shop_orders)
SELECT 'item' AS kind, order_id, item_id, time, money FROM i
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.k = i.k AND abs(o.time - i.time) <= 10000)
UNION ALL SELECT 'order', order_id, NULL, time, money FROM o
WHERE NOT EXISTS (SELECT 1 FROM i WHERE o.k = i.k AND abs(o.time - i.time) <= 10000)"""
