"""Order and order-item jobs: windowed join and co-group, lookup enrichment,
tumbling SKU totals, SKU window documents and a uniform activity feed.

Input: ``shop_orders`` and ``order_items`` (epoch-ms times).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.text import ctrl_trim
from pulsekit.functions.timefmt import window_label
from pulsekit.operators.joins import lookup_join, window_cogroup, window_join
from pulsekit.operators.windows import tumbling_agg
from pulsekit.plans.outputs import reliable_checkpoint
from pulsekit.session import apply_conf, work_dir
from pulsekit.sinks.keyed import write_documents
from pulsekit.sources.tables import read_table

JOIN_WINDOW_MS = 5000


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_conf(spark)
    return read_table(spark, base_dir, "shop_orders")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_conf(spark)
    return read_table(spark, base_dir, "order_items")


def order_item_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items left-joined to orders of the same order id in the same 5-second window."""
    joined = window_join(_items(spark, base_dir), _orders(spark, base_dir), "order_id", "time", "time", JOIN_WINDOW_MS)
    return joined.select("item_id", "order_id", "window_start", F.col("time").alias("item_time"), "sku", "amount",
                         F.col("money").alias("item_money"), F.col("r_time").alias("order_time"),
                         F.col("r_money").alias("order_money"))


ORDER_ITEM_WINDOW_JOIN_SQL = """
SELECT i.item_id, i.order_id, i.time - (i.time % 5000 + 5000) % 5000 AS window_start, i.time AS item_time, i.sku,
       i.amount, i.money AS item_money, o.time AS order_time, o.money AS order_money
FROM order_items i LEFT JOIN shop_orders o
  ON i.order_id = o.order_id
 AND i.time - (i.time % 5000 + 5000) % 5000 = o.time - (o.time % 5000 + 5000) % 5000"""


def order_item_window_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (order id, 5-second window): sorted item ids and sorted order times."""
    return window_cogroup(_items(spark, base_dir), _orders(spark, base_dir), "order_id", "time", "time",
                          JOIN_WINDOW_MS, "item_id", "time", "item_ids", "order_times")


ORDER_ITEM_WINDOW_COGROUP_SQL = """
WITH t AS (
  SELECT order_id, time - (time % 5000 + 5000) % 5000 AS window_start, item_id AS l, NULL::BIGINT AS r
  FROM order_items WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, time - (time % 5000 + 5000) % 5000, NULL::BIGINT, time FROM shop_orders WHERE order_id IS NOT NULL)
SELECT order_id, window_start,
       list_sort(coalesce(list(l) FILTER (WHERE l IS NOT NULL), []::BIGINT[])) AS item_ids,
       list_sort(coalesce(list(r) FILTER (WHERE r IS NOT NULL), []::BIGINT[])) AS order_times
FROM t GROUP BY 1, 2"""


def order_lookup_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item with its order's time and money, matched on order id regardless of time."""
    orders = _orders(spark, base_dir).select("order_id", "time", "money")
    items = _items(spark, base_dir).select("item_id", "order_id", "sku", "money")
    return lookup_join(items, orders, "order_id").select(
        "item_id", "order_id", "sku", "money", F.col("r_time").alias("order_time"),
        F.col("r_money").alias("order_money"))


ORDER_LOOKUP_ENRICH_SQL = """
SELECT i.item_id, i.order_id, i.sku, i.money, o.time AS order_time, o.money AS order_money
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id"""


def sku_money_tumble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item money per SKU in 10-second tumbling windows (UTC timestamp bounds)."""
    items = _items(spark, base_dir).select(F.timestamp_millis("time").alias("ts"), "sku", "money")
    return (items.groupBy(F.window("ts", "10 seconds").alias("w"), "sku").agg(F.sum("money").alias("money"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sku", "money"))


SKU_MONEY_TUMBLE_SQL = """
SELECT make_timestamp((time - (time % 10000 + 10000) % 10000) * 1000) AS window_start,
       make_timestamp((time - (time % 10000 + 10000) % 10000 + 10000) * 1000) AS window_end, sku, sum(money) AS money
FROM order_items GROUP BY 1, 2, 3"""


def sku_window_documents_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    sums = tumbling_agg(_items(spark, base_dir).select("time", "sku", "amount"), ["sku"], "time", 5000,
                        F.sum("amount").alias("_sum"))
    total = F.round("_sum", 3).cast("decimal(38,3)").cast("string")
    label = window_label(F.timestamp_millis("window_start"), F.timestamp_millis("window_end"), F.col("sku"), total)
    return sums.select(F.concat_ws("_", "sku", F.col("window_start").cast("string")).alias("doc_id"),
                       "window_start", "sku", total.alias("total"), label.alias("label"))


def sku_window_documents(spark: SparkSession, base_dir: str, index_path: str | None = None) -> DataFrame:
    """Quantity per SKU in 5-second windows, published as labelled documents (id sku_start)."""
    index_path = index_path or f"{work_dir(spark, 'sku_window_documents')}/index"
    return write_documents(spark, sku_window_documents_rows(spark, base_dir), index_path, ["doc_id"])


SKU_WINDOW_DOCUMENTS_SQL = """
WITH s AS (SELECT time - (time % 5000 + 5000) % 5000 AS ws, sku, sum(amount) AS a FROM order_items GROUP BY 1, 2),
f AS (SELECT ws, sku, CAST(CAST(round(a, 3) AS DECIMAL(38, 3)) AS VARCHAR) AS total FROM s)
SELECT sku || '_' || CAST(ws AS VARCHAR) AS doc_id, ws AS window_start, sku, total,
       '[' || strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S') || '==>' ||
       strftime(make_timestamp((ws + 5000) * 1000), '%Y-%m-%d %H:%M:%S') || '],' || sku || '==>' || total AS label
FROM f"""


def order_activity_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and items mapped to uniform activity records, each side on its own."""
    orders = _orders(spark, base_dir).select(
        F.lit("order").alias("kind"), "order_id", "time", "money",
        F.lit(None).cast("bigint").alias("item_id"), F.lit(None).cast("string").alias("sku"))
    items = _items(spark, base_dir).select(
        F.lit("item").alias("kind"), "order_id", "time", "money", F.col("item_id").cast("bigint"), "sku")
    return orders.unionByName(items)


ORDER_ACTIVITY_FEED_SQL = """
SELECT 'order' AS kind, order_id, time, money, NULL::BIGINT AS item_id, NULL::VARCHAR AS sku FROM shop_orders
UNION ALL SELECT 'item', order_id, time, money, item_id, sku FROM order_items"""


def sku_pairs_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of SKUs found in one order, with the orders of each and the lift over chance.

    An order's SKUs meet in an ordinary join on its id, which Spark splits where one id is very
    common; pairs are counted within each task before they are shuffled.
    """
    items = _items(spark, base_dir).select(ctrl_trim("order_id").alias("order_id"), ctrl_trim("sku").alias("sku"))
    baskets = reliable_checkpoint(spark, items.where("order_id <> '' AND sku IS NOT NULL").distinct())
    pairs = baskets.withColumnRenamed("sku", "sku_a").join(baskets.withColumnRenamed("sku", "sku_b"), "order_id").where("sku_a < sku_b")
    pairs = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    sold = baskets.groupBy("sku").agg(F.count("*").alias("n"))
    pairs = pairs.join(sold.toDF("sku_a", "orders_a"), "sku_a").join(sold.toDF("sku_b", "orders_b"), "sku_b")
    everything = baskets.agg(F.countDistinct("order_id").cast("double")).scalar()
    lift = F.col("orders") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


SKU_PAIRS_BOUGHT_TOGETHER_SQL = r"""
WITH b AS (
  SELECT DISTINCT regexp_replace(order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS o, regexp_replace(sku, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sku
  FROM order_items WHERE sku IS NOT NULL AND regexp_replace(order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''),
s AS (SELECT sku, count(*) AS n FROM b GROUP BY sku)
SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders, any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM b)::DOUBLE / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.sku < y.sku JOIN s sa ON sa.sku = x.sku JOIN s sb ON sb.sku = y.sku
GROUP BY x.sku, y.sku"""
