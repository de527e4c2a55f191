"""Alerts on carts left behind."""

from pulsekit.streaming.carts import COLUMNS, abandoned_carts, take_events
from pulsekit.streaming.keyed import GROUPS
from sparkcheck import rows_of_spark


def test_visits_end_by_a_pause_or_by_the_watermark():
    events = [(0, "t", 0, 1, "addCart", "a"), (5, "t", 0, 2, "addCart", "b"), (5, "t", 0, 2, "addCart", "b"), (9, "t", 0, 3, "purchase", "a"),
              (30, "t", 0, 4, "addCart", "c"), (35, "t", 0, 5, "browse", "d")]
    assert take_events(events, set(), None, 6, 10) == (events[3:], {"a", "b"}, 5, [])
    assert take_events(events[3:], {"a", "b"}, 5, 32, 10) == (events[5:], {"c"}, 30, [(9, 1)])
    assert take_events(events[5:], {"c"}, 30, 45, 10) == ([], set(), None, [(35, 1)])


def test_small_visits_share_their_state(spark, tmp_path):
    spark.range(1500).selectExpr("'d' || id AS device", "'Books' AS category", "id * 1000 + 1 AS time", "'t' AS topic", "0 AS partition", "id AS offset",
                                 "'addCart' AS event", "'p' AS product").select(*COLUMNS).write.parquet(f"{tmp_path}/in/a")
    schema = spark.read.parquet(f"{tmp_path}/in/a").schema

    def run():
        events = spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
        query = (abandoned_carts(events, 1000, "1 second").writeStream.format("parquet").option("path", f"{tmp_path}/out")
                 .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    assert run().recentProgress[0].stateOperators[0].numRowsTotal <= GROUPS
    spark.read.parquet(f"{tmp_path}/in/a").limit(1).selectExpr("'late' AS device", "category", "9000000L AS time", "topic", "partition", "offset",
                                                               "event", "product").write.parquet(f"{tmp_path}/in/b")
    run()
    assert rows_of_spark(spark.read.parquet(f"{tmp_path}/out")) == {(f"d{i}", "Books", i * 1000 + 1, 1): 1 for i in range(1500)}
