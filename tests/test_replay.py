"""Replaying a write leaves the target unchanged."""

from pyspark.sql import functions as F


def test_landing_twice(spark, tmp_path):
    from pulsekit.sinks.landing import land_once
    rows = spark.createDataFrame([("a_0_1", "x", "20260302"), ("a_0_2", "y", "20260303")], "id string, v string, day string")
    path = str(tmp_path / "land")
    first = sorted(tuple(r) for r in land_once(spark, rows, path, "id", "day").collect())
    again = sorted(tuple(r) for r in land_once(spark, rows, path, "id", "day").collect())
    more = spark.createDataFrame([("a_0_2", "y", "20260303"), ("a_0_3", "z", "20260303")], "id string, v string, day string")
    grown = sorted(tuple(r) for r in land_once(spark, more, path, "id", "day").collect())
    assert first == again == [("a_0_1", "x", "20260302"), ("a_0_2", "y", "20260303")]
    assert grown == first + [("a_0_3", "z", "20260303")]


def test_state_version_replay(spark, tmp_path):
    from pulsekit.operators.cdc_state import merge_state_version
    schema = "id string, seq long, deleted boolean, name string"
    path = str(tmp_path / "state")
    b0 = spark.createDataFrame([("1", 1, False, "a"), ("2", 2, False, "b")], schema)
    b1 = spark.createDataFrame([("2", 5, True, None), ("1", 0, False, "old")], schema)
    merge_state_version(spark, b0, path, "id", version=1)
    once = sorted(tuple(r) for r in merge_state_version(spark, b1, path, "id", version=2).collect())
    twice = sorted(tuple(r) for r in merge_state_version(spark, b1, path, "id", version=2).collect())
    assert once == twice == [("1", 1, False, "a"), ("2", 5, True, None)]
    late = spark.createDataFrame([("2", 3, False, "revived?")], schema)
    after = sorted(tuple(r) for r in merge_state_version(spark, late, path, "id", version=3).collect())
    assert ("2", 5, True, None) in after


def test_flagging_reads_each_row_of_a_batch_once(spark, tmp_path):
    from pulsekit.streaming.ordered import start_first_seen
    from pulsekit.streaming.sources import file_stream
    schema = "id string, device string, device_type string, nu int, seq bigint"
    rows = [("a", "d1", "t", 0, 1), ("b", "d2", "t", 0, 2), ("c", "d1", "t", 0, 3)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in"))
    reads = spark.sparkContext.accumulator(0)

    def count(value):
        reads.add(1)
        return value

    events = file_stream(spark, str(tmp_path / "in"), schema).withColumn("id", F.udf(count, "string", useArrow=False)("id"))
    start_first_seen(events, ["device_type"], "device", ["seq"], "nu", str(tmp_path / "out"), str(tmp_path / "cp")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out" / "rows")).select("id", "nu").collect()
    assert sorted(map(tuple, got)) == [("a", 1), ("b", 1), ("c", 0)]
    assert reads.value == len(rows)
