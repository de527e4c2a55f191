"""The smaller pieces of the public surface: metrics, processing-time windows,
SQL over frames, sources and stream sinks."""

from pyspark.sql import functions as F

from sparkcheck import data_dir


def test_line_counter_metric(spark):
    from pulsekit.plans.text import text_line_counter
    df = text_line_counter(spark, data_dir("sf0.001"))
    n = df.count()
    assert df.observation.get["lines"] == n == 120


def test_processing_window_with_clock(spark):
    from pulsekit.operators.general import processing_window_agg
    rows = [("a", 1, "2026-03-02 00:00:01"), ("a", 2, "2026-03-02 00:00:04"), ("b", 5, "2026-03-02 00:00:06")]
    df = spark.createDataFrame(rows, "k string, v long, t string").withColumn("t", F.to_timestamp("t"))
    got = processing_window_agg(df, ["k"], "5 seconds", F.sum("v").alias("v"), clock=F.col("t")).collect()
    assert sorted((r.k, r.v) for r in got) == [("a", 3), ("b", 5)]


def test_sql_over_frames(spark):
    from pulsekit.operators.general import sql_over
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0)], "domain string, traffic double")
    got = sql_over(spark, "SELECT domain, sum(traffic) AS t FROM {tr} GROUP BY domain", tr=df).collect()
    assert [(r.domain, r.t) for r in got] == [("x", 3.0)]


def test_number_sequence_and_rows(spark):
    from pulsekit.sources.files import from_rows, number_sequence
    assert [r.value for r in number_sequence(spark, 1, 10, 3).collect()] == list(range(1, 11))
    assert from_rows(spark, [(1, "a")], "id int, name string").count() == 1


def test_recursive_lines(spark, tmp_path):
    from pulsekit.sources.files import read_lines_recursive
    root = tmp_path / "root"
    (root / "a" / "b").mkdir(parents=True)
    (root / "top.txt").write_text("1\n2\n")
    (root / "a" / "x.txt").write_text("3\n4\n5\n")
    (root / "a" / "b" / "y.txt").write_text("6\n\n")
    got = sorted((r.path, r.line) for r in read_lines_recursive(spark, str(root)).collect())
    assert got == [("a/b/y.txt", ""), ("a/b/y.txt", "6"), ("a/x.txt", "3"), ("a/x.txt", "4"), ("a/x.txt", "5"),
                   ("top.txt", "1"), ("top.txt", "2")]


def test_blacklist_fail_mode(spark):
    import pytest
    from pulsekit.plans.text import blacklist_guard
    with pytest.raises(Exception, match="rejected row"):
        blacklist_guard(spark, data_dir("sf0.001"), mode="fail").collect()


def test_json_fields(spark):
    from pulsekit.operators.general import json_fields
    df = spark.createDataFrame([('{"a":"x","b":2,"c":{"d":1}}',), ("oops",)], "v string")
    got = [tuple(r) for r in json_fields(df, "v", "a", "b", "c").collect()]
    assert got == [('{"a":"x","b":2,"c":{"d":1}}', "x", "2", '{"d":1}'), ("oops", None, None, None)]


def test_scale_conf():
    from pulsekit.session import scale_conf
    big = scale_conf(100 << 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_conf(10 << 20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
