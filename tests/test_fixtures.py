"""Small hand-built cases for the operators, including odd rows."""

import pytest
from pyspark.sql import functions as F

from pulsekit.functions.net import ipv4_to_number
from pulsekit.functions.text import camel_case_name, ctrl_trim, java_split
from pulsekit.operators.cdc import binlog_row_json, cdc_normalize, key_touches, latest_per_key, live_rows
from pulsekit.operators.firsts import flag_first_seen
from pulsekit.operators.joins import window_join
from pulsekit.operators.ordered import average_every_n, changelog, first_n, row_index, running_total, with_previous
from pulsekit.operators.parse import parse_app_events, parse_traffic_lines
from pulsekit.operators.sequence import match_pairs
from pulsekit.operators.tokens import word_count
from pulsekit.operators.windows import top_n, tumbling_agg


def test_java_split(spark):
    df = spark.createDataFrame([("A,,a,,",), ("",), (",,,",), ("x",), (None,)], "v string")
    got = [r[0] for r in df.select(java_split("v", ",")).collect()]
    assert got == [["A", "", "a"], [""], [], ["x"], None]


def test_ctrl_trim_keeps_nbsp(spark):
    df = spark.createDataFrame([("\t a \x01",), (" b ",)], "v string")
    assert [r[0] for r in df.select(ctrl_trim("v")).collect()] == ["a", " b "]


def test_ipv4_numbers(spark):
    rows = [("1.2.3.4",), ("255.255.255.255",), ("256.1.1.1",), ("1.2.3",), ("",), (None,), ("::1",),
            ("unknown",), (" 1.2.3.4",)]
    df = spark.createDataFrame(rows, "ip string")
    got = [r[0] for r in df.select(ipv4_to_number("ip")).collect()]
    assert got == [16909060, 4294967295, None, None, None, None, None, None, None]


def test_camel_case(spark):
    df = spark.createDataFrame([("user_id",), ("PAY_TIME",), ("addr_line_2",), ("name",)], "n string")
    assert [r[0] for r in df.select(camel_case_name("n")).collect()] == ["userId", "payTime", "addrLine2", "name"]


def test_word_counts_comma_lines(spark):
    df = spark.createDataFrame([("Oak, elm ,OAK",), ("ash",), ("elm,oak,ash,yew",)], "value string")
    assert {r.word: r["count"] for r in word_count(df, lower=True, trim=True).collect()} == {"oak": 3, "elm": 2, "ash": 2, "yew": 1}


def test_parse_app_events_junk(spark):
    # Made-up message values: a truncated object, an empty value, an empty object, a quoted flag.
    rows = [("t", 0, 1, "{oops"), ("t", 0, 2, ""), ("t", 0, 3, "{}"), ("t", 0, 4, None),
            ("t", 0, 5, '{"nu":"1","time":5,"product":{"name":"x"},"Os":"bad"}')]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    got = sorted(parse_app_events(df).collect(), key=lambda r: r.id)
    assert [r.id for r in got] == ["t_0_3", "t_0_5"]
    assert (got[0].nu, got[0].nu2, got[0].time, got[0].os) == (0, 0, 0, None)
    assert (got[1].nu, got[1].time, got[1].product, got[1].category, got[1].os) == (1, 5, "x", None, None)


def test_parse_traffic_lines(spark):
    rows = [(1, "time,domain,traffic"), (2, " 202512120010 , x , 2000 "), (3, ""), (4, "1,a"),
            (5, "1,a,-5.5,extra"), (6, "1,a,5."), (7, "1,A,abc"), (8, "-3,b,7")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = {r.line_no: (r.time, r.domain, r.traffic) for r in parse_traffic_lines(df, keep=["line_no"]).collect()}
    assert got == {2: (202512120010, "x", 2000.0), 5: (1, "a", -5.5), 8: (-3, "b", 7.0)}


TRAFFIC = [(10, "cdn", 8.0), (20, "img", 0.5), (30, "cdn", 1.25), (40, "cdn", 2.0), (50, "web", 64.0), (60, "img", 4.0)]


@pytest.mark.parametrize("width", [7, 25, 65536])
def test_running_total_and_changelog(spark, width):
    df = spark.createDataFrame(TRAFFIC, "line_no long, domain string, traffic double")
    rt = running_total(df, ["domain"], "line_no", "traffic", "total", width=width)
    assert [r.total for r in rt.orderBy("line_no").collect()] == [8, 0.5, 9.25, 11.25, 64, 4.5]
    ch = changelog(rt, ["domain"], "line_no", "total", "traffic")
    got = [(r.is_add, r.traffic) for r in ch.where("domain <> 'web'").orderBy("domain", "line_no", "step").collect()]
    assert got == [(True, 8), (False, 8), (True, 9.25), (False, 9.25), (True, 11.25), (True, 0.5), (False, 0.5), (True, 4.5)]


@pytest.mark.parametrize("width", [4, 11, 1000])
def test_average_every_three(spark, width):
    rows = [("n", float(i * i), i) for i in range(8)] + [("m", 1.5, 20), ("m", -1.5, 31)]
    df = spark.createDataFrame(rows, "k string, v double, seq long")
    got = sorted((r.k, r.group_no, r.avg) for r in average_every_n(df, ["k"], "seq", "v", 3, width=width).collect())
    assert got == [("n", 1, pytest.approx(5 / 3)), ("n", 2, pytest.approx(50 / 3))]


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_row_index_and_previous_across_buckets(spark, width):
    rows = [(k, i) for k in ("a", "b", None) for i in range(0, 20, 3)]
    df = spark.createDataFrame(rows, "k string, o long")
    idx = row_index(df, ["k"], "o", "i", width=width)
    for r in idx.collect():
        assert r.i == r.o // 3 + 1
    prev = with_previous(df, ["k"], ["o"], ["o"], width=width)
    for r in prev.collect():
        assert r.prev_o == (None if r.o == 0 else r.o - 3)


def test_first_n(spark):
    df = spark.range(12).selectExpr("id % 5 AS k", "100 - id AS o")
    got = sorted((r.k, r.o) for r in first_n(df, ["k"], "o", 2).collect())
    assert got == [(0, 90), (0, 95), (1, 89), (1, 94), (2, 93), (2, 98), (3, 92), (3, 97), (4, 91), (4, 96)]


@pytest.mark.parametrize("within,expected", [(2, [(7, 8)]), (6, [(0, 5), (7, 8)]), (20, [(0, 5), (7, 8), (8, 22)])])
def test_match_pairs(spark, within, expected):
    rows = [("kim", "failure", t, t) for t in (0, 5, 7, 8, 22)] + [("kim", "success", 6, 6), ("lee", "failure", 8, 9)]
    df = spark.createDataFrame(rows, "user_id string, result string, time long, seq long")
    got = match_pairs(df, ["user_id"], ["time", "seq"], "result = 'failure'", within, carry=[], width=3)
    assert sorted((r.prev_time, r.time) for r in got.collect()) == expected


def test_match_pairs_needs_adjacency(spark):
    rows = [("u", "failure", 1, 1), ("u", "success", 2, 2), ("u", "failure", 3, 3), ("u", " failure", 4, 4),
            ("u", "failure", 4, 5), ("u", "failure", 4, 6)]
    df = spark.createDataFrame(rows, "user_id string, result string, time long, seq long")
    got = match_pairs(df, ["user_id"], ["time", "seq"], "result = 'failure'", 3, carry=[])
    assert sorted((r.prev_seq, r.seq) for r in got.collect()) == [(5, 6)]


def test_top_n_ties(spark):
    rows = [(1, "d", 5), (1, "c", 2), (1, "b", 2), (1, "a", 2)]
    df = spark.createDataFrame(rows, "w long, item string, count long")
    assert [r.item for r in top_n(df, ["w"], "item", 3).orderBy("rank").collect()] == ["d", "a", "b"]


def test_tumbling_sum(spark):
    df = spark.range(0, 50).selectExpr("id * 700 AS time", "if(id % 7 = 0, 'rare', 'often') AS user", "0.5D AS money")
    got = {(r.window_start, r.user): r.money for r in tumbling_agg(df, ["user"], "time", 14000, F.sum("money").alias("money")).collect()}
    assert got == {(0, "rare"): 1.5, (0, "often"): 8.5, (14000, "rare"): 1.5, (14000, "often"): 8.5, (28000, "rare"): 1.0, (28000, "often"): 4.0}


def test_window_join(spark):
    items = spark.createDataFrame([("a", 1000), ("b", 4999), (None, 10)], "order_id string, time long")
    orders = spark.createDataFrame([("a", 2000), ("b", 5000), ("c", 1000), (None, 10)], "order_id string, time long")
    got = sorted((r.order_id, r.r_time) for r in window_join(items, orders, "order_id", "time", "time", 5000).collect()
                 if r.order_id)
    assert got == [("a", 2000), ("b", None)]


def test_flag_first_seen(spark):
    rows = [("t1", "d1", 0, 1), ("t1", "d1", 0, 2), ("t1", "d1", 1, 3), ("t2", "d1", 0, 4), (None, None, 0, 5),
            (None, None, 0, 6)]
    df = spark.createDataFrame(rows, "type string, device string, nu int, o long")
    got = sorted((r.o, r.nu) for r in flag_first_seen(df, ["type"], "device", ["o"], "nu").collect())
    assert got == [(1, 1), (2, 0), (3, 1), (4, 1), (5, 1), (6, 0)]
    new = sorted((r.o, r.nu2) for r in flag_first_seen(df, ["type"], "device", ["o"], "nu2").collect())
    assert new == [(1, 1), (2, 0), (3, 0), (4, 1), (5, 1), (6, 0)]


def test_flag_first_seen_copies(spark):
    # Two identical copies of the first record: exactly one is flagged.
    rows = [("t", "d", 0, 1), ("t", "d", 0, 1), ("t", "d", 0, 2)]
    df = spark.createDataFrame(rows, "type string, device string, nu int, o long")
    got = sorted((r.o, r.nu) for r in flag_first_seen(df, ["type"], "device", ["o"], "nu").collect())
    assert got == [(1, 0), (1, 1), (2, 0)]


def _envelope(op, before, after):
    import json
    return json.dumps({"before": before, "after": after, "source": {"db": "pk_cdc", "table": "user"}, "op": op})


def test_cdc_state(spark):
    rows = [(1, _envelope("r", None, {"id": "1", "name": "a", "address": None})),
            (2, _envelope("c", None, {"id": "2", "name": "b"})),
            (3, _envelope("u", {"id": "1", "name": "a"}, {"id": "1", "name": "c"})),
            (4, _envelope("d", {"id": "2", "name": "b"}, None)),
            (5, None),
            (6, _envelope("u", {"id": "1", "name": "c"}, {"id": "9", "name": "c"})),
            (7, _envelope("c", None, {"id": "1", "name": "back"}))]
    df = spark.createDataFrame(rows, "seq long, value string").withColumn("topic", F.lit("srv.pk_cdc.user"))
    ch = cdc_normalize(df)
    assert ch.count() == 6
    state = latest_per_key(key_touches(ch, "id", ["name", "address"]), "id")
    got = sorted((r.id, r.name, r.seq) for r in live_rows(state).collect())
    assert got == [("1", "back", 7), ("9", "c", 6)]


def test_binlog_json(spark):
    import json
    cols = [("user_id", "7", False), ("PAY_TIME", "", True), ("addr_line_2", 'a "q"', False)]
    df = spark.createDataFrame([(cols,)], "c array<struct<name:string,value:string,is_null:boolean>>")
    got = json.loads(df.select(binlog_row_json(F.col("c"))).first()[0])
    assert got == {"userId": "7", "payTime": "", "addrLine2": 'a "q"'}


def test_parse_delimited(spark):
    from pulsekit.operators.general import parse_delimited
    df = spark.createDataFrame([("1, a ,2.5,extra",), ("x,b",)], "v string")
    got = parse_delimited(df, "v", "n long, s string, d double", lenient=True).collect()
    assert [tuple(r) for r in got] == [(1, "a", 2.5), (None, "b", None)]


def test_keep_differs_passes_null(spark):
    from pulsekit.operators.general import keep_differs
    df = spark.createDataFrame([("startup",), ("click",), (None,)], "e string")
    assert sorted(r.e or "" for r in keep_differs(df, "e", "startup").collect()) == ["", "click"]


def test_camel_case_keys(spark):
    from pulsekit.operators.general import camel_case_keys
    df = spark.createDataFrame([({"user_id": "1", "PAY_TIME": "2"},)], "m map<string,string>")
    assert df.select(camel_case_keys("m")).first()[0] == {"userId": "1", "payTime": "2"}


def test_custom_aggregate_and_window_apply(spark):
    import pandas as pd
    from pulsekit.operators.general import custom_aggregate, window_apply
    df = spark.createDataFrame([("a", 1.0, 1000), ("a", 3.0, 2000), ("b", 5.0, 7000)], "k string, v double, t long")
    got = {r.k: r.m for r in custom_aggregate(df, ["k"], "v", lambda s: float(s.max()), "m").collect()}
    assert got == {"a": 3.0, "b": 5.0}

    def maxi(key, pdf):
        return pd.DataFrame({"k": [key[0]], "start": [key[1]], "label": [f"Max value:{pdf['v'].max()}"]})

    rows = window_apply(df, ["k"], "t", 5000, maxi, "k string, start long, label string").collect()
    assert sorted(tuple(r) for r in rows) == [("a", 0, "Max value:3.0"), ("b", 5000, "Max value:5.0")]


def test_keyed_hash_replay(spark, tmp_path):
    from pulsekit.sinks.keyed import read_keyed, write_hash
    rows = spark.createDataFrame([("h", "x", "6000.0"), ("h", "a", "7000.0")], "hash string, field string, value string")
    path = str(tmp_path / "hash")
    first = sorted(tuple(r) for r in write_hash(spark, rows, path).collect())
    again = sorted(tuple(r) for r in write_hash(spark, rows, path).collect())
    assert first == again == [("h", "a", "7000.0"), ("h", "x", "6000.0")]
    update = spark.createDataFrame([("h", "x", "1.0")], "hash string, field string, value string")
    write_hash(spark, update, path)
    assert sorted(tuple(r) for r in read_keyed(spark, path).collect()) == [("h", "a", "7000.0"), ("h", "x", "1.0")]


def test_split_late_sums(spark):
    from pulsekit.operators.late import split_late
    rows = [(1000, 1, 1), (7000, 2, 2), (2000, 10, 3), (6000, 20, 4)]
    df = spark.createDataFrame(rows, "time long, n long, seq long")
    tagged = split_late(df, "time", 5000, ["seq"])
    late = [(r.time, r.n) for r in tagged.where("late").collect()]
    sums = {r.window_start: r.n for r in tumbling_agg(tagged.where(~F.col("late")), [], "time", 5000,
                                                       F.sum("n").alias("n")).collect()}
    assert late == [(2000, 10)] and sums == {0: 1, 5000: 22}
    delayed = split_late(df, "time", 5000, ["seq"], delay_ms=3000)
    assert delayed.where("late").count() == 0


def test_distinct_untrimmed_tokens(spark):
    from pulsekit.operators.tokens import tokenize
    df = spark.createDataFrame([("north,south ,north",), ("south",)], "value string")
    assert sorted(r.token for r in tokenize(df, "value", out="token").distinct().collect()) == ["north", "south", "south "]


def test_co_flat_map_separator_per_input(spark):
    from pulsekit.operators.general import union_all
    from pulsekit.operators.tokens import tokenize
    paths = spark.createDataFrame([("usr/share,old",)], "value string")
    pairs = spark.createDataFrame([("left;right;",), ("up",)], "value string")
    out = union_all(tokenize(paths, "value", "/", out="token"), tokenize(pairs, "value", ";", out="token"))
    assert sorted(r.token for r in out.collect()) == ["left", "right", "share,old", "up", "usr"]


@pytest.mark.parametrize("width", [7, 25, 65536])
def test_changelog_with_fused_previous(spark, width):
    df = spark.createDataFrame(TRAFFIC + [(70, "cdn", 0.0), (80, "web", 0.1), (90, "web", 0.2)], "line_no long, domain string, traffic double")
    rt = running_total(df, ["domain"], "line_no", "traffic", "total", width=width, prev_out="prev")
    by_line = {r.line_no: (r.total, r.prev) for r in rt.collect()}
    assert by_line[10] == (8.0, None) and by_line[40] == (11.25, 9.25) and by_line[70] == (11.25, 11.25)
    fused = changelog(rt, ["domain"], "line_no", "total", "traffic", prev_total="prev")
    plain = changelog(running_total(df, ["domain"], "line_no", "traffic", "total", width=width), ["domain"], "line_no", "total", "traffic")
    assert sorted(tuple(r) for r in fused.collect()) == sorted(tuple(r) for r in plain.collect())


def test_line_breaks_are_not_the_end(spark):
    ips = spark.createDataFrame([("1.2.3.4\n",), ("1.2.3.4",)], "ip string")
    assert [r[0] for r in ips.select(ipv4_to_number("ip")).collect()] == [None, 16909060]
    values = spark.createDataFrame([("a,,\r",), (" \u2028",)], "v string")
    assert [r[0] for r in values.select(java_split("v", ",")).collect()] == [["a", "", "\r"], [" \u2028"]]
    assert values.select(ctrl_trim("v")).collect()[1][0] == "\u2028"
    lines = spark.createDataFrame([(1, "5,a,7\u2028"), (2, "5,a,7")], "line_no long, line string")
    assert [r.line_no for r in parse_traffic_lines(lines, keep=["line_no"]).collect()] == [2]


def test_only_whole_json_objects_are_events(spark):
    odd = ['{"os": "x"} tail', '{"os": "x"}{"os": "y"}', '{"os": "x"},{"os": "y"}', "{'os': 'x'}", '{"os": NaN}', "[]", "3", "", None, '{"os": "x"']
    rows = spark.createDataFrame([(v,) for v in [*odd, '\t{"os": "good"} ', "{}"]], "value string")
    assert sorted(r.os or "" for r in parse_app_events(rows).collect()) == ["", "good"]


def test_text_tree_keeps_lines_and_names(spark, tmp_path):
    from pulsekit.sources.files import read_lines_recursive
    folder = tmp_path / "root" / "été + 1"
    folder.mkdir(parents=True)
    (folder / "a b.txt").write_bytes("x\ry\nz".encode())
    got = sorted((r.path, r.line) for r in read_lines_recursive(spark, str(tmp_path / "root")).collect())
    assert got == [("été + 1/a b.txt", "x\ry"), ("été + 1/a b.txt", "z")]


def test_hash_takes_the_last_value_and_matches_null_fields(spark, tmp_path):
    from pulsekit.sinks.keyed import write_hash
    rows = spark.createDataFrame([("h", None, "old", 1), ("h", None, "new", 2)], "hash string, field string, value string, at int")
    for _ in range(2):
        assert [tuple(r) for r in write_hash(spark, rows, str(tmp_path / "hash"), order="at").collect()] == [("h", None, "new")]
