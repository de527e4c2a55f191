"""Properties of the ordered operators on generated rows, including ties, nulls and hot keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keyed_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5, 5)), min_size=1, max_size=40)


@SETTINGS
@given(rows=keyed_rows, width=st.sampled_from([1, 3, 100]))
def test_running_total_folds_to_sum(spark, rows, width):
    from pulsekit.operators.ordered import changelog, running_total
    data = [(i, k, float(v)) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "o long, k string, v double")
    rt = {r.o: r.total for r in running_total(df, ["k"], "o", "v", "total", width=width).collect()}
    acc = {}
    for o, k, v in data:
        acc[k] = acc.get(k, 0.0) + v
        assert rt[o] == acc[k]
    folded = {}
    for r in changelog(running_total(df, ["k"], "o", "v", "total", width=width), ["k"], "o", "total", "v") \
            .orderBy("o", "step").collect():
        if r.is_add:
            folded[r.k] = r.v
        else:
            assert folded.pop(r.k) == r.v
    assert folded == acc


@SETTINGS
@given(times=st.lists(st.integers(0, 50), min_size=1, max_size=40), slices=st.sampled_from([1, 2, 5]),
       copies=st.lists(st.integers(0, 39), max_size=5))
def test_max_before_brute_force(spark, times, slices, copies):
    from pulsekit.operators.ordered import max_before
    data = [(i // 3, i, t) for i, t in enumerate(times)]
    data += [data[c] for c in copies if c < len(data)]
    df = spark.createDataFrame(data, "arrive long, pos long, time long")
    got = sorted((r.pos, r.m) for r in max_before(df, ["arrive", "pos"], "time", "m", slices,
                                                  record_key=["pos"]).collect())
    want = []
    for a, p, t in data:
        earlier = [t2 for a2, p2, t2 in data if (a2, p2) < (a, p)]
        want.append((p, max(earlier) if earlier else None))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["t1", "t2", None]), st.sampled_from(["d1", "d2", "d3", None]),
                               st.integers(0, 1)), min_size=1, max_size=30))
def test_first_seen_brute_force(spark, rows):
    from pulsekit.operators.firsts import flag_first_seen
    data = [(t, d, nu, i) for i, (t, d, nu) in enumerate(rows)]
    df = spark.createDataFrame(data, "t string, d string, nu int, o long")
    got = sorted((r.o, r.nu) for r in flag_first_seen(df, ["t"], "d", ["o"], "nu").collect())
    seen, want = set(), []
    for t, d, nu, o in data:
        want.append((o, 1 if (t, d) not in seen else nu))
        seen.add((t, d))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["failure", "success", None]),
                               st.integers(0, 12)), min_size=1, max_size=30), width=st.sampled_from([2, 5, 3600]))
def test_match_pairs_brute_force(spark, rows, width):
    from pulsekit.operators.sequence import match_pairs
    data = [(u, r, t, i) for i, (u, r, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id string, result string, time long, seq long")
    got = sorted((r.prev_seq, r.seq) for r in match_pairs(df, ["user_id"], ["time", "seq"], "result = 'failure'", 3,
                                                          carry=[], width=width).collect())
    want = []
    for u in {d[0] for d in data}:
        mine = sorted((d for d in data if d[0] == u), key=lambda d: (d[2], d[3]))
        for a, b in zip(mine, mine[1:]):
            if a[1] == "failure" and b[1] == "failure" and b[2] - a[2] < 3:
                want.append((a[3], b[3]))
    assert got == sorted(want)


def test_results_do_not_depend_on_partitions(spark):
    from sparkcheck import data_dir
    from pulsekit.plans import app_events
    base = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in app_events.late_event_split_tagged(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in app_events.late_event_split_tagged(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["u", "u", "u", "v", None]), st.sampled_from(["failure", "success"]),
                               st.integers(0, 40)), min_size=1, max_size=40))
def test_match_pairs_hot_keys_brute_force(spark, rows):
    from pulsekit.operators.sequence import match_pairs
    data = [(u, r, t, i) for i, (u, r, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id string, result string, time long, seq long")
    got = sorted((r.prev_seq, r.seq) for r in match_pairs(df, ["user_id"], ["time", "seq"], "result = 'failure'", 3,
                                                          carry=[], width=3600, hot_rows=3, hot_width=2).collect())
    want = []
    for u in {d[0] for d in data}:
        mine = sorted((d for d in data if d[0] == u), key=lambda d: (d[2], d[3]))
        for a, b in zip(mine, mine[1:]):
            if a[1] == "failure" and b[1] == "failure" and b[2] - a[2] < 3:
                want.append((a[3], b[3]))
    assert got == sorted(want)
