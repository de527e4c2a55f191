"""Values and paths that look like something else."""

from pulsekit.operators.parse import parse_app_events, tag_app_events
from pulsekit.sources.files import read_lines_recursive


def test_only_whole_objects_are_events(spark):
    good = ['{"os":"a"}', ' {"os":"a"}\n', '{"os":"a","extra":[1,{"x":"]"}]}', "{}"]
    bad = ['{"os":"a"}]', '{"os":"b"}] junk', '{"os":"b"}] junk}', '{"os":"a"},{"os":"b"}', '{"os":"a"},{"os":"b"}]', '{"os":"a"} {}', '{"os":"a"},',
           '[{"os":"a"}]', '{"os":"a"', '{"os":"a"}}', '{"os":"a"},{"_end_of_value":"1"}]', "null", "", None]
    rows = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(good + bad)], "topic string, partition int, offset long, value string")
    assert sorted(int(r.id.split("_")[2]) for r in parse_app_events(rows).collect()) == list(range(len(good)))
    assert tag_app_events(rows).where("NOT _ok").count() == len(bad)


def test_paths_are_relative_to_the_root_itself(spark, tmp_path):
    root = tmp_path / "x" / "a b+%" / "x"
    for name in ("s/f.txt", "x/x/g.txt", "h é.txt"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    for path in (str(root), f"{root}/"):
        rows = read_lines_recursive(spark, path).collect()
        assert len(rows) == 3 and all(row.path == row.line for row in rows)
