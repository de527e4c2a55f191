"""Field types of JSON texts of odd shapes."""

from collections import Counter

from pulsekit.operators.parse import json_objects
from pulsekit.operators.shapes import count_field_types


def test_fields_of_any_depth_are_counted(spark):
    # Made-up messages, some of them broken.
    texts = ['{"a": 1, "b": {"c": {"d": null}}}', '{"a": 2.5, "b": {"c": {"d": null}}}', '{"a": "1", "A": true}', '{"a": 1, "a": "x"}', '{"x.y": [{"z": 1}], "b": {}}',
             '{}', '{"a": 1', "[1]", None, '{"a": 1}]', '{"a": ' + "9" * 500 + "}"]
    rows = spark.createDataFrame([("d", t) for t in texts], "day string, value string")
    got = {(r.path, r.type): r.messages for r in count_field_types(json_objects(rows), "day").collect()}
    assert got == Counter({("a", "number"): 4, ("a", "string"): 2, ("A", "boolean"): 1, ("b", "object"): 3, ("b.c", "object"): 2, ("b.c.d", "null"): 2, ("x.y", "array"): 1})
