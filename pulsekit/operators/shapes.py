"""Which fields, of which types, JSON texts really carry."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {str: "string", bool: "boolean", type(None): "null", list: "array", float: "number"}


class _Object(list):
    """The (name, value) pairs of a JSON object, repeated names included."""


def field_types(text: str) -> list[tuple[str, str]]:
    """Every (path, type) in a JSON object, at any depth of nested objects but not inside lists."""
    found, open_objects = set(), [("", json.loads(text, strict=False, parse_int=float, object_pairs_hook=_Object))]
    while open_objects:
        prefix, fields = open_objects.pop()
        for name, value in fields:
            nested = isinstance(value, _Object)
            found.add((prefix + name, "object" if nested else _TYPES[type(value)]))
            if nested:
                open_objects.append((f"{prefix}{name}.", value))
    return sorted(found)


def count_field_types(objects: DataFrame, by: str, value_col: str = "value") -> DataFrame:
    """Rows (by, path, type, messages): how many JSON objects of each group have such a field.

    Texts of one shape are counted together first, inside Spark SQL, so only one text of each
    shape and group is taken apart in Python.  A text whose names repeat is a shape of its own.
    """
    shape = F.coalesce(F.schema_of_variant(F.try_parse_json(value_col)), F.col(value_col))
    shapes = objects.groupBy(by, shape.alias("shape")).agg(F.min(value_col).alias("sample"), F.count("*").alias("n"))
    fields = F.udf(field_types, "array<struct<path: string, type: string>>", useArrow=True)
    return shapes.select(by, "n", F.inline(fields("sample"))).groupBy(by, "path", "type").agg(F.sum("n").alias("messages"))
