"""Parsing of raw records into typed rows, with a quarantine for what does not parse.

App events arrive as JSON text in message-log records.  Every top-level field is
read as text first: a number, a quoted number and a nested object all keep
their JSON text, so a quoted ``"nu":"1"`` never marks the record corrupt and
numbers are converted afterwards with ``try_cast``.  A value is accepted when
it is a JSON object; null, empty, truncated and non-object values go to the
quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.text import ctrl_trim, java_split

CORRUPT = "_corrupt_record"
END = "_end_of_value"

# JSON field name -> output column, in output order.  Field names match exactly.
APP_EVENT_TEXT_FIELDS = [
    ("device", "device"), ("deviceType", "device_type"), ("os", "os"), ("event", "event"),
    ("net", "net"), ("channel", "channel"), ("uid", "uid"), ("ip", "ip"),
    ("version", "version"), ("province", "province"), ("city", "city"),
]
APP_EVENT_INT_FIELDS = [("nu", "nu"), ("nu2", "nu2")]

_RAW_FIELDS = ["device", "deviceType", "os", "event", "net", "channel", "uid", "nu", "nu2",
               "ip", "time", "version", "province", "city", "product"]
RAW_EVENT_SCHEMA = ", ".join(f"`{f}` string" for f in _RAW_FIELDS) + f", `{CORRUPT}` string"
PRODUCT_SCHEMA = "category string, name string"

# Output columns of a parsed app event, in order.
APP_EVENT_COLUMNS = ["id", "device", "device_type", "os", "event", "net", "channel", "uid", "nu", "nu2",
                     "ip", "time", "version", "province", "city", "category", "product"]


def message_id(topic: Column | str = "topic", partition: Column | str = "partition",
               offset: Column | str = "offset") -> Column:
    """``topic_partition_offset`` with the numbers in plain decimal."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (topic, partition, offset)]
    return F.concat_ws("_", cols[0], cols[1].cast("string"), cols[2].cast("string"))


def _once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The optimizer would otherwise copy an aliased expression into every filter
    and projection that uses it (one JSON parse per reference); a one-element
    ``explode`` is a generator the copies cannot cross.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _parsed(messages: DataFrame, value_col: str) -> DataFrame:
    # Read as the first of a list's two elements.  The second one tells the value's hash, which no
    # value can hold, so text after the object shows, even where it closes the list itself.
    opts = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    value = F.col(value_col).cast("string")
    mark = F.xxhash64(value).cast("string")
    listed = F.concat(F.lit("["), value, F.lit(f',{{"{END}":"'), mark, F.lit('"}]'))
    schema = f"array<struct<{RAW_EVENT_SCHEMA.replace(' string', ': string')}, `{END}`: string>>"
    objects = _once(messages, F.from_json(listed, schema, opts), "_l")
    whole = (F.size("_l") == 2) & (F.get("_l", F.lit(1))[END] == mark)
    return objects.withColumn("_j", F.when(whole, F.get("_l", F.lit(0)))).drop("_l")


def _is_object(value_col: str) -> Column:
    j = F.col("_j")
    return (j.isNotNull() & j[CORRUPT].isNull()
            & F.col(value_col).cast("string").rlike(r"^[ \t\r\n]*\{"))


def parse_app_events(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed app events, one per record whose value is a JSON object.

    ``keep`` lists message columns carried along (for example ``msg_time`` or
    ``offset``).  ``nu``, ``nu2`` and ``time`` are 0 when absent or null.
    """
    keep = keep or []
    j = F.col("_j")
    product = F.col("_p")
    cols = [message_id().alias("id")] if {"topic", "partition", "offset"} <= set(messages.columns) else []
    cols += [j[src].alias(dst) for src, dst in APP_EVENT_TEXT_FIELDS[:7]]
    cols += [F.coalesce(j[src].try_cast("int"), F.lit(0)).alias(dst) for src, dst in APP_EVENT_INT_FIELDS]
    cols += [j["ip"].alias("ip"), F.coalesce(j["time"].try_cast("bigint"), F.lit(0)).alias("time")]
    cols += [j[src].alias(dst) for src, dst in APP_EVENT_TEXT_FIELDS[8:]]
    cols += [product["category"].alias("category"), product["name"].alias("product")]
    cols += [F.col(c) for c in keep]
    parsed = _parsed(messages, value_col).where(_is_object(value_col))
    return _once(parsed, F.from_json(j["product"], PRODUCT_SCHEMA), "_p").select(*cols)


#: Paths of a message's fields that the event parser reads.
KNOWN_PATHS = [*_RAW_FIELDS, "product.category", "product.name"]


def json_objects(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """The records, unchanged, whose value the event parser accepts as a JSON object."""
    return _parsed(messages, value_col).where(_is_object(value_col)).select(*messages.columns)


def tag_app_events(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every record once, parsed: the event columns, ``keep``, the raw ``value`` and
    ``_ok`` (the value is a JSON object).  One parse serves both the events
    (``_ok``) and the quarantine (not ``_ok``)."""
    keep = keep or []
    j = F.col("_j")
    base = _parsed(messages, value_col).withColumn("_ok", F.coalesce(_is_object(value_col), F.lit(False)))
    base = _once(base, F.from_json(j["product"], PRODUCT_SCHEMA), "_p")
    p = F.col("_p")
    cols = [message_id().alias("id")]
    cols += [j[src].alias(dst) for src, dst in APP_EVENT_TEXT_FIELDS[:7]]
    cols += [F.coalesce(j[src].try_cast("int"), F.lit(0)).alias(dst) for src, dst in APP_EVENT_INT_FIELDS]
    cols += [j["ip"].alias("ip"), F.coalesce(j["time"].try_cast("bigint"), F.lit(0)).alias("time")]
    cols += [j[src].alias(dst) for src, dst in APP_EVENT_TEXT_FIELDS[8:]]
    cols += [p["category"].alias("category"), p["name"].alias("product")]
    raw = [c for c in ("topic", "partition", "offset") if c not in keep]
    return base.select(*cols, *[F.col(c) for c in keep], *raw,
                       F.col(value_col).cast("string").alias("_value"), "_ok")


def quarantine_app_events(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Records whose value is not a JSON object, with their position and raw value."""
    keep = [c for c in ("topic", "partition", "offset") if c in messages.columns]
    return (_parsed(messages, value_col)
            .where(~F.coalesce(_is_object(value_col), F.lit(False)))
            .select(*keep, F.col(value_col).cast("string").alias("value")))


# A traffic line: time,domain,traffic with optional spaces around fields.
_INT = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _traffic_fields(lines: DataFrame, line_col: str) -> DataFrame:
    fields = java_split(F.col(line_col), ",")
    return _once(lines, F.transform(fields, lambda x: ctrl_trim(x)), "_f")


def _traffic_valid() -> Column:
    f = F.col("_f")
    t = F.get(f, 0)
    return ((F.size(f) >= 3) & t.rlike(_INT) & t.try_cast("bigint").isNotNull()
            & F.get(f, 2).rlike(_DECIMAL))


def parse_traffic_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``yyyyMMddHHmm,domain,traffic`` lines to ``time BIGINT, domain STRING, traffic DOUBLE``.

    Fields are trimmed of control characters; fields after the third are
    ignored; the domain keeps its case.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    f = F.col("_f")
    return (_traffic_fields(lines, line_col).where(_traffic_valid())
            .select(*keep, F.get(f, 0).try_cast("bigint").alias("time"), F.get(f, 1).alias("domain"),
                    F.get(f, 2).try_cast("double").alias("traffic")))


def tag_traffic_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with ``parsed`` (a traffic row whose time has the twelve digits yyyyMMddHHmm), minute, domain and traffic."""
    f = F.col("_f")
    parsed = F.coalesce(_traffic_valid() & F.get(f, 0).rlike(r"^[0-9]{12}\z"), F.lit(False))
    return _traffic_fields(lines, line_col).select(line_col, parsed.alias("parsed"), F.get(f, 0).alias("minute"), F.get(f, 1).alias("domain"),
                                                   F.get(f, 2).try_cast("double").alias("traffic"))


def reject_traffic_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that do not parse as traffic rows, unchanged."""
    return (_traffic_fields(lines, line_col)
            .where(~F.coalesce(_traffic_valid(), F.lit(False)))
            .drop("_f"))
