"""Change-data-capture: normalising change records, materialising current
state, changelogs and binlog row rendering.

State is decided per key by the change with the largest log position
(``seq``).  Deletes are kept as tombstones in the state so a later batch that
carries an older change cannot revive a deleted key.  Everything is a
partial/final aggregate per key (``max_by``), so a hot key is reduced in
every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.text import camel_case_name
from pulsekit.operators.ordered import with_previous

OPS = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}
ENVELOPE_SCHEMA = ("before map<string,string>, after map<string,string>, "
                   "source struct<db: string, `table`: string, ts_ms: bigint, snapshot: string>, "
                   "op string, ts_ms bigint")


def _image(c: Column) -> Column:
    return F.coalesce(F.map_filter(c, lambda k, v: v.isNotNull()), F.create_map().cast("map<string,string>"))


def cdc_normalize(records: DataFrame, value_col: str = "value", topic_col: str = "topic",
                  seq_col: str = "seq", changed_ms: str | None = None) -> DataFrame:
    """Change rows: db_name, table_name (topic parts 2 and 3), before, after, op, seq.
    ``changed_ms`` names a further column for the time of the change in the source.

    Tombstones (null values) give no row; a null image becomes an empty map and
    fields holding null are left out of the maps.
    """
    j = F.from_json(F.col(value_col).cast("string"), ENVELOPE_SCHEMA)
    parts = F.split(F.col(topic_col), r"\.", -1)
    op = F.col("_j.op")
    op_name = F.lit(None).cast("string")
    for code, name in OPS.items():
        op_name = F.when(op == F.lit(code), F.lit(name)).otherwise(op_name)
    return (records.where(F.col(value_col).isNotNull()).withColumn("_j", j)
            .select(F.get(parts, 1).alias("db_name"), F.get(parts, 2).alias("table_name"),
                    _image(F.col("_j.before")).alias("before"), _image(F.col("_j.after")).alias("after"),
                    op_name.alias("op"), F.col(seq_col).cast("bigint").alias("seq"),
                    *([F.col("_j.source.ts_ms").alias(changed_ms)] if changed_ms else [])))


def changes_of(changes: DataFrame, databases: list[str], tables: list[str]) -> DataFrame:
    """Changes of the listed databases and tables, each log position once."""
    return (changes.where(F.col("db_name").isin(databases) & F.col("table_name").isin(tables))
            .dropDuplicates(["seq"]))


def key_touches(changes: DataFrame, key: str, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per (change, key it touches): key, seq, deleted, the image's ``cols``, and the change's ``keep``.

    READ/CREATE write ``after``; DELETE removes ``before``'s key; UPDATE writes
    ``after`` and removes ``before``'s key when the key changed.
    """
    op = F.col("op")
    before_k, after_k = F.col("before")[key], F.col("after")[key]
    def img(m: Column, deleted: bool) -> Column:
        return F.struct(m[key].alias(key), F.lit(deleted).alias("deleted"), *[m[c].alias(c) for c in cols])

    touches = (F.when(op.isin("READ", "CREATE"), F.array(img(F.col("after"), False)))
               .when(op == "DELETE", F.array(img(F.col("before"), True)))
               .when((op == "UPDATE") & before_k.isNotNull() & (before_k != after_k),
                     F.array(img(F.col("after"), False), img(F.col("before"), True)))
               .when(op == "UPDATE", F.array(img(F.col("after"), False)))
               .otherwise(F.array()))
    keep = keep or []
    return (changes.select("seq", *keep, F.explode(touches).alias("_t"))
            .select(F.col("_t")[key].alias(key), "seq", F.col("_t.deleted").alias("deleted"),
                    *[F.col("_t")[c].alias(c) for c in cols], *keep)
            .where(F.col(key).isNotNull()))


def latest_per_key(touches: DataFrame, key: str) -> DataFrame:
    """The deciding (largest-seq) touch per key, tombstones included."""
    rest = [c for c in touches.columns if c != key]
    return (touches.groupBy(key).agg(F.max_by(F.struct(*rest), F.col("seq")).alias("_w"))
            .select(key, *[F.col("_w")[c].alias(c) for c in rest]))


def version_history(touches: DataFrame, key: str, cols: list[str], time: str) -> DataFrame:
    """Every version of every key with its validity: from_seq to to_seq, and the same in ``time``.

    The next touch of a key is the previous one in descending order of ``seq``; a busy key is
    read in stretches of the log.  The current version has no end.
    """
    back = with_previous(touches.withColumn("_back", -F.col("seq")), [key], ["_back"], ["seq", time], prefix="to_")
    return live_rows(back).select(key, *cols, F.col("seq").alias("from_seq"), "to_seq",
                                  F.col(time).alias("from_" + time), "to_" + time)


def live_rows(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).drop("deleted")


def retract_stream(changes: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """(seq, step, is_add, key, *cols): adds carry ``after``, retracts carry ``before``."""
    op = F.col("op")
    def row(step: int, is_add: bool, m: Column) -> Column:
        return F.struct(F.lit(step).alias("step"), F.lit(is_add).alias("is_add"), m[key].alias(key),
                        *[m[c].alias(c) for c in cols])

    rows = (F.when(op.isin("READ", "CREATE"), F.array(row(1, True, F.col("after"))))
            .when(op == "UPDATE", F.array(row(0, False, F.col("before")), row(1, True, F.col("after"))))
            .when(op == "DELETE", F.array(row(0, False, F.col("before"))))
            .otherwise(F.array()))
    return (changes.select("seq", F.explode(rows).alias("_r"))
            .select("seq", F.col("_r.step").cast("int").alias("step"), F.col("_r.is_add").alias("is_add"),
                    F.col("_r")[key].alias(key), *[F.col("_r")[c].alias(c) for c in cols]))


def _json_string(c: Column) -> Column:
    # to_json of a one-element array gives ["..."]; strip the brackets to keep the escaped string.
    s = F.to_json(F.array(c))
    return F.substring(s, 2, F.length(s) - 2)


def binlog_row_json(columns: Column) -> Column:
    """A JSON object from an array of column structs (name, value, is_null):
    camelCase names, string values, '' for SQL NULL, in column order."""
    def member(c: Column) -> Column:
        value = F.when(c["is_null"], F.lit("")).otherwise(F.coalesce(c["value"], F.lit("")))
        return F.concat(_json_string(camel_case_name(c["name"])), F.lit(":"), _json_string(value))

    return F.concat(F.lit("{"), F.array_join(F.transform(columns, member), ","), F.lit("}"))
