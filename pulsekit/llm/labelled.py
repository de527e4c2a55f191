"""Bounded samples of labelled texts, and models learnt from them in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.plans.outputs import stage


def learning_fold(doc_id: Column) -> Column:
    """Whether a label may be learnt from; one in five documents is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int, fit: Callable[[pa.Table], bytes]) -> bytes:
    """``fit`` a model on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and label (0 or 1); others are left out, and so are held-out ids.  The
    sample is bounded, so one task holds it.  Without any usable row the model sees an empty table.
    """
    usable = labels.where(F.col("label").isin(0, 1) & learning_fold(F.col("doc_id"))).select("doc_id", "label")
    chosen = stage(spark, usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows), "labelled")
    sample = stage(spark, docs.join(chosen.withColumnRenamed("doc_id", "labelled_id"), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "n_chars", "label"), "labelled", "texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_chars", pa.int64()), ("label", pa.int32())])
        found = [pa.table(dict(zip(schema.names, b.columns))).cast(schema) for b in batches]
        table = pa.concat_tables([schema.empty_table(), *found]).sort_by("doc_id").combine_chunks()
        yield pa.RecordBatch.from_arrays([pa.array([fit(table)], pa.binary())], ["model"])

    return bytes(sample.repartition(1).mapInArrow(run, "model binary").first()[0])
