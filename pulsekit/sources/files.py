"""Text, CSV and in-memory sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``)."""
    return spark.read.option("lineSep", "\n").text(path)


def read_lines_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``, with the file's path relative to ``root``.

    Columns: path, line.
    """
    df = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)
    # The scan reports percent-encoded URIs, in which a plus sign stands for itself.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # The scan reports absolute URIs; leave out the scheme, the host and the root's own full path.
    full = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    full = full.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(full).toUri().getPath()
    absolute = F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?(?=/)", "")
    rel = F.substring(absolute, len(full.rstrip("/")) + 2, 1 << 30)
    return df.select(rel.alias("path"), F.col("value").alias("line"))


def number_sequence(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Integers ``lo..hi`` inclusive, generated in parallel (column ``value``)."""
    return spark.range(lo, hi + 1, 1, partitions).withColumnRenamed("id", "value")


def from_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A table from literal rows and a DDL schema."""
    return spark.createDataFrame(rows, schema)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as an unbounded stream of lines (replayable from files)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_csv_table(spark: SparkSession, path: str, schema: str, view: str | None = None) -> DataFrame:
    """Headerless CSV read with a declared schema, optionally registered as a view."""
    df = spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
