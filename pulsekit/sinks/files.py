"""Text and CSV outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, files: int, col: str = "line") -> None:
    """Overwrite ``path`` with the text lines of ``col`` split into ``files`` files."""
    df.select(F.col(col).cast("string")).repartition(files).write.mode("overwrite").text(path)


def write_csv_table(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite") -> None:
    """Headerless CSV, columns by position (``columns`` renames them first)."""
    if columns is not None:
        df = df.toDF(*columns)
    df.write.mode(mode).option("header", False).csv(path)
