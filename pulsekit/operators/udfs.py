"""Functions registered for SQL.

``ip_parser(ip)`` labels an IPv4 address with ``province-city`` from a range
table.  Spark writes the ranges to the shared work folder and ships the files
to the executors; each task loads them once and looks up whole Arrow batches
of addresses with a binary search.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulsekit.session import ship_package, work_dir


def _ipv4_numbers(ips: pd.Series) -> np.ndarray:
    parts = ips.str.extract(r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\Z")
    nums = parts.apply(pd.to_numeric, errors="coerce")
    ok = nums.notna().all(axis=1) & (nums <= 255).all(axis=1)
    value = nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]
    return np.where(ok, value.fillna(-1).to_numpy(dtype="float64"), -1.0)


def register_ip_parser(spark: SparkSession, ranges: DataFrame, name: str = "ip_parser") -> None:
    """Register ``name(ip STRING) -> STRING`` for SQL: ``province-city`` or null."""
    ship_package()
    label = F.concat_ws("-", F.col("province"), F.coalesce(F.col("city"), F.lit("")))
    path = f"{work_dir(spark, name)}/ranges"
    ranges.select("ip_from", "ip_to", label.alias("label")).write.parquet(path)
    files = spark.read.parquet(path).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    shipped = [unquote(os.path.basename(file)) for file in files]

    @F.pandas_udf(StringType())
    def lookup(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = pa.concat_tables([pq.read_table(SparkFiles.get(file)) for file in shipped]).sort_by("ip_from")
        starts, ends = table["ip_from"].to_numpy(), table["ip_to"].to_numpy()
        labels = table["label"].combine_chunks().dictionary_encode()  # each label is held once
        for ips in batches:
            numbers = _ipv4_numbers(ips.astype("string"))
            place = np.searchsorted(starts, numbers, side="right") - 1
            hit = (numbers >= 0) & (place >= 0)
            hit[hit] = numbers[hit] <= ends[place[hit]]
            found = labels.take(pa.array(place, mask=~hit)).cast(pa.string())
            yield pd.Series(found.to_numpy(zero_copy_only=False), index=ips.index, dtype=object)

    spark.udf.register(name, lookup)
