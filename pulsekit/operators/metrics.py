"""Named job metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting them in metric ``name``.

    The count is read with ``observation.get[name]`` after an action; it
    comes from the successful attempt of each task only.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs
