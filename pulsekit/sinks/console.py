"""Console output for streams (demonstrations)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_console(df: DataFrame, checkpoint: str, mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Print every micro-batch to the driver's console."""
    return (df.writeStream.format("console").option("numRows", rows).option("truncate", False)
            .option("checkpointLocation", checkpoint).outputMode(mode).start())
