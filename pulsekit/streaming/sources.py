"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """New files under ``path`` as a stream, in file order, at most ``max_files_per_trigger`` per batch."""
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def kafka_stream(spark: SparkSession, servers: str, topics: list[str] | str, group: str = "test1",
                 starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of comma-separated ``topics`` from the earliest offset.

    Positions live in the query's checkpoint, not in broker-side commits;
    ``group`` prefixes the consumer group ids.  Columns follow the Kafka source:
    key, value (binary), topic, partition, offset, timestamp.
    """
    topics = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting)
              .option("groupIdPrefix", group).option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a socket (demonstrations only: not replayable, so not fault-tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
