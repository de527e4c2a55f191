"""Message-broker records with binary keys and values as the message rows that the stream jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators.parse import message_id
from pulsekit.streaming.sources import kafka_stream

REQUIRED = ("bootstrap.servers", "kafka.input.topics")
DEFAULTS = {"group.id": "test1", "auto.offset.reset": "earliest"}


def read_settings(path: str) -> dict[str, str]:
    """``name=value`` lines of a properties file over the defaults; a missing required name is an error."""
    with open(path, encoding="utf-8") as lines:
        pairs = [line.partition("=") for line in lines if "=" in line and not line.lstrip().startswith(("#", "!"))]
    settings = DEFAULTS | {name.strip(): value.strip() for name, _, value in pairs}
    for name in REQUIRED:
        if not settings.get(name):
            raise ValueError(f"{path} lacks the required setting {name}")
    return settings


def topics_of(settings: dict[str, str]) -> list[str]:
    return [topic.strip() for topic in settings["kafka.input.topics"].split(",") if topic.strip()]


def open_broker(spark: SparkSession, settings: dict[str, str]) -> DataFrame:
    """The configured topics of a live broker as message rows."""
    return message_rows(kafka_stream(spark, settings["bootstrap.servers"], topics_of(settings), settings["group.id"],
                                     settings["auto.offset.reset"]))


def message_rows(records: DataFrame) -> DataFrame:
    """Records (topic, partition, offset, timestamp, binary key and value) with text keys and values; null stays null."""
    return records.select(message_id().alias("id"), "topic", "partition", "offset", F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("msg_time"))


def start_message_feed(messages: DataFrame, settings: dict[str, str], table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append the configured topics' rows to ``table``, each record once however often the job restarts."""
    rows = messages.where(F.col("topic").isin(topics_of(settings)))
    return (rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
