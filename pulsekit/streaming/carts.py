"""Alerts on carts left behind: keyed state, closed by event-time timers."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from pulsekit.streaming.jobs import state_partitions
from pulsekit.streaming.keyed import key_group, keyed_process
from pulsekit.streaming.sessions import DISORDER_MS, GAP_MS, start_on_time
from pulsekit.streaming.sources import file_stream

EVENT = "time bigint, topic string, partition int, offset bigint, event string, product string"
COLUMNS = ["device", "category", *(field.split()[0] for field in EVENT.split(", "))]
ALERT = "device string, category string, last_time bigint, products bigint"
END = "end of input"


def take_events(waiting: list[tuple], cart: set[str], last: int | None, now: int, gap_ms: int) -> tuple[list[tuple], set[str], int | None, list[tuple]]:
    """Take the events up to ``now`` in order: what still waits, the open visit's cart and last time, and the visits left with a full cart.

    Nothing earlier than what waits, or than the watermark ``now``, can still come, so a pause
    above ``gap_ms`` before that ends the visit too.
    """
    events = sorted(set(waiting), key=lambda event: event[:4])  # a copy has the same position
    due = [event for event in events if event[0] <= now]
    waiting, left = events[len(due):], []
    for event in [*due, None]:
        time = event[0] if event else waiting[0][0] if waiting else now + 1
        if last is not None and time - last > gap_ms:
            left += [(last, len(cart))] if cart else []
            cart, last = set(), None
        if event:
            last, (action, product) = time, event[4:]
            if product is not None and action == "addCart":
                cart.add(product)
            elif product is not None and action == "purchase":
                cart.discard(product)
    return waiting, cart, last, left


def abandoned_carts(events: DataFrame, gap_ms: int, delay: str) -> DataFrame:
    """Alerts on visits of a device to a category that ended with products in the cart, from a stream of ``COLUMNS``.

    Events wait until the watermark has passed them.  The visits of one ``key_group`` share a state
    and a timer, set for the first event or end of a visit that is due; an ended visit leaves the state.
    """
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        visits = {}
        for device, category, waiting, cart, last in json.loads(state.get[0]) if state.exists else []:
            visits[device, category] = [tuple(event) for event in waiting], set(cart), last
        for pdf in () if state.hasTimedOut else batches:
            for device, category, *event in zip(*(pdf[c].tolist() for c in COLUMNS)):
                if device != END or event[1]:  # the end of the input has no topic
                    visits.setdefault((device, category), ([], set(), None))[0].append(tuple(event))
        now, alerts, still_open, timers = state.getCurrentWatermarkMs(), [], [], []
        for visit, known in visits.items():
            waiting, cart, last, left = take_events(*known, now, gap_ms)
            alerts += [(*visit, *alert) for alert in left]
            if waiting or last is not None:
                still_open.append((*visit, waiting, sorted(cart), last))
                timers.append(min([event[0] for event in waiting[:1]] + ([last + gap_ms] if last is not None else [])))
        if still_open:
            state.update((json.dumps(still_open),))
            state.setTimeoutTimestamp(max(min(timers), now + 1, 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(alerts, columns=["device", "category", "last_time", "products"])

    timed = events.select(key_group("device", "category"), *COLUMNS, F.timestamp_millis("time").alias("at")).withWatermark("at", delay)
    return keyed_process(timed, ["key_group"], step, ALERT, "visits string", output_mode="append")


def start_cart_alerts(spark: SparkSession, root: str, checkpoint: str, gap_ms: int = GAP_MS, disorder_ms: int = DISORDER_MS) -> StreamingQuery:
    """Alerts from the events in ``root/parts``, appended to ``root/alerts``."""
    events = file_stream(spark, f"{root}/parts", f"device string, category string, {EVENT}")
    alerts = abandoned_carts(events, gap_ms, f"{disorder_ms + 1000} milliseconds")
    writer = alerts.writeStream.format("parquet").option("path", f"{root}/alerts").outputMode("append")
    with state_partitions(spark):
        return writer.option("checkpointLocation", f"{checkpoint}/alerts").trigger(availableNow=True).start()


def run_abandoned_carts(messages: DataFrame, root: str, checkpoint: str, gap_ms: int = GAP_MS, disorder_ms: int = DISORDER_MS) -> StreamingQuery:
    """Take all messages that are there, late ones to ``root/late``, then start the query that raises the alerts."""
    known = lambda rows: rows.where("device IS NOT NULL AND category IS NOT NULL")
    start_on_time(messages, root, f"{checkpoint}/parts", COLUMNS, known, disorder_ms).awaitTermination()
    return start_cart_alerts(messages.sparkSession, root, checkpoint, gap_ms, disorder_ms)


def close_carts(spark: SparkSession, root: str, checkpoint: str, gap_ms: int = GAP_MS, disorder_ms: int = DISORDER_MS) -> DataFrame:
    """End the input, which closes the visits still open; all alerts."""
    newest = spark.read.parquet(f"{root}/parts").agg(F.coalesce(F.max("time"), F.lit(0)) + 2 * (gap_ms + disorder_ms + 1000))
    end = newest.toDF("time").selectExpr(f"'{END}' AS device", "'' AS category", "time", "'' AS topic", "0 AS partition", "0L AS offset",
                                         "CAST(NULL AS STRING) AS event", "CAST(NULL AS STRING) AS product")
    end.write.mode("overwrite").parquet(f"{root}/parts/batch=-1")
    start_cart_alerts(spark, root, checkpoint, gap_ms, disorder_ms).awaitTermination()
    return spark.read.schema(ALERT).parquet(f"{root}/alerts")
