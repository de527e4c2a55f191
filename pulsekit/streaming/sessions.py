"""Device sessions from a message stream, with late rows set aside.

Two queries share the work.  The first takes messages in arrival order, writes late rows to
``root/late`` and sums up the others: rows of one device within one slot as long as the gap
always share a session, so a busy device shrinks to one row a slot before any shuffle.  The
second joins these parts to sessions, kept per device in Spark's state store and closed by
event-time timers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators.parse import parse_app_events
from pulsekit.operators.windows import session_parts
from pulsekit.sinks.keyed import read_keyed
from pulsekit.streaming.jobs import start_keyed_counts
from pulsekit.streaming.keyed import span_sessions
from pulsekit.streaming.ordered import ARRIVAL, _latest_before, _start, latest_earlier
from pulsekit.streaming.sources import file_stream
from pulsekit.streaming.versioned import version_path

GAP_MS = 1_800_000
DISORDER_MS = 20_000


def start_on_time(messages: DataFrame, root: str, checkpoint: str, columns: list[str], shape: Callable[[DataFrame], DataFrame],
                  disorder_ms: int = DISORDER_MS) -> StreamingQuery:
    """Late rows (id, device, time) to ``root/late``, ``shape`` of the others' ``columns`` to ``root/parts``, per batch.

    A row is late when its time lies more than ``disorder_ms`` below the largest time that arrived before it.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = _latest_before(spark, f"{root}/maxtime", batch_id)
        newest = known.first()["max_time"] if known is not None else None
        rows = parse_app_events(batch, keep=ARRIVAL).select(*dict.fromkeys(["id", "device", "time", *columns, *ARRIVAL]))
        rows = latest_earlier(batch, rows, "_before")
        before = F.greatest("_before", F.lit(newest).cast("bigint"))
        late = F.coalesce(F.col("time") < before - disorder_ms, F.lit(False))
        rows = rows.select("id", *columns, late.alias("late")).persist()
        rows.where("late").select("id", "device", "time").write.mode("overwrite").parquet(f"{root}/late/batch={batch_id:08d}")
        shape(rows.where("NOT late").select(*columns)).write.mode("overwrite").parquet(f"{root}/parts/batch={batch_id:08d}")
        (rows.agg(F.greatest(F.max("time"), F.lit(newest).cast("bigint")).alias("max_time"))
         .write.mode("overwrite").parquet(version_path(f"{root}/maxtime", batch_id + 1)))
        rows.unpersist()

    return _start(messages, process, checkpoint, None)


def run_device_sessions(messages: DataFrame, root: str, checkpoint: str, gap_ms: int = GAP_MS,
                        disorder_ms: int = DISORDER_MS) -> StreamingQuery:
    """Take all messages that are there, then start the query that joins them to sessions.

    Both queries resume from their own folder under ``checkpoint``.  The second one starts when
    the first has ended, so it never sees a batch that may still be written again.
    """
    start_on_time(messages, root, f"{checkpoint}/parts", ["device", "time"], lambda rows: session_parts(rows, gap_ms), disorder_ms).awaitTermination()
    parts = file_stream(messages.sparkSession, f"{root}/parts", "device string, start bigint, end bigint, events bigint")
    # A row at the watermark itself would be dropped: stay a second behind the latest row still allowed.
    sessions = span_sessions(parts, gap_ms, f"{disorder_ms + 1000} milliseconds")
    return start_keyed_counts(sessions, ["device", "session_start"], f"{root}/sessions", f"{checkpoint}/sessions")


def closed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All sessions once the input has ended, which closes those still open."""
    return read_keyed(spark, f"{root}/sessions").where("events > 0").select("device", "session_start", "session_end", "events")
