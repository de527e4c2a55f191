"""User logic per key with state and event-time timers.

``keyed_process`` wraps ``applyInPandasWithState``: the user function sees
the key, an iterator of pandas batches of the key's new rows and a
``GroupState``; it may keep a value in the state, set an event-time timeout
and emit any number of rows.  Spark keeps the state in its checkpointed state
store, partitioned by key.

``device_sessions`` is the stock use: the open sessions of each device, closed
by event-time timers once no row can join them any more.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsekit.session import ship_package


def keyed_process(df: DataFrame, keys: list[str], fn: Callable[..., Iterator[pd.DataFrame]], output_schema: str,
                  state_schema: str, timeout: str = GroupStateTimeout.EventTimeTimeout,
                  output_mode: str = "update") -> DataFrame:
    """Run ``fn(key, batches, state)`` per key with keyed state and timers."""
    ship_package()
    return df.groupBy(*keys).applyInPandasWithState(fn, output_schema, state_schema, output_mode, timeout)


GROUPS = 512


def key_group(*keys: str) -> Column:
    """Number of the group that ``keys`` belong to; fixed, as it names the group's state in checkpoints.

    A call of the user function costs far more than a row, so many small keys share a call and its state.
    """
    return F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).cast("int").alias("key_group")


SESSION_SCHEMA = "device string, session_start bigint, session_end bigint, events bigint, closed boolean"


def merge_sessions(parts: list[tuple[int, int, int]], gap_ms: int) -> list[tuple[int, int, int]]:
    """Sessions (start, end, events) from parts of them in any order; a part may bridge two others."""
    merged: list[tuple[int, int, int]] = []
    for start, end, n in sorted(parts):
        if merged and start - merged[-1][1] <= gap_ms:
            first, last, before = merged.pop()
            start, end, n = first, max(last, end), before + n
        merged.append((start, end, n))
    return merged


def device_sessions(events: DataFrame, gap_ms: int = 1_800_000, delay: str = "7 days") -> DataFrame:
    """``span_sessions`` of a stream of parsed events (``device``, ``time``); rows without a device are left out."""
    return span_sessions(events.where(F.col("device").isNotNull()).select(
        "device", F.col("time").alias("start"), F.col("time").alias("end"), F.lit(1).cast("bigint").alias("events")), gap_ms, delay)


def span_sessions(parts: DataFrame, gap_ms: int, delay: str) -> DataFrame:
    """Session summaries per device from a stream of parts of sessions (device, start, end, events).

    A pause above ``gap_ms`` parts two sessions.  Every batch emits the sessions that it changed,
    keyed by device and start; where an earlier row moves a start, the old key is emitted once
    more with 0 events.  Sessions stay open to parts up to ``delay`` behind the newest.
    The devices of one ``key_group`` share a state and a timer, set for the session that closes first.
    """
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {device: [tuple(s) for s in sessions] for device, sessions in json.loads(state.get[0])} if state.exists else {}
        new = defaultdict(list)
        for pdf in () if state.hasTimedOut else batches:
            for device, *part in zip(*(pdf[c].tolist() for c in ("device", "start", "end", "events"))):
                new[device].append(tuple(part))
        watermark, rows, open_sessions = state.getCurrentWatermarkMs(), [], []
        for device in known.keys() | new.keys():
            before = known.get(device, [])
            now = merge_sessions(before + new[device], gap_ms) if device in new else before
            done = [s for s in now if s[1] + gap_ms <= watermark]
            still_open = now[len(done):]
            if still_open:
                open_sessions.append((device, still_open))
            rows += [(device, *s, True) for s in done]
            if device in new:
                same = set(before)
                rows += [(device, start, start, 0, True) for start in {s[0] for s in before} - {s[0] for s in now}]
                rows += [(device, *s, False) for s in still_open if s not in same]
        if open_sessions:
            state.update((json.dumps(open_sessions),))
            state.setTimeoutTimestamp(min(sessions[0][1] for _, sessions in open_sessions) + gap_ms)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(rows, columns=["device", "session_start", "session_end", "events", "closed"])

    timed = parts.select(key_group("device"), "device", "start", "end", "events", F.timestamp_millis("end").alias("event_ts")).withWatermark("event_ts", delay)
    return keyed_process(timed, ["key_group"], step, SESSION_SCHEMA, "sessions string")


def flag_unseen(batches: Iterator[pd.DataFrame], known: np.ndarray, bits: int, hashes: int, order: list[str], out_col: str) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, with ``out_col`` = 1 on the first row by ``order`` of each id that the Bloom filter ``known`` lacks.

    Ids are told by ``_h1`` and ``_h2``, two 64-bit hashes.  Rows pass on as they come; only the earliest row of each
    new id waits for the end, when the new ids are tested and added in ``order``.
    """
    def positions(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        h1, h2 = (rows[c].to_numpy(np.int64).view(np.uint64)[:, None] for c in ("_h1", "_h2"))
        at = (h1 + np.arange(hashes, dtype=np.uint64) * (h2 | np.uint64(1))) % np.uint64(bits)
        return (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    firsts = None
    for batch in batches:
        byte, bit = positions(batch)
        old = (known[byte] & bit != 0).all(axis=1)
        yield batch[old]
        rows = batch[~old] if firsts is None else pd.concat([firsts, batch[~old]])
        rows = rows.sort_values(order, kind="mergesort")
        again = rows.duplicated(["_h1", "_h2"])
        yield rows[again]
        firsts = rows[~again]
    if firsts is not None and len(firsts):
        unseen = np.zeros(len(firsts), bool)
        for i, (byte, bit) in enumerate(zip(*positions(firsts))):
            unseen[i] = not (known[byte] & bit).all()
            np.bitwise_or.at(known, byte, bit)
        yield firsts.assign(**{out_col: firsts[out_col].mask(unseen, 1)})


def first_seen_bloom(events: DataFrame, scope: list[str], id_col: str, order: list[str], out_col: str,
                     capacity: int = 1_000_000, fpp: float = 0.03, buckets: int = 16) -> DataFrame:
    """Streaming first-seen flags with bounded state: one Bloom filter per (scope, hash bucket).

    Each group's filter (``capacity / buckets`` ids at rate ``fpp``) is the
    group's state.  Rows of a batch are taken in ``order``; a row whose id the
    filter has not seen gets ``out_col`` = 1 and is added; every other row keeps
    its ``out_col``.  A repeat is never flagged (no false negatives); a first
    row may keep its flag on a false positive.  Batches must follow ``order``.
    A group's rows are never held together, only one for each new id.
    """
    from pulsekit.operators.firsts import bloom_parameters
    bits, hashes = bloom_parameters(max(1, capacity // buckets), fpp)
    cols = events.columns
    keyed = events.select("*", F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).alias("_bucket"),
                          F.xxhash64(F.lit("a"), F.col(id_col)).alias("_h1"),
                          F.xxhash64(F.lit("b"), F.col(id_col)).alias("_h2"))
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in events.schema.fields)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = (np.frombuffer(bytes(state.get[0]), dtype=np.uint8).copy() if state.exists
                 else np.zeros((bits + 7) // 8, dtype=np.uint8))
        for rows in flag_unseen(batches, known, bits, hashes, order, out_col):
            yield rows[cols]
        state.update((known.tobytes(),))

    ship_package()
    return keyed.groupBy(*scope, "_bucket").applyInPandasWithState(
        step, out_schema, "filter binary", "append", GroupStateTimeout.NoTimeout)
