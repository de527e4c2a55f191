"""Pairs never seen before in a stream, remembered approximately in memory that grows with them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsekit.operators.firsts import bloom_parameters
from pulsekit.session import ship_package


class GrowingFilter:
    """A chain of Bloom filters; when the last one is full, one of twice its size follows.

    Each filter may err half as often as the one before, so together they err at most at
    ``error``, however many items come.  An item once added is always found.
    """

    def __init__(self, capacity: int, error: float, data: bytes = b"", held: int = 0):
        self.capacity, self.error, self.held, self.filters = capacity, error, held, []
        while data:
            size = (self._shape(len(self.filters))[0] + 7) // 8
            self.filters.append(np.frombuffer(data[:size], np.uint8).copy())
            data = data[size:]

    def _shape(self, place: int) -> tuple[int, int]:
        return bloom_parameters(self.capacity << place, self.error / 2 ** (place + 1))

    def _positions(self, place: int, items: np.ndarray) -> np.ndarray:
        bits, hashes = self._shape(place)
        return (items[:, :1] + np.arange(hashes, dtype=np.uint64) * (items[:, 1:] | np.uint64(1))) % np.uint64(bits)

    def knows(self, items: np.ndarray) -> np.ndarray:
        """Which of the items, two independent 64-bit hashes each, have been added (or look like it)."""
        found = np.zeros(len(items), bool)
        for place, bits in enumerate(self.filters):
            at = self._positions(place, items)
            found |= ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)
        return found

    def add(self, items: np.ndarray) -> None:
        """Remember items that the filter doesn't know."""
        while len(items):
            room = (self.capacity << len(self.filters)) - self.capacity - self.held  # of all filters so far
            if room <= 0:
                self.filters.append(np.zeros((self._shape(len(self.filters))[0] + 7) // 8, np.uint8))
                continue
            at = self._positions(len(self.filters) - 1, items[:room])
            np.bitwise_or.at(self.filters[-1], at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
            self.held, items = self.held + len(items[:room]), items[room:]

    def data(self) -> bytes:
        return b"".join(bits.tobytes() for bits in self.filters)


def first_sightings(rows: DataFrame, pair: list[str], order: str, planned: int = 1_000_000, error: float = 0.003, buckets: int = 64) -> DataFrame:
    """Rows of a stream whose ``pair`` of columns no earlier row had; batches come in ``order``.

    Every row returned is the first with its values; of all firsts at most ``error`` are missed in
    the long run.  ``planned`` pairs fit the first filters, which are spread over ``buckets``
    parts of the state store; more pairs make them grow.
    """
    columns = rows.columns
    keyed = rows.select("*", F.pmod(F.xxhash64(*pair), F.lit(buckets)).alias("_bucket"),
                        *(F.xxhash64(F.lit(seed), *pair).alias(f"_hash{seed}") for seed in (1, 2)))

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = GrowingFilter(max(1, planned // buckets), error, *((bytes(state.get[0]), state.get[1]) if state.exists else ()))
        firsts = [batch.sort_values(order).drop_duplicates(pair) for batch in batches]
        firsts = pd.concat(firsts).sort_values(order).drop_duplicates(pair)
        items = firsts[["_hash1", "_hash2"]].to_numpy(np.int64).view(np.uint64)
        new = ~known.knows(items)
        known.add(items[new])
        state.update((known.data(), known.held))
        yield firsts.loc[new, columns]

    ship_package()
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields)
    return keyed.groupBy("_bucket").applyInPandasWithState(step, schema, "filters binary, held bigint", "append", GroupStateTimeout.NoTimeout)


def new_address_logins(logins: DataFrame, **options) -> DataFrame:
    """Successful logins from an address that the user never logged in from before."""
    rows = logins.where("result = 'success' AND ip IS NOT NULL AND user_id IS NOT NULL").select("seq", "user_id", "ip", "time")
    return first_sightings(rows, ["user_id", "ip"], "seq", **options)
