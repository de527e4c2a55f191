"""Aggregates of the caller's own making, combined in every task before anything is shuffled."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.plans.outputs import stage
from pulsekit.session import ship_package


@dataclass
class Accumulator:
    """``create()`` an empty state, ``add(state, rows)`` a batch of rows, ``merge(state, other)``, and ``result(state)`` as rows.

    States must stay small however many rows they stand for; ``add`` and ``merge`` return the new state.
    """

    create: Callable[[], Any]
    add: Callable[[Any, pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], pd.DataFrame]


def accumulate(spark: SparkSession, df: DataFrame, keys: list[str], accumulator: Accumulator, schema: str,
               fan: int = 64, held: int = 10_000) -> DataFrame:
    """``accumulator`` over the rows of each key: the keys and the columns of ``schema``.

    Every task keeps a state per key and passes it on at its end, or when it holds ``held`` keys.  States
    of a key are then merged ``fan`` tasks at a time, in as many steps as that takes, so no task
    ever sees a whole group, nor all states of one.
    """
    ship_package()
    columns = [df.schema[key] for key in keys]
    key_schema = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)

    def rows_of(states: dict[tuple, Any]) -> pd.DataFrame:
        rows = [(*key, pickle.dumps(state)) for key, state in states.items()]
        return pd.DataFrame(rows, columns=[*keys, "state"])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False, sort=False):
                states[key] = accumulator.add(states[key] if key in states else accumulator.create(), rows)
            if len(states) >= held:
                yield rows_of(states)
                states = {}
        yield rows_of(states)

    def merged(table: pd.DataFrame) -> Any:
        first, *others = map(pickle.loads, table["state"])
        for other in others:
            first = accumulator.merge(first, other)
        return first

    def merge(table: pd.DataFrame) -> pd.DataFrame:
        return table.head(1)[[*keys, "part"]].assign(state=pickle.dumps(merged(table)))

    def finish(table: pd.DataFrame) -> pd.DataFrame:
        result = accumulator.result(merged(table))
        for place, key in enumerate(keys):
            result.insert(place, key, [table[key].iloc[0]] * len(result))
        return result

    states = df.mapInPandas(gather, f"{key_schema}, state binary").withColumn("part", F.spark_partition_id())
    while True:
        states = stage(spark, states, "accumulate", "states")
        if (states.agg(F.max("part")).first()[0] or 0) < fan:
            return states.groupBy(*keys).applyInPandas(finish, f"{key_schema}, {schema}")
        states = states.withColumn("part", F.floor(F.col("part") / fan).cast("int")).groupBy(*keys, "part").applyInPandas(
            merge, f"{key_schema}, part int, state binary")


def heavy_hitters(item: str, weight: str, share: float, error: float) -> Accumulator:
    """Items that carry at least ``share`` of all weight, from a summary of fixed size.

    The summary keeps 1 / ``error`` items at most.  Where there are more, all lose the weight of
    the largest one left out, so an item's ``weight`` falls short by at most ``error`` of the
    total.  No item below ``share - error`` is reported.  Results: item, weight, total.
    """
    most = int(np.ceil(1 / error))

    def trim(items: pd.Series) -> pd.Series:
        if len(items) <= most:
            return items
        items = items - np.partition(items.to_numpy(), len(items) - most - 1)[len(items) - most - 1]
        return items[items > 0]

    def plus(items: pd.Series, more: pd.Series) -> pd.Series:
        return trim(items.add(more, fill_value=0.0))

    def result(state: tuple[pd.Series, float]) -> pd.DataFrame:
        items, total = state
        found = items[items >= (share - error) * total]
        return pd.DataFrame({item: found.index.astype(object), weight: found.to_numpy(), "total": total})

    return Accumulator(create=lambda: (pd.Series(dtype="float64"), 0.0),
                       add=lambda state, rows: (plus(state[0], rows.groupby(item)[weight].sum()), state[1] + rows[weight].sum()),
                       merge=lambda state, other: (plus(state[0], other[0]), state[1] + other[1]), result=result)
