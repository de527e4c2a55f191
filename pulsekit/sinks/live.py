"""Delivery into live key-value and document stores through the caller's own client.

A client has ``put(name, entries)``, which sets every (id, value) of ``entries`` under ``name`` (a hash
or an index) and replaces what stands there, and may have ``close()``.  Setting an entry again
changes nothing, so whatever fails halfway is simply sent again.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from typing import Any

from pyspark.sql import DataFrame, Row

from pulsekit.session import ship_package

log = logging.getLogger(__name__)


def deliver(entries: DataFrame, open_client: Callable[[], Any], batch: int = 500, attempts: int = 4, pause_s: float = 0.5) -> None:
    """Write ``entries`` (name, id, value) in batches, each task through a client of its own.

    A failed batch is sent again through a new client, after a pause that doubles; after
    ``attempts`` failures the task fails, and with it the job once Spark has given the task up.
    The same holds for a client that can't be opened.  Where ``entries`` holds a (name, id) more than
    once, the largest value counts, so that a repeated task can't leave another one.
    """
    def send(rows: Iterator[Row]) -> None:
        client = None
        try:
            for name, group in groupby(rows, lambda row: row.name):
                while part := [(row.id, row.value) for row in islice(group, batch)]:
                    for attempt in range(1, attempts + 1):
                        try:
                            client = client or open_client()
                            client.put(name, part)
                            break
                        except Exception as error:
                            if attempt == attempts:
                                raise
                            log.warning("writing to %s failed, trying again: %s", name, error)
                            close(client)
                            client = None
                            time.sleep(pause_s * 2 ** (attempt - 1))
        finally:
            close(client)

    def close(client: Any) -> None:
        if hasattr(client, "close"):
            try:
                client.close()
            except Exception as error:  # what it has written is already there, or is sent again
                log.warning("closing a client failed: %s", error)

    ship_package()
    entries.groupBy("name", "id").agg({"value": "max"}).toDF("name", "id", "value").sortWithinPartitions("name").foreachPartition(send)
