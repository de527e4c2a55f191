"""Per-partition processing with a resource opened once per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from pulsekit.session import ship_package


def map_partitions(df: DataFrame, open_resource: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every Arrow batch of each partition.

    ``open_resource()`` runs once per partition (task) before its first batch;
    the resource's ``close()`` runs after the last one, also on failure.
    """
    ship_package()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            close = getattr(resource, "close", None)
            if close:
                close()

    return df.mapInPandas(run, schema)


class RangeLookupClient:
    """A region lookup client over an IPv4 range file (Parquet: ip_from, ip_to, province, city).

    Opening loads the sorted ranges once; ``locate`` resolves a batch of
    addresses with a binary search.
    """

    def __init__(self, path: str):
        import numpy as np
        import pyarrow.parquet as pq
        local = path[len("file:"):] if path.startswith("file:") else path
        table = pq.read_table(local, columns=["ip_from", "ip_to", "province", "city"]).to_pandas()
        table = table.sort_values("ip_from")
        self._np = np
        self.starts = table["ip_from"].to_numpy("float64")
        self.ends = table["ip_to"].to_numpy("float64")
        self.province = table["province"].to_numpy(object)
        self.city = table["city"].to_numpy(object)

    def locate(self, ips: pd.Series, default: str = "-") -> tuple[pd.Series, pd.Series]:
        np = self._np
        parts = ips.astype("string").str.extract(r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\Z")
        nums = parts.apply(pd.to_numeric, errors="coerce")
        ok = (nums.notna().all(axis=1) & (nums <= 255).all(axis=1)).to_numpy()
        n = (nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]).fillna(-1).to_numpy("float64")
        idx = np.searchsorted(self.starts, n, side="right") - 1
        safe = np.clip(idx, 0, max(len(self.starts) - 1, 0))
        hit = ok & (idx >= 0) & (len(self.starts) > 0)
        if len(self.starts):
            hit &= n <= self.ends[safe]
            prov = np.where(hit, self.province[safe], default)
            city = np.where(hit, self.city[safe], default)
        else:
            prov = city = np.full(len(ips), default, dtype=object)
        return pd.Series(prov, index=ips.index), pd.Series(city, index=ips.index)

    def close(self) -> None:
        self.starts = self.ends = self.province = self.city = None
