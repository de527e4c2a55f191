"""Jobs that open an external resource once per partition."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators.partitions import RangeLookupClient, map_partitions
from pulsekit.plans.app_events import IP_REGION_ENRICH_SQL
from pulsekit.plans.common import events
from pulsekit.plans.outputs import write_side_output
from pulsekit.sources.tables import read_table


def partition_resource_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locate every event's IP with a lookup client opened once per partition and closed after it.

    The client reads the region file published for this run; rows are
    resolved batch by batch.  Columns: id, ip, province, city ('-' when not found).
    """
    ranges_path = write_side_output(spark, read_table(spark, base_dir, "ip_ranges")
                                    .select("ip_from", "ip_to", "province", "city").coalesce(1),
                                    "partition_resource_map", "ranges")

    def locate(client: RangeLookupClient, batch: pd.DataFrame) -> pd.DataFrame:
        prov, city = client.locate(batch["ip"])
        return pd.DataFrame({"id": batch["id"], "ip": batch["ip"], "province": prov, "city": city})

    return map_partitions(events(spark, base_dir).select("id", "ip"), lambda: RangeLookupClient(ranges_path),
                          locate, "id string, ip string, province string, city string")


# The same answer as the IP enrichment job, restricted to its columns.
PARTITION_RESOURCE_MAP_SQL = f"SELECT id, ip, province, city FROM ({IP_REGION_ENRICH_SQL})"
