"""Lookups against IPv4 range tables.

The range join turns ``ip_from <= n <= ip_to`` into an equi-join on the /16
prefix of the address: each range is expanded to the prefixes it covers, each
event carries its own prefix, and the ``between`` test runs after the hash
match.  Spark broadcasts the range side when its size in bytes allows it;
otherwise both sides shuffle on the prefix and adaptive execution splits a hot
prefix.  Rows without a valid address get a negative,
never-matching prefix spread over 1024 values so they do not pile up in one
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.net import ipv4_to_number

PREFIX_BITS = 16


def expand_ranges(ranges: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (range, /16 prefix it covers)."""
    step = 1 << PREFIX_BITS
    return (ranges.where(F.col("ip_from") <= F.col("ip_to"))
            .select(F.explode(F.sequence(F.floor(F.col("ip_from") / step), F.floor(F.col("ip_to") / step)))
                    .alias("_prefix"), "ip_from", "ip_to", *cols))


def lookup_ip(df: DataFrame, ranges: DataFrame, ip_col: str, cols: list[str],
              prefix: str = "_r_") -> DataFrame:
    """Left-join the range holding ``ip_col``; adds ``prefix + c`` for each of ``cols``
    and ``prefix + 'found'`` (boolean)."""
    step = 1 << PREFIX_BITS
    side = expand_ranges(ranges, cols).select(
        F.col("_prefix").alias("_k"), F.col("ip_from").alias("_lo"), F.col("ip_to").alias("_hi"),
        *[F.col(c).alias(prefix + c) for c in cols], F.lit(True).alias(prefix + "found"))
    num = ipv4_to_number(F.col(ip_col))
    left = (df.withColumn("_n", num)
            .withColumn("_k", F.coalesce(F.floor(F.col("_n") / step),
                                         F.lit(-1) - F.pmod(F.xxhash64(*df.columns), F.lit(1024)))))
    cond = (left["_k"] == side["_k"]) & (left["_n"] >= side["_lo"]) & (left["_n"] <= side["_hi"])
    out = left.join(side, cond, "left")
    return (out.drop(left["_k"]).drop(side["_k"]).drop("_n", "_lo", "_hi")
            .withColumn(prefix + "found", F.coalesce(F.col(prefix + "found"), F.lit(False))))


def enrich_ip(df: DataFrame, ranges: DataFrame, ip_col: str = "ip", default: str = "-",
              province_col: str = "province", city_col: str = "city") -> DataFrame:
    """Replace ``province``/``city`` with the looked-up ones; ``default`` for both when not found."""
    base = df.drop(*[c for c in (province_col, city_col) if c in df.columns])
    out = lookup_ip(base, ranges, ip_col, ["province", "city"])
    found = F.col("_r_found")
    return (out.withColumn(province_col, F.when(found, F.col("_r_province")).otherwise(F.lit(default)))
            .withColumn(city_col, F.when(found, F.col("_r_city")).otherwise(F.lit(default)))
            .drop("_r_province", "_r_city", "_r_found"))


def ip_label(df: DataFrame, ranges: DataFrame, ip_col: str = "ip", label_col: str = "label") -> DataFrame:
    """``province-city`` of the range holding the address (null city as empty); null when not found."""
    out = lookup_ip(df, ranges, ip_col, ["province", "city"])
    label = F.concat_ws("-", F.col("_r_province"), F.coalesce(F.col("_r_city"), F.lit("")))
    return (out.withColumn(label_col, F.when(F.col("_r_found"), label))
            .drop("_r_province", "_r_city", "_r_found"))


def narrowest_block(addresses: DataFrame, address: str, blocks: DataFrame, cols: list[str]) -> DataFrame:
    """``address`` and the ``cols`` of the smallest block holding it (ties: smallest ``cols``); others give no row.

    Blocks may nest and overlap.  A block of up to 2^k addresses touches at most two aligned
    cells of that size, so an address meets only the few blocks of each size in its own cell.
    Only sizes that occur are looked up: each is one more row per address to shuffle.
    """
    size = F.col("ip_to") - F.col("ip_from")
    level = F.length(F.bin(size))
    sized = blocks.where("ip_from <= ip_to").select("ip_from", "ip_to", F.struct(size.alias("size"), *cols).alias("_block"), level.alias("_level"))
    cells = sized.withColumn("_cell", F.explode(F.array_distinct(F.array(F.expr("shiftright(ip_from, _level)"), F.expr("shiftright(ip_to, _level)")))))
    levels = [row[0] for row in sized.select("_level").distinct().collect()]  # 32 at most
    own = addresses.select(address, F.explode(F.array(*map(F.lit, sorted(levels))).cast("array<int>")).alias("_level")).withColumn(
        "_cell", F.expr(f"shiftright(`{address}`, _level)"))
    met = own.join(cells, ["_level", "_cell"]).where(F.col(address).between(F.col("ip_from"), F.col("ip_to")))
    return met.groupBy(address).agg(F.min("_block").alias("_block")).select(address, *[F.col("_block")[c].alias(c) for c in cols])
