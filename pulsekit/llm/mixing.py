"""Mix sources to target weights: hash-random order, distributed prefix sums, exact cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.llm.native import SPACE, word_count
from pulsekit.plans.outputs import stage
from pulsekit.sources.tables import read_table

#: Each source's random order is cut into so many ranges; prefix sums cross them by their totals.
RANGES_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Share the sum of all sizes among sources by weight, none above ``most`` times its size.

    ``sizes`` has one row (source, source_size) per source.  Sources in order of code
    points, null last, weigh ``weights``, repeating.  What a source can't take is shared by
    weight among the others: everyone rises to one level per unit of weight, or to its own
    limit.  With sources in order of limit per weight, that level is the highest one reached.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - full) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return rows.select("source", "source_size",
                       F.least(F.col("limit").cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                seed: int = 17, carry: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document the mix takes: doc_id, source, size, source_size, target, taken.

    Documents of a source stand in a random order fixed by a hash of doc_id.  The mix takes
    them from the start, whole rounds first where the target exceeds the source, and cuts at
    exactly the target (rounded to a word), inside a document if need be.  Null or empty texts
    have size 0 and are never taken; a null source is a source; repeated rows count each; an
    empty table gives no rows.  Documents without a doc_id stand by a hash of their text.  The
    columns named in ``carry`` come after these; others are ignored.
    """
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))
    rows = stage(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"), *carry)
                 .withColumn("range", F.shiftright("key", 63 - RANGES_BITS)), "source_mix")
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = stage(spark, ranges, "source_mix", "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most)
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(in_order), F.lit(0)))
    plan = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("of"), F.col("range").alias("in"), "before", "source_size", "target")
    plan = stage(spark, plan, "source_mix", "plan")  # Spark sees its size and picks the join
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    earlier = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    joined = joined.withColumn("position", position).withColumn("rounds", rounds)
    rest = budget - F.col("rounds") * F.col("source_size")
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("position")))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *carry)


def take_mixed(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each row as often as the mix takes it, the last copy cut to its words.

    Rows are numbered once and joined by number, so repeated and null doc_ids are as good as
    others.  The columns of ``docs`` stay.
    """
    name = "mixed" + "_" * max(map(len, docs.columns), default=0)  # no column of docs is called so
    numbered = stage(spark, docs.withColumn(name, F.monotonically_increasing_id()), "source_mix", "numbered")
    taken = mix_sources(spark, numbered, **options, carry=(name,)).where("taken > 0")
    taken = taken.select(F.col(name), F.struct("size", "taken").alias(name + "plan"))
    size, words_taken = F.col(name + "plan")["size"], F.col(name + "plan")["taken"]
    rows = numbered.join(taken, name)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(words_taken / size)))
    rows = rows.withColumn(name + "copy", copies)
    left = (words_taken - (F.col(name + "copy") - 1) * size).cast("int")
    cut = F.array_join(F.slice(F.split(F.regexp_replace("text", "^" + SPACE, ""), SPACE), 1, left), " ")
    return rows.withColumn("text", F.when(left >= size, F.col("text")).otherwise(cut)).select(*docs.columns)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix by weights 1, 2, 3 takes from each document."""
    return mix_sources(spark, read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
