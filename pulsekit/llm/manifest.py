"""Manifest of a dataset as a Merkle tree, with a proof for every document.

The tree is stored by content: a record leads from a node's digest to the digests below it.
Proofs are read off by descending from the root through these records, all documents at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.plans.outputs import stage
from pulsekit.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node.
FAN = 3
#: Levels that one record holds: a record's nodes reach down to at most FAN ** DEPTH children.
DEPTH = 5


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of all parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf(text: Column) -> Column:
    """Digest of a document's row, with ``text`` as its text: each value with its length in bytes, null as ``-``."""
    values = [(text if name == "text" else F.col(name)).cast("string") for name in FIELDS]
    return digest(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values))


def numbered(spark: SparkSession, nodes: DataFrame, order: list[Column]) -> DataFrame:
    """``nodes`` with ``place``, their position within ``tree`` by ``order``, and ``size``, the tree's number of nodes.

    Rows are sorted into ranges across the cluster; the ranges' row counts then give each its start.
    """
    ranges = nodes.repartitionByRange(F.col("tree").asc_nulls_first(), *order).sortWithinPartitions(F.col("tree").asc_nulls_first(), *order)
    rows = stage(spark, ranges.withColumn("row", F.monotonically_increasing_id()), "manifest", "sorted")
    part = F.shiftright("row", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    starts = parts.select(F.col("tree").alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"),
                          F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    starts = stage(spark, starts, "manifest", "starts")  # Spark sees its size and picks the join
    joined = rows.join(starts, F.col("tree").eqNullSafe(F.col("of")) & (F.shiftright("row", 33) == F.col("in")))
    return joined.withColumn("place", F.col("row") + F.col("shift")).drop("row", "of", "in", "shift")


def _levels(digests: Column, size: Column) -> Column:
    """All levels over ``digests``, lowest first; the tree stops growing where one node is left of its ``size``."""
    def above(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int")),
                           lambda i: F.sha2(F.array_join(F.slice(nodes, i * FAN + 1, FAN), ""), 256))
    widths = F.filter(F.array(*(F.lit(FAN**k) for k in range(DEPTH))), lambda width: width < size)
    return F.aggregate(widths, F.array(digests), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _siblings(levels: Column, child: Column) -> Column:
    """Digests beside the path from a record's top to ``child``, top first: those to the left and to the right."""
    def beside(height: Column) -> Column:
        width = F.pow(F.lit(FAN), height).cast("int")
        node = F.floor(child / width).cast("int")
        run = F.slice(levels[height], node - node % FAN + 1, FAN)
        return F.struct(F.array_join(F.slice(run, 1, node % FAN), "").alias("left"),
                        F.array_join(F.slice(run, node % FAN + 2, FAN), "").alias("right"))
    heights = F.sequence(F.size(levels) - 2, F.lit(0), F.lit(-1))
    return F.when(F.size(levels) > 1, F.transform(heights, beside)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))


def grow(spark: SparkSession, nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build every tree of ``nodes`` (tree, place, size, digest, item) up to one node.

    Returns the tops (tree, digest) and the records (digest, levels, items) of each step, lowest first.
    ``items`` is null but for a leaf, where it holds what stands for the leaf.
    """
    steps, tops = [], []
    while True:
        block = F.floor(F.col("place") / FAN**DEPTH)
        children = F.array_sort(F.collect_list(F.struct("place", "digest", "item")))
        records = nodes.groupBy("tree", "size", block.alias("block")).agg(children.alias("children"))
        records = records.withColumn("levels", _levels(F.col("children.digest"), F.col("size")))
        records = records.select("tree", "block", "size", F.element_at("levels", -1)[0].alias("digest"), "levels", F.col("children.item").alias("items"))
        records = stage(spark, records, "manifest", "records")
        steps.append(records.select("digest", "levels", "items"))
        done = F.col("size") <= FAN**DEPTH
        tops.append(records.where(done).select("tree", "digest"))
        rest = records.where(~done)
        if rest.isEmpty():
            break
        nodes = rest.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / FAN**DEPTH).alias("size"), "digest", F.lit(None).cast(nodes.schema["item"].dataType).alias("item"))
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found, steps


def descend(requests: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """Follow ``requests`` (digest, path, ...) through the records of ``steps`` down to the lowest nodes.

    All requests under one node travel as one row and part at the record that parts them, so
    every step handles as many rows as it has records.  ``path`` collects what lies beside the
    way, root first.  A request whose digest a step doesn't know waits for a lower step.
    """
    kept = [name for name in requests.columns if name not in ("digest", "path", "item")]
    for records in reversed(steps):
        found = requests.drop("item").join(records.dropDuplicates(["digest"]), "digest", "left")
        item = records.schema["items"].dataType.elementType
        levels = F.col("levels")
        below = F.transform(F.sequence(F.lit(0), F.size(levels[0]) - 1), lambda child: F.struct(
            levels[0][child].alias("digest"), F.concat("path", _siblings(levels, child)).alias("path"), F.get("items", child).alias("item")))
        same = F.array(F.struct("digest", "path", F.lit(None).cast(item).alias("item")))
        requests = found.select(*kept, F.inline(F.when(levels.isNull(), same).otherwise(below)))
    return requests


def prove(spark: SparkSession, docs: DataFrame, altered: Column) -> DataFrame:
    """Manifest and proofs of ``docs``; each row's proof is tried on the row with ``altered`` as its text.

    Documents of a source form a tree in order of doc_id (null first, then by digest); the sources'
    roots form one more in order of source, null first.  Returns doc_id, leaf, subroot,
    root, proof_sha256 (digest of all siblings up to the root), folded_root (what the altered row
    leads to) and verified.  Nulls are values of their own, repeated rows leaves of their own;
    other columns are ignored; an empty table gives no rows.
    """
    changed = F.when(~altered.eqNullSafe(F.col("text")), leaf(altered))
    leaves = docs.select(F.col("source").alias("tree"), leaf(F.col("text")).alias("digest"), F.struct("doc_id", changed.alias("changed")).alias("item"))
    leaves = numbered(spark, leaves, [F.col("item.doc_id").asc_nulls_first(), F.col("digest")])
    subroots, steps = grow(spark, leaves)
    sources = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest", F.lit(None).cast("int").alias("item"))
    sources = numbered(spark, sources, [F.col("source").asc_nulls_first()])
    roots, source_steps = grow(spark, sources)

    start = roots.select(F.col("digest").alias("root"), "digest", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    found = descend(start, [step.where("size(levels) > 1") for step in source_steps])
    found = descend(found.withColumn("subroot", F.col("digest")), steps)
    way = F.reverse("path")
    proof = F.sha2(F.array_join(F.transform(way, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
    folded = F.aggregate(way, F.coalesce("item.changed", "digest"), lambda node, beside: digest(beside["left"], node, beside["right"]))
    found = found.select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof of every document, tried on a copy of the table whose even rows lost their line ends."""
    even = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    return prove(spark, read_table(spark, base_dir, "documents"), F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
