"""Nearest neighbours by randomly rotated one-bit codes with error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.plans.outputs import stage
from pulsekit.session import ship_package
from pulsekit.sources.tables import read_table

#: Code bits per dimension: vectors are padded with zeros before the rotation, for tighter bounds.
BITS_PER_DIMENSION = 4
#: Width of the error bound in standard deviations; a true neighbour falls outside about once in 10,000 times.
WIDTH = 4.0
ROWS, QUERIES = 8192, 1024


def rotation(dims: int, seed: int = 5) -> np.ndarray:
    """A random orthonormal map from ``dims`` to ``BITS_PER_DIMENSION`` times as many dimensions."""
    gauss = np.random.default_rng(seed).standard_normal((dims * BITS_PER_DIMENSION, dims))
    return np.linalg.qr(gauss)[0].T


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated unit vector, and two correction scalars.

    With x the code's unit vector (signs over sqrt(bits)) and o the rotated vector, the inner
    product of a unit query q with o is estimated as <x, q> / <x, o>; its error is at most the
    second scalar times ``WIDTH``, but for rare cases.
    """
    rotated = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ turn
    bits = rotated.shape[1]
    aligned = np.abs(rotated).sum(axis=1) / np.sqrt(bits)
    return np.packbits(rotated > 0, axis=1), 1 / aligned, np.sqrt(np.maximum(0, 1 - aligned**2)) / aligned / np.sqrt(bits - 1)


def estimates(codes: np.ndarray, scale: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Estimated cosines, one row per query, from packed bits."""
    rotated = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ turn
    signs = np.unpackbits(codes, axis=1, count=rotated.shape[1]).astype(np.float32)
    dots = 2 * rotated.astype(np.float32) @ signs.T - rotated.sum(axis=1, keepdims=True)
    return dots / np.sqrt(rotated.shape[1]) * scale


def _search(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest of a block of coded rows to each query: bounds choose what is compared exactly."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(rows) and len(queries):
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
        asked, sought = queries["vec_id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(np.float64)
        turn = rotation(vectors.shape[1])
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        near = estimates(codes, rows["scale"].to_numpy(), sought, turn)
        margin = WIDTH * rows["error"].to_numpy()
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        for query, vector, row in zip(asked, sought, near):
            low, high = row - margin, row + margin
            low[ids == query] = high[ids == query] = -np.inf
            least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            chosen = np.flatnonzero((high >= least) & (ids != query))
            scores = (vectors[chosen] * vector).sum(axis=1) / (lengths[chosen] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[chosen], -scores))[:k]
            found["query_id"] += [query] * len(best)
            found["vec_id"] += ids[chosen][best].tolist()
            found["score"] += scores[best].tolist()
    return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "vec_id": pa.array(found["vec_id"], pa.int64()), "score": pa.array(found["score"], pa.float64())})


def index_vectors(rows: DataFrame) -> DataFrame:
    """Code every vector: vec_id, dims, vector, code, scale, error.

    Null ids, null or empty vectors, zero vectors and vectors with null or non-finite
    components take no part.  A repeated id takes part once, with its smallest vector.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where("vec_id IS NOT NULL").where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def code(batches):
        for batch in batches:
            vectors = batch["vector"].to_numpy(zero_copy_only=False)
            dims = np.array([len(v) for v in vectors], np.int32)
            for n in np.unique(dims):
                part = batch.filter(pa.array(dims == n))
                codes, scale, error = encode(np.stack(vectors[dims == n]).astype(np.float64), rotation(n))
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(dims[dims == n]), part["vector"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale), pa.array(error)], ["vec_id", "dims", "vector", "code", "scale", "error"])

    return rows.mapInArrow(code, "vec_id long, dims int, vector array<double>, code binary, scale double, error double")


def nearest(spark: SparkSession, rows: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The k rows nearest by cosine to each row that ``is_query`` selects: query_id, rank, vec_id, score.

    ``rows`` has vec_id and vector; vectors are compared with those of equal length.  The index
    is cut into blocks of rows and the queries into blocks; each pair of blocks is one task's
    small piece of work, and the best k of each come together at the end.
    """
    ship_package()
    index = stage(spark, index_vectors(rows), "vector_search")
    blocks = max(1, -(-index.count() // ROWS))
    queries = index.where(is_query)
    asked = max(1, -(-queries.count() // QUERIES))
    part = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = index.withColumn("block", part(blocks, 1)).withColumn("asked", every(asked))
    right = queries.select("vec_id", "dims", "vector", part(asked, 2).alias("asked"), every(blocks).alias("block"))
    keys = ["dims", "block", "asked"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding."""
    rows = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(spark, rows, F.col("vec_id") % 50 == 0)
