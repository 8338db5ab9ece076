"""Nearest neighbours by cosine over one-bit codes of randomly rotated vectors.

A unit vector is rotated at random into more dimensions and only the signs are
kept, with one number that corrects for what the signs lose.  From these an
inner product with a query can be estimated, together with a bound on the
error.  Every vector whose upper bound reaches the k-th best lower bound is
compared again on the original vectors, so the codes decide only what to fetch.

Queries and vectors are compared block by block: each task holds one bounded
block of codes and one of queries.  Of identical vectors only the k + 1 with the
smallest ids are candidates, since no other copy can be among the k nearest.

Defined results for odd input: vectors that are null, zero, or hold null or
non-finite components take no part; vectors are compared only with those of the
same length; ties go to the smaller id; with fewer than k candidates all are
returned; of rows that repeat an id one, the least vector, is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODES_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 1_000
BITS_PER_DIMENSION = 8


def rotation(dimensions: int) -> np.ndarray:
    """Orthonormal directions that spread a vector over several bits per dimension."""
    bits = -(-dimensions * BITS_PER_DIMENSION // 8) * 8
    square = np.random.default_rng(dimensions).standard_normal((bits, dimensions))
    return np.linalg.qr(square)[0].T.astype(np.float32)


def _units(vectors: pa.ListArray) -> np.ndarray:
    table = np.array(vectors.to_pylist(), np.float64)
    table /= np.abs(table).max(axis=1, keepdims=True)
    return (table / np.linalg.norm(table, axis=1, keepdims=True)).astype(np.float32)


@F.arrow_udf(T.StructType().add("bits", T.BinaryType()).add("correction", T.FloatType()))
def one_bit_code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Packed signs of the rotated unit vector, and its inner product with them."""
    for vectors in batches:
        bits, correction = np.empty(len(vectors), object), np.empty(len(vectors), np.float32)
        lengths = vectors.value_lengths().to_numpy()
        for size in np.unique(lengths):
            at = np.flatnonzero(lengths == size)
            turned = _units(vectors.take(pa.array(at))) @ rotation(int(size))
            correction[at] = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            bits[at] = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
        yield pa.StructArray.from_arrays([pa.array(bits, pa.binary()), pa.array(correction)], ["bits", "correction"])


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two vectors in double precision."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, deviations: float = 2.0) -> DataFrame:
    """The k vectors nearest to each query, itself excluded: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  ``deviations`` widens the error
    bound: about so many standard deviations of the estimate.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.where(usable(F.col("embedding"))).groupBy("vec_id").agg(
            F.min(F.col("embedding").cast("array<double>")).alias("embedding"))

    everything, asked = prepared(vectors), prepared(queries).withColumnRenamed("vec_id", "query_id")
    copies = W.partitionBy("embedding").orderBy("vec_id")
    first = everything.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    blocks = -(-first.count() // CODES_PER_BLOCK) or 1
    query_blocks = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    codes = first.select("vec_id", F.size("embedding").alias("size"), one_bit_code("embedding").alias("code"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")) \
        .select("vec_id", "size", "code.*", "block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    spread = asked.select("query_id", "embedding", F.size("embedding").alias("size"),
                          F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("query_block"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(data: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))]
        ids, query_ids = data["vec_id"].to_numpy(), wanted["query_id"].to_numpy()
        if len(ids) and len(query_ids):
            packed = np.frombuffer(b"".join(data["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
            correction = data["correction"].to_numpy()[:, None]
            turned = _units(wanted["embedding"].combine_chunks()) @ rotation(wanted["size"][0].as_py())
            bits = signs.shape[1]
            error = deviations * np.sqrt(np.maximum(0, 1 - correction ** 2) / (bits - 1)) / correction
            for i in range(0, len(query_ids), 64):
                estimate = signs @ turned[i:i + 64].T / (np.sqrt(bits) * correction)
                estimate[ids[:, None] == query_ids[None, i:i + 64]] = -np.inf
                lower, best = estimate - error, min(k, len(ids))
                bar = np.partition(lower, len(ids) - best, axis=0)[len(ids) - best]
                row, column = np.nonzero((estimate + error >= bar) & np.isfinite(estimate))
                found.append((query_ids[i + column], ids[row], lower[row, column].astype(float),
                              (estimate + error)[row, column].astype(float)))
        return pa.table(dict(zip(("query_id", "vec_id", "lower", "upper"), map(np.concatenate, zip(*found)))))

    keys = ["size", "block", "query_block"]
    bounds = codes.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, lower double, upper double").checkpoint()
    best = W.partitionBy("query_id").orderBy(F.desc("lower"))
    bar = bounds.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k) \
        .groupBy("query_id").agg(F.min("lower").alias("bar"))
    score = cosine(F.col("embedding"), F.col("asked"))
    scored = bounds.join(bar, "query_id").where("upper >= bar").select("query_id", "vec_id") \
        .join(first, "vec_id").join(asked.select("query_id", F.col("embedding").alias("asked")), "query_id") \
        .select("query_id", "vec_id", score.alias("score"))
    ranked = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
