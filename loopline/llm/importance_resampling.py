"""Draw the documents that look most like a target text, by importance weights.

Texts become hashed counts of words and word pairs.  A bucket that the target
uses more than the corpus has a gain, the log ratio of the two rates, and a
document's weight is the mean gain over its features.  Adding Gumbel noise to
the weights and keeping the highest scores draws a sample without replacement in
which a document's chance grows with its weight.

Words are found by a pattern splitter of the tokenizers library, which needs no
training.  Every text is split once; its buckets are written to a table from
which both the corpus histogram and the weights are computed.

Defined results for odd input: null texts and texts without words have no
features and weight 0; ties in score go to the smaller id; rows that repeat an
id are scored and ranked alike, one after the other; an empty target or corpus
counts as having no features; texts are read whole; other columns are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from loopline.session import fresh_path

# Letters, digits and everything beyond ASCII; texts are lower-cased before.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BYTES_AT_ONCE = 1 << 20
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_ROW_IN_PARTITION = (1 << 33) - 1


def _slices(data: bytes) -> Iterator[bytes]:
    """The text in parts of about a megabyte, cut at spaces."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + BYTES_AT_ONCE)
        yield data[start:end if end >= 0 else len(data)]
        start = end if end >= 0 else len(data)


def window_hashes(text: str, splitter: Split, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and CRC-32 of every run of 1 to ``longest`` words joined by one space."""
    n_words, hashes = 0, []
    open_runs: list[list[int]] = [[] for _ in range(longest)]
    for data in _slices(text.encode().translate(_LOWER)):
        # One character per byte, so the splitter's offsets are offsets into the bytes.
        words = [data[a:b] for _, (a, b) in splitter.pre_tokenize_str(data.decode("latin-1"))]
        spaced, runs = [b" " + w for w in words], list(map(crc32, words))
        n_words += len(words)
        for n in range(longest):
            hashes.append(runs)
            # A run grows by the word behind it; the last one waits for the next slice.
            ending = open_runs[n] + runs
            open_runs[n] = ending[-1:]
            runs = list(map(crc32, spaced[len(words) + 1 - len(ending):], ending))
    return n_words, np.fromiter(chain.from_iterable(hashes), np.uint32)


def hashed_features(text: Column, longest: int = 2, buckets: int = 10_000) -> Column:
    """A struct of n_words and features: the bucket of every feature, as little-endian 16-bit numbers."""
    if buckets > 1 << 16:
        raise ValueError("a bucket is a 16-bit number")

    @F.arrow_udf("struct<n_words:long,features:binary>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = Split(Regex(WORD), "removed", invert=True)
        for texts in batches:
            found = [window_hashes(t.as_py() or "", splitter, longest) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()),
                 pa.array([(h % buckets).astype("<u2").tobytes() for _, h in found], pa.binary())], ["n_words", "features"])

    return hashed(text)


def histogram(hashed: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How often each bucket occurs in the column features; tasks send one count per bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["features"]:
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=buckets)
        yield pa.record_batch({"bucket": pa.array(np.arange(buckets)), "n": pa.array(total)})

    counts = hashed.select("features").mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[counts["bucket"].to_numpy(int)] = counts["n"].to_numpy(int)
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's rate in the target to that in the corpus, rounded down."""
    corpus_size, target_size = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampling_scores(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      percent: int = 25, least_words: int = 20, seed: int = 7, longest: int = 2,
                      buckets: int = 10_000) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    ``target`` holds the texts to resemble, in the same column.  ``percent`` of the
    documents with at least ``least_words`` words are drawn and get ranks from 1,
    the highest score first; the rank of all others is null.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "features")
    docs.select(F.col(doc_id).alias("doc_id"), hashed_features(F.col(text), longest, buckets).alias("h")) \
        .select("doc_id", "h.*").write.parquet(path)
    hashed = spark.read.parquet(path)
    wanted = target.select(hashed_features(F.col(text), longest, buckets).alias("h")).select("h.features")
    gains = bucket_gains(histogram(hashed, buckets), histogram(wanted, buckets))

    @F.arrow_udf("long")
    def mean_gain(features: pa.Array) -> pa.Array:
        rows = (np.frombuffer(f.as_buffer(), "<u2") for f in features)
        return pa.array([int(gains[r].sum()) // max(1, len(r)) for r in rows], pa.int64())

    scored = hashed.select("doc_id", F.floor(F.octet_length("features") / 2).alias("n_features"),
                           mean_gain("features").alias("weight"), (F.col("n_words") >= least_words).alias("eligible")) \
        .withColumn("score", F.col("weight") + F.coalesce(noise(F.col("doc_id"), seed), F.lit(0)))
    return _ranked(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add the rank of each drawn row: its place in its sorted partition plus the rows of those before."""
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("part", F.spark_partition_id()) \
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION)).checkpoint()
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("eligible").alias("eligible_rows"))
    everything = W.partitionBy(F.lit(0))
    parts = parts.select(
        "part", F.coalesce(F.sum("rows").over(everything.orderBy("part").rowsBetween(W.unboundedPreceding, -1)),
                           F.lit(0)).alias("before"),
        F.floor(F.sum("eligible_rows").over(everything) * percent / 100).alias("drawn"))
    place = F.col("before") + F.col("place") + 1
    return placed.join(parts, "part").withColumn("rank", F.when(F.col("eligible") & (place <= F.col("drawn")), place))


def resampled_documents(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The drawn documents themselves, all columns as they were."""
    drawn = resampling_scores(docs, target, doc_id, **options).where("rank is not null").select(F.col("doc_id").alias(doc_id))
    return docs.join(drawn.distinct(), doc_id, "left_semi").select(*docs.columns)
