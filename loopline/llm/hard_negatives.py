"""Hard negatives: vectors of another label that score close below a positive.

Vectors are compared by whole-number inner products.  They are dealt into blocks,
and each block is an inverted multi-index: both halves of the vectors have a
small codebook, and a pair of centres is a cell.  A centre's inner product with
half a query, plus the half's length times the centre's radius, bounds what any
vector near that centre can add.  A heap visits a block's cells by the sum of
both bounds, highest first, and stops once the answer is certain: no cell left
can hold a better positive, or anything more for the score window of a negative.

The search runs twice: for the positives of every anchor, then for the negatives
within the windows that the positives' scores set.  Results are exact.  Codebooks
are fitted on a bounded sample of their block, but every vector is indexed.

Defined results for odd input: rows with a null label, a null or empty vector, or
a null or non-finite component take no part; vectors are compared only with those
of the same length; ties go to the smaller id; of rows that repeat an id one, the
least by label and vector, is used; an anchor without a positive, or a positive
without a fitting negative, gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 8_192
CENTRES = 4
SAMPLE_ROWS = 2_048
# Whole numbers are exact in 32-bit floats below this.
EXACT_SINGLE = 1 << 24


def _codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of half the vectors, the nearest centre of each row, and each centre's radius."""
    sample = half[:: -(-len(half) // SAMPLE_ROWS)]
    centres = np.unique(sample, axis=0)
    centres = centres[:: -(-len(centres) // CENTRES)].astype(float)

    def nearest(rows: np.ndarray) -> np.ndarray:
        return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)

    for _ in range(5):
        own = nearest(sample)
        for c in np.unique(own):
            centres[c] = sample[own == c].mean(axis=0)
    own, radius = nearest(half), np.zeros(len(centres))
    np.maximum.at(radius, own, np.linalg.norm(half - centres[own], axis=1))
    return centres, own, radius


class CellIndex:
    """A block of vectors in the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.middle = vectors.shape[1] // 2
        (self.left, a, self.left_radius), (self.right, b, self.right_radius) = map(
            _codebook, (vectors[:, :self.middle], vectors[:, self.middle:]))
        cell = a * len(self.right) + b
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.left) * len(self.right) + 1)).tolist()

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows, as (bound, first row, end), the highest bound on a row's score first."""
        first, second = query[:self.middle].astype(float), query[self.middle:].astype(float)
        a = self.left @ first + self.left_radius * np.linalg.norm(first)
        b = self.right @ second + self.right_radius * np.linalg.norm(second)
        by_a, by_b = np.argsort(-a).tolist(), np.argsort(-b).tolist()
        heap = [(-a[by_a[0]] - b[by_b[0]], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            cell = by_a[i] * len(b) + by_b[j]
            if self.starts[cell] < self.starts[cell + 1]:
                # A small allowance covers rounding in the bound.
                yield 1 + 1e-9 * abs(bound) - bound, self.starts[cell], self.starts[cell + 1]
            if j + 1 < len(by_b):
                heappush(heap, (-a[by_a[i]] - b[by_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(by_a):
                heappush(heap, (-a[by_a[i + 1]] - b[by_b[0]], i + 1, 0))

    def _scores(self, rows: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] @ query).astype(float)

    def positives(self, anchor: int, label: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``k`` other rows with the label."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for bound, start, end in self.visit(query):
            if len(ids) == k and bound < scores[-1]:
                break
            fits = start + np.flatnonzero((self.labels[start:end] == label) & (self.ids[start:end] != anchor))
            ids, scores = _first(np.append(ids, self.ids[fits]), np.append(scores, self._scores(fits, query)), k)
        return ids, scores

    def negatives(self, label: int, query: np.ndarray, windows: list[tuple[float, float]],
                  k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the first ``k`` rows of other labels within it."""
        found = [(np.empty(0, np.int64), np.empty(0))] * len(windows)
        lowest = min(low for low, _ in windows)
        for bound, start, end in self.visit(query):
            # Certain once no cell left reaches a window that still misses rows, or beats its last one.
            if all(bound < (s[-1] if len(s) == k else low) for (_, s), (low, _) in zip(found, windows)):
                break
            scores = self._scores(slice(start, end), query)
            fits = np.flatnonzero((scores >= lowest) & (self.labels[start:end] != label))
            ids, scores = self.ids[start + fits], scores[fits]
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    found[w] = _first(np.append(found[w][0], ids[inside]), np.append(found[w][1], scores[inside]), k)
        return found


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def whole_number_vector(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for an unusable vector."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(finite & (F.size(numbers) > 0), F.transform(
        numbers, lambda x: F.nvl(F.floor(x * scale).cast("double"), F.lit(0.0))))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = vectors.combine_chunks()
    table = rows.flatten().to_numpy().reshape(len(rows), -1)
    exact = table.shape[1] * np.abs(table).max() ** 2 < EXACT_SINGLE
    return table.astype(np.float32) if exact else table


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``rows`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id.
    A negative's score lies between ``low_percent`` and ``high_percent`` of the positive's.
    """
    usable = rows.select("vec_id", F.struct("label", whole_number_vector(F.col("embedding")).alias("vector")).alias("v")) \
        .where("v.label is not null and v.vector is not null").groupBy("vec_id").agg(F.min("v").alias("v")) \
        .select("vec_id", F.col("v.label").cast("long").alias("label"), "v.vector", F.size("v.vector").alias("size")) \
        .withColumn("anchor", anchors).checkpoint()
    counts = usable.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, anchor_blocks = max(1, -(-counts[0] // ROWS_PER_BLOCK)), max(1, -(-counts[1] // ANCHORS_PER_BLOCK))

    def dealt(ids: str, n: int) -> Column:
        return F.pmod(F.xxhash64(ids), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["size", "block", "anchor_block"]
    data = usable.select("vec_id", "label", "vector", "size", dealt("vec_id", blocks).alias("block"),
                         every(anchor_blocks).alias("anchor_block"))
    # New names for all columns keep both sides of the grouping apart.
    asked = usable.where("anchor").select(*[F.col(c).alias(c) for c in ("vec_id", "label", "vector", "size")],
                                          dealt("vec_id", anchor_blocks).alias("anchor_block"))

    def indexed(table: pa.Table) -> CellIndex:
        return CellIndex(table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"]))

    def find_positives(block: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(block) and len(wanted):
            index = indexed(block)
            for anchor, label, query in zip(wanted["vec_id"].to_pylist(), wanted["label"].to_pylist(), _matrix(wanted["vector"])):
                ids, scores = index.positives(anchor, label, query.astype(index.vectors.dtype), positives)
                out += zip([anchor] * len(ids), ids.tolist(), scores.tolist())
        return _table(out, ("anchor_id", "positive_id", "positive_score"))

    def find_negatives(block: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(block) and len(wanted):
            index = indexed(block)
            for anchor, label, query, found in zip(wanted["vec_id"].to_pylist(), wanted["label"].to_pylist(),
                                                   _matrix(wanted["vector"]), wanted["positives"].to_pylist()):
                windows = [(low_percent * p["positive_score"] / 100, high_percent * p["positive_score"] / 100) for p in found]
                best = index.negatives(label, query.astype(index.vectors.dtype), windows, negatives)
                out += [(anchor, p["positive_id"], n, int(p["positive_score"]), s)
                        for p, (ids, scores) in zip(found, best) for n, s in zip(ids.tolist(), scores.tolist())]
        return _table(out, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))

    near = data.groupBy(*keys).cogroup(asked.withColumn("block", every(blocks)).groupBy(*keys)).applyInArrow(
        find_positives, "anchor_id long, positive_id long, positive_score long")
    best = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = asked.join(near, asked["vec_id"] == near["anchor_id"]).drop("anchor_id").withColumn("block", every(blocks))
    close = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    hardest = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return close.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({n: pa.array([int(x) for x in c], pa.int64()) for n, c in zip(names, columns)})
