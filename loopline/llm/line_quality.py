"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features and those of its two neighbours give
the evidence, transitions favour runs of like lines, and forward-backward gives
each line's probability of being good.  A document's quality is the mean of these,
weighted by line length, calibrated on labelled documents.

Defined results for odd input: a null or empty text is one empty line; without
labelled documents every score is 0.5; texts are read whole; repeated rows score
alike; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopline.llm.training_rows import sample_rows, with_sampled_labels

# Byte classes of a line: capital, small letter or non-ASCII, digit, blank, exclamation mark, bar, sentence mark, other.
CLASS = np.full(256, 7, np.uint8)
CLASS[[*range(65, 91)]], CLASS[[*range(97, 123), *range(128, 256)]], CLASS[[*range(48, 58)]] = 0, 1, 2
CLASS[[*range(9, 14), 32]], CLASS[33], CLASS[124], CLASS[[44, 46]] = 3, 4, 5, 6
FEATURES = 13


@dataclass
class QualityModel:
    """Standardisation, evidence weights, transition scores [from, to] and the calibration (slope, offset)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    calibration: tuple[float, float]


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines of a text."""
    lines = text.encode("utf-8").split(b"\n")
    seen: set[bytes] = set()
    counts = np.empty((len(lines), 8), np.float32)
    again = np.zeros((len(lines), 3), np.float32)  # the line before in this text, words like the one before, words seen
    for i, line in enumerate(lines):
        counts[i] = np.bincount(CLASS[np.frombuffer(line, np.uint8)], minlength=8)
        words = line.split()
        again[i] = (line in seen, sum(map(eq, words, words[1:])) / (len(words) or 1),
                    1 - len(set(words)) / (len(words) or 1))
        seen.add(line)
    length = counts.sum(axis=1)
    share = counts / np.maximum(length, 1)[:, None]
    words = counts[:, 3] + 1
    return np.column_stack([share, np.log1p(length), again, np.minimum(length / words, 30)]).astype(np.float32), length


def _evidence(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Features of each line, of the line before and the line after (zero beyond the text), and a constant."""
    first = np.cumsum(sizes) - sizes
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first], after[first + sizes - 1] = 0, 0
    return np.column_stack([features, before, after, np.ones(len(features), np.float32)])


def marginals(evidence: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a good line, and the expected number of each transition, by forward-backward.

    ``evidence`` is the score for good against bad; the chains lie one after another.
    All chains advance together, longest first, so that each step is one array operation.
    """
    order = np.argsort(-sizes, kind="stable")
    start, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
    alive = [int(np.searchsorted(-size, -t, side="left")) for t in range(int(size[0]) if len(size) else 0)]
    push = np.exp(transitions - transitions.max())
    own = np.column_stack([1 / (1 + np.exp(np.clip(evidence, -30, 30))), 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))])
    forward, backward = own.copy(), np.ones_like(own)
    for t in range(1, len(alive)):
        at = start[:alive[t]] + t
        f = (forward[at - 1] @ push) * own[at]
        forward[at] = f / f.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = start[:alive[t]] + t
        ahead = own[at] * backward[at]
        pairs = forward[at - 1][:, :, None] * push * ahead[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = ahead @ push.T
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def _ascend(gradient_of, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on a gradient that points uphill."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient_of(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return x


@F.arrow_udf(T.StructType().add("lines", T.ArrayType(T.FloatType())).add("lengths", T.ArrayType(T.FloatType())))
def document_lines(texts: pa.Array) -> pa.Array:
    found = [line_features(t.as_py() or "") for t in texts]
    kind = pa.list_(pa.float32())
    return pa.StructArray.from_arrays([pa.array([f.ravel() for f, _ in found], kind), pa.array([n for _, n in found], kind)],
                                      ["lines", "lengths"])


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                documents_per_label: int = 3_000) -> QualityModel | None:
    """Fit on a hash sample of about so many good and so many bad documents.

    ``labels`` has doc_id and label (1 good, 0 bad; null is left out).  Lines
    take the label of their document; calibration restores the labels' true shares.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), "label").where("label is not null").distinct()
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = with_sampled_labels(texts, sample_rows(known, documents_per_label)) \
        .select("label", document_lines("text").alias("d")).select("label", "d.lines", "d.lengths").toPandas()
    if len(shares) < 2 or rows["label"].nunique() < 2:
        return None
    sizes = rows["lengths"].map(len).to_numpy()
    features, lengths = np.concatenate(rows["lines"]).reshape(-1, FEATURES), np.concatenate(rows["lengths"])
    label = rows["label"].to_numpy(float)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    evidence = _evidence((features - mean) / scale, sizes)
    good = np.repeat(label, sizes)
    # Every document has the same say, however many lines it has.
    say = np.repeat(1 / sizes, sizes)
    pairs = np.array([[((1 - label) * (sizes - 1) / sizes).sum(), 0], [0, (label * (sizes - 1) / sizes).sum()]])
    width = evidence.shape[1]

    def uphill(x: np.ndarray) -> np.ndarray:
        p, expected = marginals(evidence @ x[:width], sizes, x[width:].reshape(2, 2))
        moves = pairs / max(pairs.sum(), 1e-9) - expected / max(expected.sum(), 1e-9)
        return np.append((say * (good - p)) @ evidence / len(sizes), 0.1 * moves.ravel()) - 1e-3 * x

    x = _ascend(uphill, np.zeros(width + 4), 150, 0.05)
    model = QualityModel(mean, scale, x[:width], x[width:].reshape(2, 2), (1.0, 0.0))
    raw = _logit(_document_means(marginals(evidence @ model.weights, sizes, model.transitions)[0], lengths, sizes))
    weight = np.where(label == 1, shares[1] / (label == 1).sum(), shares[0] / (label == 0).sum())
    inputs = np.column_stack([raw, np.ones(len(raw))])
    slope, offset = _ascend(lambda c: (weight * (label - 1 / (1 + np.exp(-np.clip(inputs @ c, -30, 30))))) @ inputs / weight.sum(),
                            np.array([1.0, 0.0]), 400, 0.05)
    model.calibration = (float(slope), float(offset))
    return model


def _document_means(p: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    first = np.cumsum(sizes) - sizes
    weight = lengths + 1
    return np.add.reduceat(p * weight, first) / np.add.reduceat(weight, first)


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The probability that a text is of good quality."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if not len(texts):
                yield pa.array([], pa.float64())
                continue
            found = [line_features(t.as_py() or "") for t in texts]
            sizes = np.array([len(n) for _, n in found])
            features = (np.concatenate([f for f, _ in found]) - model.mean) / model.scale
            p, _ = marginals(_evidence(features, sizes) @ model.weights, sizes, model.transitions)
            raw = _logit(_document_means(p, np.concatenate([n for _, n in found]), sizes))
            yield pa.array(1 / (1 + np.exp(-np.clip(model.calibration[0] * raw + model.calibration[1], -40, 40))))

    return score(text)
