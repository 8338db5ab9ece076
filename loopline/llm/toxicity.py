"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so treating it as clean would teach
the wrong thing.  The non-negative positive-unlabelled risk corrects for them by
the class prior: the risk on unlabelled text less the prior's share of the risk
that the confirmed examples would cause as negatives, never below zero.

A document is described by its distinct words and their stems (first letters).
Only words and stems that are clearly more frequent in toxic examples get a
weight, so length alone never makes a text toxic.

Defined results for odd input: null, empty and wordless texts get the score of a
text without any weighted word; without toxic examples every score is 0; texts
are read whole; repeated rows score alike; other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopline.llm.training_rows import hash_share

STEM_LETTERS = 5
FEATURES = 1 << 22
WORDS = re.compile(r"[^\W\d_]+")
KEPT_WORDS = 500_000


@dataclass
class ToxicityModel:
    """A bias and the weights of hashed words and stems; an absent one weighs nothing."""

    bias: float = -50.0
    weights: dict[int, float] = field(default_factory=dict)


def _hashed(word: str) -> tuple[int, ...]:
    data = word.encode("utf-8")
    whole = _fnv(data)
    return (whole,) if len(word) <= STEM_LETTERS else (whole, _fnv(word[:STEM_LETTERS].encode("utf-8") + b"*"))


def _fnv(data: bytes) -> int:
    """FNV-1a, folded to the number of features."""
    h = 0x811C9DC5
    for b in data:
        h = (h ^ b) * 0x01000193 & 0xFFFFFFFF
    return h % FEATURES


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def word_features(texts: pa.Array) -> pa.Array:
    """Hashed distinct words and stems of each text; a stem counts once per word."""
    return pa.array([[f for w in sorted(set(WORDS.findall((t.as_py() or "").lower()))) for f in _hashed(w)]
                     for t in texts], pa.list_(pa.int32()))


def fit_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float, doc_id: str = "doc_id", text: str = "text",
                 most_toxic: int = 4_000, most_unlabelled: int = 8_000, seed: int = 3) -> ToxicityModel:
    """Fit on at most about ``most_toxic`` confirmed examples and ``most_unlabelled`` other texts.

    ``toxic_ids`` has the ids of confirmed toxic documents; ``prior`` is the
    share of toxic documents in ``docs``.  Both samples are picked by a hash of
    the id.  Equal texts count once.
    """
    n_toxic, n_docs = toxic_ids.count(), docs.count()
    if not n_toxic or not n_docs:
        return ToxicityModel()
    pick = hash_share(F.col("doc_id"), seed)
    confirmed = toxic_ids.select(F.col(doc_id).alias("doc_id")).where(pick < most_toxic / n_toxic) \
        .distinct().withColumn("toxic", F.lit(True))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")) \
        .join(F.broadcast(confirmed), "doc_id", "left") \
        .where(F.col("toxic") | (pick < most_unlabelled / n_docs)) \
        .select(F.coalesce("toxic", F.lit(False)).alias("toxic"), (pick < most_unlabelled / n_docs).alias("unlabelled"),
                word_features("text").alias("features"))
    table = rows.toArrow().combine_chunks()
    if not table.num_rows:
        return ToxicityModel()
    lists = table["features"].combine_chunks()
    return _fit(np.asarray(lists.offsets), lists.values.to_numpy(), table["toxic"].to_numpy(),
                table["unlabelled"].to_numpy(), prior)


def _fit(offsets: np.ndarray, features: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> ToxicityModel:
    rows = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    first = _first_of_equals(offsets, features)
    toxic, unlabelled = toxic & first, unlabelled & first
    n_toxic, n_unlabelled = max(1, toxic.sum()), max(1, unlabelled.sum())
    in_toxic = np.bincount(features[toxic[rows]], minlength=FEATURES)
    in_unlabelled = np.bincount(features[unlabelled[rows]], minlength=FEATURES)
    expected = n_toxic * (in_unlabelled + 0.5) / n_unlabelled
    surplus = (in_toxic - expected) / np.sqrt(expected + 1)
    chosen = np.flatnonzero((surplus > 4) & (in_toxic > 2.5 * expected))
    chosen = chosen[np.argsort(-surplus[chosen], kind="stable")][:2_000]
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    held = place[features] >= 0
    row, column = rows[held], place[features[held]]
    prior = float(np.clip(prior, 1e-4, 0.99))
    weights, bias = np.zeros(len(chosen)), np.log(prior / (1 - prior))
    moments = [np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)]
    for step in range(1, 401):
        margin = bias + np.bincount(row, weights[column], len(toxic))
        p = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
        # Logistic risks: confirmed examples as positives, then as negatives, and unlabelled text as negatives.
        as_negative = np.logaddexp(0, margin)
        clean_risk = as_negative[unlabelled].sum() / n_unlabelled - prior * as_negative[toxic].sum() / n_toxic
        clean_slope = unlabelled * p / n_unlabelled - prior * toxic * p / n_toxic
        # Below zero the model has begun to fit single documents: only undo that.
        slope = prior * toxic * (p - 1) / n_toxic + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(column, slope[row], len(chosen)) + 1e-4 * weights, slope.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient ** 2
        change = 0.05 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(float(bias), dict(zip(chosen.tolist(), weights.tolist())))


def _first_of_equals(offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
    """True for the first row of each distinct feature list."""
    seen: set[bytes] = set()
    first = np.zeros(len(offsets) - 1, bool)
    for i in range(len(first)):
        key = features[offsets[i]:offsets[i + 1]].tobytes()
        first[i] = key not in seen
        seen.add(key)
    return first


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for texts in batches:
            margins = np.full(len(texts), model.bias)
            for i, t in enumerate(texts):
                words = set(WORDS.findall((t.as_py() or "").lower()))
                new = words.difference(known)
                if new:
                    if len(known) > KEPT_WORDS:
                        known.clear()
                        new = words
                    for w in new:
                        known[w] = sum(model.weights.get(f, 0.0) for f in _hashed(w))
                margins[i] += sum(map(known.__getitem__, words))
            yield pa.array(1 / (1 + np.exp(-np.clip(margins, -40, 40))))

    return score(text)
