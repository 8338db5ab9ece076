"""The languages of a text as a mixture, inferred from letter trigrams.

Each language has trigram probabilities learned from labelled documents.  A text
is taken as a mixture of languages, and expectation-maximisation finds their
proportions.  Languages join the text's set, largest proportion first, as long
as each raises the likelihood by more than its penalty.

Defined results for odd input: null texts and texts without a letter have no
languages (``und``, score 0), as has every text when nothing was learned; of
equal proportions the language first in code-point order wins; texts are read
whole; repeated rows get the same result; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopline.llm.training_rows import sample_rows, with_sampled_labels

BUCKETS = 1 << 16
LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Language names in order, and trigram probabilities (bucket by language)."""

    names: list[str]
    probabilities: np.ndarray


def trigram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all trigrams around a letter; whatever is no letter counts as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(LETTER[codes], codes, 32)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    middle = codes[1:-1]
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (middle * np.uint32(0x85EBCA77)) + codes[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16))[middle != 32]


@F.arrow_udf(T.ArrayType(T.StructType().add("bucket", T.IntegerType()).add("n", T.LongType())))
def trigram_counts(texts: pa.Array) -> pa.Array:
    def counted(text: str | None) -> list[dict[str, int]]:
        buckets, n = np.unique(trigram_buckets(text or ""), return_counts=True)
        return [{"bucket": b, "n": c} for b, c in zip(buckets.tolist(), n.tolist())]

    return pa.array([counted(t.as_py()) for t in texts],
                    pa.list_(pa.struct([("bucket", pa.int32()), ("n", pa.int64())])))


def fit_languages(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  documents_per_language: int = 1_500) -> LanguageModel:
    """Learn trigram probabilities from a hash sample of about so many documents per language.

    ``labels`` has doc_id and label (the language; null is left out).
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), "label").where("label is not null").distinct()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = with_sampled_labels(texts, sample_rows(known, documents_per_language)) \
        .select("label", F.inline(trigram_counts("text"))).groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["label"].unique(), key=lambda x: x.encode("utf-8"))
    table = np.full((BUCKETS, len(names)), 0.05)
    np.add.at(table, (counts["bucket"].to_numpy(), np.searchsorted(np.array(names, object), counts["label"])), counts["n"])
    return LanguageModel(names, (table / table.sum(axis=0)).astype(np.float32) if names else table)


def mixture(text: str, model: LanguageModel, penalty: float = 3.0, steps: int = 12) -> list[tuple[str, float]]:
    """Languages of a text with their proportions, largest first."""
    buckets = trigram_buckets(text)
    if not len(buckets) or not model.names:
        return []
    counts = np.bincount(buckets, minlength=1)
    seen = np.flatnonzero(counts)
    counts, likelihood = counts[seen].astype(np.float32), model.probabilities[seen]

    def proportions(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
        share = np.full(likelihood.shape[1], 1 / likelihood.shape[1], np.float32)
        for _ in range(steps if len(share) > 1 else 0):
            share = share * ((counts / (likelihood @ share)) @ likelihood) / counts.sum()
        return share, float(counts @ np.log(likelihood @ share))

    order = np.argsort(-proportions(likelihood)[0], kind="stable")
    chosen, (share, fit) = order[:1], proportions(likelihood[:, order[:1]])
    for size in range(2, len(order) + 1):
        more_share, more_fit = proportions(likelihood[:, order[:size]])
        if more_fit - fit <= penalty * np.log(counts.sum() + 1):
            break
        chosen, share, fit = order[:size], more_share, more_fit
    found = sorted(zip(share.tolist(), chosen.tolist()), key=lambda x: (-x[0], x[1]))
    return [(model.names[i], min(1.0, s)) for s, i in found]


def languages(text: Column, model: LanguageModel) -> Column:
    """An array of (lang, share), largest share first; empty without a letter."""

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        for texts in batches:
            yield pa.array([[{"lang": name, "share": share} for name, share in mixture(t.as_py() or "", model)]
                            for t in texts], kind)

    return infer(text)
