"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(doc_id: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the id alone."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 30)) / float(1 << 30)


def sample_rows(ids: DataFrame, per_label: int, label: str = "label", doc_id: str = "doc_id", seed: int = 5) -> DataFrame:
    """About ``per_label`` rows of each label, picked by a hash of the id; all rows of smaller labels."""
    counts = ids.groupBy(label).count().collect()
    if not counts:
        return ids.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[label], per_label / r["count"])])
    return ids.where(hash_share(F.col(doc_id), seed) < share[F.col(label)])


def with_sampled_labels(docs: DataFrame, sampled: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Documents of a bounded sample; the sample is broadcast, so texts are not shuffled."""
    return docs.join(F.broadcast(sampled), doc_id)
