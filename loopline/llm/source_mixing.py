"""Mix sources to target weights by cutting each source at its exact word budget.

Every document gets a hash-random key.  Within a source, documents are split
into equal ranges of that key, the ranges' sizes are summed and prefix-summed,
and only the range that holds the cut is ordered document by document.  The
result is one small row per source (the plan): how many whole epochs to take,
and up to which key the next epoch goes.  Applying the plan moves no texts.

Defined results for odd input: a null text has size 0; a null source is a source
of its own and comes last; a source of size 0 has target 0; documents with equal
keys go by id, and rows that repeat an id are taken alike; an empty table gives
an empty plan.  Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000
KEY_SPACE = 1 << 40
# A plan has one row per source; beyond this many Spark joins it by shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_key(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(KEY_SPACE))


def source_targets(totals: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to per-source totals (source, source_size).

    Sources in code-point order take the weights in turn.  Their targets add up
    to ``share`` times all sizes.  No target exceeds ``most_epochs`` times its
    source's size; what a capped source leaves goes to the others by weight.
    """
    by_name = W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    everything = W.partitionBy(F.lit(0))
    by_ratio = everything.orderBy("_ratio", "source")
    t = totals.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most_epochs)))
    t = t.withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    # If all sources before this one are capped, the others share the rest at this level per unit of weight.
    capped = F.coalesce(F.sum("_cap").over(by_ratio.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_ratio.rowsBetween(0, W.unboundedFollowing))
    t = t.withColumn("_level", (F.sum("source_size").over(everything) * F.lit(float(share)) - capped) / open_weight)
    level = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_cap"), F.coalesce(level * F.col("_weight"), F.col("_cap")))
    return t.withColumn("target", target).drop("_weight", "_cap", "_ratio", "_level")


def mixing_plan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """One row per source: source_size, target, whole epochs, and the cut (key, id) of the next epoch.

    A document at the cut is taken if at least half of it lies within the budget.
    """
    sized = docs.select(F.col(source).alias("source"), random_key(F.col(doc_id), seed).alias("key"),
                        F.col(doc_id).alias("doc_id"), word_count(F.col(text)).alias("size")) \
        .where("size > 0").checkpoint()
    totals = docs.select(F.col(source).alias("source")).distinct().join(
        sized.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
        F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", F.coalesce("source_size", F.lit(0).cast("long")).alias("source_size"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))
    targets = source_targets(totals, weights, share, most_epochs) \
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0).cast("long")) \
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")) \
        .withColumn("width", F.ceil(F.lit(KEY_SPACE) / F.ceil((F.col("rows") + 1) / ROWS_PER_RANGE))).checkpoint()

    named = _small(targets.select(F.col("source").alias("name"), "rest", "width"))
    ranged = sized.join(named, F.col("source").eqNullSafe(F.col("name"))) \
        .withColumn("range", F.floor(F.col("key") / F.col("width")))
    in_source = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"), F.first("rest").alias("rest")) \
        .withColumn("before", F.coalesce(F.sum("range_size").over(in_source), F.lit(0).cast("long")))
    # Only the range in which the budget ends needs its documents in order.
    cut = ranges.where("before < rest and before + range_size >= rest") \
        .select(F.col("source").alias("cut_source"), F.col("range").alias("cut_range"), "before")
    in_range = W.partitionBy("source").orderBy("key", "doc_id").rangeBetween(W.unboundedPreceding, W.currentRow)
    ordered = ranged.join(_small(cut), F.col("source").eqNullSafe(F.col("cut_source"))
                          & (F.col("range") == F.col("cut_range"))) \
        .groupBy("source", "key", "doc_id", "before", "rest").agg(F.sum("size").alias("size")) \
        .withColumn("up_to", F.col("before") + F.sum("size").over(in_range))
    last = ordered.where(F.col("up_to") - F.col("size") / 2 <= F.col("rest")).groupBy("source", "before").agg(
        F.max(F.struct("key", "doc_id")).alias("last"))
    ends = cut.join(last.select(F.col("source").alias("name"), "last"),
                    F.col("cut_source").eqNullSafe(F.col("name")), "left") \
        .join(targets.select(F.col("source").alias("of"), "width"), F.col("cut_source").eqNullSafe(F.col("of"))) \
        .select("cut_source", F.coalesce("last", F.struct(
            F.ceil(F.col("cut_range") * F.col("width")).cast("long").alias("key"),
            F.lit(None).cast(docs.schema[doc_id].dataType).alias("doc_id"))).alias("cut"))
    return targets.join(ends, F.col("source").eqNullSafe(F.col("cut_source")), "left") \
        .select("source", "source_size", "target", "epochs", "cut").checkpoint()


def _small(per_source: DataFrame) -> DataFrame:
    """Broadcast a table of one row per source while it is short; else leave the join to Spark."""
    return F.broadcast(per_source) if per_source.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES else per_source


def with_repeats(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source",
                 seed: int = 17) -> DataFrame:
    """Each document as a struct ``document``, with repeats (how often the mix takes it), source_size and target."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.struct(
        random_key(F.col(doc_id), seed).alias("key"), F.col(doc_id).alias("doc_id")).alias("here"))
    extra = F.coalesce(F.col("here") <= F.col("cut"), F.lit(False)).cast("long")
    return rows.join(_small(plan), F.col("document")[source].eqNullSafe(F.col("source"))).select(
        "document", (F.col("epochs") + extra).alias("repeats"), "source_size", "target")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as its source's budget takes it, columns as they were."""
    taken = with_repeats(docs, mixing_plan(docs, **options)).where("repeats > 0")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))).select("document.*")
