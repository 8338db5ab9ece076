"""Exact duplicates of whole texts, found by combining copies in three stages.

Copies are first combined inside each scan task, then in salted digest groups,
then across the salts, so a text that makes up a third of the corpus reaches
the last stage as at most one row per salt.  Every stage groups by the digest
*and* the full normalised content, so texts that only share a digest stay apart.

Defined results for odd input: a null text counts as empty; texts that differ
only in runs of ASCII white space are equal; of equal texts the smallest id
stays, a null id only if there is no other; rows that repeat an id and its text
are all marked as kept, but dropping duplicates leaves one of them; an empty
table gives an empty result.  Other columns of the input are ignored, whatever
their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = 16,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Distinct contents held by more than one row: digest, content, keep_id, group_size."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("content"),
                       (F.spark_partition_id() % salts).alias("salt"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")) \
        .where("group_size > 1")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = 16,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    The stages above compare whole contents; a row then finds its group by the
    SHA-256 of its content, whatever ``digest`` the groups were formed with.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), sha256(normalised(F.col(text))).alias("text_sha256"))
    groups = duplicate_groups(docs, doc_id, text, salts, digest).select(
        "keep_id", "group_size", sha256(F.col("content")).alias("text_sha256"))
    found = rows.join(groups, "text_sha256", "left")
    return found.select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One input row per distinct text, the one with the smallest id, all columns as they were."""
    found = exact_duplicates(docs, doc_id, text).where("group_size > 1").groupBy("doc_id", "text_sha256") \
        .agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).checkpoint()

    def rows(condition: str, how: str) -> DataFrame:
        chosen = found.where(condition).select(F.col("doc_id").alias("of_id"), F.col("text_sha256").alias("of_text"))
        return docs.join(chosen, docs[doc_id].eqNullSafe(chosen["of_id"])
                         & (sha256(normalised(docs[text])) == chosen["of_text"]), how)

    # Rows that repeat both id and text are reduced to one; they are few, so only they are grouped.
    again = rows("kept and rows > 1", "left_semi")
    one = again.groupBy(again[doc_id], sha256(normalised(again[text]))).agg(
        F.min_by(F.struct(*[again[c] for c in docs.columns]), F.coalesce(again[text], F.lit(""))).alias("row"))
    return rows("not kept or rows > 1", "left_anti").unionByName(one.select("row.*"))
