"""The corpus pipeline: from raw documents to token ids, one written table per stage.

Each stage takes (spark, docs, tables_dir) and works on all that its predecessor
kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.llm.exact_duplicates import drop_exact_duplicates
from loopline.llm.near_duplicates import drop_near_duplicates
from loopline.llm.queries import encoded_documents, toxicity_model
from loopline.llm.source_mixing import mixed_documents
from loopline.llm.toxicity import toxicity_score
from loopline.session import fresh_path
from loopline.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal text, the one with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the budget of their source takes them."""
    return mixed_documents(docs)


def token_table(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encoded_documents(docs).select("doc_id", "source", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", source_mix),
    ("tokens", token_table),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
