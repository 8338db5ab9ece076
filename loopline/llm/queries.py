"""Named jobs over a tables folder, one per operator, with production parameters.

Each takes (spark, tables_dir) and works on its whole table.  Labels are learned
only from documents outside a job's held-out fold, which CRC-32 of the id picks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.llm.byte_bpe import Vocabulary, decoded_bytes, token_ids
from loopline.llm.exact_duplicates import exact_duplicates
from loopline.llm.importance_resampling import resampling_scores
from loopline.llm.language_mixture import UNKNOWN, fit_languages, languages
from loopline.llm.line_quality import fit_quality, quality_score
from loopline.llm.near_duplicates import near_duplicates
from loopline.llm.source_mixing import mixing_plan, with_repeats, word_count
from loopline.llm.token_files import document_starts, read_token_files, write_token_files
from loopline.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from loopline.llm.url_reputation import judge_urls
from loopline.llm.vector_codes import nearest
from loopline.session import fresh_path
from loopline.sources.tables import read_table

URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/"))


def fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page address, by rule or by the reputation of its host.

    A page's address ends in the number of the document made from it; that
    document's labels are the page's outcome: bad if of low quality or toxic.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (
        (F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    number = F.expr(r"try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) as bigint)")
    outcomes = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return judge_urls(pages, outcomes, URL_RULES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    size = word_count(F.col("document.text"))
    return with_repeats(docs, mixing_plan(docs)).select("document.doc_id", size.alias("size"), "source_size", "target",
                                                        (size * F.col("repeats")).alias("taken"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which row of equal text stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled toxic documents, and unlabelled text, outside the held-out fold."""
    outside = fold(F.col("doc_id"), 5) != 0
    known = labels.where(outside & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic").alias("p")).first()["p"] or 0.0
    return fit_toxicity(docs.where(outside), known.where("toxic = 1").select("doc_id"), prior)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                       toxicity_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_digests(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests.

    ``ranks_file`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return digests_of_tokens(encoded_documents(docs, ranks_file))


def encoded_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add the columns token_ids and decoded (bytes) to documents."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = Vocabulary.from_file(path)
    return docs.withColumn("token_ids", token_ids(F.col("text"), vocabulary)) \
        .withColumn("decoded", decoded_bytes(F.col("token_ids"), vocabulary))


def digests_of_tokens(encoded: DataFrame) -> DataFrame:
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document and its share of the text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.select("doc_id", "text"), docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    found = docs.select("doc_id", held_out.alias("held_out"), languages(F.col("text"), model).alias("languages"))
    first = F.get("languages", F.lit(0))
    return found.select("doc_id", "held_out", F.coalesce(first["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(first["share"], F.lit(0.0)).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality_score(F.col("text"), fit_quality(docs, labels)).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, and the rank of the quarter drawn to resemble the benchmark's texts."""
    return resampling_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def stored_token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and describe each document.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    stored = read_token_files(spark, path).select("file", "doc_id", "offset", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return document_starts(stored.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")
