"""Jobs that apply the operators of this package to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.common import read_table
from subsight.llm.embeddings import link_similar_vectors
from subsight.llm.html import extract_articles
from subsight.llm.jaccard import link_similar_documents
from subsight.llm.language import fit_language_model, language_of
from subsight.llm.mixing import mix_sources
from subsight.llm.packing import pack_documents
from subsight.llm.search import rank_documents
from subsight.llm.sharding import shard_documents
from subsight.llm.toxicity import TOXIC_SCORE, fit_toxicity_model, score_toxicity
from subsight.llm.urls import judge_urls


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their near-duplicate component: three-word shingles, similarity 0.9."""
    return link_similar_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw a third of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.accepted")


def run_page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    articles = extract_articles(read_table(spark, tables_dir, "pages"))
    return articles.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "article_path")


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of equal bytes that keep equal texts together."""
    text = F.col("text")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text), F.crc32(text.cast("binary"))).alias("link"),
        text.isNull().alias("empty"),
    )
    docs = docs.withColumn("link", F.when(~F.col("empty"), F.col("link"))).drop("empty")
    return shard_documents(docs, keep=("doc_id", "size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def run_page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with their near-duplicate component at cosine 0.9."""
    return link_similar_vectors(read_table(spark, tables_dir, "embeddings"))


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded training batches of all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def run_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a model that never saw the labels of a third of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.filter(~held_out).join(labels, "doc_id"))
    scored = score_toxicity(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def run_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
