"""Corpus jobs: each applies one operator to the tables of a folder.

Every function takes (spark, folder) and returns one row per document or page unless
its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm import (collocations, decontamination, jaccard, language, licenses, lm, passages, pieces, pii, quality,
                           toxicity, webpages)
from churnlift.llm.common import id_bucket, read


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, exact and slightly misspelt."""
    return licenses.license_report(read(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.quality_report(read(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(id_bucket("doc_id", 4) == 2, F.lit(False))
    model = language.LanguageModel.fit(docs.filter(~held_out))
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.coalesce(id_bucket("doc_id", 5) == 0, F.lit(False))
    index = toxicity.fit_examples(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.pii_report(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return webpages.extract_pages(read(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return pieces.encode_texts(read(spark, folder, "documents")).select(
        "doc_id", "n_tokens", "token_ids",
        (F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), pieces.SPACE, " ")).alias("decodes"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(id_bucket("doc_id", 5) == 1, F.lit(False))
    model = lm.fit(docs.filter(~held_out))
    return lm.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that leaked into it."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return jaccard.link_documents(read(spark, folder, "documents"))


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(read(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that occur more than once."""
    found = passages.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
