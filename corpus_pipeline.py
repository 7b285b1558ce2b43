"""Turns raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the last one
returns their token ids.  ``run`` writes every stage's result and reads it back, so a
lost executor costs at most one stage's work.

Every row is judged on its own: rows with a missing or repeated doc_id neither vanish nor
decide over others, documents may have further columns of any name, and an empty table
stays empty.  Null and empty texts fail the quality rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm import decontamination, jaccard, pieces, pii, quality
from churnlift.llm.common import read, staged


def select_rows(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], how: str = "left_semi") -> DataFrame:
    """The rows whose doc_id choose returns (or does not, with left_anti), after numbering them anew.

    Numbers follow the position of a row in its file, so both sides of the join see the same ones.
    """
    row = "_".join(["row", *docs.columns])      # a name that no column has
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    chosen = choose(numbered.withColumn("doc_id", F.col(f"`{row}`"))).select(F.col("doc_id").alias(row)).distinct()
    return numbered.join(chosen, row, how).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return select_rows(docs, lambda rows: quality.quality_report(rows).filter("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, the first, of every group of near copies; equal rows are copies too."""
    return select_rows(docs, lambda rows: jaccard.link_documents(rows).filter("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    benchmark = read(spark, folder, "benchmark")
    return select_rows(docs, lambda rows: decontamination.find_leaks(rows, benchmark), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind in angle brackets, and counts the characters anew."""
    found = pii.find_pii(docs.select(F.struct("*").alias("document"), "text")).withColumn("text", pii.mask())
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and token_ids of every document."""
    return pieces.encode_texts(docs).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
