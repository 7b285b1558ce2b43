"""Streaming jobs over the raw logs: run to the end of the available rows, return the table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlift.plans.models import job_folder
from churnlift.session import join_path
from churnlift.sources.schemas import SCHEMAS
from churnlift.session import is_local_path, local_exists
from churnlift.sources.tables import table_path
from churnlift.streaming import activity


def stream_source(data_dir: str, table: str) -> tuple[str, str | None]:
    """(folder, file pattern) to stream a table from: a table stored as one file is
    read from its folder with a file filter, a table stored as a folder directly."""
    path = table_path(data_dir, table)
    if is_local_path(path) and local_exists(path) and not _is_dir(path):
        return data_dir, f"{table}.parquet"
    return path, None


def _is_dir(path: str) -> bool:
    return os.path.isdir(path[len("file:"):] if path.startswith("file:") else path)


# Files per micro-batch: bounds a batch to about a hundred GB of parts of the usual size.
FILES_PER_BATCH = 1000


def _streamed(spark: SparkSession, data_dir: str, table: str, job: str, begin) -> DataFrame:
    """Runs the stream that ``begin`` starts over a table to its end and returns the upserted rows."""
    source, pattern = stream_source(data_dir, table)
    folder = activity.state_folder(spark, job_folder(spark, job, data_dir), source, pattern)
    out = join_path(folder, "output")
    query = begin(source, out, join_path(folder, "checkpoint"), pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return activity.current_rows(spark, out)


def streaming_activity(spark: SparkSession, data_dir: str, table: str, prefix: str) -> DataFrame:
    return _streamed(spark, data_dir, table, f"streaming_{prefix}_activity", lambda source, out, checkpoint, pattern:
                     activity.stream_activity(spark, source, SCHEMAS[table], prefix, out, checkpoint,
                                              files_per_trigger=FILES_PER_BATCH, file_pattern=pattern))


def streaming_app_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """App activity features per member, maintained by a stream over app_usage."""
    return streaming_activity(spark, data_dir, "app_usage", "app")


def streaming_web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web activity features per member, maintained by a stream over web_visits."""
    return streaming_activity(spark, data_dir, "web_visits", "web")


def streaming_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim summary per member, maintained by a stream over claims."""
    return _streamed(spark, data_dir, "claims", "streaming_claim_summary", lambda source, out, checkpoint, pattern:
                     activity.stream_claims(spark, source, SCHEMAS["claims"], out, checkpoint,
                                            files_per_trigger=FILES_PER_BATCH, file_pattern=pattern))
