"""Helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from churnlift.session import checkpoint_root, join_path

# Texts whose Python objects exist at the same time in a task.
SLICE = 256


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes df to the shared checkpoint folder and reads it back.

    Later steps then read files that survive a lost executor instead of recomputing
    their input, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    path = join_path(checkpoint_root(spark), "churnlift", "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The column's UTF-8 bytes; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def id_bucket(id_column: str, buckets: int) -> Column:
    """A fixed bucket of a row: crc32 of its id as text, modulo buckets."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(buckets))


def slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of an Arrow batch, a few at a time, so that Python objects made from them stay few."""
    for start in range(0, len(texts), SLICE):
        yield texts.slice(start, SLICE).to_pylist()


def map_texts(function: Callable[[bytes], object], result: pa.DataType, texts: pa.Array) -> pa.Array:
    """function's value for every text; only a slice's values exist as Python objects at a time."""
    parts = [pa.array([function(text) for text in some], type=result) for some in slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], type=result)


def per_text(function: Callable[[bytes], object], result: pa.DataType, column: str = "text") -> Column:
    """function applied to the UTF-8 bytes of every text, in Arrow batches."""
    @arrow_udf(from_arrow_type(result))
    def apply(texts: pa.Array) -> pa.Array:
        return map_texts(function, result, texts)

    return apply(text_bytes(column))
