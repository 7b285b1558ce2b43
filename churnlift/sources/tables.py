"""Readers and writers of the raw member tables.

Tables are read with declared schemas: a stored column of another type is an
error, never a silent cast.  A split is a set of members; restricting a log to a
split is a semi-join on ``member_id``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.session import join_path
from churnlift.sources.schemas import RAW_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored column does not have its declared type."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return join_path(data_dir, f"{name}.{fmt}")


def _check_name(name: str) -> None:
    if name not in SCHEMAS:
        known = ", ".join(SCHEMAS)
        raise ValueError(f"unknown table {name!r}; expected one of {known}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Selects the declared columns of ``name``, failing on a missing or mistyped one."""
    schema = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one named table with its declared schema; an unknown name raises ``ValueError``.

    Parquet is read as stored and then checked against the declared types.  CSV
    has a header line, is parsed with the declared schema, treats a doubled
    quote as an escaped quote, and fails on a malformed row.
    """
    _check_name(name)
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), name)
    if fmt == "csv":
        return (spark.read.schema(SCHEMAS[name]).option("header", True)
                .option("escape", '"').option("mode", "FAILFAST").csv(path))
    raise ValueError(f"unsupported format {fmt!r}")


def is_missing_path(error: AnalysisException) -> bool:
    return (error.getCondition() or "") == "PATH_NOT_FOUND"


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Reads the named tables; a missing table is skipped, any other error raises."""
    out = {}
    for name in names:
        try:
            out[name] = read_table(spark, data_dir, name, fmt)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
    return out


def split_members(labels: DataFrame, split: str) -> DataFrame:
    """Distinct member ids of the label rows of one split."""
    return labels.where(F.col("split") == split).select("member_id").distinct()


def load_split(spark: SparkSession, data_dir: str, split: str,
               names: Iterable[str] = RAW_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The raw tables restricted to one split's members (semi-joins on member_id).

    A missing table is skipped.  Rows with a null member_id or a member absent
    from the labels belong to no split.
    """
    tables = read_tables(spark, data_dir, names, fmt)
    if "churn_labels" not in tables:
        raise ValueError("churn_labels is required to define a split")
    # A hash table of the member ids leaves the logs unsorted, so a task's memory doesn't grow with them.
    members = split_members(tables["churn_labels"], split).hint("shuffle_hash")
    return {name: df.join(members, "member_id", "left_semi") for name, df in tables.items()}


def split_row_counts(tables: dict[str, DataFrame], split: str) -> DataFrame:
    """Rows of each table that belong to the split's members.

    Each log is first counted per member (map-side partial aggregation, so a
    heavy member never lands whole in one task), and only those per-member counts
    meet the member list.
    """
    members = split_members(tables["churn_labels"], split)
    parts = []
    for name, df in tables.items():
        per_member = df.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
            F.count(F.lit(1)).alias("n"))
        counted = per_member.join(members, "member_id", "left_semi")
        parts.append(counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_csv(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Writes CSV with a header line, replacing any earlier output at ``path``.

    With ``order_by`` the rows are range-sorted, so the part files hold
    consecutive runs in that order.
    """
    if order_by is not None:
        df = df.orderBy(order_by)
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def split_file_candidates(root: str, name: str, split: str, shared_fallback: bool = False) -> list[str]:
    """Where a split's table may be stored, in the order tried.

    Train: ``train/<name>.csv``, then ``<name>.csv``.  Test: ``test/test_<name>.csv``,
    then ``test_<name>.csv``; the shared ``<name>.csv`` only when ``shared_fallback``
    is set, since it would otherwise pass training rows off as test rows.
    """
    if split == "train":
        return [join_path(root, "train", f"{name}.csv"), join_path(root, f"{name}.csv")]
    if split == "test":
        paths = [join_path(root, "test", f"test_{name}.csv"), join_path(root, f"test_{name}.csv")]
        return paths + ([join_path(root, f"{name}.csv")] if shared_fallback else [])
    raise ValueError(f"unknown split {split!r}; expected 'train' or 'test'")


# Texts that stand for a missing value in delivered files, beside the empty one.
MISSING_TEXTS = ("NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
                 "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def write_delivery(df: DataFrame, path: str) -> None:
    """Writes a table as CSV so that every text comes back as it was; replaces earlier output.

    The part files are gzipped, since page texts repeat in most rows of a log.
    """
    (df.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"').option("compression", "gzip")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _read_delivery(spark: SparkSession, path: str, name: str, split: str) -> DataFrame:
    """One delivered CSV file with the table's declared columns, whatever their order in the file."""
    # Texts may hold line breaks.  Such files cannot be divided, so labels, which have no text, are read by line.
    reader = (spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
              .option("multiLine", name != "churn_labels"))
    df = reader.csv(path)
    declared = [field for field in SCHEMAS[name] if field.name in df.columns or field.name != "split"]
    df = df.select(*[F.when(~F.col(f.name).isin("", *MISSING_TEXTS), F.col(f.name)).cast(f.dataType).alias(f.name)
                     for f in declared])
    return df.withColumn("split", F.lit(split)) if name == "churn_labels" and "split" not in df.columns else df


def read_split_files(spark: SparkSession, root: str, split: str, names: Iterable[str] = RAW_TABLES,
                     shared_fallback: bool = False) -> dict[str, DataFrame]:
    """Reads each table of a split from the first of its candidate CSV paths that exists.

    A table with no file at any candidate path is skipped; any other read error
    fails, a missing column included.  Columns are found by their header names and parsed with
    the declared types; empty cells and the usual marks of a missing value are null.  Labels
    without a ``split`` column get the split read.
    """
    out = {}
    for name in names:
        _check_name(name)
        for path in split_file_candidates(root, name, split, shared_fallback):
            try:
                out[name] = _read_delivery(spark, path, name, split)
                break
            except AnalysisException as error:
                if not is_missing_path(error):
                    raise
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """(column_name, rows, nulls, distinct_values) of every column; distinct non-null values count."""
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *[f(F.col(c)).alias(f"{k}{i}") for i, c in enumerate(df.columns)
                                                     for k, f in (("n", F.count), ("d", F.count_distinct))])
    return wide.select("rows", F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), (F.col("rows") - F.col(f"n{i}")).alias("nulls"), F.col(f"d{i}").alias("distinct_values"))
        for i, c in enumerate(df.columns)]))).select("column_name", "rows", "nulls", "distinct_values")


def profile_deliveries(spark: SparkSession, root: str, names: Iterable[str] = RAW_TABLES) -> DataFrame:
    """The column profile of every table of the train and test deliveries under root.

    Columns that the files lack, such as the split of the labels, are left out.
    """
    parts = [profile_columns(table.drop("split")).select(F.lit(split).alias("delivery"), F.lit(name).alias("table_name"), "*")
             for split in ("train", "test") for name, table in read_split_files(spark, root, split, names).items()]
    return reduce(DataFrame.unionByName, parts)
