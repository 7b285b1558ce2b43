"""Reading, splitting, validating and ingesting the raw member tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.config import CUTOFF
from churnlift.functions.time import cutoff_date, cutoff_timestamp
from churnlift.session import job_folder, join_path
from churnlift.sources.schemas import RAW_TABLES, TIME_COLUMNS
from churnlift.sources.tables import read_table, read_tables, split_row_counts


def read_raw_table(spark: SparkSession, data_dir: str, name: str = "web_visits") -> DataFrame:
    """One raw table exactly as stored, with its declared column types; other names are an error."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {', '.join(RAW_TABLES)}")
    return read_table(spark, data_dir, name)


READ_RAW_TABLE_SQL = "SELECT member_id, url, title, description, timestamp FROM web_visits"


def load_split(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Rows of each raw table that belong to the members of one split."""
    return split_row_counts(read_tables(spark, data_dir, RAW_TABLES), split)


LOAD_SPLIT_SQL = """
WITH m AS (SELECT DISTINCT member_id FROM churn_labels WHERE split = 'train')
SELECT 'churn_labels' AS table_name, count(*)::BIGINT AS rows FROM churn_labels WHERE member_id IN (SELECT member_id FROM m)
UNION ALL SELECT 'app_usage', count(*)::BIGINT FROM app_usage WHERE member_id IN (SELECT member_id FROM m)
UNION ALL SELECT 'web_visits', count(*)::BIGINT FROM web_visits WHERE member_id IN (SELECT member_id FROM m)
UNION ALL SELECT 'claims', count(*)::BIGINT FROM claims WHERE member_id IN (SELECT member_id FROM m)
"""


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first copy of each exactly equal row (nulls equal).

    Rows are first counted by a 64-bit hash of all columns, so the shuffle
    carries (hash, count) pairs instead of whole rows with long text.  Only rows
    whose hash occurs more than once are then grouped by their full values,
    which keeps the count exact even if two different rows share a hash.
    """
    hashed = df.withColumn("_h", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    repeated_hashes = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                       .where(F.col("_n") > 1).select("_h"))
    # AQE sees the size of the repeated-hash set once it is built and broadcasts it when small.
    candidates = hashed.join(repeated_hashes, "_h", "left_semi")
    return (candidates.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("bad_rows")))


def _log_checks(df: DataFrame, labels: DataFrame, name: str, cutoff: str) -> tuple[DataFrame, list[str]]:
    """Per-row checks and the unknown-member check of one log in a single scan.

    Rows are first counted per member (a heavy member becomes one row), and only
    these per-member counts meet the labelled members.
    """
    t = F.col(TIME_COLUMNS[name])
    limit = cutoff_date(cutoff) if name == "claims" else cutoff_timestamp(cutoff)
    counts = [F.count(F.lit(1)).alias("_n"), F.count_if(t.isNull()).alias("null_time"),
              F.count_if(t >= limit).alias("after_cutoff")]
    checks = ["null_member_id", "null_time", "after_cutoff", "unknown_member"]
    if name == "claims":
        counts.append(F.count_if(F.col("icd_code").isNull()).alias("null_code"))
        checks.append("null_code")
    per_member = df.groupBy("member_id").agg(*counts)
    known = (labels.select("member_id").where(F.col("member_id").isNotNull()).distinct()
             .withColumn("_known", F.lit(True)))
    joined = per_member.join(known, "member_id", "left")
    member = F.col("member_id")
    sums = {
        "null_member_id": F.sum(F.when(member.isNull(), F.col("_n"))),
        "unknown_member": F.sum(F.when(member.isNotNull() & F.col("_known").isNull(), F.col("_n"))),
    }
    wide = joined.agg(*[F.coalesce(sums.get(c, F.sum(c)), F.lit(0)).alias(c) for c in checks])
    return wide, checks


def _tag(table: str, check: str, one_row: DataFrame) -> DataFrame:
    return one_row.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                          F.col("bad_rows").cast("bigint").alias("bad_rows"))


def _stack(table: str, wide: DataFrame, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return wide.selectExpr(f"stack({len(checks)}, {pairs}) AS (check, bad_rows)").select(
        F.lit(table).alias("table_name"), "check", F.col("bad_rows").cast("bigint"))


def quality_counts(tables: dict[str, DataFrame], cutoff: str = CUTOFF) -> DataFrame:
    """Rows that break each data-quality check of the raw tables; checks overlap.

    Per-row checks and the unknown-member check share one per-member
    aggregation per log, and the repeat check shuffles row hashes, so no heavy
    member or page ever lands whole in one task.
    """
    labels = tables["churn_labels"]
    parts = []
    for name in ("app_usage", "web_visits", "claims"):
        if name not in tables:
            continue
        df = tables[name]
        wide, checks = _log_checks(df, labels, name, cutoff)
        parts.append(_stack(name, wide, checks))
        parts.append(_tag(name, "repeated_row", _repeated_rows(df)))
    wide = labels.agg(
        F.count_if(F.col("member_id").isNull()).alias("null_member_id"),
        F.count_if(F.col("churn").isNull()).alias("null_churn"),
        F.count_if(F.col("outreach").isNull()).alias("null_outreach"),
        F.count_if(F.col("signup_date") > cutoff_date(cutoff)).alias("signup_after_cutoff"))
    parts.append(_stack("churn_labels", wide, ["null_member_id", "null_churn", "null_outreach",
                                               "signup_after_cutoff"]))
    parts.append(_tag("churn_labels", "repeated_row", _repeated_rows(labels)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows breaking each quality check of the four raw tables."""
    return quality_counts(read_tables(spark, data_dir, RAW_TABLES))


def _log_checks_sql(table: str, time_col: str, limit: str, extra: str = "") -> str:
    checks = [("null_member_id", "count(*) FILTER (WHERE member_id IS NULL)"),
              ("null_time", f"count(*) FILTER (WHERE {time_col} IS NULL)"),
              ("after_cutoff", f"count(*) FILTER (WHERE {time_col} >= {limit})"),
              ("unknown_member", "count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN "
                                 "(SELECT member_id FROM churn_labels WHERE member_id IS NOT NULL))"),
              ("repeated_row", f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))")]
    if extra:
        checks.append(("null_code", "count(*) FILTER (WHERE icd_code IS NULL)"))
    return "\nUNION ALL ".join(f"SELECT '{table}' AS table_name, '{c}' AS check, ({e})::BIGINT AS bad_rows FROM {table}"
                               for c, e in checks)


VALIDATE_RAW_INPUTS_SQL = "\nUNION ALL ".join([
    _log_checks_sql("app_usage", "timestamp", "TIMESTAMP '2025-07-15 00:00:00'"),
    _log_checks_sql("web_visits", "timestamp", "TIMESTAMP '2025-07-15 00:00:00'"),
    _log_checks_sql("claims", "diagnosis_date", "DATE '2025-07-15'", extra="code"),
    "SELECT 'churn_labels', 'null_member_id', count(*) FILTER (WHERE member_id IS NULL)::BIGINT FROM churn_labels",
    "SELECT 'churn_labels', 'repeated_row', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_labels)))::BIGINT FROM churn_labels",
    "SELECT 'churn_labels', 'null_churn', count(*) FILTER (WHERE churn IS NULL)::BIGINT FROM churn_labels",
    "SELECT 'churn_labels', 'null_outreach', count(*) FILTER (WHERE outreach IS NULL)::BIGINT FROM churn_labels",
    "SELECT 'churn_labels', 'signup_after_cutoff', count(*) FILTER (WHERE signup_date > DATE '2025-07-15')::BIGINT FROM churn_labels",
])


def quarantine_reason(name: str) -> F.Column:
    """Why a row can reach no member, or null for a row that is kept."""
    reason = F.when(F.col("member_id").isNull(), F.lit("null_member_id"))
    if name in ("app_usage", "web_visits"):
        reason = reason.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
    return reason


def ingest_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Writes each table's kept rows to ``clean/<table>`` and the rest, with table
    name and reason, to ``quarantine/<table>``.  Reruns overwrite both."""
    written = {}
    for name, df in tables.items():
        flagged = df.withColumn("_reason", quarantine_reason(name))
        clean = join_path(out_dir, "clean", name)
        bad = join_path(out_dir, "quarantine", name)
        flagged.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(clean)
        (flagged.where(F.col("_reason").isNotNull())
         .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), *df.columns)
         .write.mode("overwrite").parquet(bad))
        written[name] = out_dir
    return written


def ingest_counts(spark: SparkSession, out_dir: str, names=RAW_TABLES) -> DataFrame:
    """Counts of read, kept and quarantined rows, taken from the written tables."""
    parts = []
    for name in names:
        kept = spark.read.parquet(join_path(out_dir, "clean", name)).select(
            F.lit(1).alias("k"), F.lit(0).alias("q"))
        bad = spark.read.parquet(join_path(out_dir, "quarantine", name)).select(
            F.lit(0).alias("k"), F.lit(1).alias("q"))
        parts.append(kept.unionByName(bad).agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("rows_kept"),
            F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("rows_quarantined"))
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_quarantined"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the four raw tables (failing on a mistyped column), writes clean and
    quarantined rows under the job's work folder, and reports the counts."""
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    out_dir = job_folder(spark, "ingest_raw_logs", data_dir)
    ingest_tables(tables, out_dir)
    return ingest_counts(spark, out_dir)


INGEST_RAW_LOGS_SQL = """
SELECT 'churn_labels' AS table_name, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE member_id IS NOT NULL)::BIGINT AS rows_kept,
       count(*) FILTER (WHERE member_id IS NULL)::BIGINT AS rows_quarantined FROM churn_labels
UNION ALL SELECT 'app_usage', count(*), count(*) FILTER (WHERE member_id IS NOT NULL AND timestamp IS NOT NULL),
       count(*) FILTER (WHERE member_id IS NULL OR timestamp IS NULL) FROM app_usage
UNION ALL SELECT 'web_visits', count(*), count(*) FILTER (WHERE member_id IS NOT NULL AND timestamp IS NOT NULL),
       count(*) FILTER (WHERE member_id IS NULL OR timestamp IS NULL) FROM web_visits
UNION ALL SELECT 'claims', count(*), count(*) FILTER (WHERE member_id IS NOT NULL),
       count(*) FILTER (WHERE member_id IS NULL) FROM claims
"""
