"""Per-member activity and claim features kept current while log rows stream in.

The stateful part is a plain streaming aggregation by member: event count, last
event time and the set of active dates (bounded by the days in the window), or,
for claims, coded count, top severity and the set of categories.  These merge
exactly in any arrival order, so late rows are folded in like any other.
Spark's checkpoint holds the state and source offsets; after a stop, the query
resumes from them without losing or double-counting rows.

Each micro-batch emits the new totals of the members it touched.  They are
written to ``<output>/batch_id=<n>``; a re-run of the same batch overwrites the
same folder, so the output is exactly-once.  Every ``COMPACT_EVERY`` batches the
folder holds the whole table instead, so ``current_rows`` never reads more than
that many folders; older ones are no longer needed and may be deleted.

A stream reads each file once, so it can't follow a file that is replaced under
its old name.  ``state_folder`` finds such changes and starts over in a new folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnlift.config import ACTIVE_LATE_DAYS, CUTOFF
from churnlift.functions.claims import icd_category, severity
from churnlift.functions.time import cutoff_timestamp, whole_days_before
from churnlift.session import join_path
from churnlift.sources.tables import is_missing_path

BATCH = "batch_id"
COMPACT_EVERY = 16


def read_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None,
                file_pattern: str | None = None) -> DataFrame:
    """A file stream of the parquet files in ``folder`` (optionally only those
    matching ``file_pattern``), with a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def activity_state(events: DataFrame, cutoff: str = CUTOFF, time_col: str = "timestamp") -> DataFrame:
    """Streaming aggregation: per member, events before the cutoff, last time, active dates."""
    ts = F.col(time_col)
    kept = events.where(F.col("member_id").isNotNull() & (ts < cutoff_timestamp(cutoff)))
    return kept.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_last"),
                                         F.collect_set(F.to_date(ts)).alias("_days"))


def activity_rows(state: DataFrame, prefix: str, cutoff: str = CUTOFF,
                  active_days: int = ACTIVE_LATE_DAYS) -> DataFrame:
    """Features of the members in a state update."""
    days = whole_days_before(F.col("_last"), cutoff)
    unique = F.size("_days").cast("bigint")
    return state.select(
        "member_id", days.alias(f"{prefix}_days_since"), F.col("_n").alias(f"{prefix}_total_events"),
        unique.alias(f"{prefix}_unique_days"), (F.col("_n") / unique).alias(f"{prefix}_intensity"),
        (days <= active_days).cast("int").alias(f"{prefix}_is_active_late"))


def claim_state(claims: DataFrame) -> DataFrame:
    """Streaming aggregation: per member, coded claims, top severity, categories seen."""
    cat = icd_category(F.col("icd_code"))
    return (claims.where(F.col("member_id").isNotNull())
            .select("member_id", "icd_code", cat.alias("_cat"), severity(cat).alias("_sev"))
            .groupBy("member_id").agg(F.count("icd_code").alias("total_claims"),
                                      F.max("_sev").alias("max_severity"),
                                      F.collect_set("_cat").alias("_cats")))


def claim_rows(state: DataFrame) -> DataFrame:
    return state.select("member_id", "total_claims", "max_severity",
                        F.size("_cats").cast("bigint").alias("unique_conditions"))


def upsert_writer(output: str, to_rows):
    """A foreachBatch function writing each batch's updated member rows to its own folder,
    and at every ``COMPACT_EVERY``-th batch the rows of all members."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = updated = to_rows(batch).persist()
        if batch_id and batch_id % COMPACT_EVERY == 0:
            before = current_rows(batch.sparkSession, output, before=batch_id)
            if before is not None:
                rows = updated.unionByName(before.join(updated.select("member_id"), "member_id", "left_anti"))
        rows.write.mode("overwrite").parquet(join_path(output, f"{BATCH}={batch_id}"))
        updated.unpersist()
    return write


def start(state: DataFrame, to_rows, output: str, checkpoint: str, available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_writer(output, to_rows)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read_log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def current_rows(spark: SparkSession, output: str, key: str = "member_id", before: int | None = None) -> DataFrame | None:
    """The upserted table: each key's row from its latest batch (of those under ``before``, if given).

    Reads the last whole table and the batches after it; None where nothing was written."""
    log = _read_log(spark, output)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    last = log.agg(F.max(BATCH)).first()[0]
    if last is not None:
        log = log.where(F.col(BATCH) >= last - last % COMPACT_EVERY)
    cols = [c for c in log.columns if c not in (key, BATCH)]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def state_folder(spark: SparkSession, folder: str, source: str, file_pattern: str | None = None) -> str:
    """The folder for a stream's output and checkpoint, a new one once a file it read was replaced or deleted.

    Added files go on in the same folder.  ``<folder>/files`` records path, size and time of every file
    before the stream may read it, so a file replaced while a run is under way is found by the next run.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", file_pattern or "*.parquet")
    files = listing.load(source).select("path", "modificationTime", "length")
    record = join_path(folder, "files")
    seen = _read_log(spark, record)
    attempt = 0
    if seen is not None:
        attempt = seen.agg(F.max("attempt")).first()[0]
        seen = seen.where(F.col("attempt") == attempt).drop("attempt")
        if not seen.join(files, files.columns, "left_anti").isEmpty():
            seen, attempt = None, attempt + 1
    added = files if seen is None else files.join(seen, files.columns, "left_anti")
    if not added.isEmpty():
        added.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(record)
    return join_path(folder, f"attempt{attempt}")


def stream_activity(spark: SparkSession, source: str, schema: StructType, prefix: str, output: str,
                    checkpoint: str, cutoff: str = CUTOFF, files_per_trigger: int | None = None,
                    available_now: bool = True, file_pattern: str | None = None) -> StreamingQuery:
    """Starts the activity feature stream of one log (app or web)."""
    state = activity_state(read_stream(spark, source, schema, files_per_trigger, file_pattern), cutoff)
    return start(state, lambda b: activity_rows(b, prefix, cutoff), output, checkpoint, available_now,
                 f"{prefix}_activity")


def stream_claims(spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str,
                  files_per_trigger: int | None = None, available_now: bool = True,
                  file_pattern: str | None = None) -> StreamingQuery:
    """Starts the claim summary stream."""
    state = claim_state(read_stream(spark, source, schema, files_per_trigger, file_pattern))
    return start(state, claim_rows, output, checkpoint, available_now, "claim_summary")
