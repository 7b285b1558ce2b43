"""Streaming features equal the batch features, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from churnlift.operators import behavior, claims
from churnlift.plans import streams
from churnlift.sources import schemas
from churnlift.sources.tables import read_table
from churnlift.streaming import activity
from tests.compare import spark_rows


def _same(a, b):
    assert spark_rows(a) == spark_rows(b.select(*a.columns))


def test_app_stream_equals_batch(spark, odd_dir):
    streamed = streams.streaming_app_activity(spark, odd_dir)
    batch = behavior.activity_stats(read_table(spark, odd_dir, "app_usage"), "app")
    _same(streamed, batch)


def test_web_stream_equals_batch(spark, odd_dir):
    streamed = streams.streaming_web_activity(spark, odd_dir)
    batch = behavior.activity_stats(read_table(spark, odd_dir, "web_visits"), "web")
    _same(streamed, batch)


def test_claim_stream_equals_batch(spark, odd_dir):
    streamed = streams.streaming_claim_summary(spark, odd_dir)
    _same(streamed, claims.claim_summary(read_table(spark, odd_dir, "claims")))


def test_restart_neither_loses_nor_repeats_rows(spark, small_dir):
    rows = read_table(spark, small_dir, "app_usage").withColumn("_part", F.pmod(F.col("member_id"), F.lit(3)))
    source = tempfile.mkdtemp(prefix="churnlift-stream-src-")
    work = tempfile.mkdtemp(prefix="churnlift-stream-out-")
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")

    def add(part):
        (rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(source, f"part{part}")))
        for name in os.listdir(os.path.join(source, f"part{part}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(source, f"part{part}", name), os.path.join(source, f"rows{part}.parquet"))

    add(0)
    add(1)
    run = lambda: activity.stream_activity(spark, source, schemas.APP_USAGE, "app", out, chk,
                                           files_per_trigger=1, file_pattern="rows*.parquet")
    q = run()
    q.awaitTermination()
    first = activity.current_rows(spark, out)
    add(2)
    q = run()
    q.awaitTermination()
    q = run()
    q.awaitTermination()
    final = activity.current_rows(spark, out)
    batch = behavior.activity_stats(read_table(spark, small_dir, "app_usage"), "app")
    _same(final, batch)
    assert first.count() < final.count()


def _deliver(rows, folder, name):
    """Writes rows as the one file ``name`` in folder, in place of an earlier one."""
    part = tempfile.mkdtemp(prefix="churnlift-part-")
    rows.coalesce(1).write.mode("overwrite").parquet(part)
    written = next(n for n in os.listdir(part) if n.endswith(".parquet"))
    os.replace(os.path.join(part, written), os.path.join(folder, name))


def test_replaced_and_added_files_give_the_batch_result(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="churnlift-delivery-")
    table = os.path.join(folder, "app_usage.parquet")
    os.mkdir(table)
    rows = read_table(spark, tiny_dir, "app_usage")
    part = F.pmod(F.col("member_id"), F.lit(3))

    def check():
        batch = behavior.activity_stats(spark.read.parquet(table), "app")
        _same(streams.streaming_app_activity(spark, folder), batch)
        return batch.count()

    _deliver(rows.where(part == 0), table, "a.parquet")
    first = check()
    _deliver(rows.where(part == 1), table, "b.parquet")
    second = check()
    _deliver(rows.where(part == 2).limit(5), table, "a.parquet")
    assert check() < second and first < second


def test_compacted_batches_hold_every_member(spark, monkeypatch):
    monkeypatch.setattr(activity, "COMPACT_EVERY", 2)
    out = os.path.join(tempfile.mkdtemp(prefix="churnlift-upsert-"), "out")
    write = activity.upsert_writer(out, lambda batch: batch)
    batches = [[(1, 10), (2, 10)], [(2, 11), (3, 11)], [(4, 12)], [(1, 13)], [(3, 14)]]
    want = {}
    for i, batch in enumerate(batches):
        want |= dict(batch)
        for _ in range(2):          # a batch that runs again changes nothing
            write(spark.createDataFrame(batch, "member_id bigint, n int"), i)
        assert {r["member_id"]: r["n"] for r in activity.current_rows(spark, out).collect()} == want
    assert spark.read.parquet(os.path.join(out, "batch_id=4")).count() == len(want)
