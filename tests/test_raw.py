"""Raw table reading, splitting, quality counts and ingestion."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from churnlift.plans import raw as jobs
from churnlift.sources import schemas
from churnlift.sources.tables import (SchemaMismatch, profile_deliveries, read_split_files, read_table, read_tables,
                                      write_delivery)
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = [
    ("read_raw_table", jobs.read_raw_table, jobs.READ_RAW_TABLE_SQL),
    ("load_split", jobs.load_split, jobs.LOAD_SPLIT_SQL),
    ("validate_raw_inputs", jobs.validate_raw_inputs, jobs.VALIDATE_RAW_INPUTS_SQL),
    ("ingest_raw_logs", jobs.ingest_raw_logs, jobs.INGEST_RAW_LOGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql)


def test_unknown_table_is_an_error(spark, small_dir):
    with pytest.raises(ValueError, match="unknown table"):
        read_table(spark, small_dir, "members")


def test_missing_table_is_skipped(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="churnlift-missing-")
    read_table(spark, small_dir, "churn_labels").write.parquet(os.path.join(folder, "churn_labels.parquet"))
    tables = read_tables(spark, folder)
    assert set(tables) == {"churn_labels"}


def test_mistyped_column_fails(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="churnlift-mistyped-")
    bad = read_table(spark, small_dir, "claims").withColumn("member_id", F.col("member_id").cast("string"))
    bad.write.parquet(os.path.join(folder, "claims.parquet"))
    with pytest.raises(SchemaMismatch, match="member_id"):
        read_table(spark, folder, "claims")


def test_split_counts_add_up(spark, odd_dir):
    train = {r["table_name"]: r["rows"] for r in jobs.load_split(spark, odd_dir, "train").collect()}
    test = {r["table_name"]: r["rows"] for r in jobs.load_split(spark, odd_dir, "test").collect()}
    con = duck_views(odd_dir)
    for name in train:
        owned = con.execute(f"SELECT count(*) FROM {name} WHERE member_id IN "
                            "(SELECT member_id FROM churn_labels)").fetchall()[0][0]
        assert train[name] + test[name] == owned


def test_ingest_rerun_gives_same_counts(spark, odd_dir):
    first = sorted(jobs.ingest_raw_logs(spark, odd_dir).collect())
    second = sorted(jobs.ingest_raw_logs(spark, odd_dir).collect())
    assert first == second
    for row in first:
        assert row["rows_kept"] + row["rows_quarantined"] == row["rows_read"]


def test_split_files_follow_the_fallback_order(spark, small_dir):
    root = tempfile.mkdtemp(prefix="churnlift-csv-")
    labels = read_table(spark, small_dir, "churn_labels")
    claims = read_table(spark, small_dir, "claims")
    labels.where(F.col("split") == "train").write.option("header", True).csv(os.path.join(root, "train", "churn_labels.csv"))
    labels.where(F.col("split") == "test").write.option("header", True).csv(os.path.join(root, "test_churn_labels.csv"))
    claims.write.option("header", True).csv(os.path.join(root, "claims.csv"))
    train = read_split_files(spark, root, "train", ["churn_labels", "claims"])
    test = read_split_files(spark, root, "test", ["churn_labels", "claims"])
    assert set(train) == {"churn_labels", "claims"} and set(test) == {"churn_labels"}
    assert train["churn_labels"].where(F.col("split") != "train").count() == 0
    assert test["churn_labels"].where(F.col("split") != "test").count() == 0
    assert train["claims"].count() == claims.count()
    shared = read_split_files(spark, root, "test", ["claims"], shared_fallback=True)
    assert shared["claims"].count() == claims.count()
    with pytest.raises(ValueError, match="unknown split"):
        read_split_files(spark, root, "valid")


def test_only_raw_tables_can_be_read(spark, tiny_dir):
    with pytest.raises(ValueError, match="unknown raw table"):
        jobs.read_raw_table(spark, tiny_dir, "page_vectors")


def test_deliveries_without_split_column_and_with_line_breaks(spark, tmp_path):
    (tmp_path / "churn_labels.csv").write_text("churn,member_id,signup_date,outreach\n1,5,2024-03-01,NA\n")
    (tmp_path / "web_visits.csv").write_text(
        'member_id,url,title,description,timestamp\n5,u,NA,"two\nlines, ""quoted""",2025-07-02 10:00:00\n')
    found = read_split_files(spark, str(tmp_path), "train")
    assert set(found) == {"churn_labels", "web_visits"}
    assert tuple(found["churn_labels"].first()) == (5, date(2024, 3, 1), 1, None, "train")
    visit = found["web_visits"].first()
    assert (visit["title"], visit["description"]) == (None, 'two\nlines, "quoted"')


def test_delivered_texts_come_back_as_they_were(spark, tmp_path):
    texts = [' a, "b" ', "back\\slash\\", 'end\\"', "two\nlines", "carriage\r\nreturn", "\r", "\ttab ", '"', "''", "na", "# no", "é𝔸"]
    gone = ["", "NA", "null", "-1.#IND", None]
    rows = [(i, text, None) for i, text in enumerate(texts + gone)]
    write_delivery(spark.createDataFrame(rows, schemas.CLAIMS), str(tmp_path / "train" / "claims.csv"))
    found = read_split_files(spark, str(tmp_path), "train")["claims"]
    assert sorted(map(tuple, found.collect())) == [(i, text if i < len(texts) else None, None) for i, text, _ in rows]
    profile = {r["column_name"]: tuple(r)[3:] for r in profile_deliveries(spark, str(tmp_path)).collect()}
    assert profile == {"member_id": (17, 0, 17), "icd_code": (17, 5, 12), "diagnosis_date": (17, 17, 0)}


def test_deliveries_take_less_room_than_their_texts(spark, tmp_path):
    text = "A page about sleep, food and exercise that many members read. " * 4
    rows = spark.range(2000).select(F.col("id").alias("member_id"), F.lit(text).alias("description"))
    path = str(tmp_path / "web_visits.csv")
    write_delivery(rows, path)
    assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) < 2000 * len(text) / 4
    back = spark.read.option("header", True).csv(path)
    assert back.count() == 2000 and back.select("description").distinct().first()[0] == text


def test_delivery_without_a_declared_column_fails(spark, tmp_path):
    (tmp_path / "claims.csv").write_text("member_id,icd_code\n1,I10\n")
    with pytest.raises(AnalysisException, match="diagnosis_date"):
        read_split_files(spark, str(tmp_path), "train")
