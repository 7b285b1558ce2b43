"""Declared schemas of the raw member tables and the vector tables."""

from __future__ import annotations

from pyspark.sql import types as T

CHURN_LABELS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("churn", T.IntegerType()),
    T.StructField("outreach", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

APP_USAGE = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

WEB_VISITS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

CLAIMS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("icd_code", T.StringType()),
    T.StructField("diagnosis_date", T.DateType()),
])

PAGE_VECTORS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

ANCHOR_VECTORS = T.StructType([
    T.StructField("anchor", T.StringType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

RAW_TABLES = ("churn_labels", "app_usage", "web_visits", "claims")
VECTOR_TABLES = ("page_vectors", "anchor_vectors")

SCHEMAS = {
    "churn_labels": CHURN_LABELS,
    "app_usage": APP_USAGE,
    "web_visits": WEB_VISITS,
    "claims": CLAIMS,
    "page_vectors": PAGE_VECTORS,
    "anchor_vectors": ANCHOR_VECTORS,
}

# The time column of each log, used by cutoff filters and quality checks.
TIME_COLUMNS = {"app_usage": "timestamp", "web_visits": "timestamp", "claims": "diagnosis_date"}
