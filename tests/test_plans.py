"""Physical-plan properties: no Python UDFs, no global window over row-sized data, pushed-down filters."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from churnlift.plans import features, text
from churnlift.sources.tables import load_split

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    text_ = out.getvalue()
    return text_[text_.index("== Physical Plan =="):]


def bracket_groups(text_: str) -> list[str]:
    """Top-level [...] groups of a plan node's argument string."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text_):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text_[start:i])
    return groups


def window_nodes(plan: str) -> list[tuple[bool, list[str]]]:
    """(has a partition key, the plan lines below it) for each Window node.

    Spark prints a window as [functions], [partition keys], [ordering] and
    leaves out the middle group when there is no partition key.
    """
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        at = line.find("Window [")
        if at >= 0:
            groups = bracket_groups(line[at + len("Window "):])
            found.append((len(groups) >= 3 and groups[1].strip() != "", lines[i + 1:i + 6]))
    return found


def unpartitioned_windows(plan: str) -> list[list[str]]:
    """For each Window node without a partition key, the plan lines below it."""
    return [below for keyed, below in window_nodes(plan) if not keyed]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, (i * 7919 % 1000) / 1000.0, i % 3 % 2) for i in range(1, 5001)]
    return spark.createDataFrame(rows, "member_id long, uplift_score double, churn int")


def test_feature_plans_stay_in_the_jvm_and_push_filters(spark, small_dir):
    for df in (features.behavior_features(spark, small_dir), features.claim_features(spark, small_dir),
               text.member_anchor_scores(spark, small_dir), text.top_page_per_member(spark, small_dir)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert not unpartitioned_windows(plan)
    plan = plan_of(features.event_recency(spark, small_dir))
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp,2025-07-15T00:00)" in plan
    assert "ReadSchema: struct<member_id:bigint,timestamp:timestamp_ntz>" in plan


def test_heavy_member_is_pre_aggregated_by_day(spark, small_dir):
    """The app log's statistics combine per (member, day) on the map side before any
    member-keyed shuffle, so a member with a large share of rows ships one row per day."""
    plan = plan_of(features.event_intensity(spark, small_dir))
    lines = plan.splitlines()
    by_day = [i for i, line in enumerate(lines)
              if "HashAggregate(keys=[member_id" in line and "as date)" in line and "partial_count" in line]
    by_member = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(member_id#\d+L, \d+\)", line)]
    assert by_day and by_member
    # The physical plan prints parents above children: the member shuffle sits above the per-day combine.
    assert min(by_member) < max(by_day)


def test_restricting_logs_to_a_split_never_sorts_them(spark, tiny_dir):
    """Tables too large to broadcast are matched with a hash table of the split's members."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in load_split(spark, tiny_dir, "test").values():
            assert "Sort" not in plan_of(table)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
