"""Cohorts of members by diagnosis."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.config import PRIORITY_CODES


def plain_code(code: Column | str) -> Column:
    """A diagnosis code in upper case, without spaces and dots."""
    return F.translate(code, ascii_lowercase + " .", ascii_uppercase)


def diagnosis_cohorts(members: DataFrame, claims: DataFrame, codes: Sequence[str] = PRIORITY_CODES) -> DataFrame:
    """(members' columns, cohort): one row per member and cohort it is in, "other" for none.

    A member is in the cohort of every code it has a claim of.  Claims are reduced to one
    short list of codes per member before they meet the members.
    """
    names = F.create_map(*[F.lit(x) for c in codes for x in (c.replace(".", "").upper(), c)])
    own = claims.select("member_id", names[plain_code("icd_code")].alias("cohort")).where(F.col("cohort").isNotNull())
    own = own.groupBy("member_id").agg(F.collect_set("cohort").alias("cohorts"))
    return members.join(own, "member_id", "left").withColumn(
        "cohort", F.explode(F.coalesce("cohorts", F.array(F.lit("other"))))).drop("cohorts")


def cohort_report(members: DataFrame, claims: DataFrame, codes: Sequence[str] = PRIORITY_CODES) -> DataFrame:
    """Size, churn, outreach and recent activity of each cohort and of all other members.

    members has member_id, churn, outreach, app_is_active_late and web_is_active_late.  Every
    cohort has a row, even without members; its churn rate is then null.
    """
    churned = F.count_if(F.col("churn") == 1)
    late = (F.col("app_is_active_late") == 1) | (F.col("web_is_active_late") == 1)
    stats = diagnosis_cohorts(members, claims, codes).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("members"), F.count("churn").alias("labelled"), churned.alias("churned"),
        F.count_if(F.col("outreach") == 1).alias("contacted"), F.count_if(late).alias("active_late"))
    names = members.sparkSession.createDataFrame([(c,) for c in (*codes, "other")], "cohort string")
    return names.join(stats, "cohort", "left").fillna(0).select(
        "cohort", "members", "labelled", "churned", F.try_divide("churned", "labelled").alias("churn_rate"),
        "contacted", "active_late")
