"""Claim severity, summary and category flags.

The category of a claim is the upper-cased first character of its ICD code,
untrimmed, with a null code counted as its own category.  The list of category
columns is learned once (on training members) and then fixed, so scoring
tables always have the columns the model was fitted on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlift.functions.claims import icd_category, severity


def claim_severity(claims: DataFrame) -> DataFrame:
    """Adds ``icd_category`` and ``severity_score`` to every claim row."""
    cat = icd_category(F.col("icd_code"))
    return claims.select("member_id", "icd_code", cat.alias("icd_category"),
                         severity(cat).alias("severity_score"))


def claim_summary(claims: DataFrame) -> DataFrame:
    """Per member: coded claims, highest severity, distinct categories.

    ``total_claims`` counts non-null codes; a null code still has severity 1 and
    counts as a category.
    """
    scored = claim_severity(claims.where(F.col("member_id").isNotNull()))
    return scored.groupBy("member_id").agg(
        F.count("icd_code").alias("total_claims"),
        F.max("severity_score").alias("max_severity"),
        F.count_distinct("icd_category").alias("unique_conditions"),
    )


def member_categories(claims: DataFrame) -> DataFrame:
    """Distinct (member, category) pairs; the shuffle carries at most one row per pair."""
    return (claims.where(F.col("member_id").isNotNull())
            .select("member_id", icd_category(F.col("icd_code")).alias("category"))
            .distinct())


def category_list(claims: DataFrame, members: DataFrame | None = None) -> list[str]:
    """Sorted distinct categories of the claims, optionally of the given members only.

    Code-point order, so a leading-space category sorts before letters.  The
    list is small by construction (one character per category) and is checked.
    """
    pairs = member_categories(claims)
    if members is not None:
        pairs = pairs.join(members, "member_id", "left_semi")
    cats = [r[0] for r in pairs.select("category").distinct().collect()]
    return sorted(cats, key=lambda c: c.encode("utf-8"))


def category_list_table(claims: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The learned category list as (position, category), numbered from 1."""
    pairs = member_categories(claims)
    if members is not None:
        pairs = pairs.join(members, "member_id", "left_semi")
    cats = pairs.select("category").distinct()
    return cats.select(F.row_number().over(Window.orderBy("category")).cast("int").alias("position"),
                       "category")


def category_flags_long(members: DataFrame, claims: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One row per (member, category of the list): 1 if the member has such a claim.

    Each member's category set is gathered once (bounded by the number of
    categories) and then checked against the fixed list, so the output grows
    linearly with members without any cross join.
    """
    sets = (member_categories(claims).groupBy("member_id")
            .agg(F.collect_set("category").alias("_cats")))
    cat_array = F.array(*[F.lit(c) for c in categories]) if categories else F.array().cast("array<string>")
    return (members.select("member_id").join(sets, "member_id", "left")
            .select("member_id", F.explode(cat_array).alias("category"), "_cats")
            .select("member_id", "category",
                    F.coalesce(F.array_contains("_cats", F.col("category")), F.lit(False))
                    .cast("int").alias("flag")))


def claim_category_flags(claims: DataFrame) -> DataFrame:
    """Flags of every claims member for every category seen anywhere in the claims."""
    members = claims.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    return category_flags_long(members, claims, category_list(claims))


def flag_column(category: str) -> str:
    return f"claim_cat_{category}"


def category_flags_wide(claims: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One row per claims member with a 0/1 ``claim_cat_<c>`` column per listed category."""
    sets = (member_categories(claims).groupBy("member_id")
            .agg(F.collect_set("category").alias("_cats")))
    return sets.select("member_id", *[F.array_contains("_cats", F.lit(c)).cast("int").alias(flag_column(c))
                                      for c in categories])


def claim_block(spine: DataFrame, claims: DataFrame | None, categories: Sequence[str]) -> DataFrame:
    """Left-joins claim summary and category flags onto the spine; no claims gives zeros."""
    names = ["total_claims", "max_severity", "unique_conditions"] + [flag_column(c) for c in categories]
    if claims is None:
        out = spine
        for n in names:
            out = out.withColumn(n, F.lit(0).cast("int" if n == "max_severity" or n.startswith("claim_cat_")
                                                  else "bigint"))
        return out
    sev = claim_severity(claims.where(F.col("member_id").isNotNull()))
    # The category set is bounded by the number of categories; its size is the distinct count.
    per_member = (sev.groupBy("member_id").agg(
        F.count("icd_code").alias("total_claims"),
        F.max("severity_score").alias("max_severity"),
        F.collect_set("icd_category").alias("_cats")))
    per_member = per_member.select(
        "member_id", "total_claims", "max_severity", F.size("_cats").cast("bigint").alias("unique_conditions"),
        *[F.array_contains("_cats", F.lit(c)).cast("int").alias(flag_column(c)) for c in categories])
    return spine.join(per_member, "member_id", "left").fillna(0, subset=names)


def claim_features(spine: DataFrame, claims: DataFrame) -> DataFrame:
    """Per spine member: claim summary plus the member's categories as a sorted array."""
    sev = claim_severity(claims.where(F.col("member_id").isNotNull()))
    per_member = sev.groupBy("member_id").agg(
        F.count("icd_code").alias("total_claims"),
        F.max("severity_score").alias("max_severity"),
        F.array_sort(F.collect_set("icd_category")).alias("claim_categories"))
    per_member = per_member.withColumn("unique_conditions", F.size("claim_categories"))
    joined = spine.select("member_id").join(per_member, "member_id", "left")
    return joined.select(
        "member_id",
        F.coalesce("total_claims", F.lit(0)).cast("bigint").alias("total_claims"),
        F.coalesce("max_severity", F.lit(0)).cast("int").alias("max_severity"),
        F.coalesce("unique_conditions", F.lit(0)).cast("bigint").alias("unique_conditions"),
        F.coalesce("claim_categories", F.array().cast("array<string>")).alias("claim_categories"))
