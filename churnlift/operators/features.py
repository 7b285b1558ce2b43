"""The member feature table: one wide numeric row per member.

Every block (tenure, app and web behaviour, page text, claims) is aggregated to
one row per member before it meets the member spine, so each join is a
member-keyed join of member-sized tables and the aggregates' hash partitioning
is reused.  Anything learned from data -- the claim category list, the anchor
vectors and the persona basis -- is learned once by ``MemberFeaturizer.fit``
on training members and then reused unchanged, so test tables get exactly the
training columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from churnlift.config import CUTOFF, NON_FEATURE_COLUMNS, PERSONA_COMPONENTS
from churnlift.functions.time import cutoff_date, cutoff_timestamp, days_from
from churnlift.operators.behavior import activity_block
from churnlift.operators.claims import category_list, claim_block, flag_column
from churnlift.operators.text import (PersonaBasis, anchor_feature_columns, anchor_table, member_page_counts,
                                      persona_columns, text_block, top_page_from_counts)

LABEL_COLUMNS = ("churn", "outreach")


def member_spine(labels: DataFrame) -> DataFrame:
    """One label row per member; re-delivered copies collapse."""
    return labels.where(F.col("member_id").isNotNull()).dropDuplicates(["member_id"])


def member_tenure(labels: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Days from signup to the cutoff date per member; null signup gives null."""
    return member_spine(labels).select(
        "member_id", days_from(F.col("signup_date"), cutoff).alias("tenure_days"))


def impute_features(df: DataFrame, exclude: Sequence[str] = ("member_id",) + LABEL_COLUMNS) -> DataFrame:
    """Fills every null feature with 0, then sets ``<p>_days_since`` to 999 where
    ``<p>_intensity`` is 0.  Labels are left as they are."""
    cols = [c for c in df.columns if c not in exclude]
    out = df.fillna(0, subset=cols)
    for c in cols:
        if c.endswith("_days_since"):
            intensity = c[: -len("_days_since")] + "_intensity"
            if intensity in df.columns:
                out = out.withColumn(c, F.when(F.col(intensity) == 0, F.lit(999)).otherwise(F.col(c)))
    return out


def select_features(df: DataFrame, ignore: Sequence[str] = NON_FEATURE_COLUMNS) -> list[str]:
    """Numeric columns in table order, other than ids, labels and text keys."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in ignore]


def select_features_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = [(i + 1, name) for i, name in enumerate(select_features(df))]
    return spark.createDataFrame(rows, "position int, feature string")


def align_features(df: DataFrame, feature_names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Conforms a table to the training columns: same order, missing ones 0, extra ones dropped."""
    have = set(df.columns)
    cols = [F.col(c) for c in keep if c in have]
    cols += [F.col(f"`{n}`") if n in have else F.lit(0).alias(n) for n in feature_names]
    return df.select(*cols)


def split_arms(df: DataFrame, treatment_col: str = "outreach") -> DataFrame:
    """(member_id, arm): control for treatment 0, treated for 1; other values join neither."""
    arm = (F.when(F.col(treatment_col) == 0, F.lit("control"))
           .when(F.col(treatment_col) == 1, F.lit("treated")))
    return member_spine(df).select("member_id", arm.alias("arm")).where(F.col("arm").isNotNull())


def base_block(spine: DataFrame, cutoff: str, keep_split: bool) -> DataFrame:
    cols = [F.col("member_id"), F.col("churn"), F.col("outreach"),
            F.coalesce(days_from(F.col("signup_date"), cutoff), F.lit(0)).alias("tenure_days")]
    if keep_split and "split" in spine.columns:
        cols.append(F.col("split"))
    return spine.select(*cols)


def simple_member_features(tables: dict[str, DataFrame], cutoff: str = CUTOFF,
                           keep_split: bool = False) -> DataFrame:
    """Labels, tenure, app and web behaviour and the claim summary; no text or flags."""
    spine = base_block(member_spine(tables["churn_labels"]), cutoff, keep_split)
    out = activity_block(spine, tables.get("app_usage"), "app", cutoff)
    out = activity_block(out, tables.get("web_visits"), "web", cutoff)
    out = claim_block(out, tables.get("claims"), [])
    order = ["member_id", "churn", "outreach", "tenure_days"]
    order += [c for c in out.columns if c.startswith("app_")] + [c for c in out.columns if c.startswith("web_")]
    order += ["total_claims", "max_severity", "unique_conditions"]
    if keep_split and "split" in out.columns:
        order.append("split")
    return out.select(*order)


class MemberFeaturizerModel:
    """Fitted featurizer: fixed category list, anchors and persona basis."""

    def __init__(self, categories: list[str], anchors: dict[str, list[float]] | None,
                 basis: PersonaBasis | None, cutoff: str = CUTOFF,
                 k: int = PERSONA_COMPONENTS, strict_cutoff: bool = False):
        self.categories = categories
        self.anchors = anchors
        self.basis = basis
        self.cutoff = cutoff
        self.k = k
        self.strict_cutoff = strict_cutoff

    @property
    def uses_text(self) -> bool:
        return self.anchors is not None

    def feature_names(self) -> list[str]:
        names = ["tenure_days"]
        for p in ("app", "web"):
            names += [f"{p}_days_since", f"{p}_total_events", f"{p}_unique_days",
                      f"{p}_intensity", f"{p}_is_active_late"]
        if self.uses_text:
            names += anchor_feature_columns(list(self.anchors)) + persona_columns(self.k)
        names += ["total_claims", "max_severity", "unique_conditions"]
        names += [flag_column(c) for c in self.categories]
        return names

    def transform(self, tables: dict[str, DataFrame], keep_split: bool = True,
                  page_counts: DataFrame | None = None, top_pages: DataFrame | None = None) -> DataFrame:
        """The feature table of every member of ``tables['churn_labels']``.

        Columns: member_id, churn, outreach, the features in ``feature_names()``
        order, then split when the labels carry one.
        """
        tables = _strict(tables, self.cutoff) if self.strict_cutoff else tables
        spine = base_block(member_spine(tables["churn_labels"]), self.cutoff, keep_split)
        out = activity_block(spine, tables.get("app_usage"), "app", self.cutoff)
        out = activity_block(out, tables.get("web_visits"), "web", self.cutoff)
        if self.uses_text:
            out = text_block(out, tables["web_visits"], tables["page_vectors"], self.anchors,
                             self.basis, self.k, page_counts, top_pages)
        out = claim_block(out, tables.get("claims"), self.categories)
        tail = ["split"] if keep_split and "split" in out.columns else []
        return out.select("member_id", "churn", "outreach",
                          *[F.col(f"`{n}`") for n in self.feature_names()], *tail)

    def to_json(self) -> str:
        return json.dumps({"categories": self.categories, "anchors": self.anchors,
                           "basis": self.basis.to_dict() if self.basis else None,
                           "cutoff": self.cutoff, "k": self.k, "strict_cutoff": self.strict_cutoff})

    @classmethod
    def from_json(cls, text: str) -> "MemberFeaturizerModel":
        d = json.loads(text)
        basis = PersonaBasis.from_dict(d["basis"]) if d["basis"] else None
        return cls(d["categories"], d["anchors"], basis, d["cutoff"], d["k"], d["strict_cutoff"])


def _strict(tables: dict[str, DataFrame], cutoff: str) -> dict[str, DataFrame]:
    """Applies the cutoff to every log, claims and text included."""
    out = dict(tables)
    for name in ("app_usage", "web_visits"):
        if name in out:
            out[name] = out[name].where(F.col("timestamp") < cutoff_timestamp(cutoff))
    if "claims" in out:
        out["claims"] = out["claims"].where(F.col("diagnosis_date") < cutoff_date(cutoff))
    return out


def fit_and_transform(tables: dict[str, DataFrame], train_members: DataFrame, sink,
                      featurizer: "MemberFeaturizer | None" = None) -> "MemberFeaturizerModel":
    """Fits on the training members and hands every member's feature table to ``sink``
    (for example a writer), reading and shuffling the web log's page columns once:
    the per-member page counts and top pages are cached for both steps and released afterwards."""
    featurizer = featurizer or MemberFeaturizer()
    counts = top = None
    if "web_visits" in tables and not featurizer.strict_cutoff:
        counts = member_page_counts(tables["web_visits"]).persist(StorageLevel.MEMORY_AND_DISK)
        top = top_page_from_counts(counts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = featurizer.fit(tables, train_members, counts, top)
        sink(model.transform(tables, page_counts=counts, top_pages=top))
    finally:
        for cached in (top, counts):
            if cached is not None:
                cached.unpersist()
    return model


class MemberFeaturizer:
    """Learns the data-dependent parts of the feature table from training members.

    ``fit`` takes the tables and the training members; the category list and the
    persona basis come from those members only, anchors from the anchor table.
    Without page and anchor vectors the text block is left out.
    """

    def __init__(self, cutoff: str = CUTOFF, k: int = PERSONA_COMPONENTS, strict_cutoff: bool = False):
        self.cutoff = cutoff
        self.k = k
        self.strict_cutoff = strict_cutoff

    def fit(self, tables: dict[str, DataFrame], train_members: DataFrame,
            page_counts: DataFrame | None = None, top_pages: DataFrame | None = None) -> MemberFeaturizerModel:
        """Learns the category list, anchors and persona basis.

        ``page_counts`` and ``top_pages`` may pass in ``member_page_counts`` and
        ``top_page_per_member`` of the web log (for instance cached for a following
        ``transform``) so the log is read once.
        """
        tables = _strict(tables, self.cutoff) if self.strict_cutoff else tables
        categories = category_list(tables["claims"], train_members) if "claims" in tables else []
        anchors, basis = None, None
        if {"web_visits", "page_vectors", "anchor_vectors"} <= set(tables):
            anchors = anchor_table(tables["anchor_vectors"])
            # Top pages are aggregated over all visits first; only the per-member
            # result meets the training members.
            if top_pages is None:
                top_pages = top_page_from_counts(
                    member_page_counts(tables["web_visits"]) if page_counts is None else page_counts)
            train_top = top_pages.join(train_members, "member_id", "left_semi")
            basis = PersonaBasis.fit(train_top, tables["page_vectors"], self.k)
        return MemberFeaturizerModel(categories, anchors, basis, self.cutoff, self.k, self.strict_cutoff)
