"""Jobs over page texts: distinct pages, visit counts, anchor scores and personas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.operators import text
from churnlift.operators.features import member_spine
from churnlift.session import checkpoint_root
from churnlift.sources.tables import read_table, split_members


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (title, description) of all visits with the text to embed."""
    return text.distinct_pages(read_table(spark, data_dir, "web_visits"))


DISTINCT_PAGES_SQL = """SELECT DISTINCT title, description, coalesce(title, '') || ' ' || coalesce(description, '') AS text
FROM web_visits"""


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per member and page, over rows with member, title and description present."""
    return text.page_visit_counts(read_table(spark, data_dir, "web_visits"))


PAGE_VISIT_COUNTS_SQL = """SELECT member_id, title, description, count(*)::BIGINT AS visit_count FROM web_visits
WHERE member_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL GROUP BY ALL"""


def top_page_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's most visited page, ties to the smallest title then description."""
    return text.top_page_per_member(read_table(spark, data_dir, "web_visits"))


TOP_PAGE_PER_MEMBER_SQL = f"""SELECT member_id, title, description, visit_count FROM ({PAGE_VISIT_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY visit_count DESC, title, description) = 1"""


def embed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct visited page with its vector from the page vector table."""
    visits, vectors = _tables(spark, data_dir, "web_visits", "page_vectors")
    return text.embed_pages(visits, vectors)


EMBED_PAGES_SQL = """SELECT p.title, p.description, v.embedding FROM (SELECT DISTINCT title, description FROM web_visits) p
LEFT JOIN page_vectors v ON p.title IS NOT DISTINCT FROM v.title AND p.description IS NOT DISTINCT FROM v.description"""


def page_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, anchors = _tables(spark, data_dir, "page_vectors", "anchor_vectors")
    return text.anchor_similarity(vectors, text.anchor_table(anchors))


def anchor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of each page vector with each of the four anchors."""
    return page_scores(spark, data_dir)


def _cos_sql(a: str) -> str:
    p, q = "CAST(v.embedding AS DOUBLE[])", f"CAST((SELECT embedding FROM anchor_vectors WHERE anchor = '{a}') AS DOUBLE[])"
    return (f"CASE WHEN list_dot_product({p}, {p}) = 0 OR list_dot_product({q}, {q}) = 0 THEN 0.0 "
            f"ELSE list_dot_product({p}, {q}) / (sqrt(list_dot_product({p}, {p})) * sqrt(list_dot_product({q}, {q}))) END")


SCORES_SQL = ("SELECT v.title, v.description, " + ", ".join(f"{_cos_sql(a)} AS score_{a}" for a in text.ANCHORS)
              + " FROM page_vectors v")
ANCHOR_SIMILARITY_SQL = SCORES_SQL


def enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web visit with its page's four anchor scores."""
    return text.enrich_visits(read_table(spark, data_dir, "web_visits"), page_scores(spark, data_dir))


ENRICH_VISITS_SQL = f"""WITH s AS ({SCORES_SQL})
SELECT w.member_id, w.url, w.title, w.description, w.timestamp, s.score_risk, s.score_medical, s.score_fitness, s.score_lifestyle
FROM web_visits w LEFT JOIN s ON w.title IS NOT DISTINCT FROM s.title AND w.description IS NOT DISTINCT FROM s.description"""


def member_anchor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, mean and maximum anchor scores over scored visits."""
    return text.member_anchor_scores(read_table(spark, data_dir, "web_visits"), page_scores(spark, data_dir))


_AGG_SQL = ", ".join(f"avg(score_{a}) AS score_{a}_mean, max(score_{a}) AS score_{a}_max" for a in text.ANCHORS)
MEMBER_ANCHOR_SCORES_SQL = f"""WITH e AS ({ENRICH_VISITS_SQL})
SELECT member_id, {_AGG_SQL} FROM e WHERE member_id IS NOT NULL AND score_risk IS NOT NULL GROUP BY member_id"""


def persona_fit(spark: SparkSession, data_dir: str, counts: DataFrame | None = None):
    labels, visits, vectors = _tables(spark, data_dir, "churn_labels", "web_visits", "page_vectors")
    train = split_members(labels, "train")
    top = text.top_page_from_counts(text.member_page_counts(visits) if counts is None else counts)
    basis = text.PersonaBasis.fit(top.join(train, "member_id", "left_semi"), vectors)
    return labels, visits, vectors, basis


def persona_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three persona components of every member's top-page vector, basis fitted on train members."""
    labels, visits, vectors, basis = persona_fit(spark, data_dir)
    spine = member_spine(labels).select("member_id")
    return text.persona_block(spine, visits, vectors, basis)


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor score means and maxima (0 without scored visits) and persona components per member."""
    checkpoint_root(spark)
    # Page counts feed both the persona fit and the block; computed once and
    # checkpointed, so the returned table does not depend on a cache.
    counts = text.member_page_counts(read_table(spark, data_dir, "web_visits")).checkpoint(eager=True)
    labels, visits, vectors, basis = persona_fit(spark, data_dir, counts)
    anchors = text.anchor_table(read_table(spark, data_dir, "anchor_vectors"))
    spine = member_spine(labels).select("member_id")
    return text.text_block(spine, visits, vectors, anchors, basis, counts=counts)


def misspelt_page_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vector of the closest catalogue page for every visited page whose spelling differs slightly."""
    return text.nearly_equal_pages(read_table(spark, data_dir, "web_visits"), read_table(spark, data_dir, "page_vectors"))
