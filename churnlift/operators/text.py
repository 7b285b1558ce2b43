"""Page text features: distinct pages, anchor similarity and member personas.

A page is the pair (title, description); the url is not part of it, and strings
compare exactly.  Vectors come from a page vector table that stands in for a
text encoder, so every page is embedded once and joined back by key.  Anchor
vectors are a handful of constants and are folded into the plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.feature import PCA, HashingTF
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from churnlift.config import ANCHORS, PERSONA_COMPONENTS
from churnlift.functions.vectors import centred_dot, cosine, literal_vector
from churnlift.operators.joins import join_null_safe

PAGE_KEY = ("title", "description")



def score_columns(anchors: Sequence[str] = ANCHORS) -> list[str]:
    return [f"score_{a}" for a in anchors]


def distinct_pages(visits: DataFrame) -> DataFrame:
    """Distinct (title, description) of all visits, with the text to embed.

    text is title, one space, description, each null taken as empty text.
    """
    pages = visits.select(*PAGE_KEY).distinct()
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    return pages.select("title", "description", text.alias("text"))


def member_page_counts(visits: DataFrame) -> DataFrame:
    """Visits per (member, title, description), null title or description kept as a value.

    Both the anchor scores and the top page derive from this one aggregation, so
    the wide text columns of the log are scanned and shuffled once.
    """
    return (visits.where(F.col("member_id").isNotNull())
            .groupBy("member_id", *PAGE_KEY).agg(F.count(F.lit(1)).alias("visit_count")))


def _complete_pages(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("title").isNotNull() & F.col("description").isNotNull())


def page_visit_counts(visits: DataFrame) -> DataFrame:
    """Visits per (member, title, description); rows with any null key are left out."""
    return _complete_pages(member_page_counts(visits))


def top_page_per_member(visits: DataFrame) -> DataFrame:
    """Each member's most visited page; ties go to the smallest title, then description."""
    return top_page_from_counts(member_page_counts(visits))


def top_page_from_counts(counts: DataFrame) -> DataFrame:
    """Top page per member from ``member_page_counts``; pages with a null key never win.

    A plain aggregation (minimum of (-count, title, description) over complete
    pages) replaces a sort per member, so it combines map-side and a heavy member
    stays one small row.  The completeness test sits inside the aggregate, so
    this and the anchor scores read the same shuffled counts.
    """
    complete = F.col("title").isNotNull() & F.col("description").isNotNull()
    best = counts.groupBy("member_id").agg(
        F.min(F.when(complete, F.struct((-F.col("visit_count")).alias("neg"), "title", "description"))).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select(
        "member_id", "_b.title", "_b.description", (-F.col("_b.neg")).alias("visit_count"))


def unique_pages(page_vectors: DataFrame) -> DataFrame:
    """One vector row per (title, description), null description included as a value."""
    return page_vectors.dropDuplicates(list(PAGE_KEY))


def embed_pages(visits: DataFrame, page_vectors: DataFrame) -> DataFrame:
    """Every distinct visited page with its vector; null where the table has none."""
    pages = visits.select(*PAGE_KEY).distinct()
    vectors = unique_pages(page_vectors).select(*PAGE_KEY, "embedding")
    return join_null_safe(pages, vectors, PAGE_KEY, "left")


def anchor_table(anchor_vectors: DataFrame, names: Sequence[str] = ANCHORS) -> dict[str, list[float]]:
    """Reads the anchor vectors (a few fixed rows) to the driver, checking that all are present."""
    rows = anchor_vectors.where(F.col("anchor").isin(list(names))).select("anchor", "embedding").collect()
    found = {r["anchor"]: [float(v) for v in r["embedding"]] for r in rows}
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"anchor vectors missing for {missing}")
    return {n: found[n] for n in names}


def anchor_similarity(page_vectors: DataFrame, anchors: dict[str, list[float]]) -> DataFrame:
    """Cosine of each page vector with each anchor: (title, description, score_<a>...)."""
    return unique_pages(page_vectors).select(
        *PAGE_KEY, *[cosine(F.col("embedding"), literal_vector(vec)).alias(f"score_{name}")
                     for name, vec in anchors.items()])


def enrich_visits(visits: DataFrame, page_scores: DataFrame) -> DataFrame:
    """Every visit with its page's anchor scores; a null key matches a null key."""
    return join_null_safe(visits, page_scores, PAGE_KEY, "left")


def member_anchor_scores(visits: DataFrame, page_scores: DataFrame,
                         anchors: Sequence[str] = ANCHORS) -> DataFrame:
    """Mean and maximum of each anchor score over a member's scored visits (repeats count)."""
    return anchor_scores_from_counts(member_page_counts(visits), page_scores, anchors)


def anchor_scores_from_counts(counts: DataFrame, page_scores: DataFrame,
                              anchors: Sequence[str] = ANCHORS) -> DataFrame:
    """Anchor score mean (weighted by visits, so repeats count again) and maximum per member."""
    cols = score_columns(anchors)
    scored = join_null_safe(counts, page_scores, PAGE_KEY, "left").where(
        F.col(cols[0]).isNotNull())
    n = F.col("visit_count")
    aggs = []
    for a in anchors:
        s = F.col(f"score_{a}")
        aggs += [(F.sum(s * n) / F.sum(n)).alias(f"score_{a}_mean"), F.max(s).alias(f"score_{a}_max")]
    return scored.groupBy("member_id").agg(*aggs)


def anchor_feature_columns(anchors: Sequence[str] = ANCHORS) -> list[str]:
    return [f"score_{a}_{s}" for a in anchors for s in ("mean", "max")]


def persona_columns(k: int = PERSONA_COMPONENTS) -> list[str]:
    return [f"deep_persona_{i}" for i in range(k)]


class PersonaBasis:
    """Centred principal axes of members' top-page vectors.

    Many members share a top page, so fitting and projection work on pages: each page
    vector is read once, weighted by its members, and members are only ever joined
    to k numbers.  Fitting keeps the mean and the k axes, each signed so that its
    entry of largest magnitude is positive.
    """

    def __init__(self, mean: list[float], axes: list[list[float]]):
        self.mean = mean
        self.axes = axes

    @classmethod
    def fit(cls, top_pages: DataFrame, page_vectors: DataFrame, k: int = PERSONA_COMPONENTS) -> "PersonaBasis | None":
        """Axes for the members of ``top_pages`` whose page has a vector; None without any."""
        members = top_pages.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).cast("double").alias("n"))
        pages = (members.join(unique_pages(page_vectors), list(PAGE_KEY))
                 .select("n", F.col("embedding").cast("array<double>").alias("e")).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            total, mean = pages.agg(F.sum("n"), Summarizer.mean(array_to_vector("e"), F.col("n"))).first()
            if total is None:
                return None
            mean = [float(x) for x in mean]
            if total < 2:      # a single member has no directions of spread
                return cls(mean, [])
            k = min(k, len(mean))
            # PCA takes no weights: scaling a centred vector by the root of its weight and adding
            # its mirror image gives rows of mean zero with the covariance of all members.
            centred = F.zip_with("e", literal_vector(mean), lambda x, m: (x - m) * F.sqrt("n") * F.col("side"))
            rows = pages.withColumn("side", F.explode(F.array(F.lit(1.0), F.lit(-1.0)))).select(
                array_to_vector(centred).alias("v"))
            pc = PCA(k=k, inputCol="v").fit(rows).pc.toArray()
        finally:
            pages.unpersist()
        axes = []
        for i in range(k):
            axis = [float(x) for x in pc[:, i]]
            pivot = max(range(len(axis)), key=lambda j: abs(axis[j]))
            if axis[pivot] < 0:
                axis = [-x for x in axis]
            axes.append(axis)
        return cls(mean, axes)

    def project(self, page_vectors: DataFrame, k: int = PERSONA_COMPONENTS) -> DataFrame:
        """(title, description, deep_persona_0..k-1) for each page with a vector."""
        cols = [centred_dot(F.col("embedding"), self.mean, self.axes[i]) if i < len(self.axes) else F.lit(0.0)
                for i in range(k)]
        return unique_pages(page_vectors).select(*PAGE_KEY, *[c.alias(n) for c, n in zip(cols, persona_columns(k))])

    def to_dict(self) -> dict:
        return {"mean": self.mean, "axes": self.axes}

    @classmethod
    def from_dict(cls, d: dict) -> "PersonaBasis":
        return cls(d["mean"], d["axes"])


def persona_block(spine: DataFrame, visits: DataFrame, page_vectors: DataFrame,
                  basis: PersonaBasis | None, k: int = PERSONA_COMPONENTS,
                  counts: DataFrame | None = None, top_pages: DataFrame | None = None) -> DataFrame:
    """Persona components of every spine member; 0 without a top-page vector or basis."""
    names = persona_columns(k)
    if basis is None:
        out = spine
        for n in names:
            out = out.withColumn(n, F.lit(0.0))
        return out
    if top_pages is None:
        top_pages = top_page_from_counts(member_page_counts(visits) if counts is None else counts)
    personas = top_pages.join(basis.project(page_vectors, k), list(PAGE_KEY)).select("member_id", *names)
    return spine.join(personas, "member_id", "left").fillna(0.0, subset=names)


def text_block(spine: DataFrame, visits: DataFrame, page_vectors: DataFrame,
               anchors: dict[str, list[float]], basis: PersonaBasis | None,
               k: int = PERSONA_COMPONENTS, counts: DataFrame | None = None,
               top_pages: DataFrame | None = None) -> DataFrame:
    """Anchor score means and maxima (0 without scored visits) and persona components.

    ``counts`` and ``top_pages`` may pass in an already computed ``member_page_counts(visits)``
    and ``top_page_per_member(visits)``.
    """
    counts = member_page_counts(visits) if counts is None else counts
    scores = anchor_scores_from_counts(counts, anchor_similarity(page_vectors, anchors), list(anchors))
    cols = anchor_feature_columns(list(anchors))
    with_scores = spine.join(scores, "member_id", "left").fillna(0.0, subset=cols)
    return persona_block(with_scores, visits, page_vectors, basis, k, counts, top_pages)


def hashed_text_vectors(texts: DataFrame, width: int = 256, text_col: str = "text") -> DataFrame:
    """A lexical encoder built from Spark expressions: lower-cased word counts hashed
    into ``width`` buckets (MLlib ``HashingTF``), as a float array column ``embedding``.

    It stands in when no encoder output is available; cosine similarity of these
    vectors measures shared words, not meaning.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+"),
                     lambda w: F.length(w) > 0)
    tokens = texts.withColumn("_tokens", words)
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=width).transform(tokens)
    return hashed.withColumn("embedding", vector_to_array("_tf").cast("array<float>")).drop("_tokens", "_tf")


def model_text_vectors(texts: DataFrame, make_predict_fn, batch_size: int = 64,
                       text_col: str = "text") -> DataFrame:
    """Embeds each text with a user's model through ``predict_batch_udf``.

    ``make_predict_fn`` loads the model once per Python worker and returns a
    function from a NumPy array of strings to a 2-D float array; rows are sent in
    Arrow batches of ``batch_size``.  Apply it to distinct pages only, so every
    text is encoded once.
    """
    encode = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size)
    return texts.withColumn("embedding", encode(F.coalesce(F.col(text_col), F.lit(""))))


def page_vectors_from_encoder(visits: DataFrame, encoder) -> DataFrame:
    """A page vector table for the distinct visited pages, from an encoder of text
    (such as ``hashed_text_vectors``): (title, description, embedding)."""
    return encoder(distinct_pages(visits)).select(*PAGE_KEY, "embedding")


def anchor_vectors_from_encoder(anchor_phrases: DataFrame, encoder) -> DataFrame:
    """An anchor vector table (anchor, phrase, embedding) from (anchor, phrase) rows."""
    return encoder(anchor_phrases.withColumn("text", F.col("phrase"))).select("anchor", "phrase", "embedding")


MAX_EDITS = 2


def _folded_text() -> Column:
    """A page's text with A-Z in lower case."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _part(length: Column, i: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of part i of a text that is cut into MAX_EDITS + 1 parts."""
    start = F.floor(length * i / (MAX_EDITS + 1)).cast("int")
    return start, F.floor(length * (i + 1) / (MAX_EDITS + 1)).cast("int") - start


def nearly_equal_pages(visits: DataFrame, page_vectors: DataFrame) -> DataFrame:
    """Visited pages without a vector of their own, each with the closest catalogue page within two edits.

    (title, description, edits, match_title, match_description, embedding).  Edits are
    insertions, deletions and replacements in title and description together; A-Z count as
    a-z.  Ties go to the smallest title, then the smallest description, null first.

    Two edits leave one of three parts of the catalogue text whole, moved by at most two places.
    So pages meet in an equi-join on such parts, and only those pairs are compared; no match
    is lost.
    """
    pages = visits.select(*PAGE_KEY).distinct()
    known = unique_pages(page_vectors)
    keys = known.select(*[F.col(k).alias(f"k_{k}") for k in PAGE_KEY])
    pages = pages.join(keys, [pages[k].eqNullSafe(keys[f"k_{k}"]) for k in PAGE_KEY], "left_anti")
    i, shift, size = F.col("i"), F.col("shift"), F.col("size")

    def part_key(offset: Column | int) -> Column:
        start, length = _part(size, i)
        return F.xxhash64(size, i, F.substring(F.col("text"), start + offset + 1, length))

    parts = F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS)))
    around = F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)))
    seeds = (known.select(F.struct(F.col("title").alias("match_title"), F.col("description").alias("match_description")).alias("m"),
                          "embedding", _folded_text().alias("text"))
             .withColumn("size", F.length("text")).withColumn("i", parts)
             .select("m", "embedding", F.col("text").alias("known_text"), part_key(0).alias("key")))
    probes = (pages.withColumn("text", _folded_text()).withColumn("grown", around)
              .withColumn("size", F.length("text") + F.col("grown")).filter(size >= 0).withColumn("i", parts)
              .withColumn("shift", around).filter(_part(size, i)[0] + shift >= 0)
              .select(*PAGE_KEY, "text", part_key(shift).alias("key")).distinct())
    edits = F.levenshtein("text", "known_text", MAX_EDITS)
    best = (probes.join(seeds, "key").withColumn("edits", edits).filter(F.col("edits") >= 0).groupBy(*PAGE_KEY)
            .agg(F.min_by(F.struct("edits", "m.match_title", "m.match_description", "embedding"),
                          F.struct("edits", "m")).alias("best")))
    return join_null_safe(pages, best, PAGE_KEY, "left").select(*PAGE_KEY, "best.*")
