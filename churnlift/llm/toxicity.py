"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all their words; a word weighs more, the better it tells
toxic examples from others.  The cosines with all examples are exact.  Words that many
examples hold are multiplied as full rows for many texts at once, and the others are added
up from posting lists.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from churnlift.llm.common import per_text, staged, text_bytes

# About how many labelled texts are kept as examples.
MAX_EXAMPLES = 10_000
NEIGHBOURS = 25
# A word is common if more than one in so many examples holds it.
COMMON = 16
# Texts whose common words are multiplied at once.
BATCH = 64
# Weight of the score of texts without known words, added to each vote.
PRIOR_WEIGHT = 1.0

_WORDS = pa.list_(pa.string())
_VECTOR = pa.struct([("terms", pa.list_(pa.int64())), ("values", pa.list_(pa.float64()))])
_RESULT = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))])
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(data: bytes) -> list[bytes]:
    """Lower-cased runs of letters."""
    return data.translate(_FOLD).split()


def _distinct_words(data: bytes) -> list[str]:
    return [w.decode("utf-8", "replace") for w in set(words(data))]


def vector(data: bytes, weights: dict[bytes, tuple[int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the known words in a text, and their weights (1 + log tf) * weight."""
    counts = Counter(w for w in words(data) if w in weights)
    terms = np.array([weights[w][0] for w in counts], np.int64)
    return terms, (1 + np.log(np.array(list(counts.values()), float))) * np.array([weights[w][1] for w in counts])


def _unit(values: np.ndarray) -> np.ndarray:
    return values / np.sqrt((values ** 2).sum()) if len(values) else values


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ExampleIndex:
    """Posting lists of labelled TF-IDF vectors, and exact nearest-neighbour votes over them."""

    def __init__(self, weights: dict[bytes, tuple[int, float]], ids: np.ndarray, toxic: np.ndarray,
                 vectors: list[tuple[np.ndarray, np.ndarray]]):
        self.weights = weights
        # A text that tells nothing is like the half of all examples that tell least.
        quiet = np.argsort([(values ** 2).sum() for _, values in vectors], kind="stable")[:(len(ids) + 1) // 2]
        self.prior = float((toxic[quiet].sum() + 0.5 * toxic.mean()) / (len(quiet) + 0.5)) if len(ids) else 0.0
        self.ids, self.toxic = ids, toxic
        examples = np.repeat(np.arange(len(ids)), [len(terms) for terms, _ in vectors])
        terms = np.concatenate([np.empty(0, np.int64), *(terms for terms, _ in vectors)])
        values = np.concatenate([np.empty(0), *(_unit(values) for _, values in vectors)])
        order = np.lexsort((examples, terms))
        self.examples, self.values = examples[order].astype(np.int32), values[order]
        self.sizes = np.bincount(terms, minlength=len(weights)).astype(np.int32)
        self._divide()

    def _divide(self) -> None:
        """Finds the ends of the posting lists, and keeps those of common words as full rows too."""
        self.ends = np.cumsum(self.sizes, dtype=np.int64)
        common = np.flatnonzero(self.sizes > len(self.ids) // COMMON)
        self.row = np.full(len(self.sizes), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(self.ids)))
        for row, term in zip(self.rows, common):
            own = slice(self.ends[term] - self.sizes[term], self.ends[term])
            row[self.examples[own]] = self.values[own]

    def __getstate__(self) -> dict:
        """What tasks receive; each divides the lists itself, which keeps the index small on its way."""
        return {k: v for k, v in self.__dict__.items() if k not in ("ends", "row", "rows")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._divide()

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Cosines of several texts, one row each, with all examples."""
        usual = np.zeros((len(vectors), len(self.rows)))
        listed = []
        for own, (terms, weights) in zip(usual, vectors):
            weights, row = _unit(weights), self.row[terms]
            own[row[row >= 0]] = weights[row >= 0]
            listed.append((terms[row < 0], weights[row < 0]))
        found = usual @ self.rows
        for cosines, (terms, weights) in zip(found, listed):
            sizes, ends = self.sizes[terms], self.ends[terms]
            postings = _ranges(ends - sizes, ends)
            cosines += np.bincount(self.examples[postings], np.repeat(weights, sizes) * self.values[postings], len(self.ids))
        return found

    def _best(self, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(cosines, -k)[-k] - 1e-8 if len(cosines) > k else 0
        at = np.flatnonzero((cosines > 0) & (cosines >= least))
        at = at[np.lexsort((self.ids[at], -cosines[at].round(9)))[:k]]
        return at, cosines[at]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples; equal cosines go to the smaller id."""
        return self._best(self.cosines([(terms, weights)])[0], k)

    def _vote(self, cosines: np.ndarray) -> dict:
        at, cosines = self._best(cosines, NEIGHBOURS)
        votes = float(cosines @ self.toxic[at]) if len(at) else 0.0
        evidence = [{"doc_id": int(self.ids[i]), "similarity": float(c), "toxic": int(self.toxic[i])}
                    for i, c in zip(at[:5], cosines)]
        return {"score": (votes + PRIOR_WEIGHT * self.prior) / (float(cosines.sum()) + PRIOR_WEIGHT),
                "evidence": evidence}

    def score(self, texts: list[bytes]) -> list[dict]:
        """The score of every text and the examples behind it."""
        return [self._vote(cosines) for start in range(0, len(texts), BATCH)
                for cosines in self.cosines([vector(data, self.weights) for data in texts[start:start + BATCH]])]


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """An index of about max_examples labelled texts, chosen by a hash of their id.

    labels has doc_id and toxic (0 or 1; null rows are ignored).  The sample bounds both
    the broadcast of its ids and the index that every task receives.
    """
    labels = labels.filter("toxic is not null").select("doc_id", "toxic")
    share = max_examples / max(1, labels.count())
    picked = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "examples")
    size, positive = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    a, b = F.col("hits"), F.col("df") - F.col("hits")   # toxic and other texts with the word
    c, d = positive - a, size - positive - b            # and without it
    # The squared correlation of a word with the label.
    telling = F.coalesce(F.try_divide((a * d - b * c).cast("double") ** 2,
                                      (a + b).cast("double") * (c + d) * (a + c) * (b + d)), F.lit(0.0))
    terms = (sample.select("toxic", F.explode(per_text(_distinct_words, _WORDS)).alias("term"))
             .groupBy("term").agg(F.count("*").alias("df"), F.sum("toxic").alias("hits"))
             .select("term", (telling * (F.log((1 + size) / (1 + F.col("df"))) + 1)).alias("weight"))
             .filter("weight > 0").toArrow())
    weights = {term.encode(): (i, weight) for i, (term, weight) in enumerate(
        zip(terms["term"].to_pylist(), terms["weight"].to_pylist()))}
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sparse(data: bytes) -> dict:
        found, values = vector(data, shared.value)
        return {"terms": found, "values": values}

    rows = sample.select("doc_id", "toxic", per_text(sparse, _VECTOR).alias("v")).toArrow()
    shared.destroy()
    return ExampleIndex(weights, rows["doc_id"].to_numpy().astype(np.int64), rows["toxic"].to_numpy().astype(np.int64),
                        [(np.array(v["terms"], np.int64), np.array(v["values"])) for v in rows["v"].to_pylist()])


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """doc_id, a toxicity score from 0 to 1, and the nearest examples behind it.

    The score is the cosine-weighted share of toxic examples among the nearest.  Texts
    without any known word, null and empty ones included, get the share of toxic texts
    among the half of the examples whose words tell least.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @arrow_udf(from_arrow_type(_RESULT))
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), type=_RESULT)

    return docs.select("doc_id", score(text_bytes()).alias("s")).select("doc_id", "s.*")
