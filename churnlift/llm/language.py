"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark.  Their log-probabilities form one small
matrix that every task receives; a text's scores are its sparse n-gram counts times it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from churnlift.llm.common import text_bytes

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
PIECE = 1 << 16      # characters counted at once
BATCH = 1 << 18      # n-gram counts scored at once
SMOOTHING = 0.5
# About how many labelled texts of each language the counts are taken from.
TEXTS_PER_LANGUAGE = 10_000
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
# Code points below 128 that are not letters count as a space.
_FOLD = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)
_RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the lower-cased text's character n-grams, and how often each occurs.

    N-grams are counted piece by piece, by where they start, so a long text needs little memory."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for begin in range(0, len(codes), PIECE):
        piece = codes[begin:begin + PIECE + max(ORDERS) - 1]
        piece = np.where(piece < 128, _FOLD[np.minimum(piece, 127)], piece)
        found, mixed = [], np.zeros(min(PIECE, len(piece)), dtype=np.uint32)
        for order in range(1, max(ORDERS) + 1):
            size = min(len(mixed), len(piece) - order + 1)
            if size < 1:
                break
            mixed = (mixed[:size] * np.uint32(0x01000193)) ^ piece[order - 1:order - 1 + size]
            if order in ORDERS:
                found.append(((mixed + np.uint32(order)) * np.uint32(0x9E3779B1)) >> np.uint32(16))
        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's n-gram counts per language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            used, n = ngram_counts(data.decode("utf-8", "replace"))
            counts[used] += n
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()),
                               pa.array(counts[used])], names=["lang", "bucket", "n"])


class LanguageModel:
    """Languages in order, and one log-probability per n-gram bucket and language."""

    def __init__(self, languages: list[str], log_prob: np.ndarray):
        self.languages = languages
        self.log_prob = log_prob

    @classmethod
    def fit(cls, labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
        """Learns from columns doc_id, text and lang; rows without a lang are ignored.

        Counts come from about texts_per_language texts of each language, chosen by a
        hash of their id, so the work of training stays the same however large the corpus.
        """
        labelled = labelled.filter("lang is not null")
        sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
        if not sizes:
            return cls([], np.zeros((BUCKETS, 0), dtype=np.float32))
        share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)))
        picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
        counted = (labelled.filter(picked).select("lang", text_bytes().alias("text"))
                   .mapInArrow(_count_batches, "lang string, bucket bigint, n bigint")
                   .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
        languages = sorted(sizes)
        counts = np.zeros((BUCKETS, len(languages)))
        place = {lang: i for i, lang in enumerate(languages)}
        column = [place[lang] for lang in counted.column("lang").to_pylist()]
        counts[counted.column("bucket").to_numpy(), column] = counted.column("n").to_numpy()
        smooth = counts + SMOOTHING
        return cls(languages, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))

    def predict(self, texts: list[bytes]) -> list[dict]:
        """Language and probability of each text, from the sparse counts of many texts at once."""
        found = [{"lang_pred": UNKNOWN, "score": 0.0} for _ in texts]
        rows, buckets, counts, size = [], [], [], 0
        for row, data in enumerate(texts):
            text = data.decode("utf-8", "replace")
            if self.languages and _LETTER.search(text):
                used, n = ngram_counts(text)
                rows.append(row)
                buckets.append(used)
                counts.append(n)
                size += len(used)
            if rows and (size >= BATCH or row == len(texts) - 1):
                starts = np.cumsum([0, *map(len, buckets[:-1])])
                weighted = self.log_prob[np.concatenate(buckets)] * np.concatenate(counts)[:, None]
                totals = np.add.reduceat(weighted, starts, axis=0)
                odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                for place, best, share in zip(rows, totals.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)):
                    found[place] = {"lang_pred": self.languages[best], "score": float(share)}
                rows, buckets, counts, size = [], [], [], 0
        return found


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and the probability of that language for every text.

    Null texts and texts without a letter are ``und`` with score 0, as is everything when
    the model has learned no language.  Ties go to the first language by name.
    """
    @arrow_udf(from_arrow_type(_RESULT))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts.to_pylist()), type=_RESULT)

    return docs.select("doc_id", predict(text_bytes()).alias("p")).select("doc_id", "p.*")
