"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Every document gets a few ratios (word length, symbols, repeated lines and phrases).
Mergeable quantile sketches of each ratio are built per language and source and merged
into one per language and one for the whole corpus.  A document is rejected when a ratio
lies far outside the usual range of its group.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.llm.common import per_text, staged

_MEASURES = pa.struct([(name, pa.int64()) for name in (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")])

SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))

# A text with fewer words, or with a larger share of repeated words in percent, always fails.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratio -> smallest distance from the median that a reader would notice.  It only decides in groups
# whose texts hardly differ, such as those where most texts have no symbols at all.
RATIOS = {"word_length": 1.0, "symbol_ratio": 0.05, "dup_line_ratio": 0.1, "capital_ratio": 0.03}
# A ratio is far out when it lies beyond this many times the distance between the quartiles.
SPREADS = 8.0
# A group's quartiles are averaged with those of its language as if this many more documents had the
# latter, and a language's with those of the corpus.  So small groups lean on what is usual elsewhere.
BORROWED = 50


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, free_from = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, free_from)
            free_from = i + 3
    return covered


def measure(data: bytes) -> dict:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return {
        "n_words": len(words),
        "word_chars": len(joined.translate(None, _CONTINUATION)),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_capitals": len(data) - len(data.translate(None, _CAPITALS)),
    }


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of every text, its ratios and the fixed rules' verdict."""
    return (docs.select("doc_id", "lang", "source", per_text(measure, _MEASURES).alias("m"))
            .select("doc_id", "lang", "source", "m.*")
            .withColumns({
                "word_length": _share("word_chars", "n_words"),
                "symbol_ratio": _share("n_symbols", "word_chars"),
                "dup_line_ratio": _share("n_dup_lines", "n_lines"),
                "capital_ratio": _share("n_capitals", "word_chars"),
                "base_failed": (F.col("n_words") < MIN_WORDS)
                | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            }))


def _merged(sketches: DataFrame, *keys: str) -> DataFrame:
    """The sketches merged by keys, as the three quartiles of each ratio."""
    return (sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS))
            .filter("n > 0").select(*keys, "n", *(F.kll_sketch_get_quantile_double(
                r, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(r) for r in RATIOS)))


def group_quartiles(measured: DataFrame) -> DataFrame:
    """One row per language and source with the quartiles that its documents are held against.

    Sketches are built once, from documents that pass the fixed rules; the levels above
    merge those small sketches instead of reading documents again.
    """
    sketches = staged(measured.filter(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)), "sketches")
    corpus = _merged(sketches).first() or dict.fromkeys(RATIOS)   # none when every text fails the fixed rules
    group, language = _merged(sketches, "lang", "source").alias("g"), _merged(sketches, "lang").alias("l")

    def blended(own: Column, n: Column, wider: Column) -> Column:
        return F.zip_with(own, wider, lambda a, b: (a * n + b * BORROWED) / (n + BORROWED))

    def usual(ratio: str) -> Column:
        overall = F.array(*(F.lit(q) for q in corpus[ratio] or (0.0, 0.0, 0.0))).cast("array<double>")
        spoken = blended(F.col(f"l.{ratio}"), F.col("l.n"), overall)
        return blended(F.col(f"g.{ratio}"), F.col("g.n"), spoken).alias(f"{ratio}_quartiles")

    return (group.join(language, F.col("g.lang").eqNullSafe(F.col("l.lang")), "left")
            .select(F.col("g.lang").alias("group_lang"), F.col("g.source").alias("group_source"),
                    *(usual(r) for r in RATIOS)))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, base_failed, and whether it is kept.

    A document is kept when it passes the fixed rules and each ratio is near its group's
    median.  Null and empty texts have no words and fail; null languages and sources form
    groups of their own; repeated rows are judged alike; other columns are ignored.
    """
    measured = staged(measure_documents(docs), "measured")
    limits = group_quartiles(measured)
    near = F.lit(True)
    for ratio, least in RATIOS.items():
        q = F.col(f"{ratio}_quartiles")
        near &= F.abs(F.col(ratio) - q[1]) <= F.greatest(F.lit(least), SPREADS * (q[2] - q[0]))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("group_lang"))
                          & F.col("source").eqNullSafe(F.col("group_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(near, F.lit(True))).alias("kept"), *RATIOS))
