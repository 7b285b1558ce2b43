"""Benchmark items that leaked into training documents.

Every overlapping passage of every document is a BM25 query against an inverted index of
the benchmark.  Block maxima bound the score of each block of items, so most passages are
dismissed after one sum, and all items above the threshold are still found.  A retrieved
item counts as leaked when both its question and its answer overlap the passage.  Items of
similar length share an index, so passages are never much longer than the item they may hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlift.llm.common import per_text, staged

K1, B = 1.2, 0.75
# Share of an item's own BM25 score that a passage must reach to retrieve it.
THRESHOLD = 0.5
# Share of the word triples of the question, and of the answer, that the passage must hold.
# A question or answer of one or two words must stand there whole.
OVERLAP = 0.5
# Blocks of items that have a bound of their own.
BLOCKS = 64
# Items of up to so many words are searched in passages of one length.
# An item with fewer words says too little to be found inside a text; it must be the whole text.
TELLING_WORDS = 5
LEAST_WIDTH = 16
# Items per search.  A larger benchmark is searched in several passes over the documents.
MAX_ITEMS = 10_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                             ("score", pa.float64()), ("overlap", pa.float64())]))


def words(data: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits."""
    return data.translate(_FOLD).split()


def _runs(sequence: list, size: int) -> set[tuple]:
    """All runs of so many neighbouring words."""
    return set(zip(*(sequence[i:] for i in range(size))))


def question_and_answer(data: bytes) -> tuple[list[bytes], list[bytes]]:
    """Words up to the last question mark and after it; without one, both halves of the text."""
    question, mark, answer = data.rpartition(b"?")
    if mark and words(question) and words(answer):
        return words(question), words(answer)
    sequence = words(data)
    half = (len(sequence) + 1) // 2
    return sequence[:half], sequence[half:] or sequence[:half]


class Usage(NamedTuple):
    """Number of items and words of the whole benchmark, and how many items hold each word."""
    n_items: int
    n_words: int
    holders: dict[bytes, int]


class BandIndex:
    """Postings of items of similar length, with BM25 weights as shares of each item's own score.

    ``width`` is at least the number of words of every item.
    """

    def __init__(self, items: list[tuple[int, bytes]], width: int, usage: Usage):
        self.width = width
        self.ids = np.array([i for i, _ in items], np.int64)
        self.parts = [[(size := min(3, len(part)), _runs(part, size)) for part in question_and_answer(text)]
                      for _, text in items]
        self.short = {n: sequence for n, (_, text) in enumerate(items) if len(sequence := words(text)) < TELLING_WORDS}
        counts = [Counter(words(text)) for _, text in items]
        self.terms = {t: n for n, t in enumerate(sorted(set().union(*counts)))}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for n, c in enumerate(counts):
            norm = K1 * (1 - B + B * c.total() * usage.n_items / usage.n_words)
            weights = {t: np.log(1 + (usage.n_items - usage.holders[t] + 0.5) / (usage.holders[t] + 0.5))
                       * f * (K1 + 1) / (f + norm) for t, f in c.items()}
            own = sum(weights.values())
            for t, weight in weights.items():
                postings[self.terms[t]].append((n, weight / own))
        self.items = [np.array([n for n, _ in p], np.int64) for p in postings]
        self.weights = [np.array([w for _, w in p]) for p in postings]
        self.block = -(-len(items) // BLOCKS) or 1
        self.block_max = np.zeros((len(self.terms), BLOCKS), np.float32)
        for t, (item, weight) in enumerate(zip(self.items, self.weights)):
            np.maximum.at(self.block_max[t], item // self.block, weight)

    def retrieve(self, terms: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items of the marked blocks whose score for a passage with these terms reaches the threshold."""
        items = np.concatenate([self.items[t] for t in terms])
        weights = np.concatenate([self.weights[t] for t in terms])
        inside = blocks[items // self.block]
        scores = np.bincount(items[inside], weights[inside])
        for item in np.flatnonzero(scores >= THRESHOLD):
            yield int(item), float(scores[item])

    def passages(self, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Passages that may reach the threshold, with the blocks of items for which they may.

        A passage is two neighbouring stretches of ``width`` words each, so an item lies
        whole in at least one.  Its bound is the sum of the stretches' own.
        """
        known = np.flatnonzero(terms >= 0)
        if not len(known):
            return
        distinct = np.unique(known // self.width * len(self.terms) + terms[known])
        stretch, term = np.divmod(distinct, len(self.terms))
        first = np.flatnonzero(np.diff(stretch, prepend=-1))
        bounds = np.zeros((len(terms) // self.width + 2, BLOCKS), np.float32)
        bounds[stretch[first]] = np.add.reduceat(self.block_max[term], first, axis=0)
        reached = bounds[:-1] + bounds[1:] >= THRESHOLD - 1e-5
        for n in np.flatnonzero(reached.any(axis=1)):
            yield int(n) * self.width, reached[n]

    def leaks(self, sequence: list[bytes], terms: np.ndarray) -> list[dict]:
        """Leaked items of one text, each with its best passage as word positions from 0."""
        size = 2 * self.width
        best: dict[int, dict] = {}
        for start, blocks in self.passages(terms):
            passage = np.unique(terms[start:start + size])
            runs: dict[int, set[tuple]] = {}
            for item, score in self.retrieve(passage[passage >= 0], blocks):
                for length, _ in self.parts[item]:
                    if length not in runs:
                        runs[length] = _runs(sequence[start:start + size], length)
                if item in self.short and self.short[item] != sequence:
                    continue
                overlap = min(len(part & runs[length]) / len(part) for length, part in self.parts[item])
                if overlap >= OVERLAP and (item not in best or score > best[item]["score"]):
                    best[item] = {"item_id": int(self.ids[item]), "first_word": start, "score": score,
                                  "last_word": min(start + size, len(sequence)) - 1, "overlap": overlap}
        return [best[item] for item in sorted(best)]


class BenchmarkIndex:
    """Benchmark items in bands of similar length; a band's width depends on nothing but its items' length."""

    def __init__(self, items: list[tuple[int, bytes]], usage: Usage):
        bands: dict[int, list[tuple[int, bytes]]] = {}
        for i, text in sorted(items):
            if length := len(words(text)):
                bands.setdefault(max(LEAST_WIDTH, 1 << (length - 1).bit_length()), []).append((i, text))
        self.bands = [BandIndex(bands[width], width, usage) for width in sorted(bands)]
        self.terms = {t: n for n, t in enumerate(sorted(set().union(*(band.terms for band in self.bands))))}
        # Each band's number of every term; the last entry is for words that no item holds.
        self.places = [np.array([*(band.terms.get(t, -1) for t in self.terms), -1]) for band in self.bands]

    def leaks(self, data: bytes) -> list[dict]:
        """Leaked items of one text, each with its best passage as word positions from 0."""
        sequence = words(data)
        terms = np.array([self.terms.get(w, -1) for w in sequence], np.int64)
        return [leak for band, places in zip(self.bands, self.places) for leak in band.leaks(sequence, places[terms])]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, item_id, the passage's first and last word, the BM25 share and the
    smaller of the question's and the answer's overlap.  Null and empty texts hold no
    item and null, empty or wordless items are in no text.  Item texts of the same id are
    matched one by one; repeated documents give repeated rows.
    """
    benchmark = benchmark.filter("item_id is not null and text is not null").select("item_id", "text")
    held = benchmark.select("item_id", "text", per_text(words, pa.list_(pa.binary())).alias("words")).filter("size(words) > 0")
    n_items, n_words = held.agg(F.count("*"), F.sum(F.size("words"))).first()
    passes = max(1, -(-n_items // MAX_ITEMS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    holders = staged(held.select(part.alias("part"), F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
                     .agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")), "benchmark_words")
    found = []
    for n in range(passes):
        known = holders.filter(F.array_contains("parts", F.lit(n).cast("bigint"))).select("word", "n").collect()
        index = BenchmarkIndex([(i, text.encode()) for i, text in benchmark.filter(part == n).collect()],
                               Usage(n_items, n_words, {bytes(word): count for word, count in known}))
        shared = docs.sparkSession.sparkContext.broadcast(index)
        leaks = per_text(lambda text, shared=shared: shared.value.leaks(text), _LEAKS)
        found.append(docs.select("doc_id", F.inline(leaks)))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
