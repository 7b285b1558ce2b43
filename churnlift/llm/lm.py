"""Language-model scores of texts: exact corpus counts and a small log-bilinear model.

Spark counts every training token.  Every word belongs to a class of words that stand in
similar surroundings; rare words go by their last letters.  The classes are learned from
all neighbouring words of the corpus.  A log-bilinear model predicts a token's class from the
classes of the two before it; it is trained in numpy by noise-contrastive estimation on the
counts of all class triples.  There are few contexts, so one batched matrix product normalises
them all, and scoring a token is a lookup.  Within its class a word has its share of the
corpus counts, so probabilities still add up to one over all words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.llm.common import per_text, slices, staged, text_bytes

# Classes of the neural model.  Class 0 is the end of a text, and the next ones hold one frequent word each.
CLASSES = 96
OWN_CLASSES = 48
# Neighbours of a word are added up as random vectors of this width, one sum for each side.
SIDE = 24
WIDTH = 16
NOISE = 10
STEPS = 4000
BATCH = 1024
# Words with at least this share of all tokens are sent to every task; there are at most 1 / share of them.
FREQUENT_SHARE = 1 / 65_536
END = b""

_TEXT = pa.struct([
    ("text_id", pa.int64()), ("n_tokens", pa.int64()), ("n_frequent", pa.int64()), ("frequent_log", pa.float64()),
    ("neural", pa.float64()), ("rare", pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))])


def tokens(data: bytes) -> list[bytes]:
    """Lower-cased words between white space, then the end mark."""
    return [*data.lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for texts in slices(batch.column(0)):
            for data in texts:
                counts.update(tokens(data))
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                              names=["word", "n"])


class Words:
    """Numbers frequent words, and all others by their last two bytes."""

    def __init__(self, frequent: list[bytes], endings: list[bytes]):
        self.size = len(frequent) + len(endings) + 1
        self.frequent = {word: i for i, word in enumerate(frequent)}
        self.endings = {ending: i for i, ending in enumerate(endings, start=len(frequent))}

    def places(self, sequence: list[bytes]) -> np.ndarray:
        """The number of every token; words with an unknown ending get the last one."""
        frequent, endings, other = self.frequent, self.endings, self.size - 1
        return np.array([frequent[w] if w in frequent else endings.get(w[-2:], other) for w in sequence])


def _surroundings(words: Words):
    """Sums of random vectors that stand for the words before and after each word."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = np.random.default_rng(1).choice([-1.0, 1.0], (words.size, SIDE))
        sums = np.zeros((2 * SIDE, words.size))
        for batch in batches:
            last = np.array([], int)
            for texts in slices(batch.column(0)):
                # The first word of a slice stands next to the last one before it.
                at = np.concatenate([last, words.places([word for data in texts for word in tokens(data)])])
                for side, (own, other) in enumerate(((at[1:], at[:-1]), (at[:-1], at[1:]))):
                    for i in range(SIDE):
                        sums[side * SIDE + i] += np.bincount(own, signs[other, i], words.size)
                last = at[-1:]
        yield pa.record_batch([pa.array(range(2 * SIDE), pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))],
                              names=["side", "sums"])
    return add_up


def _add_sums(table: pa.Table) -> pa.Table:
    return pa.table({"side": table["side"][:1], "sums": pa.array([np.sum([row.values.to_numpy() for row in table["sums"]], axis=0)],
                                                                 pa.list_(pa.float64()))})


def word_classes(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A class for every word from the sums of its neighbours, by weighted k-means.

    The first words keep classes of their own.
    """
    vectors = sums / np.sqrt(counts + 1.0)[:, None] / np.sqrt(counts + 100.0)[:, None]
    vectors -= np.average(vectors, axis=0, weights=counts + 1e-9)
    own = min(OWN_CLASSES, len(counts))
    classes = np.minimum(np.arange(len(counts)), own)
    rest = np.arange(own, len(counts))
    if len(rest):
        weights = counts[rest] + 1e-9
        centres = vectors[rest[np.argsort(-weights, kind="stable")[:CLASSES - own]]]
        for _ in range(20):
            nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * vectors[rest] @ centres.T, axis=1)
            totals = np.bincount(nearest, weights, len(centres))
            for i in range(vectors.shape[1]):
                moved = np.bincount(nearest, weights * vectors[rest, i], len(centres))
                centres[:, i] = np.where(totals > 0, moved / np.maximum(totals, 1e-12), centres[:, i])
        classes[rest] = own + nearest
    return classes


def _count_triples(words: Words, classes: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                for data in texts:
                    np.add.at(totals, triples(classes[words.places(tokens(data))]), 1)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], names=["triple", "n"])
    return count


def triples(classes: np.ndarray) -> np.ndarray:
    """Each token's class with the two before it as one number; texts start after an end mark."""
    padded = np.concatenate([[0, 0], classes])
    return (padded[:-2] * CLASSES + padded[1:-1]) * CLASSES + classes


def train(triple: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """log10 probability of each class (columns) after each pair of classes (rows).

    The model predicts a vector from both context classes, each through its own matrix,
    and compares it with every class's vector.  Noise-contrastive training tells observed
    triples from classes drawn by frequency; normalising afterwards is exact.
    """
    rng = np.random.default_rng(seed)
    total = counts.sum()
    noise = np.bincount(triple % CLASSES, counts, CLASSES) + 1.0
    noise /= noise.sum()
    context, target = (rng.normal(0, 0.1, (CLASSES, WIDTH)) for _ in range(2))
    position = np.stack([np.eye(WIDTH)] * 2) * 0.5
    bias = np.log(noise)
    weights = [context, target, position, bias]
    squares = [np.full_like(w, 1e-6) for w in weights]
    cumulative = np.cumsum(counts) / max(total, 1)
    for _ in range(STEPS if total else 0):
        picked = triple[np.minimum(np.searchsorted(cumulative, rng.random(BATCH)), len(triple) - 1)]
        far, near, true = picked // CLASSES ** 2, picked // CLASSES % CLASSES, picked % CLASSES
        drawn = np.column_stack([true, rng.choice(CLASSES, (BATCH, NOISE), p=noise)])
        predicted = context[far] @ position[0] + context[near] @ position[1]
        odds = np.einsum("bd,bkd->bk", predicted, target[drawn]) + bias[drawn] - np.log(NOISE * noise[drawn])
        miss = 1 / (1 + np.exp(-odds))
        miss[:, 0] -= 1
        miss /= BATCH
        back = np.einsum("bk,bkd->bd", miss, target[drawn])
        slopes = [np.zeros_like(w) for w in weights]
        np.add.at(slopes[0], far, back @ position[0].T)
        np.add.at(slopes[0], near, back @ position[1].T)
        np.add.at(slopes[1], drawn, miss[:, :, None] * predicted[:, None, :])
        slopes[2][:] = context[far].T @ back, context[near].T @ back
        np.add.at(slopes[3], drawn, miss)
        for weight, slope, square in zip(weights, slopes, squares):
            square += slope ** 2
            weight -= 0.1 * slope / np.sqrt(square)
    pairs = (context @ position[0])[:, None, :] + (context @ position[1])[None, :, :]
    logits = pairs.reshape(-1, WIDTH) @ target.T + bias
    logits -= logits.max(axis=1, keepdims=True)
    return (logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / np.log(10)


class LanguageModel(NamedTuple):
    """Corpus counts as a table, their totals, and what every task needs of frequent words and classes."""
    counts: DataFrame
    n_tokens: int
    n_words: int
    words: Words
    frequent: np.ndarray    # counts of frequent words
    classes: np.ndarray
    shares: np.ndarray      # log10 of what a word's count is divided by within its class
    log_prob: np.ndarray


def fit(docs: DataFrame) -> LanguageModel:
    """Counts all tokens of all texts, and learns word classes and their model from all neighbours."""
    texts = docs.select(text_bytes().alias("text"))
    counts = staged(texts.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
                    "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = F.col("n") >= total * FREQUENT_SHARE
    rows = counts.filter(often).collect()
    ranked = sorted(((bytes(r["word"]), r["n"]) for r in rows if r["word"]), key=lambda x: (-x[1], x[0]))
    ends = sum(r["n"] for r in rows if not r["word"])
    # Two bytes, so there are at most 65,536 endings.
    ending = F.expr("substring(word, greatest(1, length(word) - 1), 2)")
    endings = sorted(map(tuple, counts.filter(~often & (F.length("word") > 0)).groupBy(ending.alias("ending")).agg(
        F.sum("n"), F.count("*")).collect()))
    words = Words([END, *(word for word, _ in ranked)], [bytes(e) for e, _, _ in endings])
    n = np.array([ends, *(n for _, n in ranked), *(n for _, n, _ in endings), 0], float)
    kinds = np.array([1] * (len(ranked) + 1) + [k for _, _, k in endings] + [0])
    sums = (texts.mapInArrow(_surroundings(words), "side int, sums array<double>").groupBy("side")
            .applyInArrow(_add_sums, "side int, sums array<double>").orderBy("side").toArrow()["sums"])
    found = np.array([row.values.to_numpy() for row in sums]).T if len(sums) else np.zeros((words.size, 2 * SIDE))
    classes = word_classes(found, n)
    found = (texts.mapInArrow(_count_triples(words, classes), "triple bigint, n bigint")
             .groupBy("triple").agg(F.sum("n").alias("n")).orderBy("triple").toArrow())
    log_prob = train(found["triple"].to_numpy(), found["n"].to_numpy())
    shares = np.log10(np.bincount(classes, n, CLASSES) + 0.5 * (np.bincount(classes, kinds, CLASSES) + 1))
    return LanguageModel(counts, total, distinct, words, n[:len(ranked) + 1], classes, shares, log_prob)


def _reader(words: Words, frequent: np.ndarray, classes: np.ndarray, shares: np.ndarray, log_prob: np.ndarray):
    """A function that sums what a text's frequent words and all classes contribute, and lists the other words."""
    logs = np.concatenate([np.log10(frequent + 0.5), np.zeros(words.size - len(frequent))])
    flat = (log_prob - shares).ravel()

    def read(data: bytes) -> dict:
        sequence = tokens(data)
        at = words.places(sequence)
        rare = np.flatnonzero(at >= len(frequent))
        return {"text_id": xxhash.xxh3_64_intdigest(data) - (1 << 63), "n_tokens": len(sequence),
                "n_frequent": len(sequence) - len(rare), "frequent_log": float(logs[at].sum()),
                "neural": float(flat[triples(classes[at])].sum()),
                "rare": [{"word": w, "n": n} for w, n in Counter([sequence[i] for i in rare.tolist()]).items()]}
    return read


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every text, as log10 probabilities.

    base_score adds up smoothed word frequencies; score is the class model's.  Null and
    empty texts consist of the end mark.  Words that are not frequent are matched with
    their counts by a join, so no task needs the whole vocabulary; copies of a text share
    the result, and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.words, model.frequent, model.classes, model.shares, model.log_prob))
    reader: list = []

    def read(data: bytes) -> dict:
        if not reader:
            reader.append(_reader(*shared.value))
        return reader[0](data)

    texts = staged(docs.select("doc_id", per_text(read, _TEXT).alias("t")).select("doc_id", "t.*"), "read_texts")
    count = F.coalesce(model.counts["n"], F.lit(0))
    rare = texts.select("text_id", F.inline("rare").alias("word", "times"))
    sums = (rare.join(model.counts, "word", "left").groupBy("text_id")
            .agg(F.sum(F.col("times") * F.log10(count + 0.5)).alias("rare_log"),
                 F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("rare_known")))
    copies = texts.groupBy("text_id").agg(F.count("*").alias("copies"))
    sums = copies.join(sums, "text_id", "left")

    def own(column: str) -> Column:
        return F.coalesce(F.col(column) / F.col("copies"), F.lit(0.0))

    logs = F.col("frequent_log") + own("rare_log")
    base = float(np.log10(model.n_tokens + 0.5 * (model.n_words + 1)))
    known = F.col("n_frequent") + F.round(own("rare_known")).cast("bigint")
    if not model.n_tokens:
        known = F.lit(0).cast("bigint")
    return texts.drop("rare").join(sums, "text_id").select(
        "doc_id", "n_tokens", known.alias("n_known"), (logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("neural") + logs).alias("score"))
