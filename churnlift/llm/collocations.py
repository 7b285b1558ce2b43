"""Finds phrases whose words occur together more often than chance would have it.

Phrases are counted exactly, one length after the other.  Texts are cut into chunks, and
every chunk holds the number of the frequent phrase that starts at each of its positions.
Two neighbouring numbers are then a phrase that is one word longer.  A chunk counts these
pairs in a counting quotient filter: an invertible permutation spreads the pair over a
quotient, which places it, and a remainder, which is stored in full, so counts are never
mixed up.  The filters are sorted, so equal slices of all chunks are merged into one, which
numbers the phrases that are frequent overall and reports them back to the chunks.
No task needs the vocabulary or all counts.
"""

from __future__ import annotations

import uuid
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlift.llm.common import staged, text_bytes
from churnlift.llm.filters import SLICE, QuotientFilter, pack, slice_bits_for, squeeze, unpack, unsqueeze

LONGEST = 5
LEAST = 100
TOP = 2000
# Words of a chunk, and of the corpus for each slice of the filters.
CHUNK_WORDS = 1 << 21
SLICE_WORDS = 1 << 19
# A chunk lists each word once, so its words are few beside its pairs and need fewer slices.
WORD_SLICES = 4

_BREAK = b"."
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if 10 <= b <= 13 or b in b".,;:!?" else b
              for b in range(256))
_WORDS = pa.struct([("lang", pa.string()), ("n", pa.int64()), ("words", pa.binary()), ("numbers", pa.binary()),
                    ("counts", pa.binary())])
_REPLY = pa.struct([("chunk", pa.string()), ("at", pa.binary()), ("ids", pa.binary())])
_REPLIES = "replies array<struct<chunk:string,at:binary,ids:binary>>"
_CHUNK = "chunk string, tokens binary, words array<struct<lang:string,n:bigint,words:binary,numbers:binary,counts:binary>>"
_WORD_SLICE = "slice int, chunk string, lang string, words binary, numbers binary, counts binary"
_MERGED_WORDS = f"id array<bigint>, lang array<string>, word array<string>, f array<bigint>, {_REPLIES}"
_FILTERS = ("chunk string, tokens binary, filters array<struct<slice:int,start:int,quotients:binary,"
            "remainders:binary,counts:binary>>")
_MERGED = f"id array<bigint>, left array<bigint>, right array<bigint>, f array<bigint>, {_REPLIES}"


class _Numbers(dict):
    """Numbers new words in order of arrival, in all languages of a chunk; a break between pieces is 0."""

    def __init__(self, used: list[int]):
        super().__init__({_BREAK: 0})
        self.used = used

    def __missing__(self, word: bytes) -> int:
        self.used[0] = self[word] = number = self.used[0] + 1
        return number


def _chunk(tokens: array, known: dict[str, _Numbers]) -> pa.RecordBatch:
    numbers = np.frombuffer(tokens, np.int32)
    counts = np.bincount(numbers)
    listed = []
    for lang, words in known.items():
        del words[_BREAK]
        own = np.fromiter(words.values(), np.int64, len(words))
        listed.append({"lang": lang, "n": int(counts[own].sum()), "words": squeeze(b"\n".join(words)), "numbers": pack(own),
                       "counts": pack(counts[own])})
    return pa.record_batch([pa.array([uuid.uuid4().hex]), pa.array([pack(numbers)], pa.binary()),
                            pa.array([listed], pa.list_(_WORDS))], names=["chunk", "tokens", "words"])


def _chunks(chunk_words: int):
    """Texts as arrays of word numbers, with the words and their counts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, used, known = array("i"), [0], {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                numbers = known.get(lang)
                if numbers is None:
                    numbers = known[lang] = _Numbers(used)
                tokens.extend(map(numbers.__getitem__, text.translate(_FOLD).replace(_BREAK, b" . ").split()))
                tokens.append(0)
                if len(tokens) >= chunk_words:
                    yield _chunk(tokens, known)
                    tokens, used, known = array("i"), [0], {}
        if tokens:
            yield _chunk(tokens, known)
    return cut


def _slice_words(slices: int):
    """The words of every chunk by a hash, so that equal words meet in one slice."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, listed in zip(*(column.to_pylist() for column in batch.columns)):
                for row in listed:
                    words = unsqueeze(row["words"]).split(b"\n") if row["n"] else []
                    numbers, counts = unpack(row["numbers"]), unpack(row["counts"])
                    home = np.fromiter((crc32(word) % slices for word in words), np.int64, len(words))
                    order = np.argsort(home, kind="stable")
                    found = [(int(home[own[0]]), squeeze(b"\n".join([words[i] for i in own.tolist()])), pack(numbers[own]),
                              pack(counts[own])) for own in np.split(order, np.flatnonzero(np.diff(home[order])) + 1)
                             if len(own)]
                    if found:
                        slice_, text, number, count = (pa.array(c) for c in zip(*found))
                        yield pa.record_batch([slice_.cast(pa.int32()), pa.array([chunk] * len(found)),
                                               pa.array([row["lang"]] * len(found)), text, number, count],
                                              names=["slice", "chunk", "lang", "words", "numbers", "counts"])
    return cut


def _lists(columns: dict[str, tuple], replies: list[dict]) -> pa.Table:
    """One row that holds every column as a list."""
    return pa.table({name: pa.array([values], pa.list_(kind)) for name, (values, kind) in columns.items()}
                    | {"replies": pa.array([replies], pa.list_(_REPLY))})


def _merge_words(slices: int, least: int):
    """Frequent words of one slice with their numbers, and each chunk's share of them."""
    def merge(table: pa.Table) -> pa.Table:
        totals: dict[str, Counter] = defaultdict(Counter)
        rows = table.to_pylist()
        for row in rows:
            row["words"] = unsqueeze(row["words"]).split(b"\n")
            total = totals[row["lang"]]
            for word, n in zip(row["words"], unpack(row["counts"]).tolist()):
                total[word] += n
        frequent = sorted((lang, word, n) for lang, total in totals.items() for word, n in total.items() if n >= least)
        ids = {key[:2]: i * slices + rows[0]["slice"] + 1 for i, key in enumerate(frequent)}
        replies = []
        for row in rows:
            own = np.array([ids.get((row["lang"], word), 0) for word in row["words"]])
            if own.any():
                replies.append({"chunk": row["chunk"], "at": pack(unpack(row["numbers"])[own > 0]), "ids": pack(own[own > 0])})
        return _lists({"id": (list(ids.values()), pa.int64()), "lang": ([lang for lang, _, _ in frequent], pa.string()),
                       "word": ([word.decode("utf-8", "replace") for _, word, _ in frequent], pa.string()),
                       "f": ([n for _, _, n in frequent], pa.int64())}, replies)
    return merge


def _mix(half: np.ndarray, turn: int, bits: int) -> np.ndarray:
    mixed = (half.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)).astype(np.int64)


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient and remainder of pairs of numbers below 2**bits, each in as many bits again."""
    for turn in (1, 2, 3):
        left, right = right, left ^ _mix(right, turn, bits)
    return right, left


def restore(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that permute turned into these quotients and remainders."""
    left, right = remainder, quotient
    for turn in (3, 2, 1):
        left, right = right ^ _mix(left, turn, bits), left
    return left, right


def count_pairs(tokens: np.ndarray, ids: np.ndarray, bits: int) -> tuple[np.ndarray, QuotientFilter]:
    """Counts neighbouring phrases, and numbers them from 1 in the order of the filter.

    tokens has the chunk's own number of the phrase at each position, and ids the
    corpus-wide number of each of these phrases, 0 for rare ones.
    """
    known = ids[tokens] > 0
    here = np.flatnonzero(known[:-1] & known[1:])
    _, first, which, counts = np.unique(tokens[here] * len(ids) + tokens[here + 1], return_index=True,
                                        return_inverse=True, return_counts=True)
    pairs = here[first]
    quotients, remainders = permute(ids[tokens[pairs]], ids[tokens[pairs + 1]], bits)
    order = np.lexsort((remainders, quotients))
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(1, len(order) + 1)
    longer = np.zeros(len(tokens), np.int64)
    longer[here] = places[which]
    kept = longer > 0
    kept[1:] |= longer[:-1] > 0     # one break after each run of phrases
    return longer[kept], QuotientFilter(quotients[order], remainders[order], counts[order])


def _grow(bits: int, slice_bits: int):
    """The filter of every chunk's pairs, cut into slices by the leading bits of the quotient."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, tokens, replies in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = unpack(tokens)
                ids = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
                for reply in replies:
                    ids[unpack(reply["at"])] = unpack(reply["ids"])
                tokens, found = count_pairs(tokens, ids, bits)
                yield pa.RecordBatch.from_pylist([{"chunk": chunk, "tokens": pack(tokens), "filters": found.slices(bits, slice_bits)}],
                                                 schema=pa.schema([("chunk", pa.string()), ("tokens", pa.binary()), (
                                                     "filters", pa.list_(SLICE))]))
    return grow


def _merge(bits: int, slices: int, least: int):
    """Frequent pairs of one slice with new numbers, and each chunk's share of them."""
    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        filters = [QuotientFilter.unpack(r["quotients"], r["remainders"], r["counts"]) for r in rows]
        merged, places = QuotientFilter.merge(filters)
        frequent = merged.counts >= least
        ids = np.where(frequent, (np.cumsum(frequent) - 1) * slices + rows[0]["slice"] + 1, 0)
        left, right = restore(merged.quotients[frequent], merged.remainders[frequent], bits)
        replies = []
        for row, own in zip(rows, np.split(ids[places], np.cumsum([len(f.counts) for f in filters])[:-1])):
            at = np.flatnonzero(own)
            if len(at):
                replies.append({"chunk": row["chunk"], "at": pack(at + row["start"] + 1), "ids": pack(own[at])})
        return _lists({name: (values, pa.int64()) for name, values in (
            ("id", ids[frequent]), ("left", left), ("right", right), ("f", merged.counts[frequent]))}, replies)
    return merge


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, chunk_words: int = CHUNK_WORDS
                  ) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language, and for each length the phrases that occur at least so often.

    A phrase has id, lang, phrase, f (its count), last (its last word), and the counts of
    all its beginnings and endings, each by length.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("text"))
    chunks = staged(texts.mapInArrow(_chunks(chunk_words), _CHUNK), "phrase_chunks")
    sizes = chunks.select(F.inline(F.arrays_zip("words.lang", "words.n")).alias("lang", "n")).groupBy("lang").agg(
        F.sum("n").alias("n"))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    slice_bits = slice_bits_for(total, SLICE_WORDS)
    slices = 1 << slice_bits
    word_slices = max(1, slices // WORD_SLICES)

    merged = staged(chunks.select("chunk", "words").mapInArrow(_slice_words(word_slices), _WORD_SLICE).groupBy("slice")
                    .applyInArrow(_merge_words(word_slices, least), _MERGED_WORDS), "phrase_counts")
    none = F.array().cast("array<bigint>")
    phrases = [merged.select(F.inline(F.arrays_zip("id", "lang", "word", "f"))).select(
        "id", "lang", F.col("word").alias("phrase"), "f", F.col("word").alias("last"), none.alias("beginnings"),
        none.alias("endings"))]
    for _ in range(longest - 1):
        highest = phrases[-1].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        bits = max(highest.bit_length(), slice_bits, 1)
        replies = merged.select(F.inline("replies")).groupBy("chunk").agg(
            F.collect_list(F.struct("at", "ids")).alias("replies"))
        chunks = staged(chunks.select("chunk", "tokens").join(replies, "chunk").mapInArrow(
            _grow(bits, slice_bits), _FILTERS), "phrase_filters")
        merged = staged(chunks.select("chunk", F.inline("filters")).groupBy("slice").applyInArrow(
            _merge(bits, slices, least), _MERGED), "phrase_counts")
        pairs = merged.select(F.inline(F.arrays_zip("id", "left", "right", "f")))
        left, right = phrases[-1].alias("a"), phrases[-1].alias("b")
        phrases.append(staged(
            pairs.alias("p").join(left, F.col("p.left") == F.col("a.id")).join(right, F.col("p.right") == F.col("b.id"))
            .select("p.id", "a.lang", F.concat_ws(" ", "a.phrase", "b.last").alias("phrase"), "p.f", "b.last",
                    F.array_append("a.beginnings", F.col("a.f")).alias("beginnings"),
                    F.array_append("b.endings", F.col("b.f")).alias("endings"), "p.left", "p.right"), "phrases"))
    return sizes, phrases


def find_collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Each language's best phrases of two to five words: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased in A-Z and cut into pieces at punctuation and line breaks, and
    phrases lie within a piece.  With a the count of a phrase, l and r those of its two
    parts and n all words of the language, the score is 1000*a*n/(l*r), rounded down, at
    the cut where it is lowest.  A phrase that only ever occurs inside a longer one is left
    out.  Ties go to the more frequent phrase, then to the smaller one.  A missing lang is
    "und", missing and empty texts hold no words, and repeated rows count as often as they occur.
    """
    sizes, phrases = count_phrases(docs, least, LONGEST, chunk_words)
    found = None
    for length, table in enumerate(phrases[1:], start=2):
        if length < LONGEST:
            longer = phrases[length]
            inside = longer.select(F.col("left").alias("id"), "f").union(longer.select("right", "f"))
            table = table.join(inside, ["id", "f"], "left_anti")
        cuts = F.array(*(F.struct(F.lit(i).alias("cut"), F.col("beginnings")[i].alias("l"),
                                  F.col("endings")[length - 2 - i].alias("r")) for i in range(length - 1)))
        table = table.select("lang", "phrase", F.col("f").alias("a"), cuts.alias("cuts"))
        found = table if found is None else found.union(table)
    scored = F.expr("transform(cuts, c -> struct((cast(1000 as decimal(4, 0)) * (cast(a as decimal(17, 0)) * n)) div "
                    "(cast(c.l as decimal(19, 0)) * c.r) as score, c.cut as cut, c.l as l, c.r as r))")
    found = found.join(sizes.withColumn("n", F.col("n").cast("decimal(17, 0)")), "lang").withColumn(
        "best", F.array_min(scored)).select("lang", "phrase", "a", "best.l", "best.r", F.col("n").cast("bigint").alias("n"),
                                            "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
