"""Licence notices in texts, found even when they are slightly misspelt.

A notice that may carry k edits is cut into k + 1 pieces.  Any occurrence with at most
k edits leaves one piece intact, so an exact search for the pieces finds every place
worth a look; the regex library's bounded-error matching then verifies that place.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.llm.common import per_text


class Notice(NamedTuple):
    label: str
    words: str   # lower case, one space between words
    edits: int   # characters that may be wrong; 0 asks for the exact words
    name: str = ""   # the word that tells this licence from others, never misspelt


# Phrases that count as a licence mention only when spelt exactly.
PHRASES = (
    Notice("cc-by", "cc by", 0),
    Notice("gpl", "general public license", 0),
    Notice("reserved", "all rights reserved", 0),
)

# Short notices accepted with a few wrong characters.
NOTICES = (
    Notice("apache", "under the apache license", 3, "apache"),
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("gpl", "general public license", 3),
    Notice("mpl", "mozilla public license", 3, "mozilla"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("reserved", "all rights reserved", 2),
)

_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("matches", pa.list_(pa.struct([
        ("label", pa.string()), ("exact", pa.bool_()), ("edits", pa.int32()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))),
])

# Bytes of a word: digits, letters and everything outside ASCII.  All others become spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def seeds(notice: Notice) -> list[tuple[int, str]]:
    """The notice cut into edits + 1 pieces of almost equal length, with their offsets."""
    size, parts = len(notice.words), notice.edits + 1
    cuts = [size * i // parts for i in range(parts + 1)]
    return [(a, notice.words[a:b]) for a, b in zip(cuts, cuts[1:])]


def _places(text: str, piece: str) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


@functools.lru_cache(maxsize=64)
def _pattern(notice: Notice) -> regex.Pattern:
    return regex.compile(f"(?e)(?:{regex.escape(notice.words, literal_spaces=True)}){{e<={notice.edits}}}")


@functools.lru_cache(maxsize=20_000)
def _verify(notice: Notice, window: str) -> tuple[tuple[int, int, int], ...]:
    """Start, end and number of edits of each occurrence within a window."""
    return tuple((m.start(), m.end(), sum(m.fuzzy_counts)) for m in _pattern(notice).finditer(window))


def approximate(text: str, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """Occurrences of the notice with at most its number of edits in normalised text."""
    size, slack = len(notice.words), notice.edits
    spots = sorted({at - offset for offset, piece in seeds(notice) for at in _places(text, piece)})
    i = 0
    while i < len(spots):
        start = end = spots[i]
        while i < len(spots) and spots[i] <= end + size:
            end = spots[i]
            i += 1
        low = max(0, start - slack)
        for a, b, edits in _verify(notice, text[low:end + size + slack]):
            yield low + a, low + b, edits


def find_notices(data: bytes, phrases: tuple[Notice, ...], notices: tuple[Notice, ...]) -> dict:
    """The word count of one text and its licence matches in reading order."""
    folded = data.translate(_FOLD)
    words = folded.split()
    text = f" {b' '.join(words).decode('utf-8', 'replace')} "
    spaces: list[int] = []

    def word_at(at: int) -> int:
        if not spaces:
            spaces.extend(m.start() for m in re.finditer(" ", text))
        return bisect_right(spaces, at) - 1

    found = []
    for phrase in phrases:
        for at in _places(text, f" {phrase.words} "):
            first = word_at(at)
            found.append((first, first + phrase.words.count(" "), phrase.label, True, 0))
    exact = set(found)
    for notice in notices:
        for a, b, edits in approximate(text, notice):
            while text[a] == " ":
                a += 1
            while text[b - 1] == " ":
                b -= 1
            first, last = word_at(a), word_at(b - 1)
            if notice.name and notice.name not in text[a:b].split(" "):
                continue
            if (first, last, notice.label, True, 0) not in exact:
                found.append((first, last, notice.label, False, edits))
    matches = []
    if found:
        # Words start and end where bytes change between blank and other ones.
        edges = np.flatnonzero(np.diff(np.frombuffer(folded, np.uint8) != 32, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        # Code points before each byte; bytes 10xxxxxx go on with a code point.
        points = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
        for first, last, label, is_exact, edits in sorted(found):
            matches.append({"label": label, "exact": is_exact, "edits": edits, "first_word": first, "last_word": last,
                            "start": int(points[starts[first]]), "end": int(points[ends[last]])})
    return {"n_words": len(words), "matches": matches}


def scan_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """doc_id, n_words and the licence matches of every text.

    A match has its label, whether it is an exact phrase, its edits, its first and last
    word (from 0) and its span in the text (code points, end exclusive).  Phrases are
    reported at every place, also overlapping ones.  A null or empty text has no words
    and no matches; repeated ids give repeated rows; other columns are ignored.
    """
    found = per_text(lambda text: find_notices(text, phrases, notices), _RESULT)
    return (docs.select("doc_id", found.alias("found"))
            .select("doc_id", "found.n_words", "found.matches"))


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: exact phrase counts and places, all labels, and a confidence.

    The score is 1 for an exact phrase or an unedited notice, falls by 0.1 with each wrong
    character of the best match, and is 0 without any match.
    """
    base = F.filter("matches", lambda m: m["exact"])
    return scan_licenses(docs).select(
        "doc_id", "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["first_word"])).alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(F.col("matches")).alias("labels"),
        F.coalesce(1 - 0.1 * F.array_min(F.transform("matches", lambda m: m["edits"])), F.lit(0.0))
         .cast("double").alias("score"),
        "matches",
    )
