"""Phrase counts and scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from churnlift.llm import collocations
from churnlift.llm.filters import QuotientFilter, pack, unpack

ODD = [("en", None), ("en", ""), (None, "A, b"), ("en", " .\t;\n"), ("en", "x " * 5000), ("fr", "é\x00\x1c à")]


def expected(rows, least, top):
    n, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    inside = {(lang, phrase[i:i + k], f) for (lang, phrase), f in counts.items() if f >= least
              for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1)}
    found = []
    for (lang, phrase), a in counts.items():
        if a >= least and len(phrase) > 1 and (lang, phrase, a) not in inside:
            score, _, left, right = min((1000 * a * n[lang] // (counts[lang, phrase[:i]] * counts[lang, phrase[i:]]), i,
                                         counts[lang, phrase[:i]], counts[lang, phrase[i:]]) for i in range(1, len(phrase)))
            found.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    rank = Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            yield lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_WORDS", 1 << 12)    # several slices
    monkeypatch.setattr(collocations, "WORD_SLICES", 2)
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "is", "a", "big", "b.", "c,", "and\n", "rare1"]
    rows = ODD + [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, range(14, 0, -1), k=rng.randrange(60)))
                   + " new york city hall of fame") for _ in range(400)]
    docs = spark.createDataFrame([(i, *row, 0, "x") for i, row in enumerate(rows)],
                                 "doc_id bigint, lang string, text string, n bigint, word string")
    found = collocations.find_collocations(docs, least=20, top=300, chunk_words=500)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 20, 300))
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_filters_keep_every_pair_and_count():
    rng = np.random.default_rng(1)
    for bits in (1, 17, 48):
        left, right = rng.integers(0, 1 << bits, (2, 5000))
        quotients, remainders = collocations.permute(left, right, bits)
        assert max(quotients.max(), remainders.max()) < 1 << bits and min(quotients.min(), remainders.min()) >= 0
        for back, given in zip(collocations.restore(quotients, remainders, bits), (left, right)):
            assert (back == given).all()
        assert (unpack(pack(quotients)) == quotients).all()
    assert len(unpack(pack(np.empty(0, np.int64)))) == 0


def test_packed_filters_take_little_more_than_their_information():
    rng = np.random.default_rng(2)
    pairs = np.unique(rng.integers(0, 1 << 32, 200_000))
    counts = np.minimum(rng.geometric(0.8, len(pairs)), 200)
    given = QuotientFilter(pairs >> 16, pairs & 0xFFFF, counts)
    packed = given.pack()
    for back, column in zip(QuotientFilter.unpack(**packed), given):
        assert (back == column).all()
    # About 15.7 bits a pair and 0.9 bits a count.
    assert sum(map(len, packed.values())) < 2.5 * len(pairs)
    for quotients in ([], [0], [0, 0, 5], [3, 3, 3]):
        small = QuotientFilter(*(np.array(c, np.int64) for c in (quotients, [7, 9, 2][:len(quotients)], [1] * len(quotients))))
        if quotients == [3, 3, 3]:
            small = small._replace(remainders=np.array([1, 5, 1 << 62]))
        assert [c.tolist() for c in QuotientFilter.unpack(**small.pack())] == [c.tolist() for c in small]
