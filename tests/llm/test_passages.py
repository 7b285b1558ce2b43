"""Removal of repeated passages against a plain search for every string of 200 bytes."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from churnlift.llm.passages import merge_runs, remove_repeats


def expected(rows):
    texts = [(i, (text or "").encode()) for i, text in rows]
    counts = Counter(text[p:p + 200] for _, text in texts for p in range(len(text) - 199))
    for i, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - 199):
            if counts[text[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        yield (i, bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone),
               sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone)))


@pytest.mark.parametrize("max_group", [3, 20_000])
def test_repeats_are_removed_to_the_byte(spark, max_group):
    rng = random.Random(3)

    def noise(size):
        return "".join(rng.choices("abcdefg é", k=size))

    passage = noise(420)
    rows = [(1, None), (2, ""), (3, "x" * 1500), (4, "ab " * 400), (5, passage[:199]), (6, passage), (6, passage)]
    for i in range(7, 60):
        cut = rng.randrange(0, 250)
        text = noise(rng.randrange(300)) + passage[cut:cut + rng.randrange(150, 420)] + noise(rng.randrange(300))
        if i % 3 == 0:      # a near copy with single changes
            old = rng.choice(rows)[1] or "y"
            text = "".join(c if rng.random() > 0.004 else "?" for c in old)
        rows.append((i, text))
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, at int, chunk string")
    found = remove_repeats(docs.repartition(5), max_group)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_merged_runs_are_sorted_and_know_their_prefixes():
    rng = random.Random(4)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(rng.randrange(30))) for _ in range(7)]

    def shared(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    coded = [iter([(n := shared(a, b), b[n:], r) for a, b in zip([b"", *run], run)]) for r, run in enumerate(runs)]
    merged = list(merge_runs(coded))
    texts = [text for _, text, _ in merged]
    assert texts == sorted(t for run in runs for t in run)
    assert [n for n, _, _ in merged] == [shared(a, b) for a, b in zip([b"", *texts], texts)]
