"""Conversation repair against a search over all edits.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush

import pytest

from churnlift.llm import conversations
from churnlift.llm.conversations import repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
OPEN = re.compile(r"s?(ua)*u?")


def cheapest(turns):
    """The first repair in order of cost, then of edit letters."""
    seen, states = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        states.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else
                       "truncated" if end not in ".!?" else ""))
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, lines = heappop(heap)
        initials = "".join(line[0] for line in lines)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, states, lines
        if (at, initials) in done or not OPEN.fullmatch(initials):
            continue
        done.add((at, initials))
        for role in ("user", "assistant"):
            heappush(heap, (cost + 5, audit + "I", at, (*lines, f"{role}:")))
        if at < len(turns):
            role, text, fault = states[at]
            heappush(heap, (cost + 2, audit + "D", at + 1, lines))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                heappush(heap, (cost + extra, audit + "K", at + 1, (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heappush(heap, (cost + extra + 1, audit + "R", at + 1, (*lines, f"{new}:{text}")))


def expected(rows):
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv, turns in groups.items():
        turns.sort()
        cost, audit, states, lines = cheapest([t[2:] for t in turns])
        numbers = {t[1] for t in turns if t[0]}
        faults = [s[2] for s in states]
        initials = [s[0][0] for s in states]
        yield (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
               faults.count("duplicate"), faults.count("truncated"),
               sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
               hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, lengths):
    rng = random.Random(seed)
    return [(conv, rng.choice([None, turn, turn, turn + 1]), rng.choice(["system", "user", "assistant", "user", "tool", None]),
             rng.choice(["Yes.", "No!", f"Why {turn}?", f"Cut {turn}", f"Part {turn} é.", "", " \n", None]))
            for conv, length in enumerate(lengths) for turn in range(length)]


@pytest.mark.parametrize("block", [2, 4096])
def test_repairs_equal_a_search_over_all_edits(spark, block):
    rows = made_up(block, [1, 2, 3, 5, 8, 4, 7, 6, 9] * 6)
    turns = spark.createDataFrame([(*row, 0, "x") for row in rows],
                                  "conv_id bigint, turn bigint, role string, text string, seq int, codes string")
    assert sorted(map(tuple, repair_conversations(turns, block).collect())) == sorted(expected(rows))
    assert repair_conversations(turns.limit(0)).count() == 0


def test_costs_that_never_meet_still_travel_through_all_blocks():
    codes = bytes([conversations.turn_code("user", 0)] * 11)
    whole = conversations.costs_before(codes, conversations.ENDING)
    for cut in range(12):
        behind = conversations.first_costs(codes[cut:], conversations.ENDING, None, None)
        guess = conversations.first_costs(codes[:cut], conversations.ENDING, None, None)
        assert conversations.first_costs(codes[:cut], behind, conversations.ENDING, guess) == whole[0]
