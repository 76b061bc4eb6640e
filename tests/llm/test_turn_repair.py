"""Repairs of conversations against a search through all edits, whole and in blocks."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from feedwarden.llm.turn_repair import Repair, audited_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string"
BLANK = re.compile(r"[\x20\x09-\x0D]*")


def by_search(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, audit and repaired text of the first repair in the order of cost, then audit."""
    seen, faults = set(), []
    for role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, i, out = heapq.heappop(queue)
        initials = "".join(line[0] for line in out)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(out)
        if not re.fullmatch("s?(ua)*u?", initials) or len(out) > len(rows) + 3:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", i, (*out, f"{role}:")))
        if i < len(rows):
            (role, text), extra = rows[i], faults[i] == "cut"
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, out))
            if faults[i] != "gone":
                if role[:1] in tuple("sua"):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, (*out, f"{new}:{text}")))


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations of up to six turns, many of them out of order, cut or repeated."""
    pick = random.Random(4)
    texts = ["a.", "b!", "c", " ", "", "d?\n", "e. \t", "é "]
    return {i: [(pick.choice(["system", "user", "user", "assistant", "assistant", " "]), pick.choice(texts))
                for _ in range(pick.randint(1, 6))] for i in range(250)}


@pytest.mark.parametrize("block_turns", [1 << 14, 2])
def test_repairs_are_the_cheapest_and_first(spark, conversations, block_turns):
    rows = [(c, i, role, text, "x") for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    repair = Repair(spark.createDataFrame(rows, SCHEMA).repartition(5), block_turns=block_turns)
    found: dict[int, list] = {c: [] for c in conversations}
    for r in repair.turns().where("edit != 'D'").orderBy("conv_id", "place").collect():
        found[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    got = {r["conv_id"]: (r["cost"], r["audit"], "\n".join(found[r["conv_id"]])) for r in repair.summary().collect()}
    assert got == {c: by_search(said) for c, said in conversations.items()}


def test_faults_are_counted_and_empty_conversations_reported(spark):
    # Made up: gaps, a repeat, a blank and a cut text, missing values, and a conversation without turns.
    rows = [(1, 0, "user", "Hi.", ""), (1, 4, "user", "Hi.", ""), (1, 7, "assistant", " \t", ""), (1, None, None, None, ""),
            (1, 7, "assistant", "Well", ""), (None, 1, "user", "Who?", ""), (None, 2, "assistant", "Me.", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (None,), (1,)], "conv_id bigint")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: tuple(r)[1:] for r in audited_repairs(turns, ids).collect()}
    # In order: no number (blank), Hi., Hi. (repeated), blank, Well.
    assert got == {
        1: (5, 2, 1, 1, 3, 10, "DKDDK", sha("user:Hi.\nassistant:Well")),
        2: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?\nassistant:Me."))}
    assert audited_repairs(turns.where("false"), ids.where("false")).count() == 0
