"""Whole documents in as few sequences as possible."""

from __future__ import annotations

import os
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedwarden.llm.best_fit import knapsack, pack_whole, plan


def sequences(histogram: dict[int, int], window: int) -> dict[int, list[tuple[int, int]]]:
    """The pieces of each sequence of a plan as offset and length."""
    length, first, sequence, offset, copies = plan(histogram, window)
    found: dict[int, list[tuple[int, int]]] = {}
    for size, n in histogram.items():
        for rank in range(n):
            slot = np.flatnonzero((length == size) & (first <= rank))[-1]
            turn, place = divmod(rank - first[slot], copies[slot])
            found.setdefault(int(sequence[slot] + turn), []).append((int(offset[slot] + place * size), size))
    return found


def test_knapsack_finds_the_best_choice():
    prices = np.full(13, -np.inf)
    prices[[3, 4, 5, 7]] = [3.1, 4.4, 5.2, 7.9]
    longest, filled = knapsack(prices)
    for room in range(13):
        choice, rest = [], int(filled[room])
        while longest[rest]:
            choice.append(int(longest[rest]))
            rest = int(filled[rest - choice[-1]])
        worth = [sum(prices[list(c)]) for k in range(5) for c in combinations_with_replacement([3, 4, 5, 7], k)
                 if sum(c) <= room]
        assert sum(choice) <= room and sum(prices[choice]) == pytest.approx(max(worth))


@pytest.mark.parametrize("histogram, fewest", [
    # Made up: taking the longest piece that fits needs eleven sequences for every nine here.
    ({51: 600, 27: 600, 26: 600, 23: 1200}, 900), ({60: 7}, 7), ({100: 3, 1: 250}, 6), ({1: 1}, 1)])
def test_plans_are_gapless_and_short(histogram, fewest):
    found = sequences(histogram, 100)
    for parts in found.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert fewest <= len(found) <= fewest * 1.03


def test_documents_are_packed_whole(tokenizers, odd_documents, no_documents):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = odd_documents.unionByName(odd_documents.limit(1).selectExpr(
        "9L as doc_id", "'special <|endoftext|> <|EndOfText|> string' as text", "ids", "block"))
    pieces = pack_whole(rows, path).collect()
    found: dict[int, list] = {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] and p["start"] == 4096 * p["piece"]
        found.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in found.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    # Texts become the ids that the library gives by itself, special tokens included.
    library = Tokenizer.from_file(path)
    want = [[*library.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in rows.collect()]
    assert sorted(np.frombuffer(bytes(p["ids"]), "<u4").tolist() for p in pieces) == sorted(
        ids[i:i + 4096] for ids in want for i in range(0, len(ids), 4096))
    assert len(found) == -(-sum(map(len, want)) // 4096)
    assert pack_whole(no_documents, path).count() == 0
