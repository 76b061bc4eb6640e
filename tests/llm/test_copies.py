"""Exact and near duplicates, repetition and licences against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedwarden.llm import near_copies
from feedwarden.llm.exact_copies import group_copies
from feedwarden.llm.licenses import align, scan_licenses
from feedwarden.llm.near_copies import group_near_copies
from feedwarden.llm.repetition import COUNTS, judge_repetition, signals

WORD = r"[^\x20\x09-\x0D]+"


def copies_of(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(text.encode()).hexdigest())
                  for text, g in groups.items() for _, i in g)


def test_exact_copies_spread_over_many_ranges(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice(["a b", "ab", "a  b", "ab", "", None, "é\n", "é", "x"])) for i in range(400)]
    found = group_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == copies_of(rows)


def test_one_row_of_repeated_rows_stays(odd_documents, no_documents):
    found = group_copies(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert sum(r["kept"] for r in found) == len({r["text_sha256"] for r in found})
    assert group_copies(no_documents).count() == 0


def near_copies_of(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    lowest = {i: i for i in sets}
    changed = True
    linked = [(i, j) for i in sets for j in sets if i < j and sets[i]
              and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in linked:
            low = min(lowest[i], lowest[j])
            changed |= lowest[i] != low or lowest[j] != low
            lowest[i] = lowest[j] = low
    return sorted((i, len(sets[i]), lowest[i], lowest[i] == i) for i in sets)


@pytest.mark.parametrize("blocks", [None, 16])
def test_near_copies_are_those_of_full_comparison(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(near_copies, "GROUP_BLOCK", blocks)
        monkeypatch.setattr(near_copies, "BUCKET_BLOCK", blocks)
    pick = random.Random(2)
    bases = [pick.choices("abcdefghijklmnopqrstuvwxyz", k=50) for _ in range(4)]
    rows = [(900, None), (901, " "), (902, "a b"), (903, "A  b")]
    for i in range(250):
        words = list(pick.choice(bases))
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(50)] = pick.choice("XYZ")
        rows.append((i, " ".join(words)))
    found = group_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), width=4)
    assert sorted(map(tuple, found.collect())) == near_copies_of(rows, 4, 80)


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    found = group_near_copies(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert {r["component_id"] for r in found if r["doc_id"] == 5} == {5}
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert group_near_copies(no_documents).count() == 0


def test_estimates_take_off_chance_collisions():
    pick = np.random.default_rng(1)
    x = pick.integers(1 << 32, size=(2000, near_copies.HASHES), dtype=np.uint32)
    y = np.where(pick.random(x.shape) < 0.7, x, pick.integers(1 << 32, size=x.shape, dtype=np.uint32))
    found = near_copies.similarity(near_copies.pack_low_bits(x), near_copies.pack_low_bits(y))
    assert abs(found.mean() - 0.7) < 0.01


def repetition_of(text):
    words = re.findall(WORD, text)
    longest, covered = 0, set()
    for size in range(5, len(words)):
        runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        times = Counter(runs)
        twice = [i for i, run in enumerate(runs) if times[run] > 1]
        if not twice:
            break
        longest = size
        covered |= {i + k for i in twice for k in range(size)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), longest)


def test_repetition_counts():
    pick = random.Random(3)
    texts = ["".join(pick.choices(["a ", "b ", "c", "é\n", " ", "\t", "#\n", "\x0b", " ", "a b c a b \n"],
                                  k=pick.randint(0, 60))) for _ in range(1000)]
    found = signals(pa.array(texts))
    assert list(zip(*(found[c].tolist() for c in COUNTS))) == [repetition_of(t) for t in texts]


def test_repetition_verdicts(spark, odd_documents, no_documents):
    # Made up: words that never repeat, and the same with one long passage twice.
    words = [f"w{i}" for i in range(2000)]
    rows = [(1, " ".join(words)), (2, " ".join(words + words[:150])), (3, " ".join(words[:9])),
            (4, " ".join(words[:20] * 2))]
    found = judge_repetition(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r["base_failed"], r["kept"]) for r in found] == [
        (False, True), (False, False), (True, False), (True, False)]
    assert judge_repetition(odd_documents).count() == odd_documents.count()
    assert judge_repetition(no_documents).count() == 0


def test_alignment_anchors_on_unique_words():
    pairs = align([9, 1, 2, 8, 3, 4, 2, 7], [1, 2, 3, 4, 2])
    assert pairs == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 4)]


def test_license_statements(spark, odd_documents, no_documents):
    # Made up texts around public statements.
    rows = [(1, "words " * 500 + "Licensed under the Apache License, Version 2.0. " + "more " * 500),
            (2, "This work is licensed under the\nGNU General Public License, version 3."),
            (3, "the license under which the version was released"), (4, "Released under the MIT License.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r["license"] for r in found] == ["Apache-2.0", "GPL-3.0", None, "MIT"]
    assert (found[0]["statements"][0]["first_word"], found[0]["statements"][0]["n_words"]) == (500, 7)
    assert {r["license"] for r in scan_licenses(odd_documents).collect()} == {None}
    assert scan_licenses(no_documents).count() == 0


def test_license_notices_are_found_at_every_place(spark):
    # Public notices after made-up words.
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version. See the GNU {}General Public License for more details.")
    notices = {gnu.format("", 3, ""): ("GPL-3.0", 12, 19), gnu.format("", 2, ""): ("GPL-2.0", 12, 19),
               gnu.format("Lesser ", 3, "Lesser "): ("LGPL-3.0", 12, 20),
               "Licensed under the GNU Lesser General Public License, version 3.": ("LGPL-3.0", 0, 10),
               "It is licensed under the terms of the MIT license.": ("MIT", 2, 8),
               "Licensed under the terms of the MIT license. " * 2: ("MIT", 0, 8)}
    rows = [(i, "filler " * i + notice, *found) for notice, found in notices.items() for i in range(40)]
    found = scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")).collect()
    assert [(r["license"], r["statements"][0]["first_word"], r["statements"][0]["n_words"]) for r in found] == [
        (name, i + first, size) for i, _, name, first, size in rows]
