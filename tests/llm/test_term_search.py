"""Ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from feedwarden.llm import term_search
from feedwarden.llm.term_search import rank_documents, ranked_documents
from tiny_zone import data_dir

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(ASCII_LOWER)))


def by_hand(docs: list[tuple], items: list[tuple], k: int = 50) -> list[tuple]:
    bags = [(doc, terms(text)) for doc, text in docs]
    bags = [(doc, bag, sum(bag.values())) for doc, bag in bags if bag]
    holders = Counter(t for _, bag, _ in bags for t in bag)
    total, found = sum(n for *_, n in bags), []
    for item, text in items:
        scores = []
        for doc, bag, n in bags:
            m = 50 + 50 * n * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holders[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        found += [(item, rank, None if doc == math.inf else doc, -score)
                  for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()), key=str)


@pytest.mark.parametrize("k, query_chars", [(50, 1 << 20), (3, 1)])
def test_odd_documents_are_ranked_as_by_hand(spark, odd_documents, no_documents, monkeypatch, k, query_chars):
    monkeypatch.setattr(term_search, "QUERY_CHARS", query_chars)
    # Made up: a term of each kind, no term at all, a missing text, and one item twice.
    items = [(1, "One, TWO three-naïve"), (2, "... \x01"), (3, None), (4, "Größe über ALLES"), (4, "word the x7 text"), (5, "Ünique")]
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    docs = [(r["doc_id"], r["text"]) for r in odd_documents.collect()]
    assert rows(rank_documents(odd_documents, queries, k)) == by_hand(docs, items, k)
    assert rank_documents(no_documents, queries).count() == 0
    assert rank_documents(odd_documents, queries.limit(0)).count() == 0


def test_documents_and_copies_are_ranked_as_by_hand(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    assert rows(ranked_documents(spark, folder)) == by_hand(read("documents"), read("benchmark"))


def test_many_copies_give_their_first_documents(spark):
    docs = spark.range(3000, 0, -1).selectExpr("id as doc_id", "if(id % 3 = 0, 'same words here', concat('other ', id)) as text")
    query = spark.createDataFrame([(1, "same")], "item_id bigint, text string")
    assert [r["doc_id"] for r in rank_documents(docs, query).orderBy("rank").collect()] == list(range(3, 153, 3))
