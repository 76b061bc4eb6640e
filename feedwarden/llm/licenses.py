"""Licence statements in documents, found by patience alignment with templates.

Words that occur once in a stretch of text and once in a template are anchors. The longest
run of anchors in the same order is kept, and the gaps between them are aligned in the
same way, down to equal neighbours. The share of the template's words that find a partner
is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.encoding import key_and_text
from feedwarden.llm.shingles import text_slices, words_of
from feedwarden.sources.tables import read_table

# Share of a template's words that a text must have.
COVERAGE = 0.85
# A statement may spread over so many times its template's words: the usual notice of the
# GPL names its publisher between the licence and the version, and takes 19 words for 9.
SPREAD = 3
PUNCTUATION = ".,;:!?\"'()[]{}<>*#/"


@dataclass(frozen=True)
class Template:
    """A licence's statement; ``telling`` words set it apart and must all be found."""

    license: str
    statement: str
    telling: str

    @property
    def words(self) -> list[str]:
        return [w.strip(PUNCTUATION) for w in self.statement.lower().split()]


# Usual short statements of common licences.
TEMPLATES = [
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2.0"),
    Template("MIT", "Released under the MIT License", "mit"),
    Template("MIT", "Licensed under the MIT License", "mit"),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                    "software and associated documentation files (the Software), to deal in the Software "
                    "without restriction", "permission granted charge restriction"),
    Template("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                             "are permitted provided that the following conditions are met",
             "redistribution binary permitted"),
    Template("GPL-3.0", "licensed under the GNU General Public License, version 3", "gnu general 3"),
    Template("GPL-2.0", "licensed under the GNU General Public License, version 2", "gnu general 2"),
    Template("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3", "gnu affero 3"),
    Template("AGPL-3.0", "GNU Affero General Public License version 3", "gnu affero 3"),
    Template("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3", "gnu lesser 3"),
    Template("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2.0"),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0", "cc by 4.0"),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", "cc by-sa 4.0"),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "cc by-nc 4.0"),
    Template("CC0-1.0", "Released under CC0 1.0", "cc0 1.0"),
    Template("CC-BY-4.0", "Creative Commons Attribution 4.0 International", "creative commons attribution 4.0"),
    Template("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International",
             "creative commons attribution-sharealike 4.0"),
    Template("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International",
             "creative commons attribution-noncommercial 4.0"),
    Template("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                    "without fee is hereby granted", "permission software fee granted"),
]
# Tags in source files name a licence by its identifier.
TAG = "spdx-license-identifier"
TEMPLATES += [Template(name, f"{TAG}: {name}{ending}", f"{TAG} {name}{ending}".lower())
              for name in sorted({t.license for t in TEMPLATES})
              for ending in (["", "-only", "-or-later"] if "GPL" in name else [""])]


def _ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first place, whose second places ascend."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        if pile == len(tops):
            tops.append(b)
            piles.append(i)
        else:
            tops[pile], piles[pile] = b, i
        below.append(piles[pile - 1] if pile else -1)
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = below[i]
    return run[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Places in ``text`` and ``template`` whose words are partners, ascending in both."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once = {w for w, n in Counter(template[c:d]).items() if n == 1}
        once &= {w for w, n in Counter(text[a:b]).items() if n == 1}
        place = {template[j]: j for j in range(c, d)}
        anchors = _ascending([(i, place[text[i]]) for i in range(a, b) if text[i] in once])
        found += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        if anchors:
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(found)


class Scanner:
    """Finds templates in texts given as places in a dictionary of words."""

    def __init__(self, templates: list[Template]) -> None:
        self.templates = templates
        self.vocabulary = sorted({w for t in templates for w in t.words})
        code = {w: i for i, w in enumerate(self.vocabulary)}
        self.words = [[code[w] for w in t.words] for t in templates]
        self.telling = [{code[w] for w in t.telling.split()} for t in templates]

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, int, float, int, int]]:
        """Text, licence, partners, coverage, first word and number of words of every statement.

        A statement starts with one of its template's first words and ends with one of the
        last, as only few may lack a partner. Each stretch between two such places is
        aligned, if it is short enough and has the telling words.
        """
        n, codes, dictionary = words_of(texts)
        plain = pc.utf8_trim(pc.utf8_lower(dictionary), PUNCTUATION)
        known = pc.fill_null(pc.index_in(plain, pa.array(self.vocabulary)), -1).to_numpy()[codes]
        ends = np.cumsum(n)
        at = np.flatnonzero(known >= 0)
        for template, words, telling in zip(self.templates, self.words, self.telling):
            size, least = len(words), ceil(COVERAGE * len(words))
            hits = at[np.isin(known[at], words)]
            found = known[hits]
            starts = np.flatnonzero(np.isin(found, words[:size - least + 1]))
            text = np.searchsorted(ends, hits[starts], side="right")
            limits = np.minimum(hits[starts] + SPREAD * size, ends[text])
            stops = np.searchsorted(hits, limits)
            full = stops - starts >= least
            for word in telling:
                places = np.append(hits[found == word], len(known))
                full &= places[np.searchsorted(places, hits[starts])] < limits
            lasts = np.flatnonzero(np.isin(found, words[least - 1:]))
            statements = []
            for t, start, stop in zip(text[full].tolist(), starts[full].tolist(), stops[full].tolist()):
                best: list[tuple[int, int]] = []
                for last in lasts[np.searchsorted(lasts, start + least - 1):np.searchsorted(lasts, stop)].tolist():
                    pairs = align(found[start:last + 1].tolist(), words)
                    if len(pairs) > len(best) and telling <= {words[j] for _, j in pairs}:
                        best = pairs
                    if len(best) == size:
                        break
                if len(best) >= least:
                    first, end = int(hits[start + best[0][0]]), int(hits[start + best[-1][0]]) + 1
                    statements.append((-len(best), end - first, first, t))
            # Of stretches that overlap, the one with most partners is the statement, then the shortest.
            kept: list[tuple[int, int]] = []
            for partners, length, first, t in sorted(statements):
                place = bisect_left(kept, (first, 0))
                if ((place == len(kept) or first + length <= kept[place][0])
                        and (place == 0 or kept[place - 1][1] <= first)):
                    kept.insert(place, (first, first + length))
                    yield t, template.license, -partners, -partners / size, first - int(ends[t] - n[t]), length


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner(TEMPLATES)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("first_word", pa.int64()), ("n_words", pa.int64())]))
    for batch in batches:
        for part in text_slices(batch, "text"):
            best: list[dict[tuple[str, int], tuple]] = [{} for _ in range(part.num_rows)]
            for t, name, partners, coverage, first, size in scanner.scan(part.column("text")):
                known = best[t].get((name, first))
                if known is None or known[1] < coverage:
                    best[t][name, first] = (name, coverage, first, size, partners)
            found = [[dict(zip(("license", "coverage", "first_word", "n_words"), x))
                      for x in sorted(b.values(), key=lambda x: (-x[1], x[2], x[3], -x[4], x[0]))] for b in best]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "statements"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence statements of every row of ``docs``, from its whole text.

    Returns ``doc_id``; ``license``, the one covered best (then the first in the text, the
    shortest, and the one with most words found), or null; and ``statements``, all of them
    with ``coverage``, ``first_word`` and ``n_words``. Null and empty texts have none. Other
    columns are ignored.
    """
    rows = key_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"doc_id {kind}, statements array<struct<license: string, coverage: double, "
                                  "first_word: bigint, n_words: bigint>>").select(
        "doc_id", F.get("statements", F.lit(0))["license"].alias("license"), "statements")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence statements of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
