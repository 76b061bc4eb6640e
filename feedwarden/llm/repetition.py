"""Quality rules on what a document repeats of itself.

A suffix array of a document's words puts equal passages side by side. Neighbours' common
prefixes are the maximal repeated passages; the union of their spans says how much of the
document is repetition. A document is rejected when too much of it is covered, when one
passage that comes again is too long, or when it has too few words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.encoding import key_and_text
from feedwarden.llm.shingles import text_slices, words_of
from feedwarden.sources.tables import read_table

# Fewer words than this are no document.
FEWEST_WORDS = 10
# Passages of this many words count as repeated, up to this share of all words.
PASSAGE_WORDS = 5
LARGEST_SHARE = 0.2
# The longest passage that may come again.
LONGEST_PASSAGE = 100

SYMBOLS = r"[#*$%&|<>]"
SPACES = " \t\n\x0b\x0c\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def suffix_order(text: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes of several texts by their first 1, 2, 4, ... words.

    ``text`` holds each word's text, ascending. A suffix ends with its text, and suffixes
    of different texts are never equal. Equal beginnings have equal ranks, and the last
    ranks are all different: they are the places in the suffix array. Each step sorts only
    suffixes whose beginning is not unique yet.
    """
    size = len(words)
    rank = np.zeros(size, np.int64)
    ranks: list[np.ndarray] = []
    open_, key, step = np.arange(size), text * (int(words.max(initial=0)) + 1) + words, 0
    while len(open_):
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        old = np.ones(len(key), bool)
        old[1:] = rank[open_][1:] != rank[open_][:-1]
        at = np.arange(len(key))
        inside = at[new][np.cumsum(new) - 1] - at[old][np.cumsum(old) - 1]
        rank = rank.copy()
        rank[open_] += inside
        ranks.append(rank)
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
        step = step * 2 or 1
        after = np.minimum(open_ + step, size - 1)
        goes_on = (open_ + step < size) & (text[after] == text[open_])
        key = rank[open_] * (size + 1) + np.where(goes_on, rank[after] + 1, 0)
    return ranks


def repeats(text: np.ndarray, words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where passages of at least ``shortest`` words start that their text has twice, and
    the length of the longest such passage from there."""
    ranks = suffix_order(text, words)
    suffixes = np.argsort(ranks[-1]) if ranks else np.zeros(0, np.int64)
    a, b = suffixes[:-1], suffixes[1:]
    sure = min(len(ranks), shortest.bit_length()) - 1
    if sure >= 0:
        near = ranks[sure][a] == ranks[sure][b]
        a, b = a[near], b[near]
    common = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        i, j = a + common, b + common
        inside = np.maximum(i, j) < len(words)
        i, j = np.where(inside, i, 0), np.where(inside, j, 0)
        common += (inside & (ranks[level][i] == ranks[level][j])) << level
    longest = np.zeros(len(words), np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    starts = np.flatnonzero(longest >= shortest)
    return starts, longest[starts]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    codes = lines.dictionary_encode().indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    full = pc.binary_length(pc.utf8_trim(lines, SPACES)).to_numpy() > 0
    text, codes = text[full], codes[full]
    pairs = np.unique(text * (int(codes.max(initial=0)) + 1) + codes)
    kept = np.bincount(pairs // (int(codes.max(initial=0)) + 1), minlength=len(texts))
    return np.bincount(text, minlength=len(texts)) - kept


def signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text."""
    texts = texts.fill_null("")
    n, words, dictionary = words_of(texts)
    text = np.repeat(np.arange(len(n)), n)
    lengths = pc.utf8_length(dictionary).to_numpy().astype(np.int64)
    starts, longest = repeats(text, words, PASSAGE_WORDS)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest, -1)
    covered = np.cumsum(edges[:-1]) > 0
    longest_of_text = np.zeros(len(n), np.int64)
    np.maximum.at(longest_of_text, text[starts], longest)
    return dict(zip(COUNTS, (
        n, np.bincount(text, lengths[words], len(n)).astype(np.int64),
        pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
        _repeated_lines(texts), np.bincount(text[covered], minlength=len(n)), longest_of_text)))


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = signals(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS])


def judge_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and a verdict for every row of ``docs``, from its whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (words in repeated passages), ``longest_repeat``,
    ``base_failed`` (too few words or too much repetition) and ``kept``. A null, empty or
    blank text has no words and is rejected. Repeated rows are judged alike; other columns
    are ignored.
    """
    rows = key_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > round(100 * LARGEST_SHARE) * F.col("n_words"))
    return (rows.mapInArrow(_measure, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= LONGEST_PASSAGE)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition verdict of every document."""
    return judge_repetition(read_table(spark, folder, "documents"))
