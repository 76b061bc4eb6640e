"""Encoding, token files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedwarden.llm.encoding import word_encoder
from feedwarden.llm.packing import WINDOW, combinations, non_negative_least_squares, pack
from feedwarden.llm.pieces import encode_and_decode, piece_encoder
from feedwarden.llm.token_files import read_tokens, write_tokens

PARTS = ["the", "Ing", " ", "  ", "   ", "\n", "\r\n", "\t", " ", " ", "é", "É", "œ", "ß", "中文", "\U0001f389",
         "'s", "'", "12", "3", ".", ",", "!?", "--", "\x01", "\0", "<|endoftext|>", "<|EndOfText|>", "▁", "Å", "Σ", "x" * 70]


def random_texts(n: int) -> list[str]:
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(n)]


def ids_of(path: str, texts: list[str], special_tokens: bool = False) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special_tokens
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("special", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segments_give_the_ids_of_whole_texts(tokenizers, name, special):
    path, texts = os.path.join(tokenizers, name), random_texts(5000)
    with open(path, "rb") as file:
        n, ids = word_encoder(file.read(), special).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == ids_of(path, texts, special)


def test_pieces_are_those_of_the_library(tokenizers):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        library, encoder = piece_encoder(file.read())
    texts = [*random_texts(5000), "a" * 9000, " " * 500, "ab▁" * 3000]
    n, ids = encoder.encode(pa.array(library.normalize(texts)))
    assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == library.encode(texts)


def test_pieces_round_trip_odd_documents(tokenizers, odd_documents, no_documents):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    found = encode_and_decode(odd_documents, model).collect()
    texts = [r["text"] or "" for r in odd_documents.collect()]
    assert [(r["ids"], r["decoded"]) for r in found] == [(library.encode(t), library.decode(library.encode(t)))
                                                        for t in texts]
    assert encode_and_decode(no_documents, model).count() == 0


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_documents_in_order(spark, tokenizers, odd_documents, tmp_path, encoding):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    write_tokens(odd_documents, f"{tmp_path}/tokens", path, encoding=encoding)
    found = read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    rows = sorted(((r["doc_id"] or 0, r["text"] or "") for r in odd_documents.collect()))
    want = [ids + [2] for ids in ids_of(path, [text for _, text in rows])]
    assert [r["ids"] for r in found] == want
    assert [r["start"] for r in found] == [sum(map(len, want[:i])) for i in range(len(want))]


def test_token_counts_are_read_without_ids(spark, tokenizers, odd_documents, tmp_path):
    write_tokens(odd_documents, f"{tmp_path}/tokens", os.path.join(tokenizers, "byte_bpe_50k.json"))
    counts = read_tokens(spark, f"{tmp_path}/tokens").select("doc_id", "n_tokens")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "n_tokens" in plan and "ids#" not in plan


def test_combinations_fill_the_window():
    assert sorted(combinations([6, 4, 2], 8, 3)) == [(4, 2, 2), (4, 4), (6, 2)]


def test_least_squares_has_no_better_neighbour():
    pick = np.random.default_rng(3)
    a, b = pick.random((8, 20)), pick.random(8) * 10
    x = non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-5 and abs(slope @ x) < 1e-5


def test_packed_sequences_are_full_and_lose_nothing(tokenizers, odd_documents, no_documents):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    pieces = pack(odd_documents, path).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        sequences.setdefault(p["sequence_id"], []).append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == [sum(q["length"] for q in parts[:i]) for i in range(len(parts))]
        size = sum(p["length"] for p in parts)
        assert size <= WINDOW and size & (size - 1) == 0
    # Rows that repeat an id are packed apart, so checksums of single tokens tell what is there.
    want = [i for ids in ids_of(path, [r["text"] or "" for r in odd_documents.collect()]) for i in [*ids, 1]]
    got = np.frombuffer(b"".join(bytes(p["ids"]) for p in pieces), "<u4")
    assert zlib.crc32(np.sort(got).tobytes()) == zlib.crc32(np.sort(np.array(want, "<u4")).tobytes())
    assert pack(no_documents, path).count() == 0
