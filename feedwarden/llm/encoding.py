"""Token ids of whole texts, encoding each distinct segment of text only once.

Most tokenizers split a text into segments and encode each one by itself. Here Arrow cuts
the texts at places where every tokenizer of that kind splits, and only segments that a
Python worker has not seen yet reach the tokenizer. The ids are those that it gives for
the whole text, several times faster.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwarden.llm.shingles import text_slices

# Segments a Python worker remembers, and the longest one worth remembering.
REMEMBERED_SEGMENTS = 1_000_000
LONGEST_REMEMBERED = 64

CUT = "\x01"
# Before white space, and between a Latin letter and a punctuation mark.
WORD_CUTS = (r"([^ \n\t\r])([ \n\t\r])", r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])([.,;:!?])")
# Texts with the cut character or less common white space are encoded whole.
WORD_UNSAFE = r"[\x01\x0B\x0C\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def gather(lengths: np.ndarray, flat: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From lists stored end to end, the picked lists' lengths and their items end to end."""
    starts = np.cumsum(lengths) - lengths
    out = lengths[picks]
    shift = starts[picks] - (np.cumsum(out) - out)
    # Callers bound what they gather by slices of text, so 32 bits hold every place.
    return out, flat[np.arange(out.sum(), dtype=np.int32) + np.repeat(shift.astype(np.int32), out)]


class SegmentEncoder:
    """Encodes Arrow string arrays through ``encode``, which takes a list of segments.

    ``cuts`` are patterns of two groups between which a text may be cut without changing
    its ids, except in texts that match ``unsafe``.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]],
                 cuts: tuple[str, ...], unsafe: str, lower_case: bool = False) -> None:
        self._encode, self._cuts, self._unsafe, self._lower = encode, cuts, unsafe, lower_case
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids end to end."""
        unsafe = pc.match_substring_regex(texts, self._unsafe).to_numpy(zero_copy_only=False)
        if not unsafe.any():
            return self._by_segment(texts)
        safe_n, safe_ids = self._by_segment(texts.filter(pa.array(~unsafe)))
        whole = [array("I", ids) for ids in self._encode(texts.filter(pa.array(unsafe)).to_pylist())]
        lengths = np.concatenate([safe_n, np.array([len(x) for x in whole], np.int64)])
        ids = np.concatenate([safe_ids, *(np.frombuffer(x, np.uint32) for x in whole)])
        place = np.argsort(np.concatenate([np.flatnonzero(~unsafe), np.flatnonzero(unsafe)]))
        return gather(lengths, ids, place)

    def _by_segment(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        if self._lower:
            texts = pc.ascii_lower(texts)
        for cut in self._cuts:
            texts = pc.replace_substring_regex(texts, cut, rf"\1{CUT}\2")
        lists = pc.split_pattern(texts, CUT)
        segments = lists.flatten().dictionary_encode()
        coded = self._look_up(segments.dictionary.to_pylist())
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        per_segment, ids = gather(lengths, np.frombuffer(b"".join(coded), np.uint32),
                                  segments.indices.to_numpy())
        done = np.concatenate([[0], np.cumsum(per_segment)])
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        return np.diff(done[ends], prepend=0), ids

    def _look_up(self, segments: list[str]) -> list[bytes]:
        known = self._known
        if len(known) > REMEMBERED_SEGMENTS:
            known.clear()
        coded = list(map(known.get, segments))
        missing = [i for i, x in enumerate(coded) if x is None]
        for i, ids in zip(missing, self._encode([segments[i] for i in missing])):
            coded[i] = array("I", ids).tobytes()
            if len(segments[i]) <= LONGEST_REMEMBERED:
                known[segments[i]] = coded[i]
        return coded


# The commonest segments: one word, with the space before it.
WORD = re.compile(r" ?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]+")


def _byte_characters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write the 256 bytes: printable
    Latin-1 characters stand for themselves, the others for those from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def word_encoder(vocabulary: bytes, special_tokens: bool = False) -> SegmentEncoder:
    """An encoder for a byte-level vocabulary of the ``tokenizers`` library.

    Where a text has the string of a special token, ``special_tokens`` says whether it
    becomes that token, as the library does by itself, or is ordinary text. Single words go
    straight to the merge model, everything else through the whole tokenizer.
    """
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = not special_tokens
    added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    # Texts that may hold a special token are encoded whole.
    unsafe = "|".join([WORD_UNSAFE, *(f"(?i:{t})" for t in added)]) if special_tokens else WORD_UNSAFE
    merge, characters = tokenizer.model.tokenize, _byte_characters() | {ord("\n"): "\n"}
    lower_case = "Lowercase" in str(tokenizer.normalizer)
    drops_space = tokenizer.encode(" a").ids == tokenizer.encode("a").ids

    def encode(segments: list[str]) -> Iterator[list[int]]:
        single = [WORD.fullmatch(s) is not None for s in segments]
        others = (e.ids for e in tokenizer.encode_batch_fast(
            [s for s, word in zip(segments, single) if not word], add_special_tokens=False))
        # All words are written in the vocabulary's characters at once, one to a line.
        lines = "\n".join(compress(segments, single))
        if drops_space:
            lines = lines.replace(" ", "")
        if lower_case:
            lines = lines.lower()
        words = iter(lines.encode().decode("latin-1").translate(characters).split("\n"))
        for word in single:
            yield [t.id for t in merge(next(words))] if word else next(others)

    return SegmentEncoder(encode, WORD_CUTS, unsafe, lower_case)


def broadcast_file(df: DataFrame, path: str) -> Broadcast:
    """A vocabulary file of a few megabytes, sent to every executor."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def with_end(lengths: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same lists with ``end_id`` after each."""
    return lengths + 1, np.insert(ids, np.cumsum(lengths), end_id)


def encoded_slices(batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, text_col: str,
                   end_id: int, special_tokens: bool = False) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their texts' token counts and ids, end id included."""
    encoder = word_encoder(vocabulary.value, special_tokens)
    for batch in batches:
        for part in text_slices(batch, text_col):
            texts = part.column(text_col).fill_null("")
            yield part, *with_end(*encoder.encode(texts), end_id)


def key_and_text(docs: DataFrame, id_col: str | Column, text_col: str) -> DataFrame:
    """The two columns an operator reads, under names of its own."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return docs.select(key.alias("doc_id"), F.col(text_col).cast("string").alias("text"))
