"""SentencePiece encoding of merge-type models, and decoding.

A merge-type model joins the best-scored pair of neighbours again and again. Its result is
the only way to cut a text into pieces where every two neighbours are compatible: merging
the two texts joined gives back the same two pieces. So the encoder never merges a whole
text. It takes the longest piece at each place (an Aho-Corasick automaton finds them),
keeps it if it is compatible with the one before, and otherwise tries shorter pieces and
steps back. A bitfield marks places from which no way led on, so none is tried twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedwarden.llm.encoding import SegmentEncoder, broadcast_file, key_and_text
from feedwarden.llm.shingles import text_slices
from feedwarden.sources.tables import read_table

SPACE = "▁"
# Characters of a long text whose matches are held at once.
BLOCK = 4096
# Compatible and incompatible neighbours that a Python worker remembers.
REMEMBERED_PAIRS = 400_000


class PieceEncoder:
    """Encodes normalised text with the pieces and scores of a merge-type model."""

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.ids, self.scores = {}, {}
        for i in range(library.get_piece_size()):
            if library.is_unused(i):
                raise ValueError("models with unused pieces are not supported")
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i)):
                piece = library.id_to_piece(i)
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_fallback = library.is_byte(self.bytes[0])
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.longest = max(map(len, self.ids))
        self.words_stand_alone = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self._compatible: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best-scored neighbours, leftmost first."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``, which is empty at the start of a text."""
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) > REMEMBERED_PAIRS:
                self._compatible.clear()
            known = self.merge(left + right) == ([left, right] if left else [right])
            self._compatible[left, right] = known
        return known

    def _ends(self, text: str, block: int) -> list[list[int]]:
        """The lengths of the pieces that start at each place of a block, ascending."""
        first = block * BLOCK
        lengths: list[list[int]] = [[] for _ in range(min(BLOCK, len(text) - first))]
        for end, length in self.matches.iter(text, first, min(len(text), first + BLOCK + self.longest)):
            if end - length + 1 - first < len(lengths):
                lengths[end - length + 1 - first].append(length)
        for found in lengths:
            if not found or found[0] != 1:
                found.insert(0, 1)
        return lengths

    def split(self, text: str) -> list[str]:
        """The pieces of a text of any length."""
        blocks: dict[int, list[list[int]]] = {}

        def choices(at: int) -> list[int]:
            block = at // BLOCK
            if block not in blocks:
                if len(blocks) > 2:
                    blocks.clear()
                blocks[block] = self._ends(text, block)
            return blocks[block][at % BLOCK]

        pieces: list[str] = []
        failed = bytearray(len(text) // 8 + 1)
        at = 0
        shorter_than = self.longest + 1
        while at < len(text):
            last = pieces[-1] if pieces else ""
            for length in reversed(choices(at)):
                end = at + length
                if length < shorter_than and not failed[end >> 3] >> (end & 7) & 1 \
                        and self.compatible(last, text[at:end]):
                    pieces.append(text[at:end])
                    at, shorter_than = end, self.longest + 1
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                shorter_than = len(pieces.pop())
                at -= shorter_than
        return pieces

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of normalised texts; unknown characters become their bytes' ids."""
        ids, unknown = self.ids, self.library.unk_id()
        for text in texts:
            out: list[int] = []
            for piece in self.split(text):
                if piece in ids:
                    out.append(ids[piece])
                elif self.byte_fallback:
                    out += (self.bytes[b] for b in piece.encode())
                elif not out or out[-1] != unknown:
                    out.append(unknown)
            yield out


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> tuple[SentencePieceProcessor, SegmentEncoder]:
    """The library's processor, for normalising and decoding, and an encoder of whole texts."""
    pieces = PieceEncoder(model)
    # Where no piece goes on after a space mark that follows text, words stand by themselves.
    cuts = (rf"([^{SPACE}])({SPACE})",) if pieces.words_stand_alone else ()
    return pieces.library, SegmentEncoder(pieces.encode, cuts, r"\x01")


def _round_trip(batches: Iterable[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    library, encoder = piece_encoder(model.value)
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = part.column("text").fill_null("").to_pylist()
            n, ids = encoder.encode(pa.array(library.normalize(texts), pa.string()))
            ends = np.concatenate([[0], np.cumsum(n)])
            flat = ids.tolist()
            decoded = library.decode([flat[a:b] for a, b in zip(ends, ends[1:])])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])


def encode_and_decode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs``.

    ``model`` is a merge-type SentencePiece model file. The ids are those of the
    sentencepiece library without begin and end ids, and ``decoded`` is what it decodes
    them to. A null or empty text has no ids and decodes to an empty text. Repeated rows
    stay repeated; other columns are ignored.
    """
    rows = key_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_round_trip, model=broadcast_file(docs, model)),
                           f"doc_id {kind}, ids array<int>, decoded string")


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of ids and digests of its ids and its decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(read_table(spark, folder, "documents"), model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
