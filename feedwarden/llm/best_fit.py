"""Packing documents whole into as few training sequences as possible.

Only documents longer than a sequence are cut. How often each length occurs is all that a
plan needs, so its size does not grow with the corpus. A linear programme asks how often to
use each configuration, a choice of lengths that fits into one sequence, so that all pieces
are covered. Multiplicative weights solve it: every length has a price, a knapsack over the
sequence's tokens finds the configuration worth most, and the prices of the lengths that it
covers fall. The repeats are rounded down to what there is, and the rest is packed by taking
the longest piece that still fits.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.llm.encoding import broadcast_file, encoded_slices, key_and_text
from feedwarden.llm.staging import stage
from feedwarden.sources.tables import read_table

WINDOW = 4096
END_ID = 1
# How often lengths are priced anew, and how fast prices fall where too much is covered.
ROUNDS = 48
RATE = 0.01
# How many times too much counts at most in one round.
MOST_OVER = 50


def knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each number of tokens, the longest piece of the choice that is worth most in them,
    and the tokens that this choice fills. ``prices`` go by length, from 0.
    """
    worth, longest, filled = np.zeros(len(prices)), np.zeros(len(prices), np.int64), np.arange(len(prices))
    for room in range(1, len(prices)):
        # From the longest piece to the shortest, so the longest wins where choices are alike.
        options = worth[:room] + prices[room:0:-1]
        best = options.argmax()
        if options[best] > worth[room - 1]:
            worth[room], longest[room] = options[best], room - best
        else:
            worth[room], longest[room], filled[room] = worth[room - 1], longest[room - 1], filled[room - 1]
    return longest, filled


def solve(histogram: dict[int, int], window: int, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Configurations and how often to use each, so that together they cover the histogram.

    Each round covers one more share of all pieces, or nearly. For every length that lacks
    some, it takes the configuration worth most among those that hold this length.
    """
    lengths = np.array(sorted(histogram))
    number, prices, covered = np.zeros(window + 1), np.full(window + 1, -np.inf), np.zeros(window + 1)
    number[lengths] = [histogram[n] for n in lengths.tolist()]
    # In a packing without gaps, every piece is worth the tokens that it takes.
    prices[lengths] = lengths
    found: dict[tuple[int, ...], float] = defaultdict(float)
    for share in np.arange(1, rounds + 1) / rounds:
        longest, filled = knapsack(prices)
        lacking = number * share - covered
        piece = np.flatnonzero(lacking > 1e-9)
        # As many sequences as the lacking tokens fill, since each covers other lengths as well.
        repeats = lacking[piece] * (lacking[piece] @ piece / window / max(lacking[piece].sum(), 1e-9))
        room, chosen = window - piece, [piece]
        while piece.any():
            np.add.at(covered, piece, np.where(piece > 0, repeats, 0))
            room = filled[room]
            piece = longest[room]
            room = room - piece
            chosen.append(piece)
        for configuration, n in zip(np.sort(np.stack(chosen, 1))[:, ::-1].tolist(), repeats.tolist()):
            found[tuple(takewhile(bool, configuration))] += n
        over = covered[lengths] / number[lengths] - share
        prices[lengths] *= np.exp(-RATE * np.clip(over, -1, MOST_OVER))
    return found


def plan(histogram: dict[int, int], window: int, rounds: int = ROUNDS) -> np.ndarray:
    """Where the pieces of each length go, in columns: the length, the first rank among its
    pieces, the first sequence, the offset there, and how many go into each sequence.

    Rows are sorted; a row holds until the next one. The pieces of length 0 do not exist.
    """
    left, used, slots, sequence = dict(histogram), Counter(), [], 0

    def use(chosen: Counter[int], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length, copies in chosen.items():
            slots.append((length, used[length], sequence, offset, copies))
            used[length] += copies * repeats
            left[length] -= copies * repeats
            offset += copies * length
        sequence += repeats

    configurations = solve(histogram, window, rounds) if histogram else {}
    total = sum(configurations.values())
    gap = sum((window - sum(c)) * n for c, n in configurations.items()) / total if total else 0
    # Those with more of a gap than the average are left to the second step.
    for pieces, repeats in sorted(configurations.items(), key=lambda c: (-c[1], c[0])):
        chosen = Counter(pieces)
        if window - sum(pieces) <= gap:
            if n := min(int(repeats), *(left[length] // copies for length, copies in chosen.items())):
                use(chosen, n)
    lengths = sorted(n for n in left if left[n])
    while lengths:
        chosen, room, top = Counter(), window, len(lengths)
        while top := bisect_right(lengths, room, 0, top):
            length = lengths[top - 1]
            copies = min(room // length, left[length])
            chosen[length] = copies
            room -= copies * length
            top -= 1
        use(chosen, min(left[length] // copies for length, copies in chosen.items()))
        lengths = [n for n in lengths if left[n]]
    return np.array(sorted(slots), np.int64).reshape(-1, 5).T


def _encode(batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    for part, n, ids in encoded_slices(batches, vocabulary, "text", end_id, special_tokens=True):
        offsets = np.concatenate([[0], np.cumsum(4 * n)]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), packed], ["doc_id", "doc_tokens", "ids"])


def _place(batches: Iterable[pa.RecordBatch], slots: Broadcast) -> Iterator[pa.RecordBatch]:
    length, first, sequence, offset, copies = slots.value
    # One number sorts by length, then rank; there are fewer than 2^48 pieces.
    keys = length << 48 | first
    for batch in batches:
        size, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        slot = np.searchsorted(keys, size << 48 | rank, side="right") - 1
        turn, place = np.divmod(rank - first[slot], copies[slot])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("row", "piece", "length")), pa.array(sequence[slot] + turn),
             pa.array(offset[slot] + place * size)], ["row", "piece", "length", "sequence_id", "offset"])


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds each piece's rank among all of its length.

    Ranks are counted within the stored part that a document is in, so no length gathers in
    one task; small counts per part say how many come before.
    """
    parts = pieces.withColumn("part", F.shiftright("row", 33))
    counts = parts.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece"))
    return parts.withColumn("inside", inside).join(earlier, ["length", "part"]).select(
        "row", "piece", "length", (F.col("earlier") + F.col("inside") - 1).alias("rank"))


def pack_whole(docs: DataFrame, vocabulary: str, end_id: int = END_ID, window: int = WINDOW, rounds: int = ROUNDS,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0; more than one only for documents
    longer than a sequence), ``start`` (the document's tokens before it), ``length``,
    ``sequence_id``, ``offset`` in that sequence, and ``ids``, the piece's ids as little-endian
    32-bit integers.

    ``vocabulary`` is a file of the ``tokenizers`` library; ``end_id`` follows each document. A
    null or empty text is the end id alone. Every row is packed by itself, also where ids are
    repeated or null. Other columns are ignored.
    """
    rows = key_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    tokens = stage(rows.mapInArrow(
        partial(_encode, vocabulary=broadcast_file(docs, vocabulary), end_id=end_id),
        f"doc_id {kind}, doc_tokens bigint, ids binary")
        .withColumn("row", F.monotonically_increasing_id()), "whole-tokens")
    n = F.col("doc_tokens")
    pieces = tokens.select("row", "doc_tokens", F.explode(F.sequence(
        F.lit(0), F.floor((n - 1) / window).cast("int"))).alias("piece")).select(
        "row", "piece", F.least(F.lit(window), n - F.col("piece") * window).cast("bigint").alias("length"))
    # At most one row for each length up to a sequence's.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = docs.sparkSession.sparkContext.broadcast(plan(histogram, window, rounds))
    placed = _ranked(pieces).mapInArrow(
        partial(_place, slots=slots), "row bigint, piece int, length bigint, sequence_id bigint, offset bigint")
    start = F.col("piece").cast("bigint") * window
    return placed.join(tokens, "row").select(
        "doc_id", "piece", start.alias("start"), "length", "sequence_id", "offset",
        F.expr(f"substring(ids, cast(4 * {window} * piece + 1 as int), cast(4 * length as int))").alias("ids"))


def whole_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole; each piece with its place and the checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_whole(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
