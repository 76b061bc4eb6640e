"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence first fill whole sequences. What is left of each
document is cut to a multiple of ``GRAIN`` tokens, so that a small histogram describes the
whole corpus. Combinations of up to ``DEPTH`` such lengths that fill a sequence exactly
are enumerated, and non-negative least squares says how often to use each to match the
histogram. The counts are rounded down to what there is. Everything else, with the ends
shorter than a grain, is laid end to end, longest first, and cut where a sequence is full.
No sequence needs padding: the last tokens fill sequences whose sizes are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.llm.encoding import broadcast_file, encoded_slices, key_and_text
from feedwarden.llm.staging import stage
from feedwarden.sources.tables import read_table

WINDOW = 2048
GRAIN = 16
DEPTH = 3
END_ID = 1

SLOT = "length bigint, first bigint, stop bigint, position bigint, stride bigint"


def _encode(batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, end_id: int,
            special_tokens: bool) -> Iterator[pa.RecordBatch]:
    for part, n, ids in encoded_slices(batches, vocabulary, "text", end_id, special_tokens):
        offsets = np.concatenate([[0], np.cumsum(4 * n)]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(n), [
            None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), packed],
                                         ["doc_id", "doc_tokens", "ids"])


def combinations(sizes: list[int], total: int, depth: int) -> Iterator[tuple[int, ...]]:
    """Every choice of up to ``depth`` sizes, largest first and with repeats, that adds up to ``total``."""
    if total in sizes:
        yield (total,)
    if depth > 1:
        for size in sizes:
            if size < total:
                rest = [s for s in sizes if s <= size]
                for more in combinations(rest, total - size, depth - 1):
                    yield (size, *more)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    products, aim = a.T @ a, a.T @ b
    # Keeps the equations solvable where combinations depend on each other.
    products[np.diag_indices_from(products)] += 1e-9
    least = 1e-9 * max(1.0, float(np.abs(aim).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        slope = np.where(active, -np.inf, aim - products @ x)
        if slope.max(initial=-np.inf) <= least:
            break
        active[slope.argmax()] = True
        while active.any():
            used = np.flatnonzero(active)
            best = np.linalg.solve(products[np.ix_(used, used)], aim[used])
            low = best <= 0
            if not low.any():
                x[used] = best
                break
            now = x[used]
            step = (now[low] / np.maximum(now[low] - best[low], 1e-300)).min()
            x[used] = now + step * (best - now)
            gone = used[(x[used] <= 1e-12 * max(1.0, x.max())) & low]
            x[gone], active[gone] = 0, False
    return x


def plan(histogram: dict[int, int], window: int, grain: int, depth: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go: rows of ``SLOT``.

    A row places the pieces of one length that have ranks from ``first`` up to ``stop``;
    the first is put at ``position`` in the chain of all sequences and each further one
    ``stride`` tokens later. Together the rows cover every token position once.
    """
    used, slots, place = dict.fromkeys(histogram, 0), [], 0
    sizes = sorted((s for s in histogram if s % grain == 0 and s < window), reverse=True)
    fills = list(combinations(sizes, window, depth))
    if fills:
        a = np.array([[f.count(s) for f in fills] for s in sizes], float)
        repeats = non_negative_least_squares(a, np.array([histogram[s] for s in sizes], float))
        for i in np.argsort(-repeats, kind="stable"):
            fill = fills[i]
            n = min([round(repeats[i]), *((histogram[s] - used[s]) // fill.count(s) for s in fill)])
            if n > 0:
                at = place
                for size in fill:
                    slots.append((size, used[size], used[size] + n, at, window))
                    used[size] += n
                    at += size
                place += n * window
    for size in sorted(histogram, reverse=True):
        if rest := histogram[size] - used[size]:
            slots.append((size, used[size], histogram[size], place, size))
            place += rest * size
    return slots


def _pieces(tokens: DataFrame, window: int, grain: int) -> DataFrame:
    """Each document's whole sequences, the rest in grains, and the end shorter than a grain."""
    n = F.col("doc_tokens")
    rest = (n % window).cast("bigint")
    whole = (n - rest) / window
    long = F.transform(F.sequence(F.lit(0).cast("bigint"), whole.cast("bigint")), lambda i: F.struct(
        (i * window).alias("start"), F.when(i < whole, F.lit(window)).otherwise(rest - rest % grain)
        .cast("bigint").alias("length")))
    end = F.array(F.struct((n - rest % grain).alias("start"), (rest % grain).alias("length")))
    return tokens.select("row", F.inline(F.concat(long, end))).where("length > 0")


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds each piece's rank among all pieces of its length.

    Pieces are ranked within the partition that wrote their document, and small counts
    per partition say how many come before it, so no length gathers in one task.
    """
    pieces = pieces.withColumn("part", F.shiftright("row", 33))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "start"))
    return (pieces.withColumn("inside", inside).join(earlier, ["length", "part"])
            .select("row", "start", "length", (F.col("earlier") + F.col("inside") - 1).alias("rank")))


def _cut(placed: DataFrame, tokens: int, window: int) -> DataFrame:
    """Cuts pieces where a sequence ends; adds ``sequence_id`` and ``offset``."""
    last, rest = tokens // window * window, tokens % window
    ends = [last]
    for bit in reversed(range(window.bit_length())):
        if rest >> bit & 1:
            ends.append(ends[-1] + (1 << bit))
    starts = F.array(*(F.lit(e).cast("bigint") for e in ends[:-1] or [last]))
    here, stop = F.col("position"), F.col("position") + F.col("length")
    edges = F.concat(F.array(here - here % window + window), starts)
    cuts = F.array_sort(F.array_distinct(F.concat(
        F.array(here, stop), F.filter(edges, lambda e: (e > here) & (e < stop)))))
    parts = F.transform(F.slice(cuts, F.lit(1), F.size(cuts) - 1), lambda a, i: F.struct(
        a.alias("at"), (F.get(cuts, i + 1) - a).alias("size")))
    cut = placed.select("row", "start", "position", F.inline(parts))
    at = F.col("at")
    passed = F.filter(starts, lambda e: e <= at)
    in_last = at >= last
    return cut.select(
        "row", (F.col("start") + at - F.col("position")).alias("start"), F.col("size").alias("length"),
        F.when(in_last, F.lit(last // window) + F.size(passed) - 1)
        .otherwise((at - at % window) / window).cast("bigint").alias("sequence_id"),
        F.when(in_last, at - F.array_max(passed)).otherwise(at % window).cast("bigint").alias("offset"))


def pack(docs: DataFrame, vocabulary: str, end_id: int = END_ID, window: int = WINDOW, grain: int = GRAIN,
         depth: int = DEPTH, id_col: str = "doc_id", text_col: str = "text", special_tokens: bool = False) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the document's tokens
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that
    sequence, and ``ids``, the piece's ids as little-endian 32-bit integers.

    ``vocabulary`` is a file of the ``tokenizers`` library; ``end_id`` follows each
    document. The string of a special token in a text is ordinary text, unless
    ``special_tokens`` lets it become that token. A null or empty text is the end id alone. Every row is packed by itself,
    also where ids are repeated or null. Other columns are ignored.
    """
    if window & (window - 1) or window % grain:
        raise ValueError("window must be a power of two and a multiple of grain")
    rows = key_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    tokens = stage(rows.mapInArrow(
        partial(_encode, vocabulary=broadcast_file(docs, vocabulary), end_id=end_id, special_tokens=special_tokens),
        f"doc_id {kind}, doc_tokens bigint, ids binary")
        .withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    pieces = _pieces(tokens, window, grain)
    # At most one row per grain and one per shorter end.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(plan(histogram, window, grain, depth), SLOT)
    rank = F.col("rank")
    placed = (_ranked(pieces).join(F.broadcast(slots), "length")
              .where((rank >= F.col("first")) & (rank < F.col("stop")))
              .select("row", "start", "length",
                      (F.col("position") + (rank - F.col("first")) * F.col("stride")).alias("position")))
    total = sum(size * n for size, n in histogram.items())
    return _cut(placed, total, window).join(tokens, "row").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
        F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed; each piece with its place and the checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), vocabulary, special_tokens=True).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
