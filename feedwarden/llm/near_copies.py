"""Near duplicates: documents that share most of their word shingles.

MinHash finds the candidates. Of each of ``HASHES`` hash functions' minima over a
document's shingles, bands of ``BAND`` whole minima are bucket keys, and only the lowest
``BITS`` bits are kept to compare by. They are packed bit by bit into words, so a few XORs
and a bit count give the share of equal minima, from which chance collisions are taken
off. Documents of a bucket whose estimate is not clearly too low form groups, and inside a
group all pairs are checked on their full shingle sets.

Documents with equal sets stand as one from the start. Links are only followed as far as
they join something new, and groups of any size are worked on in blocks. At the default
settings, two documents just similar enough share no bucket in 1 of 20 million cases and
have too low an estimate in about as many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.components import components
from feedwarden.llm.encoding import key_and_text
from feedwarden.llm.shingles import distinct_shingles, mix, text_slices
from feedwarden.llm.staging import stage
from feedwarden.sources.tables import read_table

HASHES, BAND, BITS = 128, 4, 4
# How far an estimate may fall short of the true similarity: over five standard deviations.
SLACK = 0.2
# Members of a bucket, and documents of a group, that are compared at once.
BUCKET_BLOCK, GROUP_BLOCK = 4096, 256
# Shingles counted at once when documents of a group are compared.
COLUMNS = 8192

WORDS = HASHES // 64
FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
TERMS = mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)


def minima(n: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One row of ``HASHES`` minima per text; every text must have shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    firsts = np.cumsum(n) - n
    return np.stack([np.minimum.reduceat(short * a + b, firsts) for a, b in zip(FACTORS, TERMS)], axis=1)


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """Bit 0 of all minima of a row, then bit 1 of all, and so on, in 64-bit words."""
    bits = [(least >> np.uint32(b) & np.uint32(1)).astype(np.uint8) for b in range(BITS)]
    return np.packbits(np.concatenate(bits, axis=1), axis=1).view(np.uint64)


def similarity(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed rows: equal minima, less those equal by chance."""
    differ = (x ^ y).reshape(len(x), BITS, WORDS)
    unequal = np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1, dtype=np.int64)
    chance = 0.5 ** BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def band_keys(least: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row."""
    bands = least.reshape(len(least), -1, BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND):
        keys = mix(keys + bands[:, :, i] + np.uint64(1))
    return keys.view(np.int64)


def _sketch(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            n, shingles = distinct_shingles(pc.ascii_lower(part.column("text")), width)
            full = n > 0
            sets = [None] * len(n)
            ends = np.cumsum(n)
            for i in np.flatnonzero(full):
                sets[i] = blake2b(shingles[ends[i] - n[i]:ends[i]].tobytes(), digest_size=16).digest()
            packed, keys = [None] * len(n), [None] * len(n)
            if full.any():
                least = minima(n[full], shingles)
                for i, bits, bands in zip(np.flatnonzero(full), pack_low_bits(least), band_keys(least)):
                    packed[i], keys[i] = bits.tobytes(), bands
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array(sets, pa.binary()), pa.array(packed, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "packed", "bands"])


class Joined:
    """Which rows of a table are linked so far, directly or through others."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def _find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        for i, j in zip(left.tolist(), right.tolist()):
            i, j = self._find(i), self._find(j)
            self.root[max(i, j)] = min(i, j)
        while (self.root[self.root] != self.root).any():
            self.root = self.root[self.root]


def likely_links(group: np.ndarray, packed: np.ndarray, least: float) -> np.ndarray:
    """For rows sorted by group, a row of the group that each is joined to by estimates of
    at least ``least``. Rows that are joined already are not compared again."""
    joined = Joined(len(group))
    open_ = np.arange(len(group))
    for apart in range(1, len(group)):
        open_ = open_[open_ + apart < len(group)]
        open_ = open_[group[open_] == group[open_ + apart]]
        if not len(open_):
            break
        i = open_[joined.root[open_] != joined.root[open_ + apart]]
        i = i[similarity(packed[i], packed[i + apart]) >= least]
        joined.add(i, i + apart)
    return joined.root


def sure_links(n: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """A text that each of several texts is joined to by links of at least ``percent``.

    Counts common shingles of all pairs by a matrix product over shingles that occur in
    two texts or more.
    """
    text = np.repeat(np.arange(len(n)), n)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    text, column = text[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common = np.zeros((len(n), len(n)), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(n), min(COLUMNS, int(column[b - 1]) + 1 - first)), np.float32)
        block[text[a:b], column[a:b] - first] = 1
        common += block @ block.T
    left, right = np.nonzero(np.triu(100 * common >= percent * (n[:, None] + n[None, :] - common), 1))
    joined = Joined(len(n))
    joined.add(left, right)
    return joined.root


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end where a group ends, from rows sorted by ``block``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        new = np.flatnonzero(block[1:] != block[:-1]) + 1
        last = int(new[-1]) if len(new) else 0
        if held and (last or held[-1].column("block")[-1].as_py() != block[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _links(ids: pa.ChunkedArray, root: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(root != np.arange(len(root)))
    ids = ids.combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked]))], ["a", "b"])


def _compare_buckets(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for rows in _whole_groups(batches):
        packed = np.frombuffer(b"".join(rows.column("packed").to_pylist()), np.uint64).reshape(rows.num_rows, -1)
        yield _links(rows.column("id"), likely_links(rows.column("block").to_numpy(), packed, least))


def _compare_groups(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for rows in _whole_groups(batches):
        block = rows.column("block").to_numpy()
        n, shingles = distinct_shingles(pc.ascii_lower(rows.column("text").combine_chunks()), width)
        ends = np.concatenate([[0], np.cumsum(n)])
        root = np.arange(len(block))
        firsts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        for a, b in zip(firsts, [*firsts[1:], len(block)]):
            root[a:b] = a + sure_links(n[a:b], shingles[ends[a]:ends[b]], percent)
        yield _links(rows.column("id"), root)


def _in_blocks(rows: DataFrame, group: str, size: int, compare: Callable) -> DataFrame:
    """Links that ``compare`` finds among rows of one ``group``, which has ``members`` rows.

    A large group is dealt into blocks, and every two blocks meet in one place.
    """
    blocks = F.ceil(F.col("members") / size).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pair = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        F.col(group), F.least(own, other), F.greatest(own, other)))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.withColumn("block", F.explode(pair)).drop(group, "members")
            .repartition("block").sortWithinPartitions("block").mapInArrow(compare, f"a {kind}, b {kind}"))


def group_near_copies(docs: DataFrame, width: int = 5, percent: int = 80,
                      id_col: str | Column = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near duplicates of every row of ``docs``.

    Two documents are linked if the shingles of ``width`` words that both have are at
    least ``percent`` of those that either has; letters A to Z count as lower case. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept``, which is true for that document only.

    A text with fewer words is one shingle. Texts without words and rows without an id are
    linked with nothing. Rows that repeat an id are one document. Other columns are ignored.
    """
    rows = key_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    sketches = stage(rows.mapInArrow(partial(_sketch, width=width), (
        f"doc_id {kind}, n_shingles bigint, set_id binary, packed binary, bands array<bigint>")), "sketches")
    linkable = sketches.where("set_id is not null and doc_id is not null")
    sets = stage(linkable.groupBy("set_id").agg(F.min("doc_id").alias("id")), "sets")
    first = sets.join(linkable.withColumnRenamed("doc_id", "id"), ["set_id", "id"])

    keys = first.select("id", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = keys.join(crowded, "band").join(first.select("id", "packed"), "id")
    likely = components(_in_blocks(buckets, "band", BUCKET_BLOCK, partial(
        _compare_buckets, least=percent / 100 - SLACK)))
    likely = likely.unionByName(likely.select(F.col("component").alias("id"), "component").distinct())

    members = likely.groupBy("component").agg(F.count("*").alias("members"))
    # Whole texts meet their groups by a merge join at any size.
    texts = rows.withColumnRenamed("doc_id", "id").join(likely.join(members, "component").hint("merge"), "id")
    links = components(_in_blocks(texts, "component", GROUP_BLOCK, partial(
        _compare_groups, width=width, percent=percent)))

    groups = sets.join(links, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return group_near_copies(read_table(spark, folder, "documents"), width=4)
