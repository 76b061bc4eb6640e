"""Documents scored by how much more a target corpus's language looks like them.

Two word-pair models are counted, one on target documents and one on all documents. They
share one vocabulary, one smoothing and, by scaling, one corpus size, so they differ only
in what their texts say. A document's score is the mean difference of its words' losses:
below zero, the target model predicts it better. A document's own words are taken out of
both models before it is scored.

Every word and every pair has a count of its own, however large the corpus is. Texts are
worked on in blocks, which are stored as the places of their words in a list of the block's
distinct words; keys and counts follow from these whenever they are needed. A block sends
each of its distinct words and pairs once to the bucket that adds up their counts, and gets
the sums back in the same order. No task holds more than a block or a bucket, and a word that
is everywhere comes once from each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.encoding import key_and_text
from feedwarden.llm.shingles import mix, text_slices, word_hashes
from feedwarden.llm.staging import stage
from feedwarden.sources.tables import read_table

# Weight of the single-word model, in occurrences of the first word of a pair.
PRIOR = 20.0
# Words and texts of a block.
BLOCK = 1 << 20
# Bytes of text for each bucket of counts, and the fewest buckets.
BUCKET_BYTES, LEAST_BUCKETS = 16 << 20, 64

# Keys are 64-bit hashes, even for words and odd for pairs. This one stands before a text.
START = np.uint64(0)


def _keys(n: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words, and of their pairs with the word before."""
    words = words << np.uint64(1)
    before = np.concatenate([[START], words[:-1]])[:len(words)]
    before[(np.cumsum(n) - n)[n > 0]] = START
    return words, mix(mix(before) + words) | np.uint64(1)


def _index(n: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct keys of some texts, ascending, and the place of each word's and pair's key.

    The key that stands before a text is always the first.
    """
    words, pairs = _keys(n, words)
    pair_keys, pair = np.unique(pairs, return_inverse=True)
    word_keys, word = np.unique(np.append(words, START), return_inverse=True)
    keys = np.concatenate([word_keys, pair_keys])
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], place[word[:-1]], place[len(word_keys) + pair]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks, as the hashes of a block's words and each text's places among them."""
    number = TaskContext.get().partitionId() << 32
    parts: list[tuple] = []

    def block() -> pa.RecordBatch:
        ids = pa.concat_arrays([p[0] for p in parts])
        n, words = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        distinct, word = np.unique(words, return_inverse=True)
        docs = pa.StructArray.from_arrays([ids, pa.array(n)], ["doc_id", "n_words"])
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
             pa.array([distinct.tobytes()]), pa.array([word.astype(np.uint32).tobytes()])],
            ["block", "docs", "hashes", "words"])

    size = 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            n, words = word_hashes(part.column("text"))
            parts.append((part.column("doc_id"), n, words))
            size += len(n) + len(words)
            if size >= BLOCK:
                yield block()
                parts, size, number = [], 0, number + 1
    if parts:
        yield block()


def _texts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, whether it is in the target, and all words' hashes."""
    n = np.array([d["n_words"] for d in row["docs"]], np.int64)
    target = np.zeros(len(n), bool)
    target[row["targets"] or []] = True
    return n, target, np.frombuffer(row["hashes"], np.uint64)[np.frombuffer(row["words"], np.uint32)]


# Keys ascend within a bucket, so six bytes hold nearly every step from one to the next.
STEP_BYTES = 6


def _pack(keys: np.ndarray) -> bytes:
    """Ascending keys as their steps; the first byte is the number of bytes of a step."""
    steps = np.diff(keys, prepend=np.uint64(0))
    size = STEP_BYTES if len(keys) < 2 or int(steps[1:].max()) >> 8 * STEP_BYTES == 0 else 8
    steps = steps.astype("<u8")
    return bytes([size]) + keys[:1].tobytes() + steps[1:].view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    size = packed[0]
    steps = np.zeros(((len(packed) - 9) // size, 8), np.uint8)
    steps[:, :size] = np.frombuffer(packed, np.uint8, offset=9).reshape(-1, size)
    return np.cumsum(np.concatenate([np.frombuffer(packed, np.uint64, 1, 1), steps.view("<u8")[:, 0]]), dtype=np.uint64)


# Counts from this one on do not fit into their byte and follow after all others.
LARGE = 255


def _shrink(counts: np.ndarray) -> bytes:
    """Two rows of counts, nearly all of them small, in about one byte each."""
    flat = counts.ravel()
    return np.minimum(flat, LARGE).astype(np.uint8).tobytes() + flat[flat >= LARGE].astype("<i8").tobytes()


def _grow(packed: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(packed, np.uint8, 2 * n).astype(np.int64)
    counts[counts == LARGE] = np.frombuffer(packed, "<i8", offset=2 * n)
    return counts.reshape(2, n)


def _send(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of each block: its keys, and how often they occur in all texts
    and in the target's."""
    for batch in batches:
        for row in batch.to_pylist():
            n, target, words = _texts(row)
            keys, word, pair = _index(n, words)
            inside = np.repeat(target, n)
            counts = np.stack([np.bincount(np.concatenate([word[c], pair[c]]), minlength=len(keys))
                               for c in (slice(None), inside)])
            # The start of a text counts once for each text with words.
            counts[:, 0] = (n > 0).sum(), (target & (n > 0)).sum()
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            ends = np.searchsorted(bucket, np.arange(buckets + 1))
            sent = [(b, _pack(keys[i:j]), _shrink(counts[:, i:j]))
                    for b, (i, j) in enumerate(zip(ends.tolist(), ends[1:].tolist())) if i < j]
            bucket, packed, counted = zip(*sent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]] * len(sent)), pa.array(bucket, pa.int32()), pa.array(packed, pa.binary()),
                 pa.array(counted, pa.binary())], ["block", "bucket", "keys", "counts"])


def _add_up(bucket: pa.Table) -> pa.Table:
    """For each block, the sums over all blocks of the counts that it sent to a bucket.

    ``new_words`` add up to the number of distinct words.
    """
    sent = [_unpack(k) for k in bucket.column("keys").to_pylist()]
    counts = np.concatenate([_grow(c, len(k)) for c, k in zip(bucket.column("counts").to_pylist(), sent)], 1)
    keys, place = np.unique(np.concatenate(sent), return_inverse=True)
    sums = np.stack([np.bincount(place, c, len(keys)) for c in counts]).astype(np.int64)
    sizes = [len(k) for k in sent]
    new_words = np.zeros(len(sent), np.int64)
    new_words[0] = ((keys & np.uint64(1) == 0) & (keys != START)).sum()
    return pa.table({"block": bucket.column("block"), "bucket": bucket.column("bucket"),
                     "sums": pa.array([_shrink(sums[:, p]) for p in np.split(place, np.cumsum(sizes)[:-1])], pa.binary()),
                     "n_keys": pa.array(sizes, pa.int64()), "new_words": new_words})


def _own(text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often each word's or pair's place occurs in its own text."""
    _, which, times = np.unique(text << 32 | place, return_inverse=True, return_counts=True)
    return times[which]


def _losses(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: float, vocabulary: int) -> np.ndarray:
    """Each word's loss in bits, given the word before it."""
    alone = (word + 1) / (total + vocabulary)
    return -np.log2((pair + PRIOR * alone) / (before + PRIOR))


def _score(texts: pa.Table, sums: pa.Table, n_words: int, n_target: int, vocabulary: int) -> pa.Table:
    """Mean losses of each text of a block."""
    ids = texts.column("docs").combine_chunks().flatten().field("doc_id")
    n, inside, words = _texts(texts.to_pylist()[0])
    _, word, pair = _index(n, words)
    text = np.repeat(np.arange(len(n)), n)
    firsts = (np.cumsum(n) - n)[n > 0]
    sums = sums.sort_by("bucket")
    every, target = np.concatenate([_grow(*s) for s in zip(*(sums.column(c).to_pylist() for c in ("sums", "n_keys")))], 1)
    before = np.roll(word, 1)
    before[firsts] = 0
    own_pair, own_word = _own(text, pair), _own(text, word)
    own_before = np.roll(own_word, 1)
    own_before[firsts] = 1
    known = np.repeat(inside, n)
    scale = n_target / max(1, n_words)
    places = list(zip((pair, before, word), (own_pair, own_before, own_word)))
    losses = (_losses(*(target[p] - own * known for p, own in places), n_target, vocabulary),
              _losses(*((every[p] - own) * scale for p, own in places), n_target, vocabulary))
    means = [pa.array(np.bincount(text, x, len(n)) / np.maximum(n, 1), mask=n == 0) for x in losses]
    return pa.table([ids, pa.array(n), *means], ["doc_id", "n_words", "target_loss", "background_loss"])


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` (bits per word) and
    ``score``, their difference, for every row of ``docs``.

    ``target`` has the ids of the target corpus in its first column. Texts without words
    have no losses and no score, and rows without an id belong to no target. Without any
    target row, the target model knows nothing: all words cost the same. Other columns are
    ignored.
    """
    rows = key_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    blocks = stage(rows.mapInArrow(_blocks, (
        f"block bigint, docs array<struct<doc_id: {kind}, n_words: bigint>>, hashes binary, words binary")), "blocks")
    # Only ids meet the target's, not texts.
    ids = target.select(F.col(target.columns[0]).alias("doc_id")).distinct()
    found = blocks.select("block", F.posexplode("docs").alias("place", "doc")).select(
        "block", "place", F.col("doc.doc_id").alias("doc_id"), "doc.n_words").join(ids, "doc_id")
    targets = stage(found.groupBy("block").agg(F.collect_list("place").alias("targets"), F.sum("n_words").alias("n_target")),
                    "targets")
    texts = blocks.join(targets.select("block", "targets"), "block", "left")
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    sums = stage(texts.mapInArrow(partial(_send, buckets=buckets), "block bigint, bucket int, keys binary, counts binary")
                 .groupBy("bucket").applyInArrow(_add_up, "block bigint, bucket int, sums binary, n_keys bigint, new_words bigint"), "sums")
    n_words = blocks.agg(F.sum(F.aggregate("docs", F.lit(0).cast("bigint"), lambda n, d: n + d["n_words"]))).first()[0]
    n_target = targets.agg(F.sum("n_target")).first()[0]
    score = partial(_score, n_words=n_words or 0, n_target=n_target or 0,
                    vocabulary=sums.agg(F.sum("new_words")).first()[0] or 0)
    # Spark tells by a function's own parameters whether it wants the key.
    scored = texts.groupBy("block").cogroup(sums.select("block", "bucket", "sums", "n_keys").groupBy("block")).applyInArrow(
        lambda left, right: score(left, right),
        f"doc_id {kind}, n_words bigint, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored against those that people have labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return score_documents(read_table(spark, folder, "documents"), good)
