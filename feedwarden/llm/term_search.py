"""Documents ranked for text queries by the terms that they share.

Only the queries' own terms matter for a score, besides a document's length. So a document is
reduced to a bag: how often it has each of these terms, and its length in steps of the mean.
Documents with the same bag, such as copies, have the same score for every query. Each
distinct bag is scored once, and only the best bags are turned back into documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.llm.shingles import text_slices, words_of
from feedwarden.llm.staging import stage
from feedwarden.operators.ranking import top_k
from feedwarden.sources.tables import read_table

BEST = 50
# Characters of query text handled at once; this bounds what is sent to every executor.
QUERY_CHARS = 1 << 20
# Entries of the table of bags by terms that a task fills at once.
TABLE_ENTRIES = 1 << 22
LAST = np.iinfo(np.int64).max

# Terms are runs of ASCII letters, which count as lower-case, digits and all characters beyond ASCII.
_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_BYTES[65:91] += 32


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's number of terms, all terms as places in a dictionary, and the dictionary."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    plain = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    offsets = ends - ends[0] if len(texts) else np.zeros(1, np.int32)
    return words_of(pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)),
                                                pa.py_buffer(_BYTES[plain])))


def _bags(batches: Iterable[pa.RecordBatch], terms: Broadcast) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and its queries' terms with their frequencies, by term."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            n, codes, words = terms_of(part.column("text"))
            known = pc.index_in(words, value_set=terms.value).fill_null(-1).to_numpy()[codes]
            text = np.repeat(np.arange(len(n)), n)[known >= 0]
            pairs, times = np.unique(text << 32 | known[known >= 0], return_counts=True)
            bags = np.stack([pairs & 0xFFFFFFFF, times], 1).astype("<u4")
            offsets = np.concatenate([[0], np.cumsum(np.bincount(pairs >> 32, minlength=len(n)))]) * 8
            packed = pa.Array.from_buffers(pa.binary(), len(n), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(bags.tobytes())])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), packed],
                                             ["doc_id", "n_terms", "bag"])


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bag, term and frequency of every entry."""
    entries = np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), pc.binary_length(bags).to_numpy() // 8), entries[:, 0], entries[:, 1]


def _holders(batches: Iterable[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    holders = np.zeros(n_terms, np.int64)
    for batch in batches:
        holders += np.bincount(_entries(batch.column("bag"))[1], minlength=n_terms)
    held = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holders[held])], ["term", "holders"])


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> list[tuple[np.ndarray, ...]]:
    """The ``k`` best rows of each query: highest score, then smallest document."""
    query, score, first, bag = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((bag, first, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[rank < k]
    return [(query[rank < k], score[order], first[order], bag[order])]


def _score(batches: Iterable[pa.RecordBatch], queries: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best bags of a task for each query."""
    weights, terms, starts = queries.value
    found = [tuple(np.zeros(0, np.int64) for _ in range(4))]
    size = max(1, TABLE_ENTRIES // len(weights))
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            bag, term, times = _entries(part.column("bag"))
            length = part.column("length").to_numpy()[bag]
            table = np.zeros((len(weights), part.num_rows), np.int64)
            table[term, bag] = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length))
            scores = np.add.reduceat(table[terms], starts, axis=0)
            least = np.partition(scores, -k, axis=1)[:, -k] if part.num_rows > k else np.zeros(len(starts), np.int64)
            query, place = np.nonzero((scores >= least[:, None]) & (scores > 0))
            first = part.column("first").fill_null(LAST).to_numpy()
            found.append((query, scores[query, place], first[place], part.column("bag_id").to_numpy()[place]))
        found = _best(found, k)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found[0]], ["query", "score", "first", "bag_id"])


def _members(batches: Iterable[pa.RecordBatch], wanted: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` first documents of a task for each bag whose hash is wanted."""
    kept: dict[tuple[int, bytes], list[int]] = defaultdict(list)
    schema = None
    for batch in batches:
        schema = batch.schema
        rows = batch.filter(pa.array(np.isin(batch.column("hash").to_numpy(), wanted.value)))
        for doc, length, bag in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "length", "bag"))):
            docs = kept[length, bag]
            docs.append(LAST if doc is None else doc)
            if len(docs) >= 4 * k:
                docs[:] = sorted(docs)[:k]
    rows = [(LAST if doc is None else doc, length, bag) for (length, bag), docs in kept.items() for doc in sorted(docs)[:k]]
    if rows:
        columns = [pa.array(c, schema.field(n).type) for c, n in zip(zip(*rows), ("doc_id", "length", "bag"))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "bag"])


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "")
        if size >= QUERY_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _rank(rows: DataFrame, block: list[Row], ids: str, k: int) -> DataFrame | None:
    spark = rows.sparkSession
    n, codes, words = terms_of(pa.array([r["text"] for r in block], pa.string()))
    asked = np.unique(np.repeat(np.arange(len(n)), n) << 32 | codes)
    if not len(asked):
        return None
    query, terms = asked >> 32, asked & 0xFFFFFFFF
    send = spark.sparkContext.broadcast
    bags = stage(rows.mapInArrow(partial(_bags, terms=send(words)), "doc_id bigint, n_terms bigint, bag binary"), "bags")
    n_docs, n_terms = bags.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not n_docs:
        return None
    # One row per term of the queries.
    holders = np.zeros(len(words), np.int64)
    for row in bags.select("bag").mapInArrow(partial(_holders, n_terms=len(words)), "term bigint, holders bigint").groupBy(
            "term").agg(F.sum("holders").alias("holders")).collect():
        holders[row["term"]] = row["holders"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    some, starts = np.unique(query, return_index=True)

    length = F.expr(f"50 + (50 * n_terms * {n_docs}L) div {n_terms}L")
    bags = bags.where("length(bag) > 0").select("doc_id", length.alias("length"), "bag").withColumn(
        "hash", F.xxhash64("length", "bag"))
    distinct = stage(bags.groupBy("hash", "length", "bag").agg(F.min("doc_id").alias("first"))
                     .withColumn("bag_id", F.monotonically_increasing_id()), "distinct-bags")
    scored = distinct.mapInArrow(partial(_score, queries=send((weights, terms, starts)), k=k),
                                 "query bigint, score bigint, first bigint, bag_id bigint")
    order = [F.col("score").desc(), F.col("first"), F.col("bag_id")]
    best = stage(top_k(scored, ["query"], order, k, F.shiftright("bag_id", 33)), "best-bags")
    chosen = stage(distinct.join(best.select("bag_id").distinct(), "bag_id", "left_semi")
                   .select("bag_id", "hash", "length", "bag"), "chosen-bags")
    # At most k for each query of the block.
    wanted = np.array([r["hash"] for r in chosen.select("hash").collect()], np.int64)
    members = bags.mapInArrow(partial(_members, wanted=send(wanted), k=k), "doc_id bigint, length bigint, bag binary").join(
        chosen.drop("hash"), ["length", "bag"]).select("bag_id", "doc_id")
    members = top_k(members.withColumn("part", F.monotonically_increasing_id()), ["bag_id"], [F.col("doc_id"), F.col("part")],
                    k, F.pmod(F.col("doc_id"), F.lit(64))).select("bag_id", "doc_id")
    names = spark.createDataFrame([(int(i), block[q]["item_id"]) for i, q in enumerate(some)], f"query bigint, item_id {ids}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    return (best.select("query", "score", "bag_id").join(members, "bag_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .join(names, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(int(LAST))).alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every row of ``queries``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores go by
    ascending document id, missing ids last. Only documents that share a term with a query are
    ranked for it; null and empty texts have none. Ids are integers. Repeated rows are
    documents, or queries, of their own. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(item_col).alias("item_id"), F.col(query_col).cast("string").alias("text"))
    ids = asked.schema["item_id"].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"item_id {ids}, rank int, doc_id bigint, score bigint")
    for block in _blocks(asked):
        if (found := _rank(rows, block, ids, k)) is not None:
            ranked = ranked.unionByName(found)
    return ranked


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
