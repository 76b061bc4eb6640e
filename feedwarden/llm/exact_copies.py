"""Exact duplicates, found by sorting documents by their content.

White space does not count. Sampled splitters on the beginning and the digest of the
remaining bytes deal the documents into ranges, each range is sorted, and neighbours are
compared in full. The order goes on with the original length and the document id, so one
text that a third of all documents share still spreads over many ranges; the few runs that
reach the edge of a range are then joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.encoding import key_and_text
from feedwarden.llm.staging import stage
from feedwarden.sources.tables import read_table

# Characters of the content that splitters hold, before its digest.
SPLITTER_CHARS = 16


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with their run of equal contents: its first id, size, and whether it
    touches the first or last row of the partition."""
    last, held, at_start = None, [], True

    def run(rows: pa.Table, edge: bool) -> list[pa.RecordBatch]:
        ids, n = rows.column("doc_id").combine_chunks(), rows.num_rows
        return pa.table({
            "doc_id": ids, "text_sha256": rows.column("text_sha256"),
            "keep_id": ids.take(pa.array(np.zeros(n, np.int64))),
            "group_size": pa.array(np.full(n, n)), "kept": pa.array(np.arange(n) == 0),
            "edge": pa.array(np.full(n, edge))}).combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch.column("content")
        new = np.ones(batch.num_rows, bool)
        new[0] = last is None or content[0].as_py() != last
        new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        last = content[-1].as_py()
        rows = pa.Table.from_batches([batch.select(["doc_id", "text_sha256"])])
        firsts = np.flatnonzero(new)
        if not len(firsts):
            held.append(rows)
            continue
        if held or firsts[0]:
            yield from run(pa.concat_tables([*held, rows.slice(0, firsts[0])]), at_start)
            at_start = False
        if len(firsts) > 1:
            # Whole runs inside the batch.
            a, b = firsts[0], firsts[-1]
            sizes = np.diff(firsts)
            heads = np.repeat(firsts[:-1], sizes)
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays([
                ids[a:b], batch.column("text_sha256")[a:b], ids.take(pa.array(heads)),
                pa.array(np.repeat(sizes, sizes)), pa.array(new[a:b]),
                pa.array((heads == firsts[0]) & at_start)],
                ["doc_id", "text_sha256", "keep_id", "group_size", "kept", "edge"])
            at_start = False
        held = [rows.slice(firsts[-1])]
    if held:
        yield from run(pa.concat_tables(held), True)


def group_copies(docs: DataFrame, id_col: str | Column = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, the row of the same content that stays.

    Of texts that are equal without white space, the one with the most characters stays,
    then the one with the smallest id. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the content. Null counts as an empty text.
    One row of a group is kept even if rows repeat an id; a null id comes after all others.
    Other columns are ignored.
    """
    rows = key_and_text(docs, id_col, text_col)
    text = F.coalesce("text", F.lit(""))
    order = [F.col("start"), F.col("text_sha256"), F.col("chars").desc(), F.col("doc_id").asc_nulls_last()]
    kind = rows.schema["doc_id"].dataType.simpleString()
    runs = stage(
        rows.select("doc_id", F.char_length(text).alias("chars"), without_white_space(text).alias("content"))
        .select("*", F.substring("content", 1, SPLITTER_CHARS).alias("start"),
                F.sha2("content", 256).alias("text_sha256"))
        .repartitionByRange(*order).sortWithinPartitions(*order[:2], "content", *order[2:])
        .select("doc_id", "text_sha256", "content")
        .mapInArrow(_runs, f"doc_id {kind}, text_sha256 string, keep_id {kind}, group_size bigint, "
                           "kept boolean, edge boolean")
        .withColumn("part", F.spark_partition_id()), "copies")
    at_edge = runs.where("edge")
    # Up to two runs per range, the first and the last: small enough to broadcast, so that the
    # rows of a text that many documents share stay where they are.
    joined = (at_edge.groupBy("text_sha256", "part")
              .agg(F.min_by("keep_id", ~F.col("kept")).alias("head"), F.max("group_size").alias("size"))
              .groupBy("text_sha256")
              .agg(F.min("part").alias("first"), F.min_by("head", "part").alias("keep_id"),
                   F.sum("size").alias("group_size")))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    whole = at_edge.drop("keep_id", "group_size").join(F.broadcast(joined), "text_sha256").withColumn(
        "kept", F.col("kept") & (F.col("part") == F.col("first")))
    return runs.where("not edge").select(columns).unionByName(whole.select(columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of exact copies."""
    return group_copies(read_table(spark, folder, "documents"))
