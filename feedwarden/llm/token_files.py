"""Token ids in Parquet files that can be read in part.

One row is one document: its id, the place of its first token in its file, its number of
tokens and the ids as a list column. Files and the rows in them ascend by document id.
Ids are dictionary-encoded (or delta-encoded), row groups are small, and every page has
its bounds in the file's page index, so a reader can take the counts without the ids, or
the ids of a range of documents without the rest of the file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.llm.encoding import broadcast_file, encoded_slices, key_and_text
from feedwarden.llm.staging import new_folder
from feedwarden.sources.tables import read_table

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
END_ID = 2


def _encode(batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, end_id: int,
            special_tokens: bool) -> Iterator[pa.RecordBatch]:
    place = 0
    for part, n, ids in encoded_slices(batches, vocabulary, "text", end_id, special_tokens):
        ends = np.cumsum(n)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                         pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(place + ends - n), pa.array(n), lists],
            ["doc_id", "file_start", "n_tokens", "ids"])
        place += int(ends[-1])


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID,
                 encoding: str = "dictionary", id_col: str = "doc_id", text_col: str = "text",
                 special_tokens: bool = False) -> None:
    """Encode every document and write its ids, with ``end_id`` after them, to ``path``.

    ``vocabulary`` is a file of the ``tokenizers`` library. ``encoding`` is ``dictionary``,
    or ``delta`` for vocabularies too large for a page's dictionary. The string of a special
    token in a text is ordinary text, unless ``special_tokens`` lets it become that token. A null or empty text
    gives the end id alone. Rows that repeat a document id are all written, ordered by
    text; rows without an id come first. Other columns are not stored.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding: {encoding}")
    rows = key_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    delta = encoding == "delta"
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(partial(_encode, vocabulary=broadcast_file(docs, vocabulary), end_id=end_id,
                         special_tokens=special_tokens),
                 f"doc_id {kind}, file_start bigint, n_tokens bigint, ids array<int>")
     .write.option("compression", "zstd")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.enable.dictionary", str(not delta).lower())
     .option("parquet.writer.version", "v2" if delta else "v1")
     .parquet(path))


def _with_start(rows: DataFrame, path: str) -> DataFrame:
    """Replaces ``file`` and ``file_start`` by ``start``, a document's place among all tokens.

    ``rows`` come from the files at ``path``. One row per file says what lies before it.
    """
    files = _stored(rows.sparkSession, path).groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rest = [c for c in rows.columns if c not in ("doc_id", "file", "file_start")]
    return rows.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), *rest)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ``doc_id``, ``start`` (the tokens of all documents before it),
    ``n_tokens`` and ``ids``. Columns that a query does not use are not read.
    """
    return _with_start(_stored(spark, path), path)


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        ends = np.cumsum(ids.value_lengths().to_numpy())
        values = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
        sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "file", "file_start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "file", "file_start", "n_tokens", "ids_crc32"])


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' tokens and read back each one's place, size and checksum."""
    path = new_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), special_tokens=True)
    tokens = _stored(spark, path)
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return _with_start(tokens.mapInArrow(
        _checksums, f"doc_id {kind}, file string, file_start bigint, n_tokens bigint, ids_crc32 bigint"), path)
