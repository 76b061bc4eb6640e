"""A document table cleaned and packed for training, stage by stage.

Each stage takes the documents that the one before it kept. Rejected documents go, one of
each group of exact copies stays, then one of each group of near copies, and what is left
is packed into sequences of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.exact_copies import group_copies
from feedwarden.llm.near_copies import group_near_copies
from feedwarden.llm.packing import pack
from feedwarden.llm.repetition import judge_repetition
from feedwarden.llm.staging import stage
from feedwarden.sources.tables import read_table


def _with_places(docs: DataFrame, file: str, row: str) -> DataFrame:
    """The rows with their places in the files they are stored in.

    A place is the same however a scan splits the files, which depends on the cores at hand.
    Rows that do not come straight from Parquet files are stored first.
    """
    if "_metadata" not in docs.columns:
        try:
            return docs.select("*", F.xxhash64("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
        except AnalysisException:
            pass
    return _with_places(stage(docs.withColumnsRenamed({"_metadata": "metadata_"}), "rows"), file, row)


def _kept(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """The rows of a table that ``judge`` keeps, with all their columns.

    Rows are told apart by their places, so repeated and missing document ids do no harm.
    """
    file, row = "file", "row"
    while {file, row} & set(docs.columns):
        file, row = file + "_", row + "_"
    placed = _with_places(docs, file, row)
    verdicts = judge(placed, id_col=F.struct("doc_id", F.col(file).alias("file"), F.col(row).alias("row"))).where("kept")
    return placed.join(verdicts.select(F.col("doc_id.file").alias(file), F.col("doc_id.row").alias(row)),
                       [file, row], "left_semi").select(docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that have too few words or repeat themselves too much."""
    return _kept(docs, judge_repetition)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return _kept(docs, group_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _kept(docs, group_near_copies)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
