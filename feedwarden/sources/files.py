"""A landing zone in storage: its files listed without reading them, its contracts, and
delivered CSV files read as numbered physical lines.

Validation works on a table of lines ``(upload_id, line_no, line)``. This module makes
that table from files under a raw root, so the same checks run on landed files as on a
stored copy of their lines.

Lines are split on ``\\n`` only (a trailing ``\\r`` stays on the line and the record
rules drop it). Line numbers are exact and 1-based without a sort or a per-file task. One
scan numbers the rows of each split and stores them. A small table of the stored rows per
split then says how many lines of the file come before each. Nothing depends on how a
second scan would split the files, which changes with the cores at hand.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.session import stage
from feedwarden.sinks.files import modified_at

LINES_SCHEMA = "upload_id bigint, line_no bigint, line string"

# Files or folders that a read names at most; a longer listing is read by its folders.
MOST_ROOTS = 1000

# Rows of a file that stay together when lines are dealt out to tasks.
RUN_ROWS = 10_000

# Characters Hadoop treats as glob syntax in a path.
GLOB_CHARS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    return "".join("\\" + ch if ch in GLOB_CHARS else ch for ch in path)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included), as Hadoop prints it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def decoded(uri: F.Column) -> F.Column:
    """A file's URI without percent-encoding (``+`` is kept as ``+``)."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def decoded_file_path() -> F.Column:
    return decoded(F.col("_metadata.file_path"))


def relative_paths(spark: SparkSession, root: str, full: F.Column) -> F.Column:
    """``full`` (a decoded, qualified path) relative to ``root``."""
    # Spark writes local paths with one slash after the scheme in some places, and with three in others.
    slashes = r"^([^:/]+:)/+"
    prefix = re.sub(slashes, r"\1/", qualified(spark, root).rstrip("/") + "/")
    path = F.regexp_replace(full, slashes, "$1/")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def _paths_of(files: DataFrame) -> list[str]:
    """At most ``MOST_ROOTS`` files or folders that hold all of ``file_path``.

    A short listing gives its files; a longer one the days, months, feeds or sources they
    lie in, and at last the whole root.
    """
    for depth in (None, 5, 4, 3, 2, 1):
        part = F.col("file_path") if depth is None else F.substring_index("file_path", "/", depth)
        found = files.select(part).distinct().limit(MOST_ROOTS + 1).collect()
        if len(found) <= MOST_ROOTS:
            return [r[0] for r in found]
    return [""]


def _below(root: str, paths: list[str]) -> list[str]:
    return [escape_glob(f"{root.rstrip('/')}/{p}".rstrip("/")) for p in paths]


def _empty_files(scan: DataFrame, root: str, filled: DataFrame) -> DataFrame:
    """The files that Spark leaves out of ``scan`` as they hold nothing, shaped like ``filled``.

    The scan's own file index names them; the status of each is fetched by itself.
    """
    spark = scan.sparkSession
    if len(scan._jdf.inputFiles()) == filled.count():
        return filled.limit(0)
    every = spark.createDataFrame([(uri,) for uri in scan.inputFiles()], "uri string").select(
        relative_paths(spark, root, decoded(F.col("uri"))).alias("file_path"))
    rest = every.join(filled, "file_path", "left_anti").toLocalIterator()
    return spark.createDataFrame([(r["file_path"], 0, modified_at(spark, f"{root.rstrip('/')}/{r['file_path']}"))
                                  for r in rest], filled.schema)


def list_files(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """``file_path`` (relative to ``root``), ``size_bytes`` and ``modified_at`` of every file.

    Only metadata is read. Names that begin with ``_`` or ``.`` are not listed. ``paths``
    are the files or folders below the root to look at, by default all.
    """
    scan = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(_below(root, paths or [""])))
    filled = stage(scan.select(relative_paths(spark, root, F.col("path")).alias("file_path"),
                               F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")),
                   "files")
    return filled.unionByName(_empty_files(scan, root, filled))


def read_contract_docs(spark: SparkSession, root: str) -> DataFrame:
    """``doc_path``, ``body`` and ``modified_at`` of the contract files below ``root``."""
    docs = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.schema.json")
            .text(escape_glob(root), wholetext=True))
    return docs.select(relative_paths(spark, root, decoded_file_path()).alias("doc_path"), F.col("value").alias("body"),
                       F.col("_metadata.file_modification_time").alias("modified_at"))


def list_uploads(spark: SparkSession, raw_root: str) -> DataFrame:
    """The files of a raw root as uploads: ``upload_id``, ``file_path``, ``landed_at``, ``size_bytes``.

    Storage gives no ids, so a file's id is a hash of its path: the same in every run.
    """
    return list_files(spark, raw_root).select(
        F.xxhash64("file_path").alias("upload_id"), "file_path", F.col("modified_at").alias("landed_at"), "size_bytes")


def read_landed_lines(spark: SparkSession, raw_root: str, listing: DataFrame) -> DataFrame:
    """Numbered lines of the files ``listing`` names (``upload_id``, ``file_path``).

    ``file_path`` is relative to ``raw_root``; a listing holds at most one upload per
    path. A file with no lines gives no row, so callers left-join from the listing. A
    listed file that cannot be found is an error.
    """
    # Stored, so that Spark knows their sizes when it chooses how to join them.
    files = stage(listing.select("upload_id", "file_path"), "listing")
    paths = _paths_of(files)
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA)
    if hidden := files.where(F.substring_index("file_path", "/", -1).rlike("^[_.]")).first():
        raise ValueError(f"{hidden['file_path']} cannot be read: Spark skips files whose names "
                         "begin with '_' or '.'; deliver it under another name")
    # Spark itself refuses a missing file that is named; one in a folder has to be looked for.
    if len(paths) < files.count() and (
            lost := files.join(list_files(spark, raw_root, paths), "file_path", "left_anti").first()):
        raise FileNotFoundError(f"{lost['file_path']} is listed, but not there")
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(_below(raw_root, paths)))
    rows = text.select(
        relative_paths(spark, raw_root, decoded_file_path()).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"))
    # Spark gives the largest files to one task, and would do so again with what that task stores. So
    # runs of rows are dealt out evenly, for the checks that follow.
    stored = stage(rows.join(files, "file_path").select("upload_id", "block", "row", "line").repartition(
        "upload_id", F.floor(F.col("row") / RUN_ROWS)), "lines")
    before = Window.partitionBy("upload_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = stage(stored.groupBy("upload_id", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                   .select("upload_id", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
                           .alias("shift")), "splits")
    return stored.join(splits, ["upload_id", "block"]).select(
        "upload_id", (F.col("row") + F.col("shift")).alias("line_no"), "line")
