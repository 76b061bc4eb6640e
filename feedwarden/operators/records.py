"""Records of landed files, built from their physical lines.

A file is its lines in line order. Blank lines are no records; the first record of a
file is its header and the others are data records. The header of every file comes
from one grouped aggregation of line numbers that combines map-side, so a file
holding a large share of all lines never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.cells import clean_line, is_blank, split_cells
from feedwarden.session import stage


def record_texts(upload_lines: DataFrame) -> DataFrame:
    """upload_id, line_no, line (as stored) and its text of every non-blank line."""
    text = clean_line(F.col("line"), F.col("line_no"))
    return upload_lines.select("upload_id", "line_no", "line", text.alias("text")).where(~is_blank(F.col("text")))


def records(upload_lines: DataFrame) -> DataFrame:
    """upload_id, line_no, line (as stored) and cells of every non-blank line."""
    return record_texts(upload_lines).select(
        "upload_id", "line_no", "line", split_cells(F.col("text")).alias("cells"))


def first_records(recs: DataFrame, *counts: Column) -> DataFrame:
    """Per upload with any record: header line number, header cells and record count.

    ``recs`` have ``upload_id``, ``line_no`` and ``text``, and ``counts`` are more aggregates
    to take of them. The grouping keeps only numbers, so it is a hash aggregation that
    combines map-side (a ``min_by`` over text would sort every record). Its result is stored,
    so Spark knows its size when it picks the header records by a join.
    """
    g = stage(recs.groupBy("upload_id").agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("n_records"), *counts), "first-records")
    first = recs.select("upload_id", "line_no", "text").join(g, ["upload_id", "line_no"])
    return first.withColumnRenamed("line_no", "header_line").withColumn(
        "header_cells", split_cells(F.col("text"))).drop("text")


def line_stats(upload_lines: DataFrame) -> DataFrame:
    """Per upload with any line: line count, blank lines, CRLF lines, BOM, longest line."""
    line = F.col("line")
    blank = line.rlike(r"^[ \t]*\r?\z")
    return upload_lines.groupBy("upload_id").agg(
        F.count("*").alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(line.endswith("\r")).alias("crlf_lines"),
        F.max(F.when(F.col("line_no") == 1, line.startswith("\ufeff"))).alias("bom"),
        F.max(F.char_length(line)).cast("int").alias("max_line_chars"))
