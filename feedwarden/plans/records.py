"""Record-level jobs: every check, the annotated records, the valid/rejected split,
typed values, and record anomalies (odd cell counts, repeated records).

Each function takes a session and the folder holding the landing-zone tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.cells import cell_at, typed_value
from feedwarden.operators.ranking import rank_in_groups
from feedwarden.operators.validation import Validation, by_feed, padded
from feedwarden.sources.tables import landing_zone


def validation(spark: SparkSession, folder: str) -> Validation:
    return Validation(landing_zone(spark, folder))


def annotate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every checked record with its cell count and pipe-joined failures."""
    a = validation(spark, folder).annotated()
    return a.select("upload_id", "line_no", "n_cells", "errors")


def _cell_rows(v: Validation, pick, fields, ddl: str) -> DataFrame:
    """One row per (record, column) for the columns ``pick`` selects, via ``inline``.

    ``fields`` gives their values, whose types ``ddl`` states for when no contract has any.
    """
    cells = F.col("cells")

    def build(contract):
        items = [F.struct(*fields(contract, c, cell_at(cells, c.position)))
                 for c in contract.columns if pick(c)]
        return F.array(*items) if items else None

    chosen = {f: c for f, c in v.contracts.items() if any(pick(x) for x in c.columns)}
    arr = by_feed(chosen, build, otherwise=F.lit(None).cast(f"array<struct<{ddl}>>"))
    return v.checked_records().select("upload_id", "line_no", F.inline(arr))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """A row per null cell in a required column of a checked record."""
    v = validation(spark, folder)
    rows = _cell_rows(v, lambda c: c.required, lambda ct, c, cell: [
        F.lit(c.name).alias("column_name"), cell.alias("cell")], "column_name: string, cell: string")
    return rows.where(F.col("cell").isNull()).select(
        "upload_id", "line_no", "column_name",
        F.concat("column_name", F.lit(" is null")).alias("message"))


def _check_type(spark: SparkSession, folder: str, type_word: str, value_type: str) -> DataFrame:
    v = validation(spark, folder)
    rows = _cell_rows(v, lambda c: c.type == type_word, lambda ct, c, cell: [
        F.lit(c.name).alias("column_name"), cell.alias("cell"),
        typed_value(cell, type_word, ct.datetime_format).cast(value_type).alias("value")],
        f"column_name: string, cell: string, value: {value_type}")
    ok = F.col("value").isNotNull()
    return rows.where(F.col("cell").isNotNull()).select(
        "upload_id", "line_no", "column_name", "cell", ok.alias("ok"), "value",
        F.when(~ok, F.concat("column_name", F.lit(f" is not {type_word}"))).alias("message"))


def check_int(spark: SparkSession, folder: str) -> DataFrame:
    return _check_type(spark, folder, "int", "int")


def check_float(spark: SparkSession, folder: str) -> DataFrame:
    return _check_type(spark, folder, "float", "float")


def check_double(spark: SparkSession, folder: str) -> DataFrame:
    return _check_type(spark, folder, "double", "double")


def check_datetime(spark: SparkSession, folder: str) -> DataFrame:
    return _check_type(spark, folder, "datetime", "timestamp")


def _split(spark: SparkSession, folder: str, valid: bool) -> DataFrame:
    a = validation(spark, folder).annotated()
    a = a.where((F.col("errors") == "") if valid else (F.col("errors") != ""))
    cols = ["upload_id", "line_no", "feed", padded(F.col("cells"), F.col("width")).alias("cells")]
    return a.select(*cols) if valid else a.select(*cols, "errors")


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Checked records that passed every check, cells in contract order."""
    return _split(spark, folder, True)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Checked records that failed, with their cells as read and every reason."""
    return _split(spark, folder, False)


def typed_rows(v: Validation, feed: str, current_only: bool = False) -> DataFrame:
    """Valid records of one feed converted to the contract's types."""
    contract = v.contract_for(feed)
    a = v.annotated().where((F.col("feed") == feed) & (F.col("errors") == ""))
    if current_only:
        a = a.where("current")
    return a.select("upload_id", "line_no", "source", "year", "month", "day", "file_name",
                    *v.typed_columns(contract, F.col("cells")))


def current_values(v: Validation, feed: str, names: list[str]) -> DataFrame:
    """Typed values of the named columns of a feed's valid, current records."""
    contract = v.contract_for(feed)
    places = {c.out_name: c for c in contract.columns}

    def value(name: str) -> Column:
        c = places[name]
        return typed_value(cell_at(F.col("cells"), c.position), c.type, contract.datetime_format).alias(name)

    return (v.annotated().where((F.col("feed") == feed) & F.col("current") & (F.col("errors") == ""))
            .select("upload_id", "line_no", "landed_at", *map(value, names)))


def apply_types(spark: SparkSession, folder: str, feed: str = "orders") -> DataFrame:
    """Valid records of ``feed`` with contract types, by the rule that checked them."""
    v = validation(spark, folder)
    contract = v.contract_for(feed)
    return typed_rows(v, feed).select("upload_id", "line_no",
                                      *[c.out_name for c in contract.columns])


def cell_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Checked records whose cell count differs from the contract's column count."""
    a = validation(spark, folder).annotated().where(F.col("n_cells") != F.col("width"))
    return a.select("upload_id", "line_no", "n_cells", F.col("width").cast("int").alias("expected"),
                    F.when(F.col("n_cells") < F.col("width"), "short").otherwise("long").alias("kind"),
                    (F.col("errors") == "").alias("valid"))


def record_key(cells: Column) -> Column:
    """An exact, null-aware text key of a cell list, usable as a join or group key."""
    return F.to_json(cells)


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records repeated within one file: their first occurrence and copy number."""
    d = validation(spark, folder).checked_records().select(
        "upload_id", "line_no", record_key(F.col("cells")).alias("rkey"))
    repeated = d.groupBy("upload_id", "rkey").agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("copies")
    ).where("copies > 1").drop("copies")
    dup = d.join(repeated, ["upload_id", "rkey"])
    ranked = rank_in_groups(dup, ["upload_id", "rkey"], "line_no", out="copy_no")
    return ranked.where("copy_no > 1").select("upload_id", "line_no", "first_line_no", "copy_no")


def csv_encode_cells(cells: Column) -> Column:
    """One CSV line of the given cells that reads back to the same cells.

    A cell is quoted, with ``\\"`` escapes, only when it holds a comma or a quote or
    starts with a space; null cells are empty. A quoted value cannot end in a backslash
    (it would escape the closing quote), so trailing backslashes follow the closing
    quote, where the reader keeps them as part of the cell.
    """
    def encode(c: Column) -> Column:
        body = F.regexp_replace(c, r"\\+\z", "")
        tail = F.regexp_extract(c, r"(\\*)\z", 1)
        quoted = F.concat(F.lit('"'), F.replace(body, F.lit('"'), F.lit('\\"')), F.lit('"'), tail)
        needs = c.contains(",") | c.contains('"') | c.startswith(" ")
        return F.when(c.isNull(), F.lit("")).when(needs, quoted).otherwise(c)
    return F.array_join(F.transform(cells, encode), ",", "")


def csv_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each rejected record as one CSV line: its cells, then its reasons."""
    r = rejected_rows(spark, folder)
    line = csv_encode_cells(F.concat(F.col("cells"), F.array(F.col("errors"))))
    return r.select("upload_id", "line_no", line.alias("encoded"))
