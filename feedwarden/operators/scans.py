"""Reading delivered files as tables: raw positional strings, strings bound to contract
names, and typed reads under the three parse modes of Spark's CSV reader.

The modes are built from the same record and cell rules as validation, so they cannot
disagree with it, and they are immune to column pruning: whether a record is dropped
(or makes the read fail) is decided in a filter over the whole record, which the
optimizer always evaluates, whatever columns a query selects or when it only counts.

* ``permissive``: every record after the header; a cell that fails its type is null.
* ``dropmalformed``: only records with exactly the contract's cell count whose every
  non-null cell passes its type.
* ``failfast``: like ``dropmalformed``, but a malformed record fails the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.cells import cell_at, passes, typed_value
from feedwarden.operators.contracts import Contract
from feedwarden.operators.records import first_records, record_texts, records
from feedwarden.session import stage

MODES = ("permissive", "dropmalformed", "failfast")


def with_paths(df: DataFrame, listing: DataFrame) -> DataFrame:
    """Adds each upload's ``file_path`` from a per-file listing."""
    return df.join(stage(listing.select("upload_id", "file_path"), "paths"), "upload_id")


def data_records(lines: DataFrame) -> DataFrame:
    """Records after the first one of each file (the header, whatever it holds).

    ``header_line`` is kept: a check that may raise must name it, or the optimizer
    pushes that check below the join, where it would also see the header.
    """
    heads = stage(first_records(record_texts(lines)).select("upload_id", "header_line"), "headers")
    recs = records(lines)
    return recs.join(heads, "upload_id").where(F.col("line_no") > F.col("header_line"))


def raw_columns(recs: DataFrame, width: int) -> list[Column]:
    """The first ``width`` cells as ``_c0``, ``_c1``, ...; null when missing."""
    return [cell_at(F.col("cells"), i).alias(f"_c{i}") for i in range(width)]


def string_columns(contract: Contract) -> list[Column]:
    return [cell_at(F.col("cells"), c.position).alias(c.out_name) for c in contract.columns]


def well_formed(contract: Contract) -> Column:
    """Exactly the contract's cell count and every non-null cell passes its type."""
    cells = F.col("cells")
    ok = F.size(cells) == contract.width
    for c in contract.columns:
        cell = cell_at(cells, c.position)
        ok = ok & (cell.isNull() | passes(cell, c.type, contract.datetime_format))
    return ok


def typed_read(recs: DataFrame, contract: Contract, mode: str = "permissive") -> DataFrame:
    """Typed values of ``recs`` (records with ``cells``) under a parse mode."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    cells = F.col("cells")
    if mode == "dropmalformed":
        recs = recs.where(well_formed(contract))
    elif mode == "failfast":
        message = F.concat(F.lit("malformed record at line "), F.col("line_no").cast("string"),
                           F.lit(" of upload "), F.col("upload_id").cast("string"))
        # Records at or before the header line are never judged, wherever this runs.
        skip = (F.col("line_no") <= F.col("header_line")
                if "header_line" in recs.columns else F.lit(False))
        recs = recs.where(F.when(skip | well_formed(contract), F.lit(True))
                          .otherwise(F.raise_error(message).cast("boolean")))
    return recs.select(*[typed_value(cell_at(cells, c.position), c.type,
                                     contract.datetime_format).alias(c.out_name)
                         for c in contract.columns])


def mode_counts(recs: DataFrame, contract: Contract) -> DataFrame:
    """Per upload: records, rows kept by each mode and whether fail-fast succeeds."""
    ok = well_formed(contract)
    g = recs.groupBy("upload_id").agg(
        F.count("*").alias("records"), F.count_if(ok).alias("dropmalformed_rows"))
    return g.select("upload_id", "records", F.col("records").alias("permissive_rows"),
                    "dropmalformed_rows",
                    (F.col("records") == F.col("dropmalformed_rows")).alias("failfast_ok"))
