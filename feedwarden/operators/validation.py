"""Validation of every landed file against its feed's contract.

Each file carries its feed's contract columns, and one expression checks a record by
them. So every feed of the landing zone is checked in a single narrow pass over the lines,
with no Python in the loop.

Per file the plan is: path parts, whether the upload is current, whether its feed has
a valid contract, and whether its header matches. Only files whose header matches
("checked" files) have their data records checked.
"""

from __future__ import annotations

from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.cells import (cell_at, datetime_value, double_value, float_value,
                                        int_value, once, split_cells, typed_value)
from feedwarden.operators.contracts import Contract, load_contracts, valid_contract_docs
from feedwarden.operators.records import first_records, record_texts, records
from feedwarden.operators.uploads import (with_current, with_destinations, with_lineage,
                                          with_path_date)
from feedwarden.session import stage
from feedwarden.sources.tables import LandingZone

VERDICTS = ["bad_path", "no_contract", "bad_header", "bad_rows", "passed"]


def by_feed(contracts: dict[str, Contract], build, feed: Column | None = None,
            otherwise: Column | None = None) -> Column:
    """``CASE feed WHEN <f> THEN build(contract f) ... END`` over the compiled contracts."""
    feed = F.col("feed") if feed is None else feed
    expr = None
    for name in sorted(contracts):
        value = build(contracts[name])
        expr = F.when(feed == name, value) if expr is None else expr.when(feed == name, value)
    if expr is None:
        return otherwise if otherwise is not None else F.lit(None)
    return expr.otherwise(otherwise) if otherwise is not None else expr


def errors_expr(contracts: dict[str, Contract], cells: Column) -> Column:
    """All messages of a record in column order joined by ``|``; empty when valid.

    The checks come from the record's own ``check_columns`` and ``check_format``. The
    expression branches on the type word and on the datetime layouts in use (a few), never
    on the feed, so it stays the same size however many feeds there are.
    """
    layouts = sorted({k.datetime_format for k in contracts.values()})
    fmt = F.col("check_format")

    def datetime_ok(cell: Column) -> Column:
        ok = None
        for layout in layouts:
            test = datetime_value(cell, layout).isNotNull()
            ok = F.when(fmt == layout, test) if ok is None else ok.when(fmt == layout, test)
        return F.lit(False) if ok is None else ok.otherwise(F.lit(False))

    def message(c: Column, cell: Column) -> Column:
        kind = c["type"]
        ok = (F.when(kind == "int", int_value(cell).isNotNull())
              .when(kind == "float", float_value(cell).isNotNull())
              .when(kind == "double", double_value(cell).isNotNull())
              .when(kind == "datetime", datetime_ok(cell))
              .otherwise(F.lit(True)))
        return (F.when(cell.isNull(), F.when(c["required"], F.concat(c["name"], F.lit(" is null"))))
                .when(~ok, F.concat(c["name"], F.lit(" is not "), kind)))

    return once(cells, lambda row: F.array_join(F.transform(F.col("check_columns"), lambda c: once(
        F.get(row, c["position"]), lambda cell: message(c, cell))), "|"))


def padded(cells: Column, width: Column) -> Column:
    """The cells padded with nulls or cut to ``width``."""
    return F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(cells, i))


def by_name(expected: Column, header: Column) -> Column:
    """For each expected name, the place of the one header cell that is equal to it without
    surrounding spaces and the case of A-Z; null when names and cells do not pair up.
    """
    def plain(name: Column) -> Column:
        return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)

    cells = F.transform(header, lambda cell, i: F.struct(plain(cell).alias("name"), i.alias("place")))
    places = F.transform(expected, lambda name: F.transform(
        F.filter(cells, lambda c: c["name"] == plain(name)), lambda c: c["place"]))
    order = F.flatten(places)
    return F.when(F.forall(places, lambda p: F.size(p) == 1) & (F.size(F.array_distinct(order)) == F.size(expected)), order)


class Validation:
    """Validation of a landing zone: per-file plan, checked records and their errors.

    Tables of one row per upload are stored before lines are joined to them. So Spark knows
    their sizes, and only sends one to every executor when it is small enough.

    With ``match_by_name``, a file whose header has all the contract's names in another order
    or spelling is checked as well, its cells brought into the contract's order.
    """

    def __init__(self, zone: LandingZone, contracts: dict[str, Contract] | None = None,
                 match_by_name: bool = False):
        self.zone = zone
        self.contracts = load_contracts(zone.contract_docs) if contracts is None else contracts
        self.match_by_name = match_by_name

    @cached_property
    def uploads(self) -> DataFrame:
        """One row per upload: lineage, whether it is current, and destinations."""
        return stage(with_path_date(with_destinations(with_lineage(with_current(self.zone.uploads)))), "uploads")

    def contract_frame(self) -> DataFrame:
        v = valid_contract_docs(self.zone.contract_docs)
        return v.select("feed", F.size("columns").alias("width"),
                        F.transform("columns", lambda c: c["name"]).alias("expected"),
                        F.col("columns").alias("check_columns"),
                        F.col("datetime_spark_format").alias("check_format"))

    @cached_property
    def checks(self) -> DataFrame:
        """What each feed's records are checked by."""
        return stage(self.contract_frame().select("feed", "width", "check_columns", "check_format"), "checks")

    def plan_by(self, headers: DataFrame) -> DataFrame:
        """One row per upload, given the headers that ``first_records`` finds."""
        u = self.uploads.join(self.contract_frame().drop("check_columns", "check_format"), "feed", "left")
        u = u.join(headers, "upload_id", "left")
        n = F.coalesce(F.col("n_records"), F.lit(0))
        hdr = F.col("header_cells")
        header_ok = F.coalesce(
            F.col("width").isNotNull() & (n > 0) & (F.size(hdr) == F.col("width")) &
            F.forall(F.sequence(F.lit(0), F.greatest(F.col("width") - 1, F.lit(0))),
                     lambda i: F.get(hdr, i).eqNullSafe(F.get(F.col("expected"), i))), F.lit(False))
        order = by_name(F.col("expected"), hdr) if self.match_by_name else F.lit(None).cast("array<int>")
        status = (F.when(~F.col("well_formed"), "bad_path")
                  .when(F.col("width").isNull(), "no_contract")
                  .when(~F.col("header_ok") & F.col("cell_order").isNull(), "bad_header")
                  .otherwise("checked"))
        return stage(u.withColumn("n_records", n).withColumn("header_ok", header_ok)
                     .withColumn("cell_order", F.when(~F.col("header_ok"), order)).withColumn("status", status), "plan")

    @cached_property
    def plan(self) -> DataFrame:
        """One row per upload: lineage, current, destinations, header and its status."""
        return self.plan_by(first_records(record_texts(self.zone.upload_lines)))

    def checked_records(self, plan: DataFrame | None = None) -> DataFrame:
        """Data records of checked uploads, with feed, width and lineage attached."""
        plan = self.plan if plan is None else plan
        p = plan.where("status = 'checked'").select(
            "upload_id", "feed", "header_line", "current", "source", "year",
            "month", "day", "file_name", "path_date", "landed_at", "cell_order")
        r = records(self.zone.upload_lines).join(p, "upload_id").where(F.col("line_no") > F.col("header_line"))
        if self.match_by_name:
            r = r.withColumn("cells", F.when(F.col("cell_order").isNull(), F.col("cells")).otherwise(
                F.transform("cell_order", lambda i: F.get(F.col("cells"), i))))
        return r.join(self.checks, "feed").drop("header_line", "cell_order")

    def annotated(self, plan: DataFrame | None = None) -> DataFrame:
        """Checked records with ``n_cells`` and the ``errors`` string."""
        cells = F.col("cells")
        return self.checked_records(plan).select(
            "*", F.size(cells).cast("int").alias("n_cells"),
            errors_expr(self.contracts, cells).alias("errors")).drop("check_columns", "check_format")

    def verdicts(self) -> DataFrame:
        """The plan with verdict and row counts (null counts for unchecked uploads).

        A feed's contract is known before its headers are. So one pass over the lines counts
        each upload's records and how many are valid, the header among them. A second one
        picks the headers, and takes them out of the counts.
        """
        valid = errors_expr(self.contracts, split_cells(F.col("text"))) == ""
        lines = (record_texts(self.zone.upload_lines).join(self.uploads.select("upload_id", "feed"), "upload_id")
                 .join(self.checks, "feed", "left"))
        heads = first_records(lines, F.count_if(valid).alias("n_valid"))
        plan = self.plan_by(heads).join(self.checks.drop("width"), "feed", "left")
        checked = F.col("status") == "checked"
        header_valid = F.coalesce(errors_expr(self.contracts, F.col("header_cells")) == "", F.lit(False)).cast("bigint")
        data, good = F.col("n_records") - 1, F.col("n_valid") - header_valid
        verdict = F.when(~checked, F.col("status")).when(F.col("rejected_rows") > 0, "bad_rows").otherwise("passed")
        return (plan.withColumn("data_rows", F.when(checked, data)).withColumn("valid_rows", F.when(checked, good))
                .withColumn("rejected_rows", F.col("data_rows") - F.col("valid_rows"))
                .withColumn("verdict", verdict).drop("n_valid", "check_columns", "check_format"))

    def row_counts(self) -> DataFrame:
        """Per checked upload: data, valid and rejected rows (zeros for header-only)."""
        return self.verdicts().where("status = 'checked'").select("upload_id", "data_rows", "valid_rows", "rejected_rows")

    # ------------------------------------------------------------ long form

    @cached_property
    def columns(self) -> DataFrame:
        """One row per (feed, position) of every valid contract: names, type, required."""
        return column_table(self.contracts, self.zone.uploads.sparkSession)

    def cells_long(self, recs: DataFrame) -> DataFrame:
        """One row per cell of each record after padding or cutting to the contract width.

        Adds position, cell, column_name (original), out_name, type, required,
        ``ok`` (the cell passes its check; null cells are ok), ``number`` (the value of
        an int, float or double cell widened to double) and ``ts`` (a datetime cell's
        value). The contract columns are joined by broadcast: one row per contract column.
        """
        exploded = recs.select("*", F.posexplode(padded(F.col("cells"), F.col("width")))
                               .alias("position", "cell"))
        j = exploded.join(F.broadcast(self.columns), ["feed", "position"])
        cell, t = F.col("cell"), F.col("type")
        number = (F.when(t == "int", int_value(cell).cast("double"))
                  .when(t == "float", float_value(cell).cast("double"))
                  .when(t == "double", double_value(cell)))
        ts = F.when(t == "datetime", by_feed(
            {f: c for f, c in self.contracts.items()
             if any(x.type == "datetime" for x in c.columns)},
            lambda c: datetime_value(cell, c.datetime_format)))
        ok = (cell.isNull() | (t == "str") | ((t == "datetime") & ts.isNotNull()) |
              (t.isin("int", "float", "double") & number.isNotNull()))
        return j.select("*", number.alias("number"), ts.alias("ts"), ok.alias("ok"))

    # ---------------------------------------------------------- typed output

    def typed_columns(self, contract: Contract, cells: Column) -> list[Column]:
        return [typed_value(cell_at(cells, c.position), c.type, contract.datetime_format)
                .alias(c.out_name) for c in contract.columns]

    def contract_for(self, feed: str) -> Contract:
        if feed not in self.contracts:
            raise KeyError(f"feed {feed!r} has no valid contract")
        return self.contracts[feed]


def column_table(contracts: dict[str, Contract], spark) -> DataFrame:
    """The compiled contracts as a table: one row per feed and column."""
    rows = [(f, c.position, c.name, c.out_name, c.type, c.required)
            for f, ct in sorted(contracts.items()) for c in ct.columns]
    return spark.createDataFrame(
        rows, "feed string, position int, column_name string, out_name string, "
              "type string, required boolean")

