"""Verdicts, row counts and error lists over the tiny landing zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwarden.functions.cells import split_cells
from feedwarden.operators.validation import Validation, errors_expr
from feedwarden.plans import records, verdicts


def test_feed_verdict_covers_every_upload(spark, zone_dir):
    got = {r["upload_id"]: (r["verdict"], r["data_rows"], r["valid_rows"], r["rejected_rows"])
           for r in verdicts.feed_verdict(spark, zone_dir).collect()}
    assert got == {
        1: ("bad_rows", 8, 5, 3),
        2: ("bad_header", None, None, None),
        3: ("no_contract", None, None, None),
        4: ("bad_path", None, None, None),
        5: ("passed", 2, 2, 0),
        6: ("passed", 0, 0, 0),
        7: ("bad_header", None, None, None),
    }


def test_errors_list_every_failure_in_column_order(zone):
    v = Validation(zone)
    rows = v.annotated().where("upload_id = 1").select("line_no", "errors").collect()
    got = {r["line_no"]: r["errors"] for r in rows}
    assert got == {
        2: "", 3: "", 5: "widget id is not int", 6: "widget id is null",
        7: "price is not double|made_at is not datetime", 8: "", 9: "", 10: "",
    }


def test_valid_and_rejected_rows_split_all_checked_records(spark, zone_dir):
    valid = records.valid_rows(spark, zone_dir)
    rejected = records.rejected_rows(spark, zone_dir)
    assert valid.count() == 5 + 2
    assert rejected.count() == 3


def test_duplicate_records_within_one_file(spark, zone_dir):
    dup = records.duplicate_records(spark, zone_dir).collect()
    assert len(dup) == 1
    assert dup[0]["upload_id"] == 1


def test_contract_coverage_counts_named_and_unchecked_header_cells(spark, zone_dir):
    rows = verdicts.contract_coverage(spark, zone_dir).collect()
    got = {r["header_cell"]: (r["named"], r["files"]) for r in rows}
    # Current widgets files holding a record: uploads 5 and 6 carry the contract's header,
    # upload 2 spells the first column differently; upload 7 is empty.
    assert got == {"widget id": (True, 2), "label": (True, 3), "price": (True, 3),
                   "made_at": (True, 3), "widget_id": (False, 1)}
    assert {r["feed"] for r in rows} == {"widgets"}
    assert {r["feed_files"] for r in rows} == {3}
    assert {round(r["named_share"], 9) for r in rows} == {round(11 / 12, 9)}


def test_publish_history_lists_every_publishing_upload_and_the_standing_one(spark, zone_dir):
    rows = verdicts.publish_history(spark, zone_dir).collect()
    got = {r["upload_id"]: (r["clean_path"], r["stands"], r["versions"], r["paths"])
           for r in rows}
    w1 = "src/widgets/2024/01/02/widgets_20240102.parquet"
    w3 = "src/widgets/2024/01/04/widgets_20240104.parquet"
    # Upload 1 was replaced by the re-delivery 5; bad headers (2, 7), the feed without a
    # contract (3) and the malformed path (4) never publish.
    assert got == {1: (w1, False, 2, 1), 5: (w1, True, 2, 1), 6: (w3, True, 1, 1)}


def test_a_record_is_split_once_however_many_columns_are_checked(zone):
    v = Validation(zone)
    text = v.checks.select("*", F.lit("1,a,2.5,x").alias("text"))
    checked = text.select(errors_expr(v.contracts, split_cells(F.col("text"))).alias("errors"))
    assert checked._jdf.queryExecution().analyzed().toString().count("regexp_extract_all") == 1
    assert checked.first()["errors"] == "made_at is not datetime"
