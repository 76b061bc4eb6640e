"""Reports and price jobs on the delivered tables, against plain Python over their rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F

from tiny_zone import HEADER, W2, W4, data_dir
from feedwarden.plans import landing, prices, records, verdicts


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{data_dir()}/sf0.01"


def test_failure_report_names_headers_and_reasons(spark, zone_dir):
    found = {r["file_path"]: r for r in verdicts.failure_report(spark, zone_dir).collect()}
    assert found[W2]["expected_header"] == HEADER.split(",")
    assert found[W2]["actual_header"] == ["widget_id", "label", "price", "made_at"]
    assert (found[W4]["actual_columns"], found[W4]["actual_header"], found[W4]["reasons"]) == (0, None, None)
    assert {r["verdict"] for r in found.values()} == {"bad_header", "no_contract", "bad_path"}


def test_failure_report_counts_bad_rows(spark, folder):
    found = [r for r in verdicts.failure_report(spark, folder).collect() if r["verdict"] == "bad_rows"]
    errors = defaultdict(list)
    for r in records.rejected_rows(spark, folder).select("upload_id", "errors").collect():
        errors[r["upload_id"]].append(r["errors"])
    assert found
    for r in found:
        assert r["rejected_rows"] == len(errors[r["upload_id"]])
        assert r["reasons"] == sorted({m for e in errors[r["upload_id"]] for m in e.split("|")})


def test_volume_is_compared_with_recent_days(spark, folder):
    found = defaultdict(list)
    for r in landing.volume_anomalies(spark, folder).orderBy("day").collect():
        found[r["feed"]].append(r)
    assert found
    for days in found.values():
        for i, r in enumerate(days):
            usual = median(d["data_records"] for d in days[max(0, i - 7):i]) if i else None
            assert r["usual_records"] == usual
            n = r["data_records"]
            assert r["unusual"] == (None if usual is None else n < usual / 2 or n > 2 * usual)


def test_capacity_adds_up(spark, folder):
    months = landing.capacity_report(spark, folder).collect()
    blocks = spark.read.parquet(f"{folder}/upload_blocks.parquet").distinct()
    known = blocks.join(spark.read.parquet(f"{folder}/uploads.parquet"), "upload_id", "left_semi")
    assert sum(r["bytes"] for r in months) == known.agg(F.sum("size_bytes")).first()[0]
    assert sum(r["files"] for r in months) == spark.read.parquet(f"{folder}/uploads.parquet").count()
    for r in months:
        assert isinstance(r["month"], date) and r["month"].day == 1
        assert r["total_bytes"] == sum(x["bytes"] for x in months if (x["source"], x["feed"]) == (r["source"], r["feed"])
                                       and x["month"] <= r["month"])


def test_prices_in_force(spark, folder):
    history = prices.price_history(spark, folder).collect()
    periods = defaultdict(list)
    for r in history:
        periods[r["sku"], r["currency"]].append(r)
    for rows in periods.values():
        rows.sort(key=lambda r: r["valid_from"])
        assert [r["valid_to"] for r in rows] == [r["valid_from"] for r in rows[1:]] + [None]
    sold = prices.price_till_lines(spark, folder).collect()
    assert sold
    for r in sold:
        price = [p for p in periods[r["sku"], "EUR"] if p["valid_from"] <= r["sold_at"]]
        assert (r["list_price"], r["price_from"]) == (
            (price[-1]["list_price"], price[-1]["valid_from"]) if price else (None, None))
