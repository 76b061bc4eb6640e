"""Each job's rows on the tiny landing zone, worked out by hand from its lines."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from feedwarden.plans import joins, landing, records, verdicts
from tiny_zone import HEADER, WIDGETS_CONTRACT


def at(day: int, hour: int) -> datetime:
    return datetime(2024, 1, day, hour)


COLUMNS = [("widget id", "widget_id", "int", "int"), ("label", "label", "str", "string"),
           ("price", "price", "double", "double"), ("made_at", "made_at", "datetime", "timestamp")]
CELLS = HEADER.split(",")


def test_join_keys_are_values_that_columns_of_two_feeds_share(spark, zone, tmp_path):
    # Made up: a second feed whose codes meet the first one's as numbers, and labels that differ in case.
    parts = WIDGETS_CONTRACT | {"feed_name": "parts"}
    rows = {"widgets": ["1,Alpha,,", "2,beta,,", "2,beta,,", "x,only,,"], "parts": ["002,alpha,,", "+1,beta,,", "7,,,"]}
    tables = {
        "contract_docs": ([(f"schemas/{c['feed_name']}.schema.json", json.dumps(c)) for c in (WIDGETS_CONTRACT, parts)],
                          "doc_path string, body string"),
        "uploads": ([(i, f"s/{feed}/2024/01/01/a.csv", at(2, 1)) for i, feed in enumerate(rows)],
                    "upload_id bigint, file_path string, landed_at timestamp"),
        "upload_lines": ([(i, n, line) for i, lines in enumerate(rows.values()) for n, line in enumerate([HEADER, *lines], 1)],
                         "upload_id bigint, line_no bigint, line string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    zone.run_requests.write.parquet(f"{tmp_path}/run_requests.parquet")
    assert sorted(map(tuple, joins.join_key_candidates(spark, str(tmp_path)).collect())) == [
        ("parts", "label", "widgets", "label", 2, 2, 1), ("parts", "widget_id", "widgets", "widget_id", 3, 2, 2)]
