"""Files tried by other contracts, and numbers compared with the rest of their feed."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.operators.totals import running_totals
from feedwarden.plans import drift, rehearsal
from feedwarden.sources.tables import LandingZone
from tiny_zone import BAD_PATH, WIDGETS_CONTRACT

NUMBERS = st.sampled_from([-1.5, -0.0, 0.0, 1.0, 2.0, 7.0, float("inf"), float("-inf")])


def test_misfiled_files_are_tried_by_the_contract_that_fits(spark, zone_dir):
    got = rehearsal.misfiled_deliveries(spark, zone_dir).collect()
    assert [tuple(r) for r in got] == [(4, "widgets", BAD_PATH, "bad_path", 1, 0)]


def test_a_candidate_is_compared_with_the_contract_in_force(spark, zone):
    in_force = json.dumps(WIDGETS_CONTRACT)
    # Made up: version 1 of the first file, with its bad records, is the only one.
    first = LandingZone(zone.contract_docs, zone.uploads.where("upload_id != 5"), zone.upload_lines, None)

    def tried(candidate: str) -> dict:
        return {r["upload_id"]: tuple(r)[1:] for r in rehearsal.rehearse(first, "widgets", candidate).collect()}

    others = {2: ("bad_header", "bad_header", None, None), 6: ("passed", "passed", 0, 0),
              7: ("bad_header", "bad_header", None, None)}
    assert tried(in_force) == others | {1: ("bad_rows", "bad_rows", 0, 0)}
    # "x3" becomes a good id, and the record with two cells lacks its price.
    assert tried(rehearsal.revised(in_force, ["price"], {"widget id": "str"})) == others | {
        1: ("bad_rows", "bad_rows", 1, 1)}
    renamed = in_force.replace("label", "title")
    assert tried(renamed)[1] == ("bad_rows", "bad_header", None, None)
    with pytest.raises(ValueError, match="money"):
        tried(rehearsal.revised(in_force, [], {"price": "money"}))


def test_without_a_contract_in_force_nothing_is_rehearsed(spark, zone_dir):
    got = rehearsal.rehearse_contract(spark, zone_dir, "gadgets").collect()
    assert [tuple(r) for r in got] == [(3, "no_contract", "no_contract", None, None)]


def test_running_totals_carry_over_ranges(spark):
    rows = [(g, i) for g, n in (("a", 500), ("b", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(4)
    got = {(r["g"], r["i"]): r["total"] for r in running_totals(df, ["g"], "i", df["i"], "total").collect()}
    assert got == {(g, i): i * (i + 1) // 2 for g, i in rows}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), NUMBERS), max_size=30))
def test_distances_equal_those_over_every_number(spark, rows):
    files = defaultdict(list)
    for upload, number in rows:
        files[upload].append(number)

    def share(values, x):
        return sum(v <= x for v in values) / len(values)

    expected = {}
    for upload, own in files.items():
        others = [v for u, v in rows if u != upload]
        expected[upload] = (len(own), max(abs(share(own, x) - share(others, x)) for _, x in rows) if others else None)
    df = spark.createDataFrame([("f", "c", *r) for r in rows], "feed string, column_name string, upload_id int, number double")
    got = {r["upload_id"]: (r["n_values"], r["distance"]) for r in drift.distances(df).collect()}
    assert got == {u: (n, d if d is None else pytest.approx(d)) for u, (n, d) in expected.items()}


def test_value_drift_compares_current_valid_records(spark, zone_dir):
    got = sorted(map(tuple, drift.value_drift(spark, zone_dir).collect()))
    assert got == [(5, "price", 2, None), (5, "widget_id", 2, None)]
