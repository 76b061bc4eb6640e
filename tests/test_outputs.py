"""Published outputs: single files, recovered headers, erased records, nightly runs and reloads."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from feedwarden.operators.erasure import erase_records
from feedwarden.operators.publish import FeedValidationError, published_files
from feedwarden.plans import files as FP
from feedwarden.plans import jobs
from tiny_zone import HEADER, WIDGETS_CONTRACT

UPLOADS = "upload_id bigint, file_path string, landed_at timestamp"
DAY = "src/widgets/2024/05/0{}/{}"


@pytest.fixture()
def land(spark, tmp_path):
    """Writes made-up deliveries under a raw root and returns their listing."""
    def write(deliveries: dict[str, list[str]]):
        for path, lines in deliveries.items():
            (tmp_path / "raw" / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "raw" / path).write_text("".join(f"{line}\n" for line in lines))
        rows = [(i, path, datetime(2024, 5, 9, i)) for i, path in enumerate(deliveries, 1)]
        return spark.createDataFrame(rows, UPLOADS)
    return write


def standing(root: str) -> list[str]:
    return sorted(os.path.relpath(os.path.join(folder, name), root) for folder, _, names in os.walk(root) for name in names)


def test_single_files_stand_alone_and_are_replaced(spark, zone, land, tmp_path):
    good, mixed = DAY.format(1, "a b.csv"), DAY.format(2, "c.csv")
    raw, clean = f"{tmp_path}/raw", f"{tmp_path}/clean"
    listing = land({good: [HEADER, "1,x,1.0,", "2,\"a, b\",,"], mixed: [HEADER, "1,x,1.0,", "y,x,1.0,", "z,,,"]})
    want = [(good.replace("a b.csv", "a b.parquet"), "clean", 1, 2), (mixed.replace("c.csv", "bad/c.csv.bad"), "reject", 2, 2),
            (mixed.replace(".csv", ".parquet"), "clean", 2, 1)]
    for _ in range(2):
        run = jobs.validate_landing_zone(spark, raw, clean, zone.contract_docs, listing, fail=False, single_files=True)
        found = published_files(spark, clean, zone.contract_docs, run.report)
        assert sorted(map(tuple, found.collect())) == want
        assert standing(clean) == [path for path, *_ in want]
    # A file that has no valid rows any more loses its clean output.
    land({good: [HEADER, "x,x,1.0,"]})
    jobs.validate_landing_zone(spark, raw, clean, zone.contract_docs, listing, fail=False, single_files=True)
    assert standing(clean) == sorted([good.replace("a b.csv", "bad/a b.csv.bad"), *(path for path, *_ in want[1:])])


def test_headers_are_recovered_by_name_in_any_order(spark, zone, land, tmp_path):
    files = {DAY.format(1, "swapped.csv"): ["LABEL, price ,more,made_at,Widget ID", "a,1.0,?,,1", "b,x,?,,2", "c,1.0"],
             DAY.format(2, "plain.csv"): ["widget id,label,Price,made_at", "1,a,1.0,", "2,b,x,", ",c,1.0,"],
             DAY.format(3, "twice.csv"): ["widget id,label,price,made_at,PRICE", "1,a,1.0,,"],
             DAY.format(4, "missing.csv"): ["widget id,label,price", "1,a,1.0"],
             DAY.format(5, "none.csv"): [],
             DAY.format(6, "x.v1.csv"): ["widget id,label,PRICE,made_at", "1,a,1.0,"],
             DAY.format(6, "x.v2.csv"): [HEADER]}
    uploads = land(files)
    found = jobs.recover_bad_headers(spark, f"{tmp_path}/raw", f"{tmp_path}/clean", zone.contract_docs, uploads,
                                     uploads.where("upload_id < 7"))
    refused = (False, None, None, None, False)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        1: (True, 3, 1, 2, True), 2: (True, 3, 1, 2, True), 3: refused, 4: refused, 5: refused, 6: (True, 1, 1, 0, False)}
    rows = spark.read.parquet(f"{tmp_path}/clean/{DAY.format(1, 'swapped.parquet')}").collect()
    assert [tuple(r) for r in rows] == [(1, "a", 1.0, None)]


def test_erased_records_are_nowhere_and_others_stay(spark, zone, land, tmp_path):
    # Made-up addresses stand in for people who asked to be erased.
    raw, clean = f"{tmp_path}/raw", f"{tmp_path}/clean"
    uploads = land({DAY.format(1, "a.csv"): [HEADER, "1,ann@Gone.example  ,,", "2,bob,,", "2,bob,,", "x,eve@gone.example,,"],
                    DAY.format(2, "b.csv"): [HEADER, "1,kim@gone.example,,"], DAY.format(3, "c.csv"): [HEADER, "1,@gone.example!,,"]})
    for _ in range(2):  # The second run moves the outputs of the first aside.
        report = jobs.validate_landing_zone(spark, raw, clean, zone.contract_docs, uploads, fail=False).report
    untouched = [p for p in standing(clean) if "/03/" in p]
    for erased in ({1: (1, 1, 2, 0), 2: (1, 0, 0, 0), 3: (0, 0, 1, 0)}, {1: (0, 0, 2, 0), 2: (0,) * 4, 3: (0, 0, 1, 0)}):
        found = erase_records(spark, clean, zone.contract_docs, report, "widgets", "@GONE.example")
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == erased
    assert [p for p in standing(clean) if "/03/" in p] == untouched
    assert not os.path.exists(f"{clean}/{DAY.format(2, 'b.parquet')}")
    for root in (clean, f"{clean}.replaced"):
        parts = [f"{root}/{p}" for p in standing(root) if os.path.basename(p).startswith("part-")]
        tables = [p for p in parts if p.endswith(".parquet")]
        labels = [r["label"] or "" for r in spark.read.schema("label string").parquet(*tables).collect()]
        texts = [open(p).read() for p in parts if p.endswith(".csv")]
        assert not [t for t in labels + texts if "gone.example" in t.lower() and "!" not in t]


def test_only_new_and_replaced_files_are_validated(spark, land, tmp_path):
    (tmp_path / "contracts/schemas").mkdir(parents=True)
    (tmp_path / "contracts/schemas/widgets.schema.json").write_text(json.dumps(WIDGETS_CONTRACT))
    folders = [f"{tmp_path}/{n}" for n in ("raw", "contracts", "clean", "state")]
    same, later, clash = DAY.format(1, "same.csv"), DAY.format(2, "later.csv"), DAY.format(3, "x.v1.csv")
    land({same: [HEADER, "1,a,,"], later: [HEADER, "1,a,,"], clash: [HEADER, "1,a,,"]})
    assert {tuple(r)[:2] for r in jobs.validate_new_files(spark, *folders).collect()} == {
        (same, "new"), (later, "new"), (clash, "new")}
    before = standing(folders[2])
    other = DAY.format(3, "x.v2.csv")
    land({later: ["a wrong header"], other: [HEADER, "1,a,,"]})
    with pytest.raises(FeedValidationError):
        jobs.validate_new_files(spark, *folders)
    # The refused version and the clash leave no output behind; the unchanged file's stays as it was.
    assert standing(folders[2]) == [p for p in before if "/01/" in p]
    assert jobs.validate_new_files(spark, *folders).count() == 0
    land({later: [HEADER, "1,a,,", "x,a,,"]})
    found = jobs.validate_new_files(spark, *folders, fail=False).collect()
    assert [tuple(r) for r in found] == [(later, "replaced", len(HEADER) + 13, "bad_rows", 2, 1, 1)]
    whole = jobs.validate_folders(spark, *folders[:2], f"{tmp_path}/other", fail=False).report
    assert {r["file_path"]: r["verdict"] for r in whole.collect()} == {
        same: "passed", later: "bad_rows", clash: "passed", other: "passed"}


def test_reloads_without_rows_leave_no_partition(spark, zone, land, tmp_path):
    odd, other = DAY.format(1, "a %b.csv"), DAY.format(2, "c.csv")
    uploads = land({odd: [HEADER, "1,a,,"], other: [HEADER, "1,a,,", "x,b,,"]})
    args = (spark, f"{tmp_path}/raw", zone.contract_docs, uploads, "widgets")
    names = lambda df: sorted(r["file_name"] for r in df.collect())
    assert names(FP.publish_clean_table(*args, f"{tmp_path}/clean")) == ["a %b.csv", "c.csv"]
    assert names(FP.publish_reject_table(*args, f"{tmp_path}/bad")) == ["c.csv"]
    land({odd: [HEADER, "x,a,,"], other: [HEADER, "1,a,,"]})
    assert names(FP.publish_clean_table(*args, f"{tmp_path}/clean")) == ["c.csv"]
    assert names(FP.publish_reject_table(*args, f"{tmp_path}/bad")) == ["a %b.csv"]
