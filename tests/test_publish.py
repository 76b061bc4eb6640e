"""Publishing: typed clean Parquet, CSV rejects, reconciliation, failure after publishing
and replacement on re-runs."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql.readwriter import DataFrameReader

from feedwarden.operators.contracts import load_contracts
from feedwarden.operators.publish import Destinations, FeedValidationError, ReconcileError, Run
from feedwarden.plans import jobs
from feedwarden.plans.files import export_named_csv
from feedwarden.sinks import files
from feedwarden.sinks.writers import ERROR_COLUMN, read_rejects
from feedwarden.sources.files import read_landed_lines
from feedwarden.streaming import landing as S

from tiny_zone import HEADER, W1, W2, WIDGETS_CONTRACT


def test_landing_zone_run_publishes_and_reconciles(spark, zone, raw_root, scratch):
    clean = f"{scratch}/clean"
    with pytest.raises(FeedValidationError) as failure:
        jobs.validate_landing_zone(spark, raw_root, clean, zone.contract_docs, zone.uploads)
    report = {r["upload_id"]: r for r in failure.value.report.collect()}
    # Only the current version of each path is run.
    assert set(report) == {2, 3, 4, 5, 6, 7}
    assert report[5]["verdict"] == "passed" and report[5]["published"]
    assert report[5]["clean_path"] == "src/widgets/2024/01/02/widgets_20240102.parquet"
    assert report[5]["reject_path"] is None
    assert report[6]["clean_path"] is None  # a header-only file writes no empty output
    assert report[2]["verdict"] == "bad_header" and not report[2]["published"]

    contract = load_contracts(zone.contract_docs)["widgets"]
    back = spark.read.parquet(f"{clean}/{report[5]['clean_path']}")
    assert back.columns == ["widget_id", "label", "price", "made_at"]
    assert sorted(r["widget_id"] for r in back.collect()) == [1, 2]
    assert dict(back.dtypes)["made_at"] == "timestamp"
    assert contract.width == 4


def test_rerun_replaces_output_and_removes_stale_rejects(spark, zone, tmp_path, scratch):
    clean = f"{scratch}/clean"
    listing_bad = zone.uploads.where("upload_id = 1").select("upload_id", "file_path",
                                                             "landed_at")
    raw1 = tmp_path / "raw1"
    (raw1 / os.path.dirname(W1)).mkdir(parents=True)
    rows1 = [r["line"] for r in zone.upload_lines.where("upload_id = 1")
             .orderBy("line_no").collect()]
    (raw1 / W1).write_bytes("".join(x + "\n" for x in rows1).encode())
    first = jobs.run_files(spark, str(raw1), clean, zone.contract_docs, listing_bad, fail=False)
    rec = first.reconciliation.collect()
    assert len(rec) == 1 and rec[0]["ok"]
    rep = first.report.first()
    rejects = read_rejects(spark, [f"{clean}/{rep['reject_path']}"],
                           ["widget_id", "label", "price", "made_at", ERROR_COLUMN])
    assert rejects.count() == 3
    assert sorted(r[ERROR_COLUMN] for r in rejects.collect())[0] == "price is not double|made_at is not datetime"

    # The corrected re-delivery has no rejects: its run removes the earlier ones.
    raw2 = tmp_path / "raw2"
    (raw2 / os.path.dirname(W1)).mkdir(parents=True)
    (raw2 / W1).write_bytes((HEADER + "\n1,a,1.0,\n").encode())
    second = jobs.run_files(spark, str(raw2), clean, zone.contract_docs,
                            zone.uploads.where("upload_id = 5").select(
                                "upload_id", "file_path", "landed_at"), fail=False)
    assert second.report.first()["verdict"] == "passed"
    assert not os.path.exists(f"{clean}/{rep['reject_path']}")
    assert spark.read.parquet(f"{clean}/{rep['clean_path']}").count() == 1


def test_outputs_of_all_feeds_are_read_back_in_one_scan_of_each_kind(spark, scratch, monkeypatch):
    feeds, at = ["bolts", "nuts", "widgets"], datetime(2024, 1, 3)
    docs = spark.createDataFrame([(f"schemas/{f}.schema.json", json.dumps(WIDGETS_CONTRACT | {"feed_name": f}), at) for f in feeds],
                                 "doc_path string, body string, modified_at timestamp")
    listing = spark.createDataFrame([(i, f"src/{f}/2024/01/02/{f}.csv", at) for i, f in enumerate(feeds)],
                                    "upload_id bigint, file_path string, landed_at timestamp")
    lines = spark.createDataFrame([(i, n, line) for i in range(3) for n, line in enumerate(
        [HEADER, *["1,a,1.0,"] * (i + 1), "x,a,1.0,"], 1)], "upload_id bigint, line_no bigint, line string")
    read = []
    for name in ("parquet", "csv"):
        monkeypatch.setattr(DataFrameReader, name, lambda self, path, plain=getattr(DataFrameReader, name): (
            read.append(path), plain(self, path))[1])
    result = Run(spark, docs, listing, lines, f"{scratch}/clean").run()
    assert len([p for p in read if ".incoming/" in p]) == 2
    assert sorted(map(tuple, result.reconciliation.select(
        "upload_id", "published_valid", "published_rejected", "ok").collect())) == [(i, i + 1, 1, True) for i in range(3)]


def test_colliding_deliveries_are_counted_but_written_nowhere(spark, zone, tmp_path, scratch):
    # Two made-up versions of one extract under names that share a clean destination.
    v1 = "src/widgets/2024/02/01/widgets_20240201.v1.csv"
    v2 = "src/widgets/2024/02/01/widgets_20240201.v2.csv"
    files = {v1: [HEADER, "1,a,1.0,2024-02-01 10:00:00", "x,b,2.0,"],
             v2: [HEADER, "1,a,1.0,2024-02-01 10:00:00"]}
    raw = tmp_path / "raw"
    for p, ls in files.items():
        (raw / os.path.dirname(p)).mkdir(parents=True, exist_ok=True)
        (raw / p).write_bytes("".join(x + "\n" for x in ls).encode())
    listing = spark.createDataFrame(
        [(21, v1, datetime(2024, 2, 2, 1)), (22, v2, datetime(2024, 2, 2, 2))],
        "upload_id bigint, file_path string, landed_at timestamp")
    clean = f"{scratch}/clean"
    result = jobs.run_files(spark, str(raw), clean, zone.contract_docs, listing, fail=False)
    report = {r["upload_id"]: r for r in result.report.collect()}
    assert (report[21]["data_rows"], report[21]["valid_rows"], report[21]["rejected_rows"]) \
        == (2, 1, 1)
    assert (report[22]["data_rows"], report[22]["valid_rows"]) == (1, 1)
    assert not report[21]["published"] and not report[22]["published"]
    assert report[21]["clean_path"] is None and report[21]["reject_path"] is None
    assert not os.path.exists(f"{clean}/src/widgets/2024/02/01")


LISTING = "upload_id bigint, file_path string, landed_at timestamp"
# Made-up extracts: two names that share a clean destination, each with a bad row.
CLASH = {31: ("src/widgets/2024/03/01/w.v1.csv", ["1,a,1.0,", "x,b,2.0,"]),
         32: ("src/widgets/2024/03/01/w.v2.csv", ["2,a,1.0,", "3,a,1.0,", "y,b,2.0,"])}


def outputs(root: str) -> dict[str, int]:
    """The published folders under a root, with their numbers of part files."""
    found = {}
    for folder, _, names in os.walk(root):
        if any(n.startswith("part-") for n in names):
            found[os.path.relpath(folder, root)] = len([n for n in names if not n.startswith((".", "_"))])
    return found


def numbered(spark, files: dict[int, list[str]]):
    rows = [(u, i + 1, line) for u, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "upload_id bigint, line_no bigint, line string")


def clash_zone(spark, zone, requests=()):
    from feedwarden.sources.tables import LandingZone
    from feedwarden.streaming.landing import REQUEST_SCHEMA
    uploads = spark.createDataFrame(
        [(u, path, datetime(2024, 3, 2, u - 30)) for u, (path, _) in CLASH.items()], LISTING)
    return LandingZone(zone.contract_docs, uploads, numbered(spark, {u: [HEADER, *x] for u, (_, x) in CLASH.items()}),
                       spark.createDataFrame(list(requests), REQUEST_SCHEMA))


def test_redelivery_without_rows_leaves_no_output(spark, zone, scratch):
    clean = f"{scratch}/clean"
    one = spark.createDataFrame([(1, W1, datetime(2024, 1, 3))], LISTING)
    for lines in ([HEADER, "1,a,1.0,", "x,b,2.0,"], [HEADER]):
        Run(spark, zone.contract_docs, one, numbered(spark, {1: lines}), clean).run()
        assert len(outputs(clean)) == (2 if len(lines) > 1 else 0)
    # What was replaced is kept beside the clean root, and nothing waits to be moved.
    assert len(outputs(f"{clean}.replaced")) == 2 and not outputs(f"{clean}.incoming")


def test_bad_header_changes_nothing(spark, zone, scratch):
    clean = f"{scratch}/clean"
    one = spark.createDataFrame([(1, W1, datetime(2024, 1, 3))], LISTING)
    for lines in ([HEADER, "1,a,1.0,"], ["other,header", "1,a"]):
        Run(spark, zone.contract_docs, one, numbered(spark, {1: lines}), clean).run()
        assert len(outputs(clean)) == 1


def test_count_mismatch_always_fails_and_publishes_nothing(spark, zone, scratch, monkeypatch):
    write = Run._write
    monkeypatch.setattr(Run, "_write", lambda self, rows, *a: write(self, rows.where("cells[0] != '2'"), *a))
    one = spark.createDataFrame([(1, W1, datetime(2024, 1, 3))], LISTING)
    run = Run(spark, zone.contract_docs, one, numbered(spark, {1: [HEADER, "1,a,1.0,", "2,b,1.0,"]}), f"{scratch}/clean")
    with pytest.raises(ReconcileError) as failure:
        run.run()
    row = failure.value.reconciliation.first()
    assert (row["expected_valid"], row["published_valid"], row["ok"]) == (2, 1, False)
    assert not outputs(f"{scratch}/clean")


def test_jobs_do_not_grow_with_deliveries(spark, zone, scratch):
    tracker = spark.sparkContext.statusTracker()
    jobs_run = []
    for n in (2, 12):
        group = f"run-{n}"
        spark.sparkContext.setJobGroup(group, group)
        listing = spark.createDataFrame(
            [(i, f"src/widgets/2024/04/01/w{i}.csv", datetime(2024, 4, 2)) for i in range(n)], LISTING)
        Run(spark, zone.contract_docs, listing, numbered(spark, {i: [HEADER, "1,a,1.0,", "x,b,2.0,"] for i in range(n)}),
            f"{scratch}/clean-{n}").run()
        assert len(outputs(f"{scratch}/clean-{n}")) == 2 * n
        jobs_run.append(len(tracker.getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run[1] <= jobs_run[0] + 2


def test_unknown_path_is_an_error(spark, zone, raw_root, scratch):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        jobs.validate_file(spark, raw_root, scratch, zone.contract_docs, zone.uploads, "src/widgets/nowhere.csv")


def test_failure_says_which_header_was_found(spark, zone, raw_root, scratch):
    with pytest.raises(FeedValidationError, match=r"expected \['widget id'.*found \['widget_id'"):
        jobs.validate_file(spark, raw_root, f"{scratch}/clean", zone.contract_docs, zone.uploads, W2)


def test_hidden_file_name_is_refused(spark, scratch):
    listing = spark.createDataFrame([(1, "src/widgets/2024/01/02/_x.csv", datetime(2024, 1, 3))], LISTING)
    with pytest.raises(ValueError, match="_x.csv"):
        read_landed_lines(spark, scratch, listing)


def test_stream_withdraws_outputs_that_collide_later(spark, zone, scratch):
    z = clash_zone(spark, zone)
    lines_for = lambda listing: z.upload_lines.join(listing.select("upload_id"), "upload_id", "left_semi")
    os.makedirs(f"{scratch}/reports")
    for upload, standing in ((31, 2), (32, 0)):
        z.uploads.where(f"upload_id = {upload}").coalesce(1).write.parquet(f"{scratch}/notices/wave={upload}")
        S.validate_arrivals(spark, S.notices(spark, f"{scratch}/notices/*"), z.contract_docs, lines_for,
                            f"{scratch}/clean", f"{scratch}/reports", f"{scratch}/progress").awaitTermination()
        assert len(outputs(f"{scratch}/clean")) == standing
    found = S.read_reports(spark, f"{scratch}/reports").collect()
    assert {(r["verdict"], r["clean_path"], r["reject_path"]) for r in found} == {("bad_rows", None, None)}


def test_named_export_replaces_only_its_own_file(spark, scratch):
    folder = f"{scratch}/export"
    os.makedirs(folder)
    with open(f"{folder}/other.txt", "w") as file:
        file.write("kept")
    for rows in ([(" padded ", 'a "b", c')] * 3, [(" padded ", 'a "b", c')]):
        back = export_named_csv(spark.createDataFrame(rows, "x string, y string"), folder, "report.csv")
        assert [tuple(r) for r in back.collect()] == rows
        assert sorted(os.listdir(folder)) == ["other.txt", "report.csv"]


def test_outputs_of_many_deliveries_are_put_in_place_by_tasks(spark, tmp_path, monkeypatch):
    outputs = Destinations(spark, str(tmp_path / "clean"))
    for folder in (f"{outputs.incoming}/clean/0/delivery=1", f"{outputs.root}/a/one.parquet", f"{outputs.root}/a/bad/one.bad"):
        os.makedirs(folder)
        with open(f"{folder}/part", "w") as f:
            f.write(folder)
    changes = spark.createDataFrame([("clean/0/delivery=1", "a/one.parquet"), (None, "a/bad/one.bad"), (None, "a/none.bad")],
                                    "source string, path string")
    monkeypatch.setattr(files, "move", None)
    for _ in range(2):  # The second time stands for a task that is run again.
        outputs.put_all(changes)
        with open(f"{outputs.root}/a/one.parquet/part") as f:
            assert f.read() == f"{outputs.incoming}/clean/0/delivery=1"
        assert os.listdir(f"{outputs.root}/a/bad") == []
        assert sorted(os.listdir(f"{outputs.replaced}/a")) == ["bad", "one.parquet"]


def test_many_small_deliveries_are_written_by_several_tasks(spark, zone, scratch):
    listing = spark.range(40).selectExpr(
        "id as upload_id", "concat('src/widgets/2024/01/02/w', id, '.csv') as file_path", "timestamp'2024-01-03' as landed_at")
    lines = zone.upload_lines.where("upload_id = 5").drop("upload_id").crossJoin(listing.select("upload_id"))
    result = Run(spark, zone.contract_docs, listing, lines, f"{scratch}/clean").run()
    assert {tuple(r) for r in result.reconciliation.select("published_valid", "ok").collect()} == {(2, True)}
    parts = [n for _, _, names in os.walk(f"{scratch}/clean") for n in names if n.startswith("part-")]
    assert len(parts) == 40 and len({n[:10] for n in parts}) > 1
