"""Streaming jobs stopped and restarted from their checkpoints."""

from __future__ import annotations

from datetime import datetime

from feedwarden.streaming import landing as S

from tiny_zone import HEADER, zone_rows


def test_request_stream_emits_each_request_once_across_restarts(spark, tmp_path):
    _, _, _, requests = zone_rows()
    log, out, ckpt = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    ordered = sorted(requests, key=lambda r: r[1])
    # The second wave repeats a message of the first one.
    waves = [ordered[:3], ordered[3:] + [ordered[0]]]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, S.REQUEST_SCHEMA).coalesce(1).write.parquet(
            f"{log}/wave={i}")
        q = S.dedupe_request_stream(spark, S.request_log(spark, f"{log}/*"), out, ckpt)
        q.awaitTermination()
    got = sorted(r["request_id"] for r in spark.read.parquet(out).collect())
    assert got == [10, 11, 12, 13, 14]


def test_requests_that_arrive_late_are_emitted_once(spark, tmp_path):
    # Made-up requests: the second and third waves hold one from days before the first.
    log, out, ckpt = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    new, late, undated = ((i, at, f"{i}.csv", "x") for i, at in (
        (1, datetime(2024, 1, 9)), (2, datetime(2024, 1, 2)), (3, None)))
    for i, wave in enumerate([[new], [new, late, undated], [late, undated, new]]):
        spark.createDataFrame(wave, S.REQUEST_SCHEMA).coalesce(1).write.parquet(f"{log}/wave={i}")
        S.dedupe_request_stream(spark, S.request_log(spark, f"{log}/*", files_per_batch=1), out, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in S.read_requests(spark, out).collect()) == [new, late, undated]


def test_landing_stream_matches_batch_verdicts(spark, zone, tmp_path):
    notices = str(tmp_path / "notices")
    reports, ckpt = str(tmp_path / "reports"), str(tmp_path / "ckpt")
    snaps, tckpt = str(tmp_path / "snaps"), str(tmp_path / "tckpt")
    (tmp_path / "reports").mkdir()
    ups = sorted(zone_rows()[1], key=lambda r: r[2])

    def lines_for(listing):
        return zone.upload_lines.join(listing.select("upload_id"), "upload_id", "left_semi")

    for i, wave in enumerate([ups[:3], ups[3:]]):
        spark.createDataFrame(wave, S.NOTICE_SCHEMA).coalesce(1).write.parquet(
            f"{notices}/wave={i}")
        S.validate_arrivals(spark, S.notices(spark, f"{notices}/*"), zone.contract_docs,
                            lines_for, str(tmp_path / "clean"), reports, ckpt
                            ).awaitTermination()
        S.feed_day_totals(spark, reports, snaps, tckpt).awaitTermination()
    got = {r["upload_id"]: r["verdict"] for r in S.read_reports(spark, reports).collect()}
    assert got == {1: "bad_rows", 2: "bad_header", 3: "no_contract", 4: "bad_path",
                   5: "passed", 6: "passed", 7: "bad_header"}
    totals = {(r["feed"], str(r["day"])): (r["files"], r["data_rows"], r["rejected_rows"])
              for r in S.latest_totals(spark, snaps).collect()}
    assert totals == {("widgets", "2024-01-02"): (2, 10, 3),
                      ("widgets", "2024-01-04"): (1, 0, 0)}


def test_outputs_follow_the_latest_version_and_clashes(spark, zone, tmp_path):
    # Made-up deliveries, in the order of their notices: an old version comes late, a new one has a
    # bad header, and a second path claims the destination of the first.
    a, b, other = (f"src/widgets/2024/01/02/{n}" for n in ("a.csv", "b.csv", "b.txt"))
    good, bad = [HEADER, "1,x,1.0,"], ["nothing", "1"]
    waves = [[(2, a, 3, [*good, "2,y,2.0,"]), (3, b, 3, good), (9, "src", 1, good)], [(1, a, 2, good)],
             [(4, other, 4, good)], [(5, b, 5, good)], [(6, a, 6, bad)], [(7, a, 7, good)]]
    lines = spark.createDataFrame([(u, i, x) for w in waves for u, _, _, ls in w for i, x in enumerate(ls, 1)],
                                  "upload_id bigint, line_no bigint, line string")
    reports, seen = str(tmp_path / "reports"), []
    (tmp_path / "reports").mkdir()
    for i, wave in enumerate(waves):
        spark.createDataFrame([(u, p, datetime(2024, 1, d)) for u, p, d, _ in wave], S.NOTICE_SCHEMA).coalesce(
            1).write.parquet(f"{tmp_path}/notices/wave={i}")
        S.validate_arrivals(spark, S.notices(spark, f"{tmp_path}/notices/*"), zone.contract_docs,
                            lambda listing: lines.join(listing.select("upload_id"), "upload_id", "left_semi"),
                            str(tmp_path / "clean"), reports, str(tmp_path / "ckpt")).awaitTermination()
        seen.append({p.name: spark.read.parquet(str(p)).count() for p in (tmp_path / "clean").rglob("*.parquet")
                     if p.is_dir()})
    assert seen == [{"a.parquet": 2, "b.parquet": 1}, {"a.parquet": 2, "b.parquet": 1}, {"a.parquet": 2},
                    {"a.parquet": 2}, {}, {"a.parquet": 1}]
    assert S.read_reports(spark, reports).count() == 8


def test_streams_keep_their_state_in_few_parts(spark, tmp_path):
    reports, ckpt = str(tmp_path / "reports"), tmp_path / "ckpt"
    spark.createDataFrame([], S.REPORT_SCHEMA).coalesce(1).write.parquet(f"{reports}/batch=0")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "40")
    try:
        S.feed_day_totals(spark, reports, str(tmp_path / "totals"), str(ckpt)).awaitTermination()
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, before)
    assert len([d for d in (ckpt / "state" / "0").iterdir() if d.name.isdigit()]) == S.STATE_PARTS
