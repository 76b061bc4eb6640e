"""Parse modes built from the validation rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from feedwarden.operators import scans as S
from feedwarden.operators.contracts import fixed_contract
from feedwarden.plans import files as FP

CONTRACT = fixed_contract("t", "yyyy-MM-dd", [("a", "int", False), ("b", "str", False)])


def lines(spark, rows):
    return spark.createDataFrame(rows, "upload_id bigint, line_no bigint, line string")


def test_modes_keep_or_drop_malformed_records(spark):
    df = lines(spark, [(1, 1, "a,b"), (1, 2, "1,x"), (1, 3, "zz,y"), (1, 4, "3"),
                       (1, 5, "4,u,extra"), (2, 1, "a,b"), (2, 2, "5,v")])
    recs = S.data_records(df)
    perm = S.typed_read(recs, CONTRACT, "permissive").collect()
    drop = S.typed_read(recs, CONTRACT, "dropmalformed").collect()
    assert sorted((r["a"], r["b"]) for r in perm if r["a"] is not None) == [
        (1, "x"), (3, None), (4, "u"), (5, "v")]
    assert len(perm) == 5
    assert sorted(r["a"] for r in drop) == [1, 5]
    counts = {r["upload_id"]: (r["records"], r["dropmalformed_rows"], r["failfast_ok"])
              for r in S.mode_counts(recs, CONTRACT).collect()}
    assert counts == {1: (4, 1, False), 2: (1, 1, True)}


def test_failfast_raises_whatever_is_selected(spark):
    df = lines(spark, [(1, 1, "not,a header"), (1, 2, "1,x"), (1, 3, "bad,y")])
    typed = S.typed_read(S.data_records(df), CONTRACT, "failfast")
    for query in (lambda: typed.collect(), lambda: typed.count(),
                  lambda: typed.select("b").collect()):
        with pytest.raises((PySparkException, Py4JJavaError)):
            query()


def test_failfast_never_judges_the_header(spark):
    df = lines(spark, [(1, 1, "header,row,with,more,cells"), (1, 2, "1,x")])
    typed = S.typed_read(S.data_records(df), CONTRACT, "failfast")
    assert typed.where(F.col("a") == 1).count() == 1


def test_failfast_files_are_read_once_and_never_raise(spark, tmp_path, monkeypatch):
    """Made-up files: one is well-formed, one has a malformed record."""
    folder = tmp_path / "s/t/2024/01/01"
    folder.mkdir(parents=True)
    (folder / "good.csv").write_text("a,b,more\n1,x\n\n2,\n")
    (folder / "bad.csv").write_text("a,b\n3,y\nzz,y\n")
    uploads = spark.createDataFrame([(1, "s/t/2024/01/01/good.csv"), (2, "s/t/2024/01/01/bad.csv")],
                                    "upload_id bigint, file_path string").selectExpr("*", "timestamp'2024-01-02' as landed_at")
    reads, read = [], FP.read_landed_lines
    monkeypatch.setattr(FP, "read_landed_lines", lambda *a: reads.append(a) or read(*a))
    typed = FP.failfast_files(spark, str(tmp_path), uploads, CONTRACT)
    assert sorted(tuple(r) for r in typed.collect()) == [(1, "x"), (2, None)]
    assert typed.count() == 2 and typed.select("b").count() == 2
    assert len(reads) == 1
