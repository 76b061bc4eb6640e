"""A landing zone in storage: numbered lines, listings without contents and contract files."""

from __future__ import annotations

import json
from hashlib import sha256

import pytest

from feedwarden.sources import files as S
from tiny_zone import UPLOADS, W1, WIDGETS_CONTRACT

# Made-up deliveries: one of many lines, one with a name that needs escaping, one empty.
LONG, ODD, EMPTY = "s/f/2024/01/01/long.csv", "s/f/2024/01/01/a [b]+{c} 50%.csv", "s/g/2024/01/02/none.csv"


@pytest.fixture()
def delivered(tmp_path):
    texts = {LONG: "".join(f"line {i}\n" for i in range(1, 40_001)), ODD: "x\r\n\n y\n", EMPTY: ""}
    for path, text in texts.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    return str(tmp_path)


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame([(1, LONG), (2, ODD), (3, EMPTY)], "upload_id bigint, file_path string")


@pytest.fixture()
def split_size(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda size: spark.conf.set(key, size)
    spark.conf.set(key, before)


def test_lines_keep_their_numbers_when_files_are_split_anew(spark, delivered, listing, split_size):
    split_size("64k")
    lines = S.read_landed_lines(spark, delivered, listing)
    for size in ("64k", "10k", "128m"):
        split_size(size)
        got = {(r["upload_id"], r["line_no"]): r["line"] for r in lines.collect()}
        assert len(got) == 40_003 and all(got[1, i] == f"line {i}" for i in range(1, 40_001))
        assert [got[2, i] for i in (1, 2, 3)] == ["x\r", "", " y"]


@pytest.mark.parametrize("roots", [1, 3])
def test_long_listings_are_read_by_their_folders(spark, delivered, listing, roots, monkeypatch):
    monkeypatch.setattr(S, "MOST_ROOTS", roots)
    counts = S.read_landed_lines(spark, delivered, listing.where("upload_id != 1")).groupBy("upload_id").count()
    assert [tuple(r) for r in counts.collect()] == [(2, 3)]


def test_a_listed_file_that_is_not_there_is_an_error(spark, delivered, listing, monkeypatch):
    monkeypatch.setattr(S, "MOST_ROOTS", 1)
    gone = listing.unionByName(spark.createDataFrame([(4, "s/f/2024/01/01/gone.csv")], listing.schema))
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        S.read_landed_lines(spark, delivered, gone)


def test_listing_gives_sizes_without_contents(spark, delivered):
    found = S.list_uploads(spark, delivered)
    assert {r["file_path"]: r["size_bytes"] for r in found.collect()} == {LONG: 428_894, ODD: 7, EMPTY: 0}
    assert "content" not in found._jdf.queryExecution().executedPlan().toString()


def test_contract_files_are_read_whole(spark, tmp_path):
    body = json.dumps(WIDGETS_CONTRACT, indent=1)
    (tmp_path / "schemas").mkdir()
    (tmp_path / "schemas/widgets.schema.json").write_text(body)
    (tmp_path / "schemas/notes.txt").write_text("not a contract")
    rows = S.read_contract_docs(spark, str(tmp_path)).collect()
    assert [(r["doc_path"], r["body"]) for r in rows] == [("schemas/widgets.schema.json", body)]


def test_tiny_zone_files_give_the_lines_they_were_made_of(spark, raw_root):
    one = spark.createDataFrame([(5, W1)], "upload_id bigint, file_path string")
    rows = S.read_landed_lines(spark, raw_root, one).orderBy("line_no").collect()
    assert [r["line"] for r in rows] == next(lines for u, _, _, lines in UPLOADS if u == 5)


def test_lines_of_a_large_file_are_dealt_out(spark, tmp_path):
    # Made-up text that hardly compresses, in one file that Spark reads in one piece.
    texts = [sha256(str(i).encode()).hexdigest() for i in range(60_000)]
    (tmp_path / LONG).parent.mkdir(parents=True)
    (tmp_path / LONG).write_text("".join(f"{t}\n" for t in texts))
    lines = S.read_landed_lines(spark, str(tmp_path), spark.createDataFrame([(1, LONG)], "upload_id bigint, file_path string"))
    assert len([f for f in lines.inputFiles() if "/lines-" in f]) > 1
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == texts
