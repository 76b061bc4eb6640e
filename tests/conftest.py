"""Shared fixtures: one local Spark session and the tiny landing zone as tables and files."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from feedwarden.sources.tables import LandingZone
from tiny_zone import UPLOADS, zone_rows


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="feedwarden-tests-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch(spark, tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def zone(spark) -> LandingZone:
    docs, uploads, lines, requests = zone_rows()
    return LandingZone(
        contract_docs=spark.createDataFrame(
            docs, "doc_path string, body string, modified_at timestamp"),
        uploads=spark.createDataFrame(
            uploads, "upload_id bigint, file_path string, landed_at timestamp"),
        upload_lines=spark.createDataFrame(
            lines, "upload_id bigint, line_no bigint, line string"),
        run_requests=spark.createDataFrame(
            requests, "request_id bigint, requested_at timestamp, file_path string, "
                      "requested_by string"),
    )


@pytest.fixture(scope="session")
def zone_dir(spark, zone, tmp_path_factory) -> str:
    """The tiny landing zone written as Parquet tables, as the jobs read them."""
    folder = str(tmp_path_factory.mktemp("zone"))
    for name in ("contract_docs", "uploads", "upload_lines", "run_requests"):
        getattr(zone, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="session")
def raw_root(tmp_path_factory) -> str:
    """The current version of every tiny upload written as a file under a raw root."""
    root = tmp_path_factory.mktemp("raw")
    current = {}
    for u, p, t, ls in UPLOADS:
        if p not in current or current[p][0] < t:
            current[p] = (t, ls)
    for p, (_, ls) in current.items():
        target = root / p
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes("".join(line + "\n" for line in ls).encode("utf-8"))
    return str(root)
