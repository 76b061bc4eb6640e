"""What would other contracts make of the delivered files?

``misfiled_deliveries`` tries refused files with the contracts of all feeds, and
``rehearse`` tries a feed's files with a changed contract. Neither publishes anything.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.contracts import contract_check, valid_contract_docs
from feedwarden.operators.records import first_records, record_texts, records
from feedwarden.operators.uploads import with_current, with_lineage
from feedwarden.operators.validation import Validation, errors_expr
from feedwarden.plans.records import record_key, validation
from feedwarden.session import stage
from feedwarden.sources.tables import LandingZone, landing_zone


def misfiled_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Refused current files whose header is exactly that of a contracted feed.

    One row per file and feed that fits, with how many of the file's records would pass and
    fail there. Such a file was most likely dropped into the wrong folder.
    """
    v = validation(spark, folder)
    refused = v.plan.where("current and status != 'checked' and n_records > 0")
    headers = v.contract_frame().select(F.col("feed").alias("fits_feed"), record_key(F.col("expected")).alias("header"))
    fits = stage(refused.withColumn("header", record_key(F.col("header_cells"))).join(headers, "header"), "fits")
    tried = v.annotated(fits.withColumn("feed", F.col("fits_feed")).withColumn("status", F.lit("checked")))
    valid = F.col("errors") == ""
    counts = tried.groupBy("upload_id", F.col("feed").alias("fits_feed")).agg(
        F.count_if(valid).alias("valid_rows"), F.count_if(~valid).alias("rejected_rows"))
    return fits.join(counts, ["upload_id", "fits_feed"], "left").na.fill(0, ["valid_rows", "rejected_rows"]).select(
        "upload_id", "fits_feed", "file_path", F.col("status").alias("verdict"), "valid_rows", "rejected_rows")


def rehearse(zone: LandingZone, feed: str, candidate: str) -> DataFrame:
    """Try the contract text ``candidate`` on every current delivery of ``feed``.

    Returns each one's verdict under the contract in force and under the candidate, and how
    many of its records only one of them accepts; these counts are null unless its header
    matches both. A candidate that is not a valid contract is an error.
    """
    path = f"schemas/{feed}.schema.json"
    docs = zone.uploads.sparkSession.createDataFrame([(path, candidate)], "doc_path string, body string")
    if problems := contract_check(docs).collect():
        raise ValueError("the candidate is not a valid contract: " + "; ".join(p["detail"] for p in problems))

    mine = _current_of(zone, feed)
    lines = zone.upload_lines.join(mine, "upload_id", "left_semi")
    heads = stage(first_records(record_texts(lines)), "headers")
    in_force = zone.contract_docs.where(F.col("doc_path") == path)
    out, rows = mine.select("upload_id"), records(lines).withColumn("feed", F.lit(feed))
    rows = rows.join(heads.select("upload_id", "header_line"), "upload_id").where("line_no > header_line")
    # Each record is read once and checked by both contracts.
    for name, contract in (("now", in_force), ("then", docs)):
        v = Validation(LandingZone(contract, mine, lines, None))
        out = out.join(v.plan_by(heads).select("upload_id", F.col("status").alias(name)), "upload_id")
        valid = errors_expr(v.contracts, F.col("cells")) == ""
        rows = rows.join(v.checks, "feed", "left").withColumn(f"valid_{name}", valid).drop(
            "width", "check_columns", "check_format")
    counts = rows.groupBy("upload_id").agg(
        F.count_if(~F.col("valid_now")).alias("bad_now"), F.count_if(~F.col("valid_then")).alias("bad_then"),
        F.count_if(F.expr("valid_now and not valid_then")).alias("rejected"),
        F.count_if(F.expr("valid_then and not valid_now")).alias("accepted"))

    def verdict(name: str) -> Column:
        return (F.when(F.col(name) != "checked", F.col(name)).when(F.col(f"bad_{name}") > 0, "bad_rows")
                .otherwise("passed").alias(f"verdict_{name}"))

    comparable = F.expr("now = 'checked' and then = 'checked'")
    return out.join(counts, "upload_id", "left").na.fill(0).select(
        "upload_id", verdict("now"), verdict("then"), F.when(comparable, F.col("rejected")).alias("newly_rejected"),
        F.when(comparable, F.col("accepted")).alias("newly_accepted"))


def _current_of(zone: LandingZone, feed: str) -> DataFrame:
    current = with_lineage(with_current(zone.uploads)).where((F.col("feed") == feed) & F.col("current"))
    return stage(current.select("upload_id", "file_path", "landed_at"), "rehearsed")


def revised(body: str, required: Collection[str], types: Mapping[str, str]) -> str:
    """A contract text with some columns made required and others given another type."""
    contract = json.loads(body)
    for column in contract["schema"]:
        if column["name"] in required:
            column["is_nullable"] = 0
        column["type"] = types.get(column["name"], column["type"])
    return json.dumps(contract)


def rehearse_contract(spark: SparkSession, folder: str, feed: str = "orders", required: Collection[str] = ("total",),
                      types: Mapping[str, str] = MappingProxyType({"cust_id": "str"})) -> DataFrame:
    """``rehearse`` with a feed's contract in force, some of its columns changed.

    Without a valid contract in force there is nothing to change, and every verdict is
    ``no_contract``.
    """
    zone = landing_zone(spark, folder)
    valid = valid_contract_docs(zone.contract_docs).where(F.col("feed") == feed)
    if valid.isEmpty():
        verdict, count = F.lit("no_contract"), F.lit(None).cast("bigint")
        return _current_of(zone, feed).select("upload_id", verdict.alias("verdict_now"), verdict.alias("verdict_then"),
                                              count.alias("newly_rejected"), count.alias("newly_accepted"))
    body = zone.contract_docs.where(F.col("doc_path") == f"schemas/{feed}.schema.json").first()["body"]
    return rehearse(zone, feed, revised(body, required, types))
