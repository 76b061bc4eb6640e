"""The landing-zone tables and how to load them.

``contract_docs`` holds the contract files as stored, ``uploads`` lists every landed
file, ``upload_lines`` holds each file's physical lines and ``run_requests`` is the
trigger log of validation runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedwarden.session import use_job_conf


@dataclass(frozen=True)
class LandingZone:
    contract_docs: DataFrame
    uploads: DataFrame
    upload_lines: DataFrame
    run_requests: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landing_zone(spark: SparkSession, folder: str) -> LandingZone:
    """Load the four landing-zone tables stored as Parquet under ``folder``."""
    use_job_conf(spark)
    return LandingZone(
        contract_docs=read_table(spark, folder, "contract_docs"),
        uploads=read_table(spark, folder, "uploads"),
        upload_lines=read_table(spark, folder, "upload_lines"),
        run_requests=read_table(spark, folder, "run_requests"),
    )
