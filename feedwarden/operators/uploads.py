"""Landed files: lineage from their paths, which version of a path is current, where
each would publish, and which deliveries would collide.

A path is ``<source>/<feed>/<yyyy>/<mm>/<dd>/<file>`` under the raw root. Among the
uploads of one path the latest landing (then the larger upload id) is current.
Everything here groups by path or destination with partial aggregation, so a path
landed many times never gathers its rows in one task before they are reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.paths import (clean_destination, path_date, path_parts,
                                        reject_destination, well_formed)

LINEAGE = ["source", "feed", "year", "month", "day", "file_name", "stem"]


def with_lineage(uploads: DataFrame) -> DataFrame:
    """Adds well_formed and the seven path parts (null when the path is malformed)."""
    parts = path_parts(F.col("file_path"))
    return uploads.select("*", well_formed(F.col("file_path")).alias("well_formed"),
                          *[parts[k].alias(k) for k in LINEAGE])


def path_lineage(uploads: DataFrame) -> DataFrame:
    return with_lineage(uploads).select("upload_id", "well_formed", *LINEAGE)


def current_ids(uploads: DataFrame) -> DataFrame:
    """One row per file_path with the upload id that is current for it."""
    return uploads.groupBy("file_path").agg(
        F.max_by("upload_id", F.struct("landed_at", "upload_id")).alias("current_id"))


def with_current(uploads: DataFrame) -> DataFrame:
    """Adds ``current``: true for the latest landing of each path."""
    cur = current_ids(uploads)
    return (uploads.join(cur, "file_path", "left")
            .withColumn("current", F.col("upload_id") == F.col("current_id"))
            .drop("current_id"))


def with_destinations(df: DataFrame) -> DataFrame:
    """Adds clean_path and reject_path, relative to the clean root (needs lineage)."""
    c = F.col
    return df.withColumn(
        "clean_path", F.when(c("well_formed"), clean_destination(
            c("source"), c("feed"), c("year"), c("month"), c("day"), c("stem")))
    ).withColumn(
        "reject_path", F.when(c("well_formed"), reject_destination(
            c("source"), c("feed"), c("year"), c("month"), c("day"), c("file_name"))))


def route_outputs(uploads: DataFrame) -> DataFrame:
    r = with_destinations(with_lineage(uploads)).where("well_formed")
    return r.select("upload_id", "clean_path", "reject_path")


def with_path_date(df: DataFrame) -> DataFrame:
    return df.withColumn("path_date", path_date(F.col("year"), F.col("month"), F.col("day")))


def collision_groups(uploads: DataFrame) -> DataFrame:
    """Clean destinations shared by two or more current, well-formed uploads."""
    cur = with_destinations(with_lineage(with_current(uploads))).where(
        "current AND well_formed")
    g = cur.groupBy("clean_path").agg(
        F.count("*").cast("int").alias("n"),
        F.sort_array(F.collect_list("upload_id")).alias("upload_ids"),
        F.sort_array(F.collect_list("file_name")).alias("file_names"))
    return g.where("n >= 2")


def destination_collisions(uploads: DataFrame) -> DataFrame:
    return collision_groups(uploads)


def colliding_uploads(uploads: DataFrame) -> DataFrame:
    """upload_id of every current upload whose clean destination is shared."""
    cur = with_destinations(with_lineage(with_current(uploads))).where(
        "current AND well_formed")
    shared = cur.groupBy("clean_path").count().where("count >= 2").select("clean_path")
    return cur.join(shared, "clean_path", "left_semi").select("upload_id")


def redelivered_paths(uploads: DataFrame) -> DataFrame:
    g = uploads.groupBy("file_path").agg(
        F.count("*").cast("int").alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max_by("upload_id", F.struct("landed_at", "upload_id")).alias("current_upload_id"),
        F.sort_array(F.collect_list("upload_id")).alias("all_ids"))
    return g.where("versions >= 2").select(
        "file_path", "versions", "first_landed", "last_landed", "current_upload_id",
        F.filter("all_ids", lambda i: i != F.col("current_upload_id")).alias("superseded_ids"))


def landing_lag(uploads: DataFrame) -> DataFrame:
    u = with_path_date(with_lineage(uploads)).where("well_formed")
    lag = F.datediff(F.to_date(F.col("landed_at")), F.col("path_date"))
    return u.select("upload_id", "path_date", "landed_at", lag.alias("lag_days"),
                    F.when(lag.isNotNull(), lag > 1).alias("late"))
