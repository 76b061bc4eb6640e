"""Deliveries whose numbers pass every check but look unlike the rest of their feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.totals import running_totals
from feedwarden.plans.records import validation


def distances(values: DataFrame) -> DataFrame:
    """How far each upload's values lie from those of all other uploads, per column.

    ``values`` has ``feed``, ``column_name``, ``upload_id`` and ``number``, a row per value.
    ``distance`` is the Kolmogorov-Smirnov distance, the greatest difference between the two
    shares of values that are at most x: 0 for the same distribution, 1 for no overlap, and
    null without other uploads. That difference is greatest at one of the upload's own
    values or just before one, so only these are looked at.
    """
    column, upload = ["feed", "column_name"], ["feed", "column_name", "upload_id"]
    # Adding zero turns a negative zero into the plain one.
    own = values.withColumn("number", F.col("number") + F.lit(0.0)).groupBy(*upload, "number").agg(F.count("*").alias("n"))
    own = running_totals(own, upload, "number", F.col("n"), "own_to")
    every = own.groupBy(*column, "number").agg(F.sum("n").alias("all_n"))
    every = running_totals(every, column, "number", F.col("all_n"), "all_to")
    own_size = own.groupBy(*upload).agg(F.sum("n").alias("own_size"))
    all_size = own_size.groupBy(*column).agg(F.sum("own_size").alias("all_size"))
    sizes = own_size.join(all_size, column)

    others = F.col("all_size") - F.col("own_size")
    at = F.col("own_to") / F.col("own_size") - F.try_divide(F.col("all_to") - F.col("own_to"), others)
    own_before, all_before = F.col("own_to") - F.col("n"), F.col("all_to") - F.col("all_n")
    before = own_before / F.col("own_size") - F.try_divide(all_before - own_before, others)
    return (own.join(every, [*column, "number"]).join(sizes, upload).groupBy(*upload).agg(
        F.sum("n").alias("n_values"), F.max(F.greatest(F.abs(at), F.abs(before))).alias("distance")))


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each current delivery's distance from its feed's other files, per numeric column.

    Prices in another unit, for example, are near 1. Nulls and NaN are no values.
    """
    v = validation(spark, folder)
    valid = v.annotated().where("current and errors = ''").select("feed", "upload_id", "cells", "width")
    numbers = v.cells_long(valid).where("number is not null and not isnan(number)").select(
        "feed", F.col("out_name").alias("column_name"), "upload_id", "number")
    return distances(numbers).select("upload_id", "column_name", "n_values", "distance")
