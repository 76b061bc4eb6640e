"""Columns of published feeds that share values, and by which feeds can thus be joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.cells import int_value
from feedwarden.plans.records import validation


def join_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every two int or every two text columns of different feeds that share a value.

    Gives each column's number of distinct values and how many both hold. Columns are not
    compared with each other. Each value is brought to the set of columns that hold it, and
    each such set is counted once, so the work grows with the values, not with pairs.
    """
    v = validation(spark, folder)
    valid = v.annotated().where("current and errors = ''").join(v.checks.select("feed", "check_columns"), "feed")
    wanted = F.filter("check_columns", lambda c: c["type"].isin("int", "str"))
    cell = lambda c: F.get("cells", c["position"])
    held = valid.select("feed", F.inline(F.transform(wanted, lambda c: F.struct(
        c["type"].alias("type"), c["out_name"].alias("column"),
        F.when(c["type"] == "int", int_value(cell(c)).cast("string")).otherwise(cell(c)).alias("value")))))
    holders = held.where("value is not null").groupBy("type", "value").agg(
        F.sort_array(F.collect_set(F.struct("feed", "column"))).alias("holders"))
    # There are as many sets as feeds overlap in different ways, however many values there are.
    sets = holders.groupBy("type", "holders").agg(F.count("*").alias("n"))
    totals = sets.select("type", F.explode("holders").alias("holder"), "n").groupBy("type", "holder").agg(
        F.sum("n").alias("n"))
    pairs = sets.select("type", "n", F.explode("holders").alias("left"), "holders").select(
        "type", "n", "left", F.explode("holders").alias("right")).where("left.feed < right.feed")
    shared = pairs.groupBy("type", "left", "right").agg(F.sum("n").alias("shared_values"))
    for side in ("left", "right"):
        shared = shared.join(totals.select("type", F.col("holder").alias(side), F.col("n").alias(f"{side}_values")),
                             ["type", side])
    return shared.select(
        F.col("left.feed").alias("left_feed"), F.col("left.column").alias("left_column"),
        F.col("right.feed").alias("right_feed"), F.col("right.column").alias("right_column"),
        "left_values", "right_values", "shared_values")
