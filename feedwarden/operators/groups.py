"""Groups of members that share a tie, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.session import stage


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``first_member``, the smallest member that it is linked with, itself included.

    ``links`` has ``member`` and ``tie``, and members with the same tie belong together; a null
    tie links nothing. In each round a member, and the one it points at, move on to the
    smallest one that any of its ties leads to, and then to where that one points. So a chain
    shortens by about half in each round. Groupings are combined before they are shuffled, and
    joins are of many rows with one, which Spark splits where very many members share a tie.
    Rounds are written to the shared folder.
    """
    links = stage(links.distinct(), "links")
    ties = links.where("tie is not null")
    now = stage(links.select("member", F.col("member").alias("first_member")).distinct(), "groups")
    while True:
        placed = ties.join(now, "member")
        lowest = placed.groupBy("tie").agg(F.min("first_member").alias("low"))
        offers = placed.join(lowest, "tie").where("low < first_member")
        moved = offers.select("member", "low").union(offers.select("first_member", "low"))
        moved = stage(moved.groupBy("member").agg(F.min("low").alias("low")), "moved")
        if moved.isEmpty():
            return now
        hung = stage(now.join(moved, "member", "left").select(
            "member", F.least("first_member", "low").alias("first_member")), "hung")
        onward = hung.select(F.col("member").alias("first_member"), F.col("first_member").alias("next"))
        now = stage(hung.join(onward, "first_member").select("member", F.col("next").alias("first_member")), "groups")
