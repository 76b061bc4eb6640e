"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.staging import stage


def _with_smallest(links: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest of ``a`` and all its ``b``, to every link."""
    low = links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    return links.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it reaches, of every linked id but the
    smallest of each component.

    ``links`` has two columns, ``a`` and ``b``, in any order and with repeats. Each round
    hangs the neighbours of every id below the smallest one, first the larger and then the
    smaller ones, until nothing changes; the number of rounds grows with the logarithm of
    the number of ids. Rounds are written to the shared folder.
    """
    links = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = _with_smallest(links.distinct())
        links = stage(lower.select("a", F.col("low").alias("b")).unionByName(
            lower.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now
