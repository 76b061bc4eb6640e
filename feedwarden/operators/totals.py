"""Running totals over groups that may be very large.

A window over a group puts all of its rows in one task. Here rows are dealt by ranges of
the group and its order instead, each range is summed up on its own, and one small row
per group and range carries the total on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.session import stage


def running_totals(rows: DataFrame, keys: list[str], order: str, amount: Column, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``amount`` over the rows of the same ``keys`` up to this one.

    ``order`` must be unique within a group. The ranges are stored once, so both steps see the
    same ones. No column may be called ``range_no``.
    """
    dealt = stage(rows.withColumn(out, amount).repartitionByRange(*keys, order)
                  .withColumn("range_no", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*keys).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(*keys, "range_no").agg(F.sum(out).alias("n")).select(
        *keys, "range_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    inside = Window.partitionBy(*keys, "range_no").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.withColumn(out, F.sum(out).over(inside)).join(carried, [*keys, "range_no"])
            .withColumn(out, F.col(out) + F.col("carried")).drop("carried", "range_no"))
