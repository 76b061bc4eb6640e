"""Ranking inside groups that may be very large.

A group (one feed's messages, one file's copies of a record) can hold a large share of
all rows. A window partitioned by the group alone would put all of it in one task, so
both helpers first split each group into buckets of bounded size, rank inside a bucket,
and then combine small per-bucket results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group that share a bucket; a window partition never exceeds this.
BUCKET_ROWS = 1 << 20


def rank_in_groups(df: DataFrame, keys: list[str], order_col: str,
                   out: str = "rank", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Adds the exact 1-based rank of each row in its group, ordered by ``order_col``.

    ``order_col`` must be a non-negative integer that is unique within a group (such as
    a line number within one file). The rank is the count of earlier rows per bucket,
    summed over earlier buckets, plus the row number inside the bucket.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_rows))
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    ranked = b.withColumn("_rn", F.row_number().over(inside))
    return (ranked.join(offsets.drop("_n"), [*keys, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("int"))
            .drop("_bucket", "_rn", "_offset"))


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int,
          bucket: Column, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total order).

    Phase one keeps the first ``k`` rows of each (group, bucket); phase two ranks the
    survivors, at most ``k`` per bucket, within the whole group.
    """
    first = (df.withColumn("_b", bucket)
             .withColumn("_r1", F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(*order)))
             .where(F.col("_r1") <= k).drop("_r1", "_b"))
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (first.withColumn(out, F.row_number().over(w2).cast("int"))
            .where(F.col(out) <= k))
