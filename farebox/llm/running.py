"""Running totals inside groups of any size.

Rows are dealt into small buckets in order. Buckets are summed first, so that a task only sees the
rows of one bucket, or one sum for each bucket of a group, however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a bucket on average.
BUCKET = 4096


def before(df: DataFrame, group: str, bucket: Column, order: list[Column], size: str | None, name: str) -> DataFrame:
    """``df`` with the total ``size`` (or number, if None) of the group's rows that come before each row.

    Rows are ordered by ``bucket``, then by ``order``, which must leave no ties between different
    sizes. ``group`` must not be null.
    """
    amount = F.col(size) if size else F.lit(1).cast("long")
    rows = df.withColumn("_bucket", bucket)
    sums = rows.groupBy(group, "_bucket").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return rows.join(starts, [group, "_bucket"]).withColumn(name, F.col("_start") + F.col("_inside")).drop("_bucket", "_start", "_inside")


def shuffled(rows: int, *keys: str) -> Column:
    """A bucket for :func:`before` that orders about ``rows`` rows by a hash of their keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(rows // BUCKET + 1))
