"""Ranking and top-k helpers.

Rankings are taken over aggregated rows (one per label, zone or pair), so an ordered window is bounded
by the number of groups. :func:`top_k_per_group` ranks raw rows: Spark keeps the first ``k`` rows of each
group in every task before it shuffles them, so no task ever sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: list[Column], name: str = "rnk", partition: list | None = None) -> DataFrame:
    """Add a 1, 2, 3... position by ``order`` (ties must already be broken by ``order``)."""
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rnk") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their position in ``name``.

    Rows that tie on every ordering column keep separate positions.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(name, position).where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
