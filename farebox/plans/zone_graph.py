"""Weighted PageRank of zones over the pickup-to-dropoff trip flow.

The trips are reduced once, by a grouped count, to weighted edges (one row per zone pair that
occurs, so at most N^2 rows for N zones, whatever the number of trips). The power iteration
then runs on Spark DataFrames: each step joins the current ranks to the edges, sums the
contributions per destination, and adds the teleport and dangling shares. Dangling mass is
routed through a virtual node, so one step is one plan with no scalar pulled to the driver.
Lineage is cut with ``checkpoint()`` (the session's reliable checkpoint folder) every few
steps, where the largest rank change is also checked to stop early.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.trips import TripSource
from farebox.session import shared_dir

DAMPING = 0.85
DANGLING = -1  # id of the virtual node that collects the rank of zones with no out-weight


def flow_edges(trips: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edge weights w(u, v): trips from u to v, both ids present and known zones."""
    ids = nodes.select(F.col("location_id").alias("_id"))
    known_u = ids.withColumnRenamed("_id", "u")
    known_v = ids.withColumnRenamed("_id", "v")
    pairs = trips.select(F.col("pickup_location_id").alias("u"), F.col("dropoff_location_id").alias("v"))
    pairs = pairs.join(known_u, "u", "left_semi").join(known_v, "v", "left_semi")
    return pairs.groupBy("u", "v").agg(F.count(F.lit(1)).cast("double").alias("w"))


def transition(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows (u, v, p): u passes share p of its rank to v; dangling u pass all of it to the virtual node."""
    out = edges.groupBy("u").agg(F.sum("w").alias("out_weight"))
    moves = edges.join(out, "u").select("u", "v", (F.col("w") / F.col("out_weight")).alias("p"))
    dangling = nodes.select(F.col("location_id").alias("u")).join(out, "u", "left_anti")
    return moves.unionByName(dangling.select("u", F.lit(DANGLING).cast("bigint").alias("v"), F.lit(1.0).alias("p")))


def _step(ranks: DataFrame, moves: DataFrame, everyone: DataFrame, n: int) -> DataFrame:
    """One power-iteration step over ranks ``(u, rank)``; returns the new ``(u, rank)``.

    Ranks and inflows have one row per zone of the fixed-size lookup, so both joins are
    small; the dangling mass is summed by a window over those N + 1 rows.
    """
    flow = moves.join(ranks, "u").groupBy("v").agg(F.expr("sum(p * rank) AS inflow"))
    full = everyone.join(flow, "v", "left")
    dangling = f"sum(CASE WHEN v = {DANGLING} THEN coalesce(inflow, 0D) ELSE 0D END) OVER ()"
    new_rank = f"{(1 - DAMPING) / n}D + {DAMPING}D * (coalesce(inflow, 0D) + {dangling} / {n}D)"
    return full.selectExpr("v AS u", f"{new_rank} AS rank").where(f"u != {DANGLING}")


def pagerank(
    trips: DataFrame,
    zones: DataFrame,
    tolerance: float = 1e-8,
    check_every: int = 10,
    max_steps: int | None = None,
) -> DataFrame:
    """Rank of every zone of the lookup; ranks sum to 1."""
    spark = trips.sparkSession
    shared_dir(spark)
    nodes = zones.select(F.col("LocationID").cast("bigint").alias("location_id")).distinct().checkpoint()
    n = nodes.count()
    moves = transition(flow_edges(trips, nodes), nodes).checkpoint()
    virtual = spark.createDataFrame([(DANGLING,)], "v bigint")
    everyone = nodes.select(F.col("location_id").alias("v")).unionByName(virtual).checkpoint()
    steps = max_steps or int(math.ceil(math.log(tolerance) / math.log(DAMPING))) + 1
    ranks = nodes.selectExpr("location_id AS u", f"{1.0 / n}D AS rank").checkpoint()
    done = 0
    while done < steps:
        previous = ranks
        for _ in range(min(check_every, steps - done)):
            ranks = _step(ranks, moves, everyone, n)
        done += check_every
        ranks = ranks.checkpoint()
        change = (
            ranks.join(previous.withColumnRenamed("rank", "old"), "u")
            .agg(F.expr("max(abs(rank - old) / old)"))
            .first()[0]
        )
        if change is not None and change < tolerance:
            break
    return ranks.selectExpr("u AS location_id", "rank")


def run_zone_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    trips = src.trips(columns=["pickup_location_id", "dropoff_location_id"])
    return pagerank(trips, src.zones())
