"""The least distance that empty cabs drive to be back where trips begin.

Trips take cabs from zone to zone. Counted per hour of the week, some zones end with a surplus of cabs and others
with a deficit. The cheapest moves between them solve a transport problem. Spark reduces the trips to one number for
each hour and zone first, so a task that solves an hour holds as many rows as there are zones, whatever the number of trips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.distances import TAXI_SERVICES
from farebox.plans.trips import TripSource
from farebox.session import run_dir

HOUR = ("service", "day_of_week", "hour_of_day")
#: Miles that a detour must save to count, well above the rounding of sums.
LEAST_SAVING = 1e-9


def zone_balances(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """For each hour and zone: the trips that begin there, and the surplus of trips that end there.

    Trips count if both of their zones have a position.
    """
    placed = positions.where("center_x IS NOT NULL AND center_y IS NOT NULL").selectExpr("LocationID AS zone", "center_x", "center_y")
    routes = trips.groupBy(*HOUR, "pickup_location_id", "dropoff_location_id").agg(F.count("*").alias("n"))
    for end in ("pickup_location_id", "dropoff_location_id"):
        routes = routes.join(placed.select(F.col("zone").alias(end)), end, "left_semi")
    ends = routes.selectExpr(*HOUR, "stack(2, pickup_location_id, n, -n, dropoff_location_id, 0L, n) AS (zone, trips, surplus)")
    return ends.groupBy(*HOUR, "zone").agg(F.sum("trips").alias("trips"), F.sum("surplus").alias("surplus")).join(placed, "zone")


def cheapest_moves(spare: np.ndarray, needed: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """How many cabs go from each zone with spare ones to each that needs some, at the least total distance.

    Each step finds the shortest ways from zones with spare cabs to all others, and sends cabs along all that lead
    to a need. A way may undo earlier moves. As all ways are shortest ones, no later change to the moves could save miles.
    """
    spare, needed, moves = spare.copy(), needed.copy(), np.zeros(miles.shape, np.int64)
    givers, takers = map(np.arange, miles.shape)
    while spare.any():
        left, reached = np.where(spare > 0, 0.0, np.inf), np.full(len(needed), np.inf)
        undone, sender = np.full(len(spare), -1), np.full(len(needed), -1)
        while True:
            there = left[:, None] + miles
            nearest = there.argmin(axis=0)
            closer = there[nearest, takers] < reached - LEAST_SAVING
            sender[closer], reached[closer] = nearest[closer], there[nearest, takers][closer]
            back = np.where(moves > 0, reached - miles, np.inf)
            nearest = back.argmin(axis=1)
            closer = back[givers, nearest] < left - LEAST_SAVING
            if not closer.any():
                break
            undone[closer], left[closer] = nearest[closer], back[givers, nearest][closer]
        for last in np.flatnonzero(needed):
            sent, taken_back = [(sender[last], last)], []
            while (taker := undone[sent[-1][0]]) >= 0:
                taken_back.append((sent[-1][0], taker))
                sent.append((sender[taker], taker))
            first = sent[-1][0]
            cabs = min(spare[first], needed[last], *(moves[m] for m in taken_back))
            for move in sent:
                moves[move] += cabs
            for move in taken_back:
                moves[move] -= cabs
            spare[first] -= cabs
            needed[last] -= cabs
    return moves


def _moves_of_hour(key: tuple, zones: pd.DataFrame) -> pd.DataFrame:
    zones = zones.sort_values("zone")
    givers, takers = zones[zones["surplus"] > 0], zones[zones["surplus"] < 0]
    across = [np.subtract.outer(givers[c].to_numpy(), takers[c].to_numpy()) for c in ("center_x", "center_y")]
    miles = np.hypot(*across)
    moves = cheapest_moves(givers["surplus"].to_numpy(), -takers["surplus"].to_numpy(), miles)
    a, b = np.nonzero(moves)
    found = {"from_zone": givers["zone"].to_numpy()[a], "to_zone": takers["zone"].to_numpy()[b], "cabs": moves[a, b], "miles": miles[a, b]}
    return pd.DataFrame(dict(zip(HOUR, key, strict=True)) | found, columns=[*HOUR, *found])


def empty_cab_moves(balances: DataFrame) -> DataFrame:
    """The cheapest moves of each hour: from_zone, to_zone, cabs, and the miles that each cab drives."""
    uneven = balances.where("surplus <> 0").select(*HOUR, "zone", "surplus", "center_x", "center_y")
    columns = ", ".join(f"{c} string" for c in HOUR)
    return uneven.groupBy(*HOUR).applyInPandas(_moves_of_hour, f"{columns}, from_zone long, to_zone long, cabs long, miles double")


def empty_cab_miles(trips: DataFrame, positions: DataFrame, folder: str) -> DataFrame:
    """For each service and hour of the week: trips, moves of empty cabs, and the least miles that these need.

    The moves themselves are written to ``folder``/moves, and what they follow from to ``folder``/balances.
    """
    spark = trips.sparkSession
    zone_balances(trips, positions).write.parquet(f"{folder}/balances")
    balances = spark.read.parquet(f"{folder}/balances")
    empty_cab_moves(balances).write.parquet(f"{folder}/moves")
    driven = spark.read.parquet(f"{folder}/moves").groupBy(*HOUR).agg(F.sum(F.col("cabs") * F.col("miles")).alias("miles"))
    hours = balances.groupBy(*HOUR).agg(F.sum("trips").alias("trips"), F.sum(F.greatest("surplus", F.lit(0))).alias("moves"))
    return hours.join(driven, list(HOUR), "left").select(*HOUR, "trips", "moves", F.coalesce("miles", F.lit(0.0)).alias("miles"))


def run_empty_cab_miles(spark: SparkSession, source_dir: str) -> DataFrame:
    source = TripSource(spark, source_dir)
    trips = source.trips(TAXI_SERVICES, ["pickup_location_id", "dropoff_location_id", "day_of_week", "hour_of_day"])
    return empty_cab_miles(trips, source.positions(), run_dir(spark, "empty-cabs"))
