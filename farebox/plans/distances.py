"""Trips whose reported distance can't be true, given where their zones lie.

Every zone lies within a circle around its centre. So a trip is at least as long as the gap between the
circles of its two zones. The table of positions has one row for each zone, and Spark broadcasts it by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL
from farebox.plans.trips import TripSource
from farebox.specs import BATCH

TAXI_SERVICES = ("green", "yellow")


def gaps(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """``trips`` with ``gap``, in miles: what lies between their zones at least. Null if a zone has no position.

    It is below 0 where the circles overlap, as for trips within one zone.
    """
    for end in ("pickup", "dropoff"):
        circle = F.struct("center_x", "center_y", "radius").alias(f"_{end}")
        trips = trips.join(positions.select(F.col("LocationID").alias(f"{end}_location_id"), circle), f"{end}_location_id", "left")
    across = [F.pow(F.col(f"_pickup.{c}") - F.col(f"_dropoff.{c}"), 2) for c in ("center_x", "center_y")]
    gap = F.sqrt(across[0] + across[1]) - F.col("_pickup.radius") - F.col("_dropoff.radius")
    return trips.withColumn("gap", gap).drop("_pickup", "_dropoff")


def impossible_distances(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """For each service, batch and vendor: trips, those checked, those too short, and the largest shortfall in miles."""
    different = F.col("pickup_location_id") != F.col("dropoff_location_id")
    shortfall = F.when(different & (F.col("distance") < F.col("gap")), F.col("gap") - F.col("distance"))
    checked = gaps(trips, positions).withColumn("shortfall", shortfall)
    return checked.groupBy("service", BATCH, "vendor_id").agg(
        F.count("*").alias("trips"), F.count("gap").alias("checked"), F.count("shortfall").alias("impossible"),
        F.max("shortfall").alias("max_shortfall"),
    )


def run_impossible_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    source = TripSource(spark, source_dir)
    trips = source.trips(TAXI_SERVICES, ["vendor_id", "pickup_location_id", "dropoff_location_id", "distance"])
    return impossible_distances(trips, source.positions())


IMPOSSIBLE_DISTANCES_SQL = CURATED_TRIPS_SQL + """, taxi AS (
  SELECT 'green' AS service, source_file, vendor_id, pickup_location_id, dropoff_location_id, distance FROM green_c
  UNION ALL SELECT 'yellow', source_file, vendor_id, pickup_location_id, dropoff_location_id, distance FROM yellow_c
), gaps AS (
  SELECT t.*, sqrt((p.center_x - d.center_x) ** 2 + (p.center_y - d.center_y) ** 2) - p.radius - d.radius AS gap
  FROM taxi t LEFT JOIN zone_positions p ON p.LocationID = pickup_location_id
  LEFT JOIN zone_positions d ON d.LocationID = dropoff_location_id
)
SELECT service, source_file, vendor_id, count(*) AS trips, count(gap) AS checked,
  count(*) FILTER (distance < gap AND pickup_location_id <> dropoff_location_id) AS impossible,
  max(gap - distance) FILTER (distance < gap AND pickup_location_id <> dropoff_location_id) AS max_shortfall
FROM gaps GROUP BY ALL
"""
