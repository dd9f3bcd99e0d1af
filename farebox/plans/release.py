"""Trips prepared for open publication, with as much detail as stays anonymous.

Trips are counted by hour and zones first. Groups that are too small are counted again with boroughs, then
by day; what is still too small is withheld. Each level adds up the counts of groups that earlier levels
withheld, so the trips themselves are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time_features import hour_start
from farebox.plans.fleet import DISTINCT_TRIPS_SQL
from farebox.plans.trips import TripSource, union_all

#: Trips that a published group has at least.
SMALLEST_GROUP = 5
GROUP = ["service", "period_start", "pickup_area", "dropoff_area"]


def public_trip_release(trips: DataFrame, zones: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """service, level, period_start, pickup_area, dropoff_area and trips of every published group.

    Levels are zone, borough and day; the rest of each service is one row of level withheld. Missing places
    form groups of their own.
    """

    def counted(groups: DataFrame) -> DataFrame:
        return groups.groupBy(*GROUP).agg(F.sum("trips").cast("long").alias("trips"))

    def borough(area: str) -> DataFrame:
        return zones.select(F.col("LocationID").cast("string").alias(area), F.col("Borough").alias(f"{area}_borough"))

    places = [F.col(c).cast("string").alias(a) for c, a in (("pickup_location_id", GROUP[2]), ("dropoff_location_id", GROUP[3]))]
    by_zone = counted(trips.select("service", hour_start("pickup_time").alias("period_start"), *places, F.lit(1).alias("trips")))
    small = by_zone.where(F.col("trips") < smallest)
    for area in GROUP[2:]:
        small = small.join(borough(area), area, "left").withColumn(area, F.col(f"{area}_borough"))
    by_borough = counted(small)
    day = F.col("period_start").cast("date").cast("timestamp_ntz")
    by_day = counted(by_borough.where(F.col("trips") < smallest).withColumn("period_start", day))
    rest = by_day.where(F.col("trips") < smallest).groupBy("service").agg(F.sum("trips").alias("trips"))
    levels = {"zone": by_zone, "borough": by_borough, "day": by_day}
    published = [groups.where(F.col("trips") >= smallest).withColumn("level", F.lit(name)) for name, groups in levels.items()]
    nowhere = {c: F.lit(None).cast(t) for c, t in zip(GROUP[1:], ("timestamp_ntz", "string", "string"))}
    withheld = rest.withColumns(nowhere | {"level": F.lit("withheld")})
    return union_all([*published, withheld]).select("service", "level", *GROUP[1:], "trips")


def run_public_trip_release(spark: SparkSession, source_dir: str) -> DataFrame:
    source = TripSource(spark, source_dir)
    trips = source.distinct_trips(["pickup_time", "pickup_location_id", "dropoff_location_id"])
    return public_trip_release(trips, source.zones())


PUBLIC_TRIP_RELEASE_SQL = DISTINCT_TRIPS_SQL + """, placed AS (
  SELECT service, date_trunc('hour', pickup_time) AS hour, CAST(date_trunc('day', pickup_time) AS TIMESTAMP) AS day,
    CAST(pickup_location_id AS VARCHAR) AS pickup_zone, CAST(dropoff_location_id AS VARCHAR) AS dropoff_zone,
    p.Borough AS pickup_borough, d.Borough AS dropoff_borough
  FROM distinct_trips t LEFT JOIN taxi_zones p ON pickup_location_id = p.LocationID
  LEFT JOIN taxi_zones d ON dropoff_location_id = d.LocationID
), zones AS (
  SELECT *, count(*) OVER (PARTITION BY service, hour, pickup_zone, dropoff_zone) AS n FROM placed
), boroughs AS (
  SELECT * REPLACE (count(*) OVER (PARTITION BY service, hour, pickup_borough, dropoff_borough) AS n) FROM zones WHERE n < 5
), days AS (
  SELECT * REPLACE (count(*) OVER (PARTITION BY service, day, pickup_borough, dropoff_borough) AS n) FROM boroughs WHERE n < 5
)
SELECT service, 'zone' AS level, hour AS period_start, pickup_zone AS pickup_area, dropoff_zone AS dropoff_area, count(*) AS trips
FROM zones WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT service, 'borough', hour, pickup_borough, dropoff_borough, count(*) FROM boroughs WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT service, 'day', day, pickup_borough, dropoff_borough, count(*) FROM days WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT service, 'withheld', NULL, NULL, NULL, count(*) FROM days WHERE n < 5 GROUP BY ALL
"""
