"""Approximate answers from mergeable sketches: distinct counts, quantiles and heavy hitters.

Each sketch is a Spark aggregate with a partial (map-side) state that merges across tasks:
HyperLogLog++ for distinct pairs, the Greenwald-Khanna style summary of ``percentile_approx``
for quantiles. Heavy hitters need no sketch here: zone ids form a small bounded key space, so
exact grouped counts (combined on the map side) cost no more and carry no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans.reports import duration_minutes
from farebox.plans.trips import TripSource

QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group size


def approx_distinct_od_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row for each batch; 0 if none of its trips has both zones."""
    complete = F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    return trips.groupBy("service", "source_file").agg(
        F.approx_count_distinct(F.when(complete, F.struct("pickup_location_id", "dropoff_location_id")), rsd)
        .cast("double")
        .alias("pairs_estimate")
    )


def trip_duration_quantiles(trips: DataFrame) -> DataFrame:
    """One row for each service; null quantiles if no duration lies between 0 and 1440 minutes."""
    counted = trips.withColumn("_d", F.when(duration_minutes().between(0, 1440), duration_minutes()))
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = counted.groupBy("service").agg(F.count("_d").alias("counted"), q.alias("_q"))
    return out.select("service", "counted", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def median_fare_by_zone(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare", 0.5, QUANTILE_ACCURACY).alias("median_fare"),
    )


def frequent_pickup_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zone ids holding at least ``share`` of all trips, with their counts."""
    counts = trips.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips_estimate"))
    total = F.sum("trips_estimate").over(Window.partitionBy())  # over one row per zone id
    return (
        counts.withColumn("_n", total)
        .where(F.col("pickup_location_id").isNotNull() & (F.col("trips_estimate") >= F.col("_n") * share))
        .select("pickup_location_id", "trips_estimate")
    )


def run_approx_distinct_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = TripSource(spark, source_dir).trips(columns=["pickup_location_id", "dropoff_location_id"])
    return approx_distinct_od_pairs(trips)


def run_trip_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_duration_quantiles(TripSource(spark, source_dir).trips(columns=["pickup_time", "dropoff_time"]))


def run_median_fare_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = TripSource(spark, source_dir).trips(("green", "yellow"), ["pickup_location_id", "fare"])
    return median_fare_by_zone(trips)


def run_frequent_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_pickup_zones(TripSource(spark, source_dir).trips(columns=["pickup_location_id"]))
