"""How busy the fleet is: trips under way at one moment, and trips that could have shared a car.

Both look at trips in order of time, but no task ever holds a whole service or route. Trips are first
counted by second, which Spark does before it shuffles them. A day has 86,400 seconds, however many trips
there are, and what one day passes on to the next is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL
from farebox.plans.trips import TripSource

#: Trips that last longer are taken for errors of the meter.
LONGEST_TRIP = "INTERVAL 24 HOURS"
#: Pickups on one route share a car if they are at most this many seconds apart.
SHARING_SECONDS = 300
UNKNOWN = "Unknown"


def _second_of_day(time: str) -> str:
    return f"(hour({time}) * 3600 + minute({time}) * 60 + second({time}))"


def fleet_in_use(trips: DataFrame, year: int = 2019) -> DataFrame:
    """service, day, peak_trips and peak_start: the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup until just before its dropoff. One that runs past midnight counts
    on both days.
    """
    lasting = trips.where(f"dropoff_time > pickup_time AND dropoff_time <= pickup_time + {LONGEST_TRIP}")
    days = "sequence(CAST(pickup_time AS DATE), CAST(dropoff_time - INTERVAL 1 SECOND AS DATE))"
    parts = lasting.select("service", "pickup_time", "dropoff_time", F.expr(f"explode({days})").alias("day")).where(F.year("day") == year)
    begins = f"IF(day = CAST(pickup_time AS DATE), {_second_of_day('pickup_time')}, 0)"
    ends = f"IF(day = CAST(dropoff_time AS DATE), {_second_of_day('dropoff_time')}, NULL)"
    events = parts.selectExpr("service", "day", f"stack(2, {begins}, 1, {ends}, -1) AS (second, change)").where("second IS NOT NULL")
    changes = events.groupBy("service", "day", "second").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("service", "day").orderBy("second"))
    first_peak = F.max(F.struct("trips", (-F.col("second")).alias("before")))
    peaks = changes.select("service", "day", "second", so_far.alias("trips")).groupBy("service", "day").agg(first_peak.alias("peak"))
    start = F.expr("timestampadd(SECOND, -peak.before, CAST(day AS TIMESTAMP_NTZ))")
    return peaks.select("service", "day", F.col("peak.trips").alias("peak_trips"), start.alias("peak_start"))


def shareable_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """service, pickup_location_id, trips, and pairs: how many pairs of them could have shared a car.

    Pickups of a route (service, pickup and dropoff zone) form chains, in which each is close to the next
    one. Pairing neighbours from the start of a chain leaves at most one trip over, so no other choice
    makes more pairs. Chains are found day by day and then joined across midnight.
    """
    known = zones.where(F.col("Borough") != UNKNOWN).select("LocationID")
    route = ["service", "pickup_location_id", "dropoff_location_id"]
    counts = trips.groupBy(*route, "pickup_time").agg(F.count("*").alias("trips"))
    for end in route[1:]:
        counts = counts.join(known.withColumnRenamed("LocationID", end), end, "left_semi")

    def chains(parts: DataFrame, within: list[str]) -> DataFrame:
        """Neighbouring parts (first and last pickup, trips) joined where they are close."""
        in_order = Window.partitionBy(*within).orderBy("first")
        gap = F.expr("timestampdiff(SECOND, before, first)")
        marked = parts.withColumn("before", F.lag("last").over(in_order)).withColumn("starts", F.when(gap <= SHARING_SECONDS, 0).otherwise(1))
        numbered = marked.withColumn("chain", F.sum("starts").over(in_order))
        totals = F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")
        return numbered.groupBy(*within, "chain").agg(*totals).drop("chain")

    moments = counts.select(*route, F.col("pickup_time").cast("date").alias("day"), F.col("pickup_time").alias("first"), F.col("pickup_time").alias("last"), "trips")
    whole = chains(chains(moments, [*route, "day"]).drop("day"), route)
    pairs = F.sum(F.floor(F.col("trips") / 2)).alias("pairs")
    return whole.groupBy("service", "pickup_location_id").agg(F.sum("trips").alias("trips"), pairs)


def run_fleet_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet_in_use(TripSource(spark, source_dir).distinct_trips(["pickup_time", "dropoff_time"]))


def run_shareable_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    source = TripSource(spark, source_dir)
    trips = source.distinct_trips(["pickup_time", "pickup_location_id", "dropoff_location_id"])
    return shareable_trips(trips, source.zones())


_COLUMNS = "pickup_time, dropoff_time, pickup_location_id, dropoff_location_id"
DISTINCT_TRIPS_SQL = CURATED_TRIPS_SQL + ", distinct_trips AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS service, {_COLUMNS} FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM {s}_c)" for s in ("fhv", "green", "yellow")
) + ")\n"

FLEET_IN_USE_SQL = DISTINCT_TRIPS_SQL + """, lasting AS (
  SELECT * FROM distinct_trips WHERE dropoff_time > pickup_time AND dropoff_time <= pickup_time + INTERVAL 24 HOUR
), moments AS (
  SELECT DISTINCT service, pickup_time AS t FROM lasting
  UNION SELECT service, date_trunc('day', dropoff_time) FROM lasting
  WHERE date_trunc('day', dropoff_time) > pickup_time AND date_trunc('day', dropoff_time) < dropoff_time
), under_way AS (
  SELECT m.service, m.t, count(*) AS trips FROM moments m
  JOIN lasting l ON l.service = m.service AND l.pickup_time <= m.t AND m.t < l.dropoff_time GROUP BY ALL
)
SELECT service, CAST(t AS DATE) AS day, max(trips) AS peak_trips, arg_max(t, (trips, -epoch(t))) AS peak_start
FROM under_way WHERE year(t) = 2019 GROUP BY ALL
"""

SHAREABLE_TRIPS_SQL = DISTINCT_TRIPS_SQL + """, known AS (
  SELECT * FROM distinct_trips WHERE pickup_location_id IN (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown')
  AND dropoff_location_id IN (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown')
), marked AS (
  SELECT *, coalesce(epoch(pickup_time) - epoch(lag(pickup_time) OVER route) > 300, true) AS starts FROM known
  WINDOW route AS (PARTITION BY service, pickup_location_id, dropoff_location_id ORDER BY pickup_time)
), chains AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (
    PARTITION BY service, pickup_location_id, dropoff_location_id ORDER BY pickup_time ROWS UNBOUNDED PRECEDING) AS chain
  FROM marked
), sizes AS (
  SELECT service, pickup_location_id, dropoff_location_id, chain, count(*) AS n FROM chains GROUP BY ALL
)
SELECT service, pickup_location_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS pairs
FROM sizes GROUP BY ALL
"""
