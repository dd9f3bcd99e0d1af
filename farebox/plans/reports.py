"""Operational reports over the curated trips: demand by time and place, money, fleet.

Every report is a grouped aggregate over the curated trips (repeats across batches kept), so
each runs as map-side partial aggregation followed by one shuffle of group keys. Joins to the
zone lookup are broadcast hash joins against a fixed-size dimension. Sums of money are taken in
whole cents. Per-group "best of" answers (peak hour per weekday, busiest zone per season) are
computed over the aggregated counts, never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.fields import money_sum
from farebox.operators.ranking import rank_rows, top_k_per_group
from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL
from farebox.plans.trips import TripSource

TAXI = ("green", "yellow")
ALL = ("fhv", "green", "yellow")


def _trips(spark, source_dir, columns, services=ALL) -> DataFrame:
    return TripSource(spark, source_dir).trips(services, columns)


def _zones(spark, source_dir) -> DataFrame:
    return TripSource(spark, source_dir).zones()


def base_key(text) -> F.Column:
    """A base licence number compared without surrounding spaces and case."""
    return F.upper(F.trim(text))


def count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ---- demand ----------------------------------------------------------------------------------


def hourly_pickups(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", F.hour("pickup_time").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def zone_hour_heatmap(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_location_id", F.hour("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def peak_hour_by_weekday(trips: DataFrame) -> DataFrame:
    """For each weekday label, the pickup hour with the most trips (smaller hour on a tie)."""
    counts = trips.groupBy(F.col("day_of_week").alias("day"), F.hour("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    best = counts.groupBy("day").agg(F.max(F.struct("trips", (-F.col("hour")).alias("neg_hour"))).alias("b"))
    return best.select("day", (-F.col("b.neg_hour")).cast("int").alias("hour"), F.col("b.trips").alias("trips"))


def pickup_zone_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    z = zones.select("LocationID", F.col("Zone").alias("zo"))
    joined = trips.join(z, trips["pickup_location_id"] == z["LocationID"], "inner")
    counts = joined.groupBy("zo").agg(F.count(F.lit(1)).alias("trips"))
    return rank_rows(counts, [F.desc("trips"), F.asc_nulls_last("zo")])


def top_od_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest (pickup, dropoff) id pairs; a top-k report, so the limit is the feature."""
    pairs = (
        trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = [F.desc("trips"), F.asc("pickup_location_id"), F.asc("dropoff_location_id")]
    return rank_rows(pairs.orderBy(*order).limit(k), order)


def busiest_zone_per_season(trips: DataFrame, zones: DataFrame) -> DataFrame:
    z = zones.select("LocationID", F.col("Zone").alias("zo"))
    joined = trips.join(z, trips["pickup_location_id"] == z["LocationID"], "inner")
    counts = joined.groupBy("season", "zo").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("season").orderBy(F.desc("trips"), F.asc_nulls_last("zo"))
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("season", "zo", "trips")


def airport_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from and to zones whose service_zone is exactly 'Airports', per service and batch."""
    airports = zones.where(F.col("service_zone") == "Airports").select("LocationID").distinct()
    from_ids = airports.select(F.col("LocationID").alias("_from"), F.lit(True).alias("_is_from"))
    to_ids = airports.select(F.col("LocationID").alias("_to"), F.lit(True).alias("_is_to"))
    flagged = trips.join(from_ids, trips["pickup_location_id"] == from_ids["_from"], "left").join(
        to_ids, trips["dropoff_location_id"] == to_ids["_to"], "left"
    )
    return flagged.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(F.col("_is_from")).alias("from_airport"),
        count_if(F.col("_is_to")).alias("to_airport"),
    )


# ---- money -----------------------------------------------------------------------------------


def monthly_service_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum(F.col("total_amount")).alias("revenue"),
        F.avg("fare").alias("avg_fare"),
        F.avg("distance").alias("avg_distance"),
    )


def borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    z = zones.select("LocationID", F.col("Borough").alias("borough"))
    joined = trips.join(z, trips["dropoff_location_id"] == z["LocationID"], "inner")
    return joined.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"), money_sum(F.col("total_amount")).alias("revenue")
    )


def zone_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between boroughs per batch month; trips with an unknown zone id drop out."""
    from farebox.functions.fields import batch_month, batch_year

    ends = [zones.select(F.col("LocationID").alias(f"{e}_location_id"), F.col("Borough").alias(f"{e}_borough")) for e in ("pickup", "dropoff")]
    joined = trips.join(ends[0], "pickup_location_id").join(ends[1], "dropoff_location_id")
    batch = F.col("source_file")
    return joined.groupBy(batch_year(batch).alias("year"), batch_month(batch).alias("month"), "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), money_sum(F.col("total_amount")).alias("revenue")
    )


def payment_type_share(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy("service", "source_file", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    batch = Window.partitionBy("service", "source_file")  # over aggregated rows only
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(batch))


def tip_rate_by_zone(trips: DataFrame) -> DataFrame:
    card = trips.where((F.col("payment_type") == 1) & F.col("tip").isNotNull() & F.col("fare").isNotNull())
    return card.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("card_trips"), (F.sum("tip") / F.sum("fare")).alias("tip_rate")
    )


def fare_per_mile_by_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.hour("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), (F.sum("fare") / F.sum("distance")).alias("fare_per_mile")
    )


def vendor_month_revenue(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", "source_file", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), money_sum(F.col("total_amount")).alias("revenue")
    )


def congestion_surcharge_revenue(trips: DataFrame) -> DataFrame:
    c = F.col("congestion_surcharge")
    return trips.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(c > 0).alias("charged"),
        count_if(c.isNull()).alias("missing"),
        money_sum(c).alias("surcharge"),
    )


def passenger_distribution(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", "passengers").agg(F.count(F.lit(1)).alias("trips"))


def duration_minutes(pickup: str = "pickup_time", dropoff: str = "dropoff_time") -> F.Column:
    """Dropoff minus pickup in minutes (seconds / 60), on wall-clock timestamps."""
    return F.timestamp_diff("SECOND", F.col(pickup), F.col(dropoff)) / F.lit(60.0)


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    d = duration_minutes()
    counted = d.between(0, 1440)
    return trips.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(counted).alias("counted"),
        F.avg(F.when(counted, d)).alias("mean_minutes"),
        F.min(F.when(counted, d)).alias("min_minutes"),
        F.max(F.when(counted, d)).alias("max_minutes"),
    )


# ---- for-hire fleet --------------------------------------------------------------------------


def base_activity(fhv: DataFrame) -> DataFrame:
    return fhv.groupBy(base_key(F.col("dispatching_base_num")).alias("base")).agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(F.col("sr_flag") == "1").alias("shared_trips"),
        F.countDistinct("source_file").cast("int").alias("active_months"),
    )


def shared_ride_share(fhv: DataFrame) -> DataFrame:
    out = fhv.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"), count_if(F.col("sr_flag") == "1").alias("shared")
    )
    return out.withColumn("share", F.col("shared") / F.col("trips"))


def affiliated_mismatch(fhv: DataFrame) -> DataFrame:
    base = base_key(F.col("dispatching_base_num"))
    aff = base_key(F.col("affiliated_base_num"))
    return fhv.groupBy(base.alias("base")).agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(F.col("affiliated_base_num").isNull()).alias("missing_affiliated"),
        count_if(F.col("affiliated_base_num").isNotNull() & (aff != base)).alias("other_affiliated"),
    )


def longest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """Per service, the k longest trips by distance; a top-k report, so the limit is the feature.

    Each service can hold a large share of all trips, so the top-k is salted: the best k rows
    of many sub-groups first, then the best k of those.
    """
    order = [
        F.desc("distance"),
        F.asc("pickup_time"),
        F.asc("dropoff_time"),
        F.asc("pickup_location_id"),
        F.asc("dropoff_location_id"),
    ]
    cols = ["service", "distance", "pickup_time", "dropoff_time", "pickup_location_id", "dropoff_location_id", "total_amount"]
    top = top_k_per_group(trips.select(*cols), ["service"], order, k)
    return top.select("service", "rnk", *cols[1:])


# ---- trends ----------------------------------------------------------------------------------


def rolling_7day_trips(trips: DataFrame) -> DataFrame:
    """Trips per 2019 day and the trailing seven-calendar-day total (window over daily rows)."""
    day = F.to_date("pickup_time")
    daily = (
        trips.where(F.year("pickup_time") == 2019)
        .groupBy("service", day.alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("service").orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def month_over_month_growth(trips: DataFrame) -> DataFrame:
    """One row for each batch, compared with the calendar month before it."""
    from farebox.functions.fields import batch_month, batch_year

    monthly = trips.groupBy("service", "source_file").agg(F.count(F.lit(1)).alias("trips"))
    month = batch_month(F.col("source_file"))
    monthly = monthly.select("service", month.alias("month"), "trips", (12 * batch_year(F.col("source_file")) + month).alias("_since_0"))
    w = Window.partitionBy("service").orderBy("_since_0")
    prev = F.when(F.lag("_since_0").over(w) == F.col("_since_0") - 1, F.lag("trips").over(w))
    out = monthly.withColumn("prev_trips", prev).drop("_since_0")
    return out.withColumn("growth", (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips"))


# ---- jobs over a directory of record tables ---------------------------------------------------

_TIME = ["pickup_time"]


def run_hourly_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_pickups(_trips(spark, source_dir, _TIME))


def run_daily_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_trip_counts(_trips(spark, source_dir, _TIME))


def run_zone_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return zone_hour_heatmap(_trips(spark, source_dir, ["pickup_location_id", "pickup_time"]))


def run_peak_hour_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_hour_by_weekday(_trips(spark, source_dir, ["day_of_week", "pickup_time"]))


def run_pickup_zone_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return pickup_zone_ranking(_trips(spark, source_dir, ["pickup_location_id"]), _zones(spark, source_dir))


def run_top_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_od_pairs(_trips(spark, source_dir, ["pickup_location_id", "dropoff_location_id"]))


def run_busiest_zone_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = _trips(spark, source_dir, ["season", "pickup_location_id"])
    return busiest_zone_per_season(trips, _zones(spark, source_dir))


def run_airport_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = _trips(spark, source_dir, ["pickup_location_id", "dropoff_location_id"])
    return airport_trips(trips, _zones(spark, source_dir))


def run_monthly_service_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = _trips(spark, source_dir, ["total_amount", "fare", "distance"])
    return monthly_service_summary(trips)


def run_borough_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = _trips(spark, source_dir, ["dropoff_location_id", "total_amount"], TAXI)
    return borough_revenue(trips, _zones(spark, source_dir))


def run_zone_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = _trips(spark, source_dir, ["pickup_location_id", "dropoff_location_id", "total_amount"])
    return zone_flow_matrix(trips, _zones(spark, source_dir))


def run_payment_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_type_share(_trips(spark, source_dir, ["payment_type"], TAXI))


def run_tip_rate_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return tip_rate_by_zone(_trips(spark, source_dir, ["pickup_location_id", "payment_type", "tip", "fare"], TAXI))


def run_fare_per_mile_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_per_mile_by_hour(_trips(spark, source_dir, ["pickup_time", "fare", "distance"], TAXI))


def run_vendor_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_month_revenue(_trips(spark, source_dir, ["vendor_id", "total_amount"], TAXI))


def run_congestion_surcharge_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return congestion_surcharge_revenue(_trips(spark, source_dir, ["congestion_surcharge"], TAXI))


def run_passenger_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_distribution(_trips(spark, source_dir, ["passengers"], TAXI))


def run_trip_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_duration_stats(_trips(spark, source_dir, ["pickup_time", "dropoff_time"]))


def _fhv(spark, source_dir) -> DataFrame:
    return TripSource(spark, source_dir).curated("fhv")


def run_base_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return base_activity(_fhv(spark, source_dir))


def run_shared_ride_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_ride_share(_fhv(spark, source_dir))


def run_affiliated_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return affiliated_mismatch(_fhv(spark, source_dir))


def run_longest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["distance", "pickup_time", "dropoff_time", "pickup_location_id", "dropoff_location_id", "total_amount"]
    return longest_trips(_trips(spark, source_dir, cols, TAXI))


def run_rolling_7day_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7day_trips(_trips(spark, source_dir, _TIME))


def run_month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_over_month_growth(_trips(spark, source_dir, []))


# ---- the same reports in SQL, as an independent check ----------------------------------------

_C = CURATED_TRIPS_SQL
_TAXI_C = "(SELECT 'green' AS service, * FROM green_c UNION ALL BY NAME SELECT 'yellow' AS service, * FROM yellow_c)"
_CENTS = "CAST(sum(CAST(round({x} * 100) AS BIGINT)) AS DOUBLE) / 100"

HOURLY_PICKUPS_SQL = _C + (
    "SELECT service, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips FROM all_c GROUP BY 1, 2"
)
DAILY_TRIP_COUNTS_SQL = _C + (
    "SELECT service, CAST(pickup_time AS DATE) AS pickup_date, count(*) AS trips FROM all_c GROUP BY 1, 2"
)
ZONE_HOUR_HEATMAP_SQL = _C + (
    "SELECT pickup_location_id, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips "
    "FROM all_c GROUP BY 1, 2"
)
PEAK_HOUR_BY_WEEKDAY_SQL = _C + (
    "SELECT day, hour, trips FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY trips DESC, "
    "hour) AS r FROM (SELECT day_of_week AS day, CAST(hour(pickup_time) AS INTEGER) AS hour, "
    "count(*) AS trips FROM all_c GROUP BY 1, 2)) WHERE r = 1"
)
PICKUP_ZONE_RANKING_SQL = _C + (
    "SELECT z.Zone AS zo, count(*) AS trips, CAST(row_number() OVER (ORDER BY count(*) DESC, "
    "z.Zone ASC NULLS LAST) AS INTEGER) AS rnk FROM all_c t JOIN taxi_zones z "
    "ON t.pickup_location_id = z.LocationID GROUP BY z.Zone"
)
TOP_OD_PAIRS_SQL = _C + (
    "SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, CAST(row_number() OVER "
    "(ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS rnk FROM all_c "
    "WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2 "
    "ORDER BY rnk LIMIT 20"
)
BUSIEST_ZONE_PER_SEASON_SQL = _C + (
    "SELECT season, zo, trips FROM (SELECT t.season, z.Zone AS zo, count(*) AS trips, row_number() OVER "
    "(PARTITION BY t.season ORDER BY count(*) DESC, z.Zone ASC NULLS LAST) AS r FROM all_c t "
    "JOIN taxi_zones z ON t.pickup_location_id = z.LocationID GROUP BY 1, 2) WHERE r = 1"
)
AIRPORT_TRIPS_SQL = _C + (
    "SELECT service, source_file, count(*) AS trips, "
    "count(*) FILTER (WHERE pickup_location_id IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports')) AS from_airport, "
    "count(*) FILTER (WHERE dropoff_location_id IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports')) AS to_airport "
    "FROM all_c GROUP BY 1, 2"
)
MONTHLY_SERVICE_SUMMARY_SQL = _C + (
    "SELECT 'fhv' AS service, source_file, count(*) AS trips, CAST(NULL AS DOUBLE) AS revenue, "
    "CAST(NULL AS DOUBLE) AS avg_fare, CAST(NULL AS DOUBLE) AS avg_distance FROM fhv_c GROUP BY 1, 2 "
    f"UNION ALL SELECT service, source_file, count(*), {_CENTS.format(x='total_amount')}, avg(fare), "
    f"avg(distance) FROM {_TAXI_C} GROUP BY 1, 2"
)
BOROUGH_REVENUE_SQL = _C + (
    f"SELECT z.Borough AS borough, count(*) AS trips, {_CENTS.format(x='t.total_amount')} AS revenue "
    f"FROM {_TAXI_C} t JOIN taxi_zones z ON t.dropoff_location_id = z.LocationID GROUP BY 1"
)
PAYMENT_TYPE_SHARE_SQL = _C + (
    "SELECT service, source_file, payment_type, count(*) AS trips, count(*) / sum(count(*)) OVER "
    f"(PARTITION BY service, source_file) AS share FROM {_TAXI_C} GROUP BY 1, 2, 3"
)
TIP_RATE_BY_ZONE_SQL = _C + (
    f"SELECT pickup_location_id, count(*) AS card_trips, sum(tip) / sum(fare) AS tip_rate FROM {_TAXI_C} "
    "WHERE payment_type = 1 AND tip IS NOT NULL AND fare IS NOT NULL GROUP BY 1"
)
FARE_PER_MILE_BY_HOUR_SQL = _C + (
    "SELECT CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips, sum(fare) / sum(distance) "
    f"AS fare_per_mile FROM {_TAXI_C} GROUP BY 1"
)
VENDOR_MONTH_REVENUE_SQL = _C + (
    f"SELECT service, source_file, vendor_id, count(*) AS trips, {_CENTS.format(x='total_amount')} AS revenue "
    f"FROM {_TAXI_C} GROUP BY 1, 2, 3"
)
CONGESTION_SURCHARGE_REVENUE_SQL = _C + (
    "SELECT service, source_file, count(*) AS trips, count(*) FILTER (WHERE congestion_surcharge > 0) "
    "AS charged, count(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing, "
    f"{_CENTS.format(x='congestion_surcharge')} AS surcharge FROM {_TAXI_C} GROUP BY 1, 2"
)
PASSENGER_DISTRIBUTION_SQL = _C + (
    f"SELECT service, passengers, count(*) AS trips FROM {_TAXI_C} GROUP BY 1, 2"
)
_DUR = "(epoch(dropoff_time) - epoch(pickup_time)) / 60.0"
TRIP_DURATION_STATS_SQL = _C + (
    f"SELECT service, source_file, count(*) AS trips, count(*) FILTER (WHERE {_DUR} BETWEEN 0 AND 1440) "
    f"AS counted, avg({_DUR}) FILTER (WHERE {_DUR} BETWEEN 0 AND 1440) AS mean_minutes, "
    f"min({_DUR}) FILTER (WHERE {_DUR} BETWEEN 0 AND 1440) AS min_minutes, "
    f"max({_DUR}) FILTER (WHERE {_DUR} BETWEEN 0 AND 1440) AS max_minutes FROM all_c GROUP BY 1, 2"
)
BASE_ACTIVITY_SQL = _C + (
    "SELECT upper(trim(dispatching_base_num)) AS base, count(*) AS trips, count(*) FILTER "
    "(WHERE sr_flag = '1') AS shared_trips, CAST(count(DISTINCT source_file) AS INTEGER) AS active_months "
    "FROM fhv_c GROUP BY 1"
)
SHARED_RIDE_SHARE_SQL = _C + (
    "SELECT source_file, count(*) AS trips, count(*) FILTER (WHERE sr_flag = '1') AS shared, "
    "(count(*) FILTER (WHERE sr_flag = '1')) / count(*) AS share FROM fhv_c GROUP BY 1"
)
AFFILIATED_MISMATCH_SQL = _C + (
    "SELECT upper(trim(dispatching_base_num)) AS base, count(*) AS trips, count(*) FILTER "
    "(WHERE affiliated_base_num IS NULL) AS missing_affiliated, count(*) FILTER (WHERE "
    "affiliated_base_num IS NOT NULL AND upper(trim(affiliated_base_num)) <> upper(trim(dispatching_base_num))) "
    "AS other_affiliated FROM fhv_c GROUP BY 1"
)
ROLLING_7DAY_TRIPS_SQL = _C + (
    "SELECT service, pickup_date, trips, sum(trips) OVER (PARTITION BY service ORDER BY pickup_date "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trips_7d FROM (SELECT service, "
    "CAST(pickup_time AS DATE) AS pickup_date, count(*) AS trips FROM all_c WHERE year(pickup_time) = 2019 "
    "GROUP BY 1, 2)"
)
MONTH_OVER_MONTH_GROWTH_SQL = _C + (
    "SELECT m.service, m.month, m.trips, p.trips AS prev_trips, (m.trips - p.trips) / p.trips AS growth "
    "FROM (SELECT service, CAST(regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})[.]', 2) AS INTEGER) AS month, "
    "count(*) AS trips FROM all_c GROUP BY 1, 2) m LEFT JOIN (SELECT service, "
    "CAST(regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})[.]', 2) AS INTEGER) AS month, count(*) AS trips "
    "FROM all_c GROUP BY 1, 2) p ON m.service = p.service AND p.month = m.month - 1"
)
LONGEST_TRIPS_SQL = _C + (
    "SELECT service, rnk, distance, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id, "
    "total_amount FROM (SELECT *, CAST(row_number() OVER (PARTITION BY service ORDER BY distance DESC, "
    "pickup_time, dropoff_time, pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST) AS INTEGER) "
    f"AS rnk FROM {_TAXI_C}) WHERE rnk <= 10"
)
