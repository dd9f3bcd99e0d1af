"""The four questions asked of the curated trips, and the full rankings behind them.

* busiest season, period of the day and weekday: trips counted per label over all three
  services (repeats across batches kept), largest count first, ties to the smallest label;
* top revenue zone: green and yellow trips joined to the zone lookup on the dropoff id, total
  amount summed per zone name (exact text, ids sharing a name merge), largest first.

Each count is a partial aggregate per service that Spark combines on the map side, then one
small shuffle of at most (labels x tasks) rows. The zone lookup is a fixed-size dimension
(265 rows), so the join is a broadcast hash join that Catalyst picks from its file size;
money is summed in whole cents so results are exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.fields import money_sum
from farebox.operators.ranking import rank_rows
from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL
from farebox.plans.trips import TripSource

TAXI_SERVICES = ("green", "yellow")


def label_ranking(trips: DataFrame, label: str, name: str, total: str) -> DataFrame:
    """One row per label: ``name``, ``total`` (non-null values of the label) and ``rnk``."""
    counts = trips.groupBy(F.col(label).alias(name)).agg(F.count(label).alias(total))
    return rank_rows(counts, [F.desc(total), F.asc_nulls_last(name)])


def first_of(ranking: DataFrame, name: str, total: str) -> DataFrame:
    """The top row of a ranking: largest total, ties to the smallest name."""
    return ranking.orderBy(F.desc(total), F.asc_nulls_last(name)).limit(1).select(name, total)


def season_ranking(trips: DataFrame) -> DataFrame:
    return label_ranking(trips, "season", "a", "tot")


def period_ranking(trips: DataFrame) -> DataFrame:
    return label_ranking(trips, "pickup_timeofday", "period", "total")


def weekday_ranking(trips: DataFrame) -> DataFrame:
    return label_ranking(trips, "day_of_week", "day", "total")


def season_by_service(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", "season").agg(F.count(F.lit(1)).alias("trips"))


def zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Total amount per dropoff zone name, over trips whose dropoff id is in the lookup."""
    z = zones.select(F.col("LocationID"), F.col("Zone").alias("zo"))
    joined = trips.join(z, trips["dropoff_location_id"] == z["LocationID"], "inner")
    return joined.groupBy("zo").agg(money_sum(F.col("total_amount")).alias("total"))


def zone_revenue_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return rank_rows(zone_revenue(trips, zones), [F.desc_nulls_last("total"), F.asc_nulls_last("zo")])


def top_revenue_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        zone_revenue(trips, zones)
        .orderBy(F.desc_nulls_last("total"), F.asc_nulls_last("zo"))
        .limit(1)
        .select("zo", "total")
    )


def revenue_by_season(trips: DataFrame) -> DataFrame:
    return trips.groupBy("season").agg(
        money_sum(F.col("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("trips")
    )


# ---- jobs over a directory of record tables -------------------------------------------------


def _all(spark: SparkSession, source_dir: str, columns) -> DataFrame:
    return TripSource(spark, source_dir).trips(columns=columns)


def run_busiest_season(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = _all(spark, source_dir, ["season", "pickup_time"])
    counts = trips.groupBy(F.col("season").alias("a")).agg(F.count("pickup_time").alias("tot"))
    return first_of(counts, "a", "tot")


def run_busiest_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_of(period_ranking(_all(spark, source_dir, ["pickup_timeofday"])), "period", "total")


def run_busiest_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_of(weekday_ranking(_all(spark, source_dir, ["day_of_week"])), "day", "total")


def run_season_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_ranking(_all(spark, source_dir, ["season"]))


def run_period_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return period_ranking(_all(spark, source_dir, ["pickup_timeofday"]))


def run_weekday_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_ranking(_all(spark, source_dir, ["day_of_week"]))


def run_season_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_by_service(_all(spark, source_dir, ["season"]))


def _taxi(spark: SparkSession, source_dir: str, columns) -> tuple[DataFrame, DataFrame]:
    src = TripSource(spark, source_dir)
    return src.trips(TAXI_SERVICES, columns), src.zones()


def run_zone_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    trips, zones = _taxi(spark, source_dir, ["dropoff_location_id", "total_amount"])
    return zone_revenue_ranking(trips, zones)


def run_top_revenue_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    trips, zones = _taxi(spark, source_dir, ["dropoff_location_id", "total_amount"])
    return top_revenue_zone(trips, zones)


def run_revenue_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    trips, _ = _taxi(spark, source_dir, ["season", "total_amount"])
    return revenue_by_season(trips)


# ---- the same questions in SQL, as an independent check -------------------------------------

_RANK = "CAST(row_number() OVER (ORDER BY {t} DESC, {n} ASC NULLS LAST) AS INTEGER) AS rnk"

SEASON_RANKING_SQL = CURATED_TRIPS_SQL + (
    "SELECT season AS a, count(*) AS tot, " + _RANK.format(t="count(*)", n="season")
    + " FROM all_c GROUP BY season"
)
PERIOD_RANKING_SQL = CURATED_TRIPS_SQL + (
    "SELECT pickup_timeofday AS period, count(*) AS total, "
    + _RANK.format(t="count(*)", n="pickup_timeofday")
    + " FROM all_c GROUP BY pickup_timeofday"
)
WEEKDAY_RANKING_SQL = CURATED_TRIPS_SQL + (
    "SELECT day_of_week AS day, count(*) AS total, " + _RANK.format(t="count(*)", n="day_of_week")
    + " FROM all_c GROUP BY day_of_week"
)
BUSIEST_SEASON_SQL = CURATED_TRIPS_SQL + (
    "SELECT season AS a, count(pickup_time) AS tot FROM all_c GROUP BY season "
    "ORDER BY tot DESC, a ASC LIMIT 1"
)
BUSIEST_PERIOD_SQL = CURATED_TRIPS_SQL + (
    "SELECT pickup_timeofday AS period, count(pickup_timeofday) AS total FROM all_c "
    "GROUP BY pickup_timeofday ORDER BY total DESC, period ASC LIMIT 1"
)
BUSIEST_WEEKDAY_SQL = CURATED_TRIPS_SQL + (
    "SELECT day_of_week AS day, count(day_of_week) AS total FROM all_c "
    "GROUP BY day_of_week ORDER BY total DESC, day ASC LIMIT 1"
)
SEASON_BY_SERVICE_SQL = CURATED_TRIPS_SQL + (
    "SELECT service, season, count(*) AS trips FROM all_c GROUP BY service, season"
)
_ZONE_TOTALS = (
    "SELECT z.Zone AS zo, CAST(sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total "
    "FROM all_c t JOIN taxi_zones z ON t.dropoff_location_id = z.LocationID "
    "WHERE t.service IN ('green', 'yellow') GROUP BY z.Zone"
)
ZONE_REVENUE_RANKING_SQL = CURATED_TRIPS_SQL + (
    "SELECT zo, total, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, zo ASC NULLS LAST) "
    f"AS INTEGER) AS rnk FROM ({_ZONE_TOTALS})"
)
TOP_REVENUE_ZONE_SQL = CURATED_TRIPS_SQL + (
    f"SELECT zo, total FROM ({_ZONE_TOTALS}) ORDER BY total DESC NULLS LAST, zo ASC NULLS LAST LIMIT 1"
)
REVENUE_BY_SEASON_SQL = CURATED_TRIPS_SQL + (
    "SELECT season, CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue, "
    "count(*) AS trips FROM all_c WHERE service IN ('green', 'yellow') GROUP BY season"
)
