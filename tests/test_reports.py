"""Operational reports, checked against independent SQL over the same record tables."""

import pytest

from farebox.plans import reports as r

from sql_comparison import check_against_sql

CASES = [
    (r.run_hourly_pickups, r.HOURLY_PICKUPS_SQL),
    (r.run_daily_trip_counts, r.DAILY_TRIP_COUNTS_SQL),
    (r.run_zone_hour_heatmap, r.ZONE_HOUR_HEATMAP_SQL),
    (r.run_peak_hour_by_weekday, r.PEAK_HOUR_BY_WEEKDAY_SQL),
    (r.run_pickup_zone_ranking, r.PICKUP_ZONE_RANKING_SQL),
    (r.run_top_od_pairs, r.TOP_OD_PAIRS_SQL),
    (r.run_busiest_zone_per_season, r.BUSIEST_ZONE_PER_SEASON_SQL),
    (r.run_airport_trips, r.AIRPORT_TRIPS_SQL),
    (r.run_monthly_service_summary, r.MONTHLY_SERVICE_SUMMARY_SQL),
    (r.run_borough_revenue, r.BOROUGH_REVENUE_SQL),
    (r.run_payment_type_share, r.PAYMENT_TYPE_SHARE_SQL),
    (r.run_tip_rate_by_zone, r.TIP_RATE_BY_ZONE_SQL),
    (r.run_fare_per_mile_by_hour, r.FARE_PER_MILE_BY_HOUR_SQL),
    (r.run_vendor_month_revenue, r.VENDOR_MONTH_REVENUE_SQL),
    (r.run_congestion_surcharge_revenue, r.CONGESTION_SURCHARGE_REVENUE_SQL),
    (r.run_passenger_distribution, r.PASSENGER_DISTRIBUTION_SQL),
    (r.run_trip_duration_stats, r.TRIP_DURATION_STATS_SQL),
    (r.run_base_activity, r.BASE_ACTIVITY_SQL),
    (r.run_shared_ride_share, r.SHARED_RIDE_SHARE_SQL),
    (r.run_affiliated_mismatch, r.AFFILIATED_MISMATCH_SQL),
    (r.run_longest_trips, r.LONGEST_TRIPS_SQL),
    (r.run_rolling_7day_trips, r.ROLLING_7DAY_TRIPS_SQL),
    (r.run_month_over_month_growth, r.MONTH_OVER_MONTH_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd, job, sql):
    check_against_sql(job(spark, odd), odd, sql)
