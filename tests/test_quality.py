"""Data-quality reports and load jobs, checked against independent SQL over the odd tables."""

import pytest

from farebox.plans import loads, quality

from sql_comparison import check_against_sql

CASES = [
    (quality.run_list_batches, quality.LIST_BATCHES_SQL),
    (quality.run_conform_check, quality.CONFORM_CHECK_SQL),
    (quality.run_preview_batch_rows, quality.PREVIEW_BATCH_ROWS_SQL),
    (quality.run_missing_value_profile, quality.MISSING_VALUE_PROFILE_SQL),
    (quality.run_repeated_lines, quality.REPEATED_LINES_SQL),
    (quality.run_batch_rate_code_mode, quality.BATCH_RATE_CODE_MODE_SQL),
    (quality.run_imputed_rate_codes, quality.IMPUTED_RATE_CODES_SQL),
    (quality.run_complete_trips, quality.COMPLETE_TRIPS_SQL),
    (quality.run_unmatched_dropoffs, quality.UNMATCHED_DROPOFFS_SQL),
    (quality.run_late_records_report, quality.LATE_RECORDS_REPORT_SQL),
    (quality.run_cross_batch_repeats, quality.CROSS_BATCH_REPEATS_SQL),
    (quality.run_negative_duration_trips, quality.NEGATIVE_DURATION_TRIPS_SQL),
    (quality.run_window_crossing_trips, quality.WINDOW_CROSSING_TRIPS_SQL),
    (quality.run_all_trips, quality.ALL_TRIPS_SQL),
    (quality.run_trip_time_features, quality.TRIP_TIME_FEATURES_SQL),
    (loads.run_cleaning_audit, quality.CLEANING_AUDIT_SQL),
    (loads.run_invalid_trip_quarantine, quality.INVALID_TRIP_QUARANTINE_SQL),
    (loads.run_land_trip_files, loads.LAND_TRIP_FILES_SQL),
    (loads.run_curate_fhv, loads.CURATE_FHV_SQL),
    (loads.run_curate_green, loads.CURATE_GREEN_SQL),
    (loads.run_curate_yellow, loads.CURATE_YELLOW_SQL),
    (loads.run_load_zones, loads.LOAD_ZONES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    check_against_sql(job(spark, odd), odd, sql)


def test_conform_check_passes_clean_tables(spark, sf001):
    rows = quality.run_conform_check(spark, sf001).collect()
    assert len(rows) == 36
    assert all(r.passed and r.bad_lines == 0 for r in rows)


def test_preview_is_first_five_by_text(spark, odd):
    from sql_comparison import duck

    got = {(r.service, r.source_file, r.position): (r.pickup, r.dropoff, r.pickup_location, r.dropoff_location)
           for r in quality.run_preview_batch_rows(spark, odd).collect()}
    _, rows = duck(odd, """
        SELECT 'yellow', source_file, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
        FROM yellow_trip_records
        ORDER BY source_file, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
                 PULocationID NULLS FIRST, DOLocationID NULLS FIRST""")
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[1], []).append(r[2:])
    for batch, lines in by_batch.items():
        for i, line in enumerate(lines[:5], start=1):
            assert got[("yellow", batch, i)] == tuple(line)
    assert sum(1 for k in got if k[0] == "yellow") == sum(min(5, len(v)) for v in by_batch.values())


def test_load_jobs_match_sql(spark, odd):
    from farebox.streaming import jobs

    for job, sql in (
        (loads.run_load_services, loads.LOAD_SERVICES_SQL),
        (loads.run_replace_batches, loads.REPLACE_BATCHES_SQL),
        (loads.run_table_stats, loads.TABLE_STATS_SQL),
        (jobs.run_stream_land_new_files, jobs.STREAM_LAND_NEW_FILES_SQL),
        (jobs.run_stream_curate_yellow, jobs.STREAM_CURATE_YELLOW_SQL),
        (jobs.run_stream_hourly_pickups, jobs.STREAM_HOURLY_PICKUPS_SQL),
        (jobs.run_stream_zone_revenue, jobs.STREAM_ZONE_REVENUE_SQL),
    ):
        check_against_sql(job(spark, odd), odd, sql)
