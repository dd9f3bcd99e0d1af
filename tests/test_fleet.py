"""Fleet use, shared rides, public release, impossible distances and value drift, against SQL and by trying everything."""

import random
from datetime import datetime, timedelta

import pytest

from farebox.plans import distances, fleet, release, value_drift
from sql_comparison import check_against_sql

CASES = [
    (fleet.run_fleet_in_use, fleet.FLEET_IN_USE_SQL),
    (fleet.run_shareable_trips, fleet.SHAREABLE_TRIPS_SQL),
    (release.run_public_trip_release, release.PUBLIC_TRIP_RELEASE_SQL),
    (distances.run_impossible_distances, distances.IMPOSSIBLE_DISTANCES_SQL),
    (value_drift.run_batch_value_drift, value_drift.BATCH_VALUE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_job_matches_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, source_dir), source_dir, sql)


START = datetime(2019, 5, 1, 23, 50)
TRIPS = "service string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_location_id long, dropoff_location_id long"


def test_fleet_around_midnight(spark):
    # made-up trips: one ends as another begins, one ends at midnight, one runs past it, one is too long
    def trip(first, last):
        return "fhv", START + timedelta(minutes=first), START + timedelta(minutes=last), 1, 1

    trips = spark.createDataFrame([trip(0, 5), trip(5, 10), trip(5, 25), trip(15, 20), trip(3, 3), trip(0, 1441), trip(9, 2)], TRIPS)
    found = {(r.day.day, r.peak_trips, r.peak_start) for r in fleet.fleet_in_use(trips).collect()}
    assert found == {(1, 2, datetime(2019, 5, 1, 23, 55)), (2, 2, datetime(2019, 5, 2, 0, 5))}
    assert fleet.fleet_in_use(trips, year=2018).count() == 0


def most_pairs(times: list[int]) -> int:
    """The largest number of pairs at most 300 seconds apart, by trying all partners of the first one."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    paired = [1 + most_pairs(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if t - first <= 300]
    return max([most_pairs(rest), *paired])


def test_pairs_by_trying_all(spark):
    chosen, rows, expected = random.Random(6), [], {}
    for zone in range(1, 31):
        times = sorted(chosen.randrange(0, 2400, 60) for _ in range(chosen.randint(1, 8)))
        expected[zone] = len(times), most_pairs(times)
        rows += [("fhv", START + timedelta(seconds=t), START, zone, 7) for t in times]
    rows += [("fhv", START, START, 40, 7), ("fhv", START, START, 7, 50), ("fhv", START, START, None, 7)]
    places = spark.createDataFrame([(z, "Queens") for z in range(1, 31)] + [(40, "Unknown")], "LocationID long, Borough string")
    found = fleet.shareable_trips(spark.createDataFrame(rows, TRIPS), places)
    assert {r.pickup_location_id: (r.trips, r.pairs) for r in found.collect()} == expected


def test_nothing_small_is_published(spark, sf001):
    groups = release.run_public_trip_release(spark, sf001).collect()
    assert {g.level for g in groups} > {"withheld"}
    assert all(g.trips >= release.SMALLEST_GROUP for g in groups if g.level != "withheld")
