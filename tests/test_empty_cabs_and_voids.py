"""Moves of empty cabs against every possible assignment, and voided charges on lines made up for the test."""

import itertools
import random

import numpy as np
import pytest

from farebox.plans import empty_cabs, voids
from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL
from farebox.specs import spec
from sql_comparison import duck

TRIPS = "service string, day_of_week string, hour_of_day string, pickup_location_id long, dropoff_location_id long"


def test_moves_by_trying_all():
    chosen = random.Random(3)
    for _ in range(300):
        givers, takers, cabs = chosen.randint(1, 4), chosen.randint(1, 4), chosen.randint(1, 6)
        start = [chosen.randrange(givers) for _ in range(cabs)]
        end = [chosen.randrange(takers) for _ in range(cabs)]
        # whole distances make many ways equally long
        miles = np.array([[float(chosen.randint(0, 5)) for _ in range(takers)] for _ in range(givers)])
        spare, needed = np.bincount(start, minlength=givers), np.bincount(end, minlength=takers)
        moves = empty_cabs.cheapest_moves(spare, needed, miles)
        assert (moves >= 0).all() and (moves.sum(axis=1) == spare).all() and (moves.sum(axis=0) == needed).all()
        least = min(sum(miles[a, b] for a, b in zip(start, order, strict=True)) for order in itertools.permutations(end))
        assert (moves * miles).sum() == pytest.approx(least)


def test_cabs_return_to_where_trips_begin(spark, tmp_path):
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0), (3, 3.0, 0.0), (4, None, 1.0)], "LocationID long, center_x double, center_y double")
    rides = [(1, 2), (1, 2), (3, 2), (2, 2), (1, 4), (4, 1), (None, 1)]
    rows = [("green", "Monday", "8", *r) for r in rides] + [("green", "Monday", "9", 3, 3), ("yellow", "Monday", "8", 4, 4)]
    found = empty_cabs.empty_cab_miles(spark.createDataFrame(rows, TRIPS), places, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("green", "Monday", "8", 4, 3, 14.0), ("green", "Monday", "9", 1, 0, 0.0)}
    moves = spark.read.parquet(f"{tmp_path}/moves").select("from_zone", "to_zone", "cabs")
    assert {tuple(r) for r in moves.collect()} == {(2, 1, 2), (2, 3, 1)}
    assert empty_cabs.empty_cab_miles(spark.createDataFrame([], TRIPS), places, f"{tmp_path}/none").count() == 0


def test_every_placed_trip_counts(spark, odd):
    found = empty_cabs.run_empty_cab_miles(spark, odd).groupBy("service").sum("trips").collect()
    placed = "(SELECT LocationID FROM zone_positions WHERE center_x IS NOT NULL AND center_y IS NOT NULL)"
    for service, trips in found:
        sql = f"SELECT count(*) FROM {service}_c WHERE pickup_location_id IN {placed} AND dropoff_location_id IN {placed}"
        assert duck(odd, CURATED_TRIPS_SQL + sql)[1] == [(trips,)]


def test_a_void_takes_back_one_charge(spark):
    def line(batch, total, zone="7", distance="1.5", vendor="1", tip="0"):
        fields = dict.fromkeys(spec("yellow").raw_columns) | {
            "VendorID": vendor, "tpep_pickup_datetime": "2019-01-05 10:00:00", "tpep_dropoff_datetime": "2019-01-05 10:10:00",
            "trip_distance": distance, "PULocationID": "4", "DOLocationID": zone, "total_amount": total, "tip_amount": tip,
            "fare_amount": total,
        }
        return (*fields.values(), f"yellow_tripdata_2019-{batch}.csv.gz")

    rows = [
        # two voids and three charges; one void repeats within its batch
        line("01", "-9.3"), line("01", "-9.3"), line("02", "-9.3"), line("01", "9.3"), line("02", "9.30"), line("03", "9.3"),
        line("01", "-5", vendor=None), line("03", "5", vendor=None),  # missing vendors agree
        line("01", "-4", zone="8"), line("01", "4.01", zone="8"), line("01", "4", zone="8", distance="2"),  # nothing fits
        line("01", "-3", zone="9", distance="0"), line("01", "3", zone="9", distance="0"),  # curation drops the charge
        line("01", "6", zone="10"),  # no void
    ]
    schema = ", ".join(f"{c} string" for c in (*spec("yellow").raw_columns, "source_file"))
    found = voids.voided_charges(spark.createDataFrame(rows, schema), "yellow").collect()
    assert {tuple(r) for r in found} == {("yellow", 7, 3, 3, 23.6), ("yellow", 8, 1, 0, 0.0), ("yellow", 9, 1, 0, 0.0)}
