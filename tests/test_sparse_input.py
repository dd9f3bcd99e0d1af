"""Jobs on a few hand-made rows: missing ends, rejected loads, odd numbers, and rare routes."""

import datetime as dt

import pytest

from farebox.operators.tables import BatchTable
from farebox.plans import loads, quality, reports, sketches
from farebox.session import run_dir
from farebox.sources.records import bad_field_flags, record_schema
from farebox.specs import BATCH, spec

NOON = dt.datetime(2019, 3, 5, 12)


def test_batches_without_complete_pairs_stay(spark):
    rows = [("fhv", "a", 1, None, NOON, NOON), ("fhv", "b", 1, 2, NOON, NOON - dt.timedelta(hours=1))]
    kinds = "service string, source_file string, pickup_location_id long, dropoff_location_id long, pickup_time timestamp_ntz, dropoff_time timestamp_ntz"
    trips = spark.createDataFrame(rows, kinds)
    assert {r.source_file: r.pairs_estimate for r in sketches.approx_distinct_od_pairs(trips).collect()} == {"a": 0, "b": 1}
    late = sketches.trip_duration_quantiles(trips.where("source_file = 'b'")).collect()
    assert [(r.service, r.counted, r.p50) for r in late] == [("fhv", 0, None)]


def test_growth_keeps_years_apart(spark):
    files = ["fhv_tripdata_2018-12.csv.gz"] * 2 + ["fhv_tripdata_2019-01.csv.gz"] * 3 + ["fhv_tripdata_2019-12.csv.gz"]
    trips = spark.createDataFrame([("fhv", f) for f in files], "service string, source_file string")
    found = {(r.month, r.trips, r.prev_trips) for r in reports.month_over_month_growth(trips).collect()}
    assert found == {(12, 2, None), (1, 3, 2), (12, 1, None)}


def test_flows_between_boroughs(spark):
    kinds = "service string, source_file string, pickup_location_id long, dropoff_location_id long, total_amount double"
    batch = "green_tripdata_2019-02.csv.gz"
    trips = spark.createDataFrame([("green", batch, 1, 2, 0.1), ("green", batch, 1, 2, 0.2), ("fhv", batch, 2, 1, None), ("green", batch, 1, 9, 5.0)], kinds)
    zones = spark.createDataFrame([(1, "Queens"), (2, "Bronx")], "LocationID long, Borough string")
    found = {tuple(r) for r in reports.zone_flow_matrix(trips, zones).collect()}
    assert found == {(2019, 2, "Queens", "Bronx", 2, 0.3), (2019, 2, "Bronx", "Queens", 1, None)}


def test_load_history_keeps_replaced_loads(spark):
    table = BatchTable(spark, run_dir(spark, "test"), [("n", "bigint")])
    for names in (["a", "b"], ["a"]):
        table.write_batches(spark.createDataFrame([(1, n) for n in names], f"n bigint, {BATCH} string"))
    found = {(r.source_file, r.load_number, r.num_rows, r.is_current) for r in loads.load_history([("t", table)]).collect()}
    assert found == {("a", 1, 1, False), ("a", 2, 1, True), ("b", 1, 1, True)}


def raw_green(spark, rows):
    empty = dict.fromkeys(["source_file", *spec("green").raw_columns])
    usual = {"source_file": "green_tripdata_2019-01.csv.gz", "lpep_pickup_datetime": "2019-01-01 00:00:00", "lpep_dropoff_datetime": "2019-01-01 00:10:00"}
    return spark.createDataFrame([tuple((empty | usual | r).values()) for r in rows], record_schema("green"))


def test_odd_numbers_are_counted_as_bad(spark):
    fares = ["9.5", "-.5", "12d", "NAN", "Infinity", "1e3", "NA"]
    raw = raw_green(spark, [{"fare_amount": f, "VendorID": "1" * 20} for f in fares])
    found = bad_field_flags(raw, "green").collect()
    assert [r.fare_amount for r in found] == [False, False, True, True, True, True, False]
    assert all(r.VendorID for r in found)


def test_lines_without_a_batch_stop_a_load(spark):
    with pytest.raises(ValueError, match="names no source_file"):
        loads.load_service(spark, raw_green(spark, [{}, {BATCH: None}]), "green", run_dir(spark, "test"))


def test_line_feeds_at_the_end_are_bad(spark):
    raw = raw_green(spark, [{"fare_amount": "7\n", "VendorID": "1\n", "lpep_pickup_datetime": "2019-01-01 00:00:00\n"}])
    found = bad_field_flags(raw, "green").first()
    assert found.fare_amount and found.VendorID and found.lpep_pickup_datetime


def test_preview_puts_missing_fields_first(spark):
    raw = raw_green(spark, [{"PULocationID": p} for p in ("7", "NA", "10")])
    shown = quality.preview_batch_rows(raw, "green", 2).orderBy("position").collect()
    assert [r.pickup_location for r in shown] == ["NA", "10"]


def test_quarantine_may_be_empty(spark):
    rows = spark.createDataFrame([], f"{BATCH} string, reason string")
    assert loads.quarantine(rows, "green", run_dir(spark, "test")).count() == 0


def test_only_current_loads_are_read(spark):
    table = BatchTable(spark, run_dir(spark, "test"), [("n", "bigint")])
    none = spark.createDataFrame([], f"n bigint, {BATCH} string")
    assert table.write_batches(none, ["a"]) == ["a"]
    assert table.register("trips_of_test").count() == 0
    for n in (1, 2, 3):
        table.write_batches(spark.createDataFrame([(n, "a"), (n, "b")], none.schema))
    table.register("trips_of_test")
    assert spark.sql("SELECT sum(n) FROM trips_of_test").first()[0] == 6
    assert "PartitionFilters: [concat_ws" in table.read()._jdf.queryExecution().toString()


@pytest.mark.parametrize("service", ["fhv", "green"])
def test_listing_batches_shuffles_no_rows(spark, sf001, service):
    from farebox.sources.records import batches, read_records

    plan = batches(read_records(spark, sf001, service), service)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and f"ReadSchema: struct<{BATCH}:string>" in plan
