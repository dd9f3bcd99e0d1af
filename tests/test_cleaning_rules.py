"""Edge cases of the reading rule, time features, per-batch cleaning and zone revenue.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.time_features import hour_start, time_features
from farebox.operators.cleaning import batch_mode, curate, filled
from farebox.plans.questions import top_revenue_zone, zone_revenue_ranking
from farebox.sources.records import typed_records
from farebox.specs import spec

T = dt.datetime

FEATURE_CASES = [
    # pickup, dropoff, season, hour, dropoff hour, weekday, pickup period, dropoff period, day name
    ("2019-01-15 11:59:59", "2019-01-15 12:20:00", "winter", "11", "12", "1", "Morning", "Afternoon", "Tuesday"),
    ("2018-12-31 23:50:00", "2019-01-01 00:10:00", "winter", "23", "0", "0", "Late night", "Late night", "Monday"),
    ("2019-02-28 23:59:59", "2019-02-28 23:59:59", "winter", "23", "23", "3", "Late night", "Late night", "Thursday"),
    ("2019-02-28 23:50:00", "2019-03-01 00:10:00", "0", "23", "0", "3", "Late night", "Late night", "Thursday"),
    ("2019-03-01 00:00:00", "2019-03-01 00:05:00", "spring", "0", "0", "4", "Late night", "Late night", "Friday"),
    ("2019-03-10 02:30:00", "2019-03-10 02:45:00", "spring", "2", "2", "6", "Late night", "Late night", "Sunday"),
    ("2019-07-04 12:00:00", "2019-07-04 11:00:00", "summer", "12", "11", "3", "Afternoon", "Morning", "Thursday"),
    ("2019-09-04 15:59:59", "2019-09-04 16:00:00", "autumn", "15", "16", "2", "Afternoon", "Evening", "Wednesday"),
    ("2019-11-30 21:59:59", "2019-11-30 22:00:00", "autumn", "21", "22", "5", "Evening", "Late night", "Saturday"),
    ("2019-12-01 16:00:00", "2019-12-01 16:30:00", "winter", "16", "16", "6", "Evening", "Evening", "Sunday"),
    ("2019-12-31 23:50:00", "2020-01-01 00:10:00", "0", "23", "0", "1", "Late night", "Late night", "Tuesday"),
    ("2019-02-10 06:00:00", "2019-12-10 06:00:00", "0", "6", "6", "6", "Morning", "Morning", "Sunday"),
    ("2009-01-01 05:59:59", "2009-01-01 06:00:00", "0", "5", "6", "3", "Late night", "Morning", "Thursday"),
    (None, None, "0", None, None, None, "Late night", "Late night", "Invalid Day"),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_time_features_edges(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = [(c[0], c[1]) for c in FEATURE_CASES]
        df = spark.createDataFrame(rows, "p string, d string").select(
            F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d")
        )
        out = df.select(*[c.alias(n) for n, c in time_features("p", "d").items()]).collect()
        assert [tuple(r) for r in out] == [tuple(c[2:]) for c in FEATURE_CASES]
        hours = [r.h for r in df.select(hour_start("p").alias("h")).collect()]
        assert hours[5] == T(2019, 3, 10, 2, 0) and hours[0] == T(2019, 1, 15, 11, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


GREEN_COLS = spec("green").raw_columns


def green_rows(spark, rows):
    """Made-up green lines: (batch, copies, RatecodeID, trip_distance, fare_amount, trip_type)."""
    out = []
    for batch, copies, rate, dist, fare, trip_type in rows:
        base = dict.fromkeys(GREEN_COLS)
        base.update(
            VendorID="2", lpep_pickup_datetime="2019-05-01 10:00:00", lpep_dropoff_datetime="2019-05-01 10:10:00",
            store_and_fwd_flag="N", RatecodeID=rate, PULocationID="7", DOLocationID="8", passenger_count="1",
            trip_distance=dist, fare_amount=fare, extra="0", mta_tax="0.5", tip_amount="0", tolls_amount="0",
            ehail_fee=None, improvement_surcharge="0.3", total_amount="6.8", payment_type="2", trip_type=trip_type,
            congestion_surcharge="NA",
        )
        line = [f"green_tripdata_2019-0{batch}.csv.gz"] + [base[c] for c in GREEN_COLS]
        out += [tuple(line)] * copies
    schema = ", ".join(f"`{c}` string" for c in ["source_file"] + GREEN_COLS)
    return spark.createDataFrame(out, schema)


CLEANING_ROWS = [
    (1, 3, "1", "1.0", "5.0", "1"),
    (1, 1, "5", "0.0", "5.0", "1"),
    (1, 1, "5", "2.0", "-3.0", "1"),
    (1, 1, None, "3.0", "9.0", "1"),
    (2, 1, "1", "1.0", "5.0", "1"),
    (2, 1, "2", "4.0", "7.0", "1"),
    (2, 1, "2", "4.0", "7.0", "2"),
    (2, 1, "1", None, "6.0", "1"),
    (2, 1, "NaN", "5.0", "8.0", "1"),
    (2, 1, "nan", "NaN", "8.0", "1"),
    (3, 1, "None", "1.0", "5.0", "1"),
]


def test_green_cleaning_order(spark):
    typed = typed_records(green_rows(spark, CLEANING_ROWS), "green")
    out = curate(typed, "green").select("source_file", "distance", "fare", "rate_code_id").collect()
    got = sorted((r.source_file[-9:-7], r.distance, r.fare, r.rate_code_id) for r in out)
    assert got == sorted([
        ("01", 1.0, 5.0, 1),  # three copies collapse
        ("01", 3.0, 9.0, 5),  # mode over deduplicated rows, before the filter
        ("02", 1.0, 5.0, 1),  # same line in another batch stays
        ("02", 4.0, 7.0, 2),
        ("02", 4.0, 7.0, 2),  # differs only in the dropped trip_type: both stay
        ("02", 5.0, 8.0, 1),  # 1 and 2 tie; the smaller code wins
        ("03", 1.0, 5.0, None),  # the batch has no code at all
    ])


def test_batch_mode_tie_and_empty(spark):
    typed = typed_records(green_rows(spark, CLEANING_ROWS), "green")
    modes = {r.source_file[-9:-7]: (r.mode, r.mode_count) for r in batch_mode(typed.dropDuplicates(), "RatecodeID").collect()}
    assert modes["01"] == (5, 2)
    assert modes["02"][0] == 1
    assert "03" not in modes


def test_imputation_flag(spark):
    typed = typed_records(green_rows(spark, CLEANING_ROWS), "green")
    rows = filled(typed, "green").collect()
    assert sum(r.rate_code_filled for r in rows) == 2


def test_whole_numbers_and_tokens(spark):
    rows = [("yellow_tripdata_2019-01.csv.gz", "1.0", "2019-01-01 00:00:00", "2019-01-01 00:01:00", "2.00",
             "1", "NA", "N/A", "7.0", "8", "null", "9.5", "0", "0", "0", "0", "0", "9.5", "")]
    cols = ["source_file"] + spec("yellow").raw_columns
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    r = typed_records(df, "yellow").first()
    assert (r.VendorID, r.passenger_count, r.RatecodeID, r.store_and_fwd_flag, r.PULocationID) == (1, 2, None, None, 7)
    assert r.payment_type is None and r.congestion_surcharge is None and r.trip_distance == 1.0


@pytest.mark.parametrize("bad", ["1.5", "one", "1e3x"])
def test_non_whole_integer_fails(spark, bad):
    cols = ["source_file"] + spec("fhv").raw_columns
    rows = [("fhv_tripdata_2019-01.csv.gz", "B00001", "2019-01-01 00:00:00", "2019-01-01 00:01:00", bad, None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    with pytest.raises(Exception, match="PUlocationID"):
        typed_records(df, "fhv").collect()


def test_zone_revenue_names_merge_and_ties(spark):
    zones = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B"), (4, "C")], "LocationID bigint, Zone string")
    trips = spark.createDataFrame(
        [("green", 1, 10.0), ("green", 2, 6.0), ("yellow", 3, 6.0), ("yellow", 3, None), ("yellow", 99, 100.0),
         ("green", None, 100.0)],
        "service string, dropoff_location_id bigint, total_amount double",
    )
    ranking = [tuple(r) for r in zone_revenue_ranking(trips, zones).orderBy("rnk").collect()]
    assert ranking == [("B", 12.0, 1), ("A", 10.0, 2)]
    tie = trips.unionByName(spark.createDataFrame([("yellow", 1, 2.0)], trips.schema))
    assert tuple(top_revenue_zone(tie, zones).first()) == ("A", 12.0)


def test_sums_exact_to_the_cent(spark):
    zones = spark.createDataFrame([(1, "A")], "LocationID bigint, Zone string")
    trips = spark.createDataFrame([(1, 0.1)] * 10 + [(1, 0.2)] * 10, "dropoff_location_id bigint, total_amount double")
    assert top_revenue_zone(trips.repartition(7), zones).first().total == 3.0


def test_compat_stored_values(spark):
    # made-up for-hire lines: one without flag, base numbers or locations, one shared ride
    cols = ["source_file"] + spec("fhv").raw_columns
    rows = [
        ("fhv_tripdata_2019-01.csv.gz", "NA", "2019-01-01 10:00:00", "2019-01-01 12:20:00", None, "nan", None, None),
        ("fhv_tripdata_2019-01.csv.gz", "B00001", "2019-01-01 10:00:00", "2019-01-01 10:20:00", "1.0", "2", "1", "B00001"),
    ]
    typed = typed_records(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols)), "fhv")
    plain = {r.sr_flag: r for r in curate(typed, "fhv").collect()}
    assert plain[None].dispatching_base_num is None and plain[None].affiliated_base_num is None
    assert plain["1"].dropoff_timeofday == "Morning"
    old = {r.sr_flag: r for r in curate(typed, "fhv", compat=True).collect()}
    assert old["nan"].dispatching_base_num == "None" and old["nan"].affiliated_base_num == "None"
    assert old["nan"].pickup_location_id is None
    assert old["1.0"].dropoff_timeofday == "10" and old["nan"].dropoff_timeofday == "12"


def test_drop_incomplete_is_separate(spark):
    from farebox.operators.cleaning import drop_incomplete

    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    assert [r.a for r in drop_incomplete(df).collect()] == [2]
