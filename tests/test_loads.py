"""Stored tables: batch replacement, resume after a stop, request validation.

Inputs are the small test tables; where a test builds files or rows, they are made up.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.operators.cleaning import curate
from farebox.plans.loads import batch_counts, batch_names, load_service, load_services, replace_batches
from farebox.plans.trips import TripSource
from farebox.sources.records import read_records, typed_records
from farebox.specs import BATCH


def curated_counts(spark, source_dir, service):
    c = TripSource(spark, source_dir).curated(service)
    return {r[0]: r[1] for r in c.groupBy(BATCH).count().collect()}


def test_replace_batches_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="farebox-replace-")
    names = batch_names(read_records(spark, sf001, "green"))
    again = names[2:4]
    out = replace_batches(spark, sf001, "green", [None, again, again, names[:1]], root)
    got = {r.source_file: r.num_rows for r in out.collect()}
    assert got == curated_counts(spark, sf001, "green")


def test_resume_after_stop_mid_write(spark, sf001):
    root = tempfile.mkdtemp(prefix="farebox-resume-")
    raw = read_records(spark, sf001, "fhv")
    names = batch_names(raw)
    first = load_service(spark, raw, "fhv", root, batches=names[:4], batches_per_job=2)
    table = first.table
    # a write that never committed: rows on disk, no log entry
    stray = curate(typed_records(raw.where(F.col(BATCH) == names[4]), "fhv"), "fhv").limit(3)
    stray.drop(BATCH).write.parquet(f"{table.data_path}/{BATCH}={names[4]}/load=0000000000000-stopped")
    # readers do not see it
    assert table.read().where(F.col(BATCH) == names[4]).count() == 0
    done = load_service(spark, raw, "fhv", root, resume=True, batches_per_job=3)
    assert done.loaded == names[4:]
    got = {r.source_file: r.num_rows for r in batch_counts(done).collect()}
    assert got == curated_counts(spark, sf001, "fhv")
    assert table.read().count() == sum(got.values())
    assert done.rows_written == sum(got[b] for b in names[4:])


def test_unknown_service_rejected_before_any_write(spark, sf001):
    root = tempfile.mkdtemp(prefix="farebox-reject-")
    with pytest.raises(ValueError, match="fhvhv"):
        load_services(spark, sf001, ["taxi", "fhvhv"], root)
    assert os.listdir(root) == []


def test_load_twice_same_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="farebox-twice-")
    a = {tuple(r) for r in load_services(spark, sf001, ["taxi", "yellow"], root).collect()}
    b = {tuple(r) for r in load_services(spark, sf001, ["taxi", "yellow"], root).collect()}
    assert a == b
    assert ("taxi", "zone", 265, 4) in a


def test_validation_stops_only_failing_batches(spark):
    # made-up lines: March has a rate code that is not a whole number and a fare that is no number
    from farebox.plans.quality import conform_check
    from farebox.specs import spec

    cols = ["source_file"] + spec("yellow").raw_columns
    good = ["1", "2019-02-01 10:00:00", "2019-02-01 10:10:00", "1", "1.5", "1", "N", "4", "5", "1",
            "7.5", "0", "0.5", "1", "0", "0.3", "9.3", "NA"]
    bad_rate = list(good)
    bad_rate[5] = "1.5"
    bad_fare = list(good)
    bad_fare[10] = "abc"
    bad_time = list(good)
    bad_time[1] = "2019-13-01 00:00:00"
    rows = [("yellow_tripdata_2019-02.csv.gz", *good), ("yellow_tripdata_2019-03.csv.gz", *good),
            ("yellow_tripdata_2019-03.csv.gz", *bad_rate), ("yellow_tripdata_2019-03.csv.gz", *bad_fare),
            ("yellow_tripdata_2019-04.csv.gz", *bad_time)]
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    report = {r.source_file[-9:-7]: (r.lines, r.bad_lines, r.passed) for r in conform_check(raw, "yellow").collect()}
    assert report == {"02": (1, 0, True), "03": (3, 2, False), "04": (1, 1, False)}
    root = tempfile.mkdtemp(prefix="farebox-validate-")
    result = load_service(spark, raw, "yellow", root, validate=True)
    assert result.loaded == ["yellow_tripdata_2019-02.csv.gz"]
    assert result.rejected == ["yellow_tripdata_2019-03.csv.gz", "yellow_tripdata_2019-04.csv.gz"]
    with pytest.raises(Exception, match="cannot read"):
        load_service(spark, raw, "yellow", tempfile.mkdtemp(prefix="farebox-strict-"))


def test_parquet_batches_with_drifting_types(spark):
    # made-up batches: one month stored its rate code as bigint, another as double
    from farebox.sources.records import read_parquet_batches
    from farebox.specs import spec

    folder = tempfile.mkdtemp(prefix="farebox-drift-")
    s = spec("green")
    text_cols = ", ".join(f"`{c}` string" for c in ["source_file"] + s.raw_columns if c != "RatecodeID")

    def month(m, rate, rate_type):
        values = {c: None for c in s.raw_columns}
        values.update(lpep_pickup_datetime=f"2019-0{m}-01 10:00:00", lpep_dropoff_datetime=f"2019-0{m}-01 10:10:00",
                      trip_distance="1.0", fare_amount="5.0", PULocationID="1", DOLocationID="2")
        row = [f"green_tripdata_2019-0{m}.csv.gz"] + [values[c] for c in s.raw_columns if c != "RatecodeID"]
        df = spark.createDataFrame([tuple(row)], text_cols)
        df.withColumn("RatecodeID", F.lit(rate).cast(rate_type)).write.parquet(f"{folder}/m{m}")
        return f"{folder}/m{m}"

    paths = [month(1, 1, "bigint"), month(2, 2.0, "double")]
    rows = {r.source_file: r.RatecodeID for r in read_parquet_batches(spark, paths, "green").collect()}
    assert rows == {"green_tripdata_2019-01.csv.gz": 1, "green_tripdata_2019-02.csv.gz": 2}
    bad = month(3, 1.5, "double")
    with pytest.raises(Exception, match="RatecodeID"):
        read_parquet_batches(spark, [bad], "green").collect()
