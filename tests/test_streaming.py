"""Streaming jobs end with the batch answers, whatever the increments and restarts."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from farebox.plans.loads import landed_lines
from farebox.plans.questions import zone_revenue_ranking
from farebox.plans.reports import hourly_pickups
from farebox.plans.trips import TripSource
from farebox.sources.records import read_records, record_path, record_schema, zone_path
from farebox.specs import AMOUNT, BATCH, SERVICES, TEXT, TIME, WHOLE, spec
from farebox.streaming import jobs

from sql_comparison import rows_of, same_rows


def _split(spark, source_dir, service, parts):
    """Write a record table as several files in random order, returned as a list of paths."""
    out = tempfile.mkdtemp(prefix=f"farebox-split-{service}-") + "/files"
    raw = read_records(spark, source_dir, service)
    raw.orderBy(F.rand(3)).repartition(parts).write.parquet(out)
    return sorted(glob.glob(f"{out}/part-*.parquet"))


def _feed(files, inbox, upto):
    for f in files[:upto]:
        target = os.path.join(inbox, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_curate_stream_with_restart(spark, odd):
    files = _split(spark, odd, "yellow", 6)
    inbox = tempfile.mkdtemp(prefix="farebox-inbox-")
    root = tempfile.mkdtemp(prefix="farebox-stream-")
    checkpoint = f"{root}/_checkpoint"
    lines = read_records(spark, odd, "yellow").groupBy(BATCH).agg(F.count("*").alias("lines"))
    sizes = {r[BATCH]: r.lines for r in lines.collect()}
    for upto in (2, 4, 6):  # three runs, each stopped after what had arrived
        _feed(files, inbox, upto)
        query, table = jobs.curate_stream(jobs.record_stream(spark, inbox, "yellow"), lines, "yellow", root, checkpoint)
        query.awaitTermination()
        arrived = spark.read.parquet(inbox).groupBy(BATCH).count().collect()
        published = {r[0] for r in table.read().select(BATCH).distinct().collect()}
        assert published <= {r[0] for r in arrived if r[1] == sizes[r[0]]}  # no part of a batch is seen
    got = table.read().select(*spec("yellow").stored_columns)
    want = TripSource(spark, odd).curated("yellow").select(*spec("yellow").stored_columns)
    same_rows(rows_of(got), [tuple(r) for r in want.collect()])


def test_land_stream_exactly_once(spark, sf001):
    files = _split(spark, sf001, "green", 5)
    inbox = tempfile.mkdtemp(prefix="farebox-inbox-")
    root = tempfile.mkdtemp(prefix="farebox-land-")
    for upto in (3, 3, 5):  # a restart with nothing new must not repeat rows
        _feed(files, inbox, upto)
        jobs.land_stream(jobs.record_stream(spark, inbox, "green"), "green", f"{root}/out", f"{root}/_cp").awaitTermination()
    got = {r.source_file: r.lines for r in landed_lines(spark, f"{root}/out", "green").collect()}
    want = {r[0]: r[1] for r in read_records(spark, sf001, "green").groupBy(BATCH).count().collect()}
    assert got == want


def test_dedup_stream_one_row_per_distinct_line(spark, odd):
    files = _split(spark, odd, "yellow", 4)
    inbox = tempfile.mkdtemp(prefix="farebox-inbox-")
    root = tempfile.mkdtemp(prefix="farebox-dedup-")
    for upto in (2, 4):
        _feed(files, inbox, upto)
        q = (
            jobs.dedup_records_stream(jobs.record_stream(spark, inbox, "yellow"), "yellow")
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{root}/_cp")
            .trigger(availableNow=True)
            .start(f"{root}/out")
        )
        q.awaitTermination()
    out = spark.read.parquet(f"{root}/out")
    typed = TripSource(spark, odd).typed("yellow")
    assert out.count() == typed.dropDuplicates().count()


def test_running_totals_match_batch(spark, odd):
    assert {tuple(r) for r in jobs.run_stream_hourly_pickups(spark, odd).select(
        "service", F.hour("window_start").alias("h"), "trips").groupBy("service", "h").agg(F.sum("trips")).collect()} == {
        tuple(r) for r in hourly_pickups(TripSource(spark, odd).trips(columns=["pickup_time"])).collect()}
    src = TripSource(spark, odd)
    want = zone_revenue_ranking(src.trips(("green", "yellow"), ["dropoff_location_id", "total_amount"]), src.zones())
    same_rows(rows_of(jobs.run_stream_zone_revenue(spark, odd)), [(r.zo, r.total) for r in want.collect()])


def _tables_of_many_files(spark):
    """Record tables that are folders of files: three lines a service, two of them equal, made up for the test."""
    root = tempfile.mkdtemp(prefix="farebox-folders-")
    for service in SERVICES:
        lines = []
        for zone in ("1", "2", "2"):
            values = {TEXT: "N", WHOLE: zone, AMOUNT: "2.5", TIME: "2019-03-05 10:20:00"}
            lines.append((f"{service}_tripdata_2019-03.csv.gz", *[values[kind] for _, kind in spec(service).raw]))
        spark.createDataFrame(lines, record_schema(service)).repartition(3).write.parquet(record_path(root, service))
    spark.createDataFrame([(1, "First"), (2, "Second")], "LocationID int, Zone string").write.parquet(zone_path(root))
    return root


def test_dedup_reads_tables_of_many_files(spark):
    got = jobs.run_stream_dedup_records(spark, _tables_of_many_files(spark)).select("PULocationID").collect()
    assert sorted(r[0] for r in got) == ["1", "2"]


def test_hourly_pickups_read_tables_of_many_files(spark):
    got = jobs.run_stream_hourly_pickups(spark, _tables_of_many_files(spark)).collect()
    assert sorted((r.service, r.window_start.hour, r.trips) for r in got) == [(s, 10, 2) for s in SERVICES]


def test_landing_reads_tables_of_many_files(spark):
    got = jobs.run_stream_land_new_files(spark, _tables_of_many_files(spark)).collect()
    assert sorted((r.service, r.year, r.month, r.lines) for r in got) == [(s, 2019, 3, 3) for s in SERVICES]


def test_zone_revenue_reads_tables_of_many_files(spark):
    got = jobs.run_stream_zone_revenue(spark, _tables_of_many_files(spark)).collect()
    assert sorted((r.zo, r.total) for r in got) == [("First", 5.0), ("Second", 5.0)]
