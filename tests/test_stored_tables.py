"""Stored tables by name, their summary, and what reloads changed. Rows are made up where a test builds them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.operators.tables import BatchTable
from farebox.plans import stored_answers, upkeep
from farebox.plans.loads import load_service, service_table
from farebox.session import run_dir
from farebox.sources.records import read_records
from farebox.specs import BATCH, spec
from sql_comparison import check_against_sql


def test_answers_match_sql(spark, odd):
    check_against_sql(stored_answers.run_answer_questions(spark, odd), odd, stored_answers.ANSWER_QUESTIONS_SQL)


def test_tables_by_name_follow_reloads(spark):
    table = BatchTable(spark, run_dir(spark, "test"), [("n", "bigint")])
    rows = [(1, "a"), (2, "b")]
    table.write_batches(spark.createDataFrame(rows, f"n bigint, {BATCH} string"))
    table.register("follows_reloads")
    total = lambda: spark.sql("SELECT sum(n) FROM follows_reloads").first()[0]
    assert total() == 3
    table.write_batches(spark.createDataFrame([(10, "a")], f"n bigint, {BATCH} string"))
    assert total() == 12
    table.write_batches(spark.createDataFrame([], f"n bigint, {BATCH} string"), ["b"])
    assert total() == 10
    assert "dynamicpruning" in spark.table("follows_reloads")._jdf.queryExecution().executedPlan().toString()


def test_newest_load_counts_when_the_clock_steps_back(spark, monkeypatch):
    table = BatchTable(spark, run_dir(spark, "test"), [("n", "bigint")])
    for n, clock in ((1, 2_000_000_000), (2, 1_000_000_000)):
        monkeypatch.setattr("time.time", lambda: clock)
        table.write_batches(spark.createDataFrame([(n, "a")], f"n bigint, {BATCH} string"))
    assert [r.n for r in table.read().collect()] == [2]
    assert [r.n for r in table.read(dict(table.committed(back=1).select(BATCH, "load").collect())).collect()] == [1]


@pytest.fixture(scope="module")
def reloaded(spark, odd):
    """A green table whose batch of May first held other lines, some of them repeated, and lacked others."""
    root, raw = run_dir(spark, "reloaded"), read_records(spark, odd, "green")
    raw = raw.where(F.col(BATCH).rlike("-0[5-7]"))
    wrong = raw.where((F.col(BATCH) != "green_tripdata_2019-05.csv.gz") | (F.col("trip_distance") > "2"))
    june = raw.where(F.col(BATCH).contains("-06")).withColumn(BATCH, F.lit("green_tripdata_2019-05.csv.gz"))
    load_service(spark, wrong.unionByName(june), "green", root)
    first = service_table(spark, root, "green").read().collect()
    upkeep.refresh_trip_summary(spark, root, "green")
    load_service(spark, raw.where(~F.col(BATCH).contains("-07")), "green", root)
    return root, first


def test_refresh_reads_new_loads_only(spark, reloaded):
    root, _ = reloaded
    assert upkeep.refresh_trip_summary(spark, root, "green") == [f"green_tripdata_2019-0{m}.csv.gz" for m in (5, 6)]
    assert upkeep.refresh_trip_summary(spark, root, "green") == []
    trips = service_table(spark, root, "green").read().collect()
    keys = [BATCH, *[c for c, _ in upkeep.SUMMARY_KEYS]]
    counts = Counter(tuple(r[k] for k in keys) for r in trips)
    assert {tuple(r[k] for k in keys): r.trips for r in upkeep.trip_summary(spark, root).collect()} == counts


def test_corrections_count_repeats(spark, reloaded):
    root, first = reloaded
    table, columns = service_table(spark, root, "green"), spec("green").stored_columns
    old, new = ([r for r in rows if "-07" not in r[BATCH]] for rows in (first, table.read().collect()))
    before, now = (Counter((r[BATCH], *[r[c] for c in columns]) for r in rows) for rows in (old, new))
    place, paid = columns.index("pickup_time") + 1, columns.index("total_amount") + 1
    expected = {}
    for trip in before | now:
        day = expected.setdefault((trip[0], trip[place].date()), [0] * 5)
        change = now[trip] - before[trip]
        for i, n in enumerate((before[trip], now[trip], max(change, 0), max(-change, 0), change * round(100 * (trip[paid] or 0)))):
            day[i] += n
    found = {(r[BATCH], r.pickup_date): [*r[3:7], round(100 * r.amount_change)] for r in upkeep.batch_corrections(table, "green").collect()}
    assert found == {k: v for k, v in expected.items() if v[2] or v[3]}
    assert found and all("-05" in batch for batch, _ in found)
