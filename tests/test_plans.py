"""Physical plans: broadcast zone joins, top-k without a full sort, no Python in the hot path,
pushed-down scans, and one shared dedup shuffle for curation with a batch mode."""

from pyspark.sql import DataFrameWriter

from farebox.operators.cleaning import distinct_by
from farebox.plans import questions
from farebox.plans.loads import land_records
from farebox.plans.trips import TripSource
from farebox.session import OPEN_FILES_KEY
from farebox.sources.records import read_records


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_join_is_broadcast_and_top_is_not_a_full_sort(spark, sf001):
    top = questions.run_top_revenue_zone(spark, sf001)
    text = plan_text(top)
    assert "BroadcastHashJoin" in text
    assert "TakeOrderedAndProject" in text


def test_no_python_evaluation_in_questions(spark, sf001):
    for job in (questions.run_busiest_season, questions.run_zone_revenue_ranking):
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text and "MapInPandas" not in text


def test_curation_reuses_its_dedup_shuffle(spark, sf001):
    text = plan_text(TripSource(spark, sf001).curated("green"))
    assert "ReusedExchange" in text


def test_zone_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(questions.run_top_revenue_zone(spark, sf001))
    assert "ReadSchema: struct<LocationID:bigint,Zone:string>" in text


def test_questions_about_few_columns_do_not_shuffle_whole_rows(spark, sf001):
    """Whole rows are grouped as ``_row``; here only the columns asked for and two hashes are."""
    source = TripSource(spark, sf001)
    for trips in (source.trips(("green", "yellow"), ["passengers"]), source.distinct_trips(["pickup_time"])):
        plan = trips._jdf.queryExecution().optimizedPlan().toString()
        assert "xxhash64" in plan and "_row" not in plan


def test_distinct_rows_by_hash_tell_missing_fields_apart(spark):
    rows = [(None, 1, 0.0), (1, None, 0.0), (1, None, -0.0), (None, None, 0.0), (None, 1, None), (None, 1, None)]  # made up
    found = distinct_by(spark.createDataFrame(rows, "a long, b long, c double"), ["a", "b", "c"], ["a"]).collect()
    assert sorted(str(r.a) for r in found) == ["1", "None", "None", "None"]


def test_landing_writes_rows_as_they_come(spark, sf001, tmp_path, monkeypatch):
    before, during, write = spark.conf.get(OPEN_FILES_KEY), [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        during.append(int(spark.conf.get(OPEN_FILES_KEY)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    records = read_records(spark, sf001, "green")
    path = land_records(spark, records, "green", str(tmp_path))
    assert during and min(during) > 0 and spark.conf.get(OPEN_FILES_KEY) == before
    assert spark.read.parquet(path).count() == records.count()
