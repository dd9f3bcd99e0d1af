"""Jobs with many passes over the trips clean the records once, in code that the JVM compiles."""

import tempfile

import pytest
from farebox.session import COMPILED_METHOD_LIMIT, DEFAULT_METHOD_LIMIT, METHOD_LIMIT_KEY
from farebox.sources.records import read_records, record_path, record_schema
from farebox.specs import AMOUNT, SERVICES, TEXT, TIME, WHOLE, spec


@pytest.fixture(scope="module")
def tables(spark):
    """Four trips a month for each service, made up for the test."""
    root = tempfile.mkdtemp(prefix="farebox-passes-")
    for service in SERVICES:
        lines = []
        for month in range(1, 13):
            for n in range(1, 5):
                values = {TEXT: "N", WHOLE: "1", AMOUNT: f"{n}.5", TIME: f"2019-{month:02}-05 1{n}:20:00"}
                lines.append((f"{service}_tripdata_2019-{month:02}.csv.gz", *[values[kind] for _, kind in spec(service).raw]))
        spark.createDataFrame(lines, record_schema(service)).coalesce(1).write.parquet(record_path(root, service))
    return root


def test_reading_records_limits_generated_methods(spark, tables):
    before = spark.conf.get(METHOD_LIMIT_KEY, DEFAULT_METHOD_LIMIT)
    try:
        spark.conf.set(METHOD_LIMIT_KEY, DEFAULT_METHOD_LIMIT)
        read_records(spark, tables, "green")
        assert spark.conf.get(METHOD_LIMIT_KEY) == COMPILED_METHOD_LIMIT
        spark.conf.set(METHOD_LIMIT_KEY, "20000")  # a limit that the session chose stays
        read_records(spark, tables, "green")
        assert spark.conf.get(METHOD_LIMIT_KEY) == "20000"
    finally:
        spark.conf.set(METHOD_LIMIT_KEY, before)


def _cleaned_again(result):
    return [f for f in result.inputFiles() if "trip_records" in f]
