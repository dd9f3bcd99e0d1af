"""Batches that land with their own column types, and batches with fields that no type fits."""

import pytest

from farebox.plans.drifting_types import unite_batches
from farebox.plans.loads import load_good_batches
from farebox.sources.records import record_schema

TIMES = ("2019-01-01 10:00:00", "2019-01-01 10:20:00")


def exports(spark, rows):
    return spark.createDataFrame(rows, record_schema("fhv"))


def test_reports_and_undoes_drift(spark, tmp_path):
    raw = exports(spark, [
        ("whole", "B1", *TIMES, "7", "8", "1", "B1"),
        ("whole", "B1", *TIMES, "7", "9", "1", "B2"),
        ("gaps", "B1", *TIMES, "7", "8", "NA", "B1"),
        ("gaps", "B1", *TIMES, "7", None, "1", "B1"),
        ("gaps", "B1", *TIMES, "7", None, "1", "B1"),
        ("blank", "B1", None, "", "7.0", "8", "1", None),
    ])
    drift = {r.source_file + " " + r.column_name: (r.landed_type, r.declared_type) for r in unite_batches(raw, "fhv", str(tmp_path)).collect()}
    assert drift == {
        "gaps DOlocationID": ("double", "bigint"),
        "gaps SR_Flag": ("double", "bigint"),
        "blank PUlocationID": ("double", "bigint"),
        "blank pickup_datetime": ("double", "string"),
        "blank dropOff_datetime": ("double", "string"),
        "blank Affiliated_base_number": ("double", "string"),
    }
    united = spark.read.parquet(f"{tmp_path}/united")
    assert dict(united.dtypes)["DOlocationID"] == "bigint"
    assert sorted((r.source_file, r.PUlocationID, r.DOlocationID) for r in united.collect() if r.source_file != "gaps") == [
        ("blank", 7, 8), ("whole", 7, 8), ("whole", 7, 9)
    ]
    assert united.count() == 6


def test_no_exports(spark, tmp_path):
    assert unite_batches(exports(spark, []), "fhv", str(tmp_path)).count() == 0


def test_present_text_in_a_number_column_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PUlocationID"):
        unite_batches(exports(spark, [("odd", "B1", *TIMES, "seven", "8", "1", "B1")]), "fhv", str(tmp_path))


def test_one_damaged_batch_stops_no_other(spark, tmp_path):
    good, damaged = ("good", "B1", *TIMES, "7", "8", "1", "B1"), ("damaged", "B1", *TIMES, "7x", "8", "1", "B1")
    raw = exports(spark, [good, good, damaged, ("damaged", "B1", *TIMES, "7", "8", "1", "B1")])
    report = {r.source_file: r[2:] for r in load_good_batches(spark, raw, "fhv", str(tmp_path)).collect()}
    assert report == {"good": (2, 0, True, 1), "damaged": (2, 1, False, 0)}
    assert [r.PUlocationID for r in spark.read.parquet(f"{tmp_path}/rejected/fhv").collect()] == ["7x"]
