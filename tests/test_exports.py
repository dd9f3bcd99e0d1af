"""Exports read from their addresses. All files are made up for the tests."""

import gzip

import pytest

from farebox.plans.loads import land_exports
from farebox.session import run_dir
from farebox.sources.exports import read_exports
from farebox.sources.records import typed_records
from farebox.specs import spec

HEADER = spec("fhv").raw_columns
LINE = {
    "dispatching_base_num": "B0é", "pickup_datetime": "2019-01-05 00:00:00", "dropOff_datetime": "2019-01-05 00:10:00",
    "PUlocationID": "1.0", "DOlocationID": "", "SR_Flag": "NA", "Affiliated_base_number": '"x""y,\nz"',
}


@pytest.fixture(scope="module")
def origin(tmp_path_factory):
    folder = tmp_path_factory.mktemp("origin")
    (folder / "fhv").mkdir()

    def export(month, columns, lines=1):
        text = ",".join(columns) + "\n" + (",".join(LINE[c] for c in columns) + "\n") * lines
        (folder / "fhv" / f"fhv_tripdata_2019-{month:02d}.csv.gz").write_bytes(gzip.compress(text.encode("latin1")))

    export(1, HEADER, 2)
    export(2, HEADER[::-1])
    export(3, HEADER[1:-1])
    export(4, HEADER, 0)
    (folder / "fhv" / "fhv_tripdata_2019-05.csv.gz").write_text("not compressed")
    return f"file://{folder}"


def test_fields_are_bound_by_header(spark, origin):
    rows = read_exports(spark, "fhv", [f"{origin}/fhv/fhv_tripdata_2019-0{m}.csv.gz" for m in (1, 2, 4)])
    assert rows.rdd.getNumPartitions() == 3
    found = typed_records(rows, "fhv").collect()
    assert [r.source_file[-9:-7] for r in found] == ["01", "01", "02"]
    assert len({tuple(r)[1:] for r in found}) == 1
    assert (found[0].dispatching_base_num, found[0].PUlocationID, found[0].DOlocationID, found[0].SR_Flag) == ("B0é", 1, None, None)
    assert found[0].Affiliated_base_number == 'x"y,\nz'


def test_incomplete_export_fails_by_itself(spark, origin):
    with pytest.raises(Exception, match="lacks columns Affiliated_base_number,dispatching_base_num"):
        read_exports(spark, "fhv", [f"{origin}/fhv/fhv_tripdata_2019-03.csv.gz"]).collect()


def test_every_address_has_a_status(spark, origin):
    root = run_dir(spark, "exports")
    found = {r.source_file[-9:-7]: r for r in land_exports(spark, ["fhv"], [2019], origin, root).collect()}
    assert len(found) == 12
    assert {m: (r.status, r.lines, r.days) for m, r in found.items() if m < "07"} == {
        "01": ("landed", 2, 1), "02": ("landed", 1, 0), "03": ("incomplete", 0, 0), "04": ("landed", 0, 0),
        "05": ("unreachable", 0, 0), "06": ("unreachable", 0, 0),
    }
    assert found["03"].missing_columns == "Affiliated_base_number,dispatching_base_num" and found["01"].bytes > 0
    with pytest.raises(RuntimeError, match="nothing landed, since 9 exports"):
        land_exports(spark, ["fhv"], [2019], origin, root, strict=True)
