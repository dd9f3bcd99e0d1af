"""Monthly exports read straight from their addresses, as a Spark data source.

An export is a gzip CSV file in Latin-1 with a header line. Executors stream it from its address into Arrow
batches, one partition for each export; no file is kept on any machine. Fields are bound by the header, so the
order of columns may change from month to month. An export that lacks a column fails the read::

    spark.dataSource.register(TripExports)
    spark.read.format("trip_exports").option("service", "green").load("https://host/green_tripdata_2019-01.csv.gz")

:func:`check_exports` opens each address first, reads its header line and tells which ones can be read.
Addresses are those that Python can open: http, https, ftp and file, the last for folders that all machines share.
"""

from __future__ import annotations

import csv
import gzip
import io
import json
import urllib.request
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from farebox.functions.fields import batch_file_name
from farebox.sources.records import record_schema
from farebox.specs import BATCH, spec

ENCODING = "latin1"
TIMEOUT = 60
LANDED, INCOMPLETE, UNREACHABLE = "landed", "incomplete", "unreachable"


@contextmanager
def opened(url: str) -> Iterator[tuple[list[str], io.BufferedReader, int | None]]:
    """The column names of an export, the stream of its lines after the header, and its size in bytes if known."""
    with urllib.request.urlopen(url, timeout=TIMEOUT) as response, gzip.GzipFile(fileobj=response) as lines:
        size = response.headers.get("Content-Length")
        stream = io.BufferedReader(lines)
        header = next(csv.reader([stream.readline().decode(ENCODING)]), [])
        yield [c.strip() for c in header], stream, int(size) if size else None


def missing_columns(header: list[str], service: str) -> list[str]:
    """The service's columns that a header lacks, in alphabetical order."""
    return sorted(set(spec(service).raw_columns) - set(header), key=str.lower)


class TripExports(DataSource):
    """Record rows of one service: the export's file name, and every field as text. Give addresses as paths."""

    @classmethod
    def name(cls) -> str:
        return "trip_exports"

    def schema(self) -> str:
        return record_schema(self.options["service"])

    def reader(self, schema) -> DataSourceReader:
        paths = json.loads(self.options["paths"]) if "paths" in self.options else [self.options["path"]]
        return ExportReader(self.options["service"], paths)


class ExportReader(DataSourceReader):
    def __init__(self, service: str, urls: list[str]):
        self.service, self.urls = service, urls

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(url) for url in self.urls]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        url, columns = partition.value, spec(self.service).raw_columns
        with opened(url) as (header, stream, _):
            lacking = missing_columns(header, self.service)
            if lacking:
                raise ValueError(f"{url} lacks columns {','.join(lacking)}")
            if not stream.peek(1):
                return
            batches = arrow_csv.open_csv(
                stream,
                arrow_csv.ReadOptions(column_names=header, encoding=ENCODING),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(column_types=dict.fromkeys(header, pa.string()), include_columns=columns),
            )
            name = url.rsplit("/", 1)[-1]
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(batch), pa.string()), *batch.columns], [BATCH, *columns])


def read_exports(spark: SparkSession, service: str, urls: list[str]) -> DataFrame:
    """Record rows of the exports at these addresses."""
    if not urls:
        return spark.createDataFrame([], record_schema(service))
    spark.dataSource.register(TripExports)
    return spark.read.format(TripExports.name()).option("service", service).option("paths", json.dumps(urls)).load()


def export_manifest(spark: SparkSession, services, years, url_base: str) -> DataFrame:
    """service, source_file and url (``{url_base}/{service}/{source_file}``) of every monthly export."""
    pairs = spark.createDataFrame([(s, int(y)) for s in services for y in years], "service string, year int")
    months = pairs.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    named = months.withColumn(BATCH, batch_file_name(F.col("service"), F.col("year"), F.col("month")))
    return named.select("service", BATCH, F.concat_ws("/", F.lit(url_base.rstrip("/")), "service", BATCH).alias("url"))


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            lacking, size, error = None, None, None
            try:
                with opened(row.url) as (header, _, size):
                    lacking = ",".join(missing_columns(header, row.service)) or None
                status = INCOMPLETE if lacking else LANDED
            except (OSError, EOFError) as problem:  # no such address, no answer, or not a gzip file
                status, error = UNREACHABLE, f"{type(problem).__name__}: {problem}"
            found.append((*row, status, lacking, size, error))
        yield pd.DataFrame(found, columns=[*batch.columns, "status", "missing_columns", "bytes", "error"]).astype({"bytes": "Int64"})


def check_exports(manifest: DataFrame) -> DataFrame:
    """The manifest with status, missing_columns, bytes and error. Only header lines are read.

    The status is 'unreachable', 'incomplete' or, for exports that can be landed, 'landed'.
    """
    spread = manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism, "url")
    return spread.mapInPandas(_check, f"service string, {BATCH} string, url string, status string, missing_columns string, bytes long, error string")
