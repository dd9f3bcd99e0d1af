"""Access to the curated trips that every analytic question reads.

:class:`TripSource` builds, lazily, the typed records, the curated trips of each service and
their union. Nothing is computed until an action runs, so each question's plan holds only the
columns and services it needs and Catalyst prunes the rest down to the Parquet scan.

In production the curated trips come from the stored tables written by the load jobs; the
same questions accept any DataFrame with the stored columns (plus ``service`` and
``source_file``), so they run unchanged over ``spark.table(...)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import curate, distinct_trips
from farebox.sources.records import position_path, read_records, typed_records, zone_path
from farebox.specs import BATCH, SERVICES, spec

# Columns present in the stored tables of all three services.
SHARED_COLUMNS = (
    "pickup_time",
    "dropoff_time",
    "pickup_location_id",
    "dropoff_location_id",
    "season",
    "hour_of_day",
    "dropoff_hour",
    "pickup_day",
    "pickup_timeofday",
    "dropoff_timeofday",
    "day_of_week",
)


def union_all(frames) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


class TripSource:
    """Raw records and curated trips of the three services under one directory of tables."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def records(self, service: str) -> DataFrame:
        return read_records(self.spark, self.source_dir, service)

    def typed(self, service: str) -> DataFrame:
        return typed_records(self.records(service), service)

    def curated(self, service: str, columns=None) -> DataFrame:
        """``source_file`` then the stored columns of one service, or those of them in ``columns``."""
        return curate(self.typed(service), service, columns=columns)

    def zones(self) -> DataFrame:
        return self.spark.read.parquet(zone_path(self.source_dir))

    def positions(self) -> DataFrame:
        return self.spark.read.parquet(position_path(self.source_dir))

    def distinct_trips(self, columns, services=SERVICES) -> DataFrame:
        """``service`` and ``columns`` of the curated trips, a trip that several batches hold counting once."""
        return union_all(
            [distinct_trips(self.typed(s), s, columns).select(F.lit(s).alias("service"), *columns) for s in services]
        )

    def trips(self, services=SERVICES, columns=SHARED_COLUMNS) -> DataFrame:
        """Curated trips of several services, with ``service`` and ``source_file`` first.

        A column a service does not store (``total_amount`` for fhv) comes out as NULL.
        """
        frames = []
        for name in services:
            types = dict(spec(name).stored)
            cols = [f"'{name}' AS service", f"`{BATCH}`"]
            for c in columns:
                cols.append(f"`{c}`" if c in types else f"CAST(NULL AS {_type_of(c)}) AS `{c}`")
            frames.append(self.curated(name, columns).selectExpr(*cols))
        return union_all(frames)


_KNOWN_TYPES = {name: t for s in SERVICES for name, t in spec(s).stored}


def _type_of(column: str) -> str:
    return _KNOWN_TYPES.get(column, "string")
