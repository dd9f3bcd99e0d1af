"""Static description of the three trip services and of the derived time features.

Each service is described once, by a :class:`ServiceSpec`: its raw columns and how each is
typed, how raw names map to stored names, which columns are dropped after deduplication, and
the stored column order. Every cleaning and loading step is driven by these specs, so the
three services share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SERVICES = ("fhv", "green", "yellow")

# Field kinds used to type raw text.
TEXT = "text"
WHOLE = "whole"  # whole-number text such as '7' or '7.0', stored as bigint
AMOUNT = "amount"  # decimal text, stored as double
TIME = "time"  # 'yyyy-MM-dd HH:mm:ss' wall-clock text, stored as timestamp_ntz

# Text values that mean "missing" in the monthly exports (exact text, case and spaces matter).
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# The batch column: every record row names the export file it came from.
BATCH = "source_file"

# Names of the seven derived time features, in stored order.
FEATURE_COLUMNS = (
    "season",
    "hour_of_day",
    "dropoff_hour",
    "pickup_day",
    "pickup_timeofday",
    "dropoff_timeofday",
    "day_of_week",
)

# Season windows: (first day, last day, label). Both trip ends must lie inside one window,
# inclusive from 00:00:00 of the first day to 23:59:59 of the last; otherwise the season is '0'.
SEASON_WINDOWS = (
    ("2018-12-01", "2019-02-28", "winter"),
    ("2019-03-01", "2019-05-31", "spring"),
    ("2019-06-01", "2019-08-31", "summer"),
    ("2019-09-01", "2019-11-30", "autumn"),
    ("2019-12-01", "2019-12-31", "winter"),
)
NO_SEASON = "0"

# Periods of the day by hour: (first hour, last hour, label); any other hour is LATE_NIGHT.
DAY_PERIODS = (
    (6, 11, "Morning"),
    (12, 15, "Afternoon"),
    (16, 21, "Evening"),
)
LATE_NIGHT = "Late night"

# Weekday names, Monday first (weekday number 0 is Monday).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
INVALID_DAY = "Invalid Day"


@dataclass(frozen=True)
class ServiceSpec:
    """How one service's export is typed, cleaned and stored."""

    name: str
    table_name: str
    raw: tuple[tuple[str, str], ...]  # (raw column, kind) in export order, source_file excluded
    renames: dict[str, str]
    dropped: tuple[str, ...] = ()
    rate_code: str | None = None  # raw column filled with the batch mode
    positive: tuple[str, ...] = ()  # raw columns that must be > 0
    text_flags: tuple[str, ...] = ()  # whole-number raw columns stored as text
    stored: tuple[tuple[str, str], ...] = field(default=())  # (stored column, Spark type)

    @property
    def raw_columns(self) -> list[str]:
        return [c for c, _ in self.raw]

    def kind(self, column: str) -> str:
        return dict(self.raw)[column]

    @property
    def stored_columns(self) -> list[str]:
        return [c for c, _ in self.stored]

    def stored_name(self, raw_column: str) -> str:
        return self.renames.get(raw_column, raw_column)

    @property
    def pickup(self) -> str:
        return next(c for c, k in self.raw if k == TIME and "pickup" in c.lower())

    @property
    def dropoff(self) -> str:
        return next(c for c, k in self.raw if k == TIME and "drop" in c.lower())


_FEATURES = tuple((c, "string") for c in FEATURE_COLUMNS)

FHV = ServiceSpec(
    name="fhv",
    table_name="fhv_tripdata",
    raw=(
        ("dispatching_base_num", TEXT),
        ("pickup_datetime", TIME),
        ("dropOff_datetime", TIME),
        ("PUlocationID", WHOLE),
        ("DOlocationID", WHOLE),
        ("SR_Flag", WHOLE),
        ("Affiliated_base_number", TEXT),
    ),
    renames={
        "pickup_datetime": "pickup_time",
        "dropOff_datetime": "dropoff_time",
        "PUlocationID": "pickup_location_id",
        "DOlocationID": "dropoff_location_id",
        "SR_Flag": "sr_flag",
        "Affiliated_base_number": "affiliated_base_num",
    },
    text_flags=("SR_Flag",),
    stored=(
        ("dispatching_base_num", "string"),
        ("pickup_time", "timestamp_ntz"),
        ("dropoff_time", "timestamp_ntz"),
        ("pickup_location_id", "bigint"),
        ("dropoff_location_id", "bigint"),
        ("sr_flag", "string"),
        ("affiliated_base_num", "string"),
    )
    + _FEATURES,
)

GREEN = ServiceSpec(
    name="green",
    table_name="green_tripdata",
    raw=(
        ("VendorID", WHOLE),
        ("lpep_pickup_datetime", TIME),
        ("lpep_dropoff_datetime", TIME),
        ("store_and_fwd_flag", TEXT),
        ("RatecodeID", WHOLE),
        ("PULocationID", WHOLE),
        ("DOLocationID", WHOLE),
        ("passenger_count", WHOLE),
        ("trip_distance", AMOUNT),
        ("fare_amount", AMOUNT),
        ("extra", AMOUNT),
        ("mta_tax", AMOUNT),
        ("tip_amount", AMOUNT),
        ("tolls_amount", AMOUNT),
        ("ehail_fee", AMOUNT),
        ("improvement_surcharge", AMOUNT),
        ("total_amount", AMOUNT),
        ("payment_type", WHOLE),
        ("trip_type", WHOLE),
        ("congestion_surcharge", AMOUNT),
    ),
    renames={
        "VendorID": "vendor_id",
        "lpep_pickup_datetime": "pickup_time",
        "lpep_dropoff_datetime": "dropoff_time",
        "RatecodeID": "rate_code_id",
        "PULocationID": "pickup_location_id",
        "DOLocationID": "dropoff_location_id",
        "passenger_count": "passengers",
        "trip_distance": "distance",
        "fare_amount": "fare",
        "tip_amount": "tip",
    },
    dropped=("trip_type", "ehail_fee"),
    rate_code="RatecodeID",
    positive=("trip_distance", "fare_amount"),
    stored=(
        ("vendor_id", "bigint"),
        ("pickup_time", "timestamp_ntz"),
        ("dropoff_time", "timestamp_ntz"),
        ("store_and_fwd_flag", "string"),
        ("rate_code_id", "bigint"),
        ("pickup_location_id", "bigint"),
        ("dropoff_location_id", "bigint"),
        ("passengers", "bigint"),
        ("distance", "double"),
        ("fare", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip", "double"),
        ("tolls_amount", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("payment_type", "bigint"),
        ("congestion_surcharge", "double"),
    )
    + _FEATURES,
)

YELLOW = ServiceSpec(
    name="yellow",
    table_name="yellow_tripdata",
    raw=(
        ("VendorID", WHOLE),
        ("tpep_pickup_datetime", TIME),
        ("tpep_dropoff_datetime", TIME),
        ("passenger_count", WHOLE),
        ("trip_distance", AMOUNT),
        ("RatecodeID", WHOLE),
        ("store_and_fwd_flag", TEXT),
        ("PULocationID", WHOLE),
        ("DOLocationID", WHOLE),
        ("payment_type", WHOLE),
        ("fare_amount", AMOUNT),
        ("extra", AMOUNT),
        ("mta_tax", AMOUNT),
        ("tip_amount", AMOUNT),
        ("tolls_amount", AMOUNT),
        ("improvement_surcharge", AMOUNT),
        ("total_amount", AMOUNT),
        ("congestion_surcharge", AMOUNT),
    ),
    renames={
        "VendorID": "vendor_id",
        "tpep_pickup_datetime": "pickup_time",
        "tpep_dropoff_datetime": "dropoff_time",
        "passenger_count": "passengers",
        "trip_distance": "distance",
        "RatecodeID": "rate_code_id",
        "store_and_fwd_flag": "sf_flag",
        "PULocationID": "pickup_location_id",
        "DOLocationID": "dropoff_location_id",
        "fare_amount": "fare",
        "tip_amount": "tip",
    },
    rate_code="RatecodeID",
    positive=("trip_distance", "fare_amount"),
    stored=(
        ("vendor_id", "bigint"),
        ("pickup_time", "timestamp_ntz"),
        ("dropoff_time", "timestamp_ntz"),
        ("passengers", "bigint"),
        ("distance", "double"),
        ("rate_code_id", "bigint"),
        ("sf_flag", "string"),
        ("pickup_location_id", "bigint"),
        ("dropoff_location_id", "bigint"),
        ("payment_type", "bigint"),
        ("fare", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip", "double"),
        ("tolls_amount", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("congestion_surcharge", "double"),
    )
    + _FEATURES,
)

SPECS: dict[str, ServiceSpec] = {s.name: s for s in (FHV, GREEN, YELLOW)}

# Name of the record table holding each service's raw export lines.
RECORD_TABLES = {s: f"{s}_trip_records" for s in SERVICES}
ZONE_TABLE = "taxi_zones"
POSITION_TABLE = "zone_positions"
ZONE_TABLE_NAME = "zone"


def spec(service: str) -> ServiceSpec:
    """Spec of a service; unknown names are an error."""
    try:
        return SPECS[service]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; expected one of {SERVICES}") from None
