"""Data-quality reports: what the raw exports hold and what the cleaning keeps, drops or fills.

All of them are per-batch or per-service aggregates. Profiles over raw columns aggregate first
(one pass, one row per batch) and unpivot the small result, instead of exploding every record
into one row per field. Comparisons between curated rows (repeats across batches) group on the
stored columns themselves, which spreads evenly over the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.fields import batch_month, batch_year, present, present_sql
from farebox.functions.time_features import in_any_window
from farebox.operators.cleaning import MODE_FILLED, batch_mode, deduplicated, filled
from farebox.operators.ranking import top_k_per_group
from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL
from farebox.plans.trips import TripSource, union_all
from farebox.sources.records import bad_field_flags
from farebox.specs import BATCH, SEASON_WINDOWS, SERVICES, spec

TAXI = ("green", "yellow")


def count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ---- raw records -----------------------------------------------------------------------------


def conform_check(raw: DataFrame, service: str) -> DataFrame:
    """Per batch: lines, lines with at least one present-but-untypable field, and pass/fail."""
    flags = bad_field_flags(raw, service)
    any_bad = reduce(lambda a, b: a | b, [F.col(c) for c in spec(service).raw_columns])
    return flags.groupBy(BATCH).agg(F.count(F.lit(1)).alias("lines"), count_if(any_bad).alias("bad_lines")).select(
        F.lit(service).alias("service"), BATCH, "lines", "bad_lines", (F.col("bad_lines") == 0).alias("passed")
    )


def missing_value_profile(raw: DataFrame, service: str) -> DataFrame:
    """Per batch and raw column: lines, and fields that are NULL or a missing-value token."""
    cols = spec(service).raw_columns
    sums = raw.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("lines"), *[count_if(present(c).isNull()).alias(c) for c in cols]
    )
    long = sums.unpivot([BATCH, "lines"], cols, "column_name", "missing")
    return long.select(F.lit(service).alias("service"), BATCH, "column_name", "lines", "missing")


def repeated_lines(typed: DataFrame, service: str) -> DataFrame:
    """Per batch: lines, distinct lines (compared after reading) and the repeats dedup removes."""
    lines = typed.selectExpr(f"`{BATCH}`", "struct(*) AS _line")  # one compact grouping key
    groups = lines.groupBy(BATCH, "_line").agg(F.count(F.lit(1)).alias("_n"))
    per_batch = groups.groupBy(BATCH).agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    return per_batch.select(
        F.lit(service).alias("service"),
        BATCH,
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeats"),
    )


def batch_rate_code_mode(typed: DataFrame, service: str) -> DataFrame:
    """Per batch: the rate code used to fill missing codes and how many rows carry it."""
    column = spec(service).rate_code
    rows = deduplicated(typed, service, [column])
    modes = batch_mode(rows, column)
    all_batches = rows.select(BATCH).distinct()
    return all_batches.join(modes, BATCH, "left").select(
        F.lit(service).alias("service"),
        BATCH,
        F.col("mode").alias("rate_code_mode"),
        F.coalesce(F.col("mode_count"), F.lit(0)).cast("bigint").alias("mode_count"),
    )


def preview_batch_rows(raw: DataFrame, service: str, k: int = 5) -> DataFrame:
    """The first k raw lines of each batch by pickup, dropoff, pickup and dropoff location text.

    Missing fields come first, however the file writes them; the lines are shown as written.
    """
    s = spec(service)
    loc = [c for c, kind in s.raw if c.lower().startswith(("pulocation", "dolocation"))]
    pu = next(c for c in loc if c.lower().startswith("pu"))
    do = next(c for c in loc if c.lower().startswith("do"))
    rows = raw.select(
        F.col(BATCH),
        F.col(s.pickup).alias("pickup"),
        F.col(s.dropoff).alias("dropoff"),
        F.col(pu).alias("pickup_location"),
        F.col(do).alias("dropoff_location"),
    )
    shown = ("pickup", "dropoff", "pickup_location", "dropoff_location")
    order = [F.expr(present_sql(c)).asc_nulls_first() for c in shown] + [F.asc_nulls_first(c) for c in shown]
    top = top_k_per_group(rows, [BATCH], order, k, name="position")
    return top.select(
        F.lit(service).alias("service"),
        BATCH,
        "position",
        "pickup",
        "dropoff",
        "pickup_location",
        "dropoff_location",
    )


# ---- cleaning --------------------------------------------------------------------------------


def cleaning_audit(raw: DataFrame, curated: DataFrame, service: str) -> DataFrame:
    """Per batch: rows in the record table and rows it contributes to the curated table."""
    before = raw.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_before"))
    after = curated.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, BATCH, "left").select(
        F.lit(service).alias("service"),
        BATCH,
        "rows_before",
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
    )


def imputed_rate_codes(typed: DataFrame, service: str) -> DataFrame:
    """Per batch: curated rows, rows whose rate code was filled, rows still without one."""
    s = spec(service)
    rows = filled(typed, service)
    return rows.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("curated_rows"),
        count_if(F.col(MODE_FILLED)).alias("imputed_rows"),
        count_if(F.col(s.rate_code).isNull()).alias("still_missing"),
    ).select(F.lit(service).alias("service"), "*")


def rejection_reason(s) -> F.Column:
    """'distance' when the distance is missing or not above 0, else 'fare' likewise, else NULL."""
    distance, fare = s.positive

    def bad(c: str) -> F.Column:
        return F.col(c).isNull() | (F.col(c) <= 0)

    return F.when(bad(distance), F.lit("distance")).when(bad(fare), F.lit("fare"))


def rejected_rows(typed: DataFrame, service: str) -> DataFrame:
    """Rows the validity filter rejects (after dedup and rate-code filling), with the reason."""
    s = spec(service)
    rows = filled(typed, service, keep_invalid=True).withColumn("reason", rejection_reason(s))
    return rows.where(F.col("reason").isNotNull()).drop(MODE_FILLED)


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("service", BATCH, "reason").agg(F.count(F.lit(1)).alias("rejected"))


# ---- curated trips ---------------------------------------------------------------------------


def complete_trips(curated: DataFrame, service: str) -> DataFrame:
    stored = spec(service).stored_columns
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in stored])
    return curated.agg(F.count(F.lit(1)).alias("curated_rows"), count_if(complete).alias("complete_rows")).select(
        F.lit(service).alias("service"), "*"
    )


def unmatched_dropoffs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    ids = zones.select(F.col("LocationID").alias("_zone"), F.lit(True).alias("_known")).distinct()
    joined = trips.join(ids, trips["dropoff_location_id"] == ids["_zone"], "left")
    return joined.groupBy("service").agg(
        count_if(F.col("_known")).alias("matched"),
        count_if(F.col("dropoff_location_id").isNull()).alias("missing_id"),
        count_if(F.col("dropoff_location_id").isNotNull() & F.col("_known").isNull()).alias("unknown_id"),
    )


def late_records_report(trips: DataFrame) -> DataFrame:
    first = F.make_timestamp_ntz(
        batch_year(F.col(BATCH)), batch_month(F.col(BATCH)), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    nxt = first + F.expr("INTERVAL 1 MONTH")
    p = F.col("pickup_time")
    return trips.groupBy("service", BATCH).agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(p < first).alias("before_month"),
        count_if(p >= nxt).alias("after_month"),
        count_if(F.year(p) != 2019).alias("outside_2019"),
    )


def cross_batch_repeats(curated: DataFrame, service: str) -> DataFrame:
    """Trips (equal in every stored column) present in two or more batches."""
    stored = ", ".join(f"`{c}`" for c in spec(service).stored_columns)
    month = 12 * batch_year(F.col(BATCH)) + batch_month(F.col(BATCH))
    trips = curated.select(F.expr(f"struct({stored})").alias("_trip"), month.alias("_month"))  # one compact grouping key
    per_trip = trips.groupBy("_trip").agg(F.count(F.lit(1)).alias("_rows"), F.min("_month").alias("_first"), F.max("_month").alias("_last"))
    multi = per_trip.where("_first < _last")
    return multi.agg(
        F.count(F.lit(1)).alias("repeated_trips"), F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("extra_rows")
    ).select(F.lit(service).alias("service"), "repeated_trips", F.col("extra_rows").cast("bigint"))


def negative_duration_trips(trips: DataFrame) -> DataFrame:
    seconds = F.timestamp_diff("SECOND", F.col("pickup_time"), F.col("dropoff_time"))
    return trips.groupBy("service").agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(seconds < 0).alias("negative"),
        count_if(seconds == 0).alias("zero"),
        count_if(seconds > 86400).alias("over_day"),
    )


def window_crossing_trips(trips: DataFrame) -> DataFrame:
    zero = F.col("season") == "0"
    inside = in_any_window("pickup_time")
    return trips.groupBy("service").agg(
        count_if(zero).alias("season_zero"),
        count_if(zero & inside).alias("crossing"),
        count_if(zero & ~inside).alias("outside"),
    )


ALL_TRIPS_COLUMNS = (
    "pickup_time",
    "dropoff_time",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
    "season",
    "pickup_timeofday",
    "day_of_week",
)


# ---- jobs over a directory of record tables ---------------------------------------------------


def run_conform_check(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return union_all([conform_check(src.records(s), s) for s in SERVICES])


def run_missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return union_all([missing_value_profile(src.records(s), s) for s in SERVICES])


def run_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return union_all([repeated_lines(src.typed(s), s) for s in SERVICES])


def run_batch_rate_code_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return union_all([batch_rate_code_mode(src.typed(s), s) for s in TAXI])


def run_preview_batch_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return union_all([preview_batch_rows(src.records(s), s) for s in SERVICES])


def run_imputed_rate_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return union_all([imputed_rate_codes(src.typed(s), s) for s in TAXI]).select(
        "service", BATCH, "curated_rows", "imputed_rows", "still_missing"
    )


def run_complete_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return union_all([complete_trips(src.curated(s), s) for s in SERVICES])


def run_unmatched_dropoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return unmatched_dropoffs(src.trips(columns=["dropoff_location_id"]), src.zones())


def run_late_records_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_records_report(TripSource(spark, source_dir).trips(columns=["pickup_time"]))


def run_cross_batch_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSource(spark, source_dir)
    return union_all([cross_batch_repeats(src.curated(s), s) for s in SERVICES])


def run_negative_duration_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_duration_trips(TripSource(spark, source_dir).trips(columns=["pickup_time", "dropoff_time"]))


def run_window_crossing_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return window_crossing_trips(TripSource(spark, source_dir).trips(columns=["pickup_time", "season"]))


def run_all_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = TripSource(spark, source_dir).trips(columns=ALL_TRIPS_COLUMNS)
    return trips.select("service", *ALL_TRIPS_COLUMNS)


def run_list_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.sources.records import list_batches

    return list_batches(spark, source_dir)


# ---- the same reports in SQL, as an independent check ----------------------------------------

_C = CURATED_TRIPS_SQL
_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"


def _missing_sql() -> str:
    parts = []
    for name in SERVICES:
        s = spec(name)
        for c in s.raw_columns:
            parts.append(
                f"SELECT '{name}' AS service, source_file, '{c}' AS column_name, count(*) AS lines, "
                f"count(*) FILTER (WHERE \"{c}\" IS NULL OR \"{c}\" IN {_TOKENS}) AS missing "
                f"FROM {name}_trip_records GROUP BY source_file"
            )
    return " UNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_sql()

REPEATED_LINES_SQL = _C + " UNION ALL ".join(
    f"SELECT '{n}' AS service, source_file, count(*) AS lines, (SELECT count(*) FROM (SELECT DISTINCT * "
    f"FROM {n}_t d WHERE d.source_file = t.source_file)) AS distinct_lines, count(*) - (SELECT count(*) "
    f"FROM (SELECT DISTINCT * FROM {n}_t d WHERE d.source_file = t.source_file)) AS repeats "
    f"FROM {n}_t t GROUP BY source_file"
    for n in SERVICES
)

BATCH_RATE_CODE_MODE_SQL = _C + " UNION ALL ".join(
    f"SELECT '{n}' AS service, b.source_file, m.RatecodeID AS rate_code_mode, coalesce(m.c, 0) AS mode_count "
    f"FROM (SELECT DISTINCT source_file FROM {n}_d) b LEFT JOIN (SELECT source_file, RatecodeID, c FROM "
    f"(SELECT source_file, RatecodeID, count(*) AS c, row_number() OVER (PARTITION BY source_file ORDER BY "
    f"count(*) DESC, RatecodeID) AS r FROM {n}_d WHERE RatecodeID IS NOT NULL GROUP BY 1, 2) WHERE r = 1) m "
    f"USING (source_file)"
    for n in TAXI
)

CLEANING_AUDIT_SQL = _C + " UNION ALL ".join(
    f"SELECT '{n}' AS service, b.source_file, b.c AS rows_before, coalesce(a.c, 0) AS rows_after FROM "
    f"(SELECT source_file, count(*) AS c FROM {n}_trip_records GROUP BY 1) b LEFT JOIN "
    f"(SELECT source_file, count(*) AS c FROM {n}_c GROUP BY 1) a USING (source_file)"
    for n in SERVICES
)

IMPUTED_RATE_CODES_SQL = _C + " UNION ALL ".join(
    f"SELECT '{n}' AS service, source_file, count(*) AS curated_rows, count(*) FILTER (WHERE filled) "
    f"AS imputed_rows, count(*) FILTER (WHERE RatecodeID IS NULL) AS still_missing FROM {n}_f GROUP BY 1, 2"
    for n in TAXI
)

INVALID_TRIP_QUARANTINE_SQL = _C + " UNION ALL ".join(
    f"SELECT '{n}' AS service, source_file, reason, count(*) AS rejected FROM (SELECT source_file, CASE "
    f"WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance' WHEN fare_amount IS NULL OR "
    f"fare_amount <= 0 THEN 'fare' END AS reason FROM {n}_fill) WHERE reason IS NOT NULL GROUP BY 1, 2, 3"
    for n in TAXI
)

COMPLETE_TRIPS_SQL = _C + " UNION ALL ".join(
    f"SELECT '{n}' AS service, count(*) AS curated_rows, count(*) FILTER (WHERE "
    + " AND ".join(f'"{c}" IS NOT NULL' for c in spec(n).stored_columns)
    + f") AS complete_rows FROM {n}_c"
    for n in SERVICES
)

UNMATCHED_DROPOFFS_SQL = _C + (
    "SELECT service, count(*) FILTER (WHERE dropoff_location_id IN (SELECT LocationID FROM taxi_zones)) "
    "AS matched, count(*) FILTER (WHERE dropoff_location_id IS NULL) AS missing_id, count(*) FILTER "
    "(WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT LocationID FROM "
    "taxi_zones)) AS unknown_id FROM all_c GROUP BY 1"
)

LATE_RECORDS_REPORT_SQL = _C + (
    "SELECT service, source_file, count(*) AS trips, count(*) FILTER (WHERE pickup_time < m) AS "
    "before_month, count(*) FILTER (WHERE pickup_time >= m + INTERVAL 1 MONTH) AS after_month, "
    "count(*) FILTER (WHERE year(pickup_time) <> 2019) AS outside_2019 FROM (SELECT *, "
    "make_timestamp(CAST(regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})[.]', 1) AS BIGINT), "
    "CAST(regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})[.]', 2) AS BIGINT), 1, 0, 0, 0) AS m FROM all_c) GROUP BY 1, 2"
)

CROSS_BATCH_REPEATS_SQL = _C + " UNION ALL ".join(
    f"SELECT '{n}' AS service, count(*) AS repeated_trips, coalesce(sum(r - 1), 0) AS extra_rows FROM "
    f"(SELECT count(DISTINCT source_file) AS b, count(*) AS r FROM {n}_c GROUP BY "
    + ", ".join(f'"{c}"' for c in spec(n).stored_columns)
    + ") WHERE b >= 2"
    for n in SERVICES
)

NEGATIVE_DURATION_TRIPS_SQL = _C + (
    "SELECT service, count(*) AS trips, count(*) FILTER (WHERE dropoff_time < pickup_time) AS negative, "
    "count(*) FILTER (WHERE dropoff_time = pickup_time) AS zero, count(*) FILTER (WHERE "
    "epoch(dropoff_time) - epoch(pickup_time) > 86400) AS over_day FROM all_c GROUP BY 1"
)

_IN_WINDOW = " OR ".join(
    f"pickup_time BETWEEN TIMESTAMP '{a} 00:00:00' AND TIMESTAMP '{b} 23:59:59'" for a, b, _ in SEASON_WINDOWS
)
WINDOW_CROSSING_TRIPS_SQL = _C + (
    f"SELECT service, count(*) FILTER (WHERE season = '0') AS season_zero, count(*) FILTER (WHERE "
    f"season = '0' AND ({_IN_WINDOW})) AS crossing, count(*) FILTER (WHERE season = '0' AND NOT "
    f"({_IN_WINDOW})) AS outside FROM all_c GROUP BY 1"
)

ALL_TRIPS_SQL = _C + (
    "SELECT service, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id, total_amount, "
    "season, pickup_timeofday, day_of_week FROM all_c"
)

LIST_BATCHES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{n}' AS service, source_file, CAST(regexp_extract(source_file, "
    f"'_([0-9]{{4}})-([0-9]{{2}})[.]', 1) AS INTEGER) AS year, CAST(regexp_extract(source_file, '_([0-9]{{4}})-([0-9]{{2}})[.]', 2) AS INTEGER) AS month "
    f"FROM {n}_trip_records"
    for n in SERVICES
)


def trip_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven features of every distinct (pickup, dropoff) pair in the three record tables."""
    from farebox.functions.time_features import time_features

    src = TripSource(spark, source_dir)
    pairs = []
    for name in SERVICES:
        s = spec(name)
        typed = src.typed(name)
        pairs.append(typed.select(F.col(s.pickup).alias("pickup_time"), F.col(s.dropoff).alias("dropoff_time")))
    distinct = union_all(pairs).distinct()
    feats = time_features("pickup_time", "dropoff_time")
    return distinct.select("pickup_time", "dropoff_time", *[c.alias(n) for n, c in feats.items()])


def run_trip_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_time_features(spark, source_dir)


def _time_sql() -> str:
    from farebox.plans.curated_trips_sql import dayname_sql, period_sql, season_sql

    p, d = "pickup_time", "dropoff_time"
    feats = (
        f"{season_sql(p, d)} AS season, CAST(hour({p}) AS VARCHAR) AS hour_of_day, CAST(hour({d}) AS VARCHAR) "
        f"AS dropoff_hour, CAST(isodow({p}) - 1 AS VARCHAR) AS pickup_day, {period_sql(f'hour({p})')} AS "
        f"pickup_timeofday, {period_sql(f'hour({d})')} AS dropoff_timeofday, {dayname_sql(f'(isodow({p}) - 1)')} "
        "AS day_of_week"
    )
    union = " UNION ".join(
        f'SELECT DISTINCT CAST("{spec(n).pickup}" AS TIMESTAMP) AS pickup_time, CAST("{spec(n).dropoff}" AS '
        f"TIMESTAMP) AS dropoff_time FROM {n}_trip_records"
        for n in SERVICES
    )
    return f"SELECT pickup_time, dropoff_time, {feats} FROM ({union})"


TRIP_TIME_FEATURES_SQL = _time_sql()


def _conform_sql() -> str:
    whole = r"^-?[0-9]+(\.0*)?$"
    time_re = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    parts = []
    for name in SERVICES:
        checks = []
        for c, kind in spec(name).raw:
            present = f'("{c}" IS NOT NULL AND "{c}" NOT IN {_TOKENS})'
            if kind == "whole":
                checks.append(f"({present} AND NOT regexp_full_match(\"{c}\", '{whole}'))")
            elif kind == "amount":
                checks.append(f'({present} AND TRY_CAST("{c}" AS DOUBLE) IS NULL)')
            elif kind == "time":
                checks.append(
                    f"({present} AND (NOT regexp_full_match(\"{c}\", '{time_re}') OR "
                    f'TRY_CAST("{c}" AS TIMESTAMP) IS NULL))'
                )
        bad = " OR ".join(checks)
        parts.append(
            f"SELECT '{name}' AS service, source_file, count(*) AS lines, count(*) FILTER (WHERE {bad}) AS bad_lines, "
            f"count(*) FILTER (WHERE {bad}) = 0 AS passed FROM {name}_trip_records GROUP BY source_file"
        )
    return " UNION ALL ".join(parts)


CONFORM_CHECK_SQL = _conform_sql()


def _preview_sql() -> str:
    parts = []
    for name in SERVICES:
        s = spec(name)
        pu = next(c for c in s.raw_columns if c.lower().startswith("pulocation"))
        do = next(c for c in s.raw_columns if c.lower().startswith("dolocation"))
        parts.append(
            f"SELECT '{name}' AS service, source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY "
            f'"{s.pickup}" NULLS FIRST, "{s.dropoff}" NULLS FIRST, "{pu}" NULLS FIRST, "{do}" NULLS FIRST) AS INTEGER) '
            f'AS position, "{s.pickup}" AS pickup, "{s.dropoff}" AS dropoff, "{pu}" AS pickup_location, '
            f'"{do}" AS dropoff_location FROM {name}_trip_records'
        )
    union = " UNION ALL ".join(parts)
    return f"SELECT * FROM ({union}) WHERE position <= 5"


PREVIEW_BATCH_ROWS_SQL = _preview_sql()
