"""Load jobs: land raw exports, curate each service into its stored table, load the zones.

Each service's stored table is a :class:`~farebox.operators.tables.BatchTable` under a root
folder the caller names (on a cluster, a folder under the shared ``spark.checkpoint.dir``).
Loads run one Spark job per group of batches; every job filters the record table to its
batches, which Parquet row-group statistics (or month partitions, once landed) prune at the
scan. A batch becomes visible only after its write commits, so loads can be repeated, partly
repeated or resumed after a crash and always end with each batch present exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.fields import bad_sql, batch_month, batch_year, parsed_type
from farebox.operators.cleaning import curate
from farebox.operators.tables import BatchTable
from farebox.plans.quality import cleaning_audit, quarantine_counts, rejected_rows
from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL
from farebox.plans.trips import TripSource, union_all
from farebox.session import open_files, run_dir
from farebox.sources.exports import LANDED, check_exports, export_manifest, read_exports
from farebox.sources.records import read_records, typed_records
from farebox.specs import BATCH, SERVICES, ZONE_TABLE_NAME, spec

ZONE_COLUMNS = (("LocationID", "bigint"), ("Borough", "string"), ("Zone", "string"), ("service_zone", "string"))
LOADABLE = ("taxi",) + SERVICES


def service_table(spark: SparkSession, root: str, service: str) -> BatchTable:
    s = spec(service)
    return BatchTable(spark, f"{root.rstrip('/')}/{s.table_name}", list(s.stored))


def batch_names(raw: DataFrame) -> list[str]:
    """Distinct batches of a record table (one per export file, a small bounded list). Every line must name one."""
    names = [r[0] for r in raw.select(BATCH).distinct().collect()]
    if None in names:
        raise ValueError(f"a line names no {BATCH}")
    return sorted(names)


def _groups(items: list[str], size: int | None) -> list[list[str]]:
    if not items:
        return []
    if not size:
        return [items]
    return [items[i : i + size] for i in range(0, len(items), size)]


@dataclass
class LoadResult:
    service: str
    table: BatchTable
    loaded: list[str]
    rejected: list[str] = field(default_factory=list)
    rows_written: int = 0


def load_service(
    spark: SparkSession,
    raw: DataFrame,
    service: str,
    root: str,
    batches: list[str] | None = None,
    resume: bool = False,
    batches_per_job: int | None = None,
    validate: bool = False,
    if_exists: str = "replace",
) -> LoadResult:
    """Curate ``batches`` (default: all) of a service's records into its stored table.

    Each loaded batch replaces that batch's rows. With ``resume``, batches already committed
    are skipped, which completes a load that was stopped part way. With ``validate``, every
    batch is first checked for fields that cannot be typed (one aggregate pass); a batch that
    fails is not loaded and is listed in ``rejected``, while the others load. Without it, an
    untypable field fails the whole job. ``if_exists="fail"`` refuses to load into a table
    that already holds committed batches; the default replaces the batches being loaded.
    """
    table = service_table(spark, root, service)
    if if_exists not in ("replace", "fail"):
        raise ValueError(f"if_exists must be 'replace' or 'fail', not {if_exists!r}")
    if if_exists == "fail" and table.committed_batches():
        raise FileExistsError(f"table {table.path} already holds committed batches")
    wanted = sorted(set(batches)) if batches is not None else batch_names(raw)
    if resume:
        done = table.committed_batches()
        wanted = [b for b in wanted if b not in done]
    rejected: list[str] = []
    if validate and wanted:
        from farebox.plans.quality import conform_check

        report = conform_check(raw.where(F.col(BATCH).isin(wanted)), service)
        rejected = sorted(r[0] for r in report.where(~F.col("passed")).select(BATCH).collect())
        wanted = [b for b in wanted if b not in rejected]
    loaded: list[str] = []
    written = 0
    for group in _groups(wanted, batches_per_job):
        rows = curate(typed_records(raw.where(F.col(BATCH).isin(group)), service), service)
        totals = Observation(f"{service}_load")
        loaded += table.write_batches(rows.observe(totals, F.count(F.lit(1)).alias("rows")), group)
        written += int(totals.get.get("rows", 0))  # counted while writing, no extra job
    return LoadResult(service, table, loaded, rejected, written)


def load_good_batches(spark: SparkSession, raw: DataFrame, service: str, root: str) -> DataFrame:
    """Load every batch whose present fields can all be typed, and keep the bad lines of the others.

    One row for each batch: service, source_file, lines, bad_lines (with at least one bad field), loaded,
    and num_rows, what the stored table holds of it afterwards. A rejected batch keeps what an earlier
    load stored. Its bad lines are written as given to ``root``/rejected/``service`` for repair.
    """
    bad = F.expr(" OR ".join(bad_sql(c, kind) for c, kind in spec(service).raw))
    checked = raw.groupBy(BATCH).agg(F.count("*").alias("lines"), F.count_if(bad).alias("bad_lines")).collect()  # one per export
    rejected = [r[BATCH] for r in checked if r.bad_lines]
    if rejected:
        (
            raw.where(F.col(BATCH).isin(rejected) & bad)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(f"{root.rstrip('/')}/rejected/{service}")
        )
    result = load_service(spark, raw, service, root, batches=[r[BATCH] for r in checked if not r.bad_lines])
    report = spark.createDataFrame(checked, f"{BATCH} string, lines bigint, bad_lines bigint")
    return report.join(result.table.stats(), BATCH, "left").select(
        F.lit(service).alias("service"), BATCH, "lines", "bad_lines", (F.col("bad_lines") == 0).alias("loaded"),
        F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
    )


def load_zones(spark: SparkSession, zones: DataFrame, root: str) -> DataFrame:
    """Overwrite the zone table with the lookup, values exactly as given."""
    path = f"{root.rstrip('/')}/{ZONE_TABLE_NAME}"
    typed = zones.select(*[F.col(c).cast(t).alias(c) for c, t in ZONE_COLUMNS])
    typed.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_view(table: BatchTable, service: str) -> DataFrame:
    """The stored columns of a table, in stored order."""
    return table.read().select(*spec(service).stored_columns)


def load_services(spark: SparkSession, source_dir: str, names: list[str], root: str) -> DataFrame:
    """Load the named services ('taxi' is the zone lookup) and report each table's size.

    Unknown names fail before anything is written. Repeating a request replaces the same
    batches and leaves the same rows.
    """
    unknown = [n for n in names if n not in LOADABLE]
    if unknown:
        raise ValueError(f"unknown services {unknown}; expected names from {LOADABLE}")
    src = TripSource(spark, source_dir)
    out = []
    for name in dict.fromkeys(names):
        if name == "taxi":
            zone = load_zones(spark, src.zones(), root)
            out.append((name, ZONE_TABLE_NAME, zone.count(), len(ZONE_COLUMNS)))
            continue
        result = load_service(spark, src.records(name), name, root)
        n = result.table.stats().agg(F.sum("num_rows")).first()[0] or 0
        out.append((name, spec(name).table_name, int(n), len(spec(name).stored)))
    schema = "service string, table_name string, num_rows bigint, num_columns int"
    return spark.createDataFrame(out, schema)


def register_tables(spark: SparkSession, root: str) -> None:
    """Enter all tables under ``root`` in Spark's catalog: zone, fhv_tripdata, green_tripdata and yellow_tripdata."""
    spark.sql(f"CREATE OR REPLACE VIEW {ZONE_TABLE_NAME} AS SELECT * FROM parquet.`{root.rstrip('/')}/{ZONE_TABLE_NAME}`")
    for service in SERVICES:
        service_table(spark, root, service).register(spec(service).table_name)


def batch_counts(result: LoadResult) -> DataFrame:
    return result.table.stats().select(F.lit(result.service).alias("service"), BATCH, "num_rows")


def replace_batches(
    spark: SparkSession, source_dir: str, service: str, loads: list[list[str] | None], root: str
) -> DataFrame:
    """Apply a sequence of batch loads (None = all batches) and report rows per stored batch."""
    raw = read_records(spark, source_dir, service)
    result = None
    for batches in loads:
        result = load_service(spark, raw, service, root, batches=batches)
    return batch_counts(result)


def load_history(tables: list[tuple[str, BatchTable]]) -> DataFrame:
    """Every committed load of each named table and batch; replaced loads keep their row."""
    by_batch = Window.partitionBy("table_name", BATCH)
    loads = union_all([table.log().withColumn("table_name", F.lit(name)) for name, table in tables])
    number = F.row_number().over(by_batch.orderBy("number")).cast("int")
    return loads.withColumn("load_number", number).select(
        "table_name", BATCH, "load_number", F.timestamp_millis("committed_at").alias("committed_at"), "num_rows",
        (F.col("load_number") == F.max("load_number").over(by_batch)).alias("is_current"),
    )


def land_records(spark: SparkSession, raw: DataFrame, service: str, root: str) -> str:
    """Write a service's records as typed Parquet partitioned by year and month of the batch.

    Raw column names are kept and fields are typed by name. Reloading a month replaces that
    month only (dynamic partition overwrite). Record files are already one month each, so the
    write needs no shuffle.
    """
    path = f"{root.rstrip('/')}/landed/{service}"
    typed = typed_records(raw, service)
    with open_files(spark, 2):  # a task that reads one export has one month
        (
            typed.withColumns({"year": batch_year(F.col(BATCH)), "month": batch_month(F.col(BATCH))})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(path)
        )
    return path


def land_exports(spark: SparkSession, services, years, url_base: str, root: str, strict: bool = False) -> DataFrame:
    """Land every complete export from its address as typed Parquet under ``root``, with a row for each address.

    Columns: service, source_file, url, status ('landed', 'incomplete' or 'unreachable'), missing_columns, bytes,
    error, lines, and days, the days of the export's own month that have a pickup. An export that can't be
    read or lacks columns doesn't stop the others, unless ``strict``: then nothing is landed.
    """
    checked = check_exports(export_manifest(spark, services, years, url_base))
    statuses = checked.collect()  # one for each address
    failed = [f"{r.url} ({r.error or 'lacks ' + r.missing_columns})" for r in statuses if r.status != LANDED]
    if strict and failed:
        raise RuntimeError(f"nothing landed, since {len(failed)} exports can't be: {'; '.join(failed[:20])}")
    counts = []
    for service in services:
        records = read_exports(spark, service, sorted(r.url for r in statuses if r.service == service and r.status == LANDED))
        landed = spark.read.schema(_landed_schema(service)).parquet(land_records(spark, records, service, root))
        day = F.col(spec(service).pickup).cast("date")
        own = (F.year(day) == F.col("year")) & (F.month(day) == F.col("month"))
        days = F.count_distinct(F.when(own, day)).cast("int")
        counts.append(landed.groupBy(BATCH).agg(F.count("*").alias("lines"), days.alias("days")))
    report = spark.createDataFrame(statuses, checked.schema)
    return report.join(union_all(counts), BATCH, "left").fillna(0, ["lines", "days"]).select("service", BATCH, *checked.columns[2:], "lines", "days")


def _landed_schema(service: str) -> str:
    fields = [f"`{c}` {parsed_type(kind)}" for c, kind in spec(service).raw]
    return ", ".join([f"`{BATCH}` string", *fields, "year int", "month int"])


def landed_lines(spark: SparkSession, path: str, service: str) -> DataFrame:
    landed = spark.read.parquet(path)
    return landed.groupBy(BATCH, "year", "month").agg(F.count(F.lit(1)).alias("lines")).select(
        F.lit(service).alias("service"), BATCH, F.col("year").cast("int"), F.col("month").cast("int"), "lines"
    )


# ---- jobs over a directory of record tables ---------------------------------------------------


def _curate_job(spark: SparkSession, source_dir: str, service: str) -> DataFrame:
    root = run_dir(spark, "tables")
    raw = read_records(spark, source_dir, service)
    result = load_service(spark, raw, service, root)
    audit = cleaning_audit(raw, result.table.read(), service)
    audit.write.mode("overwrite").parquet(f"{root}/cleaning_audit/{service}")
    return stored_view(result.table, service)


def run_curate_fhv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _curate_job(spark, source_dir, "fhv")


def run_curate_green(spark: SparkSession, source_dir: str) -> DataFrame:
    return _curate_job(spark, source_dir, "green")


def run_curate_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    return _curate_job(spark, source_dir, "yellow")


def run_load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_zones(spark, TripSource(spark, source_dir).zones(), run_dir(spark, "tables"))


def run_load_services(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_services(spark, source_dir, ["taxi", "fhv", "green", "yellow"], run_dir(spark, "tables"))


def run_table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    loaded = load_services(spark, source_dir, list(SERVICES), run_dir(spark, "tables"))
    return loaded.select("table_name", "num_rows", "num_columns")


def run_replace_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """All yellow batches, then March and July again: each batch ends up present once."""
    raw = read_records(spark, source_dir, "yellow")
    names = batch_names(raw)
    again = [b for b in names if b.endswith(("-03.csv.gz", "-07.csv.gz"))]
    return replace_batches(spark, source_dir, "yellow", [None, again, again], run_dir(spark, "tables"))


def run_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every batch of every service, then March and July again, and list all loads."""
    root, tables = run_dir(spark, "tables"), []
    for service in SERVICES:
        raw = read_records(spark, source_dir, service)
        load_service(spark, raw, service, root)
        again = [b for b in batch_names(raw) if b.endswith(("-03.csv.gz", "-07.csv.gz"))]
        tables.append((spec(service).table_name, load_service(spark, raw, service, root, batches=again).table))
    return load_history(tables)


def run_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per batch before and after cleaning, written as a table and read back."""
    src = TripSource(spark, source_dir)
    audit = union_all([cleaning_audit(src.records(s), src.curated(s), s) for s in SERVICES])
    path = f"{run_dir(spark, 'tables')}/cleaning_audit"
    audit.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine(rows: DataFrame, service: str, root: str) -> DataFrame:
    """Write rejected rows, possibly none, and read back their service, batch and reason."""
    path = f"{root}/quarantine/{service}"
    rows.write.mode("overwrite").partitionBy(BATCH).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(F.lit(service).alias("service"), BATCH, "reason")


def run_invalid_trip_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected green and yellow rows go to a quarantine table; report counts from it."""
    src = TripSource(spark, source_dir)
    root = run_dir(spark, "tables")
    return quarantine_counts(union_all([quarantine(rejected_rows(src.typed(s), s), s, root) for s in ("green", "yellow")]))


def run_land_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "landing")
    out = []
    for s in SERVICES:
        path = land_records(spark, read_records(spark, source_dir, s), s, root)
        out.append(landed_lines(spark, path, s))
    return union_all(out)


LAND_TRIP_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS service, source_file, CAST(regexp_extract(source_file, '_([0-9]{{4}})-([0-9]{{2}})[.]', 1) "
    f"AS INTEGER) AS year, CAST(regexp_extract(source_file, '_([0-9]{{4}})-([0-9]{{2}})[.]', 2) AS INTEGER) "
    f"AS month, count(*) AS lines FROM {n}_trip_records GROUP BY source_file"
    for n in SERVICES
)

_STORED = {
    n: ", ".join(f'"{c}"' for c in spec(n).stored_columns) for n in SERVICES
}
CURATE_FHV_SQL = CURATED_TRIPS_SQL + f"SELECT {_STORED['fhv']} FROM fhv_c"
CURATE_GREEN_SQL = CURATED_TRIPS_SQL + f"SELECT {_STORED['green']} FROM green_c"
CURATE_YELLOW_SQL = CURATED_TRIPS_SQL + f"SELECT {_STORED['yellow']} FROM yellow_c"
LOAD_ZONES_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

BATCH_ROWS_SQL_TEMPLATE = (
    "SELECT '{service}' AS service, source_file, count(*) AS num_rows FROM {service}_c GROUP BY source_file"
)
REPLACE_BATCHES_SQL = CURATED_TRIPS_SQL + BATCH_ROWS_SQL_TEMPLATE.format(service="yellow")
TABLE_STATS_SQL = CURATED_TRIPS_SQL + " UNION ALL ".join(
    f"SELECT '{spec(n).table_name}' AS table_name, count(*) AS num_rows, "
    f"CAST({len(spec(n).stored)} AS INTEGER) AS num_columns FROM {n}_c"
    for n in SERVICES
)
LOAD_SERVICES_SQL = CURATED_TRIPS_SQL + (
    f"SELECT 'taxi' AS service, '{ZONE_TABLE_NAME}' AS table_name, count(*) AS num_rows, "
    f"CAST({len(ZONE_COLUMNS)} AS INTEGER) AS num_columns FROM taxi_zones UNION ALL "
    + " UNION ALL ".join(
        f"SELECT '{n}', '{spec(n).table_name}', count(*), CAST({len(spec(n).stored)} AS INTEGER) FROM {n}_c"
        for n in SERVICES
    )
)
