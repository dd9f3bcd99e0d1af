"""Structured Streaming versions of the landing, curation and running totals.

Record rows arrive as Parquet files in a folder, in any order and grouping. Every query keeps
its progress in a checkpoint folder, so a restart resumes where the last committed micro-batch
ended: it neither skips nor repeats input.

* landing appends typed rows to a Parquet file sink (exactly-once through the sink's log);
* deduplication keeps, per batch, a digest of each distinct typed line in the state store;
* running totals (pickups per hour, revenue per zone) are stateful aggregations with no
  watermark, since no row may be dropped for arriving late; each trigger writes the small
  result table (one row per service-hour or per zone name) anew beside the earlier ones;
* incremental curation stages typed rows per batch and publishes a batch to the stored table once
  all its lines have arrived, so readers never see a part of a batch, and after the last trigger
  the table equals the batch job's output.

Deduplication state grows with the distinct lines seen, by a digest for each; for large inputs use a disk-backed state
store (RocksDB), which :func:`prefer_disk_state` selects unless the session chose one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.fields import batch_month, batch_year, cents, typed_sql
from farebox.functions.time_features import hour_start
from farebox.operators.cleaning import curate, positive_condition
from farebox.operators.tables import BatchTable
from farebox.session import prefer_compiled_methods, run_dir
from farebox.sources.records import read_records, record_path, record_schema, typed_records
from farebox.specs import BATCH, SERVICES, TEXT, spec

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a provider."""
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB)


def record_stream(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Raw record rows of one service arriving as Parquet files in ``folder``, which may be a pattern."""
    prefer_compiled_methods(spark)
    return spark.readStream.schema(record_schema(service)).option("maxFilesPerTrigger", 64).parquet(folder)


def _table_stream(spark: SparkSession, source_dir: str, service: str) -> DataFrame:
    """A record table as a stream, whether it is one file or a folder of them.

    A stream takes a single file only where a pattern finds it, so the name ends in a set of one letter.
    """
    path = record_path(source_dir, service)
    return record_stream(spark, f"{path[:-1]}[{path[-1]}]", service)


def _run(query) -> None:
    query.awaitTermination()


def dedup_stream(typed: DataFrame) -> DataFrame:
    """Keep the first of each group of rows equal in every typed field, within a batch."""
    return typed.withColumn("_line", line_digest(typed)).dropDuplicates([BATCH, "_line"]).drop("_line")


def line_digest(typed: DataFrame) -> Column:
    """A digest of all typed fields. Missing fields are left out by name, so they differ from any text."""
    # adding zero makes 0.0 of -0.0, which equals it
    fields = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in typed.dtypes]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def curated_counts_stream(typed: DataFrame, service: str) -> DataFrame:
    """Rows that reach the curated table (row counts only need dedup and the filter)."""
    s = spec(service)
    rows = typed
    if s.positive:
        rows = rows.where(positive_condition(s.positive))
    return dedup_stream(rows).drop(*s.dropped)


# ---- landing ---------------------------------------------------------------------------------


def land_stream(records: DataFrame, service: str, out_path: str, checkpoint: str, once: bool = True):
    typed = typed_records(records, service).withColumns(
        {"year": batch_year(F.col(BATCH)), "month": batch_month(F.col(BATCH))}
    )
    writer = (
        typed.writeStream.format("parquet")
        .partitionBy("year", "month")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(out_path)


def run_stream_land_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.plans.loads import landed_lines
    from farebox.plans.trips import union_all

    root = run_dir(spark, "stream-landing")
    parts = []
    for s in SERVICES:
        out = f"{root}/landed/{s}"
        _run(land_stream(_table_stream(spark, source_dir, s), s, out, f"{root}/_checkpoints/{s}"))
        parts.append(landed_lines(spark, out, s))
    return union_all(parts)


# ---- deduplication ---------------------------------------------------------------------------


def dedup_records_stream(records: DataFrame, service: str) -> DataFrame:
    """Distinct lines per batch, as raw text; the key is the typed line (missing equals missing)."""
    s = spec(service)
    fields = [BATCH, *s.raw_columns]
    raw = records.select(*fields, F.struct(*fields).alias("_raw"))
    typed = raw.select("_raw", *[F.expr(typed_sql(c, kind)).alias(c) for c, kind in ((BATCH, TEXT), *s.raw)])
    keyed = typed.select("_raw", line_digest(typed.drop("_raw")).alias("_line"))
    return keyed.select("_raw.*", "_line").dropDuplicates([BATCH, "_line"]).drop("_line")


def run_stream_dedup_records(spark: SparkSession, source_dir: str) -> DataFrame:
    prefer_disk_state(spark)
    root = run_dir(spark, "stream-dedup")
    out = f"{root}/yellow_distinct"
    stream = dedup_records_stream(_table_stream(spark, source_dir, "yellow"), "yellow")
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/dedup")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )
    _run(query)
    return spark.read.parquet(out)


# ---- running totals --------------------------------------------------------------------------


def _write_totals(path: str):
    """Each trigger's totals become one file of their own, which appears whole; a replay writes the same file."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{path}/trigger={epoch}")

    return write


def latest_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals of the last trigger that finished."""
    totals = spark.read.parquet(path)
    return totals.where(F.col("trigger") == F.lit(totals.agg(F.max("trigger")).first()[0])).drop("trigger")


def hourly_pickups_stream(streams: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for service, records in streams.items():
        rows = curated_counts_stream(typed_records(records, service), service)
        s = spec(service)
        parts.append(
            rows.select(F.lit(service).alias("service"), hour_start(s.pickup).alias("window_start"))
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("service", "window_start").agg(F.count(F.lit(1)).alias("trips"))


def run_stream_hourly_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    prefer_disk_state(spark)
    root = run_dir(spark, "stream-hourly")
    out = f"{root}/hourly_pickups"
    agg = hourly_pickups_stream({s: _table_stream(spark, source_dir, s) for s in SERVICES})
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_write_totals(out))
        .option("checkpointLocation", f"{root}/_checkpoints/hourly")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return latest_totals(spark, out).select("service", "window_start", "trips")


def zone_revenue_stream(streams: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    parts = []
    for service, records in streams.items():
        rows = curated_counts_stream(typed_records(records, service), service)
        parts.append(rows.select(F.col("DOLocationID").alias("dropoff_location_id"), F.col("total_amount")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    z = zones.select("LocationID", F.col("Zone").alias("zo"))
    joined = union.join(z, union["dropoff_location_id"] == z["LocationID"], "inner")
    return joined.groupBy("zo").agg(F.sum(cents(F.col("total_amount"))).alias("total_cents"))


def run_stream_zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    from farebox.sources.records import zone_path

    prefer_disk_state(spark)
    root = run_dir(spark, "stream-zone-revenue")
    out = f"{root}/zone_revenue"
    zones = spark.read.parquet(zone_path(source_dir))
    agg = zone_revenue_stream({s: _table_stream(spark, source_dir, s) for s in ("green", "yellow")}, zones)
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_write_totals(out))
        .option("checkpointLocation", f"{root}/_checkpoints/zone_revenue")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return latest_totals(spark, out).select("zo", (F.col("total_cents") / F.lit(100.0)).alias("total"))


# ---- incremental curation --------------------------------------------------------------------


class IncrementalCuration:
    """foreachBatch handler: stage a micro-batch, then publish the batches that have arrived whole.

    ``lines`` (source_file, lines) says how many lines each batch has. A batch that it doesn't list
    stays staged. Both steps are idempotent, so a micro-batch replayed after a failure changes
    nothing: staging overwrites its own (batch, epoch) partitions, and a batch's new load supersedes
    the previous one in the stored table.
    """

    def __init__(self, lines: DataFrame, service: str, root: str):
        self.lines, self.service = lines, service
        self.staging = f"{root}/_staging/{service}"
        s = spec(service)
        self.table = BatchTable(lines.sparkSession, f"{root}/{s.table_name}", list(s.stored))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        typed = typed_records(batch, self.service).withColumn("epoch", F.lit(epoch))
        (
            typed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, "epoch")
            .parquet(self.staging)
        )
        staged = batch.sparkSession.read.schema(typed.schema).parquet(self.staging)
        touched = staged.where(F.col("epoch") == epoch).select(BATCH).distinct()
        arrived = staged.join(touched, BATCH, "left_semi").groupBy(BATCH).agg(F.count("*").alias("arrived"))
        whole = sorted(r[0] for r in arrived.join(self.lines, BATCH).where("arrived >= lines").select(BATCH).collect())  # one per export file
        if whole:
            rows = staged.where(F.col(BATCH).isin(whole)).select(BATCH, *spec(self.service).raw_columns)
            self.table.write_batches(curate(rows, self.service), whole)


def curate_stream(records: DataFrame, lines: DataFrame, service: str, root: str, checkpoint: str):
    """Curate arriving ``records``; ``lines`` (source_file, lines) tells when a batch is whole."""
    handler = IncrementalCuration(lines, service, root)
    query = (
        records.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, handler.table


def run_stream_curate_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-curate")
    lines = read_records(spark, source_dir, "yellow").groupBy(BATCH).agg(F.count("*").alias("lines"))
    query, table = curate_stream(
        _table_stream(spark, source_dir, "yellow"), lines, "yellow", root, f"{root}/_checkpoints/curate_yellow"
    )
    _run(query)
    return table.read().select(*spec("yellow").stored_columns)


# ---- the final results in SQL, as an independent check --------------------------------------

def _final_sql():
    from farebox.plans.loads import CURATE_YELLOW_SQL, LAND_TRIP_FILES_SQL
    from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL

    hourly = CURATED_TRIPS_SQL + (
        "SELECT service, date_trunc('hour', pickup_time) AS window_start, count(*) AS trips "
        "FROM all_c GROUP BY 1, 2"
    )
    revenue = CURATED_TRIPS_SQL + (
        "SELECT z.Zone AS zo, CAST(sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total "
        "FROM all_c t JOIN taxi_zones z ON t.dropoff_location_id = z.LocationID "
        "WHERE t.service IN ('green', 'yellow') GROUP BY z.Zone"
    )
    return LAND_TRIP_FILES_SQL, CURATE_YELLOW_SQL, hourly, revenue


STREAM_LAND_NEW_FILES_SQL, STREAM_CURATE_YELLOW_SQL, STREAM_HOURLY_PICKUPS_SQL, STREAM_ZONE_REVENUE_SQL = _final_sql()
