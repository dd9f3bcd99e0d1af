"""How far the values of each numeric column moved from one monthly batch to the next.

The measure is the largest difference between the two batches' cumulative shares (Kolmogorov and Smirnov's).
Values are counted first, so what is sorted is one row for each distinct value, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.fields import batch_month, batch_year
from farebox.plans.curated_trips_sql import CURATED_TRIPS_SQL
from farebox.plans.trips import TripSource, union_all
from farebox.specs import BATCH, SERVICES, spec

COMPARED = (
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
)


def batch_value_drift(typed: DataFrame, service: str) -> DataFrame:
    """service, source_file, column_name, present and present_before (values of either batch) and drift.

    ``typed`` has one service's records with raw column names. ``duration`` stands for the seconds from
    pickup to dropoff. A batch without one for the month before has no rows.
    """
    s = spec(service)
    columns = [c for c in COMPARED if c in s.raw_columns]
    fields = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    duration = f"'duration', CAST(timestampdiff(SECOND, `{s.pickup}`, `{s.dropoff}`) AS DOUBLE)"
    values = typed.selectExpr(f"`{BATCH}`", f"stack({len(columns) + 1}, {', '.join(filter(None, (fields, duration)))}) AS (column_name, value)")
    counts = values.groupBy(BATCH, "column_name", "value").agg(F.count("value").alias("n"))
    month = batch_year(F.col(BATCH)) * 12 + batch_month(F.col(BATCH))
    # each count speaks for its own month, and for the month after as what was before
    sides = F.explode(F.array(
        F.struct(F.lit(0).alias("later"), F.col(BATCH).alias("own"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.lit(1).alias("later"), F.lit(None).cast("string").alias("own"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")),
    ))
    sided = counts.withColumn("month", month).select("month", "column_name", "value", sides.alias("s"))
    both = sided.groupBy((F.col("month") + F.col("s.later")).alias("month"), "column_name", "value").agg(
        F.max("s.own").alias("own"), F.max("s.later").alias("follows"), F.sum("s.now").alias("now"), F.sum("s.before").alias("before")
    )
    group = Window.partitionBy("month", "column_name")
    upto = group.orderBy(F.col("value").asc_nulls_first())
    share = lambda side: F.sum(side).over(upto) / F.nullif(F.sum(side).over(group), F.lit(0))
    apart = both.withColumn("apart", F.abs(share("now") - share("before")))
    drift = apart.groupBy("month", "column_name").agg(
        F.max("own").alias(BATCH), F.max("follows").alias("follows"), F.sum("now").alias("present"),
        F.sum("before").alias("present_before"), F.max("apart").alias("drift"),
    )
    known = drift.where(F.col(BATCH).isNotNull() & (F.col("follows") == 1))
    return known.select(F.lit(service).alias("service"), BATCH, "column_name", "present", "present_before", "drift")


def run_batch_value_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    source = TripSource(spark, source_dir)
    return union_all([batch_value_drift(source.typed(s), s) for s in SERVICES])


def _fields_sql(service: str) -> str:
    s = spec(service)
    parts = {c: f'CAST("{c}" AS DOUBLE)' for c in COMPARED if c in s.raw_columns}
    parts["duration"] = f'epoch("{s.dropoff}") - epoch("{s.pickup}")'
    return " UNION ALL ".join(f"SELECT '{service}' AS service, source_file, '{c}' AS column_name, {v} AS value FROM {service}_t" for c, v in parts.items())


BATCH_VALUE_DRIFT_SQL = CURATED_TRIPS_SQL + f", fields AS ({' UNION ALL '.join(map(_fields_sql, SERVICES))})" + """, batches AS (
  SELECT service, source_file, column_name, count(value) AS present, CAST(regexp_extract(source_file, '-([0-9]{2})[.]', 1) AS INT) AS month
  FROM fields GROUP BY ALL
), pairs AS (
  SELECT b.*, a.source_file AS earlier, a.present AS present_before
  FROM batches b JOIN batches a ON a.service = b.service AND a.column_name = b.column_name AND a.month = b.month - 1
), counted AS (
  SELECT p.service, p.source_file, p.column_name, value, count(*) FILTER (f.source_file = p.source_file) / any_value(p.present)
    - count(*) FILTER (f.source_file = earlier) / any_value(p.present_before) AS more
  FROM pairs p JOIN fields f ON f.service = p.service AND f.column_name = p.column_name AND f.source_file IN (p.source_file, earlier)
  WHERE value IS NOT NULL AND p.present > 0 AND p.present_before > 0 GROUP BY ALL
), apart AS (
  SELECT service, source_file, column_name, abs(sum(more) OVER (PARTITION BY service, source_file, column_name ORDER BY value)) AS d FROM counted
)
SELECT p.service, p.source_file, p.column_name, p.present, p.present_before, max(d) AS drift
FROM pairs p LEFT JOIN apart USING (service, source_file, column_name) GROUP BY ALL
"""
