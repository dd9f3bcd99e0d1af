"""What follows from reloading batches: a summary to bring up to date, and corrections to report.

Both go by the load log of the stored tables, so they read only batches that were loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.fields import cents, money_sum
from farebox.operators.tables import LOAD, BatchTable
from farebox.plans.loads import service_table
from farebox.plans.trips import union_all
from farebox.specs import BATCH, SERVICES, spec

SUMMARY_KEYS = (("season", "string"), ("pickup_timeofday", "string"), ("day_of_week", "string"), ("dropoff_location_id", "bigint"))
SUMMARY_COLUMNS = [*SUMMARY_KEYS, ("trips", "bigint"), ("amount", "double")]


def summary_table(spark: SparkSession, root: str, service: str) -> BatchTable:
    return BatchTable(spark, f"{root.rstrip('/')}/summary/{spec(service).table_name}", SUMMARY_COLUMNS)


def _amount(service: str) -> Column:
    """What a trip cost, null where the service doesn't say."""
    return F.col("total_amount") if "total_amount" in spec(service).stored_columns else F.lit(None).cast("double")


def refresh_trip_summary(spark: SparkSession, root: str, service: str) -> list[str]:
    """Summarise the batches whose current load isn't summarised yet, and return their names.

    The summary of a batch notes the load that it was made from. It replaces the batch's earlier summary
    as a whole, so nothing of a replaced load remains; a refresh that was stopped is made up for by the next.
    """
    trips, summary = service_table(spark, root, service), summary_table(spark, root, service)
    done = summary.committed().select(BATCH, F.col("made_from").alias("summarised"))
    stale = trips.committed().join(done, BATCH, "left").where(~F.col(LOAD).eqNullSafe(F.col("summarised")))
    loads = dict(stale.select(BATCH, LOAD).collect())  # one per new load
    if not loads:
        return []
    groups = trips.read(loads).withColumn("paid", _amount(service)).groupBy(BATCH, *[c for c, _ in SUMMARY_KEYS])
    rows = groups.agg(F.count("*").alias("trips"), money_sum(F.col("paid")).alias("amount"))
    return summary.write_batches(rows, sorted(loads), made_from=loads)


def trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary: trips and amount for each service, batch, season, period, weekday and dropoff zone."""
    keys = [c for c, _ in SUMMARY_COLUMNS]
    return union_all([summary_table(spark, root, s).read().select(F.lit(s).alias("service"), BATCH, *keys) for s in SERVICES])


def batch_corrections(table: BatchTable, service: str) -> DataFrame:
    """What the last reload of each batch changed, for each pickup day with a trip added or removed.

    Trips are compared in all columns and counted with their repeats. Both loads are added up together,
    equal trips first, so one shuffle compares them. Batches that were loaded once have no rows.
    """
    before = dict(table.committed(back=1).select(BATCH, LOAD).collect())  # one per reloaded batch
    now = {r[0]: r[1] for r in table.committed().select(BATCH, LOAD).collect() if r[0] in before}
    trip = F.struct(*spec(service).stored_columns).alias("trip")
    sides = [
        table.read(loads).select(BATCH, trip, F.lit(old).alias("before"), F.lit(1 - old).alias("now"))
        for loads, old in ((before, 1), (now, 0))
    ]
    counts = union_all(sides).groupBy(BATCH, "trip").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    change = F.col("now") - F.col("before")
    paid = F.coalesce(cents(F.col("trip.total_amount")), F.lit(0)) if "total_amount" in spec(service).stored_columns else F.lit(0)
    days = counts.groupBy(BATCH, F.col("trip.pickup_time").cast("date").alias("pickup_date")).agg(
        F.sum("before").alias("trips_before"), F.sum("now").alias("trips_now"),
        F.sum(F.greatest(change, F.lit(0))).alias("added"), F.sum(F.greatest(-change, F.lit(0))).alias("removed"),
        (F.sum(change * paid) / 100).cast("double").alias("amount_change"),
    )
    return days.where("added > 0 OR removed > 0").select(F.lit(service).alias("service"), "*")
