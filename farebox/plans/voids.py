"""Charges that a void line took back.

A void repeats the line of an earlier charge with the sign of its amounts changed. Cleaning drops the void, as its
fare isn't above 0, and keeps the charge. Lines that agree in all that identifies a trip are interchangeable, so the
most pairs of void and charge are the smaller of their two numbers: counting replaces any search for partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.fields import cents
from farebox.operators.cleaning import deduplicated, positive_condition
from farebox.sources.records import typed_records
from farebox.specs import spec

#: What a void and its charge have in common, besides the size of the total.
TRIP = ("vendor_id", "pickup_time", "dropoff_time", "pickup_location_id", "dropoff_location_id", "distance")


def voided_charges(raw: DataFrame, service: str) -> DataFrame:
    """For each dropoff zone with a void: voids, those that took back a charge, and the total of these charges.

    ``raw`` holds the export lines of a taxi service. Equal lines of a batch count once. A charge is a line that
    curation keeps, with a total above 0. A void may take back a charge of another batch.
    """
    s = spec(service)
    void = F.col("total_amount") < 0
    charge = positive_condition(s.positive) & (F.col("total_amount") > 0)
    lines = deduplicated(typed_records(raw, service).where(void | charge), service)
    trip = [F.col(c).alias(s.stored_name(c)) for c in s.raw_columns if s.stored_name(c) in TRIP]
    lines = lines.select(*trip, F.abs("total_amount").alias("total"), void.cast("long").alias("void"))
    equal = lines.groupBy(*TRIP, "total").agg(F.sum("void").alias("voids"), F.sum(1 - F.col("void")).alias("charges"))
    paired = equal.where("voids > 0").withColumn("matched", F.least("voids", "charges"))
    return paired.groupBy(F.lit(service).alias("service"), "dropoff_location_id").agg(
        F.sum("voids").alias("voids"), F.sum("matched").alias("matched"),
        (F.sum(F.col("matched") * cents(F.col("total"))) / 100).alias("amount"),
    )
