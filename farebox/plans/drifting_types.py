"""Exports whose column types change from batch to batch.

Tools that write one Parquet file per export take each column's type from that export's own fields: a
whole-number column with a gap becomes ``double``, one without any value too. Such batches can't be read
together. Here each batch lands with its own types, the columns that differ from the declared types are
reported, and all batches are then united in the declared types.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.fields import present_sql
from farebox.sources.records import conform_types
from farebox.specs import AMOUNT, BATCH, WHOLE, spec

#: What a column can land as. A field asks for the first that holds it; the column takes the last one asked for.
LANDED_TYPES = ("bigint", "double", "string")
DECLARED_TYPES = {WHOLE: "bigint", AMOUNT: "double"}  # text and times arrive as text
DRIFT = "service string, source_file string, column_name string, landed_type string, declared_type string"


def _place_sql(column: str) -> str:
    """The place in LANDED_TYPES that one field asks for."""
    whole = f"`{column}` RLIKE r'^-?[0-9]+\\z' AND TRY_CAST(`{column}` AS BIGINT) IS NOT NULL"
    number = f"coalesce({present_sql(column)} RLIKE r'^-?[0-9]+([.][0-9]+)?\\z', true)"
    return f"CASE WHEN {whole} THEN 0 WHEN {number} THEN 1 ELSE 2 END"


def layouts(raw: DataFrame, service: str) -> tuple[dict[tuple[str, ...], list[str]], int]:
    """The batches that share the same column types, by these types, and the number of all lines."""
    places = F.array(*[F.max(F.expr(_place_sql(c))) for c in spec(service).raw_columns])
    batches, lines = defaultdict(list), 0
    for r in raw.groupBy(BATCH).agg(places.alias("places"), F.count("*").alias("lines")).collect():
        batches[tuple(LANDED_TYPES[p] for p in r.places)].append(r[BATCH])
        lines += r.lines
    return batches, lines


def unite_batches(raw: DataFrame, service: str, folder: str) -> DataFrame:
    """Land and unite the batches of ``raw``; returns the columns whose landed type isn't the declared one.

    Batches land under ``folder``/landed, those with the same types in one write, and all lines end up in
    ``folder``/united. Raises an error if any line is missing there, or if a present field can't take its
    declared type. An empty table gives no rows and writes nothing.
    """
    spark, columns = raw.sparkSession, spec(service).raw
    batches, lines = layouts(raw, service)
    drift = []
    for number, (types, names) in enumerate(batches.items()):
        path = f"{folder}/landed/{number}"
        fields = [f"CAST({present_sql(c)} AS {t}) AS `{c}`" for (c, _), t in zip(columns, types, strict=True)]
        own = raw.where(F.col(BATCH).isin(names)).selectExpr(BATCH, *fields)
        own.hint("rebalance", BATCH).write.partitionBy(BATCH).parquet(path)
        landed = spark.read.parquet(path).withColumn(BATCH, F.col(BATCH).cast("string"))
        found = {f.name: f.dataType.simpleString() for f in landed.schema}
        declared = {c: DECLARED_TYPES.get(kind, "string") for c, kind in columns}
        drift += [(service, name, c, found[c], t) for name in names for c, t in declared.items() if found[c] != t]
        conform_types(landed, service).write.mode("append").parquet(f"{folder}/united")
    united = spark.read.parquet(f"{folder}/united").count() if batches else 0
    if united != lines:
        raise ValueError(f"{service}: {lines} lines landed, but {united} were united")
    return spark.createDataFrame(drift, DRIFT)
