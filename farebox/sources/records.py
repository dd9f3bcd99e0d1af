"""Reading the raw record tables: one row per export line, every field as text.

A record table holds the lines of a service's monthly exports, with ``source_file`` naming the
export (the batch). :func:`typed_records` types the fields by name, following the reading rule
of :mod:`farebox.functions.fields`; columns are always bound by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.fields import bad_sql, batch_month, batch_year, parsed_type, typed_sql
from farebox.session import prefer_compiled_methods
from farebox.specs import BATCH, POSITION_TABLE, RECORD_TABLES, SERVICES, TIME, WHOLE, ZONE_TABLE, spec


def record_path(source_dir: str, service: str) -> str:
    """Path of a service's record table under a directory of Parquet tables."""
    spec(service)
    return f"{source_dir.rstrip('/')}/{RECORD_TABLES[service]}.parquet"


def zone_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/{ZONE_TABLE}.parquet"


def position_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/{POSITION_TABLE}.parquet"


def record_schema(service: str) -> str:
    """The record table schema: the batch column and every raw field, all text."""
    return ", ".join(f"`{c}` string" for c in [BATCH] + spec(service).raw_columns)


def read_records(spark: SparkSession, source_dir: str, service: str) -> DataFrame:
    """The raw record table of one service (all text), read by column name."""
    prefer_compiled_methods(spark)
    return spark.read.schema(record_schema(service)).parquet(record_path(source_dir, service))


def _check_columns(raw: DataFrame, service: str) -> None:
    wanted = [BATCH] + spec(service).raw_columns
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise ValueError(f"{service} records lack columns {missing}")


def typed_records(raw: DataFrame, service: str) -> DataFrame:
    """Type every raw field by name; the batch column comes first and keeps its text.

    Untypable present text fails the job with an error naming the column.
    """
    _check_columns(raw, service)
    s = spec(service)
    return raw.selectExpr(f"`{BATCH}`", *[f"{typed_sql(c, kind)} AS `{c}`" for c, kind in s.raw])


def bad_field_flags(raw: DataFrame, service: str) -> DataFrame:
    """Batch column plus one boolean per raw column: present but untypable."""
    _check_columns(raw, service)
    s = spec(service)
    return raw.selectExpr(f"`{BATCH}`", *[f"{bad_sql(c, kind)} AS `{c}`" for c, kind in s.raw])


def batches(raw: DataFrame, service: str) -> DataFrame:
    """Distinct batches of one service's records, with year and month parsed from the name."""
    return (
        raw.select(BATCH)
        .distinct()
        .select(
            F.lit(service).alias("service"),
            F.col(BATCH),
            batch_year(F.col(BATCH)).alias("year"),
            batch_month(F.col(BATCH)).alias("month"),
        )
    )


def list_batches(spark: SparkSession, source_dir: str, services=SERVICES) -> DataFrame:
    """Batches present for each service; each service reads exactly its own record table."""
    frames = [batches(read_records(spark, source_dir, s), s) for s in services]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conform_types(df: DataFrame, service: str) -> DataFrame:
    """Type a batch whose columns arrive as text, whole numbers or doubles, by column name.

    Text is read with the field rule. A whole-number field stored as double must hold whole
    values (anything else fails the job, naming the column) and becomes bigint. Amounts become
    double, and time text becomes ``timestamp_ntz``. A time column without values may have any type.
    """
    s = spec(service)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    exprs = [f"`{BATCH}`"]
    for c, kind in s.raw:
        have = types.get(c)
        if have is None:
            raise ValueError(f"{service} batch lacks column {c}")
        if have == "string":
            exprs.append(f"{typed_sql(c, kind)} AS `{c}`")
        elif kind == WHOLE and have in ("double", "float"):
            message = f"'cannot read {c} as whole: value is not a whole number'"
            exprs.append(
                f"CASE WHEN `{c}` IS NULL OR isnan(`{c}`) THEN CAST(NULL AS BIGINT) "
                f"WHEN `{c}` = floor(`{c}`) THEN CAST(`{c}` AS BIGINT) "
                f"ELSE CAST(raise_error({message}) AS BIGINT) END AS `{c}`"
            )
        elif kind == TIME and not have.startswith("timestamp"):
            exprs.append(f"CAST(CAST(`{c}` AS STRING) AS {parsed_type(kind)}) AS `{c}`")
        else:
            exprs.append(f"CAST(`{c}` AS {parsed_type(kind)}) AS `{c}`")
    return df.selectExpr(*exprs)


def read_parquet_batches(spark: SparkSession, paths: list[str], service: str) -> DataFrame:
    """Record rows from Parquet files written elsewhere, whose column types may differ by file.

    One read over files with conflicting types fails (neither schema merging nor an explicit
    schema reconciles bigint with double), so files are grouped by their own schema (a footer
    read per file, so the cost follows the number of files, not their size). Each group is
    read and typed by name, and the groups are unioned by name.
    """
    groups: dict[str, list[str]] = {}
    for p in paths:
        groups.setdefault(spark.read.parquet(p).schema.simpleString(), []).append(p)
    frames = [conform_types(spark.read.parquet(*files), service) for files in groups.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
