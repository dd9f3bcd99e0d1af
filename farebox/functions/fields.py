"""Column expressions that read raw export text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never leave the JVM. The reading rule:

* a field is missing when null or one of :data:`farebox.specs.MISSING_TOKENS` (exact text);
* whole-number fields accept '7' or '7.0' and fail the job on any other present text;
* amounts read as double and fail on text that is not a plain decimal number;
* times are 'yyyy-MM-dd HH:mm:ss' wall-clock values, read as ``timestamp_ntz`` so that no
  session time zone or daylight-saving rule can shift them.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.specs import AMOUNT, MISSING_TOKENS, TEXT, TIME, WHOLE

WHOLE_PATTERN = r"^-?[0-9]+(\.0*)?\z"
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Expressions are written as Spark SQL text and turned into a Column with one call, which keeps
# plan building fast for wide records; the text is built once per (column, kind).

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_TYPES = {TEXT: "STRING", WHOLE: "BIGINT", AMOUNT: "DOUBLE", TIME: "TIMESTAMP_NTZ"}


def _quote(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_MISSING_ARRAY = f"array({_TOKENS_SQL})"


def _missing_sql(column: str) -> str:
    c = _quote(column)
    return f"({c} IS NULL OR array_contains({_MISSING_ARRAY}, {c}))"


@lru_cache(maxsize=None)
def present_sql(column: str) -> str:
    return f"CASE WHEN {_missing_sql(column)} THEN NULL ELSE {_quote(column)} END"


@lru_cache(maxsize=None)
def _checked_sql(column: str, kind: str) -> str:
    """The typed value of present text, or NULL when the text cannot be typed."""
    c = _quote(column)
    if kind == WHOLE:
        return f"CASE WHEN {c} RLIKE {_sql_string(WHOLE_PATTERN)} THEN TRY_CAST(substring_index({c}, '.', 1) AS BIGINT) END"
    if kind == AMOUNT:
        return f"CASE WHEN {c} RLIKE {_sql_string(AMOUNT_PATTERN)} THEN TRY_CAST({c} AS DOUBLE) END"
    if kind == TIME:
        return f"CASE WHEN {c} RLIKE {_sql_string(TIME_PATTERN)} THEN TRY_CAST({c} AS TIMESTAMP_NTZ) END"
    raise ValueError(f"unknown field kind {kind!r}")


@lru_cache(maxsize=None)
def typed_sql(column: str, kind: str) -> str:
    """SQL of :func:`typed`."""
    c = _quote(column)
    if kind == TEXT:
        return present_sql(column)
    message = _sql_string(f"cannot read {column} as {kind}: text is not {kind}")
    return (
        f"coalesce({_checked_sql(column, kind)}, "
        f"if({_missing_sql(column)}, NULL, CAST(raise_error({message}) AS {_TYPES[kind]})))"
    )


@lru_cache(maxsize=None)
def bad_sql(column: str, kind: str) -> str:
    """SQL of :func:`is_bad`."""
    if kind == TEXT:
        return "false"
    return f"(NOT {_missing_sql(column)} AND {_checked_sql(column, kind)} IS NULL)"


def present(text: Column | str) -> Column:
    """The text itself, or NULL when it is one of the missing-value tokens (by column name)."""
    return F.expr(present_sql(_name(text)))


def is_bad(text: Column | str, kind: str) -> Column:
    """True when the field is present but cannot be typed as ``kind``."""
    return F.expr(bad_sql(_name(text), kind))


def typed(text: Column | str, kind: str, column: str | None = None) -> Column:
    """Type one raw field; untypable present text raises an error naming the column.

    The expression is kept small on purpose: a wide record has a couple of dozen fields, and the
    generated code for all of them must stay under the JIT's method-size limit.
    """
    return F.expr(typed_sql(column or _name(text), kind))


def _name(text: Column | str) -> str:
    if isinstance(text, str):
        return text
    raise TypeError("pass the raw column name")


def parsed_type(kind: str) -> str:
    return {TEXT: "string", WHOLE: "bigint", AMOUNT: "double", TIME: "timestamp_ntz"}[kind]


def batch_year(batch: Column) -> Column:
    """Year of a batch, parsed from its export file name ``{service}_tripdata_YYYY-MM.csv.gz``."""
    return F.regexp_extract(batch, r"_(\d{4})-(\d{2})\.", 1).cast("int")


def batch_month(batch: Column) -> Column:
    """Month (1-12) of a batch, parsed from its export file name."""
    return F.regexp_extract(batch, r"_(\d{4})-(\d{2})\.", 2).cast("int")


def batch_file_name(service: Column, year: Column, month: Column) -> Column:
    """Export file name of a service-month, e.g. ``green_tripdata_2019-03.csv.gz``."""
    return F.format_string("%s_tripdata_%04d-%02d.csv.gz", service, year, month)


def cents(amount: Column) -> Column:
    """An amount as a whole number of cents, so that sums are exact and order-independent."""
    return F.rint(amount * 100).cast("bigint")


def money_sum(amount: Column) -> Column:
    """Sum of an amount, exact to the cent, returned as double (NULL when no amount is present)."""
    return F.sum(cents(amount)) / F.lit(100.0)
