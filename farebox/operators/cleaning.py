"""Per-batch cleaning: deduplication, rate-code imputation, validity filter, stored schema.

The order matters and is kept exactly: deduplicate every raw field within a batch, drop the
columns the stored table does not keep, fill a missing rate code with the batch's most common
code (counted over the deduplicated rows, before any filter), then keep only rows whose
positive columns are above 0.

Scale notes. Deduplication is an aggregate over every column, so Spark combines copies on the
map side before the shuffle: a line repeated millions of times costs one row per task, and rows
hash over all their fields, so no batch lands on one task. A question about a few columns names
them; then each row is shuffled as those columns and a 128-bit digest of all its fields. Valid and rejected rows are
deduplicated separately (the filter is row-level, so this changes nothing), which lets the
main branch shuffle only valid rows while the mode reuses that same shuffle and adds only the
rejected ones. The mode is a two-level aggregate (batch, code) -> batch that shrinks to one row
per batch before it is joined back; adaptive execution broadcasts that table once its real
size is known, and falls back to a shuffle join otherwise. No window over a whole batch is
ever used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.time_features import time_features_sql
from farebox.specs import BATCH, FEATURE_COLUMNS, ServiceSpec, spec

MODE_FILLED = "rate_code_filled"


def distinct_by(rows: DataFrame, compared: list[str], columns: list[str]) -> DataFrame:
    """``columns`` of the rows that differ in ``compared``; NULL equals NULL.

    Rows are told apart by two 64-bit hashes, so that the shuffle carries only ``columns`` and 16 bytes.
    ``columns`` must be among the compared ones.
    """
    # hashes skip NULL, so each field is followed by whether it is missing
    fields = ", ".join(f"`{c}`, `{c}` IS NULL" for c in compared)
    hashes = [f"xxhash64({seed}, {fields}) AS _hash{seed}" for seed in (1, 2)]
    return rows.selectExpr(*[f"`{c}`" for c in columns], *hashes).distinct().select(*columns)


def dedup_within_batch(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows equal in every field (batch included) count once; NULL equals NULL.

    Equal rows in different batches all stay. The row is grouped as one struct key, which
    keeps the generated aggregation code compact for wide records. With ``columns``, only the
    batch and those columns are returned.
    """
    if columns is not None:
        return distinct_by(typed, typed.columns, list(dict.fromkeys([BATCH, *columns])))
    return typed.selectExpr("struct(*) AS _row").distinct().select("_row.*")


def batch_mode(rows: DataFrame, column: str) -> DataFrame:
    """Most frequent non-missing value of ``column`` per batch, the smallest on a tie.

    Returns ``(source_file, mode, mode_count)``, one row per batch with at least one value.
    Missing values are grouped too and ignored only when picking the best, so no filter is
    pushed into ``rows``; that keeps ``rows`` identical to the plan the main branch runs and
    lets Spark reuse its shuffle.
    """
    counts = rows.groupBy(BATCH, column).count()
    c = f"`{column}`"
    best = counts.groupBy(BATCH).agg(
        F.expr(f"min(CASE WHEN {c} IS NOT NULL THEN named_struct('neg', -`count`, 'value', {c}) END) AS best")
    )
    return best.where("best IS NOT NULL").selectExpr(f"`{BATCH}`", "best.value AS mode", "-best.neg AS mode_count")


def fill_with_batch_mode(rows: DataFrame, column: str, modes: DataFrame | None = None) -> DataFrame:
    """Replace a missing ``column`` with its batch mode; adds a flag telling which rows were filled.

    ``modes`` defaults to the modes of ``rows`` themselves.
    """
    modes = (modes if modes is not None else batch_mode(rows, column)).selectExpr(f"`{BATCH}`", "mode AS _mode")
    joined = rows.join(modes, on=BATCH, how="left")
    c = f"`{column}`"
    out = [f"coalesce({c}, _mode) AS {c}" if name == column else f"`{name}`" for name in rows.columns]
    return joined.selectExpr(*out, f"({c} IS NULL AND _mode IS NOT NULL) AS {MODE_FILLED}")


def positive_condition(columns) -> Column:
    """True when every column is present and above 0."""
    return F.expr(" AND ".join(f"coalesce(`{c}` > 0, false)" for c in columns))


def deduplicated(typed: DataFrame, service: str, columns: list[str] | None = None) -> DataFrame:
    """Typed records after per-batch deduplication, with the dropped columns removed, or only the batch and ``columns``."""
    s = spec(service)
    rows = dedup_within_batch(typed.where(f"`{BATCH}` IS NOT NULL"), columns)
    if s.dropped:
        rows = rows.drop(*s.dropped)
    return rows


def split_by_validity(typed: DataFrame, service: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Deduplicated rows that pass the validity filter, and those that do not.

    The filter is a function of the row, so deduplicating each side separately gives the same
    rows as deduplicating first; done this way, the main branch's shuffle carries only valid
    rows and the batch mode reuses it instead of deduplicating everything a second time.
    """
    s = spec(service)
    valid = " AND ".join(f"coalesce(`{c}` > 0, false)" for c in s.positive)
    return deduplicated(typed.where(valid), service, columns), deduplicated(typed.where(f"NOT ({valid})"), service, columns)


def filled(typed: DataFrame, service: str, keep_invalid: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated rows with the rate code imputed per batch (raw column names kept).

    Without ``keep_invalid`` only rows passing the validity filter are returned (the curated
    rows); with it, every deduplicated row is, as the filter would see it. ``columns`` names the
    raw columns wanted besides the batch, if not all.
    """
    s = spec(service)
    if not s.positive:
        return deduplicated(typed, service, columns).withColumn(MODE_FILLED, F.lit(False))
    good, bad = split_by_validity(typed, service, columns)
    rows = good.unionByName(bad) if keep_invalid else good
    if s.rate_code and (columns is None or s.rate_code in columns):
        modes = batch_mode(good.unionByName(bad), s.rate_code)
        return fill_with_batch_mode(rows, s.rate_code, modes)
    return rows.withColumn(MODE_FILLED, F.lit(False))


def cleaned(typed: DataFrame, service: str, columns: list[str] | None = None) -> DataFrame:
    """Rows that survive cleaning, raw names kept, with the imputation flag."""
    return filled(typed, service, columns=columns)


# Stored values of the older loader layout, kept for tables that must match it (see ``compat``):
# a missing base number was stored as the text 'None', a missing shared-ride flag as 'nan', and
# a present flag as float text such as '1.0'.
COMPAT_MISSING_TEXT = "None"
COMPAT_MISSING_FLAG = "nan"


def to_stored(
    rows: DataFrame, s: ServiceSpec, keep: tuple[str, ...] = (BATCH,), compat: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """Rename to stored names, add the time features and cast to the stored schema, in order.

    ``columns`` names the stored columns wanted, if not all.

    With ``compat``, values are stored the way the older loader layout stored them:
    ``dropoff_timeofday`` holds the dropoff hour, missing text fields hold 'None', and the
    whole-number flags stored as text hold float text ('1.0') or 'nan'.
    """
    sources: dict[str, str] = {}
    for raw in s.raw_columns:
        if raw in s.dropped:
            continue
        expr = f"`{raw}`"
        if compat and raw in s.text_flags:
            expr = f"coalesce(CAST(CAST({expr} AS DOUBLE) AS STRING), '{COMPAT_MISSING_FLAG}')"
        elif compat and s.kind(raw) == "text" and s.name == "fhv":
            expr = f"coalesce({expr}, '{COMPAT_MISSING_TEXT}')"
        sources[s.stored_name(raw)] = expr
    sources.update(dict(time_features_sql(s.pickup, s.dropoff)))
    if compat:
        sources["dropoff_timeofday"] = sources["dropoff_hour"]
    missing = [c for c in s.stored_columns if c not in sources]
    if missing:
        raise ValueError(f"{s.name}: no source for stored columns {missing}")
    stored = [f"CAST({sources[c]} AS {t}) AS `{c}`" for c, t in s.stored if columns is None or c in columns]
    return rows.selectExpr(*[f"`{k}`" for k in keep], *stored)


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Rows with no missing value in any column. Not part of curation, which keeps such rows."""
    return rows.na.drop("any")


def curate(
    typed: DataFrame, service: str, keep: tuple[str, ...] = (BATCH,), compat: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """Curated trips of one service: the batch column(s) in ``keep``, then the stored columns, or those in ``columns``."""
    s = spec(service)
    raw = None
    if columns is not None:
        raw = [c for c in s.raw_columns if s.stored_name(c) in columns or c in keep]
        if set(columns) & set(FEATURE_COLUMNS):
            raw += [s.pickup, s.dropoff]
    return to_stored(cleaned(typed, service, raw), s, keep=keep, compat=compat, columns=columns)


def distinct_trips(typed: DataFrame, service: str, columns: list[str]) -> DataFrame:
    """Stored ``columns`` of the curated trips, a trip that several batches hold counting once.

    Repeats within a batch go with the others, so only the rate codes' modes need them removed first.
    The time features follow from the times, so they needn't be compared.
    """
    s = spec(service)
    rows = typed.where(f"`{BATCH}` IS NOT NULL")
    if s.positive:
        rows = rows.where(positive_condition(s.positive))
    if s.rate_code:
        rows = fill_with_batch_mode(rows, s.rate_code, batch_mode(deduplicated(typed, service, [s.rate_code]), s.rate_code))
    compared = [c for c in s.stored_columns if c not in FEATURE_COLUMNS]
    return distinct_by(to_stored(rows, s, keep=(), columns=compared), compared, columns)


__all__ = [
    "FEATURE_COLUMNS",
    "MODE_FILLED",
    "batch_mode",
    "cleaned",
    "curate",
    "dedup_within_batch",
    "distinct_by",
    "distinct_trips",
    "drop_incomplete",
    "deduplicated",
    "fill_with_batch_mode",
    "filled",
    "positive_condition",
    "to_stored",
]
