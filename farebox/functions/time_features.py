"""The seven time features stored on every curated trip, as native Spark expressions.

Inputs are ``timestamp_ntz`` columns, so hour and weekday are wall-clock values that no session
time zone or daylight-saving change can move. A missing time gives season '0', NULL hours and
weekday number, period 'Late night' and day name 'Invalid Day'.

Expressions are written as Spark SQL text (one call per Column when a plan is built) and take
column names.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.specs import (
    DAY_PERIODS,
    INVALID_DAY,
    LATE_NIGHT,
    NO_SEASON,
    SEASON_WINDOWS,
    WEEKDAY_NAMES,
)


def _q(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _bounds(first_day: str, last_day: str) -> tuple[str, str]:
    return f"TIMESTAMP_NTZ '{first_day} 00:00:00'", f"TIMESTAMP_NTZ '{last_day} 23:59:59'"


@lru_cache(maxsize=None)
def season_sql(pickup: str, dropoff: str, windows=SEASON_WINDOWS, fallback: str = NO_SEASON) -> str:
    """Label of the first window holding both ends (each inclusive), else ``fallback``."""
    p, d = _q(pickup), _q(dropoff)
    whens = []
    for first_day, last_day, label in windows:
        lo, hi = _bounds(first_day, last_day)
        whens.append(f"WHEN {p} BETWEEN {lo} AND {hi} AND {d} BETWEEN {lo} AND {hi} THEN '{label}'")
    return "CASE " + " ".join(whens) + f" ELSE '{fallback}' END"


@lru_cache(maxsize=None)
def in_any_window_sql(ts: str, windows=SEASON_WINDOWS) -> str:
    t = _q(ts)
    parts = [f"coalesce({t} BETWEEN {lo} AND {hi}, false)" for lo, hi in (_bounds(a, b) for a, b, _ in windows)]
    return "(" + " OR ".join(parts) + ")"


@lru_cache(maxsize=None)
def day_period_sql(hour_sql: str) -> str:
    """'Morning' 6-11, 'Afternoon' 12-15, 'Evening' 16-21, anything else (NULL too) 'Late night'."""
    whens = " ".join(f"WHEN {hour_sql} BETWEEN {a} AND {b} THEN '{label}'" for a, b, label in DAY_PERIODS)
    return f"CASE {whens} ELSE '{LATE_NIGHT}' END"


@lru_cache(maxsize=None)
def weekday_name_sql(day_sql: str) -> str:
    """0-6 to 'Monday'..'Sunday'; anything else (NULL too) is 'Invalid Day'."""
    whens = " ".join(f"WHEN {day_sql} = {i} THEN '{name}'" for i, name in enumerate(WEEKDAY_NAMES))
    return f"CASE {whens} ELSE '{INVALID_DAY}' END"


@lru_cache(maxsize=None)
def time_features_sql(pickup: str, dropoff: str) -> tuple[tuple[str, str], ...]:
    p, d = _q(pickup), _q(dropoff)
    return (
        ("season", season_sql(pickup, dropoff)),
        ("hour_of_day", f"CAST(hour({p}) AS STRING)"),
        ("dropoff_hour", f"CAST(hour({d}) AS STRING)"),
        ("pickup_day", f"CAST(weekday({p}) AS STRING)"),
        ("pickup_timeofday", day_period_sql(f"hour({p})")),
        ("dropoff_timeofday", day_period_sql(f"hour({d})")),
        ("day_of_week", weekday_name_sql(f"weekday({p})")),
    )


def season(pickup: str, dropoff: str) -> Column:
    return F.expr(season_sql(pickup, dropoff))


def in_any_window(ts: str) -> Column:
    """True when the timestamp lies in some season window."""
    return F.expr(in_any_window_sql(ts))


def time_features(pickup: str, dropoff: str) -> dict[str, Column]:
    """The seven stored features, by stored name, in stored order (weekday: Monday = 0)."""
    return {name: F.expr(sql) for name, sql in time_features_sql(pickup, dropoff)}


def hour_start_sql(ts: str) -> str:
    """The wall-clock hour a timestamp falls in, as ``timestamp_ntz``.

    Built from its parts rather than with ``date_trunc``, which returns a session-time-zone
    timestamp and so can move times near daylight-saving changes.
    """
    t = _q(ts)
    return f"make_timestamp_ntz(year({t}), month({t}), day({t}), hour({t}), 0, 0)"


def hour_start(ts: str) -> Column:
    return F.expr(hour_start_sql(ts))
