"""Independent SQL statements of the curation, used by the tests as a second opinion.

The SQL is plain ANSI-style text that DuckDB runs over the record tables registered as views
under their own names. It restates the reading rule, the per-batch deduplication, the batch
rate-code mode, the validity filter and the time features without sharing any code with the
Spark plans, so a mistake in one shows up as a difference.

``CURATED_TRIPS_SQL`` is a ``WITH`` clause that defines ``fhv_c``, ``green_c`` and ``yellow_c``
(``source_file`` plus the stored columns) and ``all_c`` (the shared columns of all three, with
``service`` and ``total_amount``). A question's SQL appends its own ``SELECT``.
"""

from __future__ import annotations

from farebox.specs import (
    AMOUNT,
    BATCH,
    DAY_PERIODS,
    INVALID_DAY,
    LATE_NIGHT,
    MISSING_TOKENS,
    NO_SEASON,
    RECORD_TABLES,
    SEASON_WINDOWS,
    SPECS,
    TEXT,
    TIME,
    WEEKDAY_NAMES,
    WHOLE,
)

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _present(col: str) -> str:
    return f'CASE WHEN "{col}" IN ({_TOKENS}) THEN NULL ELSE "{col}" END'


def _typed(col: str, kind: str) -> str:
    v = _present(col)
    if kind == TEXT:
        return f'{v} AS "{col}"'
    if kind == WHOLE:
        return f"CAST(split_part({v}, '.', 1) AS BIGINT) AS \"{col}\""
    if kind == AMOUNT:
        return f'CAST({v} AS DOUBLE) AS "{col}"'
    if kind == TIME:
        return f'CAST({v} AS TIMESTAMP) AS "{col}"'
    raise ValueError(kind)


def season_sql(p: str, d: str) -> str:
    whens = []
    for first, last, label in SEASON_WINDOWS:
        lo, hi = f"TIMESTAMP '{first} 00:00:00'", f"TIMESTAMP '{last} 23:59:59'"
        whens.append(f"WHEN {p} BETWEEN {lo} AND {hi} AND {d} BETWEEN {lo} AND {hi} THEN '{label}'")
    return "CASE " + " ".join(whens) + f" ELSE '{NO_SEASON}' END"


def period_sql(h: str) -> str:
    whens = " ".join(f"WHEN {h} BETWEEN {a} AND {b} THEN '{label}'" for a, b, label in DAY_PERIODS)
    return f"CASE {whens} ELSE '{LATE_NIGHT}' END"


def dayname_sql(d: str) -> str:
    whens = " ".join(f"WHEN {d} = {i} THEN '{n}'" for i, n in enumerate(WEEKDAY_NAMES))
    return f"CASE {whens} ELSE '{INVALID_DAY}' END"


def _service_ctes(name: str) -> str:
    s = SPECS[name]
    typed_cols = ", ".join([f'"{BATCH}"'] + [_typed(c, k) for c, k in s.raw])
    keep = [c for c in s.raw_columns if c not in s.dropped]
    keep_cols = ", ".join(f'"{c}"' for c in [BATCH] + keep)
    ctes = [
        f"{name}_t AS (SELECT {typed_cols} FROM {RECORD_TABLES[name]})",
        f"{name}_d AS (SELECT {keep_cols} FROM (SELECT DISTINCT * FROM {name}_t))",
    ]
    if s.rate_code:
        rc = s.rate_code
        ctes.append(
            f"{name}_m AS (SELECT {BATCH}, {rc} AS mode FROM (SELECT {BATCH}, {rc}, "
            f"row_number() OVER (PARTITION BY {BATCH} ORDER BY count(*) DESC, {rc}) AS rn "
            f"FROM {name}_d WHERE {rc} IS NOT NULL GROUP BY {BATCH}, {rc}) WHERE rn = 1)"
        )
        others = ", ".join(f'd."{c}"' for c in [BATCH] + keep if c != rc)
        cond = " AND ".join(f'"{c}" > 0' for c in s.positive)
        ctes.append(
            f"{name}_fill AS (SELECT {others}, coalesce(d.{rc}, m.mode) AS {rc}, "
            f"(d.{rc} IS NULL AND m.mode IS NOT NULL) AS filled "
            f"FROM {name}_d d LEFT JOIN {name}_m m USING ({BATCH}))"
        )
        ctes.append(f"{name}_f AS (SELECT * FROM {name}_fill WHERE {cond})")
    else:
        ctes.append(f"{name}_f AS (SELECT * FROM {name}_d)")
    p, d = f'"{s.pickup}"', f'"{s.dropoff}"'
    features = {
        "season": season_sql(p, d),
        "hour_of_day": f"CAST(hour({p}) AS VARCHAR)",
        "dropoff_hour": f"CAST(hour({d}) AS VARCHAR)",
        "pickup_day": f"CAST(isodow({p}) - 1 AS VARCHAR)",
        "pickup_timeofday": period_sql(f"hour({p})"),
        "dropoff_timeofday": period_sql(f"hour({d})"),
        "day_of_week": dayname_sql(f"(isodow({p}) - 1)"),
    }
    inverse = {s.stored_name(c): c for c in keep}
    out = []
    for col, typ in s.stored:
        if col in features:
            out.append(f'{features[col]} AS "{col}"')
        elif inverse[col] in s.text_flags:
            out.append(f'CAST("{inverse[col]}" AS VARCHAR) AS "{col}"')
        else:
            out.append(f'"{inverse[col]}" AS "{col}"')
    ctes.append(f"{name}_c AS (SELECT \"{BATCH}\", {', '.join(out)} FROM {name}_f)")
    return ",\n".join(ctes)


_SHARED = (
    "pickup_time, dropoff_time, pickup_location_id, dropoff_location_id, season, hour_of_day, "
    "dropoff_hour, pickup_day, pickup_timeofday, dropoff_timeofday, day_of_week"
)

CURATED_TRIPS_SQL = (
    "WITH "
    + ",\n".join(_service_ctes(n) for n in ("fhv", "green", "yellow"))
    + ",\nall_c AS ("
    + f"SELECT 'fhv' AS service, {BATCH}, {_SHARED}, CAST(NULL AS DOUBLE) AS total_amount FROM fhv_c "
    + f"UNION ALL SELECT 'green', {BATCH}, {_SHARED}, total_amount FROM green_c "
    + f"UNION ALL SELECT 'yellow', {BATCH}, {_SHARED}, total_amount FROM yellow_c)\n"
)
