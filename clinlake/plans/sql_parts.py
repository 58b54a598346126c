"""DuckDB spellings of the Silver parsing rules, for the reference SQL of the jobs.

They reuse the regular expressions of ``clinlake.functions.parsing`` so that
the SQL and the Spark expressions state the same rule.
"""

from __future__ import annotations

from clinlake.functions.parsing import (
    DATE_PATTERN,
    DATE_TIME_PATTERN,
    INSTANT_PATTERN,
    PATIENT_REFERENCE_PATTERN,
    YEAR_MONTH_PATTERN,
    YEAR_PATTERN,
)


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def null_token(e: str) -> str:
    return f"(CASE WHEN trim({e}) IN ('', 'null') THEN NULL ELSE {e} END)"


def instant(e: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({e}, {_lit(INSTANT_PATTERN)}) THEN try_cast({e} AS TIMESTAMPTZ) "
        f"WHEN regexp_matches({e}, {_lit(DATE_PATTERN)}) THEN try_cast({e} || 'T00:00:00Z' AS TIMESTAMPTZ) END)"
    )


def fhir_date(e: str) -> str:
    return (
        f"try_cast(CASE WHEN regexp_matches({e}, {_lit(DATE_PATTERN)}) THEN {e} "
        f"WHEN regexp_matches({e}, {_lit(YEAR_MONTH_PATTERN)}) THEN {e} || '-01' "
        f"WHEN regexp_matches({e}, {_lit(YEAR_PATTERN)}) THEN {e} || '-01-01' "
        f"WHEN regexp_matches({e}, {_lit(DATE_TIME_PATTERN)}) THEN substr({e}, 1, 10) END AS DATE)"
    )


def patient_ref(e: str) -> str:
    p = _lit(PATIENT_REFERENCE_PATTERN)
    return f"(CASE WHEN regexp_matches({e}, {p}) THEN regexp_extract({e}, {p}, 1) END)"


def facility_ref(e: str) -> str:
    return f"(CASE WHEN starts_with({e}, 'Organization/') THEN substr({e}, 14) END)"


def utc_date(e: str) -> str:
    return f"CAST(({e}) AT TIME ZONE 'UTC' AS DATE)"


def year_month(e: str) -> str:
    return f"strftime({utc_date(e)}, '%Y-%m')"


def los_hours(admit: str, discharge: str) -> str:
    span = f"(epoch_us({discharge}) - epoch_us({admit}))"
    return f"(CASE WHEN {span} >= 0 THEN {span} / 3600000000.0 END)"


def age_band(birth: str, as_of: str) -> str:
    age = (
        f"(year({as_of}) - year({birth}) - CASE WHEN month({as_of}) < month({birth}) "
        f"OR (month({as_of}) = month({birth}) AND day({as_of}) < day({birth})) THEN 1 ELSE 0 END)"
    )
    return (
        f"(CASE WHEN {birth} IS NULL OR {as_of} IS NULL OR {birth} > {as_of} THEN 'unknown' "
        f"WHEN {age} < 18 THEN '0-17' WHEN {age} < 35 THEN '18-34' WHEN {age} < 50 THEN '35-49' "
        f"WHEN {age} < 65 THEN '50-64' ELSE '65+' END)"
    )


def desc_nulls_last(columns: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)
