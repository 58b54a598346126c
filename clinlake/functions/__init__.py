"""Column expressions shared by the operators.

All are built from Spark's built-in functions, so they stay inside whole-stage
code generation, and all return NULL on bad input instead of failing under
ANSI mode.
"""

from clinlake.functions.clinical import (
    age_band,
    age_years,
    gap_days,
    los_hours,
    utc_date,
    utc_year,
    year_month,
)
from clinlake.functions.parsing import (
    facility_key,
    null_token_to_null,
    parse_fhir_date,
    parse_instant,
    patient_key,
)

__all__ = [
    "age_band",
    "age_years",
    "facility_key",
    "gap_days",
    "los_hours",
    "null_token_to_null",
    "parse_fhir_date",
    "parse_instant",
    "patient_key",
    "utc_date",
    "utc_year",
    "year_month",
]
