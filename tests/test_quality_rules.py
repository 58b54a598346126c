"""Quality rules on hand-made Silver rows."""

from __future__ import annotations

import datetime as dt

import pytest
from clinlake.operators.silver import PATIENT_COLUMNS

AS_OF = dt.date(2026, 1, 1)
SCHEMA = (
    "patient_id string, display_name_fallback string, first_name string, last_name string, gender string, "
    "birth_date date, city string, state string, postal_code string, country string, mrn string"
)


def patients(spark, rows):
    full = [(pid, None, None, None, gender, birth, None, None, None, None, None) for pid, gender, birth in rows]
    return spark.createDataFrame(full, SCHEMA)


def report(df):
    return {(r.rule, r.column_name): (r.violations, r.total_rows, r.passed) for r in df.collect()}


def test_patient_columns_cover_suite():
    assert {"patient_id", "gender", "birth_date"} <= set(PATIENT_COLUMNS)
