"""Parsing and calendar functions on hand-made values, including bad ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinlake.functions import (
    age_band,
    age_years,
    facility_key,
    gap_days,
    los_hours,
    null_token_to_null,
    parse_fhir_date,
    parse_instant,
    patient_key,
    year_month,
)

UTC = dt.timezone.utc


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_instant(spark):
    values = [
        "2024-03-15T10:15:00Z",
        "2024-03-15T10:15:00.123456Z",
        "2024-03-31T23:30:00-05:00",
        "2024-03-15",
        "2024-02-30T08:00:00Z",
        "2024-13-45T10:00:00Z",
        "20240315T101500Z",
        "2024-03-15T10:15:00",
        "2024-03-15T10:15:00.1234567Z",
        "unknown",
        "",
        "  ",
        None,
    ]
    got = one_column(spark, values, parse_instant)
    # The session time zone is UTC, so instants come back as naive UTC times.
    assert got[0] == dt.datetime(2024, 3, 15, 10, 15)
    assert got[1] == dt.datetime(2024, 3, 15, 10, 15, 0, 123456)
    # The offset moves the instant into the next month in UTC.
    assert got[2] == dt.datetime(2024, 4, 1, 4, 30)
    assert got[3] == dt.datetime(2024, 3, 15)
    assert got[4:] == [None] * 9


def test_year_month_uses_utc(spark):
    df = spark.createDataFrame([("2024-03-31T23:30:00-05:00",)], "v string")
    assert df.select(year_month(parse_instant("v"))).first()[0] == "2024-04"


def test_parse_fhir_date(spark):
    values = ["1980-05-17", "1980-05", "1980", "1980-02-30", "05/17/1980", "1927-02-17T00:00:00Z", "2000-02-29", "19", None]
    got = one_column(spark, values, parse_fhir_date)
    assert got == [
        dt.date(1980, 5, 17),
        dt.date(1980, 5, 1),
        dt.date(1980, 1, 1),
        None,
        None,
        dt.date(1927, 2, 17),
        dt.date(2000, 2, 29),
        None,
        None,
    ]


def test_patient_key(spark):
    values = [
        "Patient/abc-1",
        "https://fhir.example.org/r4/Patient/abc-1",
        "Patient/abc-1/_history/2",
        "Group/12",
        "urn:uuid:abc",
        "patient/abc-1",
        "Patient/",
        "Patient/" + "x" * 65,
        None,
    ]
    assert one_column(spark, values, patient_key) == ["abc-1", "abc-1", "abc-1", None, None, None, None, None, None]


def test_facility_key(spark):
    assert one_column(spark, ["Organization/fac-0001", "fac-0001", None], facility_key) == ["fac-0001", None, None]


def test_null_tokens(spark):
    values = ["null", "", "   ", " null ", "Null", " Smith ", None]
    assert one_column(spark, values, null_token_to_null) == [None, None, None, None, "Null", " Smith ", None]


def test_los_and_gap(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2025, 1, 1, 10, tzinfo=UTC), dt.datetime(2025, 1, 2, 22, tzinfo=UTC)),
            (dt.datetime(2025, 1, 2, 10, tzinfo=UTC), dt.datetime(2025, 1, 1, 10, tzinfo=UTC)),
            (dt.datetime(2025, 1, 1, 10, tzinfo=UTC), None),
        ],
        "a timestamp, d timestamp",
    )
    rows = df.select(los_hours("a", "d"), gap_days("d", "a")).collect()
    assert [r[0] for r in rows] == [36.0, None, None]
    assert [r[1] for r in rows] == [1, -1, None]


def test_age_and_band_around_birthdays(spark):
    cases = [
        (dt.date(2000, 3, 1), dt.date(2018, 2, 28), 17, "0-17"),
        (dt.date(2000, 3, 1), dt.date(2018, 3, 1), 18, "18-34"),
        # A 29 February birthday is reached on 1 March in other years.
        (dt.date(2000, 2, 29), dt.date(2018, 2, 28), 17, "0-17"),
        (dt.date(2000, 2, 29), dt.date(2018, 3, 1), 18, "18-34"),
        (dt.date(1961, 1, 1), dt.date(2026, 1, 1), 65, "65+"),
        (dt.date(1961, 1, 2), dt.date(2026, 1, 1), 64, "50-64"),
        (None, dt.date(2026, 1, 1), None, "unknown"),
        (dt.date(2030, 1, 1), dt.date(2026, 1, 1), -4, "unknown"),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "b date, a date")
    rows = df.select(age_years("b", "a"), age_band("b", "a")).collect()
    assert [(r[0], r[1]) for r in rows] == [(c[2], c[3]) for c in cases]
