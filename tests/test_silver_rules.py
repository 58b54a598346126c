"""Silver flattening and latest-version rules on hand-made Bronze rows."""

from __future__ import annotations

import datetime as dt

from clinlake.operators import silver
from clinlake.operators.latest import latest_per_key

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 1, 1, tzinfo=UTC)
T2 = dt.datetime(2024, 2, 1, tzinfo=UTC)

# Invented patients for the test; names and identifiers are made up.
PATIENT_SCHEMA = (
    "resourceType string, id string, identifier array<struct<system:string,value:string>>, "
    "name array<struct<use:string,family:string,given:array<string>>>, gender string, birthDate string, "
    "address array<struct<line:array<string>,city:string,state:string,postalCode:string,country:string>>, "
    "_ingest_timestamp timestamp"
)


def patient(pid, family="Doe", given=("Ann",), gender="female", birth="1980-05-17", city="Springfield", ts=T1, rt="Patient"):
    return (
        rt,
        pid,
        [("urn:example:mrn", f"MRN-{pid}")],
        [("official", family, list(given))],
        gender,
        birth,
        [(["1 Main St"], city, "CA", "01234", "US")],
        ts,
    )


def test_later_version_wins_and_types_are_filtered(spark):
    bronze = spark.createDataFrame(
        [
            patient("p1", city="Old", ts=T1),
            patient("p1", city="New", ts=T2),
            patient("p2", rt="Practitioner"),
            patient("p3", rt=None),
        ],
        PATIENT_SCHEMA,
    )
    rows = {r.patient_id: r for r in silver.silver_patients(bronze).collect()}
    assert set(rows) == {"p1", "p3"}
    assert rows["p1"].city == "New"
    assert rows["p1"].postal_code == "01234"


def test_tie_in_one_batch_keeps_greatest_row(spark):
    bronze = spark.createDataFrame(
        [patient("p1", gender="female"), patient("p1", gender="male"), patient("p1", gender=None)], PATIENT_SCHEMA
    )
    rows = silver.silver_patients(bronze).collect()
    assert len(rows) == 1 and rows[0].gender == "male"


def test_null_ids_pass_through_and_null_tokens(spark):
    bronze = spark.createDataFrame(
        [
            patient(None, family="null", given=()),
            patient(None, family=" ", given=("null",)),
            patient("p9", family="Null", given=()),
        ],
        PATIENT_SCHEMA,
    )
    rows = silver.silver_patients(bronze).collect()
    assert sum(1 for r in rows if r.patient_id is None) == 2
    p9 = next(r for r in rows if r.patient_id == "p9")
    assert p9.first_name is None and p9.last_name == "Null" and p9.display_name_fallback == "Null"
    assert all(r.last_name is None and r.display_name_fallback is None for r in rows if r.patient_id is None)


def test_missing_fields_are_conformed(spark):
    # A Bronze table in which no record had an address or identifier.
    bronze = spark.createDataFrame([("Patient", "p1", "male", "1990", T1)], "resourceType string, id string, gender string, birthDate string, _ingest_timestamp timestamp")
    row = silver.silver_patients(bronze).first()
    assert row.patient_id == "p1" and row.city is None and row.mrn is None and row.birth_date == dt.date(1990, 1, 1)


def test_latest_per_key_is_independent_of_partitioning(spark):
    rows = [(k % 7, k, f"v{k % 3}") for k in range(200)] + [(None, 1, "x"), (None, 1, "x")]
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    expected = sorted(latest_per_key(df, "k", ["ts"]).collect(), key=str)
    for n in (1, 3, 17):
        got = sorted(latest_per_key(df.repartition(n), "k", ["ts"]).collect(), key=str)
        assert got == expected
    assert len(expected) == 9
    again = latest_per_key(latest_per_key(df, "k", ["ts"]), "k", ["ts"]).collect()
    assert sorted(again, key=str) == expected
