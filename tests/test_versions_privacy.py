"""Version history laws, merges, encryption and restricted views."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinlake.operators import privacy, silver, versions
from clinlake.plans import versions as version_jobs
from clinlake.sources.tables import read_table
from tests.frames import data_root, multiset

UTC = dt.timezone.utc


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def bronze(spark):
    return read_table(spark, data_root("sf0.001"), "fhir_patient")


def test_snapshot_laws(spark, bronze):
    latest = bronze.agg(F.max("_ingest_timestamp")).first()[0]
    earliest = bronze.agg(F.min("_ingest_timestamp")).first()[0]
    assert rows(versions.snapshot_as_of(bronze, latest)) == rows(silver.silver_patients(bronze))
    assert versions.snapshot_as_of(bronze, earliest - dt.timedelta(seconds=1)).count() == 0
    mid = earliest + (latest - earliest) / 2
    ids_mid = {r[0] for r in versions.snapshot_as_of(bronze, mid).collect() if r[0]}
    ids_late = {r[0] for r in versions.snapshot_as_of(bronze, latest).collect() if r[0]}
    assert ids_mid <= ids_late


def test_upsert_equals_full_rebuild_and_is_idempotent(spark, bronze):
    cutoff = dt.datetime(2025, 1, 1, tzinfo=UTC)
    before, after = versions.split_at(bronze, cutoff)
    def current(b):
        return silver.latest_patients(silver.patient_rows(b))

    target, changes = current(before), current(after)
    once = versions.upsert(target, changes, "patient_id", version_column="_ingest_timestamp")
    twice = versions.upsert(once, changes, "patient_id", version_column="_ingest_timestamp")
    whole = rows(silver.silver_patients(bronze))
    assert rows(once.select(*silver.PATIENT_COLUMNS)) == whole == rows(twice.select(*silver.PATIENT_COLUMNS))


def test_second_upsert_reads_the_stored_dimension(spark, tmp_path):
    root, store = data_root("sf0.001"), str(tmp_path / "dimension")
    first = rows(version_jobs.patient_upsert(spark, root, store=store))
    # From a later cutoff on there are no changes, so only the stored rows can give this result.
    later = dt.datetime(2100, 1, 1, tzinfo=UTC)
    assert first == rows(version_jobs.patient_upsert(spark, root, later, store))
    assert first == rows(version_jobs.patient_upsert(spark, root, store=store))


def test_history_current_rows_and_feed(spark, bronze):
    history = versions.version_history(bronze)
    current = history.filter("is_current").select(*silver.PATIENT_COLUMNS)
    assert rows(current) == rows(silver.silver_patients(bronze).filter("patient_id IS NOT NULL"))
    feed = versions.change_feed(bronze).collect()
    assert all(r.changed_columns for r in feed if r.change_type == "update")
    assert all(not r.changed_columns for r in feed if r.change_type == "insert")


def test_last_n_versions_ranks(spark, bronze):
    got = versions.last_n_versions(bronze, 2).collect()
    assert {r.version_rank for r in got} <= {1, 2}
    assert len({(r.patient_id, r.version_rank) for r in got}) == len(got)


def test_encryption_round_trip_and_wrong_key(spark, bronze):
    key = bytes(range(32, 64))
    patients = silver.silver_patients(bronze)
    sealed = privacy.encrypt_columns(patients, key)
    assert dict(sealed.dtypes)["mrn"] == "binary" and dict(sealed.dtypes)["birth_date"] == "binary"
    opened = privacy.decrypt_columns(sealed, key)
    expected = patients.withColumn("birth_date", F.date_format("birth_date", "yyyy-MM-dd"))
    assert rows(opened) == rows(expected)
    wrong = bytes(32)
    with pytest.raises(Exception):
        privacy.decrypt_columns(sealed, wrong).filter("mrn IS NOT NULL").collect()


def test_restricted_view(spark, bronze):
    view = privacy.restrict(silver.silver_patients(bronze), privacy.RESTRICTED_COLUMNS, ["CA", "TX"])
    got = view.collect()
    assert view.columns == silver.PATIENT_COLUMNS
    assert all(r.state in ("CA", "TX") and r.mrn is None and r.birth_date is None for r in got)
