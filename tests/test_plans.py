"""Physical plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt

from clinlake.operators import silver, versions
from clinlake.plans import marts
from clinlake.sources.tables import read_table
from tests.frames import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_reaches_the_scan(spark):
    bronze = read_table(spark, data_root("sf0.001"), "fhir_patient")
    df = versions.snapshot_as_of(bronze, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    assert "PushedFilters: [IsNotNull(_ingest_timestamp), LessThanOrEqual(_ingest_timestamp" in plan_text(df)


def test_flatten_prunes_columns(spark):
    bronze = read_table(spark, data_root("sf0.001"), "fhir_observation")
    text = plan_text(silver.silver_observations(bronze).select("observation_id", "patient_id"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "valueQuantity" not in scan and "effectiveDateTime" not in scan


def test_recent_versions_limit_before_shuffle(spark):
    bronze = read_table(spark, data_root("sf0.001"), "fhir_patient")
    text = plan_text(versions.last_n_versions(bronze, 3))
    assert "WindowGroupLimit" in text


def test_no_window_without_partitioning(spark):
    root = data_root("sf0.001")
    for df in (marts.readmission_flag(spark, root), marts.readmission_chains(spark, root), marts.patient_event_timeline(spark, root)):
        text = plan_text(df)
        assert "SinglePartition" not in text


def test_dedup_limits_before_the_shuffle(spark):
    bronze = read_table(spark, data_root("sf0.001"), "fhir_observation")
    text = plan_text(silver.dedup_observations(silver.silver_observations(bronze)))
    partial = text.find("WindowGroupLimit")
    assert "Partial" in text and partial >= 0
    # The partial limit sits below (after, in the text) the exchange it feeds.
    assert text.find("Exchange hashpartitioning(observation_id") < text.rfind("Partial")


def test_results_do_not_depend_on_session_time_zone(spark):
    root = data_root("sf0.001")
    before = sorted(map(tuple, marts.encounter_summary(spark, root).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, marts.encounter_summary(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
