"""Totals that must add up between related jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinlake.operators import silver as silver_ops
from clinlake.plans import marts, silver
from tests.frames import data_root, multiset


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_mart_counts_add_up(spark, root):
    encounters = silver.silver_encounters(spark, root).count()
    patients = silver.silver_patients(spark, root).count()
    assert total(marts.encounter_summary(spark, root), "encounter_count") == encounters
    assert total(marts.encounter_volume(spark, root), "encounter_count") == encounters
    assert total(marts.encounter_volume_by_demographics(spark, root), "encounter_count") == encounters
    assert marts.encounters_with_patients(spark, root).count() == encounters
    assert total(marts.patient_demographics(spark, root), "patient_count") == patients
    breakdown = marts.population_breakdown(spark, root).groupBy("breakdown").agg(F.sum("patient_count")).collect()
    assert {r[0]: r[1] for r in breakdown} == {"age_band": patients, "geography": patients, "gender": patients}
    summary = marts.encounter_summary(spark, root)
    assert summary.filter("readmission_count > encounter_count").count() == 0


def test_dedup_is_idempotent_and_unique(spark, root):
    once = silver.dedup_observations(spark, root)
    twice = silver_ops.dedup_observations(once)
    assert multiset(map(tuple, once.collect())) == multiset(map(tuple, twice.collect()))
    ids = once.filter("observation_id IS NOT NULL")
    assert ids.count() == ids.select("observation_id").distinct().count()
