"""Silver jobs: flatten the stored Bronze tables into typed resource tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import silver as ops
from clinlake.plans.sql_parts import (
    desc_nulls_last,
    facility_ref,
    fhir_date,
    instant,
    null_token,
    patient_ref,
)
from clinlake.sources.tables import read_table


def silver_patients(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per patient, keeping the most recently ingested version."""
    return ops.silver_patients(read_table(spark, root, "fhir_patient"))


def silver_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed observations with a clean patient key, one row per Bronze row."""
    return ops.silver_observations(read_table(spark, root, "fhir_observation"))


def dedup_observations(spark: SparkSession, root: str) -> DataFrame:
    """The latest ingested version of each observation id."""
    return ops.dedup_observations(ops.silver_observations(read_table(spark, root, "fhir_observation")))


def silver_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Typed stays with patient and facility keys, latest version of each encounter."""
    return ops.silver_encounters(read_table(spark, root, "fhir_encounter"))


_P = ops.PATIENT_COLUMNS
_O = ops.OBSERVATION_COLUMNS
_E = ops.ENCOUNTER_COLUMNS

def patient_rows_sql(where: str = "TRUE") -> str:
    """Flattened Patient rows (not deduplicated) with ingest time and batch, of Bronze rows matching ``where``."""
    return f"""
SELECT patient_id, coalesce(first_name, last_name) AS display_name_fallback, first_name, last_name,
       gender, birth_date, city, state, postal_code, country, mrn, _ingest_timestamp, _batch_id
FROM (
  SELECT id AS patient_id,
         {null_token("name[1].given[1]")} AS first_name,
         {null_token("name[1].family")} AS last_name,
         {null_token("gender")} AS gender,
         {fhir_date("birthDate")} AS birth_date,
         {null_token("address[1].city")} AS city,
         {null_token("address[1].state")} AS state,
         {null_token("address[1].postalCode")} AS postal_code,
         {null_token("address[1].country")} AS country,
         {null_token("identifier[1].value")} AS mrn,
         _ingest_timestamp, _batch_id
  FROM fhir_patient
  WHERE (resourceType IS NULL OR resourceType = 'Patient') AND ({where})
)
"""


PATIENT_ROWS_SQL = patient_rows_sql()


def silver_patients_sql(where: str = "TRUE") -> str:
    """Latest version per patient id over Bronze rows matching ``where``; NULL ids pass through."""
    return f"""
WITH patient_rows AS ({patient_rows_sql(where)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id
           ORDER BY _ingest_timestamp DESC, {desc_nulls_last(_P[1:])}) AS rn
  FROM patient_rows WHERE patient_id IS NOT NULL
)
SELECT {", ".join(_P)} FROM ranked WHERE rn = 1
UNION ALL
SELECT {", ".join(_P)} FROM patient_rows WHERE patient_id IS NULL
"""


SILVER_PATIENTS_SQL = silver_patients_sql()

SILVER_OBSERVATIONS_SQL = f"""
SELECT id AS observation_id, status,
       code.coding[1].code AS loinc_code, code.coding[1].display AS observation_name,
       valueQuantity.value AS value_numeric, valueQuantity.unit AS value_unit,
       {instant("effectiveDateTime")} AS effective_datetime,
       _ingest_timestamp,
       {patient_ref("subject.reference")} AS patient_id
FROM fhir_observation
WHERE resourceType IS NULL OR resourceType = 'Observation'
"""

DEDUP_OBSERVATIONS_SQL = f"""
WITH silver_observations AS ({SILVER_OBSERVATIONS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY observation_id
           ORDER BY _ingest_timestamp DESC, {desc_nulls_last([c for c in _O if c != "_ingest_timestamp"])}) AS rn
  FROM silver_observations WHERE observation_id IS NOT NULL
)
SELECT {", ".join(_O)} FROM ranked WHERE rn = 1
UNION ALL
SELECT {", ".join(_O)} FROM silver_observations WHERE observation_id IS NULL
"""

ENCOUNTER_ROWS_SQL = f"""
SELECT id AS encounter_id,
       {patient_ref("subject.reference")} AS patient_id,
       status,
       class.code AS encounter_class,
       type[1].coding[1].code AS type_code,
       type[1].coding[1].display AS type_name,
       {facility_ref("serviceProvider.reference")} AS facility_id,
       serviceProvider.display AS facility_name,
       {instant("period.start")} AS admit_ts,
       {instant("period.end")} AS discharge_ts,
       _ingest_timestamp
FROM fhir_encounter
WHERE resourceType IS NULL OR resourceType = 'Encounter'
"""

SILVER_ENCOUNTERS_SQL = f"""
WITH encounter_rows AS ({ENCOUNTER_ROWS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY encounter_id
           ORDER BY _ingest_timestamp DESC, {desc_nulls_last(_E[1:])}) AS rn
  FROM encounter_rows WHERE encounter_id IS NOT NULL
)
SELECT {", ".join(_E)} FROM ranked WHERE rn = 1
UNION ALL
SELECT {", ".join(_E)} FROM encounter_rows WHERE encounter_id IS NULL
"""
