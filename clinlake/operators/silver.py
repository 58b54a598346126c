"""Silver: typed, flat resource tables flattened from Bronze.

* ``patient_rows`` / ``silver_patients``: one row per patient, latest version.
* ``silver_observations``: one row per Bronze row, with a clean patient key.
* ``dedup_observations``: the latest version of each observation id.
* ``silver_encounters``: typed stays, latest version of each encounter.

Each flatten is one ``select`` over the conformed Bronze table.  A row whose
own ``resourceType`` is set and differs from the table's type is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.parsing import (
    facility_key,
    null_token_to_null,
    parse_fhir_date,
    parse_instant,
    patient_key,
)
from clinlake.operators.conform import conform
from clinlake.operators.latest import latest_per_key
from clinlake.schemas import resource_schema

PATIENT_COLUMNS = [
    "patient_id",
    "display_name_fallback",
    "first_name",
    "last_name",
    "gender",
    "birth_date",
    "city",
    "state",
    "postal_code",
    "country",
    "mrn",
]

OBSERVATION_COLUMNS = [
    "observation_id",
    "status",
    "loinc_code",
    "observation_name",
    "value_numeric",
    "value_unit",
    "effective_datetime",
    "_ingest_timestamp",
    "patient_id",
]

ENCOUNTER_COLUMNS = [
    "encounter_id",
    "patient_id",
    "status",
    "encounter_class",
    "type_code",
    "type_name",
    "facility_id",
    "facility_name",
    "admit_ts",
    "discharge_ts",
]


def of_resource_type(bronze: DataFrame, resource_type: str) -> DataFrame:
    """Rows whose own resourceType is NULL or exactly ``resource_type``."""
    rt = F.col("resourceType")
    return bronze.filter(rt.isNull() | (rt == F.lit(resource_type)))


def _conformed(bronze: DataFrame, resource_type: str) -> DataFrame:
    return conform(bronze, resource_schema(bronze.sparkSession, resource_type))


def _first(array: Column) -> Column:
    return F.get(array, 0)


def patient_rows(bronze: DataFrame, carry: Sequence[str] = ("_ingest_timestamp",)) -> DataFrame:
    """Flattened Patient rows, not deduplicated, plus the ``carry`` columns of Bronze."""
    b = of_resource_type(_conformed(bronze, "Patient"), "Patient")
    name0 = _first(F.col("name"))
    address0 = _first(F.col("address"))
    first_name = null_token_to_null(_first(name0.getField("given")))
    last_name = null_token_to_null(name0.getField("family"))
    flat = b.select(
        F.col("id").alias("patient_id"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        null_token_to_null(F.col("gender")).alias("gender"),
        parse_fhir_date(F.col("birthDate")).alias("birth_date"),
        null_token_to_null(address0.getField("city")).alias("city"),
        null_token_to_null(address0.getField("state")).alias("state"),
        null_token_to_null(address0.getField("postalCode")).alias("postal_code"),
        null_token_to_null(address0.getField("country")).alias("country"),
        null_token_to_null(_first(F.col("identifier")).getField("value")).alias("mrn"),
        *[F.col(c) for c in carry],
    )
    return flat.select(
        "patient_id",
        F.coalesce("first_name", "last_name").alias("display_name_fallback"),
        *PATIENT_COLUMNS[2:],
        *carry,
    )


def latest_patients(rows: DataFrame) -> DataFrame:
    """Latest ingested version of each patient id; ties go to the greatest row."""
    return latest_per_key(rows, "patient_id", ["_ingest_timestamp", *PATIENT_COLUMNS])


def silver_patients(bronze: DataFrame) -> DataFrame:
    """One typed row per patient id (latest version); NULL-id rows all pass through."""
    return latest_patients(patient_rows(bronze)).select(*PATIENT_COLUMNS)


def silver_observations(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One typed row per Bronze Observation row, repeats included."""
    b = of_resource_type(_conformed(bronze, "Observation"), "Observation")
    coding0 = _first(F.col("code").getField("coding"))
    return b.select(
        F.col("id").alias("observation_id"),
        F.col("status"),
        coding0.getField("code").alias("loinc_code"),
        coding0.getField("display").alias("observation_name"),
        F.col("valueQuantity").getField("value").alias("value_numeric"),
        F.col("valueQuantity").getField("unit").alias("value_unit"),
        parse_instant(F.col("effectiveDateTime")).alias("effective_datetime"),
        F.col("_ingest_timestamp"),
        patient_key(F.col("subject").getField("reference")).alias("patient_id"),
        *[F.col(c) for c in carry],
    )


def dedup_observations(observations: DataFrame) -> DataFrame:
    """Latest ingested version of each observation id; identical copies collapse.

    Later corrections replace the original.  Rows with a NULL id pass through.
    Extra columns of ``observations`` are kept and only break exact ties.
    """
    return latest_per_key(observations, "observation_id", ["_ingest_timestamp", *OBSERVATION_COLUMNS])


def encounter_rows(bronze: DataFrame) -> DataFrame:
    """Flattened Encounter rows with ``_ingest_timestamp`` and, where there is one, ``_batch_id``; not deduplicated."""
    b = of_resource_type(_conformed(bronze, "Encounter"), "Encounter")
    type0_coding0 = _first(_first(F.col("type")).getField("coding"))
    provider = F.col("serviceProvider")
    return b.select(
        F.col("id").alias("encounter_id"),
        patient_key(F.col("subject").getField("reference")).alias("patient_id"),
        F.col("status"),
        F.col("class").getField("code").alias("encounter_class"),
        type0_coding0.getField("code").alias("type_code"),
        type0_coding0.getField("display").alias("type_name"),
        facility_key(provider.getField("reference")).alias("facility_id"),
        provider.getField("display").alias("facility_name"),
        parse_instant(F.col("period").getField("start")).alias("admit_ts"),
        parse_instant(F.col("period").getField("end")).alias("discharge_ts"),
        F.col("_ingest_timestamp"),
        *([F.col("_batch_id")] if "_batch_id" in b.columns else []),
    )


def silver_encounters(bronze: DataFrame) -> DataFrame:
    """Typed stays, latest version per encounter id (a stay re-sent closed appears once, closed)."""
    latest = latest_per_key(encounter_rows(bronze), "encounter_id", ["_ingest_timestamp", *ENCOUNTER_COLUMNS])
    return latest.select(*ENCOUNTER_COLUMNS)
