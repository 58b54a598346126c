"""Child tables: one row per element of a repeating field of the current version.

Each starts from the Bronze row that Silver keeps for a key and explodes one
array with its 0-based position; position 0 is the primary entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.parsing import null_token_to_null
from clinlake.operators import silver


def _current_patients(bronze: DataFrame, array_column: str) -> DataFrame:
    rows = silver.patient_rows(bronze, carry=("_ingest_timestamp", array_column))
    return silver.latest_patients(rows).filter(F.col("patient_id").isNotNull())


def child_rows(df: DataFrame, key: str, array_column: str) -> DataFrame:
    """``key``, ``position`` and ``element`` for every element of ``array_column``."""
    return df.select(key, F.posexplode(array_column).alias("position", "element"))


def patient_names(bronze_patients: DataFrame) -> DataFrame:
    e = F.col("element")
    return child_rows(_current_patients(bronze_patients, "name"), "patient_id", "name").select(
        "patient_id",
        "position",
        null_token_to_null(e.getField("use")).alias("use"),
        null_token_to_null(e.getField("family")).alias("family"),
        e.getField("given").alias("given"),
    )


def patient_addresses(bronze_patients: DataFrame) -> DataFrame:
    e = F.col("element")
    lines = e.getField("line")
    return child_rows(_current_patients(bronze_patients, "address"), "patient_id", "address").select(
        "patient_id",
        "position",
        (F.col("position") == 0).alias("is_primary"),
        null_token_to_null(F.get(lines, 0)).alias("line1"),
        null_token_to_null(F.get(lines, 1)).alias("line2"),
        null_token_to_null(e.getField("city")).alias("city"),
        null_token_to_null(e.getField("state")).alias("state"),
        null_token_to_null(e.getField("postalCode")).alias("postal_code"),
        null_token_to_null(e.getField("country")).alias("country"),
    )


def patient_identifiers(bronze_patients: DataFrame) -> DataFrame:
    e = F.col("element")
    return child_rows(_current_patients(bronze_patients, "identifier"), "patient_id", "identifier").select(
        "patient_id", "position", e.getField("system").alias("system"), e.getField("value").alias("value")
    )


LOINC_SYSTEM = "urn:example:loinc"


def observation_codings(bronze_observations: DataFrame) -> DataFrame:
    """Every coding of each current observation, flagging the LOINC ones."""
    rows = silver.silver_observations(bronze_observations, carry=("code",))
    current = silver.dedup_observations(rows).filter(F.col("observation_id").isNotNull())
    e = F.col("element")
    return current.select("observation_id", F.posexplode(F.col("code").getField("coding")).alias("position", "element")).select(
        "observation_id",
        "position",
        e.getField("system").alias("system"),
        e.getField("code").alias("code"),
        e.getField("display").alias("display"),
        F.coalesce(e.getField("system") == F.lit(LOINC_SYSTEM), F.lit(False)).alias("is_loinc"),
    )
