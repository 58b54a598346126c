"""De-identified event histories: linkable per patient, without ids, dates or small places."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.clinical import age_years, utc_date

OLDEST_AGE = 90


def pseudonym(secret: bytes):
    """Arrow function from ids to keyed hashes; the secret is part of the code sent to workers, never of a plan."""

    @F.arrow_udf("string")
    def person(ids: pa.Array) -> pa.Array:
        return pa.array([x if x is None else hmac.new(secret, x.encode(), hashlib.sha256).hexdigest() for x in ids.to_pylist()], pa.string())

    return person


def research_events(patients: DataFrame, encounters: DataFrame, observations: DataFrame, secret: bytes) -> DataFrame:
    """Admissions and measurements of known patients, in days since the patient's first event.

    Ages from ``OLDEST_AGE`` on are that age.  Without the secret, ``person`` can't
    be traced to a patient.
    """
    stays = encounters.filter("patient_id IS NOT NULL AND admit_ts IS NOT NULL").select(
        "patient_id", utc_date("admit_ts").alias("on"), F.lit("encounter").alias("event_type"), F.col("encounter_class").alias("code"),
        F.lit(None).cast("double").alias("value_numeric"), F.lit(None).cast("string").alias("value_unit"),
    )
    measured = observations.filter("patient_id IS NOT NULL AND effective_datetime IS NOT NULL").select(
        "patient_id", utc_date("effective_datetime").alias("on"), F.lit("observation").alias("event_type"), F.col("loinc_code").alias("code"),
        "value_numeric", "value_unit",
    )
    events = stays.unionByName(measured)
    first = events.groupBy("patient_id").agg(F.min("on").alias("first_on"))
    people = patients.join(first, "patient_id").select(
        "patient_id", pseudonym(secret)("patient_id").alias("person"), "first_on", "birth_date", "gender", "state"
    )
    age = F.when(F.col("birth_date") <= F.col("on"), F.least(age_years("birth_date", "on"), F.lit(OLDEST_AGE)))
    return events.join(people, "patient_id").select(
        "person", "event_type", "code", F.datediff("on", "first_on").alias("day"), "value_numeric", "value_unit", age.alias("age"), "gender", "state"
    )
