"""Version jobs over the Bronze patient history: snapshots, merges, histories, feeds."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import identity, privacy, silver, versions
from clinlake.plans.silver import PATIENT_ROWS_SQL, SILVER_PATIENTS_SQL, _P, silver_patients_sql
from clinlake.plans.sql_parts import desc_nulls_last
from clinlake.session import new_run_dir
from clinlake.sources.steps import finish_step, merge_by_key, read_merged
from clinlake.sources.tables import read_table, write_table

DEFAULT_SNAPSHOT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_UPSERT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_ALLOWED_STATES = ("CA", "TX")
# A fixed 32-byte demonstration key; real runs pass their own from a secret store.
DEMO_KEY = bytes(range(32))


def _bronze(spark, root):
    return read_table(spark, root, "fhir_patient")


def snapshot_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """The Silver patient table as it stood at ``as_of``."""
    return versions.snapshot_as_of(_bronze(spark, root), as_of)


def _current_versions(bronze: DataFrame) -> DataFrame:
    """Silver patients with the ingest time of each kept version."""
    return silver.latest_patients(silver.patient_rows(bronze))


def patient_upsert(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_UPSERT_CUTOFF, store: str | None = None
) -> DataFrame:
    """Merge the versions that arrived from ``cutoff`` on into the stored dimension.

    ``store`` holds the dimension, dealt into hash buckets by patient; where there
    is none yet (or no ``store`` is given), it begins with the patients as of before
    ``cutoff``.  Only buckets with a changed patient are rewritten.  The stored table
    keeps each row's ingest time, so merging the same changes again changes
    nothing, and a run that stopped anywhere can be repeated.
    """
    before, after = versions.split_at(_bronze(spark, root), cutoff)
    store = store or new_run_dir(spark, "patient_dimension")

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return versions.upsert(stored, changes, "patient_id", version_column="_ingest_timestamp")

    if finish_step(spark, store) is None:
        merge_by_key(spark, store, "patients", _current_versions(before), "patient_id", merge, "first load")
    merge_by_key(spark, store, "patients", _current_versions(after), "patient_id", merge, uuid.uuid4().hex)
    return read_merged(spark, store, "patients").select(*silver.PATIENT_COLUMNS)


def last_n_versions(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The newest ``n`` received versions of every patient."""
    return versions.last_n_versions(_bronze(spark, root), n)


def patient_version_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct patient version with its validity interval."""
    return versions.version_history(_bronze(spark, root))


def patient_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and changes between received patient versions."""
    return versions.change_feed(_bronze(spark, root))


def encrypt_identifiers(spark: SparkSession, root: str, key: bytes = DEMO_KEY, store: str | None = None) -> DataFrame:
    """Silver patients with direct identifiers encrypted under ``key``, as stored.

    Only the encrypted form is written (to ``store``, a new folder under the
    work folder when not given) and the stored table is returned.
    """
    store = store or new_run_dir(spark, "patients_encrypted")
    write_table(privacy.encrypt_columns(silver.silver_patients(_bronze(spark, root)), key), store)
    return spark.read.parquet(store)


def restricted_view(spark: SparkSession, root: str, allowed_states=DEFAULT_ALLOWED_STATES) -> DataFrame:
    """Silver patients of allowed states with identifying columns hidden."""
    return privacy.restrict(silver.silver_patients(_bronze(spark, root)), privacy.RESTRICTED_COLUMNS, allowed_states)


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids linked through shared identifiers, with cluster id and size."""
    return identity.identity_clusters(_bronze(spark, root))


def patient_master_record(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One master record per person; ``store`` gets the table from every ``patient_id`` to its ``person_id``."""
    store = store or new_run_dir(spark, "patient_crosswalk")
    clusters = patient_identity_clusters(spark, root)
    write_table(clusters.select("patient_id", F.col("cluster_id").alias("person_id"), "cluster_size"), store)
    stored = spark.read.parquet(store).withColumnRenamed("person_id", "cluster_id")
    return identity.master_records(_bronze(spark, root), stored)


SNAPSHOT_AS_OF_SQL = silver_patients_sql("_ingest_timestamp <= TIMESTAMPTZ '2024-07-01 00:00:00+00'")

PATIENT_UPSERT_SQL = SILVER_PATIENTS_SQL

LAST_N_VERSIONS_SQL = f"""
SELECT patient_id, CAST(version_rank AS INTEGER) AS version_rank, ingest_timestamp, batch_id, last_name, city, state, postal_code FROM (
  SELECT *, _ingest_timestamp AS ingest_timestamp, _batch_id AS batch_id,
         row_number() OVER (PARTITION BY patient_id ORDER BY _ingest_timestamp DESC, {desc_nulls_last(_P[1:])}) AS version_rank
  FROM ({PATIENT_ROWS_SQL}) WHERE patient_id IS NOT NULL
) WHERE version_rank <= 3
"""

_PER_INGEST_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, _ingest_timestamp ORDER BY {desc_nulls_last(_P[1:])}) AS rn
  FROM ({PATIENT_ROWS_SQL}) WHERE patient_id IS NOT NULL
) WHERE rn = 1
"""

_CHANGE = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _P[1:])

_VERSIONS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER w = 1 AS first_row, ({_CHANGE}) AS changed,
         list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _P[1:])}], lambda x: x IS NOT NULL) AS changed_columns
  FROM ({_PER_INGEST_SQL})
  WINDOW w AS (PARTITION BY patient_id ORDER BY _ingest_timestamp)
) WHERE first_row OR changed
"""

PATIENT_VERSION_HISTORY_SQL = f"""
SELECT patient_id, _ingest_timestamp AS valid_from,
       lead(_ingest_timestamp) OVER (PARTITION BY patient_id ORDER BY _ingest_timestamp) AS valid_to,
       lead(_ingest_timestamp) OVER (PARTITION BY patient_id ORDER BY _ingest_timestamp) IS NULL AS is_current,
       {", ".join(_P[1:])}
FROM ({_VERSIONS_SQL})
"""

PATIENT_CHANGE_FEED_SQL = f"""
SELECT patient_id, _ingest_timestamp AS ingest_timestamp, _batch_id AS batch_id,
       CASE WHEN first_row THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN first_row THEN []::VARCHAR[] ELSE changed_columns END AS changed_columns
FROM ({_VERSIONS_SQL})
"""

RESTRICTED_VIEW_SQL = f"""
SELECT patient_id, NULL::VARCHAR AS display_name_fallback, NULL::VARCHAR AS first_name, NULL::VARCHAR AS last_name,
       gender, NULL::DATE AS birth_date, city, state, NULL::VARCHAR AS postal_code, country, NULL::VARCHAR AS mrn
FROM ({SILVER_PATIENTS_SQL}) WHERE state IN ('CA', 'TX')
"""
