"""Version history of patients kept in Bronze: snapshots, merges, histories, change feeds.

Bronze keeps every received version, so time travel and ``MERGE`` are
expressed as queries over it: a snapshot is a filter on the ingest time before
the latest-per-key rule, and an upsert is an anti join plus a union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators import silver
from clinlake.operators.latest import descending_row_order, latest_per_key, newest_n_per_key

PATIENT_COLUMNS = silver.PATIENT_COLUMNS
TRACKED_COLUMNS = PATIENT_COLUMNS[1:]


def ingested_by(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bronze rows ingested at or before ``as_of`` (pushed down to the scan)."""
    return bronze.filter(F.col("_ingest_timestamp") <= F.lit(as_of).cast("timestamp"))


def snapshot_as_of(bronze_patients: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver patients as they stood at ``as_of``."""
    return silver.silver_patients(ingested_by(bronze_patients, as_of))


def upsert(target: DataFrame, changes: DataFrame, key: str, version_column: str | None = None) -> DataFrame:
    """Merge ``changes`` into ``target`` by ``key``: changed and new rows replace or join.

    Target rows whose key occurs among the changes are dropped (a left anti
    join), target rows with a NULL key are kept, and every change row is added.
    Rows with a NULL key cannot be matched by key; with ``version_column`` (an
    ingest time carried by both sides) a target row identical to a change row,
    version included, is taken as already merged.  Merging the same changes
    twice then gives the same result.
    """
    changed_keys = changes.select(key).filter(F.col(key).isNotNull()).distinct()
    kept = target.filter(F.col(key).isNotNull()).join(changed_keys, key, "left_anti")
    unkeyed = target.filter(F.col(key).isNull())
    if version_column is not None:
        t, c = unkeyed.alias("t"), changes.filter(F.col(key).isNull()).alias("c")
        same = [F.col(f"t.`{n}`").eqNullSafe(F.col(f"c.`{n}`")) for n in target.columns]
        unkeyed = t.join(c, same, "left_anti").select(*[F.col(f"t.`{n}`").alias(n) for n in target.columns])
    return kept.unionByName(unkeyed).unionByName(changes.select(*target.columns))


def split_at(bronze: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Bronze rows ingested before ``cutoff``, and those at or after it."""
    ts = F.col("_ingest_timestamp")
    c = F.lit(cutoff).cast("timestamp")
    return bronze.filter(ts < c), bronze.filter(ts >= c)


def last_n_versions(bronze_patients: DataFrame, n: int = 3) -> DataFrame:
    """The newest ``n`` received versions of every patient (identical copies count)."""
    rows = silver.patient_rows(bronze_patients, carry=("_ingest_timestamp", "_batch_id"))
    order = [F.col("_ingest_timestamp").desc(), *descending_row_order(TRACKED_COLUMNS)]
    ranked = newest_n_per_key(rows, "patient_id", order, n, rank_column="version_rank")
    return ranked.select(
        "patient_id",
        "version_rank",
        F.col("_ingest_timestamp").alias("ingest_timestamp"),
        F.col("_batch_id").alias("batch_id"),
        "last_name",
        "city",
        "state",
        "postal_code",
    )


def _changed(c: str) -> F.Column:
    return ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))


def _received_versions(bronze_patients: DataFrame) -> DataFrame:
    """One row per (patient, ingest time), flagged when it differs from the previous one.

    After the per-ingest reduction a patient has at most one row per batch, so
    the window below is bounded by the number of batches, not by the rows.
    """
    rows = silver.patient_rows(bronze_patients, carry=("_ingest_timestamp", "_batch_id")).filter(
        F.col("patient_id").isNotNull()
    )
    per_ingest = latest_per_key(rows, ["patient_id", "_ingest_timestamp"], PATIENT_COLUMNS)
    timeline = Window.partitionBy("patient_id").orderBy("_ingest_timestamp")
    with_prev = per_ingest
    for c in TRACKED_COLUMNS:
        with_prev = with_prev.withColumn(f"_prev_{c}", F.lag(c).over(timeline))
    first = F.row_number().over(timeline) == 1
    any_change = F.lit(False)
    for c in TRACKED_COLUMNS:
        any_change = any_change | _changed(c)
    changed_names = F.array_compact(F.array(*[F.when(_changed(c), F.lit(c)) for c in TRACKED_COLUMNS]))
    return (
        with_prev.withColumn("_first", first)
        .withColumn("_starts_version", F.col("_first") | any_change)
        .withColumn("_changed_columns", F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(changed_names))
    )


def version_history(bronze_patients: DataFrame) -> DataFrame:
    """Slowly changing history: one row per distinct consecutive version with its validity."""
    versions = _received_versions(bronze_patients).filter(F.col("_starts_version"))
    timeline = Window.partitionBy("patient_id").orderBy("_ingest_timestamp")
    return (
        versions.withColumn("valid_to", F.lead("_ingest_timestamp").over(timeline))
        .select(
            "patient_id",
            F.col("_ingest_timestamp").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            *TRACKED_COLUMNS,
        )
    )


def change_feed(bronze_patients: DataFrame) -> DataFrame:
    """Each insert and change between received versions, naming the changed columns."""
    versions = _received_versions(bronze_patients).filter(F.col("_starts_version"))
    return versions.select(
        "patient_id",
        F.col("_ingest_timestamp").alias("ingest_timestamp"),
        F.col("_batch_id").alias("batch_id"),
        F.when(F.col("_first"), F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        F.col("_changed_columns").alias("changed_columns"),
    )
