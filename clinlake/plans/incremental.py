"""Incremental maintenance of the monthly encounter mart, one Bronze batch at a time.

State under a folder:

* ``flagged_encounters.parquet``: current Silver encounters with their
  readmission flags, partitioned by ``year_month``;
* ``encounter_summary.parquet``: the mart, partitioned by ``year_month``;
* ``_applied_batches.parquet``: the ledger of applied batches.

Applying a batch re-flags only the affected patients (those with a new or
re-sent stay, and the previous owners of re-sent stays), over their whole
timelines, and rewrites only the ``year_month`` partitions holding a changed
row in either table; months whose rows all stay the same keep their files.  A month that loses all of its rows gets a marker row
(a tombstone in the flagged table, a zero count in the mart) so that its
partition is rewritten; readers skip the markers.  Both tables change in one step, which is staged
first and finished by the next run if this one stops; the ledger is written last.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.clinical import year_month
from clinlake.operators import marts, silver
from clinlake.operators.joins import broadcast_if_small
from clinlake.operators.latest import latest_per_key
from clinlake.session import new_run_dir, reliable_checkpoint
from clinlake.sources.steps import finish_step, run_step
from clinlake.sources.tables import read_table, table_path, write_table

FLAGGED = "flagged_encounters"
MART = "encounter_summary"
LEDGER = "_applied_batches"
#: Most keys of a batch that are sent to every reader of the history; more are joined by shuffle.
BATCH_KEYS = 1_000_000
STATE_COLUMNS = [*silver.ENCOUNTER_COLUMNS, "_ingest_timestamp", "_batch_id"]
MART_COLUMNS = [
    "year_month", "encounter_class", "facility_id", "encounter_count", "avg_los_days", "readmission_count", "readmission_rate",
]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


FLAGGED_COLUMNS = [*STATE_COLUMNS, "los_hours", "previous_discharge_ts", "gap_days", "is_readmission", "_tombstone", "year_month"]


def _flag(rows: DataFrame, days: int) -> DataFrame:
    flagged = marts.flag_readmissions(rows, days)
    return (
        flagged.withColumn("year_month", year_month("admit_ts"))
        .withColumn("_tombstone", F.lit(False))
        .select(*FLAGGED_COLUMNS)
    )


def _tombstones(months: DataFrame, schema) -> DataFrame:
    """One marker row per month that lost all its rows, so its partition is rewritten empty."""
    types = {f.name: f.dataType for f in schema.fields}
    return months.select(
        *[
            F.col("_m").alias(c) if c == "year_month" else F.lit(c == "_tombstone").alias(c) if c == "_tombstone"
            else F.lit(None).cast(types[c]).alias(c)
            for c in schema.fieldNames()
        ]
    )


def _digests(rows: DataFrame, n: int) -> DataFrame:
    """The month of each row with 128 bits that stand for all its values, NULLs and their places included."""
    values = [value for name in FLAGGED_COLUMNS for value in (F.col(name).isNull(), F.col(name))]
    return rows.select("year_month", F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit("b"), *values).alias("_b"), F.lit(n).alias("_n"))


def _in_months(months: list[str | None]) -> Column:
    """Whether a row is of one of the months; on the partition column, so that other months aren't read."""
    known = F.col("year_month").isin([month for month in months if month is not None])
    return F.coalesce(known, F.lit(None in months))


def changed_months(spark: SparkSession, batch_bronze: DataFrame, state: str, days: int = 30) -> dict[str, tuple[DataFrame, str]]:
    """The months of the flagged encounters and of the mart that one Bronze Encounter batch changes, with all their rows."""
    flagged_path = table_path(state, FLAGGED)
    # What several later steps read is written to the work folder first, which also keeps their plans short.
    batch = reliable_checkpoint(
        latest_per_key(silver.encounter_rows(batch_bronze), "encounter_id", ["_ingest_timestamp", *silver.ENCOUNTER_COLUMNS])
    )
    prev = _read_or_none(spark, flagged_path)
    if prev is not None:
        prev = prev.filter(~F.col("_tombstone")).select(*FLAGGED_COLUMNS)
    emptied = None
    if prev is None:
        changed = reliable_checkpoint(_flag(batch, days))
    else:
        # The keys of a batch are few beside the history, so they are sent to where it is read, and only affected rows move.
        ids = batch.select("encounter_id", F.lit(True).alias("_sent")).filter("encounter_id IS NOT NULL")
        # A stay without an id can't be matched, but its batch can: a batch applied again replaces its own.
        again = F.broadcast(batch.select("_batch_id", F.lit(True).alias("_again")).distinct())
        replaced = F.coalesce(F.col("_sent") | (F.col("_again") & F.col("encounter_id").isNull()), F.lit(False))
        marked = prev.join(broadcast_if_small(ids, BATCH_KEYS), "encounter_id", "left").join(again, "_batch_id", "left").withColumn("_replaced", replaced)
        patients = batch.select("patient_id").unionByName(marked.filter("_replaced").select("patient_id")).filter("patient_id IS NOT NULL")
        touched = reliable_checkpoint(patients.distinct().select("patient_id", F.lit(True).alias("_touched")))
        rows = marked.join(broadcast_if_small(touched, BATCH_KEYS), "patient_id", "left")
        before = reliable_checkpoint(rows.filter("_replaced OR _touched").select(*FLAGGED_COLUMNS, "_replaced"))
        stays = before.filter("NOT _replaced").select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS))
        reflagged = reliable_checkpoint(_flag(stays, days))
        untouched = rows.filter("NOT _replaced AND _touched IS NULL").select(*FLAGGED_COLUMNS)
        differing = _digests(before, 1).unionByName(_digests(reflagged, -1)).groupBy("year_month", "_a", "_b").agg(F.sum("_n").alias("_n")).filter("_n <> 0")
        months = [row[0] for row in differing.select("year_month").distinct().collect()]
        # Read again where it is needed: all of it is staged before any table changes.
        changed = untouched.unionByName(reflagged).filter(_in_months(months))
        present = {row[0] for row in changed.select("year_month").distinct().collect()}
        emptied = spark.createDataFrame([(month,) for month in months if month not in present], "_m string")
    summary = marts.encounter_summary(changed.filter(~F.col("_tombstone"))).select(*MART_COLUMNS)
    if emptied is not None:
        changed = changed.unionByName(_tombstones(emptied, changed.schema))
        summary = summary.unionByName(
            emptied.select(
                F.col("_m").alias("year_month"),
                F.lit(None).cast("string").alias("encounter_class"),
                F.lit(None).cast("string").alias("facility_id"),
                F.lit(0).cast("long").alias("encounter_count"),
                F.lit(None).cast("double").alias("avg_los_days"),
                F.lit(None).cast("long").alias("readmission_count"),
                F.lit(None).cast("double").alias("readmission_rate"),
            )
        )
    return {FLAGGED: (changed, "year_month"), MART: (summary.select(*MART_COLUMNS), "year_month")}


def pending_batches(spark: SparkSession, bronze: DataFrame, state: str) -> list[str]:
    """Batch ids not yet applied, in ingest order."""
    batches = bronze.groupBy("_batch_id").agg(F.min("_ingest_timestamp").alias("_ts"))
    ledger = _read_or_none(spark, table_path(state, LEDGER))
    if ledger is not None:
        batches = batches.join(ledger.select(F.col("batch_id").alias("_batch_id")), "_batch_id", "left_anti")
    return [r["_batch_id"] for r in batches.orderBy("_ts", "_batch_id").collect()]


def apply_pending(
    spark: SparkSession,
    bronze: DataFrame,
    state: str,
    max_batches: int | None = None,
    days: int = 30,
    batches_per_step: int = 1,
) -> list[str]:
    """Apply pending batches in ingest order, recording them in the ledger once applied.

    ``batches_per_step`` folds several consecutive batches in one step (an
    initial load, or a run that fell behind); the state after the step is the
    state after its last batch.
    """
    finish_step(spark, state)
    pending = pending_batches(spark, bronze, state)[:max_batches]
    for start in range(0, len(pending), batches_per_step):
        step = pending[start : start + batches_per_step]
        batch = bronze.filter(F.col("_batch_id").isin(step))
        run_step(spark, state, " ".join(map(str, step)), lambda batch=batch: changed_months(spark, batch, state, days))
        ledger_rows = spark.createDataFrame([(b,) for b in step], "batch_id string")
        write_table(ledger_rows, table_path(state, LEDGER), mode="append")
    return pending


def read_mart(spark: SparkSession, state: str) -> DataFrame:
    """The stored mart; months emptied by a later batch hold only a zero-count marker, skipped here."""
    return spark.read.parquet(table_path(state, MART)).filter(F.col("encounter_count") > 0).select(*MART_COLUMNS)


def incremental_encounter_summary(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep the monthly encounter mart current batch by batch; the mart after the last batch.

    Every batch that ``state`` hasn't had yet is applied on its own.
    """
    state = state or new_run_dir(spark, "encounter_mart")
    apply_pending(spark, read_table(spark, root, "fhir_encounter"), state)
    return read_mart(spark, state)
