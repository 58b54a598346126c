"""The whole flow: export lines -> Bronze -> Silver -> quality gate -> Gold.

Layers communicate only through stored tables under one run folder, so each
layer can be rebuilt alone from the stored layer below::

    <target>/bronze/fhir_patient.parquet ... fhir_encounter.parquet
    <target>/quarantine/rejected_lines.parquet
    <target>/silver/patients.parquet, observations.parquet, encounters.parquet
    <target>/gold/encounter_summary.parquet (partitioned by year_month)
    <target>/gold/patient_demographics.parquet
    <target>/run_history.parquet (appended once per run)

Silver is written before the gate runs, so failing rows can be inspected; when
a rule fails the gate raises and Gold is left untouched.  Parquet has no
transactions: one writer per target folder is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from clinlake.operators import marts, quality, runs, silver
from clinlake.plans.ingest import QUARANTINE_TABLE, land_bronze, read_export_lines
from clinlake.schemas import BRONZE_TABLE
from clinlake.session import new_run_dir
from clinlake.sources.tables import read_table, table_path, write_table

DEFAULT_AS_OF_DATE = dt.date(2026, 1, 1)

REPORT_SCHEMA = StructType(
    [StructField("layer", StringType()), StructField("table_name", StringType()), StructField("row_count", LongType())]
)
HISTORY_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("status", StringType()),
        StructField("row_count", LongType()),
    ]
)

# Bronze table of each resource type, and the name the run report gives it.
BRONZE_REPORT_NAME = {"fhir_patient": "patient", "fhir_observation": "observation", "fhir_encounter": "encounter"}


@dataclass
class RunLog:
    """Tables written by a run, in order, with their row counts and times."""

    run_id: int
    entries: list[tuple[str, str, dt.datetime, dt.datetime, int]] = field(default_factory=list)

    def record(self, layer: str, table: str, started: dt.datetime, rows: int) -> None:
        self.entries.append((layer, table, started, dt.datetime.now(tz=dt.timezone.utc), rows))


def _now() -> dt.datetime:
    return dt.datetime.now(tz=dt.timezone.utc)


def run_bronze(spark: SparkSession, lines: DataFrame, target: str, log: RunLog) -> None:
    """Bronze and quarantine from raw export lines."""
    started = _now()
    written = land_bronze(spark, lines, f"{target}/bronze")
    for table in BRONZE_TABLE.values():
        log.record("bronze", BRONZE_REPORT_NAME[table], started, written[table])
    quarantine = spark.read.parquet(table_path(f"{target}/bronze", QUARANTINE_TABLE))
    log.record("quarantine", QUARANTINE_TABLE, started, write_table(quarantine, table_path(f"{target}/quarantine", QUARANTINE_TABLE)))


def run_silver(spark: SparkSession, target: str, log: RunLog) -> None:
    """Silver patients, observations and encounters from the stored Bronze tables."""
    bronze = f"{target}/bronze"
    jobs = {
        "patients": lambda: silver.silver_patients(read_table(spark, bronze, "fhir_patient")),
        "observations": lambda: silver.silver_observations(read_table(spark, bronze, "fhir_observation")),
        "encounters": lambda: silver.silver_encounters(read_table(spark, bronze, "fhir_encounter")),
    }
    for name, build in jobs.items():
        started = _now()
        log.record("silver", name, started, write_table(build(), table_path(f"{target}/silver", name)))


def run_gate(spark: SparkSession, target: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> list:
    """The quality gate over the stored Silver tables; raises ``QualityGateError`` on failure."""
    report = quality.quality_report(
        read_table(spark, f"{target}/silver", "patients"), read_table(spark, f"{target}/silver", "observations"), as_of
    )
    return quality.enforce_gate(report)


def run_gold(spark: SparkSession, target: str, log: RunLog, as_of: dt.date = DEFAULT_AS_OF_DATE) -> None:
    """Gold marts from the stored Silver tables."""
    silver_root = f"{target}/silver"
    started = _now()
    summary = marts.encounter_summary(marts.flag_readmissions(read_table(spark, silver_root, "encounters")))
    log.record(
        "gold",
        "encounter_summary",
        started,
        write_table(summary, table_path(f"{target}/gold", "encounter_summary"), partition_by=["year_month"]),
    )
    started = _now()
    demographics = marts.patient_demographics(read_table(spark, silver_root, "patients"), as_of)
    log.record("gold", "patient_demographics", started, write_table(demographics, table_path(f"{target}/gold", "patient_demographics")))


def append_run_history(spark: SparkSession, target: str, log: RunLog, status: str) -> None:
    rows = [(log.run_id, layer, table, start, end, status, rows) for layer, table, start, end, rows in log.entries]
    write_table(spark.createDataFrame(rows, HISTORY_SCHEMA), table_path(target, "run_history"), mode="append")


def run_pipeline(
    spark: SparkSession, lines: DataFrame, target: str, as_of: dt.date = DEFAULT_AS_OF_DATE
) -> RunLog:
    """Run every layer in order; on a failed gate, record the run as stopped and re-raise."""
    log = RunLog(run_id=int(_now().timestamp() * 1000))
    run_bronze(spark, lines, target, log)
    run_silver(spark, target, log)
    try:
        run_gate(spark, target, as_of)
    except quality.QualityGateError as err:
        append_run_history(spark, target, log, "stopped")
        err.run_log = log
        raise
    run_gold(spark, target, log, as_of)
    append_run_history(spark, target, log, "succeeded")
    return log


def end_to_end_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the flow over the export lines under ``root``; rows written per table.

    When the gate fails, Bronze, quarantine and Silver are reported and Gold is
    absent.
    """
    target = target or new_run_dir(spark, "pipeline")
    try:
        log = run_pipeline(spark, read_export_lines(spark, root), target)
    except quality.QualityGateError as err:
        log = err.run_log
    rows = [(layer, table, count) for layer, table, _s, _e, count in log.entries]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per run of the run history table."""
    return runs.run_summary(read_table(spark, root, "run_history"))


def row_count_drift(spark: SparkSession, root: str, tolerance: float = 0.2) -> DataFrame:
    """Table loads whose row count drifted against the previous successful run."""
    return runs.row_count_drift(read_table(spark, root, "run_history"), tolerance)


RUN_METRICS_SQL = """
SELECT run_id, min(started_at) AS started_at,
       CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) > 0 THEN NULL ELSE max(ended_at) END AS ended_at,
       CASE WHEN count(*) FILTER (WHERE status = 'stopped') > 0 THEN 'stopped' ELSE 'succeeded' END AS status,
       CAST(sum(row_count) FILTER (WHERE layer = 'bronze') AS BIGINT) AS bronze_rows,
       CAST(sum(row_count) FILTER (WHERE layer = 'silver') AS BIGINT) AS silver_rows,
       CAST(sum(row_count) FILTER (WHERE layer = 'gold') AS BIGINT) AS gold_rows,
       count(row_count) AS tables_written
FROM run_history GROUP BY run_id
"""

ROW_COUNT_DRIFT_SQL = """
SELECT run_id, layer, table_name, row_count, previous_row_count,
       CASE WHEN previous_row_count <> 0 THEN (row_count - previous_row_count) / previous_row_count END AS change_ratio,
       coalesce(abs(CASE WHEN previous_row_count <> 0 THEN (row_count - previous_row_count) / previous_row_count END) > 0.2, false) AS drifted
FROM (
  SELECT *, lag(row_count) OVER (PARTITION BY layer, table_name ORDER BY started_at, run_id) AS previous_row_count
  FROM run_history WHERE status = 'succeeded' AND row_count IS NOT NULL
) WHERE previous_row_count IS NOT NULL
"""


def _end_to_end_sql() -> str:
    from clinlake.plans import ingest, marts as mart_plans, quality as quality_plans, silver as silver_plans

    def bronze(resource_type: str, structure: str) -> str:
        return (
            f"SELECT r.*, TIMESTAMPTZ '2000-01-01 00:00:00+00' AS _ingest_timestamp, source_file AS _source_file, "
            f"'{resource_type}' AS _resource_type, batch_id AS _batch_id FROM ("
            f"SELECT *, CASE WHEN ok THEN json_transform(line, '{structure}') END AS r FROM landed WHERE resource_type = '{resource_type}' AND ok)"
        )

    return f"""
WITH landed AS (
  SELECT *, {ingest._IS_OBJECT} AS ok FROM fhir_export_line WHERE {ingest._NON_BLANK}
),
fhir_patient AS ({bronze("Patient", ingest.PATIENT_STRUCTURE)}),
fhir_observation AS ({bronze("Observation", ingest.OBSERVATION_STRUCTURE)}),
fhir_encounter AS ({bronze("Encounter", ingest.ENCOUNTER_STRUCTURE)}),
gate AS (SELECT bool_and(passed) AS passed FROM ({quality_plans.QUALITY_GATE_SQL})),
counts AS (
  SELECT 1 AS o, 'bronze' AS layer, 'patient' AS table_name, (SELECT count(*) FROM fhir_patient) AS row_count
  UNION ALL SELECT 2, 'bronze', 'observation', (SELECT count(*) FROM fhir_observation)
  UNION ALL SELECT 3, 'bronze', 'encounter', (SELECT count(*) FROM fhir_encounter)
  UNION ALL SELECT 4, 'quarantine', 'rejected_lines', (SELECT count(*) FROM landed WHERE NOT ok)
  UNION ALL SELECT 5, 'silver', 'patients', (SELECT count(*) FROM ({silver_plans.SILVER_PATIENTS_SQL}))
  UNION ALL SELECT 6, 'silver', 'observations', (SELECT count(*) FROM ({silver_plans.SILVER_OBSERVATIONS_SQL}))
  UNION ALL SELECT 7, 'silver', 'encounters', (SELECT count(*) FROM ({silver_plans.SILVER_ENCOUNTERS_SQL}))
  UNION ALL SELECT 8, 'gold', 'encounter_summary', (SELECT count(*) FROM ({mart_plans.ENCOUNTER_SUMMARY_SQL}))
  UNION ALL SELECT 9, 'gold', 'patient_demographics', (SELECT count(*) FROM ({mart_plans.PATIENT_DEMOGRAPHICS_SQL}))
)
SELECT layer, table_name, row_count FROM counts WHERE o <= 7 OR (SELECT passed FROM gate)
"""


END_TO_END_RUN_SQL = _end_to_end_sql()
