"""Ingest jobs: land export lines in Bronze, quarantine bad lines, track fields, append batches."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType, StringType

from clinlake.operators import ingest as ops
from clinlake.plans.bronze_store import (
    PLACE,
    QUARANTINE_TABLE,
    append_places,
    append_rows,
    read_appended,
    read_if_stored,
    restored_records,
    staged_lines,
)
from clinlake.schemas import BRONZE_TABLE, resource_schema
from clinlake.session import new_run_dir
from clinlake.sources.export_lines import LINE_KEY, classify_lines, distinct_lines
from clinlake.sources.tables import read_table, table_path, write_table

LEDGER_TABLE = "_loaded_batches"
AUDIT_FIELDS = [
    StructField("_ingest_timestamp", TimestampType()),
    StructField("_source_file", StringType()),
    StructField("_resource_type", StringType()),
    StructField("_batch_id", StringType()),
]


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """The export line table under ``root``; a missing table is a clear error."""
    path = table_path(root, "fhir_export_line")
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(f"export line table not found: {path}") from err
        raise


def _empty_bronze(spark: SparkSession, resource_type: str) -> DataFrame:
    schema = StructType(list(resource_schema(spark, resource_type).fields) + AUDIT_FIELDS)
    return spark.createDataFrame([], schema)


def stored_fields(spark: SparkSession, path: str) -> StructType | None:
    """The fields of a stored Bronze table without audit columns; None if there is no table."""
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    added = {f.name for f in AUDIT_FIELDS} | {"_batch_part", "_line_number"}
    return StructType([f for f in stored.fields if f.name not in added])


def stored_once(spark: SparkSession, classified: DataFrame) -> DataFrame:
    """Classified lines, parsed a single time and stored in the shared work folder for the writes that follow."""
    stored = new_run_dir(spark, "classified_lines")
    ops.for_landing(classified).write.parquet(stored)
    return spark.read.parquet(stored)


def land_bronze(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    ingest_ts: dt.datetime | None = None,
) -> dict[str, int]:
    """Replace the Bronze tables and the quarantine table under ``target`` from ``lines``.

    Every non-blank line is either loaded into the Bronze table of its file's
    resource type or written, with its file and line number, to the quarantine
    table.  Returns rows written per table.
    """
    ingest_ts = ingest_ts or dt.datetime.now(tz=dt.timezone.utc)
    classified = stored_once(spark, classify_lines(lines))
    schemas = ops.bronze_schemas(spark, classified)
    written: dict[str, int] = {}
    for resource_type, table in BRONZE_TABLE.items():
        if resource_type in schemas:
            # Fields the stored table already has are kept, new ones are added.
            schema = ops.widen(schemas[resource_type], stored_fields(spark, table_path(target, table)))
            rows = ops.bronze_rows(classified, resource_type, schema, ingest_ts)
        else:
            rows = _empty_bronze(spark, resource_type)
        written[table] = write_table(rows, table_path(target, table))
    written[QUARANTINE_TABLE] = write_table(ops.rejected_lines(classified), table_path(target, QUARANTINE_TABLE))
    return written


def _landing_report(spark: SparkSession, target: str) -> DataFrame:
    loaded = None
    for table in BRONZE_TABLE.values():
        part = read_table(spark, target, table).select(
            F.col("_source_file").alias("source_file"), F.col("_resource_type").alias("resource_type"), F.lit(True).alias("ok")
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    rejected = read_table(spark, target, QUARANTINE_TABLE).select("source_file", "resource_type", F.lit(False).alias("ok"))
    return (
        loaded.unionByName(rejected)
        .groupBy("source_file")
        .agg(
            F.first("resource_type").alias("resource_type"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if("ok").alias("loaded"),
            F.count_if(~F.col("ok")).alias("rejected"),
        )
    )


def bronze_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land every export line in Bronze (one table per resource type) or in quarantine.

    Returns one row per source file: its resource type, non-blank lines, loaded
    and rejected.
    """
    target = target or new_run_dir(spark, "bronze")
    land_bronze(spark, read_export_lines(spark, root), target)
    return _landing_report(spark, target)


def malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that are not blank and do not parse as one JSON object, once each."""
    return distinct_lines(ops.rejected_lines(classify_lines(read_export_lines(spark, root))))


def observation_line_scan(spark: SparkSession, root: str) -> DataFrame:
    """Observation export lines read against the declared Observation schema."""
    lines = read_export_lines(spark, root).filter(F.col("resource_type") == F.lit("Observation"))
    classified = classify_lines(distinct_lines(lines))
    return ops.declared_scan(classified, resource_schema(spark, "Observation"))


def rewrite_with_merged_schema(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Rewrite the Bronze tables under ``source`` into ``target`` with the union of all their fields.

    Batches written with fewer fields read their missing fields as NULL, so
    old rows get NULL for fields that later batches added.
    """
    written = {}
    for table in BRONZE_TABLE.values():
        rows = read_appended(spark, source, table)
        if rows is not None:
            written[table] = write_table(rows, table_path(target, table))
    return written


def schema_evolution(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Field paths per resource type with the first batch, batches and records carrying them.

    The batches are also appended to a Bronze store under ``target`` and the
    store is rewritten with the union of all fields seen, as the Bronze schema
    widens when sources add fields.
    """
    lines = read_export_lines(spark, root)
    target = target or new_run_dir(spark, "bronze_evolution")
    append_batches(spark, lines, f"{target}/batches", together=True)
    rewrite_with_merged_schema(spark, f"{target}/batches", f"{target}/merged")
    classified = classify_lines(distinct_lines(lines))
    return ops.field_path_summary(ops.field_paths(classified))


def append_batches(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    max_batches: int | None = None,
    ingest_ts: dt.datetime | None = None,
    together: bool = False,
) -> list[str]:
    """Append pending export batches to the Bronze tables under ``target``, one at a time.

    A batch id already recorded in the ledger is skipped, so a replayed batch
    adds nothing.  Pending batches are taken in ``exported_at`` order, at most
    ``max_batches`` of them.  Each lands in its own partition, written with
    dynamic partition overwrite, and is recorded in the ledger once its rows are
    written: a run stopped midway goes on with the batch it was at and ends
    exactly as an uninterrupted run.  Returns the batch ids appended.

    A field keeps the column type it was first stored with; values of another
    type stand beside it, and ``restored_records`` gives every record back.

    With ``together``, batches that bring no new field are written and recorded
    with the batch before them.  The store ends the same, after a write for each
    change of the fields instead of one for each batch.
    """
    ingest_ts = ingest_ts or dt.datetime.now(tz=dt.timezone.utc)
    ledger_path = table_path(target, LEDGER_TABLE)
    batches = lines.groupBy("batch_id").agg(F.min("exported_at").alias("exported_at"))
    done = read_if_stored(spark, ledger_path)
    if done is not None:
        batches = batches.join(done.select("batch_id"), "batch_id", "left_anti")
    pending = batches.orderBy("exported_at", "batch_id").collect()[:max_batches]
    if not pending:
        return []
    # All pending lines are read and parsed once, and kept apart by batch.
    places = spark.createDataFrame(pa.table({PLACE: range(len(pending)), "batch_id": pa.array([row["batch_id"] for row in pending], pa.string())}))
    placed = lines.join(F.broadcast(places), "batch_id").dropDuplicates([PLACE, *LINE_KEY])
    for written in append_places(spark, staged_lines(spark, placed), target, ingest_ts, F.col("_batch_id"), range(len(pending)), together):
        loaded = [(F.lit(batch_id).cast("string"), F.lit(exported_at).cast("timestamp")) for batch_id, exported_at in (pending[place] for place in written)]
        append_rows(spark, ledger_path, [{"batch_id": batch_id, "exported_at": exported_at, "loaded_at": ingest_ts} for batch_id, exported_at in loaded])
    return [batch_id for batch_id, _ in pending]


def landed_lines(spark: SparkSession, target: str) -> DataFrame:
    """Batch, resource type and outcome (``ok``) of every line in an appended Bronze store."""
    counted = spark.createDataFrame([], "batch_id string, resource_type string, ok boolean")
    for table in BRONZE_TABLE.values():
        rows = read_appended(spark, target, table)
        if rows is not None:
            counted = counted.unionByName(rows.select(F.col("_batch_id").alias("batch_id"), F.col("_resource_type").alias("resource_type"), F.lit(True).alias("ok")))
    rejected = read_appended(spark, target, QUARANTINE_TABLE)
    return counted if rejected is None else counted.unionByName(rejected.select("batch_id", "resource_type", F.lit(False).alias("ok")))


def _append_report(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    present = lines.groupBy("batch_id", "resource_type").agg(F.min("exported_at").alias("exported_at"))
    done = spark.read.parquet(table_path(target, LEDGER_TABLE)).select("batch_id").distinct()
    counts = landed_lines(spark, target).groupBy("batch_id", "resource_type").agg(
        F.count_if("ok").alias("loaded"), F.count_if(~F.col("ok")).alias("rejected")
    )
    return (
        present.join(done, "batch_id", "left_semi")
        .join(counts, ["batch_id", "resource_type"], "left")
        .select(
            "batch_id",
            "resource_type",
            "exported_at",
            F.coalesce("loaded", F.lit(0)).alias("loaded"),
            F.coalesce("rejected", F.lit(0)).alias("rejected"),
        )
    )


def incremental_ingest(
    spark: SparkSession, root: str, target: str | None = None, max_batches: int | None = None
) -> DataFrame:
    """Append export batches one batch id at a time, skipping batches already loaded.

    Returns loaded and rejected lines per (batch_id, resource_type) of the loaded batches.
    """
    target = target or new_run_dir(spark, "bronze_append")
    lines = read_export_lines(spark, root)
    append_batches(spark, lines, target, max_batches=max_batches)
    return _append_report(spark, lines, target)


def bronze_record_restore(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the lines of plain NDJSON files to Bronze, a file at a time, and give every record back as it was received."""
    target = target or new_run_dir(spark, "bronze_restore")
    table = read_table(spark, root, "ndjson_file_line")
    lines = table.filter(~F.col("line").rlike("[\n\r]")).select(
        F.col("file_name").alias("source_file"),
        "line_number",
        F.concat_ws("/", "resource_type", "file_name").alias("batch_id"),
        "resource_type",
        F.lit(None).cast("timestamp").alias("exported_at"),
        "line",
    )
    append_batches(spark, lines, target)
    return restored_records(spark, target).withColumnRenamed("source_file", "file_name")


_NON_BLANK = r"NOT regexp_matches(line, '^\s*$')"
_IS_OBJECT = "coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)"

BRONZE_INGEST_SQL = f"""
SELECT source_file, any_value(resource_type) AS resource_type, count(*) AS lines,
       count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS rejected
FROM (SELECT *, {_IS_OBJECT} AS ok FROM fhir_export_line WHERE {_NON_BLANK})
GROUP BY source_file
"""

MALFORMED_RECORDS_SQL = f"""
SELECT DISTINCT source_file, line_number, batch_id, resource_type, line
FROM fhir_export_line WHERE {_NON_BLANK} AND NOT {_IS_OBJECT}
"""

INCREMENTAL_INGEST_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, line_number, batch_id, resource_type, exported_at, line FROM fhir_export_line),
p AS (SELECT batch_id, resource_type, min(exported_at) AS exported_at FROM d GROUP BY ALL)
SELECT p.batch_id, p.resource_type, p.exported_at,
       count(*) FILTER (WHERE {_NON_BLANK.replace("line", "d.line")} AND {_IS_OBJECT.replace("line", "d.line")}) AS loaded,
       count(*) FILTER (WHERE {_NON_BLANK.replace("line", "d.line")} AND NOT {_IS_OBJECT.replace("line", "d.line")}) AS rejected
FROM p JOIN d ON p.batch_id = d.batch_id AND p.resource_type = d.resource_type
GROUP BY p.batch_id, p.resource_type, p.exported_at
"""

# The declared resource shapes as DuckDB JSON structures, for the reference SQL.
PATIENT_STRUCTURE = (
    '{"resourceType":"VARCHAR","id":"VARCHAR","identifier":[{"system":"VARCHAR","value":"VARCHAR"}],'
    '"name":[{"use":"VARCHAR","family":"VARCHAR","given":["VARCHAR"]}],"gender":"VARCHAR","birthDate":"VARCHAR",'
    '"address":[{"line":["VARCHAR"],"city":"VARCHAR","state":"VARCHAR","postalCode":"VARCHAR","country":"VARCHAR"}],'
    '"telecom":[{"system":"VARCHAR","value":"VARCHAR","use":"VARCHAR"}]}'
)
OBSERVATION_STRUCTURE = (
    '{"resourceType":"VARCHAR","id":"VARCHAR","status":"VARCHAR",'
    '"code":{"coding":[{"system":"VARCHAR","code":"VARCHAR","display":"VARCHAR"}]},'
    '"subject":{"reference":"VARCHAR"},"effectiveDateTime":"VARCHAR",'
    '"valueQuantity":{"value":"DOUBLE","unit":"VARCHAR","system":"VARCHAR","code":"VARCHAR"}}'
)
ENCOUNTER_STRUCTURE = (
    '{"resourceType":"VARCHAR","id":"VARCHAR","status":"VARCHAR",'
    '"class":{"system":"VARCHAR","code":"VARCHAR","display":"VARCHAR"},"subject":{"reference":"VARCHAR"},'
    '"period":{"start":"VARCHAR","end":"VARCHAR"},"serviceProvider":{"reference":"VARCHAR","display":"VARCHAR"},'
    '"type":[{"coding":[{"system":"VARCHAR","code":"VARCHAR","display":"VARCHAR"}]}]}'
)

OBSERVATION_LINE_SCAN_SQL = f"""
SELECT source_file, line_number, r.resourceType, r.id, r.status, r.code, r.subject, r.effectiveDateTime, r.valueQuantity
FROM (
  SELECT source_file, line_number, json_transform(line, '{OBSERVATION_STRUCTURE}') AS r
  FROM (SELECT DISTINCT source_file, line_number, line FROM fhir_export_line
        WHERE resource_type = 'Observation' AND {_NON_BLANK})
  WHERE {_IS_OBJECT}
)
"""


def read_resources(
    spark: SparkSession,
    path: str,
    resource_type: str,
    schema: StructType | None = None,
    batch_id: str = "adhoc",
    exported_at: dt.datetime | None = None,
) -> DataFrame:
    """NDJSON export files (a file, folder or glob) of one resource type as Bronze rows.

    With ``schema`` the records are read against it; without, the schema is the
    declared shape widened by every field seen in the files.  Lines that are
    not JSON objects are left out (``malformed_records`` lists them).
    """
    from clinlake.sources.export_lines import read_ndjson_files

    exported_at = exported_at or dt.datetime.now(tz=dt.timezone.utc)
    classified = classify_lines(read_ndjson_files(spark, path, resource_type, batch_id, exported_at))
    if schema is None:
        schema = ops.bronze_schemas(spark, classified).get(resource_type, resource_schema(spark, resource_type))
    return ops.bronze_rows(classified, resource_type, schema, exported_at)
