"""Landing of NDJSON export files in stored Bronze tables, one load per resource type."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import ingest as ops
from clinlake.plans.ingest import stored_fields, stored_once
from clinlake.schemas import BRONZE_TABLE, ddl_to_struct, resource_schema
from clinlake.sources.export_lines import SPACES_AND_TABS_PATTERN, classify_lines, numbers_as_written, read_ndjson_files
from clinlake.sources.tables import read_table, table_path, write_table

#: Every resource has these, and Bronze keeps them as text whatever their JSON type.
COMMON_FIELDS = ["id", "status"]
COMMON_DDL = ", ".join(f"{name} STRING" for name in COMMON_FIELDS)


def bronze_table(resource_type: str) -> str:
    return BRONZE_TABLE.get(resource_type, f"fhir_{resource_type.lower()}")


def rejected_table(resource_type: str) -> str:
    return f"{bronze_table(resource_type)}_rejected"


def _with_written_numbers(classified: DataFrame) -> DataFrame:
    """Classified lines with ``_written``, the text of numbers in the common fields."""
    kinds = [F.schema_of_variant(F.try_variant_get("_record", f"$.{name}", "variant")) for name in COMMON_FIELDS]
    has_number = reduce(Column.__or__, (F.coalesce(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False)) for kind in kinds))
    return classified.withColumn("_written", numbers_as_written(F.when(F.col("loaded") & has_number, F.col("line")), COMMON_FIELDS))


def land_files(
    spark: SparkSession, paths: Mapping[str, str], target: str, batch_id: str = "files", ingest_ts: dt.datetime | None = None
) -> dict[str, int]:
    """Replace the Bronze rows of each resource type in ``paths`` by the records of its files.

    ``paths`` gives a file, folder or glob for each resource type.  All are looked
    up before anything is written, and a missing one is an error that names it.
    A type's table keeps the fields that it had.  Rows carry their file and line
    number; lines that aren't a JSON object go, with the same, to the type's
    table of rejected lines.  Returns rows written per table.

    ``id`` and ``status`` are stored as text, and numbers there as they were written.
    """
    ingest_ts = ingest_ts or dt.datetime.now(tz=dt.timezone.utc)
    files = {kind: read_ndjson_files(spark, path, kind, batch_id, ingest_ts) for kind, path in paths.items()}
    written = {}
    for kind, lines in files.items():
        classified = stored_once(spark, _with_written_numbers(classify_lines(lines, SPACES_AND_TABS_PATTERN)))
        known = ops.bronze_schemas(spark, classified).get(kind)
        if known is None:
            known = resource_schema(spark, kind) if kind in BRONZE_TABLE else None
        schema = ops.widen(ops.widen(ddl_to_struct(spark, COMMON_DDL), known), stored_fields(spark, table_path(target, bronze_table(kind))))
        rows = ops.bronze_rows(classified, kind, schema, ingest_ts, numbered=True, texts="_written")
        written[bronze_table(kind)] = write_table(rows, table_path(target, bronze_table(kind)))
        written[rejected_table(kind)] = write_table(ops.rejected_lines(classified), table_path(target, rejected_table(kind)))
    return written


def landed_records(spark: SparkSession, target: str, resource_types: list[str]) -> DataFrame:
    """One row per line that ``land_files`` read, blank ones aside, with the record's ``id`` and ``status`` in Bronze."""
    columns = "source_file string, resource_type string, line_number long, loaded boolean, id string, status string"
    parts = [spark.createDataFrame([], columns)]
    for kind in resource_types:
        place = [F.lit(kind).alias("resource_type"), "line_number"]
        nothing = F.lit(None).cast("string")
        parts.append(
            read_table(spark, target, bronze_table(kind))
            .withColumnRenamed("_line_number", "line_number")
            .select(F.col("_source_file").alias("source_file"), *place, F.lit(True).alias("loaded"), "id", "status")
        )
        parts.append(
            read_table(spark, target, rejected_table(kind)).select(
                "source_file", *place, F.lit(False).alias("loaded"), nothing.alias("id"), nothing.alias("status")
            )
        )
    return reduce(DataFrame.unionByName, parts)

