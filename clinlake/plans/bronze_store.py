"""An appended Bronze store that gives back every record, although fields change their type.

Each resource type has one table.  A field keeps the column type it was first
stored with.  Whatever a record's typed columns don't give back exactly stands
beside them in ``_unfitted``, a variant with the record's own values; the text of
the line is kept only where it has a number that a variant would round.  The
columns of each table are listed in a small table of their own, with a row for
each change, so an append doesn't read the footers of earlier files.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.operators import ingest as ops
from clinlake.schemas import BRONZE_TABLE
from clinlake.session import new_run_dir
from clinlake.sources.export_lines import classify_lines
from clinlake.sources.tables import table_path

QUARANTINE_TABLE = "rejected_lines"
FIELDS_TABLE = "_stored_fields"
PART_COLUMN = "_batch_part"
#: Number of the append that a staged line belongs to.
PLACE = "_place"


def read_if_stored(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """A stored table, or None if nothing was written there; a damaged table is an error."""
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_fields_by_type(spark: SparkSession, target: str) -> dict[str, StructType]:
    """The fields that the tables of each resource type have by now."""
    changes = read_if_stored(spark, table_path(target, FIELDS_TABLE))
    fields: dict[str, StructType] = {}
    for row in changes.orderBy("changed_at").collect() if changes else []:
        seen = StructType.fromJson(json.loads(row["fields"]))
        fields[row["resource_type"]] = ops.widen(fields[row["resource_type"]], seen) if row["resource_type"] in fields else seen
    return fields


def staged_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Export lines, parsed a single time and stored in the shared work folder, apart for each value of their column ``_place``."""
    stored = new_run_dir(spark, "staged_lines")
    classified = ops.for_landing(classify_lines(lines))
    classified.write.partitionBy(PLACE).parquet(stored)
    return spark.read.schema(classified.schema).parquet(stored)


def append_places(
    spark: SparkSession, staged: DataFrame, target: str, ingest_ts: dt.datetime, part: Column, places: Iterable[int], together: bool = False
) -> Iterator[list[int]]:
    """Write staged lines to the Bronze and quarantine tables under ``target``, one place after another, in partition ``part``.

    Yields the places of each write once their rows are written.  With ``together``,
    places that bring no new field share a write with the one before; ``part`` must
    then tell them apart.  A partition written before is replaced, so an append can
    be repeated.  New fields are listed in the store before any row has them.
    """
    schemas = ops.bronze_schemas_by(spark, staged, PLACE)
    rejected = {row[0] for row in staged.filter("NOT loaded").select(PLACE).distinct().collect()}
    with ThreadPoolExecutor(len(BRONZE_TABLE) + 1) as pool:
        for written, fields, changed in _writes(places, schemas, stored_fields_by_type(spark, target), together):
            for kind in changed:
                append_row(spark, table_path(target, FIELDS_TABLE), resource_type=kind, fields=fields[kind].json(), changed_at=dt.datetime.now(tz=dt.timezone.utc))
            lines = staged.filter(F.col(PLACE).isin(written))
            parts = {
                BRONZE_TABLE[kind]: ops.bronze_rows(lines, kind, fields[kind], ingest_ts, numbered=True, whole=True).withColumn(PART_COLUMN, part)
                for kind in dict.fromkeys(kind for place in written for kind in schemas.get(place, {}))
            }
            if rejected.intersection(written):
                quarantined = ops.rejected_lines(lines).withColumn("_batch_id", F.col("batch_id"))
                parts[QUARANTINE_TABLE] = quarantined.withColumn(PART_COLUMN, part).drop("_batch_id")
            # The tables of a write don't depend on each other, so they are written at the same time.
            list(pool.map(lambda table: _replace_part(parts[table], table_path(target, table)), parts))
            yield written


def _writes(
    places: Iterable[int], schemas: dict[object, dict[str, StructType]], fields: dict[str, StructType], together: bool
) -> list[tuple[list[int], dict[str, StructType], list[str]]]:
    """The places of each write, the fields of each resource type by then, and the types whose fields it changes."""
    writes: list[tuple[list[int], dict[str, StructType], list[str]]] = []
    for place in places:
        seen = {kind: ops.storable(ops.widen(fields[kind], new) if kind in fields else new) for kind, new in schemas.get(place, {}).items()}
        changed = [kind for kind, schema in seen.items() if schema != fields.get(kind)]
        fields = fields | seen
        if together and writes and not changed:
            writes[-1][0].append(place)
        else:
            writes.append(([place], fields, changed))
    return writes


def _replace_part(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART_COLUMN).parquet(path)


def append_row(spark: SparkSession, path: str, **values: object) -> None:
    """Append one row to a small stored table."""
    append_rows(spark, path, [values])


def append_rows(spark: SparkSession, path: str, rows: list[dict[str, object]]) -> None:
    """Append rows with the same columns to a small stored table, in one file."""
    values = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in row.items()]) for row in rows])
    spark.range(1).coalesce(1).select(F.inline(values)).write.mode("append").parquet(path)


def append_part(spark: SparkSession, lines: DataFrame, target: str, ingest_ts: dt.datetime, part: Column) -> None:
    """Write export lines to the Bronze and quarantine tables under ``target``, all in partition ``part``, which is replaced."""
    staged = staged_lines(spark, lines.withColumn(PLACE, F.lit(0)))
    list(append_places(spark, staged, target, ingest_ts, part, [0]))


def read_appended(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """A table of the store with the fields of all its parts, or None if it has no rows yet."""
    rows = read_if_stored(spark, table_path(target, table), merge_schema=True)
    return None if rows is None else rows.drop(PART_COLUMN)


def restored_records(spark: SparkSession, target: str) -> DataFrame:
    """Every record of the store as it was received: file, line number, resource type and the record as JSON text.

    Keys may come in another order, and keys that hold null may be missing.
    """
    records = spark.createDataFrame([], "source_file string, line_number long, resource_type string, resource string")
    for table in BRONZE_TABLE.values():
        rows = read_appended(spark, target, table)
        if rows is not None:
            place = [F.col("_source_file").alias("source_file"), F.col("_line_number").alias("line_number"), F.col("_resource_type").alias("resource_type")]
            records = records.unionByName(ops.restored_records(rows).select(*place, "resource"))
    return records
