"""Bronze landing of raw export lines: schemas, parsing, quarantine and field paths.

The Bronze schema of each resource type is the declared FHIR shape widened by
every further field seen in the data.  It is inferred on the executors with
``schema_of_variant_agg`` over the parsed lines (one small string per type
reaches the driver).  Each line is parsed once, into a variant, and Bronze
rows are read from that variant against the schema, so a record lacking a
field gets NULL and a value of another type is NULL at its depth.  Only the
listing of field paths walks records in Python.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StringType, StructField, StructType

from clinlake.schemas import AUDIT_COLUMNS, ddl_to_struct, resource_schema, type_ddl
from clinlake.sources.export_lines import LINE_KEY

# Type names of a variant schema and the Bronze type they are stored as:
# every JSON number is a double, so batches that write integers and batches
# that write decimals share one column type; mixed values are kept as text.
_NUMERIC = r"(?:BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\s*\d+\))"
#: Columns of Bronze rows that don't come from the record itself.
ADDED_COLUMNS = (*AUDIT_COLUMNS, "_line_number", "_unfitted", "_line")

#: A JSON number that a variant would round: an exponent, or more digits than a decimal holds.
ROUNDED_NUMBER = r"[:\[,]\s*-?(?:[0-9.]+[eE]|[0-9.]{38,})"

_TYPE_POSITION = r"(?:(?<=^)|(?<=: )|(?<=<))"


def variant_schema_to_ddl(schema: str) -> str:
    """Spell a ``schema_of_variant`` result as a Spark DDL type."""
    ddl = re.sub(_TYPE_POSITION + r"OBJECT<", "STRUCT<", schema)
    ddl = re.sub(_TYPE_POSITION + _NUMERIC + r"(?=[,>]|$)", "DOUBLE", ddl)
    ddl = re.sub(_TYPE_POSITION + r"VARIANT(?=[,>]|$)", "STRING", ddl)
    return ddl


def of_known_type(seen: DataType) -> DataType | None:
    """``seen`` without the fields that hold nothing but JSON null or empty values.

    Their type is settled by the first batch that has a value; until then they get
    no column, so a guess can't clash with it.
    """
    if isinstance(seen, StructType):
        known = [(f.name, of_known_type(f.dataType)) for f in seen.fields]
        fields = [StructField(name, kind, True) for name, kind in known if kind is not None]
        return StructType(fields) if fields else None
    if isinstance(seen, ArrayType):
        element = of_known_type(seen.elementType)
        return element and ArrayType(element, True)
    return None if isinstance(seen, NullType) else seen


def widen(declared: DataType, seen: DataType | None) -> DataType:
    """``declared`` with the extra fields of ``seen`` appended, at any depth."""
    if isinstance(declared, StructType) and isinstance(seen, StructType):
        seen_fields = {f.name: f.dataType for f in seen.fields}
        fields = [StructField(f.name, widen(f.dataType, seen_fields.get(f.name)), True) for f in declared.fields]
        names = set(declared.fieldNames())
        fields += [StructField(f.name, f.dataType, True) for f in seen.fields if f.name not in names]
        return StructType(fields)
    if isinstance(declared, ArrayType) and isinstance(seen, ArrayType):
        return ArrayType(widen(declared.elementType, seen.elementType), True)
    return declared


def storable(schema: StructType, taken: tuple[str, ...] = ADDED_COLUMNS) -> StructType:
    """``schema`` without fields that would clash with an earlier one, or with an added column, but for case."""
    names, fields = {name.lower() for name in taken}, []
    for field in schema.fields:
        if field.name.lower() not in names:
            names.add(field.name.lower())
            fields.append(StructField(field.name, _storable_type(field.dataType), True))
    return StructType(fields)


def _storable_type(kind: DataType) -> DataType:
    if isinstance(kind, ArrayType):
        return ArrayType(_storable_type(kind.elementType), True)
    return storable(kind, ()) if isinstance(kind, StructType) else kind


def bronze_schemas(spark: SparkSession, classified: DataFrame) -> dict[str, StructType]:
    """Bronze schema per resource type: declared shape plus every field seen."""
    return bronze_schemas_by(spark, classified.withColumn("_all", F.lit(True)), "_all").get(True, {})


def bronze_schemas_by(spark: SparkSession, classified: DataFrame, part: str) -> dict[object, dict[str, StructType]]:
    """The Bronze schemas of the lines of each value of ``part``, found in one pass."""
    seen = (
        classified.filter("loaded")
        .groupBy(part, "resource_type")
        .agg(F.schema_of_variant_agg("_record").alias("schema"))
        .collect()
    )
    result: dict[object, dict[str, StructType]] = {}
    for row in seen:
        inferred = of_known_type(ddl_to_struct(spark, variant_schema_to_ddl(row["schema"])))
        try:
            declared = resource_schema(spark, row["resource_type"])
        except KeyError:
            declared = StructType([])
        result.setdefault(row[part], {})[row["resource_type"]] = widen(declared, inferred)
    return result


def bronze_rows(
    classified: DataFrame, resource_type: str, schema: StructType, ingest_ts: dt.datetime, numbered: bool = False, whole: bool = False, texts: str | None = None
) -> DataFrame:
    """Loaded lines of ``resource_type`` as Bronze rows with audit columns, the line number among them if ``numbered``.

    ``texts`` names a map column with texts that replace fields of the same name.
    If ``whole``, values that the typed columns don't give back are kept beside them, for ``restored_records``.
    """
    parsed = classified.filter(F.col("loaded") & (F.col("resource_type") == F.lit(resource_type))).select(
        F.try_variant_get("_record", "$", type_ddl(schema)).alias("_r"), "source_file", "line_number", "batch_id", "line", "_record", *([texts] if texts else [])
    )

    def value(name: str, kind: DataType) -> Column:
        read = F.col("_r").getField(name)
        return F.coalesce(F.col(texts)[name], read) if texts and isinstance(kind, StringType) else read

    return parsed.select(
        *[value(f.name, f.dataType).alias(f.name) for f in schema.fields],
        F.lit(ingest_ts).cast("timestamp").alias("_ingest_timestamp"),
        F.col("source_file").alias("_source_file"),
        F.lit(resource_type).alias("_resource_type"),
        F.col("batch_id").alias("_batch_id"),
        *([F.col("line_number").alias("_line_number")] if numbered else []),
        *([_unfitted("_record", "_r").alias("_unfitted"), F.col("line").alias("_line")] if whole else []),
    )


def _fields_of(value: str) -> str:
    """SQL for the top-level fields of a variant, by name."""
    return f"try_variant_get({value}, '$', 'map<string, variant>')"


def _unfitted(record: str, typed: str) -> Column:
    """A variant of the top-level fields of a record that its typed form doesn't give back exactly; NULL if there are none."""
    given_back = f"parse_json(to_json({typed}))"
    # The fields given back are bound to a variable, so that they aren't parsed again for each field of the record.
    differing = f"""transform(array({_fields_of(given_back)}), given -> map_filter({_fields_of(record)}, (name, value) ->
        NOT is_variant_null(value) AND NOT to_json(value) <=> to_json(given[name])))[0]"""
    return F.expr(f"if(to_json({given_back}) <=> to_json({record}), NULL, to_variant_object({differing}))")


def restored_records(rows: DataFrame) -> DataFrame:
    """``whole`` Bronze rows with ``resource``, the record that each was read from, as JSON text."""
    typed = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in ADDED_COLUMNS])
    fitting = f"map_filter({_fields_of('parse_json(_typed)')}, (name, value) -> NOT map_contains_key({_fields_of('_unfitted')}, name))"
    merged = f"to_json(map_concat({fitting}, {_fields_of('_unfitted')}))"
    return rows.withColumn("_typed", F.to_json(typed)).withColumn("resource", F.expr(f"coalesce(_line, if(_unfitted IS NULL, _typed, {merged}))")).drop("_typed")


def for_landing(classified: DataFrame) -> DataFrame:
    """The classified lines that landing keeps: the raw text only where the line is rejected or has a number that is rounded.

    Loaded records are read from their parsed variant, so keeping the text of
    every line as well would double what landing holds.
    """
    return classified.withColumn("line", F.when(~F.col("loaded") | F.col("line").rlike(ROUNDED_NUMBER), F.col("line")))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Non-blank lines that are not a JSON object, with their file and line number."""
    return classified.filter(~F.col("loaded")).select("source_file", "line_number", "batch_id", "resource_type", "line")


def _fitting(value: Column, kind: DataType) -> Column:
    """A variant as ``kind``; whatever is of another JSON type is NULL at its depth."""
    if isinstance(kind, ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda element: _fitting(element, kind.elementType))
    seen = F.schema_of_variant(value)
    if isinstance(kind, StructType):
        fields = [_fitting(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(seen.startswith("OBJECT<"), F.struct(*fields))
    fits = (seen == "STRING") if isinstance(kind, StringType) else ~seen.isin("STRING", "BOOLEAN")
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


def declared_scan(lines: DataFrame, schema: StructType) -> DataFrame:
    """Lines that are JSON objects read against a declared schema of strings and numbers (no inference)."""
    fields = [_fitting(F.try_variant_get("_record", f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in schema.fields]
    return lines.filter(F.col("loaded")).select(*LINE_KEY, *fields)


def _paths_of(line: str) -> list[str]:
    """Paths of all keys in one JSON object, at any depth."""
    paths, waiting = set(), [("", json.loads(line))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, list):
            waiting += [(path, element) for element in value]
        elif isinstance(value, dict):
            for key, child in value.items():
                own = f"{path}.{key}" if path else key
                own += "[]" * isinstance(child, list)
                paths.add(own)
                waiting.append((own, child))
    return sorted(paths)


@F.arrow_udf(ArrayType(StringType()))
def _field_paths(lines: pa.Array) -> pa.Array:
    return pa.array([_paths_of(line) for line in lines.to_pylist()], pa.list_(pa.string()))


def field_paths(classified: DataFrame) -> DataFrame:
    """Every field path of every loaded record, once: (record columns..., field_path).

    A path joins object keys with '.', with '[]' after a key whose value is an
    array; keys inside array elements extend the array's path, also where arrays
    lie directly in arrays.  Depth has no limit that SQL functions could state,
    so each record is walked within its row, in Arrow batches.
    """
    keep = ["resource_type", "batch_id", "exported_at", *LINE_KEY]
    return classified.filter("loaded").select(*keep, F.explode(_field_paths("line")).alias("field_path"))


def field_path_summary(paths: DataFrame) -> DataFrame:
    """Per (resource type, field path): first batch, batches and records carrying it.

    ``paths`` must come from lines with one row per (source_file, line_number).
    """
    return paths.groupBy("resource_type", "field_path").agg(
        F.min_by("batch_id", F.struct("exported_at", "batch_id")).alias("first_batch_id"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("records"),
    )
