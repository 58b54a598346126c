"""Declared FHIR R4 resource schemas, as exported and stored in Bronze.

Dates and times stay strings in Bronze; Silver parses them.  Bronze tables may
carry further fields (``meta``, ``category``, ...) next to these.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructType

# Declared nested shape of each resource type, in export order.
PATIENT_DDL = (
    "resourceType STRING, id STRING, "
    "identifier ARRAY<STRUCT<system: STRING, value: STRING>>, "
    "name ARRAY<STRUCT<use: STRING, family: STRING, given: ARRAY<STRING>>>, "
    "gender STRING, birthDate STRING, "
    "address ARRAY<STRUCT<line: ARRAY<STRING>, city: STRING, state: STRING, "
    "postalCode: STRING, country: STRING>>, "
    "telecom ARRAY<STRUCT<system: STRING, value: STRING, use: STRING>>"
)

OBSERVATION_DDL = (
    "resourceType STRING, id STRING, status STRING, "
    "code STRUCT<coding: ARRAY<STRUCT<system: STRING, code: STRING, display: STRING>>>, "
    "subject STRUCT<reference: STRING>, effectiveDateTime STRING, "
    "valueQuantity STRUCT<value: DOUBLE, unit: STRING, system: STRING, code: STRING>"
)

ENCOUNTER_DDL = (
    "resourceType STRING, id STRING, status STRING, "
    "class STRUCT<system: STRING, code: STRING, display: STRING>, "
    "subject STRUCT<reference: STRING>, period STRUCT<start: STRING, end: STRING>, "
    "serviceProvider STRUCT<reference: STRING, display: STRING>, "
    "type ARRAY<STRUCT<coding: ARRAY<STRUCT<system: STRING, code: STRING, display: STRING>>>>"
)

RESOURCE_DDL = {
    "Patient": PATIENT_DDL,
    "Observation": OBSERVATION_DDL,
    "Encounter": ENCOUNTER_DDL,
}

# Bronze table name of each resource type.
BRONZE_TABLE = {
    "Patient": "fhir_patient",
    "Observation": "fhir_observation",
    "Encounter": "fhir_encounter",
}

AUDIT_COLUMNS = ("_ingest_timestamp", "_source_file", "_resource_type", "_batch_id")


def type_ddl(data_type: DataType) -> str:
    """A data type spelt as DDL, with every field name quoted."""
    if isinstance(data_type, StructType):
        fields = ", ".join(f"`{f.name.replace('`', '``')}`: {type_ddl(f.dataType)}" for f in data_type.fields)
        return f"STRUCT<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{type_ddl(data_type.elementType)}>"
    return data_type.simpleString().upper()


def ddl_to_struct(spark, ddl: str) -> StructType:
    """Resolve a DDL field list to a ``StructType`` through the analyzer (no job runs)."""
    from pyspark.sql import functions as F

    probe = spark.range(0).select(F.from_json(F.lit(None).cast("string"), ddl).alias("x"))
    data_type: DataType = probe.schema["x"].dataType
    assert isinstance(data_type, StructType)
    return data_type


_RESOLVED: dict[str, StructType] = {}


def resource_schema(spark, resource_type: str) -> StructType:
    """The declared schema of ``resource_type``, resolved once per process."""
    if resource_type not in _RESOLVED:
        _RESOLVED[resource_type] = ddl_to_struct(spark, RESOURCE_DDL[resource_type])
    return _RESOLVED[resource_type]
