"""Schema conformance: give a nested DataFrame exactly a declared shape.

Bronze tables are written from inferred schemas, so a field that no record had
is missing, and a value may arrive with another type.  ``conform`` rebuilds the
declared columns at any depth: missing fields become typed NULLs, leaves are
``try_cast`` to the declared type, and matching subtrees are passed through
untouched so that nested-field pruning still reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _conform(c: Column | None, actual: DataType | None, target: DataType) -> Column:
    if c is None or actual is None:
        return F.lit(None).cast(target)
    if actual == target:
        return c
    if isinstance(target, StructType):
        if not isinstance(actual, StructType):
            return F.lit(None).cast(target)
        present = {f.name: f.dataType for f in actual.fields}
        parts = []
        for field in target.fields:
            sub_type = present.get(field.name)
            sub = c.getField(field.name) if sub_type is not None else None
            parts.append(_conform(sub, sub_type, field.dataType).alias(field.name))
        return F.when(c.isNotNull(), F.struct(*parts))
    if isinstance(target, ArrayType):
        if not isinstance(actual, ArrayType):
            return F.lit(None).cast(target)
        return F.transform(c, lambda e: _conform(e, actual.elementType, target.elementType))
    if isinstance(target, MapType) or isinstance(actual, (StructType, ArrayType, MapType)):
        return F.lit(None).cast(target)
    return c.try_cast(target)


def conform(df: DataFrame, declared: StructType, keep_others: bool = True) -> DataFrame:
    """Select the declared fields of ``df`` in declared order and type.

    Columns of ``df`` that are not declared (audit columns, extra fields) follow
    unchanged when ``keep_others`` is set.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = [
        _conform(F.col(f"`{f.name}`") if f.name in actual else None, actual.get(f.name), f.dataType).alias(f.name)
        for f in declared.fields
    ]
    if keep_others:
        declared_names = set(declared.fieldNames())
        cols += [F.col(f"`{name}`") for name in actual if name not in declared_names]
    return df.select(*cols)
