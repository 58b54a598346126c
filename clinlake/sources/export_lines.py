"""Raw NDJSON export lines: reading export files, and classifying lines.

An export line table has one row per line of a bulk-export file:
``source_file``, ``line_number`` (1-based), ``batch_id``, ``resource_type``
(the file's type), ``exported_at`` and the raw ``line``.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.session import new_run_dir

# A line that is empty or only white space carries no record.
BLANK_LINE_PATTERN = r"^\s*$"

# The same for files in which only spaces and tabs count as white space.
SPACES_AND_TABS_PATTERN = r"^[ \t]*$"

# Closes the array in which a line is parsed; no export has a value of this text.
LINE_END = "_end_of_export_line"

LINE_KEY = ["source_file", "line_number"]


def read_ndjson_files(
    spark: SparkSession, path: str, resource_type: str, batch_id: str, exported_at: dt.datetime
) -> DataFrame:
    """Read NDJSON export files (a file, folder or glob) into the export line shape.

    ``source_file`` is the file's name, and ``line_number`` counts every line of the
    file, blank ones too.  A large file is read by several tasks: each numbers the
    lines of its own split, and the lines of the splits before it are added.  The
    lines are stored once in the shared work folder for that, so that their
    numbers can't change when a task runs again.  A missing path is an error.
    """
    try:
        files = spark.read.text(path, lineSep="\n")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no export files at {path}") from err
        raise
    stored = new_run_dir(spark, "export_lines")
    files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        rows.groupBy("path", "split")
        .agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("lines"))
        .select("path", "split", "first_row", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"))
    )
    return rows.join(splits, ["path", "split"]).select(
        "source_file",
        (F.col("lines_before") + F.col("row") - F.col("first_row") + 1).alias("line_number"),
        F.lit(batch_id).alias("batch_id"),
        F.lit(resource_type).alias("resource_type"),
        F.lit(exported_at).cast("timestamp").alias("exported_at"),
        "line",
    )


def classify_lines(lines: DataFrame, blank: str = BLANK_LINE_PATTERN) -> DataFrame:
    """Non-blank lines with ``_record`` (the parsed JSON as a variant) and ``loaded``.

    ``loaded`` is true when the line is a single JSON object and nothing else but
    white space; truncated text, invalid tokens, text or a second value after the
    object, and other JSON values are rejected.  Of a key that an object repeats,
    the last value counts; the session is set to read variants that way.

    The parser stops at the end of the first value, so the line is parsed inside
    an array that closes with a value of its own: both must come back, alone.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), "line", F.lit(f',"{LINE_END}"]')))
    whole = F.size(F.try_variant_get("_wrapped", "$", "array<variant>")) == 2
    ended = F.try_variant_get("_wrapped", "$[1]", "string") == LINE_END
    record = F.when(whole & ended, F.try_variant_get("_wrapped", "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(F.col("_record")).startswith("OBJECT<"), F.lit(False))
    return (
        lines.filter(~F.col("line").rlike(blank))
        .withColumn("_wrapped", wrapped)
        .withColumn("_record", record)
        .drop("_wrapped")
        .withColumn("loaded", is_object)
    )


class _AsWritten(str):
    """The text of a JSON number."""


def numbers_as_written(line: Column, keys: list[str]) -> Column:
    """The numbers that a JSON object holds under ``keys``, as a map to their text, digit by digit; NULL for a NULL line.

    Spark's JSON functions drop trailing zeros and round long numbers, so the few lines that need this are parsed in Python.
    """

    @F.arrow_udf("map<string, string>")
    def found(lines: pa.Array) -> pa.Array:
        out = []
        for text in lines.to_pylist():
            record = {} if text is None else json.loads(text, parse_int=_AsWritten, parse_float=_AsWritten, strict=False)
            out.append([(key, str(record[key])) for key in keys if isinstance(record.get(key), _AsWritten)])
        return pa.array(out, pa.map_(pa.string(), pa.string()))

    return found(line)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_number): a re-delivered line counts once."""
    return lines.dropDuplicates(LINE_KEY)
