"""Landing raw export lines: classification, schema widening, quarantine, replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from clinlake.plans import ingest
from clinlake.sources.export_lines import classify_lines, read_ndjson_files
from clinlake.sources.tables import read_table

UTC = dt.timezone.utc
LINE_SCHEMA = "source_file string, line_number long, batch_id string, resource_type string, exported_at timestamp, line string"
E1 = dt.datetime(2024, 1, 1, tzinfo=UTC)
E2 = dt.datetime(2025, 1, 1, tzinfo=UTC)

# Invented export lines for the test, including deliberately broken ones.
LINES = [
    ("f/Observation.1.ndjson", 1, "b1", "Observation", E1, '{"resourceType":"Observation","id":"o1","valueQuantity":{"value":128}}'),
    ("f/Observation.1.ndjson", 2, "b1", "Observation", E1, ""),
    ("f/Observation.1.ndjson", 3, "b1", "Observation", E1, "   "),
    ("f/Observation.1.ndjson", 4, "b1", "Observation", E1, '{"resourceType":"Observation","id":"o2"'),
    ("f/Observation.1.ndjson", 5, "b1", "Observation", E1, "[1, 2]"),
    ("f/Observation.2.ndjson", 1, "b2", "Observation", E2, '{"resourceType":"Observation","id":"o3","valueQuantity":{"value":24.5},"meta":{"versionId":"2"}}'),
    ("f/Observation.2.ndjson", 2, "b2", "Observation", E2, '{"resourceType":"Patient","id":"x1"}'),
    ("f/Patient.1.ndjson", 1, "b1", "Patient", E1, '{"resourceType":"Patient","id":"p1","name":[{"family":"Ng\\u00e9","given":["A"]}]}'),
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_classification(spark):
    got = {(r.source_file, r.line_number): r.loaded for r in classify_lines(lines_df(spark)).collect()}
    assert (LINES[1][0], 2) not in got and (LINES[2][0], 3) not in got
    assert got[(LINES[3][0], 4)] is False and got[(LINES[4][0], 5)] is False
    assert got[(LINES[0][0], 1)] is True and got[(LINES[6][0], 2)] is True


def test_land_bronze_widens_schema_and_quarantines(spark, tmp_path):
    target = str(tmp_path / "bronze")
    written = ingest.land_bronze(spark, lines_df(spark), target)
    assert written == {"fhir_patient": 1, "fhir_observation": 3, "fhir_encounter": 0, "rejected_lines": 2}
    obs = read_table(spark, target, "fhir_observation")
    assert obs.columns[:7] == ["resourceType", "id", "status", "code", "subject", "effectiveDateTime", "valueQuantity"]
    assert "meta" in obs.columns and obs.columns[-4:] == ["_ingest_timestamp", "_source_file", "_resource_type", "_batch_id"]
    values = {r.id: r.valueQuantity.value if r.valueQuantity else None for r in obs.collect()}
    assert values == {"o1": 128.0, "o3": 24.5, "x1": None}
    assert obs.select("_ingest_timestamp").distinct().count() == 1
    patient = read_table(spark, target, "fhir_patient").first()
    assert patient.name[0].family == "Ngé"
    rejected = {(r.source_file, r.line_number) for r in read_table(spark, target, "rejected_lines").collect()}
    assert rejected == {("f/Observation.1.ndjson", 4), ("f/Observation.1.ndjson", 5)}


def test_missing_input_fails_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.bronze_ingest(spark, str(tmp_path / "nowhere"))


def test_append_skips_replayed_batches_and_resumes(spark, tmp_path):
    replay = LINES + [LINES[0]]
    lines = lines_df(spark, replay)
    stepwise, whole = str(tmp_path / "stepwise"), str(tmp_path / "whole")
    assert ingest.append_batches(spark, lines, stepwise, max_batches=1) == ["b1"]
    # A stop after the first batch, then a restart; then a replay of everything.
    assert ingest.append_batches(spark, lines, stepwise) == ["b2"]
    assert ingest.append_batches(spark, lines, stepwise) == []
    ingest.append_batches(spark, lines, whole)
    a = sorted(map(tuple, ingest._append_report(spark, lines, stepwise).collect()))
    b = sorted(map(tuple, ingest._append_report(spark, lines, whole).collect()))
    assert a == b
    counts = {(r.batch_id, r.resource_type): (r.loaded, r.rejected) for r in ingest._append_report(spark, lines, stepwise).collect()}
    assert counts == {("b1", "Observation"): (1, 2), ("b2", "Observation"): (2, 0), ("b1", "Patient"): (1, 0)}


def test_read_ndjson_files_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="ndjson-")
    with open(os.path.join(folder, "Patient.000.ndjson"), "w") as f:
        f.write('{"resourceType":"Patient","id":"p1"}\n\n{"resourceType":"Patient","id":"p2"}\n')
    df = read_ndjson_files(spark, folder, "Patient", "b9", E1)
    got = [(r.line_number, r.line) for r in df.orderBy("line_number").collect()]
    assert got == [(1, '{"resourceType":"Patient","id":"p1"}'), (2, ""), (3, '{"resourceType":"Patient","id":"p2"}')]


def test_stored_fields_survive_and_merged_rewrite(spark, tmp_path):
    target = str(tmp_path / "bronze")
    ingest.land_bronze(spark, lines_df(spark), target)
    # A later landing without the 'meta' field keeps the stored column.
    later = [r for r in LINES if "meta" not in r[5]]
    ingest.land_bronze(spark, lines_df(spark, later), target)
    assert "meta" in read_table(spark, target, "fhir_observation").columns

    store = str(tmp_path / "store")
    ingest.append_batches(spark, lines_df(spark), store)
    merged = str(tmp_path / "merged")
    ingest.rewrite_with_merged_schema(spark, store, merged)
    obs = read_table(spark, merged, "fhir_observation")
    metas = {r.id: r.meta for r in obs.collect()}
    assert metas["o1"] is None and metas["o3"].versionId == "2"


def _walk_paths(value, prefix, out):
    """Field paths of a parsed JSON value, walked in plain Python."""
    if isinstance(value, dict):
        for key, child in value.items():
            path = key if not prefix else f"{prefix}.{key}"
            if isinstance(child, list):
                path += "[]"
            out.add(path)
            _walk_paths(child, path, out)
    elif isinstance(value, list):
        for element in value:
            _walk_paths(element, prefix + "[]" if isinstance(element, list) else prefix, out)


def test_schema_evolution_matches_python_walk(spark, tmp_path):
    import json

    import duckdb

    from tests.frames import data_root

    root = data_root("sf0.01")
    got = {
        (r.resource_type, r.field_path): (r.first_batch_id, r.batches, r.records)
        for r in ingest.schema_evolution(spark, root, target=str(tmp_path / "evolution")).collect()
    }
    lines = duckdb.sql(
        f"SELECT DISTINCT source_file, line_number, batch_id, resource_type, exported_at, line "
        f"FROM '{root}/fhir_export_line.parquet'"
    ).fetchall()
    seen = {}
    for _file, _number, batch, kind, exported, line in lines:
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if not isinstance(record, dict):
            continue
        paths = set()
        _walk_paths(record, "", paths)
        for path in paths:
            entry = seen.setdefault((kind, path), [None, set(), 0])
            if entry[0] is None or (exported, batch) < entry[0]:
                entry[0] = (exported, batch)
            entry[1].add(batch)
            entry[2] += 1
    expected = {k: (v[0][1], len(v[1]), v[2]) for k, v in seen.items()}
    assert got == expected
    assert ("Observation", "code.coding[].code") in got and ("Patient", "name[].given[]") in got


def test_read_resources_with_and_without_schema(spark, tmp_path):
    from pyspark.sql.types import StringType, StructField, StructType

    folder = tmp_path / "export"
    folder.mkdir()
    # Invented records for the test, one of them truncated.
    (folder / "Observation.000.ndjson").write_text(
        '{"resourceType":"Observation","id":"o1","valueQuantity":{"value":1},"note":[{"text":"x"}]}\n'
        '{"resourceType":"Observation","id":"o2"\n'
    )
    inferred = ingest.read_resources(spark, str(folder / "*.ndjson"), "Observation")
    assert inferred.count() == 1 and "note" in inferred.columns
    assert inferred.first().valueQuantity.value == 1.0
    declared = ingest.read_resources(
        spark, str(folder), "Observation", schema=StructType([StructField("id", StringType())])
    )
    assert declared.columns[0] == "id" and [r.id for r in declared.collect()] == ["o1"]
