"""Records whose fields change their type, appended in batches and by a stream, and given back whole.

All records are made up for the tests; many are odd on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from clinlake.plans import bronze_store, ingest
from clinlake.streaming import bronze_ingest
from tests.frames import data_root

SCHEMA = "source_file string, line_number long, batch_id string, resource_type string, exported_at timestamp, line string"
RECORDS = [
    ['{"id": "a", "score": 12.50, "valueQuantity": {"value": 98}}', '{"id": "b", "score": null, "tags": []}'],
    ['{"id": 7, "score": "high", "valueQuantity": "n/a"}', '{"id": "d", "tags": ["x", {"y": 1}], "score": true}'],
    ['{"id": "e", "score": {"low": 1, "high": [1, "2", null]}}', '{"id": {"system": "s"}, "status": ["final"], "_batch_id": 3}'],
    ['{"id": "g", "Score": 1, "score": 1e3}', '{"id": 123456789012345678901234567890123456789012, "score": -0.1}'],
    ['{"id": "\\u00e9\\n\\"\\/", "code": {"coding": [{"code": 8480.10, "extra": {"deep": [[1], []]}}]}, "id ": "x"}'],
]


def as_lines(spark, batches: list[int]):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"f{b}", i + 1, f"b{b}", "Observation", day + dt.timedelta(place), line) for place, b in enumerate(batches) for i, line in enumerate(RECORDS[b])]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def without_nulls(value):
    if isinstance(value, dict):
        return {key: without_nulls(x) for key, x in value.items() if x is not None}
    return [without_nulls(x) for x in value] if isinstance(value, list) else value


def parsed(text: str):
    return without_nulls(json.loads(text, parse_float=Decimal, parse_int=Decimal))


def restored(spark, target: str) -> dict:
    return {(row["source_file"], row["line_number"]): parsed(row["resource"]) for row in bronze_store.restored_records(spark, target).collect()}


EXPECTED = {(f"f{b}", i + 1): parsed(line) for b, lines in enumerate(RECORDS) for i, line in enumerate(lines)}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 2, 3, 1, 0]])
def test_batches_in_any_order_give_records_back(spark, tmp_path, order):
    target = str(tmp_path / "store")
    assert len(ingest.append_batches(spark, as_lines(spark, order), target)) == len(order)
    assert restored(spark, target) == EXPECTED
    assert ingest.append_batches(spark, as_lines(spark, order), target) == []


def test_stream_and_batches_share_a_store(spark, tmp_path):
    target, folder, state = (str(tmp_path / name) for name in ("store", "arriving", "state"))
    ingest.append_batches(spark, as_lines(spark, [0, 3]), target)
    for batch in (1, 2):
        as_lines(spark, [batch]).write.mode("append").parquet(folder)
        bronze_ingest.start_bronze_stream(spark, folder, state, target=target)
    ingest.append_batches(spark, as_lines(spark, [4]), target)
    assert restored(spark, target) == EXPECTED


def test_values_that_fit_are_stored_once(spark, tmp_path):
    target = str(tmp_path / "store")
    ingest.append_batches(spark, as_lines(spark, [0, 1]), target)
    rows = {row["id"]: row for row in bronze_store.read_appended(spark, target, "fhir_observation").selectExpr("id", "score", "to_json(_unfitted) AS rest", "_line").collect()}
    assert rows["a"]["score"] == 12.5 and rows["a"]["rest"] is None and rows["a"]["_line"] is None
    assert json.loads(rows["7"]["rest"]) == {"id": 7, "score": "high", "valueQuantity": "n/a"}


def test_a_damaged_table_is_an_error(spark, tmp_path):
    target = tmp_path / "store"
    (target / "fhir_patient.parquet").mkdir(parents=True)
    (target / "fhir_patient.parquet" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        bronze_store.read_appended(spark, str(target), "fhir_patient")


def test_all_loaded_lines_of_plain_files_come_back(spark):
    root = data_root("sf0.001")
    given = {}
    for row in spark.read.parquet(f"{root}/ndjson_file_line.parquet").collect():
        try:
            value = json.loads(row["line"], parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            continue
        if isinstance(value, dict) and "\n" not in row["line"] and "\r" not in row["line"]:
            given[row["file_name"], row["line_number"], row["resource_type"]] = without_nulls(value)
    found = ingest.bronze_record_restore(spark, root)
    assert found.columns == ["file_name", "line_number", "resource_type", "resource"]
    assert {tuple(row)[:3]: parsed(row["resource"]) for row in found.collect()} == given


def test_a_small_batch_takes_one_file(spark, tmp_path):
    target = tmp_path / "store"
    rows = [("f", i, f"b{i % 2}", "Observation", dt.datetime(2024, 1, 1 + i % 2), f'{{"id": "{i}"}}' if i > 1 else "{cut off") for i in range(80)]
    assert ingest.append_batches(spark, spark.createDataFrame(rows, SCHEMA), str(target)) == ["b0", "b1"]
    for table, count in (("fhir_observation", 78), (bronze_store.QUARANTINE_TABLE, 2)):
        assert bronze_store.read_appended(spark, str(target), table).count() == count
        parts = list((target / f"{table}.parquet").glob("_batch_part=*"))
        assert len(parts) == 2 and all(len(list(part.glob("*.parquet"))) == 1 for part in parts)


def test_batches_without_new_fields_share_a_write(spark, tmp_path, monkeypatch):
    together, apart = str(tmp_path / "together"), str(tmp_path / "apart")
    records = ['{"id": "a"}', '{"id": "b"}', '{"id": "c", "note": "x"}', '{"id": "d"}', "{cut off", '{"id": "f", "note": 1}']
    rows = [(f"f{i}", 1, f"b{i}", "Observation", dt.datetime(2024, 1, 1 + i), line) for i, line in enumerate(records)]
    lines = spark.createDataFrame(rows, SCHEMA)
    writes, replace_part = [], bronze_store._replace_part
    monkeypatch.setattr(bronze_store, "_replace_part", lambda rows, path: (writes.append(path.rsplit("/", 1)[1]), replace_part(rows, path)))
    assert ingest.append_batches(spark, lines, together, together=True) == [f"b{i}" for i in range(6)]
    assert sorted(writes) == ["fhir_observation.parquet"] * 2 + ["rejected_lines.parquet"]
    assert ingest.append_batches(spark, lines, together, together=True) == []
    ingest.append_batches(spark, lines, apart)
    for table in ("fhir_observation", bronze_store.QUARANTINE_TABLE, ingest.LEDGER_TABLE):
        found, expected = (
            sorted(str(row.asDict()) for row in bronze_store.read_appended(spark, store, table).drop("_ingest_timestamp", "loaded_at", "_unfitted").collect())
            for store in (together, apart)
        )
        assert found == expected
    assert restored(spark, together) == restored(spark, apart)
