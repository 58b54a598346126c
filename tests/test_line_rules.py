"""Which export lines count as records, and the field paths of odd records.  All lines are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from clinlake.operators import ingest
from clinlake.plans import incremental
from clinlake.plans.bronze_store import read_appended
from clinlake.plans.ingest import append_batches
from clinlake.schemas import resource_schema
from clinlake.sources.export_lines import classify_lines

SCHEMA = "source_file string, line_number long, batch_id string, resource_type string, exported_at timestamp, line string"


def lines(spark, texts):
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("f", i, "b", "Patient", when, t) for i, t in enumerate(texts)], SCHEMA)


def test_only_single_objects_are_loaded(spark):
    good = ['{"id":"a"}', ' \t{"id":"a"} \r', "{}", '{"a":{"b":[1,{"c":null}]}}', '{"id":"a","id":"b"}']
    bad = ['{"id":"a"}{"id":"b"}', '{"id":"a"} junk', '{"id":"a"},', '{"id":"a"},"x":{"b":1}', '{"id":"a"},{"id":"b"}', '{"id":"a"}]', "[1]", "7", "null", '{"id":', "text"]
    got = {r.line: r.loaded for r in classify_lines(lines(spark, good + bad + ["", "  "])).collect()}
    assert got == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_values_of_another_type_are_null_at_their_depth(spark):
    texts = [
        '{"id":7,"status":"final","valueQuantity":{"value":"5.5","unit":"kg"}}',
        '{"id":"o2","id":"o3","status":{"x":1},"code":{"coding":[{"code":1,"system":"s"},"text"]},"valueQuantity":{"value":5}}',
        '{"id":null,"status":true,"code":"text","valueQuantity":{"value":true}}',
    ]
    scanned = ingest.declared_scan(classify_lines(lines(spark, texts)), resource_schema(spark, "Observation"))
    rows = [r.asDict(recursive=True) for r in scanned.orderBy("line_number").collect()]
    assert [(r["id"], r["status"]) for r in rows] == [(None, "final"), ("o3", None), (None, None)]
    assert [r["valueQuantity"]["value"] for r in rows] == [None, 5.0, None]
    assert rows[0]["valueQuantity"]["unit"] == "kg" and rows[2]["code"] is None
    assert rows[1]["code"]["coding"] == [{"system": "s", "code": None, "display": None}, None]


def test_paths_have_no_depth_limit(spark):
    deep = {"end": [1]}
    for _ in range(60):
        deep = {"k": deep}
    texts = [json.dumps(deep), '{"id":"a","m":[[{"q":1}],[[{"r":{"s":null}}]]]}']
    paths = {r.field_path for r in ingest.field_paths(classify_lines(lines(spark, texts))).collect()}
    assert paths == {".".join(["k"] * n) for n in range(1, 61)} | {".".join(["k"] * 60 + ["end[]"]), "id", "m[]", "m[].q", "m[].r", "m[].r.s"}


def test_a_batch_applied_again_changes_nothing(spark, tmp_path):
    schema = (
        "resourceType string, id string, status string, class struct<system:string,code:string,display:string>, "
        "subject struct<reference:string>, period struct<start:string,end:string>, "
        "serviceProvider struct<reference:string,display:string>, _ingest_timestamp timestamp, _batch_id string"
    )

    def stay(eid, month, batch):
        when = dt.datetime(2025, batch, 28, tzinfo=dt.timezone.utc)
        period = (f"2025-{month:02}-10T08:00:00Z", f"2025-{month:02}-12T08:00:00Z")
        return ("Encounter", eid, "finished", (None, "IMP", None), ("Patient/p1",), period, ("Organization/f1", "F"), when, f"b{batch}")

    bronze = spark.createDataFrame([stay("e1", 1, 1), stay(None, 1, 1), stay("e2", 2, 2), stay(None, 3, 2)], schema)
    state = str(tmp_path / "state")
    incremental.apply_pending(spark, bronze, state)
    before = sorted(map(str, incremental.read_mart(spark, state).collect()))
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "state").rglob("year_month=*/*.parquet")}
    # As after a stop between the tables' write and the ledger's.
    again = bronze.filter(F.col("_batch_id") == "b2")
    assert incremental.run_step(spark, state, "again", lambda: incremental.changed_months(spark, again, state))
    assert sorted(map(str, incremental.read_mart(spark, state).collect())) == before
    assert {f: f.stat().st_mtime_ns for f in (tmp_path / "state").rglob("year_month=*/*.parquet")} == files


def test_a_field_first_seen_as_null_takes_its_type_from_a_later_batch(spark, tmp_path):
    # Invented lines: new fields are null or empty in the first batch and have values in the second.
    lines = ['{"id":"a","score":null,"tags":[],"more":{"x":null}}', '{"id":"b","score":1.5,"tags":[2],"more":{"x":{"y":true}}}']
    rows = [(f"f{i}", 1, f"b{i}", "Patient", dt.datetime(2025, 1, 1 + i), line) for i, line in enumerate(lines)]
    table, store = spark.createDataFrame(rows, SCHEMA), str(tmp_path / "store")
    assert [append_batches(spark, table, store, max_batches=1) for _ in lines] == [["b0"], ["b1"]]
    stored = read_appended(spark, store, "fhir_patient").orderBy("id").select("id", "score", "tags", "more.x.y").collect()
    assert [tuple(r) for r in stored] == [("a", None, None, None), ("b", 1.5, [2.0], True)]
