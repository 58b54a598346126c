"""Identity clusters against union-find; approximate estimates within their stated error."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

from clinlake.operators import identity
from clinlake.plans import marts, silver, versions
from tests.frames import data_root


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for pid, idents in rows:
        parent.setdefault(pid, pid)
        for ident in idents or []:
            if ident["system"] is None or ident["value"] is None:
                continue
            key = (ident["system"], ident["value"])
            if key in owner:
                a, b = find(pid), find(owner[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = pid
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in members.values() for p in ms}


def test_clusters_match_union_find(spark):
    root = data_root("sf0.01")
    bronze = spark.read.parquet(f"{root}/fhir_patient.parquet")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(bronze).collect()}
    rows = duckdb.sql(
        f"SELECT id, identifier FROM '{root}/fhir_patient.parquet' "
        "WHERE id IS NOT NULL AND (resourceType IS NULL OR resourceType = 'Patient')"
    ).fetchall()
    assert got == union_find_clusters(rows)
    assert any(size > 1 for _, size in got.values())


def test_chain_of_shared_identifiers(spark):
    # Invented records: a-b share an MRN, b-c share a national id, d stands alone.
    rows = [
        ("Patient", "a", [("mrn", "1")]),
        ("Patient", "b", [("mrn", "1"), ("nid", "9")]),
        ("Patient", "c", [("nid", "9")]),
        ("Patient", "d", [("mrn", "2"), (None, "1")]),
        ("Practitioner", "e", [("mrn", "2")]),
    ]
    bronze = spark.createDataFrame(rows, "resourceType string, id string, identifier array<struct<system:string,value:string>>")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(bronze).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_master_record_takes_the_newest_known_parts(spark):
    # Invented registrations: a and b are one person, c is another.
    schema = (
        "resourceType string, id string, identifier array<struct<system:string,value:string>>, "
        "name array<struct<use:string,family:string,given:array<string>>>, gender string, birthDate string, "
        "address array<struct<line:array<string>,city:string,state:string,postalCode:string,country:string>>, _ingest_timestamp timestamp"
    )
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [
        ("Patient", "a", [("mrn", "1")], [(None, "Old", ["Ann"])], "female", "1990-01-02", [(None, "Waco", "TX", "76701", "US")], old),
        ("Patient", "b", [("mrn", "1")], [(None, "New", None)], None, None, [(None, None, "CA", None, None)], new),
        ("Patient", "c", None, None, None, None, None, new),
    ]
    bronze = spark.createDataFrame(rows, schema)
    got = identity.master_records(bronze, identity.identity_clusters(bronze)).orderBy("person_id").collect()
    assert [tuple(r) for r in got] == [
        ("a", 2, None, "New", "female", dt.date(1990, 1, 2), None, "CA", None, None, "1"),
        ("c", 1, *[None] * 9),
    ]


def test_master_records_cover_all_patients(spark, tmp_path):
    root = data_root("sf0.01")
    people = versions.patient_master_record(spark, root, str(tmp_path / "crosswalk"))
    known = silver.silver_patients(spark, root).filter("patient_id IS NOT NULL")
    assert people.agg(F.sum("records")).first()[0] == known.count()
    single = people.filter("records = 1").drop("records")
    assert single.exceptAll(known.select(F.col("patient_id").alias("person_id"), *single.columns[1:])).isEmpty()


def test_research_extract_hides_identity(spark):
    root = data_root("sf0.001")
    one, other = (marts.research_extract(spark, root, secret) for secret in (b"one-key", b"other-key"))
    patients = silver.silver_patients(spark, root).filter("patient_id IS NOT NULL")
    timeline = marts.patient_event_timeline(spark, root).join(patients, "patient_id", "left_semi")
    assert one.count() == timeline.count()
    assert one.select("person").distinct().count() == timeline.select("patient_id").distinct().count()
    assert one.drop("person").exceptAll(other.drop("person")).isEmpty()
    assert one.join(other, "person").isEmpty()
    assert one.agg(F.min("day")).first()[0] == 0
    assert one.agg(F.max("age")).first()[0] <= 90
    assert "one-key" not in one._jdf.queryExecution().toString()


def _exact_rank_ok(values, q, estimate, n):
    ordered = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_stay_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    flagged = marts.readmission_flag(spark, root).filter(F.col("los_hours").isNotNull())
    values = {}
    for r in flagged.select("encounter_class", "los_hours").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in marts.approx_length_of_stay_quantiles(spark, root).collect():
        group = values[r.encounter_class]
        assert r.n == len(group)
        assert _exact_rank_ok(group, 0.5, r.median_los_hours, r.n)
        assert _exact_rank_ok(group, 0.9, r.p90_los_hours, r.n)


def test_distinct_patients_within_five_percent(spark):
    root = data_root("sf0.01")
    encounters = silver.silver_encounters(spark, root)
    exact = {
        (r[0], r[1]): r[2]
        for r in encounters.groupBy(marts.ops.year_month("admit_ts"), "facility_id")
        .agg(F.count_distinct("patient_id"))
        .collect()
    }
    got = {(r.year_month, r.facility_id): r.approx_patients for r in marts.approx_distinct_patients(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_long_chain_converges(spark):
    # Invented records: record i shares an identifier with record i + 1, 400 records in one chain.
    n = 400
    rows = [("Patient", f"r{i:04d}", [("link", str(i)), ("link", str(i + 1))]) for i in range(n)]
    bronze = spark.createDataFrame(rows, "resourceType string, id string, identifier array<struct<system:string,value:string>>")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(bronze).collect()}
    assert got == {f"r{i:04d}": ("r0000", n) for i in range(n)}
