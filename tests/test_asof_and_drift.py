"""Versions at the time of an event, and drift of values in bins.  All small rows are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clinlake.operators.asof import version_as_of
from clinlake.operators.drift import value_drift
from clinlake.plans import marts
from tests.frames import assert_same_rows, data_root, multiset


def test_each_event_gets_the_version_of_its_time(spark):
    versions = spark.createDataFrame([("a", 10, "x"), ("a", 20, None), ("a", 30, "z"), ("b", 5, "q"), (None, 1, "n")], "k string, since int, v string")
    events = [("a", t) for t in (None, 1, 10, 19, 20, 29, 99)] + [("b", 4), ("c", 7), (None, 7), ("a", 10)]
    found = version_as_of(spark.createDataFrame(events, "k string, t int"), versions, "k", "t", "since")
    assert found.columns == ["k", "t", "since", "v"]
    expected = [
        ("a", None, None, None), ("a", 1, 10, "x"), ("a", 10, 10, "x"), ("a", 19, 10, "x"), ("a", 20, 20, None), ("a", 29, 20, None),
        ("a", 99, 30, "z"), ("b", 4, 5, "q"), ("c", 7, None, None), (None, 7, None, None), ("a", 10, 10, "x"),
    ]
    assert multiset([tuple(r) for r in found.collect()]) == multiset(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_demographics_at_admission_equal_the_reference_sql(spark, scale):
    assert assert_same_rows(marts.patient_version_at_admission(spark, data_root(scale)), marts.PATIENT_VERSION_AT_ADMISSION_SQL, data_root(scale)) > 0


def drift(spark, rows, edges=None):
    table = spark.createDataFrame(rows, "code string, value double, year int")
    found = value_drift(table, ["code"], "value", F.col("year") == 1, F.col("year") == 2, edges)
    return sorted((tuple(r) for r in found.collect()), key=lambda r: (str(r[0]), -math.inf if r[1] is None else r[1]))


def test_given_edges_and_empty_bins(spark):
    rows = [(None, x, 1) for x in (1.0, 2.0, 2.0, 9.0)] + [(None, x, 2) for x in (2.0, math.nan, None, 20.0)]
    rows += [("only baseline", 1.0, 1), ("only current", 1.0, 2), (None, 5.0, 3)]
    edges = spark.createDataFrame([(None, [2.0, 10.0, 15.0])], "code string, edges array<double>")
    found = drift(spark, rows, edges)
    assert [r[:5] for r in found] == [(None, None, 2.0, 3, 1), (None, 2.0, 10.0, 1, 0), (None, 10.0, 15.0, 0, 0), (None, 15.0, None, 0, 1)]
    assert found[0][5] == pytest.approx((0.5 - 0.75) * math.log(0.5 / 0.75)) and found[2][5] == 0


def test_equal_values_share_one_edge(spark):
    found = drift(spark, [("a", 7.0, 1)] * 30 + [("a", 8.0, 2)] * 3)
    assert [r[:5] for r in found] == [("a", None, 7.0, 30, 0), ("a", 7.0, None, 0, 3)]
