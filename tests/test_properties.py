"""Property tests on random rows with NULLs, ties and copies."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clinlake.operators.latest import latest_per_key

VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é", ""]))
ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["k1", "k2", "k3"])), st.one_of(st.none(), st.integers(0, 3)), VALUES, VALUES),
    min_size=0,
    max_size=25,
)


def brute_force(rows):
    """Greatest row per non-NULL key by (ts, x, y) with NULL lowest; NULL keys kept."""

    def sort_key(r):
        return tuple((v is not None, v if v is not None else 0 if i == 1 else "") for i, v in enumerate(r) if i > 0)

    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or sort_key(r) > sort_key(best[r[0]]):
            best[r[0]] = r
    return Counter(list(best.values()) + [r for r in rows if r[0] is None])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, partitions=st.integers(1, 4))
def test_latest_per_key_matches_brute_force(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, ts int, x string, y string").repartition(partitions)
    got = Counter(tuple(r) for r in latest_per_key(df, "k", ["ts"]).collect())
    assert got == brute_force(rows)
