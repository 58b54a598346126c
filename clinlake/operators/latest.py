"""Latest version per key, and the newest N versions per key.

Both are a window rank with a filter on it, which Spark turns into a group
limit applied on each map task before the shuffle and again after it.  Rows
whose key is NULL are not versions of anything and pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """For each non-NULL ``key`` keep the row that is greatest by ``order_by``.

    Rows are compared on ``order_by`` left to right, then on the remaining
    columns in their order, with NULL lowest, so ties are settled the same way
    on every run and every partitioning.  Rows with a NULL key (any key column
    NULL) all pass through.

    The rank filter becomes a group limit that Spark applies before the shuffle
    as well as after it, so every map task ships at most one row per key: a key
    holding a third of all rows costs one row per task, not a third of the data.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordered = [c for c in dict.fromkeys(order_by) if c not in keys]
    names = ordered + [c for c in df.columns if c not in ordered and c not in keys]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & _q(k).isNotNull()
    window = Window.partitionBy(*[_q(k) for k in keys]).orderBy(*descending_row_order(names))
    keyed = (
        df.filter(has_key)
        .withColumn("_latest_rank", F.row_number().over(window))
        .filter(F.col("_latest_rank") == 1)
        .drop("_latest_rank")
    )
    return keyed.unionByName(df.filter(~has_key))


def newest_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int, rank_column: str = "version_rank"
) -> DataFrame:
    """Keep the ``n`` greatest rows per non-NULL key, numbered 1 (greatest) to ``n``.

    The rank filter lets Spark insert a partial group limit before the shuffle,
    so a hot key contributes at most ``n`` rows per map task.
    """
    window = Window.partitionBy(_q(key)).orderBy(*order_by)
    return (
        df.filter(_q(key).isNotNull())
        .withColumn(rank_column, F.row_number().over(window))
        .filter(F.col(rank_column) <= n)
    )


def descending_row_order(columns: Sequence[str]) -> list[Column]:
    """Sort keys for 'greatest row first, NULL lowest' over ``columns``."""
    return [_q(c).desc_nulls_last() for c in columns]
