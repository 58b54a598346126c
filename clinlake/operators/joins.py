"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a caller-supplied lookup table may have to be broadcast.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for a broadcast join only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger table is joined by
    shuffle, where adaptive execution may still pick a broadcast from runtime
    sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
