"""As-of join: each event with the version of its key that was valid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_as_of(events: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str) -> DataFrame:
    """The rows of ``events`` with the columns of the last version that began at or before ``at``.

    An event before the first version of its key gets the first; one without a
    key, a time or a version gets NULLs.  Events are never dropped or repeated.

    The versions of a key are gathered in one sorted array, so there is a plain
    join on the key and no comparison of times between rows: Spark can broadcast
    the versions if they are few, and can split a key that has very many events.
    A key must have a modest number of versions, with different times.
    """
    names = [name for name in versions.columns if name != key]
    listed = F.sort_array(F.collect_list(F.struct(valid_from, *[name for name in names if name != valid_from])))
    by_key = versions.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(listed.alias("_versions"))
    begun = F.filter("_versions", lambda version: version[valid_from] <= F.col(at))
    chosen = F.when(F.col(at).isNotNull(), F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("_versions", F.lit(1))))
    joined = events.join(by_key, F.col(key) == F.col("_key"), "left").withColumn("_version", chosen)
    return joined.select(*[F.col(f"`{name}`") for name in events.columns], *[F.col("_version")[name].alias(name) for name in names])
