"""Connected components of things that share a group, found with joins and minima.

Members and groups form a bipartite graph.  Each round gives every member the
smallest label found in its groups, then the label of that label (pointer
jumping), so a chain of members settles in a number of rounds that grows with
the logarithm of its length.  A group shared by a great many members costs one
partially aggregated minimum, never all pairs of members.  Labels are written
to the shared checkpoint folder every round, and rounds go on until no label
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import reliable_checkpoint


def connected_components(members: DataFrame) -> DataFrame:
    """Label every member with the smallest member it is linked to, directly or through others.

    ``members`` has ``member`` and ``group``, one row per membership; a member
    that is alone lists a group of its own or a NULL group.  Rows with a NULL
    member are ignored.  Returns ``member`` and ``component``.
    """
    members = reliable_checkpoint(members.select("member", "group").filter("member IS NOT NULL").distinct())
    labels = members.select("member", F.col("member").alias("component"), F.lit(True).alias("moved")).distinct()
    while True:
        lowest = members.join(labels, "member").groupBy("group").agg(F.min("component").alias("offer"))
        offers = members.join(lowest, "group").groupBy("member").agg(F.min("offer").alias("offer"))
        nearer = labels.join(offers, "member", "left").select(
            "member", F.col("component").alias("before"), F.least("component", "offer").alias("via")
        )
        nearer = reliable_checkpoint(nearer)
        onward = nearer.select(F.col("member").alias("via"), F.col("via").alias("onward"))
        labels = reliable_checkpoint(
            nearer.join(onward, "via").select(
                "member", F.col("onward").alias("component"), (F.col("onward") != F.col("before")).alias("moved")
            )
        )
        if labels.filter("moved").isEmpty():
            return labels.select("member", "component")
