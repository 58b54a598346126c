"""Identity resolution: link patient records that share an identifier, directly or through a chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators import silver
from clinlake.operators.components import connected_components


def identifier_edges(bronze_patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (distinct non-NULL patient ids) and distinct (patient, identifier) edges."""
    rows = silver.of_resource_type(bronze_patients, "Patient").filter(F.col("id").isNotNull())
    nodes = rows.select(F.col("id").alias("patient_id")).distinct()
    ident = F.col("_ident")
    edges = (
        rows.select(F.col("id").alias("patient_id"), F.explode("identifier").alias("_ident"))
        .filter(ident.getField("system").isNotNull() & ident.getField("value").isNotNull())
        .select("patient_id", F.struct(ident.getField("system").alias("system"), ident.getField("value").alias("value")).alias("identifier"))
        .distinct()
    )
    return nodes, edges


def identity_clusters(bronze_patients: DataFrame) -> DataFrame:
    """Cluster id (smallest member id) and cluster size for every patient id."""
    nodes, edges = identifier_edges(bronze_patients)
    members = nodes.join(edges, "patient_id", "left").select(
        F.col("patient_id").alias("member"), F.col("identifier").alias("group")
    )
    labels = connected_components(members)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("member").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def master_records(bronze_patients: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per person: each part of the record from the newest of their registrations that has it.

    Names are taken together from one registration, and so is the address.
    """
    members = silver.latest_patients(silver.patient_rows(bronze_patients)).join(clusters, "patient_id")
    newest_first = F.struct(-F.unix_micros("_ingest_timestamp"), "patient_id")

    def newest(*columns: str) -> list:
        known = F.coalesce(*(F.col(c).cast("string") for c in columns)).isNotNull()
        return [F.min_by(c, F.when(known, newest_first)).alias(c) for c in columns]

    return members.groupBy(F.col("cluster_id").alias("person_id")).agg(
        F.max("cluster_size").alias("records"),
        *newest("first_name", "last_name"),
        *newest("gender"),
        *newest("birth_date"),
        *newest("city", "state", "postal_code", "country"),
        *newest("mrn"),
    )
