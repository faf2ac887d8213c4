"""Entity resolution for likely duplicate customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.operators.components import connected_components
from tablewright.operators.joins import lookup
from tablewright.runtime.scratch import materialize_unless_broadcastable

_MATCH_KEY_COLUMNS = ("kind", "first_text", "second_text", "CountryID")


def cluster_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers that match transitively on name or address within a country.

    Returns every ``CustomerID`` with its ``cluster_id`` (the highest ID in the cluster) and
    ``cluster_size``. Blank addresses never match.
    """
    non_roots = connected_components(_build_match_edges(customers)).toDF(
        "CustomerID", "cluster_id"
    )
    sizes = non_roots.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = sizes.withColumn("CustomerID", F.col("cluster_id"))
    members = lookup(
        non_roots, sizes, "cluster_id", spread_by=["CustomerID"]
    ).unionByName(roots)
    return customers.join(members, "CustomerID", "left").select(
        "CustomerID",
        F.coalesce("cluster_id", "CustomerID").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _build_match_edges(customers: DataFrame) -> DataFrame:
    """Build an edge from each customer to the highest ID for each shared name or address key.

    This produces one edge per group member instead of one per pair, regardless of group size.
    """

    def select_match_keys(df: DataFrame, kind: str, *columns: str) -> DataFrame:
        match_keys = df.select("CustomerID", F.lit(kind), *columns, "CountryID")
        return match_keys.toDF("CustomerID", *_MATCH_KEY_COLUMNS)

    with_address = customers.filter(~text.is_blank(F.col("Address")))
    name_keys = select_match_keys(customers, "name", "FirstName", "LastName")
    match_keys = name_keys.unionByName(
        select_match_keys(with_address, "home", "Address", "City")
    )
    duplicate_keys = (
        match_keys.groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.max("CustomerID").alias("highest"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup(
        match_keys,
        materialize_unless_broadcastable(duplicate_keys, "traits"),
        _MATCH_KEY_COLUMNS,
        spread_by=["CustomerID"],
    )
    return edges.select("CustomerID", "highest")
