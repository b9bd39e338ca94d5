"""Places that the exact-coordinate analyses merge or split.

`site_clusters` chains nearby coordinate pairs of topic requests into
clusters (entrances of one building are geocoded a few metres apart);
`address_groups` ties addresses through the coordinate pairs their requests
share. Both are connected components, computed by iterated joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.config import HOTSPOT_PERIOD, Period, Topic
from requestlens.functions import category_name, date_key
from requestlens.operators.components import connected_components
from requestlens.operators.materialize import materialize
from requestlens.operators.geo import EARTH_RADIUS_M, pairs_within


def site_clusters(
    clean_scope: DataFrame,
    topic: Topic = Topic(),
    period: Period = HOTSPOT_PERIOD,
    distance_m: float = 150.0,
    radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Coordinate pairs of topic requests in the period, with the cluster each belongs to.

    Points are the requests' own cleaned coordinates. Two points are linked
    within `distance_m` of great-circle distance; clusters are the linked
    points chained transitively, named by their smallest (latitude, longitude).
    """
    rows = clean_scope.where(
        (F.col("complaint_type") == category_name(F.lit(topic.category_key)))
        & (F.col("descriptor") == F.lit(topic.descriptor))
        & date_key("created_date").between(period.start_key, period.end_key)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    points = materialize(rows.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("requests")), "site_points")
    near = pairs_within(points.select("latitude", "longitude"), distance_m, radius)
    nodes = points.select(F.struct("latitude", "longitude").alias("node"))
    edges = near.select(
        F.struct(F.col("a_lat").alias("latitude"), F.col("a_lon").alias("longitude")).alias("src"),
        F.struct(F.col("b_lat").alias("latitude"), F.col("b_lon").alias("longitude")).alias("dst"),
    )
    labels = connected_components(nodes, edges).select(
        F.col("node.latitude").alias("latitude"),
        F.col("node.longitude").alias("longitude"),
        F.col("component.latitude").alias("cluster_lat"),
        F.col("component.longitude").alias("cluster_lon"),
    )
    labelled = points.join(labels, ["latitude", "longitude"])
    totals = labelled.groupBy("cluster_lat", "cluster_lon").agg(
        F.sum("requests").cast("bigint").alias("cluster_requests"),
        F.count(F.lit(1)).alias("cluster_points"),
    )
    return labelled.join(totals, ["cluster_lat", "cluster_lon"]).select(
        "latitude", "longitude", "requests", "cluster_lat", "cluster_lon", "cluster_requests", "cluster_points"
    )


def address_groups(clean_scope: DataFrame) -> DataFrame:
    """Addresses tied transitively through shared coordinate pairs, with their group.

    The graph is bipartite: address nodes sort before pair nodes, so the
    smallest node of a group is its smallest address.
    """
    rows = clean_scope.where(
        F.col("incident_address").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def address_node(col):
        return F.struct(F.lit(0).alias("kind"), col.alias("address"), null_d.alias("lat"), null_d.alias("lon"))

    def pair_node(lat, lon):
        return F.struct(F.lit(1).alias("kind"), null_s.alias("address"), lat.alias("lat"), lon.alias("lon"))

    ties = materialize(rows.select("incident_address", "latitude", "longitude").distinct(), "address_ties")
    edges = ties.select(
        address_node(F.col("incident_address")).alias("src"),
        pair_node(F.col("latitude"), F.col("longitude")).alias("dst"),
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(
        F.count_if(F.col("node.kind") == 0).alias("group_size"),
        F.count_if(F.col("node.kind") == 1).alias("group_pairs"),
    )
    return (
        labels.where(F.col("node.kind") == 0)
        .join(sizes, "component")
        .select(
            F.col("node.address").alias("incident_address"),
            F.col("component.address").alias("group_address"),
            "group_size",
            "group_pairs",
        )
    )


def cluster_hotspots(
    clean_scope: DataFrame,
    topic: Topic = Topic(),
    period: Period = HOTSPOT_PERIOD,
    min_count: int = 10,
    distance_m: float = 150.0,
) -> DataFrame:
    """Clusters of nearby sites with at least `min_count` topic requests in the period.

    The exact-coordinate hotspot rule splits one building whose entrances
    are geocoded a few metres apart; summing over clusters of sites linked
    within `distance_m` does not. `first_address` is the smallest address of
    the cluster's requests.
    """
    clusters = site_clusters(clean_scope, topic, period, distance_m)
    rows = clean_scope.where(
        (F.col("complaint_type") == category_name(F.lit(topic.category_key)))
        & (F.col("descriptor") == F.lit(topic.descriptor))
        & date_key("created_date").between(period.start_key, period.end_key)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    addresses = rows.groupBy("latitude", "longitude").agg(F.min("incident_address").alias("_address"))
    return (
        clusters.join(addresses, ["latitude", "longitude"])
        .groupBy("cluster_lat", "cluster_lon")
        .agg(
            F.max("cluster_points").alias("cluster_points"),
            F.max("cluster_requests").alias("cluster_requests"),
            F.min("_address").alias("first_address"),
        )
        .where(F.col("cluster_requests") >= F.lit(min_count))
    )
