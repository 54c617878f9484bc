"""Graph analytics on channels and users connected by raids, gifts and shared audiences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import DAY
from chatterlake.functions.identity import pseudonymize
from chatterlake.functions.strict_json import json_string
from chatterlake.operators import graph
from chatterlake.operators.overlap import find_most_similar_groups
from chatterlake.operators.timeline import asof_join
from chatterlake.plans.audience import filter_attributed
from chatterlake.sources.scratch import materialize


def raid_links(silver_chat: DataFrame) -> DataFrame:
    """One ``(source_channel, channel, ts)`` row per raid between two named channels."""
    raids = silver_chat.filter("msg_type = 'raid'").withColumn(
        "source_channel", json_string("event_info", "login")
    )
    is_valid_edge = (
        "source_channel <> '' AND channel <> '' AND source_channel <> channel"
    )
    return materialize(raids.select("source_channel", "channel", "ts")).filter(
        is_valid_edge
    )


def _weighted_degrees(edges: DataFrame, in_col: str, out_col: str) -> DataFrame:
    """Compute the weighted in-degree and out-degree of each ``node`` from ``(source, target, weight)`` edges."""
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, received, sent)"
    )
    return endpoints.groupBy("node").agg(
        F.expr(f"sum(received) AS {in_col}"), F.expr(f"sum(sent) AS {out_col}")
    )


def raid_influence(raids: DataFrame) -> DataFrame:
    """Compute each channel's incoming and outgoing raid counts and its PageRank in the :func:`raid_links` graph."""
    edges = (
        raids.groupBy("source_channel", "channel")
        .count()
        .toDF("source", "target", "weight")
    )
    ranked = _weighted_degrees(edges, "raids_in", "raids_out").join(
        graph.page_rank(edges), "node"
    )
    return ranked.withColumnsRenamed({"node": "channel", "rank": "influence"})


def raid_trains(raids: DataFrame, max_gap: int = DAY) -> DataFrame:
    """Trace each raid in :func:`raid_links` back to the first raid of its raid train.

    A raid's parent is the latest raid that its source channel received in the preceding ``max_gap`` seconds.
    """
    nodes = (
        raids.filter("ts IS NOT NULL")
        .distinct()
        .selectExpr("*", "struct(source_channel, channel, ts) AS node")
    )
    incoming = nodes.groupBy(F.expr("channel AS host"), "ts").agg(
        F.expr("min(node) AS parent")
    )
    outgoing = nodes.selectExpr("source_channel AS host", "ts", "node")
    with_parent = asof_join(
        outgoing, incoming, "host", "parent", max_gap, strictly_before=True
    )
    return graph.find_forest_roots(
        with_parent.selectExpr("node", "coalesce(parent, node) AS parent")
    ).selectExpr(
        "node.*",
        "depth AS hops",
        "root.source_channel AS origin_channel",
        "root.ts AS origin_ts",
    )


def audience_communities(messages: DataFrame, min_shared: int = 3) -> DataFrame:
    """Link each room to the one with the most similar audience and label the connected components as communities."""
    audiences = materialize(
        filter_attributed(messages).select("channel_key", "user_key").distinct()
    )
    most_similar = find_most_similar_groups(
        audiences.toDF("grp", "member"), min_shared
    ).toDF("channel_key", "closest_key")
    rooms = materialize(
        audiences.select("channel_key")
        .distinct()
        .join(most_similar, "channel_key", "left")
    )
    edges = rooms.selectExpr(
        "channel_key AS a", "coalesce(closest_key, channel_key) AS b"
    )
    communities = graph.connected_components(edges).toDF(
        "channel_key", "community_key", "community_size"
    )
    return rooms.join(communities, "channel_key")


def gift_networks(silver_chat: DataFrame, salt: str) -> DataFrame:
    """Return each giver and recipient of a gifted subscription, with their gift counts and connected component."""
    gifts = materialize(
        silver_chat.filter("msg_type = 'subgift' AND user_key IS NOT NULL")
        .withColumn("recipient", json_string("event_info", "recipientId"))
        .groupBy(
            F.expr("user_key AS source"),
            pseudonymize("nullif(recipient, '')", salt).alias("target"),
        )
        .agg(F.expr("count(*) AS weight"))
    ).filter("target IS NOT NULL")
    components = graph.connected_components(
        gifts.selectExpr("source AS a", "target AS b")
    )
    members = _weighted_degrees(gifts, "gifts_received", "gifts_given").join(
        components, "node"
    )
    return members.selectExpr(
        "node AS user_key",
        "gifts_given",
        "gifts_received",
        "component AS network_key",
        "size AS network_size",
    )
