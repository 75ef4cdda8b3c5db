"""Link related calls into customer journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.graph import connected_components, nearest_roots
from cohortsmith.operators.joins import lookup_join

_LEG = "outbound_reservation_id"
_PARENT = "inbound_reservation_id"


def contact_journeys(segments: DataFrame, legs: DataFrame) -> DataFrame:
    """Assign calls to journeys: connected components over follow-up legs and shared contacts.

    The journey id is its minimum call id. Each call in a contact is linked only to the contact's
    minimum call id, which connects them all with one edge per call.
    """
    contacts = segments.select(
        "interaction_id", F.col("reservation_id").alias("a")
    ).dropna()
    multi_call_contacts = (
        contacts.groupBy("interaction_id")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter(F.col("b") != F.col("last"))
    )
    contact_edges = lookup_join(
        contacts, multi_call_contacts, ["interaction_id"]
    ).select("a", "b")
    leg_edges = legs.select(F.col(_LEG).alias("a"), F.col(_PARENT).alias("b"))
    nodes = connected_components(contact_edges.unionByName(leg_edges)).toDF(
        "reservation_id", "component"
    )
    journeys = nodes.groupBy("component").agg(
        F.min("reservation_id").alias("journey_id"), F.count("*").alias("journey_calls")
    )
    call_journeys = lookup_join(nodes, journeys, ["component"])
    ids = segments.select("reservation_id").union(
        legs.select(F.explode(F.array(_LEG, _PARENT)))
    )
    calls = ids.dropna().distinct()
    return calls.join(call_journeys, "reservation_id", "left").select(
        "reservation_id",
        F.coalesce("journey_id", "reservation_id").alias("journey_id"),
        F.coalesce("journey_calls", F.lit(1)).alias("journey_calls"),
    )


def follow_up_roots(segments: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each follow-up leg with its nearest ancestor call in `segments`, if any."""
    edges = legs.select(F.col(_LEG).alias("node"), F.col(_PARENT).alias("target"))
    roots = nearest_roots(edges, segments.select(F.col("reservation_id").alias("root")))
    leg_roots = edges.select("node").dropna().distinct().join(roots, "node", "left")
    return leg_roots.select(
        F.col("node").alias(_LEG),
        F.col("root").alias("root_id"),
        F.col("hops").cast("int"),
    )
