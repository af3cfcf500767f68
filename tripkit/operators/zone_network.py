"""Zones as a network: quicker detours and groups of zones that belong together.

Trips are summed into one row per pair of zones first. There are a few hundred
zones, so what the iterations below read stays small however many trips feed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.timelines import UNKNOWN_ZONES
from tripkit.schema import DO, PU
from tripkit.workspace import stored


def between_known_zones(trips: DataFrame) -> DataFrame:
    """The rows of ``trips`` from a known zone to a known one."""
    return trips.where(~F.col(PU).isin(*UNKNOWN_ZONES) & ~F.col(DO).isin(*UNKNOWN_ZONES))


# ------------------------------------------------------------ quickest paths


def quickest_paths(legs: DataFrame) -> DataFrame:
    """The quickest path between any two different zones that ``legs`` connect.

    ``legs`` has the columns ``origin``, ``destination`` and ``minutes``, which
    must be positive. Returns them for whole paths, with the ``path``'s zones in
    order. Each pass prolongs only the paths that the pass before found or
    improved, by one leg; it ends when none improves.
    """
    legs = stored(legs.where("origin != destination").select("origin", "destination", "minutes"), "legs")
    best = fresh = stored(legs.withColumn("path", F.array("origin", "destination")), "paths")
    onward = legs.select(F.col("origin").alias("via"), F.col("destination").alias("next"), F.col("minutes").alias("leg"))
    while not fresh.isEmpty():
        minutes = F.col("minutes") + F.col("leg")
        reached = (
            fresh.join(onward, fresh["destination"] == onward["via"])
            .where("origin != next")
            .groupBy("origin", "next")
            # The path itself follows below, for the few rows that improve.
            .agg(F.min(minutes).alias("minutes"), F.min_by("via", minutes).alias("via"))
            .withColumnRenamed("next", "destination")
        )
        known = best.select("origin", "destination", F.col("minutes").alias("known"))
        better = reached.join(known, ["origin", "destination"], "left").where("known IS NULL OR minutes < known")
        before = fresh.select("origin", F.col("destination").alias("via"), "path")
        path = F.array_append("path", F.col("destination")).alias("path")
        fresh = better.join(before, ["origin", "via"]).select("origin", "destination", "minutes", path)
        fresh = stored(fresh, "quicker-paths")
        best = stored(best.join(fresh, ["origin", "destination"], "left_anti").unionByName(fresh), "paths")
    return best


def fastest_zone_paths(routes: DataFrame) -> DataFrame:
    """Routes that take longer than some way through other zones.

    ``routes`` is the table of :func:`tripkit.operators.routes.route_stats`.
    """
    legs = between_known_zones(routes).select(
        F.col(PU).alias("origin"), F.col(DO).alias("destination"), F.col("avg_duration_minutes").alias("minutes")
    )
    legs = stored(legs, "routes")
    direct = legs.withColumnRenamed("minutes", "direct_minutes")
    return (
        quickest_paths(legs)
        .join(direct, ["origin", "destination"])
        .where("minutes < direct_minutes")
        .select(
            F.col("origin").alias("Pickup_Zone"),
            F.col("destination").alias("Dropoff_Zone"),
            "direct_minutes",
            F.col("minutes").alias("path_minutes"),
            "path",
        )
    )


# ------------------------------------------------------------ communities


def zone_exchange(valid: DataFrame) -> DataFrame:
    """Trips between every two different known zones, whichever way they went,
    as one row from either side: ``zone``, ``other`` and ``trips``."""
    pairs = between_known_zones(valid).where(F.col(PU) != F.col(DO)).groupBy(PU, DO).agg(F.count("*").alias("trips"))
    sides = [F.struct(F.col(a).alias("zone"), F.col(b).alias("other"), F.col("trips")) for a, b in ((PU, DO), (DO, PU))]
    return pairs.select(F.inline(F.array(*sides))).groupBy("zone", "other").agg(F.sum("trips").alias("trips"))


def _merged(links: DataFrame, members: DataFrame, total: int) -> DataFrame:
    """``members`` after merging every two groups that gain most from each other.

    No group is part of two mergers, so their gains add up. The best merger of
    all is always among them. ``merged`` marks the zones that got a new group.
    """
    sizes = members.groupBy("group").agg(F.sum("exchanged").alias("size"))
    ends = {end: members.select(F.col("zone").alias(end), F.col("group").alias(f"{end}_group")) for end in ("zone", "other")}
    pairs = (
        links.join(ends["zone"], "zone")
        .join(ends["other"], "other")
        .where("zone_group < other_group")
        .groupBy(F.col("zone_group").alias("into"), F.col("other_group").alias("group"))
        .agg(F.sum("trips").alias("trips"))
        .join(sizes.select(F.col("group").alias("into"), F.col("size").alias("into_size")), "into")
        .join(sizes, "group")
    )
    gain = F.col("trips") / total - F.col("into_size") * F.col("size") / (2.0 * total * total)
    mergers = pairs.select(F.struct(gain.alias("gain"), "into", "group").alias("merger")).where("merger.gain > 0")
    chosen = (
        mergers.select("merger", F.explode(F.array("merger.into", "merger.group")).alias("side"))
        .groupBy("side")
        .agg(F.max("merger").alias("merger"))
        .groupBy("merger.into", "merger.group")
        .count()
        .where("count = 2")
    )
    return stored(
        members.join(chosen, "group", "left").select(
            "zone", F.coalesce("into", "group").alias("group"), "exchanged", F.col("into").isNotNull().alias("merged")
        ),
        "zone-groups",
    )


def zone_communities(valid: DataFrame) -> DataFrame:
    """Groups of zones that exchange more trips with each other than their
    traffic alone would make likely, each named by its smallest zone.

    Every zone starts alone. Groups merge while that raises the grouping's
    strength (modularity), many pairs in each pass.
    """
    links = stored(zone_exchange(valid), "zone-exchange")
    total = (links.agg(F.sum("trips")).first()[0] or 0) // 2
    members = links.groupBy("zone").agg(F.sum("trips").alias("exchanged"))
    members = stored(members.select("zone", F.col("zone").alias("group"), "exchanged", F.lit(True).alias("merged")), "zone-groups")
    while not members.where("merged").isEmpty():
        members = _merged(links, members, total)
    other = members.select(F.col("zone").alias("other"), "group")
    inside = links.join(other, "other").groupBy("zone", "group").agg(F.sum("trips").alias("inside"))
    return members.join(inside, ["zone", "group"], "left").select(
        F.col("zone").alias("LocationID"),
        F.col("group").alias("community"),
        F.col("exchanged").alias("exchanged_trips"),
        F.coalesce("inside", F.lit(0)).alias("inside_trips"),
    )
