"""Listings tied together through shared hosts or identical names: connected components.

Each shared host or normalised name links its listings to the smallest id of
the group (a star, never all pairs), so the edge list grows with the number
of listings, not with the square of a group.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.operators.calendar import calendar_values
from staylens.operators.graph import connected_components


# Ship the name helper by value, so executors need nothing of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Trimmed, case-folded, NFC-normalised listing name (null stays null)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip().casefold()))


def listing_edges(listings: DataFrame) -> DataFrame:
    """Edges (src, dst) linking each listing to the smallest id of its host and name groups."""
    rows = listings.filter(F.col("id").isNotNull()).select("id", "host_id", name_key("name").alias("key"))
    stars = []
    for group in ("host_id", "key"):
        members = rows.filter(F.col(group).isNotNull()).select(group, "id").distinct()
        hub = members.groupBy(group).agg(F.min("id").alias("hub"))
        stars.append(members.join(hub, group).select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    return stars[0].unionByName(stars[1]).filter(F.col("src") != F.col("dst"))


def host_components(listings: DataFrame) -> DataFrame:
    """One row per listing id: component (smallest reachable id) and size (ids in it)."""
    nodes = listings.filter(F.col("id").isNotNull()).select("id").distinct()
    found = connected_components(listing_edges(listings), "src", "dst").withColumnRenamed("node", "id")
    labels = nodes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def component_bookings(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Nights and bookings of every group of tied listings, and its share of all bookings.

    A listing's night is seen as in the latest snapshot that has it, and is
    booked if no row there offers it. Listings without calendar rows count as
    listings only; nights of unknown listings are left out.
    """
    # The greatest pair is the latest snapshot, with a free row before a taken one.
    nights = calendar_values(calendar).groupBy("listing_id", "date").agg(
        F.max(F.struct("snapshot", "is_available")).alias("seen"))
    booked = (~F.col("seen.is_available")).cast("bigint")
    per_listing = nights.groupBy(F.col("listing_id").alias("id")).agg(
        F.count(F.lit(1)).alias("nights"), F.sum(booked).alias("booked_nights"))
    groups = host_components(listings).join(per_listing, "id", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("listings"), F.coalesce(F.sum("nights"), F.lit(0)).alias("nights"),
        F.coalesce(F.sum("booked_nights"), F.lit(0)).alias("booked_nights")).checkpoint()
    everything = groups.agg(F.sum("booked_nights")).scalar()
    return groups.withColumns({
        "booked_share": F.try_divide("booked_nights", "nights"),
        "market_share": F.try_divide(F.col("booked_nights"), everything)})


UNIT_KEY = ["city", "host_id", "room_type", "accommodates", "neighbourhood", "name_key"]


def listing_duplicates(listings: DataFrame) -> DataFrame:
    """Ids that probably post the same unit: equal city, host, room type, capacity, neighbourhood and name.

    The name is compared after trimming, case folding and NFC normalisation.
    Each id of a group of two or more ids gets one row with the group's
    smallest id as ``unit_id``; groups are found by grouping, never by
    pairing ids, so a host with many listings costs one group-by.
    """
    rows = (listings.filter(F.col("id").isNotNull() & F.col("host_id").isNotNull())
            .withColumn("name_key", name_key("name"))
            .filter(F.col("name_key").isNotNull() & (F.col("name_key") != "")))
    per_id = rows.groupBy(*UNIT_KEY, "id").agg(
        F.min("snapshot").alias("first_seen"), F.max("snapshot").alias("last_seen"),
        F.count_distinct("snapshot").alias("snapshots"))
    # A window treats null attributes as equal.
    unit = Window.partitionBy(*UNIT_KEY)
    out = per_id.withColumns({"unit_id": F.min("id").over(unit), "ids_in_unit": F.count(F.lit(1)).over(unit)})
    out = out.filter(F.col("ids_in_unit") >= 2)
    return out.select("city", "id", "unit_id", "ids_in_unit", "host_id", "room_type", "accommodates",
                      "neighbourhood", "first_seen", "last_seen", "snapshots")
