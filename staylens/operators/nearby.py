"""Nearest listings by great-circle distance, and how prices compare with theirs.

Places become points in space, so neither the 180 degree meridian nor the poles
need care, and fall into cubes whose edges double from level to level. A
listing searches the eight cubes of one level that surround it. The level is
chosen from counts: the smallest cube around the listing that holds enough
others bounds how far the nearest can be, and the search reaches beyond that.
So one join finds them all, crowded places search small cubes, and remote ones
large cubes. Listings at one and the same place are as near as each other, and
ties go to smaller ids, so only the first few ids of a place can ever be found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.cleaning import parse_price
from staylens.operators.supply import listing_per_snapshot

RADIUS = 6_371_000.0
SMALLEST = 8.0  # metres; with smaller cubes, rounding to whole metres could reach beyond the search
LEVELS = 22  # the largest cube spans the earth twice
AXES = ("x", "y", "z")


def _points() -> dict[str, Column]:
    """Positions in metres from a corner outside the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    unit = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {axis: F.lit(RADIUS) * (F.lit(1.0) + value) for axis, value in unit.items()}


def _edge(level: Column) -> Column:
    return F.lit(SMALLEST) * F.pow(F.lit(2.0), level)


def _cube(level: Column, *, shift: float = 0.0) -> list[Column]:
    return [F.floor(F.col(axis) / _edge(level) - F.lit(shift)).alias(f"c{axis}") for axis in AXES]


def nearest_listings(listings: DataFrame, same: list[str], k: int = 10) -> DataFrame:
    """The k nearest other listings of each, among those equal in the columns ``same``.

    ``listings`` has one row per value of ``same`` and id, with latitude,
    longitude and price. Distances are rounded to whole metres; ties go to the
    smaller id. Returns ``same``, id, peer, metres, peer_price. Rows without a
    place or with a null in ``same`` neither search nor are found.
    """
    points = listings.dropna(subset=[*same, "id", "latitude", "longitude"]).withColumns(_points())
    place = Window.partitionBy(*same, *AXES).orderBy("id")
    found = points.withColumn("nth", F.row_number().over(place)).filter(F.col("nth") <= k + 1)
    group = found.groupBy(*same).agg((F.count(F.lit(1)) > k + 1).alias("crowded"))
    levels = F.when(F.col("crowded"), F.sequence(F.lit(0), F.lit(LEVELS))).otherwise(F.array(F.lit(LEVELS)))
    cells = found.join(group, same).withColumn("level", F.explode(levels)).select(
        *same, "level", *_cube(F.col("level")), "id", *AXES, "price")
    key = [*same, "level", "cx", "cy", "cz"]
    enough = cells.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > k)
    # The finest cube with enough others; where a group has too few, the one that holds them all.
    fitting = cells.join(enough, key).groupBy(*same, *AXES).agg(F.min("level").alias("level"))
    fitting = fitting.withColumn("level", F.least(F.col("level") + 2, F.lit(LEVELS)))
    asking = (points.join(fitting, [*same, *AXES], "left").fillna(LEVELS, "level")
              .select(*same, "id", "level", *(F.col(axis).alias(f"own_{axis}") for axis in AXES), *_cube(F.col("level"), shift=0.5)))
    for axis in AXES:
        asking = asking.withColumn(f"c{axis}", F.explode(F.array(F.col(f"c{axis}"), F.col(f"c{axis}") + 1))).filter(F.col(f"c{axis}") >= 0)
    peers = cells.select(*key, F.col("id").alias("peer"), *AXES, F.col("price").alias("peer_price"))
    reach = _edge(F.col("level")) / 2
    pairs = asking.join(peers, key).filter((F.col("id") != F.col("peer")))
    for axis in AXES:
        pairs = pairs.filter(F.abs(F.col(axis) - F.col(f"own_{axis}")) <= reach)
    chord = F.sqrt(sum((F.pow(F.col(axis) - F.col(f"own_{axis}"), F.lit(2.0)) for axis in AXES), F.lit(0.0)))
    metres = F.round(2 * RADIUS * F.asin(F.least(chord / (2 * RADIUS), F.lit(1.0)))).cast("bigint")
    nearest = Window.partitionBy(*same, "id").orderBy("metres", "peer")
    ranked = pairs.withColumn("metres", metres).withColumn("nth", F.row_number().over(nearest)).filter(F.col("nth") <= k)
    return ranked.select(*same, "id", "peer", "metres", "peer_price")


def nearby_price_compare(listings: DataFrame, details: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's price against the median of the k nearest listings of its kind in the same snapshot.

    Of a kind are listings with equal room_type and accommodates. A listing
    whose kind or place isn't known has no peers.
    """
    priced = (listing_per_snapshot(listings).withColumn("price", parse_price("price")).filter("price is not null")
              .select("city", "snapshot", "id", "room_type", "accommodates", "price"))
    places = details.select(F.col("listing_id").alias("id"), "latitude", "longitude")
    peers = nearest_listings(priced.join(places, "id"), ["city", "snapshot", "room_type", "accommodates"], k)
    medians = peers.groupBy("city", "snapshot", "id").agg(
        F.count(F.lit(1)).cast("int").alias("peers"), F.median(F.col("peer_price").cast("double")).alias("peer_median"))
    gap = F.when(F.col("peer_median") != 0, (F.col("price").cast("double") / F.col("peer_median") - 1) * 100)
    return priced.join(medians, ["city", "snapshot", "id"], "left").select(
        "city", "snapshot", "id", "price", F.coalesce("peers", F.lit(0)).alias("peers"), "peer_median", gap.alias("gap_pct"))
