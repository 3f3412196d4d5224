"""Listings supply: hosts, room types, neighbourhoods, churn, history and price index.

Every job groups by city and snapshot (and a small extra key); per-snapshot
values that a row needs, such as the number of distinct listings or the
previous snapshot of a city, are small aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import cleaning as C
from staylens.operators.listings import clean_listings

KEY = ["city", "snapshot"]
ENTIRE_HOME = "Entire home/apt"


def previous_snapshots(df: DataFrame) -> DataFrame:
    """city, snapshot, previous_snapshot for every distinct snapshot of each city.

    One row per city snapshot, so the per-city window is bounded by the
    number of snapshots of a city.
    """
    snaps = df.select(*KEY).distinct()
    w = Window.partitionBy("city").orderBy("snapshot")
    return snaps.withColumn("previous_snapshot", F.lag("snapshot").over(w))


def listings_per_snapshot(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*KEY).agg(F.count_distinct("id").alias("snapshot_listings"))


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Per city, snapshot and host: distinct listings, entire homes, multi-listing flag and share."""
    hosts = listings.filter(F.col("host_id").isNotNull()).groupBy(*KEY, "host_id").agg(
        F.count_distinct("id").alias("listings"),
        F.count_distinct(F.when(F.col("room_type") == ENTIRE_HOME, F.col("id"))).alias("entire_homes"),
    )
    return hosts.join(listings_per_snapshot(listings), KEY).select(
        *KEY, "host_id", "listings", "entire_homes",
        (F.col("listings") >= 2).alias("multi_listing"),
        (F.col("listings") / F.col("snapshot_listings")).alias("share"),
    )


def room_type_counts(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*KEY, "room_type").agg(F.count_distinct("id").alias("listings"))


def room_type_mix(listings: DataFrame) -> DataFrame:
    """Share of distinct listings by room type per city snapshot (null room type is its own group)."""
    return room_type_counts(listings).join(listings_per_snapshot(listings), KEY).select(
        *KEY, "room_type", "listings", (F.col("listings") / F.col("snapshot_listings")).alias("share"))


def supply_trend(listings: DataFrame) -> DataFrame:
    """Distinct listings per room type with the change from the city's previous snapshot."""
    counts = room_type_counts(listings)
    cur = counts.join(previous_snapshots(listings), KEY)
    prev = counts.select(F.col("city").alias("p_city"), F.col("snapshot").alias("p_snapshot"),
                         F.col("room_type").alias("p_room_type"), F.col("listings").alias("p_listings"))
    joined = cur.join(prev, (cur.city == prev.p_city) & (cur.previous_snapshot == prev.p_snapshot)
                      & cur.room_type.eqNullSafe(prev.p_room_type), "left")
    previous = F.when(F.col("previous_snapshot").isNotNull(),
                      F.coalesce(F.col("p_listings"), F.lit(0)))
    return joined.select(
        "city", "snapshot", "room_type", "listings", previous.alias("previous"),
        (F.col("listings") - previous).alias("change"),
    )


def neighbourhood_stats(listings: DataFrame) -> DataFrame:
    """Distinct listings, median listed price and mean capacity per neighbourhood."""
    rows = clean_listings(listings).distinct()
    return rows.groupBy(*KEY, "neighbourhood").agg(
        F.count_distinct("id").alias("listings"),
        F.median(F.col("price").cast("double")).alias("median_price"),
        F.avg("accommodates").alias("mean_accommodates"),
    )


def superhost_share(listings: DataFrame) -> DataFrame:
    """Share of listings run by superhosts, unknowns, and the superhosts' mean review score."""
    rows = clean_listings(listings).distinct()
    per_id = rows.groupBy(*KEY, "id").agg(
        F.max(F.coalesce(F.col("is_superhost"), F.lit(False))).alias("super"),
        F.max(F.col("is_superhost").isNotNull()).alias("known"),
    )
    counts = per_id.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("super")).alias("superhost"),
        F.count_if(~F.col("known")).alias("unknown"),
    )
    scores = rows.filter(F.col("is_superhost")).groupBy(*KEY).agg(
        F.avg("review_score").alias("mean_score_superhost"))
    return counts.join(scores, KEY, "left").select(
        *KEY, "listings", "superhost", "unknown",
        (F.col("superhost") / F.col("listings")).alias("share"), "mean_score_superhost",
    )


def listing_churn(listings: DataFrame) -> DataFrame:
    """Listings added, removed and kept between consecutive snapshots of each city."""
    ids = listings.select(*KEY, "id").distinct()
    prev = previous_snapshots(listings)
    nxt = prev.filter(F.col("previous_snapshot").isNotNull()).select(
        "city", F.col("previous_snapshot").alias("from_snapshot"), F.col("snapshot").alias("to_snapshot"))
    now = ids.withColumn("in_now", F.lit(True))
    before = (ids.join(nxt, (ids.city == nxt.city) & (ids.snapshot == nxt.from_snapshot))
              .select(ids.city, F.col("to_snapshot").alias("snapshot"), "id")
              .withColumn("in_before", F.lit(True)))
    both = now.join(before, KEY + ["id"], "full_outer")
    counts = both.groupBy(*KEY).agg(
        F.count_if(F.col("in_now")).alias("listings"),
        F.count_if(F.col("in_now") & F.col("in_before").isNull()).alias("added"),
        F.count_if(F.col("in_before") & F.col("in_now").isNull()).alias("removed"),
        F.count_if(F.col("in_now") & F.col("in_before")).alias("kept"),
    )
    return counts.join(prev.filter(F.col("previous_snapshot").isNotNull()), KEY).select(
        *KEY, "previous_snapshot", "listings", "added", "removed", "kept")


def _newest_first() -> list[Column]:
    """Order of rows that compete for one snapshot: a total order of values, never of arrival."""
    return [F.col("loaded_at").desc_nulls_last(), F.col("price").desc_nulls_last(), F.col("name").asc_nulls_last(),
            F.col("host_id").desc_nulls_last(), F.col("room_type").desc_nulls_last(),
            F.col("accommodates").desc_nulls_last(), F.col("neighbourhood").desc_nulls_last()]


def listing_per_snapshot(listings: DataFrame) -> DataFrame:
    """One row per city, snapshot and id: of repeated ids, the row that also counts as the listing's current one."""
    best = Window.partitionBy("city", "snapshot", "id").orderBy(*_newest_first(), F.col("review_scores_rating").desc_nulls_last())
    return listings.withColumn("rk", F.row_number().over(best)).filter("rk = 1").drop("rk")


TRACKED = ["host_id", "room_type", "accommodates", "price", "neighbourhood"]


def merged_history(arrived: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Listing versions of ``stored`` and the rows of ``arrived`` together.

    ``stored`` is an earlier result. Its column ``seen`` holds each version's
    snapshots with the values that rank redeliveries, so a late file can split
    or extend any version, and merging the same rows again changes nothing.
    Windows are per city and listing id: a task holds one listing at a time.
    """
    rows = arrived.select("city", "id", "snapshot", "loaded_at", "name", *TRACKED)
    if stored is not None:
        rows = rows.unionByName(stored.select("city", "id", *TRACKED, F.inline("seen")))
    best = Window.partitionBy("city", "id", "snapshot").orderBy(*_newest_first())
    one = rows.withColumn("rk", F.row_number().over(best)).filter("rk = 1")
    w = Window.partitionBy("city", "id").orderBy("snapshot")
    tracked = F.struct(*TRACKED)
    starts = (F.row_number().over(w) == 1) | ~tracked.eqNullSafe(F.lag(tracked).over(w))
    one = one.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(w))
    versions = one.groupBy("city", "id", "version").agg(
        F.min("snapshot").alias("valid_from"), F.min_by(tracked, "snapshot").alias("values"),
        F.array_sort(F.collect_list(F.struct("snapshot", "loaded_at", "name"))).alias("seen"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("city", "id").orderBy("valid_from"))
    return versions.withColumn("valid_to", valid_to).select(
        "city", "id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "values.*", "seen")


def listing_history_scd(listings: DataFrame) -> DataFrame:
    """Type-2 history of each listing: one version per unbroken run of unchanged tracked values."""
    return merged_history(listings).drop("seen")


CURRENT_COLUMNS = ["city", "id", "snapshot", "host_id", "name", "room_type", "accommodates", "price",
                   "review_scores_rating", "loaded_at"]


def merged_current(arrived: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Newest row of each listing among ``stored`` (an earlier result) and ``arrived``.

    ``snapshots`` keeps every snapshot a listing was seen in, so counts stay
    exact however often and in whatever order files are merged.
    """
    columns = [*CURRENT_COLUMNS, "neighbourhood", "snapshots"]
    rows = (arrived.filter(F.col("city").isNotNull() & F.col("id").isNotNull())
            .withColumn("snapshots", F.array("snapshot")).select(*columns))
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns))
    listing = Window.partitionBy("city", "id")
    newest = listing.orderBy(F.col("snapshot").desc(), *_newest_first(), F.col("review_scores_rating").desc_nulls_last())
    out = rows.withColumns({
        "rk": F.row_number().over(newest),
        "snapshots": F.array_sort(F.array_distinct(F.flatten(F.collect_list("snapshots").over(listing))))})
    return out.filter("rk = 1").select(
        *CURRENT_COLUMNS, F.array_min("snapshots").alias("first_seen"),
        F.size("snapshots").cast("long").alias("snapshots_seen"), "neighbourhood", "snapshots")


def current_listings(listings: DataFrame) -> DataFrame:
    """Each listing's row from its newest snapshot, with first_seen and snapshots_seen.

    The choice depends only on row values, never on arrival order, so a file
    loaded late for an older snapshot cannot replace a newer row.
    """
    return merged_current(listings).drop("neighbourhood", "snapshots")


def listing_survival(listings: DataFrame) -> DataFrame:
    """How many listings first seen in a snapshot are still there in each later one of their city.

    Listings are counted by when they were first and last seen, and by every
    snapshot they were seen in; those small counts meet the city's snapshots,
    so no listing is paired with snapshots it isn't in. Rows without an id don't count.
    """
    seen = listings.filter(F.col("id").isNotNull()).select("city", "id", "snapshot").distinct()
    life = seen.groupBy("city", "id").agg(F.min("snapshot").alias("cohort"), F.max("snapshot").alias("last"))
    ended = life.groupBy("city", "cohort", "last").agg(F.count(F.lit(1)).alias("n"))
    present = seen.join(life, ["city", "id"]).groupBy("city", "cohort", "snapshot").agg(F.count(F.lit(1)).alias("present"))
    snapshots = listings.select("city", "snapshot").distinct()
    table = ended.join(snapshots, "city").filter("snapshot >= cohort").groupBy("city", "cohort", "snapshot").agg(
        F.sum("n").alias("cohort_size"), F.sum(F.when(F.col("last") < F.col("snapshot"), F.col("n")).otherwise(0)).alias("gone"))
    present_or_none = F.coalesce("present", F.lit(0)).cast("bigint")
    return table.join(present, ["city", "cohort", "snapshot"], "left").select(
        "city", "cohort", "snapshot", C.months_apart("snapshot", "cohort").alias("months_since"), "cohort_size",
        present_or_none.alias("present"), "gone", (present_or_none / F.col("cohort_size")).alias("share"))


def chained_price_index(listings: DataFrame) -> DataFrame:
    """Monthly listed-price index per city, chained over listings priced in consecutive snapshots.

    The link ratio is the geometric mean of new/old prices of listings priced
    above 0 in both snapshots (1 when none is matched, and at a city's first
    snapshot); the index is 100 at a city's first snapshot.
    """
    priced = (listings.select(*KEY, "id", C.parse_price("price").alias("p"))
              .groupBy(*KEY, "id").agg(F.avg("p").alias("price")))
    prev = previous_snapshots(listings)
    cur = priced.join(prev, KEY)
    old = priced.select(F.col("city").alias("o_city"), F.col("snapshot").alias("o_snapshot"),
                        F.col("id").alias("o_id"), F.col("price").alias("old"))
    pairs = cur.join(old, (cur.city == old.o_city) & (cur.previous_snapshot == old.o_snapshot)
                     & (cur.id == old.o_id))
    pairs = pairs.filter((F.col("price") > 0) & (F.col("old") > 0))
    links = pairs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("matched"),
        F.avg(F.log(F.col("price").cast("double") / F.col("old").cast("double"))).alias("log_ratio"))
    out = prev.join(links, KEY, "left").select(
        *KEY, "previous_snapshot",
        F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
        F.when(F.col("previous_snapshot").isNull(), F.lit(0.0))
        .otherwise(F.coalesce(F.col("log_ratio"), F.lit(0.0))).alias("log_ratio"))
    w = Window.partitionBy("city").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        *KEY, "matched",
        F.exp("log_ratio").alias("link_ratio"),
        (F.lit(100.0) * F.exp(F.sum("log_ratio").over(w))).alias("price_index"),
    )


def review_scale_audit(listings: DataFrame) -> DataFrame:
    """Which scale review scores use in each snapshot: 'hundred', 'five' or null."""
    score = C.parse_rate("review_scores_rating")
    out = listings.groupBy(*KEY).agg(
        F.count(score).alias("scored"),
        F.count_if(score > 5).alias("above_5"),
        F.max(score).alias("max_score"),
    )
    return out.withColumn("scale", F.when(F.col("above_5") > 0, F.lit("hundred"))
                          .when(F.col("scored") > 0, F.lit("five")))
