"""Approximate and sampled summaries: sketches instead of exact distinct counts and sorts.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) are mergeable aggregates: each task builds a small
sketch of its rows and only the sketches are shuffled, so a hot city costs no
more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.calendar import calendar_values

KEY = ["city", "snapshot"]


def approx_distinct_listings(calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listing ids per city and snapshot year (relative std. error ``rsd``)."""
    return calendar.groupBy("city", F.year("snapshot").alias("year")).agg(
        F.approx_count_distinct("listing_id", rsd).alias("listings"))


def approx_price_quantiles(calendar: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of available prices; the rank error is at most n/accuracy."""
    v = calendar_values(calendar).filter(F.col("is_available") & F.col("price").isNotNull())
    out = v.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy).alias("q"))
    return out.select(*KEY, "n_prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def host_listing_snapshots(listings: DataFrame) -> DataFrame:
    """Per host: the number of distinct (city, snapshot, id) it appears with."""
    triples = listings.filter(F.col("host_id").isNotNull()).select("host_id", *KEY, "id").distinct()
    return triples.groupBy("host_id").agg(F.count(F.lit(1)).alias("est_listing_snapshots"))


def host_heavy_hitters(listings: DataFrame, support: float = 0.00075) -> DataFrame:
    """Hosts whose share of all distinct (city, snapshot, id) triples is at least ``support``.

    The per-host counts are exact, map-side combined group-bys; only the
    total number of triples (one number) comes back to the driver to set the
    cut. Exact counts meet any error bound a streaming heavy-hitter sketch
    would give, at the cost of one shuffle of distinct triples.
    """
    total = listings.select(*KEY, "id").distinct().count()
    counts = host_listing_snapshots(listings)
    return counts.filter(F.col("est_listing_snapshots") >= F.lit(support * total))


def sampled_calendar(calendar: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row of stored calendar files, kept independently with probability ``fraction``.

    A hash of the seed, the file's name and the row's number in it decides, so
    the same files and seed give the same sample however the scan is split.
    """
    cols = ["listing_id", "city", "snapshot", "date", "available", "price", "loaded_at"]
    place = F.xxhash64(F.lit(seed), "city", "snapshot", "_metadata.file_name", "_metadata.row_index")
    return calendar.filter(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000)).select(*cols)
