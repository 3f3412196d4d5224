"""Approximate, sampled and model-based jobs over the stored tables.

Their results are bounded rather than fixed, so they carry no reference
query; their tests compare them with exact counts, a brute-force
assignment or a held-out baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import approx as A
from staylens.operators import models as M
from staylens.sources.tables import calendar_days, listing_snapshots, read_table


def approx_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listings per city and year."""
    return A.approx_distinct_listings(calendar_days(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of available prices per city snapshot."""
    return A.approx_price_quantiles(calendar_days(spark, tables_dir))


def approx_host_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with the most listing snapshots overall."""
    return A.host_heavy_hitters(listing_snapshots(spark, tables_dir))


def sampled_calendar_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                           seed: int = 17) -> DataFrame:
    """Reproducible one-percent sample of calendar rows for manual audit."""
    return A.sampled_calendar(calendar_days(spark, tables_dir), fraction, seed)


def listing_segments(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Market segments of listing snapshots by price, capacity, room type and booking level."""
    return M.listing_segments(listing_snapshots(spark, tables_dir), calendar_days(spark, tables_dir),
                              k, seed)


def price_model(spark: SparkSession, tables_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Listed-price predictions for snapshots from the cut-off on, by a model of earlier snapshots."""
    return M.price_model(listing_snapshots(spark, tables_dir), read_table(spark, tables_dir, "markets"),
                         cutoff)
