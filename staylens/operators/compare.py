"""Headline figures of every city snapshot side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.calendar import calendar_values
from staylens.operators.listings import clean_listings

KEY = ["city", "snapshot"]


def city_market_compare(calendar: DataFrame, listings: DataFrame, markets: DataFrame,
                        rate_min: float = 0.85, score_min: float = 0.85) -> DataFrame:
    """Per calendar city snapshot: listings, available share, median price and qualified share."""
    v = calendar_values(calendar)
    cal = v.groupBy(*KEY).agg(
        (F.count_if("is_available") / F.count(F.lit(1))).alias("available_share"),
        F.median(F.when(F.col("is_available"), F.col("price").cast("double"))).alias("median_price"))
    snaps = calendar.select(*KEY).distinct()
    lst = clean_listings(listings)
    qualified = (F.col("response_rate") >= rate_min) & (F.col("review_score") >= score_min)
    per_id = lst.groupBy(*KEY, "id").agg(F.max(F.coalesce(qualified, F.lit(False))).alias("q"))
    passed = per_id.groupBy(*KEY).agg(F.count_if("q").alias("qualified"))
    counts = (listings.groupBy(*KEY).agg(F.count_distinct("id").alias("listings")).join(passed, KEY, "left")
              .withColumn("qualified", F.coalesce("qualified", F.lit(0))))
    names = markets.select("city", "display_name", "currency")
    out = snaps.join(cal, KEY, "left").join(counts, KEY, "left").join(names, "city", "left")
    return out.select(
        *KEY, "display_name", "currency",
        F.coalesce(F.col("listings"), F.lit(0)).alias("listings"), "available_share", "median_price",
        (F.col("qualified") / F.col("listings")).alias("qualified_share"),
    )
