"""Listings snapshots: typing, quarantine and the quality filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import cleaning as C

KEY = ["city", "snapshot"]

CLEAN_LISTING_COLUMNS = [
    "city", "snapshot", "id", "host_id", "response_rate", "review_score", "price",
    "is_superhost", "accommodates", "room_type", "neighbourhood", "loaded_at",
]


def _typed(listings: DataFrame) -> DataFrame:
    return listings.withColumns({
        "response_rate": C.parse_rate("host_response_rate"),
        "review_score": C.parse_rate("review_scores_rating"),
        "price_value": C.parse_price("price"),
        "is_superhost": C.tri_flag("host_is_superhost"),
    })


def _reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", F.concat_ws(
        ",",
        F.when(C.rate_unparseable("host_response_rate"), F.lit("host_response_rate")),
        F.when(C.rate_unparseable("review_scores_rating"), F.lit("review_scores_rating")),
        F.when(C.price_unparseable("price"), F.lit("price")),
    ))


def clean_listings(listings: DataFrame) -> DataFrame:
    """One typed row per input row, repeats kept: rates and scores as doubles, price as decimal.

    Rows whose rate, score or price text does not parse are left out here and
    returned by :func:`listings_quarantine`.
    """
    typed = _reason(_typed(listings)).filter(F.col("reason") == "")
    return typed.select(*[
        F.col("price_value").alias("price") if c == "price" else F.col(c)
        for c in CLEAN_LISTING_COLUMNS
    ])


def listings_quarantine(listings: DataFrame) -> DataFrame:
    """Raw listings rows with unparseable rate, score or price, plus the failing fields."""
    return _reason(listings).filter(F.col("reason") != "")


def qualified_listings(listings: DataFrame, rate_min: float = 0.85,
                       score_min: float = 0.85) -> DataFrame:
    """Listings rows, repeats kept, whose response rate and review score both reach their thresholds.

    Missing or unparseable values fail. Numbers without '%' are compared
    unscaled, so a 0-100 score of 20 passes a 0.85 threshold.
    """
    typed = listings.select(
        "city", "snapshot", "id",
        C.parse_rate("host_response_rate").alias("response_rate"),
        C.parse_rate("review_scores_rating").alias("review_score"),
        "accommodates",
    )
    return typed.filter((F.col("response_rate") >= F.lit(rate_min))
                        & (F.col("review_score") >= F.lit(score_min)))
