"""Models over listings: market segments (k-means) and a listed-price model.

Both are Spark ML pipelines: features are built with DataFrame expressions,
fitting runs as distributed passes over the rows, and scoring is a
projection, so they grow with the tables like every other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import cleaning as C
from staylens.operators.nights import listing_months
from staylens.session import checkpoint_root

KEY = ["city", "snapshot"]


def listing_features(listings: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """One row per city, snapshot and listing id with numeric features and room type.

    Repeated rows of an id are averaged; the booked share is the share of the
    id's calendar nights of that snapshot with no available row (0 without a
    calendar).
    """
    per_id = listings.filter(F.col("id").isNotNull()).groupBy(*KEY, "id").agg(
        F.avg(C.parse_price("price").cast("double")).alias("price"),
        F.avg("accommodates").alias("accommodates"),
        F.avg("bedrooms").alias("bedrooms"),
        F.avg("minimum_nights").alias("minimum_nights"),
        F.avg("number_of_reviews").alias("number_of_reviews"),
        F.avg(C.parse_rate("review_scores_rating")).alias("review_score"),
        F.max(C.tri_flag("host_is_superhost").cast("double")).alias("superhost"),
        F.max("room_type").alias("room_type"),
    )
    if calendar is not None:
        booked = listing_months(calendar).groupBy(*KEY, F.col("listing_id").alias("id")).agg(
            (F.sum(F.bit_count("nights") - F.bit_count("free")) / F.sum(F.bit_count("nights"))).alias("booked_share"))
        per_id = per_id.join(booked, KEY + ["id"], "left")
    else:
        per_id = per_id.withColumn("booked_share", F.lit(None).cast("double"))
    return per_id.withColumn("room_type", F.coalesce("room_type", F.lit("unknown")))


SEGMENT_NUMERIC = ["log_price", "accommodates", "booked_share"]


def listing_segments(listings: DataFrame, calendar: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign every priced listing snapshot to one of ``k`` market segments.

    Features: log price, capacity, booked share (standardised) and room type
    (one-hot). Returns city, snapshot, id, segment and the features used.
    They are computed once and kept in the checkpoint folder, since fitting
    passes over them again and again.
    """
    checkpoint_root(listings.sparkSession)
    feats = (listing_features(listings, calendar)
             .filter(F.col("price").isNotNull() & (F.col("price") > 0))
             .withColumns({
                 "log_price": F.log1p("price"),
                 "accommodates": F.coalesce("accommodates", F.lit(0.0)).cast("double"),
                 "booked_share": F.coalesce("booked_share", F.lit(0.0)),
             }).checkpoint())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="room_type", outputCol="room_idx", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["room_idx"], outputCols=["room_vec"]),
        VectorAssembler(inputCols=SEGMENT_NUMERIC, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["scaled", "room_vec"], outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=40),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        *KEY, "id", F.col("segment").cast("int"), "price", "accommodates", "booked_share", "room_type")


PRICE_NUMERIC = ["accommodates", "bedrooms", "minimum_nights", "number_of_reviews", "review_score",
                 "superhost"]


def price_model(listings: DataFrame, markets: DataFrame, cutoff: str = "2023-01-01",
                seed: int = 11) -> DataFrame:
    """Predict each listing's nightly price from its attributes.

    Trained on snapshots before ``cutoff`` and scored on the snapshots from it
    on: a gradient-boosted tree model of log price on capacity, bedrooms,
    minimum nights, reviews, review score, superhost flag, room type and
    country. Returns the scored rows with price, predicted_price and
    abs_error.
    """
    feats = listing_features(listings).join(
        markets.select("city", F.coalesce("country", F.lit("unknown")).alias("country")), "city", "left")
    feats = feats.filter(F.col("price").isNotNull() & (F.col("price") > 0)).withColumns({
        **{c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in PRICE_NUMERIC},
        "country": F.coalesce("country", F.lit("unknown")),
        "label": F.log(F.col("price")),
    })
    cut = F.lit(cutoff).cast("date")
    categories = feats.agg(F.greatest(F.count_distinct("room_type"), F.count_distinct("country"))).first()[0] + 1
    train, test = feats.filter(F.col("snapshot") < cut), feats.filter(F.col("snapshot") >= cut)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["room_type", "country"], outputCols=["room_idx", "country_idx"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=PRICE_NUMERIC + ["room_idx", "country_idx"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=seed,
                     maxBins=max(64, categories + 1)),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("predicted_price", F.exp("prediction"))
    return scored.select(
        *KEY, "id", "room_type", "country", "price", "predicted_price",
        F.abs(F.col("predicted_price") - F.col("price")).alias("abs_error"))
