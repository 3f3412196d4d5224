"""Merging arrived rows into stored tables that are partitioned by city.

Parquet has no merge of its own, so the partitions of the cities that
received rows are rebuilt from what they hold and what arrived. The result is
first written whole beside the store and only then put in place. A run
stopped while partitions are being replaced is finished by the next one, so
no stored row depends on luck.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.operators.supply import merged_current, merged_history
from staylens.session import path_exists
from staylens.sinks.writers import write_partitions


def _put_in_place(spark: SparkSession, pending: str, store_path: str, schema: StructType) -> None:
    """Copy a completely written result into the store, then empty it."""
    if not path_exists(spark, os.path.join(pending, "_SUCCESS")):
        return
    rows = spark.read.schema(schema).parquet(pending)
    if not rows.isEmpty():
        write_partitions(rows, store_path, ["city"])
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(pending)


def _merge(arrived: DataFrame, store_path: str, merged: Callable[..., DataFrame]) -> None:
    spark, schema = arrived.sparkSession, merged(arrived).schema
    pending = store_path.rstrip("/") + "-pending"
    _put_in_place(spark, pending, store_path, schema)
    stored = None
    if path_exists(spark, store_path):
        cities = [r["city"] for r in arrived.select("city").distinct().collect()]
        touched = F.coalesce(F.col("city").isin([c for c in cities if c is not None]), F.lit(None in cities))
        stored = spark.read.schema(schema).parquet(store_path).filter(touched)
    merged(arrived, stored).write.mode("overwrite").parquet(pending)
    _put_in_place(spark, pending, store_path, schema)


def merge_listing_history(arrived: DataFrame, store_path: str) -> None:
    """Merge listings rows into the stored version history: open versions close, new ones are added."""
    _merge(arrived, store_path, merged_history)


def merge_current_listings(arrived: DataFrame, store_path: str) -> None:
    """Upsert listings rows into the stored current listings, keyed by city and id."""
    _merge(arrived, store_path, merged_current)
