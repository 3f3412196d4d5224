"""Read the stored Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "markets", "listing_snapshots", "calendar_days", "index_pages",
    "manifest_docs", "archive_links", "local_files", "fetch_attempts", "listing_details",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root``; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "calendar_days")


def listing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_snapshots")
