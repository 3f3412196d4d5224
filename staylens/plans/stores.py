"""Jobs that keep typed copies of the calendar and listings tables, one partition per city and snapshot."""

from __future__ import annotations

from pyspark.sql import SparkSession

from staylens.operators import calendar as C
from staylens.operators import listings as L
from staylens.operators.quality import calendar_latest_delivery
from staylens.sinks.writers import KEY, write_partitions, write_typed
from staylens.sources.tables import calendar_days, listing_snapshots


def store_clean_calendar(spark: SparkSession, tables_dir: str, path: str, quarantine_path: str,
                         strict: bool = False) -> None:
    """Typed calendar, and apart from it the rows that do not parse; ``strict`` raises on the first of those."""
    rows = calendar_days(spark, tables_dir)
    write_typed(C.clean_calendar(rows, strict), path, C.calendar_quarantine(rows), quarantine_path, rows.select(*KEY))


def store_clean_listings(spark: SparkSession, tables_dir: str, path: str, quarantine_path: str) -> None:
    """Typed listings, and apart from them the rows whose rate, score or price does not parse."""
    rows = listing_snapshots(spark, tables_dir)
    write_typed(L.clean_listings(rows), path, L.listings_quarantine(rows), quarantine_path, rows.select(*KEY))


def store_latest_delivery(spark: SparkSession, tables_dir: str, path: str) -> None:
    """The calendar as last delivered, without exact repeats."""
    write_partitions(calendar_latest_delivery(calendar_days(spark, tables_dir)), path, KEY)
