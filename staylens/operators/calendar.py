"""Calendar snapshots: typing, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import cleaning as C

KEY = ["city", "snapshot"]

CLEAN_CALENDAR_COLUMNS = [
    "city", "snapshot", "listing_id", "date", "is_available", "price", "adjusted_price",
    "minimum_nights", "maximum_nights", "loaded_at",
]


def _with_reason(calendar: DataFrame) -> DataFrame:
    return calendar.withColumn("reason", F.concat_ws(
        ",",
        F.when(C.price_unparseable("price"), F.lit("price")),
        F.when(C.price_unparseable("adjusted_price"), F.lit("adjusted_price")),
        F.when(C.date_unparseable("date"), F.lit("date")),
    ))


def clean_calendar(calendar: DataFrame, strict: bool = False) -> DataFrame:
    """Typed calendar rows, repeats kept; rows with an unparseable price, adjusted price or date are left out.

    With ``strict`` the job raises on the first unparseable value instead of
    setting the row aside.
    """
    if strict:
        checked = calendar.withColumns({
            "price": C.price_or_raise("price", "price", True),
            "adjusted_price": C.price_or_raise("adjusted_price", "adjusted_price", True),
            "date": F.when(C.date_unparseable("date"),
                           F.raise_error(F.concat(F.lit("unparseable date: "), F.col("date"))))
                     .otherwise(C.parse_iso_date("date")),
        })
        return checked.withColumn("is_available", C.is_available("available")).select(
            *CLEAN_CALENDAR_COLUMNS)
    # Plain conditions keep the generated code small enough for the JVM to compile; building the reason here does not.
    good = calendar.filter(~C.price_unparseable("price")).filter(~C.price_unparseable("adjusted_price")).filter(~C.date_unparseable("date"))
    return good.withColumns({
        "date": C.parse_iso_date("date"),
        "is_available": C.is_available("available"),
        "price": C.parse_price("price"),
        "adjusted_price": C.parse_price("adjusted_price"),
    }).select(*CLEAN_CALENDAR_COLUMNS)


def calendar_quarantine(calendar: DataFrame) -> DataFrame:
    """Raw calendar rows with an unparseable price, adjusted price or date, with the reason."""
    return _with_reason(calendar).filter(F.col("reason") != "")


def calendar_values(calendar: DataFrame) -> DataFrame:
    """Calendar values for analysis: unparseable prices become null, rows without a date are dropped.

    This is the lenient reading used by the calendar analytics: availability
    is exactly 't', price is parsed with failures as null.
    """
    return calendar.select(
        "city", "snapshot", "listing_id",
        C.parse_iso_date("date").alias("date"),
        C.is_available("available").alias("is_available"),
        C.parse_price("price").alias("price"),
        "minimum_nights", "maximum_nights", "loaded_at",
    ).filter(F.col("date").isNotNull())
