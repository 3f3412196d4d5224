"""Forecast final booked nights per city and stay month from booking pickup curves.

The vintage table says how many nights of a stay month were booked as seen
from each snapshot month; lead is the number of months from the snapshot
month to the stay month. A snapshot scraped mid-month sees only the rest of
its own month, so lead 0 is a partial view and is left out; a stay month's
final count is its view from the month before (lead ``final_lead``, 1). For
each city and lead L, the pickup factor is the ratio of final to lead-L
bookings over the stay months that have both (a chain-ladder development
factor). A stay month not yet final is forecast from its most recent view:
booked at lead L times the factor for L. All of it is small group-bys and
joins over the vintage table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.cleaning import months_apart


def _with_lead(long: DataFrame, final_lead: int) -> DataFrame:
    return (long.withColumn("lead", months_apart("stay_month", "vintage"))
            .filter(F.col("lead") >= final_lead))


def pickup_factors(long: DataFrame, final_lead: int = 1) -> DataFrame:
    """city, lead, factor (final / booked at that lead) and the number of stay months behind it."""
    obs = _with_lead(long, final_lead)
    final = obs.filter(F.col("lead") == final_lead).select("city", "stay_month",
                                                             F.col("booked").alias("final"))
    pairs = obs.filter(F.col("lead") > final_lead).join(final, ["city", "stay_month"])
    return pairs.groupBy("city", "lead").agg(
        F.try_divide(F.sum("final").cast("double"), F.sum("booked").cast("double")).alias("factor"),
        F.count(F.lit(1)).alias("months"))


def occupancy_forecast(long: DataFrame, final_lead: int = 1) -> DataFrame:
    """Per city and stay month: the latest view, its lead, the factor used and the forecast.

    ``final_booked`` is set where the stay month has its final view; there the
    forecast equals it.
    """
    obs = _with_lead(long, final_lead)
    latest = obs.groupBy("city", "stay_month").agg(
        F.min(F.struct("lead", "vintage", "booked")).alias("v"))
    latest = latest.select("city", "stay_month", F.col("v.lead").alias("lead_months"),
                           F.col("v.vintage").alias("latest_vintage"),
                           F.col("v.booked").alias("booked_seen"))
    factors = pickup_factors(long, final_lead).select("city", F.col("lead").alias("lead_months"), "factor")
    out = latest.join(factors, ["city", "lead_months"], "left")
    factor = F.when(F.col("lead_months") == final_lead, F.lit(1.0)).otherwise(F.col("factor"))
    return out.select(
        "city", "stay_month", "latest_vintage", "lead_months", "booked_seen", factor.alias("factor"),
        (F.col("booked_seen") * factor).alias("forecast_booked"),
        F.when(F.col("lead_months") == final_lead, F.col("booked_seen")).alias("final_booked"))


def backtest(long: DataFrame, final_lead: int = 1) -> DataFrame:
    """For stay months with a final count: forecast from every earlier lead against the final.

    Each factor comes only from stay months whose final count was known when
    the forecast would have been made. Views without such a month are left out.
    """
    obs = _with_lead(long, final_lead)
    final = obs.filter(F.col("lead") == final_lead).select("city", "stay_month",
                                                             F.col("booked").alias("final"))
    early = obs.filter(F.col("lead") > final_lead).join(final, ["city", "stay_month"])
    month = months_apart("stay_month", F.lit("1900-01-01").cast("date"))
    asked = early.select("city", "lead", "stay_month", "booked", "final", (month - F.col("lead")).alias("at"))
    known = early.select("city", "lead", F.col("booked").alias("past_booked"), F.col("final").alias("past_final"),
                         (month - final_lead).alias("at"))
    past = Window.partitionBy("city", "lead").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    factor = F.try_divide(F.sum("past_final").over(past).cast("double"), F.sum("past_booked").over(past).cast("double"))
    return (asked.unionByName(known, allowMissingColumns=True).withColumn("factor", factor)
            .filter(F.col("stay_month").isNotNull() & F.col("factor").isNotNull())
            .select("city", "stay_month", "lead", "booked", "final", (F.col("booked") * F.col("factor")).alias("forecast")))
