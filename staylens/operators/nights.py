"""Calendar analytics per listing night: bookings, prices, stays and changes between snapshots.

Most jobs first reduce the calendar to one row per listing, snapshot and
calendar month (``listing_months``). A night is a bit there, and a price
a place in an array, so a month takes little more room than a
single row did. Files list a listing's nights together, so most rows are folded
where they are read; what is shuffled, sorted and held in memory are months.
Nights, or runs of nights in one state, are unfolded again where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylens.functions.cleaning import PRICE_TYPE
from staylens.operators.calendar import calendar_values
from staylens.operators.supply import previous_snapshots

KEY = ["city", "snapshot"]
LISTING = ["city", "snapshot", "listing_id"]
NIGHT = ["city", "snapshot", "listing_id", "date"]


def listing_months(calendar: DataFrame, *kept: str, least: tuple[str, ...] = ()) -> DataFrame:
    """One row per listing, snapshot and month: which nights have rows, and which of them an available one.

    Bit 0 of ``nights`` and ``free`` is the first of the month. ``kept`` and ``least`` name
    columns to keep for each night, as arrays by day: the largest or smallest value of its rows.
    """
    values = calendar_values(calendar).withColumns({"month": F.trunc("date", "month"), "day": F.dayofmonth("date") - 1})
    values = values.withColumn("bit", F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("day")))
    by_day = [pick(F.when(F.col("day") == day, F.col(name))).alias(f"{name}_{day}")
              for pick, names in ((F.max, kept), (F.min, least)) for name in names for day in range(31)]
    months = values.groupBy(*LISTING, "month").agg(
        F.bit_or("bit").alias("nights"), F.bit_or(F.when(F.col("is_available"), F.col("bit")).otherwise(0)).alias("free"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), *by_day)
    return months.select(*LISTING, "month", "nights", "free", "first_date", "last_date",
                         *[F.array(*[f"{name}_{day}" for day in range(31)]).alias(name) for name in (*kept, *least)])


def _taken() -> Column:
    return F.col("nights").bitwiseAND(F.bitwise_not("free"))


def _each_day(months: DataFrame, days: Column) -> DataFrame:
    """A row per set bit of ``days``, with its place ``day`` and ``date``."""
    each = months.withColumn("days", days).withColumn("day", F.explode(F.array(*map(F.lit, range(31)))))
    return each.filter(F.getbit("days", "day") == 1).withColumn("date", F.date_add("month", F.col("day")))


def _run_length(days: Column) -> Column:
    """Length of the unbroken run of set bits of ``days`` that starts at the place ``day``."""
    rest = F.call_function("shiftright", days, F.col("day"))
    return F.bit_count(rest.bitwiseAND(F.bitwise_not(rest + 1)))


def _runs(months: DataFrame, days: Column) -> DataFrame:
    """Unbroken runs among the nights ``days`` of each listing and snapshot: start_date, end_date."""
    masks = months.withColumn("mask", days)
    starts = _each_day(masks, F.col("mask").bitwiseAND(F.bitwise_not(F.shiftleft("mask", 1))))
    runs = starts.select(*LISTING, F.col("date").alias("start_date"), F.date_add("date", _run_length(F.col("mask")) - 1).alias("end_date"))
    # A run that goes on in the next month is one.
    w = Window.partitionBy(*LISTING).orderBy("start_date")
    goes_on = F.datediff("start_date", F.lag("end_date").over(w)) == 1
    numbered = runs.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("new").over(w))
    return numbered.groupBy(*LISTING, "run").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))


def available_prices(calendar: DataFrame) -> DataFrame:
    """Available calendar rows with a parsed price (repeated rows count again)."""
    v = calendar_values(calendar)
    return v.filter(F.col("is_available") & F.col("price").isNotNull())


def weekend_premium(calendar: DataFrame) -> DataFrame:
    """Mean available price of Friday and Saturday nights against other nights."""
    p = available_prices(calendar)
    weekend = F.dayofweek("date").isin(6, 7)
    price = F.col("price").cast("double")
    out = p.groupBy(*KEY).agg(
        F.avg(F.when(weekend, price)).alias("weekend_mean"),
        F.avg(F.when(~weekend, price)).alias("weekday_mean"),
    )
    return out.withColumn("premium_pct",
                          (F.try_divide("weekend_mean", "weekday_mean") - 1) * 100)


def seasonality_index(calendar: DataFrame) -> DataFrame:
    """Mean price and available share of each stay month relative to the whole snapshot."""
    v = calendar_values(calendar)
    price = F.col("price").cast("double")
    monthly = v.groupBy(*KEY, F.trunc("date", "month").alias("stay_month")).agg(
        F.sum(price).alias("p_sum"), F.count(price).alias("p_n"),
        F.count_if("is_available").alias("a_n"), F.count(F.lit(1)).alias("n"))
    base = monthly.groupBy(*KEY).agg(
        F.try_divide(F.sum("p_sum"), F.sum("p_n")).alias("base_price"),
        (F.sum("a_n") / F.sum("n")).alias("base_share"))
    out = monthly.join(base, KEY)
    return out.select(
        *KEY, "stay_month",
        (F.try_divide(F.try_divide("p_sum", "p_n"), "base_price") * 100).alias("price_index"),
        F.when(F.col("base_share") != 0,
               F.col("a_n") / F.col("n") / F.col("base_share") * 100).alias("availability_index"),
    )


def top_priced_listings(calendar: DataFrame, k: int = 10) -> DataFrame:
    """The k listings with the highest median available price per city snapshot.

    ``row_number() <= k`` lets Spark keep only the top k per group inside each
    task before the shuffle, so a large city never sends all its listings to
    one task.
    """
    medians = available_prices(calendar).groupBy(*LISTING).agg(
        F.median(F.col("price").cast("double")).cast(PRICE_TYPE).alias("median_price"))
    w = Window.partitionBy(*KEY).orderBy(F.col("median_price").desc(), F.col("listing_id").asc())
    ranked = medians.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*KEY, F.col("rank").cast("int"), "listing_id", "median_price")


def _booked_ahead(calendar: DataFrame, horizons) -> DataFrame:
    """Per listing and snapshot, the unavailable nights among the first N from its scrape day, for each N of ``horizons``."""
    months = listing_months(calendar).withColumn("scrape_day", F.min("first_date").over(Window.partitionBy(*LISTING)))

    def booked(days: int) -> Column:
        before = F.least(F.greatest(F.datediff("scrape_day", "month") + days, F.lit(0)), F.lit(31))  # the month's nights before the horizon
        return F.sum(F.bit_count(_taken().bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), before) - 1)))

    return months.groupBy(*LISTING).agg(*[booked(days).alias(f"booked_{days}") for days in horizons])


def most_booked_listings(calendar: DataFrame, k: int = 10, days: int = 30) -> DataFrame:
    """The k listings with most booked nights in the first ``days`` after their scrape day."""
    booked = _booked_ahead(calendar, [days])
    w = Window.partitionBy(*KEY).orderBy(F.col(f"booked_{days}").desc(), F.col("listing_id").asc())
    ranked = booked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*KEY, F.col("rank").cast("int"), "listing_id", f"booked_{days}")


def forward_occupancy(calendar: DataFrame, horizons=(30, 60, 90, 365)) -> DataFrame:
    """Unavailable nights in the next N nights from each listing's scrape day."""
    return _booked_ahead(calendar, horizons).select(*LISTING, *[F.col(f"booked_{h}").cast("int") for h in horizons])


def price_percentiles(calendar: DataFrame, fractions=(0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Exact percentiles (linear interpolation) of available prices per city snapshot."""
    p = available_prices(calendar)
    out = p.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile(F.col("price").cast("double"), list(fractions)).alias("q"))
    names = [f"p{int(round(f * 100))}" for f in fractions]
    return out.select(*KEY, "n_prices", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def long_stay_share(calendar: DataFrame, min_nights: int = 30) -> DataFrame:
    """Share of calendared listings whose shortest allowed stay is ``min_nights`` or more."""
    per = calendar.groupBy(*LISTING).agg(F.min("minimum_nights").alias("min_nights"))
    out = per.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("min_nights") >= min_nights).alias("long_stay"))
    return out.withColumn("share", F.col("long_stay") / F.col("listings"))


def inactive_listings(calendar: DataFrame) -> DataFrame:
    """Listings with calendar rows in a snapshot but not a single available one."""
    per = listing_months(calendar).groupBy(*LISTING).agg(
        F.bit_or("free").alias("free"), F.sum(F.bit_count("nights")).alias("days"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    return per.filter("free = 0").select(*LISTING, "days", "first_date", "last_date")


def revenue_estimate(calendar: DataFrame) -> DataFrame:
    """Booked nights and their summed calendar price per listing and stay month."""
    price = F.transform("price", lambda p, day: F.when(F.getbit(_taken(), day) == 1, F.coalesce(p, F.lit(0))))
    unpriced = F.filter(F.transform("price", lambda p, day: p.isNull() & (F.getbit(_taken(), day) == 1)), lambda missing: missing)
    total = F.aggregate(price, F.lit(0).cast("decimal(28,2)"), lambda a, p: (a + F.coalesce(p, F.lit(0))).cast("decimal(28,2)"))
    return listing_months(calendar, "price").select(
        *LISTING, F.col("month").alias("stay_month"), F.bit_count(_taken()).cast("bigint").alias("booked_nights"),
        F.size(unpriced).cast("bigint").alias("unpriced_nights"), total.alias("revenue"))


def booking_pickup(calendar: DataFrame) -> DataFrame:
    """Nights of each stay date newly booked between consecutive snapshots of a city."""
    v = calendar_values(calendar)
    per_date = v.groupBy(*KEY, "date").agg(
        F.count_distinct(F.when(~F.col("is_available"), F.col("listing_id"))).alias("booked"))
    return _after_previous(per_date, v, Window.partitionBy("city", "date"), {"booked_before": "booked"}).select(
        "city", "snapshot", "previous_snapshot", "date", "booked_before",
        F.col("booked").alias("booked_now"), (F.col("booked") - F.col("booked_before")).alias("pickup"))


def lead_time_curve(calendar: DataFrame) -> DataFrame:
    """Share of nights already booked by days between scrape day and stay date, per city."""
    v = calendar_values(calendar).repartition(*LISTING)
    lead = F.datediff("date", F.min("date").over(Window.partitionBy(*LISTING))).cast("int")
    rows = v.select("city", lead.alias("lead_days"), "is_available")
    out = rows.groupBy("city", "lead_days").agg(
        F.count(F.lit(1)).alias("nights"), F.count_if(~F.col("is_available")).alias("booked"))
    return out.withColumn("booked_share", F.col("booked") / F.col("nights"))


def inferred_stays(calendar: DataFrame) -> DataFrame:
    """Maximal runs of consecutive unavailable nights per listing and snapshot."""
    return _runs(listing_months(calendar), _taken()).select(
        *LISTING, "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("nights"))


def unbookable_gaps(calendar: DataFrame) -> DataFrame:
    """Runs of free nights between two taken ones that are shorter than the stay their first night asks for.

    A date without rows is neither free nor taken, so a run beside one is no
    gap. ``lost_value`` adds up the nights' prices; nights without one add 0.
    """
    months = listing_months(calendar, "price", least=("minimum_nights",)).withColumns(
        {"taken": _taken(), "last": F.dayofmonth(F.last_day("month")) - 1})
    # Runs within a month, and taken nights at its ends: they bound runs of the months beside it.
    starts = F.col("free").bitwiseAND(F.bitwise_not(F.shiftleft("free", 1)))
    ends = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("last")).bitwiseOR(F.lit(1))
    runs = _each_day(months, starts.bitwiseOR(F.col("taken").bitwiseAND(ends))).withColumn("is_free", F.getbit("free", "day") == 1)
    runs = runs.withColumn("nights", F.when(F.col("is_free"), _run_length(F.col("free"))).otherwise(1))
    opens, closes = F.col("day") == 0, F.col("day") + F.col("nights") > F.col("last")
    lost = F.aggregate(F.slice("price", F.col("day") + 1, F.col("nights")), F.lit(0).cast("decimal(28,2)"),
                       lambda total, price: (total + F.coalesce(price, F.lit(0))).cast("decimal(28,2)"))
    runs = runs.select(
        *LISTING, F.col("date").alias("start_date"), F.date_add("date", F.col("nights") - 1).alias("end_date"), "is_free",
        F.get("minimum_nights", "day").alias("minimum_nights"), lost.alias("lost_value"), opens.alias("opens"), closes.alias("closes"),
        (F.getbit(F.shiftleft("taken", 1), "day") == 1).alias("taken_before"), (F.getbit("taken", F.col("day") + F.col("nights")) == 1).alias("taken_after"))
    short = F.datediff("end_date", "start_date") + 1 < F.col("minimum_nights")
    runs = runs.filter(~F.col("is_free") | ((F.col("opens") | F.col("taken_before")) & (F.col("closes") | F.col("taken_after"))
                                            & (F.col("opens") | F.col("closes") | short)))

    w = Window.partitionBy(*LISTING).orderBy("start_date")
    before, after = F.lag(F.struct("end_date", "is_free")).over(w), F.lead(F.struct("start_date", "is_free")).over(w)
    runs = runs.withColumns({"before": before, "after": after})
    follows, leads = F.datediff("start_date", "before.end_date") == 1, F.datediff("after.start_date", "end_date") == 1
    runs = runs.withColumns({
        "new": F.when(F.col("is_free") & follows & F.col("before.is_free"), 0).otherwise(1),
        "taken_before": F.col("taken_before") | (follows & ~F.col("before.is_free")),
        "taken_after": F.col("taken_after") | (leads & ~F.col("after.is_free"))})
    gaps = runs.withColumn("run", F.sum("new").over(w)).filter("is_free").groupBy(*LISTING, "run").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.min_by("minimum_nights", "start_date").alias("minimum_nights"), F.sum("lost_value").cast("decimal(28,2)").alias("lost_value"),
        F.min_by("taken_before", "start_date").alias("taken_before"), F.max_by("taken_after", "start_date").alias("taken_after"))
    return gaps.filter(F.col("taken_before") & F.col("taken_after") & short).select(
        *LISTING, "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("nights"), "minimum_nights", "lost_value")


def price_response(calendar: DataFrame) -> DataFrame:
    """Share of free nights booked by the next snapshot, by price as a percentage of the listing's usual one.

    The usual price is the median over the listing's free nights in a snapshot.
    Percentages are rounded down to tens, in whole cents, so 110% is exactly 110.
    """
    asked = F.transform("price", lambda p, day: F.when(F.getbit("free", day) == 1, p))
    months = listing_months(calendar.filter(F.col("listing_id").isNotNull()), "price").withColumn("asked", asked)
    whole = months.groupBy(*LISTING).agg(F.collect_list(F.struct("month", "nights", "free", "asked")).alias("months"))
    whole = whole.withColumn("prices", F.array_sort(F.filter(F.flatten("months.asked"), lambda p: p.isNotNull())))
    n = F.size("prices")
    # The middle two make twice the median, in whole cents.
    doubled = ((F.get("prices", F.floor((n - 1) / 2).cast("int")) + F.get("prices", F.floor(n / 2).cast("int"))) * 100).cast("decimal(20,0)")
    rows = whole.select(*LISTING, doubled.alias("doubled"), F.inline("months"))
    pairs = _after_previous(rows, calendar_values(calendar), Window.partitionBy("city", "listing_id", "month"),
                            {"asked_before": "asked", "doubled_before": "doubled"}).filter("doubled_before > 0")
    band = F.floor(F.get("asked_before", F.col("day")) * 2000 / F.col("doubled_before")).cast("int") * 10
    nights = _each_day(pairs, F.col("nights")).withColumn("price_band", band).filter(F.col("price_band").isNotNull())
    out = nights.groupBy("city", "price_band").agg(
        F.count(F.lit(1)).alias("nights"), F.count_if(F.getbit("free", "day") == 0).alias("booked"))
    return out.withColumn("booked_share", F.col("booked") / F.col("nights"))


def _after_previous(rows: DataFrame, calendar: DataFrame, group: WindowSpec, before: dict[str, str]) -> DataFrame:
    """Rows whose group also has a row in the city's previous snapshot, with values of that row.

    ``group`` holds at most one row per snapshot; ``before`` maps new columns
    to those they are taken from. Each row looks back once, so the rows are not
    joined with themselves.
    """
    w = group.orderBy("snapshot")
    seen = rows.withColumns({"seen_before": F.lag("snapshot").over(w)} | {
        name: F.lag(source).over(w) for name, source in before.items()})
    previous = previous_snapshots(calendar).filter(F.col("previous_snapshot").isNotNull())
    return seen.join(previous, KEY).filter(F.col("seen_before") == F.col("previous_snapshot"))


def _consecutive_months(calendar: DataFrame, *kept: str) -> DataFrame:
    """Listing months present in a snapshot and in the city's previous snapshot, side by side."""
    months = listing_months(calendar.filter(F.col("listing_id").isNotNull()), *kept)
    return _after_previous(months, calendar_values(calendar), Window.partitionBy("city", "listing_id", "month"),
                           {f"{name}_before": name for name in ("nights", "free", *kept)})


def availability_flips(calendar: DataFrame) -> DataFrame:
    """Listing nights whose availability changed between consecutive snapshots."""
    in_both = F.col("nights").bitwiseAND(F.col("nights_before"))
    flipped = _each_day(_consecutive_months(calendar), in_both.bitwiseAND(F.col("free").bitwiseXOR(F.col("free_before"))))
    return flipped.select(
        "city", "snapshot", "previous_snapshot", "listing_id", "date",
        F.when(F.getbit("free_before", "day") == 1, F.lit("booked")).otherwise(F.lit("released")).alias("change"))


def price_changes(calendar: DataFrame) -> DataFrame:
    """Nightly price changes of each listing night between consecutive snapshots."""
    nights = _each_day(_consecutive_months(calendar, "price"), F.col("nights").bitwiseAND(F.col("nights_before")))
    pairs = nights.withColumns({"price": F.get("price", "day"), "old_price": F.get("price_before", "day")}).filter("price != old_price")
    change = (F.col("price") - F.col("old_price")).cast(PRICE_TYPE)
    return pairs.select(
        "city", "snapshot", "previous_snapshot", "listing_id", "date",
        F.col("old_price"), F.col("price").alias("new_price"), change.alias("change"),
        F.when(F.col("old_price") != 0,
               change.cast("double") / F.col("old_price").cast("double") * 100).alias("change_pct"))


def availability_anomalies(calendar: DataFrame, cutoff: float = 3.5) -> DataFrame:
    """Stay dates whose available share is far from the snapshot's median (robust z-score)."""
    v = calendar_values(calendar)
    share = v.groupBy(*KEY, "date").agg(
        (F.count_if("is_available") / F.count(F.lit(1))).alias("share"))
    med = share.groupBy(*KEY).agg(F.median("share").alias("median_share"))
    dev = share.join(med, KEY).withColumn("dev", F.abs(F.col("share") - F.col("median_share")))
    mad = dev.groupBy(*KEY).agg(F.median("dev").alias("mad"))
    out = dev.join(mad, KEY).filter(F.col("mad") > 0).withColumn(
        "score", (F.col("share") - F.col("median_share")) / (F.lit(1.4826) * F.col("mad")))
    return out.filter(F.abs("score") > cutoff).select(*KEY, "date", "share", "median_share", "score")
