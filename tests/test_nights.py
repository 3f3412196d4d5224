"""Calendar jobs fold a listing's nights into months before they shuffle, sort or keep them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.operators import models, nights
from staylens.operators.calendar import clean_calendar

CALENDAR = "city string, snapshot date, listing_id long, date string, available string, price string, minimum_nights int, maximum_nights int, loaded_at timestamp"


def calendar(spark, first, states, snapshot=dt.date(2023, 1, 1), price="$50.00"):
    """One listing's nights from ``first`` on, each of them delivered twice."""
    days = [(str(first + dt.timedelta(i)), state) for i, state in enumerate(states)]
    return spark.createDataFrame([("a", snapshot, 1, day, state, price, 1, 9, None) for day, state in days * 2], CALENDAR)


def test_segment_features_are_computed_once(spark, capsys):
    listings = spark.createDataFrame(
        [("a", dt.date(2023, 1, 1), i, "Private room", 1 + i % 4, 1.0, f"${20 + i}.00", 1, 0, None, "f") for i in range(12)],
        "city string, snapshot date, id long, room_type string, accommodates int, bedrooms double, price string, minimum_nights int, "
        "number_of_reviews int, review_scores_rating string, host_is_superhost string")
    found = models.listing_segments(listings, calendar(spark, dt.date(2023, 1, 30), "tfft"), k=2)
    assert {row["id"]: row["booked_share"] for row in found.collect()} == {i: 0.5 if i == 1 else 0.0 for i in range(12)}
    capsys.readouterr()
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out


@pytest.mark.parametrize("job", [
    nights.price_response, nights.inactive_listings, nights.forward_occupancy, nights.most_booked_listings,
    nights.availability_flips, nights.inferred_stays, nights.revenue_estimate, nights.price_changes,
    nights.unbookable_gaps])
def test_nights_are_folded_before_the_shuffle(spark, capsys, job):
    job(calendar(spark, dt.date(2023, 1, 30), "tfft")).explain()
    plan = capsys.readouterr().out
    assert "trunc" in plan and "REPARTITION_BY_COL" not in plan


def test_a_stay_goes_on_into_the_next_month(spark):
    stays = nights.inferred_stays(calendar(spark, dt.date(2023, 1, 30), "ffftf"))
    found = sorted((row["start_date"], row["end_date"], row["nights"]) for row in stays.collect())
    assert found == [(dt.date(2023, 1, 30), dt.date(2023, 2, 1), 3), (dt.date(2023, 2, 3), dt.date(2023, 2, 3), 1)]


def test_a_gap_goes_on_into_the_next_month(spark):
    nightly = calendar(spark, dt.date(2023, 1, 29), "fttttf").withColumn("minimum_nights", F.lit(5))
    found = [tuple(row)[3:] for row in nights.unbookable_gaps(nightly).collect()]
    assert found == [(dt.date(2023, 1, 30), dt.date(2023, 2, 2), 4, 5, 200)]
    assert nights.unbookable_gaps(nightly.filter("date <> '2023-02-03'")).isEmpty()


RAW_CALENDAR = ("listing_id long, city string, snapshot date, date string, available string, price string, adjusted_price string, "
            "minimum_nights int, maximum_nights int, loaded_at timestamp")


def raw_calendar(spark, nights):
    """Made-up calendar rows of one file, from (listing, date, price, day of arrival)."""
    return spark.createDataFrame([(i, "x", dt.date(2021, 1, 1), date, "t", price, None, 1, 9, dt.datetime(2021, 2, arrived))
                                  for i, date, price, arrived in nights], RAW_CALENDAR)


def test_clean_calendar_drops_unparseable_rows_without_writing_out_reasons(spark):
    calendar = raw_calendar(spark, [(1, "2021-01-01", price, 1) for price in ("$$1,005.00", " $ 7 ", "8", "", "-$5", "$1e2", "$9,", None)])
    clean = clean_calendar(calendar)
    assert sorted(str(row["price"]) for row in clean.collect()) == ["1005.00", "7.00", "8.00", "9.00", "None", "None"]
    assert "concat_ws" not in clean._jdf.queryExecution().toString()
