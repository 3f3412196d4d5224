"""Hand-worked examples of the daily summary, same-day history, vintages and column rules.

All rows are small and made up for the tests; the expected values were
worked out by hand from the rules each job documents.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from staylens.functions import cleaning as C
from staylens.operators.forecast import backtest

LISTING_SCHEMA = ("id long, city string, snapshot date, host_response_rate string, "
                  "review_scores_rating string, accommodates int")
CALENDAR_SCHEMA = "listing_id long, city string, snapshot date, date string, available string, price string"

JAN, MAR = dt.date(2021, 1, 1), dt.date(2021, 3, 1)

LISTING_ROWS = [  # id, accommodates, rate, score: 1 and 2 qualify, 3 and 4 do not, 5 is absent
    (1, 2, "100%", "95"), (2, 4, "85%", "80"), (3, 6, "84%", "99"), (4, 3, "N/A", "90"),
]

JAN_CALENDAR = [
    (1, "2021-01-30", "f", "$100.00"), (2, "2021-01-30", "f", "$200.00"),
    (1, "2021-01-31", "t", "$100.00"), (2, "2021-01-31", "t", "$300.00"),
    (3, "2021-01-31", "t", "$500.00"), (4, "2021-01-31", "f", "$900.00"),
    (1, "2021-02-01", "t", "$50.00"), (5, "2021-02-01", "t", "$1,250.00"),
    (2, "2021-02-01", None, "$70.00"),
    (1, "2021-02-02", "t", None), (2, "2021-02-02", "f", "$80.00"),
]
MAR_CALENDAR = [
    (1, "2021-03-01", "t", "$100.00"), (2, "2021-03-01", "f", "$100.00"),
    (1, "2022-01-31", "t", "$120.00"), (2, "2022-01-31", "f", "$120.00"),
    (3, "2022-01-31", "f", "$120.00"),
    (1, "2022-03-01", "t", "$130.00"), (2, "2022-03-01", "f", "$130.00"),
]


def _tables(spark, drop_march_2022=False):
    listings = spark.createDataFrame(
        [(i, "alpha", snap, rate, score, acc) for snap in (JAN, MAR) for i, acc, rate, score in LISTING_ROWS],
        LISTING_SCHEMA)
    cal_rows = [(i, "alpha", JAN, d, a, p) for i, d, a, p in JAN_CALENDAR]
    cal_rows += [(i, "alpha", MAR, d, a, p) for i, d, a, p in MAR_CALENDAR
                 if not (drop_march_2022 and d == "2022-03-01")]
    return spark.createDataFrame(cal_rows, CALENDAR_SCHEMA), listings


def _by_date(df):
    return {(r["snapshot"], r["date"].isoformat()): r.asDict() for r in df.collect()}


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


EXPECTED = {
    # (snapshot, date): available, total, ratio, min, max, mean, std, capacity, booked
    (JAN, "2021-01-31"): (3, 4, 0.75, 300, 500, 400, 141.421356, 4, 1),
    (JAN, "2021-02-01"): (2, 3, 2 / 3, 1250, 1250, 1250, None, 0, 1),
    (JAN, "2021-02-02"): (1, 2, 0.5, None, None, None, None, None, 1),
    (MAR, "2021-03-01"): (1, 2, 0.5, 100, 100, 100, None, 2, 1),
    (MAR, "2022-01-31"): (1, 3, 1 / 3, 120, 120, 120, None, 2, 2),
    (MAR, "2022-03-01"): (1, 2, 0.5, 130, 130, 130, None, 2, 1),
}
FIELDS = ["available", "total", "available_ratio", "min_price", "max_price", "mean_price",
          "std_price", "total_accommodates", "booked"]


def test_backtest_uses_only_months_known_at_the_time(spark):
    # Bookings double from two months before to one month before; in June they grow fourfold.
    finals = {3: 20, 4: 20, 5: 20, 6: 40}
    rows = [("alpha", dt.date(2021, m - lead, 1), dt.date(2021, m, 1), 10 if lead == 2 else final)
            for m, final in finals.items() for lead in (1, 2)]
    long = spark.createDataFrame(rows, "city string, vintage date, stay_month date, booked long")
    got = {r["stay_month"].month: (r["forecast"], r["final"]) for r in backtest(long).collect()}
    assert got == {4: (20.0, 20), 5: (20.0, 20), 6: (20.0, 40)}


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("text,cents", [
    ("$1,250.00", 125000), ("  $ 85.50 ", 8550), ("$$5", 500), ("$-5", -500), ("70", 7000),
    ("", None), (None, None), ("-$5", None), ("€5", None), ("1e3", None),
])
def test_price_parsing(spark, text, cents):
    got = _one(spark, C.parse_price, text)
    assert (None if got is None else int(got * 100)) == cents


@pytest.mark.parametrize("text,value", [
    ("85%", 0.85), ("%90%", 0.9), ("95", 95.0), ("4.5", 4.5), ("N/A", None), ("NaN", None),
    ("", None), (None, None), ("null", None), ("abc", None),
])
def test_rate_parsing(spark, text, value):
    got = _one(spark, C.parse_rate, text)
    assert (got is None and value is None) or got == pytest.approx(value)


def test_rate_unparseable_only_for_real_text(spark):
    df = spark.createDataFrame([("N/A",), ("abc",), ("85%",)], "v string")
    assert [r["x"] for r in df.select(C.rate_unparseable("v").alias("x")).collect()] == [False, True, False]


@pytest.mark.parametrize("text,value", [
    ("2021-03-05", dt.date(2021, 3, 5)), ("2021-02-30", None), ("2021-3-05", None), (None, None),
    ("05/03/2021", None),
])
def test_iso_dates(spark, text, value):
    assert _one(spark, C.parse_iso_date, text) == value


@pytest.mark.parametrize("text", ["05 March, 2021", "5 March, 2021"])
def test_compile_dates(spark, text):
    assert _one(spark, C.parse_compile_date, text) == dt.date(2021, 3, 5)


def test_month_labels_and_gaps(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 1), dt.date(2021, 1, 1)),
                                (dt.date(2020, 11, 1), dt.date(2021, 2, 1))], "a date, b date")
    got = df.select(C.month_label("b").alias("label"), (C.months_apart("b", "a") - 1).alias("gap")).collect()
    assert [(r["label"], r["gap"]) for r in got] == [("2021-1", 0), ("2021-2", 2)]


def test_last_year_month_in_a_url(spark):
    assert _one(spark, C.last_year_month, "https://example.org/2019-01/x/2020-03-15/a.csv.gz") == "2020-03"
    assert _one(spark, C.last_year_month, "https://example.org/x/a.csv.gz") is None
