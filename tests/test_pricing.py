"""Hand-worked examples of price comparisons, gaps and survival. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from staylens.operators import nearby, nights, supply

DAY = dt.date(2022, 1, 1)
CALENDAR = "city string, snapshot date, listing_id long, date string, available string, price string, minimum_nights int, maximum_nights int, loaded_at timestamp"


def metres(a: tuple, b: tuple) -> int:
    """Great-circle distance by the haversine formula, in whole metres."""
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(h, 1))) + 0.5)


def places() -> dict[str, list[tuple]]:
    rng = random.Random(4)
    town = [(10 + rng.gauss(0, 0.01), 20 + rng.gauss(0, 0.01)) for _ in range(150)]
    return {
        "town with a crowded house": town + [(10.001, 20.001)] * 60 + [(11.0, 21.0), (-60.0, 100.0)],
        "both sides of the 180 degree meridian": [(rng.uniform(-1, 1), (180 + rng.gauss(0, 0.3) + 180) % 360 - 180) for _ in range(120)],
        "around the pole": [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(80)],
        "a row with equal steps": [(0.0, i / 1000) for i in range(40)],
        "few": [(1.0, 1.0), (1.0, 1.5), (-1.0, -179.0)],
        "one": [(1.0, 1.0)],
    }


def test_nearest_listings_equal_all_distances(spark):
    groups = places()
    rows = [(name, i, la, lo, float(i)) for name, points in groups.items() for i, (la, lo) in enumerate(points)]
    rows += [("few", 99, None, 1.0, 1.0), (None, 1, 1.0, 1.0, 1.0)]
    listings = spark.createDataFrame(rows, "kind string, id long, latitude double, longitude double, price double")
    found: dict[tuple, list] = {}
    for r in nearby.nearest_listings(listings, ["kind"], k=10).collect():
        found.setdefault((r["kind"], r["id"]), []).append((r["metres"], r["peer"]))
    want = {(name, i): sorted((metres(p, q), j) for j, q in enumerate(points) if j != i)[:10]
            for name, points in groups.items() for i, p in enumerate(points) if len(points) > 1}
    assert {key: sorted(peers) for key, peers in found.items()} == want


def test_prices_are_compared_within_kind(spark):
    listings = [(i, "a", DAY, price, room, 2) for i, (price, room) in enumerate(
        [("$100.00", "x"), ("$200.00", "x"), ("$300.00", "x"), ("$50.00", "y"), (None, "x"), ("$9.00", None), ("$80.00", "x")])]
    listings = spark.createDataFrame(listings, "id long, city string, snapshot date, price string, room_type string, accommodates int").selectExpr(
        "*", "'n' AS name", "1 AS host_id", "'h' AS neighbourhood", "'5' AS review_scores_rating", "timestamp'2022-01-02' AS loaded_at")
    details = spark.createDataFrame([(i, 1.0, i / 100) for i in range(6)], "listing_id long, latitude double, longitude double")
    found = {r["id"]: (r["peers"], r["peer_median"], r["gap_pct"]) for r in nearby.nearby_price_compare(listings, details).collect()}
    assert found == {0: (2, 250.0, pytest.approx(-60)), 1: (2, 200.0, 0.0), 2: (2, 150.0, pytest.approx(100)),
                     3: (0, None, None), 5: (0, None, None), 6: (0, None, None)}


def calendar(spark, rows):
    """Rows of (snapshot month, day of June, available, price, minimum nights) of one listing."""
    return spark.createDataFrame([("a", dt.date(2022, m, 1), 7, f"2022-06-{d:02}", a, p, n, 99, dt.datetime(2022, m, 2)) for m, d, a, p, n in rows], CALENDAR)


def test_gaps_lie_between_taken_nights(spark):
    rows = [(1, 1, "t", "$9", 5)]  # free from the first night on: no gap
    rows += [(1, 2, "f", None, 5), (1, 3, "t", "$10.50", 3), (1, 4, "t", None, 1), (1, 4, "t", None, 1), (1, 5, "f", None, 5)]  # a gap of 2 nights, 3 needed
    rows += [(1, 6, "t", "$10", 1), (1, 7, "f", None, 1)]  # one night is enough
    rows += [(1, 8, "t", "$10", 9), (1, 10, "f", None, 1)]  # the 9th has no row
    rows += [(1, 11, "t", "$10", None), (1, 12, "f", None, 1)]  # no minimum stay is known
    found = nights.unbookable_gaps(calendar(spark, rows)).collect()
    assert [(r["start_date"].day, r["end_date"].day, r["nights"], r["minimum_nights"], float(r["lost_value"])) for r in found] == [(3, 4, 2, 3, 10.5)]


def test_price_bands_are_exact(spark):
    free = [(1, day, "t", price, 1) for day, price in enumerate(["$100", "$100", "$110.00", "$109.99", "$90", "$100", None], start=1)]
    later = [(2, 1, "t", "$1", 1), (2, 2, "f", "$1", 1), (2, 3, "f", None, 1), (2, 4, "t", None, 1), (2, 7, "f", "$100", 1)]
    found = nights.price_response(calendar(spark, free + later)).collect()
    assert {r["price_band"]: (r["nights"], r["booked"], r["booked_share"]) for r in found} == {100: (3, 1, pytest.approx(1 / 3)), 110: (1, 1, 1.0)}


def test_a_listing_that_pauses_is_neither_present_nor_gone(spark):
    seen = {1: [1, 2, 4], 2: [1], 3: [2, 2, 3]}
    rows = [("a", i, dt.date(2022, month, 1)) for i, months in seen.items() for month in months]
    found = supply.listing_survival(spark.createDataFrame(rows, "city string, id long, snapshot date")).collect()
    assert sorted((r["cohort"].month, r["snapshot"].month, r["months_since"], r["cohort_size"], r["present"], r["gone"], r["share"]) for r in found) == [
        (1, 1, 0, 2, 2, 0, 1.0), (1, 2, 1, 2, 1, 1, 0.5), (1, 3, 2, 2, 0, 1, 0.0), (1, 4, 3, 2, 1, 1, 0.5),
        (2, 2, 0, 1, 1, 0, 1.0), (2, 3, 1, 1, 1, 0, 1.0), (2, 4, 2, 1, 0, 1, 0.0)]
