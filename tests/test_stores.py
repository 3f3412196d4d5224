"""Stored results after stops, late files and corrected deliveries. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from staylens.operators import ingest, supply
from staylens.operators.calendar import calendar_quarantine, clean_calendar
from staylens.sinks.merges import merge_current_listings, merge_listing_history

JAN, FEB, MAR = dt.date(2021, 1, 1), dt.date(2021, 2, 1), dt.date(2021, 3, 1)
LISTINGS = ("city string, id long, snapshot date, host_id long, name string, room_type string, accommodates int, "
            "price string, neighbourhood string, review_scores_rating string, loaded_at timestamp")
CALENDAR = ("listing_id long, city string, snapshot date, date string, available string, price string, "
            "adjusted_price string, minimum_nights int, maximum_nights int, loaded_at timestamp")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _listing(snapshot, price, loaded, id=1, city="alpha"):
    return (city, id, snapshot, 7, "Loft", "Private room", 2, price, "Old town", "95", dt.datetime(2021, *loaded))


def test_merges_equal_the_whole_computation_in_any_order(spark, tmp_dir):
    files = [[_listing(JAN, "$10", (1, 5)), _listing(JAN, None, (1, 5), 2), _listing(JAN, "$1", (1, 5), 3, "beta")],
             [_listing(MAR, "$10", (3, 5)), _listing(MAR, "$9", (3, 5), 2)],
             [_listing(FEB, "$20", (3, 9))],
             [_listing(FEB, "$30", (3, 10))]]
    history, current = os.path.join(tmp_dir, "history"), os.path.join(tmp_dir, "current")
    arrived = []
    for rows in files + files[:1]:
        arrived += rows
        new, whole = spark.createDataFrame(rows, LISTINGS), spark.createDataFrame(arrived, LISTINGS)
        merge_listing_history(new, history)
        merge_current_listings(new, current)
        for path, want in ((history, supply.listing_history_scd(whole)), (current, supply.current_listings(whole))):
            assert _rows(spark.read.parquet(path).select(*want.columns)) == _rows(want)
    versions = spark.read.parquet(history).filter("city = 'alpha' AND id = 1").orderBy("valid_from").collect()
    assert [(v["valid_from"], v["valid_to"], v["price"]) for v in versions] == [
        (JAN, FEB, "$10"), (FEB, MAR, "$30"), (MAR, None, "$10")]


def test_merge_finishes_what_a_stopped_run_left_beside_the_store(spark, tmp_dir):
    path = os.path.join(tmp_dir, "current")
    first = spark.createDataFrame([_listing(JAN, "$10", (1, 5))], LISTINGS)
    later = spark.createDataFrame([_listing(FEB, "$12", (2, 5), 2)], LISTINGS)
    # The state after a stop: the result was written whole, the store not yet changed.
    supply.merged_current(first).write.parquet(path + "-pending")
    merge_current_listings(later, path)
    assert [r["id"] for r in spark.read.parquet(path).orderBy("id").collect()] == [1, 2]


def test_only_whole_json_arrays_are_manifests(spark):
    item = '{"url": "u", "date": "2021-01-05", "city": "alpha", "file": "f"}'
    bodies = {f"[{item}]": True, " [] ": True, item: False, f"[{item}] tail": False, f"[{item}],[{item}]": False,
              f"[{item}": False, f"[{item}]],[[1]": False, "": False, None: False}
    docs = spark.createDataFrame([(i, "alpha", dt.datetime(2021, 1, 1 + i), b) for i, b in enumerate(bodies)],
                                 "doc_id long, city string, written_at timestamp, body string")
    invalid = {r["doc_id"] for r in ingest.invalid_manifests(docs).collect()}
    assert invalid == {i for i, ok in enumerate(bodies.values()) if not ok}
    assert [r["doc_id"] for r in ingest.manifest_entries(docs).collect()] == [0]
    assert [r["doc_id"] for r in ingest.latest_manifests(docs).collect()] == [1]
