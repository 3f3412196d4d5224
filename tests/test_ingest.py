"""Index pages to manifests to fetch plans and ledgers, on small pages and lists built here.

The page, links and file names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from staylens.functions.html_tables import table_rows
from staylens.operators import ingest as I

PAGE = """<html><body>
<table class="table table-hover table-striped alpha"><tbody>
<tr><td>20 March, 2021</td><td>Alpha</td><td><a href="https://example.org/alpha/2021-03-20/calendar.csv.gz">calendar.csv.gz</a></td></tr>
<tr><td>05 March, 2021</td><td>Alpha</td><td><a href="https://example.org/alpha/2021-03-05/calendar.csv.gz">calendar.csv.gz</a></td></tr>
<tr><td>05 March, 2021</td><td>Alpha</td><td><a href="https://example.org/alpha/2021-03-05/listings.csv.gz?a=1&amp;b=2">listings.csv.gz</a></td></tr>
<tr><td>4 March, 2021</td><td>Alpha</td><td>no link here</td></tr>
<tr><td>N/A</td><td>Alpha</td><td><a href="https://example.org/alpha/areas.csv">areas.csv</a></td></tr>
</tbody></table>
<table><tbody><tr><td>no class</td></tr></tbody></table>
<table class="other"><tbody><tr><td>ignored</td></tr></tbody></table>
</body></html>"""

PAGES_SCHEMA = "page_id long, url string, fetched_at timestamp, html string"
DOCS_SCHEMA = "doc_id long, city string, written_at timestamp, body string"


def test_table_rows_reads_every_body_row():
    found = table_rows(PAGE)
    assert [r[0] for r in found if r[2] == -1] == [0, 1, 2]  # one row for each table itself
    rows = [r for r in found if r[2] >= 0]
    assert len(rows) == 7
    assert rows[2][4] == "https://example.org/alpha/2021-03-05/listings.csv.gz?a=1&b=2"
    assert rows[3][4] is None


def _pages(spark, extra=()):
    rows = [(1, "https://example.org/data", dt.datetime(2021, 3, 21), PAGE)] + list(extra)
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_extract_manifest_keeps_dated_linked_rows(spark):
    got = I.extract_manifest(_pages(spark)).orderBy("pos").collect()
    assert [(r["city"], r["pos"], r["date"], r["file"]) for r in got] == [
        ("alpha", 0, dt.date(2021, 3, 20), "calendar.csv.gz"),
        ("alpha", 1, dt.date(2021, 3, 5), "calendar.csv.gz"),
        ("alpha", 2, dt.date(2021, 3, 5), "listings.csv.gz"),
    ]
    skips = I.extract_skips(_pages(spark)).first()
    assert (skips["skipped_tables"], skips["rows_without_link"], skips["undated_rows"]) == (2, 1, 1)


def test_last_table_per_city_wins(spark):
    later = PAGE.replace("20 March, 2021", "22 March, 2021")
    pages = _pages(spark, [(2, "https://example.org/data", dt.datetime(2021, 3, 23), later)])
    first = I.extract_manifest(pages).filter("pos = 0").first()
    assert first["date"] == dt.date(2021, 3, 22)


def test_ledger_statuses(spark):
    links = spark.createDataFrame([
        ("https://m1.example.org/alpha/2021-01-05/listings.csv.gz", "alpha", "listings"),
        ("https://m1.example.org/alpha/2021-02-05/listings.csv.gz", "alpha", "listings"),
        ("https://m1.example.org/alpha/2021-03-05/listings.csv.gz", "alpha", "listings"),
        ("https://m1.example.org/alpha/2021-04-05/listings.csv.gz", "alpha", "listings"),
        ("https://m1.example.org/alpha/latest/listings.csv.gz", "alpha", "listings"),
        ("https://m1.example.org/alpha/2021-04-05/listings.csv.gz", "alpha", "listings"),
    ], "Link string, Region string, Data string")
    local = spark.createDataFrame([("alpha", "2021-01-listings.csv.gz", 0)],
                                  "city string, file_name string, size_bytes long")
    attempts = spark.createDataFrame([
        (1, "https://m1.example.org/alpha/2021-02-05/listings.csv.gz", False, 500, dt.datetime(2021, 2, 6)),
        (2, "https://m1.example.org/alpha/2021-02-05/listings.csv.gz", True, 200, dt.datetime(2021, 2, 7)),
        (3, "https://m1.example.org/alpha/2021-03-05/listings.csv.gz", False, None, dt.datetime(2021, 3, 6)),
    ], "attempt_id long, Link string, ok boolean, http_status int, attempted_at timestamp")
    got = [(r["year_month"], r["result"]) for r in I.ingest_ledger(links, local, attempts).collect()]
    assert sorted(got, key=repr) == sorted([
        ("2021-01", "exists"), ("2021-02", "downloaded"), ("2021-03", "error"), ("2021-04", None),
        (None, "error"), ("2021-04", None)], key=repr)
    stats = I.fetch_retry_stats(attempts).first()
    assert (stats["host"], stats["attempts"], stats["links"], stats["first_try_ok"],
            stats["eventually_ok"], stats["never_ok"], stats["no_response"]) == ("m1.example.org", 3, 2, 0, 1, 1, 1)


def test_snapshot_catalog_names(spark):
    files = spark.createDataFrame([
        ("alpha", "2021-01-listings.csv.gz"), ("alpha", "2021-01-calendar.csv.gz"),
        ("alpha", "2021-02-reviews.csv.gz"), ("alpha", "2021-02-listings.csv"),
        ("alpha", "2021-2-calendar.csv.gz"), ("alpha", "2021-02-Calendar.csv.gz"), ("alpha", ".DS_Store"),
    ], "city string, file_name string")
    got = {r["snapshot"].isoformat(): (r["sources"], r["complete"])
           for r in I.snapshot_catalog(files).collect()}
    assert got == {"2021-01-01": (["calendar", "listings"], True), "2021-02-01": (["reviews"], False)}
