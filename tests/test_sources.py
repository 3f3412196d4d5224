"""Raw snapshot files, manifest files and link lists read back from a folder the test writes.

All rows and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest

from staylens.sources import files as SF


def _write(path, text, gz=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


@pytest.fixture()
def snapshot_root(tmp_dir):
    root = os.path.join(tmp_dir, "downloads")
    _write(os.path.join(root, "alpha", "2021-01-listings.csv.gz"),
           'id,accommodates,name,host_response_rate,review_scores_rating\n'
           '1,2,"Sunny\nloft",100%,95\n2,4,Flat,85%,80\n')
    _write(os.path.join(root, "alpha", "2021-03-listings.csv.gz"),
           'review_scores_rating,host_response_rate,id,extra,accommodates\n4.9,90%,1,x,3\n')
    _write(os.path.join(root, "alpha", "2021-01-calendar.csv.gz"),
           'listing_id,date,available,price\n1,2021-01-31,t,"$1,250.00"\n')
    _write(os.path.join(root, "alpha", "2021-1-calendar.csv.gz"), "listing_id\n9\n")
    _write(os.path.join(root, "alpha", "2021-01-listings.csv"), "id\n9\n", gz=False)
    _write(os.path.join(root, "beta", "2021-02-reviews.csv.gz"), "id\n1\n")
    return root


def test_discovery_keeps_only_snapshot_names(spark, snapshot_root):
    got = sorted((r["city"], r["snapshot"].isoformat(), r["source"])
                 for r in SF.discover_snapshots(spark, snapshot_root).collect())
    assert got == [("alpha", "2021-01-01", "calendar"), ("alpha", "2021-01-01", "listings"),
                   ("alpha", "2021-03-01", "listings"), ("beta", "2021-02-01", "reviews")]


def test_columns_are_bound_by_header_name(spark, snapshot_root):
    fields = ["id", "accommodates", "host_response_rate", "review_scores_rating"]
    rows = SF.scan_snapshot(spark, snapshot_root, "Listings", fields).collect()
    got = sorted((r["snapshot"].isoformat(), r["id"], r["accommodates"], r["host_response_rate"],
                  r["review_scores_rating"]) for r in rows)
    assert got == [("2021-01-01", "1", "2", "100%", "95"), ("2021-01-01", "2", "4", "85%", "80"),
                   ("2021-03-01", "1", "3", "90%", "4.9")]
    every = SF.scan_snapshot(spark, snapshot_root, "listings")
    names = every.filter("snapshot = '2021-01-01'").select("name").collect()
    assert sorted(r["name"] for r in names) == ["Flat", "Sunny\nloft"]
    assert every.filter("snapshot = '2021-03-01'").first()["name"] is None
    with pytest.raises(KeyError):
        SF.scan_snapshot(spark, snapshot_root, "listings", ["id", "name"])
    with pytest.raises(ValueError):
        SF.scan_snapshot(spark, snapshot_root, "reviews")


def test_snapshots_convert_to_partitioned_parquet(spark, snapshot_root, tmp_dir):
    cal = SF.scan_snapshot(spark, snapshot_root, "calendar")
    out = os.path.join(tmp_dir, "calendar_parquet")
    SF.snapshots_to_parquet(cal, out)
    back = spark.read.parquet(out).collect()
    assert [(r["city"], r["snapshot"], r["price"]) for r in back] == [("alpha", dt.date(2021, 1, 1), "$1,250.00")]


def test_manifest_files_and_link_list(spark, tmp_dir):
    root = os.path.join(tmp_dir, "cities")
    items = [{"url": "https://example.org/a/2021-03-05/l.csv.gz", "date": "2021-03-05", "city": "alpha",
              "file": "listings.csv.gz"},
             {"url": "https://example.org/a/2021-03-05/c.csv.gz", "date": "2021-03-05", "city": "alpha",
              "file": "calendar.csv.gz"}]
    _write(os.path.join(root, "alpha.json"), json.dumps(items, indent=4), gz=False)
    _write(os.path.join(root, "beta.json"), "[", gz=False)
    got = [(r["city"], r["pos"], r["file"]) for r in SF.scan_manifests(spark, root).orderBy("pos").collect()]
    assert got == [("alpha", 0, "listings.csv.gz"), ("alpha", 1, "calendar.csv.gz")]
    path = os.path.join(tmp_dir, "links.csv")
    _write(path, "Link,Region,Data,Published\nhttps://example.org/a/2021-03-05/l.csv.gz,alpha,listings,05/03/2021\n",
           gz=False)
    links = SF.scan_link_list(spark, path).collect()
    assert [(r["Region"], r["Data"]) for r in links] == [("alpha", "listings")]
