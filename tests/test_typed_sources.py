"""Typed loading of raw snapshot files, and summaries that follow late files. All rows and names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from staylens.operators.ingest import is_json_array
from staylens.sources import files, typed

NAMES = list(typed.COLUMNS["listings"])
JAN, FEB = dt.date(2021, 1, 1), dt.date(2021, 2, 1)


def write(root: str, city: str, name: str, text: str) -> None:
    os.makedirs(os.path.join(root, city), exist_ok=True)
    with gzip.open(os.path.join(root, city, name), "wb") as file:
        file.write(text.encode())


def test_listings_are_typed_and_bound_by_name(spark, tmp_dir):
    first = {"id": "123456789012345678", "name": '" Sunny ""loft"",\n007 "', "host_id": '"1,234"', "accommodates": "2.0", "bedrooms": "1.5",
             "price": '"$1,250.00"', "neighbourhood": "007", "room_type": "N/A", "host_response_rate": " N/A", "minimum_nights": "many"}
    write(tmp_dir, "50% off+são", "2021-01-listings.csv.gz", ",".join(NAMES) + "\n" + ",".join(first.get(n, "") for n in NAMES) + "\n")
    order = [*reversed(NAMES), "extra"]
    write(tmp_dir, "beta", "2021-02-listings.csv.gz", "﻿" + ",".join(order) + "\r\n" + ",".join({"id": "5", "name": "Ünit", "extra": "x"}.get(n, "NaN") for n in order) + "\r\n")
    write(tmp_dir, "gamma", "2021-02-listings.csv.gz", ",".join(NAMES) + "\n")
    rows = {r["id"]: r.asDict() for r in typed.load_snapshots(spark, tmp_dir, "listings").collect()}
    none = dict.fromkeys(NAMES)
    assert rows == {
        123456789012345678: none | {"city": "50% off+são", "snapshot": JAN, "id": 123456789012345678, "name": ' Sunny "loft",\n007 ', "host_id": 1234,
                                    "accommodates": 2, "bedrooms": 1.5, "price": "$1,250.00", "neighbourhood": "007", "host_response_rate": " N/A"},
        5: none | {"city": "beta", "snapshot": FEB, "id": 5, "name": "Ünit"}}
    assert [r["id"] for r in typed.load_snapshots(spark, tmp_dir, "listings", [("beta", FEB)]).collect()] == [5]
    with pytest.raises(FileNotFoundError, match="beta 2021-01"):
        typed.load_snapshots(spark, tmp_dir, "listings", [("beta", FEB), ("beta", JAN)])


def test_a_missing_column_is_named_with_its_file(spark, tmp_dir):
    write(tmp_dir, "alpha", "2021-01-calendar.csv.gz", "listing_id,date,available,price,minimum_nights,maximum_nights\n1,2021-01-31,t,$1,1,2\n")
    with pytest.raises(Exception, match="alpha/2021-01-calendar.csv.gz has no column adjusted_price"):
        typed.load_snapshots(spark, tmp_dir, "calendar").collect()


def test_files_may_have_any_number_of_further_columns(spark, tmp_dir):
    names = [*(f"extra{i}" for i in range(300)), *typed.COLUMNS["calendar"]]
    write(tmp_dir, "alpha", "2021-01-calendar.csv.gz", ",".join(names) + "\n" + "x," * 300 + '7,2021-01-31,t,$1,,"1,000",2.0\n')
    write(tmp_dir, "alpha", "2021-02-calendar.csv.gz", ",".join(typed.COLUMNS["calendar"]) + "\n8,2021-02-28,f,,,3,4\n")
    found = typed.load_snapshots(spark, tmp_dir, "calendar").select("snapshot", "listing_id", "available", "minimum_nights", "maximum_nights")
    assert sorted(map(tuple, found.collect())) == [(JAN, 7, "t", 1000, 2), (FEB, 8, "f", 3, 4)]


def test_json_with_single_quotes_is_not_valid(spark):
    texts = spark.createDataFrame([("['a']",), ('["a"]',), ("[{'url': 'u'}]",)], "body string")
    assert [r[0] for r in texts.select(is_json_array("body")).collect()] == [False, True, False]
