"""Connected components on graphs whose answer is known."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from staylens.operators.approx import sampled_calendar
from staylens.operators.components import component_bookings, host_components
from staylens.operators.graph import connected_components


def reference(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5000 + i, 4999) for i in range(200)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    pairs = chain + star + loose + [(7, 7), (None, 3), (1000, 1001)]
    rng.shuffle(pairs)
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == reference(pairs)
    assert len(found) == len({r["node"] for r in found})


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_long_chain_of_shared_hosts_and_blank_names(spark):
    # Listing i shares host i with listing i + 1 (it is listed under two hosts in turn).
    rows = [(i, i, f"home {i}") for i in range(120)] + [(i + 1, i, f"home {i + 1}") for i in range(119)]
    rows += [(900, None, " "), (901, None, "\t"), (902, None, None), (903, None, None)]
    found = {r["id"]: (r["component"], r["size"]) for r in host_components(
        spark.createDataFrame(rows, "id long, host_id long, name string")).collect()}
    assert {found[i] for i in range(120)} == {(0, 120)}
    assert found[900] == found[901] == (900, 2)
    assert found[902] == (902, 1) and found[903] == (903, 1)


def test_groups_count_each_night_once_as_last_seen(spark):
    # 1 and 2 share a host, 2 and 3 a name; 4 stands alone without a calendar, 5 alone with a free night.
    listings = spark.createDataFrame([(1, 7, "a"), (2, 7, "Sea View"), (3, 8, " sea view"), (4, 9, "b"), (5, 10, None), (1, 7, "a")],
                                     "id long, host_id long, name string")
    rows = [(1, 1, "2022-03-01", "t"), (1, 2, "2022-03-01", "f"),  # free at first, then booked
            (1, 1, "2022-03-02", "f"), (1, 2, "2022-03-02", "t"),  # free again
            (2, 1, "2022-03-01", "f"), (2, 1, "2022-03-01", "f"),  # repeated row
            (3, 2, "2022-03-01", "f"), (3, 2, "2022-03-01", "t"),  # a free row wins within a snapshot
            (3, 1, "2022-03-09", None), (3, 1, "someday", "f"),
            (5, 1, "2022-03-01", "t"), (77, 1, "2022-03-01", "f")]
    calendar = spark.createDataFrame(rows, "listing_id long, month int, date string, available string").selectExpr(
        "*", "'x' AS city", "make_date(2022, month, 1) AS snapshot", "'$1' AS price", "1 AS minimum_nights", "9 AS maximum_nights",
        "timestamp'2022-01-02' AS loaded_at")
    found = {tuple(r) for r in component_bookings(listings, calendar).collect()}
    assert found == {(1, 3, 5, 3, 0.6, 1.0), (4, 1, 0, 0, None, 0.0), (5, 1, 1, 0, 0.0, 0.0)}
    assert [tuple(r) for r in component_bookings(listings.filter("id = 4"), calendar).collect()] == [(4, 1, 0, 0, None, None)]


def test_sample_does_not_depend_on_file_splits(spark, tmp_dir):
    path = f"{tmp_dir}/calendar"
    rows = spark.range(60_000).select(
        F.col("id").alias("listing_id"), F.lit("rome").alias("city"), F.lit("2021-01-01").cast("date").alias("snapshot"),
        F.lit("2021-02-03").alias("date"), F.lit("t").alias("available"), F.lit("$1.00").alias("price"), F.current_timestamp().alias("loaded_at"))
    rows.coalesce(1).write.option("parquet.block.size", 65536).parquet(path)
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append({r["listing_id"] for r in sampled_calendar(spark.read.parquet(path)).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and 400 < len(samples[0]) < 800
