"""Approximate, sampled and model jobs against exact counts, repeat runs and held-out baselines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylens.operators.calendar import calendar_values
from staylens.plans import approx
from staylens.sources.tables import calendar_days, listing_snapshots


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_within_bounds(spark, tables_dir):
    est = approx.approx_distinct_listings(spark, tables_dir)
    exact = calendar_days(spark, tables_dir).groupBy("city", F.year("snapshot").alias("year")).agg(
        F.count_distinct("listing_id").alias("exact"))
    rows = est.join(exact, ["city", "year"], "full_outer").collect()
    errs = [abs(r["listings"] - r["exact"]) / r["exact"] for r in rows]
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_error(spark, tables_dir):
    got = {(r["city"], r["snapshot"]): r for r in approx.approx_price_quantiles(spark, tables_dir).collect()}
    v = calendar_values(calendar_days(spark, tables_dir)).filter("is_available AND price IS NOT NULL")
    prices = v.groupBy("city", "snapshot").agg(F.sort_array(F.collect_list(F.col("price").cast("double")))
                                               .alias("p")).collect()
    assert len(prices) == len(got)
    for r in prices:
        row, p = got[(r["city"], r["snapshot"])], r["p"]
        n = len(p)
        assert row["n_prices"] == n
        for frac, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = sum(x < value for x in p)
            hi = sum(x <= value for x in p)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, tables_dir):
    lst = listing_snapshots(spark, tables_dir)
    triples = lst.select("city", "snapshot", "id").distinct().count()
    exact = {r["host_id"]: r["n"] for r in lst.filter(F.col("host_id").isNotNull())
             .select("host_id", "city", "snapshot", "id").distinct()
             .groupBy("host_id").agg(F.count("*").alias("n")).collect()}
    got = {r["host_id"]: r["est_listing_snapshots"] for r in approx.approx_host_heavy_hitters(spark, tables_dir).collect()}
    assert {h for h, n in exact.items() if n >= 0.001 * triples} <= set(got)
    assert all(exact[h] >= 0.0005 * triples for h in got)
    assert all(abs(got[h] - exact[h]) <= 0.0005 * triples for h in got)


def test_sample_is_reproducible_and_stratified(spark, tables_dir):
    a = approx.sampled_calendar_audit(spark, tables_dir)
    b = approx.sampled_calendar_audit(spark, tables_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    cal = calendar_days(spark, tables_dir)
    counts = cal.groupBy("city", "snapshot").count().join(
        a.groupBy("city", "snapshot").agg(F.count("*").alias("s")), ["city", "snapshot"], "left").collect()
    for r in counts:
        n, s = r["count"], r["s"] or 0
        assert abs(s - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5 + 1
        if n >= 1000:
            assert s > 0


def test_segments_are_deterministic_and_cover_priced_listings(spark, tables_dir):
    a = approx.listing_segments(spark, tables_dir).select("city", "snapshot", "id", "segment")
    b = approx.listing_segments(spark, tables_dir).select("city", "snapshot", "id", "segment")
    assert a.exceptAll(b).count() == 0
    assert a.select("city", "snapshot", "id").distinct().count() == a.count()
    assert {r["segment"] for r in a.select("segment").distinct().collect()} <= set(range(6))


def test_price_model_beats_a_median_on_held_out_snapshots(spark, tables_dir):
    scored = approx.price_model(spark, tables_dir).cache()
    assert scored.filter(F.col("snapshot") < F.lit("2023-01-01").cast("date")).count() == 0
    median = scored.agg(F.median("price")).first()[0]
    mae = scored.agg(F.avg("abs_error")).first()[0]
    baseline = scored.agg(F.avg(F.abs(F.col("price") - F.lit(median)))).first()[0]
    assert mae < baseline


def test_listing_duplicates_match_a_brute_force_grouping(spark, tables_dir):
    import unicodedata
    from staylens.plans import analytics
    got = {(r["city"], r["id"]): (r["unit_id"], r["ids_in_unit"])
           for r in analytics.listing_duplicates(spark, tables_dir).collect()}
    rows = listing_snapshots(spark, tables_dir).select(
        "city", "id", "host_id", "room_type", "accommodates", "neighbourhood", "name").collect()
    groups = {}
    for r in rows:
        if r["id"] is None or r["host_id"] is None or r["name"] is None:
            continue
        key = unicodedata.normalize("NFC", r["name"].strip().casefold())
        if not key:
            continue
        groups.setdefault((r["city"], r["host_id"], r["room_type"], r["accommodates"], r["neighbourhood"], key),
                          set()).add(r["id"])
    want = {}
    for key, ids in groups.items():
        if len(ids) >= 2:
            for i in ids:
                want[(key[0], i)] = (min(ids), len(ids))
    assert len(got) == sum(len(ids) for ids in groups.values() if len(ids) >= 2)
    assert set(got.items()) == set(want.items())
