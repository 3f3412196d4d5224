"""Listings, quality and calendar analytics jobs: one function of (spark, tables_dir) per job.

The ``*_SQL`` constants state the same results as DuckDB queries over the
tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import calendar as CAL
from staylens.operators import compare as CMP
from staylens.operators import components as COMP
from staylens.operators import listings as LST
from staylens.operators import nights as N
from staylens.operators import quality as Q
from staylens.operators import supply as S
from staylens.plans import duck
from staylens.sources.tables import calendar_days, listing_snapshots, read_table

CV = duck.calendar_values()
CL = duck.clean_listings()
NIGHTS = duck.listing_nights()


def _cal(spark, d):
    return calendar_days(spark, d)


def _lst(spark, d):
    return listing_snapshots(spark, d)


# ---------------------------------------------------------------- typing

def clean_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed calendar rows; rows with an unparseable price, adjusted price or date set aside."""
    return CAL.clean_calendar(_cal(spark, tables_dir))


CLEAN_CALENDAR_SQL = f"""
SELECT city, snapshot, listing_id, {duck.iso_date('date')} AS date, {duck.avail('available')} AS is_available,
       {duck.price('price')} AS price, {duck.price('adjusted_price')} AS adjusted_price,
       minimum_nights, maximum_nights, loaded_at
FROM calendar_days
WHERE NOT {duck.price_bad('price')} AND NOT {duck.price_bad('adjusted_price')}
  AND NOT (date IS NOT NULL AND {duck.iso_date('date')} IS NULL)
"""


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listings rows; rows with an unparseable rate, score or price set aside."""
    return LST.clean_listings(_lst(spark, tables_dir))


CLEAN_LISTINGS_SQL = f"SELECT * FROM {CL}"


def qualified_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings rows whose response rate and review score both reach 0.85."""
    return LST.qualified_listings(_lst(spark, tables_dir))


QUALIFIED_LISTINGS_SQL = f"""
SELECT * FROM (SELECT city, snapshot, id, {duck.rate('host_response_rate')} AS response_rate,
                      {duck.rate('review_scores_rating')} AS review_score, accommodates
               FROM listing_snapshots)
WHERE response_rate >= 0.85 AND review_score >= 0.85
"""


# ---------------------------------------------------------------- listings supply

def host_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts and their portfolio size per city snapshot."""
    return S.host_portfolio(_lst(spark, tables_dir))


HOST_PORTFOLIO_SQL = """
WITH t AS (SELECT city, snapshot, count(DISTINCT id) AS n FROM listing_snapshots GROUP BY ALL)
SELECT h.city, h.snapshot, h.host_id, h.listings, h.entire_homes, h.listings >= 2 AS multi_listing,
       h.listings / t.n AS share
FROM (SELECT city, snapshot, host_id, count(DISTINCT id)::BIGINT AS listings,
             count(DISTINCT id) FILTER (WHERE room_type = 'Entire home/apt')::BIGINT AS entire_homes
      FROM listing_snapshots WHERE host_id IS NOT NULL GROUP BY ALL) h JOIN t USING (city, snapshot)
"""


def room_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings by room type per city snapshot."""
    return S.room_type_mix(_lst(spark, tables_dir))


ROOM_TYPE_MIX_SQL = """
WITH t AS (SELECT city, snapshot, count(DISTINCT id) AS n FROM listing_snapshots GROUP BY ALL)
SELECT r.city, r.snapshot, r.room_type, r.listings, r.listings / t.n AS share
FROM (SELECT city, snapshot, room_type, count(DISTINCT id)::BIGINT AS listings
      FROM listing_snapshots GROUP BY ALL) r JOIN t USING (city, snapshot)
"""


def supply_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per room type with the change from the city's previous snapshot."""
    return S.supply_trend(_lst(spark, tables_dir))


SUPPLY_TREND_SQL = f"""
WITH c AS (SELECT city, snapshot, room_type, count(DISTINCT id)::BIGINT AS listings
           FROM listing_snapshots GROUP BY ALL),
p AS {duck.previous_snapshots('listing_snapshots')},
x AS (SELECT c.*, p.previous_snapshot,
             CASE WHEN p.previous_snapshot IS NOT NULL THEN coalesce(o.listings, 0) END::BIGINT AS previous
      FROM c JOIN p USING (city, snapshot)
      LEFT JOIN c o ON o.city = c.city AND o.snapshot = p.previous_snapshot
                   AND o.room_type IS NOT DISTINCT FROM c.room_type)
SELECT city, snapshot, room_type, listings, previous, listings - previous AS change FROM x
"""


def neighbourhood_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, median listed price and mean capacity per neighbourhood."""
    return S.neighbourhood_stats(_lst(spark, tables_dir))


NEIGHBOURHOOD_STATS_SQL = f"""
SELECT city, snapshot, neighbourhood, count(DISTINCT id)::BIGINT AS listings,
       quantile_cont(price::DOUBLE, 0.5) AS median_price, avg(accommodates) AS mean_accommodates
FROM (SELECT DISTINCT * FROM {CL}) GROUP BY city, snapshot, neighbourhood
"""


def superhost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings run by superhosts per city snapshot."""
    return S.superhost_share(_lst(spark, tables_dir))


SUPERHOST_SHARE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM {CL}),
i AS (SELECT city, snapshot, id, bool_or(coalesce(is_superhost, false)) AS sup,
             bool_or(is_superhost IS NOT NULL) AS known FROM r GROUP BY ALL),
c AS (SELECT city, snapshot, count(*)::BIGINT AS listings, count(*) FILTER (WHERE sup)::BIGINT AS superhost,
             count(*) FILTER (WHERE NOT known)::BIGINT AS unknown FROM i GROUP BY ALL),
s AS (SELECT city, snapshot, avg(review_score) AS m FROM r WHERE is_superhost GROUP BY ALL)
SELECT c.city, c.snapshot, listings, superhost, unknown, superhost / listings AS share,
       s.m AS mean_score_superhost
FROM c LEFT JOIN s USING (city, snapshot)
"""


def listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings added, removed and kept between consecutive snapshots of each city."""
    return S.listing_churn(_lst(spark, tables_dir))


LISTING_CHURN_SQL = f"""
WITH ids AS (SELECT DISTINCT city, snapshot, id FROM listing_snapshots),
p AS (SELECT * FROM {duck.previous_snapshots('listing_snapshots')} WHERE previous_snapshot IS NOT NULL)
SELECT p.city, p.snapshot, p.previous_snapshot,
  (SELECT count(*) FROM ids a WHERE a.city = p.city AND a.snapshot = p.snapshot)::BIGINT AS listings,
  (SELECT count(*) FROM ids a WHERE a.city = p.city AND a.snapshot = p.snapshot AND NOT EXISTS
     (SELECT 1 FROM ids b WHERE b.city = p.city AND b.snapshot = p.previous_snapshot AND b.id = a.id))::BIGINT AS added,
  (SELECT count(*) FROM ids b WHERE b.city = p.city AND b.snapshot = p.previous_snapshot AND NOT EXISTS
     (SELECT 1 FROM ids a WHERE a.city = p.city AND a.snapshot = p.snapshot AND b.id = a.id))::BIGINT AS removed,
  (SELECT count(*) FROM ids a WHERE a.city = p.city AND a.snapshot = p.snapshot AND EXISTS
     (SELECT 1 FROM ids b WHERE b.city = p.city AND b.snapshot = p.previous_snapshot AND b.id = a.id))::BIGINT AS kept
FROM p
"""


def listing_history_scd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of each listing's tracked attributes across snapshots."""
    return S.listing_history_scd(_lst(spark, tables_dir))


LISTING_HISTORY_SCD_SQL = """
WITH one AS (
  SELECT city, id, snapshot, host_id, room_type, accommodates, price, neighbourhood FROM (
    SELECT *, row_number() OVER (PARTITION BY city, id, snapshot
                                 ORDER BY loaded_at DESC NULLS LAST, price DESC NULLS LAST, name ASC NULLS LAST,
                                          host_id DESC NULLS LAST, room_type DESC NULLS LAST, accommodates DESC NULLS LAST,
                                          neighbourhood DESC NULLS LAST) AS rk
    FROM listing_snapshots) WHERE rk = 1
),
lagged AS (
  SELECT *, lag(snapshot) OVER w AS ps, lag(host_id) OVER w AS h, lag(room_type) OVER w AS r,
         lag(accommodates) OVER w AS a, lag(price) OVER w AS p, lag(neighbourhood) OVER w AS n
  FROM one WINDOW w AS (PARTITION BY city, id ORDER BY snapshot)
),
starts AS (
  SELECT * FROM lagged WHERE ps IS NULL OR host_id IS DISTINCT FROM h OR room_type IS DISTINCT FROM r
    OR accommodates IS DISTINCT FROM a OR price IS DISTINCT FROM p OR neighbourhood IS DISTINCT FROM n
)
SELECT city, id, snapshot AS valid_from, lead(snapshot) OVER (PARTITION BY city, id ORDER BY snapshot) AS valid_to,
       lead(snapshot) OVER (PARTITION BY city, id ORDER BY snapshot) IS NULL AS is_current,
       host_id, room_type, accommodates, price, neighbourhood
FROM starts
"""


def current_listings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every listing from its newest snapshot."""
    return S.current_listings(_lst(spark, tables_dir))


CURRENT_LISTINGS_UPSERT_SQL = """
WITH n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, id ORDER BY snapshot DESC,
                   loaded_at DESC NULLS LAST, price DESC NULLS LAST, name ASC NULLS LAST,
                   host_id DESC NULLS LAST, room_type DESC NULLS LAST, accommodates DESC NULLS LAST,
                   neighbourhood DESC NULLS LAST, review_scores_rating DESC NULLS LAST) AS rk
                 FROM listing_snapshots) WHERE rk = 1
),
s AS (SELECT city, id, min(snapshot) AS first_seen, count(DISTINCT snapshot)::BIGINT AS snapshots_seen
      FROM listing_snapshots GROUP BY ALL)
SELECT n.city, n.id, n.snapshot, n.host_id, n.name, n.room_type, n.accommodates, n.price,
       n.review_scores_rating, n.loaded_at, s.first_seen, s.snapshots_seen
FROM n JOIN s USING (city, id)
"""


def chained_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained listed-price index per city over consecutive snapshots."""
    return S.chained_price_index(_lst(spark, tables_dir))


CHAINED_PRICE_INDEX_SQL = f"""
WITH pr AS (SELECT city, snapshot, id, avg({duck.price('price')}::DOUBLE) AS price
            FROM listing_snapshots GROUP BY ALL),
p AS {duck.previous_snapshots('listing_snapshots')},
l AS (SELECT c.city, c.snapshot, count(*) AS matched, avg(ln(c.price / o.price)) AS lr
      FROM pr c JOIN p USING (city, snapshot) JOIN pr o ON o.city = c.city AND o.snapshot = p.previous_snapshot
       AND o.id = c.id WHERE c.price > 0 AND o.price > 0 GROUP BY ALL),
x AS (SELECT p.city, p.snapshot, coalesce(l.matched, 0)::BIGINT AS matched,
             CASE WHEN p.previous_snapshot IS NULL THEN 0.0 ELSE coalesce(l.lr, 0.0) END AS lr
      FROM p LEFT JOIN l USING (city, snapshot))
SELECT city, snapshot, matched, exp(lr) AS link_ratio,
       100.0 * exp(sum(lr) OVER (PARTITION BY city ORDER BY snapshot ROWS UNBOUNDED PRECEDING)) AS price_index
FROM x
"""


def review_scale_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which scale review scores use in each snapshot."""
    return S.review_scale_audit(_lst(spark, tables_dir))


REVIEW_SCALE_AUDIT_SQL = f"""
SELECT city, snapshot, count(s)::BIGINT AS scored, count(*) FILTER (WHERE s > 5)::BIGINT AS above_5,
       max(s) AS max_score,
       CASE WHEN count(*) FILTER (WHERE s > 5) > 0 THEN 'hundred' WHEN count(s) > 0 THEN 'five' END AS scale
FROM (SELECT city, snapshot, {duck.rate('review_scores_rating')} AS s FROM listing_snapshots) GROUP BY ALL
"""


# ---------------------------------------------------------------- calendar quality

def calendar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality figures per calendar snapshot file."""
    return Q.calendar_quality_report(_cal(spark, tables_dir), _lst(spark, tables_dir))


CALENDAR_QUALITY_REPORT_SQL = f"""
WITH b AS (
  SELECT city, snapshot, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE coalesce(price = '', true))::BIGINT AS null_price,
         count(*) FILTER (WHERE price <> '' AND {duck.price('price')} IS NULL)::BIGINT AS bad_price,
         count(*) FILTER (WHERE available IS NULL OR available NOT IN ('t', 'f'))::BIGINT AS bad_flag,
         count(*) FILTER (WHERE {duck.iso_date('date')} IS NULL)::BIGINT AS null_date,
         count(DISTINCT listing_id)::BIGINT AS listings
  FROM calendar_days GROUP BY ALL
),
dr AS (SELECT city, snapshot, count(*) AS n FROM (SELECT DISTINCT * FROM calendar_days) GROUP BY ALL),
dk AS (SELECT city, snapshot, count(*) AS n FROM (SELECT DISTINCT city, snapshot, listing_id, date FROM calendar_days) GROUP BY ALL),
o AS (SELECT city, snapshot, count(*) AS n FROM calendar_days c WHERE NOT EXISTS (
        SELECT 1 FROM listing_snapshots l WHERE l.city = c.city AND l.snapshot = c.snapshot AND l.id = c.listing_id)
      GROUP BY ALL)
SELECT b.city, b.snapshot, rows, null_price, bad_price, bad_flag, null_date,
       (rows - dr.n)::BIGINT AS repeated_rows, (rows - dk.n)::BIGINT AS duplicate_keys,
       coalesce(o.n, 0)::BIGINT AS orphan_rows, listings
FROM b JOIN dr USING (city, snapshot) JOIN dk USING (city, snapshot) LEFT JOIN o USING (city, snapshot)
"""


def calendar_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar as last delivered per snapshot file, exact repeats removed."""
    return Q.calendar_latest_delivery(_cal(spark, tables_dir))


CALENDAR_LATEST_DELIVERY_SQL = """
SELECT DISTINCT c.* FROM calendar_days c
JOIN (SELECT city, snapshot, max(loaded_at) AS m FROM calendar_days GROUP BY ALL) x
  ON c.city = x.city AND c.snapshot = x.snapshot AND c.loaded_at = x.m
"""


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files loaded long after their scrape, or delivered more than once."""
    return Q.late_deliveries(_cal(spark, tables_dir))


LATE_DELIVERIES_SQL = f"""
SELECT *, coalesce(delay_days > 14, false) AS late FROM (
  SELECT city, snapshot, min({duck.iso_date('date')}) AS scrape_date, min(loaded_at) AS first_loaded,
         max(loaded_at) AS last_loaded, count(DISTINCT loaded_at)::BIGINT AS deliveries,
         (CAST(timezone('UTC', min(loaded_at)) AS DATE) - min({duck.iso_date('date')}))::INT AS delay_days
  FROM calendar_days GROUP BY ALL)
WHERE delay_days > 14 OR deliveries > 1
"""


def orphan_calendar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids present in only one of a snapshot's calendar and listings files."""
    return Q.orphan_calendar_rows(_cal(spark, tables_dir), _lst(spark, tables_dir))


ORPHAN_CALENDAR_ROWS_SQL = """
WITH c AS (SELECT city, snapshot, listing_id, count(*)::BIGINT AS n FROM calendar_days GROUP BY ALL),
l AS (SELECT DISTINCT city, snapshot, id AS listing_id FROM listing_snapshots)
SELECT c.city, c.snapshot, c.listing_id, 'calendar_only' AS side, c.n AS calendar_rows FROM c
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.city = c.city AND l.snapshot = c.snapshot AND l.listing_id = c.listing_id)
UNION ALL
SELECT l.city, l.snapshot, l.listing_id, 'listings_only', 0::BIGINT FROM l
WHERE NOT EXISTS (SELECT 1 FROM c WHERE l.city = c.city AND l.snapshot = c.snapshot AND l.listing_id = c.listing_id)
"""


# ---------------------------------------------------------------- calendar analytics

def weekend_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friday and Saturday mean available price against other nights."""
    return N.weekend_premium(_cal(spark, tables_dir))


WEEKEND_PREMIUM_SQL = f"""
SELECT *, (weekend_mean / weekday_mean - 1) * 100 AS premium_pct FROM (
  SELECT city, snapshot, avg(price::DOUBLE) FILTER (WHERE dayofweek(date) IN (5, 6)) AS weekend_mean,
         avg(price::DOUBLE) FILTER (WHERE dayofweek(date) NOT IN (5, 6)) AS weekday_mean
  FROM {CV} WHERE is_available AND price IS NOT NULL GROUP BY ALL)
"""


def seasonality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay-month price and availability relative to the whole snapshot."""
    return N.seasonality_index(_cal(spark, tables_dir))


SEASONALITY_INDEX_SQL = f"""
WITH v AS {CV},
b AS (SELECT city, snapshot, avg(price::DOUBLE) AS bp, avg(is_available::INT) AS bs FROM v GROUP BY ALL),
m AS (SELECT city, snapshot, date_trunc('month', date)::DATE AS stay_month, avg(price::DOUBLE) AS mp,
             avg(is_available::INT) AS ms FROM v GROUP BY ALL)
SELECT m.city, m.snapshot, m.stay_month, mp / bp * 100 AS price_index,
       CASE WHEN bs <> 0 THEN ms / bs * 100 END AS availability_index
FROM m JOIN b USING (city, snapshot)
"""


def top_priced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten listings with the highest median available price per city snapshot."""
    return N.top_priced_listings(_cal(spark, tables_dir))


TOP_PRICED_LISTINGS_SQL = f"""
SELECT * FROM (
  SELECT city, snapshot, row_number() OVER (PARTITION BY city, snapshot ORDER BY median_price DESC, listing_id)::INT AS rank,
         listing_id, median_price
  FROM (SELECT city, snapshot, listing_id, quantile_cont(price::DOUBLE, 0.5)::DECIMAL(18,2) AS median_price
        FROM {CV} WHERE is_available AND price IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""


def most_booked_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten listings with most booked nights in the 30 days after their scrape day."""
    return N.most_booked_listings(_cal(spark, tables_dir))


MOST_BOOKED_LISTINGS_SQL = f"""
WITH n AS (SELECT *, min(date) OVER (PARTITION BY city, snapshot, listing_id) AS sd FROM {NIGHTS}),
b AS (SELECT city, snapshot, listing_id, count(*) FILTER (WHERE NOT any_available AND date - sd < 30)::BIGINT AS booked_30
      FROM n GROUP BY ALL)
SELECT * FROM (
  SELECT city, snapshot, row_number() OVER (PARTITION BY city, snapshot ORDER BY booked_30 DESC, listing_id)::INT AS rank,
         listing_id, booked_30 FROM b)
WHERE rank <= 10
"""


def forward_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unavailable share of the next 30, 60, 90 and 365 nights per listing snapshot."""
    return N.forward_occupancy(_cal(spark, tables_dir))


FORWARD_OCCUPANCY_SQL = f"""
WITH n AS (SELECT *, date - min(date) OVER (PARTITION BY city, snapshot, listing_id) AS lead FROM {NIGHTS})
SELECT city, snapshot, listing_id,
       count(*) FILTER (WHERE NOT any_available AND lead < 30)::INT AS booked_30,
       count(*) FILTER (WHERE NOT any_available AND lead < 60)::INT AS booked_60,
       count(*) FILTER (WHERE NOT any_available AND lead < 90)::INT AS booked_90,
       count(*) FILTER (WHERE NOT any_available AND lead < 365)::INT AS booked_365
FROM n GROUP BY ALL
"""


def price_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percentiles of available nightly prices per city snapshot."""
    return N.price_percentiles(_cal(spark, tables_dir))


PRICE_PERCENTILES_SQL = f"""
SELECT city, snapshot, count(*)::BIGINT AS n_prices,
       quantile_cont(price::DOUBLE, 0.1) AS p10, quantile_cont(price::DOUBLE, 0.25) AS p25,
       quantile_cont(price::DOUBLE, 0.5) AS p50, quantile_cont(price::DOUBLE, 0.75) AS p75,
       quantile_cont(price::DOUBLE, 0.9) AS p90
FROM {CV} WHERE is_available AND price IS NOT NULL GROUP BY ALL
"""


def long_stay_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of calendared listings that only take stays of 30 nights or more."""
    return N.long_stay_share(_cal(spark, tables_dir))


LONG_STAY_SHARE_SQL = """
SELECT city, snapshot, count(*)::BIGINT AS listings, count(*) FILTER (WHERE m >= 30)::BIGINT AS long_stay,
       count(*) FILTER (WHERE m >= 30) / count(*) AS share
FROM (SELECT city, snapshot, listing_id, min(minimum_nights) AS m FROM calendar_days GROUP BY ALL) GROUP BY ALL
"""


def inactive_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose whole calendar in a snapshot is unavailable."""
    return N.inactive_listings(_cal(spark, tables_dir))


INACTIVE_LISTINGS_SQL = f"""
SELECT city, snapshot, listing_id, count(DISTINCT date)::BIGINT AS days, min(date) AS first_date,
       max(date) AS last_date
FROM {CV} GROUP BY ALL HAVING NOT bool_or(is_available)
"""


def revenue_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked nights and their calendar price per listing and stay month."""
    return N.revenue_estimate(_cal(spark, tables_dir))


REVENUE_ESTIMATE_SQL = f"""
SELECT city, snapshot, listing_id, date_trunc('month', date)::DATE AS stay_month,
       count(*) FILTER (WHERE NOT any_available)::BIGINT AS booked_nights,
       count(*) FILTER (WHERE NOT any_available AND price IS NULL)::BIGINT AS unpriced_nights,
       coalesce(sum(price) FILTER (WHERE NOT any_available), 0)::DECIMAL(28,2) AS revenue
FROM {NIGHTS} GROUP BY ALL
"""


def booking_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly booked nights per stay date between consecutive snapshots of a city."""
    return N.booking_pickup(_cal(spark, tables_dir))


BOOKING_PICKUP_SQL = f"""
WITH v AS {CV},
d AS (SELECT city, snapshot, date, count(DISTINCT listing_id) FILTER (WHERE NOT is_available)::BIGINT AS booked
      FROM v GROUP BY ALL),
p AS (SELECT * FROM (SELECT city, snapshot, lag(snapshot) OVER (PARTITION BY city ORDER BY snapshot) AS previous_snapshot
      FROM (SELECT DISTINCT city, snapshot FROM v)) WHERE previous_snapshot IS NOT NULL)
SELECT c.city, c.snapshot, p.previous_snapshot, c.date, b.booked AS booked_before, c.booked AS booked_now,
       c.booked - b.booked AS pickup
FROM d c JOIN p USING (city, snapshot) JOIN d b ON b.city = c.city AND b.snapshot = p.previous_snapshot AND b.date = c.date
"""


def lead_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked share of nights by lead time from the scrape day, per city."""
    return N.lead_time_curve(_cal(spark, tables_dir))


LEAD_TIME_CURVE_SQL = f"""
SELECT city, lead_days, count(*)::BIGINT AS nights, count(*) FILTER (WHERE NOT is_available)::BIGINT AS booked,
       count(*) FILTER (WHERE NOT is_available) / count(*) AS booked_share
FROM (SELECT city, (date - min(date) OVER (PARTITION BY city, snapshot, listing_id))::INT AS lead_days, is_available
      FROM {CV}) GROUP BY ALL
"""


def inferred_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive unavailable nights per listing snapshot."""
    return N.inferred_stays(_cal(spark, tables_dir))


INFERRED_STAYS_SQL = f"""
SELECT city, snapshot, listing_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS nights
FROM (SELECT *, date - (row_number() OVER (PARTITION BY city, snapshot, listing_id ORDER BY date))::INT AS island
      FROM {NIGHTS} WHERE NOT any_available)
GROUP BY city, snapshot, listing_id, island
"""


_PAIRS_SQL = f"""
WITH n AS {NIGHTS},
p AS (SELECT * FROM (SELECT city, snapshot, lag(snapshot) OVER (PARTITION BY city ORDER BY snapshot) AS previous_snapshot
      FROM (SELECT DISTINCT city, snapshot FROM n)) WHERE previous_snapshot IS NOT NULL),
x AS (SELECT c.city, c.snapshot, p.previous_snapshot, c.listing_id, c.date, c.any_available, c.price,
             o.any_available AS was_available, o.price AS old_price
      FROM n c JOIN p USING (city, snapshot)
      JOIN n o ON o.city = c.city AND o.snapshot = p.previous_snapshot AND o.listing_id = c.listing_id AND o.date = c.date)
"""


def availability_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing nights whose availability changed between consecutive snapshots."""
    return N.availability_flips(_cal(spark, tables_dir))


AVAILABILITY_FLIPS_SQL = _PAIRS_SQL + """
SELECT city, snapshot, previous_snapshot, listing_id, date,
       CASE WHEN was_available THEN 'booked' ELSE 'released' END AS change
FROM x WHERE any_available <> was_available
"""


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly price changes between consecutive snapshots."""
    return N.price_changes(_cal(spark, tables_dir))


PRICE_CHANGES_SQL = _PAIRS_SQL + """
SELECT city, snapshot, previous_snapshot, listing_id, date, old_price, price AS new_price,
       (price - old_price)::DECIMAL(18,2) AS change,
       CASE WHEN old_price <> 0 THEN (price - old_price)::DOUBLE / old_price::DOUBLE * 100 END AS change_pct
FROM x WHERE price IS NOT NULL AND old_price IS NOT NULL AND price <> old_price
"""


def availability_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay dates whose available share departs sharply from the snapshot's median."""
    return N.availability_anomalies(_cal(spark, tables_dir))


AVAILABILITY_ANOMALIES_SQL = f"""
WITH s AS (SELECT city, snapshot, date, avg(is_available::INT) AS share FROM {CV} GROUP BY ALL),
m AS (SELECT city, snapshot, quantile_cont(share, 0.5) AS median_share FROM s GROUP BY ALL),
d AS (SELECT s.*, m.median_share, abs(share - median_share) AS dev FROM s JOIN m USING (city, snapshot)),
a AS (SELECT city, snapshot, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY ALL)
SELECT city, snapshot, date, share, median_share, (share - median_share) / (1.4826 * mad) AS score
FROM d JOIN a USING (city, snapshot)
WHERE mad > 0 AND abs(share - median_share) / (1.4826 * mad) > 3.5
"""


def city_market_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per city snapshot side by side."""
    return CMP.city_market_compare(_cal(spark, tables_dir), _lst(spark, tables_dir),
                                   read_table(spark, tables_dir, "markets"))


CITY_MARKET_COMPARE_SQL = f"""
WITH v AS {CV},
c AS (SELECT city, snapshot, avg(is_available::INT) AS available_share,
             quantile_cont(price::DOUBLE, 0.5) FILTER (WHERE is_available) AS median_price FROM v GROUP BY ALL),
s AS (SELECT DISTINCT city, snapshot FROM calendar_days),
i AS (SELECT city, snapshot, id, bool_or(coalesce(response_rate >= 0.85 AND review_score >= 0.85, false)) AS q
      FROM {CL} GROUP BY ALL),
l AS (SELECT city, snapshot, count(*) AS n, count(*) FILTER (WHERE q) AS nq FROM i GROUP BY ALL)
SELECT s.city, s.snapshot, mk.display_name, mk.currency, coalesce(l.n, 0)::BIGINT AS listings,
       c.available_share, c.median_price, l.nq / l.n AS qualified_share
FROM s LEFT JOIN c USING (city, snapshot) LEFT JOIN l USING (city, snapshot) LEFT JOIN markets mk ON mk.city = s.city
"""


def host_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of listings tied together through shared hosts or identical names."""
    return COMP.host_components(_lst(spark, tables_dir))


HOST_COMPONENTS_SQL = """
WITH RECURSIVE rows AS (
  SELECT id, host_id, lower(nfc_normalize(trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS k FROM listing_snapshots WHERE id IS NOT NULL
),
pairs AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM rows a JOIN rows b ON a.host_id = b.host_id
  UNION SELECT DISTINCT a.id, b.id FROM rows a JOIN rows b ON a.k = b.k
  UNION SELECT DISTINCT id, id FROM rows
),
walk(id, reach) AS (
  SELECT DISTINCT id, id FROM rows
  UNION SELECT p.dst, w.reach FROM walk w JOIN pairs p ON p.src = w.id
),
c AS (SELECT id, min(reach) AS component FROM walk GROUP BY id)
SELECT id, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM c
"""


def host_components_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the booked nights each group of tied listings holds, to find large operators behind many listings."""
    return COMP.component_bookings(_lst(spark, tables_dir), _cal(spark, tables_dir))


HOST_COMPONENTS_WEIGHTED_SQL = f"""
WITH v AS (SELECT *, rank() OVER (PARTITION BY listing_id, date ORDER BY snapshot DESC NULLS LAST) AS age FROM {CV}),
n AS (SELECT listing_id, date, NOT bool_or(is_available) AS booked FROM v WHERE age = 1 GROUP BY ALL),
g AS (SELECT component, count(DISTINCT c.id) AS listings, count(n.date) AS nights, count(*) FILTER (WHERE n.booked) AS booked_nights
      FROM ({HOST_COMPONENTS_SQL}) c LEFT JOIN n ON n.listing_id = c.id GROUP BY component)
SELECT *, booked_nights / nullif(nights, 0) AS booked_share,
       booked_nights / nullif(sum(booked_nights) OVER (), 0) AS market_share FROM g
"""


def listing_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids that probably post the same unit, grouped under the smallest id."""
    return COMP.listing_duplicates(_lst(spark, tables_dir))
