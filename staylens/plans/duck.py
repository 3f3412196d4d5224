"""The cleaning rules as DuckDB SQL expressions, used to state query results independently.

Each function returns SQL text for one column expression. The reference
queries in the plan modules are built from these, so the rules read the same
in both engines.
"""

from __future__ import annotations

_DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_NUMBER_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
MISSING = "'', 'N/A', 'NaN', 'NA', 'null'"


def strip(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def price_text(c: str) -> str:
    return f"replace({strip(rf"regexp_replace({strip(c)}, '^\$+', '')")}, ',', '')"


def price(c: str) -> str:
    t = price_text(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL_TEXT}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def blank(c: str) -> str:
    return f"({c} IS NULL OR {strip(c)} = '')"


def price_bad(c: str) -> str:
    return f"(NOT {blank(c)} AND {price(c)} IS NULL)"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {strip(c)} IN ({MISSING}))"


def rate(c: str) -> str:
    t = strip(c)
    bare = strip(rf"regexp_replace({t}, '^%+|%+$', '', 'g')")
    num = f"(CASE WHEN regexp_full_match({bare}, '{_NUMBER_TEXT}') THEN TRY_CAST({bare} AS DOUBLE) END)"
    return (f"(CASE WHEN {missing(c)} THEN NULL WHEN contains({t}, '%') THEN {num} / 100.0 "
            f"ELSE {num} END)")


def rate_bad(c: str) -> str:
    return f"(NOT {missing(c)} AND {rate(c)} IS NULL)"


def iso_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) END)")


def avail(c: str) -> str:
    return f"coalesce({c} = 't', false)"


def calendar_values(table: str = "calendar_days") -> str:
    """Lenient calendar values: parsed date (rows without one dropped), flag, price."""
    return (f"(SELECT city, snapshot, listing_id, {iso_date('date')} AS date, "
            f"{avail('available')} AS is_available, {price('price')} AS price, "
            f"minimum_nights, maximum_nights, loaded_at FROM {table} "
            f"WHERE {iso_date('date')} IS NOT NULL)")


def daily_summary(keep_sold_out: bool = False, where: str = "TRUE") -> str:
    """The daily market summary as a query, written with window functions."""
    having = "TRUE" if keep_sold_out else "available >= 1"
    return f"""
WITH q AS (
  SELECT city, snapshot, id AS listing_id, accommodates FROM listing_snapshots
  WHERE {rate('host_response_rate')} >= 0.85 AND {rate('review_scores_rating')} >= 0.85 AND ({where})
),
c AS (
  SELECT c.city, c.snapshot, c.listing_id, {iso_date('c.date')} AS date,
         {avail('c.available')} AS is_available, {price('c.price')} AS price
  FROM calendar_days c
  WHERE ({where}) AND EXISTS (SELECT 1 FROM listing_snapshots l
                              WHERE l.city = c.city AND l.snapshot = c.snapshot)
),
e AS (
  SELECT c.*, q.accommodates FROM c LEFT JOIN q
    ON c.city = q.city AND c.snapshot = q.snapshot AND c.listing_id = q.listing_id
  WHERE c.date IS NOT NULL
),
w AS (
  SELECT *,
    sum(CASE WHEN is_available THEN price END) OVER (PARTITION BY city, snapshot, date) AS psum,
    count(CASE WHEN is_available THEN price END) OVER (PARTITION BY city, snapshot, date) AS pn
  FROM e
),
s AS (
  SELECT city, snapshot, date,
    count(*)::BIGINT AS total,
    count(*) FILTER (WHERE is_available)::BIGINT AS available,
    min(price) FILTER (WHERE k)::DOUBLE AS min_price,
    max(price) FILTER (WHERE k)::DOUBLE AS max_price,
    (sum(price) FILTER (WHERE k))::DOUBLE / count(*) FILTER (WHERE k) AS mean_price,
    stddev_samp(price::DOUBLE) FILTER (WHERE k) AS std_price,
    CASE WHEN count(*) FILTER (WHERE k) > 0
         THEN sum(coalesce(accommodates, 0)) FILTER (WHERE k) END::BIGINT AS total_accommodates
  FROM (SELECT *, coalesce(is_available AND price IS NOT NULL AND price * pn >= psum, false) AS k FROM w)
  GROUP BY city, snapshot, date
)
SELECT city, snapshot, date, available, total, available::DOUBLE / total AS available_ratio,
       min_price, max_price, mean_price, std_price, total_accommodates,
       (total - available)::BIGINT AS booked
FROM s WHERE {having}
"""


def clean_listings(table: str = "listing_snapshots") -> str:
    """Typed listings rows, rows with an unparseable rate, score or price left out."""
    hr, rs = "host_response_rate", "review_scores_rating"
    return (f"(SELECT city, snapshot, id, host_id, {rate(hr)} AS response_rate, "
            f"{rate(rs)} AS review_score, {price('price')} AS price, "
            f"CASE host_is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS is_superhost, "
            f"accommodates, room_type, neighbourhood, loaded_at FROM {table} "
            f"WHERE NOT {rate_bad(hr)} AND NOT {rate_bad(rs)} AND NOT {price_bad('price')})")


def listing_nights(table: str = "calendar_days") -> str:
    """One row per listing night: any available row, largest price, row count."""
    return (f"(SELECT city, snapshot, listing_id, date, bool_or(is_available) AS any_available, "
            f"max(price) AS price, count(*) AS rows FROM {calendar_values(table)} "
            f"GROUP BY city, snapshot, listing_id, date)")


def previous_snapshots(table: str) -> str:
    return (f"(SELECT city, snapshot, lag(snapshot) OVER (PARTITION BY city ORDER BY snapshot) "
            f"AS previous_snapshot FROM (SELECT DISTINCT city, snapshot FROM {table}))")


def listing_per_snapshot(table: str = "listing_snapshots") -> str:
    """One row per city, snapshot and id, the newest delivery first."""
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, snapshot, id ORDER BY "
            f"loaded_at DESC NULLS LAST, price DESC NULLS LAST, name ASC NULLS LAST, host_id DESC NULLS LAST, "
            f"room_type DESC NULLS LAST, accommodates DESC NULLS LAST, neighbourhood DESC NULLS LAST, "
            f"review_scores_rating DESC NULLS LAST) AS rk FROM {table}) WHERE rk = 1)")
