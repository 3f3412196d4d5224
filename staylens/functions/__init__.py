"""Column expressions shared by the jobs: cleaning, dates and labels."""

from staylens.functions.cleaning import (
    MISSING_TOKENS,
    PRICE_TYPE,
    date_unparseable,
    is_available,
    is_blank,
    last_year_month,
    month_label,
    months_apart,
    parse_compile_date,
    parse_iso_date,
    parse_price,
    parse_rate,
    price_or_raise,
    price_unparseable,
    rate_unparseable,
    tri_flag,
    url_host,
)
