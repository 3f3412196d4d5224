"""Column expressions that turn raw snapshot text into typed values.

Everything here is a native Spark expression, so cleaning stays inside
whole-stage code generation; nothing is evaluated in Python. Trimming and
character removal use btrim/ltrim/translate and numbers are read with casts,
so no value goes through a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the snapshot files use for a missing rate or score.
MISSING_TOKENS = ["", "N/A", "NaN", "NA", "null"]

PRICE_TYPE = "decimal(18,2)"

# White space removed from both ends of a value: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def price_text(c: Column | str) -> Column:
    """Price text made ready to parse: trim, drop leading '$' signs, trim, drop commas."""
    t = F.ltrim(strip_ws(c), F.lit("$"))
    return F.translate(strip_ws(t), ",", "")


def parse_price(c: Column | str) -> Column:
    """Price text as decimal(18,2) rounded to cents; null when missing or unparseable.

    Most prices are a number after at most one '$'. Those are read as they are;
    only the others need characters removed first, which costs far more.
    """
    c = _col(c)
    bare = F.when(c.startswith("$"), F.substring(c, 2, 2**31 - 1)).otherwise(c)
    plain = F.when(~c.contains(","), bare.try_cast(PRICE_TYPE))
    return F.when(~(c.contains("e") | c.contains("E")), F.coalesce(plain, price_text(c).try_cast(PRICE_TYPE)))


def price_unparseable(c: Column | str) -> Column:
    """True when price text is present but does not parse."""
    return parse_price(c).isNull() & ~is_blank(c)


def price_or_raise(c: Column | str, name: str, strict: bool) -> Column:
    """parse_price, raising on the first unparseable value when strict."""
    parsed = parse_price(c)
    if not strict:
        return parsed
    return F.when(price_unparseable(c),
                  F.raise_error(F.concat(F.lit(f"unparseable {name}: "), _col(c).cast("string")))
                  ).otherwise(parsed)


def is_missing_token(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | strip_ws(c).isin(MISSING_TOKENS)


def parse_rate(c: Column | str) -> Column:
    """Rate or score text as a double.

    Text holding '%' loses its outer '%' signs and is divided by 100
    ('85%' is 0.85, '%90%' is 0.9); other numbers stay unscaled ('95' is 95,
    '4.5' is 4.5). Missing tokens and unparseable text give null, never NaN:
    the number is read as a decimal, which has no NaN or infinity.
    """
    t = strip_ws(c)
    bare = strip_ws(F.btrim(t, F.lit("%")))
    number = bare.try_cast("decimal(38,18)").cast("double")
    return (F.when(is_missing_token(c), F.lit(None).cast("double"))
            .when(t.contains("%"), number / F.lit(100.0))
            .otherwise(number))


def rate_unparseable(c: Column | str) -> Column:
    """True when rate text is neither missing nor a number."""
    return (~is_missing_token(c)) & parse_rate(c).isNull()


def parse_iso_date(c: Column | str) -> Column:
    """ISO yyyy-MM-dd text as a date; null when absent or not a real ISO date."""
    c = _col(c)
    shaped = ((F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
              & ~c.contains(" "))
    return F.when(shaped, c.try_cast("date"))


def date_unparseable(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & parse_iso_date(c).isNull()


def is_available(c: Column | str) -> Column:
    """Only the exact flag 't' is available; anything else, null included, is booked."""
    return F.coalesce(_col(c) == F.lit("t"), F.lit(False))


def tri_flag(c: Column | str) -> Column:
    """'t' is true, 'f' is false, anything else is null."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def parse_compile_date(c: Column | str) -> Column:
    """Publication dates like '05 March, 2021' or '5 March, 2021'."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]{1,2} [A-Za-z]+, [0-9]{4}$"),
                  F.try_to_date(t, "d MMMM, yyyy"))


def month_label(c: Column | str) -> Column:
    """Unpadded year-month label such as '2021-3'. Never sort on it."""
    return F.date_format(_col(c), "yyyy-M")


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both any day of month)."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def last_year_month(c: Column | str) -> Column:
    """The last 'dddd-dd' in a URL, or null when it has none."""
    found = F.regexp_extract(_col(c), r".*([0-9]{4}-[0-9]{2})", 1)
    return F.when(found != "", found)


def url_host(c: Column | str) -> Column:
    """Host part of a URL: between '://' and the next '/', lower-cased."""
    return F.lower(F.regexp_extract(_col(c), r"://([^/]*)", 1))
