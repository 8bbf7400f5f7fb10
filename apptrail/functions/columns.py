"""Column expressions shared by every job.

All helpers take and return `Column`s and use only built-in Spark functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space characters stripped from extracted text (Unicode white
# space plus the information separators U+001C..U+001F), in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Date layouts found in changelog and rating-series text, tried in order.
DATE_FORMATS = ("MMM d, yyyy", "MMMM d, yyyy", "M/d/yyyy", "yyyy-MM-dd")

# Fixed download-history column names; a tile key equal to one of them gets
# the prefix 'tile_' so it cannot overwrite the fixed column.
FIXED_COLUMNS = (
    "app_name", "date", "status", "description", "installs", "update",
    "release_date", "release_description", "latest_date", "latest_installs",
    "previous_date", "previous_installs", "inserted_at", "app_category",
    "release_year",
)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip(x) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_c(x), F.lit(WHITESPACE))


def rstrip(x) -> Column:
    """Remove trailing Unicode white space."""
    return F.rtrim(_c(x), F.lit(WHITESPACE))


def strip_to_null(x) -> Column:
    """Strip; an empty result becomes NULL."""
    return F.nullif(strip(x), F.lit(""))


def first_group(x, pattern: str) -> Column:
    """First capture group of the first match, NULL without a match.

    Unlike `regexp_extract`, an empty capture stays `''`.
    """
    return F.get(F.regexp_extract_all(_c(x), F.lit(pattern), 1), 0)


def parse_clean_date(s) -> Column:
    """Parse already stripped, non-blank date text to midnight (TIMESTAMP_NTZ).

    Each value is parsed only in the layout its shape allows (ISO, numeric
    month/day/year, or month name), which gives the same result as trying
    every layout but without a failed parse per row.
    """
    s = _c(s)
    d = (F.when(s.rlike(r"^[0-9]{4}-"), F.try_to_date(s, "yyyy-MM-dd"))
         .when(s.rlike(r"^[0-9]{1,2}/"), F.try_to_date(s, "M/d/yyyy"))
         .when(s.rlike(r"^\p{L}{3} "), F.coalesce(F.try_to_date(s, "MMM d, yyyy"),
                                                  F.try_to_date(s, "MMMM d, yyyy")))
         .otherwise(F.try_to_date(s, "MMMM d, yyyy")))
    return d.cast("timestamp_ntz")


def parse_date(x) -> Column:
    """Parse date text in any known layout (stripped first) to midnight.

    NULL for NULL, blank or unparseable text.
    """
    return parse_clean_date(strip_to_null(x))


def is_bad_date(x) -> Column:
    """True when the text is not blank yet parses in no known layout."""
    return strip_to_null(x).isNotNull() & parse_date(x).isNull()


def extract_installs(description) -> Column:
    """On the first line holding 'installs': from line start through its last 'installs'.

    The pattern is anchored at line starts, which gives the same leftmost
    match as an unanchored one but in linear time on long lines.
    """
    d = _c(description)
    return F.when(d.contains("installs"), F.regexp_substr(d, F.lit("(?dm)^.*installs")))


def extract_version(description) -> Column:
    """From the first 'Version' to the end of its line."""
    d = _c(description)
    return F.when(d.contains("Version"), F.regexp_substr(d, F.lit("(?d)Version.*")))


def installs_bucket(installs) -> Column:
    """Milestone text with every 'installs' deleted, spaces kept ('5,000+ ')."""
    return F.replace(_c(installs), F.lit("installs"), F.lit(""))


def digits_floor(text) -> Column:
    """The digits of a bucket read as an integer; NULL when there are none."""
    d = F.regexp_replace(_c(text), r"[^0-9]", "")
    return F.nullif(d, F.lit("")).try_cast("bigint")


def extract_category(release_description, whole_words: bool = False) -> Column:
    """Category between the first 'in' and the line's last 'for', stripped of
    the characters a, p, _, c, t, e, g, o, r, y (spaces kept).

    With `whole_words`, 'in' and 'for' must be whole words and the result is
    stripped of white space instead ('Version 1.0 in Tools for Free' gives
    'Tools'); NULL without a match.
    """
    if whole_words:
        return strip(first_group(release_description, r"(?d)\bin\b(.*)\bfor\b"))
    raw = first_group(release_description, "(?d)in(.*)for")
    return F.btrim(raw, F.lit("app_category"))


def tile_key(tooltip, prefix_fixed: bool = True) -> Column:
    """Clean tile label: strip, delete '.', spaces to '_', lower-case. With
    `prefix_fixed`, a key equal to a fixed column name gets the prefix 'tile_'."""
    k = F.lower(F.translate(strip(tooltip), " .", "_"))
    if not prefix_fixed:
        return k
    return F.when(k.isin(*FIXED_COLUMNS), F.concat(F.lit("tile_"), k)).otherwise(k)


def tile_value(text) -> Column:
    """Strip, then turn each three consecutive newlines into one space."""
    return F.replace(strip(text), F.lit("\n\n\n"), F.lit(" "))


def app_name_from_url(url) -> Column:
    """Last '/' piece of a URL: query kept, '' after a trailing slash."""
    return F.substring_index(_c(url), "/", -1)


def developer_id(url) -> Column:
    """Second '='-piece of the URL query (after the first '?', before '#'),
    right-stripped; NULL when the URL has no query or the query no '='."""
    m = F.regexp_extract_all(_c(url), F.lit(r"^[^?#]*\?([^#]*)"), 1)
    query = F.get(m, 0)
    return rstrip(F.get(F.split(query, "="), 1))


def developer_url(url, base: str) -> Column:
    """Statistics-site listing URL of a store developer URL."""
    return F.concat(F.lit(base), developer_id(url), F.lit("/"))


def developer_slug(dev_id) -> Column:
    """Developer id with every '+' and then every '%20' deleted."""
    return F.replace(F.replace(_c(dev_id), F.lit("+"), F.lit("")), F.lit("%20"), F.lit(""))


def whole_days(start, end) -> Column:
    """Whole days elapsed from start to end (both timestamps)."""
    return F.timestamp_diff("DAY", _c(start), _c(end)).cast("int")
