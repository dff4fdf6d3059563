"""Native column expressions for the ad and job tables.

Each function takes and returns a ``Column``; none of them needs a UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: ColumnOrName, chars_class: str) -> Column:
    """Remove leading and trailing characters of a regex character class."""
    return F.regexp_replace(_c(c), rf"^[{chars_class}]+|[{chars_class}]+$", "")


def trim_ws(c: ColumnOrName) -> Column:
    """Trim any Unicode whitespace (``trim`` leaves tabs and line breaks)."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c: ColumnOrName) -> Column:
    """Collapse whitespace runs, line breaks included, to one space; trim."""
    return trim_ws(F.regexp_replace(_c(c), r"(?U)\s+", " "))


def clean_field_text(c: ColumnOrName, style: str) -> Column:
    """Text cleaning by field kind.

    'body': carriage returns become spaces and line feeds become '>' (the
    stored line separator).  'attribute': whitespace runs, line breaks
    included, collapse to one space and the ends are trimmed.  'item':
    lower case, surrounding whitespace and dots trimmed, ';' removed.
    """
    t = _c(c)
    if style == "body":
        return F.regexp_replace(F.regexp_replace(t, "\r", " "), "\n", ">")
    if style == "attribute":
        return collapse_ws(t)
    if style == "item":
        return F.regexp_replace(F.regexp_replace(F.lower(t), ";", ""), r"(?U)^[\s.]+|[\s.]+$", "")
    raise ValueError(f"unknown style {style}")


# -- slugs and counts ------------------------------------------------------------

def slugify_region(name: ColumnOrName) -> Column:
    """Region slug: lower case, each whitespace run (and a '+ ' after it) to '-'."""
    return F.regexp_replace(F.lower(_c(name)), r"\s+(\+ )?", "-")


def slugify_subregion(name: ColumnOrName) -> Column:
    """Subregion slug: whitespace, ( ) + ? | ' and . become '-', dashes collapse."""
    dashed = F.regexp_replace(F.lower(_c(name)), r"[\s()+?|'.]", "-")
    return F.regexp_replace(dashed, "-+", "-")


def parse_number(text: ColumnOrName) -> Column:
    """Integer from text such as '3,500 EGP' or '1,204'; anything else is NULL."""
    cleaned = F.regexp_replace(F.regexp_replace(_c(text), ",", ""), "EGP", "")
    cleaned = trim_ws(cleaned)
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("long"))


def split_label_count(text: ColumnOrName) -> tuple[Column, Column]:
    """'Name (1,234)' to (trimmed name, 1234)."""
    pattern = r"(?s)^\s*(.*?)\s*\(([0-9,]+)\)\s*$"
    t = _c(text)
    has = t.rlike(pattern)
    name = F.when(has, F.regexp_extract(t, pattern, 1)).otherwise(trim_ws(t))
    count = F.when(has, parse_number(F.regexp_extract(t, pattern, 2)))
    return name, count


# -- dates and times --------------------------------------------------------------

def local_seconds(ts: ColumnOrName, tz: str = "Africa/Cairo") -> Column:
    """Seconds since the epoch of the wall clock in ``tz`` (session zone free)."""
    return F.unix_seconds(F.from_utc_timestamp(_c(ts), tz))


def download_date(ts: ColumnOrName, tz: str = "Africa/Cairo") -> Column:
    """Local calendar date of a UTC instant."""
    return F.date_from_unix_date(F.floor(local_seconds(ts, tz) / 86400).cast("int"))


def download_time(ts: ColumnOrName, tz: str = "Africa/Cairo") -> Column:
    """Local 'HH:MM' wall-clock time of a UTC instant."""
    secs = F.pmod(local_seconds(ts, tz), F.lit(86400))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(secs, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0")
    return F.concat(hh, F.lit(":"), mm)


def resolve_listing_date(text: ColumnOrName, fetched_on: ColumnOrName) -> Column:
    """Card date 'Today', 'Yesterday' or 'd Mon' against the fetch date.

    A month later than the fetch month belongs to the previous year;
    impossible dates give NULL.
    """
    t = trim_ws(text)
    day = _c(fetched_on)
    # Month of a 'd Mon' text, read in a leap year so 29 Feb is accepted here.
    probe = F.try_to_date(F.concat(F.lit("2000 "), t), "yyyy d MMM")
    year = F.when(F.month(probe) > F.month(day), F.year(day) - 1).otherwise(F.year(day))
    dated = F.try_to_date(F.concat(year.cast("string"), F.lit(" "), t), "yyyy d MMM")
    return (F.when(t == "Today", day)
            .when(t == "Yesterday", F.date_sub(day, 1))
            .when(probe.isNotNull(), dated))


def job_post_datetime(text: ColumnOrName) -> Column:
    """'Monday, December 4, 2017 at 3:07PM' (space after 'at' optional) to a
    'yyyy-MM-dd HH:mm' string; the weekday is ignored and AM/PM honoured."""
    t = trim_ws(text)
    no_day = F.regexp_replace(t, r"^[A-Za-z]+,\s*", "")
    m = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\s*at\s*([0-9]{1,2}):([0-9]{2})\s*([AaPp][Mm])$"
    month = F.regexp_extract(no_day, m, 1)
    date = F.try_to_date(F.concat_ws(" ", month, F.regexp_extract(no_day, m, 2),
                                     F.regexp_extract(no_day, m, 3)), "MMMM d yyyy")
    hour12 = F.regexp_extract(no_day, m, 4).try_cast("int")
    minute = F.regexp_extract(no_day, m, 5).try_cast("int")
    pm = F.upper(F.regexp_extract(no_day, m, 6)) == "PM"
    hour = F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    valid = (no_day.rlike(m) & date.isNotNull() & hour12.between(1, 12) & minute.between(0, 59))
    hhmm = F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(minute.cast("string"), 2, "0"))
    return F.when(valid, F.struct(date.alias("date"), hhmm.alias("time")))


def ad_posted_at(text: ColumnOrName) -> Column:
    """Classifieds header 'at 14:05, 7 December 2017, Ad ID: 123' to
    struct(date, time, ad_id)."""
    m = r"at\s*([0-9]{1,2}):([0-9]{2}),\s*([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4}),\s*Ad ID:\s*([0-9]+)"
    t = _c(text)
    hh = F.regexp_extract(t, m, 1).try_cast("int")
    mm = F.regexp_extract(t, m, 2).try_cast("int")
    date = F.try_to_date(F.concat_ws(" ", F.regexp_extract(t, m, 3), F.regexp_extract(t, m, 4),
                                     F.regexp_extract(t, m, 5)), "d MMMM yyyy")
    hhmm = F.concat(F.lpad(hh.cast("string"), 2, "0"), F.lit(":"), F.lpad(mm.cast("string"), 2, "0"))
    ok = t.rlike(m) & hh.between(0, 23) & mm.between(0, 59)
    return F.when(ok, F.struct(date.alias("date"), hhmm.alias("time"),
                               F.regexp_extract(t, m, 6).try_cast("long").alias("ad_id")))


def member_since(text: ColumnOrName) -> Column:
    """'On site since August 2010' to struct(month name, year)."""
    m = r"since\s+([A-Za-z]+)\s+([0-9]{4})"
    t = _c(text)
    return F.when(t.rlike(m), F.struct(F.regexp_extract(t, m, 1).alias("month"),
                                       F.regexp_extract(t, m, 2).try_cast("int").alias("year")))


def days_posted(post_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Age of an ad in whole days at ``as_of``."""
    return F.datediff(_c(as_of), _c(post_date))


# -- urls and ids ---------------------------------------------------------------------

def ad_id_from_class(cls: ColumnOrName) -> Column:
    """Ad id from a '{id:123}' class token."""
    return F.regexp_extract(_c(cls), r"\{id:([0-9]+)\}", 1).try_cast("long")


def job_id_from_url(url: ColumnOrName) -> Column:
    """Job id: the digits right after '/jobs/p/' or '/internship/'."""
    return F.nullif(F.regexp_extract(_c(url), r"/(?:jobs/p|internship)/([0-9]+)", 1),
                    F.lit("")).try_cast("long")


def strip_query(url: ColumnOrName) -> Column:
    """URL without its '?' query."""
    return F.regexp_replace(_c(url), r"\?.*$", "")


def short_ad_link(url: ColumnOrName) -> Column:
    """An ad link from '/ad/' on, as the ad index stores it, without '#' fragment or '?' query."""
    return F.nullif(F.regexp_extract(_c(url), r"/ad/[^#?]*", 0), F.lit(""))


# -- lists -------------------------------------------------------------------------------

def pack_list(items: ColumnOrName, sep: str = ">") -> Column:
    """Items joined by ``sep``; NULL for a NULL or empty list."""
    c = _c(items)
    return F.when(F.size(c) > 0, F.array_join(c, sep))


def unpack_list(text: ColumnOrName, sep: str = ">") -> Column:
    """Inverse of :func:`pack_list`: '' gives an empty list, NULL stays NULL."""
    t = _c(text)
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
            .when(t == "", F.array().cast("array<string>"))
            .otherwise(F.split(t, re.escape(sep), -1)))


def list_count(items: ColumnOrName) -> Column:
    """Number of items, 0 for NULL."""
    return F.when(_c(items).isNull(), 0).otherwise(F.size(_c(items))).cast("int")


def slot(items: ColumnOrName, i: int) -> Column:
    """Item ``i`` (0-based) trimmed of whitespace, brackets and quotes; NULL if
    missing or left empty."""
    return F.nullif(strip_chars(F.get(_c(items), i), r"\s\[\]\"'"), F.lit(""))


def first_slots(items: ColumnOrName, prefix: str, n: int = 3) -> list[Column]:
    return [slot(items, i).alias(f"{prefix}{i + 1}") for i in range(n)]


def normalize_salary(text: ColumnOrName) -> Column:
    """A list of the comma-separated items (kept as written, leading spaces
    included) when one of them is exactly 'Negotiable'; otherwise one item
    with the thousands commas removed."""
    t = _c(text)
    items = F.split(t, ",")
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
            .when(F.array_contains(items, "Negotiable"), items)
            .otherwise(F.array(F.regexp_replace(t, ",", ""))))


# -- job attributes ----------------------------------------------------------------------

def absent(c: ColumnOrName) -> Column:
    """True when a job-board attribute is NULL or the literal 'NA'."""
    return _c(c).isNull() | (_c(c) == "NA")


def parse_experience(text: ColumnOrName) -> Column:
    """Years asked: struct(min, max).

    'a to b years' is (a, b); 'More than a years' (a, 30); 'Less than b years'
    (0, b); 'a years' (a, a); anything else (0, 30); NULL stays NULL.
    """
    t = trim_ws(text)
    rules = [
        (r"^([0-9]+) to ([0-9]+) years$", 1, 2),
        (r"^More than ([0-9]+) years$", 1, None),
        (r"^Less than ([0-9]+) years$", None, 1),
        (r"^([0-9]+) years$", 1, 1),
    ]
    lo = hi = None
    for pattern, gmin, gmax in reversed(rules):
        vmin = F.regexp_extract(t, pattern, gmin).try_cast("int") if gmin else F.lit(0)
        vmax = F.regexp_extract(t, pattern, gmax).try_cast("int") if gmax else F.lit(30)
        if lo is None:
            lo = F.when(t.rlike(pattern), vmin).otherwise(F.lit(0))
            hi = F.when(t.rlike(pattern), vmax).otherwise(F.lit(30))
        else:
            lo = F.when(t.rlike(pattern), vmin).otherwise(lo)
            hi = F.when(t.rlike(pattern), vmax).otherwise(hi)
    return F.when(t.isNotNull(), F.struct(lo.alias("min"), hi.alias("max")))


def parse_vacancies(text: ColumnOrName) -> Column:
    """Open positions from 'n open position(s)'; 1 otherwise; NULL stays NULL."""
    t = trim_ws(text)
    pattern = r"^([0-9]+) open positions?$"
    return (F.when(t.isNull(), F.lit(None).cast("long"))
            .when(t.rlike(pattern), F.regexp_extract(t, pattern, 1).try_cast("long"))
            .otherwise(F.lit(1).cast("long")))


# Places searched in job addresses, in list order; the last match wins.
PLACES = ["Alexandria", "Assuit", "Cairo", "Gharbia", "Giza", "Ismailia",
          "Kafr Alsheikh", "Matruh", "Monufya", "Port Said", "Sharqia", "Qalubia"]
MAIN_CITIES = ["Cairo", "Giza", "Alexandria"]


def normalize_address(location: ColumnOrName, country: str = "Egypt") -> Column:
    """Location trimmed of whitespace and double quotes, with ', Egypt'
    appended unless the country name is already there."""
    a = strip_chars(location, r"\s\"")
    return F.when(a.contains(country), a).otherwise(F.concat(a, F.lit(f", {country}")))


def assign_place(address: ColumnOrName, places: Sequence[str] = PLACES,
                 default: str = "Other") -> Column:
    """The last place in list order contained in the address, else ``default``."""
    a = _c(address)
    hits = [F.when(a.contains(p), F.lit(p)) for p in reversed(list(places))]
    return F.when(a.isNotNull(), F.coalesce(*hits, F.lit(default)))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(cond, 1).otherwise(0).cast("int")
