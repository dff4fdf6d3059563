"""Explicit schemas of the stored tables and of the page table.

Keys are listed with each table; Spark enforces none, so the maintenance
operators do.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampType()
AS = T.ArrayType(T.StringType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REGION_COUNTS = _struct(
    ("downloaddate", D), ("downloadtime", S), ("region", S), ("freg", S),
    ("subregion", S), ("fsubreg", S), ("totalregposts", L), ("subposts", L))

SECTOR_COUNTS = _struct(
    ("downloaddate", D), ("downloadtime", S), ("region", S), ("freg", S),
    ("subregion", S), ("fsubreg", S), ("sector", S), ("urlregsector", S),
    ("totalposts", L))

AD_INDEX = _struct(
    ("region", S), ("freg", S), ("subregion", S), ("fsubreg", S), ("jobsector", S),
    ("postdate", D), ("uniqueadid", L), ("i_photo", I), ("i_featured", I),
    ("urllinkshort", S))

AD_SNAPSHOTS = _struct(
    ("downloaddate", D), ("downloadtime", S), ("uniqueadid", L), ("postdate", D),
    ("posttime", S), ("pageviews", L), ("title", S), ("experiencelevel", S),
    ("educationlevel", S), ("type", S), ("employtype", S), ("compensation", L),
    ("description", S), ("textlanguage", S), ("userhref", S), ("username", S),
    ("userjoinyear", I), ("userjoinmt", S), ("emailavail", I), ("phoneavail", I),
    ("adstatus", S))

JOB_INDEX = _struct(
    ("uniqueid", L), ("urls", S), ("urlpostdatetime", S), ("postdate", D))

JOB_SNAPSHOTS = _struct(
    ("uniqueid", L), ("postdate", D), ("posttime", S), ("downloaddate", D),
    ("downloadtime", S), ("stat", S), ("jobtitle", S), ("company", S), ("location", S),
    ("num_applicants", L), ("num_vacancies", L), ("num_seen", L),
    ("num_shortlisted", L), ("num_rejected", L), ("experience_needed", S),
    ("career_level", S), ("job_type", S), ("salary", AS), ("education_level", S),
    ("gender", S), ("travel_frequency", S), ("languages", AS), ("vacancies", S),
    ("roles", AS), ("keywords", AS), ("requirements", AS), ("industries", AS))

JOB_ARCHIVE = JOB_SNAPSHOTS

JOB_ARRIVALS = T.StructType(JOB_SNAPSHOTS.fields + [
    T.StructField("arrived_at", TS, True), T.StructField("source_file", S, True)])

TRANSLATIONS = _struct(("text", S), ("english", S))

CATEGORY_MAP = _struct(("kind", S), ("line_no", I), ("raw_value", S), ("mapped_value", S))

WORD_TAGS = _struct(("word", S), ("tag", S))

FETCHED_PAGES = _struct(
    ("url", S), ("html", S), ("fetched_at", TS), ("kind", S), ("page_no", I),
    ("region", S), ("subregion", S), ("sector", S), ("ad_id", L), ("post_date", D),
    ("job_id", L))

SCHEMAS: dict[str, T.StructType] = {
    "region_counts": REGION_COUNTS,
    "sector_counts": SECTOR_COUNTS,
    "ad_index": AD_INDEX,
    "ad_snapshots": AD_SNAPSHOTS,
    "job_index": JOB_INDEX,
    "job_snapshots": JOB_SNAPSHOTS,
    "job_archive": JOB_ARCHIVE,
    "job_arrivals": JOB_ARRIVALS,
    "translations": TRANSLATIONS,
    "category_map": CATEGORY_MAP,
    "word_tags": WORD_TAGS,
    "fetched_pages": FETCHED_PAGES,
    "later_pages": FETCHED_PAGES,
}

KEYS: dict[str, list[str]] = {
    "region_counts": ["downloaddate", "region", "subregion"],
    "sector_counts": ["downloaddate", "region", "subregion", "sector"],
    "ad_index": ["uniqueadid", "postdate"],
    "ad_snapshots": ["downloaddate", "uniqueadid", "postdate"],
    "job_index": ["uniqueid", "postdate"],
    "job_snapshots": ["uniqueid", "postdate", "downloaddate"],
    "job_archive": ["uniqueid", "postdate", "downloaddate"],
}

# The seven tables a collection run maintains, in their usual order.
STORED_TABLES = ["region_counts", "sector_counts", "ad_index", "ad_snapshots",
                 "job_index", "job_snapshots", "job_archive"]

JOB_KEY = KEYS["job_snapshots"]
HISTORY_KEY = ["tier"] + JOB_KEY
