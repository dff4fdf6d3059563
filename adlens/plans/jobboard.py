"""Job-board history columns: flags, experience, vacancies, slots, places,
recoding, list packing, ages and per-day statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import (assign_place, days_posted, flag, list_count,
                                      normalize_address, pack_list, parse_experience,
                                      parse_vacancies, MAIN_CITIES)
from adlens.functions.flags import job_text_flags as job_flag_columns
from adlens.operators.recode import (mapping_literals, memberships, recode_items,
                                     resolve_mapping, slot_columns)
from adlens.operators.reports import non_null_counts, summary_stats
from adlens.schemas import HISTORY_KEY
from adlens.session import new_work_dir
from adlens.sources.csv_io import read_csv_typed, write_csv
from adlens.sources.tables import read_history, read_table

COUNTERS = ["num_applicants", "num_vacancies", "num_seen", "num_shortlisted", "num_rejected"]


def job_history_union(spark: SparkSession, root: str) -> DataFrame:
    """Live and archived snapshots stacked by column name; duplicates stay."""
    h = read_history(spark, root)
    return h.select("tier", "uniqueid", "postdate", "downloaddate", "stat", "num_applicants",
                    "company", "roles")


def job_text_flags(spark: SparkSession, root: str) -> DataFrame:
    """Hidden company, job type, education, gender, travel, language and
    degree-mention flags per history row."""
    h = read_history(spark, root)
    return h.select(*HISTORY_KEY, *job_flag_columns())


def job_experience_range(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum years of experience per history row."""
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "experience_needed"])
    e = parse_experience("experience_needed")
    return h.select(*HISTORY_KEY, e["min"].alias("experience_min"), e["max"].alias("experience_max"))


def job_vacancy_count(spark: SparkSession, root: str) -> DataFrame:
    """Open positions stated by each history row."""
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "vacancies"])
    return h.select(*HISTORY_KEY, parse_vacancies("vacancies").alias("open_positions"))


def job_first_slots(spark: SparkSession, root: str) -> DataFrame:
    """First three roles and industries as columns."""
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "roles", "industries"])
    return slot_columns(h).select(*HISTORY_KEY, "role1", "role2", "role3",
                                  "industry1", "industry2", "industry3")


def location_columns(location="location") -> list:
    address = normalize_address(location)
    place = assign_place(address)
    loc = F.col(location)
    return [address.alias("address"), place.alias("place"),
            *[flag(loc.isNotNull() & (place == c)).alias(c.lower()) for c in ["Cairo", "Giza", "Alexandria"]],
            flag(loc.isNotNull() & ~place.isin(MAIN_CITIES)).alias("other_region")]


def job_location_assign(spark: SparkSession, root: str) -> DataFrame:
    """Normalised address, one of twelve places, and main-city flags."""
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "location"])
    return h.select(*HISTORY_KEY, *location_columns())


def job_days_posted(spark: SparkSession, root: str) -> DataFrame:
    """Age in days of each history row's ad at its download date."""
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate"])
    return h.select(*HISTORY_KEY, days_posted("postdate", "downloaddate").cast("int").alias("days_posted"))


def requirements_packing(spark: SparkSession, root: str) -> DataFrame:
    """Item count and '>'-joined text of each row's requirements."""
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "requirements"])
    return h.select(*HISTORY_KEY, list_count("requirements").alias("requirements_num"),
                    pack_list("requirements").alias("requirements_text"))


def category_map_resolve(spark: SparkSession, root: str) -> DataFrame:
    """One mapped class per (kind, raw value); the later line wins."""
    return resolve_mapping(read_table(spark, root, "category_map"))


def job_category_recode(spark: SparkSession, root: str) -> DataFrame:
    """Roles and industries recoded into broad classes; unmapped values pass."""
    resolved = resolve_mapping(read_table(spark, root, "category_map"))
    maps = mapping_literals(resolved)
    empty = F.create_map().cast("map<string,string>")
    roles_map, ind_map = maps.get("role", empty), maps.get("industry", empty)
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "roles", "industries"])
    return h.select(*HISTORY_KEY, recode_items(F.col("roles"), roles_map).alias("roles_mapped"),
                    recode_items(F.col("industries"), ind_map).alias("industries_mapped"))


def role_industry_dummies(spark: SparkSession, root: str) -> DataFrame:
    """Multi-hot membership (long form) over first-slot categories."""
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "roles", "industries"])
    return memberships(slot_columns(h), HISTORY_KEY).select(*HISTORY_KEY, "kind", "category")


def job_daily_nonnull_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per download date, non-NULL counts of the other 26 snapshot columns
    over the stacked history; written as CSV with a header."""
    h = read_history(spark, root).drop("tier")
    counts = non_null_counts(h, "downloaddate")
    path = out_dir or new_work_dir(spark, "job_daily_nonnull_counts")
    write_csv(counts, path)
    return read_csv_typed(spark, path, counts.schema)


def job_daily_mean_std(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per download date, mean and sample deviation of the five counters;
    written as CSV with a header."""
    h = read_history(spark, root, ["downloaddate"] + COUNTERS)
    stats = summary_stats(h, COUNTERS, "downloaddate")
    path = out_dir or new_work_dir(spark, "job_daily_mean_std")
    write_csv(stats, path)
    return read_csv_typed(spark, path, stats.schema)
