"""Edge cases of flags, dummies, paging, rollover and deviations, on rows the
test builds."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.flags import job_text_flags
from adlens.operators.recode import memberships, slot_columns
from adlens.operators.reports import summary_stats
from adlens.plans.features import dummy_columns, first_slot_counts
from adlens.plans.pages import pages_until_watermark

D = dt.date


def test_text_flags_absent_values_and_case(spark):
    df = spark.createDataFrame(
        [("Females Only", "NA", "NA", None, [" English", "French"], ["Bachelor of Arts"]),
         ("Males", None, "Some Schooling at least", "Full Time", None, [])],
        "gender string, travel_frequency string, education_level string, job_type string, "
        "languages array<string>, requirements array<string>").withColumn("company", F.lit("NA"))
    rows = df.select(*job_text_flags()).collect()
    a, b = rows
    assert (a.gender_female, a.gender_male, a.some_travel, a.min_bachelors) == (1, 0, 0, 0)
    assert (a.language_english, a.language_arabic, a.requirement_bachelor, a.no_company_identity) == (1, 0, 1, 0)
    assert (b.gender_female, b.gender_male, b.min_bachelors, b.fulltime, b.requirement_bachelor) == (0, 1, 0, 1, 0)


def test_second_slot_category_gets_no_dummy(spark):
    df = spark.createDataFrame([(1, ["Sales", "IT"]), (2, ["IT"]), (3, ["Legal", "Sales", "Sales"])],
                               "id long, roles array<string>")
    slotted = slot_columns(df)
    vocab = first_slot_counts(slotted.withColumn("industry1", F.lit(None).cast("string")))
    assert vocab == {"role": {"IT": 1, "Legal": 1, "Sales": 1}, "industry": {}}
    wide = slotted.withColumn("industry1", F.lit(None).cast("string"))
    got = {r.id: r for r in wide.select("id", *dummy_columns(wide, "role", list(vocab["role"]))).collect()}
    assert (got[1].role_Sales, got[1].role_IT, got[1].role_Legal) == (1, 1, 0)
    long = sorted((r.id, r.category) for r in memberships(
        slotted.select("*", *[F.lit(None).cast("string").alias(f"industry{i}") for i in (1, 2, 3)]), ["id"])
        .collect())
    assert long == [(1, "IT"), (1, "Sales"), (2, "IT"), (3, "Legal"), (3, "Sales")]
    only_second = spark.createDataFrame([(1, ["Sales", "Art"])], "id long, roles array<string>")
    assert first_slot_counts(slot_columns(only_second).withColumn("industry1", F.lit(None).cast("string"))) \
        == {"role": {"Sales": 1}, "industry": {}}


def test_paging_stops_after_first_page_older_than_watermark(spark):
    fetched = dt.datetime(2018, 1, 1, 8, tzinfo=dt.timezone.utc)
    lasts = {1: D(2017, 12, 10), 2: D(2017, 12, 8), 3: D(2017, 12, 6), 4: D(2017, 12, 4)}
    cards = spark.createDataFrame(
        [("R", "S", "X", p, f"u{p}", fetched, pos, d - dt.timedelta(days=1 - pos)) for p, d in lasts.items()
         for pos in (0, 1)],
        "region string, subregion string, jobsector string, page_no int, url string, fetched_at timestamp, "
        "pos int, postdate date")
    fetches = cards.select("region", "subregion", F.col("jobsector").alias("sector"), "page_no", "url",
                           "fetched_at").distinct()
    wm = spark.createDataFrame([("R", "S", "X", D(2017, 12, 8))],
                               "region string, subregion string, sector string, watermark date")
    got = sorted((r.page_no, r.last_card_date) for r in pages_until_watermark(cards, wm, fetches).collect())
    assert got == [(1, D(2017, 12, 10)), (2, D(2017, 12, 8)), (3, D(2017, 12, 6))]


def test_one_row_day_has_null_deviation(spark):
    df = spark.createDataFrame([(D(2017, 12, 1), 5), (D(2017, 12, 2), 1), (D(2017, 12, 2), 3)],
                               "downloaddate date, n long")
    got = {r.downloaddate.day: r for r in summary_stats(df, ["n"]).collect()}
    assert got[1].mean == 5.0 and got[1].stddev is None
    assert got[2].mean == 2.0 and abs(got[2].stddev - 2 ** 0.5) < 1e-12


def test_categories_alike_get_their_own_dummies():
    from adlens.plans.features import dummy_names
    names = dummy_names("role", ["IT/Software", "IT-Software", "it software", "تسويق", "مبيعات", "Sales"])
    assert len({n.lower() for n in names.values()}) == 6 and names["Sales"] == "role_Sales"
