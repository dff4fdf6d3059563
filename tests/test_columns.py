"""Column expressions on small invented rows, including odd ones."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from adlens.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_slugs(spark):
    assert one(spark, C.slugify_subregion("v"), "Ramses + Ramses Extension") == "ramses-ramses-extension"
    assert one(spark, C.slugify_subregion("v"), "St. Catherine") == "st-catherine"
    assert one(spark, C.slugify_subregion("v"), "Monsha'a") == "monsha-a"
    assert one(spark, C.slugify_region("v"), "Red Sea") == "red-sea"
    assert one(spark, C.slugify_region("v"), "Kafr + Sheikh") == "kafr-sheikh"


def test_label_count_and_numbers(spark):
    name, count = C.split_label_count(F.col("v"))
    row = spark.createDataFrame([("Aswan (3133)",)], "v string").select(name.alias("n"), count.alias("c")).first()
    assert (row.n, row.c) == ("Aswan", 3133)
    assert one(spark, C.parse_number("v"), "3,500 EGP") == 3500
    assert one(spark, C.parse_number("v"), "Negotiable") is None
    assert one(spark, C.parse_number("v"), None) is None


def test_listing_dates(spark):
    df = spark.createDataFrame([("28 Dec", dt.date(2018, 1, 1)), ("Yesterday", dt.date(2018, 1, 1)),
                                ("5 Sep", dt.date(2017, 10, 1)), ("Today", dt.date(2018, 1, 1)),
                                ("29 Feb", dt.date(2018, 3, 1)), ("garbage", dt.date(2018, 1, 1))],
                               "t string, d date")
    got = [r[0] for r in df.select(C.resolve_listing_date(F.col("t"), F.col("d"))).collect()]
    assert got == [dt.date(2017, 12, 28), dt.date(2017, 12, 31), dt.date(2017, 9, 5), dt.date(2018, 1, 1),
                   None, None]


def test_job_post_time(spark):
    r = one(spark, C.job_post_datetime(F.col("v")), "Monday, December 4, 2017 at3:07PM")
    assert (r["date"], r["time"]) == (dt.date(2017, 12, 4), "15:07")
    r = one(spark, C.job_post_datetime(F.col("v")), "Friday, August 4, 2017 at 12:05AM")
    assert r["time"] == "00:05"
    assert one(spark, C.job_post_datetime(F.col("v")), "yesterday") is None


def test_download_stamp_is_cairo_time(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 12, 17, 22, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    row = df.select(C.download_date("t").alias("d"), C.download_time("t").alias("h")).first()
    assert (row.d, row.h) == (dt.date(2017, 12, 18), "00:30")


def test_experience_and_vacancies(spark):
    cases = {"2 to 4 years": (2, 4), "More than 5 years": (5, 30), "Less than 2 years": (0, 2),
             "3 years": (3, 3), "1 year": (0, 30), "5 to 10 years": (5, 10), "NA": (0, 30),
             " 7 years ": (7, 7)}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: r.e for r in df.select("v", C.parse_experience("v").alias("e")).collect()}
    for k, (lo, hi) in cases.items():
        assert (got[k]["min"], got[k]["max"]) == (lo, hi), k
    assert got[None] is None
    assert one(spark, C.parse_vacancies("v"), "12 open positions") == 12
    assert one(spark, C.parse_vacancies("v"), "1 open position") == 1
    assert one(spark, C.parse_vacancies("v"), "many") == 1
    assert one(spark, C.parse_vacancies("v"), None) is None


def test_places(spark):
    df = spark.createDataFrame([("Giza, Cairo",), ("Luxor",), ('"Smouha, Alexandria"',), (None,)], "v string")
    got = df.select(C.assign_place(C.normalize_address("v")).alias("p"),
                    C.normalize_address("v").alias("a")).collect()
    assert [r.p for r in got] == ["Giza", "Other", "Alexandria", None]
    assert got[2].a == "Smouha, Alexandria, Egypt"


def test_lists_and_slots(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,), ([" ['x' ", '"y"', ""],)], "v array<string>")
    rows = df.select(C.pack_list("v").alias("p"), C.list_count("v").alias("n"),
                     *C.first_slots("v", "s")).collect()
    assert [(r.p, r.n) for r in rows] == [("a>b", 2), (None, 0), (None, 0), (" ['x' >\"y\">", 3)]
    assert (rows[3].s1, rows[3].s2, rows[3].s3) == ("x", "y", None)
    back = spark.createDataFrame([("a>b",), ("",), (None,)], "v string").select(C.unpack_list("v")).collect()
    assert [r[0] for r in back] == [["a", "b"], [], None]


def test_salary(spark):
    assert one(spark, C.normalize_salary("v"), "Negotiable, plus bonus") == ["Negotiable", " plus bonus"]
    assert one(spark, C.normalize_salary("v"), "3,000 to 5,000 EGP") == ["3000 to 5000 EGP"]


def test_ids_and_links(spark):
    assert one(spark, C.ad_id_from_class("v"), "marginright5 link {id:1017000025} linkWithHash") == 1017000025
    assert one(spark, C.job_id_from_url("v"), "https://jobs.example/internship/1234-x?o=1") == 1234
    assert one(spark, C.job_id_from_url("v"), "https://jobs.example/jobs/x/1234") is None
    assert one(spark, C.short_ad_link("v"), "https://ads.example/en/ad/abc-ID.html#Daba") == "/ad/abc-ID.html"
    assert one(spark, C.strip_query("v"), "https://jobs.example/jobs/p/1-a?o=1&l=sp") == "https://jobs.example/jobs/p/1-a"


def test_clean_field_text(spark):
    assert one(spark, C.clean_field_text("v", "body"), "line one\r\nline two") == "line one >line two"
    assert one(spark, C.clean_field_text("v", "attribute"), "  Full\n  time ") == "Full time"
    assert one(spark, C.clean_field_text("v", "item"), " Teamwork; skills. ") == "teamwork skills"


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _python_listing_date(text, fetched):
    if text == "Today":
        return fetched
    if text == "Yesterday":
        return fetched - dt.timedelta(days=1)
    day, mon = text.split()
    m = MONTHS.index(mon) + 1
    year = fetched.year - 1 if m > fetched.month else fetched.year
    try:
        return dt.date(year, m, int(day))
    except ValueError:
        return None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.just("Today"), st.just("Yesterday"),
              st.builds(lambda d, m: f"{d} {m}", st.integers(1, 31), st.sampled_from(MONTHS))),
    st.dates(dt.date(2016, 1, 1), dt.date(2019, 12, 31))), min_size=1, max_size=20))
def test_listing_dates_match_python(spark, cases):
    df = spark.createDataFrame(cases, "t string, d date")
    got = [r[0] for r in df.select(C.resolve_listing_date(F.col("t"), F.col("d"))).collect()]
    assert got == [_python_listing_date(t, d) for t, d in cases]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="abAB .'()+?|-xا", min_size=1, max_size=12), min_size=1, max_size=10))
def test_subregion_slug_matches_python(spark, names):
    import re
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(C.slugify_subregion("v")).collect()]
    want = [re.sub("-+", "-", re.sub(r"[\s()+?|'.]", "-", n.lower())) for n in names]
    assert got == want
