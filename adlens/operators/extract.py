"""Page extraction jobs: fetched pages to typed rows.

Python runs only in the per-page parsers of :mod:`adlens.operators.pages`,
wrapped in UDFs that take a few pages at a time and return arrays of raw-string
records.  Page context stays in the JVM; ``posexplode`` gives each record its
position on the page, and every parse, cast, date resolution and
de-duplication is a native expression or aggregate.  Filters on ``kind`` and
NULL html run before the UDF, so only the pages a job needs cross into Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions import columns as C
from adlens.functions import html as _html
from adlens.operators import pages

# The page parsers travel with the UDFs by value, so executors can run them
# without the package being installed or shipped separately.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(pages)

S = T.StringType()


def _record_type(fields: Sequence[str], extra: Sequence[T.StructField] = ()) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(f, S, True) for f in fields] + list(extra)))


def page_udf(parser: Callable[[str], list[dict]], rtype: T.ArrayType):
    """UDF: html -> array of records (empty for NULL html).

    It takes plain rows, which reach Python about a hundred at a time.  An Arrow batch
    counts rows, not bytes: it would hold thousands of pages and all their records at once.
    """
    return F.udf(lambda html: [] if html is None else parser(html), rtype, useArrow=False)


ATTR = T.ArrayType(T.StructType([T.StructField("label", S), T.StructField("value", S)]))
LIST = T.ArrayType(S)

SITEMAP = page_udf(pages.sitemap, _record_type(["region_text", "subregion_text"]))
SUBREGION = page_udf(pages.subregion, _record_type(["sector", "href", "counter"]))
LISTING = page_udf(pages.listing, _record_type(["id_class", "href", "date_text", "img_src", "featured"]))
PAGER = page_udf(pages.pager, _record_type(["pager_class"]))
SEARCH = page_udf(pages.search, _record_type(["href", "time_title"]))
NEXT_LINK = page_udf(pages.next_link, _record_type(["next_url"]))
LISTING_OUTLINE = page_udf(pages.listing_outline, _record_type(["pager_class"], [T.StructField("date_texts", LIST)]))
SEARCH_OUTLINE = page_udf(pages.search_outline, _record_type(
    ["next_url"], [T.StructField("cards", _record_type(["href", "time_title"]))]))
AD_ATTRS = page_udf(pages.ad_attribute_records, _record_type(["label", "value"]))
AD_PAGE = page_udf(pages.ad_page, _record_type(
    ["has_main", "has_header", "header", "title", "body", "views", "price", "userhref", "username",
     "member_since", "email", "phone"], [T.StructField("attrs", ATTR)]))
JOB_PAGE = page_udf(pages.job_page, _record_type(
    ["has_main", "closed", "jobtitle", "company", "location", "applicants", "vacancies", "seen",
     "shortlisted", "rejected", "post_title"],
    [T.StructField("attrs", ATTR), T.StructField("roles", LIST), T.StructField("keywords", LIST),
     T.StructField("requirements", LIST), T.StructField("industries", LIST)]))


def of_kind(pages_df: DataFrame, kinds: str | Sequence[str], need_html: bool = True) -> DataFrame:
    """Pages of the given kinds (with html unless ``need_html`` is False)."""
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    out = pages_df.filter(F.col("kind").isin(kinds))
    return out.filter(F.col("html").isNotNull()) if need_html else out


def explode_records(pages_df: DataFrame, udf, context: Sequence[str]) -> DataFrame:
    """One row per parsed record: the page context, its position and fields.

    ``posexplode_outer`` plus a NULL filter keeps the optimizer from adding
    a non-empty filter that would call the parser a second time per page.
    """
    return (pages_df.select(*context, F.posexplode_outer(udf(F.col("html"))).alias("pos", "r"))
            .filter(F.col("pos").isNotNull()).select(*context, "pos", "r.*"))


def stamp_columns(ts: str = "fetched_at") -> list[Column]:
    return [C.download_date(ts).alias("downloaddate"), C.download_time(ts).alias("downloadtime")]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key by ``order`` (partial aggregation, skew safe)."""
    cols = df.columns
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def one_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, the smallest by all columns.  Used after parsing, so
    repeated deliveries of a page are collapsed without shuffling its html."""
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*df.columns))


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    cols = df.columns
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


# -- X1 sitemap ---------------------------------------------------------------------------

def extract_region_counts(pages_df: DataFrame) -> DataFrame:
    """Sitemap pages to one row per (download date, region, subregion) with
    slugs and both counts, from the earliest fetched page listing it."""
    rec = explode_records(of_kind(pages_df, "sitemap"), SITEMAP, ["url", "fetched_at"])
    rname, rcount = C.split_label_count(F.col("region_text"))
    sname, scount = C.split_label_count(F.col("subregion_text"))
    typed = rec.select(
        "fetched_at", "pos", *stamp_columns(),
        rname.alias("region"), C.slugify_region(rname).alias("freg"),
        sname.alias("subregion"), C.slugify_subregion(sname).alias("fsubreg"),
        rcount.alias("totalregposts"), scount.alias("subposts"))
    first = first_by(typed, ["downloaddate", "region", "subregion"], ["fetched_at", "pos"])
    return first.select("downloaddate", "downloadtime", "region", "freg", "subregion", "fsubreg",
                        "totalregposts", "subposts")


# -- X2 subregion pages --------------------------------------------------------------------

def extract_sector_counts(pages_df: DataFrame) -> DataFrame:
    """Subregion pages to one row per (download date, region, subregion,
    sector): the later duplicate on a page wins, the earliest page wins."""
    rec = explode_records(of_kind(pages_df, "subregion"), SUBREGION,
                          ["url", "fetched_at", "region", "subregion"])
    typed = rec.select("url", "fetched_at", "pos", *stamp_columns(), "region", "subregion",
                       C.trim_ws("sector").alias("sector"), F.col("href").alias("urlregsector"),
                       C.parse_number("counter").alias("totalposts"))
    per_page = last_by(typed, ["url", "fetched_at", "region", "subregion", "sector"], ["pos"])
    first = first_by(per_page, ["downloaddate", "region", "subregion", "sector"], ["fetched_at", "url"])
    return first.select("downloaddate", "downloadtime", "region", "subregion", "sector",
                        "urlregsector", "totalposts")


# -- X3 listing cards ----------------------------------------------------------------------

PLACEHOLDER_IMAGE = "jobs-services-thumb.png"


def listing_cards(pages_df: DataFrame) -> DataFrame:
    """Every ad card of every listing page with its resolved post date."""
    rec = explode_records(of_kind(pages_df, "listing"), LISTING,
                          ["url", "fetched_at", "page_no", "region", "subregion", "sector"])
    fetched_on = C.download_date("fetched_at")
    return rec.select(
        "url", "fetched_at", "page_no", "pos", "region", "subregion", F.col("sector").alias("jobsector"),
        C.ad_id_from_class("id_class").alias("uniqueadid"),
        C.resolve_listing_date(F.col("date_text"), fetched_on).alias("postdate"),
        F.when(F.coalesce(F.col("img_src"), F.lit("")).endswith(PLACEHOLDER_IMAGE), 0).otherwise(1)
        .cast("int").alias("i_photo"),
        F.col("featured").cast("int").alias("i_featured"),
        C.short_ad_link("href").alias("urllinkshort"))


def extract_ad_cards(pages_df: DataFrame) -> DataFrame:
    """Listing pages to ad index rows, one per (uniqueadid, postdate): the
    first by fetch time, page number and card position."""
    cards = listing_cards(pages_df).filter(F.col("uniqueadid").isNotNull() & F.col("postdate").isNotNull())
    first = first_by(cards, ["uniqueadid", "postdate"], ["fetched_at", "page_no", "pos"])
    return first.select("region", "subregion", "jobsector", "postdate", "uniqueadid", "i_photo",
                        "i_featured", "urllinkshort")


# -- X9 paging -----------------------------------------------------------------------------

def page_count(pager_class: Column) -> Column:
    """Number of result pages that a pager class names, at least 1."""
    return F.greatest(F.coalesce(F.regexp_extract(pager_class, r"([0-9]+)", 1).try_cast("int"), F.lit(1)), F.lit(1))


def result_page_url(first_url: Column, page_no: Column) -> Column:
    """URL of a result page, given that of page 1."""
    return F.when(page_no == 1, first_url).otherwise(F.concat(first_url, F.lit("?page="), page_no.cast("string")))


def expand_page_urls(pages_df: DataFrame) -> DataFrame:
    """First listing pages to the URLs of all their result pages.  The page
    count is read before the first fetch is chosen, so no html is shuffled."""
    rec = explode_records(of_kind(pages_df, "listing").filter(F.col("page_no") == 1), PAGER, ["url", "fetched_at"])
    counted = rec.select("url", "fetched_at", page_count(F.col("pager_class")).alias("n"))
    return (first_by(counted, ["url"], ["fetched_at", "n"])
            .select(F.col("url").alias("source_url"), F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page_no"))
            .withColumn("url", result_page_url(F.col("source_url"), F.col("page_no"))))


def next_search_links(pages_df: DataFrame) -> DataFrame:
    """The next-page link of each search page, from its first fetch."""
    rec = explode_records(of_kind(pages_df, "search"), NEXT_LINK, ["url", "fetched_at", "page_no"])
    return (first_by(rec.drop("pos"), ["url"], ["fetched_at", "page_no", "next_url"])
            .select("url", "page_no", "next_url"))


def listing_outlines(pages_df: DataFrame) -> DataFrame:
    """Per listing URL: ``n_pages`` and ``last_card_date`` of its earliest fetch with
    html (``read_at``; all three NULL if there is none) and the number of failed fetches."""
    p = of_kind(pages_df, "listing", need_html=False).select(
        "url", "fetched_at", F.get(LISTING_OUTLINE(F.col("html")), 0).alias("r"))
    fetched_on = C.download_date("fetched_at")
    dates = F.transform(F.col("r.date_texts"), lambda d: C.resolve_listing_date(d, fetched_on))
    last = F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(-1))
    read = F.struct(F.col("fetched_at").alias("read_at"), page_count(F.col("r.pager_class")).alias("n_pages"),
                    last.alias("last_card_date"))
    rows = p.select("url", "fetched_at", F.when(F.col("r").isNotNull(), read).alias("read"))
    return (rows.groupBy("url")
            .agg(F.min("read").alias("read"),
                 F.count_distinct(F.when(F.col("read").isNull(), F.col("fetched_at"))).alias("failed_fetches"))
            .select("url", "read.*", "failed_fetches"))


def search_outlines(pages_df: DataFrame) -> DataFrame:
    """Per search URL read: its next-page link and the post date of its last
    valid card, from the earliest fetch with html."""
    p = of_kind(pages_df, "search").select(
        "url", "fetched_at", F.get(SEARCH_OUTLINE(F.col("html")), 0).alias("r"))
    dates = F.transform(F.col("r.cards"), lambda c: F.when(
        C.job_id_from_url(c["href"]).isNotNull(), C.job_post_datetime(c["time_title"])["date"]))
    last = F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(-1))
    rows = p.select("url", "fetched_at", F.col("r.next_url").alias("next_url"), last.alias("last_post_date"))
    return (first_by(rows, ["url"], ["fetched_at", "next_url", "last_post_date"])
            .select("url", "next_url", "last_post_date"))


# -- X5 search cards -----------------------------------------------------------------------

def extract_job_cards(pages_df: DataFrame) -> DataFrame:
    """Search pages to job index rows, one per (uniqueid, postdate)."""
    rec = explode_records(of_kind(pages_df, "search"), SEARCH, ["url", "fetched_at", "page_no"])
    when = C.job_post_datetime(F.col("time_title"))
    typed = rec.select("fetched_at", "page_no", "pos",
                       C.job_id_from_url("href").alias("uniqueid"),
                       C.strip_query("href").alias("urls"),
                       F.col("time_title").alias("urlpostdatetime"),
                       when["date"].alias("postdate"))
    typed = typed.filter(F.col("uniqueid").isNotNull() & F.col("postdate").isNotNull())
    first = first_by(typed, ["uniqueid", "postdate"], ["fetched_at", "page_no", "pos"])
    return first.select("uniqueid", "urls", "urlpostdatetime", "postdate")


# -- X7 / X8 attributes and status ---------------------------------------------------------

def attribute(pairs: Column, label: str) -> Column:
    """Value of the last pair with ``label`` (NULL if absent)."""
    return F.try_element_at(F.filter(pairs, lambda p: p["label"] == label), F.lit(-1))["value"]


AD_ATTRIBUTE_COLUMNS = {"Experience Level": "experiencelevel", "Employment Type": "employtype",
                        "Education Level": "educationlevel", "Type": "type",
                        "Compensation": "compensation_text"}


def extract_ad_attributes(pages_df: DataFrame) -> DataFrame:
    """Ad pages' attribute tables as five text columns, one row per page row."""
    ads = of_kind(pages_df, "ad").select("url", "fetched_at", "ad_id", "html")
    out = ads.select("url", "fetched_at", "ad_id", AD_ATTRS(F.col("html")).alias("pairs"))
    out = out.select("url", "fetched_at", "ad_id",
                     *[attribute(F.col("pairs"), k).alias(v) for k, v in AD_ATTRIBUTE_COLUMNS.items()])
    return one_per(out, ["url", "fetched_at"])


def _has_tag(html: Column, tag: str, *classes: str, then: str = "") -> Column:
    """Whether the html has an opening ``tag`` with all ``classes``, followed by ``then``."""
    wanted = "".join(rf"""(?=[^>]*\sclass=["'](?:[^"'>]*\s)?{c}[\s"'])""" for c in classes)
    return html.rlike(rf"<{tag}\b{wanted}[^>]*>{then}")


AD_HEADER = r"[^<]*at\s*[0-9]{1,2}:[0-9]{2},\s*[0-9]{1,2} [A-Za-z]+ [0-9]{4},\s*Ad ID:\s*[0-9]+"


def page_status(pages_df: DataFrame) -> DataFrame:
    """OPEN, CLOSED or NOT FOUND for every fetched ad and job page row.  Three
    markers decide, so they are matched as patterns and no page is parsed."""
    p = of_kind(pages_df, ["ad", "job"], need_html=False)
    is_ad, html = F.col("kind") == "ad", F.col("html")
    found = F.when(is_ad, _has_tag(html, "div", "offerheadinner")).otherwise(_has_tag(html, "div", "job-main-card"))
    closed = (F.when(is_ad, ~_has_tag(html, "span", "pdingleft10", "brlefte5", then=AD_HEADER))
              .otherwise(_has_tag(html, "div", "alert-danger", "alert-job")))
    status = F.when(html.isNull() | ~found, "NOT FOUND").when(closed, "CLOSED").otherwise("OPEN")
    out = p.select("url", "fetched_at", "kind",
                   F.when(is_ad, F.col("ad_id")).otherwise(F.col("job_id")).alias("id"),
                   C.download_date("fetched_at").alias("downloaddate"), status.alias("status"))
    return one_per(out, ["url", "fetched_at"])


# -- X4 ad details -------------------------------------------------------------------------

def _arabic(text: Column) -> Column:
    return text.rlike("[؀-ۿ]")


def extract_ad_details(pages_df: DataFrame) -> DataFrame:
    """Ad pages to ad snapshot rows (21 fields) with a page status.

    A page without its title block (or without html) is a NOT FOUND stub
    holding only the keys, download time and status; a page without the
    'at <time, date>, Ad ID' header is CLOSED and has no post time or views.
    """
    p = of_kind(pages_df, "ad", need_html=False).select(
        "url", "fetched_at", "ad_id", "post_date", "html")
    rec = p.select("url", "fetched_at", "ad_id", "post_date",
                   F.get(AD_PAGE(F.col("html")), 0).alias("r"))
    r = F.col("r")
    found = F.coalesce(r["has_main"], F.lit("0")) == "1"
    open_ = found & (r["has_header"] == "1")
    status = F.when(~found, "NOT FOUND").when(open_, "OPEN").otherwise("CLOSED")
    posted = C.ad_posted_at(r["header"])
    body = C.clean_field_text(r["body"], "body")
    pairs = r["attrs"]
    comp_attr = attribute(pairs, "Compensation")
    pay = F.coalesce(C.parse_number(r["price"]), C.parse_number(comp_attr))
    views = F.regexp_extract(r["views"], r"([0-9][0-9,]*)", 1)
    since = C.member_since(r["member_since"])

    def payload(c: Column) -> Column:
        return F.when(found, c)

    out = rec.select(
        "url", "fetched_at",
        C.download_date("fetched_at").alias("downloaddate"), C.download_time("fetched_at").alias("downloadtime"),
        F.col("ad_id").alias("uniqueadid"), F.col("post_date").alias("postdate"),
        F.when(open_, posted["time"]).alias("posttime"),
        F.when(open_, C.parse_number(views)).alias("pageviews"),
        payload(C.trim_ws(r["title"])).alias("title"),
        payload(attribute(pairs, "Experience Level")).alias("experiencelevel"),
        payload(attribute(pairs, "Education Level")).alias("educationlevel"),
        payload(attribute(pairs, "Type")).alias("type"),
        payload(attribute(pairs, "Employment Type")).alias("employtype"),
        payload(pay).alias("compensation"),
        payload(body).alias("description"),
        payload(F.when(r["body"].isNull(), None).when(_arabic(r["body"]), "AR").otherwise("EN")).alias("textlanguage"),
        payload(r["userhref"]).alias("userhref"),
        payload(r["username"]).alias("username"),
        payload(since["year"]).alias("userjoinyear"),
        payload(since["month"]).alias("userjoinmt"),
        payload(r["email"].cast("int")).alias("emailavail"),
        payload(r["phone"].cast("int")).alias("phoneavail"),
        status.alias("adstatus"))
    return one_per(out, ["url", "fetched_at"])


# -- X6 job details ------------------------------------------------------------------------

def _counter(c: Column) -> Column:
    return F.coalesce(C.parse_number(F.regexp_extract(c, r"([0-9][0-9,]*)", 1)), F.lit(0).cast("long"))


def extract_job_details(pages_df: DataFrame) -> DataFrame:
    """Job pages to live snapshot rows with 27 typed fields and a status.

    Counters default to 0; absent attributes are 'NA'; a page without the
    main job card (or without html) is a NOT FOUND stub.
    """
    p = of_kind(pages_df, "job", need_html=False).select(
        "url", "fetched_at", "job_id", "post_date", "html")
    rec = p.select("url", "fetched_at", "job_id", "post_date", F.get(JOB_PAGE(F.col("html")), 0).alias("r"))
    r = F.col("r")
    found = F.coalesce(r["has_main"], F.lit("0")) == "1"
    status = F.when(~found, "NOT FOUND").when(r["closed"] == "1", "CLOSED").otherwise("OPEN")
    posted = C.job_post_datetime(r["post_title"])
    attrs = r["attrs"]

    def na(c: Column) -> Column:
        return F.when(found, F.coalesce(c, F.lit("NA")))

    salary_text = attribute(attrs, "salary")
    languages = attribute(attrs, "languages")
    out = rec.select(
        "url", "fetched_at",
        F.col("job_id").alias("uniqueid"),
        F.coalesce(posted["date"], F.col("post_date")).alias("postdate"),
        F.when(found, posted["time"]).alias("posttime"),
        C.download_date("fetched_at").alias("downloaddate"),
        C.download_time("fetched_at").alias("downloadtime"),
        status.alias("stat"),
        na(r["jobtitle"]).alias("jobtitle"), na(r["company"]).alias("company"),
        na(r["location"]).alias("location"),
        F.when(found, _counter(r["applicants"])).alias("num_applicants"),
        F.when(found, _counter(r["vacancies"])).alias("num_vacancies"),
        F.when(found, _counter(r["seen"])).alias("num_seen"),
        F.when(found, _counter(r["shortlisted"])).alias("num_shortlisted"),
        F.when(found, _counter(r["rejected"])).alias("num_rejected"),
        na(attribute(attrs, "experience_needed")).alias("experience_needed"),
        na(attribute(attrs, "career_level")).alias("career_level"),
        na(attribute(attrs, "job_type")).alias("job_type"),
        F.when(found, F.coalesce(C.normalize_salary(salary_text), F.array(F.lit("NA")))).alias("salary"),
        na(attribute(attrs, "education_level")).alias("education_level"),
        na(attribute(attrs, "gender")).alias("gender"),
        na(attribute(attrs, "travel_frequency")).alias("travel_frequency"),
        # Language items are stored as written after splitting on commas.
        F.when(found & languages.isNotNull(), F.split(languages, ",")).alias("languages"),
        F.when(found, F.coalesce(r["vacancies"], F.lit("NA"))).alias("vacancies"),
        F.when(found, r["roles"]).alias("roles"),
        F.when(found, r["keywords"]).alias("keywords"),
        F.when(found, F.transform(F.coalesce(r["requirements"], F.array().cast("array<string>")),
                                  lambda x: C.trim_ws(x))).alias("requirements"),
        F.when(found, r["industries"]).alias("industries"))
    return one_per(out, ["url", "fetched_at"])
