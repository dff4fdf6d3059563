"""Page extraction on small pages rendered by the test (invented markup of
the listing, ad and job page layouts), including broken pages."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators import extract as X
from adlens.operators import pages as P
from adlens.schemas import FETCHED_PAGES

FETCHED = dt.datetime(2017, 12, 31, 23, 30, tzinfo=dt.timezone.utc)  # 2018-01-01 01:30 in Cairo

SITEMAP = ('<html><body><div class="content text">'
           '<div class="bgef pding5_10 marginbott10 margintop20 clr"><a>Red Sea (1,204)</a></div>'
           '<div class="clr marginbott10"><ul><li><a>St. Catherine (12)</a></li>'
           '<li><a>Ramses + Ramses Extension (1,000)</a></li></ul></div>'
           '<div class="bgef pding5_10 marginbott10 margintop20 clr"><a>Aswan (5)</a></div>'
           '<div class="clr marginbott10"><ul><li><a> Edfu (5)<br></a></li></ul></div>'
           '</div></body></html>')

SUBREGION = ('<div class="wrapper"><a class="topLink tdnone" href="/a"><span class="link">Sales</span>'
             '<span class="counter nowrap">1,077</span></a>'
             '<a class="topLink tdnone" href="/b"><span class="link">Sales</span><span class="counter nowrap">9</span></a>'
             '<a class="topLink tdnone" href="/c"><span class="link">IT</span><span class="counter nowrap">n/a</span></a></div>')


def card(ad_id, date, photo=True, paid=False, href="https://ads.example/en/ad/x-ID1.html#Tab"):
    img = "https://img/p.jpg" if photo else "/static/jobs-services-thumb.png"
    stat = f'<a data-statkey="ad.observed.list" class="marginright5 link {{id:{ad_id}}} linkWithHash"></a>' if ad_id else ""
    return (f'<div class="ads__item"><div class="ads__item__photos-holder"><img src="{img}"></div>'
            f'<div class="ads__item__info">{stat}<a class="ads__item__title" href="{href}">t</a>'
            f'<p class="ads__item__date">{date}</p>{"<span class=ads__item__paidicon></span>" if paid else ""}</div></div>')


LISTING = ("<div id='listing'>" + card(11, "Today") + card(12, "Yesterday", photo=False, paid=True)
           + card(None, "Today") + card(13, "28 Dec") + card(14, "31 Feb") + "</div>"
           + '<div class="pager rel clr"><input type="submit" class="button {totalPages:3}"></div>')
TRUNCATED = "<div id='listing'>" + card(21, "Today") + card(22, "29 Dec")[:150]

AD_OPEN = ('<span class="pdingleft10 brlefte5">at 14:05, 7 December 2017, Ad ID: 77</span>'
           '<div class="clr offerheadinner"><h1> Title </h1></div><div id="textContent">line one\nline two</div>'
           '<div class="descriptioncontent"><table><tr><td class="col"><table><tr><th>Type</th>'
           '<td><strong> Full-time\n</strong></td></tr></table></td><td class="col"><table><tr><th>Type</th>'
           '<td><strong>  Part-time  </strong></td></tr></table></td><td class="col"><table><tr>'
           '<th>Compensation</th><td><strong>3,500</strong></td></tr></table></td></tr></table></div>'
           '<div class="pdingtop10">Views:<strong>1,254</strong></div>'
           '<div class="user-box"><a href="/u/1">p</a><p class="user-box__info__name">N</p>'
           '<p class="user-box__info__age">On site since August 2010</p></div>'
           '<div class="contactbox innerbox">Email Seller</div><div class="contactbox-indent">Show phone</div>')
AD_CLOSED = '<div class="clr offerheadinner"><h1>T</h1></div>'
JOB = ('<div class="alert alert-danger alert-job">closed</div><div class="job-main-card">'
       '<h1 class="job-title">Accountant</h1><a class="job-company-name">Co</a>'
       '<span class="job-company-location">Giza</span><div class="applicants-num">1,474 applicants</div>'
       '<span class="vacancies-num">3 open positions</span><div class="applicants-stat-num">10</div>'
       '<p class="job-post-date" title="Monday, November 13, 2017 at10:15PM">p</p></div>'
       '<div class="row job-summary"><dl><dt>Career Level:</dt><dd>Student</dd></dl>'
       '<dl><dt>Salary:</dt><dd>Negotiable, plus bonus</dd></dl><dl><dt>Languages:</dt><dd>English, Arabic</dd></dl></div>'
       '<div class="job-requirements"><meta content="a, b"><ul><li> One </li><li>Two</li></ul></div>')
SEARCH = ('<div class="content-card card-has-jobs"><div class="new-time"><a href="https://j/jobs/p/55-x?o=1">x</a>'
          '<time title="Monday, January 1, 2018 at 9:13AM">t</time></div></div>'
          '<div class="content-card card-has-jobs"><div class="new-time"><a href="https://j/company/9">x</a>'
          '<time title="Monday, January 1, 2018 at 9:13AM">t</time></div></div>'
          '<ul><li class="pag-next"><a href="https://j/search?start=1">Next</a></li></ul>')


def pages(spark, rows):
    full = []
    for r in rows:
        base = dict(url=None, html=None, fetched_at=FETCHED, kind=None, page_no=None, region=None,
                    subregion=None, sector=None, ad_id=None, post_date=None, job_id=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in FETCHED_PAGES.fields))
    return spark.createDataFrame(full, FETCHED_PAGES)


def test_sitemap(spark):
    df = pages(spark, [dict(url="s", html=SITEMAP, kind="sitemap")])
    got = {(r.region, r.subregion): r for r in X.extract_region_counts(df).collect()}
    r = got[("Red Sea", "Ramses + Ramses Extension")]
    assert (r.freg, r.fsubreg, r.totalregposts, r.subposts) == ("red-sea", "ramses-ramses-extension", 1204, 1000)
    assert got[("Aswan", "Edfu")].subposts == 5
    assert r.downloaddate == dt.date(2018, 1, 1) and r.downloadtime == "01:30"


def test_sector_counts_last_duplicate_wins(spark):
    df = pages(spark, [dict(url="u", html=SUBREGION, kind="subregion", region="R", subregion="S"),
                       dict(url="v", html=None, kind="subregion", region="R", subregion="T")])
    got = {r.sector: r for r in X.extract_sector_counts(df).collect()}
    assert got["Sales"].totalposts == 9 and got["Sales"].urlregsector == "/b"
    assert got["IT"].totalposts is None
    assert set(got) == {"Sales", "IT"}


def test_listing_cards(spark):
    df = pages(spark, [dict(url="l1", html=LISTING, kind="listing", page_no=1, region="R", subregion="S", sector="X"),
                       dict(url="l2", html=TRUNCATED, kind="listing", page_no=2, region="R", subregion="S", sector="X")])
    got = {r.uniqueadid: r for r in X.extract_ad_cards(df).collect()}
    assert set(got) == {11, 12, 13, 21}
    assert got[11].postdate == dt.date(2018, 1, 1) and got[11].i_photo == 1 and got[11].i_featured == 0
    assert got[12].postdate == dt.date(2017, 12, 31) and got[12].i_photo == 0 and got[12].i_featured == 1
    assert got[13].postdate == dt.date(2017, 12, 28)
    assert got[11].urllinkshort == "/ad/x-ID1.html"
    urls = sorted((r.page_no, r.url) for r in X.expand_page_urls(df).collect())
    assert urls == [(1, "l1"), (2, "l1?page=2"), (3, "l1?page=3")]


def test_ad_pages_and_status(spark):
    df = pages(spark, [dict(url="a", html=AD_OPEN, kind="ad", ad_id=77, post_date=dt.date(2017, 12, 7)),
                       dict(url="a", html=AD_OPEN, kind="ad", ad_id=77, post_date=dt.date(2017, 12, 7)),
                       dict(url="b", html=AD_CLOSED, kind="ad", ad_id=78, post_date=dt.date(2017, 12, 1)),
                       dict(url="c", html=None, kind="ad", ad_id=79, post_date=dt.date(2017, 12, 1)),
                       dict(url="d", html="<html><body>gone", kind="ad", ad_id=80, post_date=dt.date(2017, 12, 1)),
                       dict(url="j", html=JOB, kind="job", job_id=55, post_date=dt.date(2017, 11, 13))])
    status = {r.url: r.status for r in X.page_status(df).collect()}
    assert status == {"a": "OPEN", "b": "CLOSED", "c": "NOT FOUND", "d": "NOT FOUND", "j": "CLOSED"}
    det = {r.url: r for r in X.extract_ad_details(df).collect()}
    a = det["a"]
    assert (a.posttime, a.pageviews, a.title, a.type, a.compensation) == ("14:05", 1254, "Title", "Part-time", 3500)
    assert a.description == "line one>line two" and a.textlanguage == "EN"
    assert (a.userjoinmt, a.userjoinyear, a.emailavail, a.phoneavail) == ("August", 2010, 1, 1)
    assert (det["b"].adstatus, det["b"].posttime, det["b"].pageviews) == ("CLOSED", None, None)
    c = det["c"]
    assert (c.adstatus, c.title, c.description, c.uniqueadid) == ("NOT FOUND", None, None, 79)
    attrs = {r.url: r for r in X.extract_ad_attributes(df).collect()}
    assert attrs["a"].type == "Part-time" and attrs["a"].compensation_text == "3,500"
    assert attrs["a"].experiencelevel is None


def test_job_page(spark):
    df = pages(spark, [dict(url="j", html=JOB, kind="job", job_id=55, post_date=dt.date(2017, 11, 13))])
    r = X.extract_job_details(df).first()
    assert (r.stat, r.num_applicants, r.num_seen, r.num_shortlisted, r.num_vacancies) == ("CLOSED", 1474, 10, 0, 3)
    assert (r.postdate, r.posttime, r.career_level, r.job_type) == (dt.date(2017, 11, 13), "22:15", "Student", "NA")
    assert r.salary == ["Negotiable", " plus bonus"] and r.languages == ["English", " Arabic"]
    assert r.keywords == ["a", "b"] and r.requirements == ["One", "Two"] and r.roles is None


def test_search_cards_and_next_link(spark):
    df = pages(spark, [dict(url="s0", html=SEARCH, kind="search", page_no=1)])
    got = X.extract_job_cards(df).collect()
    assert [(r.uniqueid, r.urls, r.postdate) for r in got] == [(55, "https://j/jobs/p/55-x", dt.date(2018, 1, 1))]
    assert X.next_search_links(df).first().next_url == "https://j/search?start=1"


def test_selector_helper_survives_messy_pages(sf001):
    import pyarrow.parquet as pq

    from adlens.functions.html import parse
    from adlens.operators import pages as P

    html = [h for h in pq.read_table(f"{sf001}/pages.parquet", columns=["html"]).column("html").to_pylist() if h]
    assert html
    for h in html:
        root = parse(h)
        assert isinstance(root.text(), str)
        for parser in (P.sitemap, P.subregion, P.listing, P.search, P.ad_page, P.job_page):
            assert isinstance(parser(h), list)
        for half in (h[: len(h) // 2], h[: len(h) // 3]):
            parse(half).find_all("div")


def test_page_parsers_travel_by_value(tmp_path):
    """Executors need not have the package: the pickled parser UDF runs in a
    fresh interpreter that cannot import it."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    from adlens.operators import extract

    blob = tmp_path / "udf.pkl"
    blob.write_bytes(cloudpickle.dumps(extract.LISTING.func))
    code = ("import sys; from pyspark import cloudpickle\n"
            "sys.path = [p for p in sys.path if 'repo' not in p]\n"
            "f = cloudpickle.loads(open(sys.argv[1], 'rb').read())\n"
            "out = f(sys.argv[2])\n"
            "print(out[0]['date_text'])\n")
    res = subprocess.run([sys.executable, "-c", code, str(blob), LISTING], cwd=tmp_path,
                         capture_output=True, text=True, timeout=120)
    assert res.returncode == 0, res.stderr[-2000:]
    assert res.stdout.strip() == "Today"


def test_value_cut_off_by_truncation_is_not_taken(spark):
    cut = AD_OPEN[: AD_OPEN.index("3,500") + 2]  # page ends inside the pay value
    df = pages(spark, [dict(url="t", html=cut, kind="ad", ad_id=1, post_date=dt.date(2017, 12, 7))])
    r = X.extract_ad_attributes(df).first()
    assert r.type == "Part-time" and r.compensation_text is None


def test_pages_of_any_depth_are_read():
    deep = "<div class='offerheadinner'><h1>" + "<b>" * 100_000 + "Title" + "</i>" * 1000 + "</h1></div><div class='pdingtop10'>7</div>"
    page, = P.ad_page(deep)
    assert (page["title"], page["views"]) == ("Title", "7")
    assert P.job_page(deep) and P.listing(deep) == P.sitemap(deep) == P.subregion(deep) == []


def test_parsers_hold_few_pages_at_once(spark):
    """10,000 pages of 200 records in one task: all records together would take over 400 MB."""
    def memory(html):
        with open("/proc/self/statm") as f:
            now = str(int(f.read().split()[1]) * 4096 >> 20)
        return [{"mb": now} for _ in range(200)]

    many = spark.range(0, 10_000, 1, 1).select(F.col("id").cast("string").alias("html"))
    found = many.select(X.page_udf(memory, X._record_type(["mb"]))("html")[0]["mb"].cast("int").alias("mb"))
    low, high = found.agg(F.min("mb"), F.max("mb")).first()
    assert high - low < 150
