"""Which pages are due next, on small rows with expected URLs written by hand.
All pages, ads and jobs here are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from adlens.operators.walks import follow_links, walk_listings, walk_search
from adlens.plans.pipelines import listing_pages_due, search_pages_due
from adlens.schemas import FETCHED_PAGES, SCHEMAS

T0 = dt.datetime(2018, 1, 1, 8, 0)
SHOP = "https://ads.example/en/sales/"
SEARCH = "https://jobs.example/search/jobs/?start="
GROUP = "region string, subregion string, sector string"


def listing(pages, *dates):
    cards = "".join(f'<div class="ads__item__info"><p class="ads__item__date">{d}</p></div>' for d in dates)
    return f'<html>{cards}<div class="pager rel clr"><input type="submit" class="br3 {{page:{pages}}}"></div></html>'


def search(next_no, day):
    more = f'<li class="pag-next"><a href="{SEARCH}{next_no}">next</a></li>' if next_no is not None else ""
    return ('<div class="content-card card-has-jobs"><div class="new-time"><a href="https://jobs.example/jobs/p/7-clerk">x</a>'
            f'<time title="Monday, January {day}, 2018 at 3:07PM"></time></div></div>{more}')


def fetched(spark, kind, rows):
    """Pages as (url, html, minutes after the first fetch, page number)."""
    made = [{"url": url, "html": html, "fetched_at": T0 + dt.timedelta(minutes=m), "kind": kind, "page_no": no,
             "region": "R", "subregion": "S", "sector": "Sales"} for url, html, m, no in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in FETCHED_PAGES.fields) for r in made], FETCHED_PAGES)


def walked(spark, pages, watermark):
    groups = spark.createDataFrame([("R", "S", "Sales", SHOP)], GROUP + ", url string")
    marks = spark.createDataFrame([("R", "S", "Sales", watermark)], GROUP + ", watermark date")
    rows = walk_listings(groups, pages, marks).orderBy("page_no").collect()
    return [(r.page_no, r.url, r.is_read, r.failed_fetches) for r in rows]


def test_failed_and_unfetched_listing_pages_are_due(spark):
    pages = fetched(spark, "listing", [(SHOP, listing(4, "Today", "Yesterday"), 0, 1),
                                       (SHOP + "?page=2", None, 1, 2), (SHOP + "?page=2", None, 9, 2)])
    assert walked(spark, pages, dt.date(2017, 12, 20)) == [
        (1, SHOP, True, 0), (2, SHOP + "?page=2", False, 2), (3, SHOP + "?page=3", False, 0),
        (4, SHOP + "?page=4", False, 0)]


def test_walk_ends_after_the_first_page_older_than_the_watermark(spark):
    pages = fetched(spark, "listing", [(SHOP, listing(4, "Today"), 0, 1), (SHOP + "?page=2", listing(4), 1, 2),
                                       (SHOP + "?page=3", listing(4, "Today", "3 Dec"), 2, 3)])
    assert [r[0] for r in walked(spark, pages, dt.date(2017, 12, 20))] == [1, 2, 3]


def test_unread_first_page_is_the_only_one_due(spark):
    assert walked(spark, fetched(spark, "listing", []), dt.date(2017, 12, 20)) == [(1, SHOP, False, 0)]


def test_changed_groups_and_groups_under_way_are_walked(spark):
    def counts(sector, *totals):
        return [(dt.date(2018, 1, 1) - dt.timedelta(days=2 * i), "08:00", "R", "r", "S", "s", sector,
                 f"https://ads.example/en/{sector.lower()}/", n) for i, n in enumerate(totals)]
    table = spark.createDataFrame(counts("Grown", 5, 4) + counts("Same", 4, 4), SCHEMAS["sector_counts"])
    pages = fetched(spark, "listing", [(SHOP + "?page=2", None, 0, 2)])
    none = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ["ad_index", "ad_snapshots"]}
    due = listing_pages_due(pages, table, none["ad_index"], none["ad_snapshots"], dt.date(2018, 1, 1))
    assert sorted(r.url for r in due.collect()) == ["https://ads.example/en/grown/", SHOP]


def test_search_walk_names_the_page_to_fetch_next(spark):
    pages = fetched(spark, "search", [(SEARCH + "0", search(20, 5), 0, 1), (SEARCH + "20", search(40, 4), 1, 2),
                                      (SEARCH + "40", None, 2, 3)])
    rows = walk_search(pages, SEARCH + "0", dt.date(2018, 1, 2)).orderBy("step").collect()
    assert [tuple(r) for r in rows] == [(1, SEARCH + "0", True, dt.date(2018, 1, 5)),
                                        (2, SEARCH + "20", True, dt.date(2018, 1, 4)), (3, SEARCH + "40", False, None)]
    due = search_pages_due(pages, dt.date(2018, 1, 2), SEARCH + "0").collect()
    assert sorted(r.url for r in due) == [SEARCH + "0", SEARCH + "40"]


def test_search_walk_stops_at_known_listings(spark):
    pages = fetched(spark, "search", [(SEARCH + "0", search(20, 5), 0, 1), (SEARCH + "20", search(40, 1), 1, 2)])
    assert walk_search(pages, SEARCH + "0", dt.date(2018, 1, 2)).count() == 2


def test_first_search_page_is_due_before_any_fetch(spark):
    due = search_pages_due(fetched(spark, "search", []), dt.date(2018, 1, 2), SEARCH + "0").collect()
    assert [(r.id, r.url) for r in due] == [(1, SEARCH + "0")]


@pytest.mark.parametrize("n, back_to", [(1, None), (2, 0), (9, None), (13, 4)])
def test_links_are_followed_to_the_end_or_into_a_loop(spark, n, back_to):
    links = [(str(i), str(i + 1)) for i in range(n - 1)] + [(str(n - 1), None if back_to is None else str(back_to))]
    got = follow_links(spark.createDataFrame(links + [("x", "0")], "url string, next_url string"), "0").collect()
    assert sorted((r.distance, r.url) for r in got) == [(i, str(i)) for i in range(n)]
