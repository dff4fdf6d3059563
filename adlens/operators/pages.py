"""Per-page parsers: fetched HTML to raw string records.

Each parser takes one page's HTML and returns a list of records (dicts of
strings).  They run on the executors through UDFs
(:mod:`adlens.operators.extract`), a few pages at a time; all typing,
deduplication and joining happens afterwards in Spark.
"""

from __future__ import annotations

import re

from adlens.functions.html import parse

_WS = re.compile(r"\s+")
_HEADER = re.compile(r"at\s*\d{1,2}:\d{2},\s*\d{1,2} [A-Za-z]+ \d{4},\s*Ad ID:\s*\d+")


def _clean(s: str | None) -> str | None:
    return _WS.sub(" ", s).strip() if s is not None else None


def sitemap(html: str) -> list[dict]:
    """Region headings paired by position with their subregion lists."""
    root = parse(html)
    content = root.find("div", ["content", "text"])
    if content is None:
        return []
    heads = content.find_all("div", ["bgef", "pding5_10", "marginbott10", "margintop20", "clr"])
    lists = content.find_all("div", ["clr", "marginbott10"], exact=True)
    out = []
    for head, lst in zip(heads, lists):
        region = head.text()
        for li in lst.find_all("li"):
            out.append({"region_text": region, "subregion_text": li.text()})
    return out


def subregion(html: str) -> list[dict]:
    """Sector links of a subregion page: label, href and counter text."""
    root = parse(html)
    out = []
    for wrapper in root.find_all("div", ["wrapper"]):
        for a in wrapper.find_all("a", ["topLink", "tdnone"]):
            name = a.find("span", ["link"])
            counter = a.find("span", ["counter", "nowrap"])
            out.append({"sector": name.text() if name else None, "href": a.get("href"),
                        "counter": counter.text() if counter else None})
    return out


def listing(html: str) -> list[dict]:
    """Ad cards of a listing page: photo holder paired with info block by position."""
    root = parse(html)
    holders = root.find_all("div", ["ads__item__photos-holder"])
    infos = root.find_all("div", ["ads__item__info"])
    out = []
    for i, info in enumerate(infos):
        holder = holders[i] if i < len(holders) else None
        stat = info.find("a", attrs={"data-statkey": "ad.observed.list"})
        title = info.find("a", ["ads__item__title"])
        date = info.find("p", ["ads__item__date"])
        img = holder.find("img") if holder is not None else None
        out.append({
            "id_class": stat.get("class") if stat is not None else None,
            "href": title.get("href") if title is not None else None,
            "date_text": date.text() if date is not None else None,
            "img_src": img.get("src") if img is not None else None,
            "featured": "1" if info.find("span", ["ads__item__paidicon"]) is not None else "0",
        })
    return out


def _pager_class(root) -> str | None:
    p = root.find("div", ["pager", "rel", "clr"])
    inp = p.find("input", attrs={"type": "submit"}) if p is not None else None
    classes = inp.classes if inp is not None else []
    return classes[1] if len(classes) > 1 else None


def pager(html: str) -> list[dict]:
    """The listing pager's submit input class (holds the page count)."""
    return [{"pager_class": _pager_class(parse(html))}]


def listing_outline(html: str) -> list[dict]:
    """What a walk over result pages needs of one: the pager class and the cards' date texts."""
    root = parse(html)
    dates = [info.find("p", ["ads__item__date"]) for info in root.find_all("div", ["ads__item__info"])]
    return [{"pager_class": _pager_class(root), "date_texts": [d.text() if d is not None else None for d in dates]}]


def _search_cards(root) -> list[dict]:
    out = []
    for card in root.find_all("div", ["content-card", "card-has-jobs"]):
        for nt in card.find_all("div", ["new-time"]):
            a = nt.find("a")
            t = nt.find("time")
            out.append({"href": a.get("href") if a is not None else None,
                        "time_title": t.get("title") if t is not None else None})
    return out


def _next_url(root) -> str | None:
    li = root.find("li", ["pag-next"])
    a = li.find("a") if li is not None else None
    return a.get("href") if a is not None else None


def search(html: str) -> list[dict]:
    """Job cards of a job-board search page."""
    return _search_cards(parse(html))


def next_link(html: str) -> list[dict]:
    """The next-page link of a job-board search page."""
    return [{"next_url": _next_url(parse(html))}]


def search_outline(html: str) -> list[dict]:
    """The next-page link and the job cards of a search page, from one parse."""
    root = parse(html)
    return [{"next_url": _next_url(root), "cards": _search_cards(root)}]


def ad_attributes(root) -> list[tuple[str, str]]:
    box = root.find("div", ["descriptioncontent"])
    if box is None:
        return []
    pairs = []
    for td in box.find_all("td", ["col"]):
        th = td.find("th")
        val = td.find("td")
        # A value cut off by a truncated page is not taken.
        if th is not None and val is not None and val.closed:
            pairs.append((th.text().strip(), _clean(val.text())))
    return pairs


def ad_attribute_records(html: str) -> list[dict]:
    """Label/value pairs of an ad page's attribute table, in page order."""
    return [{"label": k, "value": v} for k, v in ad_attributes(parse(html))]


def ad_page(html: str) -> list[dict]:
    """The fields of a classifieds ad page (one record)."""
    root = parse(html)
    title_block = root.find("div", ["offerheadinner"])
    header = root.find("span", ["pdingleft10", "brlefte5"])
    header_text = header.text() if header is not None else None
    h1 = title_block.find("h1") if title_block is not None else None
    body = root.find("div", attrs={"id": "textContent"})
    views = root.find("div", ["pdingtop10"])
    price = root.find("div", ["pricelabel", "tcenter"])
    user = root.find("div", ["user-box"])
    link = user.find("a") if user is not None else None
    name = user.find("p", ["user-box__info__name"]) if user is not None else None
    age = user.find("p", ["user-box__info__age"]) if user is not None else None
    email = root.find("div", ["contactbox", "innerbox"])
    phone = root.find("div", ["contactbox-indent"])
    rec = {
        "has_main": "1" if title_block is not None else "0",
        "has_header": "1" if header_text is not None and _HEADER.search(header_text) else "0",
        "header": header_text,
        "title": h1.text().strip() if h1 is not None else None,
        "body": body.text() if body is not None else None,
        "views": views.text() if views is not None else None,
        "price": price.text() if price is not None else None,
        "userhref": link.get("href") if link is not None else None,
        "username": name.text().strip() if name is not None else None,
        "member_since": age.text() if age is not None else None,
        "email": "1" if email is not None and "Email Seller" in email.text() else "0",
        "phone": "1" if phone is not None and "Show phone" in phone.text() else "0",
    }
    rec["attrs"] = [{"label": k, "value": v} for k, v in ad_attributes(root)]
    return [rec]


def job_page(html: str) -> list[dict]:
    """The fields of a job-board job page (one record)."""
    root = parse(html)
    card = root.find("div", ["job-main-card"])
    closed = root.find("div", ["alert-danger", "alert-job"]) is not None

    def first(tag, cls, scope=card):
        if scope is None:
            return None
        n = scope.find(tag, [cls])
        return n.text().strip() if n is not None else None

    stats = card.find_all("div", ["applicants-stat-num"]) if card is not None else []
    post = card.find("p", ["job-post-date"]) if card is not None else None
    rec = {
        "has_main": "1" if card is not None else "0",
        "closed": "1" if closed else "0",
        "jobtitle": first(None, "job-title"),
        "company": first(None, "job-company-name"),
        "location": first(None, "job-company-location"),
        "applicants": first("div", "applicants-num"),
        "vacancies": first("span", "vacancies-num"),
        "seen": stats[0].text().strip() if len(stats) > 0 else None,
        "shortlisted": stats[1].text().strip() if len(stats) > 1 else None,
        "rejected": stats[2].text().strip() if len(stats) > 2 else None,
        "post_title": post.get("title") if post is not None else None,
    }
    summary = root.find("div", ["row", "job-summary"])
    attrs = []
    if summary is not None:
        for dl in summary.find_all("dl"):
            dt, dd = dl.find("dt"), dl.find("dd")
            if dt is None or dd is None or not dd.closed:
                continue
            label = dt.text().strip().rstrip(":").strip().lower().replace(" ", "_")
            attrs.append({"label": label, "value": _clean(dd.text())})
    rec["attrs"] = attrs
    about = root.find("div", ["about-job"])
    roles_box = about.find("div", ["labels-wrapper"]) if about is not None else None
    rec["roles"] = [a.text().strip() for a in roles_box.find_all("a")] if roles_box else None
    req = root.find("div", ["job-requirements"])
    meta = req.find("meta") if req is not None else None
    content = meta.get("content", "") if meta is not None else None
    rec["keywords"] = (content.split(", ") if content else []) if meta is not None else None
    rec["requirements"] = [li.text() for li in req.find_all("li")] if req is not None else None
    ind = root.find("div", ["industries", "labels-wrapper"])
    rec["industries"] = [a.text().strip() for a in ind.find_all("a")] if ind is not None else None
    return [rec]
