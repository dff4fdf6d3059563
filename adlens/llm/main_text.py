"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where much of the
text is links.  The element whose children's densities sum highest is the core of the
article; the lowest density on its way up to the body is the threshold.  Beside
the core and the elements around it, parts without links and parts that reach the threshold belong
to the text too, so an article of several sections stays whole.  Where the page marks an article, the core grows to it.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are recognised by element, role, class or id and hold no text.  A name counts as a
whole: ``no-sidebar`` is no sidebar.  An element with most of the page's text and all its marked articles is never left out for its name.

Broken markup is read as browsers do in the main: unclosed elements end with
their parent, a paragraph ends where the next block starts, and a page may stop
anywhere.  NULL and empty pages have an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SPACE = re.compile(r"\s+")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3",
          "h4", "h5", "h6", "hr", "li", "main", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
          "nav", "header", "footer", "aside", "form", "br", "html"}
NOISE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "object"}
# Words in class names, ids and roles: the first kind marks what is no article text, the second says where it stands.
NOISE_WORDS = set("ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promos promotion promotions banner "
                  "cookie cookies consent notice notices alert popup modal menu nav navbar navigation sidebar complementary contentinfo comment "
                  "comments disqus reply replies share sharing social related recommended breadcrumb breadcrumbs newsletter subscribe footer "
                  "header masthead search login signup".split())
PLACE_WORDS = set("area bar block box bottom container content group inner item left links list main outer page panel right section site slot "
                  "top unit widget wrap wrapper".split())


class Node:
    __slots__ = ("tag", "parent", "block", "children", "noise", "named", "chars", "tags", "link_chars", "link_tags", "parts", "density")

    def __init__(self, tag: str, parent: Node | None, noise: bool = False, named: bool = False):
        self.tag, self.parent, self.noise, self.named = tag, parent, noise, named
        self.block: Node = self if parent is None or tag in BLOCKS else parent.block    # the nearest block around it
        self.children: list[Node] = []
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def is_noise_name(names: str) -> bool:
    """Whether one of the names is made of noise words, apart from words for its place."""
    for name in names.lower().split():
        words = [w for w in re.split("[-_]+", name) if w]
        if any(w in NOISE_WORDS for w in words) and all(w in NOISE_WORDS or w in PLACE_WORDS for w in words):
            return True
    return False


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's root, and all elements with parents before children."""
    root = here = Node("html", None)
    nodes, at = [root], 0
    still_open: Counter = Counter()

    def text(part: str) -> None:
        if part:
            here.parts.append(html.unescape(part))
            here.chars += len(part) - part.count(" ")

    def close_to(node: Node) -> Node:
        """Leave all elements inside ``node``."""
        above = here
        while above is not node:
            still_open[above.tag] -= 1
            above = above.parent
        return node

    for m in TOKEN.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag == "html":
            continue
        if m[2]:
            if still_open[tag]:
                above = here
                while above.tag != tag:
                    above = above.parent
                here = close_to(above.parent)
            continue
        if tag in BLOCKS and tag != "br":
            if here.block.tag == "p" or here.block.tag == tag == "li":
                here = close_to(here.block.parent)
        elif tag == "body":
            here = close_to(root)
        names = " ".join(x.strip("\"'") for x in NAMED.findall(m[4])) if "=" in m[4] else ""
        node = Node(tag, here, tag in NOISE_TAGS and not (tag == "header" and still_open["article"]),
                    bool(names) and tag not in ("body", "main", "article") and is_noise_name(names))
        here.children.append(node)
        here.parts.append(node)
        nodes.append(node)
        if tag not in VOID and not m[4].endswith("/"):
            here = node
            still_open[tag] += 1
    text(page[at:])
    return root, nodes


def drop_noise(nodes: list[Node]) -> None:
    """Settle which elements are noise; what they hold counts for nothing.

    A name does not make noise of an element with most of the text and all marked articles.
    """
    held = {id(n): [n.chars, int(n.tag == "article")] for n in nodes}
    for n in reversed(nodes):
        if n.parent and not n.noise:
            held[id(n.parent)] = [a + b for a, b in zip(held[id(n.parent)], held[id(n)])]
    chars, articles = held[id(nodes[0])]
    for n in nodes:
        inside, own = held[id(n)]
        n.noise = n.noise or n.named and (2 * inside <= chars or own < articles) or n.parent is not None and n.parent.noise
        if n.noise:
            n.chars = 0


def weigh(nodes: list[Node]) -> None:
    """Set the composite text density of every element."""
    for n in reversed(nodes):
        if n.tag == "a":
            n.link_chars, n.link_tags = n.chars, n.tags + 1
        if n.parent and not n.noise:
            for name in ("chars", "link_chars", "link_tags"):
                setattr(n.parent, name, getattr(n.parent, name) + getattr(n, name))
            n.parent.tags += n.tags + 1
    whole = nodes[0]
    share = whole.link_chars / max(whole.chars, 1)
    for n in nodes:
        if n.chars:
            tags, links, link_tags = max(n.tags, 1), max(n.link_chars, 1), max(n.link_tags, 1)
            base = math.log(n.chars * n.link_chars / max(n.chars - n.link_chars, 1) + share * n.chars + math.e)
            n.density = n.chars / tags * math.log(max(n.chars / links * tags / link_tags, 1.0)) / max(math.log(base + 1), 1e-9)


def main_parts(page: str) -> list[Node | str]:
    """Elements and pieces of text that make up the article, in page order."""
    root, nodes = parse(page)
    drop_noise(nodes)
    weigh(nodes)
    body = next((n for n in root.children if n.tag == "body"), root)
    inside = {id(body)}
    for n in nodes:                                  # parents come first
        if n.parent and id(n.parent) in inside and not n.noise:
            inside.add(id(n))
    peak = max((n for n in nodes if id(n) in inside), key=lambda n: sum(c.density for c in n.children) or n.density)
    path = [peak]
    while path[-1] is not body:
        path.append(path[-1].parent)
    articles = [i for i, n in enumerate(path) if n.tag == "article"]
    threshold = min(n.density for n in path)
    # A marked article is the text; others beside it reach the threshold or are left out.
    core = articles[-1] if articles else 0
    parts: list[Node | str] = [path[core]]
    for child, parent in zip(path[core:], path[core + 1:]):
        at = parent.parts.index(child)

        def belongs(part: Node | str) -> bool:
            if isinstance(part, str):
                return not articles
            return not part.noise and bool(part.chars) and (part.density >= threshold or not articles and not part.link_chars)

        parts = [*filter(belongs, parent.parts[:at]), *parts, *filter(belongs, parent.parts[at + 1:])]
    return parts


def main_text(page: str | None) -> str:
    """Blocks of the article in page order, joined by single spaces."""
    out: list[str] = []
    for part in main_parts(page or ""):
        stack: list[str | Node] = [part]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            elif not n.noise:
                if n.tag in BLOCKS:
                    out.append(" ")
                    stack.append(" ")
                stack.extend(reversed(n.parts))
    return SPACE.sub(" ", "".join(out)).strip()


def extract(page: Column | str) -> Column:
    """Main text of a column of HTML pages."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(page)
