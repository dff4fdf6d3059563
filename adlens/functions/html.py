"""A small selector helper over the standard library's HTML parser.

Page extraction runs it inside ``mapInPandas`` on the executors.  It builds a
light element tree that tolerates the usual damage (unclosed ``<br>``, stray
end tags, truncated pages) and answers class-token and attribute queries.  It
returns raw strings only; typing happens in Spark expressions afterwards.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "closed")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        # False while the element's end tag has not been seen (a page cut
        # off inside it); void elements are complete at once.
        self.closed = tag in VOID

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def matches(self, tag: str | None = None, classes=(), exact: bool = False, attrs: dict | None = None):
        """Descendants with ``tag`` whose class tokens include ``classes``
        (or equal them with ``exact``) and whose attributes match ``attrs``."""
        want = set(classes)
        for n in self.iter():
            if tag and n.tag != tag:
                continue
            if want:
                have = set(n.classes)
                if not (have == want if exact else want <= have):
                    continue
            if attrs and any(n.attrs.get(k) != v for k, v in attrs.items()):
                continue
            yield n

    def find_all(self, *args, **kwargs) -> list["Node"]:
        return list(self.matches(*args, **kwargs))

    def find(self, *args, **kwargs) -> "Node | None":
        """The first match; the rest of the page is not searched."""
        return next(self.matches(*args, **kwargs), None)

    def text(self) -> str:
        """Text content; a <br> reads as a line break.  Elements may be nested to any depth."""
        out, stack = [], list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, Node):
                if c.tag == "br":
                    out.append("\n")
                stack.extend(reversed(c.children))
            else:
                out.append(c)
        return "".join(out)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self.open = Counter()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        if not self.open[tag]:
            return
        # Elements left open inside it were implicitly closed by the markup.
        while True:
            n, self.cur = self.cur, self.cur.parent
            n.closed = True
            self.open[n.tag] -= 1
            if n.tag == tag:
                return

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    """Element tree of a page; damaged markup is closed where it ends."""
    b = _Builder()
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass
    return b.root


