"""Reading landed portal HTML into rows.

Spark has no HTML parser, so each page is parsed once, per Arrow batch, with
the standard library's ``html.parser`` inside ``mapInPandas``. The parser
emits plain facts (items, links, texts); all cleaning, joining and choosing
happens afterwards in Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle

# Ship this module's code with the tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}

PAGE_FACTS_SCHEMA = (
    "url string, kind string, pos bigint, text string, href string, label string, "
    "pager_items bigint, first_link string, has_first_link boolean, button string, has_button boolean, "
    "mentions_login boolean, config_url string")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def elements(self) -> Iterator[Node]:
        """Descendant elements in document order."""
        return (part for part in self.parts() if isinstance(part, Node))

    def text(self) -> str:
        return "".join(part for part in self.parts() if isinstance(part, str))

    def parts(self) -> Iterator[Node | str]:
        """Descendant elements and texts in document order, however deeply nested."""
        stack = self.children[::-1]
        while stack:
            part = stack.pop()
            yield part
            if isinstance(part, Node):
                stack.extend(reversed(part.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Node(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _is(node: Node | None, tag: str, *classes: str) -> bool:
    return node is not None and node.tag == tag and set(classes) <= node.classes()


def _first(nodes: Iterator[Node]) -> Node | None:
    return next(nodes, None)


def _file_link(root: Node) -> Node | None:
    """First ``div.row.wrapper > section > div > p > a``."""
    for a in root.elements():
        if a.tag != "a":
            continue
        p = a.parent
        d = p.parent if _is(p, "p") else None
        s = d.parent if _is(d, "div") else None
        w = s.parent if _is(s, "section") else None
        if _is(w, "div", "row", "wrapper"):
            return a
    return None


def _config_url(root: Node) -> str | None:
    """The ``"url": "..."`` value on the first script line holding ``var user_config``."""
    for script in (e for e in root.elements() if e.tag == "script"):
        for line in script.text().splitlines():
            if "var user_config" in line:
                marker = '"url": "'
                start = line.find(marker)
                if start < 0:
                    return None
                rest = line[start + len(marker):]
                end = rest.find('"')
                return rest[:end] if end >= 0 else None
    return None


def page_facts(url: str, html: str) -> list[dict]:
    """Rows describing one page: a 'page' row of page-level facts, then one row
    per listing item ('dataset_item') and per resource item ('resource_item')."""
    root = parse_html(html)
    link = _file_link(root)
    button = _first(a for d in root.elements() if _is(d, "div", "btn-group")
                    for a in d.elements() if a.tag == "a")
    rows = [{
        "url": url, "kind": "page",
        "pager_items": sum(1 for e in root.elements() if _is(e, "li", "page-item")),
        "first_link": link.attrs.get("href") if link is not None else None,
        "has_first_link": link is not None,
        "button": button.attrs.get("href") if button is not None else None,
        "has_button": button is not None,
        "mentions_login": "login" in root.text().lower(),
        "config_url": _config_url(root),
    }]
    items = (e for e in root.elements() if _is(e, "li", "dataset-item"))
    for pos, item in enumerate(items):
        heading = _first(h for h in item.elements() if _is(h, "h2", "dataset-heading"))
        a = _first(x for x in heading.elements() if x.tag == "a") if heading is not None else None
        rows.append({"url": url, "kind": "dataset_item", "pos": pos,
                     "text": a.text() if a is not None else None,
                     "href": a.attrs.get("href") if a is not None else None,
                     "has_first_link": a is not None})
    resources = (e for e in root.elements() if _is(e, "li", "resource-item"))
    for pos, item in enumerate(resources):
        a = _first(x for x in item.elements() if _is(x, "a", "heading") and x.attrs.get("href") is not None)
        span = _first(x for x in a.elements() if x.tag == "span") if a is not None else None
        rows.append({"url": url, "kind": "resource_item", "pos": pos,
                     "text": a.text() if a is not None else None,
                     "href": a.attrs.get("href") if a is not None else None,
                     "label": span.text() if span is not None else None,
                     "has_first_link": a is not None})
    return rows


def page_facts_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: parse each page of each Arrow batch once."""
    columns = [c.split()[0] for c in PAGE_FACTS_SCHEMA.split(", ")]
    for batch in batches:
        rows = [r for u, h in zip(batch["url"], batch["html"]) for r in page_facts(u, h)]
        yield pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object) for c in columns})
