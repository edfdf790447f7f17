"""Main text of web pages by wrapper induction.

Pages of a host share a template. Each page's tree is aligned with one page of its host by simple tree
matching. Nodes whose text is the same on most pages are template; the others are slots that hold content.
Names of tags and classes tell apart slots that vary without being content, such as adverts.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.staging import staged
from statlake.sources.tables import read_table

NAME = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|[!?])")
PLAIN = re.compile(r"""[^>"']*+""")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ZEROS, LONG_NUMBER = re.compile(r"&#0+(?=[0-9])"), re.compile(r"&#[0-9]{8,};?")
#: Tags whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
#: Tags that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
#: A block of these kinds ends an open one of the same set.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
#: Tags that never hold an article's text.
NOISE_TAGS = RAW | set("head nav header footer aside form button select menu dialog template noscript object svg canvas audio video".split())
#: Words in class, id and role names of page furniture.
NOISE_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb
breadcrumbs sidebar aside footer header masthead comment comments disqus cookie cookies consent notice notices alert popup modal overlay
newsletter subscribe subscription signup login social share sharing related recommended widget pagination pager toolbar search""".split())
CONTENT_TAGS = {"article", "main"}
LEAST_PAGES, LEAST_SHARE = 3, 0.6
SMALL = 400
BASE, PRIME = 1_000_003, (1 << 61) - 1


class Node:
    """A block: its label, its parts in page order (texts and blocks), and whether its name marks page furniture."""

    __slots__ = ("tag", "label", "parts", "noise")

    def __init__(self, tag: str, names: str = "") -> None:
        words = [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()) if w]
        self.tag, self.label, self.parts = tag, " ".join([tag, *words]), []
        self.noise = tag in NOISE_TAGS or tag not in ("html", "body", *CONTENT_TAGS) and not NOISE_WORDS.isdisjoint(words) or tag in CONTENT_TAGS and "comment" in words


class Markup:
    """A page's tags and comments. However broken they are, reading all takes time in proportion to the page."""

    def __init__(self, page: str) -> None:
        self.page, self.last = page, page.rfind(">")
        self.unclosed: set[int] = set()  # quotes from which no tag's end is in reach

    def _end(self, at: int) -> int:
        """Where the tag that is open at ``at`` ends: at the next > outside quotes, else at the next one."""
        first, passed = at, []
        while True:
            at = PLAIN.match(self.page, at).end()
            if self.page.startswith(">", at):
                return at
            passed.append(at)
            if at == len(self.page) or at in self.unclosed or not (at := self.page.find(self.page[at], at + 1) + 1):
                self.unclosed.update(passed)
                return self.page.find(">", first)

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """``(start, end, closing, name, attributes)`` of the next tag; comments and declarations have no name."""
        while (start := self.page.find("<" if at <= self.last else "<!--", at)) >= 0:
            if self.page.startswith("<!--", start):
                end = self.page.find("-->", start + 4)
                return start, end + 3 if end >= 0 else len(self.page), False, "", ""
            at = start + 1
            if start < self.last and (found := NAME.match(self.page, start)):
                end = self._end(found.end()) if found[2] else self.page.find(">", start)
                return start, end + 1, bool(found[1]), (found[2] or "").lower(), self.page[found.end():end]
        return None


def parse(page: str) -> Node:
    """The page's blocks as a tree; unclosed, stray and deeply nested tags are tolerated."""
    root, markup = Node("html"), Markup(page)
    stack, at = [root], 0
    opened = Counter()  # tags on the stack
    while found := markup.after(at):
        start, end, closing, tag, attributes = found
        if start > at:
            stack[-1].parts.append(page[at:start])
        at = end
        if not tag:
            continue
        if tag == "br":
            stack[-1].parts.append(" ")
        elif closing:
            others = max(0, opened[tag] - 1)
            while opened[tag] > others:
                opened[stack.pop().tag] -= 1
        elif tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif tag not in VOID and (tag not in INLINE or "class" in attributes or "id" in attributes):
            names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
            node = Node(tag, names)
            if tag in INLINE:
                if not node.noise:
                    continue  # text within a line belongs to the block around it
            else:
                while len(stack) > 1 and stack[-1].tag in ("p", *INLINE):
                    opened[stack.pop().tag] -= 1
                for kind in SIBLINGS:
                    if tag in kind and stack[-1].tag in kind:
                        opened[stack.pop().tag] -= 1
            if tag in ("html", "body"):
                continue
            stack[-1].parts.append(node)
            if not attributes.endswith("/"):
                stack.append(node)
                opened[tag] += 1
    stack[-1].parts.append(page[at:])
    return root


def texts_of(node: Node, skip: set[int] = frozenset()) -> Iterator[str]:
    """The blocks' texts in page order, without furniture and the nodes in ``skip`` (by identity)."""
    run: list[str] = []
    stack = [iter(node.parts)]
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            run.append(part)
            continue
        if part is None or part.tag not in INLINE:
            yield from _tidy(run)
            run = []
        if part is None:
            stack.pop()
        elif not part.noise and id(part) not in skip:
            stack.append(iter(part.parts))


def decoded(text: str) -> str:
    """Text with its character references decoded; numbers beyond any character stand for U+FFFD, however long."""
    return html.unescape(LONG_NUMBER.sub("\ufffd", ZEROS.sub("&#", text)) if "&#" in text else text)


def _tidy(run: list[str]) -> Iterator[str]:
    if text := " ".join(decoded("".join(run)).split()):
        yield text


def outline(root: Node) -> tuple[list, list]:
    """``[label, text hash, children]`` of a tree without furniture, and the nodes behind it in the same shape.

    Neighbouring children with the same label count as one, since lists differ in length from page to page.
    """
    sums, run = [0], []  # hashes of the first texts of the page, so that those of a block need no second reading
    stack = [(root, iter(root.parts), 0, [], [])]
    while True:
        node, parts, first, children, behind = stack[-1]
        part = next(parts, None)
        if isinstance(part, str):
            run.append(part)
            continue
        if part is None or part.tag not in INLINE:
            sums.extend((sums[-1] * BASE + zlib.crc32(text.encode("utf-8", "surrogatepass")) + 1) % PRIME for text in _tidy(run))
            run = []
        if part is not None:
            if not part.noise:
                stack.append((part, iter(part.parts), len(sums) - 1, [], []))
            continue
        stack.pop()
        own = zlib.crc32(((sums[-1] - sums[first] * pow(BASE, len(sums) - 1 - first, PRIME)) % PRIME).to_bytes(8))
        if not stack:
            return [node.label, own, children], behind
        *_, siblings, nodes = stack[-1]
        if siblings and siblings[-1][0] == node.label:
            siblings[-1][1] = zlib.crc32(own.to_bytes(4), siblings[-1][1])
            nodes[-1][0].append(node)
        else:
            siblings.append([node.label, own, children])
            nodes.append([[node], behind])


def written(tree: list) -> str:
    """An outline as JSON: label, text hash and number of children of each node, parents first."""
    flat, stack = [], [tree]
    while stack:
        label, own, children = stack.pop()
        flat.append((label, own, len(children)))
        stack.extend(reversed(children))
    return json.dumps(flat)


def read(shape: str) -> list:
    """The outline that ``written`` gave."""
    top: list = []
    stack = [[top, 1]]
    for label, own, n in json.loads(shape):
        while not stack[-1][1]:
            stack.pop()
        stack[-1][0].append([label, own, []])
        stack[-1][1] -= 1
        stack.append([stack[-1][0][-1][2], n])
    return top[0]


def _numbered(tree: list, numbers: dict[tuple, int]) -> int:
    """The number of an outline in ``numbers``, where outlines with the same labels throughout share one.

    Keys are a label and the children's numbers, so children have lower numbers than their parents.
    """
    nodes, own = [tree], {}
    for node in nodes:  # grows while it is read
        nodes.extend(node[2])
    for node in reversed(nodes):
        own[id(node)] = numbers.setdefault((node[0], *[own[id(child)] for child in node[2]]), len(numbers))
    return own[id(tree)]


def _in_order(left: tuple, right: tuple, sizes: dict[tuple[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """The greatest sum of ``sizes`` over pairs of a left and a right child in order, and the places of these pairs."""
    if len(left) * len(right) <= SMALL:  # numpy takes longer to start than this takes to run
        best = [[0] * (len(right) + 1)]
        for x in left:
            row = [0]
            for j, y in enumerate(right):
                row.append(max(best[-1][j + 1], row[j], best[-1][j] + sizes.get((x, y), 0)))
            best.append(row)
        total = best[-1][-1]

        def above(i: int, j: int) -> bool:
            return best[i][j] == best[i - 1][j]

        def before(i: int, j: int) -> bool:
            return best[i][j] == best[i][j - 1]
    else:
        kinds, places = np.unique(np.array(right), return_inverse=True)
        gains = {x: np.array([sizes.get((x, y), 0) for y in kinds.tolist()])[places] for x in set(left)}
        last, ups, lefts = np.zeros(len(right) + 1, dtype=np.int64), [], []
        for x in left:
            row = np.zeros_like(last)
            np.maximum.accumulate(np.maximum(last[1:], last[:-1] + gains[x]), out=row[1:])
            ups.append(np.packbits(row == last))
            lefts.append(np.packbits(row[1:] == row[:-1]))
            last = row
        total = int(last[-1])

        def above(i: int, j: int) -> bool:
            return bool(ups[i - 1][j >> 3] >> (7 - (j & 7)) & 1)

        def before(i: int, j: int) -> bool:
            return bool(lefts[i - 1][(j - 1) >> 3] >> (7 - ((j - 1) & 7)) & 1)

    pairs, i, j = [], len(left), len(right)
    while i and j:
        if above(i, j):
            i -= 1
        elif before(i, j):
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return total, pairs[::-1]


def tree_matching(a: list, b: list) -> tuple[int, list]:
    """Simple tree matching: the most nodes of two outlines that align in order, and their alignment.

    The alignment lists ``(child of a, child of b, alignment below)``. Roots are taken to match. Subtrees
    with the same labels are matched once, however often they occur.
    """
    numbers: dict[tuple, int] = {}
    roots = _numbered(a, numbers), _numbered(b, numbers)
    shapes = list(numbers)
    todo, seen = [roots], {roots}
    for x, y in todo:  # grows while it is read
        if x == y:
            below = {(child, child) for child in shapes[x][1:]}
        else:
            named = defaultdict(set)
            for child in shapes[y][1:]:
                named[shapes[child][0]].add(child)
            below = {(child, other) for child in set(shapes[x][1:]) for other in named.get(shapes[child][0], ())}
        todo.extend(below - seen)
        seen |= below
    sizes, pairs = {}, {}
    for x, y in sorted(todo):  # children first
        left, right = shapes[x][1:], shapes[y][1:]
        if x == y:
            total, places = sum(sizes[child, child] for child in left), [(i, i) for i in range(len(left))]
        else:
            total, places = _in_order(left, right, sizes) if left and right else (0, [])
        sizes[x, y] = 1 + total
        pairs[x, y] = [(i, j, pairs[left[i], right[j]]) for i, j in places]
    return sizes[roots], pairs[roots]


def aligned(a: list, b: list, pairs: list, behind: list | None = None) -> Iterator[tuple[str, list[Node] | None, bool]]:
    """``(path in b, nodes in a, same text)`` of aligned nodes, parents first. ``behind`` has the nodes of a."""
    stack = [(a, b, pairs, "", behind)]
    while stack:
        a, b, pairs, path, behind = stack.pop()
        if len(path) > 400:  # far down, a digest stands for the path so far
            path = hashlib.md5(path.encode()).hexdigest()
        for i, j, below in pairs:
            x, y = a[2][i], b[2][j]
            nodes, deeper = behind[i] if behind else (None, None)
            yield f"{path}/{j}", nodes, x[1] == y[1]
            stack.append((x, y, below, f"{path}/{j}", deeper))


@lru_cache(256)
def _model(shape: str) -> list:
    return read(shape)


def main_text(page: str | None, model: str | None, template: set[str]) -> str:
    """A page's content: what is left without furniture and its host's template nodes."""
    if not page:
        return ""
    root = parse(page)
    skip: set[int] = set()
    if template:
        shape, behind = outline(root)
        host = _model(model)
        for path, nodes, _ in aligned(shape, host, tree_matching(shape, host)[1], behind):
            if path in template:
                skip.update(map(id, nodes))
    bodies = list(_content(root, skip))
    return " ".join(text for body in bodies or [root] for text in texts_of(body, skip))


def _content(root: Node, skip: set[int]) -> Iterator[Node]:
    """The outermost blocks that are marked as an article and have text."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.tag not in CONTENT_TAGS:
            stack.extend(part for part in reversed(node.parts) if not isinstance(part, str) and not part.noise and id(part) not in skip)
        elif next(texts_of(node, skip), None):
            yield node


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, model, template)`` from rows ``(host, html)``: a page outline of each host and the paths of its template nodes.

    A node is template if its text is the same on most of the pages that have it and differ from the
    model page elsewhere, three at least.
    """
    @F.pandas_udf("string")
    def shape(texts: pd.Series) -> pd.Series:
        return pd.Series([written(outline(parse(t))[0]) for t in texts], dtype=object)

    shapes = staged(pages.where("html != ''").select("host", shape("html").alias("shape")), "page-outlines")
    # Read back, the models are a plain side of the join, so Spark can split a host with very many pages.
    models = staged(shapes.groupBy("host").agg(F.min_by("shape", F.xxhash64("shape")).alias("model")), "host-models")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, same = Counter(), Counter()
            for host, own, model in zip(batch["host"], batch["shape"], batch["model"]):
                a, b = read(own), _model(model)
                if a[1] != b[1]:
                    for path, _, equal in aligned(a, b, tree_matching(a, b)[1]):
                        seen[host, path] += 1
                        same[host, path] += equal
            yield pd.DataFrame([(host, path, n, same[host, path]) for (host, path), n in seen.items()], columns=["host", "path", "seen", "same"])

    nodes = shapes.join(models, "host").mapInPandas(align, "host string, path string, seen long, same long")
    constant = (nodes.groupBy("host", "path").agg(F.sum("seen").alias("seen"), F.sum("same").alias("same"))
                .where((F.col("seen") >= LEAST_PAGES) & (F.col("same") >= LEAST_SHARE * F.col("seen")))
                .groupBy("host").agg(F.collect_list("path").alias("template")))
    return staged(models.join(constant, "host"), "host-templates")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its code points.

    Character references are decoded, white space within a block becomes one blank, and blocks are joined
    by a blank in page order. A null or empty page has an empty text. Pages without a URL form one host;
    a host with few pages has no template, so only names of tags and classes tell furniture apart.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.withColumn("_host", host)
    templates = host_templates(rows.select(F.col("_host").alias("host"), F.col(html_col).alias("html")))

    @F.pandas_udf("string")
    def text(texts: pd.Series, models: pd.Series, nodes: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, m, set() if n is None else set(n)) for t, m, n in zip(texts, models, nodes)], dtype=object)

    found = rows.join(templates.select(F.col("host").alias("_host"), F.col("model").alias("_model"), F.col("template").alias("_template")), "_host", "left")
    return (found.withColumn("text", text(F.col(html_col), "_model", "_template")).drop("_host", "_model", "_template")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every landed web page."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
