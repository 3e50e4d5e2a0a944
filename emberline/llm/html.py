"""Main text of web pages by wrappers inferred for each host.

Pages of one host share a template.  Some of them are aligned one after another
into a wrapper: a regular expression without unions, in which text that differs
becomes a slot, elements that only some pages have become optional, and runs of
equal elements become repeated groups.  The wrapper shows which element holds the
article.  Every page of the host is then read through it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.components import free_names, stored
from emberline.llm.urls import host_of
from emberline.sources.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:(?:"[^"]*+"|'[^']*+'|["'])[^>"']*+)*+)(?:>|\Z)""", re.S)
MARKS = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")

#: Elements nested deeper than this are read as parts of the last one above, if they are no asides.
DEEPEST = 200
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that don't end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open element of the same kind when they begin.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5",
                  "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
HEADLINES = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold an article's text.
PROSE = {"p", "blockquote", "figure", "ol", "pre", "table", "ul"}
#: Elements, and words in class, id or role, that are no part of an article.
ASIDE_TAGS = RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "object", "canvas", "dialog"}
ASIDE_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
               "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
               "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
#: First words of marks that tell how a page is laid out, such as ``has-sidebar``.
LAYOUT = {"has", "no", "not", "with", "without"}
#: Elements that can be in a head; any other ends it.
IN_HEAD = RAW | {"base", "link", "meta"}


@lru_cache(4096)
def looks_beside(tag: str, marks: tuple[str, ...]) -> int:
    """2 for a menu, advert or the like, 1 for what may also be a container with such a part, 0 for all else."""
    if tag in ("html", "body", "main"):
        return 0
    if tag in ASIDE_TAGS - {"form"} or any(m.lower() in ASIDE_MARKS for m in marks):
        return 2
    words = [re.split(r"[-_]", m.lower()) for m in marks]
    return int(tag == "form" or tag != "article" and any(w[0] not in LAYOUT and not ASIDE_MARKS.isdisjoint(w) for w in words))


@lru_cache(4096)
def marks_of(attributes: str) -> tuple[tuple[str, ...], frozenset[str]]:
    """The words in class, id and role, and which of them are ids with a number."""
    marks = [(name.lower(), word) for name, *value in MARKS.findall(attributes) for word in "".join(value).split()]
    return tuple(w for _, w in marks), frozenset(w for name, w in marks if name == "id" and any(map(str.isdigit, w)))


class Node:
    """An element, or a text if ``tag`` is empty; in a wrapper also how it may occur."""

    __slots__ = ("tag", "key", "parts", "text", "slot", "optional", "repeated", "aside")

    def __init__(self, tag: str, marks: tuple[str, ...] = (), numbered: frozenset[str] = frozenset(), text: str = ""):
        self.tag, self.text = tag, text
        #: Tag and marks; ids with a number, which often name a page's article, count as equal.
        self.key = ".".join((tag, *("#" if m in numbered else m for m in marks)))
        self.parts: list[Node] = []
        self.slot = self.optional = self.repeated = False
        self.aside = looks_beside(tag, marks)

    @property
    def beside(self) -> bool:
        """Whether it is a menu, advert or the like rather than part of an article."""
        return self.aside > 0

    def size(self) -> int:
        return len(self.text) + sum(p.size() for p in self.parts)


def free_article(page: Node) -> None:
    """Take no element for an aside that holds the article.

    That is the one with most text, if it has more than there is outside of all
    asides.  What surely looks like an aside must also have an ``article`` or
    ``main`` element, and the page none elsewhere.
    """
    held: list[tuple[int, bool, bool, list[Node]]] = []
    above: list[Node] = []

    def measure(node: Node, sure: bool) -> tuple[int, bool]:
        """Characters outside of asides in ``node``, and whether an article element is there."""
        size, named = 0, node.tag in ("article", "main")
        sure = sure or node.aside == 2
        above.append(node)
        for part in node.parts:
            if part.tag:
                more, other = measure(part, sure)
                size, named = size + more, named or other
            else:
                size += len(part.text.strip())
        if node.aside and size:
            held.append((size, named, sure, above.copy()))
        above.pop()
        return (0, False) if node.aside else (size, named)

    outside, elsewhere = measure(page, False)
    able = [h for h in held if not h[2] or h[1] and not elsewhere]
    size, _, _, path = max(able, default=(0, False, False, []), key=lambda h: h[0])
    if size > outside:
        for parent, node in zip(path, path[1:]):
            for part in parent.parts:
                if part.key == node.key:
                    part.aside = 0


def parse(html: str) -> Node:
    """The page as a tree; elements left open end where their parent does."""
    root, at = Node("#page"), 0
    open_now, holders = [""], [root]
    times_open: Counter[str] = Counter()

    def text(upto: int) -> None:
        if upto > at:
            holders[-1].parts.append(Node("", text=html[at:upto]))

    def close(tags: set[str], within: set[str]) -> None:
        if not any(times_open[t] for t in tags):
            return
        for i in range(len(open_now) - 1, max(0, len(open_now) - 1 - DEEPEST) if within else 0, -1):
            if open_now[i] in tags:
                times_open.subtract(open_now[i:])
                del open_now[i:], holders[i:]
                return
            if open_now[i] in within:
                return

    while match := TOKEN.search(html, at):
        text(match.start())
        at = match.end()
        end, tag = match[1], (match[2] or "").lower()
        if not tag or not match[0].endswith(">"):
            continue
        if end:
            close({tag}, set())
            continue
        if open_now[-1] == "head" and tag not in IN_HEAD:
            close({"head"}, set())
        if tag in SELF_ENDING:
            close(SELF_ENDING[tag], {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body"})
        elif tag in ENDS_PARAGRAPH:
            close({"p"}, {"article", "section", "div", "td", "li", "body"})
        node = Node(tag, *marks_of(match[3])) if match[3] else Node(tag)
        holders[-1].parts.append(node)
        if tag in RAW:
            ending = re.compile(rf"(?i)</{tag}\b[^>]*>|\Z").search(html, at)
            at = ending.end()
        elif tag not in VOID and not match[0].endswith("/>"):
            own = len(open_now) < DEEPEST or node.aside and not holders[-1].aside
            open_now.append(tag)
            holders.append(node if own else holders[-1])
            times_open[tag] += 1
    text(len(html))
    free_article(root)
    return root


def align(wrapper: Node, page: Node) -> None:
    """Generalise ``wrapper`` so that it also matches ``page``.

    Texts that differ become a slot.  Where elements differ, a run of the element
    just matched is a repeated group; else what only one side has is optional.
    """
    wrapper.aside = min(wrapper.aside, page.aside)
    old, new, out = wrapper.parts, page.parts, []
    i = j = 0
    while i < len(old) or j < len(new):
        last = out[-1] if out else None
        if i < len(old) and j < len(new) and old[i].key == new[j].key:
            if not old[i].tag:
                old[i].slot = old[i].slot or old[i].text != new[j].text
                old[i].text = max(old[i].text, new[j].text, key=len)
            else:
                align(old[i], new[j])
            out.append(old[i])
            i, j = i + 1, j + 1
        elif last is not None and last.tag and any(k < len(side) and side[k].key == last.key for side, k in ((old, i), (new, j))):
            last.repeated = True
            if i < len(old) and old[i].key == last.key:
                align(last, old[i])
                i += 1
            else:
                align(last, new[j])
                j += 1
        elif j < len(new) and (i >= len(old) or old[i].key in {n.key for n in new[j + 1:]}):
            new[j].optional = True
            out.append(new[j])
            j += 1
        else:
            old[i].optional = True
            out.append(old[i])
            i += 1
    wrapper.parts = out


def expression(node: Node) -> str:
    """The wrapper as text: ``#`` for a slot, ``?`` for optional and ``+`` for repeated parts."""
    inner = "".join(map(expression, node.parts))
    if not node.tag:
        return ("#" if node.slot else " ".join(node.text.split())) + "?" * node.optional
    text = f"<{node.key}>{inner}</{node.tag}>"
    return f"({text}){'*' if node.optional and node.repeated else '+' if node.repeated else '?'}" if node.optional or node.repeated else text


def slot_text(node: Node, optional: bool = False) -> int:
    """Characters that differ from page to page, without menus, adverts and the like."""
    optional = optional or node.optional
    return 0 if node.beside else (node.slot or optional) * len(node.text) + sum(slot_text(p, optional) for p in node.parts)


def begins_article(node: Node) -> bool:
    """Whether it is a paragraph or the like, or holds a headline, with text that differs from page to page."""
    if node.beside or not slot_text(node, node.optional):
        return False
    return node.tag in PROSE or node.tag in HEADLINES or any(begins_article(p) for p in node.parts if p.tag not in PROSE)


def article_path(wrapper: Node) -> list[str]:
    """Keys from the page down to the element that holds the article.

    It is the outermost ``article`` or ``main`` element, or else the innermost
    one with nine tenths of the text that differs from page to page, and with all
    headlines and paragraphs that differ.
    """
    def named(node: Node, path: list[str]) -> Iterator[tuple[int, list[str]]]:
        for part in node.parts:
            if part.tag and not part.beside:
                own = [*path, part.key]
                if part.tag in ("article", "main"):
                    yield part.size(), own
                else:
                    yield from named(part, own)

    if found := max(named(wrapper, []), default=None, key=lambda x: x[0]):
        return found[1]
    node, path = wrapper, []
    while largest := max((p for p in node.parts if p.tag and not p.beside), key=slot_text, default=None):
        if largest.tag in INLINE | {"p", "li"} or not slot_text(largest) or slot_text(largest) < 0.9 * slot_text(node):
            break
        if any(begins_article(p) for p in node.parts if p is not largest and p.key != largest.key):
            break
        node, path = largest, [*path, largest.key]
    return path


def blocks(node: Node) -> list[str]:
    """The texts of the blocks in ``node``, in page order."""
    out: list[list[str]] = [[]]

    def walk(at: Node) -> None:
        for part in at.parts:
            if not part.tag:
                out[-1].append(unescape(part.text))
            elif part.beside:
                continue
            elif part.tag in INLINE:
                if part.tag == "br":
                    out[-1].append(" ")
                walk(part)
            else:
                out.append([])
                walk(part)
                out.append([])

    walk(node)
    return [text for parts in out if (text := " ".join("".join(parts).split()))]


def main_text(html: str | None, path: list[str] | None) -> str:
    """The article of a page; ``path`` leads to it, as far as the page has those elements."""
    page = parse(html or "")
    found = [page]
    for key in path or []:
        further = [p for node in found for p in node.parts if p.key == key]
        if not further:
            found = [page]
            own = article_path(page)
            for k in own:
                found = [p for node in found for p in node.parts if p.key == k]
            break
        found = further
    return "\n\n".join(text for node in found for text in blocks(node))


def infer_wrappers(pages: DataFrame, pages_per_host: int = 8) -> DataFrame:
    """``(host, wrapper, path)`` from at most ``pages_per_host`` whole pages of each host."""
    order = Window.partitionBy("host").orderBy(F.xxhash64("url", "html"))
    some = (pages.select(host_of(F.col("url")).alias("host"), "url", "html").withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= pages_per_host))

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        trees = [parse(h) for h in rows["html"] if isinstance(h, str)] or [Node("#page")]
        for tree in trees[1:]:
            align(trees[0], tree)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [expression(trees[0])], "path": [article_path(trees[0])]})

    return some.groupBy("host").applyInPandas(infer, "host string, wrapper string, path array<string>")


def extract_text(pages: DataFrame, pages_per_host: int = 8) -> DataFrame:
    """``pages`` with ``text``: the article's blocks, joined by an empty line.

    Character references are decoded and white space inside a block becomes one
    space.  Null and empty pages have an empty text.  Pages without a host share
    one wrapper.  A page that lacks its host's article element is read by its own
    structure.  A column ``text`` of ``pages`` is replaced.
    """
    if names := free_names(pages, ("wrapper_path", "wrapper_host")):
        return extract_text(pages.withColumnsRenamed(names), pages_per_host).withColumnsRenamed({new: c for c, new in names.items()})
    own = pages.drop("text")
    wrappers = stored(infer_wrappers(pages, pages_per_host), "wrappers").select(
        F.col("host").alias("wrapper_host"), F.col("path").alias("wrapper_path"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h if isinstance(h, str) else "", None if p is None else list(p)) for h, p in zip(batch["html"], batch.pop("wrapper_path"))]
            yield batch.assign(text=texts)

    joined = own.join(wrappers, host_of(own["url"]) == wrappers["wrapper_host"], "left").drop("wrapper_host")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)
    return joined.mapInPandas(extract, f"{schema}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
