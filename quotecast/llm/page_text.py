"""The main text of web pages, found by agreement among the pages of each host.

Pages of one site share a layout, and a single page can mislead: a short article beside a
long notice looks like the lesser part. So each page names the container that seems to hold
its article, as a path of tags and classes with numbers generalised, and Spark counts these
votes per host. Each page is then read again, and its text taken from the path with the most
votes that the page has.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import fresh, pieces, stored, with_python

_TOKEN = re.compile(r"""
    <!--(?:.*?-->|.*)                                                     # comment, to the end if it is never closed
  | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
  | <[a-z/!?][^>]*(?:>|\Z)                                                # declarations, broken and cut-off tags
""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

# Elements that hold other elements of the page's layout; paths are made of these.
CONTAINERS = frozenset("body main article section div td center blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a block of text.
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "html head address aside caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup hr legend li menu "
    "nav ol p pre search summary table tbody tfoot th thead tr ul".split())
# Elements whose content is not markup.
RAW = frozenset("script style title textarea noscript template iframe xmp noembed noframes svg math".split())
# Elements that are never part of an article.
ASIDES = frozenset("head nav footer aside form menu dialog search fieldset button select object".split())
# A new one of these ends an open one that was never closed.
UNCLOSED = {"p": {"p"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in a class, id or role that mark something other than the article.
ASIDE_WORDS = frozenset(
    "ad ads adsbox advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription signup login sidebar widget widgets menu nav navbar navigation breadcrumb "
    "breadcrumbs pagination pager footer comment comments disqus replies respond share sharing social related recommended "
    "recommendations search contentinfo complementary dialog".split())
# The same for page heads. A head inside an article may hold its title, so headings in it stay.
HEAD_WORDS = frozenset("header masthead topbar".split())


class _Element:
    """An open element: whether it lies in an aside or a page head, its place in a tree of paths, the paths it is on."""

    __slots__ = ("tag", "name", "parent", "depth", "aside", "head", "node", "ranks", "words", "weight")

    def __init__(self, tag, name, parent, aside, head, node):
        self.tag, self.name, self.parent, self.aside, self.head, self.node = tag, name, parent, aside, head, node
        self.depth = parent.depth + 1 if parent else 0
        self.ranks = parent.ranks if parent else ()
        if name is not None and node and None in node:
            self.ranks += (node[None],)
        self.words = self.weight = 0


def _open(tag: str, attributes: str, parent: _Element) -> _Element:
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    marks = set()
    if tag not in ("body", "main", "article", "html"):
        marks = set(re.split(r"[^a-z]+", " ".join(found.get(k, "") for k in ("class", "id", "role")).lower()))
    aside = parent.aside or tag in ASIDES or "hidden" in found or not marks.isdisjoint(ASIDE_WORDS)
    head = parent.head or tag == "header" or not marks.isdisjoint(HEAD_WORDS)
    if tag not in CONTAINERS:
        return _Element(tag, None, parent, aside, head, parent.node)
    classes = sorted(set(re.sub(r"\d+", "0", found.get("class", "")).split()))
    name = ".".join([tag, *classes])
    return _Element(tag, name, parent, aside, head, parent.node and parent.node.get(name))


def blocks(page: str, paths: dict) -> Iterator[tuple[_Element, str, int]]:
    """Each block of text with the element around it and the number of its words in links.

    ``paths`` is a tree of names; an element's ``node`` is its place in it, or None off the tree.
    """
    top = here = _Element("", None, None, False, False, paths)
    open_tags = Counter()
    text, linked, link_at = [], 0, None
    at, end = 0, len(page)
    while at <= end:
        token = _TOKEN.search(page, at)
        if token is None:
            text.append(page[at:])
            at = end + 1
            tag = None
        else:
            text.append(page[at:token.start()])
            at = token.end()
            tag = (token["tag"] or "").lower()
        if tag is not None and tag not in BLOCKS:
            if tag in RAW and not token["close"]:
                closing = re.compile(f"</{tag}(?=[\\s/>])[^>]*(?:>|\\Z)", re.I).search(page, at)
                at = closing.end() if closing else end
            elif tag == "br":
                text.append(" ")
            elif tag == "a":
                if link_at is not None:
                    linked += len(" ".join(text[link_at:]).split())
                link_at = None if token["close"] else len(text)
            continue
        if link_at is not None:
            linked += len(" ".join(text[link_at:]).split())
            link_at = 0
        found = " ".join(html.unescape("".join(text)).split())
        if found:
            yield here, found, linked
        text, linked = [], 0
        if tag is None:
            return
        if token["close"]:
            if open_tags[tag]:
                while here.tag != tag:
                    open_tags[here.tag] -= 1
                    here = here.parent
                open_tags[tag] -= 1
                here = here.parent
        elif tag != "hr":
            if here.tag == "p" or here.tag == "head" and tag == "body":
                open_tags[here.tag] -= 1
                here = here.parent
            while here is not top and here.tag in UNCLOSED.get(tag, ()):
                open_tags[here.tag] -= 1
                here = here.parent
            here = _open(tag, token["attributes"], here)
            open_tags[tag] += 1


def _kept(element: _Element) -> bool:
    return not element.aside and (not element.head or element.tag in HEADINGS)


def vote(page: str) -> tuple[str, float] | None:
    """The path of the container that best fits a page's article, and how well it does (0 to 1).

    A container scores by its share of the page's running text and by how little else it holds.
    """
    met: dict[int, _Element] = {}
    total = 0.0
    for element, text, linked in blocks(page, {}):
        n = text.count(" ") + 1
        # long blocks are running text; short ones and lists of links are rather not
        weight = n * n / (n + 10) if _kept(element) and 2 * linked <= n else 0
        total += weight
        element.words += n
        element.weight += weight
        while element is not None and id(element) not in met:
            met[id(element)] = element
            element = element.parent
    for element in sorted(met.values(), key=lambda e: -e.depth):
        if element.parent is not None:
            element.parent.words += element.words
            element.parent.weight += element.weight
    named = [e for e in met.values() if e.name is not None]
    best = max(named, key=lambda e: (e.weight * e.weight / e.words, e.depth), default=None)
    if not total or best is None:
        return None
    names, score = [], best.weight * best.weight / best.words / total
    while best is not None:
        if best.name is not None:
            names.append(best.name)
        best = best.parent
    return " ".join(reversed(names)), score


def article(page: str, paths: list[str]) -> str:
    """A page's text below the first of ``paths`` that has any, or all of its text outside of asides."""
    tree: dict = {}
    for rank, path in enumerate(paths):
        node = tree
        for name in path.split(" "):
            node = node.setdefault(name, {})
        node[None] = rank
    found: dict[int, list[str]] = {}
    for element, text, _ in blocks(page, tree):
        if _kept(element):
            found.setdefault(len(paths), []).append(text)
            for rank in element.ranks:
                found.setdefault(rank, []).append(text)
    return "\n\n".join(found[min(found)]) if found else ""


def host_paths(pages: DataFrame, host: str, min_share: float = 0.01) -> DataFrame:
    """``host`` and its ``paths`` by votes, without those that got less than ``min_share`` of them."""
    def votes(batches):
        for batch in pieces(batches, "html"):
            counts: dict = {}
            for at, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                named = vote(page)
                if named:
                    counts[at, named[0]] = counts.get((at, named[0]), 0) + named[1]
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
                                              pa.array(counts.values(), pa.float64())], ["host", "path", "votes"])

    # rounded sums don't depend on the order of the tasks
    read = pages.select(F.col(host).alias("host"), "html").where("html is not null")
    counted = stored(read.mapInArrow(votes, "host string, path string, votes double").groupBy("host", "path").agg(
        F.sum(F.col("votes").cast("decimal(28, 9)")).alias("votes")), "path-votes")
    total = counted.groupBy("host").agg(F.sum("votes").alias("total"))
    kept = counted.join(total, "host").where(F.col("votes") >= F.col("total") * min_share)
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return kept.groupBy("host").agg(ranked["path"].alias("paths"))


def extract(pages: DataFrame, min_share: float = 0.01, salts: int = 32) -> DataFrame:
    """``pages`` with the article of each ``html`` in ``text``, and its length in characters in ``n_chars`` (long).

    Blocks of text are joined by an empty line, with character references decoded and white
    space turned into single spaces. Menus, page heads and feet, sidebars, notices, adverts,
    forms, scripts and comments are left out, by their elements and by the words in their classes.

    One row per input row; ``html`` is dropped, and ``text`` and ``n_chars`` replace columns of
    those names. A null or empty page gives an empty text. Rows without a ``url`` form one
    host. The paths of a host are dealt out ``salts`` times, so that pages of a large host
    are read by many tasks.
    """
    with_python(pages.sparkSession)
    host, salt, paths = (fresh(pages, c) for c in ("page_host", "page_salt", "host_paths"))
    address = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    named = pages.withColumn(host, address)
    known = stored(host_paths(named, host, min_share), "host-paths").toDF(host, paths)
    known = known.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = named.withColumn(salt, F.pmod(F.xxhash64("url", "html"), F.lit(salts)).cast("int")).join(known, [host, salt], "left")
    keep = [c for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]
    read = joined.select(*keep, F.coalesce("html", F.lit("")).alias("text"), F.col(paths))
    schema = read.select(*keep, "text").schema

    def texts(batches):
        for batch in pieces(batches, "text"):
            found = [article(page, known or []) for page, known in zip(batch.column("text").to_pylist(), batch.column(paths).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(found, pa.string())], [*keep, "text"])

    return read.mapInArrow(texts, schema).withColumn("n_chars", F.length("text").cast("long"))
