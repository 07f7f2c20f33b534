"""Main text of web pages, without what a site repeats on its pages.

Every page is parsed into a tree and each element's subtree hashed. Spark counts per host with
how many different contents a subtree occurs; one that recurs with a large part of them belongs
to the site's template and is deleted wherever it stands. Copies of one text count once, so
that what they share is not taken for a template: they keep their text. The whole page is
counted, so that pages without an article lose the frame that they share with articles. What marks itself as something
else than text (menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles,
comments) goes as well, as such parts often differ from page to page.

Where a page declares its article (``article``, else ``main``) only that is read, whatever the
class names of an article that holds most of the text or of the parts around it; its
prose is never taken for a template, however often the site repeats it. Each block element gives a line, white space within it becomes one
space and character references are decoded.

Null and empty pages, and pages without text, give an empty string. Pages without a host in
their url have no template. Repeated rows give the same text. Unclosed and truncated markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import table
from wharf.session import stored

#: A template subtree stands with at least this part, and number, of a host's different contents.
TEMPLATE_SHARE = 0.4
TEMPLATE_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li ul ol dl dt dd table figure figcaption".split())
#: Never text, or never part of the article.
SKIPPED = frozenset("""script style noscript template svg math iframe object canvas audio video head title nav menu
    footer aside form button select textarea input label dialog""".split())
#: Names in class, id or role that say the same.
SKIPPED_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice
    notification paywall popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe
    toolbar widget complementary contentinfo""".split())
#: Words that such a name is joined with and still says the same: ``site-footer``, ``comment-list``. Others
#: describe a layout or a state, as in ``has-sidebar``, ``no-comments`` and ``content-sidebar-wrap``.
JOINED_NAMES = frozenset("""site page global top bottom primary secondary post entry article main area bar bottom box
    block button buttons container form group icons inner item items links link list message overlay posts section
    signup slot stories text title unit wrap wrapper""".split())
#: Names of what readers wrote: an article in there is never the page's own.
REPLY_NAMES = frozenset("comment comments disqus replies respond".split())
#: Parts of the page that no end tag of another kind ends.
FRAME = frozenset(("article", "main", "body"))
#: An open element of the first kind ends where one of the second begins.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Element:
    __slots__ = ("tag", "names", "children", "digest")

    def __init__(self, tag: str, names: frozenset[str] = frozenset()):
        self.tag, self.names, self.children, self.digest = tag, names, [], 0


class _Parser(HTMLParser):
    """Builds the tree; ``children`` are elements and strings in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        #: Where the open block elements stand in ``open``.
        self.blocks: list[int] = []
        #: Open tags since the page began and since each open part of its frame, so that no end tag
        #: searches for a start that isn't there.
        self.counts = [Counter()]

    def _begin(self, element: Element) -> None:
        if element.tag in BLOCKS:
            self.blocks.append(len(self.open))
        self.open.append(element)
        self.counts[-1][element.tag] += 1
        if element.tag in FRAME:
            self.counts.append(Counter())

    def _end(self) -> str:
        tag = self.open.pop().tag
        if self.blocks and self.blocks[-1] == len(self.open):
            self.blocks.pop()
        if tag in FRAME:
            self.counts.pop()
        self.counts[-1][tag] -= 1
        return tag

    def handle_starttag(self, tag, attrs):
        if self.blocks and tag in CLOSED_BY.get(self.open[self.blocks[-1]].tag, ()):
            for _ in range(len(self.open) - self.blocks[-1]):
                self._end()
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        element = Element(tag, frozenset(names.lower().split()))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self._begin(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].tag == tag and tag not in BLOCKS:
            self._end()

    def handle_endtag(self, tag):
        # Only the end tags of the frame itself reach over its parts.
        if any(count[tag] for count in (self.counts if tag in FRAME or tag == "html" else self.counts[-1:])):
            while self._end() != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    parser = _Parser()
    parser.feed(html or "")
    parser.close()
    return parser.root


@lru_cache(maxsize=100_000)
def _says(name: str, words: frozenset[str]) -> bool:
    """Whether a class or id is one of ``words``, alone or joined with words that keep its meaning."""
    parts = [part for part in re.split(r"[^a-z]+", name) if part]
    return not words.isdisjoint(parts) and all(part in SKIPPED_NAMES or part in JOINED_NAMES for part in parts)


def _named(element: Element, words: frozenset[str] = SKIPPED_NAMES) -> bool:
    return (bool(element.names) and element.tag not in ("html", "body", "main")
            and any(_says(name, words) for name in element.names))


def _skipped(element: Element, inside_article: bool) -> bool:
    if element.tag == "header" and inside_article:
        return _named(element)
    return element.tag == "header" or element.tag in SKIPPED or _named(element)


def _outermost(root: Element, tag: str) -> list[tuple[Element, Element | None]]:
    """The outermost elements of that tag, each with the part around it that is skipped by name, if any.

    One that is skipped for its own name comes with its parent."""
    found, todo = [], [(root, None)]
    while todo:
        at, within = todo.pop()
        if at.tag == tag:
            found.append((at, within))
            continue
        for child in reversed(at.children):
            if (isinstance(child, Element) and child.tag != "header" and child.tag not in SKIPPED
                    and not _named(child, REPLY_NAMES)):
                todo.append((child, within or (at if child.tag == tag else child) if _named(child) else within))
    return found


def _length(roots: list[Element], declared: bool) -> int:
    return sum(len(line) for root in roots for line in read_lines(root, declared))


def content_roots(root: Element) -> tuple[list[Element], bool]:
    """Where the text lies, and whether the page declares that itself."""
    roots, declared, named = [root], False, []
    for tag in ("article", "main"):
        found = _outermost(root, tag)
        if not named and any(within for _, within in found):
            named = found
        if trusted := [at for at, within in found if not within]:
            roots, declared = trusted, True
            break
    if named:
        # An article with more text than all the rest is the page's own, whatever the names say.
        length, place = max(((_length([at], True), within) for at, within in named if within), key=lambda pair: pair[0])
        if length > _length(roots, declared):
            return [at for at, within in named if within is None or within is place], True
    return roots, declared


def hash_subtrees(element: Element, declared: bool, articles: Iterable[Element] = ()) -> set[int]:
    """Set ``digest`` on all elements below; returns those that may be a template.

    ``articles`` and the elements that hold one are left out."""
    holding = set(articles)
    order, todo = [], [element]
    while todo:
        at = todo.pop()
        if at in holding:
            continue
        order.append(at)
        todo += [c for c in at.children if isinstance(c, Element)]
    digests = set()
    for at in reversed(order):
        if holding and not holding.isdisjoint(at.children):
            holding.add(at)
            continue
        parts = [at.tag, *sorted(at.names)]
        for child in at.children:
            parts.append(str(child.digest) if isinstance(child, Element) else " ".join(child.split()))
        at.digest = _digest("\0".join(parts))
        if at is not element and at.tag in BLOCKS and not (declared and at.tag in PROSE):
            digests.add(at.digest)
    return digests


def read_lines(start: Element, declared: bool, templates: frozenset[int] = frozenset()) -> list[str]:
    """The lines of text below ``start``, without the subtrees whose digests are ``templates``."""
    lines: list[str] = []
    line: list[str] = []

    def end_line():
        if text := " ".join("".join(line).split()):
            lines.append(text)
        line.clear()

    # A stack of what is still to read; None ends a block.
    todo: list[Element | str | None] = [None, *reversed(start.children)]
    while todo:
        at = todo.pop()
        if at is None:
            end_line()
        elif isinstance(at, str):
            line.append(at)
        elif at.tag == "br":
            line.append(" ")
        elif not _skipped(at, declared):
            if at.tag not in BLOCKS:
                todo += reversed(at.children)
            elif declared and at.tag in PROSE or at.digest not in templates:
                end_line()
                todo.append(None)
                todo += reversed(at.children)
            else:
                end_line()
    return lines


def main_text(root: Element, templates: frozenset[int] = frozenset(), frames: frozenset[int] = frozenset()) -> str:
    """The lines of the page's text. ``templates`` are digests of subtrees to delete, and
    ``frames`` of those to delete outside of articles."""
    roots, declared = content_roots(root)
    if not declared:
        templates |= frames
    lines: list[str] = []
    for start in roots:
        if templates:
            hash_subtrees(start, declared)
        lines += read_lines(start, declared, templates)
    return "\n".join(lines)


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def subtrees_by_content(root: Element) -> list[tuple[bool, int, set[int]]]:
    """``(frame, content, subtrees)`` for each article of the page and for the frame around them:
    the digests of the text and of the subtrees. A page without an article is both in one."""
    roots, declared = content_roots(root)
    texts = ["\n".join(read_lines(start, declared)) for start in roots]
    found = [(False, _digest(text), hash_subtrees(start, declared)) for start, text in zip(roots, texts)]
    around = hash_subtrees(root, False, roots) if declared else found[0][2]
    return [*found, (True, _digest("\n".join(texts)), around)]


def host_of(url: Column) -> Column:
    """The host in lower case; null where the url has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def template_subtrees(pages: DataFrame, host: Column, share: float = TEMPLATE_SHARE,
                      least: int = TEMPLATE_PAGES) -> DataFrame:
    """``(_site, frame, digest)`` of the subtrees that make up each host's template."""
    kind = pa.list_(pa.struct([("frame", pa.bool_()), ("content", pa.int64()), ("digest", pa.int64())]))

    @F.arrow_udf("array<struct<frame:boolean,content:bigint,digest:bigint>>")
    def subtrees(htmls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in htmls:
            # Digest null stands for the content itself, so that one count gives both.
            yield pa.array([[{"frame": frame, "content": content, "digest": digest}
                             for frame, content, digests in subtrees_by_content(parse(html.as_py()))
                             for digest in (None, *digests)] for html in batch], kind)

    # Copies are dropped before the count, on the map side first.
    counted = (pages.select(host.alias("_site"), "html").where("_site IS NOT NULL")
               .select("_site", F.inline(subtrees("html"))).distinct()
               .groupBy("_site", "frame", "digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    counted = stored(counted, "subtrees")
    totals = counted.where("digest IS NULL").select("_site", "frame", F.col("n").alias("contents"))
    return (counted.where("digest IS NOT NULL").join(totals, ["_site", "frame"])
            .where(F.col("n") >= share * F.col("contents")).select("_site", "frame", "digest"))


def site_templates(pages: DataFrame, host: Column) -> DataFrame:
    """``(_site, _templates, _frames)``: the digests of each host's template, by where they were counted.

    A content has at most as many subtrees as elements, and one in the list stands with
    ``TEMPLATE_SHARE`` of them: a list is no longer than the mean content's elements divided
    by that share."""
    return template_subtrees(pages, host).groupBy("_site").agg(
        F.collect_list(F.when(~F.col("frame"), F.col("digest"))).alias("_templates"),
        F.collect_list(F.when(F.col("frame"), F.col("digest"))).alias("_frames"))


def with_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Add ``main_text`` to pages."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(parse(h.as_py()), frozenset(t.as_py() or ()), frozenset(f.as_py() or ()))
                            for h, t, f in zip(*batch)], pa.string())

    host = host_of(F.col(url_col))
    templates = stored(site_templates(pages.select(F.col(html_col).alias("html"), F.col(url_col).alias(url_col)), host),
                       "templates")
    return (pages.join(templates, host == F.col("_site"), "left")
            .withColumn("main_text", texts(F.col(html_col), F.col("_templates"), F.col("_frames")))
            .drop("_site", "_templates", "_frames"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = with_main_text(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))
