"""Main text of web pages, with each site's recurring template removed.

A first pass hashes every container element of a page (its tags, classes and
text), menus, footers and adverts included, and Spark counts the hashes per
host. A subtree that recurs on many different pages of a host is template. The
second pass walks each page again and collects its text by blocks, without the
template subtrees. What a page shows only once cannot be found like this, so of
the rest the elements go that name themselves as something other than content:
menus, page headers, footers, sidebars, notices, adverts, forms and comments.
Where a page has an ``article`` or ``main`` element, only text inside counts.

Copies of one page under several urls count once, and a subtree that holds
more than half of a page's text is never template, so repeated articles stay.

Edge cases: NULL or empty html has an empty text; unclosed elements end with
the element around them; text without any block element is one block; pages
with a NULL url share the empty host; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.host_trust import url_host
from starmart.storage import save

#: A subtree is template if so many different pages of its host have it, and as many more for each
#: tenfold of the host's pages beyond a hundred: a section's own box counts on a host of any size, chance repeats do not.
MIN_PAGES = 5

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CONTAINERS = set("aside details div dl fieldset figure footer form header nav ol section table ul".split())
NOT_CONTENT = set("aside button dialog footer form menu nav".split())
#: Elements whose characters are no text of the page.
SILENT = set("audio canvas head iframe noscript object script select style svg template textarea title video".split())
#: Words in a class, id or role that mark an element as something other than content.
LABELS = set(
    "ad ads adverts advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_WORD = re.compile(r"[a-z0-9]+")


class _Element:
    __slots__ = ("digest", "first_block", "hidden", "main", "shape", "silent", "tag")

    def __init__(self, tag: str, shape: str, silent: bool, hidden: bool, main: bool, first_block: int):
        self.tag, self.shape, self.silent, self.hidden, self.main, self.first_block = tag, shape, silent, hidden, main, first_block
        self.digest = [shape]


class _Block(NamedTuple):
    text: str
    main: bool  # stands in the main element
    hidden: bool  # stands in an element that names itself as something other than content


class Page(HTMLParser):
    """One pass over a page: text blocks, and the container subtrees with the blocks they span."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "", False, False, False, 0)]
        self.blocks: list[_Block] = []
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first block, end
        self.inline: list[str] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._leave()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.inline).split())
        self.inline = []
        if text:
            self.blocks.append(_Block(text, self.open[-1].main, self.open[-1].hidden))

    def _leave(self) -> None:
        top = self.open[-1]
        if top.tag not in INLINE:
            self._end_block()
        self.open.pop()
        digest = xxh3_64_intdigest("\x00".join(top.digest).encode("utf-8", "replace"))
        around = self.open[-1]  # its own hash does not depend on what a menu or advert inside it says
        around.digest.append(top.shape if top.hidden and not around.hidden else f"{digest:x}")
        if top.tag in CONTAINERS and not top.silent and len(self.blocks) > top.first_block:
            self.subtrees.append((digest - (1 << 63), top.first_block, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            if self.open[-1].tag == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                self._leave()
        elif tag == "br":
            self.inline.append(" ")
        if tag in VOID:
            return
        around = self.open[-1]
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        labelled = "hidden" in named or not LABELS.isdisjoint(_WORD.findall(" ".join(named.values())))
        page_header = tag == "header" and not around.main
        other = tag in NOT_CONTENT or page_header or (labelled and tag not in ("html", "body"))
        silent = around.silent or tag in SILENT or (other and tag in INLINE)  # the block around an inline element goes on
        hidden = around.hidden or (other and tag not in INLINE)
        main = around.main or (tag in ("article", "main") and not hidden and not silent)
        self.open.append(_Element(tag, f"{tag} {named.get('class', '')}", silent, hidden, main, len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.open[1:]):
            while self.open[-1].tag != tag:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not top.silent:
            self.inline.append(data)
            if not data.isspace():
                top.digest.append(data)

    def split(self, templates: set[int]) -> tuple[str, int]:
        """The main blocks in page order, without those of template subtrees, and how many characters these have."""
        own = [True] * len(self.blocks)
        for _, first, end in self.own_subtrees(templates):
            own[first:end] = [False] * (end - first)
        has_main = any(b.main and not b.hidden for b in self.blocks)
        left = (b.text for b, keep in zip(self.blocks, own) if keep and not b.hidden and (b.main or not has_main))
        return "\n".join(left), sum(len(b.text) for b, keep in zip(self.blocks, own) if not keep)

    def own_subtrees(self, among: set[int] | None = None) -> list[tuple[int, int, int]]:
        """Subtrees with at most half of the text that is not hidden; only those in ``among``, if given."""
        if not self.subtrees or among is not None and not among:
            return []
        ends = [0]
        for block in self.blocks:
            ends.append(ends[-1] + (0 if block.hidden else len(block.text)))
        return [s for s in self.subtrees if (among is None or s[0] in among) and 2 * (ends[s[2]] - ends[s[1]]) <= ends[-1]]


def subtree_hashes(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, source, page, subtree) for each container of each page.

    ``source`` is the hash of the page's html, ``page`` that of its text.

    Every page also has one row with a NULL subtree, which counts the pages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, sources, texts, found = [], [], [], []
            for host, source, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                page = Page(html.as_py() or "")
                body = "\n".join(b.text for b in page.blocks if not b.hidden)
                own = [None, *{s[0] for s in page.own_subtrees()}]
                hosts += [host] * len(own)
                sources += [source] * len(own)
                texts += [xxh3_64_intdigest(body.encode("utf-8", "replace")) - (1 << 63)] * len(own)
                found += own
            columns = [pa.array(hosts, pa.string()), pa.array(sources, pa.int64()), pa.array(texts, pa.int64()), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "source", "page", "subtree"])

    rows = pages.select(url_host(F.col(url)).alias("host"), F.xxhash64(html).alias("source"), html)
    return rows.mapInArrow(run, "host string, source long, page long, subtree long")


def site_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, source, templates): the hashes of the template subtrees that each page has."""
    found = save(subtree_hashes(pages, url, html))
    counts = save(found.select("host", "page", "subtree").distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")))
    total = counts.where("subtree IS NULL").select("host", F.col("n").alias("pages"))
    enough = MIN_PAGES * F.greatest(F.lit(1.0), F.log10("pages") - 1)
    common = counts.where(f"subtree IS NOT NULL AND n >= {MIN_PAGES}").join(total, "host").where(F.col("n") >= enough)
    own = found.join(common.select("host", "subtree"), ["host", "subtree"])
    return save(own.groupBy("host", "source").agg(F.collect_set("subtree").alias("templates")))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: key, url, text, n_chars and template_chars, the characters found in the site's templates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = (set(t or ()) for t in batch.column(3).to_pylist())
            found = [Page(h.as_py() or "").split(t) for h, t in zip(batch.column(2), templates)]
            texts = pa.array([text for text, _ in found], pa.string())
            lengths = pa.array([len(text) for text, _ in found], pa.int64())
            shared = pa.array([n for _, n in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts, lengths, shared], names=[key, url, "text", "n_chars", "template_chars"])

    rows = pages.select(key, url, F.col(html).alias("html"), url_host(F.col(url)).alias("host"), F.xxhash64(html).alias("source"))
    joined = rows.join(site_templates(pages, url, html), ["host", "source"], "left").select(key, url, "html", "templates")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return joined.mapInArrow(run, f"`{key}` {kinds[key]}, `{url}` string, text string, n_chars long, template_chars long")
