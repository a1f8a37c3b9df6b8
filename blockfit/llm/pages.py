"""Main text of web pages, by deducing each site's template from its pages.

A page is a sequence of tokens: its block elements, told apart by their path
from the root, and its text blocks.  Tokens that occur equally often on every page
of a site have the same occurrence vector and form an equivalence class.  Pages are
parsed once and stored as tokens and texts.  Three passes over these are joined by
small tables per site:

1. Count tokens.  A vector is summed up as two random projections, so no page list
   is ever gathered.  Tokens on at least half of a site's pages form the classes.
2. Check the classes.  One is valid if its tokens always come in the same order and
   nest within the other classes.  The same pass measures how much of the text in
   each element consists of links.
3. Extract.  Texts that belong to the template, lists of links, and elements that
   are no content by their name (menus, forms, adverts, comments) go.  What fills
   the remaining slots is the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfit.llm.common import stored

#: Elements that end a text block where they start or end.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav noscript ol option p pre section select
    summary table tbody td template tfoot th thead title tr ul""".split())
#: Elements without content of their own.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the text of an article.
DROPPED = frozenset("""aside button canvas dialog datalist footer head iframe menu nav noscript object script select style svg
    template textarea title""".split())
#: Words that name such parts in a class, an id or a role.
DROPPED_NAMES = frozenset("""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
#: Words that name the head of a page; inside an article it is part of the article.
HEADERS = frozenset("header masthead".split())
HEAD_ONLY = frozenset("base link meta noscript script style template title".split())
#: Start tags that end an open element of the same row.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}

SPACES = re.compile("[ \t-\r]+")
FORM, BODY, MAIN, ARTICLE = -1, 0, 1, 2
#: Fewest pages that tell what a site's template is.
LEAST_PAGES = 5
#: Share of links from which an element is a list of links, and of faulty pages from which a class is no template.
LINKS, FAULTS = 0.75, 0.05


@lru_cache(10_000)
def names_dropped_part(names: str, dropped: frozenset) -> bool:
    """Whether one of the names begins or ends with a word for such a part; ``has-comments`` and the like do not count."""
    for name in names.lower().split():
        words = re.split("[^a-z]+", name)
        if (words[0] in dropped or words[-1] in dropped) and not {"has", "no", "with", "without"} & set(words):
            return True
    return False


@lru_cache(10_000)
def element_number(tag: str, labels: str, parent: int) -> int:
    return xxhash.xxh64_intdigest(f"{tag} {labels}".encode("utf-8", "replace"), parent)


class PageReader(HTMLParser):
    """Tokens and text blocks of one page.

    ``tokens`` holds the numbers of block elements and texts in page order.
    ``texts`` has one (position in tokens, number of the element, level, text, characters
    in links) per block; the level tells whether it lies in an article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tokens: list[int] = []
        self.texts: list[tuple] = []
        # open elements as (name, number, dropped, level)
        self.open: list[tuple] = [("", 0, False, BODY)]
        self.names: Counter = Counter()
        self.inner = 0
        self.run: list[str] = []
        self.linked = 0
        self.link_from = 0

    def updatepos(self, i, j):
        """Line numbers are of no use here."""
        return j

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![x[`` end at the next ``>``, whatever they are."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def end_block(self) -> None:
        if self.run:
            text = SPACES.sub(" ", "".join(self.run)).strip(" ")
            if text:
                _, number, _, level = self.open[-1]
                self.texts.append((len(self.tokens), number, level, text, self.linked))
                self.tokens.append(xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), number))
            self.run, self.linked = [], 0

    def pop(self) -> None:
        self.names[self.open.pop()[0]] -= 1
        if len(self.open) < self.link_from:
            self.link_from = 0

    def handle_starttag(self, tag, attrs):
        if tag in EMPTY:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.run.append(" ")
            return
        top = self.open[-1]
        if top[0] == "head" and tag not in HEAD_ONLY:
            self.pop()
        if tag == "a":
            self.link_from = len(self.open)
        values = dict(attrs) if attrs else {}
        labels = " ".join(values.get(name) or "" for name in ("class", "id", "role")) if values else ""
        block = tag in BLOCKS
        if block:
            self.end_block()
            if self.open[-1][0] == "p":
                self.pop()
            while self.open[-1][0] in SIBLINGS.get(tag, ()):
                self.pop()
        _, number, dropped, level = self.open[-1]
        if not dropped:
            dropped = tag in DROPPED or "hidden" in values
            if tag not in ("html", "body") and labels and not dropped:
                dropped = names_dropped_part(labels, DROPPED_NAMES)
            if level < MAIN and not dropped:
                dropped = tag == "header" or tag != "body" and names_dropped_part(labels, HEADERS)
            if block or dropped:
                number = element_number(tag, labels, number)
                self.tokens.append(number)
        if tag == "article":
            level = ARTICLE
        elif tag == "main" or values.get("role") == "main":
            level = max(level, MAIN)
        elif tag == "form":
            level = FORM
        if block or dropped and not top[2]:
            self.open.append((tag, number, dropped, level))
            self.names[tag] += 1
            self.inner = 0
        elif tag == top[0]:
            self.inner += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self.link_from = 0
        if tag in BLOCKS:
            self.end_block()
            if self.names[tag] > 0:
                while self.open[-1][0] != tag:
                    self.pop()
                self.pop()
        elif tag == self.open[-1][0]:
            # a dropped part of a line, which may hold elements of its own name
            if self.inner:
                self.inner -= 1
            else:
                self.pop()

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.run.append(data)
            if self.link_from:
                self.linked += len(data)


def read_page(html: str | None) -> PageReader:
    """The parsed page; null is empty."""
    page = PageReader()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page


def signed(numbers) -> np.ndarray:
    return np.array(numbers, np.uint64).view(np.int64)


TEXTS = pa.struct([("at", pa.int32()), ("element", pa.int64()), ("level", pa.int32()), ("text", pa.string()), ("linked", pa.int64())])


def parsed(pages: DataFrame) -> DataFrame:
    """Pages as ``tokens`` and ``texts``, with a number of their own in ``page``."""

    def parse(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                html = [h or "" for h in part.column("html").to_pylist()]
                read = [read_page(h) for h in html]
                texts = [t for r in read for t in r.texts]
                at, element, level, text, linked = zip(*texts) if texts else ((),) * 5
                # a lone surrogate, which a character reference can name, has no UTF-8 form
                text = [t.encode("utf-8", "replace").decode() for t in text]
                fields = [pa.array(at, pa.int32()), pa.array(signed(element)), pa.array(level, pa.int32()), pa.array(text, pa.string()), pa.array(linked, pa.int64())]
                page = signed([xxhash.xxh64_intdigest(h.encode("utf-8", "replace")) for h in html])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "url", "site")), pa.array(page), lists(pa.array(signed([t for r in read for t in r.tokens])), [len(r.tokens) for r in read]),
                     lists(pa.StructArray.from_arrays(fields, fields=list(TEXTS)), [len(r.texts) for r in read])],
                    ["id", "url", "site", "page", "tokens", "texts"])

    kind = pages.schema["id"].dataType.simpleString()
    return stored(pages.mapInArrow(parse, f"id {kind}, url string, site long, page long, tokens array<long>, "
                                   "texts array<struct<at: int, element: long, level: int, text: string, linked: long>>"), "pages")


def lists(values: pa.Array, sizes: list[int]) -> pa.ListArray:
    """Consecutive values as lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def occurrences(page: int, tokens: np.ndarray, texts: np.ndarray):
    """Distinct tokens of a page: number, count, mean position, whether it is a text, and the page's part of its vector.

    Token 0 stands for the page itself.
    """
    is_text = np.zeros(len(tokens) + 1, bool)
    is_text[texts + 1] = True
    found, first, of, hits = np.unique(np.append(0, tokens), return_index=True, return_inverse=True, return_counts=True)
    place = np.bincount(of, np.arange(len(tokens) + 1) / (len(tokens) + 1)) / hits
    mixed = np.uint64(page & (1 << 64) - 1 | 1) * (2 * hits.astype(np.uint64) + np.uint64(1))
    mixed ^= mixed >> np.uint64(31)
    again = mixed * np.uint64(0x9E3779B97F4A7C15)
    # thirty bits leave room for the sum over eight billion pages
    return found, hits, place, is_text[first], (mixed >> np.uint64(34)).astype(np.int64), (again >> np.uint64(34)).astype(np.int64)


class Template:
    """Classes of one site: ``place[token]`` is (class, position in the class, last position of the class)."""

    def __init__(self, classes, faulty=(), links=()) -> None:
        self.place: dict[int, tuple] = {}
        self.strings: set[int] = set()
        self.links = set(links)
        self.classes = [number for number in range(len(classes)) if number not in set(faulty)]
        for number in self.classes:
            members = sorted(classes[number], key=lambda m: (m["place"], m["token"]))
            for i, member in enumerate(members):
                self.place[member["token"]] = number, i, len(members) - 1
                if member["is_text"]:
                    self.strings.add(member["token"])

    def faults(self, tokens: list[int]) -> set[int]:
        """Classes whose tokens are out of order, or cross another class, on a page."""
        broken, inside = set(), []
        for number, i, last in (self.place[t] for t in tokens if t in self.place):
            # classes that are complete have ended where a token of an outer one follows
            depth = len(inside) - 1
            while depth >= 0 and inside[depth][0] != number and inside[depth][1] == inside[depth][2]:
                depth -= 1
            if i == 0:
                if depth >= 0 and inside[depth][0] == number:
                    if inside[depth][1] != last:
                        broken.add(number)
                    del inside[depth:]
                inside.append([number, 0, last])
            elif depth >= 0 and inside[depth][0] == number and inside[depth][1] == i - 1:
                del inside[depth + 1:]
                inside[depth][1] = i
            else:
                broken.add(number)
        return broken | {number for number, i, last in inside if i != last}


def main_text(tokens: list[int], texts: list[dict], template: Template) -> str:
    """What fills the template's slots: the texts of the page's articles, or of its body if it has none."""
    texts = [t for t in texts if t["level"] > FORM]
    own = [t for t in texts if tokens[t["at"]] not in template.strings and t["element"] not in template.links]
    # a site of copies of one article has no text that its pages do not share
    own = own or texts
    level = max((t["level"] for t in own), default=BODY)
    return " ".join(t["text"] for t in own if t["level"] == level)


def site(url: str) -> Column:
    """A number for the host of an address; addresses without one share a number."""
    return F.xxhash64(F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def site_classes(pages: DataFrame) -> DataFrame:
    """Per site its ``classes`` of tokens with equal occurrence vectors, each an array of tokens."""

    def count(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counted = [occurrences(page, np.array(tokens, np.int64), np.array(at, np.int64))
                           for page, tokens, at in zip(*(part.column(c).to_pylist() for c in ("page", "tokens", "at")))]
                sites = np.repeat(part.column("site").to_numpy(), [len(c[0]) for c in counted])
                columns = [np.concatenate(c) for c in zip(*counted)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (sites, *columns)], ["site", "token", "hits", "place", "is_text", "va", "vb"])

    counted = pages.select("site", "page", "tokens", F.col("texts.at").alias("at")).mapInArrow(
        count, "site long, token long, hits long, place double, is_text boolean, va long, vb long")
    tokens = counted.groupBy("site", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("hits").alias("hits"), F.avg("place").alias("place"), F.max("is_text").alias("is_text"),
        F.sum("va").alias("va"), F.sum("vb").alias("vb")).where(F.col("pages") >= LEAST_PAGES)
    tokens = stored(tokens, "page_tokens")
    sizes = tokens.where("token = 0").select("site", F.col("pages").alias("of"))
    # a site has at most twice as many of these tokens as its pages have on average
    common = tokens.where("token != 0").join(sizes, "site").where("2 * pages >= of")
    classes = common.groupBy("site", "pages", "hits", "va", "vb").agg(
        F.collect_list(F.struct("token", "place", "is_text")).alias("members")).where(F.exists("members", lambda m: ~m["is_text"]))
    return classes.groupBy("site").agg(F.collect_list("members").alias("classes"))


def each_page(batch: pa.RecordBatch):
    """Site, tokens, texts and template of a batch's pages; a template is built once per site and batch."""
    known: dict = {}
    rows = zip(*(batch.column(c).to_pylist() for c in ("site", "tokens", "texts")))
    for i, (number, tokens, texts) in enumerate(rows):
        if number not in known:
            known[number] = Template(*(batch.column(c)[i].as_py() or () for c in ("classes", "faulty", "links") if c in batch.schema.names))
        yield number, tokens, texts, known[number]


def checked_templates(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes with the numbers of the ``faulty`` ones and of the elements that mostly hold ``links``."""

    def check(batches):
        for batch in batches:
            bad, total = Counter(), Counter()
            for start in range(0, batch.num_rows, 256):
                for number, tokens, texts, template in each_page(batch.slice(start, 256)):
                    total.update((number, True, c) for c in template.classes)
                    bad.update((number, True, c) for c in template.faults(tokens))
                    for t in texts:
                        if t["element"] in template.place:
                            total[number, False, t["element"]] += len(t["text"])
                            bad[number, False, t["element"]] += min(t["linked"], len(t["text"]))
            sites, is_class, ids = zip(*total) if total else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(sites, pa.int64()), pa.array(is_class, pa.bool_()), pa.array(ids, pa.int64()),
                 pa.array([bad[k] for k in total], pa.int64()), pa.array(total.values(), pa.int64())], ["site", "is_class", "id", "bad", "total"])

    parts = [F.transform("texts", lambda t: t.dropFields("at", "level")).alias("texts") if c == "texts" else c for c in ("site", "tokens", "texts", "classes")]
    found = pages.join(classes, "site").select(*parts).mapInArrow(check, "site long, is_class boolean, id long, bad long, total long")
    found = found.groupBy("site", "is_class", "id").agg((F.sum("bad") / F.sum("total")).alias("share"))
    verdicts = found.groupBy("site").agg(
        F.collect_list(F.when(F.col("is_class") & (F.col("share") > FAULTS), F.col("id"))).alias("faulty"),
        F.collect_list(F.when(~F.col("is_class") & (F.col("share") > LINKS), F.col("id"))).alias("links"))
    return classes.join(verdicts, "site", "left")


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per row of ``pages``: its id, its address and ``text``, the main text of the page.

    Texts keep their page order.  White space within a block becomes one space, and
    so does the end of a block.  Sites of fewer than five pages have no template; their
    pages lose only elements that are no content by their name.  A null or empty page
    has an empty text, a page without any markup is all text, and pages whose address
    is null or has no host count as one site.  Repeated rows are extracted each.
    """
    read = parsed(pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), site(url).alias("site")))
    # the classes are numbered by their place in the array, so it is stored before the check
    classes = stored(site_classes(read), "page_templates")
    templates = stored(checked_templates(read, classes), "page_templates")

    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(*page) for _, *page in each_page(part)]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], [page_id, url, "text"])

    kind = pages.schema[page_id].dataType.simpleString()
    return read.join(templates, "site", "left").mapInArrow(extract, f"`{page_id}` {kind}, `{url}` string, text string")
