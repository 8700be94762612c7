"""Main text of web pages, with boilerplate found by suffix arrays of hosts."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored, text_slices
from tidewater.llm.urls import host_of
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

# Elements whose content is never part of an article, those that part blocks
# of text, and those that have no end tag.
CHROME = {"nav", "footer", "aside", "form", "button", "select", "textarea", "script", "style", "noscript", "template", "iframe", "svg", "head", "dialog", "menu", "object"}
BLOCKS = {"p", "div", "article", "section", "main", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "table", "tr", "td", "th", "caption",
          "blockquote", "pre", "figure", "figcaption", "header", "address", "details", "summary", "hr", "body"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Where the search for an open element ends.  Tags of tables only stop at their
# table, and those of text formatting at any block.
TABLE = {"table", "template"}
SCOPE = TABLE | {"td", "th", "caption", "object"}
ITEM = (BLOCKS | CHROME | SCOPE) - {"p", "div", "address"}
CELLS = {"td", "th", "caption", "colgroup"}
ROWS = CELLS | {"tr"}
SECTIONS = {"thead", "tbody", "tfoot"}
FORMATS = {"a", "b", "big", "code", "em", "font", "i", "s", "small", "strike", "strong", "tt", "u"}
# Start tags that end open elements without an end tag: which, and how far up.
ENDS = {"li": ({"li"}, ITEM - {"li"}), "dt": ({"dt", "dd"}, ITEM - {"dt", "dd"}), "dd": ({"dt", "dd"}, ITEM - {"dt", "dd"}),
        "td": (CELLS, TABLE | {"tr"}), "th": (CELLS, TABLE | {"tr"}), "tr": (ROWS, TABLE | SECTIONS), "option": ({"option"}, ITEM),
        **dict.fromkeys(SECTIONS, (ROWS | SECTIONS, TABLE))}
ENDS_P = (BLOCKS | {"aside", "dialog", "fieldset", "footer", "form", "hgroup", "menu", "nav", "search"}) - {"tr", "td", "th", "caption", "body"}
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "template"}
# Words in a class, id or role that mark the same.
CHROME_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|sidebar|menu|nav|navbar|navigation"
    r"|breadcrumbs?|pagination|pager|footer|masthead|comments?|respond|replies|disqus|share|sharing|social|related|recommended|widget|toolbar|login|search|complementary|contentinfo)(?:$|[\s_-])", re.I)
# Class names that tell how a page is laid out, not what an element holds.
LAYOUT_NAME = re.compile(r"(?:^|\s)(?:has|no|with|without)[_-]\S+", re.I)

# Boilerplate is a run of this many words that this many different pages of a
# host share; the pages of a large host are sorted in groups of about so many.
RUN_WORDS = 8
MIN_PAGES = 3
GROUP_PAGES = 64

MAIN, OPEN = 0, 1


class _Blocks(HTMLParser):
    """Collects text blocks, each marked as within an article or not."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # ``skip`` is the place of the skipped element among the open ones, and
        # ``loose`` whether it may hold the article after all.
        self.blocks, self.text, self.zone, self.open, self.skip, self.loose = [], [], OPEN, [], None, False

    def within_article(self):
        return "article" in self.open or "main" in self.open

    def flush(self):
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.zone, text))
        self.text, self.zone = [], MAIN if self.within_article() else OPEN

    def end(self, tags, bounds):
        """End the innermost open element of ``tags``, and all within it, unless
        one of ``bounds`` is in between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in tags:
                del self.open[at:]
                if self.skip is not None and self.skip >= at:
                    self.skip = None
                return True
            if self.open[at] in bounds:
                break
        return False

    def handle_starttag(self, tag, attrs):
        if self.open and self.open[-1] == "head" and tag not in IN_HEAD or tag == "body":
            self.end({"head"}, ())
        if tag in ENDS_P:
            self.end({"p"}, SCOPE | {"button"})
        if tag in ENDS:
            while self.end(*ENDS[tag]):
                pass
        if tag not in VOID:
            self.open.append(tag)
        if self.skip is not None and self.loose and tag in ("article", "main"):
            self.skip = None
        if self.skip is not None:
            return
        names = LAYOUT_NAME.sub(" ", " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        hidden = any(k == "hidden" for k, _ in attrs)
        if tag not in VOID and tag not in ("html", "body", "article", "main") and (
                tag in CHROME or hidden or tag == "header" and not self.within_article() or names and CHROME_NAME.search(names)):
            if tag in BLOCKS or tag in CHROME:
                self.flush()
            self.skip = len(self.open) - 1
            # A form may span the page, and a name that only has one of the
            # words in it may mean something else.  Within an article, what is
            # skipped holds no other one.
            clear = hidden or tag in CHROME - {"form"} or tag == "header" or any(map(CHROME_NAME.fullmatch, names.split()))
            self.loose = not clear and not self.within_article()
            return
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("body", "html"):
            # An element that is never closed ends with the body at the latest.
            self.open, self.skip = [], None
        elif tag in FORMATS and tag in self.open:
            # Blocks that began within such an element go on after it.
            at = len(self.open) - 1 - self.open[::-1].index(tag)
            if not any(t in ITEM or t in ("p", "div") for t in self.open[at:]):
                self.end({tag}, ())
            else:
                del self.open[at]
                if self.skip is not None and self.skip >= at:
                    self.skip = None if self.skip == at else self.skip - 1
        elif tag in self.open:
            self.end({tag}, TABLE if tag in ROWS | SECTIONS | TABLE else SCOPE if tag in BLOCKS | CHROME else ITEM | {"p", "div", "address"})
        if self.skip is None and tag in BLOCKS:
            self.flush()

    def handle_data(self, data):
        if self.open and self.open[-1] == "head" and data.strip():
            self.end({"head"}, ())
        if self.skip is None:
            self.text.append(data)


def text_blocks(html: str | None) -> list[tuple[int, str]]:
    """Text blocks of a page in order, without menus, scripts and the like."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def _stream(pages: list[list[str]], run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pages' words as one stream of numbers, the sizes of the pages, the
    places at which a run within one page starts, and a hash of each run."""
    known: dict[str, int] = {}
    sizes = np.array([len(p) for p in pages], np.int64)
    stream = np.array([known.setdefault(w, len(known)) for p in pages for w in p], np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(stream))
    whole = np.flatnonzero(left >= run_words)
    word = np.array([_digest(w) for w in known], np.int64).view(np.uint64)
    run = np.zeros(len(whole), np.uint64)
    for k in range(run_words if len(whole) else 0):
        run = run * np.uint64(0x9E3779B97F4A7C15) + word[stream[whole + k]]
    return stream, sizes, whole, run.view(np.int64)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def runs_of(pages: list[list[str]], run_words: int = RUN_WORDS, min_pages: int = MIN_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all different runs of ``run_words`` words, each with the hashes
    of up to ``min_pages`` different pages that have it.

    Doubling the compared length sorts the suffixes of the stream of words by
    their first ``run_words`` words, so equal runs stand together."""
    stream, sizes, whole, run = _stream(pages, run_words)
    if not len(whole):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rank, length = stream, 1
    while length < run_words:
        step = min(length, run_words - length)
        after = np.full(len(rank), -1)
        after[:-step] = rank[step:]
        rank = np.unique(rank * (max(len(rank), int(rank.max())) + 2) + after + 1, return_inverse=True)[1]
        length += step
    names, page = np.unique([_digest(" ".join(p)) for p in pages], return_inverse=True)
    pairs, first = np.unique(rank[whole] * len(names) + np.repeat(page, sizes)[whole], return_index=True)
    kind = pairs // len(names)
    few = np.arange(len(kind)) - np.searchsorted(kind, kind) < min_pages
    return run[first[few]], names[pairs[few] % len(names)]


def covered(pages: list[list[str]], runs: np.ndarray, run_words: int = RUN_WORDS) -> list[np.ndarray]:
    """For every word of every page whether it lies in one of ``runs``."""
    stream, sizes, whole, run = _stream(pages, run_words)
    starts = whole[np.isin(run, runs)]
    change = np.zeros(len(stream) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + run_words, -1)
    return np.split(np.cumsum(change[:-1]) > 0, np.cumsum(sizes)[:-1])


def repeated(pages: list[list[str]], run_words: int = RUN_WORDS, min_pages: int = MIN_PAGES) -> list[np.ndarray]:
    """For every word of every page whether it lies in a run of ``run_words``
    words that ``min_pages`` different pages share.  Equal pages count once."""
    runs, counts = np.unique(runs_of(pages, run_words, min_pages)[0], return_counts=True)
    return covered(pages, runs[counts >= min_pages], run_words)


def _words_of(blocks: list[list[str]]) -> list[list[str]]:
    return [[w for b in page for w in b.split(" ")] for page in blocks]


def unique_texts(blocks: list[list[str]], runs: np.ndarray) -> list[str]:
    """Texts of pages from the blocks that ``runs`` do not mostly cover."""
    out = []
    for page, cover in zip(blocks, covered(_words_of(blocks), runs)):
        ends = np.cumsum([b.count(" ") + 1 for b in page])
        out.append("\n".join(b for b, c in zip(page, np.split(cover, ends[:-1])) if c.mean() <= 0.5))
    return out


def common_runs(pages: list[list[str]], groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that many different pages of a group share, each with all of these
    pages, and then the group's different pages, all as hashes.  Where the group
    is one of several of its host, runs on a quarter of its pages count, else
    those on over half."""
    run, page = runs_of(pages, min_pages=len(pages))
    different = np.unique(np.array([_digest(" ".join(p)) for p in pages], np.int64))
    _, at, counts = np.unique(run, return_inverse=True, return_counts=True)
    many = counts * 4 >= len(different) if groups > 1 else (counts * 2 > len(different)) & (counts >= MIN_PAGES)
    return run[many[at]], page[many[at]], different


def article_text(blocks: list[str], runs: np.ndarray) -> str:
    """Text of a marked article without the blocks that ``runs`` mostly cover.
    An article that they mostly cover itself is a copy and stays whole."""
    if not blocks or covered(_words_of([blocks]), runs)[0].mean() > 0.5:
        return "\n".join(blocks)
    return unique_texts([blocks], runs)[0]


def extract_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``page_id``, ``url`` and ``html``.

    Of every page the blocks remain that are not mostly boilerplate, which is
    counted over the whole host.  In a marked article that is what over half of
    the host's pages share: what fewer share are quotations or copies.  On a
    page without one a few pages are enough.

    Returns ``page_id``, ``url``, ``text`` (blocks joined by a line break,
    empty if there is none) and ``n_chars``.  A null page is empty; pages with
    a null URL are looked at together; repeated rows give repeated rows."""
    spark = pages.sparkSession
    ship_package(spark)

    def blocks(htmls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in htmls:
            found = [text_blocks(h.as_py()) for part in text_slices(batch) for h in part]
            yield pa.array([{"zones": [z for z, _ in f], "blocks": [b for _, b in f]} for f in found],
                           pa.struct([("zones", pa.list_(pa.int32())), ("blocks", pa.list_(pa.string()))]))

    def packed(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([zlib.compress(" ".join(b.as_py()).encode()) for b in batch], pa.binary())

    def runs(key: tuple, table: pa.Table) -> pa.Table:
        words = [zlib.decompress(t.as_py()).decode().split() for t in table["packed"]]
        run, page, different = common_runs(words, table["groups"][0].as_py())
        found = [("common", run, page), ("page", np.zeros(len(different), np.int64), different)]
        if table["unmarked"][0].as_py():
            found.append(("any", *runs_of(words)))
        host, part = (k.as_py() for k in key)
        return pa.concat_tables(pa.table({"page_host": pa.array([host] * len(r), pa.string()), "part": pa.array([part] * len(r), pa.int64()),
                                          "kind": pa.array([kind] * len(r), pa.string()), "run": r, "page": p}) for kind, r, p in found)

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for articles, runs in batches:
            yield pa.array([article_text(a.as_py(), r.values.to_numpy()) for a, r in zip(articles, runs)], pa.string())

    def main(table: pa.Table, shared: pa.Table) -> pa.Table:
        texts = unique_texts(table["blocks"].to_pylist(), shared["run"].to_numpy())
        return table.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("page_host"), F.arrow_udf(blocks, "struct<zones: array<int>, blocks: array<string>>")("html").alias("b"))
    parsed = stored(parsed.select("page_id", "url", "page_host", "b.zones", "b.blocks"), "page-blocks", "zstd")
    marked = F.exists("zones", lambda z: z == MAIN) | (F.size("blocks") == 0)
    article = F.filter("blocks", lambda b, i: F.get("zones", i) == MAIN)
    hosts = parsed.groupBy(F.col("page_host").alias("host")).agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups"), F.count("*").alias("size"), F.count_if(~marked).alias("unmarked"))
    # Fewer pages than that have nothing in common, unless one has no article.
    hosts = stored(hosts.where((F.col("unmarked") > 0) | (F.col("size") >= MIN_PAGES)).drop("size"), "hosts")
    rows = parsed.join(hosts, F.col("page_host") == F.col("host")).withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.col("groups")))
    # All texts travel to their host's groups, so they do it compressed.
    found = rows.select("page_host", "part", F.arrow_udf(packed, "binary")("blocks").alias("packed"), "groups", "unmarked").groupBy("page_host", "part")
    found = stored(found.applyInArrow(runs, "page_host string, part long, kind string, run long, page long"), "page-runs")

    sizes = found.where("kind = 'page'").groupBy("page_host").agg(F.count_distinct("page").alias("size"))
    common = found.where("kind = 'common'").groupBy("page_host", "run").agg(F.count_distinct("page").alias("pages")).join(sizes, "page_host")
    common = common.where((F.col("pages") * 2 > F.col("size")) & (F.col("pages") >= MIN_PAGES)).groupBy("page_host").agg(F.collect_list("run").alias("runs"))
    articles = parsed.where(marked).select("page_id", "url", "page_host", article.alias("article")).join(stored(common, "common-runs"), "page_host", "left")
    whole = articles.where("runs is null").select("page_id", "url", F.array_join("article", "\n").alias("text"))
    articles = whole.unionByName(articles.where("runs is not null").select("page_id", "url", F.arrow_udf(cut, "string")("article", "runs").alias("text")))

    found = found.where("kind = 'any'")
    shared = found.groupBy("page_host", "run").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    shared = found.select("page_host", "part", "run").distinct().join(shared, ["page_host", "run"]).select("page_host", "part", "run")
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    others = rows.where(~marked).select("page_id", "url", "blocks", "page_host", "part").groupBy("page_host", "part")
    texts = articles.unionByName(others.cogroup(shared.groupBy("page_host", "part")).applyInArrow(main, schema))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page of a folder."""
    return extract_texts(read_table(spark, base, "pages"))
