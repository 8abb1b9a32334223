"""Main text of web pages by a style tree of each site.

Pages of one host are laid over each other: elements at the same path of tags and
names are one node of the host's style tree.  A node's content is important if its
texts differ from page to page, and its presentation if its children do; both are
measured by entropy.  A branch of low importance, such as a menu or notice that
every page repeats, is removed from each page.

Tags and names that state a role bound the importance of their branch: menus,
adverts, forms and the like never count as main text, and where a page marks its
article, only that does.  Entropy decides the rest, also on branches inside the article.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import BROADCAST_KEYS, cut, prepare
from headway.llm.text import text_blocks

#: Least importance of a branch that stays, how much less each further style of a node leaves to its content, and
#: the deepest element that is a node of its own.
LEAST_IMPORTANCE, DAMPING, DEPTH = 0.5, 0.9, 30

#: Elements inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q rp rt "
                   "ruby s samp small source span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements of running text; they are part of the branch that they stand in.
FLOW = frozenset("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead "
                 "tr ul".split())
#: Elements that an opening tag of the same set ends.
ENDED_BY = {t: s for s in (frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]), frozenset(["tr"]),
                           frozenset(["option"])) for t in s}
#: Elements whose text is never part of the main text.
APART = frozenset("aside button dialog footer form head menu nav select".split())
APART_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|modal|nav\w*|"
                         r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*)(?=$|[\s_-])", re.I)
#: What marks the main text, from the weakest to the strongest.
MARKS = {"main": 1, "article": 2}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|template|noscript|title|textarea|iframe|svg|object|canvas)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<[!?/][^>]*>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


class Page:
    """Blocks of text and the style tree of one page."""

    def __init__(self, html: str):
        #: ``(path, apart, mark, text)`` of every block, and the child tags of every element by path.  A mark is its
        #: strength and the path of the element that bears it.
        self.blocks: list[tuple[str, bool, tuple[int, str], str]] = []
        self.styles: dict[str, list[str]] = {}
        self._parts: list[str] = []
        # Open elements: tag, path, whether its text is apart, mark, and its child tags.
        self._open = [("", "", False, (0, ""), [])]
        place = 0
        for token in _TOKEN.finditer(html):
            if token.start() > place:
                self._parts.append(html[place:token.start()])
            place = token.end()
            tag = (token.group(3) or "").lower()
            if tag in INLINE:
                if tag == "br":
                    self._parts.append(" ")
            elif tag:
                self._block()
                if token.group(2):
                    self._close(tag)
                elif tag not in EMPTY:
                    self._start(tag, token.group(4))
        self._parts.append(html[place:])
        self._block()
        while len(self._open) > 1:
            self._end()

    def _block(self) -> None:
        if self._parts:
            text = " ".join(unescape("".join(self._parts)).split())
            if text:
                self.blocks.append((*self._open[-1][1:4], text))
            self._parts = []

    def _start(self, tag: str, attributes: str) -> None:
        last = self._open[-1][0]
        if last in ENDED_BY.get(tag, ()) or last == "p" or (tag == "body" and last == "head"):
            self._end()
        _, path, apart, mark, children = self._open[-1]
        names = " ".join(map("".join, _NAMES.findall(attributes))) if attributes else ""
        name = tag + re.sub(r"[\s\d]+", ".", f" {names}") if names else tag
        if not children or children[-1] != name:
            children.append(name)
        if len(self._open) <= DEPTH:
            path = f"{path}>{name}"
        if MARKS.get(tag, 0) > mark[0]:
            mark = MARKS[tag], path
        apart = apart or tag in APART or (tag == "header" and mark[0] < 2) or bool(
            names and tag not in ("html", "body") and APART_NAMES.search(names))
        self._open.append((tag, path, apart, mark, []))

    def _end(self) -> None:
        _, path, _, _, children = self._open.pop()
        if children:
            self.styles.setdefault(path, []).append(" ".join(children))

    def _close(self, tag: str) -> None:
        """End an element and all left open inside it; an end tag without a start does nothing."""
        if any(o[0] == tag for o in self._open):
            while self._open[-1][0] != tag:
                self._end()
            self._end()

    def text(self, noise: frozenset[str]) -> str:
        """Blocks outside the branches ``noise``, joined by line breaks."""
        least = max((mark[0] for _, apart, mark, _ in self.blocks if not apart), default=0)
        return "\n".join(text for path, apart, mark, text in self.blocks
                         if not apart and mark[0] >= least and not (noise and _branches(path, mark[1]) & noise))


def _branches(path: str, within: str) -> set[str]:
    """The paths of an element and of those around it, below ``within``.  Running text of an article is no branch."""
    steps = path.split(">")
    return {">".join(steps[:i]) for i in range(within.count(">") + 2, len(steps) + 1)
            if not within or steps[i - 1].split(".")[0] not in FLOW}


def _parts(batches, html: int):
    """Slices of record batches whose column ``html`` holds few bytes or one page."""
    for batch in batches:
        for first, last, _, _ in text_blocks(batch.column(html)):
            yield batch.slice(first, last - first)


def page_styles(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """What each distinct page of a host adds to its tree: per path, hashes of its distinct texts or child tags.

    ``pages`` has a column ``host``.  Pages with the same texts count once, so copies of an article don't look like a menu.
    """
    def run(batches):
        for batch in _parts(batches, 1):
            hosts, prints, nodes = [], [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page, found = Page(html or ""), {}
                for path, _, _, text in page.blocks:
                    found.setdefault((path, True), set()).add(xxhash.xxh3_64_intdigest(text) >> 1)
                for path, styles in page.styles.items():
                    found[path, False] = {xxhash.xxh3_64_intdigest(s) >> 1 for s in styles}
                hosts.append(host)
                prints.append(xxhash.xxh3_64_intdigest("\n".join(b[3] for b in page.blocks)) >> 1)
                nodes.append([{"path": path, "content": content, "seen": list(seen)} for (path, content), seen in found.items()])
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(prints, pa.int64()), pa.array(
                nodes, pa.list_(pa.struct([("path", pa.string()), ("content", pa.bool_()), ("seen", pa.list_(pa.int64()))])))],
                ["host", "page", "nodes"])

    return (pages.select("host", html_column).mapInArrow(
        run, "host string, page long, nodes array<struct<path:string, content:boolean, seen:array<long>>>")
        .dropDuplicates(["host", "page"]))


def noisy_branches(styles: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """Branches of low importance: ``host`` and ``path``.

    A node seen ``m`` times has entropy 1 if it is different each time and 0 if it
    never changes; one seen once is important.  A branch's importance is that of the
    texts below it, to which its own presentation adds the more, the more styles it has.
    A branch that holds any important text is not noise.
    """
    counts = (styles.select("host", F.explode("nodes").alias("node"))
              .select("host", "node.path", "node.content", F.explode("node.seen").alias("seen"))
              .groupBy("host", "path", "content", "seen").agg(F.count("*").alias("n")))
    m = F.sum("n")
    entropy = F.when(m > 1, 1 - F.sum(F.col("n") * F.log("n")) / (m * F.log(m))).otherwise(1.0)
    nodes = counts.groupBy("host", "path", "content").agg(m.alias("m"), entropy.alias("entropy"), F.count("*").alias("styles"))
    # Each content node speaks for all branches around it: ``a>b>c`` for ``a``, ``a>b`` and ``a>b>c``.
    steps = F.split("path", ">")
    around = F.transform(F.sequence(F.lit(2), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), ">"))
    below = (nodes.where("content AND path <> ''").select("host", F.explode(around).alias("path"), "m", "entropy")
             .groupBy("host", "path").agg((F.sum(F.col("m") * F.col("entropy")) / F.sum("m")).alias("content"),
                                          F.max("entropy").alias("most"), F.max("m").alias("seen")))
    shown = nodes.where("NOT content").select("host", "path", F.col("entropy").alias("shown"), "styles")
    left = F.pow(F.lit(DAMPING), F.coalesce("styles", F.lit(0)))
    importance = F.col("content") * left + F.coalesce("shown", F.lit(0.0)) * (1 - left)
    return below.join(shown, ["host", "path"], "left").where((F.col("seen") > 1) & (F.col("most") < least) & (importance < least)).select("host", "path")


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
            least: float = LEAST_IMPORTANCE) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text`` and its number of code points ``n_chars``.

    Character references are decoded.  White space inside a block becomes one space,
    and blocks are joined by one line break in page order.  A page without main text,
    and one whose html is null or empty, has an empty text.  Every row stays, repeated
    ones too; pages without a readable address form one site; other columns are ignored.
    """
    prepare(pages)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), _HOST, 1))
    sited = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                         host.alias("host"))
    noise = cut(noisy_branches(page_styles(sited), least))
    few = noise.count() <= BROADCAST_KEYS // 10
    noise = noise.groupBy("host").agg(F.collect_list("path").alias("noise"))

    def run(batches):
        for batch in _parts(batches, 2):
            sets, texts = {}, []
            for html, noise in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                key = tuple(noise or ())
                texts.append(Page(html or "").text(sets.setdefault(key, frozenset(key))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kinds = dict(sited.dtypes)
    return (sited.join(F.broadcast(noise) if few else noise, "host", "left").select("page_id", "url", "html", "noise")
            .mapInArrow(run, f"page_id {kinds['page_id']}, url string, text string").withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
