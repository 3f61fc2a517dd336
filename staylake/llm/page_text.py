"""Main text of web pages, found by comparing each page with its nearest neighbour on the same host.

Pages of one host share a template, and pages whose addresses are alike share most of it. Pages are sorted by host and
path, and each is aligned with the neighbour whose path agrees longest. Lines of the two are aligned by longest common
subsequence, and what both have is template and goes. A line is compared by the element it stands in and by its
words; only a short label outside paragraphs is compared by its element alone, since templates fill such places in.

Copies of a page and other versions of the same address share their article too, so the neighbour is the nearest page that
is neither. Pages at the edge of a task's range are compared again once all ranges are known.

Two things are settled by markup alone: what a page itself declares as its article stays, so that an article published
twice is not taken for template, and navigation, forms, adverts and the like go even on a host's only page. A declared
article counts in whatever block it stands, and a block that holds most of a page is no sidebar, whatever its name.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.url_rules import host_of, path_of
from staylake.sources.storage import work_dir

BLOCKS = frozenset("""address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
DROPPED = frozenset("""aside button datalist dialog footer head iframe menu nav noscript object option script select
style svg template textarea title""".split())
ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())
#: Words in class or id attributes that mark what is not the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[\s_-])", re.IGNORECASE)
#: Names such as `has-sidebar` or `no-comments` say what stands beside a block, not what it is.
BESIDE = re.compile(r"(?:^|(?<=\s))(?:has|hide|no|show|with|without)[_-]\S*", re.IGNORECASE)
PARAGRAPHS = frozenset("blockquote dd h1 h2 h3 h4 h5 h6 li p pre td".split())
#: Labels have fewer words than this and do not end like a sentence.
LABEL_WORDS = 10
SENTENCE_END = re.compile(r"[.!?:;,…。！？]\W*$")


@dataclass
class Line:
    """The text of one block: where it stands, and whether markup alone settles it."""

    text: str
    element: str
    tag: str
    declared: bool
    dropped: bool

    @property
    def key(self) -> tuple[str, str]:
        label = self.tag not in PARAGRAPHS and len(self.text.split()) < LABEL_WORDS and not SENTENCE_END.search(self.text)
        return (self.element, "" if label else self.text)


@dataclass
class _Open:
    """An open element. `doubtful` are the marked blocks and forms around it, which may turn out to hold the article."""

    tag: str
    name: str
    declared: bool
    dropped: bool
    doubtful: tuple[int, ...]


@dataclass
class _Lines(HTMLParser):
    """Cuts a page into lines at block elements; unclosed and stray tags are tolerated."""

    lines: list[Line] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = [_Open("", "", False, False, ())]
        self._parts: list[str] = []
        self._doubtful: list[tuple[int, ...]] = []
        self._blocks = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            top = self._open[-1]
            around = [o for o in self._open if o.tag in BLOCKS]
            path = ">".join(o.name for o in around)
            self.lines.append(Line(text, path, around[-1].tag if around else "", top.declared, top.dropped))
            self._doubtful.append(top.doubtful)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
            self._close(tag, within=("ul", "ol", "dl", "table", "article", "div", "section", "main", "td", "th", "li")
                        if tag == "p" else ("ul", "ol", "dl", "table"))
        given, around = dict(attrs), self._open[-1]
        marks = f"{given.get('class') or ''} {given.get('id') or ''}".strip()
        named = BESIDE.sub("", marks) if tag not in ("html", "body", "main") else ""
        declares = tag in ("article", "main") or given.get("role") in ("main", "article")
        declared = around.declared or declares
        dropped = (around.dropped or tag in DROPPED or given.get("role") in ROLES or tag == "header" and not declared
                   or bool(named and COMMENTS.search(named)))
        # What a page declares as its article is one, whatever block it stands in.
        doubtful = () if declares and not around.declared else around.doubtful
        if tag == "form" or tag != "article" and named and MARKS.search(named):
            doubtful = (*doubtful, self._blocks)
            self._blocks += 1
        self._open.append(_Open(tag, f"{tag}.{marks}" if marks else tag, declared, dropped, doubtful))

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag == tag:
                self._end_line()
                del self._open[k:]
                return
            if self._open[k].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self._parts.append(data)

    def close(self) -> None:
        """Drop marked blocks and forms, but for those with most of the text of a page that declares no article."""
        super().close()
        self._end_line()
        sizes, kept = [0] * self._blocks, [line for line in self.lines if not line.dropped]
        for line, blocks in zip(self.lines, self._doubtful, strict=True):
            for block in () if line.dropped else blocks:
                sizes[block] += len(line.text)
        most = float("inf") if any(line.declared for line in kept) else sum(len(line.text) for line in kept) / 2
        for line, blocks in zip(self.lines, self._doubtful, strict=True):
            line.dropped = line.dropped or any(sizes[block] <= most for block in blocks)


def page_lines(html: str) -> list[Line]:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    return parser.lines


def packed(lines: list[Line]) -> bytes:
    """Lines as compressed JSON, far shorter than the page they come from."""
    return zlib.compress(json.dumps([[*vars(line).values()] for line in lines], ensure_ascii=False).encode("utf-8", "surrogatepass"), 6)


def unpacked(data: bytes) -> list[Line]:
    return [Line(*values) for values in json.loads(zlib.decompress(data).decode("utf-8", "surrogatepass"))]


def common_lines(a: list, b: list) -> set[int]:
    """Indices in `a` of a longest common subsequence of `a` and `b`, by the increasing runs of matching places."""
    places: dict = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [link]
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(page: list[Line], neighbour: list[Line] | None) -> str:
    """Text of a page without what its markup drops and what it shares with the neighbour outside a declared article."""
    mine = [line for line in page if not line.declared]
    other = [line.key for line in neighbour or () if not line.declared]
    shared = {id(mine[i]) for i in common_lines([line.key for line in mine], other)}
    return " ".join(line.text for line in page if not line.dropped and id(line) not in shared)


@dataclass
class Page:
    """A page and the rows that hold it."""

    host: str
    path: str
    url: str | None
    data: bytes
    lines: list[Line]
    rows: list = field(default_factory=list)


def page_groups(rows: Iterable[tuple]) -> Iterator[list[Page]]:
    """Neighbouring rows (row, host, path, url, packed lines) with one address or equal lines, as different pages."""
    group: dict[tuple, Page] = {}
    last = None
    for row, host, path, url, data in rows:
        lines = last.lines if last and last.data == data else unpacked(data)
        key = (url, *((line.element, line.text) for line in lines))
        if last and (host != last.host or url != last.url and lines != last.lines):
            yield list(group.values())
            group = {}
        last = group.setdefault(key, Page(host, path, url, data, lines))
        last.rows.append(row)
    if group:
        yield list(group.values())


def _agreement(a: str, b: str) -> int:
    """Characters that two paths share from the start."""
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def text_beside(page: Page, before: list[Page], after: list[Page]) -> str:
    """Main text of a page between two groups; of two neighbours whose paths agree as long, the one before counts."""
    others = [other for other in (*before[-1:], *after[:1])
              if other.host == page.host and other.url != page.url and other.lines != page.lines]
    near = max(others, key=lambda other: _agreement(page.path, other.path), default=None)
    return main_text(page.lines, near.lines if near else None)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row of `pages` (`page_id`, `url`, `html`): page_id, url, text.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by one space.
    A null or empty page has an empty text. Rows are kept one for one; other columns are ignored. Pages are spread over
    tasks by ranges of host and path, so a large host takes many. They are cut into lines before they move: dealing by
    range reads them twice, but only half as much is shuffled.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [packed(page_lines(html.as_py() or "")) for html in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(lines, pa.binary())], names=keys + ["lines"])

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for page_id, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield page_id, *rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, out = TaskContext.get().partitionId() << 32, []

        def add(before: list[Page], group: list[Page], after: list[Page], near: bool) -> None:
            nonlocal place
            edge = not before or not after
            for page in group:
                place += 1
                text = None if edge else text_beside(page, before, after)
                out.extend((page_id, page.url, text, place if edge else None, None, None, None, None) for page_id in page.rows)
                if near:
                    out.append((None, page.url, None, None, place, page.host, page.path, page.data))

        groups = page_groups(rows_of(batches))
        before, group, after, number = [], next(groups, []), next(groups, []), 0
        while group:
            following = next(groups, [])
            # The first and last two groups also go on as pages, from which the texts at the edges are found.
            add(before, group, after, number < 2 or not following)
            before, group, after, number = group, after, following, number + 1
            if len(out) >= 500 or not group:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)],
                                                 schema=schema)
                out.clear()

    def run_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, group = [], []
        for after in (*page_groups(rows_of(batches)), []):
            found = [(place, text_beside(page, before, after)) for page in group for place in page.rows]
            yield pa.RecordBatch.from_arrays([pa.array([place for place, _ in found], pa.int64()),
                                              pa.array([text for _, text in found], pa.string())], names=["edge", "edge_text"])
            before, group = group, after

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("edge", pa.int64()),
                        ("place", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("lines", pa.binary())])
    location, keys = work_dir(pages.sparkSession, "page-texts"), ["page_id", "host", "path", "url"]
    (pages.select(F.col("page_id").cast("long").alias("page_id"), host_of(F.col("url")).alias("host"),
                  path_of(F.col("url")).alias("path"), "url", "html")
     .mapInArrow(parse, "page_id long, host string, path string, url string, lines binary")
     .repartitionByRange("host", "path", "url", "page_id").sortWithinPartitions("host", "path", "url", "page_id")
     .mapInArrow(run, "page_id long, url string, text string, edge long, place long, host string, path string, lines binary")
     .write.option("compression", "zstd").parquet(location))
    found = pages.sparkSession.read.parquet(location)
    # A few pages for each range, so one task takes them all.
    edges = (found.filter("place is not null").select("place", "host", "path", "url", "lines").coalesce(1)
             .sortWithinPartitions("place").mapInArrow(run_edges, "edge long, edge_text string"))
    return (found.filter("place is null").join(F.broadcast(edges), "edge", "left")
            .select("page_id", "url", F.coalesce("text", "edge_text").alias("text")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every stored page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
