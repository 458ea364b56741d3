"""Main text of web pages: the pages of a host agree on the container that holds their article."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.llm.storage import written
from adlake.session import run_dir
from adlake.sources.tables import read_table

# A container is the page's own choice if it is the deepest with this share of the text.
MAIN_SHARE = 0.8
VOTES = "host string, path string, weight bigint"

_NAMES = lambda text: frozenset(text.split())
CONTAINERS = _NAMES("body main article section div td center")
BLOCKS = CONTAINERS | _NAMES(
    "html address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr legend li menu nav ol p pre search summary table tbody tfoot th thead tr ul"
)
HEADINGS = _NAMES("h1 h2 h3 h4 h5 h6")
VOID = _NAMES("area base br col embed hr img input link meta param source track wbr")
# Elements whose content isn't markup, and what else holds no text of the article.
RAW = _NAMES("script style title textarea iframe noembed noframes xmp")
NO_TEXT = RAW | _NAMES("head nav footer aside menu search dialog template noscript object svg math canvas audio video select button label form")
NO_TEXT_ROLES = _NAMES("navigation banner contentinfo complementary search form dialog alert menu menubar")
# Words that open or close a class or id of such parts.
NO_TEXT_WORDS = _NAMES(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo recommended related replies "
    "share sharing sidebar signup social sponsor sponsored subscribe widget widgets"
)
WRAPPER_WORDS = _NAMES("has is no with without")
# A new element of this kind ends open ones of these.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

TEXT, HEADINGS_ONLY, NOTHING = range(3)


def _kept(tag: str, attributes: dict[str, str], parents: list[tuple[str, int, int, bool]]) -> int:
    """How much of an element's text belongs to an article."""
    if tag == "header":
        return HEADINGS_ONLY if any(p[0] in ("article", "main") for p in parents) else NOTHING
    if tag == "form":  # one around the whole page is no form to fill in
        return TEXT if parents[-1][0] == "body" else NOTHING
    if tag in NO_TEXT or attributes.get("role", "").lower() in NO_TEXT_ROLES or "hidden" in attributes:
        return NOTHING
    if tag not in ("html", "body", "main"):
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            words = [w.lower() for w in _WORD.findall(name)]
            if words and not NO_TEXT_WORDS.isdisjoint((words[0], words[-1])) and WRAPPER_WORDS.isdisjoint(words):
                return NOTHING
    return TEXT


class Page:
    """A page's blocks of text and the containers they lie in.

    `paths` and `parents` describe the containers; a path names the tags and classes from the top, without
    classes that hold digits, so that numbered ones of different pages are the same. `blocks` has
    (container, text, characters outside links). Unclosed and misplaced tags are taken as browsers do.
    """

    def __init__(self, html: str):
        self.paths, self.parents, self.blocks = [""], [-1], []
        self._words: list[str] = []
        self._plain = 0
        stack = [("", 0, TEXT, False)]  # tag, container, what is kept, in a link
        at = 0
        while at < len(html):
            m = _MARKUP.search(html, at)
            if stack[-1][2] == TEXT:
                self._add(html[at : m.start() if m else len(html)], stack[-1][3])
            if not m:
                break
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if m[1]:
                self._close(tag, stack)
                continue
            if tag in BLOCKS:
                self._end_open(ENDS.get(tag, set()) | {"p"}, stack)
                self._flush(stack[-1][1])
            elif tag == "br":
                self._words.append(" ")
            if tag in VOID:
                continue
            self._open(tag, m[3], stack)
            if tag in RAW:
                end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
        self._flush(stack[-1][1])

    def _add(self, text: str, linked: bool) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self._words.append(text)
            self._plain += 0 if linked else len(text)

    def _flush(self, container: int) -> None:
        if self._words:
            text = " ".join("".join(self._words).split())
            if text:
                self.blocks.append((container, text, min(self._plain, len(text))))
            self._words, self._plain = [], 0

    def _open(self, tag: str, attributes: str, stack: list) -> None:
        _, container, kept, linked = stack[-1]
        own = {n.lower(): a or b or c for n, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
        if kept != NOTHING:
            here = _kept(tag, own, stack)
            kept = TEXT if kept == HEADINGS_ONLY and tag in HEADINGS and here == TEXT else max(kept, here)
        if tag in CONTAINERS:
            classes = sorted(c for c in own.get("class", "").split() if not re.search(r"\d", c))
            self.paths.append("/".join([self.paths[container], ".".join([tag, *classes])]))
            self.parents.append(container)
            container = len(self.paths) - 1
        stack.append((tag, container, kept, linked or tag == "a"))

    def _close(self, tag: str, stack: list) -> None:
        block = tag in BLOCKS
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == tag:
                if block:
                    self._flush(stack[-1][1])
                del stack[k:]
                return
            if not block and stack[k][0] in BLOCKS:
                return

    def _end_open(self, tags: set[str], stack: list) -> None:
        last = 0
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                last = k
            elif stack[k][0] in BLOCKS:
                break
        if last:
            self._flush(stack[-1][1])
            del stack[last:]

    def main(self) -> tuple[int, int]:
        """The deepest container with most of the text outside links, and the length of that text."""
        held = [0] * len(self.paths)
        for container, _, plain in self.blocks:
            held[container] += plain
        for k in range(len(held) - 1, 0, -1):  # containers come after their parents
            held[self.parents[k]] += held[k]
        deep = [k for k, n in enumerate(held) if n >= MAIN_SHARE * held[0]]
        return (deep[-1] if held[0] else 0), held[0]

    def text(self, path: str | None) -> str:
        """The blocks in all containers with this path; without one, those in the page's own choice."""
        chosen = {k for k, own in enumerate(self.paths) if own == path} if path else set()
        if not chosen:
            chosen = {self.main()[0]}
        for k, parent in enumerate(self.parents):
            if parent in chosen:
                chosen.add(k)
        return "\n".join(text for container, text, _ in self.blocks if container in chosen)


def _votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page with text votes for one path; pages with more text have a little more weight."""
    for batch in batches:
        weights: Counter[tuple[str, str]] = Counter()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = Page(html.as_py())
            main, length = page.main()
            if length:
                weights[host, page.paths[main]] += length.bit_length()
        columns = list(zip(*((*key, weight) for key, weight in weights.items()))) or [[]] * 3
        kinds = [pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "path", "weight"])


def _text(html: pa.Array, path: pa.Array) -> pa.Array:
    return pa.array([Page(h.as_py()).text(p.as_py()) if h.is_valid else "" for h, p in zip(html, path)], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page (page_id, url, html): (page_id, url, text).

    Every page scores its containers by the text they hold and votes for one; per host the path of tags and classes
    with the greatest weight wins (of equal ones the alphabetically first), and all pages of the host are extracted
    again from the containers on that path. A page without such a container, or without a host, keeps its own choice.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are left out;
    an article's own headings stay. White space in a block becomes one space, blocks are joined by a line feed.
    A null or empty page gives an empty text; repeated rows are pages of their own.
    """
    rows = pages.select("page_id", "url", "html", F.expr("lower(try_parse_url(url, 'HOST'))").alias("host"))
    votes = rows.filter("host is not null and html is not null").select("host", "html").mapInArrow(_votes, VOTES)
    per_path = votes.groupBy("host", "path").agg(F.sum("weight").alias("weight"))
    winner = per_path.groupBy("host").agg(F.min(F.struct(-F.col("weight"), "path")).alias("best")).select("host", "best.path")
    # As a table its size is known, so Spark sends it to all tasks only if it is small.
    winner = written(winner, run_dir(pages.sparkSession, "hosts"), "paths")
    return rows.join(winner, "host", "left").select("page_id", "url", F.arrow_udf(_text, "string")("html", "path").alias("text"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    out = extract_text(read_table(spark, folder, "pages"))
    return out.withColumn("n_chars", F.length("text").cast("bigint"))
