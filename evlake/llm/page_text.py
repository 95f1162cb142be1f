"""Main text of web pages, by removing what the pages of a host have in common.

Spark counts the element subtrees of all pages by host. A subtree that recurs in many
different surroundings is part of the site's template and is deleted from its pages, as are
elements whose tag, role or class says that they are no article text. A copied article keeps
its parts, because they always recur inside the same article.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.joins import small_or_shuffled
from evlake.session import checkpoint_dir

_MARKUP = re.compile(
    # A quote counts only after "="; a stray one is part of the tag, as browsers take it.
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
    r"((?:[^<>\"'=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[=\"'])*+)>|<[!?/][^>]*>",
    re.S,
)
_ATTRIBUTE = re.compile(r"([\w-]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style noscript template iframe textarea title xmp".split())
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold running text; inside an article they are never taken for a template.
_FLOW = set("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre td th tr caption figcaption".split())
_CONTENT = {"html", "body", "article", "main"}
_NO_TEXT = set(
    "head nav footer aside form dialog menu button select option svg object canvas audio video".split()
)
_NO_TEXT_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu".split())
_NO_TEXT_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies "
    "consent gdpr notice popup modal overlay newsletter subscribe subscription signup login sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus respond "
    "replies reply share sharing social related recommended widget toolbar pagination skip".split()
)
#: Words that say no more about an element than the names above, as in "share-buttons".
_FILL_WORDS = set(
    "area article bar block body bottom box button buttons container content entry footer form group header "
    "icons inline inner item items left link links list main module more news outer page panel post posts right "
    "row section site slot stories tags thread title top unit wrap wrapper".split()
)
#: An opening tag ends these open elements first, up to the nearest of the second set.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
LEAST_SURROUNDINGS = 8


@dataclass
class Element:
    tag: str
    start: int
    hidden: bool
    parent: Element | None
    by_name: bool = False
    end: int = -1
    key: int = 0


@dataclass
class Page:
    """Text pieces in page order, None between blocks; elements cover ranges of pieces."""

    pieces: list[str | None] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def _names_boilerplate(names: str, inside_article: bool) -> bool:
    """Whether a class or id names boilerplate.

    "has-sidebar" doesn't name a sidebar. Inside an article, all words must be about boilerplate:
    "related-posts" is, "related-work" is a part of the article.
    """
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if not words or words[0] in ("has", "with", "no", "without") or _NO_TEXT_NAMES.isdisjoint(words):
            continue
        if not inside_article or all(w in _NO_TEXT_NAMES or w in _FILL_WORDS for w in words):
            return True
    return False


def _hidden_by(tag: str, attributes: str, inside_article: bool) -> str | None:
    """What tells that an element holds no article text: its ``tag``, or a ``name`` that may mislead."""
    if tag in _NO_TEXT and tag != "form" or tag == "header" and not inside_article:
        return "tag"
    if tag in _CONTENT:
        return None
    found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    if "hidden" in found or found.get("aria-hidden") == "true":
        return "tag"
    named = _names_boilerplate(f"{found.get('class', '')} {found.get('id', '')}", inside_article)
    return "name" if tag == "form" or found.get("role") in _NO_TEXT_ROLES or named else None


def _show_main_part(page: Page) -> None:
    """Undo what names and forms hide around the main part: a page builder may wrap all of a page.

    The main part is the longest article, or else what holds the first heading and most of the text.
    """
    if not any(e.by_name for e in page.elements):
        return
    upto = [0]
    for piece in page.pieces:
        upto.append(upto[-1] + len(piece or ""))
    parts = [e for e in page.elements if e.tag in ("article", "main")]
    inner = max(parts, key=lambda e: upto[e.end] - upto[e.start], default=None)
    least = 0 if inner else upto[-1] // 2
    inner = inner or next((e for e in page.elements if e.tag == "h1"), None)
    while inner:
        if inner.by_name and upto[inner.end] - upto[inner.start] > least:
            inner.hidden = False
        inner = inner.parent


def parse_page(source: str) -> Page:
    """Read HTML of any kind: unclosed, misnested and cut-off elements end where they must."""
    page, stack, at = Page(), [], 0

    def close(depth: int) -> None:
        for element in stack[depth:]:
            element.end = len(page.pieces)
            if element.tag in _BLOCK:
                page.pieces.append(None)
        del stack[depth:]

    while True:
        mark = _MARKUP.search(source, at)
        text = source[at : mark.start() if mark else len(source)]
        if text:
            page.pieces.append(entities.unescape(text))
        if not mark:
            break
        at, tag = mark.end(), (mark[2] or "").lower()
        if not tag:
            continue
        if mark[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>|\Z", re.I).search(source, at)
            at = end.end()
            continue
        ends, until = _ENDS.get(tag, ({"p"}, {"table", "li", "div", "article", "section"}))
        if tag in _BLOCK:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag in ends or stack[i].tag == "p":
                    close(i)
                elif stack[i].tag in until:
                    break
            page.pieces.append(None)
        if tag in _VOID:
            page.pieces.append(" " if tag == "br" else None if tag == "hr" else "")
            continue
        if mark[3].endswith("/") and tag not in _BLOCK:
            continue
        parent = stack[-1] if stack else None
        inside = any(e.tag in ("article", "main") for e in stack)
        hidden_by = _hidden_by(tag, mark[3], inside)
        element = Element(tag, len(page.pieces), hidden_by is not None, parent, hidden_by == "name")
        page.elements.append(element)
        stack.append(element)
    close(0)
    _show_main_part(page)
    return page


def _visible_templates(page: Page) -> Iterator[Element]:
    """Elements that may belong to a template, with the hash of their subtree set."""
    covered, article = -1, -1
    for element in page.elements:
        if element.start < covered:
            continue
        if element.hidden:
            covered = element.end
            continue
        if element.tag in ("article", "main"):
            article = max(article, element.end)
        text = "".join("\n" if p is None else p for p in page.pieces[element.start : element.end])
        digest = hashlib.blake2b(f"{element.tag} {' '.join(text.split())}".encode(), digest_size=8)
        element.key = int.from_bytes(digest.digest(), "big", signed=True)
        flowing = element.tag in _FLOW and element.start < article
        if element.tag in _BLOCK and element.tag not in _CONTENT and not flowing and text.strip():
            yield element


def page_text(source: str, templates: set[int]) -> str:
    """Main text of one page, without the subtrees whose hashes are given."""
    page = parse_page(source)
    keep = bytearray(b"\1") * len(page.pieces)
    for element in _visible_templates(page):
        if element.key in templates:
            keep[element.start : element.end] = bytes(element.end - element.start)
    for element in page.elements:
        if element.hidden:
            keep[element.start : element.end] = bytes(element.end - element.start)
    # A page that marks its main part is cut to it, and to articles beside it. Without such a
    # mark, an article can be a mere teaser, so everything that is no boilerplate stays.
    parts = [e for e in page.elements if e.tag in ("article", "main")]
    if any(
        k and p and p.strip()
        for e in parts if e.tag == "main"
        for k, p in zip(keep[e.start : e.end], page.pieces[e.start : e.end], strict=True)
    ):
        inside = bytearray(len(keep))
        for e in parts:
            inside[e.start : e.end] = b"\1" * (e.end - e.start)
        keep = bytearray(a & b for a, b in zip(keep, inside, strict=True))
    text = "".join(
        "\0" if p is None else p.replace("\0", " ") if k else ""
        for p, k in zip(page.pieces, keep, strict=True)
    )
    blocks = (" ".join(block.split()) for block in text.split("\0"))
    return "\n".join(b for b in blocks if b)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = set()
        for host, node, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for e in _visible_templates(parse_page(source or "")):
                rows.add((host, node, e.key, e.parent.key if e.parent else 0))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=["host", "node", "subtree", "around"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 500):
            part = batch.slice(lo, 500)
            texts = [
                page_text(source or "", set(templates or ()))
                for source, templates in zip(
                    part.column("html").to_pylist(), part.column("templates").to_pylist(), strict=True
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("url"), pa.array(texts, pa.string())],
                names=["id", "url", "text"],
            )


def extract_texts(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_surroundings: int = LEAST_SURROUNDINGS,
) -> DataFrame:
    """The main text of each page as plain text, blocks separated by one newline.

    A subtree is a template's if it occurs in at least ``least_surroundings`` different parent
    subtrees of its host. Returns one row per input row: ``id_col``, ``url_col``, ``text`` and
    ``n_chars``. Null and empty html give an empty text; a null URL counts as a host of its
    own. Repeated pages count once. Other columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(f"`{url_col}`", F.lit("")), r"^\w+://([^/?#]*)", 1))
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"),
        F.col(f"`{html_col}`").alias("html"), F.xxhash64(f"`{url_col}`", f"`{html_col}`").alias("node"),
    )
    found = rows.select(host.alias("host"), "node", "html").mapInArrow(
        _subtrees, "host string, node bigint, subtree bigint, around bigint"
    ).checkpoint()
    templates = (
        found.select("host", "subtree", "around").distinct().groupBy("host", "subtree").count()
        .where(F.col("count") >= least_surroundings).select("host", "subtree")
    )
    on_page = found.join(templates, ["host", "subtree"], "left_semi").groupBy(
        F.col("node").alias("template_node")
    ).agg(F.collect_set("subtree").alias("templates")).checkpoint()
    joined = rows.join(
        small_or_shuffled(on_page, 100_000), F.col("node") == F.col("template_node"), "left"
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return joined.select("id", "url", "html", "templates").mapInArrow(
        _texts, f"id {id_type}, url string, text string"
    ).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
        F.length("text").cast("bigint").alias("n_chars"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
