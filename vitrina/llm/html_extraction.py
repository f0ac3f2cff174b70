"""Main text of web pages, by deducing the template of each host.

Tokens are elements, named by their path, and pieces of text. Tokens with one
occurrence vector across a host's pages form an equivalence class. The class
that occurs once in most pages is the host's template: its elements nest, its
texts are boilerplate. The innermost element that holds all other running text,
of the page or of its article element, holds the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import small_batches
from vitrina.session import materialize, work_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math|object|select|title)\b(?>[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

_HOLDER = r"/(html|body|main|article|section|div|td)(\[[^\]]*\])?$"

# Elements without content, elements that end a block, and elements that are never an article's text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul head".split())
ASIDE = frozenset("nav footer aside form button menu dialog head".split())
# Words in class, id and role attributes that mark what is not the article.
ASIDE_LABELS = frozenset(
    "nav navbar navigation menu menubar footer contentinfo sidebar aside complementary ad ads advert adverts advertisement banner sponsored sponsor promo "
    "cookie cookies consent notice notices alert popup modal overlay newsletter subscribe subscription comment comments disqus respond replies "
    "breadcrumb breadcrumbs pagination pager share sharing social related recommended search login signup toolbar skip".split())


@dataclass(frozen=True)
class Piece:
    """A block's text with the path of the elements around it."""

    path: str
    text: str
    running: int


def _labelled(name: str, rest: str) -> bool:
    return name not in ("html", "body", "article", "main") and any(not ASIDE_LABELS.isdisjoint(re.split(r"[^a-z]+", label.lower())) for label in _LABEL.findall(rest))


def read_page(page: str) -> tuple[list[Piece], dict[str, int]]:
    """The blocks of a page outside menus, adverts and the like, and its elements' counts.

    An element whose label marks it as an aside is kept all the same if it
    holds most of the running text of the page's article and main elements, or
    of the page if it has none: such a label describes the layout.
    """
    blocks: list[tuple[str, list[tuple[str, int, bool]]]] = []
    elements: dict[str, int] = {}
    # Name, path, whether it is an aside by its name, and the innermost labelled element (0: none).
    stack: list[tuple[str, str, bool, int]] = []
    parts: list[tuple[str, int, bool]] = []
    # For each labelled element the one around it, and running text: in all, and in articles.
    outer, held, core = [0], [0], [0]

    def flush() -> None:
        nonlocal parts
        if parts:
            blocks.append((stack[-1][1] if stack else "", parts))
            parts = []

    def close(name: str) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == name:
                del stack[i:]
                return

    def add(text: str) -> None:
        if text and not (stack and stack[-1][2]):
            label, link = stack[-1][3] if stack else 0, any(s[0] == "a" for s in stack[-3:])
            parts.append((text, label, link))
            if not link:
                size = len(text.strip())
                held[label] += size
                if any(s[0] in ("article", "main") for s in stack):
                    core[label] += size

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            add(" ")
        if token["end"]:
            close(name)
        elif name not in VOID:
            if name in BLOCKS and any(s[0] == "p" for s in stack):
                close("p")
            if name in ("li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == name:
                close(name)
            above = stack[-1] if stack else ("", "", False, 0)
            label = _LABEL.search(token["rest"])
            path = f"{above[1]}/{name}" + (f"[{label[1].strip(chr(34) + chr(39))}]" if label else "") if name in BLOCKS else above[1]
            inside = any(s[0] in ("article", "main") for s in stack)
            within = above[3]
            if label and _labelled(name, token["rest"]):
                outer.append(within)
                held.append(0)
                core.append(0)
                within = len(outer) - 1
            stack.append((name, path, above[2] or name in ASIDE or (name == "header" and not inside), within))
            if name in BLOCKS:
                elements[path] = elements.get(path, 0) + 1
    add(page[at:])
    flush()

    sizes = core if any(core) else held
    for i in range(len(outer) - 1, 0, -1):
        sizes[outer[i]] += sizes[i]
    dropped = [False]
    for i in range(1, len(outer)):
        dropped.append(dropped[outer[i]] or 2 * sizes[i] <= sizes[0])
    pieces: list[Piece] = []
    for path, found in blocks:
        kept = [x for x in found if not dropped[x[1]]]
        text = " ".join(html.unescape("".join(x[0] for x in kept)).split())
        if text:
            pieces.append(Piece(path, text, max(0, len(text) - sum(len(x[0]) for x in kept if x[2]))))
    return pieces, elements


def _text_token(text: str) -> str:
    return "#" + xxhash.xxh3_128_hexdigest(text.encode("utf-8", "replace"))


def page_tokens(pages: DataFrame) -> DataFrame:
    """Tokens of each page (host, page, html).

    Returns ``host``, ``token``, ``page``, ``n`` (occurrences), ``path`` (of a
    text), ``running`` (text in the token that is no link) and ``whole`` (the
    same for the page).
    """
    names = ["host", "token", "page", "n", "path", "running", "whole"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            rows: list[tuple] = []
            for host, page, text in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
                pieces, found = read_page(text or "")
                running, paths = dict.fromkeys(found, 0), {}
                for piece in pieces:
                    path = piece.path
                    while path:
                        if path in running:
                            running[path] += piece.running
                        path = path.rpartition("/")[0]
                    token = _text_token(piece.text)
                    found[token] = found.get(token, 0) + 1
                    running[token] = running.get(token, 0) + piece.running
                    paths[token] = piece.path
                whole = sum(p.running for p in pieces)
                rows.extend((host, token, page, n, paths.get(token), running[token], whole) for token, n in found.items())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names)

    return pages.select("host", "page", "html").mapInArrow(read, "host string, token string, page long, n long, path string, running long, whole long")


def templates(tokens: DataFrame, least_pages: int = 4) -> DataFrame:
    """(host, main, boilerplate): the article's element and the template's texts for each host.

    Two tokens have the same occurrence vector when the combined hashes of
    their (page, count) pairs are equal. Texts are only taken for boilerplate
    on hosts with at least ``least_pages`` pages. ``main`` is null where only
    the whole page holds all text.
    """
    text = F.col("token").startswith("#")
    classes = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages"), F.max("n").alias("most"), F.max("path").alias("path"), F.sum("running").alias("running"), F.sum("whole").alias("whole"))
    once = materialize(classes.where((F.col("most") == 1) & (~text | (F.col("pages") >= least_pages))), work_dir(tokens.sparkSession, "page-classes"))
    widest = once.where(~text).groupBy("host", "vector").agg(F.max("pages").alias("pages"), F.max("running").alias("running"))
    frame = widest.groupBy("host").agg(F.max(F.struct("pages", "running", "vector"))["vector"].alias("vector"))
    found = once.join(frame, ["host", "vector"]).groupBy("host").agg(F.max("whole").alias("whole"), F.collect_list(F.struct("token", "path", "running")).alias("found"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            chosen = [_template(whole, [(x["token"], x["path"], x["running"]) for x in held]) for whole, held in zip(batch.column("whole").to_pylist(), batch.column("found").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([c[0] for c in chosen], pa.string()), pa.array([c[1] for c in chosen], pa.list_(pa.string()))], ["host", "main", "boilerplate"])

    return found.mapInArrow(choose, "host string, main string, boilerplate array<string>")


def _inside(path: str, element: str) -> bool:
    return not element or path == element or path.startswith(element + "/")


def _template(whole: int, found: list[tuple[str, str | None, int]]) -> tuple[str | None, list[str]]:
    """The article's element and the boilerplate, from a template's (token, path, running text)."""
    total = {"": whole} | {token: n for token, _, n in found if not token.startswith("#")}
    fixed = [x for x in found if x[0].startswith("#")]
    own = {e: n - sum(x[2] for x in fixed if _inside(x[1], e)) for e, n in total.items()}
    # The outermost article or main element with nearly all text, else the page.
    articles = [e for e in total if re.search(r"/(article|main)(\[[^\]]*\])?$", e) and (total[e] >= 0.9 * whole or own[e] >= 0.9 * own[""] > 0)]
    root = min(articles, key=len, default="")
    # Where pages are copies of one article, its text is in all of them as well.
    if own[root] <= 0 or (root and 2 * own[root] < total[root]):
        own, fixed = total, [x for x in fixed if not _inside(x[1], root)]
    holders = [e for e in total if re.search(_HOLDER, e) and _inside(e, root) and own[e] == own[root]]
    return max(holders, key=lambda e: e.count("/"), default=None), [x[0] for x in fixed]


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, one to a
    line; white space inside a block becomes one space) and ``n_chars``.

    A page without its host's article element gives all its text outside
    menus, adverts and the like. Null and empty pages give an empty text. Pages
    without a host share one template. Repeated rows give repeated results. An
    empty table gives an empty result. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # A page that comes in several rows says no more about the template than one.
    distinct = rows.select("host", "html", F.xxhash64("html").alias("page")).dropDuplicates(["host", "page"])
    known = materialize(templates(page_tokens(distinct)), work_dir(pages.sparkSession, "templates"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            found = [_article(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("html", "main", "boilerplate")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(known, "host", "left").select("page_id", "url", "html", "main", "boilerplate").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def _article(page: str | None, main: str | None, boilerplate: list[str] | None) -> str:
    pieces, _ = read_page(page or "")
    within = [p for p in pieces if main and _inside(p.path, main)]
    fixed = set(boilerplate or ())
    own = [p for p in within or pieces if not fixed or _text_token(p.text) not in fixed]
    return "\n".join(p.text for p in own or within)
