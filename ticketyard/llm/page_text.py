"""Main text of web pages, by container paths that the pages of a host agree on.

Every page scores its containers by the text they hold outside links. Other
containers with such text widen the best one to the part around them all, unless
they say the same on pages of the host whose best containers differ. That part
votes for its path of tags and classes (without numbers), Spark counts the votes
of each host, and all pages are extracted again with the winning path. A page
that has text of its own elsewhere keeps its own part.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.sources.intermediate import stored

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[a-z/!?][^>]*>""",
    re.S | re.I | re.X,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = set("html body main article section div nav header footer aside form fieldset ul ol dl table tbody thead tfoot tr details dialog menu figure center".split())
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th caption blockquote pre address figcaption summary hr legend".split())
UNWANTED_TAGS = set("head nav footer aside form fieldset menu dialog".split())
#: Controls and drawings within text; without an end tag they end with their block.
PARTS = set("button select svg iframe datalist".split())
#: Elements whose end tag may be left out: the next one like them ends them too.
OPEN_ENDED = set("p li dt dd td th".split())
#: Elements that never hold text.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words for parts beside the article.
UNWANTED_WORDS = set(
    """ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies
    disqus discussion dialog footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice notices notification
    pager pagination popup promo promotion promoted recommended related reply respond search share sharing sidebar signup skip social
    sponsor sponsored subscribe subscription toolbar widget complementary contentinfo alert""".split()
)
#: Words that say where or how a part stands, not what it holds.
LAYOUT_WORDS = set(
    """area articles bar block bottom box button buttons column container content feed fixed form global group holder icons inner item items
    left links list main outer overlay page panel post posts primary right secondary section site slot sticky thread top unit wrap wrapper""".split()
)
ARTICLES = ("article", "main")


def _beside(names: list[str], unwanted: Collection[str] = UNWANTED_WORDS) -> bool:
    """Whether a class, id or role marks a part beside the article: all its words
    must say so or be about layout. 'site-footer' does, 'related-work' doesn't."""
    for name in names:
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if not words.isdisjoint(unwanted) and words <= unwanted | LAYOUT_WORDS:
            return True
    return False


def _describe(tag: str, attributes: str, inside: bool) -> tuple[str, bool]:
    """A container's step in a path, and whether it lies beside the article."""
    if not attributes.strip():
        return tag, tag in UNWANTED_TAGS or tag == "header" and not inside
    named = {k.lower(): (a or b or c).lower() for k, a, b, c in _NAMED.findall(attributes)}
    classes = named.get("class", "").split()
    step = ".".join([tag, *sorted(re.sub(r"\d+", "#", c) for c in classes)])
    if tag in ("html", "body", *ARTICLES):
        return step, False
    names = [*classes, named.get("id", ""), named.get("role", "")]
    heads = not inside and (tag == "header" or _beside(names, {"header"}))
    return step, tag in UNWANTED_TAGS or heads or _beside(names)


def _hides(tag: str, attributes: str) -> bool:
    """Whether a block or a piece of its text is no part of the article."""
    if tag in VOID or tag in PARTS and attributes.rstrip().endswith("/"):
        return False
    if tag in PARTS:
        return True
    # An id is left out here, since headings are often named after their own words.
    return "=" in attributes and _beside([n for k, a, b, c in _NAMED.findall(attributes) if k.lower() != "id" for n in (a or b or c).lower().split()])


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """(path of containers, text, characters in links) of each block of text
    that doesn't lie in a part beside the article."""
    stack: list[tuple[str, str, bool]] = []
    path: tuple[str, ...] = ()
    skipped, linked, in_link, pieces, at = False, 0, False, [], 0
    #: The element that is being left out of the text, how deep it stands, and how often it is open.
    hidden, depth, opened = "", 0, 0

    def ended() -> str:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        return text

    for found in _MARKUP.finditer(page):
        if found.start() > at and not skipped and not hidden:
            piece = page[at : found.start()]
            pieces.append(html.unescape(piece) if "&" in piece else piece)
            linked += len(piece) if in_link else 0
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        starts = not found["end"]
        edge = tag in CONTAINERS or tag in BLOCKS or tag == "head"
        if edge and pieces:
            if text := ended():
                yield path, text, linked
            linked = 0
        if tag == "a":
            in_link = starts
        elif tag == "br":
            pieces.append(" ")
        if edge and tag not in BLOCKS:
            if starts:
                inside = any(t in ARTICLES for t, _, _ in stack)
                stack.append((tag, *_describe(tag, found["attributes"], inside)))
            elif (place := next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)) is not None:
                del stack[place:]
            path, skipped = tuple(s for _, s, _ in stack), any(u for _, _, u in stack)
        if hidden:
            if edge and (hidden not in BLOCKS or hidden == "p") or len(stack) < depth:
                hidden = ""
            elif tag == hidden and len(stack) == depth:
                opened += 1 if starts and tag not in OPEN_ENDED else -1
                hidden = hidden if opened else ""
        if not hidden and starts and (tag in BLOCKS or not edge) and _hides(tag, found["attributes"]):
            hidden, depth, opened = tag, len(stack), 1
    if at < len(page) and not skipped and not hidden:
        pieces.append(html.unescape(page[at:]))
    if text := ended():
        yield path, text, linked


def _outline(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[tuple[str, ...], dict[tuple[str, ...], int]]:
    """The container with the most text, where half of it counts for the one
    around, and a checksum of each other container with more text outside links
    than in them. An article or main part around the best container takes its
    place and stands alone."""
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    outside: dict[tuple[str, ...], int] = defaultdict(int)
    for path, text, linked in found:
        size = max(len(text) - linked, 0)
        scores[path] += size
        outside[path] += size - linked
        if path:
            scores[path[:-1]] += size / 2
    best = max(scores, key=lambda p: (scores[p], -len(p), p), default=())
    for name in ARTICLES:
        for depth, step in enumerate(best):
            if step.split(".")[0] == name:
                return best[: depth + 1], {}
    others = {path: 0 for path, size in outside.items() if size > 0 and path[: len(best)] != best}
    for path, text, _ in found:
        if path in others:
            others[path] = zlib.crc32(text.encode("utf-8", "replace"), others[path])
    return best, others


def _own_path(best: tuple[str, ...], others: Collection[tuple[str, ...]], fixed: Collection[str]) -> tuple[str, ...]:
    """The part around the best container and all others whose text isn't fixed."""
    return tuple(commonprefix([best, *(p for p in others if ">".join(p) not in fixed)]))


def _within(found: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> list[str]:
    return [text for own, text, _ in found if own[: len(path)] == path]


def main_text(page: str, agreed: str | None, fixed: Collection[str] = ()) -> str:
    """The blocks of a page in the agreed container, one per line, or those of its
    own part if that reaches beyond. `fixed` has the paths whose text is the same
    all over the host."""
    found = list(blocks(page))
    path = _own_path(*_outline(found), fixed)
    if agreed is not None:
        common = tuple(agreed.split(">")) if agreed else ()
        if path[: len(common)] == common:
            path = common
    return "\n".join(_within(found, path))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, paths, sums, others = [], [], [], []
        for host, page in zip(batch["host"], batch["html"]):
            if found := list(blocks(page.as_py() or "")):
                best, beside = _outline(found)
                hosts.append(host.as_py())
                paths.append(">".join(best))
                sums.append(zlib.crc32("\n".join(_within(found, best)).encode("utf-8", "replace")))
                others.append([{"path": ">".join(p), "sum": n} for p, n in beside.items()])
        kind = pa.list_(pa.struct([("path", pa.string()), ("sum", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(sums, pa.int64()), pa.array(others, kind)], ["host", "best", "best_sum", "others"]
        )


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for best, others, fixed in zip(batch["best"].to_pylist(), batch["others"].to_pylist(), batch["fixed"].to_pylist()):
            split = [tuple(p.split(">")) if p else () for p in (best, *(o["path"] for o in others))]
            paths.append(">".join(_own_path(split[0], split[1:], set(fixed or ()))))
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", path.as_py(), set(fixed.as_py() or ())) for page, path, fixed in zip(batch["html"], batch["path"], batch["fixed"])]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page: the article without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and reader comments.

    Character references are decoded, white space in a block becomes one space,
    and blocks follow in page order, each on a line. A null or empty page has
    empty text. Pages without a host vote together; repeated rows vote each.
    On pages without an article or main element, unmarked text around the best
    container stays out only if it is mostly links or the same all over the host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    outlines = stored(
        named.select("host", "html").mapInArrow(_outlines, "host string, best string, best_sum long, others array<struct<path: string, sum: long>>"), "outlines"
    )
    seen = outlines.select("host", "best_sum", F.inline("others")).groupBy("host", "path")
    same = seen.agg((F.min("sum") == F.max("sum")).alias("same"), (F.min("best_sum") < F.max("best_sum")).alias("told")).where("same and told")
    fixed = stored(same.groupBy("host").agg(F.collect_list("path").alias("fixed")), "fixed")
    votes = outlines.join(fixed, "host", "left").select("host", "best", "others", "fixed").mapInArrow(_vote, "host string, path string")
    counts = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    winners = counts.groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("path"))
    agreed = stored(winners.join(fixed, "host", "left"), "paths")
    return named.join(agreed, "host", "left").select("page_id", "url", "html", "path", "fixed").mapInArrow(_extract, "page_id long, url string, text string")
