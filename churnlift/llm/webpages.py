"""Main text of web pages, found by agreement among the pages of a host.

Each page scores its containers by how much plain text they hold.  The path of the best
one, as tags and classes without numbers, is a vote; the paths with most votes on a host
then say where to extract from on each of its pages, together with the rest of the article around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from churnlift.llm.common import per_text, staged, text_bytes

# A path must win this share of its host's pages to count, which leaves at most 1 / share paths a host.
LEAST_SHARE = 0.1

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("body div section article main td center".split())
# Elements that hold the page or its article, whatever their class or id says.
WHOLE = frozenset("html body main article".split())
# Elements, and words in class or id, that hold no article text.
SKIPPED_TAGS = frozenset("head nav header footer aside form button select option menu dialog iframe object svg "
                         "canvas audio video map title".split())
SKIPPED_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                          "cookie cookies disclaimer disqus footer gdpr header masthead menu modal nav navbar "
                          "navigation newsletter notice notices popup promo promotion related replies reply share "
                          "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())

# Those of them that name readers' comments, which may well be longer than the article.
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
# Open elements that end where one of these starts.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"td", "th", "tr"}}
# Containers nested deeper than this count as part of the one around them.
MAX_DEPTH = 64


def _component(tag: str, attrs: str, in_article: bool) -> tuple[str, set[str]]:
    """The element's part of a path, and the words in its attributes that promise no article text.

    Inside an article only whole names count: there, a page-header is a title.
    """
    classes, words = [], set()
    if "=" in attrs:
        for name, *values in _NAMES.findall(attrs):
            found = _WORD.findall("".join(values).lower())
            words.update("".join(values).lower().split() if in_article else found)
            if name.lower() == "class":
                classes = found
    return ".".join([tag, *classes]), set() if tag in WHOLE else words & SKIPPED_WORDS


def _plain(text: str, linked: int) -> int:
    return max(0, len(text) - 2 * linked)


def _wrappers(held: list[int], outer: list[int], comments: list[bool]) -> list[bool]:
    """Which containers with a skipped word in their names are kept, as they wrap the article.

    Such a container holds most of the page's plain text, or all of it if named after comments.
    ``held`` is each one's own plain text and ``outer`` the one around it; the page itself is the first.
    """
    for n in range(len(held) - 1, 0, -1):
        held[outer[n]] += held[n]
    kept = [True]
    for n in range(1, len(held)):
        most = held[n] == held[0] > 0 if comments[n] else 2 * held[n] > held[0]
        kept.append(kept[outer[n]] and most)
    return kept


def blocks(page: str) -> list[tuple[str, str, int]]:
    """The page's text blocks in order: container path, text, and characters inside links."""
    found: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str, int]] = [("", "", 0)]   # tag, container path, suspect around it or -1 if skipped
    # The page and its containers with a skipped word in their names; they are judged at the end.
    held, outer, comments = [0], [0], [False]
    inside: list[int] = []
    open_tags: Counter = Counter()
    muted: list[tuple[str, int]] = []   # open inline elements without article text, and the stack's height at their start
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((stack[-1][1], text, linked))
            inside.append(stack[-1][2])
            held[stack[-1][2]] += _plain(text, linked)
        parts, linked = [], 0

    for m in [*_MARKUP.finditer(page), None]:
        text = page[at:m.start() if m else len(page)]
        if text and stack[-1][2] >= 0 and not muted:
            parts.append(text)
            linked += len(text) if links else 0
        if m is None:
            break
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "a":
            links = max(0, links + (-1 if m["end"] else 1))
        if tag == "br":
            parts.append(" ")
        if tag in VOID and tag != "hr":
            continue
        in_article = bool(open_tags["article"] or open_tags["main"])
        component, suspicious = _component(tag, "" if m["end"] else m["attrs"], in_article)
        if tag in INLINE:
            # Such an advert leaves the block around it in one piece.
            if m["end"]:
                if muted and muted[-1][0] == tag:
                    muted.pop()
            elif (muted or suspicious) and not m["attrs"].endswith("/"):
                muted.append((tag, len(stack)))
            continue
        flush()
        links = 0
        if m["end"]:
            while open_tags[tag]:
                closed = stack.pop()[0]
                open_tags[closed] -= 1
                if closed == tag:
                    break
            while muted and muted[-1][1] > len(stack):
                muted.pop()
        elif tag != "hr" and not m["attrs"].endswith("/"):
            while stack[-1][0] in CLOSES.get(tag, ()):
                open_tags[stack.pop()[0]] -= 1
            _, path, suspect = stack[-1]
            if tag in SKIPPED_TAGS or muted:
                suspect = -1
            elif suspicious and suspect >= 0:
                outer.append(suspect)
                held.append(0)
                comments.append(not COMMENT_WORDS.isdisjoint(suspicious))
                suspect = len(held) - 1
            deeper = tag in CONTAINERS and path.count("/") < MAX_DEPTH
            stack.append((tag, f"{path}/{component}" if deeper else path, suspect))
            open_tags[tag] += 1
    flush()
    kept = _wrappers(held, outer, comments)
    return [block for block, suspect in zip(found, inside) if kept[suspect]]


def best_container(data: bytes) -> str | None:
    """Path of the page's container with most unlinked text."""
    return _best(blocks(data.decode("utf-8", "replace")))


def _best(found: list[tuple[str, str, int]]) -> str | None:
    """Path of the container with most unlinked text; half of it also counts for the next outer one."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in found:
        plain = _plain(text, linked)
        scores[path] += plain
        scores[path.rpartition("/")[0]] += plain / 2
    return max(scores, key=lambda path: (scores[path], path)) if any(scores.values()) else None


def _within(at: str, path: str) -> bool:
    return at == path or at.startswith(f"{path}/")


def _whole_article(found: list[tuple[str, str, int]], path: str) -> str:
    """The path widened to the article around it, as titles, leads and sections often have containers of their own.

    That is the nearest article or main element, else the nearest container that adds mostly unlinked text.
    """
    around = [path]
    while "/" in around[-1].lstrip("/"):
        around.append(around[-1].rpartition("/")[0])
    for outer in around:
        if outer.rpartition("/")[2].partition(".")[0] in ("article", "main"):
            return outer
    for outer in around[1:]:
        added = [(len(text), linked) for at, text, linked in found if _within(at, outer) and not _within(at, path)]
        if sum(length - 2 * linked for length, linked in added) > 0:
            return outer
    return path


def extract(data: bytes, paths: list[str]) -> str:
    """Text of the article around the first path that has any on this page, else around the page's own best container."""
    found = blocks(data.decode("utf-8", "replace"))
    for path in [*paths, _best(found), ""]:
        if path is not None and any(_within(at, path) for at, _, _ in found):
            article = _whole_article(found, path)
            return "\n\n".join(text for at, text, _ in found if _within(at, article))
    return ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page.

    Pages without a host, null urls included, vote together.  Null and empty pages, and
    pages without text, get an empty text.  Ties between paths go to the first by name.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    votes = (pages.select(host.alias("host"), per_text(best_container, pa.string(), "html").alias("path"))
             .filter("path is not null").groupBy("host", "path").count())
    total = votes.groupBy("host").agg(F.sum("count").alias("total"))
    winners = staged(votes.join(total, "host").filter(F.col("count") >= LEAST_SHARE * F.col("total"))
                     .groupBy("host").agg(F.transform(
                         F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("n"), "path"))),
                         lambda vote: vote["path"]).alias("paths")), "container_paths")

    @arrow_udf(from_arrow_type(pa.string()))
    def apply(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([extract(t, p or []) for t, p in zip(texts.to_pylist(), paths.to_pylist())], pa.string())

    return (pages.select("page_id", "url", "html", host.alias("host")).join(winners, "host", "left")
            .select("page_id", "url", apply(text_bytes("html"), "paths").alias("text")))
