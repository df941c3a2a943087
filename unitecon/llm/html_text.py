"""Main text of web pages, by wrappers inferred for each host.

Pages of one host share a template. Their element streams are aligned one
after another into a wrapper, a regular expression without alternatives: an
element that some pages lack becomes optional, elements that return among their
neighbours become a repeated group with all that stands between them, and text
that differs between pages becomes a slot. The wrapper
then tells which part of the template holds the pages' own text, and only
that part is read from each page.

Every task first aligns its own pages, so a host with a third of all pages
sends one small wrapper per task; these are aligned in two rounds.

Defined cases: a NULL or empty page has an empty text; a page without a host is
aligned with others without one; broken and cut-off markup is closed where
its parent ends; a tag that never ends is closed by the next one; elements
nested more than ``MOST_NESTED`` deep are read as part of the one around them; a
page that lacks its host's main part is read by itself.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.text import materialise

ship_by_value(__name__)

#: Depth of the element tree. Browsers bound theirs too, at some hundreds.
MOST_NESTED = 150

#: Largest table of host names and paths that is sent to every task.
BROADCAST_BYTES = 32 << 20

#: Comments and elements whose content is never text, tags, and text between them.
#: Whatever begins a part also ends one, so no stretch of a page is read twice.
_PARTS = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|template|noscript|svg|select|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>])*+)>?|<[!?/][^<>]*>?|([^<]+|<)"
)
_CLASS = r"(?i)(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))"

#: Class names that tell one page from another rather than parts of the template.
_OWN_CLASS = re.compile(r"\d|^(?:author|category|tag|term|topic)-")

#: Elements that run inside a line of text; all others part blocks.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong strike sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that can hold a whole article.
_HOLDERS = {"", "html", "body", "article", "main", "div", "section", "center", "td"}

#: Open elements that end where one of the same group begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements, and classes, ids and roles, that are never part of an article.
_ASIDE = set("nav aside footer button dialog menu iframe".split())
_ASIDE_NAMES = set("comment comments comments-area comment-list disqus disqus_thread replies respond".split())

#: The same, unless such an element holds most of the page's running text.
_MAYBE_ASIDE = {"form"}
_MAYBE_ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs cookie cookies cookie-banner cookie-notice consent"
    " footer main-menu main-nav menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo"
    " promoted related related-posts share share-buttons sharing sidebar site-footer site-nav social social-share sponsor"
    " sponsored subscribe toolbar widget".split()
)


def parse(page: str) -> list:
    """Tree of ``[name, children]`` with texts as strings. Names hold the tag
    and, each after a dot, its classes and role, and ``-`` if it is not part of
    an article. Ids and classes of single pages are left out, so that pages of
    one template have the same names."""
    root: list = ["", []]
    open_: list[tuple[list, str, bool, int | None]] = [(root, "", False, None)]  # node, tag, aside, running text before a doubtful one
    tags: Counter[str] = Counter()  # of open elements
    ended: list[tuple[list, int]] = []  # doubtful elements and the running text in them
    running, asides, in_link = 0, 0, False

    def end_last() -> str:
        nonlocal asides
        node, tag, aside, start = open_.pop()
        asides -= aside
        tags[tag] -= 1
        if start is not None:
            ended.append((node, running - start))
        if tag not in _INLINE and len(open_) > MOST_NESTED:
            node[1].append(" ")
        return tag

    for part in _PARTS.finditer(page):
        _, closing, tag, attributes, text = part.groups()
        if text:
            open_[-1][0][1].append(html.unescape(text))
            if not in_link and not asides:
                running += len(text.strip())
        elif tag:
            tag = tag.lower()
            in_link = not closing if tag == "a" else in_link
            if tag in _INLINE and not re.search(_CLASS, attributes):
                continue
            if closing:
                while tags[tag] and end_last() != tag:
                    pass
                continue
            while open_[-1][1] == "p" and tag not in _INLINE | _VOID or open_[-1][1] in _ENDS.get(tag, ()):
                end_last()
            given = [(kind.lower(), word) for kind, *values in re.findall(_CLASS, attributes) for word in "".join(values).lower().split()]
            classes = sorted({word for kind, word in given if kind != "id" and not _OWN_CLASS.search(word)})
            names = {word for _, word in given} if tag not in ("html", "body") else set()
            aside = tag in _ASIDE or not _ASIDE_NAMES.isdisjoint(names)
            around = open_[-1][0]
            deep = len(open_) > MOST_NESTED and (asides > 0 or not aside)
            if deep:
                around[1].append("" if tag in _INLINE else " ")
                node = around
            else:
                node = [".".join([tag, *classes, *["-"] * aside]), []]
                around[1].append(node)
            if tag not in _VOID and not attributes.endswith("/"):
                doubtful = not deep and not aside and (tag in _MAYBE_ASIDE or not _MAYBE_ASIDE_NAMES.isdisjoint(names))
                open_.append((node, tag, aside, running if doubtful else None))
                tags[tag] += 1
                asides += aside
    while len(open_) > 1:
        end_last()
    for node, size in ended:
        if 2 * size <= running:
            node[0] += ".-"
    return root[1]


def _is_aside(name: str) -> bool:
    return name.endswith(".-")


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def pattern(nodes: list) -> list[dict]:
    """Wrapper of one page: every element once, texts as digests."""
    made = []
    for node in nodes:
        if isinstance(node, str):
            if node.strip():
                made.append({"name": "#", "text": _digest(node.strip()), "chars": len(node)})
        else:
            made.append({"name": node[0], "parts": pattern(node[1])})
    return _fold(made, True)


def _fold(parts: list[dict], neighbours: bool) -> list[dict]:
    """Join parts of one kind, so that each name stands once among its neighbours.

    A name that returns begins another turn of a repeated group, which holds
    all that came since: ``h2 p p h2 ul`` is a group of ``h2``, ``p`` and ``ul``.
    Parts that continue a group are marked ``joined``; any of a group of several
    may be missing from a turn. So a list of any length has a short wrapper.
    """
    folded: list[dict] = []
    place: dict[str, int] = {}
    turns: list[tuple[int, int]] = []
    for part in parts:
        at = place.setdefault(part["name"], len(folded))
        if at == len(folded):
            folded.append(part)
        else:
            folded[at] = _merge(folded[at], part, neighbours)
            turns.append((at, len(folded)))
    grouped = 0
    for start, stop in sorted(turns):
        for i in range(max(start, grouped), stop):
            folded[i] = folded[i] | {"repeated": True} | ({"joined": True} if i > start else {})
        grouped = max(grouped, stop)
    return folded


def _merge(a: dict, b: dict, neighbours: bool = False) -> dict:
    """Wrapper of both parts. Texts at one place of two pages that differ are a
    slot; those of neighbours are one text together."""
    flags = {flag: True for flag in ("optional", "repeated", "joined") if a.get(flag) or b.get(flag)}
    if a["name"] == "#":
        if neighbours:
            same = None if a["text"] is None or b["text"] is None else _digest(f"{a['text']} {b['text']}")
        else:
            same = a["text"] if a["text"] == b["text"] else None
        return {"name": "#", "text": same, "chars": a["chars"] + b["chars"]} | flags
    return {"name": a["name"], "parts": align(a["parts"], b["parts"], neighbours)} | flags


def align(a: list[dict], b: list[dict], neighbours: bool = False) -> list[dict]:
    """Wrapper that matches whatever either of two wrappers matches."""
    place = {part["name"]: j for j, part in enumerate(b)}
    made: list[dict] = []
    i = j = 0
    for next_i, next_j in [*_in_order([(i, place[x["name"]]) for i, x in enumerate(a) if x["name"] in place]), (len(a), len(b))]:
        made += [part | {"optional": True} for part in a[i:next_i] + b[j:next_j]]
        if next_i < len(a):
            made.append(_merge(a[next_i], b[next_j], neighbours))
        i, j = next_i + 1, next_j + 1
    return _fold(made, neighbours)


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most of the pairs, given by rising first number, whose second rises too."""
    ends: list[int] = []  # lowest last number of a rising row of each length
    lengths = []
    for _, j in pairs:
        length = bisect_left(ends, j)
        ends[length : length + 1] = [j]
        lengths.append(length)
    found, want, below = [], len(ends) - 1, float("inf")
    for pair, length in zip(reversed(pairs), reversed(lengths)):
        if length == want and pair[1] < below:
            found.append(pair)
            want, below = want - 1, pair[1]
    return found[::-1]


def main_part(wrapper: list[dict]) -> str:
    """Path of the smallest element that has most of all slots' text. If an
    article or main element around it has hardly more, it is that one."""

    def measure(parts: list[dict], path: str, constant: bool) -> int:
        total = 0
        for part in parts:
            if part["name"] == "#":
                total += part["chars"] if constant or part["text"] is None else 0
            elif not _is_aside(part["name"]):
                total += measure(part["parts"], f"{path}/{part['name']}", constant)
        own[path] = max(own.get(path, 0), total)
        return total

    own: dict[str, int] = {}
    whole = measure(wrapper, "", False) or measure(wrapper, "", True)
    tag = lambda path: path.split("/")[-1].split(".")[0]
    holders = [path for path in own if tag(path) in _HOLDERS and own[path] >= 0.7 * whole]
    best = max(holders, key=lambda path: (path.count("/"), own[path]), default="")
    around = [path for path in holders if tag(path) in ("article", "main") and f"{best}/".startswith(f"{path}/") and own[best] >= 0.9 * own[path]]
    return max(around, key=len, default=best)


def text_of(nodes: list, path: str) -> str:
    """Text under the elements at ``path``, blocks joined by one space."""
    found: list[list] = [nodes]
    for name in path.split("/")[1:]:
        found = [node[1] for nodes_ in found for node in nodes_ if not isinstance(node, str) and node[0] == name]
    pieces: list[str] = []

    def read(parts: list) -> None:
        for node in parts:
            if isinstance(node, str):
                pieces.append(node)
            elif not _is_aside(node[0]):
                gap = "" if node[0].split(".")[0] in _INLINE else " "
                pieces.append(gap)
                read(node[1])
                pieces.append(gap)

    for part in found:
        read(part)
        pieces.append(" ")
    return " ".join("".join(pieces).split())


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (JSON) aligned over all pages of each host."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers: dict[str, list[dict]] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if page:
                    own = pattern(parse(page))
                    wrappers[host] = align(wrappers[host], own) if host in wrappers else own
            texts = [json.dumps(wrapper) for wrapper in wrappers.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = json.loads(rows["wrapper"].iat[0])
        for other in rows["wrapper"].iloc[1:]:
            wrapper = align(wrapper, json.loads(other))
        return pd.DataFrame({"host": [rows["host"].iat[0]], "wrapper": [json.dumps(wrapper)]})

    found = pages.select("host", "html").mapInArrow(local, "host string, wrapper string")
    share = F.pmod(F.spark_partition_id(), F.lit(64)).alias("share")
    found = found.select("host", "wrapper", share).groupBy("host", "share").applyInPandas(combine, "host string, wrapper string")
    return found.groupBy("host").applyInPandas(combine, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages(page_id, url, html)``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [main_part(json.loads(wrapper)) for wrapper in batch.column("wrapper").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(made, pa.string())], ["known", "path"])

    mains = materialise(host_wrappers(rows).mapInArrow(paths, "known string, path string"))
    size = mains.agg(F.sum(F.octet_length("known") + F.octet_length("path"))).first()[0] or 0
    if size <= BROADCAST_BYTES:  # then pages need no shuffle
        mains = F.broadcast(mains)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist()):
                nodes = parse(page or "")
                text = text_of(nodes, path or "")
                texts.append(text or text_of(nodes, main_part(align(pattern(nodes), []))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    joined = rows.join(mains, F.col("host") == F.col("known"), "left").select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html", "path")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string")
