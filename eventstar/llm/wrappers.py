"""Main text of web pages, by wrappers inferred from the pages of each host.

A page becomes a stream of block tags and text slots. Pages of one host are aligned one after the
other, and what does not match becomes an optional or a repeated group, so the host gets one
union-free regular expression that fits all its pages: its wrapper. Text slots of a wrapper are
content or not by the elements around them; a page's text is what its content slots match.

In a wrapper, items are separated by spaces: ``<tag>`` or ``<tag.class>``, ``</tag>``, ``#`` for text,
``{...}`` for a group that repeats and ``[...]`` for an optional one.
"""

from __future__ import annotations

import html as entities
import re
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|select|textarea|button)\b.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.S | re.I,
)
#: Tags inside a line of text. All others end a block.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = {"br", "hr", "img", "input", "link", "meta", "source", "area", "base", "col", "embed", "track"}
#: Elements, and words in class names and ids, that hold no main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "dialog", "menu"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[-_.])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|nav\w*|newsletter|notice"
    r"|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[-_.])", re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LONGEST_UNIT = 12


def tokens(page: str | None) -> tuple[list[str], list[str]]:
    """Items of a page, and the text of each ``#`` among them, with references decoded."""
    page = page or ""
    items: list[str] = []
    texts: list[str] = []
    parts: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            items.append("#")
            texts.append(text)

    for m in _MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in INLINE:
            continue
        end_block()
        if m[2]:
            items.append(f"</{name}>")
        else:
            names = " ".join(x or y or z for x, y, z in _NAMED.findall(m[4])) if m[4] else ""
            items.append("<" + ".".join([name, *re.findall(r"[\w-]+", names)]) + ">")
    parts.append(page[at:].partition("<!--")[0])
    end_block()
    return items, texts


def _group(items: list[str]) -> str:
    """A repeated group of the items; one that is such a group already stays as it is."""
    return items[0] if len(items) == 1 and items[0][0] == "{" else "{ " + " ".join(items) + " }"


def fold(items: list[str]) -> list[str]:
    """Make each run of equal neighbours, of up to 12 items each, a repeated group.

    An element that holds one text or nothing counts as repeated even where it is alone.
    """
    out: list[str] = []
    for item in items:
        out.append(item)
        for size in (3, 2) if item[:2] == "</" else ():
            unit = out[-size:]
            if len(unit) == size and unit[0][0] == "<" and unit[0][1] != "/" and item == f"</{re.split('[.>]', unit[0][1:])[0]}>" and (size == 2 or unit[1] == "#"):
                out[-size:] = ["{ " + " ".join(unit) + " }"]
                break
        size = 1
        while size <= min(_LONGEST_UNIT, len(out) - 1):
            before = out[-size - 1]
            if before[0] == "{" and before == _group(out[-size:]):
                del out[-size:]
                size = 1
            elif before == out[-1] and len(out) >= 2 * size and out[-size:] == out[-2 * size : -size]:
                out[-2 * size :] = [_group(out[-size:])]
                size = 1
            else:
                size += 1
    return out


def split_items(wrapper: str) -> list[str]:
    """Top-level items of a wrapper; groups stay whole."""
    out: list[str] = []
    depth, start = 0, []
    for item in wrapper.split():
        start.append(item)
        depth += (item in "{[") - (item in "}]")
        if not depth:
            out.append(" ".join(start))
            start = []
    return out


def merge(a: list[str], b: list[str]) -> list[str]:
    """A wrapper that fits whatever ``a`` or ``b`` fits."""
    out: list[str] = []
    for kind, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        x, y = a[i:j], b[k:m]
        if kind == "equal" or ["{ " + " ".join(y) + " }"] == x or ["[ " + " ".join(y) + " ]"] == x:
            out += x
        elif ["{ " + " ".join(x) + " }"] == y or ["[ " + " ".join(x) + " ]"] == y:
            out += y
        else:
            for part in (x, y):
                if all(p[0] == "[" for p in part):
                    out += part
                else:
                    out.append("[ " + " ".join(part) + " ]")
    return out


_ARTICLE = re.compile(r"<(article|main)\b")


@lru_cache(maxsize=2000)
def compiled(wrapper: str) -> tuple[regex.Pattern, tuple[list[int], list[int]]]:
    """The expression of a wrapper, and the numbers of its content slots: those outside an article, and those in one."""
    items = wrapper.split()
    shown = {"{": "(?:", "}": ")+", "[": "(?:", "]": ")?", "#": "(#)"}
    pattern = "".join(shown.get(x) or regex.escape(x) for x in items)
    open_: list[str] = []
    slots, slot = ([], []), 0
    for x in items:
        if x == "#":
            slot += 1
            inside = [k for k, t in enumerate(open_) if t.split(".")[0] in ("article", "main")]
            near = open_[inside[-1] + 1 :] if inside else open_
            aside = any(t.split(".")[0] in ASIDE or _ASIDE_NAMES.search(t.partition(".")[2]) for t in open_) or not inside and any(t.split(".")[0] == "header" for t in near)
            if not aside:
                slots[bool(inside)].append(slot)
        elif x.startswith("</"):
            names = [t.split(".")[0] for t in open_]
            if x[2:-1] in names:
                del open_[len(names) - 1 - names[::-1].index(x[2:-1]) :]
        elif x[0] == "<" and x[1:-1].split(".")[0] not in VOID:
            open_.append(x[1:-1])
    return regex.compile(pattern), slots


def extract(page: str | None, wrapper: str | None) -> str:
    """What the content slots of a wrapper match in a page, in page order, joined by spaces."""
    items, texts = tokens(page)
    if not texts:
        return ""
    stream = "".join(items)
    pattern, slots = compiled(wrapper or " ".join(fold(items)))
    match = pattern.fullmatch(stream)
    if match is None:  # a page that the wrapper was not made from
        pattern, slots = compiled(" ".join(fold(items)))
        match = pattern.fullmatch(stream)
    number = {m.start(): k for k, m in enumerate(re.finditer("#", stream))}
    # Hosts can have pages with and without an article, whose texts may share slots; each page goes by its own elements.
    outside, inside = slots
    chosen = inside if _ARTICLE.search(stream) else outside + inside
    return " ".join(texts[k] for k in sorted(number[at] for s in chosen for at in match.starts(s)))


def host_wrappers(pages: DataFrame, parts: int = 16) -> DataFrame:
    """``host, wrapper`` from ``url`` and ``html``.

    Only the different streams of a host are aligned: in parts first, then the parts' wrappers.
    """

    def streams(htmls: pd.Series) -> pd.Series:
        return pd.Series([" ".join(fold(tokens(h)[0])) for h in htmls], dtype=object)

    def align(rows: pd.DataFrame) -> pd.DataFrame:
        found: list[str] = []
        for w in sorted(rows["wrapper"], key=lambda w: (len(w), w)):
            found = merge(found, split_items(w)) if found else split_items(w)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [" ".join(found)]})

    different = pages.select(host_of("url").alias("host"), F.pandas_udf(streams, "string")("html").alias("wrapper")).where("wrapper != ''").distinct()
    part = F.pmod(F.xxhash64("wrapper"), F.lit(parts)).alias("part")
    some = different.groupBy("host", part).applyInPandas(align, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(align, "host string, wrapper string")


def host_of(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)), F.lit(""))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; text is empty where there is none.

    Null and empty pages have no text. Pages without a readable host share one wrapper.
    """

    def run(htmls: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series([extract(h, w) for h, w in zip(htmls, wrappers, strict=True)], dtype=object)

    rows = pages.select("page_id", "url", "html", host_of("url").alias("host")).join(host_wrappers(pages), "host", "left")
    return rows.select("page_id", "url", F.pandas_udf(run, "string")("html", "wrapper").alias("text"))
