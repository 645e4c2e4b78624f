"""Extract the main text of web pages with a wrapper learned for each host.

A page is read as a stream of text blocks, each with the path of block elements
around it. The streams of all of a host's pages are aligned one after the other
into a union-free regular expression: blocks that repeat become a repeated
group, blocks that some pages lack become optional, and texts that differ become
slots. Every page is then matched against its host's expression, and its text is
taken from the places that carry the article: those inside an article element,
or else the smallest container of all slots, from the first to the last.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.tables import staged

_LONGEST_GROUP = 4
# Wrappers that a task keeps in memory.
_KNOWN_WRAPPERS = 1000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|select|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that begin a new block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# An opening tag ends these open elements, up to the nearest of the second group.
_ENDS = {"p": ({"p"}, _BLOCKS - {"p"}), "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}),
         "dd": ({"dt", "dd", "p"}, {"dl"}), "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}),
         "tr": ({"tr", "td", "th", "p"}, {"table", "tbody", "thead", "tfoot"})}
_FURNITURE_TAGS = frozenset("head nav aside footer form button menu dialog fieldset".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu nav navbar navigation newsletter notice notices popup promo promoted related share sharing "
    "sidebar sponsor sponsored subscribe toolbar widget".split()
)
# With one of these beside it, a word above still names furniture ("comment-list"); with another it may not ("share-price").
_GENERIC_NAMES = frozenset(
    "area bar block bottom box button buttons column container content form group icons inner items left links list main outer "
    "page panel post posts primary region right section site slot top unit wrap wrapper".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass(frozen=True)
class Block:
    path: str
    text: str


def text_blocks(page: str | None) -> list[Block]:
    """A page's text blocks with their paths. Character references are decoded and white space is one space."""
    stack: list[tuple[str, str]] = []
    found: list[Block] = []
    pieces: list[str] = []

    def finish() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            found.append(Block("/".join(label for _, label in stack), text))

    for token in _TOKEN.finditer(page or ""):
        if text := token["text"]:
            pieces.append(html.unescape(text))
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in _BLOCKS:
            continue
        finish()
        if token["close"]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        ended, limits = _ENDS.get(tag, ({"p"}, _BLOCKS - {"p"}))
        while stack and stack[-1][0] in ended and stack[-1][0] not in limits - ended:
            stack.pop()
        if tag != "hr":
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token["attributes"])).lower().split()
            stack.append((tag, ".".join([tag, *names])))
    finish()
    return found


@dataclass
class Part:
    """A piece of a wrapper: one or more block paths in a row, and what varies about them."""

    paths: list[str]
    text: str | None  # a digest of the text that is the same on every page, or None for slots
    optional: bool = False
    seen: int = 1  # pages that have it

    @property
    def is_slot(self) -> bool:
        """Whether its text may differ on other pages."""
        return self.text is None or self.seen == 1


def _fold(stream: list[Block]) -> tuple[list[Part], list[int]]:
    """A page as wrapper parts, and each part's number of blocks. Blocks that come again at once are one repeated group."""
    parts, sizes, at = [], [], 0
    while at < len(stream):
        for period in range(1, _LONGEST_GROUP + 1):
            paths = [b.path for b in stream[at : at + period]]
            end = at + period
            while [b.path for b in stream[end : end + period]] == paths:
                end += period
            if end > at + period:
                parts.append(Part(paths, None))
                break
        else:
            end = at + 1
            parts.append(Part([stream[at].path], hashlib.blake2b(stream[at].text.encode(), digest_size=8).hexdigest()))
        sizes.append(end - at)
        at = end
    return parts, sizes


def match(wrapper: list[Part], page: list[Part]) -> list[int] | None:
    """The wrapper's part for each part of a page, or None if the wrapper does not fit it."""
    found, at = [], 0
    for part in page:
        at = next((k for k in range(at, len(wrapper)) if wrapper[k].paths == part.paths), -1) + 1
        if not at:
            return None
        found.append(at - 1)
    return found


def generalise(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The wrapper, changed so that it also fits a page, or all pages of another wrapper."""
    places = match(wrapper, page)
    if places is not None:
        met = dict(zip(places, page, strict=True))
        for k, part in enumerate(wrapper):
            part.optional |= k not in met or met[k].optional
            if k in met:
                part.text = part.text if part.text == met[k].text else None
                part.seen += met[k].seen
        return wrapper
    merged: list[Part] = []
    same = SequenceMatcher(None, [tuple(p.paths) for p in wrapper], [tuple(p.paths) for p in page], autojunk=False)
    for change, a, b, c, d in same.get_opcodes():
        if change == "equal":
            for old, new in zip(wrapper[a:b], page[c:d], strict=True):
                merged.append(Part(old.paths, old.text if old.text == new.text else None, old.optional or new.optional, old.seen + new.seen))
        else:
            merged.extend(Part(p.paths, p.text, True, p.seen) for p in [*wrapper[a:b], *page[c:d]])
    return merged


def _names_furniture(name: str) -> bool:
    words = re.split(r"[-_]+", name)
    return any(w in _FURNITURE_NAMES for w in words) and all(w in _FURNITURE_NAMES or w in _GENERIC_NAMES or not w.isalpha() for w in words)


def _is_furniture(path: str, by_name: bool = True) -> bool:
    """Whether an element around a block marks it as no part of the article.

    Names outside the article tell how the page is laid out, and headers within it hold its title.
    """
    labels = [label.split(".") for label in path.split("/")]
    article = next((k for k, (tag, *_) in enumerate(labels) if tag in ("article", "main")), None)
    for k, (tag, *names) in enumerate(labels):
        inside = article is not None and k > article
        if tag in _FURNITURE_TAGS or (tag == "header" and not inside):
            return True
        if not by_name or tag in ("html", "body") or (article is not None and not inside):
            continue
        if any(_names_furniture(n) and not ("header" in n and (inside or tag in _HEADINGS)) for n in names):
            return True
    return False


def _article_root(path: str) -> str | None:
    labels = path.split("/")
    at = next((k for k, label in enumerate(labels) if label.split(".")[0] in ("article", "main")), None)
    return None if at is None else "/".join(labels[: at + 1])


def _common_container(paths: list[str]) -> list[str]:
    """The labels of the innermost element around all blocks."""
    containers = [p.split("/")[:-1] for p in paths]
    first, last = min(containers), max(containers)
    return first[: next((k for k, pair in enumerate(zip(first, last, strict=False)) if pair[0] != pair[1]), min(len(first), len(last)))]


def content_places(wrapper: list[Part]) -> list[list[bool]]:
    """For each path of each part, whether it carries main text."""
    everything = [(k, path) for k, part in enumerate(wrapper) for path in part.paths]
    shown = {(k, path) for k, path in everything if not _is_furniture(path)}
    shown = shown or {(k, path) for k, path in everything if not _is_furniture(path, by_name=False)}
    kept = {(k, path) for k, path in shown if _article_root(path)}
    if shown and not kept:
        slots = [(k, path) for k, path in shown if wrapper[k].is_slot] or list(shown)
        container = _common_container([path for _, path in slots])
        first, last = min(k for k, _ in slots), max(k for k, _ in slots)
        kept = {(k, path) for k, path in shown if first <= k <= last and path.split("/")[: len(container)] == container}
    return [[(k, path) in kept for path in part.paths] for k, part in enumerate(wrapper)]


def main_text(page: str | None, wrapper: list[Part] | None = None, places: list[list[bool]] | None = None) -> str:
    """The article's blocks, one per line. Without a wrapper that fits, a page is judged by itself."""
    stream = text_blocks(page)
    parts, sizes = _fold(stream)
    found = match(wrapper, parts) if wrapper else None
    if found is None:
        places, found = content_places([Part(p.paths, None) for p in parts]), list(range(len(parts)))
    elif places is None:
        places = content_places(wrapper)
    blocks = iter(stream)
    lines = []
    for place, size in zip(found, sizes, strict=True):
        kept = places[place]
        lines += [b.text for k, b in zip(range(size), blocks, strict=False) if kept[k % len(kept)]]
    return "\n".join(lines)


def _written(wrapper: list[Part]) -> str:
    return json.dumps([[p.paths, p.text, p.optional, p.seen] for p in wrapper])


def _read(wrapper: str) -> list[Part]:
    return [Part(*p) for p in json.loads(wrapper)]


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host of a partition."""
    wrappers: dict[str, list[Part]] = {}
    for pages in batches:
        for host, page in zip(pages["host"], pages["html"], strict=True):
            if parts := _fold(text_blocks(page))[0]:
                wrappers[host] = generalise(wrappers[host], parts) if host in wrappers else parts
    yield pd.DataFrame({"host": list(wrappers), "wrapper": [_written(w) for w in wrappers.values()]}, dtype=object)


def _merge(wrappers: pd.DataFrame) -> pd.DataFrame:
    merged, *others = [_read(w) for w in sorted(wrappers["wrapper"], key=lambda w: (-len(w), w))]
    for other in others:
        merged = generalise(merged, other)
    return pd.DataFrame({"host": [wrappers["host"].iloc[0]], "wrapper": [_written(merged)]})


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[str, tuple[list[Part], list[list[bool]]]] = {}
    for pages in batches:
        texts = []
        for page, written in zip(pages["html"], pages["wrapper"], strict=True):
            if written is None:
                texts.append(main_text(page))
                continue
            if written not in known:
                if len(known) == _KNOWN_WRAPPERS:
                    known.clear()
                wrapper = _read(written)
                known[written] = wrapper, content_places(wrapper)
            texts.append(main_text(page, *known[written]))
        yield pages[["page_id", "url"]].assign(text=texts)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, one row per input row.

    NULL or empty pages give an empty text. Pages without a host in their url
    share one wrapper. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//(?:[^/@?#]*@)?([^/:?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    parts = pages.filter(F.length("html") > 0).select("host", "html").mapInPandas(_learn, "host string, wrapper string")
    wrappers = staged(parts.groupBy("host").applyInPandas(_merge, "host string, wrapper string"), "wrappers")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInPandas(
        _extract, f"page_id {kinds['page_id']}, url string, text string"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    extracted = extract_pages(spark.read.parquet(f"{tables}/pages.parquet"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
