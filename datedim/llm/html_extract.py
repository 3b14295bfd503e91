"""Main text of web pages: the stretch of a page where words outweigh tags.

A page is read as a sequence of words and tags. Words score one each, tags score below zero,
and a linear scan finds the contiguous part with the highest sum. What a tag costs is learned
from pages that mark their own article: tags that are more usual outside it cost more. Where a
page marks its article, words outside score below zero and tags inside cost nothing.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datedim.llm.frames import fit_in_one_task, map_texts, text_rows
from datedim.llm.workers import remembered

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')|=)*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<", re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
                    "q ruby rp rt s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTENT = frozenset(["article", "main"])
_HEAD = frozenset("head title base link meta".split())
_CODE = ("pre", "code")
#: Elements that are not part of an article, by their tags and by words in their class, id or role.
_OUTSIDE = frozenset("head title nav aside footer header form button select dialog menu".split())
_OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "gdpr notice notices alert sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment "
    "comments disqus replies share sharing social related recommended newsletter subscribe signup login popup modal "
    "overlay contentinfo complementary search".split())
#: Of several article elements, one with a smaller share of the page's words is a teaser, not the page's article.
_TEASER = 0.05
#: What a tag costs, in words, that only stands outside articles. One that is as usual inside costs half.
_HIGHEST = 3.0


def _suspicion(tag: str, attributes: str, in_article: bool, in_code: bool) -> int:
    """2 for a menu, header, advert or the like, 1 if only a part of a name hints at one, 0 otherwise.

    An article's own header is none, and in program code names tell of syntax.
    """
    if tag in _OUTSIDE:
        return 0 if tag == "header" and in_article else 2
    if in_code or tag in _CONTENT or tag in ("html", "body") or "=" not in attributes:
        return 0
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    if not _OUTSIDE_NAMES.isdisjoint(names.split()):
        return 2
    return int(not _OUTSIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)))


class _Outline:
    """The page's tags and texts, and where its articles and suspicious elements begin and end."""

    def __init__(self, page: str):
        self.tokens: list[tuple[str, str]] = []
        #: Words, and words in links, before each token.
        self.words, self.linked = [0], [0]
        self.articles: list[tuple[int, int]] = []
        self.suspects: list[tuple[int, int, int]] = []
        self._stack: list[tuple[str, int, int]] = []
        self._open: Counter[str] = Counter()
        for found in _TOKEN.finditer(page):
            closing, tag, text = found[2], (found[3] or "").lower(), ""
            if tag:
                self._tag(closing, tag, found[4])
            elif found[0][0] != "<" or found[0] == "<":
                text = found[0]
            else:
                continue
            n = len(text.split())
            self.tokens.append((closing + tag if tag else "", text))
            self.words.append(self.words[-1] + n)
            self.linked.append(self.linked[-1] + (n if self._open["a"] else 0))
        while self._stack:
            self._close()

    def _tag(self, closing: str, tag: str, attributes: str) -> None:
        if closing:
            if self._open[tag]:
                while self._close() != tag:
                    pass
            return
        if self._stack and self._stack[-1][0] == "head" and tag not in _HEAD:
            self._close()
        if tag in ("p", "li"):
            self._end_open(tag)
        if tag not in _VOID and not attributes.endswith("/"):
            suspicion = _suspicion(tag, attributes, any(self._open[t] for t in _CONTENT), any(self._open[t] for t in _CODE))
            self._stack.append((tag, len(self.tokens), suspicion))
            self._open[tag] += 1

    def _end_open(self, tag: str) -> None:
        """Close a paragraph or list item without an end tag before the next one begins."""
        for place in range(len(self._stack) - 1, max(-1, len(self._stack) - 20), -1):
            name = self._stack[place][0]
            if name == tag:
                while len(self._stack) > place:
                    self._close()
                return
            if name not in _INLINE and name != "p":
                return

    def _close(self) -> str:
        tag, begin, suspicion = self._stack.pop()
        self._open[tag] -= 1
        if tag in _CONTENT:
            self.articles.append((begin, len(self.tokens)))
        if suspicion:
            self.suspects.append((begin, len(self.tokens), suspicion))
        return tag

    def article(self) -> tuple[int, int] | None:
        """The article element with the most words, if it is the only one or has more than a teaser."""
        size = lambda span: self.words[span[1]] - self.words[span[0]]
        largest = max(self.articles, key=size, default=None)
        if not largest or not size(largest):
            return None
        alone = all(largest[0] <= begin and end <= largest[1] or begin <= largest[0] and largest[1] <= end
                    for begin, end in self.articles)
        return largest if alone or size(largest) > _TEASER * self.words[-1] else None

    def left_out(self, article: tuple[int, int] | None) -> dict[int, int]:
        """Begin and end of the elements that are no article text.

        None of them holds the article or, on pages that mark none, most of the page's words
        without being mostly links. If only a part of its name is suspicious, an element is left
        out if it is mostly links.
        """
        spans = {}
        for begin, end, suspicion in self.suspects:
            words = self.words[end] - self.words[begin]
            links = 2 * (self.linked[end] - self.linked[begin]) > words
            if article:
                holds = begin <= article[0] and article[1] <= end
            else:
                holds = 2 * words > self.words[-1] and not links and self.tokens[begin][0] not in _HEAD
            if not holds and (suspicion == 2 or links):
                spans[begin] = end
        return spans


def page_tokens(page: str) -> tuple[list[tuple[str, str, bool]], bool]:
    """The page's (tag, text, in its article) without elements that are left out, and whether it marks an article.

    One of tag and text is empty. Of an element that is left out, the first tag stays.
    """
    outline = _Outline(page)
    article = outline.article()
    spans = outline.left_out(article)
    first, last = article or (0, 0)
    tokens, i = [], 0
    while i < len(outline.tokens):
        tokens.append((*outline.tokens[i], first <= i < last))
        i = max(i + 1, spans.get(i, 0))
    return tokens, article is not None


def main_text(page: str, costs: dict[str, float], unseen: float) -> str:
    """The text of the page's best part, in whole blocks: one line for each."""
    tokens, marked = page_tokens(page)
    best = total = 0.0
    begin = first = last = 0
    for i, (tag, text, inside) in enumerate(tokens):
        if text:
            total += len(text.split()) * (1 if inside or not marked else -1)
        elif not inside:
            total -= costs.get(tag, unseen)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, first, last = total, begin, i + 1
    in_block = lambda i: bool(tokens[i][1]) or tokens[i][0].lstrip("/") in _INLINE
    while 0 < first < last and in_block(first) and in_block(first - 1):
        first -= 1
    while 0 < last < len(tokens) and in_block(last - 1) and in_block(last):
        last += 1
    blocks, block = [], []
    for tag, text, _ in [*tokens[first:last], ("end", "", False)]:
        if text:
            block.append(text)
        elif tag.lstrip("/") == "br":
            block.append(" ")
        elif tag.lstrip("/") not in _INLINE:
            line = " ".join(html.unescape("".join(block)).split())
            if line:
                blocks.append(line)
            block = []
    return "\n".join(blocks)


def learn_tag_costs(pages: DataFrame, key: str = "page_id", page: str = "html", sample: int = 5_000) -> bytes:
    """Learn each tag's cost from about ``sample`` pages that mark an article; returns JSON.

    A tag's cost is the chance that it stands outside an article, if as many tags did as
    inside, times a fixed number of words. So neither one odd page nor a long text outside
    changes it much. The sample is small whatever the table's size, so one task counts its tags.
    """
    rows = text_rows(pages, key, page).where(F.lower("text").rlike("<(article|main)[ >]"))
    share = min(1.0, sample / max(1, pages.count()))
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> bytes:
        counts = {True: Counter(), False: Counter()}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                tokens, marked = page_tokens(text)
                if marked:
                    for tag, _, inside in tokens:
                        if tag and tag.lstrip("/") not in _CONTENT:
                            counts[inside][tag] += 1
        tags = sorted(counts[True].keys() | counts[False].keys())
        rate = lambda tag, inside: (counts[inside][tag] + 1) / (counts[inside].total() + len(tags))
        costs = {t: _HIGHEST * rate(t, False) / (rate(t, False) + rate(t, True)) for t in tags}
        return json.dumps([costs, _HIGHEST / 2]).encode()

    return fit_in_one_task(chosen.select("text"), count)


@remembered
def _load(model: bytes) -> tuple[dict[str, float], float]:
    return tuple(json.loads(model))


def extract_main_text(pages: DataFrame, model: bytes, key: str = "page_id", page: str = "html",
                      url: str = "url") -> DataFrame:
    """``key``, ``text`` and ``url`` for every page: its article's blocks, one per line, in page order.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    are left out, character references decoded, and white space in a block is one space.
    NULL and empty pages and pages without text give an empty text. Other columns play no part.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def work(keys: list, texts: list[str]) -> pa.RecordBatch:
        costs, unseen = _load(shared.value)
        return pa.record_batch([pa.array(keys, pa.int64()),
                                pa.array([main_text(t, costs, unseen) for t in texts], pa.string())], ["key", "text"])

    return map_texts(text_rows(pages, key, page, url=F.col(url)), work, "key long, text string", "url") \
        .withColumnsRenamed({"key": key, "url": url})
