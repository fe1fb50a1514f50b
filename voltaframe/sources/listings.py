"""Data-center cards from fetched directory listing pages.

Pages are parsed where they are stored (``mapInPandas`` with the standard
library HTML parser, one small parser per page); only the short card rows
move through the shuffle that picks the latest fetch per listing page.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers receive this module's functions by value, so executors do
# not need the package installed to run its pandas functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_CLASS, NAME_CLASS, META_CLASS = "dc-card", "dc-name", "dc-meta"
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Start tags that close an open paragraph, as browsers do.
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "footer", "form", "h1",
            "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre",
            "section", "table", "ul"}
CARD_SCHEMA = "page_id bigint, card_pos int, name string, address string"
DEFAULT_PAGE_LIMIT = 10


class _CardParser(HTMLParser):
    """Collects, per dc-card element, the text of its first dc-name and of its dc-meta elements.

    Text goes to the innermost open card; a card nested in another card is a
    card of its own.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards: list[dict] = []
        self._stack: list[str] = []
        self._open_cards: list[tuple[int, int]] = []   # (depth, index into cards)
        self._capture: list[tuple[int, list]] = []     # (depth, text buffer)

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P and "p" in self._stack:
            self.handle_endtag("p")
        if tag in VOID_TAGS:
            return
        classes = set()
        for key, value in attrs:
            if key == "class" and value:
                classes.update(value.split())
        self._stack.append(tag)
        depth = len(self._stack)
        if CARD_CLASS in classes:
            self.cards.append({"name": None, "meta": []})
            self._open_cards.append((depth, len(self.cards) - 1))
            return
        if not self._open_cards:
            return
        card = self.cards[self._open_cards[-1][1]]
        if NAME_CLASS in classes and card["name"] is None:
            card["name"] = []
            self._capture.append((depth, card["name"]))
        elif META_CLASS in classes:
            buf: list = []
            card["meta"].append(buf)
            self._capture.append((depth, buf))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        # close the nearest open element with this tag and everything inside it
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i] == tag:
                depth = i + 1
                del self._stack[i:]
                self._capture = [c for c in self._capture if c[0] < depth]
                self._open_cards = [c for c in self._open_cards if c[0] < depth]
                return

    def handle_data(self, data):
        for _, buf in self._capture:
            buf.append(data)


def parse_cards(html: str) -> list[tuple[int, str | None, str | None, int]]:
    """(card_pos, name, address, n_meta) for every dc-card element of one page."""
    parser = _CardParser()
    parser.feed(html or "")
    parser.close()
    out = []
    for pos, card in enumerate(parser.cards, start=1):
        name = "".join(card["name"]).strip() if card["name"] is not None else None
        metas = ["".join(m).strip() for m in card["meta"]]
        out.append((pos, name, metas[1] if len(metas) >= 2 else None, len(metas)))
    return out


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for pos, name, address, n_meta in parse_cards(html):
                if name and n_meta >= 2:
                    rows.append((page_id, pos, name, address))
        yield pd.DataFrame(rows, columns=["page_id", "card_pos", "name", "address"])


def listing_of(url_col) -> F.Column:
    """Listing id of a page URL: its path without scheme, host, query and trailing '/'."""
    no_scheme = F.regexp_replace(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    slash = F.locate("/", no_scheme)
    from_slash = F.when(slash > 0, F.substr(no_scheme, slash)).otherwise(F.lit(""))
    return F.regexp_replace(F.split_part(from_slash, F.lit("?"), F.lit(1)), r"/$", "")


def latest_fetches(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """(page_id, listing, page_num) of the latest fetch of each listing page up to the limit."""
    small = (pages.filter(F.col("page_num") <= page_limit)
             .select("page_id", "page_num", "fetched_at", listing_of(F.col("url")).alias("listing")))
    best = F.max(F.struct("fetched_at", "page_id"))
    return (small.groupBy("listing", "page_num").agg(best.alias("b"))
            .select(F.col("b.page_id").alias("page_id"), "listing", "page_num"))


def extract_cards(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Named cards with at least two meta lines from the latest fetch of each listing page."""
    cards = (pages.filter(F.col("page_num") <= page_limit).select("page_id", "html")
             .mapInPandas(_extract_batches, CARD_SCHEMA))
    return (cards.join(latest_fetches(pages, page_limit), "page_id")
            .select("listing", "page_num", "card_pos", "name", "address"))
