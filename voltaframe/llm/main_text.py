"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its leaf blocks.  Each block is described by
its tag path with class and id words, by its hashed words and by a few numbers.
A bidirectional LSTM labels every block as main text or not, with the whole
page as context.  It is trained on made-up pages whose blocks are labelled by
construction, so it depends on no corpus; training takes a few seconds.
"""

from __future__ import annotations

import functools
import html
import itertools
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltaframe.llm.frames import as_texts, map_batches
from voltaframe.llm.recurrent import SequenceLabeller

#: What a "<" may open: a comment, a tag, or a declaration.
OPENING = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9:-]*)|[!?])")
#: The rest of a tag, in which quotes may hide a ">".
REST = re.compile(r"(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>")
#: Elements whose content is no text of the page, with what ends them.
HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in
          "script style textarea title template svg select noscript iframe".split()}
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements inside a line; all others begin and end blocks.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark math q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}

PATH_SLOTS, WORD_SLOTS, NUMBERS = 128, 48, 7
N_HIDDEN, TRAINING_PAGES, EPOCHS = 20, 1_500, 8
#: Blocks labelled in one call; longer pages are labelled alone.
BLOCKS_AT_ONCE = 20_000


class Block(NamedTuple):
    path: int  # the hashed names of the enclosing elements, a bit for each slot
    text: str
    linked: int  # characters inside links


def markup(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, "/" if closing, name and attributes of every piece of markup; comments and the like have no name.

    A "<" that opens nothing is text.  The page is read once from front to back:
    if quotes in a tag never close, they are taken literally from there on.
    """
    at, quotes = page.find("<"), True
    while at >= 0:
        end = at + 1
        if m := OPENING.match(page, at):
            slash, name = m[2] or "", (m[3] or "").lower()
            if m[1]:
                end = page.find("-->", m.end()) + 3
                end = len(page) if end == 2 else end
            else:
                rest = REST.match(page, m.end()) if quotes else None
                quotes = rest is not None
                end = rest.end() if rest else page.find(">", m.end()) + 1
                if not end:
                    return  # no tag closes any more
            attributes = page[m.end():end - 1] if name else ""
            if name in HIDDEN and not slash:
                if not (name == "svg" and attributes.endswith("/")):
                    close = HIDDEN[name].search(page, end)
                    end = close.end() if close else len(page)
                name = ""
            yield at, end, slash, name, attributes
        at = page.find("<", end)


@functools.lru_cache(maxsize=50_000)
def slots(names: str) -> int:
    """The hashed words of an element as bits."""
    out = 0
    for name in re.findall("<?[a-z0-9]+", names):
        out |= 1 << zlib.crc32(name.encode()) % PATH_SLOTS
    return out


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with single blanks between words."""
    path: list[tuple[str, int]] = [("", 0), ("", 0)]  # open elements, each with the slots of all around it
    n_open: Counter[str] = Counter()
    blocks: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal parts, linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                # the two innermost elements count once more by their place
                blocks.append(Block(path[-1][1] | slots(f"0{path[-1][0]}") | slots(f"1{path[-2][0]}"), text, linked))
            parts, linked = [], 0

    def leave() -> str:
        tag = path.pop()[0]
        n_open[tag] -= 1
        return tag

    for start, end, slash, tag, attributes in markup(page):
        if start > at:
            parts.append(page[at:start])
            linked += in_link * (start - at)
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not slash
            elif tag in ("br", "img"):
                parts.append(" ")
            continue
        end_block()
        if slash:
            while n_open[tag] and leave() != tag:
                pass
            continue
        while path[-1][0] == "p" or path[-1][0] in SIBLINGS.get(tag, ()):
            leave()
        if tag not in VOID:
            words = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if "=" in attributes else ""
            path.append((tag, path[-1][1] | slots(f"<{tag} {words.lower()}")))
            n_open[tag] += 1
    parts.append(page[at:])
    end_block()
    return blocks


def features(pages: list[list[Block]]) -> list[np.ndarray]:
    """One row per block of each page: path slots, word slots and numbers."""
    blocks = [b for page in pages for b in page]
    out = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + NUMBERS), "f4")
    if blocks:
        packed = b"".join(b.path.to_bytes(PATH_SLOTS // 8, "little") for b in blocks)
        out[:, :PATH_SLOTS] = np.unpackbits(np.frombuffer(packed, "u1").reshape(len(blocks), -1), axis=1)
        texts = [b.text.lower().encode() for b in blocks]
        words = [t.split() for t in texts]
        n_words = np.fromiter(map(len, words), "i8", len(words))
        codes = np.fromiter(map(zlib.crc32, itertools.chain.from_iterable(words)), "i8", n_words.sum())
        word_slots = np.repeat(np.arange(len(blocks)) * WORD_SLOTS, n_words) + codes % WORD_SLOTS
        n_words = np.maximum(n_words, 1)
        out[:, PATH_SLOTS:-NUMBERS] = np.bincount(word_slots, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS) / n_words[:, None]
        size = np.array([len(b.text) for b in blocks])
        marks = np.array([len(t) - len(t.translate(None, b".,;:!?")) for t in texts])
        place = np.concatenate([np.arange(len(page)) / max(1, len(page)) for page in pages])
        out[:, -NUMBERS:] = np.stack([np.log(size) / 8, np.minimum(1, [b.linked for b in blocks] / size),
                                      np.minimum(1, n_words / 40), marks / n_words, place,
                                      np.concatenate([np.full(len(page), np.log1p(len(page)) / 6) for page in pages]),
                                      np.ones(len(blocks))], axis=1)
    return np.split(out, np.cumsum([len(page) for page in pages])[:-1])


#: What the blocks around an article are called in markup, and words that give them away.
AROUND = {
    "nav": ("menu nav navigation navbar breadcrumb tabs", "home about news contact archive next previous"),
    "header": ("header masthead topbar banner branding", "search login welcome daily"),
    "footer": ("footer bottom legal colophon credits", "copyright \u00a9 privacy terms rights reserved last updated maintained contact webmaster"),
    "aside": ("sidebar related widget secondary links", "related popular recent archives categories more stories read also"),
    "ad": ("ad ads advert banner sponsor promo", "sponsored advertisement buy offer"),
    "notice": ("cookie notice consent popup alert", "cookies accept subscribe newsletter browser"),
    "form": ("signup login search newsletter form", "email send submit name password"),
    "comments": ("comments comment commentlist discussion replies respond thread", "reply says said comment comments wrote ago permalink"),
}
MAIN_NAMES = "article content post body entry story text main page copy"


def made_up_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page of invented words in one of many layouts, and which of its blocks are main text.

    Names of classes are often missing or tell nothing, so that layout, words and
    the order of blocks have to count as well.
    """
    labels: list[bool] = []

    def word() -> str:
        return "".join(rng.choices("aeioulnrstdmcp", k=rng.randrange(1, 9)))

    def words(low: int, high: int, cues: str = "") -> str:
        said = [word() for _ in range(max(rng.randint(low, high), not cues))]
        for cue in rng.sample(cues.split(), min(len(cues.split()), rng.choice([1, 1, 2]))) if cues else ():
            said.insert(rng.randint(0, min(3, len(said))), cue)
        return " ".join(said).capitalize() + rng.choice([".", ".", "", "!"])

    def named(names: str) -> str:
        kind = rng.random()
        if kind < 0.35:
            return ""
        name = word() + word() if kind < 0.5 else rng.choice(names.split())
        name = rng.choice(["", "", "", "c-", "site-", "l-"]) + name + rng.choice(["", "", "", "__text", "-inner", "_1"])
        return f' {rng.choice(["class", "class", "id"])}="{name}"'

    def block(tags: str, text: str, label: bool) -> str:
        labels.append(label)
        tags = tags.split()
        closing = "".join(f"</{t}>" for t in reversed(tags))
        return "".join(f"<{t}>" for t in tags) + text + ("" if tags[-1] in ("p", "li") and rng.random() < 0.2 else closing)

    def comment(cues: str) -> str:
        lines = [block(rng.choice(["div", "p", "cite", "h4", "div a"]).replace("cite", "div"), words(1, 3, cues), False)] if rng.random() < 0.7 else []
        lines += [block(rng.choice(["p", "p", "div"]), words(2, rng.choice([10, 60]), cues if rng.random() < 0.3 else ""), False) for _ in range(rng.choice([1, 1, 2]))]
        return "".join(lines)

    def around(kind: str, tag: str = "") -> str:
        names, cues = AROUND[kind]
        tag = tag or (kind if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5 else rng.choice(["div", "div", "section"]))
        if kind not in ("nav", "comments") and rng.random() < 0.4:  # the text stands right in the element
            labels.append(False)
            return f"<{tag}{named(names)}>{words(1, rng.choice([3, 5, 30]), cues if rng.random() < 0.6 else '')}</{tag}>"
        inner = []
        if kind in ("aside", "comments", "nav") and rng.random() < 0.5:
            inner.append(block(rng.choice(["h2", "h3", "h4", "div"]), words(0, 2, cues), False))
        if kind == "comments":
            item = rng.choice(["li", "li", "div", "article"] if rng.random() < 0.2 else ["li", "div"])
            bodies = [f"<{item}{named(names)}>{comment(cues)}</{item}>" for _ in range(rng.randint(1, 7))]
            inner.append("<ol{0}>{1}</ol>".format(named(names), "".join(bodies)) if item == "li" else "".join(bodies))
        else:
            leaf = rng.choice(["li a", "li a", "div a", "td a"] if kind == "nav" else ["p", "div", "li a", "h3", "p a"] if kind != "footer" else ["p", "div", "small", "p"])
            leaf = {"td a": "div a", "small": "div"}.get(leaf, leaf)
            n = rng.randint(1, 9 if kind in ("nav", "aside") else 3)
            inner += [block(leaf, words(0 if kind == "footer" else 1, rng.choice([3, 5, 30]) if kind in ("ad", "notice", "footer", "aside") else 4,
                                        cues if rng.random() < 0.6 else ""), False) for _ in range(n)]
        return f"<{tag}{named(names)}>{''.join(inner)}</{tag}>"

    def article() -> str:
        inner = [block("h1", words(1, 12), True)] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 1, 2, 4])):
            leaf = rng.choice(["p"] * 7 + ["h2", "li", "blockquote p", "pre", "div", "dd"])
            inner += [block(leaf, words(1, rng.choice([2, 20, 120])), True) for _ in range(rng.choice([1, 2, 4, 5, 12]))]
            if rng.random() < 0.15:
                inner.append(around(rng.choice(["ad", "notice", "aside", "form"])))
        return "".join(inner)

    def some(kinds: dict[str, float], tag: str = "") -> str:
        return "".join(around(kind, tag) for kind, share in kinds.items() if rng.random() < share)

    before = {"header": 0.4, "nav": 0.7, "notice": 0.3, "ad": 0.4, "form": 0.2}
    after = {"comments": 0.4, "aside": 0.35, "nav": 0.2, "form": 0.2, "footer": 0.75}
    layout = rng.random()
    if layout < 0.12:  # nothing but the text, or little else
        body = some({"nav": 0.2}) + article() + some({"footer": 0.2})
    elif layout < 0.32:  # a page laid out as a table
        row = f"<table><tr>{some({'header': 0.5, 'nav': 0.3}, 'td')}</tr><tr>{some({'nav': 0.8}, 'td')}"
        body = row + f"<td{named(MAIN_NAMES)}>{article()}</td>{some({'aside': 0.3}, 'td')}</tr><tr>{some({'footer': 0.8}, 'td')}</tr></table>"
        body += some({"footer": 0.3})
    else:
        top, tag = some(before), rng.choice(["article"] * 5 + ["main", "div", "div", "div", "section"])
        outer = rng.choice(["", "", "main", "div"])
        body = (f"{top}{f'<{outer}{named(MAIN_NAMES)}>' if outer else ''}<{tag}{named(MAIN_NAMES)}>{article()}</{tag}>"
                + (some({"comments": 0.4, "aside": 0.2}) + f"</{outer}>" if outer else "") + some(after))
    return f"<html><body>{body}</body></html>", labels


@functools.cache
def trained_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS) -> SequenceLabeller:
    """The block labeller, trained once per process on so many made-up pages."""
    rng = random.Random(7)
    made = [made_up_page(rng) for _ in range(pages)]
    model = SequenceLabeller(PATH_SLOTS + WORD_SLOTS + NUMBERS, N_HIDDEN)
    model.fit(features([leaf_blocks(page) for page, _ in made]), [np.array(y, "f4") for _, y in made], epochs)
    return model


def main_texts(pages: list[str], model: SequenceLabeller) -> list[str]:
    """The main text of each page: its blocks with that label, one to a line."""
    blocks = [leaf_blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while order:
        # pages of similar length together, so that little is padding
        n = max(1, sum(len(blocks[order[-1]]) * (k + 1) <= BLOCKS_AT_ONCE for k in range(len(order))))
        group, order = order[-n:], order[:-n]
        for i, scores in zip(group, model.predict(features([blocks[i] for i in group])), strict=True):
            out[i] = "\n".join(b.text for b, score in zip(blocks[i], scores, strict=True) if score > 0.5)
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A page without main text, and a null or empty html, give an empty text.
    Rows are independent, so repeated rows give repeated results and an empty
    table an empty one.  Other columns are not read.
    """
    model = trained_labeller()

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        texts = main_texts(as_texts(batch.column(2)), model)
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long")
