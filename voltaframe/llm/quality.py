"""Quality rules on word statistics and compression bands.

A text that compresses far better than prose repeats itself; one that hardly
compresses is noise.  zstandard ratios are taken over the whole text and over
fixed chunks, because a repetitive or random stretch hides in the average of a
long text, and they are held against bands that depend on the length, because
short texts compress less.  How well good prose compresses differs between
corpora, so the bands of chunks are learned from all documents labelled as good.
"""

from __future__ import annotations

import functools
from bisect import bisect_left
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from voltaframe.llm.frames import as_bytes, filter_batches, map_batches

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
#: Fewest words, and the largest share of words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED_SHARE = 50, 0.5
#: Whole text: up to so many bytes, ratios (bytes in / bytes out) outside low..high reject.
TEXT_BANDS = ((500, 1.05, 3.0), (2_000, 1.2, 4.0), (10_000, 1.4, 5.0), (float("inf"), 1.5, 6.0))
#: Chunks of so many bytes, the last of less than twice as many; the largest share of them that may lie outside their bands.
CHUNK_BYTES, MAX_BAD_CHUNKS = 4_096, 0.25
#: The bands of chunks where no labels tell more; a shorter text is one chunk, for which the band of the text is enough.
CHUNK_BANDS = ((CHUNK_BYTES - 1, 0.0, float("inf")), (float("inf"), 1.3, 5.0))
#: A learned band covers neighbouring lengths with at least so many good chunks.
BAND_CHUNKS = 100
#: It reaches so far beyond their ratios, so that good documents without a label stay; the fewer chunks there are, the farther.
MARGIN = 0.05
LEVEL = 3

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@functools.cache
def compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def compression_ratio(data: bytes) -> float:
    return len(data) / max(1, len(compressor().compress(data)))


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, first finds included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), "i8", len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= repeated
    return int(covered.sum())


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Word count, code points in words, symbols, repeated lines and words in repeated windows."""
    words = text.split()
    joined = b"".join(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(joined) if joined.isascii() else len(joined.decode()),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words))


def chunks(text: bytes) -> list[bytes]:
    """The text in chunks; a shorter rest is joined to the last one, so that all have a comparable length."""
    cuts = [i * CHUNK_BYTES for i in range(max(1, len(text) // CHUNK_BYTES))]
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def in_band(size: int, ratio: float, bands: tuple) -> bool:
    _, low, high = bands[bisect_left(bands, size, key=itemgetter(0))]
    return low <= ratio <= high


def in_compression_bands(text: bytes, chunk_bands: tuple = CHUNK_BANDS) -> bool:
    """Whether the whole text and enough of its chunks compress like prose of their length."""
    ratio = compression_ratio(text)
    if not in_band(len(text), ratio, TEXT_BANDS):
        return False
    parts = chunks(text)
    ratios = [compression_ratio(part) for part in parts] if len(parts) > 1 else [ratio]
    bad = sum(not in_band(len(part), r, chunk_bands) for part, r in zip(parts, ratios, strict=True))
    return bad <= MAX_BAD_CHUNKS * len(parts)


def bands_around(found: list[Row]) -> tuple:
    """Bands around the ratios of good chunks, by length; lengths beyond those found keep the general bands.

    ``found`` holds a length, its number of chunks, and their least and greatest ratio, shortest first.
    """
    if not found:
        return CHUNK_BANDS
    left = sum(n for _, n, _, _ in found)
    margin = 1 + MARGIN * max(1, BAND_CHUNKS / left)
    bands, part, held = [(found[0][0] - 1, 0.0, float("inf"))], [], 0
    for size, n, least, greatest in found:
        part += [least, greatest]
        held, left = held + n, left - n
        if not left or min(held, left) >= BAND_CHUNKS:
            bands.append((size, min(part) / margin, max(part) * margin))
            part, held = [], 0
    return (*bands, CHUNK_BANDS[-1])


def learned_bands(docs: DataFrame, labels: DataFrame) -> tuple:
    """Chunk bands from every chunk of all documents whose ``quality`` in ``labels`` is 1.

    Texts are measured where they lie and only their ratios meet the labels, so
    no text is shuffled.  Repeated rows count once.  Without good documents the
    general bands hold.
    """
    def measure(batch: pa.RecordBatch) -> dict[str, list]:
        sizes, ratios = [], []
        for text in as_bytes(batch.column(1)):
            words = text.split()
            parts = [] if fails_base_rules(len(words), repeated_window_words(words)) else chunks(text)
            sizes.append([len(part) for part in parts])
            ratios.append([compression_ratio(part) for part in parts])
        return {"doc_id": batch.column(0), "size": sizes, "ratio": ratios}

    measured = map_batches(docs.select("doc_id", "text"), measure, "doc_id long, size array<int>, ratio array<double>")
    found = (measured.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi").distinct()
             .select(F.inline(F.arrays_zip("size", "ratio")))
             .groupBy("size").agg(F.count("*"), F.min("ratio"), F.max("ratio"))
             .collect())  # one short row per length of a chunk, so fewer than 2 * CHUNK_BYTES
    return bands_around(sorted(found))


def fails_base_rules(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or n_repeat_words > MAX_REPEATED_SHARE * n_words


def is_good(text: bytes, chunk_bands: tuple = CHUNK_BANDS) -> bool:
    """The whole verdict on one text."""
    words = text.split()
    return not fails_base_rules(len(words), repeated_window_words(words)) and in_compression_bands(text, chunk_bands)


def quality_report(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Measures and verdict per document: ``doc_id``, the five measures, ``base_failed, kept``.

    A null or empty text has no words, fails the base rules and is not kept.
    ``labels`` (``doc_id, quality``) narrow the compression bands to what good
    documents of the corpus show.  Repeated rows get equal verdicts and an empty
    table gives an empty report.  Other columns are not read.
    """
    bands = learned_bands(docs, labels) if labels is not None else CHUNK_BANDS
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def judge(batch: pa.RecordBatch) -> dict[str, list]:
        texts = as_bytes(batch.column(1))
        found = [measures(t) for t in texts]
        failed = [fails_base_rules(m[0], m[4]) for m in found]
        out = dict(zip(names, zip(*found, strict=True), strict=True)) if found else {n: [] for n in names}
        return out | {"doc_id": batch.column(0), "base_failed": failed,
                      "kept": [not bad and in_compression_bands(t, bands) for bad, t in zip(failed, texts, strict=True)]}

    return map_batches(docs.select("doc_id", "text"), judge,
                       f"doc_id long, {MEASURES}, base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns; ``labels`` as in the report."""
    bands = learned_bands(docs, labels) if labels is not None else CHUNK_BANDS
    at = docs.columns.index("text")
    return filter_batches(docs, lambda batch: [is_good(t, bands) for t in as_bytes(batch.column(at))])
