"""Repeated lines: the smallest document keeps them, all others lose them."""

import hashlib
import random

import pytest

from voltaframe.llm.line_dedup import drop_repeated_lines, line_dedup_digests

SCHEMA = "doc_id long, text string, kept_lines string, position int"
BLANKS = " \t\n\x0b\x0c\r"


def expected(rows):
    """The rule, word by word, over all lines in memory."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    owner = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(doc_id, owner.get(key(line), doc_id))
    out = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest(),
                       "\n".join(kept))
    return out


def rows_with_hot_line():
    rng = random.Random(5)
    pool = [f"Shared passage number {i}" for i in range(30)] + ["short", "", "  \t", "ééééééééé", "éééééééééé", "\xa0padded line\xa0"]
    rows = [(i, "\n".join(rng.choice(["  THE most common line of all \r", "the MOST common line of all", *pool])
                          for _ in range(rng.randrange(1, 12))), "x", i) for i in range(3, 300)]
    return [*rows, (0, None, None, None), (1, "", "x", 1), (2, "alone here once\n" * 20_000, "x", 1),
            (900, "alone here once\ntail stays", None, 0), (901, "\n".join(["the most common line of all"] * 5000), "x", 1)]


@pytest.mark.parametrize("partitions", ["1", "8", "61"])
def test_matches_brute_force(spark, partitions):
    rows = rows_with_hot_line()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r[0]: tuple(r)[1:] for r in line_dedup_digests(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {k: v[:3] for k, v in expected(rows).items()}


def test_filter_keeps_columns_and_rows(spark):
    rows = [*rows_with_hot_line(), ]
    docs = spark.createDataFrame([*rows, (None, "the most common line of all", "no id", 7)], SCHEMA)
    out = drop_repeated_lines(docs)
    assert out.schema == docs.schema
    got = {r["doc_id"]: r for r in out.collect()}
    want = expected(rows)
    assert len(got) == len(rows) + 1 and got[None]["text"] == "the most common line of all"
    assert all(got[i]["text"] == (None if text is None else want[i][3]) and got[i]["kept_lines"] == extra
               for i, text, extra, _ in rows)


def test_empty_table(spark):
    assert line_dedup_digests(spark.createDataFrame([], SCHEMA)).count() == 0
