"""Encoding and decoding against the tokenizers library, and exact round trips."""

import functools
import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from voltaframe.llm.bpe import default_vocabulary, encode_documents, encoder, encoding_digests

ODD = ["", " ", "a<|endoftext|> b  <|endoftext|>", "x  \n\n  y", " \xa0a\x85", "²³ Ⅷ ½ 123", "don't I'LL 'S'",
       "ab" * 20_000, "\x00\x1f﻿", "🤷🏽‍♀️ é́ 漢字かな"]


@functools.cache
def reference():
    return Tokenizer.from_file(default_vocabulary())


def same(text):
    ids = reference().encode(text, add_special_tokens=False).ids
    packed = encoder(default_vocabulary()).encode(text)
    return np.frombuffer(packed, "<u4").tolist() == ids and encoder(default_vocabulary()).decode(packed) == text


def test_odd_texts():
    assert all(map(same, ODD))


@settings(max_examples=60, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_any_text(text):
    assert same(text)


def test_decodes_broken_utf8_like_the_library():
    ids = [i for i in encoder(default_vocabulary()).byte_ids[200:256]]
    packed = np.array(ids, "<u4").tobytes()
    assert encoder(default_vocabulary()).decode(packed) == reference().decode(ids, skip_special_tokens=False)


def test_documents(spark):
    rows = [(i, t, "extra") for i, t in enumerate([*ODD, None, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r["doc_id"]: r for r in encoding_digests(docs).collect()}
    for i, text, _ in rows:
        ids = reference().encode(text or "", add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(docs.limit(0)).count() == 0
