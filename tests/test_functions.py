"""Column helpers on small rows, including NULL, empty and edge values."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from voltaframe.functions.columns import (haversine_distance, iso_midnight_text, safe_add,
                                          safe_divide, safe_subtract, surrogate_key, width_bucket)
from voltaframe.functions.text import slug, slugify_text, url_host, url_parameter, url_path


def test_url_parts(spark):
    urls = ["https://www.a.example/x/y?page=2&utm_source=c&source=d",
            "a.example", "android-app://a.example/p?q=1", "http://a.example?x=/y",
            "a.example/path/", None, "https://a.example/p?page=&x=1"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    u = F.col("url")
    out = df.select(url_host(u), url_path(u), url_parameter(u, "page"),
                    url_parameter(u, "source")).collect()
    assert [tuple(r) for r in out] == [
        ("www.a.example", "x/y", "2", "c"),
        ("a.example", "", None, None),
        ("a.example", "/a.example/p", None, None),
        ("a.example", "y", None, None),
        ("a.example", "path/", None, None),
        (None, None, None, None),
        ("a.example", "p", None, None),
    ]


def test_slugs(spark):
    names = ["!Hell0 world-hi", "0Hell0 world-hi", "Café  Río", "", None, "--A B--"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(slug(F.col("n"))).collect()]
    assert got == ["hell0_world_hi", "_0hell0_world_hi", "caf_ro", "", None, "_a_b_"]
    assert [slugify_text(n) for n in names] == got


def test_width_bucket_edges(spark):
    xs = [-1.0, 0.0, 999.999, 1000.0, 19999.0, 20000.0, 25000.0, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(width_bucket("x", 0, 20000, 20)).collect()]
    assert got == [0, 1, 1, 2, 20, 21, 21, None]


def test_surrogate_key_and_safe_math(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), None, 2.0, 0.0),
                                (None, None, "ST", None, None)],
                               "a long, d date, s string, x double, y double")
    keys = [r[0] for r in df.select(surrogate_key(["a", "d", "s"])).collect()]
    assert keys == [hashlib.md5(b"1-2020-01-01-").hexdigest(),
                    hashlib.md5(b"--ST").hexdigest()]
    out = df.select(safe_add(["x", "y"]), safe_subtract(["x", "y"]), safe_divide("x", "y")).collect()
    assert [tuple(r) for r in out] == [(2.0, 2.0, None), (0.0, 0.0, None)]
    with pytest.raises(TypeError):
        safe_subtract("x")


def test_haversine_and_iso_text(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.520008, 13.404954)],
                               "a double, b double, c double, d double")
    miles = df.select(haversine_distance("a", "b", "c", "d")).first()[0]
    km = df.select(haversine_distance("a", "b", "c", "d", unit="km")).first()[0]
    assert miles == pytest.approx(545.0, abs=2) and km == pytest.approx(miles * 1.60934)
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", unit="ft")
    d = spark.createDataFrame([(dt.date(2020, 3, 1),)], "d date")
    assert d.select(iso_midnight_text("d")).first()[0] == "2020-03-01T00:00:00.000Z"
