"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltaframe.functions.columns import EARTH_RADIUS_MILES
from voltaframe.operators import checks as C
from voltaframe.operators.fuzzy import fuzzy_pairs, lcs_length, lcs_ratio
from voltaframe.operators.graph import components
from voltaframe.operators.ids import dense_ids
from voltaframe.operators.reshape import (date_spine, deduplicate, generate_series, pivot,
                                          star, union_relations, unpivot)
from voltaframe.operators.series import linear_trend, mase
from voltaframe.operators.spatial import chained_points, nearest_planar, pairs_within_radius


def _lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ch == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABCDE FG", max_size=40), st.text(alphabet="ABCDE FG", max_size=40))
def test_lcs_bit_parallel_equals_dynamic_programming(a, b):
    assert lcs_length(a, b) == _lcs_dp(a, b)


def test_fuzzy_pairs_finds_every_pair_above_threshold(spark):
    rng = random.Random(7)
    words = ["FALCON", "EAGLE", "COPPER", "JASPER", "HERON", "OAK", "QUARRY", "BIRCH", "ASH"]

    def noisy(w):
        s = list(w)
        for _ in range(rng.randint(0, 2)):
            op = rng.random()
            i = rng.randrange(len(s) + 1)
            if op < 0.4 and s:
                s.pop(min(i, len(s) - 1))
            elif op < 0.8:
                s.insert(i, rng.choice("AEIOUXYZ "))
            elif s:
                s[min(i, len(s) - 1)] = rng.choice("AEIOU")
        return "".join(s)

    left = [(y, noisy(rng.choice(words)) + rng.choice(["", " ENERGY", " 2", " POWER CENTER"]))
            for y in (2020, 2021) for _ in range(60)]
    left += [(2020, ""), (2020, None), (2021, "A" * 120)]
    right = [(y, noisy(w)) for y in (2020, 2021) for w in words]
    ldf = spark.createDataFrame(left, "year int, a string")
    rdf = spark.createDataFrame(right, "year int, b string")
    got = {(r["year"], r["a"], r["b"]) for r in fuzzy_pairs(ldf, rdf, "year", "a", "b", 80).collect()}
    want = {(ya, a, b) for ya, a in left for yb, b in right
            if ya == yb and a and b and 200.0 * _lcs_dp(a, b) / (len(a) + len(b)) > 80}
    assert got == want and len(want) >= 5


def test_nearest_planar_matches_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, rng.uniform(-80, 80), rng.uniform(-179, 179)) for i in range(300)]
    pts += [(1000 + i, 0.0, 0.0) for i in range(20)]          # a hot cell at (0, 0)
    pts += [(2000, None, 5.0), (2001, 41.5, -87.5), (2002, 41.5, -87.5)]  # NULL and a tie
    qs = [(i, rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(60)]
    qs += [(100, 41.5, -87.5), (101, None, None), (102, 0.0, 0.0), (103, 89.9, 179.9)]
    pdf = spark.createDataFrame(pts, "pid long, plat double, plon double")
    qdf = spark.createDataFrame(qs, "qid long, qlat double, qlon double")
    got = {r["qid"]: (r["pid"], r["distance"]) for r in
           nearest_planar(qdf, pdf, "qid", "pid", "qlat", "qlon", "plat", "plon").collect()}
    located = [p for p in pts if p[1] is not None]
    for qid, qlat, qlon in qs:
        if qlat is None:
            assert qid not in got
            continue
        best = min(located, key=lambda p: (math.hypot(p[1] - qlat, p[2] - qlon), p[0]))
        assert got[qid][0] == best[0]
        assert got[qid][1] == pytest.approx(math.hypot(best[1] - qlat, best[2] - qlon))


@pytest.mark.parametrize("start_cell", [0.001, 0.25, 400.0])
def test_nearest_planar_far_from_every_point(spark, start_cell):
    """Many queries half a world away from a dense field of points."""
    rng = random.Random(5)
    pts = [(i, 40 + rng.random(), -90 + rng.random()) for i in range(400)]
    qs = [(i, -60 + rng.random() * 20, 100 + rng.random() * 70) for i in range(100)]
    got = {r["qid"]: r["pid"] for r in nearest_planar(
        spark.createDataFrame(qs, "qid long, qlat double, qlon double"),
        spark.createDataFrame(pts, "pid long, plat double, plon double"),
        "qid", "pid", "qlat", "qlon", "plat", "plon", start_cell).collect()}
    assert got == {q: min(pts, key=lambda p: (math.hypot(p[1] - y, p[2] - x), p[0]))[0] for q, y, x in qs}


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_MILES * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("radius", [5.0, 60.0, 800.0])
def test_pairs_within_radius_matches_brute_force(spark, radius):
    rng = random.Random(11)
    left = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(80)]
    left += [(500, 89.99, 10.0), (501, 0.0, 179.99), (502, None, 1.0)]
    right = [(j, rng.uniform(-90, 90), rng.uniform(-180, 180)) for j in range(400)]
    right += [(900, 89.99, -170.0), (901, 0.0, -179.99), (902, 0.5, 179.5)]
    ldf = spark.createDataFrame(left, "lid long, llat double, llon double")
    rdf = spark.createDataFrame(right, "rid long, rlat double, rlon double")
    got = {(r["lid"], r["rid"]) for r in
           pairs_within_radius(ldf, rdf, "llat", "llon", "rlat", "rlon", radius).collect()}
    want = {(a, b) for a, la, lo in left for b, ra, ro in right
            if la is not None and _haversine(la, lo, ra, ro) <= radius}
    assert got == want


@pytest.mark.parametrize("step", [0.5, 10.0, 400.0])
def test_chained_points_match_a_plain_search(spark, step):
    rng = random.Random(5)
    points = [(rng.gauss(41.9, 0.3), rng.gauss(-87.7, 0.3)) for _ in range(150)]  # a crowded place
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    points += [(0.0, 179.99), (0.0, -179.99), (89.99, 10.0), (89.99, -170.0), points[0]]
    want, todo = {}, sorted(set(points))
    for first in todo:  # in ascending order, so the first point to reach another is the smallest of its chain
        reached = [] if first in want else [first]
        while reached:
            at = reached.pop()
            want[at] = first
            near = [p for p in todo if p not in want and p not in reached and _haversine(*at, *p) <= step]
            reached += near
    odd = [(None, 1.0), (1.0, None), (float("nan"), 1.0)]
    got = chained_points(spark.createDataFrame(points + odd, "lat double, lon double"), "lat", "lon", step).collect()
    assert len(got) == len(want) and {(r["lat"], r["lon"]): tuple(r["first"]) for r in got} == want


def test_dense_ids_are_gapless_and_ordered(spark):
    rows = [(f"n{i % 37}", None if i % 11 == 0 else f"a{i % 5}") for i in range(500)]
    rows += [(None, "x"), (None, None)]
    df = spark.createDataFrame(rows, "name string, address string")
    order = [F.col("name").asc_nulls_last(), F.col("address").asc_nulls_last()]
    out = dense_ids(df, order, "id", partitions=7).orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(1, len(rows) + 1))

    def key(r):
        return (r["name"] is None, r["name"] or "", r["address"] is None, r["address"] or "")
    keys = [key(r) for r in out]
    assert keys == sorted(keys)


def test_deduplicate_keeps_the_preferred_row_per_key(spark):
    rows = [(1, "final", 5.0), (1, "provisional", 9.0), (1, None, None),
            (2, None, 3.0), (2, None, None), (3, "final", None), (3, "final", 1.0),
            (None, "final", 2.0), (None, "final", 4.0)]
    df = spark.createDataFrame(rows, "k long, m string, v double")
    out = deduplicate(df, ["k"], [F.coalesce(F.col("m") == "final", F.lit(False)), F.col("v")])
    got = sorted(((r.k is None, r.k), r.m, r.v) for r in out.collect())
    assert got == sorted([((False, 1), "final", 5.0), ((False, 2), None, 3.0),
                          ((False, 3), "final", 1.0), ((True, None), "final", 4.0)])


def test_pivot_counts_zero_for_absent_values(spark):
    df = spark.createDataFrame([("IL", "Coal"), ("IL", "Coal"), (None, "Wind"), ("TX", None)],
                               "state string, c string")
    out = {r["state"]: r for r in pivot(df, ["state"], "c", ["Coal", "Wind", "Natural Gas"]).collect()}
    assert out["IL"]["coal"] == 2 and out["IL"]["wind"] == 0 and out["IL"]["natural_gas"] == 0
    assert out[None]["wind"] == 1 and out["TX"]["coal"] == 0


def test_unpivot_star_union(spark):
    df = spark.createDataFrame([(1, 2.0, None), (2, None, True)], "id long, Val double, flag boolean")
    long = unpivot(df, exclude=["ID"], remove=["FLAG"], field_name="f", value_name="v")
    assert sorted(map(tuple, long.collect()), key=str) == [(1, "Val", "2.0"), (2, "Val", None)]
    assert star(df, ["val"], "p_", "_s").columns == ["p_id_s", "p_flag_s"]
    a = spark.createDataFrame([(1, "x")], "id long, A string")
    b = spark.createDataFrame([(2.5, 7)], "id double, b int")
    u = union_relations([("a", a), ("b", b)], column_override={"id": "double"})
    assert u.columns == ["id", "A", "b", "source_relation"]
    assert sorted(map(tuple, u.collect()), key=str) == [(1.0, "x", None, "a"), (2.5, None, 7, "b")]
    with pytest.raises(ValueError):
        union_relations([("a", a)], include=["id"], exclude=["A"])


def test_spines_and_series(spark):
    import datetime as dt
    days = date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()
    assert len(days) == 9
    assert [r[0] for r in generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        generate_series(spark, 0)


def test_mase_equals_hand_computation(spark):
    a = [10.0, 12.0, None, 15.0, 11.0, 13.0]
    f = [11.0, 11.0, 14.0, None, 12.0, 16.0]
    rows = [("s", i, x, y) for i, (x, y) in enumerate(zip(a, f))] + [("one", 0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "series string, t int, a double, f double")
    for s in (1, 2):
        got = {r["series"]: r["mase"] for r in mase(df, "series", "t", "a", "f", s).collect()}
        pairs = [(x, y) for x, y in zip(a, f) if x is not None and y is not None]
        xs = [p[0] for p in pairs]
        num = sum(abs(x - y) for x, y in pairs) / len(pairs)
        den = sum(abs(xs[i] - xs[i - s]) for i in range(s, len(xs))) / (len(xs) - s)
        assert got["s"] == pytest.approx(num / den)
        assert got["one"] is None


def test_linear_trend_matches_least_squares(spark):
    import numpy as np
    xs = [0.0, 31.0, 59.0, 90.0, 120.0]
    ys = [5.0, 7.0, 6.5, 9.0, 10.0]
    rows = [("s", x, y) for x, y in zip(xs, ys)] + [("flat", 3.0, 1.0), ("flat", 3.0, 2.0)]
    df = spark.createDataFrame(rows, "series string, x double, v double")
    out = linear_trend(df, "series", "x", "v").collect()
    b, a = np.polyfit(xs, ys, 1)
    for r in out:
        if r["series"] == "s":
            assert r["fitted"] == pytest.approx(a + b * r["x"])
        else:
            assert r["fitted"] is None


def test_range_check_split_equals_unsplit(spark, tables_root):
    import os
    from voltaframe.sources.tables import Sources
    gen = Sources(spark, os.path.join(tables_root, "odd")).generation_fuel
    d = F.col("report_date")
    keys = ["plant_id_eia", "energy_source_code", "prime_mover_code"]
    one = C.mutually_exclusive_ranges(gen, d, F.add_months(d, 1), keys)
    split = C.mutually_exclusive_ranges(gen, d, F.add_months(d, 1), keys, split_by=F.year(d))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)
    assert one.count() > 0


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, " ", 5.0), (2, None, None), (3, "x", 100.0)],
                               "id long, s string, v double")
    assert C.accepted_range(df, "v", 0, 10).count() == 1
    assert C.accepted_range(df, "v", 0, 100).count() == 0
    assert C.accepted_range(df, "v", 0, 100, inclusive=False).count() == 1
    assert C.not_empty_string(df, "s").count() == 1
    assert C.not_empty_string(df, "s", trim_whitespace=False).count() == 0
    assert C.expression_is_true(df, "v < 50").count() == 1
    assert C.not_null_proportion(df, "v", 0.9).count() == 1
    assert C.at_least_one(df, "v").count() == 0
    other = spark.createDataFrame([(1,), (1,), (4,)], "id long")
    diff = {tuple(r) for r in C.equal_rowcount(df, other, ["id"]).collect()}
    assert diff == {(1, 1, 2, 1), (2, 1, 0, 1), (3, 1, 0, 1), (4, 0, 1, 1)}
    assert C.fewer_rows_than(df, other, ["id"]).count() == 0
    specs = [C.CheckSpec("a", lambda: C.accepted_range(df, "v", 0, 10)),
             C.CheckSpec("b", lambda: C.accepted_range(df, "v", 0, 10), "warn"),
             C.CheckSpec("c", lambda: C.accepted_range(df, "v", 0, 10), "error", error_if=3),
             C.CheckSpec("d", lambda: C.accepted_range(df, "v", 0, 100))]
    status = {r["check_name"]: (r["failures"], r["status"]) for r in C.run_checks(spark, specs).collect()}
    assert status == {"a": (1, "error"), "b": (1, "warn"), "c": (1, "warn"), "d": (0, "pass")}


def test_small_helpers(spark, tmp_path):
    from voltaframe.operators.reshape import deduplicate_ordered, filtered_columns
    from voltaframe.operators.values import relations_by_prefix, single_value
    from voltaframe.sources.tables import read_csv_table
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string")
    b = spark.createDataFrame([(1, "x"), (3, "y")], "k long, v string")
    loose = sorted(tuple(r) for r in C.equality(a, b).collect())
    assert loose == [("a_minus_b", 2, None), ("b_minus_a", 3, "y")]
    strict = sorted(tuple(r) for r in C.equality(a, b, strict=True).collect())
    assert strict == [("a_minus_b", 1, "x"), ("a_minus_b", 2, None), ("b_minus_a", 3, "y")]
    assert filtered_columns(a, ["V"]) == ["k"]
    first = deduplicate_ordered(a, ["k"], [F.col("v").desc_nulls_last()])
    assert sorted(tuple(r) for r in first.collect()) == [(1, "x"), (2, None)]
    a.createOrReplaceTempView("pre_fix_a")
    b.createOrReplaceTempView("prexfix_b")
    assert relations_by_prefix(spark, "pre_fix") == ["pre_fix_a"]
    assert single_value(a.filter("k > 5").select("v"), "dflt") == "dflt"
    csv = tmp_path / "seed.csv"
    csv.write_text("k,v\n1,a\n2,\n")
    rows = read_csv_table(spark, str(csv), "k long, v string").collect()
    assert [tuple(r) for r in rows] == [(1, "a"), (2, None)]


def test_sequential_values_split_equals_unsplit(spark):
    rng = random.Random(5)
    rows = [(g, v) for g in ("a", "b", None) for v in rng.sample(range(0, 400), 120)]
    rows += [("a", 1000), ("a", 1001), ("a", 1003)]
    df = spark.createDataFrame(rows, "g string, v long")
    plain = C.sequential_values(df, "v", 1, ["g"])
    split = C.sequential_values(df, "v", 1, ["g"], split_by=F.floor(F.col("v") / 50))
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)
    ungrouped = C.sequential_values(df.filter("g = 'a'").select("v"), "v", 1,
                                    split_by=F.floor(F.col("v") / 50))
    want = C.sequential_values(df.filter("g = 'a'").select("v"), "v", 1)
    assert sorted(map(tuple, ungrouped.collect())) == sorted(map(tuple, want.collect()))


def test_dense_ids_split_a_hot_value(spark):
    rows = [("hot", "same")] * 3000 + [(f"n{i}", "x") for i in range(300)]
    df = spark.createDataFrame(rows, "name string, address string")
    out = dense_ids(df, [F.col("name").asc_nulls_last(), F.col("address").asc_nulls_last()],
                    "id", partitions=8)
    sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3000
    assert sorted(r["id"] for r in out.collect()) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(7, 7)]
    label = {n: n for link in links for n in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    alone = {a for a, b in links if a == b and sum(a in link for link in links) == 1}
    assert got == {n: c for n, c in label.items() if n not in alone}
