"""Fuzzy name join on the longest-common-subsequence ratio, exact and blocked.

ratio(a, b) = 200 * LCS(a, b) / (len a + len b).  A pair with ratio above a
threshold shares many characters, so both strings must share a token among
the rarest few of their characters (prefix filtering over character
multisets), and their lengths differ by a bounded factor.  Only pairs of
neighbouring length bands meeting on such a token within the same block are
scored.  This finds every matching pair without comparing all pairs.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Python workers receive this module's functions by value, so executors do
# not need the package installed to run its pandas functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel over the characters of ``a``)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def lcs_ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    return 200.0 * lcs_length(a, b) / total if total else 0.0


@F.pandas_udf(T.DoubleType())
def lcs_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_ratio(x, y) for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(T.ArrayType(T.StringType()))
def char_tokens(s: pd.Series) -> pd.Series:
    """Each character tagged with its occurrence number, so a multiset becomes a set."""
    out = []
    for text in s:
        seen: dict[str, int] = {}
        toks = []
        for ch in text:
            seen[ch] = seen.get(ch, 0) + 1
            toks.append(f"{ch}\u0001{seen[ch]}")
        out.append(toks)
    return pd.Series(out)


def _min_overlap_fraction(threshold: float) -> float:
    # ratio > r means LCS > r/200 * (la + lb); with LCS <= lb the partner is
    # longer than r/(200-r) * la, so LCS > r/200 * (1 + r/(200-r)) * la.
    r = threshold
    return r / 200.0 * (1.0 + r / (200.0 - r))


def _prefixes(strings: DataFrame, block: str, text: str, freq: DataFrame,
              fraction: float) -> DataFrame:
    toks = strings.select(block, text, F.explode(char_tokens(F.col(text))).alias("_tok"))
    ranked = (toks.join(freq, "_tok")
              .groupBy(block, text)
              .agg(F.sort_array(F.collect_list(F.struct("_cnt", "_tok"))).alias("_toks")))
    n = F.length(text)
    keep = n - F.floor(n * F.lit(fraction) + F.lit(1e-9)).cast("int")
    return ranked.select(block, text,
                         F.explode(F.slice("_toks", 1, F.greatest(keep, F.lit(1)))).alias("_t"))\
        .select(block, text, F.col("_t._tok").alias("_tok"))


def fuzzy_pairs(left: DataFrame, right: DataFrame, block: str, left_text: str,
                right_text: str, threshold: float = 80.0) -> DataFrame:
    """Distinct (block, left_text, right_text, ratio) with ratio > ``threshold``.

    ``left`` and ``right`` hold a ``block`` column (only strings in the same
    block are compared) and a text column each; NULL and empty texts never match.
    """
    a = (left.select(block, F.col(left_text).alias("_a"))
         .filter(F.col("_a").isNotNull() & (F.length("_a") > 0)).distinct())
    b = (right.select(block, F.col(right_text).alias("_b"))
         .filter(F.col("_b").isNotNull() & (F.length("_b") > 0)).distinct())
    freq = (a.select(F.explode(char_tokens(F.col("_a"))).alias("_tok"))
            .unionAll(b.select(F.explode(char_tokens(F.col("_b"))).alias("_tok")))
            .groupBy("_tok").agg(F.count(F.lit(1)).alias("_cnt")))
    fraction = _min_overlap_fraction(threshold)
    pa = _prefixes(a, block, "_a", freq, fraction)
    pb = _prefixes(b, block, "_b", freq, fraction)
    la, lb = F.length("_a"), F.length("_b")
    ratio_bound = threshold / (200.0 - threshold)
    # a band spans the largest factor between the lengths of partners, so they lie in the same band or in neighbours
    width = -math.log(min(max(ratio_bound, 1e-9), 0.99))
    pa = pa.withColumn("_band", F.explode(F.sequence(F.floor(F.log(la) / width) - 1, F.floor(F.log(la) / width) + 1)))
    pb = pb.withColumn("_band", F.floor(F.log(lb) / width))
    candidates = pa.join(pb, [block, "_tok", "_band"]).select(block, "_a", "_b").distinct()
    plausible = candidates.filter((lb > la * ratio_bound) & (la > lb * ratio_bound))
    scored = plausible.withColumn("ratio", lcs_ratio_udf("_a", "_b"))
    return (scored.filter(F.col("ratio") > threshold)
            .select(block, F.col("_a").alias(left_text), F.col("_b").alias(right_text), "ratio"))


def best_matches(left: DataFrame, right: DataFrame, left_text: str, right_text: str, right_id: str,
                 threshold: float = 80.0) -> DataFrame:
    """The most similar row of ``right`` per distinct text of ``left``, if its ratio is above ``threshold``.

    Ties go to the smaller ``right_id``.  Returns ``left_text``, the columns of
    ``right`` and ``ratio``; texts without a match are left out.
    """
    # rows with the same text have the same ratio, so only the one with the smallest id can win
    rest = [c for c in right.columns if c not in (right_text, right_id)]
    firsts = right.groupBy(right_text).agg(F.min(F.struct(right_id, *rest)).alias("_row"))
    everywhere = F.lit(0).alias("_block")
    pairs = fuzzy_pairs(left.select(everywhere, left_text), firsts.select(everywhere, right_text), "_block",
                        left_text, right_text, threshold)
    best = pairs.join(firsts, right_text).groupBy(left_text).agg(
        F.min(F.struct((-F.col("ratio")).alias("_worse"), "_row", F.col(right_text))).alias("_best"))
    return best.select(left_text, f"_best.{right_text}", "_best._row.*", (-F.col("_best._worse")).alias("ratio"))
