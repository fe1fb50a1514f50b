"""Text helpers: identifier slugs, URL parts and resource-name key words."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def slugify_text(text: str | None) -> str | None:
    """Python form of :func:`slug` for building column names."""
    if text is None:
        return None
    s = re.sub(r"[ -]+", "_", text.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return "_" + s if s[:1].isdigit() else s


def slug(c: Column) -> Column:
    """Lower-case, runs of spaces/hyphens to '_', drop other characters, '_' before a leading digit."""
    s = F.regexp_replace(F.regexp_replace(F.lower(c), r"[ -]+", "_"), r"[^a-z0-9_]", "")
    return F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)


def _before(s: Column, sep: str) -> Column:
    return F.split_part(s, F.lit(sep), F.lit(1))


def url_host(url: Column) -> Column:
    """Host of a URL: scheme markers deleted anywhere, then text before the first '/' and '?'."""
    s = url
    for marker in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(marker), F.lit(""))
    return _before(_before(s, "/"), "?")


def url_path(url: Column) -> Column:
    """Path of a URL without its leading '/': text after the first '/' up to '?', '' without '/'."""
    s = F.replace(F.replace(url, F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    pos = F.locate("/", s)
    tail = F.when(pos > 0, F.substr(s, pos + 1)).when(pos == 0, F.lit(""))
    return _before(tail, "?")


def url_parameter(url: Column, name: str) -> Column:
    """Value after the first ``name=`` (a plain substring) up to '&'; NULL when absent or empty."""
    marker = f"{name}="
    value = _before(F.split_part(url, F.lit(marker), F.lit(2)), "&")
    return F.nullif(value, F.lit(""))


# Type words dropped from resource unit names before matching.
RESOURCE_STOP_WORDS = ["NUCLEAR", "SOLAR", "COAL"]


def resource_key_words(unit_name: Column) -> Column:
    """Tokens of at least 3 characters without digits that are not type words, in order."""
    tokens = F.split(F.regexp_replace(unit_name, r"^\s+|\s+$", ""), r"\s+")
    return F.filter(tokens, lambda t: (F.length(t) >= 3) & ~t.rlike("[0-9]")
                    & ~t.isin(RESOURCE_STOP_WORDS))
