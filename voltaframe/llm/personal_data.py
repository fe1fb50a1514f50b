"""Personal data in text: fixed patterns, and spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
patterns and checks.  For names, account numbers and secrets no pattern decides
alone.  Their candidates are voted on by labelers that look at the shape, at
word lists and at the context.  Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is, without any labelled
text, and its posteriors train a logistic span classifier, which decides.

Everything that touches text is a DataFrame expression.  What reaches the
driver is one count per pattern of votes and features, whatever the corpus size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voltaframe.llm.frames import fresh_name
from voltaframe.session import stored

# Possessive quantifiers and look-behinds only spare retries that cannot succeed; they change no match.
#: Kinds with a fixed pattern, in the order in which spans at one place are listed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates of the kinds that the classifier decides.
CANDIDATES = {
    "name": r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++(?![\p{L}\p{N}])",
    "number": r"(?<![\p{L}\p{N}.,])[0-9](?:[\x20./-]?[0-9]){6,}+(?![\p{L}\p{N}])",
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+",
}
KINDS = [*PATTERNS, *CANDIDATES]
#: Text that must occur before a pattern is tried at all.
NEEDED = {"email": "@", "phone": "+", "ip": "."}
CONTEXT_CHARS = 32

#: Word lists of the gazetteer labeler: common first names and the prefixes of well-known access keys.
FIRST_NAMES = (
    "Adam Ahmed Aisha Alan Albert Alejandro Alex Alexander Alice Alfred Ali Amanda Amelia Amir Amy Ana Andrea Andreas Andrew Angela "
    "Anita Anna Anne Anthony Antoine Antonio Arthur Barbara Ben Benjamin Bernd Brian Camille Carla Carlos Carmen Carol Caroline "
    "Catherine Charles Charlotte Chen Chloe Christian Christine Christopher Claire Claudia Daniel David Deborah Dennis Diana Diego "
    "Dmitri Donald Edward Elena Elizabeth Emily Emma Eric Erika Eva Fatima Felix Fernando Francisco Frank Franz Gabriel George Giulia "
    "Greta Hannah Hans Hassan Heather Heinrich Helen Helga Henry Hiroshi Hugo Ibrahim Igor Ingrid Isabel Ivan Jack Jacob Jacques James "
    "Jan Jane Janet Jason Javier Jean Jennifer Jessica Joan Johann Johannes John Jorge Jose José Joseph Joshua Juan Julia Julie Jürgen "
    "Karen Karl Katharina Kenji Kevin Klaus Laura Lena Leon Linda Lisa Louis Louise Lucas Lucia Lucía Luis Luisa Lukas Manuel Marco "
    "Margaret Maria María Marie Mark Marta Martin Mary Matthew Max Mei Michael Michel Miguel Mohammed Monika Nancy Nicolas Nicole Nina "
    "Olga Oliver Olivia Pablo Patricia Patrick Paul Pedro Peter Philip Pierre Priya Rachel Rajesh Richard Robert Rosa Ruth Samuel "
    "Sandra Sarah Sofia Sophie Stefan Stephen Susan Thomas Ursula Victor William Wolfgang Yuki").split()
#: Words of places and bodies, whose names look like those of people.
NO_PEOPLE = ("Avenue Bank Bay Bridge Building Center Centre Church City College Committee Company Council County Court Department East "
             "Foundation Garden Group Hall Hill Hospital Hotel House Institute Island Lake Lane Library Market Mill Ministry Mountain "
             "Museum National New North Office Old Park Party Press River Road School South Square Station Street Theatre Tower Union "
             "United University Valley Village West").split()
KEY_PREFIXES = "AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- pk_ xoxb- xoxp- AIza eyJ".split()
#: Forms of address that a name may begin with.
TITLES = "Mrs?|Ms|Dr|Prof|Herr|Frau|Señora?|Monsieur|Madame"
#: Words of the context labeler that announce each kind.
CUES = {
    "name": "mr|mrs|ms|dr|prof|herr|frau|señor|señora|monsieur|madame|name|contact|dear|signed",
    "number": "account|acct|iban|card|ssn|passport|phone|tel|fax|mobile|call|konto|cuenta|compte",
    "secret": "token|password|passwd|secret|key|apikey|bearer|credential|auth",
}
LABELERS = ("shape", "gazetteer", "context")
FEATURES = ("is_name", "is_number", "is_secret", "long", "quoted", "opens_sentence", "shape_yes", "shape_no",
            "gazetteer_yes", "gazetteer_no", "context_yes", "context_no")
#: Assumed before any text is seen: the share of true candidates, a labeler's accuracy, and the weight of both.
PRIOR, ACCURACY, PRIOR_WEIGHT = 0.3, 0.85, 20.0


def _matches(docs: DataFrame) -> DataFrame:
    """One row per match and at least one per text: ``doc_id, text_hash, kind, start, stop, hit, before, after``.

    A match's place follows from the lengths of the gaps and matches before it.
    """
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.when(
        F.contains("text", F.lit(NEEDED.get(kind, ""))), F.split("text", pattern, -1)).alias("gaps"))
        for kind, pattern in (PATTERNS | CANDIDATES).items()])
    per_kind = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .select("doc_id", F.xxhash64("text").alias("text_hash"), "text",
                        F.explode_outer(F.filter(found, lambda x: F.size(x["gaps"]) > 1)).alias("found"))
                .select("doc_id", "text_hash", "found.kind", "found.gaps",
                        F.when(F.col("found").isNotNull(), F.col("text")).alias("text")))
    hits = reduce(lambda out, kind: out.when(F.col("kind") == kind, F.regexp_extract_all(
        "text", F.lit((PATTERNS | CANDIDATES)[kind]), F.lit(0))), KINDS, F)
    gap = lambda i: F.get("gaps", i)
    around = F.transform(F.col("hits"), lambda hit, i: F.struct(
        hit.alias("hit"), F.length(gap(i)).alias("skipped"), F.right(gap(i), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(gap(i + 1), F.lit(CONTEXT_CHARS)).alias("after")))
    rows = (per_kind.select("doc_id", "text_hash", "kind", "gaps", hits.alias("hits"))
            .select("doc_id", "text_hash", "kind", F.posexplode_outer(around).alias("nth", "at"))
            .select("doc_id", "text_hash", "kind", "nth", "at.*"))
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("nth")
    return (rows.repartition("doc_id", "text_hash").dropDuplicates(["doc_id", "text_hash", "kind", "nth"])
            .withColumn("stop", F.sum(F.col("skipped") + F.length("hit")).over(so_far))
            .withColumn("start", F.col("stop") - F.length("hit")))


def _passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))
        .otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid() -> Column:
    """The checks of the kinds with a fixed pattern; null for the other kinds."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    parts_fit = F.forall(F.split("hit", r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split("hit", r"\."), lambda p: F.right(p, F.lit(4)).cast("int") <= 255)
    return (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", parts_fit)
            .when(F.col("kind") == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
            .when(F.col("kind") == "phone", F.length(digits).between(10, 15)))


def _votes() -> dict[str, Column]:
    """What each labeler says about a candidate: 1 for personal data, -1 against, 0 for no opinion."""
    kind, hit = F.col("kind"), F.col("hit")
    n_digits = F.length(F.regexp_replace(hit, "[^0-9]", ""))
    opens = F.col("before").rlike(r"(^|[.!?:|\n]\s*)$")
    shape = (F.when(kind == "name", F.when(hit.rlike(f"^({TITLES}) "), 1).when(opens, -1).otherwise(0))
             .when(kind == "number", F.when(n_digits.between(9, 19), 1).when(n_digits < 7, -1).otherwise(0))
             .otherwise(F.when(hit.rlike("^([0-9a-f]{32,}|[0-9A-F]{32,})$"), 1)
                        .when(hit.rlike("^[a-z]+([-_/][a-z0-9]+)+$"), -1).otherwise(0)))
    holds = lambda words: (kind == "name") & F.arrays_overlap(F.split(hit, " "), F.array(*map(F.lit, words)))
    gazetteer = (F.when(holds(FIRST_NAMES), 1).when(holds(NO_PEOPLE), -1)
                 .when((kind == "secret") & reduce(Column.__or__, map(hit.startswith, KEY_PREFIXES)), 1).otherwise(0))
    cue = reduce(lambda out, k: out.when(kind == k, F.lower("before").rlike(
        rf"(?<!\p{{L}})({CUES[k]})s?[\x20.:=\"'#]*$")), CUES, F)
    unit = F.col("after").rlike(r"^ ?(%|€|\$|kg|km|mm|cm|MW|GWh)")
    return {"shape": shape, "gazetteer": gazetteer, "context": F.when(cue, 1).when(unit, -1).otherwise(0)}


def _features() -> dict[str, Column]:
    """Binary features of the span classifier."""
    flag = lambda c: c.cast("int")
    return ({f"is_{k}": flag(F.col("kind") == k) for k in CANDIDATES}
            | {"long": flag(F.length("hit") >= 24), "quoted": flag(F.col("before").rlike("[\"'`]$")),
               "opens_sentence": flag(F.col("before").rlike(r"(^|[.!?:|\n]\s*)$")),
               "shape_yes": flag(F.col("shape") > 0), "shape_no": flag(F.col("shape") < 0),
               "gazetteer_yes": flag(F.col("gazetteer") > 0), "gazetteer_no": flag(F.col("gazetteer") < 0),
               "context_yes": flag(F.col("context") > 0), "context_no": flag(F.col("context") < 0)})


def estimate_posteriors(patterns: list[tuple[str, tuple[int, ...], float]], steps: int = 50) -> list[float]:
    """The probability that candidates with each pattern of votes are personal data.

    ``patterns`` are kind, votes and count.  Each kind has its own share of true
    candidates, and each labeler its own accuracy per kind; both start from and
    are held towards their assumed values, so few candidates move them little.
    """
    share, accuracy, out = {}, {}, [PRIOR] * len(patterns)
    for _ in range(steps):
        for i, (kind, votes, _) in enumerate(patterns):
            odds = share.get(kind, PRIOR) / (1 - share.get(kind, PRIOR))
            for labeler, vote in enumerate(votes):
                right = accuracy.get((kind, labeler), ACCURACY)
                odds *= (right / (1 - right)) ** vote
            out[i] = odds / (1 + odds)
        for kind in {k for k, _, _ in patterns}:
            own = [(votes, n, p) for (k, votes, n), p in zip(patterns, out, strict=True) if k == kind]
            share[kind] = ((PRIOR * PRIOR_WEIGHT + sum(n * p for _, n, p in own))
                           / (PRIOR_WEIGHT + sum(n for _, n, _ in own)))
            for labeler in range(len(own[0][0])):
                said = [(n, p if votes[labeler] > 0 else 1 - p) for votes, n, p in own if votes[labeler]]
                found = ((ACCURACY * PRIOR_WEIGHT + sum(n * p for n, p in said))
                         / (PRIOR_WEIGHT + sum(n for n, _ in said)))
                accuracy[kind, labeler] = min(0.99, max(0.55, found))  # a labeler is never worse than chance
    return out


def fit_classifier(rows: list[tuple[tuple[int, ...], float, float]], steps: int = 400, rate: float = 1.0) -> list[float]:
    """Weights of a logistic regression, the constant last, on features, soft labels and counts."""
    weights = [0.0] * (len(FEATURES) + 1)
    total = sum(math.sqrt(n) for _, _, n in rows) or 1.0
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for x, label, n in rows:
            x = (*x, 1)
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True)))) - label
            # square roots keep one frequent pattern from drowning the others
            slope = [s + math.sqrt(n) / total * error * v for s, v in zip(slope, x, strict=True)]
        weights = [w - rate * s for w, s in zip(weights, slope, strict=True)]
    return weights


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans`` for every text; a span has ``start, rank, kind, stop`` and ``fixed``.

    Places count code points, ends are exclusive, ``rank`` is the kind's place
    in the list of kinds, and ``fixed`` marks the kinds with a fixed pattern.
    Spans of the classifier never overlap those.  A null text counts as empty.
    Repeated rows count once.  Other columns are not read.
    """
    matches = (_matches(docs).withColumn("fixed", F.col("kind").isin([*PATTERNS]))
               .withColumn("counts", F.coalesce(~F.col("fixed") | _is_valid(), F.lit(False)))
               .where("counts or coalesce(nth, 0) = 0"))  # one row at least for every text
    matches = stored(matches.withColumns(_votes()).withColumns(_features()), "personal-matches")

    keys = ["kind", *LABELERS, *FEATURES]
    counted = matches.where("counts and not fixed").groupBy(*keys).count().collect()  # at most one row per pattern
    posteriors = estimate_posteriors([(r["kind"], tuple(r[x] for x in LABELERS), r["count"]) for r in counted])
    weights = fit_classifier([(tuple(r[x] for x in FEATURES), p, r["count"])
                              for r, p in zip(counted, posteriors, strict=True)])
    score = reduce(Column.__add__, [F.col(f) * w for f, w in zip(FEATURES, weights, strict=False)], F.lit(weights[-1]))

    place = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    fixed = F.col("fixed") & F.col("counts")
    free = ((F.coalesce(F.max(F.when(fixed, F.col("stop"))).over(place), F.lit(0)) <= F.col("start"))
            & (F.coalesce(F.min(F.when(fixed, F.col("start"))).over(
                place.rowsBetween(0, Window.unboundedFollowing)), F.col("stop")) >= F.col("stop")))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("counts") & (F.col("fixed") | (free & (score > 0))), F.struct(
        "start", rank.alias("rank"), "kind", "stop", "fixed"))
    return (matches.repartition("doc_id", "text_hash").withColumn("span", span)
            .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list("span")).alias("spans")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of spans of each fixed kind, the digest of these spans, and all spans.

    Spans are written ``kind:start:end``, sorted by start and kind, joined by commas.
    A null or empty text has none, repeated rows give repeated results, and an
    empty table an empty report.  Other columns are not read.
    """
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    found = personal_spans(docs).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "spans")
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))).select(
        "doc_id", *map(count, PATTERNS), F.sha2(_listed(F.filter(spans, lambda s: s["fixed"])), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in brackets; rows and other columns stay."""
    names = {c: fresh_name(docs, f"span_{c}") for c in ("doc_id", "text_hash", "spans")}
    found = personal_spans(docs).where(F.size("spans") > 0).select(*[F.col(c).alias(n) for c, n in names.items()])
    joined = docs.join(found, F.col(names["doc_id"]).eqNullSafe(docs["doc_id"])
                       & (F.col(names["text_hash"]) == F.xxhash64(F.coalesce(docs["text"], F.lit("")))), "left")
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def replace(done: Column, span: Column) -> Column:
        cut = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] >= done["at"], F.struct(
            span["stop"].alias("at"), F.concat(done["out"], cut, F.lit("["), span["kind"], F.lit("]")).alias("out"))
        ).otherwise(F.struct(F.greatest(done["at"], span["stop"]).alias("at"), done["out"].alias("out")))

    clean = F.aggregate(names["spans"], start, replace, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return joined.select(*[F.when(F.col(names["spans"]).isNull(), text).otherwise(clean).alias("text")
                           if c == "text" else docs[c] for c in docs.columns])
