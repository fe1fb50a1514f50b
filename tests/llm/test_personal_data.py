"""Fixed patterns against Python's regular expressions; the classifier on made-up names, numbers and secrets."""

import hashlib
import random
import re

from voltaframe.llm.personal_data import KINDS, personal_data_report, redact

SCHEMA = "spans string, text string, doc_id long, kind string"


def luhn(digits):
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(hit):
    return re.sub("[^0-9]", "", hit)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(x) <= 255 for x in h.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda h: 14 <= len(digits_of(h)) <= 19 and luhn(digits_of(h))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 10 <= len(digits_of(h)) <= 15),
}


def fixed_spans(text):
    return sorted((m.start(), i, kind, m.end()) for i, (kind, (pattern, valid)) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text or "") if valid(m[0]))


def odd_texts():
    # made-up addresses and numbers, many of them broken on purpose
    rng = random.Random(2)
    pieces = ["a.b@c.de", "é", "x_y@z", "@", "a@b.c_d@e.fr", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.0.0.0255",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0199", "+49 30 1234", " ", "\n", ".", "-", "7",
              "4111111111111111", "word", "Ünïcode 🤷", "0000000.1.2.3"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(400)]
    return [*texts, None, "", "a" * 200_000, "1" * 50_000, "a." * 30_000 + "@" + "b." * 30_000 + "c", "+1" + " 2" * 40_000,
            "😀 a@b.c " * 3000]


def test_fixed_kinds(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([("x", t, i, "y") for i, t in enumerate(texts)] + [("x", texts[0], 0, "y")], SCHEMA)
    rows = personal_data_report(docs).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) + 1  # a repeated row has a result of its own
    for i, text in enumerate(texts):
        want = fixed_spans(text)
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in want)
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text[:80]
        assert [got[i][f"n_{kind}"] for kind in PLAIN] == [sum(w[2] == kind for w in want) for kind in PLAIN]
        spans = got[i]["spans"].split(",") if got[i]["spans"] else []
        assert set(filter(None, listed.split(","))) <= set(spans)
        places = [(int(s.split(":")[1]), KINDS.index(s.split(":")[0])) for s in spans]
        assert places == sorted(places)
    assert personal_data_report(docs.limit(0)).count() == 0


def test_names_in_prose(spark):
    # made-up people
    people = ["Margaret Holloway", "Priya Raman", "Jürgen Adler", "Mohammed Saleh", "Yuki Tanabe", "Diego Fuentes Prieto"]
    rows = [("x", f"In the evening the report was read by {p} at the harbour.", i, "y") for i, p in enumerate(people * 8)]
    rows += [("x", "They met at the Green House near the Old Mill, and by the River Road.", 100, "y")]
    got = {r["doc_id"]: r["text"] for r in redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all("[name]" in got[i] for i in range(len(people) * 8)) and got[100] == rows[-1][1]


def test_classifier_adds_and_redacts(spark):
    # made-up people, accounts and keys
    texts = ['call Mrs Anna Miller about token = "0f3a9c0b7d5e4f6a8b1c2d3e4f5a6b7c8d9e0f1a" now', "account 1234 5678 90 is closed",
             "The Green House. Big Rooms are 12345678 kg", "internationalisation of well-known-words-2024", "mail a@b.org", None]
    rows = [("x", t, i, "y") for i, t in enumerate(texts)]
    rows += [("x", f'dr Maria Jones sent secret: {hashlib.sha1(b"%d" % i).hexdigest()}', 100 + i, "y") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = redact(docs)
    assert out.schema == docs.schema
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got[0] == 'call [name] about token = "[secret]" now'
    assert got[1] == "account [number] is closed"
    assert [got[i] for i in (2, 3, 4, 5)] == [texts[2], texts[3], "mail [email]", None]
    assert got[120].endswith("sent secret: [secret]") and len(got) == len(rows)
