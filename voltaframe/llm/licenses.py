"""Licence statements in documents, recognised sentence by sentence.

Sentences are normalised, their variable parts (subject, holder, version option)
replaced by fixed ones, and looked up among the known licence sentences, each
with an identifier.  A document's identifiers, in order, are then matched
against licence rules; earlier rules win, and what a rule has used is not
matched again.  All of it is DataFrame expressions and one join with a table of
fixed size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def gnu_titles(title: str, short: str, *versions: str) -> list[str]:
    """The ways to name a version of a GNU licence."""
    return [form.format(name, v) for v in versions for name in (f"GNU {title}", title, f"GNU {short}", short)
            for form in ("{}, version {}", "{} v{}", "{} v {}", "{} {}", "version {1} of the {0}")] + [f"{short}v{v}" for v in versions]


#: Names by which a licence is granted in one sentence.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": gnu_titles("General Public License", "GPL", "2", "2.0"),
    "GPL-3.0": gnu_titles("General Public License", "GPL", "3", "3.0"),
    "LGPL-2.1": gnu_titles("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": gnu_titles("Lesser General Public License", "LGPL", "3", "3.0"),
    "AGPL-3.0": gnu_titles("Affero General Public License", "AGPL", "3", "3.0"),
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-3.0": ["CC BY 3.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0"],
    "Unlicense": ["The Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
}
VERBS = "licensed|released|distributed|redistributed|available|published|provided|offered"
#: Other ways to state a licence, in normal form; ID stands for the names and identifiers of all licences.
STATED = [
    (r"creativecommons org licenses (by(?: (?:sa|nc|nd))* [0-9] [0-9])(?= |$)", "licence tag cc $1"),
    (r"creativecommons org publicdomain zero 1 0", "licence tag cc0 1 0"),
    (r"spdx license identifier(?= )", "licence tag"),
    (r"^(?:the )?licen[cs]e (?:is )?(?=(?:the )?(?:ID)(?: |$))", "licence tag "),
    (r"^(?:(?:this|the) [a-z]+ is )?(ID) licensed(?= |$)", "licence tag $1"),
    (r"^this (?:work|book|text|article|page|image|photo|dataset|document) is (?=(?:ID)(?: |$))", "licence tag "),
]
#: In normal form: a subject that neither denies the grant nor makes it a condition, up to the verb.
SUBJECT = (r"(?:(?!(?:if|unless|whether|when|not|no|never|neither|nor|without) )[a-z0-9]++ ){1,40}?(?:is|are|has been|have been) "
           r"(?:(?:also|now|hereby|dual|freely|made) )*")
#: Variable parts of sentences in normal form, and what stands for them.
VARIABLE = [
    (r"^(?:[0-9a-d]|i+) (?=neither |redistributions |the names? of )", ""),
    (r"^neither the names? of .{1,200}? nor the names? of (?:(?:its|their|any|other|the) )*contributors may",
     "neither the name of the copyright holder nor the names of its contributors may"),
    (r"^the names? of .{1,200}? may not be used to endorse",
     "neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
    (r"^(?:either )?(version [0-9 ]+ of the license)(?: or at your option any later version| or any later version| or later| only)?$", "$1"),
    (r"^(permission to use copy modify and) (?:or )?distribute", "$1 or distribute"),
]
#: Sentences of licence texts that are longer than one sentence.
SENTENCES = {
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                      "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                      "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                      "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                      "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                      "in all copies.",
    "bsd-permission": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "apache-compliance": "You may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    **{f"{short}-terms": "you can redistribute it and/or modify it under the terms of the GNU " + title +
       " as published by the Free Software Foundation"
       for short, title in [("gpl", "General Public License"), ("lgpl", "Lesser General Public License"),
                            ("agpl", "Affero General Public License")]},
    **{f"version-{v}": f"either version {v} of the License, or (at your option) any later version." for v in ("2", "2.1", "3")},
    "unlicense-dedication": "This is free and unencumbered software released into the public domain.",
    "boost-permission": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                        "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                        "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                        "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the "
                        "following:",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "reserved": "All rights reserved.",
}
#: Rules in order: the licence, and the identifiers that must follow one another.
RULES = [("MIT", "mit-permission mit-notice"), ("ISC", "isc-permission"),
         ("BSD-3-Clause", "bsd-permission bsd-source bsd-binary bsd-names"),
         ("BSD-2-Clause", "bsd-permission bsd-source bsd-binary"),
         ("Apache-2.0", "Apache-2.0 apache-compliance"), ("Apache-2.0", "apache-compliance apache-copy"),
         ("GPL-2.0", "gpl-terms version-2"), ("GPL-3.0", "gpl-terms version-3"), ("LGPL-2.1", "lgpl-terms version-2.1"),
         ("LGPL-3.0", "lgpl-terms version-3"), ("AGPL-3.0", "agpl-terms version-3"), ("MPL-2.0", "mpl-terms"),
         ("Unlicense", "unlicense-dedication"), ("BSL-1.0", "boost-title boost-permission"), ("BSL-1.0", "boost-permission"),
         ("BSL-1.0", "boost-title"),
         ("GPL-2.0", "gpl-2-title"), ("GPL-3.0", "gpl-3-title"), ("LGPL-2.1", "lgpl-2.1-title"), ("LGPL-3.0", "lgpl-3-title"),
         ("AGPL-3.0", "agpl-3-title"), ("MPL-2.0", "mpl-2-title"), ("Apache-2.0", "apache-2-title"),
         *((name, name) for name in NAMES), ("all-rights-reserved", "reserved")]
#: Every known sentence holds one of these, so other texts need no splitting.
ANCHORS = (rf"(?i)({VERBS})[^a-z0-9]+under|rights[^a-z0-9]+reserved|permission|permitted|redistributions|"
           r"copyright[^a-z0-9]+notice|the[^a-z0-9]+license|terms[^a-z0-9]+(and[^a-z0-9]+conditions[^a-z0-9]+)?of|"
           r"(public|apache|software)[^a-z0-9]+license|license[^a-z0-9]+identifier|licen[cs]e(d\b|\s*:|[^a-z0-9]+is\b)|creativecommons|"
           r"unencumbered|this[^a-z0-9]+[a-z]+[^a-z0-9]+is[^a-z0-9]+cc")
#: A sentence ends at a sign followed by white space, but not at an abbreviation before a number or after a
#: company's name, nor at the colon of a licence tag; at an empty line; before a line with such a tag; and before the version that a GNU notice names after a comma.
ENDS = (r"(?<=[.!?:;])(?<!(?i:\b(?:v|inc|ltd|co|corp))\.)(?<!(?i:\b(?:licen[cs]e|identifier)):)\s+|\n\s*\n|"
        r"\n(?=[^A-Za-z0-9\n]*(?i:licen[cs]e\s*:|spdx-))|"
        r"(?<=,)\s[^A-Za-z0-9]*(?=(?:either[^A-Za-z0-9]+)?version[^A-Za-z0-9]+[0-9.]+[^A-Za-z0-9]+of[^A-Za-z0-9]+the[^A-Za-z0-9]+License)")


def normalised(sentence: str) -> str:
    """Lower-case letters and digits, with one blank for whatever stands between them, and fixed variable parts."""
    out = re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()
    for pattern, fixed in VARIABLE:
        out = re.sub(pattern, fixed.replace("$", "\\"), out)
    return out


def titles() -> dict[str, str]:
    """Licence by every name and identifier that it goes by, in normal form."""
    return {normalised(title): name for name, known in NAMES.items() for title in [*known, name]}


def known_sentences() -> dict[str, str]:
    """Identifier of each known sentence, by its normal form; every grant stands as "licensed under" and a name."""
    grants = {f"licensed under {title}": name for title, name in titles().items()}
    return grants | {normalised(text): name for name, text in SENTENCES.items()}


def grant_pattern() -> str:
    """Finds the names that a sentence in normal form grants, one after the other, whatever follows them."""
    return (rf"(?:licence tag|^(?:(?:{SUBJECT})?(?:{VERBS})|(?:you (?:can|may) )?redistribute it and or modify it) under|\G (?:and or|and|or))"
            rf"(?: either| both)?(?: the terms(?: and conditions)? of)?(?: the| a)? ({any_title()})(?: or later| only)?(?= |$)")


def any_title() -> str:
    return "|".join(sorted(titles(), key=len, reverse=True))


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _identifiers(sentence: Column, table: Column) -> Column:
    """The identifiers of a sentence in normal form, joined by blanks; null for an unknown sentence."""
    fixed = sentence
    for pattern, text in VARIABLE:
        fixed = F.regexp_replace(fixed, pattern, text)
    stated = sentence
    for pattern, text in STATED:
        stated = F.regexp_replace(stated, pattern.replace("ID", any_title()), text)
    granted = F.regexp_extract_all(stated, F.lit(grant_pattern()), F.lit(1))
    names = F.array_join(F.transform(granted, lambda t: F.try_element_at(table, F.concat(F.lit("licensed under "), t))), " ")
    return F.coalesce(F.nullif(names, F.lit("")), F.try_element_at(table, fixed))


def license_scan(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences`` for every row of ``docs``.

    ``licenses`` are the names of the rules that match, each once, in the order
    of the rules; ``sentences`` the identifiers of all known sentences in text
    order.  Both are joined by blanks, and empty for texts without a licence and
    for null or empty texts.  Repeated rows give repeated results; other columns
    are not read.
    """
    known = known_sentences()
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    # A sentence that begins on a new line after an unfinished line is looked up from that line on as well.
    normal = F.transform(F.split("text", ENDS, -1), lambda s: F.struct(
        _normal(s).alias("whole"), _normal(F.substring_index(s, "\n", -1)).alias("last")))
    found = F.transform(normal, lambda s: F.coalesce(_identifiers(s["whole"], table), _identifiers(s["last"], table)))
    sentences = F.when(F.col("text").rlike(ANCHORS), F.array_join(found, " ")).otherwise("")
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(rf"(?<!\S){re.escape(ids)}(?!\S)").alias("ids"))
                      for name, ids in RULES])
    start = F.struct(F.col("sentences").alias("left"), F.lit("").alias("names"))
    licenses = F.aggregate(rules, start, lambda done, rule: F.when(
        F.regexp_like(done["left"], rule["ids"]), F.struct(
            F.regexp_replace(done["left"], rule["ids"], F.lit("-")).alias("left"),
            F.concat(done["names"], F.lit(" "), rule["name"]).alias("names"))).otherwise(done),
        lambda done: F.array_join(F.array_distinct(F.split(F.ltrim(done["names"]), " ")), " "))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", sentences.alias("sentences"))
            .select("doc_id", F.when(F.col("sentences") == "", "").otherwise(licenses).alias("licenses"), "sentences"))
