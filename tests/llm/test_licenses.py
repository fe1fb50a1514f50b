"""Licence sentences and rules on made-up documents."""

import re

from voltaframe.llm.licenses import ANCHORS, NAMES, SENTENCES, known_sentences, license_scan

SCHEMA = "licenses string, text string, doc_id long"


def wrapped(*names):
    """Licence text as files hold it: wrapped lines behind comment signs."""
    return re.sub(r"(.{50}\S*) ", r"\1\n# ", " ".join(SENTENCES[n] for n in names))


CASES = [
    ("Some text.\nLicensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("no full stop\nReleased under the MIT License.\nAll rights reserved.", "MIT all-rights-reserved"),
    ("This work is licensed under the GNU General Public License, version 3. More. LICENSED UNDER CC BY-NC 4.0", "GPL-3.0 CC-BY-NC-4.0"),
    ("# Copyright (c) 2020 A. Person\n\n# " + wrapped("mit-permission", "mit-notice"), "MIT"),
    (wrapped("bsd-permission") + "\n\n1. " + wrapped("bsd-source") + "\n2. " + wrapped("bsd-binary") + "\n3. " + wrapped("bsd-names"), "BSD-3-Clause"),
    (wrapped("bsd-permission", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (wrapped("mit-notice", "mit-permission"), ""),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
     "with the License. You may obtain a copy of the License at\n\n  http://example.org", "Apache-2.0"),
    ("Licensed under the stars. A driving license. Under the Apache License, Version 2.0.", ""),
    ("Released under the MIT License. " * 5000, "MIT"), ("", ""), (None, ""), ("word " * 50_000, ""),
]


def test_documents(spark):
    rows = [("x", t, i) for i, (t, _) in enumerate([*CASES, CASES[0]])]
    got = {r["doc_id"]: r for r in license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i]["licenses"] == want, (text or "")[:80]
    assert got[6]["sentences"] == "mit-notice mit-permission" and got[9]["sentences"] == " ".join(["MIT"] * 5000)
    assert license_scan(spark.createDataFrame([], SCHEMA)).count() == 0


def gnu_notice(title, version, sign=":", before=","):
    return (f"# This program is free software{sign} you can redistribute it and/or modify\n# it under the terms of the GNU {title} as "
            f"published by\n# the Free Software Foundation{before} either version {version} of the License, or\n# (at your option) any later "
            "version.\n#\n# This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY.")


NOTICES = [
    (gnu_notice("General Public License", "3"), "GPL-3.0"),
    (gnu_notice("General Public License", "2", ";", ";"), "GPL-2.0"),
    (gnu_notice("Lesser General Public License", "2.1", ";", ";"), "LGPL-2.1"),
    (gnu_notice("Lesser General Public License", "3"), "LGPL-3.0"),
    (gnu_notice("Affero General Public License", "3"), "AGPL-3.0"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "version 2 as published by the Free Software Foundation.", "GPL-2.0"),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
     "distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", "MPL-2.0"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
    ("The code is released under the MIT License", "MIT"),
    ("All examples in this book are licensed under the MIT License, see the file LICENSE.", "MIT"),
    ("This crate is licensed under either the MIT License or the Apache License, Version 2.0, at your option.", "MIT Apache-2.0"),
    ("The code is not released under the MIT License. If your code is released under the MIT License, tell us.", ""),
    *((wrapped("bsd-permission", "bsd-source", "bsd-binary") + f"\n\n3. Neither the name of {who} nor the names of its\n   contributors "
       "may be used to endorse or promote products derived from this software without specific prior written permission.",
       "BSD-3-Clause") for who in ("the Example Foundation", "Example Inc.", "the University")),
]


def test_standard_notices_and_variable_parts(spark):
    rows = [("x", t, i) for i, (t, _) in enumerate(NOTICES)]
    got = {r["doc_id"]: r["licenses"] for r in license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(NOTICES))] == [want for _, want in NOTICES]


STATEMENTS = [
    ("# SPDX-License-Identifier: MIT\nimport os", "MIT"), ("/* SPDX-License-Identifier: GPL-2.0-or-later OR MIT */", "MIT GPL-2.0"),
    ("name: pump\nlicense: BSD-3-Clause\nversion: 3", "BSD-3-Clause"), ("License: Apache-2.0", "Apache-2.0"), ("MIT licensed", "MIT"),
    ("The project is MIT licensed. Enjoy!", "MIT"), ("This work is CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under MIT.", "MIT"),
    ("Photo: https://creativecommons.org/licenses/by-nc/4.0/ by A. Person", "CC-BY-NC-4.0"),
    ("See http://creativecommons.org/publicdomain/zero/1.0/", "CC0-1.0"),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.", "Unlicense"),
    ("Boost Software License - Version 1.0 - August 17th, 2003\n\n" + wrapped("boost-permission"), "BSL-1.0"),
    ("A license is needed: MIT students must apply. He is licensed to drive. This work is difficult.", ""),
]


def test_tags_links_and_short_statements(spark):
    rows = [("x", t, i) for i, (t, _) in enumerate(STATEMENTS)]
    got = {r["doc_id"]: r["licenses"] for r in license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(STATEMENTS))] == [want for _, want in STATEMENTS]


def test_anchors_cover_every_known_sentence():
    assert all(re.search(ANCHORS, s) for s in known_sentences())
    assert set(known_sentences().values()) == {*NAMES, *SENTENCES}
