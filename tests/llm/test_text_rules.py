"""Licence scans and quality verdicts on small made-up documents."""

from __future__ import annotations

from revbridge.llm.license_rules import GRANT, REDISTRIBUTION, SHORT_NAMES
from revbridge.llm.licenses import scan_licenses
from revbridge.llm.quality import BAD, GOOD, fit_rules, keep_good_documents, posterior, quality_verdicts
from tests.llm.rows import PROSE, documents


def test_license_places_and_labels(spark):
    texts = {
        1: "Under the MIT License, MIT license. mit-license!",
        2: "Licensed under the GNU Lesser General Public License version 2.1 only",
        3: "GNU General\nPublic License, version 3; or CC BY-SA 4.0",
        4: "submit license and permit licenses",
        5: None,
        6: "Apache Licensé",
        7: "x " * 3000 + "apache license 2.0",
    }
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [got[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [8, 3, 2, 6, "mit"]
    assert (got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, None, "lgpl-2.1", 1.0)
    assert (got[3].base_labels, got[3].labels) == ("cc-by,gpl", "cc-by,cc-by-sa-4.0,gpl,gpl-3.0")
    assert [(got[i].n_base, got[i].labels, got[i].score) for i in (4, 5, 6)] == [(0, "", 0.0)] * 3
    assert (got[5].n_words, got[7].first_word, got[7].labels) == (0, 3000, "apache,apache-2.0")


def test_license_identifiers_short_names_and_texts(spark):
    stated = {name: label for label, _, name in SHORT_NAMES if name.replace(" ", "").isalnum()}
    stated |= {"Apache-2.0": "apache-2.0", "MPL-2.0": "mpl-2.0", "EPL-2.0": "epl-2.0", "GPL-2.0-or-later": "gpl-2.0", "LGPL-2.1-only": "lgpl-2.1",
               "MIT OR Apache-2.0": "apache-2.0,mit", "CC0-1.0": "cc0-1.0", "OFL-1.1": "ofl-1.1", "AGPL-3.0-only": "agpl-3.0", "Python-2.0": "python-2.0"}
    expected = {f"// SPDX-License-Identifier: {name}\nint zlib and isc;": label for name, label in stated.items()}
    expected |= {f"It is released under {name}.": label for name, label in stated.items()}
    conditions = f"{REDISTRIBUTION} provided that the following conditions are met: 1. Keep this. "
    expected |= {
        conditions: "bsd",
        conditions + "2. In materials provided with the distribution. This software is provided": "bsd-2-clause",
        conditions + "3. Nor used to endorse or promote products": "bsd-3-clause",
        conditions + "3. All advertising materials mentioning it. 4. Nor used to endorse or promote products": "bsd-4-clause",
        f"{GRANT} and files, subject to conditions": "mit",
        f"{GRANT} and files, to whom it is furnished to do so. The software is provided": "mit-0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "bsl-1.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. The software": "0bsd",
        "for any purpose, without fee, and without a written agreement is hereby granted": "postgresql",
        "software distributed under the License is distributed on an \"AS IS\" BASIS": "apache-2.0",
        "provided 'as-is', without any express or implied warranty. In no event will the authors be held liable": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "DO WHAT THE HECK YOU WANT TO PUBLIC LICENSE": "wtfpl",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3": "agpl-3.0",
        "GNU Lesser General Public License as published by the Free Software Foundation; version 3": "lgpl-3.0",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": "lgpl-2.1",
        "GNU Library General Public License as published by the Free Software Foundation; either version 2": "lgpl-2.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3": "gpl,gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation; version 2": "gpl,gpl-2.0",
        "He was working under MIT staff with bsd and apache": "",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(documents(spark, dict(enumerate(expected)))).collect()}
    assert {text: got[i] for i, text in enumerate(expected)} == expected


def test_quality_statistics_and_verdicts(spark):
    junk = " ".join(f"{w}$$$ #{i}%%%" for i, w in enumerate(PROSE.split() * 3))
    texts = {i: f"Page {i} says: " + " ".join(f"{w} {w}{i + k}" for k, w in enumerate(PROSE.split() * 2)) for i in range(20)}
    texts |= {100: None, 101: "too short", 102: PROSE * 5, 103: junk, 104: "a|b\na|b\n \na"}
    got = {r.doc_id: r for r in quality_verdicts(documents(spark, texts)).collect()}
    assert all(got[i].kept for i in range(20))
    assert not any(got[i].kept for i in range(100, 105))
    assert (got[102].n_words, got[102].n_repeat_words, got[102].base_failed) == (100, 100, True)
    assert [got[104][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")] == [3, 7, 2, 1]
    docs = documents(spark, texts)
    left = keep_good_documents(docs)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.quality) for r in left.collect()} == {(i, 1) for i in range(20)}
    assert quality_verdicts(docs.where("doc_id > 999")).count() == 0


def test_fitting_learns_which_rules_are_right():
    # Three rules of four agree; the last one votes at random.
    counts = {80: 400, 78: 400, 2: 100, 0: 100}
    prior, weights = fit_rules(counts, 4)
    assert weights[0][0] > 1 > weights[3][0]
    assert posterior([GOOD, GOOD, GOOD, BAD], prior, weights) > 0.9 > 0.1 > posterior([BAD, BAD, BAD, GOOD], prior, weights)
