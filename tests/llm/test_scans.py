"""Per-document jobs: quality rules, licence notices, secrets."""

from __future__ import annotations

import re
from collections import Counter

from tidemark.llm import license_scan, quality_rules, secret_scan


def counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_brute_force(spark, odd_documents, odd_rows):
    texts = [row[1] for row in odd_rows] + ["a b c d e f g h " * 3 + "x", "# $ | é ü\n\né ü\né ü"]
    documents = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r[0]: tuple(r[1:]) for r in quality_rules.measured(documents).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {k: counts(text) for k, text in enumerate(texts)}


def test_good_documents_keep_their_columns(odd_documents, no_documents):
    kept = quality_rules.keep_good(odd_documents)
    assert kept.schema == odd_documents.schema
    assert {row.doc_id for row in kept.collect()} >= set(range(30))
    assert quality_rules.keep_good(no_documents).count() == 0


def test_rules_reject_noise(spark):
    noise = ["word %%% " * 40, "HELLO!! " * 40, "the same eight words come again and again " * 9, "too short"]
    documents = spark.createDataFrame([(k, text) for k, text in enumerate(noise)], "doc_id long, text string")
    assert quality_rules.keep_good(documents).count() == 0


def test_licence_notices(spark, odd_documents, no_documents):
    texts = ["Some text.\nReleased under the MIT License.\nMore text.", "Licensed under CC BY-NC 4.0.", "licensed  under the\napache license version 2.0",
             "The licence was lost.", None]
    documents = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: set(r.licences) for r in license_scan.licence_findings(documents).selectExpr("row.doc_id", "findings.licence AS licences").collect()}
    assert found == {0: {"MIT"}, 1: {"CC-BY-NC-4.0"}, 2: {"Apache-2.0"}, 3: set(), 4: set()}
    assert license_scan.licence_findings(odd_documents).where("size(findings) > 0").count() == 0
    assert license_scan.licence_findings(no_documents).count() == 0


def test_every_licence_by_its_text_and_header(spark):
    # Documents made up for the test: each licence's text on one line, and each header, after other words.
    texts = [(licence, "Example program, 2020.\n" + " ".join((license_scan.LICENCE_TEXTS / f"{licence}.txt").read_text().split())) for licence in license_scan.LICENCE_NAMES]
    texts += [(licence, f"/* Example program. {notice} */ int main()") for licence, notice in license_scan.LICENCE_NOTICES.items()]
    documents = spark.createDataFrame(texts, "licence string, text string")
    found = license_scan.licence_findings(documents).selectExpr("row.licence", "findings.licence AS found").collect()
    assert len(found) == len(texts) and [(r.licence, r.found) for r in found if r.found != [r.licence]] == []


def test_versions_are_those_that_the_text_states(spark):
    # Notices made up for the test from the wording of other versions.
    header = license_scan.LICENCE_NOTICES
    texts = {
        header["LGPL-3.0"].replace("version 3", "version 2.1"): "LGPL-2.1", header["GPL-3.0"]: "GPL-3.0",
        "Licensed under the Creative Commons Attribution-ShareAlike 3.0 International License.": "CC-BY-SA-3.0",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0", "Released under the GNU General Public License, version 1": "GPL-1.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1", "Licensed under the Mozilla Public License, version 1.1": "MPL-1.1",
        "This work is licensed under the GNU General Public License.": "GPL",
        "# SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Distributed under the MIT license.": "MIT", "Licensed under GPLv3": "GPL-3.0", "licensed under GPLv2, see there": "GPL-2.0"}
    documents = spark.createDataFrame([(licence, text) for text, licence in texts.items()], "licence string, text string")
    found = license_scan.licence_findings(documents).selectExpr("row.licence", "row.text", "findings.licence AS found").collect()
    assert [(r.licence, r.found, r.text) for r in found if r.found != [r.licence]] == []


def test_notices_among_other_words(spark):
    # Notices made up for the test.
    mit = dict(license_scan.LICENCE_NOTICES)["MIT"]
    texts = ["Copyright (c) 2020 Example Ltd. All rights reserved.", "This project is licensed under the MIT License - see the LICENSE file for details.",
             "Some words before. " + mit + " And many more words " + "that follow it " * 40,
             "Code is licensed under the MIT License. Texts are licensed under CC BY 4.0, pictures too."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(f.licence, f.passage) for f in r.findings] for r in license_scan.licence_findings(documents).select("row.doc_id", "findings").collect()}
    assert found == {0: [("Proprietary", "All rights reserved")], 1: [("MIT", "licensed under the MIT License")], 2: [("MIT", mit.rstrip(":"))],
                     3: [("MIT", "licensed under the MIT License"), ("CC-BY-4.0", "licensed under CC BY 4.0")]}


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [frozenset({b"aki", b"kia"})]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert len(secret_scan.trigram_query("(cat|horse)s? x")) == 4


def test_secret_spans(spark, odd_documents, no_documents):
    # Credentials made up for the test.
    texts = ["é Password: hunter22 x", "token=abc secret=abcdef1", "xAKIA" + "Z" * 16, "f" * 23, "0" * 24, None]
    documents = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [tuple(span) for span in r.spans] for r in secret_scan.secret_spans(documents).collect()}
    assert found == {0: [("assign", 2, 20)], 1: [("assign", 10, 24)], 2: [("access", 1, 21)], 3: [], 4: [("hex", 0, 24)], 5: []}
    assert secret_scan.secret_spans(odd_documents).count() == odd_documents.count()
    assert secret_scan.secret_spans(no_documents).count() == 0
