"""Find licence notices in documents.

Lines, paragraphs, whole texts and windows of words are compared with licence notices by the Dice
coefficient over word bigrams. A window is as long as a notice and lies where one of the notice's rarer
bigrams puts it, so a notice is found with any words around it. A passage that fits a notice always has
one of these bigrams, so texts without any are ruled out before anything is compared.

The scan is a projection of built-in functions over each document: no shuffle, and no join with the
notices, which are a constant of the plan.

Defined results for odd input: a null or blank text has no findings; texts are scanned whole at any
length; repeated rows each get their own result; if two notices fit equally well, the licence that comes
first by name is given; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import boxed
from tidemark.sources.tables import read_table

MIN_DICE = 0.8

#: SPDX identifier and the names under which notices cite the licence. Names without a version find other versions too.
LICENCE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike License"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
}
PHRASES = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}", "This work is licensed under the {}")
SPDX = "SPDX-License-Identifier: {}"

#: Longer notices, as the licences give them.
LICENCE_NOTICES = {
    "Proprietary": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version."),
    "LGPL-3.0": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    "CC-BY-4.0": (
        "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of "
        "this license, visit http://creativecommons.org/licenses/by/4.0/"),
    "CC-BY-NC-4.0": (
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To view a copy of "
        "this license, visit http://creativecommons.org/licenses/by-nc/4.0/"),
    "CC-BY-SA-4.0": (
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of "
        "this license, visit http://creativecommons.org/licenses/by-sa/4.0/"),
}

#: A text of each licence, as ``<licence>.txt``. They serve for comparison, not for quotation: those of AGPL-3.0, CC-BY-4.0 and
#: CC-BY-NC-4.0 are no official copies.
LICENCE_TEXTS = Path(__file__).with_name("licences")


def notices() -> list[tuple[str, str]]:
    """``(licence, notice)`` for every notice that is looked for."""
    cited = [(licence, phrase.format(name)) for licence, names in LICENCE_NAMES.items() for name in names for phrase in PHRASES]
    cited += [(licence, SPDX.format(licence)) for licence in LICENCE_NAMES]
    return cited + list(LICENCE_NOTICES.items()) + [(licence, (LICENCE_TEXTS / f"{licence}.txt").read_text(encoding="utf-8")) for licence in LICENCE_NAMES]


#: A word (version numbers stay whole).
WORD = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"
#: A word, a blank line or the end of a line.
TOKEN = rf"{WORD}|\n[\x20\x09-\x0D]*\n|\n"


#: The version in a licence's name, and version numbers in a text whose words are joined by blanks.
NAMED_VERSION = r"-(\d+\.\d+)$"
STATED_VERSION = r"(?i)(?<=\bversion |\bv |GPLv)\d+(?:\.\d+)*|\b\d+\.\d+\b"
#: Licences of a single version are cited without it.
ONE_VERSION = ("CC0-1.0",)


def as_stated(licence: Column, words: Column) -> Column:
    """The licence with the version that the words state, or without one if they state none.

    Versions of a licence are worded so alike that similarity doesn't tell them apart.
    """
    full = lambda version: F.when(F.contains(version, F.lit(".")), version).otherwise(F.concat(version, F.lit(".0")))
    stated = F.transform(F.regexp_extract_all(F.array_join(words, " "), F.lit(STATED_VERSION), F.lit(0)), full)
    own, family = F.regexp_extract(licence, NAMED_VERSION, 1), F.regexp_replace(licence, NAMED_VERSION, "")
    return (F.when((own == "") | licence.isin(*ONE_VERSION) | F.array_contains(stated, own), licence)
            .when(F.size(stated) == 0, family).otherwise(F.concat_ws("-", family, F.get(stated, F.lit(0)))))


def word_pairs(words: str) -> str:
    """SQL for a hash of each pair of neighbouring words of the array ``words``, in order and in lower case."""
    return f"zip_with(slice({words}, 1, greatest(size({words}) - 1, 0)), slice({words}, 2, size({words})), (a, b) -> xxhash64(lower(concat(a, ' ', b))))"


def bound(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` computed once and known as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def longs(values: Iterable[int]) -> str:
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<BIGINT>)"


def anchors(words: list[str], pairs: list[int], min_dice: float) -> tuple[int, list[int]]:
    """How many of a notice's distinct pairs a fitting passage has at least, and pairs of which it has at least one.

    With dice >= t a passage shares t / (2 - t) of the notice's pairs, so it cannot miss all of any larger rest.
    Long words are rare in other texts, so the pairs with the longest shorter word are taken.
    """
    length = {pair: (min(map(len, both)), sum(map(len, both))) for pair, both in zip(pairs, zip(words, words[1:]))}
    least = math.ceil(min_dice / (2 - min_dice) * len(length) - 1e-9)
    return least, sorted(length, key=lambda pair: (length[pair], pair), reverse=True)[:len(length) - least + 1]


def scored(spans: str, min_dice: float) -> str:
    """SQL for the spans of words that fit a notice, each with its closest one."""
    spread = (2 - min_dice) / min_dice
    closest = f"""array_max(transform(
        filter(live, n -> greatest(size(n.pairs), size(own)) <= {spread}D * least(size(n.pairs), size(own))),
        n -> {bound('both', 'size(array_intersect(own, n.pairs))', "struct(2D * both / (size(n.pairs) + size(own)) AS dice, -n.number AS place, both AS matched, n.licence AS licence, n.pairs AS pairs)")}))"""
    return f"""filter(transform(filter({spans}, s -> s.b - s.a > 1), s -> struct(s.a AS a, s.b AS b,
        {bound('own', 'array_distinct(slice(doc.pairs, s.a + 1, s.b - s.a - 1))', closest)} AS best)), f -> f.best.dice >= {min_dice}D)"""


def licence_findings(documents: DataFrame, text: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """``row`` (the document) and ``findings``: each notice with its ``licence``, ``dice`` and ``passage``."""
    listed = sorted(notices())
    texts = F.array(*[F.regexp_extract_all(F.lit(notice), F.lit(WORD), F.lit(0)) for _, notice in listed])
    words, hashed = documents.sparkSession.range(1).select(texts.alias("texts")).selectExpr("texts", f"transform(texts, t -> {word_pairs('t')})").first()
    known, rare = [], set()
    for number, ((licence, _), notice, pairs) in enumerate(zip(listed, words, hashed)):
        least, some = anchors(notice, pairs, min_dice)
        rare.update(some)
        known.append(f"named_struct('number', {number}, 'licence', '{licence}', 'least', {least}, 'ordered', {longs(pairs)}, "
                     f"'pairs', {longs(dict.fromkeys(pairs))}, 'anchors', {longs(some)})")
    rare_pair = f"IN ({', '.join(f'{pair}L' for pair in sorted(rare))})"
    any_pair = f"IN ({', '.join(f'{pair}L' for pair in sorted({pair for pairs in hashed for pair in pairs}))})"

    def between(breaks: str) -> str:
        return f"zip_with(concat(array(0), {breaks}), concat({breaks}, array(doc.n)), (a, b) -> struct(a AS a, b AS b))"

    # Lines, paragraphs, the whole text, and windows as long as a notice where one of its rare pairs puts it.
    windows = """flatten(transform(live, n -> transform(
        array_distinct(transform(filter(doc.rare, r -> array_contains(n.anchors, r.pair)), r -> r.i + 1 - CAST(array_position(n.ordered, r.pair) AS INT))),
        at -> struct(greatest(at, 0) AS a, least(at + size(n.ordered) + 1, doc.n) AS b))))"""
    spans = f"array_distinct(concat({between('doc.breaks.at')}, {between('filter(doc.breaks, k -> k.blank).at')}, array(struct(0 AS a, doc.n AS b)), {windows}))"
    # Words at either end that the notice does not have are no part of the finding.
    trimmed = f"""array_distinct(transform({scored(spans, min_dice)}, f -> {bound('own', 'slice(doc.pairs, f.a + 1, f.b - f.a - 1)', '''struct(
        f.a - 1 + CAST(array_position(own, array_intersect(own, f.best.pairs)[0]) AS INT) AS a,
        f.b + 1 - CAST(array_position(reverse(own), array_intersect(reverse(own), f.best.pairs)[0]) AS INT) AS b)''')}))"""
    # Of findings that mostly cover each other, the one that shares most with its notice stays.
    apart = bound("fits", f"array_sort(transform({scored(trimmed, min_dice)}, f -> struct(f.a AS a, f.b AS b, f.best.matched AS matched, f.best.dice AS dice, f.best.licence AS licence)))", """
        aggregate(fits, slice(fits, 1, 0), (kept, f) -> CASE
            WHEN size(kept) = 0 THEN array(f)
            WHEN 2 * (least(kept[size(kept) - 1].b, f.b) - greatest(kept[size(kept) - 1].a, f.a)) <= least(kept[size(kept) - 1].b - kept[size(kept) - 1].a, f.b - f.a)
                THEN concat(kept, array(f))
            WHEN struct(f.matched, f.dice) > struct(kept[size(kept) - 1].matched, kept[size(kept) - 1].dice) THEN concat(slice(kept, 1, size(kept) - 1), array(f))
            ELSE kept END)""")
    search = bound("doc", f"""struct(_pairs AS pairs, size(_words) AS n,
        filter(transform(_pairs, (p, i) -> struct(p AS pair, i AS i)), r -> r.pair {rare_pair}) AS rare,
        transform(filter(transform(_tokens, (t, i) -> struct(t AS t, i AS i)), k -> startswith(k.t, '\\n')), (k, before) -> struct(k.i - before AS at, length(k.t) > 1 AS blank)) AS breaks)""",
                   bound("live", f"""{bound('shared', f'array_distinct(filter(doc.pairs, p -> p {any_pair}))',
                                            f"filter(array({', '.join(known)}), n -> size(array_intersect(n.pairs, shared)) >= n.least)")}""", apart))
    content = F.coalesce(F.col("row")[text], F.lit(""))
    # What stands between the words is put back into the passages.
    passages = bound("gaps", "split(_content, _word, -1)", """transform(_found, f -> struct(f.licence AS licence, f.dice AS dice,
        array_join(zip_with(slice(_words, f.a + 1, f.b - f.a), slice(gaps, f.a + 2, f.b - f.a - 1), (word, gap) -> concat(word, coalesce(gap, ''))), '') AS passage))""")
    return (boxed(documents)
            .withColumn("_tokens", F.regexp_extract_all(content, F.lit(TOKEN), F.lit(0)))
            .withColumn("_words", F.expr("filter(_tokens, t -> NOT startswith(t, '\\n'))"))
            .withColumn("_pairs", F.expr(word_pairs("_words")))
            .withColumn("_found", F.expr(f"CASE WHEN exists(_pairs, p -> p {rare_pair}) THEN {search} END"))
            .withColumn("_content", content).withColumn("_word", F.lit(WORD))
            # A version that the closest notice doesn't have ends up behind the passage.
            .withColumn("_found", F.transform("_found", lambda f: f.withField(
                "licence", as_stated(f["licence"], F.slice("_words", f["a"] + 1, f["b"] - f["a"] + 1)))))
            .select("row", F.expr(f"CASE WHEN size(_found) > 0 THEN {passages} ELSE array() END").alias("findings")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document cites, with the similarity of its closest notice."""
    return licence_findings(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"),
        F.array_join(F.array_sort(F.array_distinct(F.col("findings.licence"))), ",").alias("licences"),
        F.size("findings").cast("long").alias("n_notices"), F.array_max("findings.dice").alias("best_dice"))
