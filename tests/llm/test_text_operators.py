"""Near copies, languages, toxicity and licences of texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import LONG, WORDS, no_documents, odd_documents
from tiffin.llm import near_text
from tiffin.llm.language import identify_languages, train_languages
from tiffin.llm.licences import scan_licences
from tiffin.llm.near_text import (candidate_links, estimated_similarity, minima, near_duplicates,
                                  packed_low_bits, similar_components)
from tiffin.llm.text import text_shingles
from tiffin.llm.toxicity import maximal_segments, score_toxicity, train_toxicity


def shingle_sets(texts: list[str]) -> list[set]:
    found = []
    for text in texts:
        w = text.lower().split()
        found.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    return found


def test_shingles_count_like_plain_sets():
    texts = ["a b c d e f", "A B c d e f", "one two", "", "x " * 40, LONG, "é ü ß a b é ü ß a b"]
    found = list(text_shingles(pa.array(texts), 5))
    assert [len(x) for x in found] == [len(x) for x in shingle_sets(texts)]
    assert (found[0] == found[1]).all()


def test_signature_estimates_similarity():
    a = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 4000).astype(np.uint64))
    for shared in (0.0, 0.5, 1.0):
        cut = int(len(a) * (1 - shared) / 2)
        x, y = a[:len(a) - cut], a[cut:]
        one, two = (np.frombuffer(packed_low_bits(minima(s)), np.uint64) for s in (x, y))
        true = len(np.intersect1d(x, y)) / len(a)
        assert abs(estimated_similarity(one, two) - true) < 0.15


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(25):
        base = draw.choices(WORDS, k=draw.randint(30, 200))
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.randint(0, len(base) // 25)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = shingle_sets(texts)
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert len(set(group)) < len(texts)


def test_large_star_of_copies_is_one_group():
    draw = np.random.default_rng(2)
    base = np.unique(draw.integers(0, 1 << 63, 300).astype(np.uint64))
    sets = [base] + [np.unique(np.concatenate([base[k % 20 + 20:], draw.integers(
        0, 1 << 63, 20).astype(np.uint64)])) for k in range(60)]
    signatures = np.array([np.frombuffer(packed_low_bits(minima(s)), np.uint64) for s in sets])
    assert set(similar_components(sets, signatures, 75)) == {0}


@pytest.mark.parametrize("block", [4000, 7])
def test_all_pairs_of_a_shared_band_are_compared(spark, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK_SIGNATURES", block, raising=False)
    draw = np.random.default_rng(6)
    sets = [np.unique(draw.integers(0, 1 << 63, 300).astype(np.uint64)) for _ in range(30)]
    sets += [own[30:] for own in sets]  # text k + 30 is a near copy of text k
    rows = [(k, [1], bytearray(packed_low_bits(minima(own)))) for k, own in enumerate(sets)]
    texts = spark.createDataFrame(rows, "doc_id long, bands array<long>, signature binary")
    found = {(max(r), min(r)) for r in candidate_links(texts).collect()}
    assert found == {(k + 30, k) for k in range(30)}


def test_near_duplicates_of_odd_rows(spark):
    rows = sorted(near_duplicates(odd_documents(spark)).collect(), key=lambda r: r.doc_id or 0)
    assert len(rows) == 11
    assert {r.doc_id: r.component_id for r in rows} == {
        None: 1, 1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}
    assert [r.n_shingles for r in rows if r.doc_id in (3, 4, 5)] == [0, 0, 0]
    assert near_duplicates(no_documents(spark)).count() == 0


@pytest.fixture(scope="module")
def languages(spark):
    # Made up: two "languages" with different letters, and texts that mix them.
    one = "".join("bcdfa"), "".join("ghjke")
    draw = random.Random(3)

    def text(letters: str, n: int) -> str:
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))

    rows = [(k, text(one[k % 2], 40), "xy"[k % 2]) for k in range(60)]
    mixed = [(100, text(one[0], 60) + " " + text(one[1], 20), None)]
    return spark.createDataFrame(rows + mixed, "doc_id long, text string, lang string")


def test_languages_of_pure_and_mixed_texts(languages):
    model = train_languages(languages.where("doc_id < 40"))
    found = {r.doc_id: r for r in identify_languages(languages, model).collect()}
    assert all(found[k].lang_pred == "xy"[k % 2] for k in range(60))
    assert found[100].lang_pred == "x" and abs(found[100].score - 0.75) < 0.05


def test_languages_of_odd_rows(spark, languages):
    found = identify_languages(odd_documents(spark), train_languages(languages)).collect()
    assert len(found) == 11
    assert all((r.lang_pred == "und") == (r.doc_id in (3, 4, 5, 6)) for r in found)
    untrained = identify_languages(odd_documents(spark), train_languages(no_documents(spark)))
    assert {(r.lang_pred, r.score) for r in untrained.collect()} == {("und", 0.0)}


def test_segments_match_brute_force():
    draw = random.Random(7)
    for _ in range(200):
        places = sorted(draw.sample(range(40), draw.randint(1, 8)))
        scores = [draw.choice([1.0, 2.0, 3.5]) for _ in places]
        values = [-0.7] * 40
        for p, s in zip(places, scores, strict=True):
            values[p] = s

        def split(a: int, b: int, values=values) -> list[tuple[int, int]]:
            """Definition: the best run, then the same left and right of it."""
            best = max(((sum(values[i:j]), i - j, -i, i, j) for i in range(a, b)
                        for j in range(i + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            i, j = best[3:]
            return [*split(a, i), (i, j - 1), *split(j, b)]

        found = maximal_segments(places, scores, 0.7)
        assert [(a, b) for a, b, _ in found] == split(0, 40)


def test_toxicity_learns_marked_words(spark):
    # Made up: "grumble" and "snarl" mark the toxic texts.
    draw = random.Random(11)
    rows = []
    for k in range(400):
        w = draw.choices(WORDS, k=60)
        if k % 4 == 0:
            w[10:12] = ["grumble", "snarl"]
        rows.append((k, " ".join(w), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table, table.where("doc_id < 300"))
    found = score_toxicity(table.drop("toxic"), model).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found)
    assert all(r.passages[0].first_word == 10 for r in found if r.doc_id % 4 == 0)
    # One marked word is weak evidence, however often it is repeated on end.
    spam = table.limit(1).withColumn("text", F.lit(" ".join(WORDS * 3 + ["snarl"] * 60)))
    assert score_toxicity(spam, model).first().score < 0.5
    # Scattered over a long text, or repeated in a short one, marked words are evidence.
    scattered = " ".join(" ".join(WORDS[k:k + 130] + [("grumble", "snarl")[k % 2]])
                         for k in range(30))
    repeated = " ".join(WORDS[:100] + ["snarl"] * 60)
    for text in (scattered, repeated):
        assert score_toxicity(table.limit(1).withColumn("text", F.lit(text)),
                              model).first().score >= 0.5
    odd = score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == 11 and all(0 <= r.score < 0.5 for r in odd)
    nothing = train_toxicity(no_documents(spark), table)
    assert score_toxicity(odd_documents(spark), nothing).where("score >= 0.5").count() == 0


def test_licences_are_found_and_inherited(spark):
    # Made-up files.
    rows = [("a/LICENSE", "Released under the MIT License."),
            ("a/b/LICENSE.txt", "intro\n\nLicensed under the Apache License, Version 2.0."),
            ("a/b/c/x.py", "print(1)"), ("a/y.py", None), ("a/bb/z.py", ""),
            ("a/b/own.py", "text\nThis work is licensed under the GNU General Public License, "
                           "version 3.\ntext"), ("z/free.py", "no notice"), (None, "MIT License"),
            ("a/y.py", None)]
    files = spark.createDataFrame(rows, "path string, text string").withColumn(
        "licence", F.lit("clash"))
    found = {(r.path, r.licence, r.licensed_by) for r in scan_licences(files).collect()}
    assert found == {
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/LICENSE.txt", "Apache-2.0", "a/b/LICENSE.txt"),
        ("a/b/c/x.py", "Apache-2.0", "a/b/LICENSE.txt"), ("a/y.py", "MIT", "a/LICENSE"),
        ("a/bb/z.py", "MIT", "a/LICENSE"), ("a/b/own.py", "GPL-3.0", "a/b/own.py"),
        ("z/free.py", None, None), (None, None, None)}
    assert scan_licences(files.limit(0)).count() == 0


def test_standard_headers_get_their_own_licence(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify\nit under the terms of "
           "the GNU {}General Public License as published by\nthe Free Software Foundation; either "
           "version {} of the License, or\n(at your option) any later version.\n\nmore")
    bsd = ("Copyright (c) 2020, Someone\n\nRedistribution and use in source and binary forms, with or "
           "without\nmodification, are permitted provided that the following conditions are met:\n\n"
           "1. Redistributions of source code must retain the above copyright notice, this\n   list of "
           "conditions and the following disclaimer.\n\n2. Redistributions in binary form must "
           "reproduce the above copyright notice,\n   this list of conditions and the following "
           "disclaimer in the documentation\n   and/or other materials provided with the distribution."
           "\n\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
    third = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be "
             "used to endorse or promote products derived from\n   this software without specific "
             "prior written permission.\n\n")
    texts = {"GPL-2.0": gnu.format("program", ";", "", "2"),
             "GPL-3.0": gnu.format("program", ":", "", "3"),
             "LGPL-2.1": gnu.format("library", ";", "Lesser ", "2.1"),
             "LGPL-3.0": gnu.format("library", ":", "Lesser ", "3"),
             "AGPL-3.0": gnu.format("program", ":", "Affero ", "3"),
             "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(third),
             "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose "
                    "with or without fee is hereby granted, provided that the above\ncopyright notice "
                    "and this permission notice appear in all copies."}
    files = spark.createDataFrame(list(texts.items()), "path string, text string")
    assert {r.path: r.licence for r in scan_licences(files).collect()} == {k: k for k in texts}


def test_licence_inside_a_long_line_is_found(spark):
    # Made-up texts without line breaks.
    before, after = " ".join(WORDS[:60]), " ".join(WORDS[60:120])
    rows = [("prose", f"{before}. This work is licensed under the GNU General Public License, "
                      f"version 3. {after}"),
            ("code.js", "var a=1;" * 50 + "/*!Released under the MIT License.*/" + "b(a);" * 50),
            ("plain", f"{before} a driving license is released under the counter {after}")]
    files = spark.createDataFrame(rows, "path string, text string")
    assert {r.path: r.licence for r in scan_licences(files).collect()} == {
        "prose": "GPL-3.0", "code.js": "MIT", "plain": None}


@pytest.mark.parametrize("around", ["{}", "intro\n{}\nmore", "var a = 1; " * 30 + "{} and so on " + "b(a); " * 30])
def test_common_remarks_name_their_licence(spark, around):
    remarks = {"SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
               "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
               "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
               "This project is distributed under the MIT License.": "MIT",
               "It is available under the Apache License, Version 2.0.": "Apache-2.0",
               "This project is Apache-2.0 licensed.": "Apache-2.0",
               "He lost his driving license.": None}
    files = spark.createDataFrame([(k, around.format(k)) for k in remarks], "path string, text string")
    assert {r.path: r.licence for r in scan_licences(files).collect()} == remarks
