"""Licences of files by TF-IDF similarity to known notices, inherited down the folders."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import staged

GNU_HEADER = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms "
              "of the GNU {2}General Public License as published by the Free Software Foundation{3} "
              "either version {4} of the License, or (at your option) any later version.")
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ")
BSD_END = "THIS SOFTWARE IS PROVIDED"
# Usual notices and opening passages, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-3-Clause", BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names "
                     "of its contributors may be used to endorse or promote products derived from "
                     "this software without specific prior written permission. " + BSD_END),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_END),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", GNU_HEADER.format("program", ";", "", ";", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", ":", "", ",", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-2.1", GNU_HEADER.format("program", ";", "Lesser ", ";", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", ":", "Lesser ", ",", "3")),
    ("LGPL-3.0", GNU_HEADER.format("program", ":", "Lesser ", ",", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", ":", "Affero ", ",", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# Every identifier also stands in tags and in short remarks.
REMARKS = ("SPDX-License-Identifier: {0}", "{0} licensed", "{0} License")
NOTICES += [(name, remark.format(name + end)) for name in sorted({x for x, _ in NOTICES})
            for end in (("", "-only", "-or-later") if "GPL" in name else ("",))
            for remark in REMARKS]
NAMES = "mit|apache|bsd|l?gpl|agpl|gnu|mozilla|mpl|creative commons|cc[ -]by|cc0|isc"
CUE = ("(?i)licen[sc]e|permission is hereby|redistribution and use|public domain|free software"
       "|creative commons|released under|permission to use, copy")
# Where a passage inside a longer line starts: at a licence word, or before it at a name or verb.
START = (f"{CUE.removeprefix('(?i)')}|spdx-|(?:distribut|availab|provid|publish)[a-z]* under"
         f"|\\b(?:{NAMES})(?:[ -][a-z0-9.]+){{0,3}}?[ -]licen[sc]e")
# The conditions of a BSD licence are one notice, over all their paragraphs.
CONDITIONS = "(?is)redistribution and use in source.*?this software is provided"
NAMED = f"(?i)\\b({NAMES})\\b|permission (is hereby|to use)|unencumbered"
LICENCE_FILE = "(?i)^(un)?licen[sc]e([.-].*)?$|^copying([.-].*)?$"
LEAST_SIMILARITY = 0.6


TERM = "[a-z0-9]+(?:[.][0-9]+)*"


def _lengths() -> list[int]:
    """Numbers of words such that every notice has one of them, or at most a fifth more."""
    found = [1]  # the words that start a passage may name a licence by themselves
    for n in sorted(len(re.findall(TERM, notice.lower())) for _, notice in NOTICES
                    if not notice.startswith("Redistribution")):
        if n > 1.2 * found[-1]:
            found.append(n)
    return found


LENGTHS = _lengths()


def _terms(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _passages_within(text: str) -> Column:
    """The words from every start of a notice on, in the lengths of notices, if they name one."""
    found = [F.regexp_extract_all(text, F.lit(
        f"(?i)(?=((?:{START})[a-z]*(?:[^a-z0-9]++[a-z0-9.]++){{0,{n - 1}}}))"), F.lit(1))
        for n in LENGTHS]
    return F.filter(F.array_distinct(F.flatten(F.array(*found))), lambda p: p.rlike(NAMED))


def _notice_terms() -> list[tuple[str, str, int, float, float]]:
    """Term, licence, number of the notice, rarity of the term, and its share of the notice."""
    counts = [Counter(re.findall(TERM, notice.lower())) for _, notice in NOTICES]
    holding = Counter(term for c in counts for term in c)
    rarity = {term: math.log((1 + len(NOTICES)) / (1 + n)) + 1 for term, n in holding.items()}
    rows = []
    for k, c in enumerate(counts):
        length = math.hypot(*(n * rarity[term] for term, n in c.items()))
        rows += [(term, NOTICES[k][0], k, rarity[term], n * rarity[term] / length)
                 for term, n in c.items()]
    return rows


def notice_licences(passages: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The known notice most similar to each distinct ``passage``.

    Terms are weighted by their count and by how few of the notices hold them,
    so that a file's licence doesn't depend on other files. Returns ``passage``,
    ``licence`` and ``similarity`` for cosines of at least ``least``; ties go to
    the first identifier.

    Passages are shuffled once, by checksum; the terms of the notices are few and
    go to them.
    """
    notices = F.broadcast(passages.sparkSession.createDataFrame(
        _notice_terms(), "term string, licence string, notice int, rarity double, share double"))
    most = math.log(1 + len(NOTICES)) + 1
    texts = passages.select(F.md5("passage").alias("id"), "passage").dropDuplicates(["id"])
    counts = texts.select("id", F.explode(_terms("passage")).alias("term")).groupBy(
        "id", "term").agg(F.count("*").alias("n"))
    weight = F.col("n") * F.coalesce("rarity", F.lit(most))
    lengths = (counts.join(notices.select("term", "rarity").distinct(), "term", "left")
               .groupBy("id").agg(F.sqrt(F.sum(weight ** 2)).alias("length")))
    products = (counts.join(notices, "term").groupBy("id", "licence", "notice")
                .agg(F.sum(weight * F.col("share")).alias("product")))
    similarity = F.round(F.col("product") / F.col("length"), 9)
    best = F.min(F.struct((-similarity).alias("order"), "licence")).alias("best")
    return (products.join(lengths, "id").where(similarity >= least).groupBy("id").agg(best)
            .join(texts, "id")
            .select("passage", "best.licence", (-F.col("best.order")).alias("similarity")))


def scan_licences(files: DataFrame) -> DataFrame:
    """Find the licence of every file, from its own text or its nearest folder.

    ``files`` needs ``path`` (parts separated by ``/``) and ``text``; other
    columns are ignored. Lines and paragraphs with a licence word, and the
    words that follow one anywhere in the text, are compared with the known
    notices; the most similar one names the file's licence. A file without one takes that of the licence file (LICENSE, COPYING) in the
    nearest folder above it; of several there, the first name with a licence
    counts. Returns per row ``path``, ``licence``, ``similarity`` and
    ``licensed_by``, the path of the file that states the licence; all null
    where there is none. Null and empty texts and null paths state nothing,
    and of rows with equal paths the most similar notice counts.
    """
    pieces = F.array_distinct(F.concat(
        F.split("text", "\n"), F.split("text", "\n\\s*\n"), _passages_within("text"),
        F.regexp_extract_all("text", F.lit(CONDITIONS), F.lit(0))))
    passages = staged(files.where(F.col("text").rlike(CUE) & F.col("path").isNotNull())
                      .select("path", F.explode(F.filter(pieces, lambda p: p.rlike(CUE)))
                              .alias("passage")), "passages")
    best = F.max_by(F.struct("licence", "similarity"), F.struct("similarity", "licence"))
    own = staged(passages.join(notice_licences(passages), "passage").groupBy("path")
                 .agg(best.alias("best")).select("path", "best.*"), "licences")

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    stated = (own.where(F.element_at(parts, -1).rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
              .agg(F.min(F.struct(F.col("path").alias("licensed_by"), "licence", "similarity"))
                   .alias("stated")))
    # Folders are resolved once each, not once per file.
    steps = F.split("folder", "/")
    above = (files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
             .select("folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
             .withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/")))
    nearest = (above.join(stated, "above").groupBy("folder")
               .agg(F.max_by("stated", "depth").alias("stated")))
    result = (files.select("path", folder.alias("folder")).join(own, "path", "left")
              .join(nearest, "folder", "left"))
    has_own = F.col("licence").isNotNull()
    return result.select(
        "path", F.coalesce("licence", "stated.licence").alias("licence"),
        F.when(has_own, F.col("similarity")).otherwise(F.col("stated.similarity"))
        .alias("similarity"),
        F.when(has_own, F.col("path")).otherwise(F.col("stated.licensed_by")).alias("licensed_by"))
