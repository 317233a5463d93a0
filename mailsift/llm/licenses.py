"""Licence detection for files by their notices, and by their folders.

Each line of a file, each run of a few paragraphs, and each licence file as a
whole are compared with licence templates by the cosine of sparse TF-IDF vectors:
notices and titles may wrap over lines, and licence texts go over paragraphs. A file without a notice of
its own gets the licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import saved

#: Least cosine of a notice and the template it is taken for.
MIN_COSINE = 0.6
LICENSE_FILES = r"(?i)^(licen[sc]e|copying|notice|unlicense)([-._].*)?$"

#: Paragraphs that are compared as one text, at most: the BSD licences have up to five.
PARAGRAPHS = 5

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}
as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."""

#: (licence, text): one-line notices, then headers, titles and openings of the licence texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", _GNU_HEADER.format("program", "Affero General Public License", "3")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at"""),
    ("BSD-2-Clause", _BSD_OPENING + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_OPENING + _BSD_NAMES + _BSD_DISCLAIMER),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", _GNU_HEADER.format("program", "General Public License", "2")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", _GNU_HEADER.format("program", "General Public License", "3")),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", _GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _terms(text: Column) -> Column:
    """Lower-case words; a version number such as 2.0 is one word."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"), 0)


def _units(files: DataFrame, telling: Column) -> DataFrame:
    """(path, unit, terms) for each line, each run of up to ``PARAGRAPHS`` paragraphs, and
    the whole text of a licence file, if it has a term of ``telling``.

    Lines without words, such as an empty comment line, part paragraphs.
    """
    name = F.element_at(F.split("path", "/"), -1)
    none = F.array().cast("array<string>")

    def runs(paragraph: Column, k: Column) -> Column:
        several = F.transform(F.sequence(F.lit(1), F.lit(PARAGRAPHS)), lambda n: F.array_join(F.slice("paragraphs", k + 1, n), "\n"))
        return F.when(F.arrays_overlap(_terms(paragraph), telling), several).otherwise(none)

    parted = (files.where(F.arrays_overlap(_terms(F.col("text")), telling))
              .withColumn("paragraphs", F.split("text", r"\n[^\p{L}\p{N}]*\n")))
    units = F.concat(F.split("text", "\\r?\\n"), F.flatten(F.transform("paragraphs", runs)),
                     F.when(name.rlike(LICENSE_FILES), F.array("text")).otherwise(none))
    return (parted.select("path", F.explode(F.array_distinct(units)).alias("unit"))
            .withColumn("terms", _terms(F.col("unit"))).where(F.arrays_overlap("terms", telling)))


def match_notices(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, license, cosine): the best template of each file that has a notice.

    Terms weigh by their inverse document frequency over the files. Only texts
    that share a telling term with a template are compared: leaving out the
    most common terms of a template as long as they alone can't reach
    ``min_cosine`` loses no match.
    """
    tf = saved(templates.select(F.xxhash64("license", "text").alias("template"), "license", F.explode(_terms(F.col("text"))).alias("term"))
               .groupBy("template", "license", "term").agg(F.count(F.lit(1)).alias("tf")), "license-terms")
    vocabulary = [r["term"] for r in tf.select("term").distinct().collect()]  # as long as the templates are
    # All words are counted, not just those of templates: ordinary words around a notice must weigh little.
    words = saved(files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
                  .groupBy("term").agg(F.count(F.lit(1)).alias("df")), "word-files")
    total = files.count()
    idf = {r["term"]: math.log((1 + total) / (1 + r["df"])) + 1 for r in words.where(F.col("term").isin(vocabulary)).collect()}
    rare = math.log(1 + total) + 1

    vectors: dict[int, dict[str, float]] = {}
    names: dict[int, str] = {}
    for r in tf.collect():
        names[r["template"]] = r["license"]
        vectors.setdefault(r["template"], {})[r["term"]] = r["tf"] * idf.get(r["term"], rare)
    telling, rows = set(), []
    for template, vector in vectors.items():
        norm = math.sqrt(sum(w * w for w in vector.values()))
        rows += [(template, names[template], term, w / norm) for term, w in vector.items()]
        light = 0.0
        for term, w in sorted(vector.items(), key=lambda x: (idf.get(x[0], rare), x)):
            light += (w / norm) ** 2
            if light >= min_cosine ** 2:
                telling.add(term)
    spark = files.sparkSession
    weights = F.broadcast(spark.createDataFrame(rows, "template long, license string, term string, weight double"))

    candidates = _units(files, F.array(*map(F.lit, sorted(telling))).cast("array<string>"))
    counted = (candidates.select("path", F.xxhash64("unit").alias("unit"), F.explode("terms").alias("term"))
               .groupBy("path", "unit", "term").agg(F.count(F.lit(1)).alias("tf")))
    weight = F.log(F.lit(1.0 + total) / (1 + F.col("df"))) + 1
    weighed = saved(counted.join(words, "term").select("path", "unit", "term", (F.col("tf") * weight).alias("w")), "notice-terms")
    norms = weighed.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dots = (weighed.join(weights, "term").groupBy("path", "unit", "template", "license")
            .agg(F.sum(F.col("w") * F.col("weight")).alias("dot")))
    return (dots.join(norms, ["path", "unit"]).withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 9))
            .where(F.col("cosine") >= min_cosine)
            .groupBy("path").agg(F.max(F.struct("cosine", "license")).alias("best"))
            .select("path", "best.license", "best.cosine"))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row for each path of ``files`` (path, text): path, ``license``, ``cosine``
    and ``found_in``, the file that the licence was read from.

    The own notice of a file counts first, then the licence file of the nearest
    folder above. Of several notices the most similar one counts, of equal ones
    the last licence in alphabetical order. Files without either have NULLs.
    Rows with one path are one file; rows without a path are left out.
    """
    if templates is None:
        templates = files.sparkSession.createDataFrame(TEMPLATES, "license string, text string")
    files = files.select("path", F.coalesce("text", F.lit("")).alias("text")).where(F.col("path").isNotNull())
    notices = saved(match_notices(files, templates, min_cosine), "license-notices")
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    folders = (notices.where(F.element_at(parts, -1).rlike(LICENSE_FILES)).withColumn("folder", folder)
               .groupBy("folder").agg(F.max(F.struct("cosine", "license", "path")).alias("given")))
    paths = files.select("path").distinct().join(notices, "path", "left")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    # Paths meet their folders' licences by joins; a folder with very many files is split like any large key.
    inherited = (paths.where(F.col("license").isNull()).select("path", F.explode(above).alias("folder"))
                 .join(saved(folders, "folder-licenses"), "folder")
                 .groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "given")).alias("nearest"))
                 .select("path", "nearest.given"))
    return paths.join(inherited, "path", "left").select(
        "path", F.coalesce("license", "given.license").alias("license"), F.coalesce("cosine", "given.cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("found_in"))
