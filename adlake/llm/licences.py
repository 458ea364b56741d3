"""Licence scan: notices and licence files matched to templates, and directories that pass a licence down."""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, functions as F

from adlake.llm.storage import written
from adlake.session import run_dir

COSINE = 0.7
LICENCE_FILES = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
_BETWEEN_WORDS = r"(?:[\s,;:()\[\]\"'*#/|-]|\.(?=\s|$))+"

# Blank lines, also those of a comment.
_BETWEEN_PARAGRAPHS = r"\n[\s#*/;-]*\n"
_TAG = "SPDX-License-Identifier:"
_NAME = r"(?:\([^()\n]+\)|[\w.+-]*[\w+])"
_TAGGED = rf"{_TAG}[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)"

# Short notices by which files commonly declare a licence; the name is its SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
     " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *(
        (name, f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
         f" as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for name, what, kind, version in (
            ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
            ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
        )
    ),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
     " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
     " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software"
     " is furnished to do so, subject to the following conditions:"),
]


def full_texts() -> list[tuple[str, str]]:
    """The licences whose whole text is known, by SPDX identifier."""
    texts = resources("adlake.llm").joinpath("licence_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts if f.name.endswith(".txt"))


def _terms(text: Column) -> Column:
    """The distinct lower-case words of a text."""
    return F.filter(F.array_distinct(F.split(F.lower(text), _BETWEEN_WORDS)), lambda w: w != "")


def _squared(count: Column, files: int) -> Column:
    """The squared weight of a word that so many of the files have."""
    return F.pow(F.log(F.lit(files + 1.0) / (count + 1)) + 1, 2)


def _needed(templates: list[dict[str, float]], threshold: float) -> list[str]:
    """Words of which a text must have one to match: the others of a template weigh too little."""
    out = set()
    for squared in templates:
        left = sum(squared.values())
        least = threshold**2 * left * (1 - 1e-6)
        for word in sorted(squared, key=lambda w: (-squared[w], w)):
            if left < least:
                break
            out.add(word)
            left -= squared[word]
    return sorted(out)


def scan_licences(files: DataFrame, templates: DataFrame | None = None, threshold: float = COSINE) -> DataFrame:
    """The licence of every file: (row, licence, cosine, inherited_from).

    `files` has path and text; `row` holds the input row, whatever its columns are called. Each line and
    paragraph of a text, and also the whole text of a licence file, is compared with the templates (licence,
    text) by the cosine of their words, weighted by inverse document frequency over all files. Without
    `templates` these are the usual notices and, for licence files, the full licence texts. An SPDX tag counts
    as a full match of the licence it names. The best match of at least `threshold` is the file's own licence
    (of equal ones the first by name). A file without one inherits
    that of the licence file in the nearest directory above it, and then `inherited_from` names the directory
    ("" for the top). Files without either, and null or empty texts, have a null licence; a null path
    inherits nothing. Templates must be few, as licences are.
    """
    spark = files.sparkSession
    work = run_dir(spark, "licences")
    full = full_texts() if templates is None else []
    templates = templates if templates is not None else spark.createDataFrame(NOTICES, "licence string, text string")
    templates = templates.select("licence", "text", F.lit(False).alias("full"))
    templates = templates.union(spark.createDataFrame([(*x, True) for x in full], templates.schema))
    known = [(r.licence, r.full, r.terms) for r in templates.select("licence", "full", _terms(F.col("text")).alias("terms")).collect() if r.terms]

    own = files.select(F.struct(*(files[c] for c in files.columns)).alias("row"), files["path"], files["text"])
    frequencies = written(own.select(F.explode(_terms(F.col("text"))).alias("word")).groupBy("word").count(), work, "frequencies")
    total = files.count()
    vocabulary = spark.createDataFrame([(w,) for w in sorted({w for *_, terms in known for w in terms})], "word string")
    weighed = vocabulary.join(frequencies, "word", "left").select("word", _squared(F.coalesce("count", F.lit(0)), total).alias("squared"))
    squared = {r.word: r.squared for r in weighed.collect()}  # at most the words of the templates
    known = [(licence, only_whole, {w: squared[w] for w in terms}) for licence, only_whole, terms in known]
    short = [own_terms for _, only_whole, own_terms in known if not only_whole]
    needed = F.lit(_needed(short, threshold)).cast("array<string>")
    short_words = sorted({w for own_terms in short for w in own_terms})
    words = F.lit(short_words).cast("array<string>")
    weights = F.map_from_arrays(words, F.lit([squared[w] for w in short_words]).cast("array<double>"))

    # Lines are only looked at in paragraphs with a needed word. The words that a line or paragraph shares with all
    # notices bound its cosine with each, as every other word weighs 1 at least.
    digest = F.xxhash64("text").alias("digest")
    paragraphs = own.select("path", digest, F.explode(F.split("text", _BETWEEN_PARAGRAPHS)).alias("paragraph"))
    paragraphs = paragraphs.filter(F.arrays_overlap(_terms(F.col("paragraph")), needed))
    units = paragraphs.select("path", "digest", F.explode(F.array_distinct(F.concat(F.array("paragraph"), F.split("paragraph", "\n")))).alias("unit"))
    units = units.select("path", "digest", F.array_sort(_terms(F.col("unit"))).alias("terms")).filter(F.arrays_overlap("terms", needed))
    shared = F.array_intersect("terms", words)
    common = F.aggregate(shared, F.lit(0.0), lambda s, w: s + F.element_at(weights, w))
    likely = units.filter(common >= (threshold**2 - 1e-6) * (common + F.size("terms") - F.size(shared)))
    whole = own.filter(F.col("path").rlike(LICENCE_FILES)).select("path", digest, F.array_sort(_terms(F.col("text"))).alias("terms"))
    likely = likely.withColumn("whole", F.lit(False)).union(whole.filter("size(terms) > 0").withColumn("whole", F.lit(True)))
    likely = written(likely.select("path", "digest", F.xxhash64("terms", "whole").alias("unit"), "terms", "whole"), work, "likely")

    distinct = likely.select("unit", "terms", "whole").dropDuplicates(["unit"])
    lengths = (
        distinct.select("unit", F.explode("terms").alias("word"))
        .join(frequencies, "word")
        .groupBy("unit")
        .agg(F.sum(_squared(F.col("count"), total)).alias("length"))
    )
    terms = spark.createDataFrame(
        [(k, name, only_whole, w, x, sum(own_terms.values())) for k, (name, only_whole, own_terms) in enumerate(known) for w, x in own_terms.items()],
        "template int, licence string, full boolean, word string, squared double, template_length double",
    )
    cosine = F.round(F.col("common") / F.sqrt(F.col("length") * F.col("template_length")), 9)
    matches = (
        distinct.select("unit", "whole", F.explode("terms").alias("word"))
        .join(F.broadcast(terms), "word")
        .filter("whole or not full")
        .groupBy("unit", "template", "licence", "template_length")
        .agg(F.sum("squared").alias("common"))
        .join(lengths, "unit")
        .select("unit", "licence", cosine.alias("cosine"))
        .filter(F.col("cosine") >= threshold)
    )
    best = F.min(F.struct((-F.col("cosine")).alias("minus"), "licence")).alias("best")
    matches = matches.groupBy("unit").agg(best).select("unit", "best.licence", (-F.col("best.minus")).alias("cosine"))
    tagged = own.filter(F.contains("text", F.lit(_TAG))).select("path", digest, F.regexp_extract("text", _TAGGED, 1).alias("licence"), F.lit(1.0).alias("cosine"))
    matches = likely.select("path", "digest", "unit").join(matches, "unit").drop("unit").union(tagged.filter("licence != ''"))
    found = written(matches.groupBy("path", "digest").agg(best).select("path", "digest", "best.licence", (-F.col("best.minus")).alias("cosine")), work, "found")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    given = found.filter(F.col("path").rlike(LICENCE_FILES)).groupBy(folder.alias("above")).agg(F.min("licence").alias("passed"))
    folders = files.filter("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "passed")).alias("from"))
    )
    joined = (
        own.select("row", folder.alias("folder"), F.col("path").alias("p"), F.xxhash64("text").alias("d"))
        .join(found, F.col("p").eqNullSafe(F.col("path")) & (F.col("d") == F.col("digest")), "left")
        .join(nearest, "folder", "left")
    )
    return joined.select(
        "row",
        F.coalesce("licence", "from.passed").alias("licence"),
        "cosine",
        F.when(F.col("licence").isNull(), F.col("from.above")).alias("inherited_from"),
    )
