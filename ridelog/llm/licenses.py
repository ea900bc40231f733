"""License scan: finds license notices anywhere in whole texts, with DataFrame functions only.

Texts and templates become sequences of hashed five-word shingles.  For each
template length, windows of twice that length advance by one length, so a
notice always lies whole in some window.  Windows and templates are compared by
MinHash bands, and a window that shares a band with a template is checked for
the exact share of the template's shingles it contains.

A window can only share a band with a template when it holds the shingle that
is the template's minimum there, so windows are laid around those shingles and
nowhere else.  This leaves out no match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# A window that contains 0.75 of a template has a Jaccard similarity of at
# least 1/3 to it: 1 - (2/3) ** 32 is above 0.99999.
BANDS = 32
CONTAINED = 0.75

# What tells a license from its relatives, in the wordings of notices, standard
# headers and the license texts themselves.  Passages are short, because whole
# texts of related licenses are alike in more than three quarters.
NOTICES = {
    "AGPL": ("terms of the GNU Affero General Public License as",),
    "AGPL-3.0": ("GNU Affero General Public License version 3", "GNU Affero General Public License v3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        "released under the Apache License 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "Artistic": ("The intent of this document is to state the conditions under which a Package may be copied",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "Released under the BSD License",
    ),
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International Public License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-SA-3.0": ("Licensed under CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC0-1.0": ("Legal Code CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3",),
    "GPL": ("terms of the GNU General Public License as published",),
    "GPL-2.0": ("GNU General Public License version 2", "GNU General Public License v2"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License version 3",
        "GNU General Public License v3",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License",
    ),
    "LGPL": (
        "terms of the GNU Lesser General Public License as",
        "terms of the GNU Library General Public License as",
    ),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "GNU Lesser General Public License v3"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "Distributed under the MIT License"),
    "MIT-permission": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
}


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in order; case and punctuation do not matter."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once for each row.

    Filters are not moved below a generator, so they read the array instead of
    computing it anew for each of its elements.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_shingles(rows: DataFrame, text: str) -> DataFrame:
    """Adds ``shingles``, the hashes of every five consecutive words of ``text``; none for shorter texts."""
    hashed = _once(rows, "words", word_hashes(F.col(text)))
    each = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, SHINGLE_WORDS))))
    count = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    return _once(hashed, "shingles", F.slice(each, F.lit(1), count)).drop("words")


def band_minima(shingles: Column) -> Column:
    """The MinHash of a set of shingles in each band: the smallest after a fixed reordering of all hashes."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)),
        lambda band: F.array_min(F.transform(shingles, lambda x: x.bitwiseXOR(F.xxhash64(band)))),
    )


def notice_templates(spark: SparkSession, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The templates as a table of (license, notice), with a row for each wording."""
    rows = [(name, notice) for name, wordings in sorted((notices or NOTICES).items()) for notice in wordings]
    return spark.createDataFrame(rows, "license string, notice string")


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """The license notices in the whole ``text`` of each document.

    ``templates`` has ``license`` and ``notice``; notices need five words or
    more, and their number is meant to be small (it is sent to every task).
    Returns one row for each document and license found: ``doc_id``,
    ``license``, ``contained`` (the largest share of the notice's shingles in
    one window, 0.75 or more) and ``first_word`` (where the first such window
    begins).  Null, empty and short texts have no match; rows that share a
    ``doc_id`` count as one document.
    """
    known = with_shingles(templates, "notice").where(F.size("shingles") > 0).select(
        "license", F.array_distinct("shingles").alias("notice"), F.size("shingles").alias("length"),
        band_minima(F.col("shingles")).alias("minima"),
    )
    bands = known.select("license", "notice", "length", F.posexplode("minima").alias("band", "minimum"))
    anchors = sorted(
        r["anchor"]
        for r in bands.select(F.col("minimum").bitwiseXOR(F.xxhash64(F.col("band") + 1)).alias("anchor")).distinct().collect()
    )
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())
    if not anchors:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("contained"), F.lit(0).alias("first_word")).where("false")

    texts = with_shingles(docs.select("doc_id", "text"), "text").drop("text")
    spots = F.filter(F.transform("shingles", lambda x, i: F.when(x.isin(anchors), i)), lambda i: i.isNotNull())
    found = _once(texts, "spots", spots).where(F.size("spots") > 0)

    def windows(length: int) -> Column:
        number = F.transform("spots", lambda i: F.floor(i / length).cast("int"))
        both = F.array_distinct(F.concat(number, F.transform(number, lambda k: F.greatest(k - 1, F.lit(0)))))
        return F.transform(
            both,
            lambda k: F.struct(
                F.lit(length).alias("length"), (k * length).alias("first_word"),
                F.slice("shingles", k * length + 1, 2 * length).alias("shingles"),
            ),
        )

    laid = found.select("doc_id", F.explode(reduce(F.concat, map(windows, lengths))).alias("w")).select("doc_id", "w.*")
    banded = laid.withColumn("minima", band_minima(F.col("shingles"))).select(
        "doc_id", "length", "first_word", "shingles", F.posexplode("minima").alias("band", "minimum")
    )
    contained = F.size(F.array_intersect("notice", "shingles")) / F.size("notice")
    return (
        banded.join(F.broadcast(bands), ["length", "band", "minimum"])
        .withColumn("contained", contained)
        .where(F.col("contained") >= CONTAINED)
        .groupBy("doc_id", "license")
        .agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))
    )
