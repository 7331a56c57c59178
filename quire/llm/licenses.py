"""Finding licence notices in documents, with Spark SQL functions alone.

Texts are compared with templates in overlapping windows. For each template length there is a window length
that holds a notice wherever it starts, and at least a third of such a window's three-word shingles are then
the template's. With 40 MinHash bands of one value each, such a window meets its template with a
probability above 0.9999999. Containment of the template's shingles in the window then decides exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import save

SHINGLE = 3
BANDS = 40

# A notice has to differ from those of other licences in more than a tenth of its three-word runs.
# Notices by which documents and source files name their licence, and the openings of longer licence texts.
TEMPLATES = (
    ("MIT", "under the MIT License"),
    ("MIT", "The MIT License"),
    ("MIT", "MIT License Copyright"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
)
# Source files also name the licence by its identifier in a line of fixed form.
IDENTIFIERS = ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC",
               "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "Unlicense")
TEMPLATES += tuple((name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS)


def _shingles(text: Column) -> Column:
    """Hashes of all runs of three words, of letters and digits in lower case."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    hashes = F.element_at(F.transform(F.array(words), lambda w: F.transform(w, lambda x, i: F.xxhash64(
        x, *(F.get(w, i + k) for k in range(1, SHINGLE))))), 1)
    return F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE - 1), F.lit(0)))


def _minima(shingles: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, band))).alias("least")))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: tuple = TEMPLATES,
                  contained: float = 0.9) -> DataFrame:
    """One row per document and licence found: doc_id, license, notice, first_word and containment.

    The best-matching notice of a licence is given, at the first window in which it fits best, in words
    from 0. Templates of fewer than three words are ignored. A NULL text is empty; rows with equal ids
    count as one document.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(templates), "license string, notice string").withColumn(
        "wanted", F.array_distinct(_shingles(F.col("notice")))).filter(F.size("wanted") > 0)
    known = spark.createDataFrame(known.collect(), known.schema)  # as many rows as templates were passed
    sizes = sorted({len(r["wanted"]) for r in known.collect()})
    wanted = F.array(*(F.lit(x) for x in sorted({x for r in known.collect() for x in r["wanted"]})))

    # A text without any shingle of a template holds no notice.
    marked = save(docs.select(F.col(doc_id).alias("doc_id"), _shingles(F.col(text)).alias("shingles")).filter(
        F.arrays_overlap("shingles", wanted)), "texts-with-notices")
    windows = marked.withColumn("size", F.explode(F.array(*map(F.lit, sizes)))).withColumn(
        # A window starts every half template, and is half as long again, so one holds the whole notice.
        "at", F.explode(F.expr("sequence(0, greatest(size(shingles) - 1, 0), greatest(size div 2, 1))")))
    windows = windows.select("doc_id", "size", "at", F.slice("shingles", F.col("at") + 1, (F.col("size") * 3 / 2 + 1).cast("int")).alias(
        "window")).filter(F.arrays_overlap("window", wanted))
    banded = windows.withColumn("key", F.explode(_minima(F.col("window"))))
    targets = known.select("license", "notice", "wanted", F.size("wanted").alias("size"), F.explode(_minima(F.col("wanted"))).alias("key"))
    # A window may meet a template in many bands; each meeting is checked where it is found, and the largest
    # share per document is the same with repeats, so windows are never shuffled.
    share = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    return (
        banded.join(F.broadcast(targets), ["size", "key"])  # 40 rows for each template passed
        .withColumn("containment", share).filter(F.col("containment") >= contained)
        .withColumn("first_word", F.col("at") + F.array_position(F.transform("window", lambda x: F.array_contains("wanted", x)), True) - 1)
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("first_word")).alias("place"), "notice")).alias("best"))
        .select("doc_id", "license", "best.notice", (-F.col("best.place")).cast("long").alias("first_word"), "best.containment")
    )
