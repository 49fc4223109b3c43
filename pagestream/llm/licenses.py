"""License notices in documents, found by MinHash bands over windows of words.

For each length of notice, texts are cut into overlapping windows so that any
run of that length lies in one.  A window and a notice that share most of their
five-word shingles agree in at least one of sixteen MinHash bands with a
probability above 0.99; notices retrieved this way are then checked by the exact
share of their shingles in the window.  Where notices of several licenses match
one passage, such as two versions, the one with most shingles there counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.llm.tables import read_table


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    name = f"GNU {kind}General Public License"
    return (
        f"This work is licensed under the {name}, version {version}.",
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
        f"you can redistribute it and/or modify it under the terms of the {name} version {version} as published by the Free Software Foundation",
    )


# Notices by which texts state their license; those without a version are for texts that name none.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "GPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",),
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "3"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "reserved": ("All rights reserved.",),
}
for _code, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES[f"CC-{_code}-4.0"] = (
        f"Licensed under CC {_code} 4.0.",
        f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
    )
_TAGS = "BSD-2-Clause BSD-3-Clause CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0".split()
for _tag in [*(name for name in NOTICES if name not in ("GPL", "BSD", "reserved")), *_TAGS]:
    NOTICES[_tag] = tuple(dict.fromkeys((*NOTICES.get(_tag, ()), f"SPDX-License-Identifier: {_tag}")))

# Short statements name a license in these ways.
SHORT_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "GPL-2.0": ("GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU GPL v3", "GPLv3"),
    "LGPL-3.0": ("GNU LGPL v3", "LGPLv3"),
    "AGPL-3.0": ("GNU AGPL v3", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL 2.0"),
}
_STATED = ("licensed under the", "released under the", "distributed under the", "under the terms of the", "license:")
for _tag, _names in SHORT_NAMES.items():
    _forms = [f"{_stated} {_name}" for _stated in _STATED for _name in _names] + [f"License: {_name.removesuffix(' License')}" for _name in _names]
    NOTICES[_tag] = tuple(dict.fromkeys((*NOTICES[_tag], *_forms)))

SHINGLE_WORDS = 5
LEAST_SHARE = 0.75
BANDS = 16
#: Words of this length in notices; a text without any of them has no notice.
TELLING_LETTERS = 7


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column) -> Column:
    """The distinct runs of five words."""
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
    made = F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " "))
    return F.array_distinct(F.when(F.size(words) >= SHINGLE_WORDS, made).otherwise(F.array(F.array_join(words, " "))))


def _bands(shingles: Column) -> Column:
    """The lowest hash of the shingles under each of the bands' hash functions."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)),
        lambda band: F.struct(band.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))).alias("low")),
    )


def notice_table(spark: SparkSession, notices: dict[str, tuple[str, ...]]) -> DataFrame:
    """``license``, ``notice``, ``words`` and ``shingles`` of each notice."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    table = spark.createDataFrame(rows, "license string, notice string").withColumn("words", _words(F.col("notice")))
    return table.withColumn("shingles", _shingles(F.col("words")))


def find_licenses(documents: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """``doc_id``, ``license`` and ``share``, the best share of a notice's shingles, for each license found.

    Null, empty and other texts without a notice have no row, and rows that
    share an id count as one document.
    """
    spark = documents.sparkSession
    known = notice_table(spark, notices)
    noted = [row[0] for row in known.select("words").collect()]
    lengths = sorted({len(words) for words in noted})
    telling = sorted({word for words in noted for word in words if len(word) >= TELLING_LETTERS})
    texts = documents.where(F.lower("text").rlike("|".join(telling))).select("doc_id", _words(F.col("text")).alias("words"))
    # a window is a quarter longer than the notice, and starts that much after the last one; notices below a shingle need their own length
    more = {n: n // 4 if n >= SHINGLE_WORDS else 0 for n in lengths}
    sizes = F.explode(F.array(*(F.struct(F.lit(n + more[n]).alias("length"), F.lit(more[n] + 1).alias("step")) for n in lengths)))
    starts = F.explode(F.expr("sequence(1, greatest(size(words) - length + step, 1), step)"))
    marks = F.array(*(F.lit(w) for w in telling))
    windows = (
        texts.select("doc_id", "words", sizes.alias("size"))
        .select("doc_id", "words", "size.*")
        .select("doc_id", "length", "words", starts.alias("start"))
        .select("doc_id", "length", "start", F.expr("slice(words, start, length)").alias("words"))
        .where(F.arrays_overlap("words", marks))
        .select("doc_id", "length", "start", _shingles(F.col("words")).alias("found"))
    )
    size = F.size("words")
    longer = F.when(size >= SHINGLE_WORDS, F.floor(size / 4)).otherwise(0)
    wanted = known.select(
        "license", "notice", "shingles", (size + longer).cast("int").alias("length"), F.explode(_bands(F.col("shingles"))).alias("key")
    )
    hits = (
        windows.withColumn("key", F.explode(_bands(F.col("found"))))
        .join(F.broadcast(wanted), ["length", "key"])  # a few rows per notice
        .withColumn("shared", F.array_intersect("found", "shingles"))
        .withColumn("share", F.size("shared") / F.size("shingles"))
        .where(F.col("share") >= LEAST_SHARE)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("license", "share", "start", (F.col("start") + F.col("length")).alias("end"), "shared")).alias("hits"))
    )

    def outdone(hit: Column) -> Column:
        def better(other: Column) -> Column:
            more = F.size(other.shared) - F.size(hit.shared)
            same_place = (other.start < hit.end) & (hit.start < other.end) & F.arrays_overlap(other.shared, hit.shared)
            return (other.license != hit.license) & ((more > 0) | ((more == 0) & (other.share > hit.share))) & same_place

        return F.exists("hits", better)

    return (
        hits.select("doc_id", F.explode(F.filter("hits", lambda hit: ~outdone(hit))).alias("hit"))
        .groupBy("doc_id", F.col("hit.license").alias("license"))
        .agg(F.max("hit.share").alias("share"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that documents state, for filtering by terms of use."""
    return find_licenses(read_table(spark, data_dir, "documents"))
