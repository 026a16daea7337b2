"""Licence notices in texts, found by MinHash and verified by exact containment.

Notices are short, so a text is compared in overlapping windows as long as the
notice.  A window and a notice whose MinHash signatures agree in a band are a
candidate pair.  It counts if the window holds at least four fifths of the
notice's five-word shingles and all its numbers, which tell versions apart.
Where notices of several licences overlap, the one with most shingles counts.

A window that holds so many shingles of a notice also holds one of a few long
words of it, chosen to make that certain.  Only windows around such words are
hashed, so ordinary prose costs a word search and nothing is lost.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences that come in families: (identifier, name, version as written) and (identifier, name).
GNU = [("GPL-2.0", "General", "2"), ("GPL-2.0", "General", "2.0"), ("GPL-3.0", "General", "3"), ("GPL-3.0", "General", "3.0"),
       ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("LGPL-3.0", "Lesser General", "3.0"),
       ("AGPL-3.0", "Affero General", "3"), ("AGPL-3.0", "Affero General", "3.0")]
CC = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
_TERMS, _FOUNDATION = "under the terms of the GNU", "as published by the Free Software Foundation"
#: Common notices by SPDX identifier.
NOTICES = [
    *(("MIT", f"{verb} under the MIT License.") for verb in ("Released", "Licensed", "Distributed", "Available")),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    # a notice without a version allows any
    ("GPL-1.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("ISC", "Released under the ISC License."),
    ("0BSD", "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    *((f"EPL-{v}", f"under the terms of the Eclipse Public License {word} {v}") for v in ("1.0", "2.0") for word in ("", "v", "version")),
    *((f"EPL-{v}", f"under the terms of the Eclipse Public License v{v}") for v in ("1.0", "2.0")),
    *((f"{key}-only", f"This work is licensed under the GNU {name} Public License, version {v}.") for key, name, v in GNU),
    *((f"{key}-only", f"{_TERMS} {name} Public License {_FOUNDATION}, version {v}") for key, name, v in GNU),
    *((f"{key}-only", f"{_TERMS} {name} Public License version {v} {_FOUNDATION}") for key, name, v in GNU),
    *((f"{key}-only", f"under the terms of version {v} of the GNU {name} Public License") for key, name, v in GNU),
    *((f"{key}-or-later", f"{_TERMS} {name} Public License {_FOUNDATION}, either version {v}") for key, name, v in GNU),
    *((f"CC-{key}-{v}", f"This work is licensed under a Creative Commons {name} {v} {scope} License.")
      for key, name in CC for v, scope in (("4.0", "International"), ("3.0", "Unported"))),
    *((f"CC-{key}-{v}", f"Licensed under CC {key} {v}.") for key, _ in CC for v in ("4.0", "3.0")),
]
#: The 2-clause text opens like the 3-clause text; only its ending, at most so many words later, tells them apart.
BSD_WORDS = 100
SHINGLE = 5
#: One hash to a band.  At the least similarity that can verify, 2/3, sixteen bands all miss once in forty million pairs.
BANDS = 16
CONTAINMENT = 0.8


def notice_words(text: str) -> list[str]:
    """The words of a notice: runs of letters, digits and inner dots, in lower case."""
    return re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)[^\W_]+(?:[.-][^\W_]+)*"), F.lit(0))


def _shingles(words: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE + 1),
                                        lambda at: F.xxhash64(F.array_join(F.slice(words, at, SHINGLE), " "))))


def _numbers(words: Column) -> Column:
    return F.filter(words, lambda w: w.rlike("[0-9]"))


def _bands(shingles: Column) -> Column:
    """One value to a band: its number and the least of the shingles' hashes under that band's hash function."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda band: F.xxhash64(band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(band, s)))))


def telling_words(text: str) -> set[str]:
    """Long words of a notice, so many that no window can hold enough of its shingles without one of them."""
    words = notice_words(text)
    total = len(words) - SHINGLE + 1
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        chosen.add(word)
        without = sum(not chosen & set(words[i:i + SHINGLE]) for i in range(total))
        if without < CONTAINMENT * total:
            break
    return chosen


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """(license, length, shingles, numbers, bands) of each notice, with words as in the texts."""
    rows = spark.createDataFrame(notices, "license string, notice string").withColumn("words", _words(F.col("notice")))
    return rows.select("license", F.size("words").alias("length"), _shingles(F.col("words")).alias("notice_shingles"),
                       _numbers(F.col("words")).alias("notice_numbers")).withColumn("bands", _bands(F.col("notice_shingles")))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, notices_found) for each document and licence with a verified notice.

    ``notices`` are (licence, text) pairs of five words or more; shorter ones are
    an error.  ``notices_found`` is the number of separate places.  Null and
    empty texts hold none.  Rows with equal ids count as one document; other
    columns are ignored.
    """
    notices = NOTICES if notices is None else notices
    if short := [text for _, text in notices if len(notice_words(text)) < SHINGLE]:
        raise ValueError(f"notices need {SHINGLE} words: {short}")
    table = notice_table(docs.sparkSession, notices)
    lengths: dict[str, set[int]] = {}
    for _, text in notices:
        for word in telling_words(text):
            lengths.setdefault(word, set()).add(len(notice_words(text)))
    telling = sorted(lengths)
    low = F.lower("text")
    suspects = docs.where(reduce(Column.__or__, (F.contains(low, F.lit(word)) for word in telling))).select("doc_id", _words(F.col("text")).alias("words"))
    # Places of telling words, then every window that holds the place and is as long as a notice with that word.
    places = suspects.select("doc_id", "words", F.posexplode("words").alias("place", "word")).where(F.col("word").isin(telling))
    reach = max(map(max, lengths.values()))
    sizes = F.create_map(*(c for word in telling for c in (F.lit(word), F.array(*map(F.lit, sorted(lengths[word]))))))
    near = places.select("doc_id", "place", "word", F.greatest(F.col("place") - reach + 1, F.lit(0)).alias("first"),
                         F.slice("words", F.greatest(F.col("place") - reach + 2, F.lit(1)), 2 * reach - 1).alias("words"))
    starts = near.select("*", F.explode(sizes[F.col("word")]).alias("length")).select(
        "doc_id", "first", "words", "length", F.explode(F.sequence(F.greatest(F.col("place") - F.col("length") + 1, F.lit(0)), F.col("place"))).alias("start"))
    windows = (starts.select("doc_id", "start", "length", F.slice("words", F.col("start") - F.col("first") + 1, F.col("length")).alias("words"))
               .where(F.size("words") >= SHINGLE).select("doc_id", "start", "length", _shingles(F.col("words")).alias("shingles"), _numbers(F.col("words")).alias("numbers")))
    banded = windows.select("*", F.explode(_bands(F.col("shingles"))).alias("band"))
    known = table.select("license", "length", "notice_shingles", "notice_numbers", F.explode("bands").alias("band"))
    verified = (banded.join(known, ["length", "band"]).withColumn("held", F.size(F.array_intersect("shingles", "notice_shingles")))
                .where((F.col("held") >= CONTAINMENT * F.size("notice_shingles")) & (F.size(F.array_except("notice_numbers", "numbers")) == 0)))
    # Windows of one licence that overlap are one place, which lies where most shingles are held.
    hits = verified.groupBy("doc_id", "license", "start").agg(F.max("length").alias("length"), F.max(F.struct("held", "length")).alias("best"))
    merged = hits.groupBy("doc_id", "license").agg(F.array_sort(F.collect_list(F.struct("start", "length", "best"))).alias("hits"))

    def add(done: Column, hit: Column) -> Column:
        place = F.struct(hit["best"]["held"].alias("held"), hit["start"].alias("start"), (hit["start"] + hit["best"]["length"]).alias("stop"))
        fresh = hit["start"] >= done["stop"]
        return F.struct(F.greatest(done["stop"], hit["start"] + hit["length"]).alias("stop"),
                        F.when(fresh, F.concat(done["places"], F.array(done["last"]))).otherwise(done["places"]).alias("places"),
                        F.when(fresh | (place["held"] > done["last"]["held"]), place).otherwise(done["last"]).alias("last"))

    place = "struct<held:int,start:int,stop:int>"
    none = F.struct(F.lit(-1).alias("stop"), F.array().cast(f"array<{place}>").alias("places"), F.lit(None).cast(place).alias("last"))
    found = F.aggregate("hits", none, add, lambda done: F.filter(F.concat(done["places"], F.array(done["last"])), lambda p: p.isNotNull()))
    each = merged.select("doc_id", F.transform(found, lambda p: F.struct("license", p["held"].alias("held"), p["start"].alias("start"), p["stop"].alias("stop"))).alias("places"))

    def gives_way(p: Column, q: Column) -> Column:
        """Whether place p is better explained by q."""
        overlap = (q["license"] != p["license"]) & (q["start"] < p["stop"]) & (p["start"] < q["stop"]) & (q["held"] > p["held"])
        ending = (p["license"] == "BSD-3-Clause") & (q["license"] == "BSD-2-Clause") & (F.least(p["held"], q["held"]) > SHINGLE)
        return overlap | ending & (q["start"] > p["start"]) & (q["start"] <= p["start"] + BSD_WORDS)

    together = each.groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))
    kept = together.select("doc_id", F.explode(F.filter("places", lambda p: ~F.exists("places", lambda q: gives_way(p, q)))).alias("place"))
    return kept.groupBy("doc_id", F.col("place.license").alias("license")).agg(F.count("*").cast("int").alias("notices_found"))
