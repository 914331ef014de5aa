"""Find the licence of every file in a source tree.

Lines that speak of licensing, and whole licence files, are notices.  A notice
is matched to template texts by the cosine of their TF-IDF vectors.  A file
without a notice of its own inherits from the licence file in the nearest
directory above it.  Everything runs on built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

MATCH = 0.5
# Short forms of well-known licence notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "This program is free software under the terms of the GNU General Public License version 3."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0-only": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
                     "Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}
NOTICE = "(?i)licen[cs]|SPDX|permission is hereby granted|redistribution and use"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)(\.[a-z]+)?$"


def terms(text: Column) -> Column:
    """Lower-case words, with version numbers kept whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def vectors(texts: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """``(key, term, w)``: unit-length TF-IDF vectors of the column ``text``."""
    counts = texts.select(key, F.explode(terms(F.col("text"))).alias("term")).groupBy(key, "term").agg(
        F.count("*").alias("tf"))
    raw = counts.join(weights, "term").select(key, "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias("w"))


def match_notices(notices: DataFrame, files: DataFrame, threshold: float = MATCH) -> DataFrame:
    """``(notice, licence, score)`` for each notice whose text is close enough to a template.

    ``notices`` has ``text`` and its hash, ``notice``.  Repeats only lengthen a
    vector, which is scaled to unit length anyway, so no text is shuffled.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(i, text) for i, texts in TEMPLATES.items() for text in texts], "licence string, text string")
    known = known.withColumn("template", F.monotonically_increasing_id())
    vocabulary = notices.select("text").union(known.select("text")).select(
        F.explode(terms(F.col("text"))).alias("term")).distinct()
    total = files.count()
    # Counted before the join, so that terms combine ahead of the shuffle.
    uses = files.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).groupBy("term").agg(
        F.count("*").alias("n"))
    weights = stored(vocabulary.join(uses, "term", "left").select(
        "term", F.log((total + 2) / (F.coalesce("n", F.lit(0)) + 1)).alias("idf")), "weights")
    ours = vectors(known, "template", weights).withColumnRenamed("w", "v")
    close = (vectors(notices, "notice", weights).join(ours, "term").groupBy("notice", "template")
             .agg(F.round(F.sum(F.col("w") * F.col("v")), 9).alias("score")).where(F.col("score") >= threshold))
    return (close.join(known.select("template", "licence"), "template").groupBy("notice")
            .agg(F.max(F.struct("score", "licence")).alias("best")).select("notice", "best.licence", "best.score"))


def scan_licences(files: DataFrame, id_col: str = "doc_id", threshold: float = MATCH) -> DataFrame:
    """``(id, path, licence, basis, score, licence_path)`` for every row of ``files``.

    ``files`` has a unique id, ``path`` with ``/`` between directories, and
    ``text``.  ``basis`` is ``own`` for a licence named in the file itself,
    ``inherited`` for one from a licence file above it, and null where none is
    found.  Of several notices in a file, and several licence files in a
    directory, the closest match counts; equal matches go to the later licence
    name and path.  A null text has no notice, and a null path inherits nothing.
    """
    parts = F.split("path", "/")
    placed = files.select(F.col(id_col).alias("id"), "path", "text", F.col("path").rlike(LICENCE_FILE).alias("is_file"),
                          F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("folder"))
    lines = placed.where(F.col("text").rlike(NOTICE)).select("id", F.explode(F.split("text", "\n")).alias("text"))
    whole = placed.where("is_file and text is not null").select("id", "text")
    notices = stored(lines.where(F.col("text").rlike(NOTICE)).union(whole)
                     .select("id", "text", F.xxhash64("text").alias("notice")), "notices")
    matched = match_notices(notices.select("notice", "text"), placed.select("text"), threshold)
    own = stored(notices.select("id", "notice").join(matched, "notice").groupBy("id").agg(F.max(F.struct("score", "licence")).alias("own")), "own")
    granted = (placed.where("is_file").select("id", "path", "folder").join(own, "id").groupBy("folder")
               .agg(F.max(F.struct("own.score", "own.licence", "path")).alias("grant")))
    # Inheritance is settled once for each directory, not for each file.
    folders = placed.select("folder").where("folder is not null").distinct()
    levels = F.split("folder", "/")
    above = folders.select("folder", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size(levels)), lambda n: F.array_join(F.slice(levels, 1, n), "/"))).alias("depth", "up"))
    nearest = (above.join(granted.withColumnRenamed("folder", "up"), "up").groupBy("folder")
               .agg(F.max(F.struct("depth", "grant")).alias("near")).select("folder", "near.grant"))
    found = placed.select("id", "path", "folder").join(own, "id", "left").join(nearest, "folder", "left")
    return found.select(
        F.col("id").alias(id_col), "path", F.coalesce("own.licence", "grant.licence").alias("licence"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("grant").isNotNull(), "inherited").alias("basis"),
        F.coalesce("own.score", "grant.score").alias("score"),
        F.when(F.col("own").isNull(), F.col("grant.path")).alias("licence_path"))
