"""Licences of files: TF-IDF similarity to templates, then inheritance along the directory tree.

Notices are the lines of a text that speak of licences or copyright. Each is compared with short
templates by the cosine of their TF-IDF vectors. A file whose text is hardly more than a notice is
a licence file: it covers its directory and everything below, unless a nearer one says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import col, saved

#: Usual notices of each licence, by its SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
SPEAKS_OF_IT = r"(?i)\b(licen[cs]e|licen[cs]ed|copyright|permission is hereby|public domain)\b"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+|[0-9]+(?:\.[0-9]+)*)"), F.lit(1))


def _weighted(units: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """(key, term, w): TF-IDF vectors of length one."""
    counts = units.select(key, F.explode(terms(F.col("notice"))).alias("term")).groupBy(key, "term").count()
    found = counts.join(weights, "term").select(key, "term", (F.col("count") * F.col("idf")).alias("w"))
    norms = found.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return found.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias("w"))


def directory(path: Column) -> Column:
    """Everything before the last slash; empty at the root."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def scan_licenses(files: DataFrame, path: Column, least: float = 0.75, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """(id, path, license, similarity, found_in) of every row.

    ``found_in`` is ``notice`` if the text itself names a licence (the most similar one, ties to the
    first identifier), ``directory`` if the nearest licence file above does, else NULL with no
    licence. Notices are weighed by all notices of the table. If a directory has several licence
    files, the first path counts. NULL and empty texts have no notice, a NULL path has no
    directory, repeated rows are each reported, and an empty table gives no rows.
    """
    spark = files.sparkSession
    lines = F.filter(F.split(F.coalesce(col(text_col), F.lit("")), "\n"), lambda x: x.rlike(SPEAKS_OF_IT))
    read = saved(files.select(col(id_col).alias("id"), path.alias("path"), lines.alias("lines"),
                              (F.length(F.array_join(lines, "\n")) >= 0.8 * F.length(F.trim(col(text_col)))).alias("is_file")))
    # Notices repeat from file to file, so each wording is compared once.
    notices = read.select(F.explode("lines").alias("notice")).groupBy("notice").agg(F.count(F.lit(1)).alias("times"))
    notices = saved(notices)
    known = spark.createDataFrame([(f"{name}#{i}", name, text) for name, texts in (templates or TEMPLATES).items()
                                   for i, text in enumerate(texts)], "template string, license string, notice string")
    held = notices.select("notice", "times", F.explode(F.array_distinct(terms(F.col("notice")))).alias("term"))
    held = held.select("term", "times").unionAll(known.select(F.explode(F.array_distinct(terms(F.col("notice")))).alias("term"), F.lit(1).alias("times")))
    total = (notices.agg(F.sum("times")).first()[0] or 0) + known.count()
    weights = held.groupBy("term").agg((F.log(F.lit(total + 1.0) / (F.sum("times") + 1)) + 1).alias("idf"))
    ours = _weighted(notices.select("notice", F.col("notice").alias("key")), weights, "key")
    theirs = _weighted(known, weights, "template").join(known.select("template", "license"), "template").withColumnRenamed("w", "v")
    cosine = ours.join(F.broadcast(theirs), "term").groupBy("key", "template", "license").agg(F.sum(F.col("w") * F.col("v")).alias("similarity"))
    best = cosine.where(F.col("similarity") >= least).groupBy(F.col("key").alias("notice")).agg(
        F.max(F.struct(F.round("similarity", 9).alias("similarity"), F.col("license"))).alias("best"))

    rows = read.withColumn("row", F.monotonically_increasing_id())
    named = (rows.select("row", F.explode("lines").alias("notice")).join(best, "notice")
             .groupBy("row").agg(F.max("best").alias("best")))
    rows = saved(rows.drop("lines").join(named, "row", "left").withColumn("directory", directory(F.col("path"))))
    covers = rows.where("is_file and best is not null and path is not null").groupBy("directory").agg(F.min_by("best", "path").alias("above"))
    # Each directory looks up its ancestors once, however many files it holds.
    parts = F.split("directory", "/")
    ancestors = (rows.where("path is not null").select("directory").distinct()
                 .select("directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
                 .withColumn("ancestor", F.when(F.col("depth") == 0, "").otherwise(F.array_join(F.slice(parts, F.lit(1), F.greatest("depth", F.lit(1))), "/"))))
    inherited = (ancestors.join(covers.withColumnRenamed("directory", "ancestor"), "ancestor")
                 .groupBy("directory").agg(F.max_by("above", "depth").alias("above")))
    found = F.coalesce("best", "above")
    return rows.join(inherited, "directory", "left").select(
        F.col("id").alias(id_col), "path", found["license"].alias("license"), found["similarity"].alias("similarity"),
        F.when(F.col("best").isNotNull(), "notice").when(F.col("above").isNotNull(), "directory").alias("found_in"))
