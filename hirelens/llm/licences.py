"""Licence scan: passages compared to licence templates by their common word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .expressions import let

#: Similarity from which a passage counts as a licence.
MIN_DICE = 0.8

#: Licence texts and notices to look for, by SPDX name. Copyright lines aren't part of them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
     NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
     EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
     ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
     OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version."""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def normal_words(text: Column) -> Column:
    """The words of a text in lower case; everything but ASCII letters and digits separates words."""
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def word_pairs(words: Column) -> Column:
    """Hashes of the distinct pairs of adjacent words, the edges of the text included."""
    return let(F.concat(F.array(F.lit("^")), words, F.array(F.lit("$"))), lambda w: F.array_distinct(
        F.transform(F.slice(w, 2, F.size(w) - 1), lambda word, i: F.xxhash64(F.get(w, i), word))))


def templates(spark: SparkSession) -> DataFrame:
    """The built-in templates as (template_id, licence, template)."""
    rows = F.array(*[F.struct(F.lit(i).alias("template_id"), F.lit(name).alias("licence"), F.lit(text).alias("template"))
                     for i, (name, text) in enumerate(TEMPLATES)])
    return spark.range(1).select(F.inline(rows))


def scan_licences(docs: DataFrame, known: DataFrame | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Find licence texts in every document of (doc_id, text).

    Each line is a passage, and so is the whole text where it has several lines. Returns a row per
    passage that is like a template: doc_id, line (from 1; 0 for the whole text), licence,
    template_id and dice, which is at least ``min_dice``. Of several such templates the nearest
    counts, then the one with the smaller id. The Dice coefficient is twice the number of distinct
    word pairs in common, divided by the number of all pairs on both sides.

    A passage can only reach the threshold with a template of like length, so pairs of words are
    made for passages of such lengths alone. Null and empty texts have no licence, repeated rows are
    all reported and other columns ignored. ``known`` holds (template_id, licence, template) and
    must be small enough to broadcast.
    """
    known = templates(docs.sparkSession) if known is None else known
    sized = known.select("template_id", "licence", normal_words(F.col("template")).alias("words")).where(F.size("words") > 0).select(
        "template_id", "licence", (F.size("words") + 1).alias("template_size"), F.explode(word_pairs(F.col("words"))).alias("pair"))
    # Sizes a and b allow a coefficient of at most 2 min(a, b) / (a + b).
    far = (2 - min_dice) / min_dice
    least, most = sized.agg(F.min("template_size") / far, F.max("template_size") * far).first()
    lines = F.split("text", "\n")
    passages = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.posexplode(
        F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array(F.lit(""), F.col("text")))).alias("line", "passage"))
    pairs = let(normal_words(F.col("passage")), lambda w: F.when(
        (F.size(w) + 1).between(F.lit(least), F.lit(most)), F.struct((F.size(w) + 1).alias("size"), word_pairs(w).alias("pairs"))))
    each = passages.select("row", "doc_id", "line", pairs.alias("found")).select(
        "row", "doc_id", "line", "found.size", F.explode("found.pairs").alias("pair"))
    common = each.join(F.broadcast(sized), "pair").where(
        F.col("size").between(F.col("template_size") / far, F.col("template_size") * far))
    scored = common.groupBy("row", "doc_id", "line", "size", "template_id", "licence", "template_size").agg(
        (2 * F.count("*") / (F.col("size") + F.col("template_size"))).alias("dice")).where(F.col("dice") >= min_dice)
    best = scored.groupBy("row", "doc_id", "line").agg(F.min(F.struct(-F.col("dice"), "template_id", "licence", "dice")).alias("best"))
    return best.select("doc_id", "line", "best.licence", "best.template_id", "best.dice")


def document_licences(spark: SparkSession, data: str) -> DataFrame:
    """Every licence text and notice in the documents."""
    return scan_licences(spark.read.parquet(f"{data}/documents.parquet"))
