"""Licence of every file: by the notices in its text, else by the nearest directory above it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import staged, words

#: SPDX identifiers and the statements by which files declare them.
STATEMENTS = [
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Creative Commons licences: what their short names add to ``BY``, and their long ones to ``Attribution``.
CREATIVE_COMMONS = {
    "": "", "-NC": "-NonCommercial", "-NC-ND": "-NonCommercial-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike", "-ND": "-NoDerivatives", "-SA": "-ShareAlike"}
STATEMENTS += [(f"CC-BY{short}-4.0", text) for short, long in CREATIVE_COMMONS.items() for text in (
    f"Licensed under CC BY{short} 4.0.", f"This work is licensed under CC BY{short} 4.0.",
    f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License.")]
#: Clauses that turn a licence into another: the one they make, their text, and the one they are added to.
CLAUSES = [
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", "BSD-2-Clause"),
]
#: Words that a notice must share with a statement, however similar the rest: denials, conditions and versions.
TELLING = r"\b(not|never|neither|nor|affero|lesser|noncommercial|sharealike|noderiv|[1-9][0-9]?)\b"
#: Other ways to write them, in texts of lower-case words with a space between.
SPELLINGS = {
    r"\b(?:nc|non ?commercial)\b": "noncommercial", r"\b(?:sa|share ?alike)\b": "sharealike", r"\b(?:nd|no ?deriv(?:ative)?s?)\b": "noderiv",
    r"\bv(?=[0-9])": "", r"\b(?:isn|aren|cannot|can t)\b": "not"}
#: A passage without any of these is no licence statement.
MARKS = r"(?i)licen[cs]e|permission|redistribut|public domain"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
SENTENCE_ENDS = r"(?<=[a-z0-9][.;])\s+(?=[A-Z])|(?<=:)[^\S\n]*\n\s*"
#: What starts a line of a comment, and the spaces around it.
COMMENT_MARKS = r"(?m)^[^\S\n]*(?:(?:[#*/;%!]+|--+|<!--|(?:dnl|rem|REM)\b)[^\S\n]*)?"
SIMILARITY = 0.8


def _weighted(terms: DataFrame, rarity: DataFrame, key: str) -> DataFrame:
    """Unit-length TF-IDF weights, a row for each text and term."""
    weights = terms.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weights.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def _terms(texts: DataFrame, key: str, text: str) -> DataFrame:
    return texts.select(key, F.explode(F.split(notice(F.col(text)), " ")).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def notice(text: Column) -> Column:
    """The words of ``text`` with a space between, in the spelling that ``TELLING`` knows."""
    spelled = F.array_join(words(text), " ")
    for pattern, word in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, pattern, word)
    return spelled


def telling_words(text: Column) -> Column:
    """The words of ``text`` that tell similar licences apart, sorted, each once."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(notice(text), F.lit(TELLING), 1)))


def digest_of(text: str) -> Column:
    """What stands for a text beside each of its terms, as it can be long."""
    return F.sha2(F.col(text), 256)


def match_statements(passages: DataFrame, statements: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The licence, by ``digest``, of each distinct ``passage`` whose cosine to a statement with the same telling words reaches ``threshold``.

    Document frequencies count all distinct passages and statements. Ties go to the first identifier.
    """
    known = statements.select(F.col("statement").alias("text"), F.struct("license", "added_to").alias("license"), digest_of("statement").alias("known"))
    texts = passages.select(F.col("passage").alias("text")).union(known.select("text")).distinct().select("text", digest_of("text").alias("digest"))
    total = texts.agg(F.count(F.lit(1)).alias("total"))
    terms = staged(_terms(texts, "digest", "text"), "license-terms")
    rarity = terms.groupBy("term").agg(F.count(F.lit(1)).alias("texts")).join(F.broadcast(total)).select(
        "term", (1 + F.log((1 + F.col("total")) / (1 + F.col("texts")))).alias("idf"))
    weights = staged(_weighted(terms, rarity, "digest"), "license-weights")
    of_statements = weights.select(F.col("digest").alias("known"), "term", F.col("weight").alias("known_weight")).join(known.select("known").distinct(), "known")
    cosines = weights.join(of_statements, "term").groupBy("digest", "known").agg(F.sum(F.col("weight") * F.col("known_weight")).alias("score"))
    similar = cosines.where(F.col("score") >= threshold).join(known.select("known", "license", telling_words(F.col("text")).alias("telling")), "known")
    alike = similar.join(texts, "digest").where(telling_words(F.col("text")) == F.col("telling"))
    return alike.groupBy("digest").agg(F.min_by(F.struct("license", "score"), F.struct(-F.col("score"), "license")).alias("best")).select(
        "digest", "best.license.license", "best.license.added_to", "best.score")


def _license_of_file(matches: DataFrame) -> DataFrame:
    """``path`` and ``own``, the licence with the best score; clauses count beside the licence that they are added to, which they replace.

    Matches are reduced to one for each licence of a path first, so a path's list is no longer than the list of licences.
    """
    once = matches.groupBy("path", "license", "added_to").agg(F.max("score").alias("score"))
    listed = once.groupBy("path").agg(F.collect_list(F.struct((-F.col("score")).alias("order"), "license", "score", "added_to")).alias("found"))
    granted = F.transform(F.filter("found", lambda m: m["added_to"].isNull()), lambda m: m["license"])
    counted = F.filter("found", lambda m: m["added_to"].isNull() | F.array_contains(granted, m["added_to"]))
    replaced = F.array_compact(F.transform("counted", lambda m: m["added_to"]))
    best = F.array_min(F.filter("counted", lambda m: ~F.array_contains(replaced, m["license"])))
    return listed.withColumn("counted", counted).select("path", best.alias("own")).where("own IS NOT NULL").select("path", F.struct("own.license", "own.score").alias("own"))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _passages(text: Column) -> Column:
    """The sentences of every line, for notices between other lines, and those of every paragraph, for wrapped ones."""
    paragraphs = F.regexp_replace(text, COMMENT_MARKS, "")
    return F.array_distinct(F.concat(F.split(text, rf"\n+|{SENTENCE_ENDS}"), F.split(paragraphs, rf"\n\s*\n|{SENTENCE_ENDS}")))


def scan_licenses(files: DataFrame, statements: DataFrame | None = None, threshold: float = SIMILARITY) -> DataFrame:
    """License of every row of ``files``, which has ``path`` and ``text``; other columns are ignored.

    Every passage of the whole text counts, wherever it stands, on one line or wrapped, in comments
    too; of several matches the most similar wins. Files without one inherit from the licence file in the nearest
    directory at or above their own. ``statements`` has ``license, statement, added_to``; the last is null but for clauses
    that turn one licence into another. Returns ``path, license, score, basis, license_path``: the basis is ``notice``,
    ``inherited`` or ``none``. Null texts are empty, null paths inherit nothing, and rows that repeat
    a path each get the licence of that path.
    """
    spark = files.sparkSession
    statements = statements or spark.createDataFrame(
        [*((*known, None) for known in STATEMENTS), *CLAUSES], "license string, statement string, added_to string")
    passages = staged(files.where(F.col("text").rlike(MARKS)).select(
        "path", F.explode(_passages(F.col("text"))).alias("passage")).where(F.col("passage").rlike(MARKS)).select(
        "path", F.trim("passage").alias("passage")), "license-passages")
    matched = match_statements(passages.select("passage").distinct(), statements, threshold)
    own = staged(_license_of_file(passages.withColumn("digest", digest_of("passage")).join(matched, "digest")), "own-licenses")

    grants = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_folder(F.col("path")).alias("above")).agg(
        F.min_by(F.struct(F.col("path").alias("license_path"), "own.license", "own.score"), "path").alias("grant"))
    folders = files.where(F.col("path").isNotNull()).select(_folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("above")).distinct()
    nearest = above.join(grants, "above").groupBy("folder").agg(F.max_by("grant", F.length("above")).alias("grant"))

    return (files.select("path", _folder(F.col("path")).alias("folder"))
            .join(own, "path", "left").join(nearest, "folder", "left").select(
                "path", F.coalesce("own.license", "grant.license").alias("license"),
                F.coalesce("own.score", "grant.score").alias("score"),
                F.when(F.col("own").isNotNull(), "notice").when(F.col("grant").isNotNull(), "inherited").otherwise("none").alias("basis"),
                F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("grant.license_path")).alias("license_path")))
