"""Finding licence notices in documents, paragraph by paragraph, and naming the licence family.

A logistic regression over pairs of neighbouring words is trained on known notices against ordinary paragraphs of the corpus.
Only word pairs that occur in a notice carry weight, so the model is a small table, and applying it is a join and a sum. A
paragraph counts as unknown unless a family is likelier than almost any ordinary paragraph makes it. The text of the notice
then has to confirm the prediction. Training and scanning use DataFrame operations only.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.decontamination import shingles
from dugout.llm.quality_rules import bind
from dugout.sources.sinks import cut_lineage

#: Short notices of common licence families, as their publishers word them.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "lgpl-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "lgpl-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "bsd-3-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nd-4.0": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "agpl-3.0": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "epl-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "all-rights-reserved": ["All rights reserved."],
}
#: Families whose notices must name this version to be confirmed, since other versions are worded alike.
VERSIONS = {
    "apache-2.0": "2", "gpl-3.0": "3", "gpl-2.0": "2", "lgpl-3.0": "3", "lgpl-2.1": "2.1", "mpl-2.0": "2",
    "cc-by-4.0": "4", "cc-by-nc-4.0": "4", "cc-by-sa-4.0": "4",
    "cc-by-nd-4.0": "4", "cc-by-nc-sa-4.0": "4", "agpl-3.0": "3", "epl-2.0": "2",
}
#: A wrapped notice has no more lines than words.
NOTICE_LINES = max(len(notice.split()) for texts in NOTICES.values() for notice in texts)
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]
HASH_STEPS = 1 << 30
#: Words that notices use in any wording. A paragraph with one of them is no example of ordinary text.
NOTICE_WORDS = r"(?i)licen[cs]|copyright|rights reserved|creative commons|\bcc.by\b|public domain|redistribut|hereby granted|waived"
#: The share of ordinary paragraphs that may reach the least probability of a licence.
FALSE_SHARE = 0.001


def word_pairs(text: str) -> Column:
    """Hashes of the different pairs of neighbouring words, which are runs of letters and digits in lower case."""
    words = F.expr(rf"regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}]+', 0)")

    def pairs(w: Column) -> Column:
        made = F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)))
        return F.when(F.size(w) > 1, F.array_distinct(made)).otherwise(F.array().cast("array<bigint>"))

    return bind(words, pairs)


def paragraphs(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line of text, numbered from 0, and whether it resembles a notice."""
    lines = F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n", -1)
    return documents.select(F.col(doc_id).alias("doc_id"), F.posexplode(lines).alias("paragraph", "line")).withColumn(
        "resembles", F.col("line").rlike(NOTICE_WORDS)
    )


def versions(text: str) -> Column:
    """The version numbers in a text, without ``.0`` at their end."""
    numbers = F.expr(rf"regexp_extract_all({text}, '[0-9]+(?:\\.[0-9]+)*', 0)")
    return F.transform(numbers, lambda n: F.regexp_replace(n, r"(\.0)+$", ""))


def around(lines: Column, at: Column) -> Column:
    """The ``line`` at a place, and the lines ``joined`` around it up to a blank line, which begin with line ``first``.

    No more lines are joined on either side than a notice can have.
    """

    def joined(x: Column) -> Column:
        def blank(i: Column) -> Column:
            return ~F.get(x["lines"], i).rlike(r"\S")

        before = F.sequence(F.greatest(x["at"] - NOTICE_LINES, F.lit(0)), x["at"])
        after = F.sequence(x["at"], F.least(x["at"] + NOTICE_LINES, F.size(x["lines"]) - 1))
        first = F.coalesce(F.array_max(F.filter(before, blank)) + 1, F.element_at(before, 1))
        last = F.coalesce(F.array_min(F.filter(after, blank)) - 1, F.element_at(after, -1))
        return F.struct(
            F.get(x["lines"], x["at"]).alias("line"),
            F.array_join(F.slice(x["lines"], first + 1, F.greatest(last - first + 1, F.lit(0))), " ").alias("joined"),
            first.alias("first"),
        )

    return bind(F.struct(lines.alias("lines"), at.alias("at")), joined)


def notices(spark: SparkSession) -> DataFrame:
    """The known notices with the number of their family."""
    rows = [(FAMILIES.index(family), notice) for family, texts in NOTICES.items() for notice in texts]
    return spark.createDataFrame(rows, "family int, line string")


def examples(documents: DataFrame, sample_documents: int, doc_id: str, text: str) -> DataFrame:
    """Paragraphs to learn from: ``family`` and ``pairs``.

    A notice may be cut or continue, so each is also shown without its first and last words. The unknown class is the
    paragraphs of about ``sample_documents`` documents, chosen by the hash of their id, except those that resemble a notice.
    """
    known, words = notices(documents.sparkSession), F.split("line", " ")
    cuts = [F.slice(words, a, F.greatest(F.size(words) - b, F.lit(2))) for a, b in ((1, 0), (1, 1), (2, 1), (2, 2))]
    shown = known.select("family", F.explode(F.array(*[F.array_join(c, " ") for c in cuts])).alias("line"))
    share = min(1.0, sample_documents / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64(doc_id), F.lit(HASH_STEPS)) < int(share * HASH_STEPS))
    ordinary = paragraphs(chosen, doc_id, text).where("not resembles")
    rows = shown.unionByName(ordinary.select(F.lit(0).alias("family"), "line"))
    return rows.select("family", word_pairs("line").alias("pairs"))


def train(
    documents: DataFrame, sample_documents: int = 2000, doc_id: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, list[float]]:
    """Fit the classifier on notices and a bounded sample of ordinary paragraphs.

    Returns the table of word pairs with their weights for each family, and the weights of a paragraph without any.
    """
    spark = documents.sparkSession
    found = notices(spark).select(F.explode(word_pairs("line")).alias("pair")).distinct().orderBy("pair").collect()
    pairs = [row["pair"] for row in found]
    inside = F.array_intersect("pairs", F.array(*map(F.lit, pairs)))
    counted = examples(documents, sample_documents, doc_id, text).groupBy(
        "family", F.array_sort(inside).alias("pairs")
    ).agg(F.count("*").alias("rows"))
    features = array_to_vector(F.array(*[F.array_contains("pairs", pair).cast("double") for pair in pairs]))
    rows = cut_lineage(counted, "licence-examples").withColumn("features", features)
    weight = F.when(F.col("family") == 0, F.col("rows").cast("double")).otherwise(F.lit(20.0))
    fitting = rows.select("features", F.col("family").cast("double").alias("label"), weight.alias("weight"))
    learner = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, weightCol="weight", standardization=False)
    model = learner.fit(fitting)
    matrix, start = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    table = [(pair, [float(x) for x in matrix[:, n]]) for n, pair in enumerate(pairs)]
    weights = spark.createDataFrame(table, "pair long, weights array<double>")
    return weights, [float(x) for x in start]


def least_probability(likely: DataFrame, ordinary: int) -> float:
    """The least probability of a licence that counts: one half, or what one in 1,000 ordinary paragraphs exceeds, if more.

    ``likely`` has the paragraphs with at least one half, and ``ordinary`` is the number of all that resemble no notice.
    """
    steps = likely.where("not resembles").groupBy(F.ceil(F.col("licensed") * 1000).alias("step")).count().collect()
    limit, above = 0.5, 0
    for step, count in sorted(steps, reverse=True):
        above += count
        if above > FALSE_SHARE * ordinary:
            return max(limit, step / 1000)
    return limit


def find_notices(
    documents: DataFrame, min_similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Licence notices in documents: ``doc_id``, ``paragraph`` (from 0), ``family``, ``probability``, ``similarity``, ``confirmed``.

    A paragraph is a line of text and ``paragraph`` its number. ``similarity`` is the largest share of a notice of the family, in runs
    of five words, that the line contains together with its neighbours up to a blank line. So a notice wrapped over several lines is
    confirmed as well, and has one row, for its first line. A notice
    is confirmed at ``min_similarity`` if the paragraph names its version, and then settles the family. Unconfirmed ones are listed too: they are often free wordings. Paragraphs without a word
    pair of any notice are unknown and have no row, nor do NULL and empty texts. Rows that repeat an id share their rows.
    """
    documents = documents.select(doc_id, text)
    weights, start = train(documents, doc_id=doc_id, text=text)
    lines = paragraphs(documents, doc_id, text)
    hits = lines.select("doc_id", "paragraph", "resembles", F.explode(word_pairs("line")).alias("pair")).join(F.broadcast(weights), "pair")
    sums = [F.sum(F.col("weights")[k]).alias(f"s{k}") for k in range(len(FAMILIES))]
    scored = hits.dropDuplicates(["doc_id", "paragraph", "pair"]).groupBy("doc_id", "paragraph").agg(
        F.first("resembles").alias("resembles"), *sums
    )
    odds = F.array(*[F.exp(F.col(f"s{k}") + F.lit(start[k])) for k in range(len(FAMILIES))])
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    best = F.array_max(F.slice("odds", 2, len(FAMILIES) - 1))
    named = scored.withColumn("odds", odds).select(
        "doc_id",
        "paragraph",
        "resembles",
        (F.array_position("odds", best) - 1).cast("int").alias("family"),
        (1 - F.col("odds")[0] / total).alias("licensed"),
        (best / total).alias("probability"),
    )
    likely = cut_lineage(named.where("licensed >= 0.5"), "licence-paragraphs")
    limit = least_probability(likely, lines.where("not resembles").count())
    named = likely.where(F.col("resembles") | (F.col("licensed") >= limit))

    wanted = named.withColumnsRenamed({"doc_id": "_id", "paragraph": "_at"})
    again = documents.join(wanted, documents[doc_id].eqNullSafe(F.col("_id")))
    again = again.select(
        F.col("_id").alias("doc_id"), F.col("_at").alias("paragraph"), "family", "probability",
        around(F.split(F.col(text).cast("string"), "\n", -1), F.col("_at")).alias("p"),
    ).select("*", "p.*")
    names = F.array(*map(F.lit, FAMILIES))
    needed = F.array(*[F.lit(VERSIONS.get(family)).cast("string") for family in FAMILIES])
    texts = notices(documents.sparkSession).select(
        F.col("family").alias("known"), shingles("line").alias("notice"), needed[F.col("family")].alias("version")
    )
    share = F.size(F.array_intersect("found", "notice")) / F.size("notice")
    whole = again.withColumns({"found": shingles("joined"), "versions": versions("joined"), "own": shingles("line")})
    compared = whole.crossJoin(F.broadcast(texts))  # a few dozen notices
    confirmed = (share >= min_similarity) & (F.col("version").isNull() | F.array_contains("versions", F.col("version")))
    match = F.struct(
        confirmed.alias("confirmed"), (F.col("known") == F.col("family")).alias("named"), share.alias("similarity"), "known"
    )
    alone = F.max(F.size(F.array_intersect("own", "notice")) / F.size("notice")) >= min_similarity
    lines = compared.groupBy("doc_id", "paragraph", "first", "family", "probability").agg(F.max(match).alias("m"), alone.alias("alone"))
    # The lines of one wrapped notice give one row; a line that holds a whole notice has its own.
    wrapped = F.col("m.confirmed") & ~F.col("alone")
    found = lines.select(
        "doc_id", "paragraph", F.when(wrapped, F.col("first")).otherwise(F.col("paragraph")).alias("start"),
        names[F.when(F.col("m.confirmed"), F.col("m.known")).otherwise(F.col("family"))].alias("family"),
        "probability", "m.similarity", "m.confirmed", wrapped.alias("wrapped"),
    )
    return found.groupBy("doc_id", "start", "family", "wrapped").agg(
        F.min("paragraph").alias("paragraph"), F.max("probability").alias("probability"), F.max("similarity").alias("similarity"),
        F.max("confirmed").alias("confirmed"),
    ).select("doc_id", "paragraph", "family", "probability", "similarity", "confirmed")
