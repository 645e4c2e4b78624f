"""Find license names and license notices in texts by voting for offsets.

Every run of a few words of a text that also stands in a template votes for an
offset: its place in the text less its place in the template. A template that
occurs word for word puts all its votes on one offset (a diagonal). Where words
were added or left out, the votes move to offsets close by, so neighbouring
diagonals are merged before a notice is judged by how much of it was found.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words in a run: the shortest phrase has two, while two words of a notice are often just common words.
PHRASE_RUN = 2
NOTICE_RUN = 4
# Diagonals this many words apart belong to one copy of a notice.
SHIFT_WORDS = 8
# A copy of a notice has at least this share of the notice's runs.
MIN_COVERAGE = 0.6

# Everything in ASCII but digits and lower-case letters.
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A text that stands for a license. A phrase counts only word for word, a notice also with small changes."""

    label: str
    text: str
    phrase: bool = False


# Names of licenses, and the notices that their texts ask to be put in files.
TEMPLATES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)


def _words(text: Column) -> Column:
    # The Kelvin sign is the one character beyond ASCII whose lower case is within.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u212b")))
    return F.array_remove(F.split(lower, _NO_WORD), "")


def _pairs(words: Column) -> Column:
    """The hash of each word and the next one."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _runs(pairs: Column) -> Column:
    """For each word the hashes of the two and of the four words that start with it."""
    return F.transform(pairs, lambda h, i: F.struct(h.alias("pair"), F.xxhash64(h, F.get(pairs, i + 2)).alias("four")))


def _template_runs(spark: SparkSession, templates: Sequence[Template], phrase: bool) -> DataFrame:
    """For each run of the phrases, or of the notices, where it stands in them. As small as the templates."""
    rows = [(k, t.label, t.phrase, t.text) for k, t in enumerate(templates) if t.phrase == phrase]
    listed = spark.createDataFrame(rows, "template int, label string, phrase boolean, text string")
    worded = listed.withColumn("words", _words(F.col("text"))).withColumn("pairs", _pairs(F.col("words")))
    n_runs = F.size("words") - (PHRASE_RUN if phrase else NOTICE_RUN) + 1
    runs = worded.select(
        F.struct("template", "label", "phrase", F.size("words").alias("n_template"), n_runs.alias("n_runs")).alias("of"),
        F.posexplode(_runs(F.col("pairs"))).alias("place", "run"),
    ).filter("place < of.n_runs")
    run = F.col("run.pair" if phrase else "run.four")
    return runs.groupBy(run.alias("run")).agg(F.collect_list(F.struct("of", "place")).alias("known"))


def license_spans(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Licenses named or stated in each text.

    Returns doc_id, n_words and ``licenses``: an array of start (a word's number,
    from 0), end (exclusive), label, phrase (whether a phrase was found, rather
    than a notice) and coverage (the share of the template that was found), in
    this order. Words are runs of digits, letters and anything beyond ASCII;
    upper and lower case are the same.

    A NULL text has no words. Every row of ``docs`` gives one row, also without an
    id or with an id that others have; no column but doc_id and text is read.
    """
    spark = docs.sparkSession
    phrases = _template_runs(spark, templates, phrase=True).toDF("phrase_run", "in_phrases")
    notices = _template_runs(spark, templates, phrase=False).toDF("notice_run", "in_notices")
    worded = docs.select("doc_id", F.xxhash64("text").alias("digest"), _words(F.col("text")).alias("words"))
    # Only what is selected before the runs become rows stays beside them: a copy of all words in each row would be costly.
    hashed = worded.select("doc_id", "digest", F.size("words").alias("n_words"), _pairs(F.col("words")).alias("pairs"))
    runs = hashed.select("doc_id", "digest", "n_words", _runs(F.col("pairs")).alias("runs"))
    placed = runs.select("doc_id", "digest", "n_words", F.posexplode_outer("runs").alias("pos", "run"))
    met = placed.join(F.broadcast(phrases), F.col("run.pair") == F.col("phrase_run"), "left").join(
        F.broadcast(notices), F.col("run.four") == F.col("notice_run"), "left"
    )
    # A text's first word stays in any case, so that no text gets lost.
    first = F.coalesce("pos", F.lit(0)) == 0
    stays = F.when(first, F.array(F.lit(None).cast(notices.schema["in_notices"].dataType.elementType)))
    votes = (
        met.filter(F.col("in_phrases").isNotNull() | F.col("in_notices").isNotNull() | first)
        .select("doc_id", "digest", "n_words", "pos", F.explode(F.flatten(F.array_compact(F.array("in_phrases", "in_notices", stays)))))
        .select("doc_id", "digest", "n_words", "pos", "col.place", "col.of.*")
    )

    doc = ["doc_id", "digest", "n_words"]
    template = ["template", "label", "phrase", "n_template", "n_runs"]
    diagonals = votes.groupBy(*doc, *template, (F.col("pos") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.count("*").alias("votes")
    )
    by_offset = Window.partitionBy(*doc, *template).orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(by_offset) > SHIFT_WORDS)
    copies = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("copy", F.sum("apart").over(by_offset))
    width = F.when(F.col("phrase"), PHRASE_RUN).otherwise(NOTICE_RUN)
    spans = copies.groupBy(*doc, *template, "copy").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("places") + width).alias("end"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"),
        F.max("votes").alias("votes"),
    )
    coverage = F.col("n_found") / F.col("n_runs")
    holds = F.when(F.col("phrase"), coverage == 1).otherwise(
        (coverage >= MIN_COVERAGE) & (F.col("end") - F.col("start") <= 2 * F.col("n_template"))
    )
    found = F.when(holds, F.struct("start", "end", "label", "phrase", coverage.alias("coverage")))
    per_text = spans.groupBy(*doc).agg(
        F.array_sort(F.collect_list(found)).alias("licenses"),
        # Equal rows were counted together.
        F.max(F.when(F.col("template").isNull(), F.col("votes"))).alias("rows"),
    )
    return per_text.select("doc_id", "n_words", "licenses", F.explode(F.sequence(F.lit(1), "rows"))).drop("col")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the places of license names, the labels found and the best coverage of a template (0 to 1)."""
    scanned = license_spans(spark.read.parquet(f"{tables}/documents.parquet"))
    phrases = F.filter("licenses", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return scanned.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["start"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["start"])).cast("bigint").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
        "licenses",
    )
