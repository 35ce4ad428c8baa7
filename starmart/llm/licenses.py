"""Find license notices by diagonal voting, with built-in functions only.

All runs of three words of every text are joined, by hash, to their positions in
the known notices. Hits of one copy have the same distance between both positions:
they lie on one diagonal. Each diagonal gathers the notice's positions that it
covers; neighbouring diagonals are merged, as a word more or less moves a copy to
the next one. A span counts when it covers enough of the notice. Notices that differ
in the license's name only also need that name within the span.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
RUN = 3

# Phrases that name a license; each place where all words stand in a row counts.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Openings of common notices; part of one is enough.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files to deal in the software without restriction",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
            "public license as published by the free software foundation",
    "agpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
            "public license as published by the free software foundation",
    "cc-by": "this work is licensed under a creative commons attribution license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike license",
    "cc-by-nd": "this work is licensed under a creative commons attribution noderivatives license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial license",
    "cc-by-nc-sa": "this work is licensed under a creative commons attribution noncommercial sharealike license",
    "cc-by-nc-nd": "this work is licensed under a creative commons attribution noncommercial noderivatives license",
}
# Names that tell similar notices apart; the first pattern that fits decides. They have up to NAME_WORDS words.
NAMES = {
    "gpl": "^gnu general public",
    "lgpl": "^gnu (lesser|library) general public",
    "agpl": "^gnu affero general public",
    "cc-by-nc-sa": "^creative commons attribution non ?commercial share ?alike",
    "cc-by-nc-nd": "^creative commons attribution non ?commercial no ?deriv",
    "cc-by-nc": "^creative commons attribution non ?commercial",
    "cc-by-sa": "^creative commons attribution share ?alike",
    "cc-by-nd": "^creative commons attribution no ?deriv",
    "cc-by": "^creative commons attribution",
}
NAME_STARTS, NAME_WORDS = ("gnu", "creative"), 7
# Share of a notice's runs that a span must cover, and how far apart the diagonals of one copy may lie.
LEAST_SHARE, NEIGHBOURS = 0.6, 2


def words_of(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def run_hashes(words: Column) -> Column:
    """Hash of the run of words that starts at each word; 0 where too few follow."""

    def of(found: Column) -> Column:
        return F.transform(found, lambda word, i: F.when(
            i < F.size(found) - (RUN - 1), F.xxhash64(word, *(F.get(found, i + k) for k in range(1, RUN)))).otherwise(0))

    # As the element of an array, the words are split once, not again for each word.
    return F.flatten(F.transform(F.array(words), of))


def license_names(text: Column) -> Column:
    """Where NAMES stand in a text: an array of (at, label)."""

    def of(found: Column) -> Column:
        def named(word: Column, i: Column) -> Column:
            name = F.array_join(F.slice(found, i + 1, NAME_WORDS), " ")
            label = F.coalesce(*(F.when(name.rlike(pattern), label) for label, pattern in NAMES.items()))
            return F.when(word.isin(*NAME_STARTS), F.struct(i.alias("at"), label.alias("label")))

        return F.filter(F.transform(found, named), lambda x: x["label"].isNotNull())

    # Few texts have any of the words that names start with.
    return F.when(text.rlike(f"(?i){'|'.join(NAME_STARTS)}"), F.flatten(F.transform(F.array(words_of(text)), of)))


def _templates(spark) -> DataFrame:
    """(run, label, exact, runs, position): a row for each run of words of the phrases and notices."""
    rows = [(label, text, exact) for texts, exact in ((PHRASES, True), (NOTICES, False)) for label, text in texts.items()]
    return (spark.createDataFrame(rows, "label string, text string, exact boolean")
            .withColumn("words", F.split("text", " "))
            .select("label", "exact", (F.size("words") - RUN + 1).alias("runs"),
                    F.posexplode(run_hashes(F.col("words"))).alias("position", "run")).where("run != 0"))


def license_scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of PHRASES, first_word and last_word are the smallest and
    largest word they start at (null without any). labels adds those of NOTICES found
    at least in part, with their name if NAMES has one; both lists are sorted and comma-joined, empty if nothing is
    found. score is the largest share of a phrase or notice covered, 0 without hits that
    count. Null and empty texts have no words. Rows given twice are returned twice.
    """
    text = F.col(text_column)
    row = F.xxhash64(F.col(id_column), text)
    # A few dozen rows, fixed in this module.
    templates = F.broadcast(_templates(documents.sparkSession))
    # Columns next to an explode are worked out for each of its rows, so the rest is done before.
    runs = documents.select(row.alias("row"), run_hashes(words_of(text)).alias("runs"))
    hits = (runs.select("row", F.posexplode("runs").alias("at", "run"))
            .join(templates, "run").select("row", "label", "exact", "runs", "position", (F.col("at") - F.col("position")).alias("diagonal"))
            .distinct())
    diagonals = hits.groupBy("row", "label", "exact", "runs", "diagonal").agg(F.count("*").alias("covered"))
    by_diagonal = Window.partitionBy("row", "label", "exact").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > NEIGHBOURS)
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(apart.cast("int"), F.lit(1))).over(by_diagonal))
             .groupBy("row", "label", "exact", "runs", "span")
             .agg(F.least(F.lit(1.0), F.sum("covered") / F.col("runs")).alias("share"), F.min("diagonal").alias("start"),
                  (F.max("diagonal") + F.col("runs") + RUN - 1).alias("end"))
             .where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= LEAST_SHARE)))
    found = spans.groupBy("row").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        F.collect_list(F.when(~F.col("exact"), F.struct("label", "share", "start", "end"))).alias("notices"))

    def is_named(notice: Column) -> Column:
        return ~notice["label"].isin(*NAMES) | F.coalesce(F.exists("names", lambda name: (
            (name["label"] == notice["label"]) & name["at"].between(notice["start"], notice["end"] - 1))), F.lit(False))

    def joined(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    return (documents.select(F.col(id_column).alias("doc_id"), row.alias("row"), license_names(text).alias("names"),
                             F.coalesce(F.regexp_count(text, F.lit(WORD.replace("\\x60", "\\x40\\x5B-\\x60"))), F.lit(0))
                             .cast("long").alias("n_words"))
            .join(found, "row", "left").withColumn("notices", F.filter("notices", is_named))
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"), joined(F.col("base_labels")).alias("base_labels"),
                    joined(F.array_union("base_labels", "notices.label")).alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score")))
