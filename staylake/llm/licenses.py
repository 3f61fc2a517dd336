"""License notices in documents, found by diagonal voting.

Texts and license templates are read as words. Every run of three words in a document that also stands in a template is a
vote for one placement of that template: the diagonal, which is the place in the document less the place in the template.
A diagonal with all votes is an exact copy. Where words were added or left out, a copy's votes lie on neighbouring
diagonals; those are merged, and the merged span counts if enough of the template is there.

Everything runs as built-in SQL functions. Documents are read once, and only votes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.llm.broadcasts import broadcast_if_small

#: Short phrases that name a license.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
#: Opening sentences of common license notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License"),
]
#: Share of a template's word runs that must be in a span that is no exact copy.
ENOUGH = 0.8
#: Neighbouring diagonals at most this far apart belong to one copy.
SHIFT = 2

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_runs(text: Column) -> Column:
    """The run of three words that begins at each word, joined by blanks; the last two are shorter.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lower-cased. Null has none.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    spaced = F.concat(F.lit(" "), F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.regexp_extract_all(spaced, F.lit("(?<= )(?=([^ ]++(?: [^ ]++){0,2}+))"), F.lit(1))


def votes(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Places of documents' word runs in templates, and the end of each document.

    `templates` has name, label and text. Returns id (one for each row of `documents`), doc_id, at (in words from 0), and
    the template's name, label, runs (how many it has) and place (of this run). The row for a document's end has no
    template; its `at` is the number of words. Templates with a null or of fewer than three words are never found.
    """
    runs = word_runs(F.col("text"))
    known = (templates.dropna(subset=["name", "label", "text"])
             .select("name", "label", (F.size(runs) - 2).alias("runs"), F.posexplode(runs).alias("place", "run"))
             .filter(F.col("place") < F.col("runs")))
    end = known.sparkSession.range(1).select(*[F.lit(None).cast(known.schema[c].dataType).alias(c) for c in known.columns[:-1]],
                                             F.lit("").alias("run"))
    known = known.unionByName(end).withColumn("hash", F.xxhash64("run"))
    # An empty run, which no words have, marks the end.
    placed = (documents.select("doc_id", F.monotonically_increasing_id().alias("id"), F.array_append(runs, F.lit("")).alias("runs"))
              .select("id", "doc_id", F.posexplode("runs").alias("at", "words")).withColumn("hash", F.xxhash64("words")))
    return (placed.join(broadcast_if_small(known), "hash").filter(F.col("words") == F.col("run"))
            .select("id", "doc_id", "at", "name", "label", "runs", "place"))


def spans(found: DataFrame) -> DataFrame:
    """Copies of templates that votes add up to, and the ends of documents as they are.

    Returns id, doc_id, at (the first word), last (the last one), name, label, share (of the template's runs found) and
    exact (whether it is a whole copy). Rows for ends have no name.
    """
    # One shuffle serves all steps: each works within a document.
    found = found.repartition("id").withColumn("diagonal", F.col("at") - F.col("place"))
    copy = Window.partitionBy("id", "name", "diagonal")
    counted = found.withColumn("exact", F.count(F.lit(1)).over(copy) == F.col("runs"))
    order = Window.partitionBy("id", "name", "exact").orderBy("diagonal")
    # A whole copy stands alone; others go with the diagonal before, if that is near.
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(SHIFT)
    merged = (counted.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("group", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    keys = ["id", "doc_id", "name", "label", "runs", "exact", "group"]
    once = merged.groupBy(*keys, "place").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    share = F.count(F.lit(1)) / F.first("runs")
    return (once.groupBy(*keys).agg(F.min("at").cast("long").alias("at"), (F.max("last") + 2).cast("long").alias("last"),
                                    share.alias("share"))
            .filter(F.col("name").isNull() | F.col("exact") | (F.col("share") >= ENOUGH))
            .select("id", "doc_id", "at", "last", "name", "label", "share", F.coalesce("exact", F.lit(False)).alias("exact")))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(f"{kind} {k}", label, text) for kind, texts in (("phrase", PHRASES), ("notice", NOTICES))
            for k, (label, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "name string, label string, text string")


def scan(documents: DataFrame) -> DataFrame:
    """Licenses named or quoted in each document, one row for each row of `documents` (doc_id, text).

    n_words: words of the text. n_base: exact places of `PHRASES`, with the smallest and largest `first_word` and
    `last_word` at which one begins (null without any). base_labels: their labels. labels: these, and those of notices and
    of copies with small changes; both are distinct, sorted and joined by commas. score: how much of the best template was
    found, 0 without any.

    Null and empty texts have no words. Repeated rows and ids are kept, each with its own result. Other columns are ignored.
    An empty table gives no rows.
    """
    base = F.col("exact") & F.col("name").startswith("phrase")
    starts = F.when(base, F.col("at"))
    def labels(of: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(of)), ",")

    return (spans(votes(documents, _templates(documents.sparkSession))).groupBy("id", "doc_id")
            .agg(F.max(F.when(F.col("name").isNull(), F.col("at"))).alias("n_words"), F.count(starts).alias("n_base"),
                 F.min(starts).alias("first_word"), F.max(starts).alias("last_word"),
                 labels(F.when(base, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
                 F.coalesce(F.max(F.when(F.col("name").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"))
            .drop("id"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all stored documents for licenses."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
