"""License notices in documents, found by diagonal voting.

Every run of two words of a document is joined by hash with the same runs of
the license templates.  A template that stands in a document leaves hits with
one offset between document and template position: a diagonal.  Hits are
counted by diagonal, neighbouring diagonals (a few words added or left out) are
merged into a span, and a span counts when it holds enough of its template's
words in the template's order.
All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GAP = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

#: Phrases that name a license by themselves.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Longer notices, found also with some words changed.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("reserved", "all rights reserved"),
]


def _pairs(words):
    """Each run of two words with its hash."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n),
                      lambda a, b: F.struct(F.xxhash64(a, b).alias("h"), a.alias("a"), b.alias("b")))


def _words(text):
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), "")


def _in_order(votes):
    """How many template positions the sorted (at, pos) of a span hold, each once and after those before it."""
    start = F.struct(F.lit(-1).alias("at"), F.lit(-1).alias("pos"), F.lit(0).alias("n"))
    return F.aggregate(votes, start, lambda last, v: F.when(
        (v["at"] > last["at"]) & (v["pos"] > last["pos"]),
        F.struct(v["at"].alias("at"), v["pos"].alias("pos"), (last["n"] + 1).alias("n"))).otherwise(last), lambda last: last["n"])


def template_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per template position: its two words and their hash; as small as the templates given."""
    rows = [(k, label, k < len(phrases), text) for k, (label, text) in enumerate([*phrases, *notices])]
    table = spark.createDataFrame(rows, "template int, label string, phrase boolean, notice string")
    words = table.select("template", "label", "phrase", _words(F.col("notice")).alias("w"))
    return (words.select("template", "label", "phrase", (F.size("w") - 1).alias("size"), F.posexplode(_pairs(F.col("w"))))
            .select("template", "label", "phrase", "size", F.col("pos").alias("at"), "col.*"))


def scan_licenses(documents: DataFrame, phrases=PHRASES, notices=NOTICES, slack: int = 3,
                  share: float = 0.75) -> DataFrame:
    """License labels of every document.

    ``documents`` needs doc_id and text; other columns are ignored.  A phrase
    counts at each place where its words follow each other.  A notice counts
    when at least ``share`` of its word pairs stand, each once and in order, on
    diagonals at most ``slack`` words apart.  Returns doc_id, n_words, n_base (places of phrases),
    first_word and last_word (their smallest and largest start), base_labels (of
    phrases), labels (of notices too) and score (the best share of a template
    that was found).  Null or empty text
    has no words and no labels; a row repeated with the same id and text gives
    one result.
    """
    spark = documents.sparkSession
    templates = F.broadcast(template_pairs(spark, phrases, notices))
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("w"))
    # One row more for each document carries its word count, so that no exploded row carries the words.
    nothing = F.lit(None).cast("string")
    count = F.array(F.struct(F.size("w").cast("long").alias("h"), nothing.alias("a"), nothing.alias("b")))
    pairs = docs.select("doc_id", "text_key", F.posexplode_outer(F.concat(count, _pairs(F.col("w")))))
    hits = (pairs.select("doc_id", "text_key", (F.col("pos") - 1).alias("pos"), "col.*").join(templates, ["h", "a", "b"], "left")
            .where("template is not null or pos = -1")
            .select("doc_id", "text_key", F.when(F.col("pos") == -1, F.col("h")).alias("count"),
                    "template", "label", "phrase", "size", "pos", "at").distinct())
    key = ["doc_id", "text_key", "count", "template", "label", "phrase", "size"]
    diagonals = hits.groupBy(*key, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_list(F.when(F.col("template").isNotNull(), F.struct("at", "pos"))).alias("votes"))
    along = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack)
    spans = (diagonals.withColumn("fresh", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("fresh").over(along))
             .groupBy(*key, "span").agg(F.array_sort(F.flatten(F.collect_list("votes"))).alias("votes"), F.min("diagonal").alias("start"))
             .withColumn("votes", _in_order(F.col("votes"))))
    held = F.col("votes") / F.col("size")
    whole, likely = F.col("phrase") & (held == 1), (F.col("phrase") & (held == 1)) | (~F.col("phrase") & (held >= share))
    joined = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return spans.groupBy("doc_id", "text_key").agg(
        F.max("count").alias("n_words"),
        F.count(F.when(whole, 1)).alias("n_base"), F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"), joined(whole).alias("base_labels"),
        joined(likely).alias("labels"), F.coalesce(F.max(F.when(likely, held)), F.lit(0.0)).alias("score"),
    ).drop("text_key")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
