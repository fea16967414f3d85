"""Licence notices in documents, found by diagonal voting over word pairs.

All rolling word pairs of all texts are joined with the word pairs of a small
set of licence texts.  A notice that a document quotes gives many hits with
the same offset between document and licence position: a diagonal.  Hits are
counted by diagonal, diagonals next to each other are merged (a word was added
or left out), and a merged span counts if it covers enough of the licence text.

Everything is built-in Spark SQL functions.  Only hits shuffle, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from geoloom.llm.settings import configure_texts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a licence; every place where their words stand consecutively counts.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
# Notices by which licences are usually declared.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]
# Diagonals at most so far apart belong to one span; a span must cover this share of a notice's word pairs.
NEAR_DIAGONALS, COVERED = 3, 0.85


def words(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and non-ASCII characters; null has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def pairs(of: Column) -> Column:
    """The hash of each word and the next."""
    return F.zip_with(of, F.slice(of, 2, F.size(of)), lambda w, after: F.xxhash64(w, after))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(n, label, text, base) for n, (label, text, base) in enumerate(
        [(*p, True) for p in PHRASES] + [(*p, False) for p in NOTICES])]
    t = spark.createDataFrame(rows, "template int, label string, text string, base boolean")
    split = t.withColumn("w", F.split("text", " ")).withColumn("pairs", F.size("w") - 1)
    grams = split.select("template", "label", "base", "pairs", F.posexplode(pairs(F.col("w"))).alias("place", "pair"))
    return F.broadcast(grams.where(F.col("place") < F.col("pairs")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document.

    ``n_base`` counts the places of the naming phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start.  ``labels`` adds the
    licences whose notices are found.  ``score`` is the largest covered share
    of a licence text, 0 where nothing is found.  Null counts as empty.
    Ids should be unique: rows that repeat an id are scanned as one document.
    """
    split = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    hits = (split.select("id", F.posexplode(pairs(F.col("words"))).alias("at", "pair"))
            .join(_templates(docs.sparkSession), "pair"))
    diagonals = (hits.groupBy("id", "template", "label", "base", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("covered")))
    by = Window.partitionBy("id", "template").orderBy("diagonal")
    spans = (diagonals
             .withColumn("new", F.coalesce(F.col("base") | (F.col("diagonal") - F.lag("diagonal").over(by) > NEAR_DIAGONALS), F.lit(True)))
             .withColumn("span", F.sum(F.col("new").cast("int")).over(by))
             .groupBy("id", "template", "label", "base", "pairs", "span")
             .agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("covered")).alias("votes")))
    real = (spans.withColumn("share", F.col("votes") / F.col("pairs"))
            .where(F.col("share") >= F.when(F.col("base"), 1.0).otherwise(COVERED)))
    found = real.groupBy("id").agg(
        F.count_if("base").alias("n_base"), F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    counted = docs.select(F.col(id_col).alias("id"), F.regexp_count(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD)).alias("n_words"))
    return counted.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.col("n_words").cast("long"), F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"))


def license_scan_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    configure_texts(spark)
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
