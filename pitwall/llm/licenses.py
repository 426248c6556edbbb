"""License notices in texts, found by diagonal voting over word k-grams.

Notices and phrases are templates. Every k-gram of words of every document is
joined with the places where the templates hold it. A match at word ``d`` of the
document and word ``t`` of the template votes for the diagonal ``d - t``: a notice
that is quoted word by word puts all of its votes on one diagonal, and a
changed, added or dropped word moves the rest to a diagonal nearby. So votes are counted
per diagonal, neighbouring diagonals are merged, and spans that hold enough of
their template in about its length are license notices.

Everything is DataFrame work. The table of templates is a few hundred k-grams and
is sent to every task; only matches are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.sources.sinks import materialized
from pitwall.sources.tables import read_table


class Template(NamedTuple):
    label: str
    text: str
    is_phrase: bool = False  # counts wherever it stands word by word


#: Phrases that name a license.
PHRASES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)

#: Opening words of the usual license notices, and one-line notices.
NOTICES = (
    Template("mit", "Released under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("cc-by", "Licensed under CC BY 4.0"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

#: Words of a k-gram: phrases are matched by pairs, notices by runs of four.
PAIR, RUN = 2, 4
#: Share of a template's k-grams that a span must hold, and its length at most, in template lengths.
LEAST_SHARE, MOST_LENGTH = 0.6, 1.5


def _words(text: str) -> Column:
    """Lower-case words: runs of digits, letters and everything beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _with_grams(df: DataFrame, text: str) -> DataFrame:
    """Add ``n_words`` and two arrays of hashes, by first word: ``pairs`` and ``runs`` of four words."""
    df = df.withColumn("_hashes", F.transform(_words(text), lambda x: F.xxhash64(x)))
    df = df.withColumn("n_words", F.size("_hashes").cast("long"))

    def doubled(hashes: str, step: int) -> Column:
        """Hashes of twice as many words, from those of equal length that begin ``step`` words apart."""
        ahead = F.slice(hashes, F.lit(step + 1), F.size(hashes))
        return F.zip_with(F.slice(hashes, F.lit(1), F.size(ahead)), ahead, lambda a, b: F.xxhash64(a, b))

    return df.withColumn("pairs", doubled("_hashes", 1)).withColumn("runs", doubled("pairs", PAIR)).drop("_hashes")


def template_places(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row per k-gram of each template: its hash and place, and the template's number, label and size in k-grams."""
    listed = [F.struct(F.lit(i).alias("template"), *[F.lit(x).alias(n) for n, x in zip(t._fields, t, strict=True)]) for i, t in enumerate(templates)]
    table = _with_grams(spark.range(1).select(F.inline(F.array(*listed))), "text")
    grams = F.when(F.col("is_phrase"), F.col("pairs")).otherwise(F.col("runs"))
    return table.select("template", "label", "is_phrase", F.size(grams).alias("size"), F.posexplode(grams).alias("place", "gram"))


def _matched(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words`` and ``grams``: those k-grams of each text that some template holds.

    The others have nothing to join, so they are dropped before they become rows.
    """
    known = [(r.is_phrase, r.gram) for r in places.select("is_phrase", "gram").distinct().collect()]  # as many as the templates have words

    def found(grams: str, is_phrase: bool) -> Column:
        own = [gram for kind, gram in known if kind == is_phrase]

        def match(gram: Column, at: Column) -> Column:
            return F.when(gram.isin(own), F.struct(F.lit(is_phrase).alias("is_phrase"), at.alias("at"), gram.alias("gram")))

        return F.array_compact(F.transform(grams, match))

    hashed = _with_grams(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), "text")
    grams = F.concat(found("pairs", True), found("runs", False))
    return materialized(hashed.select("doc_id", "text_hash", "n_words", grams.alias("grams")), "licenses")


def _spans(matched: DataFrame, places: DataFrame) -> DataFrame:
    grams = matched.select("doc_id", "text_hash", F.inline("grams"))
    votes = grams.join(F.broadcast(places), ["is_phrase", "gram"])  # as many rows as the templates have words
    one = ["doc_id", "text_hash", "template"]
    diagonals = votes.groupBy(*one, "label", "is_phrase", "size", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("held")
    )

    slack = F.when(F.col("is_phrase"), 0).otherwise(1 + F.floor(F.col("size") / 10))
    along = Window.partitionBy(*one).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > slack
    merged = diagonals.withColumn("span", F.count_if(F.coalesce(apart, F.lit(True))).over(along.rowsBetween(Window.unboundedPreceding, 0)))
    spans = merged.groupBy(*one, "label", "is_phrase", "size", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("n_held"),
        F.min(F.col("diagonal") + F.array_min("held")).alias("first_word"),
        F.max(F.col("diagonal") + F.array_max("held")).alias("last_gram"),
    )
    length = F.col("last_gram") - F.col("first_word") + F.when(F.col("is_phrase"), PAIR).otherwise(RUN)
    share = F.col("n_held") / F.col("size")
    whole = F.when(F.col("is_phrase"), share == 1).otherwise((share >= LEAST_SHARE) & (length <= MOST_LENGTH * (F.col("size") + RUN - 1)))
    return spans.where(whole).select(
        "doc_id", "text_hash", "label", "is_phrase", F.col("first_word").cast("long"), length.cast("long").alias("n_words"), share.alias("share")
    )


def license_spans(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Where documents hold license notices or phrases.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    span: ``doc_id``, ``text_hash`` (tells apart texts that share an id), ``label``,
    ``is_phrase``, ``first_word`` (from 0), ``n_words`` and ``share``, the part of
    the template's k-grams that it holds. Phrases match word by word only. Templates
    need at least two words, notices at least four. Rows that repeat both id and text
    give their spans once.
    """
    places = template_places(docs.sparkSession, templates)
    return _spans(_matched(docs, places), places)


def scan_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES) -> DataFrame:
    """License labels of each document.

    Returns one row per input row: ``doc_id``; ``n_words``; ``n_base``, the places
    where a phrase stands, with the smallest and largest as ``first_word`` and
    ``last_word`` (null if none); ``base_labels``, the labels of these phrases;
    ``labels``, those of the notices as well (both distinct, sorted, joined by
    commas, empty if none); and ``score``, the largest share of a template that
    the text holds (0 if none). A null text counts as empty, and rows may repeat
    an id or have none. Needs ``doc_id`` and ``text``; other columns are ignored.
    """

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    places = template_places(docs.sparkSession, [*phrases, *notices])
    rows = _matched(docs, places)
    base = F.col("is_phrase")
    found = _spans(rows, places).groupBy("doc_id", "text_hash").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash"))
    return rows.alias("d").join(found.alias("f"), same, "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
