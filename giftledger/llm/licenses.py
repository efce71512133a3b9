"""Find license notices and phrases in texts by an exact set-similarity join.

A template is found in a block of text if the block has at least a given share
of the template's distinct words.  All words are ordered by how often the whole
corpus has them, rarest first.  If a block has enough of a template's words, it
has one of its few rarest; joining on those alone finds every match while
common words never meet.  Sizes and places in the order rule out most of the
remaining pairs before the word sets are compared.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.llm.texts import text_hash

#: Everything in ASCII but digits and letters separates words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A text to look for: a ``phrase`` must stand word for word, a notice needs ``threshold`` of its words."""

    label: str
    text: str
    phrase: bool = False
    threshold: float = 0.8

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())

    def ordered(self, rank: dict[str, int]) -> tuple[list[int], int]:
        """Ranks of the distinct words, rarest first, and how many of them a block must have."""
        ranks = sorted({rank[w] for w in self.words})
        return ranks, math.ceil(self.threshold * len(ranks) - 1e-9)


PHRASES = [
    Template("gpl", "gnu general public license", True, 1.0),
    Template("apache", "apache license", True, 1.0),
    Template("cc-by", "cc by", True, 1.0),
    Template("mit", "mit license", True, 1.0),
]

#: Opening sentences of common public licenses.
NOTICES = [
    Template("apache-2.0-notice", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
             "this file except in compliance with the License."),
    Template("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of "
             "the GNU General Public License as published by the Free Software Foundation"),
    Template("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met"),
    Template("cc-by-notice", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_frequencies(docs: DataFrame, text_col: str, vocabulary: list[str]) -> dict[str, int]:
    """How often the whole corpus has each word of the templates."""
    words = docs.select(F.explode(F.regexp_extract_all(_lower(F.col(text_col)), F.lit(WORD), F.lit(0))).alias("word"))
    return {r["word"]: r["count"] for r in words.filter(F.col("word").isin(vocabulary)).groupBy("word").count().collect()}


def find_licenses(docs: DataFrame, templates: list[Template] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row with the templates its whole text has.

    Columns: ``id_col``, ``n_words``, ``matches`` (``label``, ``phrase``,
    ``score``: share of the template's distinct words found in the best block)
    and ``places`` (first words of all phrases, from 0).  Blocks overlap by
    half and are twice as long as the longest template, so each copy lies
    whole in one.  Null and empty texts have no words and no matches; rows that
    repeat both id and text get the same result.
    """
    templates = PHRASES + NOTICES if templates is None else templates
    vocabulary = sorted({w for t in templates for w in t.words})
    often = word_frequencies(docs, text_col, vocabulary)
    rank = {w: n for n, w in enumerate(sorted(vocabulary, key=lambda w: (often.get(w, 0), w)))}
    index, step = [], max(len(t.words) for t in templates)
    for n, t in enumerate(templates):
        ordered, need = t.ordered(rank)
        for place, r in enumerate(ordered[:len(ordered) - need + 1]):
            index.append(F.struct(F.lit(r).alias("rank"), F.lit(n).alias("template"), F.lit(t.label).alias("label"),
                                  F.lit(t.phrase).alias("phrase"), F.lit(need).alias("need"),
                                  F.lit(len(ordered) - place).alias("left"), F.lit(ordered).alias("ranks"),
                                  F.lit(t.words).alias("wanted")))
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*index)))
    rarest = {r for t in templates for o, need in [t.ordered(rank)] for r in o[:len(o) - need + 1]}
    rare = sorted(w for w, r in rank.items() if r in rarest)

    rows = docs.select(F.col(id_col).alias("_id"), text_hash(text_col).alias("_hash"), F.col(text_col).alias("_text"))
    words = rows.select(
        "_id", "_hash", F.regexp_extract_all(_lower(F.col("_text")), F.lit(WORD), F.lit(0)).alias("words")).filter(
        F.arrays_overlap("words", F.lit(rare)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
    blocks = words.select("_id", "_hash", "words", F.explode(starts).alias("start")).select(
        "_id", "_hash", "start", F.slice("words", F.col("start") + 1, F.lit(2 * step)).alias("block"))
    ranks = F.create_map(*[F.lit(x) for w, r in rank.items() for x in (w, r)])
    blocks = blocks.filter(F.arrays_overlap("block", F.lit(rare))).withColumn("have", F.array_sort(F.array_distinct(
        F.transform(F.filter("block", lambda w: w.isin(vocabulary)), lambda w: F.element_at(ranks, w)))))
    pairs = (blocks.select("*", F.posexplode("have").alias("at", "rank")).join(F.broadcast(prefixes), "rank")
             .filter((F.size("have") >= F.col("need"))
                     & (F.least(F.col("left"), F.size("have") - F.col("at")) >= F.col("need"))))
    shared = F.size(F.array_intersect("have", "ranks"))
    found = pairs.filter(shared >= F.col("need")).select(
        "_id", "_hash", "start", "template", "label", "phrase", (shared / F.size("ranks")).alias("score"),
        F.when(F.col("phrase"), F.filter(
            F.sequence(F.lit(1), F.least(F.lit(step), F.size("block"))),
            lambda p: F.slice("block", p, F.size("wanted")) == F.col("wanted"))).otherwise(
            F.array().cast("array<int>")).alias("local"))
    found = found.filter(~F.col("phrase") | (F.size("local") > 0)).dropDuplicates(["_id", "_hash", "start", "template"])
    matches = found.groupBy("_id", "_hash").agg(
        F.collect_set(F.struct("label", "phrase", "score")).alias("matches"),
        F.flatten(F.collect_list(F.transform("local", lambda p: p - 1 + F.col("start")))).alias("places"))
    matches = matches.withColumnsRenamed({"_id": "_match_id", "_hash": "_match_hash"})
    counted = rows.select("_id", "_hash", F.regexp_count(F.coalesce("_text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(matches, F.col("_id").eqNullSafe(F.col("_match_id")) & (F.col("_hash") == F.col("_match_hash")),
                        "left").select(F.col("_id").alias(id_col), "n_words", "matches", "places")
