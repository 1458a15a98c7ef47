"""License scans with a positional index of rare words.

Each license is a template: a sequence of words with a mandatory key phrase.  Over the corpus, every template word gets
an inverse document frequency (IDF).  In a text, the template's rarest words are looked up first; each place of such a
word gives a place where the whole template would start.  There the other words are compared by relative position, and
the place counts if enough of the template's IDF weight agrees and the key phrase is complete.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drytrace.session import cut_lineage

#: Everything between words: all ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RAREST = 2


@dataclass(frozen=True)
class Template:
    """A license notice; ``key`` must be part of ``text`` and stand complete in a document."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_start(self) -> int:
        return len(self.text[:self.text.index(self.key)].split())


#: Short names of licenses; all their words must stand consecutively.
BASE_TEMPLATES = tuple(Template(label, phrase, phrase) for phrase, label in (
    ("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")))
#: Usual wordings of notices, of which some words may differ.
MORE_TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
             "following conditions are met", "redistribution and use in source and binary forms"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
             "you may not use this file except in compliance with the license"),
    *(Template(label, f"this program is free software you can redistribute it and or modify it under the terms of the {name} as published by the "
               f"free software foundation either version {version} of the license or at your option any later version",
               f"{name} as published by the free software foundation either version {version} of the license")
      for label, name, version in (
          ("gpl-2", "gnu general public license", "2"), ("gpl-3", "gnu general public license", "3"),
          ("lgpl-2.1", "gnu lesser general public license", "2 1"), ("lgpl-3", "gnu lesser general public license", "3"),
          ("agpl-3", "gnu affero general public license", "3"))),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             "for any purpose with or without fee is hereby granted"),
    Template("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
)


def _constants(documents: DataFrame, rows: list[Column]) -> DataFrame:
    return documents.sparkSession.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _texts(items: list[str]) -> Column:
    return F.array(*map(F.lit, items))


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", base: tuple[Template, ...] = BASE_TEMPLATES,
                  more: tuple[Template, ...] = MORE_TEMPLATES, min_share: float = 0.7) -> DataFrame:
    """Find license notices in every whole text: one row per input row.

    Columns: the id; ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number, smallest and largest start of the places
    of base templates, in words from 0); ``base_labels`` and ``labels`` (of base and of all templates, sorted and joined by
    commas); ``score`` (the largest agreeing share of a found template's weight, 0 without any).  Base templates must agree
    whole, others to ``min_share``.  A-Z count as lower case.  Null and empty texts have no words.
    """
    templates = [*base, *more]
    vocabulary = sorted({word for t in templates for word in t.words})
    text = F.coalesce(text_column, F.lit(""))
    parts = F.split(F.lower(text), BETWEEN_WORDS)
    edges = (F.get(parts, F.lit(0)) == "").cast("long") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("long")
    exact = F.filter(F.split(F.translate(text, CAPITALS, SMALL), BETWEEN_WORDS), lambda word: word != "")
    keys = [F.size(F.array_except(_texts(t.key.split()), F.col("present"))) == 0 for t in templates]
    likely = keys[0]
    for key in keys[1:]:
        likely = likely | key
    scanned = cut_lineage(
        documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), (F.size(parts) - edges).alias("n_words"),
                         F.array_intersect(parts, _texts(vocabulary)).alias("present"))
        .select(F.monotonically_increasing_id().alias("row"), "id", "n_words", "present",
                F.when(likely, exact.cast("array<string>")).alias("words")))

    counts = dict(scanned.select(F.explode("present").alias("word")).groupBy("word").count().collect())
    total = scanned.count()
    idf = {word: math.log((total + 1) / (counts.get(word, 0) + 1)) + 1e-6 for word in vocabulary}

    def template_row(number: int, t: Template) -> Column:
        return F.struct(F.lit(number).alias("template"), F.lit(t.label).alias("label"), F.lit(t in base).alias("is_base"),
                        _texts(t.words).alias("wanted"), F.array(*(F.lit(idf[w]) for w in t.words)).alias("weights"),
                        _texts(t.key.split()).alias("key"), F.lit(t.key_start).alias("key_start"))

    postings = []
    for number, t in enumerate(templates):
        key_end = t.key_start + len(t.key.split())
        rarest = sorted(range(t.key_start, key_end), key=lambda k: (-idf[t.words[k]], k))[:RAREST]
        postings += [(t.words[k], number, k) for k in rarest]
    rare_words = _texts(sorted({word for word, _, _ in postings}))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(rare_words, F.get("words", i)))
    # Each place takes along the words around it only, as far as a template can reach.
    reach = max(len(t.words) for t in templates)
    around = F.transform(places, lambda i: F.struct(i.alias("at"), F.get("words", i).alias("word"), F.greatest(i - reach, F.lit(0)).alias("near_from"),
                                                    F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near")))
    starts = (scanned.where("size(words) > 0").select("row", F.inline(around))
              .join(F.broadcast(_constants(documents, [F.struct(F.lit(w).alias("word"), F.lit(n).alias("template"), F.lit(k).alias("offset"))
                                                       for w, n, k in postings])), "word")
              .withColumn("start", F.col("at") - F.col("offset"))
              .join(F.broadcast(_constants(documents, [template_row(n, t) for n, t in enumerate(templates)])), "template"))

    def word_at(place: Column) -> Column:
        return F.when(place >= F.col("near_from"), F.get("near", place - F.col("near_from")))

    agreeing = F.aggregate(F.transform("wanted", lambda word, k: F.when(word_at(F.col("start") + k) == word, F.get("weights", k)).otherwise(0.0)),
                           F.lit(0.0), lambda a, b: a + b)
    all_weights = F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)
    key_whole = F.forall(F.transform("key", lambda word, k: F.coalesce(word_at(F.col("start") + F.col("key_start") + k) == word, F.lit(False))), lambda x: x)
    found = (starts.where(key_whole).select("row", "template", "label", "is_base", "start", F.least(agreeing / all_weights, F.lit(1.0)).alias("share"))
             .where(F.col("is_base") | (F.col("share") >= min_share)).distinct())

    def of_base(column: str) -> Column:
        return F.when(F.col("is_base"), F.col(column))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    per_row = found.groupBy("row").agg(
        F.count_if("is_base").alias("n_base"), F.min(of_base("start")).cast("long").alias("first_word"),
        F.max(of_base("start")).cast("long").alias("last_word"), joined(of_base("label")).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    return (scanned.select("row", "id", "n_words").join(per_row, "row", "left")
            .select(F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
