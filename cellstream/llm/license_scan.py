"""Finding licence notices: exact phrases, and runs of words that contain most of a known notice."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening words of public licence notices, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "under the mit license": "mit",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def scan(docs: DataFrame, notices: Mapping[str, str] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Label every document with the licences whose phrase or notice it holds.

    A notice is found where a run of as many words as it has, across line ends,
    holds at least ``containment`` of its distinct words.  Words are ordered by
    how many documents hold them, over all documents.  A text that holds enough
    of a notice holds one of its few rarest words (prefix filter) and enough of
    its words in all (length filter).  Documents that fail these skip the
    comparison by runs; in the others, only runs that start with a word of the
    notice are compared, as the fullest run can always be moved to one.
    Notices are a short fixed list and stand in the plan; texts are never
    shuffled, only counts of the notices' own words are.

    ``docs`` has doc_id and text; a null text counts as empty, repeated rows
    are each returned, other columns are dropped.  Returns doc_id, n_words,
    n_base (places of phrases), first_word and last_word (where the first and
    last phrase start; null if none), base_labels, labels (comma-joined) and
    score: 1 for a phrase, else the largest containment found, else 0.
    """
    low = docs.select("doc_id", F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER).alias("low"))
    sets = {notice: sorted(set(notice.split())) for notice in notices}
    known = F.array(*[F.lit(w) for w in sorted(set().union(*sets.values()))])
    of_notices = low.withColumn("held", F.array_intersect(F.split("low", BREAK), known))
    counted = of_notices.select(F.explode("held").alias("word")).groupBy("word").count()
    spread = {r["word"]: r["count"] for r in counted.collect()}  # the notices' words only

    likely, holds = [], []
    for i, (notice, label) in enumerate(notices.items()):
        words, length = sets[notice], len(notice.split())
        need = math.ceil(containment * len(words) - 1e-9)
        rarest = sorted(words, key=lambda w: (spread.get(w, 0), w))[:len(words) - need + 1]
        every = F.array(*[F.lit(w) for w in words])
        shared = lambda words_of, every=every: F.size(F.array_intersect(words_of, every))
        likely.append(F.arrays_overlap("held", F.array(*[F.lit(w) for w in rarest])) & (shared(F.col("held")) >= need))
        starts = F.filter(F.transform("words", lambda word, at: F.when(word.isin(words), at)), lambda at: at.isNotNull())
        best = F.array_max(F.transform(starts, lambda at: shared(F.slice("words", at + 1, length))))
        holds.append(F.struct(F.lit(label).alias("label"),
                              (F.when(F.col("likely")[i], F.when(best >= need, best)) / len(words)).alias("part")))

    starts = [phrase.split() for phrase in PHRASES]
    any_phrase = "|".join(BREAK.join(p) for p in starts)
    words = F.regexp_extract_all("low", F.lit(WORD), F.lit(0))
    found = of_notices.withColumn("likely", F.array(*likely)).withColumns({
        "n_words": F.regexp_count("low", F.lit(WORD)).cast("long"),
        "words": F.when(F.array_contains("likely", True) | F.col("low").rlike(any_phrase), words)
        .otherwise(F.array().cast("array<string>"))}).withColumn("notices", F.array(*holds))

    def places(phrase: list[str]):
        at = F.transform("words", lambda word, i: F.when(
            (word == phrase[0]) & (F.slice("words", i + 1, len(phrase)) == F.array(*[F.lit(w) for w in phrase])), i))
        return F.filter(at, lambda i: i.isNotNull())

    found = found.withColumns({f"places_{i}": places(p) for i, p in enumerate(starts)})
    at = F.concat(*[F.col(f"places_{i}") for i in range(len(starts))])
    base = F.array_compact(F.array(*[F.when(F.size(f"places_{i}") > 0, F.lit(label))
                                     for i, label in enumerate(PHRASES.values())]))
    found = (found.withColumns({"at": at, "base": base,
                                "notices": F.filter("notices", lambda n: n["part"].isNotNull())}))
    labels = F.array_union("base", F.transform("notices", lambda n: n["label"]))
    text = lambda items: F.array_join(F.array_sort(items), ",")
    return found.select(
        "doc_id", "n_words", F.size("at").cast("long").alias("n_base"), F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"), text(F.col("base")).alias("base_labels"),
        text(labels).alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce(
            F.array_max(F.transform("notices", lambda n: n["part"])), F.lit(0.0))).alias("score"))
