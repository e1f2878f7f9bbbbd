"""Find licence notices in texts with a positional index of rare words.

A notice is recognized by its rarest words standing where they should:

1. The corpus itself tells how rare each word of the known notices is.
2. Each notice's rarest words, with their positions, form the index.
3. The indexed words of a text are looked up there. Each match says where the
   notice would have to begin; matches that agree within a few words
   add up their weights, so a notice with some words changed is still found.
4. A notice counts if enough of its weight agrees on one beginning and its
   mandatory key phrases stand in the text. They tell apart notices that differ only
   in a word or a version.

Beside these, a few fixed phrases are counted wherever they stand. Everything runs
as built-in column functions. Texts aren't moved between executors.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.operators.keys import pin

#: Phrases that count wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Well-known notices in lower-case words: label, mandatory key phrases, notice.
NOTICES = (
    ("agpl-3.0", ("gnu affero general public license", "version 3 of the license"), """
        this program is free software you can redistribute it and or modify it under the terms of the gnu affero general
        public license as published by the free software foundation either version 3 of the license or at your option
        any later version"""),
    ("apache-2.0", ("apache license version 2 0",), "licensed under the apache license version 2 0"),
    ("bsd", ("source and binary forms",), """
        redistribution and use in source and binary forms with or without modification are permitted"""),
    ("bsd-3-clause", ("endorse or promote products",), """
        redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
        disclaimer in the documentation and or other materials provided with the distribution 3 neither the name of the
        copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission"""),
    ("bsl-1.0", ("any person or organization obtaining",), """
        permission is hereby granted free of charge to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license"""),
    ("cc-by-nc", ("cc by nc",), "licensed under cc by nc 4 0"),
    ("cc-by-sa", ("cc by sa",), "licensed under cc by sa 4 0"),
    ("cc0-1.0", ("related or neighboring rights",), """
        to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"""),
    ("epl-2.0", ("eclipse public license 2 0",), """
        this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"""),
    ("gpl-2.0", ("gnu general public license", "version 2 of the license"), """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version 2 of the license or at your option any later
        version"""),
    ("gpl-3.0", ("gnu general public license", "version 3 of the license"), """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version 3 of the license or at your option any later
        version"""),
    ("gpl-3.0", ("gnu general public license version 3",), "licensed under the gnu general public license version 3"),
    ("isc", ("any purpose with or without fee",), """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
        provided that the above copyright notice and this permission notice appear in all copies"""),
    ("lgpl-2.1", ("gnu lesser general public license", "version 2 1 of the license"), """
        this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general
        public license as published by the free software foundation either version 2 1 of the license or at your option
        any later version"""),
    ("lgpl-3.0", ("gnu lesser general public license", "version 3 of the license"), """
        this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general
        public license as published by the free software foundation either version 3 of the license or at your option
        any later version"""),
    ("mit", ("mit license",), "released under the mit license"),
    ("mit", ("any person obtaining a copy of this software",), """
        permission is hereby granted free of charge to any person obtaining a copy of this software"""),
    ("mit", ("permission notice shall be included in all copies",), """
        to deal in the software without restriction including without limitation the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to
        do so subject to the following conditions the above copyright notice and this permission notice shall be included in
        all copies or substantial portions of the software"""),
    ("mpl-2.0", ("mozilla public license version 2 0",), "subject to the terms of the mozilla public license version 2 0"),
    ("mpl-2.0", ("mozilla public license v 2 0",), """
        this source code form is subject to the terms of the mozilla public license v 2 0"""),
    ("unlicense", ("free and unencumbered software",), """
        this is free and unencumbered software released into the public domain anyone is free to copy modify publish use
        compile sell or distribute this software"""),
    ("zlib", ("permission is granted to anyone to use this software",), """
        permission is granted to anyone to use this software for any purpose including commercial applications and to alter
        it and redistribute it freely subject to the following restrictions"""),
)


def spaced_words(text: Column) -> Column:
    """Lower-cased words, each with one space before it, and a space at the end."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(F.lower(text), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def word_weights(present: DataFrame, known: list[str]) -> dict[str, float]:
    """Inverse document frequency of the ``known`` words; ``present`` lists those of each text."""
    counts = {r["word"]: r["count"] for r in present.select(F.explode("present").alias("word")).groupBy("word").count().collect()}
    n = present.count()
    return {w: log((n + 1) / (counts.get(w, 0) + 1)) + 0.01 for w in known}


def scan_licences(docs: DataFrame, notices=NOTICES, rare_words: int = 5, enough: float = 0.6, slack: int = 4) -> DataFrame:
    """Licence labels of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (where the first and last of them begin, in words
    from 0), ``base_labels``, ``labels`` (with those of the notices; both sorted and
    comma-joined, empty if there are none) and ``score``: 1 with a fixed phrase, else
    the largest share of a notice's weight that was found. Of each notice the rarest
    words are indexed, ``rare_words`` or half of them if that is more. They may stand up
    to ``slack`` words nearer or farther from each other than in the notice. A NULL text
    counts as empty; repeated rows are reported as often as they occur.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), spaced_words(F.coalesce(docs["text"], F.lit(""))).alias("words"))
    known = sorted({w for _, _, notice in notices for w in notice.split()})
    keys = sorted({key for _, phrases, _ in notices for key in phrases})

    words = F.col("words")
    places = {p: F.when(F.contains(words, F.lit(f" {p} ")), F.split(words, f" (?={p} )", -1)) for p in PHRASES}
    n_words = _spaces(words) - 1
    marked = F.transform(F.split(words, " "), lambda w, i: F.struct(w.alias("word"), (i - 1).alias("place")))
    facts = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        n_words.alias("n_words"),
        reduce(add, [F.coalesce(F.size(p) - 1, F.lit(0)) for p in places.values()]).cast("long").alias("n_base"),
        F.least(*[_spaces(p[0]) for p in places.values()]).alias("first_word"),
        F.greatest(*[n_words - _spaces(F.element_at(p, -1)) for p in places.values()]).alias("last_word"),
        F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(PHRASES[name])) for name, p in places.items()])).alias("base"),
        F.array_compact(F.array(*[F.when(F.contains(words, F.lit(f" {k} ")), F.lit(k)) for k in keys])).alias("keys"),
        "words",
    )
    terms = F.array(*map(F.lit, known))
    hits = F.when(F.size("keys") > 0, F.filter(marked, lambda m: F.array_contains(terms, m["word"])))
    present = F.array_intersect(F.split("words", " "), terms)
    facts = pin(facts.select("*", hits.alias("hits"), present.alias("present")).drop("words"), "licence-words")

    weights = word_weights(facts, known)
    index = []
    for number, (label, phrases, notice) in enumerate(notices):
        ranked = sorted(enumerate(notice.split()), key=lambda p: -weights[p[1]])
        rarest = ranked[: max(rare_words, len(ranked) // 2)]
        total = sum(weights[w] for _, w in rarest)
        index += [(w, number, label, list(phrases), at, weights[w] / total) for at, w in rarest]
    # Beginnings up to ``slack`` words apart share at least one of two neighbouring stretches.
    near = F.floor((F.col("hit.place") - F.col("at")) / (slack + 1))
    # A few rows for each notice.
    index_rows = docs.sparkSession.createDataFrame(index, "word string, notice int, label string, phrases array<string>, at int, share double")
    matches = (
        facts.select("row", "keys", F.explode("hits").alias("hit"))
        .join(F.broadcast(index_rows), F.col("hit.word") == F.col("word"))
        .where(F.size(F.array_except("phrases", "keys")) == 0)
        .select("row", "notice", "label", "at", "share", F.explode(F.array(near, near + 1)).alias("near"))
        .distinct()
        .groupBy("row", "notice", "label", "near")
        .agg(F.sum("share").alias("share"))
        .where(F.col("share") >= enough)
        .groupBy(F.col("row").alias("_row"))
        .agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
    )
    return facts.join(matches, F.col("row") == F.col("_row"), "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0))).alias("score"),
    )
