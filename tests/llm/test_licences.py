"""Licence notices: fixed phrases against a direct search, changed notices and near misses."""

import random
import re

from razao.llm.licences import NOTICES, PHRASES, scan_licences


def scan(spark, texts):
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r for _, r in sorted((r["doc_id"], r) for r in rows)]


def test_fixed_phrases(spark):
    rng = random.Random(4)
    parts = ["CC", "by", "BY-", "cc by", "General", "public license", "all rights", "reserved.", "é", "...", "\n", "cc  by cc by"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(300)]
    for text, found in zip(texts, scan(spark, texts)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert (found["n_words"], found["n_base"]) == (len(words), len(places))
        assert (found["first_word"], found["last_word"]) == (min(at, default=None), max(at, default=None))
        assert found["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_whole_and_changed_notices(spark):
    rng, texts = random.Random(6), []
    for _, phrases, notice in NOTICES:
        words = notice.split()
        begins = [(i, len(p.split())) for p in phrases for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        kept = {i + j for i, n in begins for j in range(n)}
        changed = [w if i in kept or rng.random() > 0.15 else "other" for i, w in enumerate(words)]
        changed.insert(min(kept), "really")
        texts += [" ".join(["before", *words, "after"]), " ".join(changed)]
    found = scan(spark, texts + ["prose about nothing in particular"] * 200)
    for i, (label, _, notice) in enumerate(NOTICES):
        assert label in found[2 * i]["labels"].split(","), notice
        if len(notice.split()) > 12:
            assert label in found[2 * i + 1]["labels"].split(","), texts[2 * i + 1]
    assert {r["labels"] for r in found[2 * len(NOTICES) :]} == {""}


def test_near_misses(spark):
    texts = [
        "licensed under the gnu general public license version 2",
        "licensed under the apache license version 1 1",
        "we read about the mit license and how often it is used",
        "permission to use the pool for any purpose with or without fee ends today",
        "permission is hereby granted to park a car here free of charge",
        "the software of source and binary forms was discussed",
    ]
    assert [r["labels"] for r in scan(spark, texts + ["prose about nothing in particular"] * 200)][: len(texts)] == ["gpl", "", "", "", "", ""]
