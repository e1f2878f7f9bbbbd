"""What the toxicity model learns, on held-out rows. All texts are made up."""

import random

from razao.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int"


def rows(n, seed, label):
    """Texts of 20 neutral words; some also hold the mention of a group, some a mild insult."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        group, insult = rng.random() < 0.4, rng.random() < 0.1
        words = [f"word{rng.randrange(300)}" for _ in range(20)] + ["islanders"] * group + ["stupid"] * insult
        rng.shuffle(words)
        out.append((i, " ".join(words), int(label(group, insult))))
    return out


def test_an_insult_is_toxic_only_beside_a_group(spark):
    known = spark.createDataFrame(rows(4000, 1, lambda group, insult: group and insult), SCHEMA).coalesce(2)
    machine = toxicity.fit_toxicity(known.drop("toxic"), known.drop("text"))
    fresh = rows(2000, 2, lambda group, insult: group and insult)
    scores = toxicity.toxicity_scores(spark.createDataFrame(fresh, SCHEMA).coalesce(2), machine).collect()
    assert [int(r["score"] >= 0.5) for r in sorted(scores)] == [r[2] for r in fresh]


def test_plain_insults_and_chance(spark):
    known = spark.createDataFrame(rows(3000, 3, lambda group, insult: insult), SCHEMA).coalesce(2)
    machine = toxicity.fit_toxicity(known.drop("toxic"), known.drop("text"))
    texts = spark.createDataFrame([(1, "You are STUPID"), (2, "islanders"), (3, ""), (4, None)], "doc_id long, text string")
    assert [r["score"] >= 0.5 for r in sorted(toxicity.toxicity_scores(texts, machine).collect())] == [True, False, False, False]
    rng = random.Random(4)
    chance = spark.createDataFrame(rows(2000, 5, lambda *_: rng.random() < 0.3), SCHEMA).coalesce(2)
    assert len(toxicity.fit_toxicity(chance.drop("toxic"), chance.drop("text")).terms) <= 5
