"""Which documents importance resampling keeps, and the whole preparation. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from razao.llm import importance

GOOD = "the river runs past old mills where people grind corn and talk of rain".split()
JUNK = "click here buy now free offer win cash prize limited deal subscribe".split()


def text(rng, words, n=60):
    return " ".join(rng.choice(words) + str(rng.randrange(4)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Ids of about 2^60 that a double can't hold; even ones are good; the first 100 are labelled."""
    rng = random.Random(6)
    rows = [(2**60 + i, text(rng, JUNK if i % 2 else GOOD)) for i in range(300)]
    labels = [(i, 1 - i % 2) for i, _ in rows[:100]]
    docs = spark.createDataFrame([*rows, (None, text(rng, GOOD))], "doc_id long, text string").coalesce(2)
    return docs, spark.createDataFrame(labels, "doc_id long, quality int")


def test_documents_like_the_target_are_kept(corpus):
    docs, labels = corpus
    found = importance.importance_resampling(docs, labels).where("doc_id is not null").collect()
    right = [r["kept"] == (r["doc_id"] % 2 == 0) for r in found]
    assert len(right) == 300 and np.mean(right) > 0.97
    kept = importance.keep_important(docs, labels).where("doc_id is not null")
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in found if r["kept"]}


def test_a_fixed_number_is_drawn_by_noisy_weight(corpus):
    docs, labels = corpus
    model = importance.fit_importance_model(docs, labels)
    scored = importance.importance_weights(docs, model).orderBy(F.desc("noisy_weight")).limit(20).collect()
    drawn = importance.importance_resampling(docs, labels, keep=20).where("kept").collect()
    assert {r["doc_id"] for r in drawn} == {r["doc_id"] for r in scored}


def test_whole_preparation(spark, tmp_path, tokenizer):
    rng = random.Random(7)
    good = {i: text(rng, GOOD, 80) for i in range(0, 120, 2)}
    junk = {i: text(rng, JUNK, 80) for i in range(1, 121, 2)}
    leaked = "a question of the benchmark asks which of these nine mills is the oldest one on the river"
    notice = "all pages of this book\nmay be copied by anyone"
    good[0] = f"{good[0]}\n{notice}"
    special = {200: good[2], 202: f"{good[4]} {leaked} {good[6]}", 204: f"{text(rng, GOOD, 80)}\n{notice}"}
    rows = [(i, t, "en", "made-up", len(t)) for i, t in (good | junk | special).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    known = [(i, int(i in good)) for i in [*good, *junk] if i < 60]
    spark.createDataFrame(known, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    library, texts = Tokenizer.from_file(tokenizer), {}
    for p in pieces:
        ids = p["ids"] if isinstance(p["ids"], list) else np.frombuffer(p["ids"], np.uint32).tolist()
        texts[p["doc_id"]] = texts.get(p["doc_id"], []) + ids
    decoded = {i: library.decode(ids[:-1], skip_special_tokens=False) for i, ids in texts.items()}
    assert len(set(good) - set(decoded)) <= 2
    assert not set(decoded) & (set(junk) | {200, 202})
    assert decoded[0] == good[0] and decoded[204] == special[204].split("\n")[0]
