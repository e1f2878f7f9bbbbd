"""Every operator takes NULLs, empty and long texts, copies, repeated rows, clashing names and empty tables."""

import pytest
from pyspark.sql import functions as F

from razao.llm import decontamination, embeddings, importance, licences, linededup, packing, sharding, simhash, substrings, toxicity

LABELS = "doc_id long, quality int, toxic int"
ITEMS = "item_id long, text string"


def operators(spark, tokenizer):
    labels = spark.createDataFrame([(3, 1, 0), (6, 0, 1), (7, None, None), (None, 1, 1)], LABELS)
    items = spark.createDataFrame([(1, "all rights reserved"), (2, None), (None, "one"), (3, "")], ITEMS)
    return {
        "importance": lambda d: importance.importance_resampling(d, labels),
        "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.fit_toxicity(d, labels)),
        "simhash": simhash.simhash_duplicates,
        "licences": licences.scan_licences,
        "shards": sharding.shard_documents,
        "passages": substrings.remove_repeated_passages,
        "lines": linededup.remove_repeated_lines,
        "benchmark": lambda d: decontamination.find_benchmark_texts(d, items),
        "packing": lambda d: packing.pack_documents(d, tokenizer).where("piece = 0"),
    }


NAMES = ["importance", "toxicity", "simhash", "licences", "shards", "passages", "lines", "benchmark", "packing"]


@pytest.mark.parametrize("name", NAMES)
def test_one_result_for_each_row(spark, tokenizer, odd_docs, name):
    operator = operators(spark, tokenizer)[name]
    result = operator(odd_docs)
    expected = sorted(odd_docs.select("doc_id").collect(), key=str)
    assert sorted(result.select("doc_id").collect(), key=str) == expected


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, tokenizer, odd_docs, name):
    assert operators(spark, tokenizer)[name](odd_docs.limit(0)).count() == 0


def test_filters_keep_columns_and_unnamed_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "all rights reserved")], ITEMS)
    left = decontamination.drop_contaminated(odd_docs, items)
    assert left.columns == odd_docs.columns
    assert left.count() == odd_docs.count() - 1
    first = simhash.keep_first_of_similar(odd_docs)
    assert first.columns == odd_docs.columns
    ids = {r["doc_id"] for r in first.collect()}
    assert {0, 3, 6, 7, None} <= ids and not ids & {1, 2, 4, 8}


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [0.0, 1.0], 1), (5, [1.0, 0.0], 2), (6, None, 1),
        (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [1.0, 0.0], None), (12, [], 1),
        (13, [1.0, 0.0, 0.0], 1), (14, [1e300, 1e299], 1),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_duplicate_vectors(vectors).collect()}
    linked = {1, 2, 3, 14}
    assert found == {i: (3, 1) if i in linked else (0, i) for i in range(1, 15)}
    assert embeddings.near_duplicate_vectors(vectors.limit(0)).agg(F.count("*")).first()[0] == 0
