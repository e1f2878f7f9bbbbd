"""Whitening, hard negatives and SentencePiece ids equal a direct computation; odd rows have a defined result."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from razao.llm import hardnegatives, pieces, whitening

VECTORS = "vec_id long, embedding array<double>, label int, row long, size string, x int"


def rows_of(spark, rows):
    """Made-up vectors beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], VECTORS)


def odd_vectors(size):
    nan = float("nan")
    return [(900, None, 1), (901, [nan] * size, 1), (902, [None] * size, 1), (903, [], 1), (904, [1.0] * (size + 1), 1)]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 90)) @ np.diag(np.linspace(3, 1, 90)) + 5
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(0, x[0].tolist(), 0), (None, x[1].tolist(), 0)]
    found, fit = whitening.whiten_vectors(rows_of(spark, rows + odd_vectors(90)).repartition(5), components=10)
    found = found.toPandas()
    whole = np.floor(64 * np.vstack([x, x[:2]])).astype(int)
    centred = whole - whole.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(whole))
    expected = centred @ directions[:, ::-1][:, :10] / np.sqrt(values[::-1][:10])
    assert len(found) == fit.rows == 602 and found.vec_id.isna().sum() == 1 and fit.identity_error < 1e-10
    one = found.dropna().drop_duplicates("vec_id").sort_values("vec_id")
    assert np.allclose(np.abs(np.stack(one.whitened)), np.abs(expected[:600]), atol=1e-8)
    deviations = ((602 * whole - whole.sum(0)).astype(object) ** 2).sum(1)
    assert [int(d) for d in one.deviation] == deviations[:600].tolist()


def test_whitening_without_variance(spark):
    same = rows_of(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])
    assert [r["whitened"] for r in whitening.whiten_vectors(same)[0].collect()] == [[], []]
    line = rows_of(spark, [(i, [float(i), 2.0 * i, 0.0], 0) for i in range(4)])
    assert {len(r["whitened"]) for r in whitening.whiten_vectors(line)[0].collect()} == {1}
    assert whitening.whiten_vectors(same.limit(0))[0].count() == 0


def test_products_from_subset_sums():
    rng = np.random.default_rng(3)
    for size, largest in ((1, 1), (13, 300), (64, 2**25)):
        a, x = (rng.integers(-largest, largest + 1, (n, size)) for n in (5, 1500))
        assert (hardnegatives.inner_products(a, hardnegatives.bit_planes(x)) == a @ x.T).all()


def test_pairs_that_reach_a_score_are_found_by_the_highest_planes():
    rng = np.random.default_rng(5)
    for size, largest in ((1, 1), (13, 300), (64, 150), (64, 2**25)):
        a, x = (rng.integers(-largest, largest + 1, (n, size)) for n in (5, 1500))
        scores = a @ x.T
        for share in (0, 0.5, 0.99, 1):  # all pairs, many, few, and each anchor's best
            least = np.quantile(scores, share, axis=1, method="lower").astype(np.int64)
            i, at, found = hardnegatives.Candidates(x).reaching(a, least)
            assert sorted(zip(i, at)) == sorted(zip(*np.nonzero(scores >= least[:, None]))) and (found == scores[i, at]).all()


def test_hard_negatives(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(8, 12))[rng.integers(0, 8, 300)] + 0.4 * rng.normal(size=(300, 12))
    x[40:60] = x[40]  # ties
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)] + [(299, x[299].tolist(), 2)]
    unused = odd_vectors(12) + [(None, x[0].tolist(), 1), (905, x[0].tolist(), None), (906, [1e9] * 12, 1)]
    frame = rows_of(spark, rows + unused)
    got = hardnegatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, block_rows=37).collect()
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole, expected = np.floor(256 * np.array([r[1] for r in rows])).astype(int), []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            expected += [(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(near[:3], 1)]
    assert len(expected) > 100 and sorted(map(tuple, got)) == sorted(expected)
    assert sorted(hardnegatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()) == sorted(got)
    assert hardnegatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_sentencepiece_library(model):
    library = SentencePieceProcessor(model_file=model)
    texts = ["", " ", "  ", "a", " a", "a ", "a  ", "  a   b c ", "▁a▁ ▁b", "a\n\n  b\tc", "日本 語🙂 🙂é", "x\x00 y", "<s> </s> <unk> <0x41>", "many words, many words"]
    assert pieces.segment(texts, pieces.piece_model(model)).to_pylist() == library.encode(texts)


def test_every_text_is_encoded_and_decoded(spark, odd_docs, model):
    encoded = pieces.encode_texts(odd_docs, model)
    assert sorted(encoded.select("doc_id").collect(), key=str) == sorted(odd_docs.select("doc_id").collect(), key=str)
    texts = {r["doc_id"]: r["text"] for r in pieces.decode_ids(encoded, model).collect()}
    assert texts == {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    assert pieces.decode_ids(pieces.encode_texts(odd_docs.limit(0), model), model).count() == 0
