"""The pair and phrase searches find exactly what comparing everything finds, on made-up texts."""

import random
from hashlib import sha256

import numpy as np
import pytest

from razao.llm import decontamination, linededup, packing, simhash, substrings
from razao.llm.components import spanning_links
from razao.llm.fmindex import FMIndex
from razao.llm.sharding import balanced_shards, minimax_cuts
from razao.llm.tokens import CachedEncoder


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    base = [[f"w{rng.randrange(900)}" for _ in range(rng.randrange(0, 260))] for _ in range(12)]
    rows = []
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            if words:
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        rows.append((i, " ".join(words[rng.choice([0, 0, 30]) :])))
    return rows


def test_repeated_passages(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    seen, expected = set(), {}
    for i, text in docs:
        words = text.split()
        windows = [tuple(words[a : a + 50]) for a in range(len(words) - 49)]
        gone = {a + k for a, w in enumerate(windows) if w in seen for k in range(50)}
        seen |= set(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = len(gone), sha256(kept.encode()).hexdigest()
    for shard_words in (200_000, 700):  # the second deals one group into several shards
        got = substrings.remove_repeated_passages(frame, shard_words=shard_words).collect()
        assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in got} == expected


def test_repeated_lines(spark):
    rng = random.Random(4)
    base = [[f"line {rng.randrange(10**6)}" for _ in range(n)] for n in (2, 3, 5, 6, 10, 40)]
    texts = [[f"a{i}", *rng.choice(base), f"b{i}", *rng.choice(base)][rng.randrange(2) :] for i in range(60)]
    texts += [["x", "x", "x"], ["x", "x"], ["new", "x"], [*base[2]]]
    seen, expected = set(), {}
    for i, lines in enumerate(texts):
        gone = set()
        for a, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen and not (i == 60 and a == 1):  # the overlapping pair of the first run of x
                gone |= {a, a + 1}
            seen.add(pair)
        expected[i] = "\n".join(line for a, line in enumerate(lines) if a not in gone)
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(texts)]
    got = linededup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected


def test_blank_lines_around_repeated_passages(spark):
    rows = [(1, "\n\na\n\nb\nc"), (2, "new\na\n\nb\n\nend\n"), (3, "\n \na\n\nb\n"), (4, "a\n\n"), (5, None)]
    got = linededup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "new\nend\n", 3: "", 4: "a\n\n", 5: None}


def test_equal_passages_are_cut_alike(spark):
    """Most chunks of a long passage are the same whatever stands before it, and none has a single line."""
    passage = [f"line {i * 7919 % 1009}" for i in range(90)]
    rows = [(i, "\n".join([f"new {j}" for j in range(i)] + passage)) for i in range(4)]
    found = linededup.line_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("chunk").collect()
    chunks = [{r["hash"] for r in found if r["id"]["doc"] == i} for i in range(4)]
    assert min(r["n"] for r in found) >= 2 and len(set.intersection(*chunks)) > 0.8 * len(chunks[0]) > 15


def test_different_texts_with_one_id(spark):
    rows = [(1, "a\nb\nc"), (2, "x\na\nb"), (2, "q\nr\ns"), (2, "q\nr\ns")]
    got = linededup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in got) == ["a\nb\nc", "q\nr\ns", "q\nr\ns", "x"]


def test_fingerprint_groups(spark, docs):
    got = {r["doc_id"]: r for r in simhash.simhash_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    prints = np.array([int(got[i]["fingerprint"], 16) for i, _ in docs], np.uint64)
    label = np.arange(len(docs))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    for _ in docs:
        label = np.where(near, label, len(docs)).min(1)
    assert [got[i]["component_id"] for i, _ in docs] == label.tolist()


def test_benchmark_spans(spark, docs):
    items = [(1, docs[5][1]), (2, docs[40][1][:60]), (3, "w1")]
    found = decontamination.find_benchmark_texts(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block_bytes=400
    )
    for r in found.collect():
        words, hit, names = docs[r["doc_id"]][1].split(), set(), set()
        for item, text in items:
            phrase = text.split()
            width = min(10, len(phrase))
            windows = {tuple(phrase[a : a + width]) for a in range(len(phrase) - width + 1)} if phrase else set()
            for a in range(len(words) - width + 1):
                if tuple(words[a : a + width]) in windows:
                    hit |= set(range(a, a + width))
                    names.add(str(item))
        assert (r["n_hit"], r["items"]) == (len(hit), sorted(names))


def test_edited_benchmark_copies(spark):
    rng = random.Random(8)
    item = [f"w{i}" for i in range(45)]
    edited = [f"n{i}" if i % 9 == 4 else w for i, w in enumerate(item)]
    # Other documents hold the replaced words, more or less often.
    rows = [(0, edited), (1, item[:22]), (2, item[22:])] + [(i, [rng.choice(item) for _ in range(30)]) for i in range(3, 40)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = [
        {r["doc_id"]: r["near"] for r in decontamination.find_benchmark_texts(docs.repartition(n, "doc_id"), items).collect()} for n in (1, 40)
    ]
    assert found[0] == found[1] and found[0][0] == ["1"]


def test_full_text_index():
    rng = np.random.default_rng(1)
    for _ in range(60):
        depth, kinds = int(rng.integers(1, 9)), int(rng.integers(1, 5))
        texts = [rng.integers(1, kinds + 1, int(rng.integers(0, 30))) for _ in range(4)]
        index = FMIndex(np.concatenate([np.append(t, 0) for t in texts]), np.repeat(range(4), [len(t) + 1 for t in texts]), depth)
        query = rng.integers(0, kinds + 2, 40)
        at, owner = index.full_matches(query, np.array([40]), np.array([40]))
        expected = {}
        for a in range(41 - depth):
            for i, t in enumerate(texts):
                if any((t[b : b + depth] == query[a : a + depth]).all() for b in range(len(t) - depth + 1)):
                    expected.setdefault(a, i)
        assert dict(zip(at.tolist(), owner.tolist())) == expected


def test_packing_plan_fills_sequences():
    rng = random.Random(5)
    for capacity, n in ((12, 60), (7, 9), (100, 2000), (1, 3)):
        sizes = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(n)]
        counts = {s: sizes.count(s) for s in set(sizes)}
        plan, filled = packing.plan_packing(counts, capacity), {}
        for length, count, each, first, offset in plan.stretches:
            for i in range(count):
                filled.setdefault(first + i // each, []).append((offset + i % each * length, length))
        assert sorted(length for x in filled.values() for _, length in x) == sorted(sizes)
        for places in filled.values():
            ends = [0, *(offset + length for offset, length in sorted(places))]
            assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= capacity
        assert len(filled) <= 1.15 * sum(sizes) / capacity + 1


def test_smallest_capacity():
    assert minimax_cuts([7, 2, 5, 10, 8], 2) == [3, 5]
    assert minimax_cuts([], 3) == []


def test_large_groups_leave_the_other_shards_equal():
    for large in ([1], [8], [12], [14], [20], [30], [8, 8], [12, 13], [30, 20], [30, 1], [11] * 9):
        for at in (0, 270, 2500, 4000):
            small = 5000 * (100 - sum(large)) // 100
            sizes = [10] * small
            sizes[at:at] = [500 * share for share in large]
            shards = balanced_shards(sizes, 8)
            totals = [sum(s for s, i in zip(sizes, shards) if i == shard) for shard in range(8)]
            held = {shard: max([s for s, i in zip(sizes, shards) if i == shard], default=0) for shard in range(8)}
            rest = [t for shard, t in enumerate(totals) if held[shard] <= sum(sizes) / 8 and sum(large) < 99]
            assert sum(totals) == sum(sizes) and (not rest or max(rest) <= 1.05 * min(rest)), (large, at, totals)
            assert min(totals) > 0


def test_shards_of_few_or_no_atoms():
    assert balanced_shards([], 3) == [] and sorted(balanced_shards([5, 5, 5], 3)) == [0, 1, 2]
    assert len(set(balanced_shards([5, 5], 8))) == 2 and max(balanced_shards([1, 2, 3, 4], 2)) == 1


def test_spanning_links_connect_groups():
    a, b = spanning_links(5, [(np.array([3, 1]), np.array([4, 4]))])
    assert sorted(zip(a.tolist(), b.tolist())) == [(3, 1), (4, 1)]


def test_tokens_equal_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    plain, cached = Tokenizer.from_file(tokenizer), CachedEncoder(tokenizer)
    for text in ("", "  ", "it's a test, don't.", "a \n b\n  c   d", "x  ", "Émile 日本 12ab <|endoftext|> y", "<|endoftext|><|endoftext|>a <|endoftext", "　z \x1c q\x85"):
        assert np.frombuffer(cached.encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_segments_look_up_only_benchmark_texts_that_they_may_hold():
    terms = [np.arange(20 * i, 20 * i + 15) for i in range(4)]
    totals = np.ones(80, np.int64)
    totals[:5] = 0
    items = [(str(i), t, *decontamination._rarest(totals, t, 5)) for i, t in enumerate(terms)]
    directory = decontamination.Directory(items, totals, 10)
    assert directory.of(np.arange(15, 20, dtype=np.int32)) == []
    assert directory.of(np.arange(20, 55, dtype=np.int32)) == [1, 2]
    assert directory.of(np.zeros(0, np.int32)) == []
