"""Repeated passages and exact search against plain versions over small inputs."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from viewrank.llm import repeats, topk
from viewrank.llm.repeats import remove_repeats
from viewrank.llm.topk import search_blocks, top_k


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()


def made_up_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeéüß", k=rng.randrange(2, 8)))
    passages = [" ".join(word() for _ in range(n)) for n in (20, 39, 41, 60, 150)]
    texts = [None, "", "x" * 199, "x" * 200, "x" * 230, "ab" * 400, "short", "short"]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts.append(" ".join(word() for _ in range(rng.randrange(1, 60))))
            if rng.random() < 0.5:
                passage = rng.choice(passages)
                cut = rng.randrange(len(passage) // 2)
                parts.append(passage[cut:] if rng.random() < 0.5 else passage)
        texts.append(" ".join(parts))
    return texts + texts[20:24]


def test_removed_bytes_equal_a_plain_search(spark):
    for seed, length in ((1, 200), (2, 50), (3, 20)):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int").repartition(5)
        found = {r.doc_id: tuple(r[c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for r in remove_repeats(docs, length).collect()}
        for i, want in enumerate(plain(texts, length)):
            assert found[i] == want, (seed, i, texts[i])


def test_seeds_with_many_surroundings_are_dealt_to_several_cells(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SEED_KINDS", 3)
    for seed, length in ((1, 200), (3, 20)):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
        found = {r.doc_id: tuple(r[c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for r in remove_repeats(docs, length).collect()}
        assert found == dict(enumerate(plain(texts, length)))


def test_surroundings_arrive_once_for_all_copies(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts) for _ in range(1 + 30 * (i == 7))], "key long, text string").repartition(4)
    first_runs = [(i, int(repeats.Suffixes([t.encode()], 200).at[0]), 1) for i, t in enumerate(texts)]
    for kinds, most in ((2, 1), (5 * repeats.SEED_KINDS, 5)):
        rows = spark.createDataFrame([(*r, kinds) for r in first_runs], "key long, place int, n long, kinds long")
        dealt = Counter(r.reads for r in repeats._surroundings(rows, docs, 200).collect())
        assert len(dealt) == 20 and max(dealt.values()) == most


def test_remaining_text(spark):
    rng = random.Random(0)
    shared = "".join(rng.choices("abcdefgh ", k=250))
    docs = spark.createDataFrame([(1, "one " + shared + " two"), (2, "three" + shared), (3, None), (4, "four")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(docs).collect()} == {1: "one  two", 2: "three", 3: None, 4: "four"}
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_top_k_equals_scoring_every_pair(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 960)] + [(1000, None), (1001, [None] * 8), (1002, [math.nan] * 8), (1003, [math.inf] * 8), (None, [9.0] * 8), (1100, [1e30] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    valid = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in vectors.collect() if r.vec_id is not None and r.vec_id < 1000 or r.vec_id == 1100}
    want = set()
    for q in (i for i in valid if i % 100 == 0):
        scores = sorted((-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(valid[q], v)))), i) for i, v in valid.items() if i != q)
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in top_k(vectors, F.col("vec_id") % 100 == 0).collect()} == want


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (3, [2.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(vectors, F.col("vec_id") % 100 == 0).collect()] == [(0, 1, 3, 2 * 1024 * 1024)]
    assert top_k(vectors.where("vec_id > 9"), F.col("vec_id") % 100 == 0).count() == 0


def test_top_k_skips_blocks_that_cannot_hold_a_result(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1000, (40, 16))
    vectors = np.floor(np.repeat(centres, 250, axis=0) + rng.normal(0, 30, (10_000, 16)))[rng.permutation(10_000)]
    ids = rng.permutation(10_000)
    products, scored = topk._products, []
    monkeypatch.setattr(topk, "_products", lambda a, b: scored.append(len(a) * len(b)) or products(a, b))
    row, found, scores = search_blocks(ids, vectors, ids[:100], vectors[:100], 10)
    assert sum(scored) < 100 * 10_000 / 4
    every = (vectors[:100] @ vectors.T).astype(int)
    for q in range(100):
        want = sorted((-s, i) for s, i in zip(every[q].tolist(), ids.tolist()) if i != ids[q])[:10]
        assert [(-s, i) for s, i in zip(scores[row == q].tolist(), found[row == q].tolist())] == want
