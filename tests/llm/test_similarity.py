"""Similar documents against a comparison of all pairs of small texts."""

import random
import re

import numpy as np
import pytest

from viewrank.llm import similarity
from viewrank.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def all_pairs(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= (least[a], least[b]) != (m, m)
            least[a] = least[b] = m
    return {(i, len(sets[i]), least[i]) for i in texts}


def made_up_texts(seed, n):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    passage = [word() for _ in range(30)]
    texts = {0: None, 1: "", 2: "One two", 3: "one TWO", 4: "one", 5: " \n"}
    sources = [[word() for _ in range(rng.randrange(5, 120))] for _ in range(12)]
    while len(texts) < n:
        words = list(rng.choice(sources))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = word()
        if rng.random() < 0.3:
            words += passage
        texts[len(texts)] = " ".join(words)
    return texts


def test_groups_equal_all_pairs(spark, monkeypatch):
    texts = made_up_texts(2, 260)
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, set_id int").repartition(4)
    want = all_pairs(texts)
    assert len({c for *_, c in want}) < len(want) - 40
    assert {tuple(r) for r in similarity.similar_documents(spark, docs).collect()} == want
    monkeypatch.setattr(similarity, "CELL_TOKENS", 1500)  # so that large families are split
    assert {tuple(r) for r in similarity.similar_documents(spark, docs).collect()} == want


def test_texts_with_one_phrase_in_common_are_not_compared(spark, monkeypatch):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    phrase = words(40)
    texts = {i: " ".join(phrase + words(30)) for i in range(80)}
    texts[80] = texts[3] + " end"
    monkeypatch.setattr(similarity, "CELL_TOKENS", 500)
    monkeypatch.setattr(similarity, "FREQUENT_TOKENS", 0)  # the phrase isn't known as frequent, so it joins all texts
    compared, cells = [], similarity._cells

    def counted(members):
        compared.append(cells(members).count())
        return cells(members)

    monkeypatch.setattr(similarity, "_cells", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in similarity.similar_documents(spark, docs).collect()} == all_pairs(texts)
    assert compared == [2]


@pytest.mark.parametrize("percent", [50, 70, 75, 80, 85, 95])
def test_linked_sets_have_an_equal_slot_that_counts(percent):
    rng = np.random.default_rng(6)
    for n in [*range(1, 60), 150, 256, 300, 500, 511, 512, 900, 1023, 3000]:
        for _ in range(8):
            larger = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            # The partner with as many differences as a link allows.
            gone = max(g for g in range(n + 1) if 100 * (n - g) >= percent * n)
            sets = [larger, np.sort(rng.permutation(larger)[gone:])]
            if len(sets[1]):
                first = np.append(0, np.cumsum([len(s) for s in sets]))
                common = rng.random(first[-1]) < rng.choice([0, 0.5, 1])
                keys, owner, counts = similarity.set_slots(np.concatenate(sets), first, percent, common)
                assert gone == 0 or np.intersect1d(keys[(owner == 0) & counts], keys[owner == 1]).size


@pytest.mark.parametrize("percent", [50, 80])
def test_sets_that_differ_in_exchanged_tokens_meet(percent):
    rng = np.random.default_rng(7)
    for n in (300, 500, 511, 1000, 2047):
        tokens = np.unique(rng.integers(0, 2**63, 2 * n).astype(np.uint64))
        rng.shuffle(tokens)
        gone = max(g for g in range(n) if 100 * (n - g) >= percent * (n + g))
        sets = [np.sort(tokens[:n]), np.sort(tokens[gone : n + gone])]
        keys, owner, counts = similarity.set_slots(np.concatenate(sets), np.array([0, n, 2 * n]), percent, np.zeros(2 * n, bool))
        assert np.intersect1d(keys[(owner == 0) & counts], keys[owner == 1]).size


def test_repeated_rows_and_empty_table(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (6, "A b c d e"), (7, None)]
    found = similarity.similar_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(5, 2, 5), (5, 2, 5), (6, 2, 5), (7, 0, 7)]
    assert similarity.similar_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("task_edges", [20, 500_000])
def test_components_of_chains_and_stars(spark, task_edges):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300)]
    found = {r.node: r.component for r in components(spark, spark.createDataFrame(edges, "x long, y long"), task_edges).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}


def test_groups_that_cannot_link_stay_apart():
    sets = [np.arange(k * 10, k * 10 + 50, dtype=np.uint64) for k in range(40)]
    assert similarity.linked_pairs(sets, np.zeros(40, np.int64), np.zeros(40, np.int64), 85) == []
    assert len(similarity.linked_pairs(sets, np.zeros(40, np.int64), np.zeros(40, np.int64), 60)) == 39
