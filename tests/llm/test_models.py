"""The language model and the toxicity models on made-up texts, held-out texts included."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from viewrank.llm import languagemodel
from viewrank.llm.languagemodel import FAILURE_WEIGHT, language_model_scores
from viewrank.llm.toxicity import fit_models, toxicity_scores


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_scores_equal_a_plain_model(spark, monkeypatch):
    rng = random.Random(1)
    texts = {i: " ".join(rng.choices(["The", "the", "cat", "sat", "É", "on", f"w{i}"], k=rng.randrange(30))) for i in range(200)} | {500: None, 501: ""}
    training = [tokens(t) for i, t in texts.items() if i % 3]
    single = Counter(t for x in training for t in x)
    pair = Counter(p for x in training for p in zip(["<"] + x, x))
    triple = Counter(p for x in training for p in zip(["<", "<"] + x, ["<"] + x, x))
    total, types = sum(single.values()), len(single)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string").repartition(3)
    for block_bytes, order in ((languagemodel.BLOCK_BYTES, {}), (700, {}), (700, {"order": 2})):
        monkeypatch.setattr(languagemodel, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(languagemodel, "STRETCH", min(block_bytes // 100, languagemodel.STRETCH))
        rows = language_model_scores(docs, F.col("doc_id") % 3 == 0, **order).collect()
        assert {r.doc_id for r in rows} == set(texts)
        for r in rows:
            x = tokens(texts[r.doc_id])
            chances = [(single[t] + 1) / (total + types + 1) for t in x]
            states = [len(training) if s == "<" else single[s] for s in ["<"] + x[:-1]]
            weights = [(pair[p] + FAILURE_WEIGHT * c) / (s + FAILURE_WEIGHT) for p, c, s in zip(zip(["<"] + x, x), chances, states)]
            if not order:  # two words of context, if nothing else is asked for
                states = [len(training) if s == ("<", "<") else pair[s] for s in zip(["<", "<"] + x, ["<"] + x[:-1])]
                weights = [(triple[p] + FAILURE_WEIGHT * c) / (s + FAILURE_WEIGHT) for p, c, s in zip(zip(["<", "<"] + x, ["<"] + x, x), weights, states)]
            score = sum(map(math.log10, weights))
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 3 == 0, len(x), sum(single[t] > 0 for t in x), total)
            assert math.isclose(r.base_score, sum(map(math.log10, chances)), rel_tol=1e-9)
            assert math.isclose(r.score, score, rel_tol=1e-9)


def test_empty_table_and_no_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.n_known for r in language_model_scores(docs, F.lit(True)).collect()] == [0, 0]
    assert language_model_scores(docs.limit(0), F.lit(True)).count() == 0


def test_rare_words_tell_the_toxicity_models_apart(spark):
    # Made-up words that stand for abuse, each in one text only.
    rows = [(f"one two zugrok{c}", 1) for c in "abcdefgh"] + [("one two three", 0)] * 8
    gains, _ = fit_models(spark.createDataFrame(rows, "text string, toxic int")).gains([b"zugroka", b"zugrokx", b"three"])
    assert gains[0] > 1 and gains[1] > 1 and gains[2] < 0


def test_held_out_toxic_texts_are_found(spark):
    rng = random.Random(3)
    syllables = ["an", "er", "on", "ti", "re", "is", "al", "or"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 4)))
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 4 == 0
        text = [word() for _ in range(rng.randrange(20, 200))]
        for _ in range(3 * toxic):  # made-up words that stand for abuse
            text.insert(rng.randrange(len(text)), rng.choice(["Zugrok", "zugmak,", "ZUGPOL!"]))
        rows.append((i, " ".join(text), "en"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, toxic string")
    known = spark.createDataFrame([*labels, (7000, None)], "doc_id long, toxic int")
    held_out = F.col("doc_id") % 5 == 1
    found = {r.doc_id: r for r in toxicity_scores(docs, known, held_out).collect()}
    test = [found[i] for i, _ in labels if i % 5 == 1]
    right = sum(r.predicted == (r.doc_id % 4 == 0) for r in test)
    assert right >= 0.97 * len(test)
    assert len(found) == 1202 and all(0 <= r.score <= 1 for r in found.values())
    assert found[5000].predicted == found[5001].predicted == 0
    assert toxicity_scores(docs.limit(0), known, held_out).count() == 0
