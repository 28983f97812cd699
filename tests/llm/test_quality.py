"""Repetition measures against a plain count over small texts."""

import random
import re
from collections import Counter

from viewrank.llm.quality import measure, repetition_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside.update(range(i, i + 8))
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "é#ü |x\r\né#ü |x\r\n", "a b c d e f g h " * 9, "same\nsame\n\nsame ", "x" * 300_000, "w w w"]
    for _ in range(300):
        sep = rng.choice([" ", "  ", "\n", " \n"])
        texts.append(sep.join(rng.choice(["the", "é", "of", "a#", "and", "$"]) for _ in range(rng.randrange(90))))
    return texts


def test_measures_equal_a_plain_count():
    texts = made_up_texts()
    found = measure([(t or "").encode() for t in texts])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for i, text in enumerate(texts):
        assert tuple(found[n][i] for n in names) == plain(text), text
    assert not (found["kept"] & found["base_failed"]).any()


def test_clean_text_is_kept_and_repetition_is_not(spark):
    rng = random.Random(1)
    clean = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(200))
    rows = [(1, clean, "a"), (2, clean[:150] + (clean[:60] + " ") * 9, "b"), (3, None, None), (1, clean, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    out = sorted((r.doc_id, r.kept, r.n_words) for r in repetition_measures(docs).collect())
    assert [(i, k) for i, k, _ in out] == [(1, True), (1, True), (2, False), (3, False)]
    assert out[0][2] == 200


def test_empty_table(spark):
    assert repetition_measures(spark.createDataFrame([], "doc_id long, text string")).count() == 0
