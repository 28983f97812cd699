"""Token encoders, the packed token files and packing, against plain counterparts."""

import functools
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from viewrank.llm import simple8b
from viewrank.llm.bytepairs import byte_pairs, encode_texts, round_trip_digests
from viewrank.llm.tokenfiles import read_token_files, token_file_digests, write_token_files
from viewrank.llm.wordtable import default_tokenizer, token_ids, word_tokenizer

PARTS = ["the", "réeux", "Σας", "'s", "'ll", "I'm", " ", "  ", "\n", "\t ", "\r\n", " ", " ", "　", "\x85", "\x1c", " ", "“q”", "123", "٣", "aaaaaaa", "é", "́", "日本語", "🙂", "<|endoftext|>", "<|", "!!", "İ", "ﬁ", "a.b,c"]
LINES = st.lists(st.sampled_from(PARTS), max_size=12).map("".join)


@functools.cache
def tokenizer(name):
    return Tokenizer.from_file(default_tokenizer(name))


def library(name, texts):
    return [e.ids for e in tokenizer(name).encode_batch(texts, add_special_tokens=False)]


def split(ids, lengths):
    return [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(LINES, st.text(max_size=20)), min_size=1, max_size=5))
def test_ids_equal_the_library(texts):
    texts = [t.encode("utf-8", "replace").decode() for t in texts]
    data = [t.encode() for t in texts]
    pairs = byte_pairs(default_tokenizer("byte_bpe_50k.json"))
    ids, lengths = pairs.encode(data)
    assert split(ids, lengths) == library("byte_bpe_50k.json", texts)
    assert pairs.decode(ids, lengths) == data
    ids, lengths = token_ids(default_tokenizer("word_bpe_49k.json"), data, 7)
    assert split(ids, lengths) == [x + [7] for x in library("word_bpe_49k.json", texts)]


def test_a_word_is_encoded_once_whatever_its_case_and_the_sign_after_it(monkeypatch):
    path, asked = default_tokenizer("word_bpe_49k.json"), []
    table = word_tokenizer(path)
    encode = table.encode
    monkeypatch.setattr(table, "encode", lambda words: asked.extend(words) or encode(words))
    table.clear()
    texts = ["Mended, mended. MENDED! mended", "a<|endoftext|>b A<|EndOfText|>B", "it's IT'S,"]
    ids, lengths = token_ids(path, [t.encode() for t in texts], 7)
    assert split(ids, lengths) == [x + [7] for x in library("word_bpe_49k.json", texts)]
    assert sum(w.lower() == b"mended" for w in asked) == 1 and len(asked) == 1 + 3 + 2 + 1


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300), st.integers(1, 40))
def test_packed_words_round_trip(values, times):
    values = np.array(values * times, np.uint64)
    words, blocks = simple8b.encode(values)
    assert (simple8b.decode(words) == values).all()
    if len(blocks) > 1:
        assert (simple8b.decode(words[blocks[1] :]) == values[simple8b.BLOCK :]).all()


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    texts = {i: "".join(rng.choices(PARTS, k=rng.randrange(40))) for i in range(300)} | {7: None, 8: "", 9: "word " * 30_000}
    rows = [(i, texts[i], "x") for i in rng.sample(sorted(texts), len(texts))]
    return texts, spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)


def test_token_files_hold_all_ids_in_order(spark, documents, tmp_path):
    texts, docs = documents
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, default_tokenizer("word_bpe_49k.json"), 1)
    want = [x + [1] for x in library("word_bpe_49k.json", [texts[i] or "" for i in sorted(texts)])]
    starts = np.cumsum([0] + [len(x) for x in want])
    found = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    digests = {r.doc_id: r for r in token_file_digests(spark, path).collect()}
    for k, i in enumerate(sorted(texts)):
        assert (found[i].start, found[i].ids) == (starts[k], want[k])
        assert digests[i][1:] == (starts[k], len(want[k]), zlib.crc32(np.array(want[k], "<u4").tobytes()))


def test_round_trip_digests(documents):
    import hashlib

    texts, docs = documents
    want = library("byte_bpe_50k.json", [texts[i] or "" for i in sorted(texts)])
    rows = sorted(round_trip_digests(docs, default_tokenizer("byte_bpe_50k.json")).collect())
    for row, i, ids in zip(rows, sorted(texts), want, strict=True):
        assert tuple(row) == (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((texts[i] or "").encode()).hexdigest())
    assert {r.doc_id: r.ids for r in encode_texts(docs, default_tokenizer("byte_bpe_50k.json")).collect()} == dict(zip(sorted(texts), want))


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, str(tmp_path / "none"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    assert token_file_digests(spark, str(tmp_path / "none")).count() == 0
    assert round_trip_digests(none, default_tokenizer("byte_bpe_50k.json")).count() == 0
