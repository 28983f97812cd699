"""The corpus queries over a small stored folder: folds, end ids and cuts."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from viewrank.llm import queries
from viewrank.llm.wordtable import default_tokenizer

WORDS = ["the", "cat", "sat", "on", "Réunion", "mat,", "42", "日本語", "\n", "vile", "rubbish"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Made-up documents, one of them longer than a sequence, and labels for them."""
    rng = random.Random(9)
    texts = {i: " ".join(rng.choices(WORDS, k=rng.randrange(60))) for i in range(0, 600, 3)} | {3: None, 6: "", 9: "mat, 42 " * 3000}
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = [(i, t, "site", "en") for i, t in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("vile" in (t or ""))) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts, folder


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def ids_of(texts, end):
    tokenizer = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    return {i: tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [end] for i in sorted(texts)}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_sequences_hold_the_library_ids(spark, stored):
    texts, folder = stored
    rows = queries.packed_sequences(spark, folder).collect()
    want = {(i, k // 2048, k, len(ids[k : k + 2048]), checksum(ids[k : k + 2048])) for i, ids in ids_of(texts, 0).items() for k in range(0, len(ids), 2048)}
    assert len(rows) == len(want) and {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) // 2048 + 2


def test_token_files_end_each_document(spark, stored):
    texts, folder = stored
    start, want = 0, set()
    for i, ids in ids_of(texts, 1).items():
        want.add((i, start, len(ids), checksum(ids)))
        start += len(ids)
    assert {(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in queries.token_file_digests(spark, folder).collect()} == want


def test_models_learn_from_their_folds(spark, stored):
    texts, folder = stored
    n_tokens = {i: len((t or "").split()) + 1 for i, t in texts.items()}
    learned = sum(n for i, n in n_tokens.items() if fold(i, 7) != 2)
    scores = queries.language_model_scores(spark, folder).collect()
    assert {(r.doc_id, r.held_out, r.n_tokens, r.train_tokens) for r in scores} == {(i, fold(i, 7) == 2, n, learned) for i, n in n_tokens.items()}
    toxic = queries.toxicity_scores(spark, folder).collect()
    assert {(r.doc_id, r.held_out) for r in toxic} == {(i, fold(i, 4) == 2) for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in toxic)
