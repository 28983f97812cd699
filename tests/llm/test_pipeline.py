"""The stages of the corpus pipeline on a few made-up documents."""

import random

import corpus_pipeline as pipeline
from viewrank.llm.linededup import drop_boilerplate_lines
from viewrank.llm.packing import pack, token_pieces
from viewrank.llm.quality import repetition_measures
from viewrank.llm.repeats import remove_repeats
from viewrank.llm.wordtable import default_tokenizer


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randrange(3, 7))) for _ in range(n))


def test_site_lines(spark):
    rows = [(i, f"menu\nown {i}\n\nlicence", "big") for i in range(40)] + [(50 + i, "menu\nmenu", "small") for i in range(3)]
    rows += [(90, "menu", None), (91, None, "big"), (92, "", "big"), (93, "rare\nmenu ", "big")]
    found = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_boilerplate_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i] == (f"own {i}\n", 2) for i in range(40))
    assert found[50] == ("menu\nmenu", 0) and found[90] == ("menu", 0) and found[91] == (None, 0)
    assert found[92] == ("", 0) and found[93] == ("rare\nmenu ", 0)


def test_site_lines_against_a_plain_version(spark):
    rng = random.Random(9)
    menu = ["menu", "menu\r", "home ", "", "\r", " \t", "é"]
    rows = [(i, "\n".join(rng.choice(menu + [f"own {rng.randrange(90)}"] * 6) for _ in range(rng.randrange(8))), rng.choice("aab"), "x") for i in range(150)]
    rows += [(200 + i, rows[0][1], "b", "x") for i in range(20)]
    found = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_boilerplate_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, N_Dropped_Lines string")).collect()}
    for site in "ab":
        pages = {t for _, t, s, _ in rows if s == site}
        on = {line: sum(line in t.split("\n") for t in pages) for t in pages for line in t.split("\n") if line.strip()}
        common = {line for line, n in on.items() if n >= 5 and n > 0.05 * len(pages)}
        assert common
        for i, text, s, _ in rows:
            if s == site:
                kept = [line for line in text.split("\n") if line not in common]
                assert found[i] == ("\n".join(kept), len(text.split("\n")) - len(kept))


def test_columns_that_bear_the_names_of_measures(spark):
    docs = spark.createDataFrame([(1, "one two three " * 9, "k", "b")], "doc_id long, text string, Kept string, N_Bytes string")
    assert repetition_measures(docs).select("kept").first()[0] is False
    assert remove_repeats(docs).select("n_bytes").first()[0] == 126


def test_copies_of_a_page_are_not_boilerplate(spark):
    rows = [(i, f"own {i}\nmenu", "a") for i in range(40)] + [(50 + i, "copied\ntext", "a") for i in range(20)]
    found = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_boilerplate_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i] == (f"own {i}", 1) for i in range(40))
    assert all(found[50 + i] == ("copied\ntext", 0) for i in range(20))


def test_near_copies_with_an_addition_are_dropped(spark):
    rng = random.Random(4)
    text = words(rng, 504)
    # 500 runs of five words are shared, of 610 in both.
    rows = [(1, text), (2, text + " " + words(rng, 110)), (3, words(rng, 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in pipeline.drop_similar(spark, docs, "").collect()) == [1, 3]


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randrange(1, 400))) for i in range(300)] + [(900, None), (901, words(rng, 5000)), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    pieces = token_pieces(docs, default_tokenizer("word_bpe_49k.json"), 0, 2048)
    packed = pack(spark, pieces, 2048).collect()
    assert sorted(r[:5] for r in packed) == sorted(tuple(r) for r in pieces.collect())
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r.length for r in packed)
    assert len(sequences) <= -(-total // 2048) + 1
    assert pack(spark, pieces.limit(0), 2048).count() == 0


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    rng = random.Random(7)
    clean = {i: "\n".join(words(rng, 40) for _ in range(4)) for i in range(30)}
    shared = words(rng, 90)
    texts = clean | {40: clean[3], 41: clean[4] + " end", 42: "too short", 43: "again and again " * 50, 44: None}
    texts |= {50: words(rng, 200) + "\n" + shared, 51: words(rng, 220) + "\n" + shared}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {i: t for i, t in left.items() if i < 40} == clean
    assert set(left) == set(clean) | {50, 51} and shared not in left[50] and shared not in left[51]
    assert {r.doc_id for r in pipeline.STAGES[-1][1](spark, docs, "").collect()} == set(left)
