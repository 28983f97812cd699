"""Boilerplate lines against a plain count over small made-up sites."""

import random
from collections import Counter, defaultdict

from viewrank.llm.linededup import drop_boilerplate_lines

BLANKS = " \t\v\f\r"


def plain(pages, ratio, least):
    """The text that should be left of each (site, text), and how many lines go."""
    sites = defaultdict(set)
    for site, text in pages:
        if site is not None and text is not None:
            sites[site].add(text)
    common = {}
    for site, texts in sites.items():
        counts = Counter(line for text in texts for line in set(text.split("\n")) if line.strip(BLANKS))
        common[site] = {line for line, n in counts.items() if n >= least and n > ratio * len(texts)}
    out = []
    for site, text in pages:
        lines = None if text is None else text.split("\n")
        kept = lines and [line for line in lines if line not in common.get(site, ())]
        out.append((site, None if text is None else "\n".join(kept), 0 if text is None else len(lines) - len(kept)))
    return out


def test_lines_equal_a_plain_count(spark):
    rng = random.Random(3)
    lines = ["menu", "Menu", "menu ", "", " ", "\r", "\t", "é#", "a\rb", " "] + [f"line {i}" for i in range(60)]
    pages = [(None, "menu\nmenu"), ("a", ""), ("b", "menu"), ("a", "x" * 100_000 + "\nmenu")]
    for _ in range(300):
        site = rng.choice(["a", "a", "a", "b", "c", None])
        pages.append((site, "\n".join(rng.choice(lines[: rng.choice([10, 70])]) for _ in range(rng.randrange(12)))))
    pages += pages[10:14] * 20  # copies, which count as one page
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(pages)], "doc_id long, source string, text string").repartition(5)
    for ratio, least in ((0.05, 5), (0.3, 2)):
        got = {r.doc_id: (r.source, r.text, r.n_dropped_lines) for r in drop_boilerplate_lines(spark, docs, ratio=ratio, min_pages=least).collect()}
        want = plain(pages, ratio, least)
        assert got == dict(enumerate(want))
        assert sum(n for _, _, n in want) > 100


def test_null_texts_stay(spark):
    docs = spark.createDataFrame([(1, "a", None)] + [(i, "a", f"menu\n{i}") for i in range(2, 9)], "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_boilerplate_lines(spark, docs).collect()}
    assert got == {1: (None, 0)} | {i: (str(i), 1) for i in range(2, 9)}
