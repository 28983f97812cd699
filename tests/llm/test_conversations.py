"""The conversation trie and repair against plain versions. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from viewrank.llm.conversationrepair import repair_report, repaired_turns
from viewrank.llm.conversationtrie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, key string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(paths):
    """Node rows as defined, by looking at every prefix of every conversation."""
    nodes = {}
    for conv_id, path in paths.items():
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append(conv_id)
    rows = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if len(paths[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        rows.append((min(members), len(node), parent, len(members), sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, sha(ends)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1, 9, 10_000])
@pytest.mark.parametrize("seed", range(3))
def test_trie(spark, seed, shard_turns):
    rng = random.Random(seed)
    said = [("user", "a"), ("assistant", "bb"), ("user", "ccc"), ("system", "")]
    paths = {c: tuple(rng.choices(said, weights=(8, 4, 1, 1), k=rng.randrange(6))) for c in range(60)}
    paths |= {100 + c: (said[0], said[1], said[0]) for c in range(40)}
    rows = [(c, None if t == 0 else t, None if r == "x" else r, x or None, "k") for c, path in paths.items() for t, (r, x) in enumerate(path)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    found = [tuple(r) for r in conversation_trie(turns, ids, shard_turns).collect()]
    assert sorted(found, key=str) == plain_trie(paths)


def test_trie_of_odd_tables(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_trie(empty).count() == 0
    assert repair_report(empty).count() == 0 and repaired_turns(empty).count() == 0
    turns = spark.createDataFrame([(None, 1, "user", "a", ""), (3, 1, "user", "a", ""), (3, 1, "user", "a", "")], TURNS)
    assert sorted(r.depth for r in conversation_trie(turns).collect()) == [0, 1, 2]


def plain_repair(rows):
    """The cheapest edits of a few turns, by trying every way to edit them."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        if not text.strip(" \t\n\v\f\r"):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else "")
        seen.add((role, text))
    # What may happen to a turn, then what may be inserted after it (or before the first).
    inserts = [[("I" * n, 3 * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]]
    options = list(inserts)
    for (_, role, text), fault in zip(rows, faults):
        found = [("D", 4, [])]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            found += [("K", extra, [(role, text)]), ("R", 3 + extra, [("user", text)]), ("R", 3 + extra, [("assistant", text)])]
        options += [found, *inserts]
    best = min(
        (sum(c for _, c, _ in way), "".join(e for e, _, _ in way), "\n".join(f"{r}:{t}" for _, _, ts in way for r, t in ts))
        for way in itertools.product(*options)
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for _, _, ts in way for r, _ in ts))
    )
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, best[0], best[1], sha(best[2])


def test_repair(spark):
    rng = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No! ", "Why?\n", "cut", "", " \t", "é。"]
    conversations = {c: [(rng.choice([None, 0, 1, 2, 4, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 4))] for c in range(150)}
    rows = [(c, t, r or None, x or None, "k") for c, found in conversations.items() for t, r, x in found]
    rng.shuffle(rows)
    turns, ids = spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in [*conversations, 900]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair_report(turns, ids).collect()}
    assert found.pop(900) == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert found == {c: plain_repair(r) for c, r in conversations.items()}

    edited = {}
    for r in sorted(repaired_turns(turns).where("place IS NOT NULL").collect(), key=lambda r: (r.conv_id, r.place)):
        edited.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert r.place == len(edited[r.conv_id]) - 1
    assert {c: sha("\n".join(edited.get(c, []))) for c in found} == {c: r[-1] for c, r in found.items()}


def test_repair_carries_over_batches(spark):
    """A conversation that spans many batches is repaired like any other."""
    n = 25_000
    rows = [(7, t, ("user", "assistant")[t % 2], f"Turn {t}.", "") for t in range(n) if t != 12_345]
    report = repair_report(spark.createDataFrame(rows, TURNS)).first()
    assert (report.gaps, report.illegal, report.cost, len(report.audit)) == (1, 1, 3, n)
    assert report.audit == "K" * 12_345 + "I" + "K" * (n - 12_346)
