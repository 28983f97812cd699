"""An n-gram language model with backoff, whose counts are never held in one place.

A token's probability is its share among the continuations of the words before
it, smoothed with the probability that one word of context less gives. So a
context that is rare in the training texts leaves most to the shorter one, and
an unknown one leaves all.

Texts are dealt into blocks; each block asks for the counts of just the n-grams
it holds, packed by hash range, and the same exchange gathers the counts from
the training texts. So neither a frequent word nor the size of the corpus
decides what a task holds. From these counts the block builds its part of a
backoff automaton, and one walk over each text gives its score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.textarrays import CHUNK_BYTES, Texts, hash_spans, mix, release_memory

ORDER = 3
# Weight of the shorter context's probability, in occurrences.
FAILURE_WEIGHT = 500.0
# Text in a block, and blocks whose n-grams share a hash range.
BLOCK_BYTES = 8 << 20
BLOCKS_PER_RANGE = 3
# Tokens of a text that are walked in one go.
STRETCH = 256

BEGIN, END = np.uint64(0x51ED270B7F2C1A35), np.uint64(0xA3C59AC2F1E3D247)

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Grams:
    """The n-grams of a block of texts, with a 64-bit key for each.

    The last bit of a key is 0 for single tokens. Keys of longer n-grams end in
    the byte 1: they are by far the most, and 56 bits tell enough of them apart.
    """

    def __init__(self, texts: list[bytes], order: int):
        hashes, counts = [], []
        start = 0
        while start < len(texts):
            stop, held = start + 1, len(texts[start])
            while stop < len(texts) and held + len(texts[stop]) <= CHUNK_BYTES:
                held += len(texts[stop])
                stop += 1
            t = Texts(texts[start:stop])
            starts, ends, first = t.words()
            hashes.append(hash_spans(t.prefix_hashes(fold_case=True), starts, ends))
            counts.append(np.diff(first))
            start = stop
        words, self.n_tokens = np.concatenate(hashes), np.concatenate(counts) + 1
        self.first = np.append(0, np.cumsum(self.n_tokens))
        owner = np.repeat(np.arange(len(texts)), self.n_tokens)
        tokens = np.full(len(owner), END)
        closing = np.zeros(len(owner), bool)
        closing[self.first[1:] - 1] = True
        tokens[~closing] = words

        # Level k has, for each token, the key of the k tokens that end there;
        # before the text stands BEGIN, as often as needed.
        place = np.arange(len(owner)) - self.first[owner]
        levels = [np.unique(mix(tokens) & ~np.uint64(1), return_inverse=True)]
        joined = tokens
        for k in range(1, order):
            before = np.full(len(tokens), BEGIN)
            before[k:] = np.where(place[k:] >= k, tokens[:-k], BEGIN) if k < len(tokens) else before[k:]
            joined = mix(joined * np.uint64(3) + before)
            levels.append(np.unique(joined & ~np.uint64(255) | np.uint64(1), return_inverse=True))
        self.keys, where = np.unique(np.concatenate([keys for keys, _ in levels]), return_inverse=True)
        ends = np.cumsum([len(keys) for keys, _ in levels])[:-1]
        self.where = np.stack([part.astype(np.int32)[own] for part, (_, own) in zip(np.split(where, ends), levels)])
        self.owner, self.place = owner, place


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts as one byte each; from 255 on, the count itself follows after all bytes."""
    return _compress(np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<u8").tobytes())


def _unpack_counts(data: bytes, n: int) -> np.ndarray:
    data = _decompress(data)
    counts = np.frombuffer(data, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<u8", offset=n)
    return counts


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the gaps between them: first the lowest byte of every gap, at last the highest ones, which are nearly all 0."""
    gaps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return _compress(gaps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack_keys(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(_decompress(data), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view("<u8").ravel(), dtype=np.uint64)


def _range_bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal hash ranges begins in ascending keys, and the end."""
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


class Automaton:
    """A backoff automaton: the n-grams that the training texts hold, as states and weighted arcs.

    A state is a run of up to order - 1 tokens. Its arcs are the tokens that
    follow it in training, weighted with their smoothed log10 probability. For
    any other token there is a failure arc to the state without the first
    token, which costs what smoothing leaves to it. States and arcs are numbered
    like the n-grams of the block that the automaton scores.
    """

    def __init__(self, grams: Grams, counts: np.ndarray, total: int, types: int, texts_seen: int, failure_weight: float):
        self.grams, self.known = grams, counts > 0
        self.failure = np.log10(failure_weight / (counts + failure_weight))
        self.start_failure = np.log10(failure_weight / (texts_seen + failure_weight))
        chance = (counts + 1.0) / (total + types + 1.0)  # right for single tokens, and replaced for longer n-grams
        for k in range(1, len(grams.where)):
            place = np.full(len(counts), -1)
            place[grams.where[k]] = np.arange(len(grams.owner))
            arcs = np.flatnonzero((place >= 0) & self.known)
            place = place[arcs]
            seen = np.where(grams.place[place] == 0, texts_seen, counts[grams.where[k - 1][place - 1]])
            chance[arcs] = (counts[arcs] + failure_weight * chance[grams.where[k - 1][place]]) / (seen + failure_weight)
        self.arc = np.log10(chance)

    def _entry(self, first: np.ndarray) -> np.ndarray:
        """The length of the state that a walk is in before each of these tokens."""
        length = np.zeros(len(first), np.int64)
        for k in range(1, len(self.grams.where)):
            length[(self.grams.place[first] == 0) | self.known[self.grams.where[k - 1][first - 1]]] = k
        return length

    def scores(self) -> np.ndarray:
        """Walk every text from left to right; the sum of the weights on the way is its log10 probability.

        As a state depends on few tokens, long texts are walked in several
        stretches. All stretches of the block advance together.
        """
        grams, longest = self.grams, len(self.grams.where) - 1
        first = np.flatnonzero(grams.place % STRETCH == 0)
        lengths = np.diff(np.append(first, len(grams.owner)))
        order = np.argsort(-lengths, kind="stable")
        first, lengths = first[order], lengths[order]
        state, sums = self._entry(first), np.zeros(len(first))
        for step in range(int(lengths.max(initial=0))):
            walking = int(np.searchsorted(-lengths, -step))
            at = first[:walking] + step
            for length in range(longest, 0, -1):
                lost = np.flatnonzero((state[:walking] == length) & ~self.known[grams.where[length][at]])
                before = at[lost]
                sums[lost] += np.where(grams.place[before] == 0, self.start_failure, self.failure[grams.where[length - 1][before - 1]])
                state[lost] = length - 1
            arcs = grams.where[state[:walking], at]
            sums[:walking] += self.arc[arcs]
            state[:walking] = np.where(self.known[arcs], np.minimum(state[:walking] + 1, longest), 0)
        return np.bincount(grams.owner[first], weights=sums, minlength=len(grams.n_tokens))


def _released(work: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """What ``work`` returns, after its memory went back to the system."""
    result = work(*tables)
    release_memory()
    return result


def language_model_scores(docs: DataFrame, held_out: Column, order: int = ORDER, failure_weight: float = FAILURE_WEIGHT) -> DataFrame:
    """Score every text with a model learned from the rows where ``held_out`` is false.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and
    one end. Per document: n_tokens; n_known, its tokens that occur in
    training; train_tokens, all tokens of the training texts; base_score, the
    log10 probability under single-token counts with one added to each; and
    score, that of the n-gram model.

    A null text counts as empty and has the end alone. Repeated rows are
    texts of their own. Without training rows every token is unknown. Columns
    other than doc_id and text are not read, but for ``held_out``.
    """
    source = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    ranges = -(-blocks // BLOCKS_PER_RANGE)
    dealt = source.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(blocks, "block")

    def block_texts(table: pa.Table) -> list[bytes]:
        return [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]

    def ask(table: pa.Table) -> pa.Table:
        grams = Grams(block_texts(table), order)
        learned = ~table.column("held_out").to_numpy()
        used = learned[grams.owner]
        counts = sum(np.bincount(level[used], minlength=len(grams.keys)) for level in grams.where)
        bounds = _range_bounds(grams.keys, ranges)
        return pa.table({
            "part": np.arange(ranges),
            "block": np.full(ranges, table.column("block")[0].as_py()),
            "texts": np.full(ranges, learned.sum()),
            "keys": pa.array([_pack_keys(grams.keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
            "counts": pa.array([_pack_counts(counts[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        asked = [_unpack_keys(k) for k in table.column("keys").to_pylist()]
        keys = np.sort(np.concatenate(asked))
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        where = [np.searchsorted(keys, a).astype(np.int32) for a in asked]
        totals = np.zeros(len(keys), np.int64)
        for w, c in zip(where, table.column("counts").to_pylist()):
            totals[w] += _unpack_counts(c, len(w))  # a block names each key once
        single = totals[(keys & np.uint64(1)) == 0]
        rows = len(asked)
        return pa.table({
            "block": table.column("block"),
            "part": table.column("part"),
            "tokens": np.full(rows, single.sum()),
            "types": np.full(rows, (single > 0).sum()),
            "texts": np.full(rows, table.column("texts").to_numpy().sum()),
            "totals": pa.array([_pack_counts(totals[w]) for w in where], pa.binary()),
        })

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(block_texts(table), order)
        sizes = np.diff(_range_bounds(grams.keys, ranges))
        totals = answers.sort_by("part").column("totals").to_pylist()
        counts = np.concatenate([_unpack_counts(t, n) for t, n in zip(totals, sizes.tolist())]).astype(np.float64)
        tokens, types = (int(answers.column(c).to_numpy().sum()) for c in ("tokens", "types"))
        own = counts[grams.where[0]]
        base = np.log10((own + 1) / (tokens + types + 1))
        model = Automaton(grams, counts, tokens, types, answers.column("texts")[0].as_py(), failure_weight)
        first = grams.first[:-1]
        return pa.table({
            "doc_id": table.column("doc_id"),
            "held_out": table.column("held_out"),
            "n_tokens": grams.n_tokens,
            "n_known": np.add.reduceat((own > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), tokens),
            "base_score": np.add.reduceat(base, first),
            "score": model.scores(),
        })

    asked = dealt.groupBy("block").applyInArrow(lambda table: _released(ask, table), "part long, block long, texts long, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(lambda table: _released(answer, table), "block long, part long, tokens long, types long, texts long, totals binary")
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(lambda table, answers: _released(score, table, answers), SCORES)
