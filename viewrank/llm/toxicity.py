"""Toxicity from two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of how words are spelled. A class's own counts tell
which letter follows the letters before it; what they leave open is shared
out by the counts of both classes together, and then by how many different
letters come before a shorter sequence. So an expression that is rare in a class
tells the two models apart no more than its counts allow, and an unseen form of
an abusive word still looks like one. A text is judged by how much better the toxic model explains it, per
word: as a whole, and in its few most toxic words. A logistic curve, fitted on
labelled texts that neither model has seen, turns these differences into a
score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.textarrays import Texts, chunks, mix, owners, sums
from viewrank.llm.wordtable import WordTable

# Labelled texts of each class that the models and the curve are fitted on, at most.
TOXIC_SAMPLE = 2500
ORDINARY_SAMPLE = 5000
# Every fifth of them is kept for the curve.
CURVE_SHARE = 5

DISCOUNT = 0.75
OWN_ORDER = 9  # letters in the sequences that each class counts for itself
SHARED_ORDER = 3
# Which of a text's most toxic words are looked at.
PLACES = (1, 2, 3, 5)
THRESHOLD = 0.3

# Words end at ASCII characters that are no letter, digit or apostrophe.
OUTSIDE = np.array([b < 0x80 and not (chr(b).isalnum() or b == 0x27) for b in range(256)])


class Shares:
    """Discounted shares of letter sequences, and what each context leaves to shorter ones."""

    def __init__(self, keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray):
        """``counts`` has a column for each class; ``contexts`` is the sequence without its last letter."""
        self.contexts, at = np.unique(contexts, return_inverse=True)
        by_context = lambda v: np.stack([np.bincount(at, weights=c, minlength=len(self.contexts)) for c in v.T], axis=1)
        total = np.maximum(by_context(counts), 1e-9)
        share = np.maximum(counts - DISCOUNT, 0) / total[at]
        order = np.argsort(keys)
        missing = np.zeros((1, counts.shape[1]))
        self.keys, self.share = keys[order], np.vstack([share[order], missing])
        self.left = np.vstack([1 - by_context(share), missing + 1])

    def smooth(self, keys: np.ndarray, contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """The probability of each sequence's last letter, given that under the shorter context."""
        return self.share[_find(self.keys, keys)] + self.left[_find(self.contexts, contexts)] * shorter


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key, or the length of ``keys`` where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, len(keys))


class Letters:
    """The letter sequences of words, each word between a begin and an end mark."""

    def __init__(self, words: list[str]):
        text = "".join([f"\x02{w}\x03" for w in words])
        symbols = mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.first = np.append(0, np.cumsum(sizes))
        self.word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(symbols)) - self.first[self.word]
        self.ends = [symbols]  # per length: the hash of the letters that end at each place
        for _ in range(1, OWN_ORDER):
            longer = symbols.copy()
            longer[1:] = mix(self.ends[-1][:-1] * np.uint64(3) + symbols[1:])
            self.ends.append(longer)
        self.at = np.flatnonzero(place > 0)  # every letter but the begin mark
        self.reach = np.minimum(place[self.at], OWN_ORDER - 1)

    def sequences(self, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """For every letter: the sequence of up to ``longest`` letters that it ends, and its context."""
        before = np.minimum(self.reach, longest - 1)
        table = np.stack(self.ends)
        context = np.where(before > 0, table[np.maximum(before - 1, 0), self.at - 1], np.uint64(0))
        return table[before, self.at], context


class TwoModels:
    """Spelling models of the words of toxic and of ordinary texts."""

    def __init__(self, level: np.ndarray, keys: np.ndarray, contexts: np.ndarray, own: np.ndarray, before: np.ndarray):
        """Per letter sequence: its level, its own count in each class, and how many different letters come before it.

        Level 0 has the sequences that each class counts for itself, and every
        other level the shared ones of that length.
        """
        longest = level == 0
        self.own = Shares(keys[longest], contexts[longest], own[longest])
        self.both = Shares(keys[longest], contexts[longest], own[longest].sum(axis=1, keepdims=True))
        self.shared = [Shares(keys[level == n], contexts[level == n], before[level == n, None]) for n in range(SHARED_ORDER, 0, -1)]
        self.table: WordTable | None = None

    def gains(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The log10 difference between the two models for each word."""
        letters = Letters([w.decode("utf-8", "replace") for w in words])
        chance = np.full((len(letters.at), 1), 1e-5)
        for n, shares in zip(range(1, SHARED_ORDER + 1), reversed(self.shared)):
            chance = shares.smooth(*letters.sequences(n), chance)
        longest = letters.sequences(OWN_ORDER)
        chance = np.maximum(self.own.smooth(*longest, self.both.smooth(*longest, chance)), 1e-12)
        gain = np.log10(chance[:, 0] / chance[:, 1])
        return np.bincount(letters.word[letters.at], weights=gain, minlength=len(words)), np.ones(len(words), np.int64)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}


def _lower(texts: list[bytes]) -> Texts:
    return Texts([t.decode("utf-8", "replace").lower().encode() for t in texts])


def features(models: TwoModels, texts: list[bytes]) -> np.ndarray:
    """Per text: the mean difference per word, that of its most toxic words, and the log of its number of words."""
    if models.table is None:
        models.table = WordTable(models.gains, np.float32)
    t = _lower(texts)
    starts, ends, first = t.words(OUTSIDE)
    gain = models.table.ids_of(t, starts, ends, first)[0].astype(float)
    out = np.zeros((len(texts), 2 + len(PLACES)))
    n_words = np.diff(first)
    out[:, 0] = sums(gain, first) / np.maximum(n_words, 1)
    out[:, -1] = np.log10(n_words + 1)
    ranked = gain[np.lexsort((-gain, owners(first)))]
    for k, place in enumerate(PLACES, 1):
        enough = np.flatnonzero(n_words >= place)
        out[enough, k] = np.maximum(ranked[first[enough] + place - 1], 0)
    return out


def _sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letter sequences of words, with the number of texts of each class that their words stand in."""
    for batch in batches:
        letters = Letters(batch.column(0).to_pylist())
        weights = [batch.column(c).to_numpy()[letters.word[letters.at]] for c in (1, 2)]
        for level in range(SHARED_ORDER + 1):
            keys, contexts = letters.sequences(level or OWN_ORDER)
            longer = letters.sequences(level + 1)[0] if level else keys
            different, example, at = np.unique(longer, return_index=True, return_inverse=True)
            counts = [np.bincount(at, weights=w, minlength=len(different)).astype(np.int64) for w in weights]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(different), level)), *[pa.array(v.view(np.int64)) for v in (different, keys[example], contexts[example])], *map(pa.array, counts)],
                names=["level", "longer", "key", "context", "toxic", "ordinary"],
            )


def fit_models(sample: DataFrame) -> TwoModels:
    """Learn both models from a sample with the columns text and toxic.

    All words count, however rare. Only the counts of their letter sequences
    reach the driver, and the caller bounds the sample's size.
    """
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x00-\x26\x28-\x2F\x3A-\x60\x7B-\x7F]+"))).alias("word")
    counted = sample.select("toxic", word).where("word != ''").groupBy("word").agg(
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"), F.count(F.when(F.col("toxic") == 0, 1)).alias("ordinary")
    )
    found = counted.mapInArrow(_sequence_counts, "level long, longer long, key long, context long, toxic long, ordinary long")
    different = found.groupBy("level", "longer", "key", "context").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    table = different.groupBy("level", "key", "context").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("before")).toArrow()
    level, keys, contexts, toxic, ordinary, before = (table.column(c).to_numpy() for c in table.column_names)
    return TwoModels(level, keys.view(np.uint64), contexts.view(np.uint64), np.stack([toxic, ordinary], axis=1).astype(float), before.astype(float))


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, the last one constant; found by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0.1] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, held_out: Column, toxic_sample: int = TOXIC_SAMPLE, ordinary_sample: int = ORDINARY_SAMPLE
) -> DataFrame:
    """Score every text of ``docs`` for toxicity, from 0 to 1.

    Learns from labelled rows (doc_id, toxic) where ``held_out``, a condition on
    doc_id, is false. At most ``toxic_sample`` and ``ordinary_sample`` texts of
    the classes are used, drawn by a hash of doc_id; that bounds both models,
    which go to every task. Returns doc_id, held_out, score, and predicted, which
    is 1 from a score of 0.3.

    Null and empty texts get the score of a text without evidence. Null labels
    are skipped, repeated rows are scored alike, and an empty table gives no
    rows. Where a class has no labelled text, every score is the share of toxic
    labels. Columns other than doc_id, text and toxic are not read.
    """
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    drawn = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(drawn).limit(toxic_sample).unionAll(known.where("toxic = 0").orderBy(drawn).limit(ordinary_sample))
    # At most toxic_sample + ordinary_sample rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
    for_curve = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("curve")), F.lit(CURVE_SHARE)) == 0
    models = fit_models(sample.where(~for_curve))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            found = features(shared.value, texts)
            values = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["toxic", "features"])

    seen = sample.where(for_curve).select("toxic", "text").withColumn("toxic", F.col("toxic").cast("long"))
    rows = seen.mapInArrow(measure, "toxic long, features array<double>").collect()
    y = np.array([r.toxic for r in rows], float)
    if len(set(y)) == 2:
        weights = fit_curve(np.array([r.features for r in rows]), y)
    else:
        share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
        weights = np.append(np.zeros(2 + len(PLACES)), np.log(share / (1 - share)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            found = features(shared.value, texts)
            score = 1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(judge, "doc_id long, held_out boolean, score double, predicted int")
