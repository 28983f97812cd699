"""Repetition rules: how much of a text stands inside repeated lines and word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewrank.llm.textarrays import SPACE, Texts, chunks, hash_spans, join_hashes, mix, owners, runs, sums

# Largest allowed share of a text's word characters inside repeated word
# sequences of each length, and inside repeated lines.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

MIN_WORDS = 20
WINDOW = 8
MAX_WINDOW_PERCENT = 30

SYMBOLS = np.zeros(256, np.int8)
SYMBOLS[list(b"#*$%&|<>")] = 1

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars long, dup_ngram_chars array<long>, base_failed boolean, kept boolean"
)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs again, and whether it has occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    again, before = np.empty(len(keys), bool), np.empty(len(keys), bool)
    again[order], before[order] = same[1:] | same[:-1], same[:-1]
    return again, before


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in one of the n-item windows that begin at ``starts``."""
    edges = np.bincount(starts, minlength=size + n + 1) - np.bincount(starts + n, minlength=size + n + 1)
    return np.cumsum(edges[:size]) > 0


def measure(texts: list[bytes]) -> dict[str, np.ndarray | pa.Array]:
    """The measures and verdicts of each text."""
    t = Texts(texts)
    prefix = t.prefix_hashes()
    starts, ends, first = t.words()
    n_words = np.diff(first)
    characters = np.append(0, np.cumsum(~SPACE[t.data] & ((t.data & 0xC0) != 0x80)))
    word_chars = characters[t.ends] - characters[t.starts]
    char_counts = characters[ends] - characters[starts]
    symbols = np.append(0, np.cumsum(SYMBOLS[t.data], dtype=np.int64))

    line_ends = np.flatnonzero(t.data == 0x0A)
    line_starts = np.append(0, line_ends[:-1] + 1)
    full = characters[line_ends] > characters[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    first_line = np.searchsorted(line_starts, np.append(t.starts, len(t.data)))
    salt = mix(np.arange(1, t.count + 1, dtype=np.uint64))
    _, before = repeated(hash_spans(prefix, line_starts, line_ends) ^ salt[owners(first_line)])
    dup_line_chars = sums(np.where(before, characters[line_ends] - characters[line_starts], 0), first_line)

    # A sequence can only repeat where its beginning does, so each length
    # looks only at the places that the shorter one left.
    hashes, owner = hash_spans(prefix, starts, ends), owners(first)
    last = first[1:][owner]
    coverage, n_repeat_words = {}, np.zeros(t.count, np.int64)
    lengths = sorted({*NGRAM_LIMITS, WINDOW})
    at = np.flatnonzero(np.arange(len(starts)) + lengths[0] <= last)
    key = join_hashes(hashes, lengths[0])[at] ^ salt[owner[at]] if len(at) else np.zeros(0, np.uint64)
    for n in range(lengths[0], lengths[-1] + 1):
        again_here, _ = repeated(key)
        at, key = at[again_here], key[again_here]
        inside = covered(at, n, len(starts))
        if n in NGRAM_LIMITS:
            coverage[n] = sums(np.where(inside, char_counts, 0), first)
        if n == WINDOW:
            n_repeat_words = sums(inside, first)
        room = at + n < last[at]
        at = at[room]
        key = mix(key[room] * np.uint64(3) + hashes[at + n])

    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_WINDOW_PERCENT * n_words)
    kept = ~base_failed & (dup_line_chars <= LINE_LIMIT * word_chars)
    for n, limit in NGRAM_LIMITS.items():
        kept &= coverage[n] <= limit * word_chars
    shares = np.stack([coverage[n] for n in NGRAM_LIMITS], axis=1) if t.count else np.zeros((0, len(NGRAM_LIMITS)), np.int64)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols[t.ends] - symbols[t.starts],
        "n_dup_lines": sums(before, first_line),
        "n_repeat_words": n_repeat_words,
        "dup_line_chars": dup_line_chars,
        "dup_ngram_chars": pa.ListArray.from_arrays(np.arange(t.count + 1, dtype=np.int32) * len(NGRAM_LIMITS), shares.ravel()),
        "base_failed": base_failed,
        "kept": kept,
    }


def repetition_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measure repetition in every text of ``docs`` and say whether to keep it.

    Returns the columns named in ``keep`` (all but the text, if not given) and
    those of MEASURES. ``n_repeat_words`` counts the words inside 8-word
    windows that occur at least twice in the text; ``dup_line_chars`` and
    ``dup_ngram_chars`` count the word characters inside repeated lines and
    inside repeated sequences of 5 to 10 words. ``base_failed`` marks short or
    mostly repeated texts; ``kept`` also requires each share to be within its
    limit.

    A null or empty text has no words, so it fails. Repeated rows are measured
    alike, an empty table gives no rows, and a column of ``docs`` that bears
    the name of a measure, in any case, is replaced by the measure.
    """
    names = {part.split()[0] for part in MEASURES.split(", ")}
    keep = [c for c in (keep if keep is not None else [c for c in docs.columns if c != text]) if c.lower() not in names]
    source = docs.select(*[docs[c] for c in keep], docs[text].alias("__text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "__text"):
            found = measure(texts)
            columns = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays(columns + [v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()], names=keep + list(found))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[: len(keep)]]
    return source.mapInArrow(measured, ", ".join([*fields, MEASURES]))
