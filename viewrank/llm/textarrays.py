"""Texts of a batch as one byte array, with the words, lines and hashes found in it.

Tasks receive Arrow batches and work on about half a megabyte of text at a time, so
their memory does not grow with the size of a partition; only a single text
longer than that is held whole.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

# The bytes between words: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E6C63D0876A9A43)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


_libc = ctypes.CDLL(None)


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps idle Python workers, and they would hold on to it."""
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):  # glibc has it, other C libraries return memory by themselves
        _libc.malloc_trim(0)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The column's texts as UTF-8; a null is an empty text."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches that hold about CHUNK_BYTES of text, or one longer text."""
    for batch in batches:
        texts = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start, held = 0, 0
        for i, text in enumerate(texts):
            if held and held + len(text) > CHUNK_BYTES:
                yield batch.slice(start, i - start), texts[start:i]
                start, held = i, 0
            held += len(text) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]
    release_memory()


class Texts:
    """A list of texts laid end to end, each followed by a newline."""

    def __init__(self, texts: list[bytes]):
        self.count = len(texts)
        self.data = np.frombuffer(b"\n".join(texts) + b"\n" if texts else b"", np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.lengths + 1) - 1
        self.starts = self.ends - self.lengths

    def prefix_hashes(self, fold_case: bool = False) -> np.ndarray:
        """Running sums from which hash_spans takes the hash of any span."""
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        values *= powers(len(values))[0]
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=out[1:])
        return out

    def words(self, outside: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text (and the end) its first word's number.

        ``outside`` marks the bytes that separate words; a newline must be one.
        """
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(outside[self.data], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[0::2], edges[1::2]
        first = np.searchsorted(starts, np.append(self.starts, len(self.data)))
        return starts, ends, first


def hash_spans(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes give equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n neighbouring items, in order."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k : k + size]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """The text number of each item, from each text's first item number."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the items of each text, from each text's first item number."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
