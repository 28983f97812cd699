"""Byte-pair encoding in numpy: the symbols of many words merge side by side."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from viewrank.llm.textarrays import SPACE, Texts, chunks, runs
from viewrank.llm.wordtable import WordTable

# White space as the tokenizer's split pattern knows it.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, letters = stored["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        spelled: list[bytes] = [b""] * self.size
        for token, i in vocabulary.items():
            spelled[i] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocabulary[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.spelled_lengths = np.fromiter(map(len, spelled), np.int64, self.size)
        self.spelled_starts = np.cumsum(self.spelled_lengths) - self.spelled_lengths
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.table = WordTable(self.encode_units)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs of every word, best rank first, until none is left.

        ``word`` has the ascending word number of each symbol; both arrays are
        returned as they stand after the last round.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbols), NO_PAIR)
            found = np.flatnonzero((self.keys[place] == key) & (word[:-1] == word[1:]))
            rank[found] = self.ranks[place[found]]

            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            over = best == NO_PAIR
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, best = symbols[~over], word[~over], rank[~over], best[~over]
            if not len(symbols):
                break

            # Where the same pair overlaps itself (aaa), every other one merges.
            at = np.flatnonzero(rank == best)
            row = np.arange(len(at))
            begins = np.append(True, np.diff(at) != 1)
            at = at[(row - np.maximum.accumulate(np.where(begins, row, 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, word = symbols[stays], word[stays]
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each unit, which is split into pieces first; pieces never merge with each other."""
        pieces: list[bytes] = []
        unit_of: list[int] = []
        fixed: list[int] = []  # -1, or the id of a special token
        for u, unit in enumerate(units):
            text = unit.decode("utf-8", "replace")
            for part in self.split_special.split(text) if self.split_special and "<" in text else (text,):
                if part in self.special:
                    pieces.append(b"\0")
                    unit_of.append(u)
                    fixed.append(self.special[part])
                else:
                    for piece in PIECES.findall(part):
                        pieces.append(piece.encode())
                        unit_of.append(u)
                        fixed.append(-1)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        special = np.array(fixed, np.int64)
        symbols[starts[special >= 0]] = special[special >= 0]
        symbols, piece = self.merge(symbols, np.repeat(np.arange(len(pieces)), sizes))
        return symbols, np.bincount(np.array(unit_of, np.int64)[piece], minlength=len(units))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each."""
        t = Texts(texts)
        return self.table.ids_of(t, *units(t))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The text of each run of ids as UTF-8; bytes that form no character become U+FFFD."""
        sizes = self.spelled_lengths[ids]
        data = self.spelled[runs(self.spelled_starts[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(lengths))].tolist()
        return [data[a:b].decode("utf-8", "replace").encode() for a, b in zip(ends[:-1], ends[1:])]


def units(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before white space that follows a word; no token reaches across such a place.

    A word whose last character may be white space beyond ASCII stays joined to
    what follows, because the split pattern treats both as one run.
    """
    data, space = t.data, SPACE[t.data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    b1, b2, b3 = data[2:-1], data[1:-2], data[:-3]
    joined = (b2 == 0xC2) & ((b1 == 0x85) | (b1 == 0xA0)) | (b3 == 0xE2) & ((b2 == 0x80) | (b2 == 0x81))
    joined |= ((b3 == 0xE3) | (b3 == 0xE1)) & ((b2 == 0x80) | (b2 == 0x9A)) & (b1 == 0x80)
    begins[3:] &= ~joined
    if len(data) > 2:
        begins[2] &= not (data[0] == 0xC2 and data[1] in (0x85, 0xA0))
    begins[t.starts] = True
    begins[t.ends] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    closing = np.zeros(len(data), bool)
    closing[t.ends] = True
    inside = ~closing[starts]
    starts, ends = starts[inside], ends[inside]
    return starts, ends, np.searchsorted(starts, np.append(t.starts, len(data)))


_loaded: dict[str, BytePairs] = {}


def byte_pairs(path: str) -> BytePairs:
    """The vocabulary at ``path``, loaded once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = BytePairs(path)
    return _loaded[path]


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids``, the token ids of each text, and drop the text.

    Null and empty texts have no ids. Other columns stay, but one that is
    named ``ids`` is replaced; repeated rows are encoded alike.
    """
    keep = [c for c in docs.columns if c not in ("text", "ids")]
    source = docs.select(*keep, "text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            ids, lengths = byte_pairs(vocabulary).encode(texts)
            arrays = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], arrays], names=[*keep, "ids"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(encoded, ", ".join([*fields, "ids array<int>"]))


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    Per document: doc_id, n_tokens, the SHA-256 of the ids as little-endian
    32-bit integers, and the SHA-256 of the decoded text. A null or empty text
    has no tokens and decodes to the empty text.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(vocabulary)
        for batch, texts in chunks(batches, "text"):
            ids, lengths = pairs.encode(texts)
            data, bounds = memoryview(ids.astype("<u4").tobytes()), np.append(0, 4 * np.cumsum(lengths)).tolist()
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(lengths),
                pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])], pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in pairs.decode(ids, lengths)], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
