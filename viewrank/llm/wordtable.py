"""Token ids of texts, found once for each different word and then looked up."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable

import numpy as np

from viewrank.llm.textarrays import Texts, hash_spans, runs, sums

# Different words that a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1 << 19


class WordTable:
    """The ids of every word met so far, kept by the word's 64-bit hash.

    ``encode`` turns a list of words into one flat array of ids and the number
    of ids of each word. It must give a word the same ids wherever it stands.
    Instead of ids, words may have other values, of the type ``kind``. With
    ``cased``, A-Z count as a-z, except in words that hold one of its characters.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], kind: type = np.int32, cased: str | None = None):
        self.encode = encode
        self.kind = kind
        self.cased = cased
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.slots = np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.kind)
        self.starts = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)

    def _hashes(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = hash_spans(texts.prefix_hashes(fold_case=self.cased is not None), starts, ends)
        marks = np.flatnonzero(np.isin(texts.data, list((self.cased or "").encode())))
        if len(marks):
            held = np.searchsorted(starts, marks, "right") - 1
            hashes[held] = hash_spans(texts.prefix_hashes(), starts[held], ends[held])
        return hashes

    def ids_of(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        hashes = self._hashes(texts, starts, ends)
        different, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(different) > REMEMBERED_WORDS:
            self.clear()
        place = np.searchsorted(self.hashes, different)
        known = np.zeros(len(different), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == different[inside]
        if not known.all():
            new = np.flatnonzero(~known)
            data = texts.data.tobytes()
            ids, lengths = self.encode([data[s:e] for s, e in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
            slots = np.arange(len(self.starts), len(self.starts) + len(new), dtype=np.int32)
            self.starts = np.append(self.starts, (len(self.ids) + np.cumsum(lengths) - lengths).astype(np.int32))
            self.lengths = np.append(self.lengths, lengths.astype(np.int32))
            self.ids = np.append(self.ids, ids.astype(self.kind))
            self.hashes = np.insert(self.hashes, place[new], different[new])
            self.slots = np.insert(self.slots, place[new], slots)
            place = np.searchsorted(self.hashes, different)
        slot = self.slots[place][word]
        lengths = self.lengths[slot]
        return self.ids[runs(self.starts[slot], lengths)], sums(lengths, first)


_tables: dict[str, WordTable] = {}
_endings: dict[str, np.ndarray] = {}

_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# How a tokenizer cuts words if it never joins a letter to a sign after it, but for an apostrophe.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Steps of a normalizer that don't tell A-Z from a-z.
LOWERCASE = {"type": "Lowercase"}
CASELESS = [LOWERCASE, {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}]


def word_endings(path: str) -> np.ndarray:
    """For each byte, whether the tokenizer file at ``path`` always cuts a word between an ASCII letter and it.

    Then what stands before it needs no new ids wherever a comma or a full stop follows.
    """
    if path not in _endings:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        steps = (found["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        apart = steps[0].get("type") == "Split" and steps[0]["pattern"] == {"Regex": LETTERS_APART}
        joined = "'" + "".join(token["content"] for token in found["added_tokens"])  # added tokens are never cut
        _endings[path] = np.isin(np.arange(256), [ord(c) for c in string.punctuation if apart and c not in joined])
    return _endings[path]


def parts_of_words(texts: Texts, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``texts.words()``, with words also cut between a letter and one of the ``endings``."""
    starts, ends, first = texts.words()
    cuts = np.flatnonzero(_LETTER[texts.data[:-1]] & endings[texts.data[1:]]) + 1
    place = np.searchsorted(starts, cuts)
    return np.insert(starts, place, cuts), np.insert(ends, place - 1, cuts), first + np.searchsorted(cuts, np.append(texts.starts, len(texts.data)))


def word_tokenizer(path: str) -> WordTable:
    """Ids that the tokenizers library gives under the tokenizer file at ``path``.

    The file's tokenizer must drop white space, so that the ids of a text are
    those of its words in order. Spark keeps Python workers alive between
    tasks, and the table with them.
    """
    if path not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = [e.ids for e in tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for ids in found for i in ids), np.int64, int(lengths.sum())), lengths

        normalizer = json.loads(tokenizer.to_str())["normalizer"] or {}
        steps = normalizer.get("normalizers", [normalizer])
        lowers = LOWERCASE in steps and all(step in CASELESS for step in steps)
        # Added tokens are looked for before a text is lower-cased.
        added = "".join({token.content.strip()[:1] for token in tokenizer.get_added_tokens_decoder().values()})
        _tables[path] = WordTable(encode, cased=added if lowers else None)
    return _tables[path]


def token_ids(path: str, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each text followed by ``end_id``, flat, and the number of ids of each text."""
    t = Texts(texts)
    ids, lengths = word_tokenizer(path).ids_of(t, *parts_of_words(t, word_endings(path)))
    out = np.full(len(ids) + t.count, end_id, np.int64)
    out[np.arange(len(ids)) + np.repeat(np.arange(t.count), lengths)] = ids
    return out, lengths + 1


def default_tokenizer(name: str) -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
