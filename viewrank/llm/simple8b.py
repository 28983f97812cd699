"""Simple-8b: small integers packed into 64-bit words, as many as fit.

The top 4 bits of a word select how many values share its other 60 bits. A
value too wide for 60 bits takes two words of 32 bits each. Values are packed
in blocks that begin at a new word, and the offset of each block is kept, so a
reader can decode any block alone and a writer can pack all blocks side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values in a word under each selector; each value has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
LOW_HALF, HIGH_HALF = 14, 15  # selectors of a wide value's two words, the high half first
HELD = np.append(COUNTS, [1, 0])
_PAYLOAD = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed words, and the number of the first word of each block."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    wide = values >> np.uint64(60) > 0
    width = np.frexp(np.where(wide, 0, values).astype(np.float64))[1].astype(np.int8)
    width[wide] = 64
    selector = np.full(n, len(COUNTS) - 1, np.int8)
    room = np.minimum((np.arange(n) // BLOCK + 1) * BLOCK, n) - np.arange(n)
    for s in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[s])
        if count > n:
            break
        too_wide = np.zeros(n + 1, np.int32)
        np.cumsum(width > WIDTHS[s], out=too_wide[1:])
        fits = too_wide[count:] == too_wide[: n + 1 - count]
        if not fits.any():
            break  # nor do more values fit, each in fewer bits
        fits &= room[: len(fits)] >= count
        selector[: len(fits)][fits] = s
    step = COUNTS[selector]

    begins = np.zeros(n, bool)
    now = np.arange(0, n, BLOCK)
    ends = np.minimum(now + BLOCK, n)
    while len(now):
        begins[now] = True
        now = now + step[now]
        open_blocks = now < ends
        now, ends = now[open_blocks], ends[open_blocks]

    first = np.flatnonzero(begins)
    chosen, wide = selector[first], wide[first]
    place = np.cumsum(1 + wide) - 1  # of the last word of each group
    words = np.zeros(int(place[-1]) + 1, np.uint64)
    for s in np.unique(chosen):
        mine = np.flatnonzero((chosen == s) & ~wide)
        shifts = np.arange(COUNTS[s], dtype=np.uint64) * np.uint64(WIDTHS[s])
        group = values[first[mine][:, None] + np.arange(COUNTS[s])] << shifts
        words[place[mine]] = np.bitwise_or.reduce(group, axis=1) | np.uint64(int(s) << 60)
    big = values[first[wide]]
    words[place[wide]] = (big & np.uint64(0xFFFFFFFF)) | np.uint64(LOW_HALF << 60)
    words[place[wide] - 1] = (big >> np.uint64(32)) | np.uint64(HIGH_HALF << 60)
    blocks = np.searchsorted(first, np.arange(0, n, BLOCK))
    return words, (place - wide)[blocks].astype(np.uint32)


def decode(words: np.ndarray) -> np.ndarray:
    """The values in ``words``, which may be all words or those of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = HELD[selector]
    start = np.cumsum(held) - held
    out = np.zeros(int(held.sum()), np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s < len(COUNTS):
            shifts = np.arange(COUNTS[s], dtype=np.uint64) * np.uint64(WIDTHS[s])
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            out[start[mine][:, None] + np.arange(COUNTS[s])] = ((words[mine] & _PAYLOAD)[:, None] >> shifts) & mask
        elif s == LOW_HALF:
            out[start[mine]] = (words[mine] & np.uint64(0xFFFFFFFF)) | (words[mine - 1] << np.uint64(32))
    return out
