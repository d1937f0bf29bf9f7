"""Simple-8b: unsigned integers packed into 64-bit words.

The top 4 bits of a word select how many integers share its other 60 bits.
Integers are coded in blocks of a fixed count; the word offset of each block is
kept, so any block can be decoded alone and all blocks together as arrays.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

# Integers per word and bits for each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# An integer over 60 bits takes two words of this selector: its low 60 bits, then the rest.
ESCAPE = 15

_PAYLOAD = np.uint64((1 << 60) - 1)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits of each integer; one more at most where rounding to a float reaches the next power."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For every position (block by row), the selector that packs most integers from there."""
    best = np.full(bits.shape, ESCAPE, np.uint8)
    widest, reach = bits, 1
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        while reach < count:
            step = min(reach, count - reach)
            # Past the end of its block a word is padded with zeros.
            further = np.zeros_like(widest)
            further[:, :-step] = widest[:, step:]
            widest, reach = np.maximum(widest, further), reach + step
        best[widest <= WIDTHS[selector]] = selector
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all values, and the word offset of each block (with the end)."""
    # A few hundred blocks at a time stay in the processor's cache.
    parts = [_pack(values[at : at + 256 * BLOCK]) for at in range(0, len(values), 256 * BLOCK)]
    words = np.concatenate([np.empty(0, np.uint64), *(w for w, _ in parts)])
    sizes = np.concatenate([np.empty(0, np.int64), *(np.diff(o) for _, o in parts)])
    return words, np.concatenate([[0], np.cumsum(sizes)])


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = values.astype(np.uint64)
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros(blocks * BLOCK + int(COUNTS[0]), np.uint64)
    padded[: len(values)] = values
    choice = _selectors(_bit_lengths(padded[: blocks * BLOCK]).reshape(blocks, BLOCK)).ravel()
    taken = np.ones(16, np.int64)
    taken[: len(COUNTS)] = COUNTS
    # Step through all blocks at once, a word of each at a time.
    opens = np.zeros(blocks * BLOCK, bool)
    at = np.arange(blocks) * BLOCK
    stop = np.minimum(at + BLOCK, len(values))
    while len(at):
        opens[at] = True
        at = at + taken[choice[at]]
        going = at < stop
        at, stop = at[going], stop[going]
    at = np.flatnonzero(opens)
    selector = choice[at]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector[selector < ESCAPE]):
        own = np.flatnonzero(selector == s)
        edge = np.minimum((at[own] // BLOCK + 1) * BLOCK, len(values))
        for k in range(int(COUNTS[s])):
            inside = at[own] + k < edge
            words[own[inside]] |= padded[at[own[inside]] + k] << np.uint64(k * WIDTHS[s])
    length = 1 + (selector == ESCAPE)
    offsets = np.concatenate([[0], np.cumsum(length)])
    wide = np.flatnonzero(selector == ESCAPE)
    words[wide] |= padded[at[wide]] & _PAYLOAD
    words = np.repeat(words, length)
    words[offsets[wide] + 1] = np.uint64(ESCAPE << 60) | padded[at[wide]] >> np.uint64(60)
    return words, offsets[np.searchsorted(at, np.arange(blocks + 1) * BLOCK)]


def unpack(words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values of whole blocks, from their words and word offsets."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    wide = np.flatnonzero(selector == ESCAPE)
    held = np.zeros(16, np.int64)
    held[: len(COUNTS)] = COUNTS
    size = held[selector]
    size[wide[::2]] = 1
    ends = np.concatenate([[0], np.cumsum(size)])
    # The padding of a block's last word is not part of the result.
    blocks = len(offsets) - 1
    length = np.minimum(BLOCK, count - np.arange(blocks) * BLOCK)
    moved = np.concatenate([[0], np.cumsum(length)])[:-1] - ends[offsets[:-1]]
    block = np.repeat(np.arange(blocks), np.diff(offsets))
    start = ends[:-1] + moved[block]
    limit = (np.arange(blocks) * BLOCK + length)[block]
    out = np.zeros(count, np.uint64)
    for s in np.unique(selector[selector < ESCAPE]):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s])):
            inside = start[own] + k < limit[own]
            out[start[own[inside]] + k] = words[own[inside]] >> np.uint64(k * WIDTHS[s]) & mask
    out[start[wide[::2]]] = words[wide[::2]] & _PAYLOAD | (words[wide[1::2]] & _PAYLOAD) << np.uint64(60)
    return out
