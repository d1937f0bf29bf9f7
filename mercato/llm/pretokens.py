"""Units of text that a word-end BPE tokenizer treats independently.

The tokenizer drops white space and never merges across a change between
ASCII letters, digits and punctuation.  Cutting there gives units that recur
often, so each distinct unit is tokenized once per worker and looked up after.
Apostrophes and characters beyond ASCII stay attached to their neighbours:
whether the tokenizer cuts there depends on the characters around them.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from mercato.llm.ragged import FOLD_CASE, Words, hash_spans

# What a memo may hold before it starts afresh, and the units that are tokenized in one call.
MEMO_BYTES = 64 << 20
SOLVED_AT_ONCE = 4096

SPACE, LETTER, DIGIT, SIGN, ATTACHED = range(5)


def _unit_classes() -> np.ndarray:
    table = np.full(256, SIGN, np.uint8)
    table[9:14] = table[32] = SPACE
    table[48:58] = DIGIT
    table[65:91] = table[97:123] = LETTER
    table[128:] = table[ord("'")] = ATTACHED
    return table


CLASSES = _unit_classes()


@lru_cache(maxsize=4)
def special_strings(tokenizer_path: str) -> tuple[tuple[str, int], ...]:
    """Strings that the tokenizer takes as one token wherever they stand, with their ids."""
    with open(tokenizer_path, encoding="utf-8") as source:
        return tuple((t["content"], t["id"]) for t in json.load(source)["added_tokens"])


def holds_special(column: pa.Array, tokenizer_path: str) -> np.ndarray:
    """Which rows contain a special string."""
    found = np.zeros(len(column), bool)
    for content, _ in special_strings(tokenizer_path):
        found |= pc.fill_null(pc.match_substring(column, content), False).to_numpy(zero_copy_only=False)
    return found


def find_units(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut each row at white space and where two plain ASCII classes meet."""
    kind = CLASSES[data]
    cut = np.ones(len(kind) + 1, bool)
    if len(kind):
        left, right = kind[:-1], kind[1:]
        cut[1:-1] = (left != right) & ((left < ATTACHED) & (right < ATTACHED) | (left == SPACE) | (right == SPACE))
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    filled = kind[start] != SPACE if len(kind) else np.zeros(len(start), bool)
    start, end = start[filled], end[filled]
    return Words(start, end, np.searchsorted(start, offsets))


class UnitMemo:
    """Slots of the units met so far, by hash; it starts afresh beyond ``max_bytes``.

    ``solve`` gets new units as strings (with ``fold_case``, A-Z in lower case),
    ``SOLVED_AT_ONCE`` at most, and returns one array of results per unit,
    flattened, and the number of results of each.
    """

    def __init__(self, solve, max_bytes: int = MEMO_BYTES, fold_case: bool = True):
        self.solve, self.max_bytes, self.fold_case = solve, max_bytes, fold_case
        self.clear()

    @property
    def nbytes(self) -> int:
        return sum(x.nbytes for x in (self.keys, self.slots, self.sizes, self.starts, self.values))

    def clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.slots = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self.values, self.filled = np.empty(0, np.int64), 0

    def look_up(self, data: np.ndarray, units: Words) -> np.ndarray:
        """The slot of every unit, solving the unknown ones first."""
        if self.nbytes > self.max_bytes:
            self.clear()
        code, distinct = pd.factorize(hash_spans(data, units.start, units.end, self.fold_case))
        if not len(distinct):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        known = self.keys[at] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        slot = np.empty(len(distinct), np.int64)
        slot[known] = self.slots[at[known]] if known.any() else 0
        if not known.all():
            new = np.flatnonzero(~known)
            new = new[np.argsort(distinct[new])]
            sample = np.empty(len(distinct), np.int64)
            sample[code[::-1]] = np.arange(len(code))[::-1]
            folded = (FOLD_CASE[data] if self.fold_case else data).tobytes()
            texts = [folded[units.start[i] : units.end[i]].decode() for i in sample[new]]
            solved = [self.solve(texts[i : i + SOLVED_AT_ONCE]) for i in range(0, len(texts), SOLVED_AT_ONCE)]
            values, sizes = (np.concatenate(x) for x in zip(*solved))
            slot[new] = len(self.sizes) + np.arange(len(new))
            self.sizes = np.concatenate([self.sizes, sizes])
            self.starts = np.concatenate([self.starts, self.filled + np.cumsum(sizes) - sizes])
            self._append(values)
            place = np.searchsorted(self.keys, distinct[new])
            self.keys, self.slots = np.insert(self.keys, place, distinct[new]), np.insert(self.slots, place, slot[new])
        return slot[code]

    def _append(self, values: np.ndarray) -> None:
        """Add results in place; the room doubles when it runs out."""
        filled = self.filled + len(values)
        if filled > len(self.values) or not self.filled:
            grown = np.empty(max(filled, 2 * self.filled), values.dtype)
            grown[: self.filled] = self.values[: self.filled]
            self.values = grown
        self.values[self.filled : filled] = values
        self.filled = filled
