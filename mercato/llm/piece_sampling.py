"""Sampled SentencePiece segmentations, all different, with inclusion scores.

A text has very many segmentations into pieces.  Each gets its log-probability
plus Gumbel noise, and the ``k`` highest are a sample without replacement.  The
search never lists them: it draws the best one, splits the others by the first
unit of text where they differ, and gives each part the highest score that its
probability and the score above it allow.  The best part is opened next.

A unit is a stretch of text that no piece crosses, mostly a word, so a lattice
is built once for each distinct unit.  The vocabulary is ordered by frequency;
a piece gets a weight by its rank, after Zipf's law.

All noise comes from the row's key, so a row gives the same sample anywhere.
"""

from __future__ import annotations

import math
import os
import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.pretokens import UnitMemo
from mercato.llm.ragged import SLICE_BYTES, Words, mix, slices, text_bytes
from mercato.llm.workers import returning_memory

VOCABULARY = "piece_bpe_32k.model"
SAMPLES = 2
SEED = 17
# Weight of a piece: (rank + shift) to the power of -smoothness.  Lower powers sample more evenly.
ZIPF_SHIFT, SMOOTHNESS = 100, 0.3
# Share of segmentations that are left but too unlikely for the precision of the sums.
LEAST_REST = 1e-9
# Lattices that a worker keeps for units that recur.
LATTICE_BYTES = 64 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
# An edge of a lattice: from a character to a later one, with its share among the edges there.
# ``piece`` is an id, or the negative code point of a character that is written as bytes.
EDGE = np.dtype([("at", np.int32), ("to", np.int32), ("piece", np.int32), ("upto", np.float32), ("log", np.float32)])


@lru_cache(maxsize=2)
def _library(model_path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_path)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _letters(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(np.uint64) + _STEP)


def _substrings(chars: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters from each position on (zeros follow the last)."""
    codes = _letters(np.append(chars, np.zeros(size, np.uint32)))
    out = np.zeros(len(chars), np.uint64)
    for k in range(size):
        out = out * _STEP + codes[k : k + len(chars)]
    return out


class Lattices:
    """The pieces of a model, and the lattice of any unit."""

    def __init__(self, model_path: str):
        library = _library(model_path)
        size = library.get_piece_size()
        normal = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.byte = library.piece_to_id("<0x00>")
        self.pieces = {library.id_to_piece(i).replace("▁", " "): (i, (rank + ZIPF_SHIFT) ** -SMOOTHNESS) for rank, i in enumerate(normal)}
        # By length in characters: sorted hashes of all beginnings of pieces, and the piece that ends there (or -1).
        begins = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        self.tables = []
        for length in range(1, max(map(len, begins)) + 1):
            own = [b for b in begins if len(b) == length]
            code = _substrings(_code_points("".join(own)), length)[::length]
            order = np.argsort(code)
            ids, weights = np.array([self.pieces.get(b, (-1, 1.0)) for b in own]).T[:, order]
            self.tables.append((code[order], ids.astype(np.int64), np.log(weights)))
        # Text is cut where no piece has the two bytes next to each other.
        self.joined = np.zeros((256, 256), bool)
        for piece in self.pieces:
            raw = np.frombuffer(piece.encode(), np.uint8)
            self.joined[raw[:-1], raw[1:]] = True
        self.joined[:, 0x80:0xC0] = True
        self.memo = UnitMemo(self.solve, LATTICE_BYTES, fold_case=False)
        # The bytes of every piece, one after the other.
        normal = set(normal)
        own = [
            library.id_to_piece(i).replace("▁", " ").encode() if i in normal else bytes([i - self.byte]) if library.is_byte(i) else b""
            for i in range(size)
        ]
        self.length = np.array([len(b) for b in own], np.int32)
        self.start = np.cumsum(self.length, dtype=np.int32) - self.length
        self.bytes = np.frombuffer(b"".join(own), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The text of each list of ids, without the space that every text begins with.

        ``ends`` has the first position in ``ids`` of every list, and the end of the last.
        """
        length = self.length[ids]
        first = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        at = np.arange(first[-1], dtype=np.int32 if first[-1] < 1 << 31 else np.int64)
        at += np.repeat((self.start[ids] - first[:-1]).astype(at.dtype), length)
        data = self.bytes[at].tobytes()
        edges = first[ends].tolist()
        return [data[low + 1 : high] for low, high in zip(edges[:-1], edges[1:])]

    def find_units(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        cut = np.ones(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        start = edges[:-1]
        return Words(start, edges[1:], np.searchsorted(start, offsets))

    def solve(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Edges of the lattice of each text, by position, with shares that sum over all ways on."""
        chars = _code_points("".join(texts))
        length = np.array([len(t) for t in texts])
        unit = np.repeat(np.arange(len(texts)), length)
        left = np.cumsum(length)[unit] - np.arange(len(chars))  # characters up to the end of the unit
        found = []
        # Follow the beginnings of pieces from every character, one character further each time.
        letters, start, code = _letters(chars), np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        for size, (codes, ids, weights) in enumerate(self.tables, 1):
            inside = left[start] >= size
            start, code = start[inside], code[inside]
            code = code * _STEP + letters[start + size - 1]
            at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            known = codes[at] == code
            start, code, at = start[known], code[known], at[known]
            piece = ids[at] >= 0
            found.append((start[piece], np.full(piece.sum(), size), ids[at[piece]], weights[at[piece]]))
        start, size, piece, weight = (np.concatenate(x) for x in zip(*found))
        bare = np.setdiff1d(np.arange(len(chars)), start)
        start, size = np.concatenate([start, bare]), np.concatenate([size, np.ones(len(bare), np.int64)])
        piece, weight = np.concatenate([piece, -chars[bare].astype(np.int64)]), np.concatenate([weight, np.zeros(len(bare))])
        order = np.argsort(start, kind="stable")
        start, size, piece, weight = start[order], size[order], piece[order], weight[order]

        # Total weight of all ways on from each character, for all units at once from their ends.
        total = np.zeros(len(chars) + 1)
        by_left = np.argsort(left[start], kind="stable")
        edges = np.searchsorted(left[start][by_left], np.arange(1, left.max(initial=0) + 2))
        for low, high in zip(edges[:-1], edges[1:]):
            own = by_left[low:high]
            node = start[own]
            onward = weight[own] + np.where(size[own] == left[node], 0.0, total[node + size[own]])
            opens = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            total[node[opens]] = np.logaddexp.reduceat(onward, opens)
        out = np.empty(len(start), EDGE)
        first = np.cumsum(length)[unit] - length[unit]
        out["at"] = start - first[start]
        out["to"] = out["at"] + size
        out["piece"] = piece
        out["log"] = weight + np.where(size == left[start], 0.0, total[start + size]) - total[start]
        upto = np.concatenate([[0.0], np.cumsum(np.exp(out["log"]))])
        opens = np.flatnonzero(np.r_[True, start[1:] != start[:-1]]) if len(start) else np.empty(0, np.int64)
        count = np.diff(np.r_[opens, len(start)])
        out["upto"] = upto[1:] - np.repeat(upto[opens], count)
        out["upto"][np.r_[opens[1:], len(start)] - 1] = 1.0
        return out, np.bincount(unit[start], minlength=len(texts))


@lru_cache(maxsize=2)
def _lattices(model_path: str) -> Lattices:
    return Lattices(model_path)


def _uniform(code: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 from hashes."""
    return ((code >> np.uint64(12)) + np.float64(0.5)) * 2.0**-52


class Paths:
    """One drawn segmentation of each unit in ``unit``: pieces by unit, and each unit's log-probability."""

    def __init__(self, edges: dict[str, np.ndarray], begin: np.ndarray, nodes: np.ndarray, ends: np.ndarray, code: np.ndarray, unit: np.ndarray):
        self.log = np.zeros(len(nodes))
        count = np.zeros(len(nodes), np.int64)
        steps, node = [], nodes[unit]
        while len(unit):
            code = mix(code + _STEP)
            # The edges of a node are few: go on from its first until the draw is covered.
            at, draw = begin[node], _uniform(code)
            beyond = np.flatnonzero(draw > edges["upto"][at])
            while len(beyond):
                at[beyond] += 1
                beyond = beyond[draw[beyond] > edges["upto"][at[beyond]]]
            self.log[unit] += edges["log"][at]
            steps.append((unit, edges["piece"][at]))
            count[unit] += 1
            node = nodes[unit] + edges["to"][at]
            going = node < ends[unit]
            unit, node, code = unit[going], node[going], code[going]
        self.first = np.concatenate([[0], np.cumsum(count)])
        self.pieces = np.empty(self.first[-1], np.int32)
        for number, (unit, piece) in enumerate(steps):
            self.pieces[self.first[unit] + number] = piece


def _other_way(edges: np.ndarray, taken: list[tuple[int, ...]], noise: random.Random) -> tuple[tuple[int, ...], float, bool]:
    """Draw a segmentation of one unit that is not among ``taken``.

    Returns it with its log-probability and whether the unit has more.  There
    must be one that is not taken.
    """
    ways: dict[int, list[tuple[int, int, float]]] = {}
    for at, to, piece, _, log in edges.tolist():
        ways.setdefault(at, []).append((to, piece, math.exp(log)))
    end = int(edges["to"].max())
    # Segmentations from each character on; beyond the number taken it does not matter how many.
    many = len(taken) + 2
    count = {end: 1}
    for at in sorted(ways, reverse=True):
        count[at] = min(many, sum(count[to] for to, _, _ in ways[at]))
    # Each taken one with its probability from every piece on.
    onward = []
    for path in taken:
        at, shares = 0, []
        for piece in path:
            at, share = next((t, p) for t, i, p in ways[at] if i == piece)
            shares.append(share)
        for k in range(len(shares) - 2, -1, -1):
            shares[k] *= shares[k + 1]
        onward.append((path, shares))
    at, total, found = 0, 0.0, []
    while at < end:
        options, step = ways[at], len(found)
        weights = [p for _, _, p in options]
        if onward:
            for k, (to, piece, share) in enumerate(options):
                same = [shares[step] for path, shares in onward if path[step] == piece]
                if same:
                    weights[k] = max(share - sum(same), LEAST_REST * share) if count[to] > len(same) else 0.0
        at, piece, share = noise.choices(options, weights)[0]
        onward = [own for own in onward if own[0][step] == piece]
        found.append(piece)
        total += math.log(share)
    return tuple(found), total, count[0] > len(taken) + 1


def _expand_bytes(pieces: np.ndarray, byte: int) -> np.ndarray:
    """Piece ids, with characters outside the vocabulary as the ids of their bytes."""
    pieces = np.where((pieces < 0) & (pieces > -128), byte - pieces, pieces)
    if (pieces >= 0).all():
        return pieces
    return np.array([i for p in pieces.tolist() for i in ([p] if p >= 0 else [byte + b for b in chr(-p).encode()])], np.int32)


def sample_texts(column: pa.Array, keys: np.ndarray, lattices: Lattices, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text, its samples as ids, log-probability and inclusion probability."""
    text = pc.replace_substring(pc.fill_null(column, ""), "▁", " ")
    # A text begins with a space, an empty one stays empty.
    text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
    data, offsets = text_bytes(text)
    units = lattices.find_units(data, offsets)
    slot = lattices.memo.look_up(data, units)
    memo = lattices.memo
    # The lattices of this batch's distinct units, side by side, with numbered nodes.
    present = np.zeros(len(memo.sizes), bool)
    present[slot] = True
    own, unit = np.flatnonzero(present), (np.cumsum(present) - 1)[slot]
    size = memo.sizes[own]
    edge_first = np.concatenate([[0], np.cumsum(size)])
    edges = memo.values[np.repeat(memo.starts[own] - edge_first[:-1], size) + np.arange(edge_first[-1])] if len(own) else np.empty(0, EDGE)
    length = np.maximum.reduceat(edges["to"], edge_first[:-1]) if len(own) else np.empty(0, np.int64)
    base = np.concatenate([[0], np.cumsum(length)])
    start_of = np.concatenate([[0], np.cumsum(np.bincount(np.repeat(base[:-1], size) + edges["at"], minlength=base[-1]))])
    columns = {name: np.ascontiguousarray(edges[name]) for name in ("to", "piece", "upto", "log")}
    nodes, ends = base[unit], base[unit + 1]
    row, first = units.row, units.first
    place = (np.arange(len(unit)) - first[:-1][row]).astype(np.uint64)

    def noise(sample: int, units: np.ndarray) -> np.ndarray:
        return mix(mix(keys + _STEP * np.full(1, sample, np.uint64))[row[units]] + place[units])

    parts, top, opened, taken = [], [], [], []
    rows = len(first) - 1
    out: list[list[_Segments]] = [[] for _ in range(rows)]
    totals = np.zeros((samples, rows))
    for sample in range(samples):
        logs = np.zeros(len(unit))
        lost = np.zeros(len(unit))  # probability of segmentations of a unit that are used up
        ended = np.zeros(len(unit), bool)  # units without any other segmentation
        wanted = np.full(len(unit), sample == 0)
        origin = [None] * rows
        if sample == 0:
            best = -np.log(-np.log(_uniform(mix(keys + _STEP))))
            begin = first[:-1].copy()
        else:
            best, begin = np.full(rows, -np.inf), first[1:].copy()
            for i in range(rows):
                low, high = first[i], first[i + 1]
                if low == high:
                    continue
                choice = [int(low + np.argmax(p[low:high])) for p in parts]
                parent = max(range(sample), key=lambda s: parts[s][choice[s]])
                at = choice[parent]
                best[i] = parts[parent][at]
                if best[i] == -np.inf:
                    continue
                parts[parent][at] = -np.inf
                begin[i] = at
                used = list(taken[parent][i]) if opened[parent][i] == at else []
                used.append(out[i][parent].of_unit(at))
                edge = slice(edge_first[unit[at]], edge_first[unit[at] + 1])
                way, log, more = _other_way(edges[edge], used, random.Random(int(mix(keys[i : i + 1] + np.uint64(sample))[0])))
                before = out[i][parent]
                logs[low:at] = top[parent][low:at]
                logs[at] = log
                ended[at] = not more
                wanted[at + 1 : high] = True
                ways = edges[edge]
                lost[at] = sum(_way_share(ways, w) for w in used)
                origin[i] = (before, at, way, used)
        # Only what follows the changed unit is drawn anew.
        drawn = np.flatnonzero(wanted)
        fresh = Paths(columns, start_of, nodes, ends, noise(2 * sample, drawn), drawn)
        logs[wanted] = fresh.log[wanted]
        opened.append(begin)
        taken.append([o[3] if o else [] for o in origin])
        top.append(logs)
        summed = np.concatenate([[0.0], np.cumsum(logs)])
        # Parts begin at the changed unit; what is before it belongs to earlier samples.
        live = np.flatnonzero((np.arange(len(unit)) >= begin[row]) & np.isfinite(best[row]))
        prefix = summed[live] - summed[first[row[live]]]
        rest = 1 - np.exp(logs[live]) - lost[live]
        rest = np.where(lost[live] > 0, np.maximum(rest, LEAST_REST), rest)
        some = (rest > 1e-12) & ~ended[live]
        live = live[some]
        gumbel = prefix[some] + np.log(rest[some]) - np.log(-np.log(_uniform(noise(2 * sample + 1, live))))
        # No part may score above the segmentation that was drawn from their union.
        score = np.full(len(unit), -np.inf)
        score[live] = -np.logaddexp(-best[row[live]], -gumbel)
        parts.append(score)
        totals[sample] = summed[first[1:]] - summed[first[:-1]]
        for i in range(rows):
            if sample == 0:
                out[i].append(_Segments(fresh, int(first[i]), int(first[i + 1])))
            elif origin[i]:
                before, at, way, _ = origin[i]
                out[i].append(_Segments(fresh, at + 1, int(first[i + 1]), before, at, way))
    result = []
    for i in range(rows):
        left = [float(p[first[i] : first[i + 1]].max()) for p in parts if first[i] < first[i + 1]]
        bound = max(left, default=-math.inf)
        own_samples = []
        for sample, segments in enumerate(out[i]):
            log = float(totals[sample][i])
            inclusion = 1.0 if bound == -math.inf else -math.expm1(-math.exp(min(log - bound, 50.0)))
            own_samples.append((_expand_bytes(segments.ids(), lattices.byte), log, inclusion))
        result.append(own_samples)
    return result


class _Segments:
    """Pieces of one text: those of an earlier sample, one changed unit, then freshly drawn ones."""

    def __init__(self, fresh: Paths, low: int, high: int, before: _Segments | None = None, at: int = -1, way: tuple[int, ...] = ()):
        self.fresh, self.low, self.high, self.before, self.at, self.way = fresh, low, high, before, at, way

    def of_unit(self, unit: int) -> tuple[int, ...]:
        if unit >= self.low:
            return tuple(self.fresh.pieces[self.fresh.first[unit] : self.fresh.first[unit + 1]].tolist())
        return self.way if unit == self.at else self.before.of_unit(unit)

    def ids(self, stop: int | None = None) -> np.ndarray:
        """Pieces up to a unit (all: None)."""
        stop = self.high if stop is None else stop
        if self.before is None or stop > self.at:
            own = self.fresh.pieces[self.fresh.first[self.low] : self.fresh.first[max(stop, self.low)]]
            return own if self.before is None else np.concatenate([self.before.ids(self.at), np.array(self.way, np.int32), own])
        return self.before.ids(stop)


def _way_share(edges: np.ndarray, way: tuple[int, ...]) -> float:
    """Probability of one segmentation of a unit."""
    at, log = 0, 0.0
    for piece in way:
        edge = edges[(edges["at"] == at) & (edges["piece"] == piece)][0]
        at, log = int(edge["to"]), log + float(edge["log"])
    return math.exp(log)


def sample_segmentations(
    docs: DataFrame, model_path: str, samples: int = SAMPLES, seed: int = SEED, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Up to ``samples`` different segmentations of every whole text.

    One row per text and sample: the key, ``sample`` (from 0, in the order
    drawn), ``ids``, ``log_prob``, ``inclusion`` (the probability to be among
    the samples, for weighting) and ``decodes`` (whether the ids give the text
    again; false only for texts with the sign that stands for a space).  A text with fewer segmentations gives all it
    has; null and empty texts have one, without ids.  Equal keys with equal
    texts give equal samples.
    """
    kind = docs.schema[key].dataType.simpleString()

    @returning_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _lattices(model_path)
        for batch in batches:
            for part in slices(batch, batch.column("text"), SLICE_BYTES):
                codes = part.column("code").to_numpy().view(np.uint64)
                found = sample_texts(part.column("text"), codes, lattices, samples)
                rows = [(i, n, *s) for i, own in enumerate(found) for n, s in enumerate(own)]
                ids = np.concatenate([r[2] for r in rows]).astype(np.int32)
                ends = np.concatenate([[0], np.cumsum([len(r[2]) for r in rows])]).astype(np.int32)
                texts = pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()
                same = [own == texts[r[0]] for own, r in zip(lattices.decode(ids, ends), rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array([r[0] for r in rows])), pa.array([r[1] for r in rows], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                     pa.array([r[3] for r in rows]), pa.array([r[4] for r in rows]), pa.array(same)],
                    names=[key, "sample", "ids", "log_prob", "inclusion", "decodes"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.xxhash64(docs[key], F.lit(seed)).alias("code"))
    return rows.mapInArrow(encode, f"`{key}` {kind}, sample int, ids array<int>, log_prob double, inclusion double, decodes boolean")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of a column ``ids`` in a new column ``decoded``; null ids give a null text."""

    @F.pandas_udf("string")
    def texts(ids):
        library = _library(model_path)
        return ids.map(lambda own: None if own is None else library.decode([int(i) for i in own]))

    return encoded.withColumn("decoded", texts("ids"))


def document_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled segmentations of all documents, for training that is robust to tokenization."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
