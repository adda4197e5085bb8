"""Quality scores from gradient-boosted trees over statistics of the text.

Trees are grown on histograms of binned statistics and stored as flat arrays in heap order,
so a batch of documents walks all trees with a few numpy look-ups per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.sampling import bounded_sample
from meterline.llm.textblocks import Block, blocks

STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "upper", "digits", "marks", "symbols", "non_ascii", "bars", "exclaimed",
    "lines", "sentences", "distinct_words", "repeated_next", "repeated_pairs", "long_words", "shouted_words",
)


def _classes(*chars: str) -> np.ndarray:
    found = np.zeros((len(chars), 256), np.float32)
    for k, group in enumerate(chars):
        found[k, np.frombuffer(group.encode("latin-1"), np.uint8)] = 1
    return found


_KINDS = _classes("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()-", "#$%&*@^~=+<>/\\{}[]_",
                  "".join(map(chr, range(128, 256))), "|", "!", "\n", ".?!")


def _distinct(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    order = np.lexsort((values, group))
    group, values = group[order], values[order]
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (values[1:] != values[:-1])
    return np.bincount(group[new], minlength=groups)


def statistics(block: Block) -> np.ndarray:
    """One row of STATISTICS per document; an empty document has zeros."""
    block.cut()
    n, size, count = len(block), np.diff(block.bounds), np.diff(block.words)
    out = np.zeros((n, len(STATISTICS)), np.float32)
    bytes_, words = np.maximum(size, 1), np.maximum(count, 1)
    out[:, 0], out[:, 1] = np.log1p(size), np.log1p(count)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    kinds = np.stack([np.add.reduceat(k[block.data], block.bounds[full], dtype=np.float64) for k in _KINDS], axis=1)
    out[full, 3:12] = kinds / bytes_[full, None]
    owner = np.repeat(np.arange(n), count)
    length, hashes = block.ends - block.starts, block.word_hashes()
    share = lambda which: np.bincount(owner[: len(which)][which], minlength=n) / words
    out[:, 2] = np.bincount(owner, length, minlength=n) / words
    out[:, 12] = _distinct(owner, hashes, n) / words
    same = owner[1:] == owner[:-1]
    out[:, 13] = share(same & (hashes[1:] == hashes[:-1]))
    pairs = (hashes[:-1] * np.uint64(3) + hashes[1:])[same]
    out[:, 14] = 1 - _distinct(owner[:-1][same], pairs, n) / np.maximum(words - 1, 1)
    out[:, 15] = share(length > 15)
    capital = (block.data >= 65) & (block.data <= 90)
    out[:, 16] = share((length > 1) & capital[block.starts] & capital[np.minimum(block.starts + 1, len(capital) - 1)])
    return out


def text_statistics(text: Column) -> Column:
    """The statistics of each whole text as an array of floats."""

    def measure(texts: pa.Array) -> pa.Array:
        rows = [statistics(b) for b in blocks(texts)]
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0, np.float32)
        bounds = np.arange(0, len(flat) + 1, len(STATISTICS), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))

    return F.arrow_udf(measure, "array<float>")(text)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: rows of ``split``, ``limit`` and ``leaf`` are trees."""

    base: float
    split: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for split, limit, leaf in zip(self.split, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(split):
                node = 2 * node + 1 + (rows[every, split[node]] > limit[node])
            total += leaf[node - len(split)]
        return 1 / (1 + np.exp(-total))


def grow_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
                rate: float = 0.15, ridge: float = 1.0) -> Forest:
    """Boost trees on the logistic loss; every split is the best over all histogram borders."""
    inner, columns = 2**depth - 1, rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    split, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1))
    if not len(labels):
        return Forest(base, split, limit, leaf)
    borders = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(borders[:, c], rows[:, c], "left") for c in range(columns)], axis=1)
    total, every = np.full(len(labels), base), np.arange(len(labels))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gains = np.zeros((columns, width, bins))
            for c in range(columns):
                place = (node - first) * bins + binned[:, c]
                g = np.bincount(place, slope, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(place, curve, width * bins).reshape(width, bins).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gains[c] = np.where((h > 1) & (rest_h > 1), gain, 0)
            gains = gains[:, :, :-1].transpose(1, 0, 2).reshape(width, -1)
            best = gains.argmax(1)
            good = gains.max(1) > 1e-6
            split[t, first : first + width] = best // (bins - 1)
            limit[t, first : first + width] = np.where(good, borders[best % (bins - 1), best // (bins - 1)], np.inf)
            node = 2 * node + 1 + (rows[every, split[t, node]] > limit[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf[t] = rate * g / (h + ridge)
        total += leaf[t, node - inner]
    return Forest(base, split, limit, leaf)


def fit_quality(rows: DataFrame, sample: int = 40_000) -> Forest:
    """Learn from rows with ``statistics`` and ``quality`` (0 or 1; others are passed over).

    The driver holds the statistics of ``sample`` rows at most (68 bytes each). Without rows,
    or with one label only, the forest gives every text the same score.
    """
    known = rows.where(F.col("quality").isin(0, 1)).select("statistics", "quality")
    chosen = bounded_sample(known, sample, "statistics").toArrow()
    stats = np.array(chosen["statistics"].combine_chunks().flatten(), np.float32).reshape(-1, len(STATISTICS))
    return grow_forest(stats, np.array(chosen["quality"], float))


def quality_score(stats: Column, forest: Forest) -> Column:
    """Probability of label 1 for rows of statistics."""

    def score(rows: pa.Array) -> pa.Array:
        return pa.array(forest.score(np.array(rows.flatten(), np.float32).reshape(-1, len(STATISTICS))))

    return F.arrow_udf(score, "double")(stats)
