"""Hard negatives by rotated one-bit codes.

A vector is rotated at random and kept as the signs of its components, one bit each, with its
alignment: its length along that sign vector. What the signs leave over is rotated and coded again,
a few times. Counting the bits that a code shares with the bit planes of an anchor estimates the
inner product, and by the inequality of Cauchy and Schwarz it can't be further off than the lengths
of what was left over. Only vectors whose interval may reach the wanted scores are scored, exactly
and with whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.config import work_dir

CODES = 4  # signs of the vector and of three remainders
PLANES = 6  # bits that an anchor's components keep
BLOCK = 16_384  # vectors, and anchors, that a task holds at a time
LARGEST = 2.0 ** 62  # squared length up to which every score fits a long


def _rotated(x: np.ndarray, turn: int) -> np.ndarray:
    """Rows of ``x`` after the random rotation ``turn``: random signs, then a Hadamard transform."""
    n, size = x.shape
    x = x * np.random.default_rng(turn).choice([-1.0, 1.0], size)
    half = 1
    while half < size:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, size)
        half *= 2
    return x / np.sqrt(size)


def _padded(x: np.ndarray) -> np.ndarray:
    """As floats, with zeros up to a power of two of at least 64 components."""
    size = max(64, 1 << (x.shape[1] - 1).bit_length() if x.shape[1] else 0)
    return np.pad(x.astype(float), ((0, 0), (0, size - x.shape[1])))


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (vector, code, 64-bit words), alignments (vector, code) and lengths of what is left."""
    rest, codes, along = _padded(vectors), [], []
    for turn in range(CODES):
        rest = _rotated(rest, turn)
        signs = np.where(rest >= 0, 1.0, -1.0) / np.sqrt(rest.shape[1])
        codes.append(_packed(rest >= 0))
        along.append((rest * signs).sum(axis=1))
        rest = rest - along[-1][:, None] * signs
    return np.stack(codes, axis=1), np.stack(along, axis=1), np.linalg.norm(rest, axis=1)


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table[name].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Candidates:
    """A block of coded vectors to compare anchors with."""

    def __init__(self, ids, labels, vectors, codes, along, rest):
        self.ids, self.labels, self.vectors, self.along, self.rest = ids, labels, vectors, along.T, rest
        self.codes = np.ascontiguousarray(codes.transpose(1, 2, 0))  # code, word, vector
        lengths = along.sum(axis=1) + rest
        self.lengths = lengths
        # Sums of whole numbers below 2**53 are exact as floats, and much faster.
        self.exact = vectors.astype(float) if len(lengths) and lengths.max() < 2.0 ** 26 else vectors

    @classmethod
    def read(cls, table: pa.Table) -> Candidates:
        codes = _matrix(table, "codes").view(np.uint64)
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table, "vector"),
                   codes.reshape(len(codes), CODES, -1), _matrix(table, "along"), table["rest"].to_numpy())

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of every vector's inner product with ``anchor``."""
        turned = _padded(anchor[None])
        length, size = np.linalg.norm(turned), turned.shape[1]
        estimate, error = np.zeros(len(self.ids)), self.rest * length
        for turn in range(CODES):
            turned = _rotated(turned, turn)
            low = turned.min()
            step = (turned.max() - low) / ((1 << PLANES) - 1) or 1.0
            level = np.rint((turned[0] - low) / step).astype(np.uint8)
            kept = low + step * level
            ones = np.bitwise_count(self.codes[turn]).sum(axis=0, dtype=np.int64)
            shared = sum(np.bitwise_count(self.codes[turn] & _packed(level >> p & 1)[:, None]).sum(axis=0, dtype=np.int64) << p
                         for p in range(PLANES))
            estimate += self.along[turn] * (2 * (low * ones + step * shared) - kept.sum()) / np.sqrt(size)
            error += self.along[turn] * np.linalg.norm(turned[0] - kept)
        error += 1e-9 * self.lengths * length  # rounding of the sums above
        return estimate - error, estimate + error

    def first(self, anchor: np.ndarray, usable: np.ndarray, bounds, low: int, high: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` highest scores from ``low`` to ``high``; ties by id."""
        lower, upper = bounds
        usable = usable & (upper >= low) & (lower <= high)
        sure = lower[usable & (lower >= low) & (upper <= high)]
        if len(sure) >= most:  # so many reach this score, and others must too
            usable &= upper >= np.partition(sure, len(sure) - most)[len(sure) - most]
        at = np.flatnonzero(usable)
        fits = self.exact.dtype == float and np.linalg.norm(anchor.astype(float)) < 2.0 ** 26
        scores = (self.exact[at] @ anchor.astype(float)).astype(np.int64) if fits else self.vectors[at] @ anchor
        at, scores = at[(scores >= low) & (scores <= high)], scores[(scores >= low) & (scores <= high)]
        order = np.lexsort((self.ids[at], -scores))[:most]
        return self.ids[at][order], scores[order]


def _index(vectors: DataFrame, scale: int) -> DataFrame:
    """One coded row per usable vector, padded with zeros to the longest."""
    number = lambda x: x.cast("double") * scale
    finite = lambda x: x.isNotNull() & (F.abs(number(x)) < LARGEST)  # NaN is larger than any number
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(number(x)) + 1, 2))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite))
            .where(length < LARGEST)
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.transform(
                "embedding", lambda x: F.floor(number(x))).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint())
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector")))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, along, rest = encode(_matrix(pa.table(batch), "vector"))
                lists = lambda x: pa.array(list(x.reshape(len(x), -1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists(codes.view(np.int64)), lists(along), pa.array(rest)],
                                                 ["vec_id", "label", "vector", "codes", "along", "rest"])

    return rows.withColumn("vector", padded).mapInArrow(
        coded, "vec_id long, label long, vector array<long>, codes array<long>, along array<double>, rest double").checkpoint()


def _blockwise(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], compare, schema: str) -> DataFrame:
    """``compare(anchors, candidates)`` for every block of anchors with every block of rows."""
    blocks = [max(1, -(-size // BLOCK)) for size in sizes]
    own = lambda k: F.pmod(F.xxhash64("vec_id"), F.lit(blocks[k]))
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(blocks[k] - 1)).cast("array<long>"))
    left = anchors.select("*", own(0).alias("near"), every(1).alias("far"))
    right = rows.select(*(F.col(c).alias(c) for c in rows.columns), every(0).alias("near"), own(1).alias("far"))
    kind = pa.schema([(name, pa.int64()) for name in (part.split()[0] for part in schema.split(", "))])

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(compare(left, Candidates.read(right))) if len(left) and len(right) else []
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=kind) if found else kind.empty_table()

    return left.groupBy("near", "far").cogroup(right.groupBy("near", "far")).applyInArrow(compared, schema)


def _top(rows: DataFrame, most: int, score: str, key: str, *group: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), key))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
         easiest: int = 30, hardest: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor among ``vectors(vec_id, label, embedding)``.

    ``anchor`` marks the rows to search for; they are compared with all rows, block by block. Components
    become ``floor(scale * x)``; a score is the inner product of these whole numbers, and equal scores
    are ordered by ``vec_id``. An anchor's positives are the ``positives`` best other rows of its label.
    For each of them the ``negatives`` best rows of other labels are returned whose score lies between
    ``easiest`` and ``hardest`` percent of the positive's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows with a null
    id, label, vector or component take no part, nor do those that hold infinity or NaN or are so long that
    a score might not fit a long. Shorter vectors count as padded with zeros. Of rows that share an id the
    smallest by label and vector stays. An anchor without positives, and a positive without negatives,
    gives no rows; so does an empty table. Extra columns are ignored.
    """
    work_dir(vectors.sparkSession)
    marked = vectors.where(anchor).select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    rows = _index(vectors.select("vec_id", "label", "embedding"), scale)
    anchors = rows.select("vec_id", "label", "vector").join(marked, "vec_id", "left_semi").checkpoint()
    sizes = anchors.count(), rows.count()
    least, greatest = -(1 << 63), (1 << 63) - 1

    def near(anchors: pa.Table, block: Candidates) -> Iterator[tuple]:
        for key, label, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors, "vector")):
            same = (block.labels == label) & (block.ids != key)
            ids, scores = block.first(vector, same, block.intervals(vector), least, greatest, positives)
            yield np.full(len(ids), key), ids, scores

    def hard(anchors: pa.Table, block: Candidates) -> Iterator[tuple]:
        for key, label, found, vector in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "found")), _matrix(anchors, "vector")):
            bounds, other = block.intervals(vector), block.labels != label
            for positive in found:
                score = positive["score"]
                ids, scores = block.first(vector, other, bounds, -(-easiest * score // 100), hardest * score // 100, negatives)
                yield tuple(np.full(len(ids), x) for x in (key, positive["id"], score)) + (ids, scores)

    best = _top(_blockwise(anchors, rows, sizes, near, "anchor_id long, id long, score long"), positives, "score", "id", "anchor_id")
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("found"))
    found = _blockwise(anchors.join(best, "vec_id"), rows, sizes, hard,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _top(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
