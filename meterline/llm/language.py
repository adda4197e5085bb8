"""Language identification by sparse multinomial logistic regression.

Features are hashed character bigrams and trigrams weighted by TF-IDF. Weights are learned
with follow-the-regularised-leader under an elastic-net penalty, then one temperature is
fitted on rows set aside, so that scores read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.sampling import bounded_sample
from meterline.llm.textblocks import Block, blocks

FEATURES = 1 << 15
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # features x languages, the IDF multiplied in
    bias: np.ndarray
    temperature: float


def characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the block in lower case (ASCII and Latin-1) and the documents' bounds among them."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    first = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    upper = ((points >= 65) & (points <= 90)) | ((points >= 0xC0) & (points <= 0xDE) & (points != 0xD7))
    return points + upper * np.uint32(32), first[block.bounds]


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the block a hashed bigram and trigram (two columns), and the document bounds.

    The last places of a document see blanks where the next document begins.
    """
    points, bounds = characters(block)
    blank = np.full(2, 32, np.uint32)
    ahead = np.concatenate((points, blank))
    one, two = ahead[1:-1].copy(), ahead[2:].copy()
    ends = bounds[1:][np.diff(bounds) > 0]
    one[ends - 1] = 32
    two[ends - 1] = 32
    two[np.maximum(ends - 2, 0)] = 32
    pair = points * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA77)
    triple = pair * np.uint32(0xC2B2AE3D) + two * np.uint32(0x27D4EB2F)
    places = np.stack((pair, triple), axis=1)
    return ((places ^ (places >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int32), bounds


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents and, of each hashed n-gram, how many documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                grams, bounds = ngrams(block)
                for at in range(0, len(block), 64):  # 64 documents by all features at a time
                    own = np.diff(bounds[at : at + 65])
                    seen = np.zeros((len(own), FEATURES), bool)
                    part = grams[bounds[at] : bounds[at + len(own)]]
                    seen[np.repeat(np.arange(len(own)), own)[:, None], part] = True
                    total += seen.sum(0)
            rows += batch.num_rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, -1)), pa.array(np.append(total[held], rows))], ["feature", "documents"])

    found = np.zeros(FEATURES + 1, np.int64)  # the last place holds the number of documents
    counted = texts.select("text").mapInArrow(count, "feature long, documents long")
    for row in counted.groupBy("feature").agg(F.sum("documents").alias("documents")).collect():
        found[row["feature"]] = row["documents"]
    return int(found[-1]), found[:-1]


def _bags(texts: pa.Array) -> pa.Array:
    """Per document its distinct n-grams and their share of all its n-grams."""
    out = []
    for block in blocks(texts):
        grams, bounds = ngrams(block)
        for a, b in zip(bounds[:-1], bounds[1:]):
            held, times = np.unique(grams[a:b], return_counts=True)
            out.append({"feature": held, "share": (times / max(1, 2 * (b - a))).astype(np.float32)})
    return pa.array(out, pa.struct([("feature", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def _follow_leader(rows: list, labels: np.ndarray, classes: int, epochs: int, alpha: float,
                   l1: float, l2: float) -> np.ndarray:
    """Weights (features and a last row of biases by classes) after online passes over the rows."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        part = z[at]
        return np.where(np.abs(part) <= l1, 0, (np.sign(part) * l1 - part) / ((1 + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for (at, values), label in zip(rows, labels):
            now = weights(at)
            gap = _softmax(values @ now)
            gap[label] -= 1
            gradient = values[:, None] * gap
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * now
            n[at] = grown
    return weights(np.arange(FEATURES + 1))


def fit_language_model(labelled: DataFrame, sample: int = 3000, epochs: int = 4, alpha: float = 0.5,
                       l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; rows lacking either are passed over.

    Document frequencies cover every row; the regression sees ``sample`` rows at most, whose
    n-gram bags the driver holds (some kilobytes each). Without rows the model knows no language.
    """
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    total, held = document_frequencies(rows)
    bags = F.arrow_udf(_bags, "struct<feature: array<int>, share: array<float>>")
    chosen = bounded_sample(rows, sample, "text").select("lang", bags("text").alias("bag")).toArrow()
    langs = np.array(chosen["lang"].to_pylist(), object)
    names = tuple(sorted(set(langs)))
    if not names:
        return LanguageModel((), np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    idf = np.log((1 + total) / (1 + held)) + 1
    labels = np.searchsorted(np.array(names, object), langs)
    rows = []
    for bag in chosen["bag"].combine_chunks().to_numpy(zero_copy_only=False):
        at = np.append(np.asarray(bag["feature"], np.int64), FEATURES)
        rows.append((at, np.append(30 * np.asarray(bag["share"]) * idf[at[:-1]], 1.0)))
    order = np.random.default_rng(0).permutation(len(rows))
    aside = order[: len(rows) // 5]
    taught = order[len(aside) :]
    found = _follow_leader([rows[i] for i in taught], labels[taught], len(names), epochs, alpha, l1, l2)
    temperature = 1.0
    if len(aside):
        scores = np.array([rows[i][1] @ found[rows[i][0]] for i in aside])
        fit = lambda t: -np.log(_softmax(scores / t)[np.arange(len(aside)), labels[aside]] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.1, 10, 81), key=fit))
    return LanguageModel(names, (30 * found[:-1] * idf[:, None]).astype(np.float32), found[-1], temperature)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang, score`` for each whole text: the likeliest language and its probability.

    A null text, one without any letter, and any text under a model without languages give
    ``und`` and 0.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    def predict(texts: pa.Array) -> pa.Array:
        lang, score = [], []
        for block in blocks(texts):
            grams, bounds = ngrams(block)
            sums = np.zeros((len(block), len(model.languages)))
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                for c in range(len(model.languages)):
                    own = np.ascontiguousarray(model.weights[:, c])
                    sums[full, c] = np.add.reduceat(own[grams[:, 0]] + own[grams[:, 1]], bounds[full], dtype=np.float64)
            chance = _softmax((sums / np.maximum(1, 2 * np.diff(bounds))[:, None] + model.bias) / model.temperature)
            lang.append(chance.argmax(1))
            score.append(chance.max(1))
        names = pa.array(model.languages).take(pa.array(np.concatenate(lang))) if lang else pa.array([], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score) if score else [], pa.float64())],
                                          ["lang", "score"])

    found = F.arrow_udf(predict, "struct<lang: string, score: double>")(text)
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)
