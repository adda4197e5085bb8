"""Class-based bigram language model after Brown et al.

Exchange clustering assigns the most frequent words to classes so that the class of a word
tells most about the class of the next. Every other word of the corpus then joins the class
that makes its neighbours most likely. A text's probability is the product of class
transitions and of words given their class, both smoothed. Counts cover the whole training
corpus: frequent words are looked up in a table of bounded size, all others meet their counts
and classes in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.textblocks import _BYTE, Block, blocks, mixed, span_hashes

FREQUENT_WORDS = 1 << 17
CLUSTERED_WORDS = 800
CLASSES = 32
END = int(mixed(np.array([7], np.uint64)).view(np.int64)[0])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of the block, an end after each document, and the documents' bounds."""
    block.cut()
    words = span_hashes(_BYTE[_LOWER[block.data]], block.starts, block.ends).view(np.int64)
    return np.insert(words, block.words[1:], END), block.words + np.arange(len(block) + 1)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word, count`` of every distinct token in ``texts(text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 1 << 21):
                held, times = np.unique(tokens(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(times)], ["word", "count"])

    return texts.select("text").mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _look_up(words: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` (sorted) of each of ``own``, and whether it is there at all."""
    if not len(words):
        return np.zeros(len(own), np.int64), np.zeros(len(own), bool)
    at = np.minimum(np.searchsorted(words, own), len(words) - 1)
    return at, words[at] == own


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that stand for each distinct combination of ``keys``, sorted by the first, and its count."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order)))


def count_neighbours(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (sorted) precedes each other; the last row and column stand for the rest.

    The first word of a text follows an end. Tasks return one matrix each of fixed size, in sparse form.
    """
    size = len(words) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                own = np.append(END, tokens(block)[0])
                at = np.minimum(np.searchsorted(words, own), size - 2)
                at = np.where(words[at] == own, at, size - 1)
                total += np.bincount(at[:-1] * size + at[1:], minlength=size * size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["cell", "count"])

    out = np.zeros(size * size, np.int64)
    cells = texts.select("text").mapInArrow(run, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    out[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return out.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 4) -> np.ndarray:
    """A class for each word but the last (which keeps the last class), by exchange clustering.

    Each word in turn moves to the class that raises the likelihood of the class bigrams most,
    until no word moves.
    """
    n = len(pairs)
    weight = pairs.sum(0) + pairs.sum(1)
    own = np.full(n, classes)
    own[np.argsort(-weight[:-1], kind="stable")] = np.arange(n - 1) % classes
    member = np.eye(classes + 1)[own]
    table = member.T @ pairs @ member
    gain = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1)), 0)
    for _ in range(sweeps):
        moved = 0
        for w in range(n - 1):
            out, into, loop = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            c = own[w]
            out[c] -= loop
            into[c] -= loop
            table[c] -= out
            table[:, c] -= into
            table[c, c] -= loop
            rows, columns = table.sum(1), table.sum(0)
            # Joining class k adds ``out`` to its row, ``into`` to its column and both and the loop to their crossing.
            grown = gain(table + out) - gain(table)
            wide = gain(table + into[:, None]) - gain(table)
            cross = np.diag(table)
            score = (grown.sum(1) - np.diag(grown)) + (wide.sum(0) - np.diag(wide)) \
                + gain(cross + out + into + loop) - gain(cross) \
                - (gain(rows + out.sum() + loop + into) - gain(rows)) - (gain(columns + into.sum() + loop + out) - gain(columns))
            k = int(score[:classes].argmax())
            table[k] += out
            table[:, k] += into
            table[k, k] += loop
            moved += k != c
            own[w] = k
            member[w] = 0
            member[w, k] = 1
        if not moved:
            break
    return own


def join_classes(texts: DataFrame, seeds: np.ndarray, own: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word, count, class`` of every token of ``texts(text)`` but the ``seeds`` (sorted).

    ``own`` are the seeds' classes and ``table`` their transitions; its last row and column stand
    for all other words. A word joins the class under which its neighbours are likeliest.
    """
    size, classes = len(table), len(table) - 1
    smooth = table + 0.5
    before = np.log(smooth[:, :classes] / smooth[:, :classes].sum(0))
    after = np.log(smooth[:classes] / smooth[:classes].sum(1, keepdims=True)).T
    fit = (before[:, None] + after[None]).reshape(size * size, classes)  # by the classes before and after

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 1 << 21):
                words = tokens(block)[0]
                at, known = _look_up(seeds, words)
                group = np.where(known, own[at], classes) if len(own) else np.full(len(words), classes)
                cells = np.roll(group, 1) * size + np.roll(group, -1)  # the first text follows an end, as the last one has
                words, cells = words[~known], cells[~known]
                one, times = _runs(words, cells)
                yield pa.RecordBatch.from_arrays([pa.array(words[one]), pa.array(cells[one].astype(np.int32)), pa.array(times)],
                                                 ["word", "cell", "count"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, count, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, classes))

        def chosen(upto: int | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(word[:upto]), pa.array(count[:upto]),
                                               pa.array(score[:upto].argmax(1).astype(np.int32))], ["word", "count", "class"])

        for batch in batches:
            if not batch.num_rows:
                continue
            words, cells, times = (c.to_numpy() for c in batch.columns)
            words, times = np.concatenate((word, words)), np.concatenate((count, times))
            scores = np.concatenate((score, fit[cells] * times[len(word):, None]))
            first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
            word, count, score = words[first], np.add.reduceat(times, first), np.add.reduceat(scores, first)
            yield chosen(-1)
            word, count, score = word[-1:], count[-1:], score[-1:]  # the last word may go on
        if len(word):
            yield chosen(None)

    return (texts.select("text").mapInArrow(neighbours, "word long, cell int, count long")
            .repartition("word").sortWithinPartitions("word", "cell").mapInArrow(choose, "word long, count long, class int"))


def count_transitions(texts: DataFrame, words: np.ndarray, own: np.ndarray, rarer: DataFrame, classes: int) -> np.ndarray:
    """How often each class precedes each other in ``texts(text)``.

    ``own`` are the classes of ``words`` (sorted); all other words have theirs in ``rarer(word, class)``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["left", "right", "before", "after", "count"]
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), 1 << 21):
                right = tokens(block)[0]
                at, known = _look_up(words, right)
                after = np.where(known, own[at], -1) if len(own) else np.full(len(right), -1)
                left, before = np.roll(right, 1), np.roll(after, 1)
                both = (before >= 0) & (after >= 0)
                total += np.bincount(before[both] * classes + after[both], minlength=classes * classes)
                left, right, before, after = (x[~both] for x in (left, right, before, after))
                # The side whose class is known needs a key that meets no word but spreads like the other's.
                left, right = np.where(before < 0, left, ~right), np.where(after < 0, right, ~left)
                one, times = _runs(left, right, before, after)
                yield pa.RecordBatch.from_arrays([pa.array(x[one]) for x in (left, right, before, after)] + [pa.array(times)], names)
        held = np.flatnonzero(total)
        key = pa.array(mixed(held.astype(np.uint64) + np.uint64(1)).view(np.int64))
        yield pa.RecordBatch.from_arrays([key, key, pa.array(held // classes), pa.array(held % classes), pa.array(total[held])], names)

    pairs = texts.select("text").mapInArrow(run, "left long, right long, before long, after long, count long")
    for side, group in (("left", "before"), ("right", "after")):
        found = rarer.select(F.col("word").alias(side), F.col("class").alias("found"))
        pairs = pairs.join(found, side, "left").withColumn(
            group, F.when(F.col(group) < 0, F.col("found")).otherwise(F.col(group))).drop("found", side)
    cells = pairs.groupBy("before", "after").agg(F.sum("count").alias("count")).toArrow()
    out = np.zeros((classes, classes), np.int64)
    out[cells["before"].to_numpy(), cells["after"].to_numpy()] = cells["count"].to_numpy()
    return out


@dataclass(frozen=True)
class ClassModel:
    rarer: DataFrame  # word, count, class of every training token but the clustered ones
    total: int
    distinct: int
    frequent: np.ndarray  # sorted hashes of the words looked up in the task
    log_count: np.ndarray  # log10(count + 1) of each
    classes: np.ndarray  # of each
    emission: np.ndarray  # log10 of a class's smoothed total; the last class is that of unseen words
    transition: np.ndarray  # log10 P(class | class before)


def fit_class_model(texts: DataFrame, frequent: int = FREQUENT_WORDS, clustered: int = CLUSTERED_WORDS,
                    classes: int = CLASSES) -> ClassModel:
    """Learn from every row of ``texts(text)``; a null text is an end alone."""
    leading = count_tokens(texts).orderBy(F.desc("count"), "word").limit(min(clustered, frequent)).toArrow()
    order = np.argsort(leading["word"].to_numpy())
    seeds, times = leading["word"].to_numpy()[order], leading["count"].to_numpy()[order]
    own, table = np.zeros(0, np.int64), np.zeros((classes + 1, classes + 1))
    if len(seeds):
        pairs = count_neighbours(texts, seeds)
        found = exchange(pairs.astype(float), classes)
        member = np.eye(classes + 1)[found]
        own, table = found[:-1], member.T @ pairs @ member
    rarer = join_classes(texts, seeds, own, table).checkpoint()
    top = rarer.orderBy(F.desc("count"), "word").limit(frequent - len(seeds)).toArrow()
    words = np.concatenate((seeds, top["word"].to_numpy()))
    order = np.argsort(words)
    words, log_count = words[order], np.log10(np.concatenate((times, top["count"].to_numpy())) + 1.0)[order]
    looked_up = np.concatenate((own, top["class"].to_numpy()))[order].astype(np.int64)
    held, kinds = np.bincount(own, times, classes), np.bincount(own, minlength=classes)
    for row in rarer.groupBy("class").agg(F.sum("count").alias("held"), F.count("*").alias("kinds")).collect():
        held[row["class"]] += row["held"]
        kinds[row["class"]] += row["kinds"]
    total, distinct = int(held.sum()), int(kinds.sum())
    table = count_transitions(texts, words, looked_up, rarer, classes)
    # An unseen word has its unigram probability whatever precedes it, and tells nothing about the next.
    transition = np.ones((classes + 1, classes + 1))
    transition[:-1, :-1] = (table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * classes)
    transition[-1, :-1] = (held + 0.5) / (total + 0.5 * classes)
    emission = np.log10(np.append(held + kinds, total + distinct) + 1)
    return ClassModel(rarer, total, distinct, words, log_count, looked_up, emission, np.log10(transition))


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probabilities of every row of ``documents(doc_id, text)``.

    Returns ``doc_id, n_tokens, n_known, base_score, score``: tokens with the end, those seen in
    training, the add-one unigram score and the class model's. Null and empty texts consist
    of their end. Words outside the look-up table get their counts and classes in a join, by
    document, so a repeated row keeps a score of its own.
    """
    words, log_count, classes = model.frequent, model.log_count, model.classes
    emission, transition = model.emission, model.transition
    unseen = len(transition) - 1
    at, known = _look_up(words, np.array([END]))
    end_class = int(classes[at[0]]) if known[0] else unseen
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch.column(1)):
                own, bounds = tokens(block)
                n, sizes = len(block), np.diff(bounds)
                document = np.repeat(np.arange(n), sizes)
                at, known = _look_up(words, own)
                # Rare words of each document, once with their number.
                rare = np.flatnonzero(~known)
                one, times = _runs(document[rare], own[rare])
                first = rare[one]
                lists = np.searchsorted(document[first], np.arange(n + 1))
                # Classes; a rare word has -1 - its place in the document's list instead.
                group = classes[at] if len(words) else np.zeros(len(own), np.int64)
                order = np.lexsort((own[rare], document[rare]))
                group[rare[order]] = np.repeat(lists[document[first]] - np.arange(len(first)), times) - 1
                before = np.append(end_class, group[:-1])
                before[bounds[:-1]] = end_class
                sure = (before >= 0) & (group >= 0)
                logs = np.where(known, log_count[at], 0) if len(words) else np.zeros(len(own))
                chain = np.where(sure, transition[before * sure, group * sure], 0) - np.where(known, emission[group * known], 0)
                open_ends = np.flatnonzero(~sure)
                ties = pa.array(np.searchsorted(document[open_ends], np.arange(n + 1)).astype(np.int32))
                lists = pa.array(lists.astype(np.int32))
                listed = lambda ends, values: pa.ListArray.from_arrays(ends, pa.array(values))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(n) + number), batch.column(0).slice(block.first, n), pa.array(sizes),
                    pa.array(np.bincount(document[known], minlength=n)), pa.array(np.bincount(document, logs, minlength=n)),
                    pa.array(np.bincount(document, chain, minlength=n)), listed(lists, own[first]), listed(lists, times.astype(np.int32)),
                    listed(ties, before[open_ends].astype(np.int32)), listed(ties, group[open_ends].astype(np.int32))],
                    ["row", "doc_id", "n_tokens", "known", "logs", "chain", "words", "times", "before", "after"])
                number += n

    def rest(times: pa.Array, before: pa.Array, after: pa.Array, found: pa.Array) -> pa.Array:
        """What rare words and the transitions from and to them add to each document's chain."""
        sizes = [np.diff(x.offsets.to_numpy()) for x in (times, before)]
        base = np.cumsum(sizes[0]) - sizes[0]
        group = np.full(int(sizes[0].sum()), unseen)
        met = pc.list_parent_indices(found).to_numpy()
        place, own = (pc.struct_field(found.flatten(), k).to_numpy(zero_copy_only=False) for k in (0, 1))
        group[base[met] + place] = own
        n = len(times)
        document = np.repeat(np.arange(n), sizes[1])
        ends = []
        for side in (before, after):
            code = side.flatten().to_numpy().astype(np.int64)
            rare = np.flatnonzero(code < 0)
            code[rare] = group[base[document[rare]] - 1 - code[rare]]
            ends.append(code)
        return pa.array(np.bincount(document, transition[ends[0], ends[1]], minlength=n)
                        - np.bincount(np.repeat(np.arange(n), sizes[0]), times.flatten().to_numpy() * emission[group], minlength=n))

    parts = documents.select("doc_id", "text").mapInArrow(
        run, f"row long, doc_id {kind}, n_tokens long, known long, logs double, chain double, words array<long>, times array<int>, "
             "before array<int>, after array<int>").checkpoint()
    joined = (parts.select("row", "times", F.posexplode("words").alias("place", "word"))
              .select("row", "place", "word", F.get("times", F.col("place")).alias("times")).join(model.rarer, "word")
              .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more_logs"),
                                  F.collect_list(F.struct("place", "class")).alias("found")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    found = F.coalesce("found", F.array().cast("array<struct<place: int, class: int>>"))
    return parts.drop("words").join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (logs + F.col("chain") + F.arrow_udf(rest, "double")("times", "before", "after", found)).alias("score"))
