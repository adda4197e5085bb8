"""Removal of word passages that occur more than once in a corpus.

Windows of ``length`` words are counted exactly without shuffling each one. The minimiser of
a window is the smallest hash among its short word runs; consecutive windows mostly share it
and travel as one packed string (a super-k-mer) to the minimiser's bucket. Equal windows have
equal minimisers, so each bucket sorts its windows and finds all repeats among them.

A line that many documents share can give one minimiser to a large part of the corpus. The
windows of such minimisers travel singly instead, keyed by a 128-bit hash of their own words,
so they spread over all tasks and equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.textblocks import Block, blocks, mixed, span_hashes, window_ends

RUN_WORDS = 4
LONGEST_PACK = 512
CROWD = 10_000  # strings of one minimiser that a task may have to hold at once
MOST_CROWDS = 1 << 23  # bounds the list of crowded minimisers to 64 MB whatever the corpus
_COUNTED = 16  # one in so many strings is counted to find them
_REDUCE_BYTES = 1 << 20
PACKED = "minimiser long, packed binary, document long, first long, last long"
PACK_NAMES = ["minimiser", "packed", "document", "first", "last"]
RANGE = ["document", "first", "last"]
# What ``last`` says of a packed string: sent for one place or for several of its block. Single windows have their own marks.
ONE_PLACE, PLACES, ALONE, SEVERAL = 0, -1, -2, -3


def common_pieces(texts: DataFrame, rows: int = 300, size: int = 16_384) -> bytes:
    """A compression dictionary of pieces common in a few texts; empty if they are too few.

    It makes short strings about a sixth smaller on their way between tasks, nothing else.
    """
    some = texts.where("text is not null").select(F.substring("text", 1, 4_000)).limit(rows).collect()
    pieces = [t[i : i + 400].encode() for (t,) in some for i in range(0, len(t), 400)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(pieces: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(pieces)} if pieces else {}


def _line(block: Block) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The block's words joined by single blanks, and where each begins and ends there."""
    lengths = block.ends - block.starts
    ends = np.cumsum(lengths + 1) - 1
    inside = np.ones(int(ends[-1]) + 1 if len(ends) else 0, bool)
    inside[ends] = False
    line = np.full(len(inside), 32, np.uint8)
    covered = np.zeros(len(block.data) + 1, np.int8)
    covered[block.starts] = 1
    covered[block.ends] -= 1
    line[inside] = block.data[np.cumsum(covered[:-1], dtype=np.int8).astype(bool)]
    return line.tobytes(), ends - lengths, ends


def minimisers(words: np.ndarray, length: int) -> np.ndarray:
    """For each word the minimiser of the window that begins there (unless the words run out)."""
    runs = np.arange(max(len(words) - RUN_WORDS + 1, 0))
    least = span_hashes(words, runs, runs + RUN_WORDS)
    span, wanted = 1, length - RUN_WORDS + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


def packs(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Super-k-mers of the block: minimiser, first window, number of windows, document."""
    starts, owner = window_ends(block.words, length)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, owner
    least = minimisers(block.word_hashes(), length)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    pieces = -(-counts // LONGEST_PACK)  # a passage that repeats itself may share one minimiser for long
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + inner * LONGEST_PACK
    counts = np.minimum(LONGEST_PACK, np.repeat(counts, pieces) - inner * LONGEST_PACK)
    return least[first], starts[first], counts, owner[first]


def crowded_minimisers(documents: DataFrame, length: int, crowd: int = CROWD) -> np.ndarray:
    """Minimisers of more than about ``crowd`` strings, sorted.

    Counts come from every sixteenth string. They only decide how the windows are dealt out to
    tasks; the repeats found are the same for any answer.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            for block in blocks(batch.column(1), 1 << 21):
                least, first, _, owner = packs(block.cut(), length)
                place = names[owner + block.first].view(np.uint64) + first.astype(np.uint64)
                some, times = np.unique(least[mixed(least ^ mixed(place)) % np.uint64(_COUNTED) == 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64)), pa.array(times)], ["minimiser", "strings"])

    counts = (documents.select("document", "text").mapInArrow(count, "minimiser long, strings long")
              .groupBy("minimiser").agg(F.sum("strings").alias("strings")).where(f"strings > {crowd // _COUNTED}"))
    found = counts.orderBy(F.desc("strings"), "minimiser").limit(MOST_CROWDS).select("minimiser").toArrow()
    return np.sort(found["minimiser"].to_numpy().view(np.uint64))


def singled(packed: tuple, crowded: np.ndarray) -> tuple:
    """The super-k-mers with those of crowded minimisers cut into single windows, and which these are."""
    least, first, counts, owner = packed
    single = np.isin(least, crowded)
    pieces = np.where(single, counts, 1)
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return (np.repeat(least, pieces), np.repeat(first, pieces) + inner, np.repeat(np.where(single, 1, counts), pieces),
            np.repeat(owner, pieces), np.repeat(single, pieces))


class SingleWindows:
    """Finds equal neighbours among single windows that arrive sorted, holding one row at a time."""

    def __init__(self, length: int):
        self.length, self.kept, self.met = length, None, False

    def repeats(self, rows: pa.Table) -> pa.RecordBatch:
        """Ranges of the windows known by now to occur again; the last row waits for its successor."""
        if self.kept is not None:
            rows = pa.concat_tables([self.kept, rows])
        equal = pc.equal(rows["packed"][1:], rows["packed"][:-1]).to_numpy()
        again = np.concatenate(([self.met], equal)) | np.concatenate((equal, [False]))
        self.kept, self.met = rows[-1:], bool(again[-1])
        again[-1] = False
        return self._ranges(rows, again)

    def rest(self) -> pa.RecordBatch:
        return self._ranges(self.kept, np.array([self.met]))

    def _ranges(self, rows: pa.Table, again: np.ndarray) -> pa.RecordBatch:
        again = again & (rows["last"].to_numpy() == ALONE)
        document, first = (rows[c].to_numpy()[again] for c in ("document", "first"))
        return pa.RecordBatch.from_arrays([pa.array(document), pa.array(first), pa.array(first + self.length)], RANGE)


def repeated_windows(rows: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows (row, first, last + 1) that occur more than once among the packed strings."""
    row, first, to = [], [], []
    block = next(blocks(pa.array(rows, pa.binary()), 1 << 62)).cut()
    starts, owner = window_ends(block.words, length)
    hashes = span_hashes(block.word_hashes(), starts, starts + length)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again = np.zeros(len(starts), bool)
    data = block.data.tobytes()
    a, b = order[:-1][same], order[1:][same]
    left = zip(block.starts[starts[a]].tolist(), block.ends[starts[a] + length - 1].tolist())
    right = zip(block.starts[starts[b]].tolist(), block.ends[starts[b] + length - 1].tolist())
    equal = np.fromiter((data[i:j] == data[k:m] for (i, j), (k, m) in zip(left, right)), bool, len(a))
    again[a[equal]] = again[b[equal]] = True
    if not equal.all():  # windows that share a hash by chance: compare the whole group
        bad = np.isin(hashes, hashes[a[~equal]])
        held: dict[bytes, list[int]] = {}
        for w in np.flatnonzero(bad):
            held.setdefault(data[block.starts[starts[w]] : block.ends[starts[w] + length - 1]], []).append(w)
        again[bad] = False
        for group in held.values():
            again[group] = len(group) > 1
    edge = np.flatnonzero(again & np.concatenate(([True], ~again[:-1] | (owner[1:] != owner[:-1]))))
    stop = np.flatnonzero(again & np.concatenate((~again[1:] | (owner[1:] != owner[:-1]), [True]))) + 1
    base = block.words[owner[edge]]
    return owner[edge], starts[edge] - base, starts[stop - 1] + 1 - base


def repeated_passages(documents: DataFrame, length: int = 35, crowd: int = CROWD) -> DataFrame:
    """``document, first, last``: ranges of words covered by windows that start elsewhere too.

    ``documents(document, text)``; ``document`` is a long. Within a task equal packed strings
    shrink to one, which bounds what a passage shared by many documents sends to its bucket.
    Minimisers of more than about ``crowd`` strings have their windows dealt out singly.
    """

    pieces = common_pieces(documents)
    crowded = crowded_minimisers(documents, length, crowd)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3, write_dict_id=False, **_dictionary(pieces))
        for batch in batches:
            for block in blocks(batch.column(1), 1 << 21):
                least, first, counts, owner, single = singled(packs(block.cut(), length), crowded)
                line, begins, ends = _line(block)
                names = batch.column(0).to_numpy()[owner + block.first]
                inner = first - block.words[owner]
                held: dict[bytes, int] = {}
                spans = zip(begins[first].tolist(), ends[first + counts + length - 2].tolist())
                same = np.fromiter((held.setdefault(line[a:b], i) for i, (a, b) in enumerate(spans)), np.int64, len(first))
                several = np.bincount(same, minlength=len(first)) > 1
                known = several[same]  # repeated already; one copy of each still meets the other tasks'
                one = np.fromiter(held.values(), np.int64, len(held))
                lone = single[one]
                sent = [xxhash.xxh3_128_digest(s) if w else squeeze.compress(s) for s, w in zip(held, lone.tolist())]
                keys = least[one]
                keys[lone] = np.frombuffer(b"".join(s for s, w in zip(sent, lone.tolist()) if w), np.uint64)[::2]
                mark = np.where(lone, np.where(several[one], SEVERAL, ALONE), np.where(several[one], PLACES, ONE_PLACE))
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), pa.array(sent, pa.binary()),
                    pa.array(names[one]), pa.array(inner[one]), pa.array(mark)], PACK_NAMES)
                at = np.flatnonzero(known)
                if len(at):  # neighbours in one document become one range
                    new = np.append(True, (owner[at[1:]] != owner[at[:-1]]) | (inner[at[1:]] != inner[at[:-1]] + counts[at[:-1]]))
                    start, end = at[new], at[np.append(new[1:], True)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names[start] ^ inner[start]), pa.nulls(len(start), pa.binary()), pa.array(names[start]),
                        pa.array(inner[start]), pa.array(inner[end] + counts[end] + length - 1)], PACK_NAMES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(**_dictionary(pieces))
        waiting: list[pa.RecordBatch] = []

        def bucket(rows: pa.Table) -> pa.RecordBatch:
            packed = [expand.decompress(p) for p in rows["packed"].to_pylist()]
            names, first, several = (rows[c].to_numpy() for c in ("document", "first", "last"))
            row, a, b = repeated_windows(packed, length)
            alone = several[row] == ONE_PLACE
            row, a, b = row[alone], a[alone], b[alone]
            return pa.RecordBatch.from_arrays([pa.array(names[row]), pa.array(first[row] + a), pa.array(first[row] + b + length - 1)], RANGE)

        size, singles = 0, SingleWindows(length)
        for batch in batches:
            ready = batch.filter(batch.column("packed").is_null())
            yield ready.select(RANGE)
            batch = batch.filter(batch.column("packed").is_valid())
            lone = pc.less_equal(batch.column("last"), ALONE)
            windows = batch.filter(lone)
            if windows.num_rows:
                yield singles.repeats(pa.Table.from_batches([windows]))
            batch = batch.filter(pc.invert(lone))
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.nbytes
            if size > _REDUCE_BYTES:
                table = pa.Table.from_batches(waiting)
                keys = table["minimiser"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
                if whole:
                    yield bucket(table[:whole])
                waiting = table[whole:].combine_chunks().to_batches()
                size = sum(b.nbytes for b in waiting)
        if waiting:
            yield bucket(pa.Table.from_batches(waiting))
        if singles.kept is not None:
            yield singles.rest()

    packed = documents.select("document", "text").mapInArrow(pack, PACKED)
    return (packed.repartition("minimiser").sortWithinPartitions("minimiser", "packed")
            .mapInArrow(count, "document long, first long, last long"))


def _squeezed(texts: pa.Array) -> pa.Array:
    """Each text compressed, which halves what a join has to move; a null text is empty."""
    squeeze = zstandard.ZstdCompressor(level=3)
    return pa.array((squeeze.compress(t.as_py() or b"") for t in texts.cast(pa.large_binary())), pa.binary())


def _keep(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Number of words, number removed and the kept words of each compressed text."""
    total, removed, kept = [], [], []
    expand = zstandard.ZstdDecompressor()
    for text, cut in zip(texts, ranges):
        words = expand.decompress(text.as_py()).split()
        total.append(len(words))
        if cut.is_valid and len(cut):
            gone = np.zeros(len(words) + 1, np.int64)
            pairs = np.array(cut.values.flatten()).reshape(2, -1)
            np.add.at(gone, pairs[0], 1)
            np.subtract.at(gone, pairs[1], 1)
            stay = np.cumsum(gone[:-1]) == 0
            removed.append(len(words) - int(stay.sum()))
            words = [words[i] for i in np.flatnonzero(stay)]
        else:
            removed.append(0)
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame, length: int = 35, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``documents(doc_id, text)``.

    Each word covered by a window of ``length`` words that also starts elsewhere, in this or
    another row, is removed; windows are judged on the input. ``kept`` joins the other words
    by one blank. Null and empty texts have no words; rows that repeat entirely lose all
    windows alike.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    cuts = repeated_passages(keyed, length, crowd).groupBy("document").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))
    small = keyed.select("doc_id", "document", F.arrow_udf(_squeezed, "binary")("text").alias("text"))
    return (small.join(cuts, "document", "left")
            .select("doc_id", F.arrow_udf(_keep, "struct<n_words: long, n_removed: long, kept: string>")("text", "cuts").alias("k"))
            .select("doc_id", "k.*"))
