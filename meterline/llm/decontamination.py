"""Benchmark decontamination that sees through changed numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders, other words
into lower case. Windows of template words of benchmark items are joined with those of
documents by hash. Matches that lie in the item's order, give or take a few words put in or left
out, belong together; they count where the placeholders' values correspond consistently: one value
of the item always stands for one value of the document. Names show by their capitals only,
so each text is read a second time with names as ordinary words, which finds copies in any case.
An item too short for a window, or made mostly of values, is looked for as a whole, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.textblocks import SPACE, Block, blocks, mixed, span_hashes, window_ends, _BYTE

FILTER_BITS = 1 << 22
SLACK = 3  # words by which two neighbouring passages of an item may move apart or together
WHOLE = 2  # the reading of texts that are one window, after the two of templates

# Everything but letters, digits and characters beyond ASCII separates template words.
SEPARATOR = np.ones(256, bool)
SEPARATOR[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STOP = np.zeros(256, bool)
_STOP[[*b".!?:\n"]] = True
_MARK = np.zeros(256, bool)  # between the digits of one number
_MARK[[*b".,'"]] = True
NUMBER, NAME, UNIT = (mixed(np.array([k], np.uint64))[0] for k in (1, 2, 3))

# Units of measure and money that a rewritten question may exchange.
UNITS = (
    "cm", "dollars", "euros", "feet", "g", "grams", "h", "hours", "inches", "kg", "kilograms", "kilometers", "km",
    "liters", "m", "meters", "miles", "min", "minutes", "ml", "mm", "pounds", "seconds", "usd",
)



def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    return next(blocks(pa.array([" ".join(words)]))).cut(SEPARATOR).word_hashes()


_UNIT_HASHES = _word_hashes(UNITS)


def templates(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Template words of the block and, for placeholders, a hash of the value (else 0).

    A number with its decimal and thousands marks is one placeholder, and so is a name of several
    words. Also returned: each document's first template word, and the word each of them begins at.
    The first reading has placeholders for names, the second takes them as words.
    """
    block.cut(SEPARATOR)
    words = span_hashes(_BYTE[_LOWER[block.data]], block.starts, block.ends)
    first = block.data[block.starts]
    digits = np.concatenate(([0], np.cumsum((block.data >= 48) & (block.data <= 57))))
    number = digits[block.ends] - digits[block.starts] == block.ends - block.starts
    stops = np.concatenate(([0], np.cumsum(_STOP[block.data])))
    after = np.ones(len(words), bool)  # begins a sentence, where capitals tell nothing
    after[1:] = stops[block.starts[1:]] > stops[block.ends[:-1]]
    after[block.words[:-1][np.diff(block.words) > 0]] = True
    capitals = np.concatenate(([0], np.cumsum((block.data >= 65) & (block.data <= 90))))
    name = (first >= 65) & (first <= 90) & ~after & (capitals[block.ends] - capitals[block.starts] == 1)
    unit = np.isin(words, _UNIT_HASHES) & np.concatenate(([False], number[:-1])) if len(words) else number
    gap = block.starts[1:] - block.ends[:-1]
    marked = (gap == 1) & _MARK[block.data[block.ends[:-1]]] if len(words) else gap > 0
    solid = np.concatenate(([0], np.cumsum(~SPACE[block.data])))
    blank = solid[block.starts[1:]] == solid[block.ends[:-1]]
    for names in (name, np.zeros(len(words), bool)):
        kinds = np.where(number, NUMBER, np.where(unit, UNIT, np.where(names, NAME, words)))
        goes_on = np.zeros(len(words), bool)
        goes_on[1:] = (number[1:] & number[:-1] & marked) | (names[1:] & names[:-1] & blank)
        goes_on[block.words[:-1][np.diff(block.words) > 0]] = False
        first = np.flatnonzero(~goes_on)
        values = span_hashes(words, first, np.append(first[1:], len(words))) if len(first) else words
        yield (kinds[first], np.where((number | unit | names)[first], values | np.uint64(1), np.uint64(0)),
               np.searchsorted(first, block.words), first)


def _among(windows: np.ndarray, only: np.ndarray) -> np.ndarray:
    """Whether each window's bit is set."""
    bit = windows % np.uint64(FILTER_BITS)
    return (only[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _windows(texts: DataFrame, key: str, length: int, only: np.ndarray | None = None, sizes: tuple[int, ...] = ()) -> DataFrame:
    """Template windows ``key, reading, window, place, word, slots`` (and ``windows``, the reading's number of them).

    ``place`` counts template words, ``word`` the text's own.

    Windows with more placeholders than words say nothing and are passed over. A text left without
    any in the reading with names as words is one window of plain words. ``only`` is a bit set of
    window hashes worth returning; with it, windows of plain words have the given ``sizes`` instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):

                def found(reading, owner, windows, place, word, total, slots) -> pa.RecordBatch:
                    ends = np.arange(len(owner) + 1, dtype=np.int32) * slots.shape[1]
                    return pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(owner + block.first)), pa.array(np.full(len(owner), reading, np.int32)),
                        pa.array(windows.view(np.int64)), pa.array(place), pa.array(word), pa.array(total),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(slots.ravel()))],
                        [key, "reading", "window", "place", "word", "windows", "slots"])

                for reading, (kinds, values, bounds, word) in enumerate(templates(block)):
                    starts, owner = window_ends(bounds, length)
                    held = np.concatenate(([0], np.cumsum(values > 0)))
                    plain = 2 * (held[starts + length] - held[starts]) <= length if len(starts) else np.zeros(0, bool)
                    starts, owner = starts[plain], owner[plain]
                    total = np.bincount(owner, minlength=len(block))
                    if not len(starts):
                        continue
                    windows = span_hashes(kinds, starts, starts + length) + np.uint64(reading)
                    if only is not None:
                        near = _among(windows, only)
                        starts, owner, windows = starts[near], owner[near], windows[near]
                    slots = values[starts[:, None] + np.arange(length)].astype(np.int64, copy=False)
                    yield found(reading, owner, windows, starts - bounds[owner], word[starts] - block.words[owner], total[owner], slots)
                # ``total`` is that of the reading with names as words.
                words = block.word_hashes(_LOWER[block.data])
                counts = np.diff(block.words)
                for size in sizes if only is not None else np.unique(counts[(total == 0) & (counts > 0)]).tolist():
                    starts, owner = window_ends(block.words, size)
                    if only is None:
                        alone = (total[owner] == 0) & (counts[owner] == size)
                        starts, owner = starts[alone], owner[alone]
                    if not len(starts):
                        continue
                    windows = span_hashes(words, starts, starts + size) + np.uint64(WHOLE)
                    if only is not None:
                        near = _among(windows, only)
                        starts, owner, windows = starts[near], owner[near], windows[near]
                    inner = starts - block.words[owner]
                    yield found(WHOLE, owner, windows, inner, inner + 0, np.ones(len(owner), np.int64), np.zeros((len(owner), size), np.int64))

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(run, f"{key} {kind}, reading int, window long, place long, word long, windows long, slots array<long>")


def _bit_set(windows: DataFrame) -> np.ndarray:
    """The windows' hashes as a bit set of fixed size (half a megabyte), however many there are."""
    bit = F.pmod("window", F.lit(FILTER_BITS))
    words = windows.groupBy(F.floor(bit / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(window, 64) as int))")).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words:
        out[row["word"]] = row["bits"]
    return out.view(np.uint64)


def leaked_items(documents: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5) -> DataFrame:
    """Benchmark items that stand in documents, reworded values included.

    ``documents(doc_id, text)`` against ``benchmark(item_id, text)``; returns ``doc_id, text_key,
    item_id, place, found``: the item begins at word ``place`` of the document (counted from the
    item's first word, which may lie before the passage) and ``found`` of its words stand in matching
    windows. More than ``share`` of them must, in order and with consistent slots, in one reading. Words
    put in or left out move what follows by ``SLACK`` words at most. Items without a usable window must
    stand there word for word, in any case. Null and empty texts match nothing. ``text_key`` tells rows
    with one doc_id apart; a row that repeats entirely is reported once.
    """
    items = _windows(benchmark, "item_id", window).checkpoint()
    keyed = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("document"), "text")
    sizes = tuple(r[0] for r in items.where(F.col("reading") == WHOLE).select(F.size("slots")).distinct().collect())
    here = _windows(keyed, "document", window, _bit_set(items), sizes).drop("windows", "reading")
    words = F.sequence("item_place", F.col("item_place") + F.size("item_slots") - 1)
    there = items.select("window", "reading", "item_id", F.col("place").alias("item_place"),
                         F.col("word").alias("item_word"), F.col("slots").alias("item_slots")).withColumn("words", words)
    together = lambda column: F.array_distinct(F.flatten(F.collect_set(column)))
    usable = there.groupBy("item_id", "reading").agg(F.size(together("words")).alias("usable"))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    matched = (here.join(there, "window").groupBy("document", "item_id", "reading", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.min_by(F.struct("item_place", (F.col("word") - F.col("item_word")).alias("place")), "item_place").alias("first"),
                    together("words").alias("words"), together(pairs).alias("pairs")))
    # Passages whose shifts differ little are one copy of the item.
    ordered = Window.partitionBy("document", "item_id", "reading").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(ordered) > SLACK, F.lit(True)).cast("int")
    chained = matched.withColumn("apart", apart).withColumn("copy", F.sum("apart").over(ordered))
    consistent = lambda pairs: F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item_slots"])))
    single = F.when(consistent(F.col("pairs")), F.struct(F.size("words").alias("words"), F.col("first.place").alias("place")))
    copies = chained.groupBy("document", "item_id", "reading", "copy").agg(
        F.min("first")["place"].alias("place"), F.size(together("words")).alias("words"), together("pairs").alias("pairs"),
        F.max(single).alias("single"))
    whole = consistent(F.col("pairs"))
    found = copies.select("document", "item_id", "reading", F.when(whole, F.col("place")).otherwise(F.col("single.place")).alias("place"),
                          F.when(whole, F.col("words")).otherwise(F.col("single.words")).alias("words"))
    share_found = F.col("words") / F.col("usable")
    return (found.join(usable, ["item_id", "reading"]).where(share_found > share)
            .groupBy("document", "item_id", "place").agg(F.max(share_found).alias("found"))
            .select("document.*", "item_id", "place", "found"))


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = leaked_items(documents, benchmark, window, share).select(
        F.col("doc_id").alias("_leaked"), F.col("text_key").alias("_leaked_text")).distinct()
    return documents.join(leaks, documents["doc_id"].eqNullSafe(leaks["_leaked"])
                          & (F.xxhash64(documents["text"]) == leaks["_leaked_text"]), "left_anti")
