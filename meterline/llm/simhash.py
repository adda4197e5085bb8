"""SimHash near-duplicates through an inverted index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most ``d`` of their
eight bytes, so at least ``8 - d`` bytes match in value and position. The index lists each
distinct fingerprint under every set of byte positions of a family that any such match must
contain; inside a posting the matching bytes of a pair are counted, pairs below the
guaranteed minimum are passed over, and the bit distance verifies the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import fresh_dir
from meterline.llm.components import connected_components
from meterline.llm.exact_dedup import located

BYTES = 8
POSTING_ROWS = 50_000
_SHINGLES_AT_ONCE = 1 << 16

# For each byte value its eight bits, one in each byte of a 64-bit number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A fingerprint per run of ``counts`` hashes: the bits set in more than half of them."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    pieces = (counts[full] + 254) // 255  # byte-wide counters hold 255 hashes
    first = np.cumsum(pieces) - pieces
    inner = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(counts[full]) - counts[full], pieces) + 255 * inner
    bits = np.empty((len(full), 64), bool)
    for k, column in enumerate(hashes.view(np.uint8).reshape(-1, BYTES).T):
        sums = np.add.reduceat(_SPREAD[column], starts).view(np.uint8).reshape(-1, 8)
        bits[:, 8 * k : 8 * k + 8] = 2 * np.add.reduceat(sums, first, axis=0, dtype=np.int64) > counts[full, None]
    out[full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of each whole text in lower case (A-Z only).

    A feature is the XXH64 (seed 42) of ``shingle`` consecutive words joined by blanks; a
    shorter text has one feature. A text without words, or a null one, has fingerprint 0.
    """

    def measure(texts: pa.Array) -> pa.Array:
        done, hashes, counts = [], [], []

        def flush() -> None:
            done.append(majority(np.array(hashes, np.uint64), np.array(counts, np.int64)))
            hashes.clear()
            counts.clear()

        for text in texts.cast(pa.large_binary()):
            words = (text.as_py() or b"").lower().split()
            if len(words) > shingle:
                line = b" ".join(words)
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                ends = np.cumsum(lengths + 1) - 1
                starts = (ends - lengths)[: len(words) - shingle + 1].tolist()
                parts = [line[a:b] for a, b in zip(starts, ends[shingle - 1 :].tolist())]
            else:
                parts = [b" ".join(words)] if words else []
            hashes.extend(map(xxhash.xxh64_intdigest, parts, repeat(42)))
            counts.append(len(parts))
            if len(hashes) > _SHINGLES_AT_ONCE:
                flush()
        flush()
        return pa.array(np.concatenate(done).view(np.int64))

    return F.arrow_udf(measure, "long")(text)


def covering_family(matching: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``matching`` of the eight contain one of them."""
    wanted = set(combinations(range(BYTES), matching))
    family = []
    while wanted:
        best = max(combinations(range(BYTES), size), key=lambda s: sum(set(s) <= set(w) for w in wanted))
        family.append(best)
        wanted = {w for w in wanted if not set(best) <= set(w)}
    return family


def _near(one: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Count filter, then bit distance."""
    differing = one ^ others
    matching = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
    found = matching >= BYTES - distance
    found[found] = np.bitwise_count(differing[found]) <= distance
    return found


def posting_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of each posting; ``keys`` is sorted.

    Small postings compare every pair. In larger ones each fingerprint reached is compared
    with those not reached yet, which leaves one link for each and spares a dense group most
    comparisons; everything that pairwise comparison would connect stays connected.
    """
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    left, right = [], []
    small = np.repeat(sizes, sizes) <= 16
    for step in range(1, 16):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(same):
            break
        near = _near(prints[same], prints[same + step], distance)
        left.append(prints[same][near])
        right.append(prints[same + step][near])
    for start, size in zip(first[sizes > 16], sizes[sizes > 16]):
        rest = prints[start : start + size]
        reached: list = []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
                continue
            one = reached.pop()
            near = _near(one, rest, distance)
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.extend(found)
                rest = rest[~near]
    nothing = np.zeros(0, np.uint64)
    return np.concatenate([nothing, *left]), np.concatenate([nothing, *right])


def near_links(prints: DataFrame, distance: int = 3, key_bytes: int = 4, posting_rows: int = POSTING_ROWS) -> DataFrame:
    """Links ``a, b`` between the distinct longs of ``prints(fingerprint)``, enough to connect
    every pair that differs in ``distance`` bits or fewer.

    A posting with more than ``posting_rows`` fingerprints is cut into blocks, and each pair of
    blocks is compared apart from the others, so a task's share stays bounded.
    """
    family = covering_family(BYTES - distance, min(key_bytes, BYTES - distance))
    masks = [np.int64(np.uint64(sum(0xFF << 8 * p for p in chosen))).item() if 7 not in chosen
             else sum(0xFF << 8 * p for p in chosen) - (1 << 64) for chosen in family]
    postings = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for k, m in enumerate(masks)])).alias("p")).select("fingerprint", "p.*")
    crowded = (postings.groupBy("positions", "bytes").count().where(F.col("count") > posting_rows)
               .select("positions", "bytes", F.ceil(F.col("count") / posting_rows).alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    rows = (postings.join(crowded, ["positions", "bytes"], "left")
            .withColumn("pair", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)))
            .select(F.xxhash64("positions", "bytes", "pair").alias("posting"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints_ = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints_ = np.concatenate((prints_, batch.column(1).to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last posting may go on
            yield made(*posting_links(keys[:whole], prints_[:whole], distance))
            keys, prints_ = keys[whole:], prints_[whole:]
        if len(keys):
            yield made(*posting_links(keys, prints_, distance))

    def made(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    # Postings that share a hash are compared together; the distance check keeps links right.
    return (rows.repartition("posting").sortWithinPartitions("posting")
            .mapInArrow(compare, "a long, b long").distinct())


def _named_groups(marked: DataFrame, distance: int) -> DataFrame:
    """For each fingerprint of ``marked(doc_id, fingerprint)`` its component: ``own, component, component_id``."""
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(near_links(prints.select("fingerprint"), distance))
    groups = (prints.join(found, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return groups.join(names, "component").select(F.col("fingerprint").alias("own"), "component", "component_id")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents(doc_id, text)``.

    Texts are linked when their fingerprints differ in ``distance`` bits or fewer; a component
    holds all rows reachable over links and is named by its smallest doc_id. Copies share a
    fingerprint and are compared once. Empty and null texts have fingerprint 0 and link like
    any other. Rows without doc_id take part but never name a component, unless it has no other.
    """
    marked = documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    return (marked.join(_named_groups(marked, distance), F.col("fingerprint") == F.col("own"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each component, with all its columns: the smallest doc_id, then the first place."""
    rows, at = located(documents, fresh_dir(documents.sparkSession, "near-dedup"))
    marked = rows.select(F.col(at).alias("_at"), "doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    stay = (marked.join(_named_groups(marked, distance), F.col("fingerprint") == F.col("own")).groupBy("component")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_at"))["_at"].alias("_at")))
    return rows.join(stay.select(F.col("_at").alias(at)), at, "left_semi").drop(at)
