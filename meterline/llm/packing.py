"""Packs token streams into training sequences without changing their order.

Documents follow each other in table order inside every input partition. Sequences are cut
by dynamic programming over document ends, sentence ends and, inside very long sentences,
every 64th token: each cut costs the padding of the sequence it closes plus a penalty for
the text it truncates. The best previous cut is the minimum over a sliding window, kept in
a monotone queue, so the work is linear in the number of cuts.
"""

from __future__ import annotations

import os
import zlib
from array import array
from base64 import b64decode
from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEPARATOR = 1
SPECIAL = {"<|endoftext|>": 50256}
SENTENCE_PENALTY, SPLIT_PENALTY, SPLIT_EVERY = 4, 32, 64
CHUNK_TOKENS = 1 << 19

# How the byte-level BPE splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file on the machine that plans the job; tasks get it from there."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Encoder:
    """Byte-level BPE of whole texts; the string of a special token is that token."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pieces = {b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        coding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=pieces, special_tokens=SPECIAL)
        self._encode = partial(coding.encode, allowed_special=set(SPECIAL))
        self.sentence = np.zeros(coding.max_token_value + 1, bool)  # ids that may end a sentence
        self.sentence[[rank for piece, rank in pieces.items() if piece.rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n")]] = True
        self.sentence[SEPARATOR] = False

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        return array("I", self._encode(text)).tobytes()


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(ranks)


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indices into ``places`` that cut 0..places[-1] into sequences of ``length`` tokens at most
    at the least padding plus penalties. Neighbouring places lie ``length`` apart at most."""
    spots, costs = [0, *places.tolist()], [0, *penalties.tolist()]
    best, back = [0] * len(spots), [0] * len(spots)
    queue: deque[int] = deque([0])
    weigh = [0] * len(spots)
    for j in range(1, len(spots)):
        at = spots[j]
        while spots[queue[0]] < at - length:
            queue.popleft()
        i = queue[0]
        back[j] = i
        best[j] = weigh[i] + length - at + costs[j]
        weigh[j] = w = best[j] + at
        while queue and weigh[queue[-1]] >= w:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(spots) - 1
    while j:
        cuts.append(j - 1)
        j = back[j]
    return cuts[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end, and what each place costs."""
    price = np.full(len(ids) + 1, -1)
    inner = np.flatnonzero(sentence[ids]) + 1
    price[inner] = SENTENCE_PENALTY
    price[ends] = 0
    price[0] = 0
    known = np.flatnonzero(price >= 0)
    gaps = np.diff(np.append(known, len(ids)))
    wide = np.flatnonzero(gaps > SPLIT_EVERY)
    for a, gap in zip(known[wide], gaps[wide]):
        price[a + SPLIT_EVERY : a + gap : SPLIT_EVERY] = SPLIT_PENALTY
    places = np.flatnonzero(price[1:] >= 0) + 1
    return places, price[places]


def pack(documents: DataFrame, ranks: bytes, length: int = 2048, with_ids: bool = True) -> DataFrame:
    """Cut ``documents(doc_id, text)`` into pieces that fill sequences of ``length`` tokens.

    Returns per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, unless
    ``with_ids`` is off, the ``ids``.
    Each document is its token ids and a closing separator; a null or empty text is the
    separator alone. Every id lies in exactly one piece. No rows are moved between
    partitions: each partition closes one sequence short at its end. A repeated row is
    packed again. ``ranks`` is the content of a byte-level BPE rank file.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        sentence = encoder.sentence
        number = (TaskContext.get().partitionId() << 36) if TaskContext.get() else 0
        names: list = []  # documents with tokens in hand
        sizes, taken, held = [], [], []  # all their tokens, those already packed, those in hand
        waiting = 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal number, names, sizes, taken, held, waiting
            ids = np.frombuffer(b"".join(held), "<u4")
            counts = np.array([len(h) // 4 for h in held], np.int64)
            ends = np.cumsum(counts)
            places, prices = cut_places(ids, ends, sentence)
            cuts = places[best_cuts(places, prices, length)]
            done = cuts if last else cuts[:-1]
            upto = int(done[-1]) if len(done) else 0
            edges = np.unique(np.concatenate(([0], ends[ends < upto], done)))
            a, b = edges[:-1], edges[1:]
            owner = np.searchsorted(ends, a, "right")
            sequence = np.searchsorted(done, a, "right")
            begun = np.concatenate(([0], done))[sequence]
            raw = memoryview(ids).cast("B")
            start = np.array(taken, np.int64)[owner] + a - (ends - counts)[owner]
            columns = {
                "doc_id": pa.array([names[i] for i in owner], kind), "start": pa.array(start), "length": pa.array(b - a),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * i : 4 * j]) for i, j in zip(a.tolist(), b.tolist())], pa.int64()),
                "doc_tokens": pa.array(np.array(sizes, np.int64)[owner]), "sequence_id": pa.array(sequence + number),
                "offset": pa.array(a - begun)}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(a, upto).astype(np.int32)), pa.array(ids[:upto].view(np.int32)))
            out = pa.RecordBatch.from_pydict(columns)
            number += len(done)
            k = int(np.searchsorted(ends, upto, "right"))
            if k < len(held):
                used = upto - int(ends[k] - counts[k])
                taken[k] += used
                held[k] = held[k][4 * used :]
            names, sizes, taken, held = names[k:], sizes[k:], taken[k:], held[k:]
            waiting = len(ids) - upto
            return out

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for name, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + SEPARATOR.to_bytes(4, "little")
                names.append(name.as_py())
                sizes.append(len(ids) // 4)
                taken.append(0)
                held.append(ids)
                waiting += len(ids) // 4
                if waiting > CHUNK_TOKENS:
                    yield emit(False)
        if held:
            yield emit(True)

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, "
             "sequence_id long, offset long" + ", ids array<int>" * with_ids)
