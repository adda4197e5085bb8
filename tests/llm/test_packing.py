import os
import random
import zlib

import numpy as np
import pytest

from meterline.llm import packing

# Invented texts with white space, scripts and marks that tokenizers treat specially.
ODD_TEXTS = ["", " ", "  two  blanks ", "a\n b\n\n  c\t d", "It's we'll 12 345th", "  x  y  ", "été  là\r\n où", "日本語 テキスト 𝄞",
             "x" * 3000, "<|endoftext|> end", "a <|endoftext|>\n<|endoftext|><|endoftext", "end. Next! \n \n z", "\x1c \x1d a"]


@pytest.fixture(scope="module")
def encoder():
    return packing.Encoder(packing.read_ranks())


def test_ids_equal_the_whole_text_tokenizer(encoder):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice("ab é.\n\t '1  日!") for _ in range(60)) for _ in range(3000)]
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in map(encoder.encode, texts)] == expected


def test_cuts_cost_the_least():
    rng = np.random.default_rng(3)
    for _ in range(50):
        places = np.cumsum(rng.integers(1, 9, 12))
        prices = rng.integers(0, 6, 12)
        cost = {0: 0}
        for at, price in zip(places.tolist(), prices.tolist()):
            cost[at] = min(cost[b] + 10 - (at - b) + price for b in cost if at - b <= 10)
        cuts = places[packing.best_cuts(places, prices, 10)].tolist()
        price = dict(zip(places.tolist(), prices.tolist()))
        assert sum(10 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts)) == cost[int(places[-1])]


def test_pieces_restore_every_document(spark, encoder):
    rng = random.Random(1)
    texts = [None, *ODD_TEXTS, *(" ".join(rng.choices(["alpha", "beta.", "gamma"], k=rng.randint(0, 900))) for _ in range(60))]
    rows = [(i if i else None, t, 0) for i, t in enumerate(texts)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(2),
                         packing.read_ranks(), 256).collect()
    for doc_id, text, _ in rows:
        own = sorted((r for r in found if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = encoder.encode(text or "") + (1).to_bytes(4, "little")
        assert b"".join(np.array(r["ids"], "<u4").tobytes() for r in own) == ids
        assert all(r["ids_crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * (r["start"] + r["length"])]) for r in own)
        assert {r["doc_tokens"] for r in own} == {len(ids) // 4}
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), packing.read_ranks()).count() == 0
