"""The Merkle manifest against a plain recursive tree."""

import hashlib
import random
from collections import Counter

import pytest

from meterline.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, theirs int, place long, tree string, row int"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fan):
    """Root and, for each leaf, the siblings' hashes of every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fan] for i in range(0, len(nodes), fan)]
        for k, i in enumerate(at):
            run = runs[i // fan]
            paths[k] += run[:i % fan] + run[i % fan + 1:]
            at[k] = i // fan
        nodes = [H(*run) for run in runs]
    return nodes[0], paths


def expected(rows, fan):
    rows = sorted(rows, key=lambda r: ((r[2] or "").encode(), r[2] is not None, r[0] is not None, r[0] or 0, leaf(r[0], r[3], r[2], r[4], r[1])))
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    per = {v: [r for r in rows if r[2] == v] for v in langs}
    built = {v: tree([leaf(r[0], r[3], r[2], r[4], r[1]) for r in per[v]], fan) for v in langs}
    root, above = tree([built[v][0] for v in langs], fan)
    return Counter((r[0], leaf(r[0], r[3], r[2], r[4], r[1]), built[v][0], root, H(*built[v][1][i], *above[k]),
                    leaf(r[0], r[3], r[2], r[5], r[1]) == leaf(r[0], r[3], r[2], r[4], r[1]))
                   for k, v in enumerate(langs) for i, r in enumerate(per[v]))


@pytest.fixture(scope="module")
def rows():
    """Invented rows: languages of 1 to 700 documents, nulls, empty texts, repeated rows and ids."""
    rng = random.Random(3)
    out = [(i, f"text {i} é" * rng.randint(0, 3), lang, rng.choice(["a", None, ""]), n := rng.randint(0, 9), n + (i % 7 == 0))
           for lang, size in (("en", 700), ("de", 257), ("fr", 3), ("", 2), ("日本", 1), (None, 5)) for i in range(size)]
    out += [out[5]] * 3 + [(None, None, "en", None, None, None), (5, "other", "en", "a", 1, 1), (8, "x" * 200_000, "fr", "a", 1, 1)]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("fan", [2, 3, 20])
def test_proofs_match_a_plain_tree(spark, rows, fan):
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(5)
    found = manifest.audit(docs, {"n_chars": "theirs"}, fan)
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found.collect()) == expected(rows, fan)


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, 2, 1, "x", 2)], SCHEMA)
    one = manifest.build_manifest(docs).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["reported_leaf"] and one["proof"] == []
    assert not manifest.audit(docs, {"n_chars": "theirs"}).first()["verified"]
    assert manifest.build_manifest(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        manifest.build_manifest(docs, fan=1)
