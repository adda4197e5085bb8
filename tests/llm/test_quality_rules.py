"""Quality rules against plain counts, and thresholds that follow their group."""

import random
import re

import pytest
from pyspark.sql import functions as F

from meterline.llm import quality_rules

SCHEMA = "doc_id long, lang string, source string, text string, size int, level int, limits string, words int"


def plain(text):
    """The documented counts, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts: plain and symbol-laden ones in two sources, repetitions, odd blanks, null and empty."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé日", k=rng.randint(1, 8)))
    plain_text = lambda n: " ".join(word() for _ in range(n))
    rows = [("en", "books", plain_text(rng.randint(20, 60))) for _ in range(150)]
    rows += [("en", "code", re.sub(" ", " # ", plain_text(rng.randint(20, 60)))) for _ in range(150)]
    rows += [("en", "books", re.sub(" ", " # ", plain_text(40))), ("en", "rare", plain_text(30)), (None, None, plain_text(30))]
    part = plain_text(7)
    rows += [("en", "books", f"{part}\n{word()} {part}\n{part}\n\n \n \n{part} x\n{part}"), ("en", "books", "ha " * 300),
             ("en", "books", None), ("en", "books", ""), ("de", "books", "\x0b\x0c\r\n\t 𝒳\x85y z "), ("en", "books", plain_text(30_000))]
    rows += rows[-4:-2]
    return spark.createDataFrame([(i, *r, 1, 2, "x", 3) for i, r in enumerate(rows)], SCHEMA).repartition(4).cache()


def test_counts(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.where("length(text) < 100000 or text is null").collect()}
    found = quality_rules.judge(documents).collect()
    assert len(found) == documents.count()
    for r in found:
        if r["doc_id"] in texts:
            assert tuple(r[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain(texts[r["doc_id"]])
            assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert r["kept"] == (not r["base_failed"] and not r["failed"])


def test_thresholds_follow_the_source(documents):
    found = {r["doc_id"]: r for r in quality_rules.judge(documents).collect()}
    assert all(found[i]["kept"] for i in range(300))  # symbols are usual in the second source
    assert "symbols" in found[300]["failed"]  # and not in the first
    assert found[301]["kept"] and found[302]["kept"]


def test_sketches_merge(documents):
    counts = quality_rules.text_counts(documents).cache()
    halves = quality_rules.sketches(counts.where("doc_id % 2 = 0")).unionByName(quality_rules.sketches(counts.where("doc_id % 2 = 1")))
    merged = halves.groupBy("lang", "source", "rule", "bucket").agg(F.sum("documents").alias("documents"))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(merged) == rows(quality_rules.sketches(counts))
    assert rows(quality_rules.thresholds(merged)) == rows(quality_rules.thresholds(quality_rules.sketches(counts)))
    exact = counts.where("source = 'code'").selectExpr("percentile(n_symbols / n_words, 0.75) q").first()["q"]
    high = quality_rules.thresholds(merged).where("source = 'code'").first()["limits"]["symbols"]["high"]
    assert high == pytest.approx(exact + 3 * 0.02, rel=0.05)


def test_filter_keeps_columns(documents):
    kept = quality_rules.keep_good(documents)
    good = {r["doc_id"] for r in quality_rules.judge(documents).where("kept").collect()}
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == good
    assert quality_rules.keep_good(documents.limit(0)).count() == 0
