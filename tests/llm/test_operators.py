"""Corpus operators against plain rules on small tables built here, odd rows included."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.llm import class_lm, decontamination, exact_dedup, language, licenses, quality, sharding, simhash, substring_dedup

SCHEMA = "doc_id long, text string, digest string, count int, row int"  # the last three clash with names used inside


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, near copies, shared passages, empty and null ones."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=45))
    some = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(60)]
    some += [some[3]] * 40 + [some[4].replace(" ", "\n\t ", 3)] * 3
    some += [f"{a} {passage} {b}" for a, b in zip(some[:20], some[20:40])]
    some += [some[5] + f" x{i}" for i in range(30)]
    return [None, "", " \n", "Über Ärger 日本", *some, "ha " * 300, *(" ".join(rng.choices(words, k=3000)) for _ in range(2))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i if i != 7 else None, t, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[9:11], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(documents, nothing):
    rows = documents.collect()
    squeezed = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(squeezed(r["text"]), []).append(r)
    best = {k: min(v, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"])) for k, v in groups.items()}
    expected = Counter((r["doc_id"], best[squeezed(r["text"])]["doc_id"], len(groups[squeezed(r["text"])]),
                        hashlib.sha256(squeezed(r["text"]).encode()).hexdigest()) for r in rows)
    found = exact_dedup.exact_duplicates(documents).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["digest"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    kept = exact_dedup.exact_dedup(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.exact_dedup(nothing).count() == 0


def test_texts_with_one_digest_are_told_apart(documents):
    weak = exact_dedup.exact_duplicates(documents, lambda text: F.substring(F.sha2(text, 256), 1, 1))
    true = exact_dedup.exact_duplicates(documents)
    pick = lambda df: Counter(map(tuple, df.select("doc_id", "keep_id", "group_size", "kept").collect()))
    assert pick(weak) == pick(true)


def test_shards(documents, nothing):
    rows = sharding.shard_documents(documents, 16, slices=4).collect()
    assert len(rows) == documents.count()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    assert sharding.shard_documents(nothing).count() == 0


def test_a_changed_weight_moves_rows_only_at_its_level(spark):
    shard = lambda k, w=1.0: sharding.Node(f"s{k}", shard=k, own=w)
    before = sharding.Node("", (sharding.Node("a", (shard(0), shard(1, 3.0))), sharding.Node("b", (shard(2), shard(3)))))
    after = sharding.Node("", (sharding.Node("a", (shard(0, 3.0), shard(1))), before.children[1]))
    rows = spark.range(20_000).select(sharding.place(F.col("id"), before).alias("x"), sharding.place(F.col("id"), after).alias("y"))
    moves = {(r["x"], r["y"]): r["count"] for r in rows.groupBy("x", "y").count().collect()}
    assert set(moves) == {(0, 0), (1, 1), (1, 0), (2, 2), (3, 3)}
    assert abs(sum(n for (x, _), n in moves.items() if x == 1) / 20_000 - 0.5) < 0.02


def test_repeated_passages_are_removed(documents, nothing):
    rows = documents.collect()
    split = [(r, (r["text"] or "").split()) for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    expected = Counter()
    for r, w in split:
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        expected[r["doc_id"], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    for crowd in (substring_dedup.CROWD, 0):  # at 0 many windows travel singly
        found = substring_dedup.remove_repeats(documents, crowd=crowd)
        assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in found.collect()) == expected
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_a_line_in_every_text_crowds_no_task(spark):
    rng = random.Random(5)
    line = " ".join(f"common{i}" for i in range(30))
    some = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    texts = spark.createDataFrame([(i, f"{some()} {line} {some()}") for i in range(3000)], "document long, text string").repartition(8)
    crowded = substring_dedup.crowded_minimisers(texts, 35, crowd=500)
    assert 0 < len(crowded) <= 27
    block = next(substring_dedup.blocks(pa.array([r["text"] for r in texts.collect()]), 1 << 30)).cut()
    packed = substring_dedup.packs(block, 35)
    least, _, counts, _, single = substring_dedup.singled(packed, crowded)
    assert counts.sum() == packed[2].sum() and (counts[single] == 1).all()
    assert np.unique(packed[0], return_counts=True)[1].max() > 1000 > np.unique(least[~single], return_counts=True)[1].max()
    assert substring_dedup.repeated_passages(texts, 35, crowd=500).count() == 0
    assert len(substring_dedup.crowded_minimisers(texts, 35)) == 0


def test_only_texts_with_repeated_digests_move(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("digest"))
    found = {r["digest"] for r in exact_dedup._probably_met(rows, rows.where("digest < '2'")).collect()}
    wanted = {str(i) for i in range(20_000) if str(i) < "2"}
    assert wanted <= found and len(found) < len(wanted) + 50


def test_windows_that_share_a_hash_are_compared(monkeypatch):
    rows = [b"a b c d", b"b c d e", b"x y z"]
    real = substring_dedup.span_hashes
    monkeypatch.setattr(substring_dedup, "span_hashes", lambda v, s, e: real(v, s, e) * np.uint64(0))
    row, first, last = substring_dedup.repeated_windows(rows, 3)
    assert list(zip(row, first, last)) == [(0, 1, 2), (1, 0, 1)]


def test_simhash_components(documents, nothing):
    import xxhash

    prints = {}
    for r in documents.collect():
        words = (r["text"] or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints[r["doc_id"], r["text"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids, values = [k[0] for k in prints], list(prints.values())
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    expected = {(d, f"{v:016x}", min(x for x, h in zip(ids, group) if h == g and x is not None))
                for d, v, g in zip(ids, values, group)}
    found = simhash.near_duplicates(documents).collect()
    assert {tuple(r) for r in found} == expected and len(found) == documents.count()
    assert simhash.drop_near_duplicates(documents).count() == len(set(group))
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("most", [5, 50_000])
def test_near_links_connect_every_near_pair(spark, most):
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 20, 2)).astype(np.uint64)
    prints = np.unique(centre[:, None] ^ flips[:, :, 0] ^ flips[:, :, 1]).view(np.int64)
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    links = {(r["a"], r["b"]) for r in simhash.near_links(frame, 3, posting_rows=most).collect()}
    group = {int(p): int(p) for p in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
        group[top(a)] = top(b)
    for i, a in enumerate(prints.tolist()):
        for b in prints[:i].tolist():
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                assert top(a) == top(b)


def test_language_model_on_unseen_texts(spark, data_dir, nothing):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit_language_model(rows.where("doc_id % 3 <> 0"), sample=300)
    found = rows.where("doc_id % 3 = 0").select("lang", language.identify(F.col("text"), model).alias("p"))
    assert found.where("lang = p.lang").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 3",)], "text string")
    assert {r[0]["lang"] for r in odd.select(language.identify(F.col("text"), model)).collect()} == {"und"}
    empty = language.fit_language_model(nothing.withColumn("lang", F.lit("en")))
    assert empty.languages == ()


def test_quality_on_unseen_texts(spark, data_dir):
    rows = (spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
            .select("doc_id", "quality", quality.text_statistics(F.col("text")).alias("statistics")))
    forest = quality.fit_quality(rows.where("doc_id % 3 <> 0"))
    found = rows.where("doc_id % 3 = 0").select("quality", quality.quality_score(F.col("statistics"), forest).alias("score")).toPandas()
    good, bad = (found.score[found.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    blank = quality.fit_quality(rows.limit(0))
    assert 0 <= rows.select(quality.quality_score(F.col("statistics"), blank)).first()[0] <= 1


def test_licenses(spark, nothing):
    # Invented notices in odd spellings.
    rows = [(1, "Released UNDER the MIT-License; under the mit license!"), (2, None), (3, ""), (4, "mit der Apache License,\nVersion 2.0"),
            (5, "CC BY-NC 4.0 and the GNU General Public License, version 3"), (6, "éunder the mit license"), (7, "Permission is hereby granted")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    pick = lambda d: tuple(found[d][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels"))
    assert pick(1) == (9, 2, 1, 5, "mit", "mit")
    assert pick(2) == pick(3) == (0, 0, None, None, "", "")
    assert pick(4) == (7, 1, 2, 2, "apache-2", "apache-2")
    assert pick(5) == (13, 1, 0, 0, "cc-by-nc", "cc-by-nc,gpl-3")
    assert pick(6)[1] == 0 and pick(7)[5] == ""
    assert licenses.scan_licenses(nothing).count() == 0


def test_reworded_benchmark_items_are_found(spark, nothing):
    # Invented questions; the copy exchanges numbers, names and units throughout.
    item = "A train leaves the town where Alice lives and covers 120 km in 3 hours so how far does Alice get when 120 km take longer"
    copy = item.replace("120", "95").replace("3 hours", "7 minutes").replace("Alice", "Robert")
    mixed = copy.replace("95", "17", 1)
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id int, text string")
    rows = [(1, f"Some words before. {item.upper().lower()} and after"), (2, f"Before that.\n{copy}. More"), (3, mixed), (4, None), (5, ""),
            (6, "nothing of the kind stands in this text although it has many words of the same sort"), (7, item.upper())]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, bench).collect()} == {(1, 1), (2, 1), (7, 1)}
    assert not {r["doc_id"] for r in decontamination.leaked_items(docs, bench).collect()} & {3, 4, 5, 6}
    assert decontamination.leaked_items(nothing, bench).count() == 0
    assert decontamination.decontaminate(docs, bench.limit(0)).count() == 7


def test_values_of_another_length_are_found(spark):
    # Invented question and names.
    item = "A train leaves the town where Alice lives and covers 120 km in 3 hours so how far does Alice get when 120 km take longer"
    bench = spark.createDataFrame([(1, item)], "item_id int, text string")
    rows = [(1, item.replace("3 hours", "2.5 hours")), (2, "One, two. " + item.replace("120", "1,250")), (3, item.replace("Alice", "Mary Ann Lee")),
            (4, item.replace("120", "1,250", 1)), (5, "12"), (6, ".5, 7")]
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id int, text string"), bench).collect()
    assert {(r["doc_id"], r["place"], r["found"]) for r in found} == {(1, 0, 1.0), (2, 2, 1.0), (3, 0, 1.0)}


def test_short_items_and_items_of_values_are_found(spark):
    # Invented questions.
    values = "Add 1 and 2 and 3, 4, 5, 6, 7, 8, 9, 10, 11"
    bench = spark.createDataFrame([(1, "Who wrote Faust?"), (2, values), (3, ""), (4, None), (5, "?!")], "item_id int, text string")
    rows = [(1, "They asked: who wrote FAUST, and when?"), (2, f"Now {values.lower()}"), (3, "Who wrote this Faust"), (4, values.replace("9", "8")), (5, "")]
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id int, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["place"]) for r in found} == {(1, 1, 2), (2, 2, 1)}


def test_language_model_scores(documents, nothing):
    rows = documents.collect()
    training = [r for r in rows if r["doc_id"] is None or r["doc_id"] % 5]
    words = lambda r: [*(r["text"] or "").encode().lower().split(), None]
    counts = Counter(w for r in training for w in words(r))
    total, distinct = sum(counts.values()), len(counts)
    model = class_lm.fit_class_model(documents.where("doc_id is null or doc_id % 5 <> 0"), frequent=60, clustered=30, classes=5)
    assert (model.total, model.distinct) == (total, distinct)
    found = sorted(class_lm.score_texts(documents, model).collect(), key=lambda r: (r["doc_id"] or -1, r["n_tokens"]))
    for r, f in zip(sorted(rows, key=lambda r: (r["doc_id"] or -1, len(words(r)))), found):
        own = [counts[w] for w in words(r)]
        assert (f["n_tokens"], f["n_known"]) == (len(own), sum(c > 0 for c in own))
        assert f["base_score"] == pytest.approx(sum(np.log10((c + 1) / (total + distinct + 1)) for c in own))
        assert f["score"] < 0
    bare = class_lm.fit_class_model(nothing)
    assert class_lm.score_texts(documents, bare).count() == len(rows)


def test_rare_words_join_the_class_of_their_kind(spark):
    # Invented texts in which words of two kinds alternate; most words are too rare to be clustered.
    rng = random.Random(2)
    pick = lambda kind: f"{kind}{rng.randrange(4) if rng.random() < 0.5 else rng.randrange(4, 60)}"
    rows = [(i, " ".join(pick("ab"[k % 2]) for k in range(40))) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    scores = {}
    for frequent in (9, 30, 1000):  # whether classes are looked up or joined makes no difference
        model = class_lm.fit_class_model(documents, frequent=frequent, clustered=9, classes=3)
        scores[frequent] = {r["doc_id"]: r["score"] for r in class_lm.score_texts(documents, model).collect()}
        kinds = class_lm.count_tokens(spark.createDataFrame([(" ".join(f"a{i}" for i in range(4, 60)),)], "text string"))
        assert model.rarer.join(kinds, "word").select("class").distinct().count() == 1
        swapped = spark.createDataFrame([(1, "a7 b9 a11 b13 a15 b17"), (2, "a7 a11 a15 b9 b13 b17")], "doc_id long, text string")
        right, wrong = (r["score"] for r in class_lm.score_texts(swapped, model).orderBy("doc_id").collect())
        assert right > wrong + 3
    assert scores[9] == pytest.approx(scores[1000]) and scores[30] == pytest.approx(scores[1000])


def test_items_with_a_word_put_in_or_left_out_are_found(spark):
    """Recall on planted rewordings; clean texts of the same words stay."""
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in ("ba", "de", "fi", "go", "lu", "mer", "nor") for b in ("dan", "kel", "mot", "per", "sil", "tan", "ver")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(18, 40)))) for i in range(80)]  # invented questions
    rows = []
    for i, text in items:
        words = text.split()
        at = rng.randrange(1, len(words) - 1)
        changed = words[:at] + ["surely"] * (i % 2) + words[at + 1 - i % 2:]
        rows.append((i, " ".join([*rng.choices(vocabulary, k=30), *changed, *rng.choices(vocabulary, k=30)])))
    rows += [(1000 + i, " ".join(rng.choices(vocabulary, k=300))) for i in range(50)]
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert all(doc == item for doc, item in pairs) and len(pairs) >= 0.95 * len(items)


def test_customary_license_notices(spark):
    # Customary wording of public licences.
    rows = [("gpl-3", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
                      "Foundation, either version 3 of the License, or (at your option) any later version."),
            ("gpl-3", "// SPDX-License-Identifier: GPL-3.0-or-later"),
            ("bsd", "1. Redistributions of source code must retain the above copyright notice, this list of conditions"),
            ("public-domain", "This is free and unencumbered software released into the public domain."),
            ("", "The GNU General Public License is long. " + "Some words follow. " * 10 + "See version 3 of the license.")]
    found = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id int, text string"))
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == {i: label for i, (label, _) in enumerate(rows)}


def test_columns_with_names_used_inside(spark, tmp_path):
    """Tables whose own columns are called like those that the operators add."""
    import corpus_pipeline

    rows = [(i, t, "en", "s", 1, "a", "b", "c") for i, t in enumerate(["one text of some words here", "one  text of some words here", "two", None] * 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, _at string, _metadata string, _found string"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "docs"))
    for table in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        kept = exact_dedup.exact_dedup(table)
        assert kept.columns == table.columns and kept.count() == 3
        near = simhash.drop_near_duplicates(table)
        assert near.columns == table.columns and near.count() == 3
        assert corpus_pipeline.known_language(spark, table, "").columns == table.columns
