"""Licence notices found by a positional index of rare words.

The index lists the rarest words (by inverse document frequency over all phrases) of each
mandatory phrase with their places in it. A file's occurrences of those words propose where a
phrase would begin; places on which all rare words agree remain, and the phrase must stand there
word for word. A notice of several phrases needs them in order, with little text between them.
Everything runs as column expressions inside the scan.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RARE_WORDS = 3
GAP = 20  # words that may stand between two phrases of a notice


@dataclass(frozen=True)
class Notice:
    """A licence's wording: mandatory phrases with ``***`` between them for up to ``GAP`` words of free
    text. Inside a phrase ``...`` stands for one word of any kind."""

    label: str
    text: str
    base: bool = False

    @property
    def phrases(self) -> list[list[str]]:
        return [phrase.split() for phrase in self.text.split("***")]


# Customary wording of public licences and their notices, in lower case without punctuation.
NOTICES = (
    Notice("mit", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl-2", "mozilla public license ... 2"),
    Notice("epl", "eclipse public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("isc", "permission to use copy modify and ... distribute this software for any purpose"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("gpl-2", "gnu general public license *** version 2 of the license"),
    Notice("gpl-3", "gnu general public license *** version 3 of the license"),
    Notice("gpl-2", "spdx license identifier gpl 2"),
    Notice("gpl-3", "spdx license identifier gpl 3"),
    Notice("lgpl", "spdx license identifier lgpl"),
    Notice("agpl", "spdx license identifier agpl"),
    Notice("mit", "spdx license identifier mit"),
    Notice("apache-2", "spdx license identifier apache 2"),
    Notice("mpl-2", "spdx license identifier mpl 2"),
    Notice("bsd", "spdx license identifier bsd"),
    Notice("bsd", "redistributions of source code must retain the ... copyright notice"),
    Notice("apache-2", "licensed under the apache license *** version 2"),
    Notice("public-domain", "released into the public domain"),
    Notice("public-domain", "dedicated *** to the public domain"),
    Notice("public-domain", "waived all copyright *** public domain"),
)


def rare_words(notices: tuple[Notice, ...] = NOTICES, most: int = RARE_WORDS) -> list[list[list[tuple[str, int]]]]:
    """For each notice's phrases their ``most`` words of highest IDF with their places, rarest first."""
    phrases = [phrase for n in notices for phrase in n.phrases]
    held = Counter(w for phrase in phrases for w in set(phrase))
    idf = {w: math.log(len(phrases) / c) for w, c in held.items()}

    def rarest(phrase: list[str]) -> list[tuple[str, int]]:
        places: dict[str, int] = {}
        for i, w in enumerate(phrase):
            if w != "...":
                places.setdefault(w, i)
        return sorted(places.items(), key=lambda p: (-idf[p[0]], -len(p[0]), p[1]))[:most]

    return [[rarest(phrase) for phrase in n.phrases] for n in notices]


def _phrase_places(words: Column, hits: Column, phrase: list[str], rare: list[tuple[str, int]]) -> Column:
    """Where the phrase stands in ``words``; ``hits`` are the file's rare words with places."""
    starts = None
    for word, offset in rare:
        own = F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["place"] - offset)
        starts = own if starts is None else F.array_intersect(starts, own)

    def stands(start: Column) -> Column:
        seen = start >= 0
        for i, word in enumerate(phrase):
            if word != "...":
                seen = seen & (F.coalesce(F.get(words, start + i), F.lit("")) == word)
        return seen

    return F.filter(starts, stands)


def _places(words: Column, hits: Column, notice: Notice, rare: list[list[tuple[str, int]]]) -> Column:
    """Where the notice begins in ``words``: each phrase is followed by the next within ``GAP`` words."""
    phrases = notice.phrases
    found = _phrase_places(words, hits, phrases[-1], rare[-1])
    for phrase, own in zip(phrases[-2::-1], rare[-2::-1]):
        after = found
        found = F.filter(_phrase_places(words, hits, phrase, own), lambda start: F.exists(
            after, lambda other: (other - start).between(len(phrase), len(phrase) + GAP)))
    return found


def _named(notice: Notice, places: Column) -> Column:
    return F.transform(places, lambda start: F.struct(
        F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"), start.cast("long").alias("start"),
        F.lit(sum(map(len, notice.phrases))).alias("words")))


def scan_licenses(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licences named in each whole text of ``documents(doc_id, text)``.

    Returns ``doc_id, n_words, places, n_base, first_word, last_word, base_labels, labels, score``.
    ``places`` lists every notice found (``label``, ``base``, ``start`` in words from 0, ``words``);
    the next four describe base notices, ``first_word`` and ``last_word`` being null without any.
    Labels are distinct, sorted and joined by commas. ``score`` tells how much of a notice is
    explicit: 1 from ten words on, 0 for none. Null texts count as empty; repeated rows are
    scanned again.
    """
    rare = rare_words(notices)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # A text without the rarest word of any notice holds none.
    edge = WORD[:-1]
    anchors = "|".join(sorted({r[0][0][0] for r in rare}))
    likely = F.coalesce(F.col("text").rlike(f"(?i)(?<!{edge})(?:{anchors})(?!{edge})"), F.lit(False))
    counted = documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
                               F.when(likely, F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)))
                               .otherwise(F.array().cast("array<string>")).alias("words"))
    wanted = sorted({w for r in rare for phrase in r for w, _ in phrase})
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place"))),
                    lambda h: h["word"].isin(wanted))
    looked = counted.withColumn("hits", hits)
    found = F.flatten(F.array(*[_named(n, _places(F.col("words"), F.col("hits"), n, r)) for n, r in zip(notices, rare)]))
    empty = F.array().cast("array<struct<label: string, base: boolean, start: bigint, words: int>>")
    placed = looked.select("doc_id", "n_words", F.when(F.size("hits") > 0, found).otherwise(empty).alias("places"))
    base = F.filter("places", lambda p: p["base"])
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return placed.select(
        "doc_id", "n_words", "places", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("places")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("places", lambda p: p["words"])), F.lit(0)) / 10).alias("score"))
