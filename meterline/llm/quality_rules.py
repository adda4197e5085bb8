"""Quality rules with thresholds that follow each language and source.

Every document gets a few rates, such as symbols per word. Their distribution within a language
and source is kept as a quantile sketch: counts of logarithmic buckets, a few hundred at most, which
merge by adding up. A document fails where a rate lies far outside the middle half of its own
group. A group of few documents borrows the merged sketch of its language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.config import work_dir

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[!?¡¿:;]"
CAPITALS = r"\p{Lu}"
WINDOW = 5  # words that make a repetition
LEAST_WORDS = 10
REPEATED_PERCENT = 20  # words in repeated windows


@dataclass(frozen=True)
class Rule:
    """A rate of documents and the smallest distance of its quartiles that counts as a spread."""

    name: str
    rate: str
    spread: float
    both_sides: bool = False


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02),
    Rule("marks", "n_marks / n_words", 0.05),
    Rule("capitals", "n_capitals / word_chars", 0.03),
    Rule("word_length", "word_chars / n_words", 0.5, both_sides=True),
    Rule("repeated_words", "n_repeat_words / n_words", 0.06),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.1),
)
STEPS, UNIT = 50, 1000  # a bucket spans about 2 percent; rates below 1/UNIT are told apart less finely
FENCE = 3.0  # distances from a quartile, in spreads, beyond which a document fails


def _repeated(places: Column) -> Column:
    """Words covered by windows that start at these ascending ``places``."""
    covered = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)


def text_counts(documents: DataFrame) -> DataFrame:
    """Counts over each whole text of ``documents(doc_id, lang, source, text)``.

    Returns ``doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
    and ``n_marks, n_capitals, n_lines``, all long. Windows of words are told apart by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), BLANKS[1:], text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    rows = documents.select(
        "doc_id", "lang", "source", F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit(MARKS)).alias("n_marks"), F.regexp_count(text, F.lit(CAPITALS)).alias("n_capitals"),
        F.char_length(text).alias("chars"), lines.alias("lines"), F.split(spaced, " ").alias("pieces"))
    rows = rows.select("*", (F.col("chars") - F.size("pieces") + 1).alias("word_chars"),  # between two pieces lies a blank
                       F.transform(F.array_remove("pieces", ""), lambda word: F.xxhash64(word)).alias("words"))
    window = F.transform(F.slice("words", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))),
                         lambda _, i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))
    rows = rows.withColumn("windows", window)
    # Only a text with a repeated window has its windows sorted, so that equal ones lie side by side.
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(placed)))
    beside = lambda w, k: F.coalesce(F.get("ordered", k)["hash"] == w["hash"], F.lit(False))
    again = F.filter("ordered", lambda w, k: beside(w, k - 1) | beside(w, k + 1))
    rows = rows.withColumn("places", F.array_sort(F.transform(again, lambda w: w["place"])))
    counts = {"n_words": F.size("words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
              "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_repeat_words": F.coalesce(_repeated(F.col("places")), F.lit(0)),
              "n_marks": F.col("n_marks"), "n_capitals": F.col("n_capitals"), "n_lines": F.size("lines")}
    return rows.select("doc_id", "lang", "source", *(c.cast("long").alias(name) for name, c in counts.items()))


def _rate(rule: Rule) -> Column:
    above, below = rule.rate.split(" / ")
    return F.coalesce(F.try_divide(F.col(above), F.col(below)), F.lit(0.0))


def sketches(counts: DataFrame) -> DataFrame:
    """Quantile sketches ``lang, source, rule, bucket, documents`` of ``text_counts``.

    Sketches of several tables or groups merge by summing ``documents`` per bucket.
    """
    bucket = lambda rule: F.round(F.log1p(_rate(rule) * UNIT) * STEPS).cast("int")
    held = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), bucket(r).alias("bucket")) for r in RULES)))
    return (counts.select("lang", "source", held.alias("held"))
            .groupBy("lang", "source", F.col("held.rule").alias("rule"), F.col("held.bucket").alias("bucket"))
            .agg(F.count("*").alias("documents")))


def thresholds(sketch: DataFrame, least: int = 100) -> DataFrame:
    """The lowest and highest rate that each language and source may have, per rule.

    Returns ``lang, source, limits``, a map from a rule to ``low`` and ``high``. A group of fewer than
    ``least`` documents takes the limits of its language.
    """
    merged = sketch.groupingSets([["lang", "source", "rule", "bucket"], ["lang", "rule", "bucket"]],
                                 "lang", "source", "rule", "bucket").agg(
        F.sum("documents").alias("documents"), F.grouping_id("lang", "source", "rule", "bucket").alias("level"))
    group = Window.partitionBy("level", "lang", "source", "rule")
    merged = merged.withColumn("below", F.sum("documents").over(group.orderBy("bucket"))).withColumn(
        "size", F.sum("documents").over(group))
    quartile = lambda k: (F.expm1(F.min(F.when(F.col("below") * 4 >= F.col("size") * k, F.col("bucket"))) / STEPS) / UNIT).alias(f"q{k}")
    found = merged.groupBy("level", "lang", "source", "rule").agg(F.first("size").alias("size"), *map(quartile, (1, 2, 3)))
    spread = F.create_map(*(F.lit(v) for r in RULES for v in (r.name, r.spread)))[F.col("rule")]
    sided = F.col("rule").isin([r.name for r in RULES if r.both_sides])
    limits = F.struct(
        F.when(sided, F.col("q1") - FENCE * F.greatest(F.col("q2") - F.col("q1"), spread)).otherwise(0.0).alias("low"),
        (F.col("q3") + FENCE * F.greatest(F.col("q3") - F.col("q2"), spread)).alias("high"))
    per = found.groupBy("level", "lang", "source").agg(
        F.first("size").alias("size"), F.map_from_entries(F.collect_list(F.struct("rule", limits.alias("limits")))).alias("limits"))
    sources, languages = per.where("level = 0").alias("s"), per.where("level > 0").alias("l")
    own = F.when(F.col("s.size") >= least, F.col("s.limits")).otherwise(F.col("l.limits"))
    return sources.join(languages, F.col("s.lang").eqNullSafe(F.col("l.lang"))).select("s.lang", "s.source", own.alias("limits"))


def judge(documents: DataFrame, least: int = 100) -> DataFrame:
    """Counts and verdict for every row of ``documents(doc_id, lang, source, text)``.

    Returns the columns of ``text_counts`` but for language and source, then ``base_failed`` (too few
    words, or too many of them in repeated windows), ``failed``, the names of the rules whose limits the
    document breaks, and ``kept``. Null texts count as empty and fail. Null languages and sources are
    groups like any other. Repeated rows are judged each. An empty table gives no rows. Extra columns
    are ignored. A text is held in memory as its words, about a hundred bytes for each.
    """
    work_dir(documents.sparkSession)
    counts = text_counts(documents).checkpoint()
    limits = thresholds(sketches(counts), least)
    same_group = F.col("c.lang").eqNullSafe(F.col("t.lang")) & F.col("c.source").eqNullSafe(F.col("t.source"))
    joined = counts.alias("c").join(limits.alias("t"), same_group)
    broken = F.array_compact(F.array(*(
        F.when(~_rate(r).between(F.col("limits")[r.name]["low"], F.col("limits")[r.name]["high"]), F.lit(r.name)) for r in RULES)))
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return joined.withColumn("base_failed", base).withColumn("failed", broken).select(
        "doc_id", *[c for c in counts.columns if c not in ("doc_id", "lang", "source")], "base_failed", "failed",
        (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"))


def keep_good(documents: DataFrame, least: int = 100) -> DataFrame:
    """The documents that pass, with all their columns; see ``judge``. Rows that share an id leave together."""
    bad = judge(documents, least).where("not kept").select(F.col("doc_id").alias("id"))
    return documents.join(bad, documents["doc_id"].eqNullSafe(bad["id"]), "left_anti")
