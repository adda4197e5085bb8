"""Exact deduplication with streaming state.

A stream of text digests runs through keyed state on disk (RocksDB) that never expires. The
state of a digest is its number of texts and the best text so far: length, document id and
the locator (file and row) of its content. Digests that met more than once are then checked
byte for byte; texts that only share a digest are told apart by the text itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import fresh_dir

BLANKS = " \t\n\x0b\x0c\r"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each state partition would else reserve megabytes of disk that small states never fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def squeezed(text: Column) -> Column:
    """The text without white space; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def located(documents: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """The documents with file and row of each, and the name of that new column. Rows that don't come
    straight from Parquet files are written to ``folder`` first."""
    name = free_name(documents, "at")

    def with_place(rows: DataFrame) -> DataFrame:
        file = rows.metadataColumn("_metadata")
        return rows.select("*", F.struct(file["file_path"].alias("file"), file["row_index"].alias("row")).alias(name))

    try:
        return with_place(documents), name
    except AnalysisException:
        documents.write.parquet(folder)
        return with_place(documents.sparkSession.read.schema(documents.schema).parquet(folder)), name


def _best(digests: DataFrame, *keys: str) -> DataFrame:
    """Size and best row of each group: longest, then smallest doc_id (null last), then first place."""
    order = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at")
    return digests.groupBy(*keys).agg(F.count("*").alias("group_size"), F.min(order).alias("best"))


def _through_state(spark, feed: str, folder: str) -> DataFrame:
    """Run the digests under ``feed`` through the keyed state; the last update of each digest."""

    def store(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{folder}/updates/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        stream = spark.readStream.schema(spark.read.parquet(feed).schema).parquet(feed)
        (_best(stream, "digest").writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    updates = spark.read.parquet(f"{folder}/updates")
    return updates.groupBy("digest").agg(F.max_by(F.struct("group_size", "best"), "group_size").alias("now")).select("digest", "now.*")


def _probably_met(rows: DataFrame, met: DataFrame) -> DataFrame:
    """The rows whose digest is in ``met``, and a few others, without moving any row.

    ``met`` shrinks to a set of 2**26 bits in at most 2**20 rows, so every task can hold it. With
    very many digests more other rows pass, which costs time only.
    """
    slot = F.pmod(F.xxhash64("digest"), F.lit(1 << 26))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(63).cast("int")
    bits = met.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return rows.join(F.broadcast(bits), (word == F.col("word")) & (F.getbit("bits", bit) == 1), "left_semi")


def exact_duplicates(documents: DataFrame, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """Every row of ``documents(doc_id, text)`` with its group of equal texts.

    Texts are equal when they agree in all but white space; null counts as empty. Of each
    group the longest original text stays, then the smallest doc_id. Of rows that repeat
    entirely one stays. Returns ``doc_id, keep_id, group_size, kept, digest, at``; ``at`` locates
    the row. An empty table gives no rows.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "exact-dedup")
    rows, at = located(documents.select("doc_id", "text"), f"{folder}/documents")
    return _duplicates(spark, folder, rows, at, digest)


def _duplicates(spark, folder: str, rows: DataFrame, at: str, digest) -> DataFrame:
    rows = rows.select("doc_id", "text", F.col(at).alias("_at"))
    text = squeezed(F.col("text"))
    keyed = rows.select("doc_id", F.col("_at").alias("at"), F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
                        digest(text).alias("digest"))
    keyed.write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    if digests.isEmpty():
        return digests.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                              F.lit(True).alias("kept"), "digest", "at")
    groups = _through_state(spark, f"{folder}/digests", folder)
    # Whole texts are compared where digests met. Copies shrink to one in each task before they are
    # moved, and a digest left with several texts was shared by chance.
    bodies = rows.select(digest(text).alias("digest"), text.alias("body"))
    apart = (_probably_met(bodies, groups.where("group_size > 1")).distinct()
             .groupBy("digest").count().where("count > 1").select("digest").checkpoint())
    marked = digests.join(groups, "digest")
    if not apart.isEmpty():
        mixed = (rows.select("doc_id", F.col("_at").alias("at"), F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
                             digest(text).alias("digest"), text.alias("body")).join(apart, "digest", "left_semi"))
        split = mixed.join(_best(mixed, "digest", "body"), ["digest", "body"]).drop("body")
        marked = marked.join(apart, "digest", "left_anti").unionByName(split)
    return marked.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                         (F.col("at") == F.col("best.at")).alias("kept"), "digest", "at")


def exact_dedup(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; see ``exact_duplicates``."""
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "exact-dedup")
    rows, at = located(documents, f"{folder}/documents")
    found = _duplicates(spark, folder, rows, at, lambda text: F.sha2(text, 256))
    return rows.join(found.where("not kept").select(F.col("at").alias(at)), at, "left_anti").drop(at)
