"""Streaming HTTP and queue intake, usage windows and live balances."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..config import MICROS_PER_HOUR
from ..functions.numeric import exact_total, whole_sum
from ..functions.timefns import utc_date
from ..operators import admission as A
from ..operators import intake as I
from ..operators.pricing import price_lines
from ..operators.usage import active_periods
from ..sources.tables import EVENTS, INBOUND_PAYLOADS, METER_EVENTS

WINDOW = "customer_id string, metric string, window_start timestamp, window_end timestamp, events bigint, "
WINDOWS = WINDOW + "quantity decimal(38,6), batch_id bigint"
CLOSED_WINDOWS = WINDOW + "quantity double, batch_id bigint"
PERIOD_TOTALS = "subscription_id string, metric string, quantity decimal(38,6), events bigint, last bigint"
JUDGED = EVENTS + ", code string, message string, param string"
JUDGED_MESSAGES = ("key string, id string, customer_id string, metric string, quantity double, timestamp bigint, properties string, "
                   "received_at timestamp, payload_id string, attempt int, kind string, reason string, body string")

HTTP_EVENT_COLUMNS = ["id", "tenant_id", "customer_id", "metric", "quantity", "timestamp", "properties",
                      "received_at", "seq"]


# Intake takes as many files at a time as hold this much, since every batch costs seconds whatever its size.
BATCH_BYTES = 8 << 30

# Unknown customer ids go to every task up to this many; submissions move to the customer ids beyond it.
SHARED_IDS = 500_000


def read_files(spark: SparkSession, schema: str, source: str, max_files: int | None = None) -> DataFrame:
    """Parquet files as a stream, in batches of about ``BATCH_BYTES`` or of ``max_files`` files."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def batch_stored(spark: SparkSession, path: str, batch_id: int) -> bool:
    """True when a replayed batch already appended its rows. Looks at no other batch's files."""
    try:
        return not spark.read.parquet(f"{path}/batch_id={batch_id}").isEmpty()
    except AnalysisException:
        return False


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's rows under ``batch_id`` unless that batch is already stored.

    An empty batch appends nothing, so replaying it appends nothing either."""
    spark = df.sparkSession
    if batch_stored(spark, path, batch_id):
        return
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("append").partitionBy("batch_id").parquet(path))


def read_earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when nothing is stored yet."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None


def stored_by(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that one batch stored under ``path``; no rows when it stored nothing."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id}")
    except AnalysisException:
        return no_rows(spark, schema)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table that Spark knows to be empty: joins with it are left out of the plan, and so is what they would broadcast."""
    return spark.createDataFrame([], schema).limit(0)


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Read everything a stream sink has stored."""
    return spark.read.parquet(path)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def http_intake(spark: SparkSession, source: str, customer_rows: DataFrame, meters: DataFrame, out: str,
                max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Admit HTTP submissions from a Parquet folder (or glob) read as a stream in file order.

    Writes ``events`` (with their UTC ``event_date``), ``quarantine`` (rejections with
    code, message, param) and ``progress`` (events written per batch) under ``out``; returns
    their paths. Restarting with the same ``out`` resumes from the
    checkpoint.
    """
    paths = {k: f"{out}/{k}" for k in ("events", "quarantine", "progress")}
    judged_path = f"{out}/_judged"
    stream = read_files(spark, METER_EVENTS, source, max_files_per_trigger)

    def judge(batch: DataFrame, batch_id: int) -> None:
        # Customers may be too many to send to every task; the ids that none of them has are few, save in a faulty log.
        unknown = A.unknown_customers(batch, customer_rows).persist()
        judged = A.judge(batch, customer_rows, meters, unknown=unknown if unknown.count() <= SHARED_IDS else None)
        judged = judged.withColumn("properties", F.when(F.col("code").isNull(), F.col("properties")))
        write_batch(A.to_stored(judged, also=["code", "message", "param"]), judged_path, batch_id)
        rejected = stored_by(spark, judged_path, batch_id, JUDGED).where(F.col("code").isNotNull()).select(
            "seq", F.col("id").alias("event_id"), "code", "message", "param")
        write_batch(rejected.dropDuplicates(["seq"]), paths["quarantine"], batch_id)
        unknown.unpersist()

    def admit(new: DataFrame, batch_id: int) -> None:
        new = new.select(*HTTP_EVENT_COLUMNS, utc_date(F.col("timestamp")).alias("event_date"))
        write_batch(new.coalesce(max(1, spark.sparkContext.defaultParallelism)), paths["events"], batch_id)
        written = stored_by(spark, paths["events"], batch_id, EVENTS)
        write_batch(written.agg(F.count(F.lit(1)).alias("written")), paths["progress"], batch_id)

    _run(stream, judge, f"{out}/_checkpoint")
    _admit_once(spark, judged_path, JUDGED, F.col("code").isNull(), "id", ["seq"], admit, f"{out}/_admission_checkpoint")
    return paths


STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each state partition would else reserve megabytes of disk that small states never fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Counting keys would look up each one again before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their keyed state in RocksDB instead of memory."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


# Hashes of keys met more than once go to every task up to this many (up to 100 bytes each); rows move to them beyond it.
SHARED_HASHES = 2_000_000


def _admit_once(spark: SparkSession, judged: str, schema: str, passing: Column, key: str, order: list[str],
                handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand over the ``passing`` rows under ``judged`` whose ``key`` no earlier batch has seen, one per key,
    the lowest by ``order``.

    Keys are never forgotten: keyed state on disk holds for each when it was first seen, so a batch reads
    no stored events. Rows whose key was met once stay where they are; only the others are grouped."""
    schema = f"{schema}, batch_id bigint"
    try:
        stream = spark.readStream.schema(schema).parquet(judged).where(passing)
    except AnalysisException:  # nothing has been judged yet
        return
    # Only numbers are aggregated, so no task has to sort its rows.
    seen = stream.select(F.col(key).alias("key"), "batch_id", F.current_timestamp().alias("time")).groupBy("key").agg(
        F.min("time").alias("since"), F.max("time").alias("now"), F.min("batch_id").alias("low"), F.max("batch_id").alias("high"),
        F.count(F.lit(1)).alias("times"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = F.col("since") == F.col("now")  # all rows of a batch carry the batch's own time, after a restart too
        met = batch.select(F.when(F.col("times") > 1, F.col("key")).alias("again"), new.alias("new"),
                           F.when(new, F.col("low")).alias("low"), F.when(new, F.col("high")).alias("high")).persist()
        span = met.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("again").alias("again")).first()
        if span.low is not None:
            rows = spark.read.schema(schema).parquet(judged).where(F.col("batch_id").between(span.low, span.high)).where(passing)
            if span.again:
                # Read back from files, since a query that uses the keyed state's output twice may compute it twice.
                write_batch(met.where(F.col("again").isNotNull()).select("again", "new"), f"{judged}_again", batch_id)
                again = stored_by(spark, f"{judged}_again", batch_id, "again string, new boolean")
                rows = _first_met(rows, again, span.again, key, order)
            handler(rows, batch_id)
        met.unpersist()

    with state_on_disk(spark):
        (seen.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())


def _first_met(rows: DataFrame, again: DataFrame, count: int, key: str, order: list[str]) -> DataFrame:
    """One row per key, none for the keys of ``again`` that aren't ``new``.

    ``again`` holds all ``count`` keys that may have several rows. Rows are told apart by the hash of their
    key; one that only shares its hash with such a key is grouped too, as the single row that it is."""
    hashes = again.select(F.xxhash64("again").alias("_hash"))
    hashes = F.broadcast(hashes) if count <= SHARED_HASHES else hashes.hint("shuffle_hash")
    same = F.xxhash64(key) == F.col("_hash")
    several = rows.join(hashes, same, "left_semi").join(again.where(~F.col("new")), F.col(key) == F.col("again"), "left_anti")
    return rows.join(hashes, same, "left_anti").unionByName(A.first_per_key(several, key, [*order, "batch_id"]))


def queue_intake(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Process queue messages read as a stream: accepted events to ``events`` (one per
    event id, earliest arrival first), everything else to ``dead_letters`` (one per message and attempt)."""
    paths = {k: f"{out}/{k}" for k in ("events", "dead_letters")}
    stream = read_files(spark, INBOUND_PAYLOADS, source, max_files_per_trigger).where(F.col("channel") == "queue")

    def judge(batch: DataFrame, batch_id: int) -> None:
        outcomes = I.queue_outcomes(I.parse_messages(batch))
        accepted = F.col("outcome") == "accept"
        props = F.when(F.col("properties").isNull() | (F.col("properties") == "null"), F.lit("{}")) \
            .otherwise(A.normalized_properties(F.col("properties")))
        # An event and a dead letter never share a key: only the latter's begins with a brace.
        own_key = F.when(accepted, F.concat(F.lit("="), F.col("event_id"))).otherwise(F.to_json(F.struct("payload_id", "attempt")))
        write_batch(outcomes.select(
            own_key.alias("key"), F.col("event_id").alias("id"), "customer_id", "metric", "quantity", "timestamp",
            F.when(accepted, props).alias("properties"), "received_at", "payload_id", "attempt", "kind",
            F.col("_reason").alias("reason"), F.when(~accepted, F.col("body")).alias("body")), f"{out}/_judged", batch_id)

    def admit(new: DataFrame, batch_id: int) -> None:
        write_batch(new.where(F.col("kind").isNull()).select(
            "id", "customer_id", "metric", "quantity", "timestamp", "properties", "received_at", "payload_id"), paths["events"], batch_id)
        write_batch(new.where(F.col("kind").isNotNull()).select(
            "payload_id", "attempt", "received_at", "kind", "reason", "body"), paths["dead_letters"], batch_id)

    _run(stream, judge, f"{out}/_checkpoint")
    _admit_once(spark, f"{out}/_judged", JUDGED_MESSAGES, F.lit(True), "key", ["received_at", "attempt", "payload_id"], admit,
                f"{out}/_admission_checkpoint")
    return paths


WINDOW_KEY = ["customer_id", "metric", "window_start", "window_end"]


def usage_windows(spark: SparkSession, events_path: str, out: str, lateness_hours: int = 25,
                  max_files_per_trigger: int = 10_000) -> str:
    """Hourly usage per customer and metric from the events that ``http_intake`` stores.

    Each batch appends what it adds to its windows to ``windows``, as exact sums; see
    :func:`window_usage` for their values. No event is ever late for them, however the stored
    files are split into batches. Windows that can no longer change go to ``closed_windows``, each
    once. They are those that end ``lateness_hours`` before the latest event of the log; that is longer
    than the admission window (24 h before to 60 s after arrival). As a stored file spans its whole
    intake batch, an intake batch counts only when it and all before it have been read entirely."""
    schema = EVENTS + ", event_date date, batch_id bigint"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(events_path)
              .withColumnRenamed("batch_id", "intake_batch"))
    path, marks_path, read_path = f"{out}/windows", f"{out}/window_marks", f"{out}/window_reads"
    progress_path = f"{events_path.rstrip('/').rpartition('/')[0]}/progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.window(F.timestamp_micros("timestamp"), "1 hour")
        added = batch.groupBy("customer_id", "metric", hour.alias("hour")).agg(
            F.count(F.lit(1)).alias("events"), exact_total(F.col("quantity")).alias("quantity"))
        write_batch(added.select("customer_id", "metric", F.col("hour.start").alias("window_start"),
                                 F.col("hour.end").alias("window_end"), "events", "quantity"), path, batch_id)
        write_batch(batch.groupBy("intake_batch").agg(F.count(F.lit(1)).alias("events"), F.max("timestamp").alias("last")),
                    read_path, batch_id)
        latest = latest_complete(spark.read.parquet(read_path), spark.read.parquet(progress_path))
        write_batch(latest.select((F.col("last") - lateness_hours * MICROS_PER_HOUR).alias("mark")), marks_path, batch_id)
        marks = spark.read.parquet(marks_path).where(F.col("batch_id") <= batch_id).agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("mark"))).alias("before"), F.max("mark").alias("now")).first()
        if marks.now is not None and (marks.before is None or marks.before < marks.now):
            end = F.col("window_end")
            passed = end <= F.timestamp_micros(F.lit(marks.now))
            if marks.before is not None:
                passed = passed & (end > F.timestamp_micros(F.lit(marks.before)))
            closed = window_usage(spark, path, passed & (F.col("batch_id") <= batch_id))
            write_batch(closed, f"{out}/closed_windows", batch_id)

    _run(stream, handle, f"{out}/_windows_checkpoint")
    return path


def latest_complete(reads: DataFrame, progress: DataFrame) -> DataFrame:
    """``last``: the latest event time of the intake batches read entirely, up to the first that is not."""
    read = reads.groupBy("intake_batch").agg(F.sum("events").alias("events"), F.max("last").alias("last"))
    written = progress.select(F.col("batch_id").alias("intake_batch"), "written")
    both = written.join(read, "intake_batch", "full_outer")
    done = F.coalesce(F.coalesce("events", F.lit(0)) == F.col("written"), F.lit(False))
    first_open = both.agg(F.min(F.when(~done, F.col("intake_batch"))).alias("open"))
    return both.crossJoin(first_open).where(F.col("open").isNull() | (F.col("intake_batch") < F.col("open"))).agg(F.max("last").alias("last"))


def window_usage(spark: SparkSession, path: str, condition: Column | None = None) -> DataFrame:
    """Usage of each window in a ``windows`` sink: the exact sum of what its batches added."""
    rows = spark.read.schema(WINDOWS).parquet(path)
    rows = rows if condition is None else rows.where(condition)
    return rows.groupBy(*WINDOW_KEY).agg(F.sum("events").alias("events"), whole_sum(F.col("quantity")).cast("double").alias("quantity"))


def latest_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key: the current value of an upserted sink."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    packed = F.struct(*[F.col(c) for c in values])
    return rows.groupBy(*keys).agg(F.max_by(packed, "batch_id").alias("_r")).select(
        *keys, *[F.col("_r")[c].alias(c) for c in values])


def live_balances(spark: SparkSession, events_path: str, subscription_rows: DataFrame, plans: DataFrame,
                  charges: DataFrame, tiers: DataFrame, out: str, max_files_per_trigger: int = 10_000) -> str:
    """Priced balance of each active subscription's open period, refreshed per batch for the
    subscriptions the batch touched.

    Each batch stores the exact totals so far per subscription and metric in ``balance_usage``. The
    next adds its own to them, so its cost doesn't grow with the number of batches before; older
    parts are not read again."""
    from ..operators.changelog import latest_by_key

    schema = EVENTS + ", event_date date, batch_id bigint"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(events_path)
    periods = active_periods(subscription_rows)
    currency = latest_by_key(plans).select(F.col("id").alias("_pid"), "currency")
    path, totals_path = f"{out}/balances", f"{out}/balance_usage"

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = period_totals(batch, periods).persist()
        both = own.unionByName(stored_by(spark, totals_path, batch_id - 1, PERIOD_TOTALS))
        write_batch(both.groupBy("subscription_id", "metric").agg(
            whole_sum(F.col("quantity")).alias("quantity"), F.sum("events").alias("events"), F.max("last").alias("last")),
            totals_path, batch_id)
        reached = own.select("subscription_id").distinct()
        totals = stored_by(spark, totals_path, batch_id, PERIOD_TOTALS).join(reached, "subscription_id", "left_semi")
        touched = periods.join(reached, "subscription_id", "left_semi")
        write_batch(balances(touched, totals, plans, charges, tiers, currency), path, batch_id)
        own.unpersist()

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_balances_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return path


def period_totals(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Exact quantity, event count and latest event time per subscription and metric."""
    from ..operators.usage import events_in_periods

    paired = events_in_periods(events.select("customer_id", "metric", "quantity", "timestamp"), periods)
    return paired.groupBy("subscription_id", "metric").agg(
        exact_total(F.col("quantity")).cast("decimal(38,6)").alias("quantity"), F.count(F.lit(1)).alias("events"),
        F.max("timestamp").alias("last"))


def balances(periods: DataFrame, totals: DataFrame, plans: DataFrame, charges: DataFrame, tiers: DataFrame,
             currency: DataFrame) -> DataFrame:
    """Priced open-period balance of each period whose plan exists, from ``period_totals`` rows
    (several per subscription and metric are added up). A balance is null when usage is out of range."""
    summed = totals.groupBy(F.col("subscription_id").alias("_us"), "metric").agg(
        whole_sum(F.col("quantity")).cast("double").alias("quantity"), F.sum("events").alias("events"))
    usage = periods.join(summed, F.col("subscription_id") == F.col("_us")).drop("_us")
    lines = price_lines(periods, usage, plans, charges, tiers)
    amounts = lines.groupBy(F.col("subscription_id").alias("_ls")).agg(whole_sum(F.col("amount_cents")).alias("_bal"))
    last = totals.groupBy(F.col("subscription_id").alias("_es")).agg(F.max("last").alias("updated_at"))
    # Every plan has a current version, so the join also drops periods whose plan doesn't exist.
    j = (periods.join(currency, F.col("plan_id") == F.col("_pid"))
         .join(amounts, F.col("subscription_id") == F.col("_ls"), "left")
         .join(last, F.col("subscription_id") == F.col("_es"), "left"))
    return j.select("subscription_id", "customer_id", "plan_id", "currency", "period_start", "period_end",
                    F.when(F.col("_ls").isNull(), 0).otherwise(F.col("_bal")).cast("bigint").alias("balance_cents"), "updated_at")
