"""Streams equal their batch jobs, also when the job stops and restarts between files."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline.functions.numeric import exact_sum
from meterline.operators import admission as A
from meterline.sources.tables import Store, table_path
from meterline.streaming import intake as S


def split_source(root, name, key, dest, parts=2):
    """Copy a table as ``parts`` files ordered by ``key`` (made for the test)."""
    table = pq.read_table(table_path(root, name)).sort_by(key)
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_http_stream_equals_batch_across_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    s = Store(spark, root)
    staging, source, out = str(tmp_path / "staging"), str(tmp_path / "src"), str(tmp_path / "out")
    files = split_source(root, "meter_events", "seq", staging)
    os.makedirs(source)
    os.link(files[0], os.path.join(source, "part-0.parquet"))
    S.http_intake(spark, source, s.customer_rows, s.meters, out)
    os.link(files[1], os.path.join(source, "part-1.parquet"))
    paths = S.http_intake(spark, source, s.customer_rows, s.meters, out)
    S.http_intake(spark, source, s.customer_rows, s.meters, out)
    streamed = S.read_sink(spark, paths["events"])
    batch, rejected = A.admit_http(s.meter_events, s.customer_rows, s.meters)
    cols = ["id", "customer_id", "metric", "quantity", "timestamp", "seq"]
    assert rows(streamed, cols) == rows(batch, cols)
    assert S.read_sink(spark, paths["quarantine"]).count() == rejected.count()
    windows = S.usage_windows(spark, paths["events"], out)
    got = S.window_usage(spark, windows)
    hour = F.timestamp_micros(F.floor(F.col("timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    want = batch.groupBy("customer_id", "metric", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), exact_sum(F.col("quantity")).alias("quantity"))
    wcols = ["customer_id", "metric", "window_start", "events", "quantity"]
    assert rows(got, wcols) == rows(want, wcols)


def test_closed_windows_are_emitted_once_across_a_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    s = Store(spark, root)
    staging, source, out = str(tmp_path / "staging"), str(tmp_path / "src"), str(tmp_path / "out")
    files = split_source(root, "meter_events", [("received_at", "ascending"), ("seq", "ascending")], staging, parts=3)
    os.makedirs(source)
    for i, file in enumerate(files):
        os.link(file, os.path.join(source, f"part-{i}.parquet"))
        paths = S.http_intake(spark, source, s.customer_rows, s.meters, out)
        S.usage_windows(spark, paths["events"], out)
    cols = ["customer_id", "metric", "window_start", "events", "quantity"]
    events = S.read_sink(spark, paths["events"])
    mark = events.agg(F.max("timestamp")).first()[0] - 25 * 3_600_000_000
    hour = F.floor(F.col("timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    want = events.where(hour + 3_600_000_000 <= mark).groupBy(
        "customer_id", "metric", F.timestamp_micros(hour).alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), exact_sum(F.col("quantity")).alias("quantity"))
    closed = rows(spark.read.parquet(f"{out}/closed_windows"), cols)
    assert closed and closed == rows(want, cols)


def test_windows_do_not_depend_on_how_event_files_are_batched(spark, data_dir, tmp_path):
    """Every stored file spans its whole intake batch, so single files arrive far out of order."""
    root = os.path.join(data_dir, "odd")
    s = Store(spark, root)
    staging, source, out = str(tmp_path / "staging"), str(tmp_path / "src"), str(tmp_path / "out")
    files = split_source(root, "meter_events", [("received_at", "ascending"), ("seq", "ascending")], staging, parts=2)
    os.makedirs(source)
    cols = ["customer_id", "metric", "window_start", "window_end", "events", "quantity"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for i, file in enumerate(files):
            os.link(file, os.path.join(source, f"part-{i}.parquet"))
            paths = S.http_intake(spark, source, s.customer_rows, s.meters, out)
            S.usage_windows(spark, paths["events"], out, max_files_per_trigger=1)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert S.read_sink(spark, f"{out}/windows").select("batch_id").distinct().count() >= 8
    S.usage_windows(spark, paths["events"], f"{out}/again")
    want = rows(S.window_usage(spark, f"{out}/again/windows"), cols)
    assert rows(S.window_usage(spark, f"{out}/windows"), cols) == want
    mark = S.read_sink(spark, paths["events"]).select(F.timestamp_micros(F.max("timestamp") - 25 * 3_600_000_000)).first()[0]
    closed = rows(spark.read.parquet(f"{out}/closed_windows"), cols)
    assert closed == [w for w in want if w[3] <= mark] == rows(spark.read.parquet(f"{out}/again/closed_windows"), cols)


def test_live_balances_survive_a_restart(spark, data_dir, tmp_path):
    from meterline.operators.changelog import latest_by_key
    from meterline.operators.usage import active_periods

    root = os.path.join(data_dir, "odd")
    s = Store(spark, root)
    staging, source, out = str(tmp_path / "staging"), str(tmp_path / "src"), str(tmp_path / "out")
    files = split_source(root, "meter_events", "seq", staging)
    os.makedirs(source)
    os.link(files[0], os.path.join(source, "part-0.parquet"))
    paths = S.http_intake(spark, source, s.customer_rows, s.meters, out)
    S.live_balances(spark, paths["events"], s.subscription_rows, s.plans, s.charges, s.tiers, out)
    os.link(files[1], os.path.join(source, "part-1.parquet"))
    S.http_intake(spark, source, s.customer_rows, s.meters, out)
    path = S.live_balances(spark, paths["events"], s.subscription_rows, s.plans, s.charges, s.tiers, out)
    streamed = S.latest_versions(S.read_sink(spark, path), ["subscription_id"])
    currency = latest_by_key(s.plans).select(F.col("id").alias("_pid"), "currency")
    admitted, _ = A.admit_http(s.meter_events, s.customer_rows, s.meters)
    want = S.balances(active_periods(s.subscription_rows), S.period_totals(admitted, active_periods(s.subscription_rows)), s.plans, s.charges, s.tiers, currency)
    touched = want.join(streamed.select(F.col("subscription_id").alias("_s")), F.col("subscription_id") == F.col("_s"),
                        "left_semi")
    cols = ["subscription_id", "balance_cents", "updated_at"]
    assert rows(streamed, cols) == rows(touched, cols)


def test_ids_met_again_in_one_admission_are_stored_once(spark, tmp_path):
    """Four intake batches are admitted together; their events are made up for the test."""
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    customers, meters = spark.sql("SELECT 'c' AS id"), spark.sql("SELECT 'm' AS id")
    for i, ids in enumerate((["a", "b"], ["b", "c"], ["a", "c"], ["b"])):
        spark.createDataFrame([(10 * i + k, e) for k, e in enumerate(ids)], "seq bigint, event_id string").selectExpr(
            "seq", "timestamp_micros(seq) AS received_at", "event_id", "'c' AS customer_id", "'m' AS metric", "1.0D AS quantity",
            "seq AS timestamp", "'{}' AS properties").coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):
        paths = S.http_intake(spark, source, customers, meters, out, max_files_per_trigger=1)
        assert rows(S.read_sink(spark, paths["events"]), ["id", "seq"]) == [("a", 0), ("b", 1), ("c", 11)]
        assert [r.written for r in S.read_sink(spark, paths["progress"]).collect()] == [3]


def test_redelivered_messages_change_nothing_and_need_one_keyed_state(spark, tmp_path):
    """The messages are made up for the test; each file is a batch of its own."""
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    good = '{"event_id":"%s","customer_id":"c","metric":"m","quantity":1,"timestamp":0}'
    for messages in ([("p1", 1, good % "a"), ("p2", 1, "broken")], [("p1", 1, good % "a"), ("p2", 1, "broken"), ("p2", 2, "broken"), ("p3", 1, good % "a")]):
        spark.createDataFrame(messages, "payload_id string, attempt int, body string").selectExpr(
            "payload_id", "'queue' AS channel", "timestamp_micros(0) AS received_at", "attempt", "body").coalesce(1).write.mode("append").parquet(source)
    paths = S.queue_intake(spark, source, out, max_files_per_trigger=1)
    assert rows(S.read_sink(spark, paths["events"]), ["id", "payload_id"]) == [("a", "p1")]
    assert rows(S.read_sink(spark, paths["dead_letters"]), ["payload_id", "attempt"]) == [("p2", 1), ("p2", 2)]
    assert not os.path.exists(f"{out}/_checkpoint/state")


def test_millions_of_ids_met_again_are_not_sent_to_every_task(spark):
    """The count of ids is made up for the test; the rows are few."""
    stored = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "id string, seq bigint").withColumn("batch_id", F.lit(0))
    again = spark.createDataFrame([("a", True), ("c", False)], "again string, new boolean")
    for count, moved in ((2, False), (3_000_000, True)):
        first = S._first_met(stored, again, count, "id", ["seq"])
        assert rows(first, ["id", "seq"]) == [("a", 1), ("b", 3)]
        first.createOrReplaceTempView("first_met")
        assert ("ShuffledHashJoin" in spark.sql("EXPLAIN SELECT * FROM first_met").first()[0]) == moved


def test_first_batch_of_balances_joins_no_earlier_totals(spark, tmp_path):
    earlier = S.stored_by(spark, str(tmp_path / "none"), 0, S.PERIOD_TOTALS)
    periods = spark.createDataFrame([("s",)], "subscription_id string")
    both = periods.join(earlier, "subscription_id", "left")
    assert rows(both, ["subscription_id", "events"]) == [("s", None)]
    both.createOrReplaceTempView("periods_with_totals")
    assert "Join" not in spark.sql("EXPLAIN SELECT * FROM periods_with_totals").first()[0]


def test_submissions_stay_in_place_however_many_customers_there_are(spark, tmp_path, monkeypatch):
    """The submissions are made up for the test. Without broadcasts by size, customers count as too many to send."""
    source = str(tmp_path / "src")
    spark.createDataFrame([(1, "a"), (2, "x"), (3, None), (4, "b"), (5, ""), (6, "x")], "seq bigint, customer_id string").selectExpr(
        "seq", "timestamp_micros(seq) AS received_at", "'e' || seq AS event_id", "customer_id", "'m' AS metric", "1.0D AS quantity",
        "seq AS timestamp", "'{}' AS properties").coalesce(1).write.parquet(source)
    customers, meters = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("",)], "id string"), spark.sql("SELECT 'm' AS id")
    plans, judge = [], A.judge

    def watched(*args, **more):
        judged = judge(*args, **more)
        judged.createOrReplaceTempView("judged")
        plans.append(judged.sparkSession.sql("EXPLAIN SELECT * FROM judged").first()[0].split("InMemoryRelation")[0])
        return judged

    monkeypatch.setattr(A, "judge", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit, moved in ((S.SHARED_IDS, False), (0, True)):
            monkeypatch.setattr(S, "SHARED_IDS", limit)
            paths = S.http_intake(spark, source, customers, meters, str(tmp_path / f"out{limit}"))
            assert rows(S.read_sink(spark, paths["events"]), ["seq"]) == [(1,), (4,)]
            assert rows(S.read_sink(spark, paths["quarantine"]), ["seq", "code", "param"]) == [
                (2, "not_found", "customer_id"), (3, "invalid_event", None), (5, "invalid_event", None), (6, "not_found", "customer_id")]
            assert ("SortMergeJoin" in plans[-1]) == moved
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
