"""JSON-lines reader and writer, flush-mode usage records and the latency report, on
rows built here (made up for the test)."""

import json
import math


from meterline.operators.exports import usage_flush_records
from meterline.operators.reports import latency_report
from meterline.sources.jsonlines import load_event_json, read_event_json, to_json_lines


def test_read_event_json_types(spark, tmp_path):
    path = tmp_path / "events.jsonl"
    lines = ['{"event_id": "a", "customer_id": "c", "metric": "m", "quantity": 1.5, "timestamp": 10, "x": 1}',
             '{"event_id": 7, "quantity": 1}', '{"quantity": NaN}', 'not json', '[1, 2]',
             '{"event_id": "b", "properties": {"k": "v"}, "timestamp": 1.0}', '{"event_id": "c", "quantity": "2"}']
    path.write_text("\n".join(lines) + "\n")
    got = [(r.readable, r.event_id, r.quantity, r.timestamp, r.properties)
           for r in read_event_json(spark, str(path)).orderBy("line").collect()]
    assert got == [(True, "a", 1.5, 10, None), (False, None, None, None, None), (False, None, None, None, None),
                   (False, None, None, None, None), (False, None, None, None, None),
                   (False, None, None, None, None), (False, None, None, None, None)]


def test_load_event_json_sets_unreadable_lines_aside(spark, tmp_path):
    path, out = tmp_path / "events.jsonl", str(tmp_path / "loaded")
    good = '{"event_id": " \u00c4 b", "quantity": 2, "properties": {"k": [1, null]}, "client": "sdk"}'
    path.write_text("\n".join([good, good, good[:-1], '{"event_id": "n", "properties": null}', "{}"]) + "\n", encoding="utf-8")
    got = sorted(map(str, (tuple(r) for r in load_event_json(spark, str(path), out).collect())))
    event = (" \u00c4 b", None, None, 2.0, None, '{"k":[1,null]}')
    assert got == sorted(map(str, [event, event, ("n", *[None] * 5), (None,) * 6]))
    assert [r.text for r in spark.read.parquet(f"{out}/readable=false").collect()] == [good[:-1]]


def test_json_lines_keep_nulls(spark):
    df = spark.createDataFrame([("x", None, 3)], "a string, b string, c bigint")
    assert json.loads(to_json_lines(df).collect()[0].json) == {"a": "x", "b": None, "c": 3}


def test_hourly_flush(spark):
    events = spark.createDataFrame([("c1", "m", 1.25, 3_600_000_000 + 5), ("c1", "m", 2.0, 3_600_000_000 + 9),
                                    ("c1", "m", 4.0, 7_200_000_000)],
                                   "customer_id string, metric string, quantity double, timestamp bigint")
    periods = spark.createDataFrame([("s1", "c1", 0, 10_000_000_000)],
                                    "subscription_id string, customer_id string, period_start bigint, period_end bigint")
    customers = spark.createDataFrame([("c1", "pc_1", 1)], "id string, stripe_customer_id string, seq bigint")
    got = sorted((r.value, r.timestamp) for r in usage_flush_records(events, periods, customers).collect())
    assert got == [("3.25", 7_199), ("4", 10_799)]


def test_latency_report_nearest_rank(spark):
    rows = [(i, "/a", float(i), 200 if i % 10 else 500) for i in range(1, 101)] + [(101, "/b", 5.0, 200)] * 2
    df = spark.createDataFrame(rows, "sample_id bigint, endpoint string, elapsed_ms double, status int")
    got = {r.endpoint: r for r in latency_report(df, 10.0).collect()}
    a = got["/a"]
    assert (a.p50_ms, a.p95_ms, a.p99_ms, a.ok, a.err) == (50.0, 95.0, 99.0, 90, 10)
    assert math.isclose(got["TOTAL"].req_per_sec, 10.1)
    assert {r.endpoint for r in latency_report(df.where("endpoint = '/b'"), 10.0).collect()} == {"/b"}
    assert got["/b"].p99_ms == 5.0
