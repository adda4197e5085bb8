"""Admission edges on rows built here, including odd ones (blank ids, nulls, repeats)."""

from datetime import datetime, timezone

from meterline.operators import admission as A
from meterline.sources.tables import CUSTOMER_ROWS, METER_EVENTS, METERS

N_DT = datetime(2026, 5, 1, 12, 0, 0, tzinfo=timezone.utc)
N = int(N_DT.timestamp()) * 1_000_000


def run(spark, rows):
    events = spark.createDataFrame(rows, METER_EVENTS)
    customers = spark.createDataFrame([("c1", "default", "n", "e", "", "{}", 0, 1)], CUSTOMER_ROWS)
    meters = spark.createDataFrame([("m1", "default", "M", "sum", "active", 0, 1),
                                    ("old", "default", "Old", "sum", "archived", 0, 2)], METERS)
    return A.admit_http(events, customers, meters)


def ev(seq, event_id="e", customer="c1", metric="m1", quantity=1.0, ts=N, props=None):
    return (seq, N_DT, event_id, customer, metric, quantity, ts, props)


def test_time_window_edges_are_inclusive(spark):
    admitted, rejected = run(spark, [
        ev(1, "a", ts=N + 60_000_000), ev(2, "b", ts=N - 86_400_000_000),
        ev(3, "c", ts=N + 60_000_001), ev(4, "d", ts=N - 86_400_000_001)])
    assert sorted(r.id for r in admitted.collect()) == ["a", "b"]
    msgs = {r.seq: r.message for r in rejected.collect()}
    assert msgs == {3: f"timestamp {N + 60_000_001} is more than 60 seconds in the future",
                    4: f"timestamp {N - 86_400_000_001} is more than 24 hours in the past"}


def test_first_failed_rule_wins(spark):
    _, rejected = run(spark, [ev(1, "", quantity=None), ev(2, "x", customer="nobody", metric="nothing"),
                              ev(3, "y", metric="nothing")])
    got = {r.seq: (r.code, r.message, r.param) for r in rejected.collect()}
    assert got == {1: ("invalid_event", "event_id is required", None),
                   2: ("not_found", "customer 'nobody' not found", "customer_id"),
                   3: ("not_found", "metric 'nothing' not found", "metric")}


def test_blank_id_and_negative_quantity_pass_and_archived_metric_passes(spark):
    admitted, rejected = run(spark, [ev(1, " ", quantity=-3.0), ev(2, "z", metric="old", quantity=0.0)])
    assert sorted(r.id for r in admitted.collect()) == [" ", "z"]
    assert rejected.count() == 0


def test_lowest_seq_wins_and_repeated_rows_count_once(spark):
    admitted, _ = run(spark, [ev(5, "dup", quantity=2.0), ev(3, "dup", quantity=7.0), ev(3, "dup", quantity=7.0),
                              ev(9, "dup", customer="nobody")])
    rows = admitted.collect()
    assert [(r.id, r.seq, r.quantity) for r in rows] == [("dup", 3, 7.0)]


def test_properties_are_normalized_json(spark):
    import json

    admitted, _ = run(spark, [ev(1, "p", props='{"b": 1, "a": "é"}'), ev(2, "q", props=None),
                              ev(3, "r", props='["a","b"]')])
    got = {r.id: json.loads(r.properties) for r in admitted.collect()}
    assert got == {"p": {"a": "é", "b": 1}, "q": {}, "r": ["a", "b"]}


def test_keep_last_replaces_with_latest_resend(spark):
    events = spark.createDataFrame([ev(5, "dup", quantity=2.0), ev(3, "dup", quantity=7.0)], METER_EVENTS)
    customers = spark.createDataFrame([("c1", "default", "n", "e", "", "{}", 0, 1)], CUSTOMER_ROWS)
    meters = spark.createDataFrame([("m1", "default", "M", "sum", "active", 0, 1)], METERS)
    admitted, _ = A.admit_http(events, customers, meters, keep="last")
    assert [(r.seq, r.quantity) for r in admitted.collect()] == [(5, 2.0)]
