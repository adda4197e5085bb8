"""Billing change notifications between two snapshots built here."""

from meterline.operators.payments import change_feed
from meterline.sources.tables import BILLING_RUNS, INVOICES, SUBSCRIPTION_ROWS


def test_change_feed_types(spark):
    inv_before = spark.createDataFrame([
        ("i1", "default", "c", "s1", "r1", "", "open", "usd", 100, 0, 1, 5, 1),
        ("i2", "default", "c", "s1", "r1", "", "open", "usd", 50, 0, 1, 5, 2)], INVOICES)
    inv_after = spark.createDataFrame([
        ("i1", "default", "c", "s1", "r1", "pi", "paid", "usd", 100, 0, 1, 5, 3),
        ("i2", "default", "c", "s1", "r1", "", "open", "usd", 50, 0, 1, 5, 2),
        ("i3", "default", "c", "s2", "r2", "", "open", "usd", 70, 0, 1, 6, 4)], INVOICES)
    sub_before = spark.createDataFrame([
        ("s1", "default", "c", "p", "active", 0, 1, "", 0, 0, 1),
        ("s2", "default", "c", "p", "active", 0, 1, "", 0, 0, 2)], SUBSCRIPTION_ROWS)
    sub_after = spark.createDataFrame([
        ("s1", "default", "c", "p2", "active", 0, 1, "", 0, 0, 3),
        ("s2", "default", "c", "p", "cancelled", 0, 1, "", 0, 9, 4),
        ("s3", "default", "c", "p", "active", 0, 1, "", 0, 0, 5)], SUBSCRIPTION_ROWS)
    runs_before = spark.createDataFrame([
        ("r1", "default", "c", "s1", "p", 0, 1, "pending", "", 5, 0, 1),
        ("r1c", "default", "c", "s1", "p", 0, 1, "completed", "i1", 5, 6, 2)], BILLING_RUNS)
    runs_after = runs_before.unionByName(spark.createDataFrame([
        ("r2", "default", "c", "s2", "p", 0, 1, "pending", "", 7, 0, 3)], BILLING_RUNS))
    feed = change_feed({"invoices": inv_before, "subscriptions": sub_before, "billing_runs": runs_before},
                       {"invoices": inv_after, "subscriptions": sub_after, "billing_runs": runs_after}, created_at=99)
    got = sorted((r.type, r.object_id) for r in feed.collect())
    assert got == [("billing_run.failed", "r2"), ("invoice.created", "i3"), ("invoice.paid", "i1"),
                   ("subscription.cancelled", "s2"), ("subscription.created", "s3"),
                   ("subscription.updated", "s1")]
    assert feed.select("id").distinct().count() == 6
    assert {r.created_at for r in feed.collect()} == {99}
