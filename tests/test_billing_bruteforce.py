"""The billing jobs against the plain-Python rules on the sf0.01 and odd tables."""

import os

import pytest

from meterline.plans import billing

from .bruteforce import billing_pass


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pass_matches_plain_rules(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    lines, invoices, errors, skipped = billing_pass(root)
    got_lines = sorted((r.subscription_id, r.charge_id, round(r.quantity, 6), r.amount_cents)
                       for r in billing.price_charges(spark, root).collect())
    assert got_lines == sorted((a, b, round(c, 6), d) for a, b, c, d in lines)
    got_inv = {r.subscription_id: (r.currency, r.amount_cents, r.lines)
               for r in billing.build_invoices(spark, root).collect()}
    assert got_inv == invoices
    summary = billing.billing_summary(spark, root).collect()[0]
    assert (summary.processed, summary.skipped, summary.errors) == (len(invoices), skipped, errors)


def plain(d):
    text = format(d, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


def test_outbox_and_usage_exports(spark, data_dir):
    from decimal import Decimal

    from .bruteforce import admitted, billing_pass, latest, load

    root = os.path.join(data_dir, "sf0.01")
    lines, invoices, _, _ = billing_pass(root)
    outbox = billing.export_invoice_items(spark, root).collect()
    finals = [r for r in outbox if r.kind == "finalize"]
    items = [r for r in outbox if r.kind == "item"]
    assert sorted(r.subscription_id for r in finals) == sorted(invoices)
    invoiced = {(s, c): a for s, c, _, a in lines if s in invoices and a != 0}
    assert {(r.subscription_id, r.charge_id): r.amount_cents for r in items} == invoiced
    assert len({r.idempotency_key for r in outbox}) == len(outbox)
    assert {r.idempotency_key for r in outbox} == {r.idempotency_key for r in billing.export_invoice_items(
        spark, root).collect()}
    subs = latest(load(root, "subscription_rows"))
    sums = {}
    for e in admitted(root):
        for sid in invoices:
            s = subs[sid]
            if e["customer_id"] == s["customer_id"] and s["current_period_start"] <= e["timestamp"] < s["current_period_end"]:
                sums[(sid, e["metric"])] = sums.get((sid, e["metric"]), Decimal(0)) + Decimal(repr(e["quantity"]))
    got = {(r.subscription_id, r.metric): (r.value, r.timestamp) for r in billing.export_meter_events(spark, root)
           .collect()}
    want = {k: (plain(v), subs[k[0]]["current_period_end"] // 1_000_000 - 1) for k, v in sums.items()}
    assert got == want
