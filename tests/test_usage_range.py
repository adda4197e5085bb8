"""Usage too large to total or price fails its own subscription and no other."""

from pyspark.sql import functions as F

from meterline.operators import billing as B
from meterline.plans.base import AS_OF, admitted_events, store


def test_oversized_quantity_becomes_an_error_row(spark, data_dir):
    s = store(spark, f"{data_dir}/sf0.001")
    events = admitted_events(s)

    def bill(usage):
        return B.plan_pass(usage, s.subscription_rows, s.billing_runs, s.customer_rows, s.plans, s.charges, s.tiers, AS_OF)

    before = bill(events)
    line = before.line_items.where("model = 'per_unit' and amount_cents > 0").orderBy("subscription_id", "metric").first()
    hit = (F.col("customer_id") == line.customer_id) & (F.col("metric") == line.metric)
    for quantity in (1e23, 1e19):  # too many digits for the exact total; too many cents for the price
        after = bill(events.withColumn("quantity", F.when(hit, quantity).otherwise(F.col("quantity"))))
        summary = after.summary.first()
        failed = {e.split(":")[0][4:] for e in summary.errors if e.endswith("usage out of range")}
        assert line.subscription_id in failed
        kept = {tuple(r) for r in before.invoices.collect() if r.subscription_id not in failed}
        assert {tuple(r) for r in after.invoices.collect()} == kept and summary.processed == len(kept)
        assert not failed & {r.subscription_id for r in after.line_items.collect()}
        assert {r.status for r in after.run_log.collect() if r.subscription_id in failed} == {"pending"}


def test_free_usage_never_fails(spark, data_dir):
    s = store(spark, f"{data_dir}/sf0.001")
    events = admitted_events(s)

    def bill(usage, charges):
        free = charges.withColumn("unit_price", F.when(F.col("model") == "tiered", F.col("unit_price")).otherwise(0))
        return B.plan_pass(usage, s.subscription_rows, s.billing_runs, s.customer_rows, s.plans, free, s.tiers, AS_OF)

    untiered = s.charges.where("model <> 'tiered'")
    before, after = bill(events, untiered), bill(events.withColumn("quantity", F.lit(1e23)), untiered)
    amounts = lambda bp: {(r.subscription_id, r.amount_cents) for r in bp.invoices.collect()}
    assert amounts(after) == amounts(before) and not any("range" in e for e in after.summary.first().errors)
