"""Live pricing of active periods by model against the plain-Python rules."""

import os

import pytest

from meterline.plans import usage

from . import bruteforce as BF


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_by_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = BF.live_lines(root)

    def of(model):
        return {k: v for k, v in want.items() if v[0] == model}

    got = {(r.subscription_id, r.charge_id): r.amount_cents for r in usage.price_flat(spark, root).collect()}
    assert got == {k: v[2] for k, v in of("flat").items()}
    for model, job in [("per_unit", usage.price_per_unit), ("hybrid", usage.price_hybrid)]:
        got = {(r.subscription_id, r.charge_id): (round(r.quantity, 6), r.amount_cents)
               for r in job(spark, root).collect()}
        assert got == {k: (round(v[1], 6), v[2]) for k, v in of(model).items()}
    got = {(r.subscription_id, r.charge_id): (round(r.quantity, 6), r.tiers_used, r.amount_cents)
           for r in usage.price_tiered(spark, root).collect()}
    assert got == {k: (round(v[1], 6), v[3], v[2]) for k, v in of("tiered").items()}
    got = {(r.subscription_id, r.charge_id): r.amount_cents for r in usage.price_package(spark, root).collect()}
    assert got == {k: v[2] for k, v in of("package").items()}
