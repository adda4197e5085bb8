"""Plan documents and the customer upsert against plain-Python rules."""

import json
import os

import pytest

from meterline.plans import catalog

from . import bruteforce as BF

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_customers(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.id: (r.name, r.email, r.stripe_customer_id, json.loads(r.metadata), r.created_at, r.last_request_id)
           for r in catalog.upsert_customers(spark, root).collect()}
    assert got == BF.upsert_customers(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_plan_documents(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    charges, tiers = BF.flatten(root)
    got = {(r.request_id, r.position): (r.valid, r.code, None if not r.valid else {
        "model": r.model, "metric": r.metric, "unit_price": r.unit_price, "flat_amount": r.flat_amount,
        "package_size": r.package_size, "display": r.display}) for r in catalog.flatten_charges(spark, root).collect()}
    assert got == charges
    got = {(r.request_id, r.charge_position, r.position): (r.up_to, r.unit_price, r.flat_fee)
           for r in catalog.flatten_tiers(spark, root).collect()}
    assert got == tiers
    got = {r.request_id: (r.status, r.code, r.currency, r.interval, r.charges)
           for r in catalog.create_plans(spark, root).collect()}
    assert got == BF.create_plans(root)
