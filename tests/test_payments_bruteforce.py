"""Payment-provider notifications against applying them one by one."""

import os

import pytest

from meterline.plans import lifecycle

from . import bruteforce as BF


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_payment_events(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r.target_type, r.target_id): (r.status, r.plan_id, r.cancelled_at, r.last_event_at.replace(tzinfo=None))
           for r in lifecycle.apply_payment_events(spark, root).collect()}
    want = {k: (a, b, c, d.replace(tzinfo=None)) for k, (a, b, c, d) in BF.apply_payment_events(root).items()}
    assert got == want
