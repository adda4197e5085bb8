"""Bulk catalog requests against applying them one by one in plain Python."""

import json
import os

import pytest

from meterline.plans import catalog

from . import bruteforce as BF

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_create_customers(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.request_id: (r.id, r.status, r.code) for r in catalog.create_customers(spark, root).collect()}
    assert got == BF.create_customers(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_patch_customers(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.request_id: (r.status, r.code, r.name, r.email, None if r.metadata is None else json.loads(r.metadata))
           for r in catalog.patch_customers(spark, root).collect()}
    assert got == BF.patch_customers(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_metric_and_plan_requests(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.request_id: (r.status, r.code) for r in catalog.create_metrics(spark, root).collect()}
    assert got == BF.create_metrics(root)
    got = {r.request_id: (r.status, r.code) for r in catalog.archive_metrics(spark, root).collect()}
    assert got == BF.archive(root, "meters", "archive_metric", lambda s: s == "active", "metric_not_found")
    got = {r.request_id: (r.status, r.code) for r in catalog.archive_plans(spark, root).collect()}
    assert got == BF.archive(root, "plans", "archive_plan", lambda s: s != "archived", "not_found")


@pytest.mark.parametrize("folder", FOLDERS)
def test_subscription_requests(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.request_id: (r.status, r.code, r.current_period_end)
           for r in catalog.create_subscriptions(spark, root).collect()}
    assert got == BF.create_subscriptions(root)
    got = {r.request_id: (r.status, r.code, r.cancelled_at) for r in catalog.cancel_subscriptions(spark, root).collect()}
    assert got == BF.cancel_subscriptions(root)
    got = {r.request_id: (r.status, r.code, r.plan_id) for r in catalog.change_plan(spark, root).collect()}
    assert got == BF.change_plan(root)
