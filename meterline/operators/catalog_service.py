"""The catalog service as one batch: every request kind applied in request-id order,
with each request judged against the state left by the requests before it.

Cross-kind dependencies are resolved with per-key "event ids": for each customer,
plan and subscription the request id that created it, archived it or cancelled it in
this batch. A request sees an effect when that id is below its own. All state is
joined by key, so no key's history is folded in one place beyond its own requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ANNUAL_MICROS, DEFAULT_TENANT, MONTHLY_MICROS, work_dir
from ..functions.ids import stable_id
from . import catalog as C
from .changelog import latest_by_key


@dataclass
class CatalogBatch:
    outcomes: DataFrame          # request_id, kind, target, status, code
    versions: dict               # table name -> new rows in its stored schema


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate table in the checkpoint folder."""
    return df.checkpoint(eager=True)


def _seq() -> Column:
    return F.unix_micros(F.col("received_at"))


def _before(event_rid: str) -> Column:
    return F.col(event_rid).isNotNull() & (F.col(event_rid) < F.col("request_id"))


def _first_valid(rows: DataFrame, key: str, valid: Column, name: str) -> DataFrame:
    """key -> smallest request id among rows satisfying ``valid``."""
    return rows.where(valid).groupBy(F.col(key).alias(f"_{name}_key")).agg(F.min("request_id").alias(name))


def in_arrival_order(*logs: DataFrame) -> DataFrame:
    """Requests of several logs as one batch, renumbered in order of arrival; each log's own
    ``request_id`` orders requests of one instant. Holds up to 4,096 of them in a microsecond."""
    every = logs[0]
    for log in logs[1:]:
        every = every.unionByName(log)
    tie = F.row_number().over(Window.partitionBy("received_at").orderBy("request_id")) - 1
    return every.withColumn("request_id", F.unix_micros("received_at") * 4096 + tie)


def _last_of_instant(rows: DataFrame) -> DataFrame:
    """Of versions that requests of one instant gave a row, the last; without ``request_id``."""
    keys = ["id", "seq"]
    values = [c for c in rows.columns if c not in (*keys, "request_id")]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "request_id").alias("_last")).select(*keys, "_last.*")
    return last.select(*[c for c in rows.columns if c != "request_id"])


def apply_all(requests: DataFrame, customer_rows: DataFrame, meters: DataFrame, plans: DataFrame,
              charges_stored: DataFrame, subscription_rows: DataFrame, tenant: str = DEFAULT_TENANT) -> CatalogBatch:
    """Apply every request of the batch in request order; returns per-request outcomes and the new row versions
    of each catalog table."""
    # The request batch and the per-key state derived from it are small next to events
    # and reused by many branches: each is written once to the shared checkpoint folder,
    # which also keeps the plans of later steps short.
    work_dir(requests.sparkSession)
    req = _cut(requests.select("request_id", "received_at", "kind", "target_id", "body"))
    # --- customers: creates judged against stored ids and earlier creates; patches apply
    # once the id exists.
    created_c = _cut(C.create_customers(req, customer_rows).join(req.select("request_id", "received_at"),
                                                            "request_id"))
    ok_c = created_c.where(F.col("status") == "created")
    c_created = ok_c.select(F.col("id").alias("_cc_key"), F.col("request_id").alias("_c_created"))
    stored_c = _cut(latest_by_key(customer_rows))
    patches = C._patch_values(C.requests_of(req, "patch_customer"))
    patches = (patches.join(stored_c.select(F.col("id").alias("_sc")), F.col("target_id") == F.col("_sc"), "left")
               .join(c_created, F.col("target_id") == F.col("_cc_key"), "left"))
    p_ok = F.col("_sc").isNotNull() | _before("_c_created")
    patches = patches.withColumn("_ok", p_ok)
    base_c = stored_c.select("id", "name", "email", "stripe_customer_id", "metadata", "created_at").unionByName(
        ok_c.select("id", "name", "email", "stripe_customer_id", "metadata", "created_at"))
    applied = patches.where("_ok").join(base_c, F.col("target_id") == F.col("id"))
    w = Window.partitionBy("target_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    after = (applied.withColumn("name", F.coalesce(F.last("_name", True).over(w), F.col("name")))
             .withColumn("email", F.coalesce(F.last("_email", True).over(w), F.col("email")))
             .withColumn("metadata", F.coalesce(F.last("_meta", True).over(w), F.col("metadata"))))
    cust_versions = ok_c.select("id", F.lit(tenant).alias("tenant_id"), "name", "email", "stripe_customer_id",
                                "metadata", "created_at", _seq().alias("seq"), "request_id").unionByName(
        after.select("id", F.lit(tenant).alias("tenant_id"), "name", "email", "stripe_customer_id", "metadata",
                     "created_at", _seq().alias("seq"), "request_id"))
    outcomes = [created_c.select("request_id", F.col("id").alias("target"), "status", "code"),
                patches.select("request_id", F.col("target_id").alias("target"),
                               F.when(F.col("_ok"), "applied").otherwise("rejected").alias("status"),
                               F.when(~F.col("_ok"), F.lit("not_found")).alias("code"))]
    # --- metrics: creates, then archives of metrics active at the time of the request.
    created_m = C.create_metrics(req, meters)
    ok_m = created_m.where(F.col("status") == "created").join(req.select("request_id", "received_at"), "request_id")
    stored_m = latest_by_key(meters)
    m_versions_created = ok_m.select("id", F.lit(tenant).alias("tenant_id"), "display", "aggregation",
                                     F.lit("active").alias("status"), "created_at", _seq().alias("seq"), "request_id")
    m_arch, m_arch_versions = _archives(req, "archive_metric", stored_m, ok_m, "metric_not_found",
                                        F.col("_status") == "active", tenant,
                                        ["display", "aggregation"])
    outcomes += [created_m.select("request_id", F.col("id").alias("target"), "status", "code"), m_arch]
    # --- plans, their charges and tiers.
    created_p = _cut(C.create_plans(req, plans).join(req.select("request_id", "received_at"), "request_id"))
    ok_p = created_p.where(F.col("status") == "created")
    stored_p = _cut(latest_by_key(plans))
    p_versions_created = ok_p.select(F.col("plan_id").alias("id"), F.lit(tenant).alias("tenant_id"), "name",
                                     F.lit("active").alias("status"), "currency", "interval", "created_at",
                                     _seq().alias("seq"), "request_id")
    ok_p_ids = ok_p.select(F.col("request_id").alias("_pr"), F.col("plan_id").alias("_pp"), "received_at")
    fl = C.flatten_charges(req).where("valid").join(ok_p_ids, F.col("request_id") == F.col("_pr"))
    charge_id = stable_id(F.col("_pp"), F.lpad(F.col("position").cast("string"), 4, "0"))
    charge_versions = fl.select(charge_id.alias("id"), F.lit(tenant).alias("tenant_id"),
                                F.col("_pp").alias("plan_id"), "metric", "model", "unit_price", "flat_amount",
                                "package_size", "display", _seq().alias("seq"))
    ft = C.flatten_tiers(req).join(ok_p_ids, F.col("request_id") == F.col("_pr"))
    tier_charge = stable_id(F.col("_pp"), F.lpad(F.col("charge_position").cast("string"), 4, "0"))
    tier_versions = ft.select(stable_id(tier_charge, F.col("position")).alias("id"), F.lit(tenant).alias("tenant_id"),
                              tier_charge.alias("charge_id"), "up_to", "unit_price", "flat_fee", "position",
                              _seq().alias("seq"))
    ok_p_named = ok_p.select(F.col("plan_id").alias("id"), "name", "currency", "interval", "created_at",
                             "request_id", "received_at")
    p_arch, p_arch_versions = _archives(req, "archive_plan", stored_p, ok_p_named, "not_found",
                                        F.col("_status") != "archived", tenant, ["name", "currency", "interval"])
    p_arch = _cut(p_arch)
    outcomes += [created_p.select("request_id", F.col("plan_id").alias("target"), "status", "code"), p_arch]
    # Plan state as of a request: exists (stored, or created earlier), archived (stored
    # archived, or archived earlier), interval.
    p_created = ok_p.select(F.col("plan_id").alias("_pc_key"), F.col("request_id").alias("_p_created"),
                            F.col("interval").alias("_p_int_new"))
    p_archived = p_arch.where(F.col("status") == "archived").select(
        F.col("target").alias("_pa_key"), F.col("request_id").alias("_p_archived"))
    stored_p_state = stored_p.select(F.col("id").alias("_ps_key"), F.col("status").alias("_p_status"),
                                     F.col("interval").alias("_p_int"))

    def with_plan_state(rows: DataFrame, plan_col: str) -> DataFrame:
        out = (rows.join(stored_p_state, F.col(plan_col) == F.col("_ps_key"), "left")
               .join(p_created, F.col(plan_col) == F.col("_pc_key"), "left")
               .join(p_archived, F.col(plan_col) == F.col("_pa_key"), "left"))
        return (out.withColumn("_plan_exists", F.col("_ps_key").isNotNull() | _before("_p_created"))
                .withColumn("_plan_archived", (F.col("_p_status") == "archived") | _before("_p_archived"))
                .withColumn("_plan_interval", F.coalesce("_p_int", "_p_int_new"))
                .drop("_ps_key", "_pc_key", "_pa_key", "_p_status", "_p_int", "_p_int_new", "_p_created",
                      "_p_archived"))

    # --- subscriptions: creates, plan changes and cancellations in order.
    stored_c_ids = customer_rows.select(F.col("id").alias("_sc_key")).distinct()
    sreq = C.requests_of(req, "create_subscription").select(
        "request_id", "received_at", C.text("id").alias("id"), C.text("customer_id").alias("customer_id"),
        C.text("plan_id").alias("plan_id"), C.text("stripe_subscription_id").alias("_stripe"))
    sreq = (sreq.join(stored_c_ids, F.col("customer_id") == F.col("_sc_key"), "left")
            .join(c_created, F.col("customer_id") == F.col("_cc_key"), "left"))
    sreq = with_plan_state(sreq.withColumn("_cust", F.col("_sc_key").isNotNull() | _before("_c_created")),
                           "plan_id")
    stored_s = _cut(latest_by_key(subscription_rows))
    sreq = C.flag_in(sreq, subscription_rows.select("id").distinct(), "id", "_exists")
    pre = C.first_failure(
        (C.blank(F.col("id")), "missing_field"), (C.blank(F.col("customer_id")), "missing_field"),
        (C.blank(F.col("plan_id")), "missing_field"), (~F.col("_cust"), "not_found"),
        (~F.col("_plan_exists"), "not_found"), (F.col("_plan_archived"), "plan_archived"))
    sreq = _cut(sreq.withColumn("_pre", pre).withColumn(
        "_created", C.first_in_batch(F.col("_pre").isNull() & ~F.col("_exists"), "id")))
    s_code = F.coalesce(F.col("_pre"), F.when(~F.col("_created"), F.lit("already_exists")))
    outcomes.append(sreq.select("request_id", F.col("id").alias("target"),
                                F.when(F.col("_created"), "created").otherwise("rejected").alias("status"),
                                s_code.alias("code")))
    length = F.when(F.col("_plan_interval") == "annual", F.lit(ANNUAL_MICROS)).otherwise(F.lit(MONTHLY_MICROS))
    new_subs = sreq.where("_created").select(
        "id", F.lit(tenant).alias("tenant_id"), "customer_id", "plan_id", F.lit("active").alias("status"),
        _seq().alias("current_period_start"), (_seq() + length).alias("current_period_end"),
        F.when(C.blank(F.col("_stripe")), F.lit("")).otherwise(F.col("_stripe")).alias("stripe_subscription_id"),
        _seq().alias("created_at"), F.lit(0).cast("bigint").alias("cancelled_at"), _seq().alias("seq"),
        "request_id")
    base_s = stored_s.withColumn("request_id", F.lit(None).cast("bigint")).select(*new_subs.columns).unionByName(
        new_subs)
    s_created = new_subs.select(F.col("id").alias("_scr_key"), F.col("request_id").alias("_s_created"))
    # Cancellations: the first one after the subscription exists and while it is live.
    cancels = C.requests_of(req, "cancel_subscription").select(
        "request_id", "received_at", "target_id", C.text("effective").alias("_effective"))
    cancels = (cancels.join(stored_s.select(F.col("id").alias("_ss"), F.col("status").alias("_s_status")),
                            F.col("target_id") == F.col("_ss"), "left")
               .join(s_created, F.col("target_id") == F.col("_scr_key"), "left"))
    exists = F.col("_ss").isNotNull() | _before("_s_created")
    cancels = _cut(cancels.withColumn("_exists", exists).withColumn(
        "_first", C.first_in_batch(exists & F.coalesce(F.col("_s_status") != "cancelled", F.lit(True)),
                                   "target_id")))
    c_code = C.first_failure((~F.col("_exists"), "not_found"), (~F.col("_first"), "already_cancelled"))
    outcomes.append(cancels.select("request_id", F.col("target_id").alias("target"),
                                   F.when(c_code.isNull(), "cancelled").otherwise("rejected").alias("status"),
                                   c_code.alias("code")))
    s_cancelled = cancels.where(c_code.isNull()).select(F.col("target_id").alias("_sx_key"),
                                                        F.col("request_id").alias("_s_cancelled"))
    changes = C.requests_of(req, "change_plan").select("request_id", "received_at", "target_id",
                                                      C.text("plan_id").alias("_new_plan"))
    changes = (changes.join(stored_s.select(F.col("id").alias("_ss"), F.col("status").alias("_s_status")),
                            F.col("target_id") == F.col("_ss"), "left")
               .join(s_created, F.col("target_id") == F.col("_scr_key"), "left")
               .join(s_cancelled, F.col("target_id") == F.col("_sx_key"), "left"))
    changes = _cut(with_plan_state(changes, "_new_plan"))
    ch_code = C.first_failure(
        (~(F.col("_ss").isNotNull() | _before("_s_created")), "not_found"),
        ((F.col("_s_status") == "cancelled") | _before("_s_cancelled"), "subscription_cancelled"),
        (C.blank(F.col("_new_plan")), "missing_field"), (~F.col("_plan_exists"), "not_found"),
        (F.col("_plan_archived"), "plan_archived"))
    outcomes.append(changes.select("request_id", F.col("target_id").alias("target"),
                                   F.when(ch_code.isNull(), "applied").otherwise("rejected").alias("status"),
                                   ch_code.alias("code")))
    # Subscription versions after each applied change or cancellation.
    events = (changes.where(ch_code.isNull()).select("request_id", "received_at", "target_id",
                                                     F.col("_new_plan").alias("_plan"),
                                                     F.lit(None).cast("bigint").alias("_cancel_at"))
              .unionByName(cancels.where(c_code.isNull()).join(
                  base_s.select(F.col("id").alias("_b"), F.col("current_period_end").alias("_end")),
                  F.col("target_id") == F.col("_b")).select(
                  "request_id", "received_at", "target_id", F.lit(None).cast("string").alias("_plan"),
                  F.when(F.col("_effective") == "immediately", _seq()).otherwise(F.col("_end")).alias("_cancel_at"))))
    ws = Window.partitionBy("target_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    sv = (events.join(base_s.drop("request_id", "seq"), F.col("target_id") == F.col("id"))
          .withColumn("plan_id", F.coalesce(F.last("_plan", True).over(ws), F.col("plan_id")))
          .withColumn("_cx", F.last("_cancel_at", True).over(ws))
          .withColumn("status", F.when(F.col("_cx").isNotNull(), F.lit("cancelled")).otherwise(F.col("status")))
          .withColumn("cancelled_at", F.coalesce("_cx", "cancelled_at")))
    sub_versions = new_subs.unionByName(
        sv.select(*[c for c in new_subs.columns if c not in ("seq", "request_id")], _seq().alias("seq"), "request_id"))
    # Lookups see the batch as it stands: customers created earlier are found; a metric is
    # found while active (stored active or created earlier) and not archived earlier.
    m_created = ok_m.select(F.col("id").alias("_mc_key"), F.col("request_id").alias("_m_created"))
    m_archived = m_arch.where(F.col("status") == "archived").select(
        F.col("target").alias("_ma_key"), F.col("request_id").alias("_m_archived"))
    looks = req.where(F.col("kind").isin("get_customer", "get_metric")).select("request_id", "kind", "target_id")
    looks = (looks.join(stored_c.select(F.col("id").alias("_lc")), F.col("target_id") == F.col("_lc"), "left")
             .join(c_created, F.col("target_id") == F.col("_cc_key"), "left")
             .join(stored_m.select(F.col("id").alias("_lm"), F.col("status").alias("_lm_status")),
                   F.col("target_id") == F.col("_lm"), "left")
             .join(m_created, F.col("target_id") == F.col("_mc_key"), "left")
             .join(m_archived, F.col("target_id") == F.col("_ma_key"), "left"))
    cust_found = F.col("_lc").isNotNull() | _before("_c_created")
    metric_found = (((F.col("_lm_status") == "active") | _before("_m_created"))
                    & ~F.coalesce(_before("_m_archived"), F.lit(False)))
    found = F.coalesce(F.when(F.col("kind") == "get_customer", cust_found).otherwise(metric_found), F.lit(False))
    outcomes.append(looks.select("request_id", F.col("target_id").alias("target"),
                                 F.when(found, "found").otherwise("rejected").alias("status"),
                                 F.when(~found, F.lit("not_found")).alias("code")))
    kinds = req.select("request_id", "kind")
    all_out = outcomes[0]
    for o in outcomes[1:]:
        all_out = all_out.unionByName(o)
    versions = {"customer_rows": cust_versions, "meters": m_versions_created.unionByName(m_arch_versions),
                "plans": p_versions_created.unionByName(p_arch_versions), "subscription_rows": sub_versions}
    versions = {name: _last_of_instant(rows) for name, rows in versions.items()} | {"charges": charge_versions, "tiers": tier_versions}
    return CatalogBatch(kinds.join(all_out, "request_id").select("request_id", "kind", "target", "status", "code"),
                        versions)


def _archives(req: DataFrame, kind: str, stored: DataFrame, created: DataFrame, reject: str,
              archivable: Column, tenant: str, fields: list[str]):
    """Archive requests against stored rows and rows created earlier in the batch."""
    a = req.where(F.col("kind") == kind).select("request_id", "received_at", "target_id")
    st = stored.select(F.col("id").alias("_s_key"), F.col("status").alias("_status"), *fields, "created_at")
    cr = created.select(F.col("id").alias("_c_key"), F.col("request_id").alias("_c_rid"),
                        *[F.col(f).alias(f"_c_{f}") for f in fields], F.col("created_at").alias("_c_created_at"))
    j = a.join(st, F.col("target_id") == F.col("_s_key"), "left").join(cr, F.col("target_id") == F.col("_c_key"),
                                                                          "left")
    ok_now = (F.col("_s_key").isNotNull() & archivable) | (F.col("_s_key").isNull() & _before("_c_rid"))
    j = j.withColumn("_ok", C.first_in_batch(F.coalesce(ok_now, F.lit(False)), "target_id"))
    outcome = j.select("request_id", F.col("target_id").alias("target"),
                       F.when(F.col("_ok"), "archived").otherwise("rejected").alias("status"),
                       F.when(~F.col("_ok"), F.lit(reject)).alias("code"))
    versions = j.where("_ok").select(
        F.col("target_id").alias("id"), F.lit(tenant).alias("tenant_id"),
        *[F.coalesce(F.col(f), F.col(f"_c_{f}")).alias(f) for f in fields],
        F.lit("archived").alias("status"), F.coalesce("created_at", "_c_created_at").alias("created_at"),
        _seq().alias("seq"), "request_id")
    return outcome, versions
