"""Catalog changes applied in bulk: customers, metrics, plans, charges, tiers and
subscriptions.

Requests arrive as rows ``(request_id, received_at, kind, target_id, body)`` with a
JSON body, and are applied as one batch in ``request_id`` order. Each rule list is
checked in order and the first failure names the request's code. Where a later
request depends on an earlier one of the same batch (an id created twice, a metric
archived twice) the dependency is a window over the key ordered by request id, so
the batch never passes through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ANNUAL_MICROS, MONTHLY_MICROS
from ..functions import jsonfns as J
from .changelog import existing_ids, latest_by_key

AGGREGATION_KINDS = ("sum", "count", "max", "unique_count")
CHARGE_MODELS = ("flat", "per_unit", "tiered", "package", "hybrid")


def requests_of(catalog_requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds with their parsed body as column ``v``."""
    return (catalog_requests.where(F.col("kind").isin(*kinds))
            .withColumn("v", J.parse(F.col("body"))))


def text(name: str) -> Column:
    """Body member as text (numbers rendered as text); null when absent or JSON null."""
    return F.try_variant_get(F.col("v"), f"$.{name}", "string")


def number(v: Column, name: str) -> Column:
    """Member of a VARIANT as bigint (null when absent, null or not a number)."""
    return F.try_variant_get(v, f"$.{name}", "bigint")


def blank(c: Column) -> Column:
    """True for null or the empty string (no trimming)."""
    return c.isNull() | (c == "")


def micros(ts: Column) -> Column:
    """A timestamp column as Unix microseconds."""
    return F.unix_micros(ts)


def first_failure(*rules: tuple[Column, str]) -> Column:
    """Code of the first rule whose condition holds, else null."""
    expr = F.lit(None).cast("string")
    for cond, code in reversed(rules):
        expr = F.when(cond, F.lit(code)).otherwise(expr)
    return expr


def flag_in(rows: DataFrame, ids: DataFrame, left_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``rows[left_key]`` is one of ``ids.id``."""
    marked = ids.select(F.col("id").alias(f"_{flag}_id"), F.lit(True).alias(flag))
    out = rows.join(marked, F.col(left_key) == F.col(f"_{flag}_id"), "left").drop(f"_{flag}_id")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_in_batch(eligible: Column, key: str) -> Column:
    """True for the earliest eligible request of each key value."""
    w = Window.partitionBy(key, eligible).orderBy("request_id")
    return eligible & (F.row_number().over(w) == 1)


# --- customers ---------------------------------------------------------------


def metadata_text(v: Column) -> Column:
    """JSON text of the metadata member, ``{}`` when absent or null."""
    m = J.member(v, "metadata")
    return F.when(J.absent_or_null(m), F.lit("{}")).otherwise(J.to_text(m))


def create_customers(catalog_requests: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Outcome of every create_customer request, with the created row's fields."""
    reqs = requests_of(catalog_requests, "create_customer").select(
        "request_id", "received_at", text("id").alias("id"), text("name").alias("name"),
        text("email").alias("email"), text("stripe_customer_id").alias("_stripe"),
        metadata_text(F.col("v")).alias("_meta"))
    reqs = flag_in(reqs, existing_ids(customer_rows), "id", "_exists")
    missing = first_failure((blank(F.col("id")), "missing_field"), (blank(F.col("name")), "missing_field"),
                            (blank(F.col("email")), "missing_field"))
    reqs = reqs.withColumn("_missing", missing)
    eligible = F.col("_missing").isNull() & ~F.col("_exists")
    reqs = reqs.withColumn("_created", first_in_batch(eligible, "id"))
    code = F.coalesce(F.col("_missing"), F.when(~F.col("_created"), F.lit("already_exists")))
    ok = F.col("_created")
    return reqs.select(
        "request_id", "id", F.when(ok, "created").otherwise("rejected").alias("status"), code.alias("code"),
        F.when(ok, F.col("name")).alias("name"), F.when(ok, F.col("email")).alias("email"),
        F.when(ok, F.when(blank(F.col("_stripe")), F.lit("")).otherwise(F.col("_stripe")))
        .alias("stripe_customer_id"),
        F.when(ok, F.col("_meta")).alias("metadata"),
        F.when(ok, micros(F.col("received_at"))).alias("created_at"))


def _patch_values(reqs: DataFrame) -> DataFrame:
    name = J.member(F.col("v"), "name")
    email = J.member(F.col("v"), "email")
    meta = J.member(F.col("v"), "metadata")

    def nonempty(m: Column) -> Column:
        return F.when(J.is_string(m) & (J.as_string(m) != ""), J.as_string(m))

    return (reqs.withColumn("_name", nonempty(name)).withColumn("_email", nonempty(email))
            .withColumn("_meta", F.when(~J.absent_or_null(meta), J.to_text(meta))))


def patch_customers(catalog_requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Outcome of every patch_customer request against the current customers, with the
    customer's profile right after it. Later patches build on earlier ones."""
    reqs = _patch_values(requests_of(catalog_requests, "patch_customer"))
    base = customers.select(F.col("id").alias("_cid"), F.col("name").alias("_b_name"),
                            F.col("email").alias("_b_email"), F.col("stripe_customer_id").alias("_b_stripe"),
                            F.col("metadata").alias("_b_meta"))
    j = reqs.join(base, F.col("target_id") == F.col("_cid"), "left")
    ok = F.col("_cid").isNotNull()
    w = Window.partitionBy("target_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)

    def after(value: str, base_col: str) -> Column:
        return F.coalesce(F.last(F.col(value), ignorenulls=True).over(w), F.col(base_col))

    return j.select(
        "request_id", "target_id", F.when(ok, "applied").otherwise("rejected").alias("status"),
        F.when(~ok, F.lit("not_found")).alias("code"),
        F.when(ok, after("_name", "_b_name")).alias("name"),
        F.when(ok, after("_email", "_b_email")).alias("email"),
        F.when(ok, F.col("_b_stripe")).alias("stripe_customer_id"),
        F.when(ok, after("_meta", "_b_meta")).alias("metadata"))


def upsert_customers(catalog_requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Apply creates and patches together, in request order, to the current customers.

    Per id, the table "as it stands" at a request is: the current row if the id was
    stored, else the first valid creation before it. So a create succeeds when the id
    is neither stored nor created earlier; a patch applies when the id is stored or was
    created earlier. The final profile is the base row overlaid by the last non-empty
    value of each applied patch.
    """
    creates = create_customers(catalog_requests, customers.select("id")) \
        .where(F.col("status") == "created").select(
            F.col("id").alias("_id"), F.col("request_id").alias("_create_rid"), "name", "email",
            "stripe_customer_id", "metadata", "created_at")
    # A create rejected only because an earlier create of the batch won is still a
    # rejection here, so the winning create is the first valid one.
    base = customers.select(F.col("id").alias("_id"), F.lit(None).cast("bigint").alias("_create_rid"), "name",
                            "email", "stripe_customer_id", "metadata", "created_at")
    start = base.unionByName(creates)
    patches = _patch_values(requests_of(catalog_requests, "patch_customer")).select(
        F.col("target_id").alias("_pid"), F.col("request_id").alias("_prid"), "_name", "_email", "_meta")
    j = patches.join(start.select("_id", "_create_rid"), F.col("_pid") == F.col("_id"), "inner")
    applied = j.where(F.col("_create_rid").isNull() | (F.col("_create_rid") < F.col("_prid")))
    last = applied.groupBy(F.col("_pid").alias("_lid")).agg(
        F.max_by("_name", F.when(F.col("_name").isNotNull(), F.col("_prid"))).alias("_p_name"),
        F.max_by("_email", F.when(F.col("_email").isNotNull(), F.col("_prid"))).alias("_p_email"),
        F.max_by("_meta", F.when(F.col("_meta").isNotNull(), F.col("_prid"))).alias("_p_meta"),
        F.max("_prid").alias("_p_last"))
    out = start.join(last, F.col("_id") == F.col("_lid"), "left")
    return out.select(
        F.col("_id").alias("id"), F.coalesce("_p_name", "name").alias("name"),
        F.coalesce("_p_email", "email").alias("email"), "stripe_customer_id",
        F.coalesce("_p_meta", "metadata").alias("metadata"), "created_at",
        F.greatest(F.col("_p_last"), F.col("_create_rid")).alias("last_request_id"))


def lookup_by_id(catalog_requests: DataFrame, customer_rows: DataFrame, meters: DataFrame) -> DataFrame:
    """Answer get_customer and get_metric requests; archived metrics are not found."""
    reqs = catalog_requests.where(F.col("kind").isin("get_customer", "get_metric")).select(
        "request_id", "kind", "target_id")
    cust = latest_by_key(customer_rows).select(F.col("id").alias("_c"), F.col("name").alias("_cl"))
    mets = latest_by_key(meters).where(F.col("status") == "active").select(
        F.col("id").alias("_m"), F.col("display").alias("_ml"))
    j = (reqs.join(cust, (F.col("kind") == "get_customer") & (F.col("target_id") == F.col("_c")), "left")
         .join(mets, (F.col("kind") == "get_metric") & (F.col("target_id") == F.col("_m")), "left"))
    found = F.col("_c").isNotNull() | F.col("_m").isNotNull()
    return j.select("request_id", "kind", "target_id", found.alias("found"),
                    F.coalesce("_cl", "_ml").alias("label"))


# --- metrics -----------------------------------------------------------------


def create_metrics(catalog_requests: DataFrame, meters: DataFrame) -> DataFrame:
    """Outcome of every create_metric request: required fields, a known aggregation (case-sensitive), an id
    never used; created metrics are active."""
    reqs = requests_of(catalog_requests, "create_metric").select(
        "request_id", "received_at", text("id").alias("id"), text("display").alias("display"),
        text("aggregation").alias("aggregation"))
    reqs = flag_in(reqs, existing_ids(meters), "id", "_exists")
    pre = first_failure((blank(F.col("id")), "missing_param"), (blank(F.col("display")), "missing_param"),
                        (F.col("aggregation").isNull(), "missing_param"),
                        (~F.col("aggregation").isin(*AGGREGATION_KINDS), "invalid_param"))
    reqs = reqs.withColumn("_pre", pre)
    reqs = reqs.withColumn("_created", first_in_batch(F.col("_pre").isNull() & ~F.col("_exists"), "id"))
    ok = F.col("_created")
    return reqs.select(
        "request_id", "id", F.when(ok, "created").otherwise("rejected").alias("status"),
        F.coalesce(F.col("_pre"), F.when(~ok, F.lit("duplicate_id"))).alias("code"),
        F.when(ok, F.col("display")).alias("display"), F.when(ok, F.col("aggregation")).alias("aggregation"),
        F.when(ok, micros(F.col("received_at"))).alias("created_at"))


def archive_requests(catalog_requests: DataFrame, changes: DataFrame, kind: str, done: str,
                     reject_code: str, archivable: Column) -> DataFrame:
    """Archive targets whose current row is ``archivable``, once; anything else is rejected."""
    reqs = catalog_requests.where(F.col("kind") == kind).select("request_id", "received_at", "target_id")
    active = latest_by_key(changes).where(archivable).select("id")
    reqs = flag_in(reqs, active, "target_id", "_active")
    ok = first_in_batch(F.col("_active"), "target_id")
    return reqs.select("request_id", "target_id", F.when(ok, done).otherwise("rejected").alias("status"),
                       F.when(~ok, F.lit(reject_code)).alias("code"), "received_at")


def archive_metrics(catalog_requests: DataFrame, meters: DataFrame, in_use: DataFrame | None = None) -> DataFrame:
    """Outcome of every archive_metric request: a metric whose current row is active is archived once; anything
    else is metric_not_found. With ``in_use`` (ids of metrics charged by an active plan, see
    :func:`metrics_in_use`) such metrics are refused with active_subscriptions instead."""
    out = archive_requests(catalog_requests, meters, "archive_metric", "archived", "metric_not_found",
                           F.col("status") == "active").drop("received_at")
    return _refuse_in_use(out, in_use)


def archive_plans(catalog_requests: DataFrame, plans: DataFrame, in_use: DataFrame | None = None) -> DataFrame:
    """Outcome of every archive_plan request: a plan not yet archived is archived once; anything else is
    not_found. Subscriptions keep their plan. With ``in_use`` (ids of plans with active subscriptions, see
    :func:`plans_in_use`) such plans are refused with active_subscriptions instead."""
    out = archive_requests(catalog_requests, plans, "archive_plan", "archived", "not_found",
                           F.col("status") != "archived").drop("received_at")
    return _refuse_in_use(out, in_use)


def _refuse_in_use(outcomes: DataFrame, in_use: DataFrame | None) -> DataFrame:
    if in_use is None:
        return outcomes
    flagged = flag_in(outcomes, in_use.select("id").distinct(), "target_id", "_in_use")
    refuse = (F.col("status") == "archived") & F.col("_in_use")
    return flagged.select(
        "request_id", "target_id", F.when(refuse, F.lit("rejected")).otherwise(F.col("status")).alias("status"),
        F.when(refuse, F.lit("active_subscriptions")).otherwise(F.col("code")).alias("code"))


def metrics_in_use(charges: DataFrame, plans: DataFrame) -> DataFrame:
    """Ids of metrics charged by a plan whose current row is active (strict archiving)."""
    active = latest_by_key(plans).where(F.col("status") == "active").select(F.col("id").alias("_ap"))
    return (charges.join(active, F.col("plan_id") == F.col("_ap"), "left_semi")
            .where(F.col("metric") != "").select(F.col("metric").alias("id")).distinct())


def plans_in_use(subscriptions: DataFrame) -> DataFrame:
    """Ids of plans with an active current subscription (strict archiving)."""
    return subscriptions.where(F.col("status") == "active").select(F.col("plan_id").alias("id")).distinct()


# --- plans, charges, tiers ----------------------------------------------------


def charge_elements(catalog_requests: DataFrame) -> DataFrame:
    """One row per element of each create_plan body's charges array (``c`` is the element)."""
    reqs = requests_of(catalog_requests, "create_plan")
    arr = F.try_variant_get(F.col("v"), "$.charges", "array<variant>")
    return reqs.select("request_id", F.posexplode(arr).alias("position", "c"))


def check_charge(c: Column) -> tuple[Column, dict[str, Column]]:
    """(code or null, normalized stored fields) of one charge element."""
    model = J.as_string(J.member(c, "model"))
    model_raw = J.member(c, "model")

    def missing(name: str) -> Column:
        return J.absent_or_null(J.member(c, name))

    tiers = F.try_variant_get(c, "$.tiers", "array<variant>")
    amount = F.coalesce(number(c, "amount"), number(c, "flat_amount"))
    hybrid_amount_missing = missing("amount") & missing("flat_amount")
    rules = [
        (J.absent_or_null(model_raw), "missing_field"),
        (~F.coalesce(model.isin(*CHARGE_MODELS), F.lit(False)), "invalid_param"),
        ((model == "flat") & missing("amount"), "missing_field"),
        ((model == "per_unit") & (missing("metric") | missing("unit_price")), "missing_field"),
        ((model == "tiered") & (missing("metric") | F.coalesce(F.size(tiers) <= 0, F.lit(True))), "missing_field"),
        ((model == "package") & (missing("metric") | missing("package_size") | missing("package_price")),
         "missing_field"),
        ((model == "hybrid") & (missing("metric") | hybrid_amount_missing | missing("unit_price")),
         "missing_field"),
    ]
    code = first_failure(*rules)
    zero = F.lit(0).cast("bigint")
    fields = {
        "model": F.try_variant_get(c, "$.model", "string"),
        "metric": F.when(model == "flat", F.lit("")).otherwise(F.try_variant_get(c, "$.metric", "string")),
        "unit_price": (F.when(model.isin("per_unit", "hybrid"), number(c, "unit_price"))
                       .when(model == "package", number(c, "package_price")).otherwise(zero)),
        "flat_amount": (F.when(model == "flat", number(c, "amount"))
                        .when(model == "hybrid", amount).otherwise(zero)),
        "package_size": F.when(model == "package", number(c, "package_size")).otherwise(zero),
        "display": F.when(model == "flat", F.coalesce(F.try_variant_get(c, "$.display", "string"), F.lit("")))
        .otherwise(F.lit("")),
    }
    return code, fields


def flatten_charges(catalog_requests: DataFrame) -> DataFrame:
    """Stored charge rows of every submitted plan document, each checked by its model."""
    el = charge_elements(catalog_requests)
    code, fields = check_charge(F.col("c"))
    valid = code.isNull()
    return el.select(
        "request_id", F.col("position").cast("int").alias("position"), valid.alias("valid"), code.alias("code"),
        fields["model"].alias("model"),
        *[F.when(valid, fields[k]).alias(k) for k in ("metric", "unit_price", "flat_amount", "package_size",
                                                      "display")])


def flatten_tiers(catalog_requests: DataFrame) -> DataFrame:
    """Tier rows of every valid tiered charge; null bound -> -1, null fee -> 0."""
    el = charge_elements(catalog_requests)
    code, fields = check_charge(F.col("c"))
    tiered = el.where(code.isNull() & (fields["model"] == "tiered"))
    arr = F.try_variant_get(F.col("c"), "$.tiers", "array<variant>")
    t = tiered.select("request_id", F.col("position").alias("charge_position"),
                      F.posexplode(arr).alias("position", "t"))
    return t.select(
        "request_id", F.col("charge_position").cast("int").alias("charge_position"),
        F.col("position").cast("int").alias("position"),
        F.coalesce(number(F.col("t"), "up_to"), F.lit(-1).cast("bigint")).alias("up_to"),
        number(F.col("t"), "unit_price").alias("unit_price"),
        F.coalesce(number(F.col("t"), "flat_fee"), F.lit(0).cast("bigint")).alias("flat_fee"))


def create_plans(catalog_requests: DataFrame, plans: DataFrame, meters: DataFrame | None = None) -> DataFrame:
    """Outcome of every create_plan document; one bad charge rejects the plan. With ``meters``
    (strict mode) a metered charge naming no known metric fails with metric_not_found."""
    reqs = requests_of(catalog_requests, "create_plan")
    charges = flatten_charges(catalog_requests)
    if meters is not None:
        known = existing_ids(meters).withColumnRenamed("id", "_known")
        charges = charges.join(known, F.col("metric") == F.col("_known"), "left")
        unknown = F.col("valid") & (F.col("model") != "flat") & F.col("_known").isNull()
        charges = (charges.withColumn("code", F.when(unknown, F.lit("metric_not_found")).otherwise(F.col("code")))
                   .withColumn("valid", F.col("valid") & ~unknown).drop("_known"))
    first_bad = (charges.where(~F.col("valid")).groupBy(F.col("request_id").alias("_r"))
                 .agg(F.min_by("code", "position").alias("_charge_code")))
    arr = F.try_variant_get(F.col("v"), "$.charges", "array<variant>")
    interval = F.coalesce(text("interval"), F.lit("monthly"))
    rows = reqs.select("request_id", "received_at", text("id").alias("plan_id"), text("name").alias("_name"),
                       F.lower(F.coalesce(text("currency"), F.lit("usd"))).alias("_currency"),
                       interval.alias("_interval"), F.coalesce(F.size(arr), F.lit(-1)).alias("_n"))
    rows = rows.join(first_bad, F.col("request_id") == F.col("_r"), "left")
    rows = flag_in(rows, existing_ids(plans), "plan_id", "_exists")
    pre = first_failure(
        (blank(F.col("plan_id")), "missing_field"), (blank(F.col("_name")), "missing_field"),
        (~F.col("_interval").isin("monthly", "annual"), "invalid_param"),
        (F.col("_n") <= 0, "missing_field"))
    pre = F.coalesce(pre, F.col("_charge_code"))
    rows = rows.withColumn("_pre", pre)
    rows = rows.withColumn("_created", first_in_batch(F.col("_pre").isNull() & ~F.col("_exists"), "plan_id"))
    ok = F.col("_created")
    return rows.select(
        "request_id", "plan_id", F.when(ok, "created").otherwise("rejected").alias("status"),
        F.coalesce(F.col("_pre"), F.when(~ok, F.lit("already_exists"))).alias("code"),
        F.when(ok, F.col("_currency")).alias("currency"), F.when(ok, F.col("_interval")).alias("interval"),
        F.when(ok, F.col("_n")).cast("int").alias("charges"),
        F.when(ok, F.col("_name")).alias("name"), F.when(ok, micros(F.col("received_at"))).alias("created_at"))


# --- subscriptions -------------------------------------------------------------


def create_subscriptions(catalog_requests: DataFrame, customer_rows: DataFrame, plans: DataFrame,
                         subscription_rows: DataFrame) -> DataFrame:
    """Outcome of every create_subscription request with its first period: fields, customer, plan, plan status
    and unused id, in that order."""
    reqs = requests_of(catalog_requests, "create_subscription").select(
        "request_id", "received_at", text("id").alias("id"), text("customer_id").alias("customer_id"),
        text("plan_id").alias("plan_id"), text("stripe_subscription_id").alias("_stripe"))
    reqs = flag_in(reqs, existing_ids(customer_rows), "customer_id", "_cust")
    reqs = flag_in(reqs, existing_ids(plans), "plan_id", "_plan")
    cur = latest_by_key(plans).select(F.col("id").alias("_pid"), F.col("status").alias("_pstatus"),
                                      F.col("interval").alias("_pint"))
    reqs = reqs.join(cur, F.col("plan_id") == F.col("_pid"), "left")
    reqs = flag_in(reqs, existing_ids(subscription_rows), "id", "_exists")
    pre = first_failure(
        (blank(F.col("id")), "missing_field"), (blank(F.col("customer_id")), "missing_field"),
        (blank(F.col("plan_id")), "missing_field"), (~F.col("_cust"), "not_found"), (~F.col("_plan"), "not_found"),
        (F.col("_pstatus") == "archived", "plan_archived"))
    reqs = reqs.withColumn("_pre", pre)
    reqs = reqs.withColumn("_created", first_in_batch(F.col("_pre").isNull() & ~F.col("_exists"), "id"))
    ok = F.col("_created")
    start = micros(F.col("received_at"))
    length = F.when(F.col("_pint") == "annual", F.lit(ANNUAL_MICROS)).otherwise(F.lit(MONTHLY_MICROS))
    return reqs.select(
        "request_id", "id", F.when(ok, "created").otherwise("rejected").alias("status"),
        F.coalesce(F.col("_pre"), F.when(~ok, F.lit("already_exists"))).alias("code"),
        F.when(ok, F.col("customer_id")).alias("customer_id"), F.when(ok, F.col("plan_id")).alias("plan_id"),
        F.when(ok, start).alias("current_period_start"), F.when(ok, start + length).alias("current_period_end"),
        F.when(ok, F.when(blank(F.col("_stripe")), F.lit("")).otherwise(F.col("_stripe")))
        .alias("stripe_subscription_id"))


def change_plan(catalog_requests: DataFrame, plans: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Plan changes apply at once, no proration. A change never alters status, so each
    request is judged against the subscription's current status alone."""
    reqs = requests_of(catalog_requests, "change_plan").select(
        "request_id", "target_id", text("plan_id").alias("_new_plan"))
    subs = subscriptions.select(F.col("id").alias("_sid"), F.col("status").alias("_sstatus"))
    reqs = reqs.join(subs, F.col("target_id") == F.col("_sid"), "left")
    reqs = flag_in(reqs, existing_ids(plans), "_new_plan", "_plan")
    cur = latest_by_key(plans).select(F.col("id").alias("_pid"), F.col("status").alias("_pstatus"))
    reqs = reqs.join(cur, F.col("_new_plan") == F.col("_pid"), "left")
    code = first_failure(
        (F.col("_sid").isNull(), "not_found"), (F.col("_sstatus") == "cancelled", "subscription_cancelled"),
        (blank(F.col("_new_plan")), "missing_field"), (~F.col("_plan"), "not_found"),
        (F.col("_pstatus") == "archived", "plan_archived"))
    ok = code.isNull()
    return reqs.select("request_id", "target_id", F.when(ok, "applied").otherwise("rejected").alias("status"),
                       code.alias("code"), F.when(ok, F.col("_new_plan")).alias("plan_id"))


def cancel_subscriptions(catalog_requests: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Outcome of every cancel_subscription request: the first for a live subscription cancels it now
    (effective immediately) or at period end."""
    reqs = requests_of(catalog_requests, "cancel_subscription").select(
        "request_id", "received_at", "target_id", text("effective").alias("_effective"))
    subs = subscriptions.select(F.col("id").alias("_sid"), F.col("status").alias("_sstatus"),
                                F.col("current_period_end").alias("_end"))
    reqs = reqs.join(subs, F.col("target_id") == F.col("_sid"), "left")
    cancellable = F.col("_sid").isNotNull() & (F.col("_sstatus") != "cancelled")
    reqs = reqs.withColumn("_first", first_in_batch(cancellable, "target_id"))
    code = first_failure((F.col("_sid").isNull(), "not_found"), (~F.col("_first"), "already_cancelled"))
    ok = code.isNull()
    at = F.when(F.col("_effective") == "immediately", micros(F.col("received_at"))).otherwise(F.col("_end"))
    return reqs.select("request_id", "target_id", F.when(ok, "cancelled").otherwise("rejected").alias("status"),
                       code.alias("code"), F.when(ok, at).alias("cancelled_at"))


def nest_plans(plans: DataFrame, charges: DataFrame, tiers: DataFrame) -> DataFrame:
    """Rebuild each current plan as a document: its fields and a charges array carrying
    each model's own fields (sentinel -1 bounds become null, zero tier fees are left out),
    charges ordered by id and tiers by position. Returns plan_id and ``document`` (JSON)."""
    tier = F.struct(
        F.col("position"),
        F.when(F.col("up_to") >= 0, F.col("up_to")).alias("up_to"),
        F.col("unit_price"),
        F.when(F.col("flat_fee") != 0, F.col("flat_fee")).alias("flat_fee"))
    tier_docs = tiers.dropDuplicates(["id"]).groupBy(F.col("charge_id").alias("_tc")).agg(
        F.array_sort(F.collect_list(tier)).alias("_tiers"))
    ch = charges.dropDuplicates(["id"]).join(tier_docs, F.col("id") == F.col("_tc"), "left")
    m = F.col("model")
    no_tiers = F.transform(F.coalesce("_tiers", F.array()), lambda t: t.dropFields("position"))
    doc = F.struct(
        m.alias("model"),
        F.when(m != "flat", F.col("metric")).alias("metric"),
        F.when(m.isin("per_unit", "hybrid"), F.col("unit_price")).alias("unit_price"),
        F.when(m.isin("flat", "hybrid"), F.col("flat_amount")).alias("amount"),
        F.when(m == "package", F.col("package_size")).alias("package_size"),
        F.when(m == "package", F.col("unit_price")).alias("package_price"),
        F.when((m == "flat") & (F.col("display") != ""), F.col("display")).alias("display"),
        F.when(m == "tiered", no_tiers).alias("tiers"))
    per_plan = ch.groupBy(F.col("plan_id").alias("_cp")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("id"), doc.alias("d")))).alias("_charges"))
    cur = latest_by_key(plans).join(per_plan, F.col("id") == F.col("_cp"), "left")
    charges_doc = F.transform(F.coalesce("_charges", F.array()), lambda c: c["d"])
    document = F.to_json(F.struct(F.col("id"), F.col("name"), F.col("currency"), F.col("interval"),
                                  F.col("status"), charges_doc.alias("charges")))
    return cur.select(F.col("id").alias("plan_id"), document.alias("document"))
