"""Plain-Python versions of the rules, written straight from their specification, used
as oracles on small tables. They load whole tables into memory and are for tests only."""

from __future__ import annotations

import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

AS_OF = 1_780_272_000_000_000


def load(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def latest(rows, key="id"):
    cur = {}
    for r in rows:
        if r[key] not in cur or r["seq"] > cur[r[key]]["seq"]:
            cur[r[key]] = r
    return cur


def micros(ts):
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def admitted(root):
    customers = {r["id"] for r in load(root, "customer_rows")}
    metrics = {r["id"] for r in load(root, "meters")}
    best = {}
    for r in load(root, "meter_events"):
        if any(r[f] in (None, "") for f in ("event_id", "customer_id", "metric")):
            continue
        if r["quantity"] is None or r["timestamp"] is None:
            continue
        n = micros(r["received_at"])
        if not (n - 86_400_000_000 <= r["timestamp"] <= n + 60_000_000):
            continue
        if r["customer_id"] not in customers or r["metric"] not in metrics:
            continue
        if r["event_id"] not in best or r["seq"] < best[r["event_id"]]["seq"]:
            best[r["event_id"]] = r
    return list(best.values())


def round_half_away(x):
    return int(Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def price(model, u, unit_price, flat_amount, package_size, tiers):
    if model == "flat":
        return flat_amount
    if model == "per_unit":
        return round_half_away(u * unit_price)
    if model == "package":
        return 0 if package_size <= 0 else math.ceil(u / package_size) * unit_price
    if model == "hybrid":
        return flat_amount + round_half_away(u * unit_price)
    if model == "tiered":
        r, b, total = u, 0.0, 0
        for t in sorted(tiers, key=lambda t: t["position"]):
            if r <= 0:
                break
            bound = math.inf if t["up_to"] < 0 else float(t["up_to"])
            take = min(bound - b, r)
            total += round_half_away(take * t["unit_price"]) + t["flat_fee"]
            r -= take
            b = bound
        return total
    return 0


def billing_pass(root, as_of=AS_OF):
    subs = latest(load(root, "subscription_rows"))
    runs = {(r["subscription_id"], r["period_start"]) for r in load(root, "billing_runs")}
    plan_ids = {r["id"] for r in load(root, "plans")}
    plans = latest(load(root, "plans"))
    cust_ids = {r["id"] for r in load(root, "customer_rows")}
    charges = {r["id"]: r for r in load(root, "charges")}
    tiers = {}
    for t in {r["id"]: r for r in load(root, "tiers")}.values():
        tiers.setdefault(t["charge_id"], []).append(t)
    events = admitted(root)
    active = [s for s in subs.values() if s["status"] == "active"]
    due = [s for s in active if s["current_period_end"] <= as_of]
    unbilled = [s for s in due if (s["id"], s["current_period_start"]) not in runs]
    lines, invoices, errors = [], {}, []
    for s in unbilled:
        usage = {}
        for e in events:
            if e["customer_id"] == s["customer_id"] and s["current_period_start"] <= e["timestamp"] < s["current_period_end"]:
                usage[e["metric"]] = usage.get(e["metric"], Decimal(0)) + Decimal(repr(e["quantity"]))
        if s["plan_id"] not in plan_ids:
            errors.append(f"sub {s['id']}: plan '{s['plan_id']}' not found")
            continue
        sub_lines = []
        for c in charges.values():
            if c["plan_id"] != s["plan_id"]:
                continue
            u = float(usage.get(c["metric"], Decimal(0)))
            amount = price(c["model"], u, c["unit_price"], c["flat_amount"], c["package_size"], tiers.get(c["id"], []))
            sub_lines.append((s["id"], c["id"], u, amount))
        lines += sub_lines
        if s["customer_id"] not in cust_ids:
            errors.append(f"sub {s['id']}: customer '{s['customer_id']}' not found")
            continue
        invoices[s["id"]] = (plans[s["plan_id"]]["currency"], sum(x[3] for x in sub_lines), len(sub_lines))
    skipped = len(active) - len(unbilled)
    return lines, invoices, sorted(errors), skipped


class NotJson(ValueError):
    pass


def parse_json(text):
    if text is None:
        raise NotJson("null")

    def bad_constant(c):
        raise NotJson(c)

    try:
        return json.loads(text, parse_constant=bad_constant)
    except (ValueError, RecursionError) as e:
        raise NotJson(str(e)) from e


def field_types_ok(obj):
    if not isinstance(obj, dict):
        return False
    for f in ("event_id", "customer_id", "metric"):
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return False
    q = obj.get("quantity")
    if q is not None and (isinstance(q, bool) or not isinstance(q, (int, float)) or not math.isfinite(float(q))):
        return False
    t = obj.get("timestamp")
    if t is not None and (isinstance(t, bool) or not isinstance(t, int) or not -2**63 <= t < 2**63):
        return False
    return True


def event_values(obj):
    q = obj.get("quantity")
    return {"event_id": obj.get("event_id"), "customer_id": obj.get("customer_id"), "metric": obj.get("metric"),
            "quantity": None if q is None else float(q), "timestamp": obj.get("timestamp"),
            "properties": obj.get("properties", "<absent>")}


def first_missing(ev):
    for f in ("event_id", "customer_id", "metric"):
        if ev[f] in (None, ""):
            return f
    for f in ("quantity", "timestamp"):
        if ev[f] is None:
            return f
    return None


def window_error(ts, n, with_value=True):
    if ts > n + 60_000_000:
        return f"timestamp {ts} is more than 60 seconds in the future" if with_value else \
            "timestamp is more than 60 seconds in the future"
    if ts < n - 86_400_000_000:
        return f"timestamp {ts} is more than 24 hours in the past" if with_value else \
            "timestamp is more than 24 hours in the past"
    return None


def queue_outcomes(root):
    seen, out = set(), {}
    for r in load(root, "inbound_payloads"):
        if r["channel"] != "queue" or (r["payload_id"], r["attempt"]) in seen:
            continue
        seen.add((r["payload_id"], r["attempt"]))
        try:
            obj = parse_json(r["body"])
            ok = field_types_ok(obj)
        except NotJson:
            ok = False
        if not ok:
            out[(r["payload_id"], r["attempt"])] = ("retry", None, None)
            continue
        ev = event_values(obj)
        miss = first_missing(ev)
        if miss:
            out[(r["payload_id"], r["attempt"])] = ("skip", f"{miss} is required", ev["event_id"])
            continue
        late = window_error(ev["timestamp"], micros(r["received_at"]), with_value=False)
        out[(r["payload_id"], r["attempt"])] = ("skip", late, ev["event_id"]) if late else \
            ("accept", None, ev["event_id"])
    return out


def batch_report(root):
    customers = {r["id"] for r in load(root, "customer_rows")}
    metrics = {r["id"] for r in load(root, "meters")}
    envs = {}
    for r in load(root, "inbound_payloads"):
        if r["channel"] != "batch":
            continue
        if r["payload_id"] not in envs or r["attempt"] < envs[r["payload_id"]]["attempt"]:
            envs[r["payload_id"]] = r
    out = {}
    for pid, r in envs.items():
        try:
            body = parse_json(r["body"])
        except NotJson:
            body = None
        evs = body.get("events") if isinstance(body, dict) else None
        if not isinstance(body, dict) or (isinstance(evs, list) and not all(field_types_ok(e) for e in evs)):
            out[pid] = ("rejected", "invalid_json", 0, 0, [])
            continue
        if not isinstance(evs, list) or not evs:
            out[pid] = ("rejected", "missing_field", 0, 0, [])
            continue
        if len(evs) > 1000:
            out[pid] = ("rejected", "batch_too_large", 0, 0, [])
            continue
        n = micros(r["received_at"])
        field_errs, ref_errs, acc = [], [], 0
        for e in evs:
            ev = event_values(e)
            name = "<missing>" if ev["event_id"] is None else ev["event_id"]
            miss = first_missing(ev)
            if miss:
                field_errs.append((name, f"{miss} is required"))
                continue
            late = window_error(ev["timestamp"], n)
            if late:
                field_errs.append((name, late))
                continue
            if ev["customer_id"] not in customers:
                ref_errs.append((name, f"customer '{ev['customer_id']}' not found"))
                continue
            if ev["metric"] not in metrics:
                ref_errs.append((name, f"metric '{ev['metric']}' not found"))
                continue
            acc += 1
        errs = field_errs + ref_errs
        out[pid] = ("accepted", None, acc, len(errs), errs)
    return out


def requests(root, *kinds):
    rows = [r for r in load(root, "catalog_requests") if r["kind"] in kinds]
    out = []
    for r in sorted(rows, key=lambda r: r["request_id"]):
        try:
            body = parse_json(r["body"]) if r["body"] is not None else None
        except NotJson:
            body = None
        out.append((r, body if isinstance(body, dict) else {}))
    return out


def text(body, name):
    v = body.get(name)
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def create_customers(root):
    existing = {r["id"] for r in load(root, "customer_rows")}
    out = {}
    for r, b in requests(root, "create_customer"):
        cid, name, email = text(b, "id"), text(b, "name"), text(b, "email")
        if any(v in (None, "") for v in (cid, name, email)):
            out[r["request_id"]] = (cid, "rejected", "missing_field")
        elif cid in existing:
            out[r["request_id"]] = (cid, "rejected", "already_exists")
        else:
            existing.add(cid)
            out[r["request_id"]] = (cid, "created", None)
    return out


def patch_customers(root):
    cur = {k: dict(v) for k, v in latest(load(root, "customer_rows")).items()}
    out = {}
    for r, b in requests(root, "patch_customer"):
        c = cur.get(r["target_id"])
        if c is None:
            out[r["request_id"]] = ("rejected", "not_found", None, None, None)
            continue
        for f in ("name", "email"):
            if isinstance(b.get(f), str) and b[f] != "":
                c[f] = b[f]
        if b.get("metadata") is not None:
            c["metadata"] = json.dumps(b["metadata"])
        out[r["request_id"]] = ("applied", None, c["name"], c["email"], json.loads(c["metadata"]))
    return out


def create_metrics(root):
    existing = {r["id"] for r in load(root, "meters")}
    out = {}
    for r, b in requests(root, "create_metric"):
        mid, display, agg = text(b, "id"), text(b, "display"), text(b, "aggregation")
        if mid in (None, "") or display in (None, "") or agg is None:
            code = "missing_param"
        elif agg not in ("sum", "count", "max", "unique_count"):
            code = "invalid_param"
        elif mid in existing:
            code = "duplicate_id"
        else:
            code = None
            existing.add(mid)
        out[r["request_id"]] = ("rejected" if code else "created", code)
    return out


def archive(root, table, kind, ok_status, code):
    cur = {k: v["status"] for k, v in latest(load(root, table)).items()}
    out = {}
    for r, _ in requests(root, kind):
        st = cur.get(r["target_id"])
        if st is not None and ok_status(st):
            cur[r["target_id"]] = "archived"
            out[r["request_id"]] = ("archived", None)
        else:
            out[r["request_id"]] = ("rejected", code)
    return out


def create_subscriptions(root):
    customers = {r["id"] for r in load(root, "customer_rows")}
    plans = latest(load(root, "plans"))
    existing = {r["id"] for r in load(root, "subscription_rows")}
    out = {}
    for r, b in requests(root, "create_subscription"):
        sid, cid, pid = text(b, "id"), text(b, "customer_id"), text(b, "plan_id")
        if any(v in (None, "") for v in (sid, cid, pid)):
            code = "missing_field"
        elif cid not in customers or pid not in plans:
            code = "not_found"
        elif plans[pid]["status"] == "archived":
            code = "plan_archived"
        elif sid in existing:
            code = "already_exists"
        else:
            code = None
            existing.add(sid)
        if code:
            out[r["request_id"]] = ("rejected", code, None)
        else:
            start = micros(r["received_at"])
            length = 31_536_000_000_000 if plans[pid]["interval"] == "annual" else 2_592_000_000_000
            out[r["request_id"]] = ("created", None, start + length)
    return out


def cancel_subscriptions(root):
    cur = {k: dict(v) for k, v in latest(load(root, "subscription_rows")).items()}
    out = {}
    for r, b in requests(root, "cancel_subscription"):
        s = cur.get(r["target_id"])
        if s is None:
            out[r["request_id"]] = ("rejected", "not_found", None)
        elif s["status"] == "cancelled":
            out[r["request_id"]] = ("rejected", "already_cancelled", None)
        else:
            s["status"] = "cancelled"
            at = micros(r["received_at"]) if b.get("effective") == "immediately" else s["current_period_end"]
            out[r["request_id"]] = ("cancelled", None, at)
    return out


def change_plan(root):
    cur = latest(load(root, "subscription_rows"))
    plans = latest(load(root, "plans"))
    out = {}
    for r, b in requests(root, "change_plan"):
        s = cur.get(r["target_id"])
        pid = text(b, "plan_id")
        if s is None:
            code = "not_found"
        elif s["status"] == "cancelled":
            code = "subscription_cancelled"
        elif pid in (None, ""):
            code = "missing_field"
        elif pid not in plans:
            code = "not_found"
        elif plans[pid]["status"] == "archived":
            code = "plan_archived"
        else:
            code = None
        out[r["request_id"]] = ("rejected", code, None) if code else ("applied", None, pid)
    return out


def upsert_customers(root):
    table = {k: dict(v, last_request_id=None) for k, v in latest(load(root, "customer_rows")).items()}
    for r, b in requests(root, "create_customer", "patch_customer"):
        if r["kind"] == "create_customer":
            cid, name, email = text(b, "id"), text(b, "name"), text(b, "email")
            if any(v in (None, "") for v in (cid, name, email)) or cid in table:
                continue
            meta = b.get("metadata")
            stripe = text(b, "stripe_customer_id")
            table[cid] = {"id": cid, "name": name, "email": email, "stripe_customer_id": stripe or "",
                          "metadata": "{}" if meta is None else json.dumps(meta),
                          "created_at": micros(r["received_at"]), "last_request_id": r["request_id"]}
        else:
            c = table.get(r["target_id"])
            if c is None:
                continue
            for f in ("name", "email"):
                if isinstance(b.get(f), str) and b[f] != "":
                    c[f] = b[f]
            if b.get("metadata") is not None:
                c["metadata"] = json.dumps(b["metadata"])
            c["last_request_id"] = r["request_id"]
    return {k: (v["name"], v["email"], v["stripe_customer_id"], json.loads(v["metadata"]), v["created_at"],
                v["last_request_id"]) for k, v in table.items()}


MODELS = ("flat", "per_unit", "tiered", "package", "hybrid")


def check_charge(c):
    if not isinstance(c, dict) or c.get("model") is None:
        return "missing_field", None
    m = c["model"]
    if m not in MODELS:
        return "invalid_param", None
    need = {"flat": ["amount"], "per_unit": ["metric", "unit_price"], "tiered": ["metric"],
            "package": ["metric", "package_size", "package_price"], "hybrid": ["metric", "unit_price"]}[m]
    if any(c.get(f) is None for f in need):
        return "missing_field", None
    if m == "tiered" and not (isinstance(c.get("tiers"), list) and c["tiers"]):
        return "missing_field", None
    if m == "hybrid" and c.get("amount") is None and c.get("flat_amount") is None:
        return "missing_field", None
    row = {"model": m, "metric": "" if m == "flat" else c.get("metric"),
           "unit_price": c.get("package_price") if m == "package" else (c.get("unit_price") if m in ("per_unit", "hybrid") else 0),
           "flat_amount": c.get("amount") if m == "flat" else (
               (c.get("amount") if c.get("amount") is not None else c.get("flat_amount")) if m == "hybrid" else 0),
           "package_size": c.get("package_size") if m == "package" else 0,
           "display": (c.get("display") or "") if m == "flat" else ""}
    return None, row


def flatten(root):
    charges, tiers = {}, {}
    for r, b in requests(root, "create_plan"):
        arr = b.get("charges")
        if not isinstance(arr, list):
            continue
        for i, c in enumerate(arr):
            code, row = check_charge(c)
            charges[(r["request_id"], i)] = (code is None, code, row)
            if code is None and row["model"] == "tiered":
                for j, t in enumerate(c["tiers"]):
                    tiers[(r["request_id"], i, j)] = (-1 if t.get("up_to") is None else t["up_to"], t.get("unit_price"),
                                                      0 if t.get("flat_fee") is None else t["flat_fee"])
    return charges, tiers


def create_plans(root):
    existing = {r["id"] for r in load(root, "plans")}
    charges, _ = flatten(root)
    out = {}
    for r, b in requests(root, "create_plan"):
        pid, name = text(b, "id"), text(b, "name")
        interval = text(b, "interval") or "monthly"
        arr = b.get("charges")
        n = len(arr) if isinstance(arr, list) else 0
        bad = [charges[(r["request_id"], i)][1] for i in range(n) if not charges[(r["request_id"], i)][0]]
        if pid in (None, "") or name in (None, ""):
            code = "missing_field"
        elif interval not in ("monthly", "annual"):
            code = "invalid_param"
        elif n == 0:
            code = "missing_field"
        elif bad:
            code = bad[0]
        elif pid in existing:
            code = "already_exists"
        else:
            code = None
            existing.add(pid)
        currency = (text(b, "currency") or "usd").lower() if b.get("currency") is not None else "usd"
        out[r["request_id"]] = ("rejected", code, None, None, None) if code else \
            ("created", None, currency, interval, n)
    return out


def active_periods(root):
    return [s for s in latest(load(root, "subscription_rows")).values() if s["status"] == "active"]


def usage_gauge(root, metric="disk_gib"):
    readings = {}
    for e in admitted(root):
        if e["metric"] == metric:
            readings.setdefault(e["customer_id"], []).append((e["timestamp"], e["event_id"], e["quantity"]))
    out = {}
    for s in active_periods(root):
        rs = sorted(readings.get(s["customer_id"], []))
        ps, pe = s["current_period_start"], s["current_period_end"]
        if not any(t < pe for t, _, _ in rs):
            continue
        area, level, cursor, n = 0.0, 0.0, ps, 0
        for t, _, q in rs:
            if t < ps:
                level = q
                continue
            if t >= pe:
                break
            area += level * (t - cursor)
            level, cursor, n = q, t, n + 1
        area += level * (pe - cursor)
        out[s["id"]] = (n, area / (pe - ps))
    return out


def property_key(props, key):
    try:
        v = json.loads(props)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, dict) or v.get(key) is None:
        return None
    x = v[key]
    return (type(x).__name__, json.dumps(x, sort_keys=True))


def period_usage(root, key="key"):
    events = admitted(root)
    by_customer = {}
    for e in events:
        by_customer.setdefault(e["customer_id"], []).append(e)
    out = {}
    for s in active_periods(root):
        for e in by_customer.get(s["customer_id"], []):
            if s["current_period_start"] <= e["timestamp"] < s["current_period_end"]:
                d = out.setdefault((s["id"], e["metric"]), {"count": 0, "max": -math.inf, "keys": set(),
                                                           "sum": Decimal(0), "last": None})
                d["count"] += 1
                d["max"] = max(d["max"], e["quantity"])
                d["sum"] += Decimal(repr(e["quantity"]))
                d["last"] = e["timestamp"] if d["last"] is None else max(d["last"], e["timestamp"])
                k = property_key(e["properties"], key)
                if k is not None:
                    d["keys"].add(k)
    return out


def roll_periods(root, as_of=AS_OF, from_plan="legacy_2023_monthly", to_plan="granite_monthly"):
    plans = latest(load(root, "plans"))
    completed = {(r["subscription_id"], r["period_start"]) for r in load(root, "billing_runs")
                 if r["status"] == "completed"}
    migrate = to_plan in plans and plans[to_plan]["status"] == "active"
    out = {}
    for s in active_periods(root):
        eff = s["current_period_end"] if migrate and s["plan_id"] == from_plan else None
        start, end, k = s["current_period_start"], s["current_period_end"], 0
        while start < as_of:
            plan = to_plan if eff is not None and eff <= start else s["plan_id"]
            out[(s["id"], k)] = (start, end, plan, end <= as_of, (s["id"], start) in completed)
            nxt = end
            plan_next = to_plan if eff is not None and eff <= nxt else s["plan_id"]
            length = 31_536_000_000_000 if plans.get(plan_next, {}).get("interval") == "annual" else 2_592_000_000_000
            start, end, k = nxt, nxt + length, k + 1
    return out


def apply_payment_events(root):
    feed = {}
    for r in load(root, "payment_feed"):
        feed.setdefault(r["feed_id"], r)
    events = sorted(feed.values(), key=lambda r: (r["created_at"], r["feed_id"]))
    invoices = {k: dict(v) for k, v in latest(load(root, "invoices")).items()}
    subs = {k: dict(v) for k, v in latest(load(root, "subscription_rows")).items()}
    plan_ids = {r["id"] for r in load(root, "plans")}
    by_stripe_inv = {v["stripe_invoice_id"]: v for v in invoices.values() if v["stripe_invoice_id"] != ""}
    by_stripe_sub = {v["stripe_subscription_id"]: v for v in subs.values() if v["stripe_subscription_id"] != ""}
    touched_inv, touched_sub, failed = {}, {}, set()
    for e in events:
        if e["kind"] in ("invoice_paid", "payment_failed"):
            inv = by_stripe_inv.get(e["object_id"])
            if inv is None:
                continue
            touched_inv[inv["id"]] = e["created_at"]
            s = subs.get(inv["subscription_id"])
            if s is not None:
                touched_sub[s["id"]] = e["created_at"]
            if e["kind"] == "invoice_paid":
                inv["status"] = "paid"
                if inv["id"] in failed and s is not None and s["status"] != "cancelled":
                    s["status"] = "active"
            else:
                failed.add(inv["id"])
                if s is not None and s["status"] != "cancelled":
                    s["status"] = "past_due"
        else:
            s = by_stripe_sub.get(e["object_id"])
            if s is None:
                continue
            touched_sub[s["id"]] = e["created_at"]
            if e["kind"] == "subscription_deleted":
                s["status"] = "cancelled"
                s["cancelled_at"] = micros(e["created_at"])
            elif e["plan_id"] in plan_ids:
                s["plan_id"] = e["plan_id"]
    out = {("invoice", k): (invoices[k]["status"], None, None, t) for k, t in touched_inv.items()}
    out.update({("subscription", k): (subs[k]["status"], subs[k]["plan_id"], subs[k]["cancelled_at"], t)
                for k, t in touched_sub.items()})
    return out


def tiers_used(u, tiers):
    r, b, n = u, 0.0, 0
    for t in sorted(tiers, key=lambda t: t["position"]):
        if r <= 0:
            break
        bound = math.inf if t["up_to"] < 0 else float(t["up_to"])
        take = min(bound - b, r)
        r, b, n = r - take, bound, n + 1
    return n


def live_lines(root):
    """Priced charge lines of every active subscription's current period."""
    plan_ids = {r["id"] for r in load(root, "plans")}
    charges = {r["id"]: r for r in load(root, "charges")}
    tiers = {}
    for t in {r["id"]: r for r in load(root, "tiers")}.values():
        tiers.setdefault(t["charge_id"], []).append(t)
    usage = {k: float(v["sum"]) for k, v in period_usage(root).items()}
    out = {}
    for s in active_periods(root):
        if s["plan_id"] not in plan_ids:
            continue
        for c in charges.values():
            if c["plan_id"] != s["plan_id"]:
                continue
            u = usage.get((s["id"], c["metric"]), 0.0)
            t = tiers.get(c["id"], [])
            out[(s["id"], c["id"])] = (c["model"], u, price(c["model"], u, c["unit_price"], c["flat_amount"],
                                                            c["package_size"], t), tiers_used(u, t))
    return out


def _props(value):
    return {} if value in (None, "<absent>") else value


def all_channels(root):
    customers = {r["id"] for r in load(root, "customer_rows")}
    metrics = {r["id"] for r in load(root, "meters")}
    cands = []

    def http_rule_ok(ev, n, check_refs=True):
        if first_missing(ev) or window_error(ev["timestamp"], n):
            return False
        return not check_refs or (ev["customer_id"] in customers and ev["metric"] in metrics)

    for r in load(root, "meter_events"):
        ev = {k: r[k] for k in ("event_id", "customer_id", "metric", "quantity", "timestamp")}
        if http_rule_ok(ev, micros(r["received_at"])):
            props = json.loads(r["properties"]) if r["properties"] is not None else {}
            cands.append(((r["received_at"], 0, r["seq"], ""), r["event_id"], "http", ev, props))
    report = batch_report(root)
    envs = {}
    for r in load(root, "inbound_payloads"):
        if r["channel"] == "batch" and (r["payload_id"] not in envs or r["attempt"] < envs[r["payload_id"]]["attempt"]):
            envs[r["payload_id"]] = r
    for pid, r in envs.items():
        if report[pid][0] != "accepted":
            continue
        for i, e in enumerate(parse_json(r["body"])["events"]):
            ev = event_values(e)
            if http_rule_ok(ev, micros(r["received_at"])):
                cands.append(((r["received_at"], 1, i, pid), ev["event_id"], "batch", ev, _props(ev["properties"])))
    outcomes = queue_outcomes(root)
    seen = set()
    for r in load(root, "inbound_payloads"):
        key = (r["payload_id"], r["attempt"])
        if r["channel"] != "queue" or key in seen or outcomes[key][0] != "accept":
            continue
        seen.add(key)
        ev = event_values(parse_json(r["body"]))
        cands.append(((r["received_at"], 2, 0, r["payload_id"], r["attempt"]), ev["event_id"], "queue", ev,
                      _props(ev["properties"])))
    best = {}
    for order, eid, channel, ev, props in cands:
        if eid not in best or order < best[eid][0]:
            best[eid] = (order, channel, ev, props)
    return {eid: (ch, ev["customer_id"], ev["metric"], ev["quantity"], ev["timestamp"], props)
            for eid, (_, ch, ev, props) in best.items()}


def parsed_queue(root):
    out, seen = {}, set()
    for r in load(root, "inbound_payloads"):
        key = (r["payload_id"], r["attempt"])
        if r["channel"] != "queue" or key in seen:
            continue
        seen.add(key)
        try:
            obj = parse_json(r["body"])
            ok = field_types_ok(obj)
        except NotJson:
            ok = False
        if not ok:
            out[key] = (False, None, None, None, None, None, None)
            continue
        ev = event_values(obj)
        props = None if ev["properties"] == "<absent>" else ev["properties"]
        out[key] = (True, ev["event_id"], ev["customer_id"], ev["metric"], ev["quantity"], ev["timestamp"], props)
    return out


def plan_summaries(root):
    plans = latest(load(root, "plans"))
    charges = sorted({r["id"]: r for r in load(root, "charges")}.values(), key=lambda c: c["id"].encode())
    ntiers = {}
    for t in {r["id"]: r for r in load(root, "tiers")}.values():
        ntiers[t["charge_id"]] = ntiers.get(t["charge_id"], 0) + 1

    def money(c):
        return "$%.2f" % (c / 100)

    out = {}
    for pid, p in plans.items():
        parts = []
        for c in charges:
            if c["plan_id"] != pid:
                continue
            m = c["model"]
            parts.append({"flat": lambda: f"flat {money(c['flat_amount'])}",
                          "per_unit": lambda: f"per_unit {c['metric']} {money(c['unit_price'])}/unit",
                          "tiered": lambda: f"tiered {c['metric']} ({ntiers.get(c['id'], 0)} tiers)",
                          "package": lambda: f"package {c['metric']} {c['package_size']}/{money(c['unit_price'])}",
                          "hybrid": lambda: f"hybrid {c['metric']}"}.get(m, lambda: m)())
        out[pid] = (p["name"], p["status"], p["currency"], len(parts), " · ".join(parts) if parts else "—")
    return out
