"""Report operators against brute-force Python on small rows built here."""

import math

from meterline.operators.reports import exact_percentiles, quantity_magnitude_buckets


def brute_percentile(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_exact_percentiles_match_brute_force(spark):
    groups = {"a": [5.0, 1.0, 1.0, 3.5, -2.0, 1.0, 9.25], "b": [7.0], "c": [0.0, 0.0, 10.0, 2.5]}
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "metric string, quantity double")
    got = {r.metric: (r.median, r.p90) for r in exact_percentiles(df, "quantity", {"median": 0.5, "p90": 0.9},
                                                                   buckets=3).collect()}
    for k, vs in groups.items():
        assert math.isclose(got[k][0], brute_percentile(vs, 0.5))
        assert math.isclose(got[k][1], brute_percentile(vs, 0.9))


def test_magnitude_buckets_are_exact_on_decimals(spark):
    df = spark.createDataFrame([("m", q) for q in [0.0, 0.05, 0.000001, 1.0, 9.999999, 10.0, -150.0, 999999999.5]],
                               "metric string, quantity double")
    got = {(r.sign, r.magnitude): r.events for r in quantity_magnitude_buckets(df).collect()}
    assert got == {("zero", None): 1, ("positive", -2): 1, ("positive", -6): 1, ("positive", 0): 2,
                   ("positive", 1): 1, ("negative", 2): 1, ("positive", 8): 1}


def test_top_customers_per_metric_matches_brute_force(spark):
    from meterline.operators.reports import top_customers_per_metric

    rows = [("m", f"c{i % 37}", float(i % 11) - 2.0) for i in range(500)] + [("n", "solo", 0.0), ("n", "z", 0.0)]
    df = spark.createDataFrame(rows, "metric string, customer_id string, quantity double")
    got = sorted((r.metric, r.rank, r.customer_id, round(r.total, 6)) for r in
                 top_customers_per_metric(df, 3, buckets=4).collect())
    totals = {}
    for m, c, q in rows:
        totals[(m, c)] = totals.get((m, c), 0.0) + q
    want = []
    for m in {"m", "n"}:
        ranked = sorted(((c, t) for (mm, c), t in totals.items() if mm == m), key=lambda x: (-x[1], x[0]))[:3]
        want += [(m, i + 1, c, round(t, 6)) for i, (c, t) in enumerate(ranked)]
    assert got == sorted(want)


def test_approx_distinct_is_exact_for_small_counts(spark):
    from meterline.operators.reports import approx_distinct_customers_per_metric

    rows = [("small", f"c{i % 97}") for i in range(5000)] + [("big", f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "metric string, customer_id string")
    got = {r.metric: (r.customers, r.events) for r in approx_distinct_customers_per_metric(df).collect()}
    assert got["small"] == (97, 5000)
    assert abs(got["big"][0] - 3000) <= 300 and got["big"][1] == 3000
