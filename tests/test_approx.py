"""Queries whose output is allowed a tolerance, checked against exact brute-force answers."""

import math
import os

import pytest

from strata.plans import reports, silver
from tests.compare import duck_connection

SILVER_SALES = f"WITH {silver.SILVER_CTES} SELECT * FROM silver_sales"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck_connection(folder)


def test_shipping_lag_quantiles_within_rank_tolerance(spark, tables):
    folder, con = tables
    lags = {}
    for month, lag in con.sql(f"""SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), sls_ship_dt - sls_order_dt
                                   FROM ({SILVER_SALES}) WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL""").fetchall():
        lags.setdefault(month, []).append(lag)
    got = {r.month: r for r in reports.shipping_lag_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(lags)
    for month, values in lags.items():
        xs, n = sorted(values), len(values)
        assert got[month].lines == n
        for p, q in ((0.5, got[month].p50), (0.9, got[month].p90)):
            exact = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == q]
            assert positions and min(abs(pos - exact) for pos in positions) <= 0.01 * n + 1e-9


def test_distinct_customers_within_five_percent(spark, tables):
    folder, con = tables
    exact = dict(con.sql(f"""SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(DISTINCT sls_cust_id)
                             FROM ({SILVER_SALES}) WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
                             GROUP BY 1""").fetchall())
    got = {r.month: r.customers_estimate for r in reports.distinct_customers_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_outliers_respect_allowed_quartiles(spark, tables):
    folder, con = tables
    groups = {}
    for key, amount in con.sql(f"SELECT sls_prd_key, sls_sales FROM ({SILVER_SALES}) WHERE sls_sales IS NOT NULL").fetchall():
        groups.setdefault(key, []).append(amount)
    out = reports.approx_sales_outliers(spark, folder).collect()
    used = {}
    for r in out:
        used.setdefault(r.sls_prd_key, set()).add((r.q1, r.q3))
    flagged = {}
    for r in out:
        flagged[(r.sls_prd_key, r.sls_sales)] = flagged.get((r.sls_prd_key, r.sls_sales), 0) + 1
    for key, values in groups.items():
        xs, n = sorted(values), len(values)

        def allowed(p):
            # Ranks within 0.01 * n of the exact position, plus the two ranks that
            # bracket it, which small groups need to have any allowed value at all.
            pos = p * (n - 1)
            return {x for i, x in enumerate(xs) if abs(i - pos) <= 0.01 * n or math.floor(pos) <= i <= math.ceil(pos)}

        lo, hi = allowed(0.25), allowed(0.75)
        for q1, q3 in used.get(key, ()):
            assert q1 in lo and q3 in hi
        fences = [(a - 1.5 * (b - a), b + 1.5 * (b - a)) for a in lo for b in hi]
        for v in set(xs):
            outside_all = all(v < f_lo or v > f_hi for f_lo, f_hi in fences)
            inside_all = all(f_lo <= v <= f_hi for f_lo, f_hi in fences)
            count = flagged.get((key, v), 0)
            if outside_all:
                assert count == xs.count(v)
            if inside_all:
                assert count == 0


def test_segments_cover_known_customers_once(spark, tables):
    folder, con = tables
    want = {r[0] for r in con.sql(f"""WITH {silver.SILVER_CTES}
        SELECT DISTINCT sls_cust_id FROM silver_sales
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM silver_customers)""").fetchall()}
    rows = reports.customer_segments_learned(spark, folder, segments=4).collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) == want
    assert {r.segment for r in rows} <= {0, 1, 2, 3}


def test_segments_recover_separated_groups_on_held_out_customers(spark):
    import random
    rng = random.Random(41)
    # Made-up customers in three well separated behaviour groups.
    groups = {0: (5, 40, 50_000), 1: (300, 3, 2_000), 2: (1500, 1, 50)}
    rows = []
    for i in range(600):
        g = i % 3
        r, f, m = groups[g]
        rows.append((i, int(r * rng.uniform(0.8, 1.2)), max(1, int(f * rng.uniform(0.8, 1.2))),
                     int(m * rng.uniform(0.8, 1.2)), g))
    df = spark.createDataFrame(rows, "customer_id long, recency_days int, frequency long, monetary long, truth int")
    train, held_out = df.where("customer_id % 5 != 0"), df.where("customer_id % 5 = 0")
    model = reports.segment_model(train.drop("truth"), segments=3, seed=3)
    predicted = model.transform(held_out).select("truth", "segment").collect()
    by_truth = {}
    for r in predicted:
        by_truth.setdefault(r.truth, set()).add(r.segment)
    assert all(len(s) == 1 for s in by_truth.values())
    assert len({next(iter(s)) for s in by_truth.values()}) == 3
