"""Recommendations against a model worked out for every customer and product, and against later sales."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from strata.functions import match_key
from strata.plans import recommendations as rec
from strata.plans import silver

CUTOFF = dt.date(2024, 6, 30)


def test_best_products_are_found_without_trying_all(spark):
    # Made-up sales: customer 1 buys widely, 2 one category only, 3 once, 4 everything, 5 only after the cutoff.
    category = {f"p{i:02d}": None if i % 4 == 3 else f"c{i % 4}" for i in range(24)}
    names = sorted(category)
    lines = [(1, p) for p in names[::2]] + [(2, p) for p in names if category[p] == "c1"][:3] * 2 + [(3, "p00")]
    lines += [(4, p) for p in names for _ in range(1 + names.index(p) % 3)]
    table = spark.createDataFrame(
        [(c, p, dt.date(2024, 1, 1)) for c, p in lines] + [(3, "p05", dt.date(2024, 12, 1)), (5, "p01", dt.date(2024, 12, 1)),
                                                           (1, "unknown", dt.date(2024, 1, 1))],
        "customer_id long, product string, day date")
    products = spark.createDataFrame(list(category.items()), "product string, category string")
    got = {}
    for r in rec.recommend(table, products, CUTOFF, wanted=6).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append((r.product_number, round(r.score, 12), r.bought_later))

    sold, by_category = Counter(p for _, p in lines), Counter(category[p] for _, p in lines)
    want = {}
    for customer in (1, 2, 3, 4):
        own = [p for c, p in lines if c == customer]
        habits = Counter(category[p] for p in own)

        def score(p):
            mine = habits[category[p]] * (sold[p] / by_category[category[p]])
            return (mine + rec.PRIOR_LINES * (sold[p] / len(lines))) / (len(own) + rec.PRIOR_LINES)

        best = sorted((p for p in names if p not in own), key=lambda p: (-round(score(p), 12), p))[:6]
        if best:
            want[customer] = [(p, round(score(p), 12), (customer, p) == (3, "p05")) for p in best]
    assert got == want


def test_every_customer_gets_ten_and_buys_more_of_them_than_by_chance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = rec.recommend_products(spark, folder).collect()
    per_customer = Counter(r.customer_id for r in rows)
    sales = silver.silver_sales(spark, folder).select("sls_cust_id", match_key("sls_prd_key").alias("p"), "sls_order_dt").dropna()
    known = silver.silver_products(spark, folder).select(match_key("prd_key").alias("p")).distinct()
    pairs = sales.join(known, "p").groupBy("sls_cust_id", "p").agg(F.min("sls_order_dt").alias("first")).collect()
    owned = {(r.sls_cust_id, r.p) for r in pairs if r["first"] <= CUTOFF}
    held, products = Counter(c for c, _ in owned), {p for _, p in owned}
    # A wholesale customer may already have bought all products, or nearly all.
    assert per_customer == Counter({c: n for c in held if (n := min(10, len(products) - held[c]))})
    assert not owned & {(r.customer_id, r.product_number) for r in rows}
    later = {(r.sls_cust_id, r.p) for r in pairs if r["first"] > CUTOFF and r.sls_cust_id in held}
    candidates = len(held) * len(products) - len(owned)
    hits = sum(r.bought_later for r in rows)
    assert hits / len(rows) >= len(later) / candidates
