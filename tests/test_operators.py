"""Properties of the reusable operators, checked against brute-force answers on built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.dedup import dedup_latest
from strata.operators.keys import dense_key, prefix_sum
from strata.operators.quantiles import approx_quantiles, exact_quantiles
from strata.operators.scd import apply_scd2, capture_changes, insert_new, open_versions, upsert
from strata.operators.validity import derive_validity


def test_dense_key_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50) if i % 17 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    keyed = dense_key(df, [F.col("k").asc_nulls_first(), F.col("v").asc()], "key", partitions=5)
    got = {r.v: r.key for r in keyed.collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert got == {v: i + 1 for i, (_, v) in enumerate(ordered)}


def test_dense_key_start_offset(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k int")
    keys = sorted(r.key for r in dense_key(df, [F.col("k")], "key", start=101).collect())
    assert keys == list(range(101, 111))


def test_prefix_sum_is_count_of_smaller(spark):
    rng = random.Random(5)
    values = [rng.randint(-20, 20) for _ in range(500)]
    hist = spark.createDataFrame([(v,) for v in values], "v int").groupBy("v").agg(F.count("*").alias("n"))
    got = {r.v: r.before for r in prefix_sum(hist, ["v"], "n", "before", partitions=4).collect()}
    assert got == {v: sum(1 for x in values if x < v) for v in set(values)}


def test_dedup_latest_null_dates_lose(spark):
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2020, 2, 1), "b"), (1, None, "c"), (2, None, "d")]
    df = spark.createDataFrame(rows, "id int, d date, v string")
    got = {r.id: r.v for r in dedup_latest(df, ["id"], [F.col("d").desc_nulls_last()]).collect()}
    assert got == {1: "b", 2: "d"}


def test_derive_validity(spark):
    rows = [("K", dt.datetime(2011, 7, 1), 1), ("K", dt.datetime(2012, 7, 1), 2), ("J", dt.datetime(2011, 7, 1), 3)]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, id int")
    got = {r.id: r.e for r in derive_validity(df, "k", "s", "e", [F.col("id")]).collect()}
    assert got == {1: dt.date(2012, 6, 30), 2: None, 3: None}


def _exact(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def test_exact_quantiles_brute_force(spark):
    rng = random.Random(11)
    rows = [(f"g{rng.randint(0, 6)}" if rng.random() > 0.05 else None, rng.choice([1, 5, 5, 9, 40, 200, None]))
            for _ in range(800)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.q1, r.q3) for r in exact_quantiles(df, "g", "v", {"q1": 0.25, "q3": 0.75}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: (_exact(vs, 0.25), _exact(vs, 0.75)) for g, vs in groups.items()}


def test_approx_quantiles_within_rank_bound(spark):
    rng = random.Random(13)
    rows = [("g", rng.randint(0, 10_000)) for _ in range(20_000)]
    q = approx_quantiles(spark.createDataFrame(rows, "g string, v int"), "g", "v", {"q1": 0.25}).first().q1
    xs = sorted(v for _, v in rows)
    n = len(xs)
    allowed = set(xs[max(0, int(0.25 * (n - 1) - 0.01 * n)): int(0.25 * (n - 1) + 0.01 * n) + 1])
    assert q in allowed


CUSTOMER = "id int, name string, code string"


def nsorted(rows):
    """Rows as tuples, sorted with NULLs allowed anywhere."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_insert_new_keeps_existing(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], CUSTOMER)
    source = spark.createDataFrame([(2, "B", "y"), (3, "c", None)], CUSTOMER)
    got = nsorted(insert_new(target, source, ["id"]).collect())
    assert got == [(1, "a", "x"), (2, "b", "y"), (3, "c", None)]


def test_upsert_keeps_surrogate_keys(spark):
    target = spark.createDataFrame([(1, 10, "a", "x"), (2, 20, "b", "y")], "sk long, id int, name string, code string")
    source = spark.createDataFrame([(20, "B", "y"), (40, "d", "z"), (30, "c", None)], "id int, name string, code string")
    got = nsorted(upsert(target, source, ["id"], "sk").select("sk", "id", "name", "code").collect())
    assert got == [(1, 10, "a", "x"), (2, 20, "B", "y"), (3, 30, "c", None), (4, 40, "d", "z")]


def test_scd2_closes_and_opens(spark):
    d1, d2 = dt.date(2024, 12, 31), dt.date(2025, 1, 31)
    old = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (3, "c", "z")], CUSTOMER)
    new = spark.createDataFrame([(1, "a", "x"), (2, "b", "q"), (4, "d", "w")], CUSTOMER)
    hist = apply_scd2(open_versions(old, d1), new, ["id"], ["name", "code"], d2)
    got = nsorted(hist.select("id", "code", "valid_from", "valid_to", "is_current").collect())
    end = dt.date(2025, 1, 30)
    assert got == nsorted([(1, "x", d1, None, True), (2, None, d1, end, False), (2, "q", d2, None, True),
                           (3, "z", d1, end, False), (4, "w", d2, None, True)])


def test_capture_changes_null_equal(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "y"), (3, "c", "z")], CUSTOMER)
    new = spark.createDataFrame([(1, "a", None), (2, "b", "q"), (4, "d", "w")], CUSTOMER)
    got = sorted((r.id, r.change_type) for r in capture_changes(old, new, ["id"]).collect())
    assert got == [(2, "update"), (3, "delete"), (4, "insert")]


def test_dense_key_plan_has_no_python_and_keys_are_unique(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    keyed = dense_key(df, [F.col("k"), F.col("id")], "key")
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert keyed.agg(F.countDistinct("key"), F.min("key"), F.max("key")).first() == (100, 1, 100)


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(21)
    big_rows = [(7 if rng.random() < 0.4 else rng.choice([1, 2, 3, None]), i) for i in range(4000)]
    big = spark.createDataFrame(big_rows, "k int, v int")
    small = spark.createDataFrame([(7, "a"), (7, "b"), (2, "c"), (None, "d")], "sk int, label string")
    from strata.operators.joins import hot_keys, salted_left_join
    assert 7 in hot_keys(big, "k", min_share=0.1, fraction=0.5)
    salted = salted_left_join(big, small, "k", "sk", hot=[7], buckets=5)
    plain = big.join(small, F.col("k") == F.col("sk"), "left")
    assert nsorted(salted.select("k", "v", "label").collect()) == nsorted(plain.select("k", "v", "label").collect())


def test_product_pairs_split_wide_orders_exactly(spark, data_root):
    import os
    from strata.plans import reports
    folder = os.path.join(data_root, "odd")
    whole = reports.product_pairs(spark, folder, min_orders=3, chunk_products=1000)
    split = reports.product_pairs(spark, folder, min_orders=3, chunk_products=2)
    assert nsorted(whole.collect()) == nsorted(split.collect())


def test_salted_loose_join_equals_the_plain_join(spark):
    from strata.operators.joins import loose_left_join, salted_loose_left_join
    rows = [("HOT " if i % 3 else (None if i % 2 else f"k{i}"), i) for i in range(6000)]
    big = spark.createDataFrame(rows, "k string, v int")
    small = spark.createDataFrame([("hot", 1), ("K3", 2), (None, 3)], "s string, label int")
    salted = salted_loose_left_join(big, small, "k", "s")
    assert nsorted(salted.collect()) == nsorted(loose_left_join(big, small, "k", "s").collect())


def test_load_stamp_is_in_the_session_zone(spark):
    from strata.operators.columns import stamp_load_time
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        stamped = stamp_load_time(spark.range(1), dt.datetime(2025, 1, 1)).select(F.col("dwh_create_date").cast("string"))
        assert stamped.first()[0] == "2025-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_amount_of_an_oversized_line(spark):
    from strata.functions.amounts import repair_amount
    df = spark.createDataFrame([(5, 100_000, 30_000), (10, 2, -5), (None, 2, 7)], "a int, q int, p int")
    assert [r[0] for r in df.select(repair_amount("a", "q", "p")).collect()] == [None, 10, 14]


def test_salted_fact_join_on_real_tables(spark, data_root):
    import os
    from strata.operators.joins import hot_keys, salted_left_join
    from strata.plans import gold, silver
    folder = os.path.join(data_root, "odd")
    sales = silver.silver_sales(spark, folder).select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales")
    dim = gold.customer_dimension_rows(spark, folder).select("customer_id", "country")
    hot = hot_keys(sales, "sls_cust_id", min_share=0.05, fraction=0.5)
    assert hot, "the wholesale customer should be found"
    salted = salted_left_join(sales, dim, "sls_cust_id", "customer_id", hot=hot, buckets=8)
    plain = sales.join(dim, F.col("sls_cust_id") == F.col("customer_id"), "left")
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
