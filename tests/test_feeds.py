"""Feed file readers: positional typed reads and line numbering across file splits."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import repair_amount, repair_price
from strata.sources.feeds import ingest_csv, ingest_csv_tolerant, numbered_lines
from strata.sources.schemas import BRONZE_SCHEMAS


def _write(lines):
    folder = tempfile.mkdtemp(prefix="strata-feed-")
    path = os.path.join(folder, "feed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_line_numbers_exact_across_many_splits(spark):
    path = _write([f"line {i}," + "x" * (i % 37) for i in range(5000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = numbered_lines(spark, path)
        assert rows.rdd.getNumPartitions() > 10
        got = {r.line_index: r.value for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: f"line {i}," + "x" * (i % 37) for i in range(5000)}


def test_tolerant_ingest_splits_good_and_bad_lines(spark):
    # Made-up feed lines for the test, two of them deliberately malformed.
    header = ",".join(f.name for f in BRONZE_SCHEMAS["crm_sales_details"].fields)
    lines = [header,
             "SO1,AB-1,7,20200101,20200105,20200115,20,2,10",
             "SO1,AB-2,7,20200101,20200105,20200115,20,n/a,10",
             "SO2, AB-3 ,,0,,,,1,",
             "SO3,AB-4,7,20200101,20200105,20200115,20,2"]
    rows, rejects = ingest_csv_tolerant(spark, _write(lines), BRONZE_SCHEMAS["crm_sales_details"])
    assert sorted(r.line_number for r in rejects.collect()) == [2, 4]
    good = sorted(rows.collect(), key=lambda r: r.sls_ord_num)
    assert [tuple(r) for r in good] == [("SO1", "AB-1", 7, 20200101, 20200105, 20200115, 20, 2, 10),
                                        ("SO2", " AB-3 ", None, 0, None, None, None, 1, None)]


def test_strict_ingest_is_positional_and_keeps_spaces(spark):
    schema = BRONZE_SCHEMAS["erp_loc_a101"]
    path = _write(["cid,cntry", "CS-1, de ", "CS-2,", "CS-3,\"US\""])
    got = [tuple(r) for r in ingest_csv(spark, path, schema).collect()]
    assert got == [("CS-1", " de "), ("CS-2", None), ("CS-3", '"US"')]


def _expected_repair(a, q, p):
    v = None if q is None or p is None else q * abs(p)
    amount = v if (a is None or a <= 0 or (v is not None and a != v)) else a
    if p is None or p <= 0:
        if a is None or q is None or q == 0:
            price = None
        else:
            price = int(a / q) if a * q >= 0 else -int(abs(a) // abs(q))
    else:
        price = p
    return amount, price


small_ints = st.one_of(st.none(), st.integers(-50, 50))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(small_ints, small_ints, small_ints), min_size=1, max_size=40))
def test_sales_repairs_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p int")
    got = [tuple(r) for r in df.select(repair_amount("a", "q", "p"), repair_price("a", "q", "p")).collect()]
    assert got == [_expected_repair(*r) for r in rows]


def test_rejects_of_a_feed_in_parts_are_numbered_through(spark, tmp_path):
    # Made-up feed lines for the test; lines 2, 3 and 5 are deliberately malformed.
    for part, lines in enumerate([["CS-1,DE", "CS-2"], ["CS-3"], ["CS-4,US", "CS-5,US,", "CS-6,"]]):
        (tmp_path / f"part-{part:05d}.txt").write_text("\n".join(["cid,cntry", *lines]) + "\n")
    rows, rejects = ingest_csv_tolerant(spark, str(tmp_path), BRONZE_SCHEMAS["erp_loc_a101"])
    assert sorted((r.line_number, r.raw_line) for r in rejects.collect()) == [(2, "CS-2"), (3, "CS-3"), (5, "CS-5,US,")]
    assert sorted(r.cid for r in rows.collect()) == ["CS-1", "CS-4", "CS-6"]
