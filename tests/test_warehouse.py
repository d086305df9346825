"""The versioned warehouse store: committed versions only, catalog repointing, audit rows."""

import os
import tempfile

from strata.sources.warehouse import Warehouse


def test_uncommitted_newer_version_is_invisible(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.publish(spark.createDataFrame([(1,)], "x int"), "silver", "t")
    # A stopped write: a newer version folder with data files but no commit marker.
    stopped = wh.new_version_path("silver", "t")
    os.makedirs(stopped)
    with open(os.path.join(stopped, "part-00000.parquet"), "wb") as f:
        f.write(b"not a finished file")
    assert [r.x for r in wh.read("silver", "t").collect()] == [1]


def test_catalog_table_follows_each_publish(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.publish(spark.createDataFrame([(1,)], "x int"), "silver", "t2")
    assert [r.x for r in spark.table("silver.t2").collect()] == [1]
    wh.publish(spark.createDataFrame([(2,), (3,)], "x int"), "silver", "t2")
    assert sorted(r.x for r in spark.table("silver.t2").collect()) == [2, 3]


def test_views_read_current_tables(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.publish(spark.createDataFrame([(1,)], "x int"), "silver", "t3")
    wh.publish_view("v3", "SELECT x * 10 AS y FROM silver.t3")
    wh.publish(spark.createDataFrame([(5,)], "x int"), "silver", "t3")
    assert [r.y for r in spark.table("gold.v3").collect()] == [50]


def test_batch_records_steps_and_total(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    steps = [("a", lambda: wh.publish(spark.createDataFrame([(1,), (2,)], "x int"), "bronze", "a")),
             ("b", lambda: wh.publish(spark.createDataFrame([(3,)], "x int"), "bronze", "b"))]
    results = wh.run_batch("bronze", steps)
    assert [(r.table_name, r.rows) for r in results] == [("a", 2), ("b", 1)]
    audit = {r.table_name: r for r in wh.audit().collect()}
    assert audit["(batch)"].rows == 3 and audit["(batch)"].status == "ok"


def test_new_columns_reach_the_catalog(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish(spark.range(3).selectExpr("id AS a"), "silver", "growing")
    wh.publish(spark.range(4).selectExpr("id AS a", "id AS b"), "silver", "growing")
    assert spark.table("silver.growing").columns == ["a", "b"] and spark.table("silver.growing").count() == 4
    scratch = Warehouse(spark, str(tmp_path / "scratch"), in_catalog=False)
    scratch.publish(spark.range(1).selectExpr("id AS other"), "silver", "growing")
    assert spark.table("silver.growing").count() == 4


def test_an_emptied_batch_replaces_the_old_one(spark, tmp_path):
    from strata.plans.loads import load_batch
    rows = spark.range(5)
    load_batch(rows, str(tmp_path / "t"), "batch", 1)
    load_batch(rows, str(tmp_path / "t"), "batch", 2)
    load_batch(rows.limit(0), str(tmp_path / "t"), "batch", 1)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).groupBy("batch").count().collect()] == [(2, 5)]
