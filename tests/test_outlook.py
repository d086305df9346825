"""The sales forecast: its months, its accuracy, and that it never reads the year it forecasts."""

import os

from pyspark.sql import functions as F

from strata.plans import outlook


def test_forecast_learns_from_earlier_years_only(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    rows = outlook.sales_forecast(spark, folder).collect()
    by_category = {r.category for r in rows}
    assert len(rows) == 24 * len(by_category) and len({(r.category, r.month) for r in rows}) == len(rows)
    past = [r for r in rows if r.month.year == 2024 and r.forecast is not None]
    assert sum(abs(r.revenue - r.forecast) for r in past) < 0.6 * sum(r.revenue for r in past)
    assert all(r.revenue is None for r in rows if r.month.year == 2025)

    for name in os.listdir(folder):
        if name.startswith(("crm_", "erp_")) and name != "crm_sales_details.parquet":
            os.symlink(os.path.join(folder, name), tmp_path / name)
    sales = spark.read.parquet(f"{folder}/crm_sales_details.parquet")
    halved = F.when(F.col("sls_order_dt") >= 20240101, F.lit(1)).otherwise(F.col("sls_quantity")).cast("int")
    sales.withColumn("sls_quantity", halved).write.parquet(str(tmp_path / "crm_sales_details.parquet"))
    changed = {(r.category, r.month): r.forecast for r in outlook.sales_forecast(spark, str(tmp_path)).collect()}
    assert all(changed[r.category, r.month] == r.forecast for r in past)
