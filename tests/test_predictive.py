"""The forecast, checked on a held-out year."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from payspan.operators import predictive
from payspan.sources.tables import PayrollTables


def test_forecast_of_a_held_out_year(spark, data_dir):
    t = PayrollTables.parquet(spark, os.path.join(data_dir, "sf0.1"))
    forecast = predictive.wage_expense_forecast(t, [2022, 2023])
    assert forecast.where(F.year("Month") != 2024).count() == 0
    predicted = forecast.agg(F.sum("Forecast")).collect()[0][0]
    actual = predictive.monthly_department_wages(t, [2024]).agg(F.sum("Wages")).collect()[0][0]
    assert abs(float(predicted) - float(actual)) / float(actual) < 0.10
    per_department = forecast.groupBy("Department").agg(F.sum("Forecast").alias("f")).join(
        predictive.monthly_department_wages(t, [2024]).groupBy("Department").agg(F.sum("Wages").alias("a")),
        "Department",
    ).collect()
    errors = sorted(abs(float(r["f"]) - float(r["a"])) / float(r["a"]) for r in per_department)
    assert errors[len(errors) // 2] < 0.15
