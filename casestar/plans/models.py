"""Model jobs: case forecasts per province and report anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casestar.operators import models
from casestar.sources.tables import case_reports


def province_case_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.province_forecast(case_reports(spark, folder))


def report_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.anomaly_scores(case_reports(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return models.forecast_backtest(case_reports(spark, folder))
