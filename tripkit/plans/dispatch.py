"""Fare quotes and moves of empty taxis, for a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import dispatch as D
from tripkit.plans.tables import valid_trip_table


def upfront_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of December 2024, quoted at pickup from what the months before cost."""
    return D.upfront_fare_quotes(valid_trip_table(spark, data_dir), "2024-01-01", "2024-12-01", "2025-01-01")


def taxi_repositioning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to send empty taxis in each hour, with the least empty driving."""
    return D.taxi_repositioning_plan(valid_trip_table(spark, data_dir))


JOBS: tuple[str, ...] = ("upfront_fare_quotes", "taxi_repositioning_plan")
