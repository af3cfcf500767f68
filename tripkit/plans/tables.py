"""Input tables of a data folder, raw and cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators.cleaning import clean_trips, filter_valid_locations
from tripkit.sources.trips import read_model_scores, read_resubmissions, read_trips, table_path


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of ``trip_records`` with the declared schema."""
    return read_trips(spark, table_path(data_dir, "trip_records"))


def clean_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips passing every cleaning rule (filters pushed into the scan)."""
    return clean_trips(raw_trips(spark, data_dir))


def valid_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose pickup and dropoff zones are both known and positive."""
    return filter_valid_locations(clean_trip_table(spark, data_dir))


def resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_resubmissions(spark, table_path(data_dir, "trip_resubmissions"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_scores(spark, table_path(data_dir, "model_scores"))
