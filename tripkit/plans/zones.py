"""How zones hang together and how their demand changes, for a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import demand as D
from tripkit.operators import routes as R
from tripkit.operators import timelines as T
from tripkit.operators import zone_network as N
from tripkit.plans.routes import VALID_TRIPS_SQL
from tripkit.plans.tables import valid_trip_table
from tripkit.schema import TRIP_COLUMNS
from tripkit.workspace import run_dir

# Pickups at most five minutes apart pair up in order, each ride once: a run of
# n such pickups gives n // 2 pairs.
SHAREABLE_SOLO_RIDES_SQL = f"""
WITH rides AS (
  SELECT DISTINCT {", ".join(c for c in TRIP_COLUMNS if c != "trip_id")} FROM ({VALID_TRIPS_SQL})
  WHERE passenger_count = 1 AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)),
gaps AS (
  SELECT PULocationID AS p, DOLocationID AS d, tpep_pickup_datetime AS t,
    lag(t) OVER (PARTITION BY p, d ORDER BY t) AS before FROM rides),
numbered AS (
  SELECT p, d, sum(CASE WHEN t <= before + INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY p, d ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM gaps),
runs AS (SELECT p, d, run, count(*) AS n FROM numbered GROUP BY ALL)
SELECT p AS Pickup_Zone, d AS Dropoff_Zone, CAST(sum(n) AS BIGINT) AS solo_rides,
  CAST(sum(n // 2) AS BIGINT) AS shared_pairs FROM runs GROUP BY ALL
"""


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes that take longer than a detour through other zones."""
    return N.fastest_zone_paths(R.route_stats(valid_trip_table(spark, data_dir)))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of zones that mostly exchange trips with each other."""
    return N.zone_communities(valid_trip_table(spark, data_dir))


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of 2024 on which a zone's daily demand moved to a new level."""
    return D.zone_demand_shifts(valid_trip_table(spark, data_dir))


def fare_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare quartiles and distinct routes for every span of months of 2024,
    answered from one stored summary per month."""
    path = run_dir(spark, "fare-summaries")
    D.monthly_fare_summaries(valid_trip_table(spark, data_dir)).write.parquet(path)
    return D.fare_spans(spark.read.parquet(path))


def shareable_solo_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi rides that solo riders of the same route could have saved."""
    return T.shareable_solo_rides(valid_trip_table(spark, data_dir))


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "fastest_zone_paths",
    "zone_communities",
    "zone_demand_shifts",
    "fare_sketches",
    "shareable_solo_rides",
)
