"""Declared schemas of the trip tables.

Files are read with these schemas rather than inferred ones, so monthly files
whose writers ordered or typed columns differently still line up by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trip columns in delivery order, with the types the jobs rely on.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.LongType()),
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRIP_FIELDS]
    + [T.StructField("source_file", T.StringType(), True)]
)
TRIP_COLUMNS: list[str] = TRIP_SCHEMA.fieldNames()
# The trip value columns a correction message carries (everything but the key).
TRIP_VALUE_COLUMNS: list[str] = [n for n, _ in TRIP_FIELDS if n != "trip_id"]

RESUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("change_kind", T.StringType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in TRIP_FIELDS if n != "trip_id"]
    + [T.StructField("note", T.StringType(), True)]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), True),
    ]
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PU = "PULocationID"
DO = "DOLocationID"
