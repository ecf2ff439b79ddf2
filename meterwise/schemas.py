"""Column lists and Spark schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a landed monthly trip file, in file order.
TRIP_FILE_COLUMNS: tuple[str, ...] = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# The two columns that name the landed file a trip row came from.
LANDING_COLUMNS: tuple[str, ...] = ("source_month", "landing_id")

TRIP_RECORD_COLUMNS: tuple[str, ...] = TRIP_FILE_COLUMNS + LANDING_COLUMNS
BRONZE_COLUMNS: tuple[str, ...] = TRIP_RECORD_COLUMNS + ("pickup_date",)

_TRIP_TYPES: dict[str, T.DataType] = {
    "vendorid": T.LongType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "ratecodeid": T.DoubleType(),
    "store_and_fwd_flag": T.StringType(),
    "pulocationid": T.LongType(),
    "dolocationid": T.LongType(),
    "payment_type": T.LongType(),
    "fare_amount": T.DoubleType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
    "airport_fee": T.DoubleType(),
    "source_month": T.StringType(),
    "landing_id": T.LongType(),
    "pickup_date": T.DateType(),
}

# The columns the silver rules read; every other file column is carried as is.
REQUIRED_TRIP_COLUMNS: tuple[str, ...] = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def _struct(columns: tuple[str, ...], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


def trip_type(column: str) -> T.DataType:
    """Canonical Spark type of a trip file or bronze column."""
    return _TRIP_TYPES[column]


TRIP_FILE_SCHEMA = _struct(TRIP_FILE_COLUMNS, _TRIP_TYPES)
TRIP_RECORD_SCHEMA = _struct(TRIP_RECORD_COLUMNS, _TRIP_TYPES)
BRONZE_SCHEMA = _struct(BRONZE_COLUMNS, _TRIP_TYPES)

FILE_LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType(), True),
        T.StructField("source_month", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("landing_kind", T.StringType(), True),
        T.StructField("producer", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("locationid", T.LongType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("pickup_date", T.DateType(), True),
        T.StructField("pickup_at", T.TimestampNTZType(), True),
        T.StructField("dropoff_at", T.TimestampNTZType(), True),
        T.StructField("passenger_count", T.LongType(), True),
        T.StructField("trip_distance_miles", T.DoubleType(), True),
        T.StructField("pu_location_id", T.LongType(), True),
        T.StructField("do_location_id", T.LongType(), True),
        T.StructField("payment_type", T.LongType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("tolls_amount", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("trip_duration_min", T.DoubleType(), True),
    ]
)
SILVER_COLUMNS: tuple[str, ...] = tuple(f.name for f in SILVER_SCHEMA.fields)

ENRICHED_EXTRA_COLUMNS: tuple[str, ...] = (
    "pu_borough",
    "pu_zone",
    "do_borough",
    "do_zone",
    "pickup_hour",
    "pickup_weekday",
    "dollars_per_mile",
    "dollars_per_minute",
    "tip_pct",
    "is_airport_trip",
    "payment_method",
)
ENRICHED_COLUMNS: tuple[str, ...] = SILVER_COLUMNS + ENRICHED_EXTRA_COLUMNS

REJECTED_SCHEMA = T.StructType(
    TRIP_RECORD_SCHEMA.fields
    + [T.StructField("reasons", T.ArrayType(T.StringType(), False), True)]
)

QUALITY_GATE_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("failures", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)
