"""Hand-built trip rows for the tests.

``trip`` makes one raw row (the 21 trip-record columns) from the base trip,
overriding any field; the values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from meterwise import schemas

BASE_PICKUP = dt.datetime(2023, 1, 2, 8, 0, 0)
LANDING_ID = 1001


def trip(**changes) -> dict:
    seconds = changes.pop("seconds", 600)
    pickup = changes.pop("pickup", BASE_PICKUP)
    row = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": None if pickup is None else pickup + dt.timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 161,
        "dolocationid": 237,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 15.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "source_month": "2023-01",
        "landing_id": LANDING_ID,
    }
    row.update(changes)
    return row


def trips_df(spark, rows):
    ordered = [tuple(r[c] for c in schemas.TRIP_RECORD_COLUMNS) for r in rows]
    return spark.createDataFrame(ordered, schemas.TRIP_RECORD_SCHEMA)


def zones_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ZONE_SCHEMA)


# Zone rows made up for the tests.
GOLDEN_ZONES = [
    (132, "Queens", "Airport", "Airports"),
    (161, "Manhattan", "Centre", "Core Zone"),
    (237, "Manhattan", "Uptown", "Core Zone"),
]


def golden_trips() -> list[dict]:
    """100 trips with hand-computed marts: 50 short card trips, 49 airport cash runs, 1 other."""
    rows = [trip() for _ in range(50)]
    rows += [
        trip(
            pulocationid=132, dolocationid=161, pickup=dt.datetime(2023, 1, 2, 23, 0), seconds=2400,
            trip_distance=17.0, payment_type=2, fare_amount=70.0, tip_amount=0.0, total_amount=80.0,
        )
        for _ in range(49)
    ]
    rows.append(
        trip(
            pulocationid=999, dolocationid=237, seconds=120, trip_distance=0.5, payment_type=3,
            fare_amount=0.0, tip_amount=0.0, total_amount=4.0,
        )
    )
    return rows
