"""Column orders and types of the raw trip deliveries and the warehouse models.

The values below are the public column layouts of the monthly trip files (yellow has 18
CSV columns, green 20) and the shapes of the staging, union and fact models.
"""

from __future__ import annotations

# Yellow CSV columns, in file order.
YELLOW_CSV_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Green CSV columns, in file order.
GREEN_CSV_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

# Columns read as whole numbers from CSV (written as 1 or 1.0).
CSV_INTEGER_COLUMNS = {
    "VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "trip_type",
}
CSV_TEXT_COLUMNS = {"store_and_fwd_flag"}


# What the columns of the landing tables hold.
COLUMN_DESCRIPTIONS = {
    "unique_row_id": "Fingerprint of vendor, times and zones; rows with a known one are not loaded",
    "file_name": "Delivered file that the row comes from",
    "VendorID": "Company whose meter recorded the trip",
    "tpep_pickup_datetime": "Local time at which the meter was switched on",
    "lpep_pickup_datetime": "Local time at which the meter was switched on",
    "tpep_dropoff_datetime": "Local time at which the meter was switched off",
    "lpep_dropoff_datetime": "Local time at which the meter was switched off",
    "passenger_count": "Passengers, as entered by the driver",
    "trip_distance": "Miles by the meter",
    "RatecodeID": "Code of the rate at the end of the trip",
    "store_and_fwd_flag": "Y if the trip was held in the vehicle before it was sent",
    "PULocationID": "Zone of the pickup",
    "DOLocationID": "Zone of the dropoff",
    "payment_type": "Code of the way of payment",
    "trip_type": "Code: hailed on the street or dispatched",
    "fare_amount": "Fare by time and distance, in dollars",
    "extra": "Surcharges for rush hour and night, in dollars",
    "mta_tax": "Transit tax, in dollars",
    "tip_amount": "Tips by card, in dollars; cash tips are not known",
    "tolls_amount": "Tolls of the trip, in dollars",
    "ehail_fee": "Fee for hailing by app, in dollars",
    "improvement_surcharge": "Flat surcharge per trip, in dollars",
    "total_amount": "Total charged, without cash tips, in dollars",
    "congestion_surcharge": "Surcharge for the congestion zone, in dollars",
}


def csv_kind(column: str) -> str:
    """'int', 'timestamp', 'text' or 'double' for a trip CSV column."""
    if column in CSV_INTEGER_COLUMNS:
        return "int"
    if column.endswith("_datetime"):
        return "timestamp"
    if column in CSV_TEXT_COLUMNS:
        return "text"
    return "double"


def service_columns(service: str) -> list[str]:
    if service == "yellow":
        return YELLOW_CSV_COLUMNS
    if service == "green":
        return GREEN_CSV_COLUMNS
    raise ValueError(f"unknown service {service!r}; expected 'yellow' or 'green'")


def pickup_column(service: str) -> str:
    return {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}[
        _checked(service)
    ]


def dropoff_column(service: str) -> str:
    return {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}[
        _checked(service)
    ]


def _checked(service: str) -> str:
    if service not in ("yellow", "green"):
        raise ValueError(f"unknown service {service!r}; expected 'yellow' or 'green'")
    return service


MONEY = "decimal(38,9)"

# The business key of a trip: the same vendor, times and zones mean the same trip.
TRIP_KEY = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
    "dropoff_location_id",
]

UNION_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "service_type",
]

FACT_COLUMNS = [
    "trip_id", "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "payment_type_id", "pickup_datetime", "dropoff_datetime", "trip_distance",
    "passenger_count", "trip_duration", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "service_type",
    "trip_type", "trip_type_description", "store_and_fwd_flag", "store_and_fwd_description",
]

# Service months the warehouse covers.
FIRST_YEAR = 2019
LAST_YEAR = 2020
