"""Monthly CSV files whose headers differ, and the copies kept of them.  The files are made up."""

from tripyard.plans import files, layouts
from tripyard.schemas import GREEN_CSV_COLUMNS, YELLOW_CSV_COLUMNS

TRIP = {
    "VendorID": 1, "lpep_pickup_datetime": "2020-05-01 10:00:00", "lpep_dropoff_datetime": "2020-05-01 10:10:00",
    "passenger_count": 1, "trip_distance": 2.5, "PULocationID": 7, "DOLocationID": 8, "fare_amount": 9, "total_amount": 11,
}


def write(folder, name, columns, *rows):
    lines = [",".join(columns), *(",".join(str(r.get(c, "")) for c in columns) + r.get("more", "") for r in rows)]
    (folder / name).write_text("\n".join(lines) + "\n")


def test_warehouse_binds_both_services_by_header(spark, tmp_path, small_root):
    folder = tmp_path / "csv"
    folder.mkdir()
    write(folder, "green_tripdata_2020-05_1.csv", GREEN_CSV_COLUMNS, TRIP, TRIP | {"DOLocationID": 9, "more": ",1"})
    write(folder, "green_tripdata_2020-05_2.csv", GREEN_CSV_COLUMNS[::-1], TRIP | {"PULocationID": 20})
    write(folder, "green_tripdata_2020-05_3.csv", list(TRIP), TRIP | {"PULocationID": 30})
    write(folder, "yellow_tripdata_2020-05_1.csv", YELLOW_CSV_COLUMNS)
    mart = layouts.warehouse_from_csv_job(spark, str(folder), small_root).collect()
    assert [(r.service_type, r.total_trips, r.total_revenue) for r in mart] == [("green", 3, 33.0)]


def test_kept_copies_are_the_files(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    for chunk in (1, 2):
        write(folder, f"green_tripdata_2020-05_{chunk}.csv", GREEN_CSV_COLUMNS, *[TRIP | {"PULocationID": i} for i in range(9)])
    report = files.ingest_months(spark, str(folder), str(tmp_path / "lake"), "green", [2020], [5], keep_csv=True)
    assert [(r.status, r.rows) for r in report.collect()] == [("ok", 18)]
    kept = tmp_path / "lake/csv/year=2020/month=5"
    assert sorted(p.name for p in kept.glob("[!._]*")) == sorted(p.name for p in folder.iterdir())
    assert all((kept / p.name).read_text() == p.read_text() for p in folder.iterdir())
