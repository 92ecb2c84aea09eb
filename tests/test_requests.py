"""Routing of run requests and their series, on files and rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from wxgrid.plans.requests import route_requests, series_for_requests
from wxgrid.schema import VALUE_COLUMNS

HEADER = ["STATION", "DATE", "HourlyDryBulbTemperature"]


def archive(spark):
    at = dt.datetime(2024, 5, 1)
    files = spark.createDataFrame(
        [(1, "lcd/a/12345.csv", "12345.csv", at, 10, HEADER), (2, "lcd/b/23456.csv", "23456.csv", at, 10, ["STATION"])],
        "file_id long, path string, file_name string, modified timestamp_ntz, size_bytes long, header array<string>",
    )
    # Hourly readings from 30 January to 2 March, the hours since the start as temperature.
    days = [dt.date(2024, 1, 30) + dt.timedelta(k) for k in range(33)]
    rows = spark.createDataFrame(
        [(1, "S1", f"{d}T{h:02d}:00:00", str(24 * k + h)) for k, d in enumerate(days) for h in range(24)],
        "file_id long, STATION string, DATE string, HourlyDryBulbTemperature string",
    )
    others = [c for c in VALUE_COLUMNS if c not in HEADER]
    return files, rows.select("*", *[F.lit(None).cast("string").alias(c) for c in others])


def requests(spark, *asked):
    rows = [(k, dt.datetime(2024, 6, 1), target, frequency) for k, (target, frequency) in enumerate(asked)]
    return spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, target string, frequency string")


def test_routes_and_reasons(spark):
    files, _ = archive(spark)
    asked = requests(
        spark, (" lcd/a/ ", None), ("lcd/a/12345.csv", "15T"), ("lcd/a", "X"), ("lcd/b", "D"), ("lcd/a", "99999999999999999999D"), ("lcd/a", "2M"),
        ("lcd/a", "0D"),
    )
    got = route_requests(asked, files).orderBy("request_id").collect()
    assert [(r.route, r.files, r.accepted) for r in got] == [
        ("pass", 1, True), ("upsample", 1, True), ("rejected", 1, False), ("fixed", 0, False), ("fixed", 1, True), ("calendar", 1, True),
        ("rejected", 1, False),
    ]
    assert got[2].reason == "unsupported frequency 'X'" and got[3].reason == "no accepted observation file at 'lcd/b'"


def test_series_of_requests(spark):
    files, rows = archive(spark)
    asked = requests(spark, ("lcd/a", "2M"), ("lcd/a/", "2MS"), ("lcd/a", "X"), ("lcd/a", "2MS"), ("lcd/a", "D"), ("lcd/a", "30T"))
    got = series_for_requests(spark, asked, files, rows).orderBy("request_id", "DATE").collect()
    of = {k: [(r.DATE, r.DryBulbTemperature) for r in got if r.request_id == k] for k in range(6)}
    assert [str(d.date()) for d, _ in of[0]] == ["2024-01-31", "2024-03-31"]
    assert [str(d.date()) for d, _ in of[1]] == ["2024-01-01", "2024-03-01"] and of[3] == of[1]
    assert of[2] == [(None, None)]
    assert len(of[4]) == 33 and {"Sunrise", "Sunset", "No source data"} <= set(got[0].asDict())
    assert of[5][:3] == [(dt.datetime(2024, 1, 30, 0), 0.0), (dt.datetime(2024, 1, 30, 0, 30), 0.5), (dt.datetime(2024, 1, 30, 1), 1.0)]
