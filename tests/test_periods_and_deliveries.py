"""Outages, usable stretches, daily weather, degree days and re-delivered files on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from wxgrid.functions.timeaxis import from_hours
from wxgrid.operators import deliveries, periods
from wxgrid.schema import MEASURES, VALUE_COLUMNS

H0 = 473352  # 2024-01-01 00:00 as whole hours since 1970-01-01


def at(day, hour=0, minute=0, month=1):
    return dt.datetime(2024, month, day, hour, minute)


def filled(spark, temperatures, start=H0, **others):
    """Hourly rows with the given temperatures; other measures are 1.0 unless given."""
    rows = [("S1", start + i, None if t is None else float(t)) for i, t in enumerate(temperatures)]
    df = spark.createDataFrame(rows, "station string, h long, HourlyDryBulbTemperature double")
    for m in MEASURES:
        if m != "HourlyDryBulbTemperature":
            df = df.withColumn(m, F.lit(others.get(m, 1.0)).cast("double"))
    return df.withColumn("hour", from_hours("h"))


def test_outages_are_longer_than_a_day_between_readings(spark):
    times = [at(1, 0, 51), at(1, 1, 51), at(3, 2, 21), at(3, 2, 21), at(4, 2, 21), at(5, 2, 22)]
    rows = spark.createDataFrame([("S1", t) for t in times] + [("S2", at(1))], "station string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in periods.outages(rows).collect())
    assert got == [
        ("S1", at(1, 1, 51), at(3, 2, 21), 48.5),
        ("S1", at(4, 2, 21), at(5, 2, 22), 24 + 1 / 60),
    ]


def test_usable_periods_join_at_midnight_and_ignore_rain(spark):
    t = [1.0] * 30 + [None] + [1.0] + [None] * 30 + [1.0] * 24
    got = sorted(tuple(r) for r in periods.usable_periods(filled(spark, t, HourlyPrecipitation=None)).collect())
    assert got == [("S1", at(1), at(2, 5), 30), ("S1", at(2, 7), at(2, 7), 1), ("S1", at(3, 14), at(4, 13), 24)]


def test_daily_weather_keeps_days_without_values(spark):
    rows = periods.daily_weather(filled(spark, [10.0, 20.0] + [None] * 23, HourlyPrecipitation=None)).orderBy("day").collect()
    assert (rows[0].temperature_min, rows[0].temperature_mean, rows[0].temperature_hours) == (10.0, 15.0, 2)
    assert rows[0].precipitation_total is None and rows[0].precipitation_hours == 0
    assert rows[1].temperature_max is None and rows[1].wind_speed_mean == 1.0


def test_degree_days_of_complete_months_only(spark):
    april = H0 + 24 * 91
    rows = periods.degree_days(filled(spark, [55.0] * (24 * 30) + [80.0] * 5, start=april)).orderBy("month").collect()
    assert (rows[0].month, rows[0].heating, rows[0].cooling, rows[0].typical_years) == (dt.date(2024, 4, 1), 300.0, 0.0, 1)
    assert rows[1].heating is None and rows[1].typical_heating is None and rows[1].typical_years == 0


def delivered(spark, rows):
    """Rows (file_id, file_name, modified day, header columns, time, temperature text, wind text)."""
    schema = (
        "file_id long, file_name string, modified timestamp_ntz, usable_columns array<string>, ts timestamp_ntz, "
        "HourlyDryBulbTemperature string, HourlyWindSpeed string"
    )
    df = spark.createDataFrame([(i, n, at(m), c, t, a, b) for i, n, m, c, t, a, b in rows], schema)
    missing = [c for c in VALUE_COLUMNS if c not in df.columns]
    return df.select(
        "*", F.lit("S1 ").alias("STATION"), F.lit("x").alias("delivery_station"), *[F.lit(None).cast("string").alias(c) for c in missing]
    )


BOTH = ["HourlyDryBulbTemperature", "HourlyWindSpeed"]
DELIVERED = [
    (1, "a.csv", 1, BOTH, at(1), "35", "8"),
    (1, "a.csv", 1, BOTH, at(1), "35 ", "8"),  # the same row again, but for a space
    (1, "a.csv", 1, BOTH, at(1), "38", "8"),
    (1, "a.csv", 1, BOTH, at(2), "40", "5"),
    (2, "a.csv", 2, BOTH[:1], at(1), "36.50", None),
    (3, "a.csv", 2, BOTH, at(1), "35s", "9"),
    (4, "b.csv", 1, BOTH, at(2), "41", None),
]


def test_newest_file_decides_each_value(spark):
    got = deliveries.corrected_observations(delivered(spark, DELIVERED)).orderBy("ts")
    assert [tuple(r) for r in got.select("station", "ts", *BOTH).collect()] == [("S1", at(1), None, 9.0), ("S1", at(2), 41.0, None)]


def test_revisions_compare_with_the_latest_delivery_that_has_the_column(spark):
    got = deliveries.delivery_revisions(delivered(spark, DELIVERED)).orderBy("measure")
    assert [tuple(r) for r in got.collect()] == [
        ("a.csv", 2, 3, "S1", at(1), "HourlyDryBulbTemperature", 36.5, None, None),
        ("a.csv", 1, 3, "S1", at(1), "HourlyWindSpeed", 8.0, 9.0, 1.0),
    ]
