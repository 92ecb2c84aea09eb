"""Aggregates of longer bins, on small series whose results are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxgrid.operators import frequency

H0 = 473352  # 2024-01-01 00:00 as whole hours since 1970-01-01
MEASURES = ["HourlyPrecipitation", "HourlyWindDirection", "HourlyDryBulbTemperature"]
AGGS = {"HourlyPrecipitation": "sum", "HourlyWindDirection": "direction"}


def hours(spark, rows):
    """An hourly series from midnight of 1 January 2024: (rain, direction, temperature) for each hour."""
    df = spark.createDataFrame([("S1", H0 + k, *row) for k, row in enumerate(rows)], "station string, h long, " + ", ".join(f"{m} double" for m in MEASURES))
    return df.withColumn("hour", F.timestamp_add("HOUR", "h", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def values(df):
    return [tuple(row) for row in df.orderBy("ts").drop("station", "ts").collect()]


def test_rain_is_summed_and_wind_averaged_around_north(spark):
    rows = [(0.1, 350.0, 10.0), (0.2, 10.0, 20.0), (None, None, None), (None, 90.0, 1.0), (None, 270.0, 3.0), (None, None, None)]
    rows += [(0.5, 360.0, None), (None, 359.999, None), (None, None, None)]
    got = values(frequency.downsample_fixed(hours(spark, rows), 180, measures=MEASURES, aggs=AGGS))
    assert [(round(rain, 6) if rain else rain, *others) for rain, *others in got] == [(0.3, 0.0, 15.0), (None, None, 2.0), (0.5, 0.0, None)]
    (month,) = values(frequency.downsample_calendar(hours(spark, rows), "M", measures=MEASURES, aggs=AGGS | {"HourlyDryBulbTemperature": "max"}))
    assert round(month[0], 6) == 0.8 and month[1:] == (0.0, 20.0)


def test_direction_comes_from_the_readings_of_each_bin(spark):
    series = hours(spark, [(0.0, 180.0, 1.0)] * 30)
    readings = spark.createDataFrame(
        [("S1", dt.datetime(2024, 1, 1, 2, 59), 350.0), ("S1", dt.datetime(2024, 1, 1, 0, 1), 20.0), ("S1", dt.datetime(2024, 1, 1, 3), 90.0), ("S1", dt.datetime(2023, 12, 31, 23), 90.0)],
        "station string, ts timestamp_ntz, HourlyWindDirection double",
    )
    got = values(frequency.aggregated_series(series, "3H", AGGS, readings, measures=MEASURES))
    assert [row[1] for row in got] == [5.0, 90.0] + [None] * 8
    assert [row[1] for row in values(frequency.aggregated_series(series, "2D", AGGS, readings, measures=MEASURES))] == [31.26]
    assert [row[1] for row in values(frequency.aggregated_series(series, "M", AGGS, readings, measures=MEASURES))] == [31.26]


def test_unknown_aggregates_and_short_steps_are_rejected(spark):
    series = hours(spark, [(0.0, 0.0, 0.0)])
    with pytest.raises(ValueError):
        frequency.downsample_fixed(series, 180, measures=MEASURES, aggs={"HourlyPrecipitation": "median"})
    with pytest.raises(ValueError):
        frequency.aggregated_series(series, "15T", AGGS)


@pytest.mark.parametrize(("text", "n"), [("150000T", 150_000), ("0003H", 3), ("9" * 30 + "M", frequency.LARGEST_MULTIPLE), ("W", 1)])
def test_any_positive_multiple_has_a_route(spark, text, n):
    assert frequency.parse_frequency(text).n == n
    row = spark.range(1).select(*frequency.frequency_route(F.lit(text))[:1], frequency.multiple(F.lit(text)).alias("n")).first()
    assert row[0] == frequency.parse_frequency(text).route and row.n == n


@pytest.mark.parametrize("text", ["999999999999M", "999999999999W", "999999999999D", "999999999999MS"])
def test_labels_of_huge_steps_stay_within_the_calendar(spark, text):
    series = hours(spark, [(0.0, 0.0, float(k)) for k in range(24 * 40)])
    labels = [row.ts.year for row in frequency.to_frequency(series, text, measures=MEASURES).collect()]
    assert labels[0] == 2024 and max(labels) <= 9999
    assert len(labels) == (1 if text.endswith(("D", "MS")) else 2)
