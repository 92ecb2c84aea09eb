"""Hand-worked cases: small series built in the test, with odd rows, and their expected results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxgrid.functions.parsing import hhmm_time, parse_number, round_half_even, slugify
from wxgrid.operators import frequency, hourly, sun

H0 = 473352  # 2024-01-01 00:00 as whole hours since 1970-01-01


def series(spark, values, start=H0, station="S1", col="HourlyDryBulbTemperature"):
    rows = [(station, start + i, None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"station string, h long, {col} double")
    return df.withColumn("hour", F.timestamp_add("HOUR", "h", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def fill(spark, values, **kw):
    grid = series(spark, values).withColumn("observed", F.col("HourlyDryBulbTemperature").isNotNull())
    out = hourly.interpolate_gaps(grid, measures=["HourlyDryBulbTemperature"], **kw)
    return [r[0] for r in out.orderBy("h").select("HourlyDryBulbTemperature").collect()]


def test_interpolation_between_neighbours(spark):
    assert fill(spark, [20, None, None, None, None, 25]) == [20, 21, 22, 23, 24, 25]


def test_forward_limit_fills_start_of_long_gap(spark):
    assert fill(spark, [0, None, None, None, None, 10], limit=2) == [0, 2, 4, None, None, 10]
    assert fill(spark, [0, None, None, None, None, 10], limit=2, gap_policy="whole") == [0, None, None, None, None, 10]


def test_forward_holds_after_last_and_leaves_leading(spark):
    assert fill(spark, [None, 5, None, None, None], limit=2) == [None, 5, 5, 5, None]
    assert fill(spark, [None, 5, None, None, None], limit=2, gap_policy="whole") == [None, 5, None, None, None]


def test_limit_zero_fills_nothing_and_negative_is_rejected(spark):
    assert fill(spark, [1, None, 3], limit=0) == [1, None, 3]
    with pytest.raises(ValueError):
        fill(spark, [1, None, 3], limit=-1)


def test_interpolation_across_chunk_borders(spark):
    from wxgrid.operators.ordered import CHUNK

    start = (H0 // CHUNK + 1) * CHUNK - 2  # the gap spans a chunk border
    vals = [0.0] + [None] * 5 + [6.0]
    grid = series(spark, vals, start=start)
    out = hourly.interpolate_gaps(grid, measures=["HourlyDryBulbTemperature"])
    assert [r[0] for r in out.orderBy("h").select("HourlyDryBulbTemperature").collect()] == [0, 1, 2, 3, 4, 5, 6]


def test_repeated_vectors_keep_first(spark):
    kept = hourly.drop_repeated_vectors(series(spark, [1, 5, 1, 9]), measures=["HourlyDryBulbTemperature"])
    assert sorted(r.h - H0 for r in kept.collect()) == [0, 1, 3]


def test_vectors_with_nulls_in_other_places_are_no_repeats(spark):
    measures = ["HourlyDryBulbTemperature", "HourlyWindSpeed"]
    pairs = [(None, 5.0), (5.0, None), (None, 5.0), (0.0, 5.0), (-0.0, 5.0)]
    hours = spark.createDataFrame([("S1", H0 + 5000 * i, *pair) for i, pair in enumerate(pairs)], "station string, h long, " + ", ".join(f"{m} double" for m in measures))
    kept = hourly.drop_repeated_vectors(hours.withColumn("hour", F.timestamp_add("HOUR", "h", F.lit("1970-01-01").cast("timestamp_ntz"))), measures=measures)
    assert sorted((r.h - H0) // 5000 for r in kept.collect()) == [0, 1, 3]


def upsampled(spark, values, step, keep_gaps=False):
    out = frequency.upsample(series(spark, values), step, measures=["HourlyDryBulbTemperature"], keep_gaps=keep_gaps)
    return [r[0] for r in out.orderBy("ts").select("HourlyDryBulbTemperature").collect()]


def test_upsample_cases(spark):
    assert upsampled(spark, [0, 4], 15) == [0, 1, 2, 3, 4]
    assert upsampled(spark, [0, None, 8], 30) == [0, 2, 4, 6, 8]
    assert upsampled(spark, [0, None, 8], 30, keep_gaps=True) == [0, None, None, None, 8]
    assert upsampled(spark, [0, 8, 8, 4], 45) == [0, 1, 2, 3, 4]
    assert upsampled(spark, [0, 8, 8, 4], 45, keep_gaps=True) == [0, 6, 8, 7, 4]


def test_fixed_bins_from_first_midnight(spark):
    s = series(spark, [1, 2, 3, 4], start=H0 + 1)
    out = frequency.downsample_fixed(s, 180, measures=["HourlyDryBulbTemperature"]).orderBy("ts").collect()
    assert [(r.ts.hour, r.HourlyDryBulbTemperature) for r in out] == [(0, 1.5), (3, 3.5)]


def test_weekly_labels_end_on_sunday(spark):
    s = series(spark, [1.0, 2.0], start=H0 + 6 * 24 + 23)  # 2024-01-07 23:00 and 2024-01-08 00:00
    out = frequency.downsample_calendar(s, "W", measures=["HourlyDryBulbTemperature"]).orderBy("ts").collect()
    assert [r.ts.date() for r in out] == [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_business_day_and_quarter_labels(spark):
    s = series(spark, [1.0] * 24 * 3, start=H0 + 5 * 24)  # Saturday 6 January to Monday 8 January
    b = frequency.downsample_calendar(s, "B", measures=["HourlyDryBulbTemperature"]).orderBy("ts").collect()
    assert [r.ts.date() for r in b] == [dt.date(2024, 1, 5), dt.date(2024, 1, 8)]
    q = frequency.downsample_calendar(s, "Q", measures=["HourlyDryBulbTemperature"]).collect()
    assert [r.ts.date() for r in q] == [dt.date(2024, 3, 31)]


def test_month_multiples_end_at_their_label(spark):
    s = series(spark, [float(d) for d in range(91) for _ in range(24)])  # 1 January to 31 March
    two = frequency.downsample_calendar(s, "M", 2, measures=["HourlyDryBulbTemperature"]).orderBy("ts").collect()
    assert [(r.ts.date(), r.HourlyDryBulbTemperature) for r in two] == [(dt.date(2024, 1, 31), 15.0), (dt.date(2024, 3, 31), 60.5)]
    start = frequency.downsample_calendar(s, "MS", 2, measures=["HourlyDryBulbTemperature"]).orderBy("ts").collect()
    assert [(r.ts.date(), r.HourlyDryBulbTemperature) for r in start] == [(dt.date(2024, 1, 1), 29.5), (dt.date(2024, 3, 1), 75.0)]


def test_number_parsing_rejects_flags(spark):
    texts = ["+0.03", "T", "0.02s", "5f", "NaN", "1e3", " 7 ", ".5", "5.", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [0.03, None, None, None, None, None, 7.0, 0.5, 5.0, None, None]


def test_hhmm_times(spark):
    df = spark.createDataFrame([(751.0,), (1709.0,), (130.0,), (779.0,), (751.5,)], "x double")
    got = [r[0] for r in df.select(hhmm_time(F.lit("2024-01-01").cast("date"), F.col("x"))).collect()]
    assert [None if g is None else (g.hour, g.minute) for g in got] == [(7, 51), (17, 9), (1, 30), None, None]


def test_rounding_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 1.01]


def test_slug(spark):
    # Made-up station names for the test.
    df = spark.createDataFrame([("CHICAGO O'HARE INTERNATIONAL",), ("SÃO PAULO -- CAMPO DE MARTE",)], "n string")
    assert [r[0] for r in df.select(slugify("n")).collect()] == ["chicago-ohare-international", "sao-paulo-campo-de-marte"]


def test_sun_times_carried_from_midnight(spark):
    grid = series(spark, [1.0] * 24 * 4, start=H0 + 5).select("station", "hour")
    sun_rows = [("S1", dt.date(2024, 1, d), dt.datetime(2024, 1, d, 7, 0), dt.datetime(2024, 1, d, 17, 0)) for d in (1, 2, 4)]
    s = spark.createDataFrame(sun_rows, "station string, day date, sunrise timestamp_ntz, sunset timestamp_ntz")
    out = sun.attach_sun_times(grid, s).orderBy("hour").collect()
    by_day = {}
    for r in out:
        by_day.setdefault(r.hour.day, set()).add(r.Sunrise)
    assert by_day[1] == {None}
    assert by_day[3] == {dt.datetime(2024, 1, 2, 7, 0)}
    by = sun.attach_sun_times(grid, s, match="day").orderBy("hour").collect()
    assert {r.Sunrise for r in by if r.hour.day == 3} == {None}
    assert {r.Sunrise for r in by if r.hour.day == 1} == {dt.datetime(2024, 1, 1, 7, 0)}
