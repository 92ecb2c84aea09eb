"""Reports and flags on small made-up series, with results worked out by hand."""

import datetime as dt

import pytest

from wxgrid.operators import hourly, stations, sun

AT = lambda hour, minute=0, day=1: dt.datetime(2024, 3, day, hour, minute)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_missing_hours_under_both_rules_and_their_flag(spark):
    # 00:30 rounds to the even hour 0 and 03:40 to 4, so the rules differ in what they miss.
    typed = spark.createDataFrame([("S", AT(0)), ("S", AT(0, 30)), ("S", AT(1, 40)), ("S", AT(3, 40)), ("S", AT(5))], "station string, ts timestamp_ntz")
    missing = hourly.missing_hours(typed)
    assert rows_of(missing) == [("S", "floor", AT(2)), ("S", "floor", AT(4)), ("S", "nearest", AT(1)), ("S", "nearest", AT(3))]
    series = spark.createDataFrame([("S", AT(h)) for h in range(5)] + [("T", AT(1))], "station string, hour timestamp_ntz")
    flagged = lambda alignment: [(r.station, r.hour.hour) for r in hourly.flag_no_source(series, missing, alignment=alignment).collect() if r.no_source_data]
    assert sorted(flagged("nearest")) == [("S", 1), ("S", 3)] and sorted(flagged("floor")) == [("S", 2), ("S", 4)]


def test_daylight_hours(spark):
    days = [("S", dt.date(2024, 3, 1), AT(6, 30), AT(18, 0)), ("S", dt.date(2024, 3, 2), None, AT(18, 0, 2))]
    found = sun.daylight_hours(spark.createDataFrame(days, "station string, day date, sunrise timestamp_ntz, sunset timestamp_ntz")).collect()
    assert [row[-1] for row in found if row[-1] is not None] == [11.5]


def test_station_profile_links_known_places(spark):
    names = ", ".join(f"{c} string" for c in stations.TEXT_FIELDS)
    texts = ["x"] * len(stations.TEXT_FIELDS)
    looked_up = spark.createDataFrame([("S", *texts, 33.5, -84.25, 300.0), ("T", *texts, None, -84.25, None)], f"station string, {names}, LAT double, LON double, ELEV_M double")
    links = {row.station: row.map_url for row in stations.station_profile(looked_up).collect()}
    assert links["S"].endswith("33.5,-84.25") and links["T"] is None
