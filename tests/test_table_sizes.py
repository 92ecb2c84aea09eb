"""How much of a table a job broadcasts or shuffles, read from the plan after it has run."""

import re
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

from pyspark.sql import functions as F

from wxgrid.operators import clean, hourly
from wxgrid.plans.pipeline import Options, Run
from wxgrid.schema import VALUE_COLUMNS
from wxgrid.sources import observations as obs

READING = dict.fromkeys(VALUE_COLUMNS, "29.92")


def sizes(df, stage: str) -> list[tuple[float, float]]:
    """Bytes and rows of each stage of a kind in the plan that ``df`` ran with."""
    units = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    found = re.findall(stage + r" .*?sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)", plan.getvalue())
    assert found
    return [(float(size) * units[unit], float(rows)) for size, unit, rows in found]


def raw_rows(spark, rows):
    columns = ["STATION", "ts", *VALUE_COLUMNS, "delivery_station"]
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'ts' else 'string'}" for c in columns)
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], schema)


def test_missing_hours_are_not_broadcast_row_by_row(spark):
    times = spark.createDataFrame([("A", datetime(1960, 1, 1)), ("A", datetime(1990, 1, 1)), ("B", datetime(1990, 1, 1, 0, 15)), ("B", datetime(1990, 1, 1, 3))], "station string, ts timestamp_ntz")
    asked = [("A", datetime(1960, 1, 1)), ("A", datetime(1960, 1, 1, 1)), ("A", datetime(1969, 12, 31, 23)), ("A", datetime(1970, 1, 1)), ("A", datetime(1970, 1, 1, 1))]
    asked += [("A", datetime(1970, 1, 1, 1, 15)), ("A", datetime(1990, 1, 1)), ("A", datetime(1990, 1, 1, 1)), ("B", datetime(1990, 1, 1, 1)), ("B", datetime(1990, 1, 1, 1, 15)), (None, datetime(1970, 1, 1))]
    series = spark.createDataFrame(asked, "station string, hour timestamp_ntz")
    flagged = hourly.flag_no_source(series, hourly.missing_hours(times))
    assert max(rows for _, rows in sizes(flagged, "BroadcastQueryStage")) < 100
    flags = {(r["station"], r["hour"]): r["no_source_data"] for r in flagged.collect()}
    assert [flags[row] for row in asked] == [False, True, True, True, True, False, False, False, False, True, False]


def test_distinct_rows_keep_odd_texts_and_take_little_room(spark):
    odd = ["%", "%25", "%1F", "\x1f", "", None, "a\x1fb", "%%"]
    rows = [READING | {"STATION": "A", "ts": datetime(2020, 1, 1), "Sunset": text, "HourlyVisibility": text} for text in odd + odd]
    found = obs.dedupe_rows(raw_rows(spark, rows)).collect()
    assert sorted(map(repr, odd)) == sorted(repr(r["Sunset"]) for r in found)
    assert all(r["HourlyVisibility"] == r["Sunset"] and r["HourlyWindSpeed"] == "29.92" and r["copies"] == 2 for r in found)
    many = spark.range(2000).select(
        F.lit("72509014739").alias("STATION"), F.timestamp_add("HOUR", "id", F.lit("2020-01-01").cast("timestamp_ntz")).alias("ts"), *[F.lit("29.92").alias(c) for c in VALUE_COLUMNS]
    )
    [(size, count)] = sizes(obs.dedupe_rows(many), "ShuffleQueryStage")
    assert count == 2000 and size / count < 200
    assert max(size / count for size, count in sizes(clean.order_observations(many), "ShuffleQueryStage")) < 200


def test_hours_are_averaged_and_gridded_where_their_rows_were_written(spark):
    times = [datetime(2020, 1, 1), datetime(2020, 1, 1, 0, 30), datetime(2020, 1, 1, 3), datetime(2020, 9, 1)]
    rows = [READING | {"STATION": "A", "ts": ts, "HourlyVisibility": str(at)} for at, ts in enumerate(times)]
    run = Run(raw_rows(spark, rows), Options.preset("intended"))
    found = {r["hour"]: r["HourlyVisibility"] for r in run.hourly.collect()}
    assert found == {times[0]: 0.5, times[2]: 2.0, times[3]: 3.0}
    with redirect_stdout(StringIO()) as plan:
        run.hourly.explain()
    assert "hashpartitioning" not in plan.getvalue()
    assert run.grid.count() == (times[3] - times[0]).days * 24 + 1
