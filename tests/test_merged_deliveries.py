"""Rows of a delivery under its most frequent station id, on rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from wxgrid.plans.pipeline import Options, Run, relabel_by_delivery
from wxgrid.schema import VALUE_COLUMNS

TEMPERATURE = "HourlyDryBulbTemperature"


def written_rows(spark, path):
    """Delivery D holds A three times (once repeated) and B once; E holds B and a row without an id."""
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [
        ("D", "A", hour(0), "10"),
        ("D", "A ", hour(0), "10 "),
        ("D", "A", hour(1), "20"),
        ("D", "A", None, "99"),
        ("D", "B", hour(1), "40"),
        ("E", "B", hour(0), "50"),
        ("E", None, hour(1), "60"),
    ]
    table = spark.createDataFrame(rows, f"delivery string, STATION string, ts timestamp_ntz, {TEMPERATURE} string")
    others = [F.lit(None).cast("string").alias(c) for c in VALUE_COLUMNS if c != TEMPERATURE]
    table.select("*", F.lit("file").alias("delivery_station"), *others).write.parquet(path)
    return spark.read.parquet(path)


def test_rows_merge_under_the_most_frequent_id(spark, tmp_path):
    raw = written_rows(spark, f"{tmp_path}/raw")
    collapsed = Run(raw, Options.preset("as_coded")).collapsed
    found = {(row.station, row.ts.hour): row[TEMPERATURE] for row in collapsed.collect()}
    assert found == {("A", 0): 10.0, ("A", 1): 30.0, ("B", 0): 50.0, ("B", 1): 60.0}


def test_observations_are_read_once(spark, tmp_path):
    relabelled = relabel_by_delivery(written_rows(spark, f"{tmp_path}/raw"))
    assert relabelled.inputFiles()
    assert not [file for file in relabelled.inputFiles() if f"{tmp_path}/raw" in file]
