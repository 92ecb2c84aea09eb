"""Sunrise and sunset: per-day sun times and their attachment to the hourly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.functions.parsing import hhmm_time
from wxgrid.functions.timeaxis import midnight, second_index

KEYS = ("station",)


def sun_times(collapsed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per station and day, sunrise and sunset as timestamps built from the day's HHMM numbers.

    For each column separately, the value at the day's latest time where it is non-null wins; it
    becomes day + HH hours + MM minutes when it is a valid clock time, else null. Days where
    neither column has a value give no row. One aggregate per (station, day).
    """
    df = collapsed.withColumn("day", F.to_date("ts"))
    agg = df.groupBy(*keys, "day").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("ts"))).alias(f"_{c}") for c in ("Sunrise", "Sunset")]
    )
    return agg.where(F.col("_Sunrise").isNotNull() | F.col("_Sunset").isNotNull()).select(
        *keys,
        "day",
        hhmm_time(F.col("day"), F.col("_Sunrise")).alias("sunrise"),
        hhmm_time(F.col("day"), F.col("_Sunset")).alias("sunset"),
    )


def daylight_hours(sun: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Hours from sunrise to sunset, modulo one day, for days with both times."""
    secs = second_index("sunset") - second_index("sunrise")
    return sun.where(F.col("sunrise").isNotNull() & F.col("sunset").isNotNull()).select(
        *keys, "day", (F.pmod(secs, F.lit(86400)) / 3600.0).alias("hours")
    )


def attach_sun_times(series: DataFrame, sun: DataFrame, keys: Sequence[str] = KEYS, match: str = "midnight") -> DataFrame:
    """Add Sunrise and Sunset to each row of a series, hourly or at another frequency.

    match 'midnight' (the original run): a row at exactly midnight of a day with a value takes
    it and later rows carry it forward without limit, so a day without sun times repeats the
    previous day's; rows before the first such midnight are null, and a column with fewer than
    two days of values is null throughout. match 'day' (the documented intent): each row takes
    its own day's values.

    The carrying happens on a table of one row per station and day with rows (bounded by the days
    in the station's range), then joins the rows on (station, day); the rows themselves are never
    put through a window.
    """
    rows = series.withColumn("_day", F.to_date("hour"))
    s = sun.select(*keys, F.col("day").alias("_day"), "sunrise", "sunset")
    if match == "day":
        return rows.join(s, [*keys, "_day"], "left").drop("_day").withColumnsRenamed(
            {"sunrise": "Sunrise", "sunset": "Sunset"}
        )
    if match != "midnight":
        raise ValueError(f"unknown match {match!r}")
    days = rows.groupBy(*keys, "_day").agg((F.min("hour") == midnight(F.col("_day"))).alias("_at_midnight"))
    counts = sun.groupBy(*keys).agg(
        F.count("sunrise").alias("_n_rise"), F.count("sunset").alias("_n_set")
    )
    d = days.join(s, [*keys, "_day"], "left").join(counts, list(keys), "left")
    w = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_midnight = F.col("_at_midnight")
    carried = d.select(
        *keys,
        "_day",
        F.when(F.col("_n_rise") >= 2, F.last(F.when(at_midnight, F.col("sunrise")), True).over(w)).alias("Sunrise"),
        F.when(F.col("_n_set") >= 2, F.last(F.when(at_midnight, F.col("sunset")), True).over(w)).alias("Sunset"),
    )
    return rows.join(carried, [*keys, "_day"], "left").drop("_day")
