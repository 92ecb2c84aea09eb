"""Periods and calendar summaries of a station's series: outages, usable stretches, daily weather and
degree days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.functions.timeaxis import from_hours, second_index
from wxgrid.schema import MEASURES, NOT_INTERPOLATED

KEYS = ("station",)


def outages(rows: DataFrame, keys: Sequence[str] = KEYS, longer_than_hours: int = 24) -> DataFrame:
    """Times between two neighbouring readings of a station that are further apart than a day or more.

    ``rows`` has ``ts`` and one row per reading; repeated ones change nothing. An outage that long
    always leaves the day it starts on, so only each day's first and last reading are compared: one
    row per station and day, whatever the number of readings. Limits under a day are an error.
    """
    if longer_than_hours < 24:
        raise ValueError("outages shorter than a day can lie within one day")
    days = rows.groupBy(*keys, F.to_date("ts").alias("_day")).agg(F.min("ts").alias("end"), F.max("ts").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day"))
    seconds = second_index("end") - second_index("start")
    return days.withColumn("start", before).where(seconds > longer_than_hours * 3600).select(
        *keys, "start", "end", (seconds / 3600.0).alias("hours")
    )


def usable_periods(
    filled: DataFrame, keys: Sequence[str] = KEYS, needed: Sequence[str] = tuple(m for m in MEASURES if m not in NOT_INTERPOLATED)
) -> DataFrame:
    """Longest runs of consecutive hours in which every ``needed`` measure has a value.

    Runs are found within each day first; only those, not the hours, meet in a station's window,
    where runs that touch at midnight are joined.
    """
    usable = filled.where(F.forall(F.array(*needed), lambda v: v.isNotNull())).select(
        *keys, "h", F.floor(F.col("h") / 24).alias("_day")
    )
    nth = F.row_number().over(Window.partitionBy(*keys, "_day").orderBy("h"))
    runs = usable.withColumn("_run", F.col("h") - nth).groupBy(*keys, "_day", "_run").agg(
        F.min("h").alias("_from"), F.max("h").alias("_to")
    )
    in_order = Window.partitionBy(*keys).orderBy("_from")
    touches = F.coalesce(F.lag("_to").over(in_order) == F.col("_from") - 1, F.lit(False))
    period = F.sum(F.when(F.col("_touches"), 0).otherwise(1)).over(in_order)
    return (
        runs.withColumn("_touches", touches)
        .withColumn("_period", period)
        .groupBy(*keys, "_period")
        .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
        .select(
            *keys, from_hours("_from").alias("start"), from_hours("_to").alias("end"), (F.col("_to") - F.col("_from") + 1).alias("hours")
        )
    )


def daily_weather(filled: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Weather per station and day, each measure by the aggregate that suits it.

    Rain is summed and gusts are taken at their peak; a figure is null on days without a value for it.
    The hour counts tell partial days apart.
    """
    temperature, rain = "HourlyDryBulbTemperature", "HourlyPrecipitation"
    return filled.groupBy(*keys, F.to_date("hour").alias("day")).agg(
        F.min(temperature).alias("temperature_min"),
        F.avg(temperature).alias("temperature_mean"),
        F.max(temperature).alias("temperature_max"),
        F.sum(rain).alias("precipitation_total"),
        F.max("HourlyWindGustSpeed").alias("gust_max"),
        F.avg("HourlyWindSpeed").alias("wind_speed_mean"),
        F.count(temperature).alias("temperature_hours"),
        F.count(rain).alias("precipitation_hours"),
    )


def degree_days(filled: DataFrame, keys: Sequence[str] = KEYS, base: float = 65.0) -> DataFrame:
    """Heating and cooling degree days per station and month, beside the typical ones of that month.

    Only months with a temperature in every hour have figures, since a partial sum would pass for a
    mild month. The typical figures are means over the station's complete months of the same name.
    """
    t = F.col("HourlyDryBulbTemperature")
    months = filled.groupBy(*keys, F.trunc(F.to_date("hour"), "month").alias("month")).agg(
        F.count(t).alias("_known"),
        (F.sum(F.greatest(F.lit(0.0), base - t)) / 24).alias("_heating"),
        (F.sum(F.greatest(F.lit(0.0), t - base)) / 24).alias("_cooling"),
    )
    complete = F.col("_known") == 24 * F.dayofmonth(F.last_day("month"))
    same_month = Window.partitionBy(*keys, F.month("month"))
    return months.select(
        *keys, "month", F.when(complete, F.col("_heating")).alias("heating"), F.when(complete, F.col("_cooling")).alias("cooling")
    ).select(
        "*",
        F.avg("heating").over(same_month).alias("typical_heating"),
        F.avg("cooling").over(same_month).alias("typical_cooling"),
        F.count("heating").over(same_month).alias("typical_years"),
    )
