"""Cleaning of typed observations: parsing, quarantine, collapsing timestamps, sparse slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.functions.parsing import is_rejected, parse_number
from wxgrid.functions.timeaxis import day_index, time_of_day
from wxgrid.operators.ordered import positions_by_bucket
from wxgrid.schema import MEASURES, SUN_COLUMNS, VALUE_COLUMNS
from wxgrid.sources.observations import packed_values, unpacked

KEYS = ("station",)


def coerce_numeric(deduped: DataFrame) -> DataFrame:
    """Every measure and sun text as the double it spells, or null when it is not a plain number."""
    return deduped.select(
        F.trim("STATION").alias("STATION"), "ts", *[parse_number(c).alias(c) for c in VALUE_COLUMNS]
    )


def rejected_values(deduped: DataFrame) -> DataFrame:
    """One row per distinct row, measure and rejected token: the values parsing discards.

    A value is rejected when its trimmed text is non-null and not a plain number; the empty
    string counts as rejected.
    """
    stacked = deduped.select(
        F.trim("STATION").alias("station"),
        "ts",
        F.explode(
            F.array(
                *[
                    F.when(is_rejected(m), F.struct(F.lit(m).alias("measure"), F.trim(m).alias("token")))
                    for m in MEASURES
                ]
            )
        ).alias("r"),
    ).where(F.col("r").isNotNull())
    return stacked.select("station", "ts", "r.measure", "r.token")


def unparseable_values(rejected: DataFrame) -> DataFrame:
    """Quarantine report: per station, measure and token, how many distinct rows held it."""
    return rejected.groupBy("station", "measure", "token").agg(F.count(F.lit(1)).alias("rows"))


def order_observations(deduped: DataFrame) -> DataFrame:
    """Observations of each station in time order with an explicit position from 1.

    Rows with equal times are ordered by their value texts compared as strings in column order,
    nulls last. The positions are computed per (station, day) and offset by the counts of earlier
    days, so a busy station is spread over many tasks.
    """
    packed = deduped.select(F.trim("STATION").alias("STATION"), "ts", day_index("ts").alias("_day"), packed_values())
    df = unpacked(packed.repartition("STATION", "_day"), "STATION", "ts", "_day")
    order = [F.col("ts").asc()] + [F.col(c).asc_nulls_last() for c in VALUE_COLUMNS]
    ranked = positions_by_bucket(df, ["STATION"], "_day", order)
    return ranked.select("STATION", "ts", "position", "HourlyDryBulbTemperature")


def collapse_timestamps(typed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per station and time: each column's mean over the rows sharing that time.

    Nulls are skipped, so two files that disagree are averaged, while exact repeats were already
    merged upstream and do not weigh twice.
    """
    return typed.groupBy(*keys, "ts").agg(*[F.avg(c).alias(c) for c in VALUE_COLUMNS])


def slot_counts(collapsed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows at each time of day and how many of them lack each measure; counts of parts of a series add up."""
    return (
        collapsed.withColumn("slot", time_of_day("ts"))
        .groupBy(*keys, "slot")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(m).isNull()).alias(f"_null_{m}") for m in MEASURES],
        )
    )


def sparse_slots(
    collapsed: DataFrame, keys: Sequence[str] = KEYS, max_null_share: float = 0.5, bases=("all", "slot")
) -> DataFrame:
    """Times of day at which every measure is mostly missing.

    For each station, slot (seconds since midnight) and measure, count rows at the slot where the
    measure is null. The slot is sparse when every measure's null count is strictly above
    floor(max_null_share * n). With basis 'all', n is the station's total row count (as the
    original run does, which almost never fires); with basis 'slot', n is the slot's own row
    count. The counting is one aggregate; the station total is a window over at most 86,400 slot
    rows per station.
    """
    return sparse_from_counts(slot_counts(collapsed, keys), keys, max_null_share, bases)


def sparse_from_counts(counts: DataFrame, keys: Sequence[str] = KEYS, max_null_share: float = 0.5, bases=("all", "slot")) -> DataFrame:
    """sparse_slots from the counts of slot_counts."""
    counts = counts.withColumn("_total", F.sum("_rows").over(Window.partitionBy(*keys)))
    frames = []
    for basis in bases:
        n = F.col("_total") if basis == "all" else F.col("_rows")
        limit = F.floor(F.lit(max_null_share) * n)
        cond = F.lit(True)
        for m in MEASURES:
            cond = cond & (F.col(f"_null_{m}") > limit)
        frames.append(counts.where(cond).select(*keys, F.lit(basis).alias("basis"), "slot"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def drop_sparse_slots(collapsed: DataFrame, slots: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Remove every row at a sparse time of day; the sun columns are dropped as well.

    ``slots`` holds the sparse (keys, slot) pairs of one basis. It has a few rows per station,
    so the anti join is broadcast when Spark measures it small.
    """
    return (
        collapsed.withColumn("slot", time_of_day("ts"))
        .join(slots.select(*keys, "slot"), [*keys, "slot"], "left_anti")
        .drop("slot", *SUN_COLUMNS)
    )


def slot_profile(collapsed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per station and time of day, the largest count of non-null readings of any one measure."""
    return (
        collapsed.withColumn("slot", time_of_day("ts"))
        .groupBy(*keys, "slot")
        .agg(F.greatest(*[F.count(m) for m in MEASURES]).alias("max_count"))
    )
