"""The hourly series: clock-hour means, repeat removal, the gap-free grid and gap filling.

Series are keyed by ``keys`` (normally ``("station",)``) and indexed by ``h``, the whole hours
since 1970-01-01 on the wall clock. ``hour`` is the matching TIMESTAMP_NTZ column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxgrid.functions.timeaxis import from_hours, from_seconds, hour_index, in_bitmap, nearest_hour_index, second_index
from wxgrid.operators.ordered import CHUNK, CHUNK_COL, chunk_of, explode_range, known_neighbours
from wxgrid.schema import MEASURES
from wxgrid.session import materialize

KEYS = ("station",)


def resample_hourly(df: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Mean of each measure over the rows inside each clock hour [hour, hour + 1), labelled by its start.

    Hours in which every measure is null are left out. One aggregate for all measures, with
    map-side partial aggregation; the key (station, hour) has no hot value.
    """
    agg = df.groupBy(*keys, hour_index("ts").alias("h")).agg(*[F.avg(m).alias(m) for m in measures])
    any_value = F.lit(False)
    for m in measures:
        any_value = any_value | F.col(m).isNotNull()
    return agg.where(any_value).select(*keys, from_hours("h").alias("hour"), "h", *measures)


def drop_repeated_vectors(hourly: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep an hour only when no earlier hour of its station has all-equal measures (null equals null).

    The earliest hour of each distinct vector is found from a hash of 128 bits, so the values themselves
    aren't shuffled. It is an aggregate, not a window, so it pre-aggregates and spreads evenly. The hours
    found meet the series as one bitmap a chunk.
    """
    rows = hourly.select("*", *_chunk_unless_in(hourly))
    parts = [*keys, CHUNK_COL]
    # Hashes skip nulls, so these are hashed as flags.
    vector = [*measures, *[F.col(m).isNull() for m in measures]]
    first = rows.groupBy(*keys, *[F.xxhash64(F.lit(k), *vector).alias(f"_hash_{k}") for k in (1, 2)]).agg(F.min("h").alias("h"))
    first = first.select(*keys, chunk_of("h").alias(CHUNK_COL), F.pmod("h", F.lit(CHUNK)).alias("_bit"))
    # Dealt out before they are collected: bitmaps of a few hours each would be larger than the hours.
    first = first.repartition(*parts).groupBy(*parts).agg(F.bitmap_construct_agg("_bit").alias("_first"))
    placed = rows.withColumn("_bit", F.pmod("h", F.lit(CHUNK)))
    return placed.join(first, parts).where(in_bitmap("_first", "_bit")).select(*hourly.columns)


def _chunk_unless_in(df: DataFrame) -> list[Column]:
    """The chunk of each row's hour, unless ``df`` has it; its own may spare a shuffle."""
    return [] if CHUNK_COL in df.columns else [chunk_of("h").alias(CHUNK_COL)]


def _until_next_row(kept: DataFrame, keys: Sequence[str], measures: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The rows with known neighbours of their ``cols``, repeated for every hour before the station's next row.

    ``h`` becomes the hour and ``_row`` the hour of the row it comes from.
    """
    rows = kept.select("*", *_chunk_unless_in(kept)).select(*keys, CHUNK_COL, "h", *measures, F.col("h").alias("_row"))
    nb = known_neighbours(rows, keys, "h", ["_row", *cols])
    ranges = nb.withColumn("_to", F.coalesce(F.col("_n_o__row") - 1, F.col("h"))).withColumnRenamed("h", "_from")
    return explode_range(ranges, "_from", "_to", "h")


def regular_grid(kept: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per hour from each station's first to its last kept hour; absent hours are all null.

    ``observed`` tells kept hours from inserted ones. Each kept hour is followed by the absent ones
    up to the next, so the kept rows are shuffled once and joined with nothing but chunk summaries.
    """
    grid = _until_next_row(kept, keys, measures, [])
    own = F.col("h") == F.col("_row")
    return grid.select(
        *keys, from_hours("h").alias("hour"), "h", own.alias("observed"), *[F.when(own, F.col(m)).alias(m) for m in measures]
    )


def interpolate_gaps(
    kept: DataFrame,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    limit: int = 24,
    gap_policy: str = "forward",
    skip: Sequence[str] = (),
) -> DataFrame:
    """The gap-free hourly series, missing values filled linearly in time between known neighbours.

    gap_policy 'forward' (the original run): in a run of nulls after a known value v0 at h0, the
    first ``limit`` hours get v0 + (v1 - v0) * (h - h0) / (h1 - h0) when a known v1 at h1 follows,
    even if the run is longer than ``limit``, and v0 when none follows; leading nulls stay.
    gap_policy 'whole' (the documented intent): only interior runs of at most ``limit`` hours
    are filled. Columns in ``skip`` are left as they are. Limit 0 fills nothing; a negative limit is
    an error.

    Hours without a row are inserted as regular_grid does, ``observed`` telling them apart. They know
    nothing of their own, so neighbours are looked up for the kept rows only and the hours follow.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    if gap_policy not in ("forward", "whole"):
        raise ValueError(f"unknown gap policy {gap_policy!r}")
    fill = [m for m in measures if m not in skip]
    series = _until_next_row(kept, keys, measures, fill)
    h = F.col("h")
    own = h == F.col("_row")
    values = []
    for m in measures:
        if m in skip:
            values.append(F.when(own, F.col(m)).alias(m))
            continue
        h0, v0 = F.col(f"_p_o_{m}"), F.col(f"_p_v_{m}")
        h1, v1 = F.col(f"_n_o_{m}"), F.col(f"_n_v_{m}")
        line = v0 + (v1 - v0) * (h - h0).cast("double") / (h1 - h0).cast("double")
        value = F.when(h == h0, v0)
        if gap_policy == "forward":
            value = value.when(h - h0 <= limit, F.when(h1.isNotNull(), line).otherwise(v0))
        else:
            value = value.when(h1 - h0 - 1 <= limit, line)
        values.append(value.alias(m))
    return series.select(*keys, from_hours("h").alias("hour"), "h", own.alias("observed"), *values)


def missing_hours(typed: DataFrame, keys: Sequence[str] = KEYS, alignments=("nearest", "floor")) -> DataFrame:
    """Times in each station's raw range with no source observation.

    Every row counts, even one whose values are all null. 'nearest' (the original run): expected
    times are first + k hours, minutes kept, up to the last time; observed times are the times
    rounded to the nearest hour, half hours to the even hour count. 'floor' (the intent): expected
    hours run from the first to the last clock hour, and one is missing when no time lies in it.
    Expected times are generated per (station, chunk) and anti-joined with the distinct observed
    ones, both keyed by (station, hour) with no hot key.
    """
    sec = typed.select(*keys, second_index("ts").alias("_s"))
    frames = []
    if "nearest" in alignments:
        b = sec.groupBy(*keys).agg(F.min("_s").alias("_first"), F.max("_s").alias("_last"))
        b = b.select(*keys, "_first", F.lit(0).cast("long").alias("_lo"), F.floor((F.col("_last") - F.col("_first")) / 3600).cast("long").alias("_hi"))
        expected = explode_range(b, "_lo", "_hi", "_k").select(*keys, (F.col("_first") + F.col("_k") * 3600).alias("_t"))
        observed = typed.select(*keys, (nearest_hour_index("ts") * 3600).alias("_t")).distinct()
        miss = expected.join(observed, [*keys, "_t"], "left_anti")
        frames.append(miss.select(*keys, F.lit("nearest").alias("alignment"), from_seconds("_t").alias("hour")))
    if "floor" in alignments:
        hrs = typed.select(*keys, hour_index("ts").alias("h"))
        b = hrs.groupBy(*keys).agg(F.min("h").alias("_lo"), F.max("h").alias("_hi"))
        expected = explode_range(b, "_lo", "_hi", "h").drop(CHUNK_COL)
        miss = expected.join(hrs.distinct(), [*keys, "h"], "left_anti")
        frames.append(miss.select(*keys, F.lit("floor").alias("alignment"), from_hours("h").alias("hour")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def flag_no_source(series: DataFrame, missing: DataFrame, keys: Sequence[str] = KEYS, alignment: str = "nearest") -> DataFrame:
    """Add ``no_source_data``: true when the row's station and hour equal a missing time exactly.

    The missing times meet the series as bitmaps, one bit an hour. Row by row they can be as many as the series has,
    but Spark, which can't foresee how many hours a station's range holds, would broadcast them as a small table. The
    bitmaps are written first, so that it knows their size.
    """
    at = second_index("hour")
    parts = [*keys, "_past_hour", "_bucket"]

    def placed(df: DataFrame) -> DataFrame:
        h = F.floor(at / 3600).cast("long")
        return df.select(
            "*", F.pmod(at, F.lit(3600)).alias("_past_hour"), F.bitmap_bucket_number(h).alias("_bucket"), F.bitmap_bit_position(h).alias("_bit")
        )

    absent = placed(missing.where(F.col("alignment") == alignment)).groupBy(*parts)
    absent = materialize(absent.agg(F.bitmap_construct_agg("_bit").alias("_absent")), "absent-hours")
    flag = F.coalesce(in_bitmap("_absent", "_bit"), F.lit(False)).alias("no_source_data")
    return placed(series).join(absent, parts, "left").select(*series.columns, flag)
