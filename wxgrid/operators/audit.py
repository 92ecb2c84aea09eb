"""Archive health: deliveries, conflicting and overlapping files, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.functions.timeaxis import hour_index
from wxgrid.schema import MEASURES


def union_observations(raw: DataFrame, audited: DataFrame) -> DataFrame:
    """Per accepted file: rows read, how many of the measures its header supplies, both sun columns."""
    counts = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    usable = F.col("usable_columns")
    files = audited.where("accepted").select(
        "file_id",
        F.size(F.array_intersect(usable, F.array(*[F.lit(m) for m in MEASURES]))).cast("int").alias("present_measures"),
        (F.array_contains(usable, "Sunrise") & F.array_contains(usable, "Sunset")).alias("has_sun"),
    )
    return files.join(counts, "file_id", "left").select(
        "file_id", F.coalesce("rows", F.lit(0)).alias("rows"), "present_measures", "has_sun"
    )


def delivery_inventory(audited: DataFrame, raw: DataFrame) -> DataFrame:
    """Per delivery: files, accepted files, the newest file, the modification range and rows read."""
    per_file = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"))
    f = audited.join(per_file, "file_id", "left")
    return f.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("accepted").alias("accepted"),
        F.max(F.when(F.col("newest"), F.col("file_id"))).alias("newest_file"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
    )


def delivery_conflicts(typed: DataFrame) -> DataFrame:
    """Station times with more than one distinct row, and how many measures disagree there."""
    g = typed.groupBy("station", "ts").agg(
        F.count(F.lit(1)).alias("versions"),
        *[(F.min(m) != F.max(m)).alias(f"_d_{m}") for m in MEASURES],
    )
    disagree = sum(F.coalesce(F.col(f"_d_{m}"), F.lit(False)).cast("int") for m in MEASURES)
    return g.where(F.col("versions") > 1).select("station", "ts", "versions", disagree.cast("int").alias("measures_disagreeing"))


def _located_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("ts").isNotNull() & F.trim("STATION").isNotNull()).withColumn("_st", F.trim("STATION"))


def overlapping_files(raw: DataFrame) -> DataFrame:
    """Pairs of files a < b sharing distinct (station, time) pairs, with how many they share.

    Pairs are never formed per timestamp. Each (station, time) is reduced to the sorted set of
    files holding it; identical sets are counted together, and only each distinct file set
    (a handful of files that re-deliver the same hours) is expanded into its pairs.
    """
    keyed = _located_rows(raw).select("_st", "ts", "file_id").distinct()
    sets = keyed.groupBy("_st", "ts").agg(F.array_sort(F.collect_set("file_id")).alias("files"))
    multi = sets.where(F.size("files") > 1).groupBy("files").agg(F.count(F.lit(1)).alias("n"))
    a = multi.select("files", "n", F.posexplode("files").alias("i", "file_a"))
    pairs = a.select("n", "file_a", F.explode(F.slice("files", F.col("i") + 2, F.size("files"))).alias("file_b"))
    return pairs.groupBy("file_a", "file_b").agg(F.sum("n").alias("shared"))


def late_rows_by_file(raw: DataFrame) -> DataFrame:
    """For each accepted file, its rows and how many land in hours earlier files already covered.

    A row is late when a file of the same station with a smaller (modified, file_id) holds a row
    in the same clock hour. Rows are counted per station, hour and file first, so only these counts
    are compared with the earliest file of their hour.
    """
    hours = _located_rows(raw).groupBy("_st", hour_index("ts").alias("_h"), "modified", "file_id").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct("modified", "file_id")
    late = F.min(rank).over(Window.partitionBy("_st", "_h")) < rank
    return hours.withColumn("_late", late).groupBy("file_id").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("_late"), F.col("n")).otherwise(0)).alias("late")
    )
