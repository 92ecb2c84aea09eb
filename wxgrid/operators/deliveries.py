"""Files delivered again: which values hold, and what each delivery changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.functions.parsing import parse_number
from wxgrid.schema import MEASURES, VALUE_COLUMNS
from wxgrid.sources.observations import keyed_rows

FILE_FIELDS = ("file_id", "file_name", "modified", "usable_columns")


def values_by_file(raw: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """One row per file, station and time: the mean of the file's known values there.

    Rows of a file that are equal in all trimmed texts count once. ``raw`` has read_observations rows.
    """
    distinct_rows = keyed_rows(raw, FILE_FIELDS).repartition("station", "ts").distinct()
    return distinct_rows.groupBy("station", "ts", *FILE_FIELDS).agg(*[F.avg(parse_number(c)).alias(c) for c in columns])


def corrected_observations(raw: DataFrame) -> DataFrame:
    """One row per station and time, each value from the newest file that has the row and the column.

    A value that the newest file blanks stays blank, and times that it leaves out keep their earlier
    values. Files are ordered by modification time, then file_id.
    """
    file = F.struct("modified", "file_id")
    return values_by_file(raw).groupBy("station", "ts").agg(
        *[F.max_by(c, F.when(F.array_contains("usable_columns", c), file)).alias(c) for c in VALUE_COLUMNS]
    )


def delivery_revisions(raw: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Measures that a file changed against the latest earlier file of the same name that has them.

    A file has a measure at a station and time when it has a row there and the column in its header;
    the value may be null. Appearing and disappearing values are revisions without a ``change``.
    Files delivered only once are left out before any row is compared.
    """
    names = raw.groupBy("file_name").agg((F.min("file_id") != F.max("file_id")).alias("_again")).where("_again")
    values = values_by_file(raw.join(names, "file_name", "left_semi"), MEASURES)
    earlier = (
        Window.partitionBy("station", "ts", "file_name")
        .orderBy("modified", "file_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = []
    for m in MEASURES:
        has = F.array_contains("usable_columns", m)
        old = F.last(F.when(has, F.struct("file_id", F.col(m).alias("value"))), ignorenulls=True).over(earlier)
        pairs.append(
            F.when(has, F.struct(F.lit(m).alias("measure"), old.alias("old"), F.col(m).alias("new_value"))).alias(m)
        )
    compared = values.select("file_name", F.col("file_id").alias("new_file"), "station", "ts", *pairs)
    old_value, new_value = F.col("r.old.value"), F.col("r.new_value")
    changed = (old_value.isNull() != new_value.isNull()) | F.coalesce(F.abs(new_value - old_value) > tolerance, F.lit(False))
    return (
        compared.select("file_name", "new_file", "station", "ts", F.explode(F.array(*MEASURES)).alias("r"))
        .where(F.col("r.old").isNotNull() & changed)
        .select(
            "file_name",
            F.col("r.old.file_id").alias("old_file"),
            "new_file",
            "station",
            "ts",
            "r.measure",
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            (new_value - old_value).alias("change"),
        )
    )
