"""File catalog of an observation archive: name classification, deliveries and header checks.

The catalog is one row per file (path, name, modification time, size, header), never one row per
observation, so it stays small next to the observations; every job here is an ordinary
aggregate or join over it and nothing is collected to the driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxgrid.schema import USABLE_COLUMNS, V1_NAME_PATTERN, V2_NAME_PATTERN, VALUE_COLUMNS

FILE_COLUMNS = ["file_id", "path", "file_name", "modified", "size_bytes", "header"]


def folder_of(path) -> F.Column:
    """The path up to its last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def file_catalog(files: DataFrame) -> DataFrame:
    """Observation files recognised by name, with their version, station id and year.

    Version 1 names are 5 to 10 digits plus '.csv' (one file per station delivery); version 2
    names are 'LCD_<station>_<year>.csv' (one file per station and year). Patterns are anchored
    and case-sensitive, so 'x.csv.bak', '.CSV' and 'notes.csv' are left out. The header column is
    carried along for the header audit.
    """
    name = F.col("file_name")
    version = (
        F.when(name.rlike(V1_NAME_PATTERN), F.lit(1))
        .when(name.rlike(V2_NAME_PATTERN), F.lit(2))
        .cast("int")
    )
    v2 = version == 2
    return (
        files.select(*FILE_COLUMNS)
        .withColumn("version", version)
        .where(F.col("version").isNotNull())
        .withColumn("file_station", F.when(v2, F.regexp_extract(name, r"^LCD_(.*)_[0-9]{4}\.csv$", 1)))
        .withColumn("year", F.when(v2, F.regexp_extract(name, r"_([0-9]{4})\.csv$", 1).cast("int")))
        .withColumn("folder", folder_of("path"))
    )


def delivery_id() -> F.Column:
    """A version-2 delivery is a folder plus a station id; a version-1 file is its own delivery."""
    return F.when(
        F.col("version") == 2, F.concat(F.col("folder"), F.lit("|"), F.col("file_station"))
    ).otherwise(F.col("path"))


def delivery_station() -> F.Column:
    """Station id implied by a delivery: the file name of a v1 file, the station id of a v2 file."""
    return F.when(F.col("version") == 2, F.col("file_station")).otherwise(F.col("file_name"))


def select_deliveries(catalog: DataFrame) -> DataFrame:
    """Label each catalogued file with its delivery and mark the delivery's newest file.

    The newest file has the largest modification time, ties broken by the larger path. A
    delivery holds at most a handful of files (years of one station in one folder), so the window
    per delivery is small.
    """
    w = Window.partitionBy("delivery")
    rank_key = F.struct("modified", "path")
    return (
        catalog.withColumn("delivery", delivery_id())
        .withColumn("newest", rank_key == F.max(rank_key).over(w))
    )


def latest_delivery_per_folder(catalog: DataFrame) -> DataFrame:
    """What a default run in each folder processes.

    In each folder, the file with the largest modification time (ties: larger path) wins. A
    version-1 winner stands alone; a version-2 winner brings every version-2 file of the folder
    whose station id equals its own exactly.
    """
    top = catalog.groupBy("folder").agg(
        F.max(F.struct("modified", "path", "file_id", "version", "file_station")).alias("top")
    )
    return (
        catalog.join(top, "folder")
        .where(
            ((F.col("top.version") == 1) & (F.col("file_id") == F.col("top.file_id")))
            | (
                (F.col("top.version") == 2)
                & (F.col("version") == 2)
                & (F.col("file_station") == F.col("top.file_station"))
            )
        )
        .drop("top")
    )


def header_audit(catalog: DataFrame) -> DataFrame:
    """Accept files whose header has DATE and at least one data column; list their usable columns.

    Data columns are the twelve measures and the two sun columns; the usable names add STATION
    and DATE. Names match exactly and case-sensitively. usable_columns is sorted by code point,
    each name once, and empty for an unreadable header.
    """
    header = F.col("header")
    data_cols = F.array(*[F.lit(c) for c in VALUE_COLUMNS])
    usable = F.array(*[F.lit(c) for c in USABLE_COLUMNS])
    accepted = (
        header.isNotNull()
        & F.coalesce(F.array_contains(header, "DATE"), F.lit(False))
        & (F.size(F.array_intersect(header, data_cols)) > 0)
    )
    return catalog.withColumn("accepted", F.coalesce(accepted, F.lit(False))).withColumn(
        "usable_columns",
        F.coalesce(F.array_sort(F.array_distinct(F.array_intersect(header, usable))), F.array().cast("array<string>")),
    )


def accepted_files(files: DataFrame) -> DataFrame:
    """Catalogued, header-checked and accepted files with delivery labels."""
    audited = header_audit(select_deliveries(file_catalog(files)))
    return audited.where("accepted")
