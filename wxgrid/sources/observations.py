"""Reading observation rows of accepted files and turning them into the typed table.

Values are bound to columns by name, never by position: files of one archive list their columns
in different orders, and a value column missing from a file's header is null on all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxgrid.functions.parsing import parse_number
from wxgrid.functions.timeaxis import hour_index, parse_observation_time
from wxgrid.operators.ordered import CHUNK_COL, chunk_of
from wxgrid.schema import USABLE_COLUMNS, VALUE_COLUMNS
from wxgrid.sources.catalog import delivery_station

RAW_COLUMNS = ["file_id", "STATION", "ts", *VALUE_COLUMNS]
TYPED_COLUMNS = ["station", "ts", *VALUE_COLUMNS]

# Between packed values, and in place of a null one; a percent sign in a value is written %25.
_BETWEEN, _NULL = "\x1f", "%"

TYPED_SCHEMA = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS]
)


def _bound(name: str) -> F.Column:
    """The column's value when the file's header supplies it, else null."""
    return F.when(F.array_contains(F.col("usable_columns"), name), F.col(name))


def read_observations(observations: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rows of accepted files from a landed observation table, with the time parsed.

    ``observations`` has one row per data line with every known column (null where a file lacks
    it); ``accepted`` is the header audit's accepted files. Texts stay as delivered (no trimming);
    repeated rows stay. Besides the usual columns the result keeps the file's delivery fields for
    the jobs that key on them.

    The join is on file_id against one row per file. Spark broadcasts the file side when its
    measured size is under the broadcast threshold and shuffles both sides otherwise, so the
    plan holds however large the file list grows.
    """
    files = accepted.select(
        "file_id", "usable_columns", "delivery", "version", "file_name", "file_station", "modified"
    )
    rows = observations.select("file_id", "STATION", "DATE", *VALUE_COLUMNS).join(files, "file_id")
    return rows.select(
        "file_id",
        _bound("STATION").alias("STATION"),
        parse_observation_time(_bound("DATE")).alias("ts"),
        *[_bound(c).alias(c) for c in VALUE_COLUMNS],
        "delivery",
        delivery_station().alias("delivery_station"),
        "file_name",
        "modified",
        "usable_columns",
    )


def read_observation_files(spark: SparkSession, root: str | list[str], accepted: DataFrame) -> DataFrame:
    """Rows of the accepted CSV files under ``root``, each bound through its own file's header.

    ``root`` is a folder, or a list of files when only those are to be opened.

    All files are read in one scan under numbered columns, since their orders differ, and joined with
    their headers by path; a name that a header repeats means its first column. Quoted values may hold
    commas, quotes and line breaks. Blank texts are null. Only the width of the widest header comes to
    the driver.
    """
    position = {c: F.array_position("header", c).cast("int") for c in USABLE_COLUMNS}
    files = accepted.select(
        _normal_path(F.col("path")).alias("_file_path"), "file_id", *[p.alias(f"_at_{c}") for c, p in position.items()]
    )
    needed, widest = accepted.agg(F.max(F.greatest(*position.values())), F.max(F.size("header"))).first()
    cells = [f"c{k}" for k in range(needed or 1)]
    scan = (
        spark.read.schema(", ".join(f"{c} string" for c in cells))
        .options(header=True, multiLine=True, escape='"', maxColumns=max(20480, (widest or 0) + 1))
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .csv(root)
        .select(F.array(*cells).alias("_cells"), _normal_path(_decoded(F.col("_metadata.file_path"))).alias("_file_path"))
    )
    rows = scan.join(files, "_file_path")
    texts = {c: F.get("_cells", F.col(f"_at_{c}") - 1) for c in USABLE_COLUMNS}
    return read_observations(
        rows.select("file_id", *[F.when(F.trim(text) != "", text).alias(c) for c, text in texts.items()]), accepted
    )


def _decoded(uri: F.Column) -> F.Column:
    """The path of a scanned file, whose metadata writes a space as %20; a plus sign stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _normal_path(p: F.Column) -> F.Column:
    """A file path without its 'file:' scheme, so listed and scanned paths compare equal."""
    return F.regexp_replace(p, "^file:(//)?", "")


def trimmed_values() -> list[F.Column]:
    return [F.trim(F.col(c)).alias(c) for c in VALUE_COLUMNS]


def packed_values() -> F.Column:
    """The value texts of a row as one text, ``_values``, which takes a third of their room in a shuffle.

    Rows have equal texts exactly when their values are equal, nulls included. unpacked gives them back.
    """
    marked = [F.replace(F.replace(F.col(c), F.lit("%"), F.lit("%25")), F.lit(_BETWEEN), F.lit("%1F")) for c in VALUE_COLUMNS]
    return F.concat_ws(_BETWEEN, *[F.coalesce(text, F.lit(_NULL)) for text in marked]).alias("_values")


def unpacked(packed: DataFrame, *others: str) -> DataFrame:
    """The columns ``others`` of rows with packed_values, followed by the values under their own names."""
    split = packed.select(*others, F.split("_values", _BETWEEN, -1).alias("_texts"))
    values = []
    for at, c in enumerate(VALUE_COLUMNS):
        text = F.get("_texts", F.lit(at))
        text = F.when(text != _NULL, F.replace(F.replace(text, F.lit("%1F"), F.lit(_BETWEEN)), F.lit("%25"), F.lit("%")))
        values.append(text.alias(c))
    return split.select(*others, *values)


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """Distinct observation rows before any value is parsed, with how many rows each stands for.

    Rows are the same when their trimmed STATION, time and trimmed value texts are equal (nulls
    equal); the file does not count, so overlapping and re-delivered files collapse. Rows without
    a valid time are left out. The grouping key is the whole row, so no single station can skew
    the shuffle; Spark pre-aggregates on the map side.
    """
    rows = raw.where(F.col("ts").isNotNull()).select(F.trim("STATION").alias("STATION"), "ts", *trimmed_values())
    counted = rows.select("STATION", "ts", packed_values()).groupBy("STATION", "ts", "_values").agg(F.count(F.lit(1)).alias("copies"))
    return unpacked(counted, "STATION", "ts", "copies").select("STATION", "ts", *VALUE_COLUMNS, "copies")


def keyed_rows(raw: DataFrame, others=()) -> DataFrame:
    """Rows with a valid time under their station, values trimmed; columns ``others`` come first.

    station is the trimmed STATION, or when that is null the delivery's station id (the file name
    of a v1 file, the id inside a v2 name).
    """
    return raw.where(F.col("ts").isNotNull()).select(
        *others, F.coalesce(F.trim("STATION"), F.col("delivery_station")).alias("station"), "ts", *trimmed_values()
    )


def typed_observations(raw: DataFrame, extra_keys=(), told_apart_by=(), digest: str | None = None, chunks: bool = False) -> DataFrame:
    """Typed, deduplicated observations: the common input of every cleaning operator.

    Rows equal in station (see keyed_rows), time and trimmed value texts count once; each value becomes a double when it is a plain number and null otherwise.
    ``extra_keys`` are carried in front of the station and take part in the distinct; rows that
    differ in a column of ``told_apart_by`` both stay, without that column. ``digest`` names a column to add with a hash of the value texts, which
    tells rows apart that are equal only as numbers. With ``chunks``, the chunk of the series that a row
    lies in comes after its station.
    """
    keys = [*extra_keys, *told_apart_by, "station", "ts"]
    distinct_rows = (
        keyed_rows(raw, [*extra_keys, *told_apart_by])
        .select(*keys, chunk_of(hour_index("ts")).alias(CHUNK_COL), packed_values())
        # One shuffle on (station, chunk) serves the distinct here and all that follows within a
        # chunk: the collapse per timestamp, the hourly means and the gaps.
        .repartition(*extra_keys, "station", CHUNK_COL)
        .distinct()
    )
    texts = [F.sha2(F.to_json(F.struct(*VALUE_COLUMNS)), 256).alias(digest)] if digest else []
    placed = ["station", CHUNK_COL] if chunks else ["station"]
    return unpacked(distinct_rows, *keys, CHUNK_COL).select(*extra_keys, *placed, "ts", *texts, *[parse_number(c).alias(c) for c in VALUE_COLUMNS])
