"""The station directory and the lookup of observed stations in it.

The station history is a fixed-width text listing of about 20,000 lines that does not grow with
the observation archive, so joins against the directory broadcast it: its size is bounded by the
number of stations in the world, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxgrid.functions.parsing import slugify
from wxgrid.sources.observations import packed_values, trimmed_values, unpacked

# First words of the header line of the history listing.
HEADER_PREFIX = "USAF   WBAN  STATION NAME"
# Column names of the listing in order, each with the field name used in the directory table.
HISTORY_FIELDS = [
    ("USAF", "USAF"),
    ("WBAN", "WBAN"),
    ("STATION NAME", "STATION_NAME"),
    ("CTRY", "CTRY"),
    ("ST", "ST"),
    ("CALL", "CALL"),
    ("LAT", "LAT"),
    ("LON", "LON"),
    ("ELEV(M)", "ELEV_M"),
    ("BEGIN", "BEGIN"),
    ("END", "END"),
]
TEXT_FIELDS = ["USAF", "WBAN", "STATION_NAME", "CTRY", "ST", "CALL"]
# A data line starts with a six-character id, a space and a five-digit number.
DATA_LINE_PATTERN = r"^.{6} [0-9]{5}"
NO_WBAN = "99999"
MAP_URL_PREFIX = "https://maps.google.com/?q="


def _header_line(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line").startswith(HEADER_PREFIX)).select(
        F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no")
    )


def history_preamble(lines: DataFrame) -> DataFrame:
    """The definitions text before the header line, kept apart from the data rows."""
    header_no = _header_line(lines).select("header_no").scalar()
    return lines.where(F.col("line_no") < header_no).select("line_no", "line")


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Slice each data line of the history listing into its eleven text fields.

    The header is the first line starting with the listing's header words; data lines are later
    lines whose first 12 characters are a six-character id, a space and five digits. Field
    boundaries are the header's column starts, found in the header line itself; the last field
    runs to the end of the line. Characters are counted as code points, so accented names do not
    shift fields. Fields are trimmed of spaces and empty fields become null. The header and its
    column starts are scalar subqueries; the lines are never collected.
    """
    head = _header_line(lines)
    header = head.select("header").scalar()
    header_no = head.select("header_no").scalar()
    padded = F.concat(F.lit(" "), header, F.lit(" "))
    starts = [F.locate(f" {name} ", padded) for name, _ in HISTORY_FIELDS]
    data = lines.where((F.col("line_no") > header_no) & F.col("line").rlike(DATA_LINE_PATTERN))
    fields = []
    for i, (_, out) in enumerate(HISTORY_FIELDS):
        if i + 1 < len(HISTORY_FIELDS):
            raw = F.substring(F.col("line"), starts[i], starts[i + 1] - starts[i])
        else:
            raw = F.substring(F.col("line"), starts[i], F.length("line"))
        fields.append(F.nullif(F.trim(raw), F.lit("")).alias(out))
    return data.select("line_no", *fields)


def identifiable_stations(parsed: DataFrame) -> DataFrame:
    """History rows that can match observations: a real WBAN, or a four-character call sign."""
    wban_ok = F.col("WBAN").isNull() | (F.col("WBAN") != NO_WBAN)
    call_ok = F.coalesce(F.length(F.trim("CALL")) == 4, F.lit(False))
    return parsed.where(wban_ok | call_ok)


def _period_date(c: str) -> F.Column:
    token = F.regexp_extract(F.coalesce(F.col(c), F.lit("")), r"(\S+)\s*$", 1)
    return F.when(token.rlike(r"^[0-9]{8}$"), F.try_to_date(token, "yyyyMMdd"))


def station_periods(identifiable: DataFrame) -> DataFrame:
    """Period of record as dates: the last token of BEGIN and END as yyyyMMdd, null if invalid.

    A row is dropped only when both dates are null.
    """
    return identifiable.select(
        "*", _period_date("BEGIN").alias("_begin"), _period_date("END").alias("_end")
    ).where(F.col("_begin").isNotNull() | F.col("_end").isNotNull())


def build_station_directory(lines: DataFrame) -> DataFrame:
    """The station directory, one row per kept history line, carrying its line_no.

    Coordinates and elevation are the numbers written (plain degrees and metres), null if blank.
    """
    periods = station_periods(identifiable_stations(parse_history_lines(lines)))
    return periods.select(
        "line_no",
        *TEXT_FIELDS,
        F.col("LAT").try_cast("double").alias("LAT"),
        F.col("LON").try_cast("double").alias("LON"),
        F.col("ELEV_M").try_cast("double").alias("ELEV_M"),
        F.col("_begin").alias("BEGIN"),
        F.col("_end").alias("END"),
    )


def order_directory(directory: DataFrame) -> DataFrame:
    """Position of each directory row: USAF ascending, then the newest period first, then line_no.

    The directory is bounded by the number of stations, so one ordered window over it is cheap.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col("USAF").asc_nulls_last(), F.col("BEGIN").desc_nulls_last(), "line_no")
    return directory.select("line_no", "USAF", "BEGIN", F.row_number().over(w).cast("long").alias("position"))


def latest_station_record(directory: DataFrame) -> DataFrame:
    """For every WBAN number and call sign, the directory row a lookup returns.

    The row with the latest END (nulls last), then the smallest USAF, then the latest BEGIN
    (nulls last), then the smallest line_no. WBAN '99999' and null keys are left out. It is a
    min-by aggregate over a sort key, so no group is ever sorted as a whole.
    """
    key = F.struct(
        F.col("END").isNull().alias("a"),
        F.coalesce(-F.unix_date("END"), F.lit(0)).alias("b"),
        F.col("USAF").isNull().alias("c"),
        F.col("USAF").alias("d"),
        F.col("BEGIN").isNull().alias("e"),
        F.coalesce(-F.unix_date("BEGIN"), F.lit(0)).alias("f"),
        F.col("line_no").alias("g"),
    )
    by_wban = (
        directory.where(F.col("WBAN").isNotNull() & (F.col("WBAN") != NO_WBAN))
        .groupBy(F.col("WBAN").alias("value"))
        .agg(F.min_by("line_no", key).alias("line_no"))
        .select(F.lit("WBAN").alias("kind"), "value", "line_no")
    )
    by_call = (
        directory.where(F.col("CALL").isNotNull())
        .groupBy(F.col("CALL").alias("value"))
        .agg(F.min_by("line_no", key).alias("line_no"))
        .select(F.lit("CALL").alias("kind"), "value", "line_no")
    )
    return by_wban.unionByName(by_call)


def station_keys(typed: DataFrame) -> DataFrame:
    """The two lookup keys of each observed station id: WBAN part and call-sign part.

    wban is the id from its seventh character on (empty when shorter); call is its last four
    characters (the whole id when shorter). Ids stay text, so leading zeros are kept.
    """
    s = F.col("station")
    return (
        typed.where(s.isNotNull())
        .select("station")
        .distinct()
        .select(
            "station",
            F.when(F.length(s) >= 7, F.substring(s, F.lit(7), F.length(s))).otherwise(F.lit("")).alias("wban"),
            F.when(F.length(s) > 4, F.substring(s, -4, 4)).otherwise(s).alias("call"),
        )
    )


def lookup_station(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory details of every observed station: by WBAN, else by call sign, else unknown.

    Unknown stations get 'Unknown' in every text field and null numbers. The directory and its
    per-key picks are bounded by the number of stations in the history and are broadcast.
    """
    rec = F.broadcast(latest_station_record(directory))
    by_wban = rec.where("kind = 'WBAN'").select(F.col("value").alias("wban"), F.col("line_no").alias("_w_line"))
    by_call = rec.where("kind = 'CALL'").select(F.col("value").alias("call"), F.col("line_no").alias("_c_line"))
    matched = (
        keys.join(by_wban, "wban", "left")
        .join(by_call, "call", "left")
        .withColumn("_w_line", F.when(F.col("wban") != NO_WBAN, F.col("_w_line")))
        .select(
            "station",
            F.coalesce("_w_line", "_c_line").alias("line_no"),
            F.when(F.col("_w_line").isNotNull(), F.lit("WBAN"))
            .when(F.col("_c_line").isNotNull(), F.lit("CALL"))
            .otherwise(F.lit("none"))
            .alias("matched_by"),
        )
    )
    details = F.broadcast(directory.select("line_no", *TEXT_FIELDS, "LAT", "LON", "ELEV_M"))
    joined = matched.join(details, "line_no", "left")
    unknown = F.col("matched_by") == "none"
    return joined.select(
        "station",
        "matched_by",
        *[F.when(unknown, F.lit("Unknown")).otherwise(F.col(c)).alias(c) for c in TEXT_FIELDS],
        "LAT",
        "LON",
        "ELEV_M",
    )


def map_url(lat: F.Column, lon: F.Column) -> F.Column:
    """Map link for a location; null when either coordinate is missing."""
    return F.when(
        lat.isNotNull() & lon.isNotNull(),
        F.concat(F.lit(MAP_URL_PREFIX), lat.cast("string"), F.lit(","), lon.cast("string")),
    )


def station_profile(looked_up: DataFrame) -> DataFrame:
    """Station details shown with each series, plus a map link when the location is known."""
    return looked_up.select(
        "station", *TEXT_FIELDS, "LAT", "LON", "ELEV_M", map_url(F.col("LAT"), F.col("LON")).alias("map_url")
    )


def unknown_stations(looked_up: DataFrame, typed: DataFrame) -> DataFrame:
    """Observed stations without a directory entry, with their row counts and time range."""
    stats = typed.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return looked_up.where(F.col("matched_by") == "none").select("station").join(stats, "station")


def export_manifest(looked_up: DataFrame, typed: DataFrame, frequency: str = "H") -> DataFrame:
    """Output file name of each station: '<slug> <start> to <end> <frequency>.csv'.

    start and end are the dates of the station's earliest and latest raw time. The slug folds the
    station name to ASCII (a vectorised pandas UDF over one row per station, since Spark has no
    Unicode normalisation), lower-cases it and joins its words with hyphens.
    """
    span = typed.groupBy("station").agg(F.to_date(F.min("ts")).alias("start"), F.to_date(F.max("ts")).alias("end"))
    names = looked_up.select("station", F.coalesce("STATION_NAME", F.lit("Unknown")).alias("_name"))
    m = span.join(names, "station", "left").withColumn("_name", F.coalesce("_name", F.lit("Unknown")))
    return m.select(
        "station",
        "start",
        "end",
        F.lit(frequency).alias("frequency"),
        F.concat(
            slugify(F.col("_name")),
            F.lit(" "),
            F.date_format("start", "yyyy-MM-dd"),
            F.lit(" to "),
            F.date_format("end", "yyyy-MM-dd"),
            F.lit(f" {frequency}.csv"),
        ).alias("file_name"),
    )


def export_name_collisions(manifest: DataFrame) -> DataFrame:
    """File names that more than one station would write, which would overwrite each other."""
    return (
        manifest.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("stations"), F.array_sort(F.collect_list("station")).alias("station_list"))
        .where(F.col("stations") > 1)
    )


def delivery_rows(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The distinct rows of each delivery that have a valid time, with STATION and values trimmed.

    ``extra`` keys (such as a request id) keep the rows of different runs apart.
    """
    keys = [*extra, "delivery", "delivery_station", "STATION", "ts"]
    rows = raw.where(F.col("ts").isNotNull()).withColumn("STATION", F.trim("STATION")).select(*keys, *trimmed_values())
    return unpacked(rows.select(*keys, packed_values()).distinct(), *keys)


def most_frequent_station(rows: DataFrame, keys: Sequence[str] = ("delivery",)) -> DataFrame:
    """Per delivery, the station id with the most ``rows``; ties go to the smallest id.

    Null ids are ignored for the pick but count in ``total``. Counting is a two-level aggregate, so a
    delivery's rows are never gathered in one place.
    """
    per_station = rows.groupBy(*keys, "STATION").agg(F.count(F.lit(1)).alias("n"))
    pick = F.struct((-F.col("n")).alias("neg"), F.col("STATION").alias("s"))
    return per_station.groupBy(*keys).agg(
        F.min_by("STATION", F.when(F.col("STATION").isNotNull(), pick)).alias("station"),
        F.min(F.when(F.col("STATION").isNotNull(), pick))["neg"].alias("_neg"),
        F.sum("n").alias("total"),
    ).select(*keys, "station", (-F.col("_neg")).alias("rows"), "total")


def dominant_station(raw: DataFrame) -> DataFrame:
    """Per delivery, the station id with the most distinct rows; see delivery_rows and most_frequent_station."""
    return most_frequent_station(delivery_rows(raw))
