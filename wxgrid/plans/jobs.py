"""Jobs over a landed archive folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the archive's Parquet tables (lcd_files, lcd_observations, isd_history_lines,
run_requests). Each job reads what it needs, so its work grows with the archive. Jobs that must
leave a table behind (the typed observations, the quarantine, the directory CSV, the export)
write under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxgrid.functions.parsing import parse_number, round_half_even
from wxgrid.operators import audit, clean, deliveries, frequency, hourly, periods, quality, stations, sun
from wxgrid.operators.ordered import CHUNK_COL
from wxgrid.plans.pipeline import Options, Run, clean_observations
from wxgrid.schema import MEASURES, NOT_INTERPOLATED, short_name
from wxgrid.session import materialize, work_dir
from wxgrid.sources import catalog as cat
from wxgrid.sources import observations as obs
from wxgrid.sources.tables import Archive
from wxgrid.sources.writers import write_directory_csv, write_partitioned


# ---------------------------------------------------------------- shared stages


def _audited(spark: SparkSession, root: str) -> DataFrame:
    return cat.header_audit(cat.select_deliveries(cat.file_catalog(Archive(spark, root).files)))


def _raw(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return obs.read_observations(a.observations, _audited(spark, root).where("accepted"))


def _run(spark: SparkSession, root: str, preset: str = "as_coded") -> Run:
    """One run over every station under its own id, sparse slots judged against all rows."""
    return Run(_raw(spark, root), replace(Options.preset(preset), merge_delivery=False, sparse_basis="all"))


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).typed.drop(CHUNK_COL)


def _times(spark: SparkSession, root: str) -> DataFrame:
    """Station and time of every typed row, written once for jobs that count and compare them."""
    return materialize(_typed(spark, root).select("station", "ts"), "times")


def _directory(spark: SparkSession, root: str) -> DataFrame:
    return stations.build_station_directory(Archive(spark, root).history_lines)


def _station_keys(spark: SparkSession, root: str) -> DataFrame:
    # Which stations there are doesn't depend on repeated rows, so none are removed first.
    return stations.station_keys(obs.keyed_rows(_raw(spark, root)))


def _looked_up(spark: SparkSession, root: str) -> DataFrame:
    return stations.lookup_station(_station_keys(spark, root), _directory(spark, root))


def _series_columns(df: DataFrame) -> DataFrame:
    return df.select("station", "hour", *MEASURES)


# ---------------------------------------------------------------- catalog and reading


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Files recognised as version-1 or version-2 observation files by their names."""
    return cat.file_catalog(Archive(spark, root).files).select(
        "file_id", "path", "file_name", "modified", "version", "file_station", "year"
    )


def select_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued file with its delivery and whether it is the delivery's newest file."""
    return cat.select_deliveries(cat.file_catalog(Archive(spark, root).files)).select(
        "file_id", "delivery", "version", "newest"
    )


def latest_delivery_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """The files one default run in each folder would process."""
    return cat.latest_delivery_per_folder(cat.file_catalog(Archive(spark, root).files)).select(
        "folder", "file_id", "file_name"
    )


def header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Header check of each catalogued file and the columns a run will use from it."""
    return _audited(spark, root).select("file_id", "accepted", "usable_columns")


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of accepted files bound by column name, time parsed, texts unchanged."""
    return _raw(spark, root).select(*obs.RAW_COLUMNS)


def union_observations(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted file: rows read, measures supplied and whether both sun columns are present."""
    return audit.union_observations(_raw(spark, root), _audited(spark, root))


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct observation rows on trimmed texts, with the number of copies each stands for."""
    return obs.dedupe_rows(_raw(spark, root))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows with every measure and sun value parsed; non-numbers become null."""
    return clean.coerce_numeric(obs.dedupe_rows(_raw(spark, root)).drop("copies"))


def unparseable_values(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report of discarded measure tokens per station, measure and token.

    The rejected values are written apart from the clean table (both under the work folder);
    the report is aggregated from the written quarantine.
    """
    deduped = materialize(obs.dedupe_rows(_raw(spark, root)).drop("copies"), "distinct-rows")
    out = work_dir(spark, "quarantine")
    write_partitioned(clean.coerce_numeric(deduped), f"{out}/clean", None)
    rejected = clean.rejected_values(deduped)
    write_partitioned(rejected, f"{out}/rejected", "measure")
    rejected = spark.read.schema(rejected.schema).parquet(f"{out}/rejected")
    return clean.unparseable_values(rejected).select("station", "measure", "token", "rows")


def order_observations(spark: SparkSession, root: str) -> DataFrame:
    """Each station's distinct rows in time order with an explicit position."""
    return clean.order_observations(obs.dedupe_rows(_raw(spark, root)))


def ingest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated observations, written as a table partitioned by station and read back."""
    out = f"{work_dir(spark, 'typed')}/observations"
    write_partitioned(_typed(spark, root), out, "station")
    return spark.read.schema(obs.TYPED_SCHEMA).parquet(out).select(*obs.TYPED_COLUMNS)


# ---------------------------------------------------------------- cleaning and the hourly series


def collapse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and time, each column the mean of its known values there."""
    return _run(spark, root).collapsed.drop(CHUNK_COL)


def sun_times(spark: SparkSession, root: str) -> DataFrame:
    """Sunrise and sunset timestamps per station and day."""
    return _run(spark, root).sun


def daylight_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of daylight per station and day."""
    return sun.daylight_hours(_run(spark, root).sun)


def sparse_slots(spark: SparkSession, root: str) -> DataFrame:
    """Mostly-empty times of day per station, judged against all rows and against the slot's rows."""
    return clean.sparse_slots(_run(spark, root).collapsed)


def drop_sparse_slots(spark: SparkSession, root: str) -> DataFrame:
    """Collapsed rows without those at sparse times of day (judged against all rows)."""
    return _run(spark, root).filtered.drop(CHUNK_COL)


def slot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station and time of day, the most readings any one measure has there."""
    return clean.slot_profile(_run(spark, root).collapsed)


def resample_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Clock-hour means per station."""
    return _series_columns(_run(spark, root).hourly)


def drop_repeated_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Hours kept after removing repeats of an earlier hour's values."""
    return hourly.drop_repeated_vectors(_run(spark, root).hourly).select("station", "hour")


def regular_grid(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free hourly grid per station with the observed flag."""
    return _run(spark, root).grid.select("station", "hour", "observed", "HourlyDryBulbTemperature", "HourlyWindSpeed")


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled hourly series as the original run fills it (limit 24, forward)."""
    return _series_columns(_run(spark, root).filled)


def interpolate_gaps_intended(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled hourly series as documented: short interior gaps only, no rain or gusts."""
    return _series_columns(_run(spark, root, "intended").filled)


def missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours without a source observation, under the nearest-hour and the clock-hour rule."""
    return hourly.missing_hours(_times(spark, root))


def flag_no_source(spark: SparkSession, root: str) -> DataFrame:
    """The gap-filled rows with the no-source flag of the nearest-hour rule."""
    run = _run(spark, root)
    return hourly.flag_no_source(run.filled, run.missing).select("station", "hour", "no_source_data")


def attach_sun_times(spark: SparkSession, root: str) -> DataFrame:
    """Sun times on the gap-filled rows, set at midnight and carried forward."""
    run = _run(spark, root)
    return sun.attach_sun_times(run.filled.select("station", "hour"), run.sun).select("station", "hour", "Sunrise", "Sunset")


def attach_sun_times_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Sun times on the documented gap-filled rows, from each row's own day."""
    run = _run(spark, root, "intended")
    return sun.attach_sun_times(run.filled.select("station", "hour"), run.sun, match="day").select(
        "station", "hour", "Sunrise", "Sunset"
    )


def finalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled measures rounded to two decimals, names without 'Hourly', hour as DATE."""
    f = _run(spark, root).filled
    return f.select(
        "station", F.col("hour").alias("DATE"), *[round_half_even(F.col(m), 2).alias(short_name(m)) for m in MEASURES]
    )


# ---------------------------------------------------------------- frequencies

UPSAMPLE_COLUMNS = ["HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyWindSpeed", "HourlyStationPressure"]
FIXED_COLUMNS = ["HourlyAltimeterSetting", "HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyWindDirection", "HourlyWindSpeed"]
CALENDAR_COLUMNS = ["HourlyDryBulbTemperature", "HourlyPrecipitation", "HourlyRelativeHumidity", "HourlyWindSpeed"]


def upsample(spark: SparkSession, root: str) -> DataFrame:
    """The gap-filled series on 15, 30 and 45 minute grids, interpolated with no limit."""
    f = materialize(_run(spark, root).filled.select("station", "h", *UPSAMPLE_COLUMNS))
    return frequency.upsample_many(f, [15, 30, 45], measures=UPSAMPLE_COLUMNS)


def upsample_keep_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The documented series on 15, 30 and 45 minute grids, interpolated within one hour only."""
    f = materialize(_run(spark, root, "intended").filled.select("station", "h", *UPSAMPLE_COLUMNS))
    return frequency.upsample_many(f, [15, 30, 45], measures=UPSAMPLE_COLUMNS, keep_gaps=True, skip=NOT_INTERPOLATED)


def downsample_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Means of the gap-filled series in 3-hour, 90-minute and daily bins from the first midnight."""
    f = _run(spark, root).filled.select("station", "h", *FIXED_COLUMNS)
    return frequency.downsample_fixed_many(f, {"3H": 180, "90T": 90, "D": 1440}, measures=FIXED_COLUMNS)


def downsample_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Means of the gap-filled series per week, month, quarter, year and business day."""
    f = _run(spark, root).filled.select("station", "hour", *CALENDAR_COLUMNS)
    return frequency.downsample_calendar_many(f, frequency.CALENDAR_ALIASES, measures=CALENDAR_COLUMNS)


AGGREGATES = {"HourlyPrecipitation": "sum", "HourlyWindGustSpeed": "max", "HourlyWindDirection": "direction"}


def series_with_aggregates(spark: SparkSession, root: str, aggs: Mapping[str, str] = AGGREGATES) -> DataFrame:
    """The documented series per three hours, day and month: rain summed, the strongest gust, wind around the compass.

    ``aggs`` names another aggregate than the mean for any measure. The wind's direction comes from the readings.
    """
    run = _run(spark, root, "intended")
    run.typed = materialize(run.typed, "typed", run.parts)
    frames = [
        frequency.aggregated_series(run.filled_table, name, aggs, run.typed).withColumn("frequency", F.lit(name)) for name in ("3H", "D", "M")
    ]
    named = [F.col(m).alias(short_name(m)) for m in MEASURES]
    return reduce(DataFrame.unionByName, frames).select("station", "frequency", F.col("ts").alias("DATE"), *named)


# ---------------------------------------------------------------- station directory


def parse_history_lines(spark: SparkSession, root: str) -> DataFrame:
    """The station history sliced into its eleven text fields, one row per data line.

    The lines before the header, which define the fields, are written apart.
    """
    lines = Archive(spark, root).history_lines
    stations.history_preamble(lines).write.parquet(f"{work_dir(spark, 'history')}/definitions")
    return stations.parse_history_lines(lines)


def identifiable_stations(spark: SparkSession, root: str) -> DataFrame:
    """History rows with a real WBAN number or a four-character call sign."""
    return stations.identifiable_stations(stations.parse_history_lines(Archive(spark, root).history_lines))


def station_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods of record as dates."""
    p = stations.station_periods(stations.identifiable_stations(stations.parse_history_lines(Archive(spark, root).history_lines)))
    return p.select("line_no", F.col("_begin").alias("BEGIN"), F.col("_end").alias("END"))


def build_station_directory(spark: SparkSession, root: str) -> DataFrame:
    """The station directory, written as CSV (USAF first, ISO dates) with the preamble kept apart."""
    lines = Archive(spark, root).history_lines
    d = stations.build_station_directory(lines)
    out = work_dir(spark, "directory")
    write_directory_csv(d.drop("line_no"), f"{out}/stations")
    stations.history_preamble(lines).write.mode("overwrite").parquet(f"{out}/definitions")
    return d.drop("line_no")


def order_directory(spark: SparkSession, root: str) -> DataFrame:
    """Directory rows numbered by USAF, newest period first."""
    return stations.order_directory(_directory(spark, root))


def latest_station_record(spark: SparkSession, root: str) -> DataFrame:
    """The row a lookup returns for every WBAN number and call sign."""
    return stations.latest_station_record(_directory(spark, root))


def station_keys(spark: SparkSession, root: str) -> DataFrame:
    """WBAN and call-sign parts of every observed station id."""
    return _station_keys(spark, root)


def dominant_station(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent station id per delivery."""
    return stations.dominant_station(_raw(spark, root))


def lookup_station(spark: SparkSession, root: str) -> DataFrame:
    """Directory details of every observed station, or 'Unknown'."""
    return _looked_up(spark, root)


def station_profile(spark: SparkSession, root: str) -> DataFrame:
    """Station details with a map link."""
    return stations.station_profile(_looked_up(spark, root))


def unknown_stations(spark: SparkSession, root: str) -> DataFrame:
    """Observed stations missing from the directory, with their rows and time range."""
    return stations.unknown_stations(_looked_up(spark, root), _typed(spark, root))


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Output file name of each station's hourly series."""
    return stations.export_manifest(_looked_up(spark, root), _typed(spark, root), "H")


def export_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Output file names shared by several stations."""
    return stations.export_name_collisions(stations.export_manifest(_looked_up(spark, root), _typed(spark, root), "H"))


# ---------------------------------------------------------------- quality


def _before_and_after(spark: SparkSession, root: str, statistics: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``statistics`` of the source rows and of the processed series, told apart by ``stage``."""
    run = _run(spark, root)
    run.typed = materialize(run.typed, "typed", run.parts)
    stages = {"source": run.typed, "processed": run.filled_table}
    return reduce(DataFrame.unionByName, [statistics(rows).withColumn("stage", F.lit(name)) for name, rows in stages.items()])


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics per station and measure, on the source rows and on the processed series."""
    return _before_and_after(spark, root, quality.describe_measures).select("station", "stage", "measure", *quality.STATISTICS)


def null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Null shares per station and measure after the slot filter and after processing."""
    run = _run(spark, root)
    src = quality.null_rates(run.filtered).withColumn("stage", F.lit("source"))
    prc = quality.null_rates(run.filled).withColumn("stage", F.lit("processed"))
    return src.unionByName(prc).select("station", "stage", "measure", "null_share")


def mean_drift(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of each measure's mean from source to processed."""
    return quality.mean_drift(_before_and_after(spark, root, quality.measure_means))


def stats_drift(spark: SparkSession, root: str) -> DataFrame:
    """One drift figure per station over all statistics and measures."""
    return quality.stats_drift(_before_and_after(spark, root, quality.describe_measures))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last time, distinct rows and missing hours per station."""
    t = _times(spark, root)
    return quality.coverage_summary(t, hourly.missing_hours(t))


def approx_measure_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each measure of the gap-filled series."""
    return quality.approx_measure_quartiles(_run(spark, root).filled)


def approx_observed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Approximate count of observed clock hours per station and month."""
    return quality.approx_observed_hours(_typed(spark, root))


def monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observed, filled and empty hours per station and month."""
    return quality.monthly_coverage(_run(spark, root).filled)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The run's report per station and measure (default run)."""
    run = Run(_raw(spark, root), Options.preset("as_coded"))
    run.typed = materialize(run.typed, "typed", run.parts)
    return quality.quality_report(run.typed, run.filtered, run.filled)


# ---------------------------------------------------------------- archive health


def delivery_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, accepted files, newest file, modification range and rows per delivery."""
    return audit.delivery_inventory(_audited(spark, root), _raw(spark, root))


def delivery_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Station times where overlapping files disagree."""
    return audit.delivery_conflicts(_typed(spark, root))


def overlapping_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of files sharing station times."""
    return audit.overlapping_files(_raw(spark, root))


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows per accepted file and how many land in hours earlier files already covered."""
    counts = audit.late_rows_by_file(_raw(spark, root))
    files = _audited(spark, root).where("accepted").select("file_id")
    return files.join(counts, "file_id", "left").select(
        "file_id", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("late", F.lit(0)).alias("late")
    )


def _raw_of_all_rounds(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    files = cat.accepted_files(a.files.unionByName(a.later_files))
    return obs.read_observations(a.observations.unionByName(a.later_observations), files)


def corrected_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations of both delivery rounds, each value as the newest file has it."""
    return deliveries.corrected_observations(_raw_of_all_rounds(spark, root))


def delivery_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Values that changed between deliveries of the same file, and by how much."""
    return deliveries.delivery_revisions(_raw_of_all_rounds(spark, root))


# ---------------------------------------------------------------- periods and summaries


def station_period_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Outages of more than a day between two readings of a station."""
    any_value = F.exists(F.array(*MEASURES), lambda text: parse_number(text).isNotNull())
    return periods.outages(obs.keyed_rows(_raw(spark, root)).where(any_value))


def usable_periods(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of the documented series without a missing value, rain and gusts aside."""
    return periods.usable_periods(_run(spark, root, "intended").filled)


def daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature, rain, gusts and wind of the documented series."""
    return periods.daily_weather(_run(spark, root, "intended").filled)


def weather_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Actual and typical degree days per station and month, from the documented series."""
    return periods.degree_days(_run(spark, root, "intended").filled)


# ---------------------------------------------------------------- whole runs


def clean_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """The finished hourly series of every station, as the original run computes it."""
    return clean_observations(_raw(spark, root), "as_coded")


def clean_hourly_series_intended(spark: SparkSession, root: str) -> DataFrame:
    """The finished hourly series of every station, as documented."""
    return clean_observations(_raw(spark, root), "intended")


def series_at_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Finished 15-minute, daily and monthly series, also written as one named CSV file each."""
    from wxgrid.plans.export import series_at_frequencies

    series = series_at_frequencies(_run(spark, root), _directory(spark, root), ["15T", "D", "M"], work_dir(spark, "frequencies"))
    names = [short_name(m) for m in MEASURES]
    flag = F.col("No source data").alias("no_source_data")
    return series.select("station", "frequency", "DATE", *names, "Sunrise", "Sunset", flag)


def to_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Route of each run request: files covered and how its frequency is produced.

    The written table also has the reason of each rejected request.
    """
    from wxgrid.plans.requests import route_requests

    a = Archive(spark, root)
    return materialize(route_requests(a.requests, a.files), "request-routes").select("request_id", "route", "files", "accepted")


def series_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Finished series for each accepted run request at its frequency; a reason for each rejection."""
    from wxgrid.plans.requests import series_for_requests as run

    a = Archive(spark, root)
    return run(spark, a.requests, a.files, a.observations)


def hourly_series_export(spark: SparkSession, root: str) -> DataFrame:
    """Whole default run: series per station written as CSV with its manifest and quality report.

    Returns the manifest with the number of rows written for each station.
    """
    from wxgrid.plans.export import export_run

    a = Archive(spark, root)
    return export_run(spark, a.files, a.observations, a.history_lines, work_dir(spark, "export"))
