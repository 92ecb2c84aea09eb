"""Run requests: which files a request covers, how its frequency is produced, and its series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxgrid.operators import frequency as fq
from wxgrid.plans.pipeline import Options, Run, finish_series
from wxgrid.schema import MEASURES
from wxgrid.session import materialize
from wxgrid.sources import catalog as cat
from wxgrid.sources.observations import read_observations


def target_files(targets: DataFrame, files: DataFrame) -> DataFrame:
    """The accepted files (target, file_id) that each distinct ``target`` covers.

    A target naming a catalogued file covers that file; otherwise it is a folder and covers what a
    default run there processes.
    """
    catalog = cat.file_catalog(files)
    audited = cat.header_audit(cat.select_deliveries(catalog)).select("path", "file_id", "accepted")
    by_path = targets.join(audited.withColumnRenamed("path", "target"), "target")
    latest = cat.latest_delivery_per_folder(catalog).select(F.col("folder").alias("target"), "file_id")
    folders = targets.join(audited.select(F.col("path").alias("target")), "target", "left_anti")
    by_folder = folders.join(latest, "target").join(audited.select("file_id", "accepted"), "file_id")
    return by_path.unionByName(by_folder).where("accepted").select("target", "file_id").distinct()


def route_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Per request: route ('pass', 'upsample', 'fixed', 'calendar' or 'rejected'), accepted file
    count, whether it will run, and the reason when it will not.

    Targets are trimmed and lose a trailing '/'; see target_files for what they cover. Frequencies are
    trimmed; null or blank means hourly. ``step`` is the frequency in minutes, where it has one.
    """
    route, step, text = fq.frequency_route(F.col("frequency"))
    req = requests.select(
        "request_id",
        F.regexp_replace(F.trim("target"), "/+$", "").alias("target"),
        text.alias("frequency"),
        route.alias("route"),
        step.alias("step"),
    )
    counts = target_files(req.select("target").distinct(), files).groupBy("target").agg(F.count(F.lit(1)).cast("int").alias("files"))
    out = req.join(counts, "target", "left").withColumn("files", F.coalesce("files", F.lit(0)))
    reason = (
        F.when(F.col("route") == "rejected", F.concat(F.lit("unsupported frequency '"), F.col("frequency"), F.lit("'")))
        .when(F.col("files") == 0, F.concat(F.lit("no accepted observation file at '"), F.col("target"), F.lit("'")))
    )
    accepted = (F.col("route") != "rejected") & (F.col("files") > 0)
    return out.select(
        "request_id", "route", "files", accepted.alias("accepted"), reason.alias("reason"), "target", "frequency", "step"
    )


def _at_frequencies(filled: DataFrame, wanted: DataFrame) -> DataFrame:
    """The hourly series of each target at each frequency ``wanted`` of it, one branch per route."""
    keys = ["target", "frequency", "station"]
    columns = [*keys, "hour", *MEASURES]

    def asked(route: str) -> DataFrame:
        return wanted.where(F.col("route") == route).select("target", "frequency", "step")

    unit = F.regexp_extract("frequency", fq.FREQUENCY_PATTERN, 2)
    n = fq.multiple(F.col("frequency"))
    frames = [
        filled.join(asked("pass"), "target").select(columns),
        fq.fixed_bins(filled.join(asked("fixed"), "target"), keys).withColumnRenamed("ts", "hour").select(columns),
        fq.calendar_bins(filled.join(asked("calendar"), "target").select("*", unit.alias("alias"), n.alias("n")), keys)
        .withColumnRenamed("ts", "hour")
        .select(columns),
    ]
    # Steps under an hour are whole minutes, so there are at most 59 of them.
    steps = [row["step"] for row in asked("upsample").select("step").distinct().collect()]
    if steps:
        finer = fq.upsample_many(filled.join(asked("upsample"), "target", "left_semi"), steps, ["target", "station"])
        finer = finer.withColumnsRenamed({"step_minutes": "step", "ts": "hour"})
        frames.append(finer.join(asked("upsample"), ["target", "step"]).select(columns))
    return reduce(DataFrame.unionByName, frames)


def series_for_requests(spark: SparkSession, requests: DataFrame, files: DataFrame, observations: DataFrame) -> DataFrame:
    """The finished series of each accepted request at its frequency, plus one row per rejection.

    Every target is its own run, so overlapping ones never mix. Requests for the same target share its
    run, and those for the same frequency share the finished series too.
    """
    routed = materialize(route_requests(requests, files), "request-routes")
    wanted = routed.where("accepted").select("target", "frequency", "route", "step").distinct()
    covered = target_files(wanted.select("target").distinct(), files)
    raw = read_observations(observations, cat.accepted_files(files)).join(covered, "file_id")
    options = Options.preset("as_coded")
    run = Run(raw, options, ("target", "station"))
    rows = materialize(_at_frequencies(run.filled_table, wanted), "requested-rows")
    frequencies = wanted.select("target", "frequency")
    series = finish_series(
        rows, run.sun.join(frequencies, "target"), run.missing.join(frequencies, "target"), options, ("target", "frequency", "station")
    )
    answers = routed.select("request_id", "route", "accepted", "reason", "target", "frequency")
    return answers.join(series, ["target", "frequency"], "left").drop("target").select(
        "request_id", "route", "accepted", "reason", "frequency", "station", *[c for c in series.columns if c not in ("target", "frequency", "station")]
    )
