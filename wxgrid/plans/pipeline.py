"""The whole cleaning run: accepted observation rows to the finished series per station.

Two presets. 'as_coded' reproduces what the original single-station run computes, surprises
included: a delivery's rows merge under its most frequent station id, sparse time-of-day slots
are judged against all rows, hours repeating an earlier hour's values are dropped and refilled,
gaps are filled forward up to the limit even when longer, sun times are set at midnight and
carried forward, and the no-source flag uses the nearest-hour rule. 'intended' follows the
documented purpose: own station ids, slot-relative sparse test, no repeat removal, interior gaps
only, no filling of precipitation and gusts, sun times from each row's own day, and the clock
hour rule for the flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxgrid.functions.parsing import round_half_even
from wxgrid.operators.clean import collapse_timestamps, drop_sparse_slots, sparse_slots
from wxgrid.operators.frequency import parse_frequency, to_frequency
from wxgrid.operators.hourly import (
    drop_repeated_vectors,
    flag_no_source,
    interpolate_gaps,
    missing_hours,
    regular_grid,
    resample_hourly,
)
from wxgrid.operators.ordered import CHUNK_COL
from wxgrid.operators.stations import delivery_rows, most_frequent_station
from wxgrid.operators.sun import attach_sun_times, sun_times
from wxgrid.schema import MEASURES, NOT_INTERPOLATED, short_name
from wxgrid.session import materialize
from wxgrid.sources.observations import typed_observations

PRESETS = ("as_coded", "intended")


@dataclass(frozen=True)
class Options:
    """Operator options of one run; see the module docstring for the two presets."""

    merge_delivery: bool
    sparse_basis: str
    drop_repeats: bool
    gap_policy: str
    skip: tuple[str, ...]
    sun_match: str
    flag_alignment: str
    limit: int = 24
    max_null_share: float = 0.5

    @staticmethod
    def preset(name: str, limit: int = 24) -> "Options":
        if name == "as_coded":
            return Options(True, "all", True, "forward", (), "midnight", "nearest", limit)
        if name == "intended":
            return Options(False, "slot", False, "whole", tuple(NOT_INTERPOLATED), "day", "floor", limit)
        raise ValueError(f"unknown preset {name!r}")


def relabel_by_delivery(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Give every row of a delivery the delivery's most frequent station id, as the original run does.

    The id that the row had is kept as ``own_station``. ``extra`` keys (such as a request id) make
    deliveries of different runs independent. ``raw`` is read once: its distinct rows are written, and
    both the count of the ids and the rows returned come from that table.
    """
    keys = [*extra, "delivery"]
    rows = materialize(delivery_rows(raw, extra), "delivery-rows")
    most = most_frequent_station(rows, keys).select(*keys, F.col("station").alias("_most"))
    return rows.withColumn("own_station", F.col("STATION")).join(most, keys, "left").withColumn("STATION", F.coalesce("_most", "STATION")).drop("_most")


class Run:
    """The stages of one run over ``raw`` (read_observations rows), each built when first asked for.

    ``keys`` are the series keys; extra keys before 'station' (such as a request id) partition
    the run into independent runs. Stages that several later ones read (the collapsed rows, the
    kept hours and, for other frequencies, the filled series) are written once under the checkpoint
    folder, so the archive is read once however many stages a report looks at.

    Up to the kept hours, rows are dealt out by ``parts``, the series and its chunks of time, and stay where they
    are: stages carry the chunk as a column, and written ones are bucketed by the parts.
    """

    def __init__(self, raw: DataFrame, options: Options, keys: Sequence[str] = ("station",)):
        self.raw = raw
        self.options = options
        self.keys = tuple(keys)
        self.parts = (*self.keys, CHUNK_COL)

    @cached_property
    def typed(self) -> DataFrame:
        """Distinct observations with numbers; rows that had different station ids are different."""
        extra = [k for k in self.keys if k != "station"]
        if self.options.merge_delivery:
            return typed_observations(relabel_by_delivery(self.raw, extra), extra, ["own_station"], chunks=True)
        return typed_observations(self.raw, extra, chunks=True)

    @cached_property
    def collapsed(self) -> DataFrame:
        return materialize(collapse_timestamps(self.typed, self.parts), "collapsed", self.parts)

    @cached_property
    def sun(self) -> DataFrame:
        return sun_times(self.collapsed, self.keys)

    @cached_property
    def missing(self) -> DataFrame:
        """Times without a source row; the collapsed rows have every station's times."""
        return missing_hours(self.collapsed, self.keys, alignments=(self.options.flag_alignment,))

    @cached_property
    def filtered(self) -> DataFrame:
        o = self.options
        # Written first, so that Spark knows how few they are and doesn't shuffle all rows to join them.
        slots = materialize(sparse_slots(self.collapsed, self.keys, o.max_null_share, bases=(o.sparse_basis,)), "sparse-slots")
        return drop_sparse_slots(self.collapsed, slots, self.keys)

    @cached_property
    def hourly(self) -> DataFrame:
        return resample_hourly(self.filtered, self.parts)

    @cached_property
    def kept(self) -> DataFrame:
        return materialize(drop_repeated_vectors(self.hourly, self.keys) if self.options.drop_repeats else self.hourly, "kept", self.parts)

    @cached_property
    def grid(self) -> DataFrame:
        return regular_grid(self.kept, self.keys)

    @cached_property
    def filled(self) -> DataFrame:
        o = self.options
        return interpolate_gaps(self.kept, self.keys, limit=o.limit, gap_policy=o.gap_policy, skip=o.skip)

    @cached_property
    def filled_table(self) -> DataFrame:
        return materialize(self.filled, "filled")

    def finished(self, frequency: str = "H") -> DataFrame:
        """The finished series at a frequency: DATE, rounded measures without 'Hourly', sun times and flag.

        Sun times and the flag are attached to the rows of that frequency, not to the hourly ones.
        """
        o = self.options
        if parse_frequency(frequency).route == "pass":
            rows = self.filled
        else:
            gaps = o.gap_policy == "whole"
            rows = to_frequency(self.filled_table, frequency, self.keys, keep_gaps=gaps, skip=o.skip if gaps else ())
            rows = rows.withColumnRenamed("ts", "hour")
        return finish_series(rows, self.sun, self.missing, o, self.keys)


def finish_series(rows: DataFrame, sun: DataFrame, missing: DataFrame, options: Options, keys: Sequence[str]) -> DataFrame:
    """Rounds and names the measures of a series and attaches sun times and the no-source flag."""
    rounded = rows.select(*keys, "hour", *[round_half_even(F.col(m), 2).alias(m) for m in MEASURES])
    with_sun = attach_sun_times(rounded, sun, keys, match=options.sun_match)
    flagged = flag_no_source(with_sun, missing, keys, alignment=options.flag_alignment)
    return flagged.select(
        *keys,
        F.col("hour").alias("DATE"),
        *[F.col(m).alias(short_name(m)) for m in MEASURES],
        "Sunrise",
        "Sunset",
        F.col("no_source_data").alias("No source data"),
    )


def clean_observations(
    raw: DataFrame, preset: str = "as_coded", keys: Sequence[str] = ("station",), limit: int = 24, frequency: str = "H"
) -> DataFrame:
    """Finished series of a whole run; see Run.finished for its columns."""
    return Run(raw, Options.preset(preset, limit), keys).finished(frequency)
