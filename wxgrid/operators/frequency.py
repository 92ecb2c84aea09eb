"""Changing the frequency of a finished hourly series.

Every frequency derives from the gap-filled hourly series, never from raw rows: a step under one
hour puts the series on a finer grid and interpolates, a longer fixed step averages into bins
counted from the station's first midnight, and calendar aliases average per week, month,
quarter, year or business day.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxgrid.functions.timeaxis import from_days, from_minutes, midnight, minute_index
from wxgrid.operators.ordered import CHUNK_COL, chunk_of, known_neighbours
from wxgrid.schema import MEASURES

KEYS = ("station",)

# Calendar aliases: W (weeks ending Sunday), M/ME (month end), Q/QE (quarter end), Y (31 December),
# MS (month start), QS (quarter start), B (business day; weekends join the Friday before).
CALENDAR_ALIASES = ("W", "M", "ME", "Q", "QE", "Y", "MS", "QS", "B")
# Fixed units in minutes: T is one minute, H one hour, D one day.
FIXED_UNITS = {"T": 1, "H": 60, "D": 1440}
# Larger multiples mean the same: one step from there is longer than any series. Labels end with the year 9999.
LARGEST_MULTIPLE = 1_000_000_000
LAST_LABEL = "9999-12-31"
FREQUENCY_PATTERN = r"^([0-9]*)(T|H|D|W|ME|MS|M|QE|QS|Q|Y|B)$"


@dataclass(frozen=True)
class Frequency:
    """A parsed frequency: ``n`` times a fixed unit (``minutes`` set) or a calendar alias."""

    text: str
    n: int
    unit: str

    @property
    def minutes(self) -> int | None:
        return self.n * FIXED_UNITS[self.unit] if self.unit in FIXED_UNITS else None

    @property
    def route(self) -> str:
        m = self.minutes
        if m is None:
            return "calendar"
        if m == 60:
            return "pass"
        return "upsample" if m < 60 else "fixed"


def parse_frequency(text: str | None) -> Frequency:
    """Parse a frequency; null or blank means hourly. Raises ValueError for anything else invalid."""
    t = (text or "").strip() or "H"
    m = re.fullmatch(FREQUENCY_PATTERN, t)
    n = m and min(int(m.group(1) or 1), LARGEST_MULTIPLE)
    if not n:
        raise ValueError(f"unsupported frequency {text!r}")
    return Frequency(t, n, m.group(2))


def multiple(text: F.Column) -> F.Column:
    """How many units a frequency's text asks for: 1 without a number, null when it is 0."""
    written = F.regexp_extract(text, FREQUENCY_PATTERN, 1)
    digits = F.ltrim(written, F.lit("0"))
    n = F.when(F.length(digits) > 9, LARGEST_MULTIPLE).otherwise(F.nullif(digits, F.lit("")).try_cast("long"))
    return F.when(written == "", 1).otherwise(n).cast("long")


def frequency_route(text: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """Column form of parse_frequency: (route, step in minutes or null, normalised text)."""
    t = F.coalesce(F.nullif(F.trim(text), F.lit("")), F.lit("H"))
    unit = F.regexp_extract(t, FREQUENCY_PATTERN, 2)
    n = multiple(t)
    valid = t.rlike(FREQUENCY_PATTERN) & n.isNotNull()
    unit_minutes = F.when(unit == "T", 1).when(unit == "H", 60).when(unit == "D", 1440)
    step = F.when(valid, n * unit_minutes)
    route = (
        F.when(~valid, F.lit("rejected"))
        .when(step.isNull(), F.lit("calendar"))
        .when(step == 60, F.lit("pass"))
        .when(step < 60, F.lit("upsample"))
        .otherwise(F.lit("fixed"))
    )
    return route, step, t


def _origin_minutes(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per station: minutes index of midnight of its first hour's day, first and last hour."""
    return hourly.groupBy(*keys).agg(F.min("h").alias("_first_h"), F.max("h").alias("_last_h")).select(
        *keys,
        (F.floor(F.col("_first_h") / 24) * 1440).cast("long").alias("_origin"),
        (F.col("_first_h") * 60).alias("_first_m"),
        (F.col("_last_h") * 60).alias("_last_m"),
    )


def direction_mean(degrees: F.Column) -> F.Column:
    """Mean direction: that of the sum of unit vectors, in degrees from 0 to below 360, to two decimals.

    350 and 10 give 0. Null without directions, or when they cancel each other out.
    """
    east, north = F.avg(F.sin(F.radians(degrees))), F.avg(F.cos(F.radians(degrees)))
    around = F.pmod(F.round(F.degrees(F.atan2(east, north)), 2), F.lit(360.0))
    return F.when(F.hypot(east, north) >= 1e-6, around)


AGGREGATES: dict[str, Callable[[F.Column], F.Column]] = {
    "mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "direction": direction_mean,
}


def aggregates(measures: Sequence[str], aggs: Mapping[str, str]) -> list[F.Column]:
    """Each measure under the aggregate that ``aggs`` names for it, the mean by default; nulls are skipped."""
    if unknown := {how for how in aggs.values() if how not in AGGREGATES}:
        raise ValueError(f"unknown aggregates {sorted(unknown)}; there are {sorted(AGGREGATES)}")
    return [AGGREGATES[aggs.get(m, "mean")](F.col(m)).alias(m) for m in measures]


def fixed_bins(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES, aggs: Mapping[str, str] = {}, series: DataFrame | None = None
) -> DataFrame:
    """Each measure in left-closed bins of ``step`` minutes counted from the first midnight.

    ``rows`` is a gap-free hourly series per ``keys`` with the column ``step``, one value per series.
    A bin is [origin + k*step, origin + (k+1)*step), labelled by its start. The original run averages all
    measures, rain and wind direction too; ``aggs`` names other aggregates (see AGGREGATES).

    ``rows`` can also be readings with a time ``ts``; they go to the bins of the hourly ``series`` given with them.
    """
    origin = _origin_minutes(rows if series is None else series, keys).select(*keys, "_origin")
    minute = F.col("h") * 60 if series is None else minute_index("ts")
    nth = F.floor((minute - F.col("_origin")) / F.col("step")).cast("long")
    bins = rows.join(origin, list(keys)).groupBy(*keys, (F.col("_origin") + nth * F.col("step")).alias("_m"))
    return bins.agg(*aggregates(measures, aggs)).select(*keys, from_minutes("_m").alias("ts"), *measures)


def downsample_fixed(
    hourly: DataFrame, step_minutes: int, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES, aggs: Mapping[str, str] = {}
) -> DataFrame:
    """The hourly series in bins of ``step_minutes``; see fixed_bins."""
    return fixed_bins(hourly.withColumn("step", F.lit(step_minutes).cast("long")), keys, measures, aggs)


def downsample_fixed_many(
    hourly: DataFrame, steps: dict[str, int], keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """downsample_fixed for several frequencies in one pass, with a ``frequency`` column.

    Each hourly row is assigned to its bin under every frequency and all bins are averaged in a
    single aggregate, so the series is read once however many frequencies are asked for.
    """
    each = F.explode(F.create_map(*[F.lit(x) for name, step in steps.items() for x in (name, step)])).alias("frequency", "step")
    return fixed_bins(hourly.select("*", each), [*keys, "frequency"], measures)


def _calendar_period(alias: str, d: F.Column) -> F.Column:
    """Integer index of the calendar period holding date ``d``."""
    e = F.unix_date(d).cast("long")
    if alias == "W":
        return F.floor((e + 3) / 7).cast("long")  # Monday-based weeks; 1970-01-01 was a Thursday
    if alias in ("M", "ME", "MS"):
        return (F.year(d) * 12 + F.month(d) - 1).cast("long")
    if alias in ("Q", "QE", "QS"):
        return (F.year(d) * 4 + F.floor((F.month(d) - 1) / 3)).cast("long")
    if alias == "Y":
        return F.year(d).cast("long")
    if alias == "B":
        week = F.floor((e + 3) / 7)
        dow = F.pmod(e + 3, F.lit(7))
        return (week * 5 + F.least(dow, F.lit(4))).cast("long")
    raise ValueError(f"unknown calendar alias {alias!r}")


def _period_label(alias: str, p: F.Column) -> F.Column:
    """Label date of a calendar period index."""
    if alias == "W":
        return from_days(p * 7 - 3 + 6)  # the Sunday ending the week
    if alias in ("M", "ME", "MS"):
        first = F.make_date(F.floor(p / 12).cast("int"), (F.pmod(p, F.lit(12)) + 1).cast("int"), F.lit(1))
        return first if alias == "MS" else F.last_day(first)
    if alias in ("Q", "QE", "QS"):
        first = F.make_date(F.floor(p / 4).cast("int"), (F.pmod(p, F.lit(4)) * 3 + 1).cast("int"), F.lit(1))
        return first if alias == "QS" else F.last_day(F.add_months(first, 2))
    if alias == "Y":
        return F.make_date(p.cast("int"), F.lit(12), F.lit(31))
    if alias == "B":
        return from_days(F.floor(p / 5) * 7 + F.pmod(p, F.lit(5)) - 3)
    raise ValueError(f"unknown calendar alias {alias!r}")


def _by_alias(alias: F.Column, value: Callable[[str], F.Column]) -> F.Column:
    """``value`` of the calendar alias that the column names."""
    return F.coalesce(*[F.when(alias == a, value(a)) for a in CALENDAR_ALIASES])


def calendar_bins(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES, aggs: Mapping[str, str] = {}, series: DataFrame | None = None
) -> DataFrame:
    """Each measure per calendar period, labelled by the period's documented date at midnight.

    ``rows`` is an hourly series per ``keys`` with the columns ``alias`` and ``n``, one value per series.
    'W' is labelled by the Sunday ending its Monday-to-Sunday week; 'M'/'ME' by the month's last day;
    'Q'/'QE' the quarter's last day; 'Y' 31 December; 'MS' and 'QS' the first day; 'B' the day itself on
    weekdays and the Friday before on weekends. For a multiple such as '2M', the first label is
    that of the period holding the series' first row and later labels are ``n`` periods apart; a
    label at a period's end closes its ``n`` periods, one at the start opens them.

    ``aggs`` and ``series`` are as in fixed_bins.
    """
    alias, n = F.col("alias"), F.col("n")
    at = "hour" if series is None else "ts"
    periods = rows.withColumn("_p", _by_alias(alias, lambda a: _calendar_period(a, F.to_date(at))))
    starts = periods if series is None else series.withColumn("_p", _by_alias(alias, lambda a: _calendar_period(a, F.to_date("hour"))))
    first = starts.groupBy(*keys).agg(F.min("_p").alias("_first"))
    since = (F.col("_p") - F.col("_first")) / n
    nth = F.when(alias.isin("MS", "QS", "B"), F.floor(since)).otherwise(F.ceil(since)).cast("long")
    bins = periods.join(first, list(keys)).groupBy(*keys, "alias", (F.col("_first") + nth * n).alias("_p"))
    last = F.lit(LAST_LABEL).cast("date")
    label = _by_alias(alias, lambda a: _period_label(a, F.least(F.col("_p"), _calendar_period(a, last))))
    return bins.agg(*aggregates(measures, aggs)).select(*keys, midnight(F.least(label, last)).alias("ts"), *measures)


def downsample_calendar(
    hourly: DataFrame, alias: str, n: int = 1, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES, aggs: Mapping[str, str] = {}
) -> DataFrame:
    """The hourly series per ``n`` periods of a calendar alias; see calendar_bins."""
    if alias not in CALENDAR_ALIASES:
        raise ValueError(f"unknown calendar alias {alias!r}")
    return calendar_bins(hourly.select("*", F.lit(alias).alias("alias"), F.lit(n).cast("long").alias("n")), keys, measures, aggs)


def aggregated_series(
    hourly: DataFrame, frequency: str, aggs: Mapping[str, str], readings: DataFrame | None = None, keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """The hourly series per bin of a frequency above an hour, each measure under its own aggregate: keys, ts, measures.

    Directions can't be interpolated or averaged as numbers, so an hourly direction is already wrong near north.
    With ``readings`` (keys, ts and the measures as observed), measures under 'direction' are taken from those
    instead; a bin without readings has none.
    """
    f = parse_frequency(frequency)
    if f.route not in ("fixed", "calendar"):
        raise ValueError(f"{frequency!r} is not longer than an hour")
    bins = fixed_bins if f.route == "fixed" else calendar_bins
    named = {"step": f.minutes} if f.route == "fixed" else {"alias": f.unit, "n": f.n}
    columns = [F.lit(value).cast("string" if name == "alias" else "long").alias(name) for name, value in named.items()]
    around = [m for m in measures if aggs.get(m) == "direction" and readings is not None]
    series = hourly.select("*", *columns)
    out = bins(series, keys, [m for m in measures if m not in around], aggs)
    if around:
        pointed = readings.where(F.coalesce(*around).isNotNull()).select(*keys, "ts", *around, *columns)
        out = out.join(bins(pointed, keys, around, aggs, series), [*keys, "ts"], "left")
    return out.select(*keys, "ts", *measures)


def downsample_calendar_many(
    hourly: DataFrame, aliases: Sequence[str], keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """downsample_calendar for several aliases in one pass, with an ``alias`` column."""
    d = F.to_date("hour")
    per = F.explode(
        F.array(*[F.struct(F.lit(a).alias("alias"), _calendar_period(a, d).alias("_p")) for a in aliases])
    ).alias("_a")
    df = hourly.select("*", per).select("*", "_a.*")
    out = df.groupBy(*keys, "alias", "_p").agg(*[F.avg(m).alias(m) for m in measures])
    label = _by_alias(F.col("alias"), lambda a: _period_label(a, F.col("_p")))
    return out.select(*keys, "alias", midnight(label).alias("ts"), *measures)


def upsample(
    hourly: DataFrame,
    step_minutes: int,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    keep_gaps: bool = False,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Put the gap-free hourly series on a finer grid of ``step_minutes``; see upsample_many."""
    return upsample_many(hourly, [step_minutes], keys, measures, keep_gaps, skip).drop("step_minutes")


def upsample_many(
    hourly: DataFrame,
    steps: Sequence[int],
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    keep_gaps: bool = False,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Put the gap-free hourly series on finer grids, with a ``step_minutes`` column.

    Labels are whole steps from midnight of the first hour's day, from the last one at or before the
    first hour to the last one at or before the last hour.

    keep_gaps False (the original run): a label on a grid hour is anchored to that hour's value;
    labels between two non-null anchors get the straight line between them in time with no
    limit, labels after the last anchor take its value, labels before the first stay null. With a
    step such as 45 minutes only every third hour is a label, and the hours between are ignored.
    keep_gaps True (the documented intent): a label on the hour takes the hour's value; a label
    inside hour h is interpolated only when h and h + 1 both have values, else null. Columns in
    ``skip`` only carry values at labels on the hour.

    Neighbours are looked up on the hours that are labels, and each hour then gives the labels up to
    the next such hour. Steps that share those hours, such as 15 and 30 minutes, share the lookup.
    """
    by_cycle: dict[int, list[int]] = {}
    for step in steps:
        by_cycle.setdefault(60 if keep_gaps else math.lcm(step, 60), []).append(step)
    bounds = _origin_minutes(hourly, keys)
    frames = []
    for cycle, its_steps in by_cycle.items():
        frames.append(_labels_before_anchors(bounds, cycle, its_steps, keys, measures))
        frames.append(_labels_from_anchors(hourly.join(bounds, list(keys)), cycle, its_steps, keys, measures, keep_gaps, skip))
    return reduce(DataFrame.unionByName, frames)


def _labels_between(steps: Sequence[int], first: Callable[[int], F.Column], last: F.Column) -> F.Column:
    """The labels from ``first(step)`` to ``last`` of each step; ``first`` must give a label."""
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(step).cast("int").alias("step_minutes"),
                    F.when(first(step) <= last, F.sequence(first(step), last, F.lit(step).cast("long"))).alias("_labels"),
                )
                for step in steps
            ]
        )
    )


def _labels_before_anchors(
    bounds: DataFrame, cycle: int, steps: Sequence[int], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """The few labels of each station that come before its first anchor and have no values."""
    origin, since = F.col("_origin"), F.col("_first_m") - F.col("_origin")
    anchor = origin + F.ceil(since / cycle).cast("long") * cycle
    labels = _labels_between(
        steps, lambda step: origin + F.floor(since / step).cast("long") * step, F.least(anchor - 1, F.col("_last_m"))
    )
    return (
        bounds.select(*keys, labels.alias("_l"))
        .select(*keys, "_l.step_minutes", F.explode("_l._labels").alias("_m"))
        .select(*keys, "step_minutes", from_minutes("_m").alias("ts"), *[F.lit(None).cast("double").alias(m) for m in measures])
    )


def _labels_from_anchors(
    hourly: DataFrame, cycle: int, steps: Sequence[int], keys: Sequence[str], measures: Sequence[str],
    keep_gaps: bool, skip: Sequence[str],
) -> DataFrame:
    """Each anchor's own label and those up to the next anchor, with their values."""
    at, origin = F.col("h") * 60, F.col("_origin")
    anchors = hourly.where(F.pmod(at - origin, F.lit(cycle)) == 0).withColumn(CHUNK_COL, chunk_of("h"))
    fill = [m for m in measures if m not in skip]
    nb = known_neighbours(anchors.select(*keys, CHUNK_COL, "h", "_origin", "_last_m", *measures), keys, "h", fill)
    labels = _labels_between(
        steps,
        lambda step: origin + F.ceil((at - origin) / step).cast("long") * step,
        F.least(at + (cycle - 1), F.col("_last_m")),
    )
    rows = nb.select("*", labels.alias("_l")).select("*", "_l.step_minutes", F.explode("_l._labels").alias("_m"))
    t = F.col("_m")
    values = []
    for m in measures:
        if m in skip:
            values.append(F.when(t == at, F.col(m)).alias(m))
            continue
        t0, v0 = F.col(f"_p_o_{m}") * 60, F.col(f"_p_v_{m}")
        t1, v1 = F.col(f"_n_o_{m}") * 60, F.col(f"_n_v_{m}")
        line = v0 + (v1 - v0) * (t - t0).cast("double") / (t1 - t0).cast("double")
        value = F.when(t == t0, v0)
        values.append((value.when(t1 - t0 == 60, line) if keep_gaps else value.when(t1.isNotNull(), line).otherwise(v0)).alias(m))
    return rows.select(*keys, "step_minutes", from_minutes("_m").alias("ts"), *values)


def to_frequency(hourly: DataFrame, frequency: str, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES,
                 keep_gaps: bool = False, skip: Sequence[str] = ()) -> DataFrame:
    """The hourly series at another frequency; the operator is chosen while the plan is built.

    'H' passes through; a step under one hour upsamples; longer fixed steps average into bins;
    calendar aliases average per period. Output columns: keys, ts, measures.
    """
    f = parse_frequency(frequency)
    if f.route == "pass":
        return hourly.select(*keys, F.col("hour").alias("ts"), *measures)
    if f.route == "upsample":
        return upsample(hourly, f.minutes, keys, measures, keep_gaps=keep_gaps, skip=skip)
    if f.route == "fixed":
        return downsample_fixed(hourly, f.minutes, keys, measures)
    return downsample_calendar(hourly, f.unit, f.n, keys, measures)
