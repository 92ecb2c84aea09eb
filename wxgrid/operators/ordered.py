"""Ordered-series building blocks that split long series into chunks.

A station's series is ordered in time, and the naive Spark form of "previous known value" or
"every hour between the first and the last" is a window over the whole station, which puts all of
a station's rows into one task. One busy station can hold a large share of an archive, so these
helpers cut every series into chunks of a fixed number of positions (hours, or labels of a finer
grid). Work inside a chunk is a window partitioned by (keys, chunk); what crosses a chunk border
is carried by a second, tiny window over one summary row per chunk. Work per task is therefore
bounded by the chunk size, not by the size of the busiest station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per chunk: 4,096 hours is about 170 days of hourly rows, or about 43 days of a
# 15-minute grid.
CHUNK = 4096
CHUNK_COL = "_chunk"


def chunk_of(pos) -> F.Column:
    p = F.col(pos) if isinstance(pos, str) else pos
    return F.floor(p / F.lit(CHUNK)).cast("long")


def explode_range(df: DataFrame, lo: str, hi: str, out: str) -> DataFrame:
    """One row per integer position from ``lo`` to ``hi`` inclusive, for every input row.

    Positions are generated chunk by chunk, so no array longer than ``CHUNK`` is ever built, and
    each row carries its chunk id in ``_chunk``. ``lo`` and ``hi`` are dropped.
    """
    c = F.col(CHUNK_COL)
    lo_c, hi_c = F.col(lo), F.col(hi)
    return (
        df.withColumn(CHUNK_COL, F.explode(F.sequence(chunk_of(lo_c), chunk_of(hi_c))))
        .withColumn(
            out,
            F.explode(
                F.sequence(
                    F.greatest(lo_c, c * CHUNK),
                    F.least(hi_c, c * CHUNK + (CHUNK - 1)),
                )
            ),
        )
        .drop(lo, hi)
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def known_neighbours(
    df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str]
) -> DataFrame:
    """For each row and column, the nearest known value at or before the row and the one after it.

    Adds, per column c, ``_p_o_<c>`` / ``_p_v_<c>`` (position and value of the last known value
    at or before the row) and ``_n_o_<c>`` / ``_n_v_<c>`` (the first known after the row), null
    when there is none. ``df`` must carry ``_chunk`` = chunk_of(pos); positions may have gaps.

    Inside a chunk the neighbours come from running windows in both directions (running frames
    are linear in the chunk length; an unbounded-following frame or an offset function that skips
    nulls would rescan the rest of the chunk for every row). Across chunks they come from the
    last / first known value of earlier / later chunks: one summary row per chunk, a window over
    those few rows per key, joined back on (keys, chunk).
    """
    part = [*keys, CHUNK_COL]
    p = F.col(pos)
    at = {c: F.when(F.col(c).isNotNull(), p) for c in cols}
    w_fwd = Window.partitionBy(*part).orderBy(p.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_bwd = Window.partitionBy(*part).orderBy(p.desc()).rowsBetween(Window.unboundedPreceding, -1)
    in_chunk = []
    for c in cols:
        in_chunk += [
            F.last(at[c], True).over(w_fwd).alias(f"_pi_o_{c}"),
            F.last(c, True).over(w_fwd).alias(f"_pi_v_{c}"),
            F.last(at[c], True).over(w_bwd).alias(f"_ni_o_{c}"),
            F.last(c, True).over(w_bwd).alias(f"_ni_v_{c}"),
        ]
    # The chunk summary reads the rows before the windows, so the windows run once.
    summary = df.groupBy(*part).agg(
        *[F.max(at[c]).alias(f"_lo_{c}") for c in cols],
        *[F.max_by(c, at[c]).alias(f"_lv_{c}") for c in cols],
        *[F.min(at[c]).alias(f"_fo_{c}") for c in cols],
        *[F.min_by(c, at[c]).alias(f"_fv_{c}") for c in cols],
    )
    keys_sql = ", ".join(_q(k) for k in keys) if keys else "1"
    over = f"OVER (PARTITION BY {keys_sql} ORDER BY {_q(CHUNK_COL)})"
    carried = summary.select(
        *part,
        *[F.expr(f"lag({_q(f'_lo_{c}')}, 1) IGNORE NULLS {over}").alias(f"_pc_o_{c}") for c in cols],
        *[F.expr(f"lag({_q(f'_lv_{c}')}, 1) IGNORE NULLS {over}").alias(f"_pc_v_{c}") for c in cols],
        *[F.expr(f"lead({_q(f'_fo_{c}')}, 1) IGNORE NULLS {over}").alias(f"_nc_o_{c}") for c in cols],
        *[F.expr(f"lead({_q(f'_fv_{c}')}, 1) IGNORE NULLS {over}").alias(f"_nc_v_{c}") for c in cols],
    )
    out = df.select("*", *in_chunk).join(carried, part, "left")
    pick = []
    for c in cols:
        inside_p = F.col(f"_pi_o_{c}").isNotNull()
        inside_n = F.col(f"_ni_o_{c}").isNotNull()
        pick += [
            F.when(inside_p, F.col(f"_pi_o_{c}")).otherwise(F.col(f"_pc_o_{c}")).alias(f"_p_o_{c}"),
            F.when(inside_p, F.col(f"_pi_v_{c}")).otherwise(F.col(f"_pc_v_{c}")).alias(f"_p_v_{c}"),
            F.when(inside_n, F.col(f"_ni_o_{c}")).otherwise(F.col(f"_nc_o_{c}")).alias(f"_n_o_{c}"),
            F.when(inside_n, F.col(f"_ni_v_{c}")).otherwise(F.col(f"_nc_v_{c}")).alias(f"_n_v_{c}"),
        ]
    return out.select(*df.columns, *pick)


def positions_by_bucket(
    df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[F.Column], out: str = "position"
) -> DataFrame:
    """Number rows from 1 within each key in ``(bucket, *order)`` order, without a per-key window.

    Rows are first ranked inside (keys, bucket), where ``bucket`` is a coarse, order-compatible
    column such as the day of the timestamp; a window over one count per (keys, bucket) then gives
    each bucket its offset. No task ever holds all rows of a key, only of one of its buckets.
    """
    w_local = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_local", F.row_number().over(w_local))
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [local[k].eqNullSafe(offsets[k]) for k in [*keys, bucket]], "inner")
    return joined.select(
        *[local[c] for c in df.columns], (local["_local"] + offsets["_offset"]).cast("long").alias(out)
    )
