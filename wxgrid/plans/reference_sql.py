"""DuckDB statements that state, independently of Spark, what the jobs return.

Each statement runs over the archive's tables registered as views under their own names
(lcd_files, lcd_observations, isd_history_lines, run_requests). The statements share common
table expressions, written once below and joined into each statement; tests compare every job
that has a statement with it.
"""

from wxgrid.schema import MEASURES, USABLE_COLUMNS, VALUE_COLUMNS

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_M = ", ".join(MEASURES)
_V = ", ".join(VALUE_COLUMNS)


def _list(names):
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


def _parse(c):
    return f"CASE WHEN regexp_matches(trim({c}), '{_NUM}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


CATALOG_CTE = r"""
catalog AS (
  SELECT file_id, path, file_name, modified, size_bytes, header, version,
         CASE WHEN version = 2 THEN regexp_extract(file_name, '^LCD_(.*)_[0-9]{4}\.csv$', 1) END AS file_station,
         CASE WHEN version = 2 THEN CAST(regexp_extract(file_name, '_([0-9]{4})\.csv$', 1) AS INTEGER) END AS year,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
  FROM (SELECT *, CASE WHEN regexp_matches(file_name, '^[0-9]{5,10}\.csv$') THEN 1
                       WHEN regexp_matches(file_name, '^LCD_[^_]+_[0-9]{4}\.csv$') THEN 2 END AS version
        FROM lcd_files)
  WHERE version IS NOT NULL
),
deliveries AS (
  SELECT *, (modified, path) = max((modified, path)) OVER (PARTITION BY delivery) AS newest
  FROM (SELECT *, CASE WHEN version = 2 THEN folder || '|' || file_station ELSE path END AS delivery,
               CASE WHEN version = 2 THEN file_station ELSE file_name END AS delivery_station FROM catalog)
),
audited AS (
  SELECT *,
    coalesce(header IS NOT NULL AND list_contains(header, 'DATE')
             AND len(list_intersect(header, """ + _list(VALUE_COLUMNS) + r""")) > 0, false) AS accepted,
    coalesce(list_sort(list_distinct(list_intersect(header, """ + _list(USABLE_COLUMNS) + r"""))), []::VARCHAR[]) AS usable_columns
  FROM deliveries
)"""

RAW_CTE = CATALOG_CTE + """,
raw AS (
  SELECT o.file_id, a.delivery, a.delivery_station, a.modified,
    CASE WHEN list_contains(a.usable_columns, 'STATION') THEN o.STATION END AS STATION,
    CASE WHEN regexp_matches(trim(o.DATE), '""" + _DATE + """') AND list_contains(a.usable_columns, 'DATE')
         THEN TRY_CAST(trim(o.DATE) AS TIMESTAMP) END AS ts,
    """ + ",\n    ".join(f"CASE WHEN list_contains(a.usable_columns, '{c}') THEN o.{c} END AS {c}" for c in VALUE_COLUMNS) + """
  FROM lcd_observations o JOIN audited a ON o.file_id = a.file_id AND a.accepted
)"""

DEDUPED_CTE = RAW_CTE + """,
deduped AS (
  SELECT trim(STATION) AS STATION, ts, """ + ", ".join(f"trim({c}) AS {c}" for c in VALUE_COLUMNS) + """, count(*) AS copies
  FROM raw WHERE ts IS NOT NULL
  GROUP BY ALL
)"""

TYPED_CTE = RAW_CTE + """,
typed AS (
  SELECT station, ts, """ + ", ".join(f"{_parse(c)} AS {c}" for c in VALUE_COLUMNS) + """
  FROM (SELECT DISTINCT coalesce(trim(STATION), delivery_station) AS station, ts,
               """ + ", ".join(f"trim({c}) AS {c}" for c in VALUE_COLUMNS) + """
        FROM raw WHERE ts IS NOT NULL)
)"""

COLLAPSED_CTE = TYPED_CTE + """,
collapsed AS (
  SELECT station, ts, """ + ", ".join(f"avg({c}) AS {c}" for c in VALUE_COLUMNS) + """
  FROM typed GROUP BY station, ts
),
slot_counts AS (
  SELECT station, slot, count(*) AS n_slot, sum(count(*)) OVER (PARTITION BY station) AS n_all,
         """ + ", ".join(f"count(*) - count({m}) AS null_{m}" for m in MEASURES) + """
  FROM (SELECT *, CAST(hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS INTEGER) AS slot FROM collapsed)
  GROUP BY station, slot
),
sparse AS (
  SELECT station, 'all' AS basis, slot FROM slot_counts
  WHERE """ + " AND ".join(f"null_{m} > floor(0.5 * n_all)" for m in MEASURES) + """
  UNION ALL
  SELECT station, 'slot' AS basis, slot FROM slot_counts
  WHERE """ + " AND ".join(f"null_{m} > floor(0.5 * n_slot)" for m in MEASURES) + """
),
filtered AS (
  SELECT c.station, c.ts, """ + ", ".join(f"c.{m}" for m in MEASURES) + """
  FROM collapsed c
  WHERE NOT EXISTS (SELECT 1 FROM sparse s WHERE s.basis = 'all' AND s.station = c.station
                    AND s.slot = CAST(hour(c.ts) * 3600 + minute(c.ts) * 60 + second(c.ts) AS INTEGER))
),
hourly AS (
  SELECT station, hour, CAST(epoch(hour) AS BIGINT) // 3600 AS h, """ + _M + """
  FROM (SELECT station, date_trunc('hour', ts) AS hour, """ + ", ".join(f"avg({m}) AS {m}" for m in MEASURES) + """
        FROM filtered GROUP BY 1, 2)
  WHERE """ + " OR ".join(f"{m} IS NOT NULL" for m in MEASURES) + """
),
kept AS (
  SELECT station, h, """ + _M + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY station, """ + _M + """ ORDER BY h) AS rn FROM hourly) WHERE rn = 1
),
grid AS (
  SELECT g.station, g.h, make_timestamp(g.h * 3600000000) AS hour, k.h IS NOT NULL AS observed,
         """ + ", ".join(f"k.{m}" for m in MEASURES) + """
  FROM (SELECT station, unnest(range(min(h), max(h) + 1)) AS h FROM kept GROUP BY station) g
  LEFT JOIN kept k ON k.station = g.station AND k.h = g.h
),
grid_all AS (
  SELECT g.station, g.h, make_timestamp(g.h * 3600000000) AS hour, """ + ", ".join(f"k.{m}" for m in MEASURES) + """
  FROM (SELECT station, unnest(range(min(h), max(h) + 1)) AS h FROM hourly GROUP BY station) g
  LEFT JOIN hourly k ON k.station = g.station AND k.h = g.h
)"""


def _neighbours(src: str) -> str:
    cols = []
    for m in MEASURES:
        cols.append(
            f"last_value(CASE WHEN {m} IS NOT NULL THEN h END IGNORE NULLS) OVER (PARTITION BY station ORDER BY h "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h0_{m}"
        )
        cols.append(
            f"last_value({m} IGNORE NULLS) OVER (PARTITION BY station ORDER BY h "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0_{m}"
        )
        cols.append(
            f"first_value(CASE WHEN {m} IS NOT NULL THEN h END IGNORE NULLS) OVER (PARTITION BY station ORDER BY h "
            f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS h1_{m}"
        )
        cols.append(
            f"first_value({m} IGNORE NULLS) OVER (PARTITION BY station ORDER BY h "
            f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1_{m}"
        )
    return f"SELECT *, {', '.join(cols)} FROM {src}"


def _line(m: str) -> str:
    return f"v0_{m} + (v1_{m} - v0_{m}) * CAST(h - h0_{m} AS DOUBLE) / CAST(h1_{m} - h0_{m} AS DOUBLE)"


def _forward(m: str, limit: int = 24) -> str:
    return (
        f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN h0_{m} IS NULL OR h - h0_{m} > {limit} THEN NULL "
        f"WHEN h1_{m} IS NOT NULL THEN {_line(m)} ELSE v0_{m} END"
    )


def _whole(m: str, limit: int = 24) -> str:
    if m in ("HourlyPrecipitation", "HourlyWindGustSpeed"):
        return m
    return (
        f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN h0_{m} IS NOT NULL AND h1_{m} IS NOT NULL "
        f"AND h1_{m} - h0_{m} - 1 <= {limit} THEN {_line(m)} END"
    )


FILLED_CTE = COLLAPSED_CTE + """,
filled AS (
  SELECT station, hour, h, observed, """ + ", ".join(f"{_forward(m)} AS {m}" for m in MEASURES) + """
  FROM (""" + _neighbours("grid") + """)
),
filled_intended AS (
  SELECT station, hour, h, """ + ", ".join(f"{_whole(m)} AS {m}" for m in MEASURES) + """
  FROM (""" + _neighbours("grid_all") + """)
)"""

HISTORY_CTE = r"""
head AS (
  SELECT min_by(line, line_no) AS header, min(line_no) AS header_no
  FROM isd_history_lines WHERE starts_with(line, 'USAF   WBAN  STATION NAME')
),
parsed AS (
  SELECT line_no,
    nullif(trim(substring(line, 1, 7)), '') AS USAF,
    nullif(trim(substring(line, 8, 6)), '') AS WBAN,
    nullif(trim(substring(line, 14, 30)), '') AS STATION_NAME,
    nullif(trim(substring(line, 44, 5)), '') AS CTRY,
    nullif(trim(substring(line, 49, 3)), '') AS ST,
    nullif(trim(substring(line, 52, 6)), '') AS CALL,
    nullif(trim(substring(line, 58, 8)), '') AS LAT,
    nullif(trim(substring(line, 66, 9)), '') AS LON,
    nullif(trim(substring(line, 75, 8)), '') AS ELEV_M,
    nullif(trim(substring(line, 83, 9)), '') AS "BEGIN",
    nullif(trim(substring(line, 92, 1000000)), '') AS "END"
  FROM isd_history_lines, head
  WHERE line_no > head.header_no AND regexp_matches(line, '^.{6} [0-9]{5}')
),
identifiable AS (
  SELECT * FROM parsed WHERE WBAN IS NULL OR WBAN <> '99999' OR coalesce(length(trim(CALL)) = 4, false)
),
periods AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_extract(coalesce("BEGIN", ''), '(\S+)\s*$', 1), '^[0-9]{8}$')
         THEN TRY_CAST(try_strptime(regexp_extract(coalesce("BEGIN", ''), '(\S+)\s*$', 1), '%Y%m%d') AS DATE) END AS begin_d,
    CASE WHEN regexp_matches(regexp_extract(coalesce("END", ''), '(\S+)\s*$', 1), '^[0-9]{8}$')
         THEN TRY_CAST(try_strptime(regexp_extract(coalesce("END", ''), '(\S+)\s*$', 1), '%Y%m%d') AS DATE) END AS end_d
  FROM identifiable
),
directory AS (
  SELECT line_no, USAF, WBAN, STATION_NAME, CTRY, ST, CALL,
         TRY_CAST(LAT AS DOUBLE) AS LAT, TRY_CAST(LON AS DOUBLE) AS LON, TRY_CAST(ELEV_M AS DOUBLE) AS ELEV_M,
         begin_d AS "BEGIN", end_d AS "END"
  FROM periods WHERE begin_d IS NOT NULL OR end_d IS NOT NULL
),
records AS (
  SELECT 'WBAN' AS kind, WBAN AS value,
         arg_min(line_no, ("END" IS NULL, coalesce(-date_diff('day', DATE '1970-01-01', "END"), 0), USAF IS NULL, USAF, "BEGIN" IS NULL,
                           coalesce(-date_diff('day', DATE '1970-01-01', "BEGIN"), 0), line_no)) AS line_no
  FROM directory WHERE WBAN IS NOT NULL AND WBAN <> '99999' GROUP BY WBAN
  UNION ALL
  SELECT 'CALL', CALL,
         arg_min(line_no, ("END" IS NULL, coalesce(-date_diff('day', DATE '1970-01-01', "END"), 0), USAF IS NULL, USAF, "BEGIN" IS NULL,
                           coalesce(-date_diff('day', DATE '1970-01-01', "BEGIN"), 0), line_no))
  FROM directory WHERE CALL IS NOT NULL GROUP BY CALL
)"""

LOOKUP_CTE = TYPED_CTE + "," + HISTORY_CTE + """,
station_keys AS (
  SELECT station,
         CASE WHEN length(station) >= 7 THEN substring(station, 7, 1000000) ELSE '' END AS wban,
         CASE WHEN length(station) > 4 THEN right(station, 4) ELSE station END AS call
  FROM (SELECT DISTINCT station FROM typed WHERE station IS NOT NULL)
),
looked_up AS (
  SELECT k.station,
    CASE WHEN w.line_no IS NOT NULL THEN 'WBAN' WHEN c.line_no IS NOT NULL THEN 'CALL' ELSE 'none' END AS matched_by,
    coalesce(w.line_no, c.line_no) AS line_no
  FROM station_keys k
  LEFT JOIN records w ON w.kind = 'WBAN' AND w.value = k.wban AND k.wban <> '99999'
  LEFT JOIN records c ON c.kind = 'CALL' AND c.value = k.call
),
lookup AS (
  SELECT l.station, l.matched_by,
    """ + ",\n    ".join(
    f"CASE WHEN l.matched_by = 'none' THEN 'Unknown' ELSE d.{c} END AS {c}"
    for c in ["USAF", "WBAN", "STATION_NAME", "CTRY", "ST", "CALL"]
) + """,
    d.LAT, d.LON, d.ELEV_M
  FROM looked_up l LEFT JOIN directory d ON d.line_no = l.line_no
)"""

_TEXT = ", ".join(f"{c}" for c in VALUE_COLUMNS)

ORACLES: dict[str, str] = {
    "file_catalog": "WITH " + CATALOG_CTE + " SELECT file_id, path, file_name, modified, version, file_station, year FROM catalog",
    "select_deliveries": "WITH " + CATALOG_CTE + " SELECT file_id, delivery, version, newest FROM deliveries",
    "latest_delivery_per_folder": "WITH " + CATALOG_CTE + """,
      top AS (SELECT folder, arg_max(file_id, (modified, path)) AS top_id FROM catalog GROUP BY folder),
      topf AS (SELECT t.folder, c.version, c.file_id, c.file_station FROM top t JOIN catalog c ON c.file_id = t.top_id)
      SELECT c.folder, c.file_id, c.file_name FROM catalog c JOIN topf t ON c.folder = t.folder
      WHERE (t.version = 1 AND c.file_id = t.file_id) OR (t.version = 2 AND c.version = 2 AND c.file_station = t.file_station)""",
    "header_audit": "WITH " + CATALOG_CTE + " SELECT file_id, accepted, usable_columns FROM audited",
    "read_observations": "WITH " + RAW_CTE + " SELECT file_id, STATION, ts, " + _TEXT + " FROM raw",
    "union_observations": "WITH " + RAW_CTE + """
      SELECT a.file_id, coalesce(r.n, 0) AS rows,
        CAST(len(list_intersect(a.usable_columns, """ + _list(MEASURES) + """)) AS INTEGER) AS present_measures,
        list_contains(a.usable_columns, 'Sunrise') AND list_contains(a.usable_columns, 'Sunset') AS has_sun
      FROM audited a LEFT JOIN (SELECT file_id, count(*) AS n FROM raw GROUP BY file_id) r ON r.file_id = a.file_id
      WHERE a.accepted""",
    "dedupe_rows": "WITH " + DEDUPED_CTE + " SELECT * FROM deduped",
    "coerce_numeric": "WITH " + DEDUPED_CTE + " SELECT STATION, ts, " + ", ".join(f"{_parse(c)} AS {c}" for c in VALUE_COLUMNS) + " FROM deduped",
    "unparseable_values": "WITH " + DEDUPED_CTE + """
      SELECT STATION AS station, measure, token, count(*) AS rows FROM (
        SELECT STATION, ts, unnest(""" + _list(MEASURES) + """) AS measure,
               unnest([""" + ", ".join(MEASURES) + """]) AS token FROM deduped)
      WHERE token IS NOT NULL AND NOT regexp_matches(token, '""" + _NUM + """')
      GROUP BY ALL""",
    "order_observations": "WITH " + DEDUPED_CTE + """
      SELECT STATION, ts, row_number() OVER (PARTITION BY STATION ORDER BY ts, """
    + ", ".join(f"{c} ASC NULLS LAST" for c in VALUE_COLUMNS)
    + """) AS position, HourlyDryBulbTemperature FROM deduped""",
    "ingest_observations": "WITH " + TYPED_CTE + " SELECT * FROM typed",
    "collapse_timestamps": "WITH " + COLLAPSED_CTE + " SELECT * FROM collapsed",
    "sun_times": "WITH " + COLLAPSED_CTE + """,
      agg AS (SELECT station, CAST(ts AS DATE) AS day,
                     arg_max(Sunrise, CASE WHEN Sunrise IS NOT NULL THEN ts END) AS rise,
                     arg_max(Sunset, CASE WHEN Sunset IS NOT NULL THEN ts END) AS sset
              FROM collapsed GROUP BY 1, 2)
      SELECT station, day,
        CASE WHEN rise = floor(rise) AND rise >= 0 AND floor(rise / 100) <= 23 AND rise - floor(rise / 100) * 100 <= 59
             THEN CAST(day AS TIMESTAMP) + to_minutes(CAST(floor(rise / 100) * 60 + rise - floor(rise / 100) * 100 AS BIGINT)) END AS sunrise,
        CASE WHEN sset = floor(sset) AND sset >= 0 AND floor(sset / 100) <= 23 AND sset - floor(sset / 100) * 100 <= 59
             THEN CAST(day AS TIMESTAMP) + to_minutes(CAST(floor(sset / 100) * 60 + sset - floor(sset / 100) * 100 AS BIGINT)) END AS sunset
      FROM agg WHERE rise IS NOT NULL OR sset IS NOT NULL""",
    "sparse_slots": "WITH " + COLLAPSED_CTE + " SELECT * FROM sparse",
    "drop_sparse_slots": "WITH " + COLLAPSED_CTE + " SELECT * FROM filtered",
    "slot_profile": "WITH " + COLLAPSED_CTE + """
      SELECT station, CAST(hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS INTEGER) AS slot,
             greatest(""" + ", ".join(f"count({m})" for m in MEASURES) + """) AS max_count
      FROM collapsed GROUP BY 1, 2""",
    "resample_hourly": "WITH " + COLLAPSED_CTE + " SELECT station, hour, " + _M + " FROM hourly",
    "drop_repeated_vectors": "WITH " + COLLAPSED_CTE + " SELECT station, make_timestamp(h * 3600000000) AS hour FROM kept",
    "regular_grid": "WITH " + COLLAPSED_CTE + " SELECT station, hour, observed, HourlyDryBulbTemperature, HourlyWindSpeed FROM grid",
    "interpolate_gaps": "WITH " + FILLED_CTE + " SELECT station, hour, " + _M + " FROM filled",
    "interpolate_gaps_intended": "WITH " + FILLED_CTE + " SELECT station, hour, " + _M + " FROM filled_intended",
    "finalize_columns": "WITH " + FILLED_CTE + " SELECT station, hour AS DATE, "
    + ", ".join(f"round_even({m} * 100, 0) / 100 AS {m[6:]}" for m in MEASURES) + " FROM filled",
    "monthly_coverage": "WITH " + FILLED_CTE + """
      SELECT station, CAST(date_trunc('month', hour) AS DATE) AS month, count(*) AS grid_hours,
        count(*) FILTER (WHERE observed) AS observed_hours,
        count(*) FILTER (WHERE NOT observed AND HourlyDryBulbTemperature IS NOT NULL) AS filled_hours,
        count(*) FILTER (WHERE HourlyDryBulbTemperature IS NULL) AS empty_hours
      FROM filled GROUP BY 1, 2""",
    "null_rates": "WITH " + FILLED_CTE + """
      SELECT station, 'source' AS stage, measure, round_even(avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END) * 10000, 0) / 10000 AS null_share
      FROM (SELECT station, unnest(""" + _list(MEASURES) + """) AS measure, unnest([""" + _M + """]) AS v FROM filtered) GROUP BY 1, 2, 3
      UNION ALL
      SELECT station, 'processed', measure, round_even(avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END) * 10000, 0) / 10000
      FROM (SELECT station, unnest(""" + _list(MEASURES) + """) AS measure, unnest([""" + _M + """]) AS v FROM filled) GROUP BY 1, 2, 3""",
    "parse_history_lines": "WITH " + HISTORY_CTE + ' SELECT line_no, USAF, WBAN, STATION_NAME, CTRY, ST, CALL, LAT, LON, ELEV_M, "BEGIN", "END" FROM parsed',
    "identifiable_stations": "WITH " + HISTORY_CTE + ' SELECT line_no, USAF, WBAN, STATION_NAME, CTRY, ST, CALL, LAT, LON, ELEV_M, "BEGIN", "END" FROM identifiable',
    "station_periods": "WITH " + HISTORY_CTE + ' SELECT line_no, begin_d AS "BEGIN", end_d AS "END" FROM periods WHERE begin_d IS NOT NULL OR end_d IS NOT NULL',
    "build_station_directory": "WITH " + HISTORY_CTE + ' SELECT USAF, WBAN, STATION_NAME, CTRY, ST, CALL, LAT, LON, ELEV_M, "BEGIN", "END" FROM directory',
    "order_directory": "WITH " + HISTORY_CTE + ' SELECT line_no, USAF, "BEGIN", row_number() OVER (ORDER BY USAF ASC NULLS LAST, "BEGIN" DESC NULLS LAST, line_no) AS position FROM directory',
    "latest_station_record": "WITH " + HISTORY_CTE + " SELECT kind, value, line_no FROM records",
    "station_keys": "WITH " + LOOKUP_CTE + " SELECT * FROM station_keys",
    "lookup_station": "WITH " + LOOKUP_CTE + " SELECT * FROM lookup",
    "unknown_stations": "WITH " + LOOKUP_CTE + """
      SELECT t.station, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts
      FROM typed t JOIN lookup l ON l.station = t.station AND l.matched_by = 'none' GROUP BY t.station""",
    "delivery_conflicts": "WITH " + TYPED_CTE + """
      SELECT station, ts, count(*) AS versions,
        CAST(""" + " + ".join(f"CAST(coalesce(min({m}) <> max({m}), false) AS INTEGER)" for m in MEASURES) + """ AS INTEGER) AS measures_disagreeing
      FROM typed GROUP BY station, ts HAVING count(*) > 1""",
    "dominant_station": "WITH " + RAW_CTE + """,
      d AS (SELECT DISTINCT delivery, trim(STATION) AS STATION, ts, """ + ", ".join(f"trim({c}) AS {c}" for c in VALUE_COLUMNS) + """
            FROM raw WHERE ts IS NOT NULL),
      c AS (SELECT delivery, STATION, count(*) AS n FROM d GROUP BY 1, 2)
      SELECT delivery, arg_min(STATION, (-n, STATION)) FILTER (WHERE STATION IS NOT NULL) AS station,
             max(n) FILTER (WHERE STATION IS NOT NULL) AS rows, sum(n) AS total
      FROM c GROUP BY delivery""",
    "delivery_inventory": "WITH " + RAW_CTE + """
      SELECT a.delivery, count(*) AS files, count(*) FILTER (WHERE a.accepted) AS accepted,
             max(CASE WHEN a.newest THEN a.file_id END) AS newest_file,
             min(a.modified) AS first_modified, max(a.modified) AS last_modified, coalesce(sum(r.n), 0) AS rows
      FROM audited a LEFT JOIN (SELECT file_id, count(*) AS n FROM raw GROUP BY file_id) r ON r.file_id = a.file_id
      GROUP BY a.delivery""",
    "overlapping_files": "WITH " + RAW_CTE + """,
      k AS (SELECT DISTINCT trim(STATION) AS st, ts, file_id FROM raw WHERE ts IS NOT NULL AND trim(STATION) IS NOT NULL)
      SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS shared
      FROM k a JOIN k b ON a.st = b.st AND a.ts = b.ts AND a.file_id < b.file_id GROUP BY 1, 2""",
    "late_rows_by_file": "WITH " + RAW_CTE + """,
      r AS (SELECT file_id, modified, trim(STATION) AS st, date_trunc('hour', ts) AS hr FROM raw
            WHERE ts IS NOT NULL AND trim(STATION) IS NOT NULL),
      f AS (SELECT st, hr, min((modified, file_id)) AS first FROM r GROUP BY 1, 2),
      c AS (SELECT r.file_id, count(*) AS rows, count(*) FILTER (WHERE f.first < (r.modified, r.file_id)) AS late
            FROM r JOIN f ON r.st = f.st AND r.hr = f.hr GROUP BY r.file_id)
      SELECT a.file_id, coalesce(c.rows, 0) AS rows, coalesce(c.late, 0) AS late
      FROM audited a LEFT JOIN c ON c.file_id = a.file_id WHERE a.accepted""",
    "coverage_summary": "WITH " + TYPED_CTE + """,
      s AS (SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows,
                   epoch(min(ts))::BIGINT AS f, epoch(max(ts))::BIGINT AS l,
                   epoch(date_trunc('hour', min(ts)))::BIGINT // 3600 AS fh, epoch(date_trunc('hour', max(ts)))::BIGINT // 3600 AS lh
            FROM typed GROUP BY station),
      obs_near AS (SELECT DISTINCT station, CAST(round_even(epoch(ts) / 3600.0, 0) AS BIGINT) * 3600 AS t FROM typed),
      exp_near AS (SELECT station, unnest(range(f, l + 1, 3600)) AS t FROM s),
      miss_near AS (SELECT station, count(*) AS n FROM exp_near e WHERE NOT EXISTS
                    (SELECT 1 FROM obs_near o WHERE o.station = e.station AND o.t = e.t) GROUP BY station),
      obs_floor AS (SELECT DISTINCT station, epoch(date_trunc('hour', ts))::BIGINT // 3600 AS h FROM typed),
      exp_floor AS (SELECT station, unnest(range(fh, lh + 1)) AS h FROM s),
      miss_floor AS (SELECT station, count(*) AS n FROM exp_floor e WHERE NOT EXISTS
                     (SELECT 1 FROM obs_floor o WHERE o.station = e.station AND o.h = e.h) GROUP BY station)
      SELECT s.station, first_ts, last_ts, rows, coalesce(mn.n, 0) AS missing_nearest, coalesce(mf.n, 0) AS missing_floor
      FROM s LEFT JOIN miss_near mn ON mn.station = s.station LEFT JOIN miss_floor mf ON mf.station = s.station""",
}
