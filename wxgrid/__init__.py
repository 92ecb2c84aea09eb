"""wxgrid: turn raw weather-station observation archives into clean, regular time series.

Every job is a Spark DataFrame transformation keyed by station, so one run handles a whole
archive of hourly observation files rather than one station at a time.

Layout:
  sources/    file catalog, header audit, observation readers, station history, writers
  functions/  column expressions: wall-clock time axis, number and HHMM parsing, rounding
  operators/  cleaning, resampling, gap filling, sun times, station lookup, quality figures
  plans/      end-to-end jobs (finished series, frequency routing, export, refresh)
  streaming/  incremental ingest and incremental hourly means / coverage
"""
