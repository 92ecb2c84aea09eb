"""Loading the archive's landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("lcd_files", "lcd_observations", "lcd_later_files", "lcd_later_observations", "isd_history_lines", "run_requests")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Archive:
    """The landed tables of one archive folder, read lazily.

    lcd_files: one row per file found (path, name, modification time, size, header).
    lcd_observations: one row per data line of a file, every value as delivered text.
    lcd_later_files, lcd_later_observations: the same for a later round that delivers files again.
    isd_history_lines: the station history as fixed-width text, one row per line.
    run_requests: requests to export series of a folder or a file at some frequency.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.root, "lcd_files")

    @property
    def observations(self) -> DataFrame:
        return read_table(self.spark, self.root, "lcd_observations")

    @property
    def later_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "lcd_later_files")

    @property
    def later_observations(self) -> DataFrame:
        return read_table(self.spark, self.root, "lcd_later_observations")

    @property
    def history_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "isd_history_lines")

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.root, "run_requests")
