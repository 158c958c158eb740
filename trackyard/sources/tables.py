"""Reading the stored tables and the configuration tables of a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trackyard.settings import ProjectSettings, load_settings
from trackyard.sources.log import distinct_positions, read_log


class TableFolder:
    """A folder holding one Parquet file or folder per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def log(self, stream: bool = False) -> DataFrame:
        """The tracking log, one row per distinct position (batch)."""
        if stream:
            return read_log(self.spark, self.path("track_log"), stream=True)
        return distinct_positions(read_log(self.spark, self.path("track_log")))

    def raw_log(self) -> DataFrame:
        """The tracking log with every stored row, redeliveries included."""
        return read_log(self.spark, self.path("track_log"))

    @property
    def event_store(self) -> DataFrame:
        return self.table("event_store")

    @property
    def user_store(self) -> DataFrame:
        return self.table("user_store")

    @property
    def column_catalog(self) -> DataFrame:
        return self.table("column_catalog")

    @property
    def log_commits(self) -> DataFrame:
        return self.table("log_commits")

    @property
    def tracked_projects(self) -> DataFrame:
        return self.table("tracked_projects")

    def settings(self, project_id: int = 2) -> ProjectSettings:
        return load_settings(self.tracked_projects, project_id)

    @cached_property
    def catalog_rows(self) -> list[dict]:
        """Declared columns of both tables (a fixed, small configuration table)."""
        rows = self.column_catalog.select("table_name", "column_name", "data_type", "ordinal", "in_key").collect()
        return sorted((r.asDict() for r in rows), key=lambda r: (r["table_name"], r["ordinal"]))

    def declared_columns(self, table: str) -> list[tuple[str, str]]:
        return [(r["column_name"], r["data_type"]) for r in self.catalog_rows if r["table_name"] == table]
