"""A folder of raw inputs: one Parquet file per source table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from layerloom.config import pin_utc


@dataclass(frozen=True)
class RawInputs:
    """Raw tables stored as ``<folder>/<name>.parquet``."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        pin_utc(spark)
        return spark.read.parquet(self.path(name))

    def trips(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "trip_records")

    def zones(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "zone_lookup")

    def zone_revisions(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "zone_revisions")

    def feed(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "trip_feed")
