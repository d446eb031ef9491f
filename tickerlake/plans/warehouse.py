"""The warehouse layout: raw, staging and mart layers under one root.

Each stored table is a Parquet folder ``<root>/<layer>/<name>``; after a
write the table is read back and registered as a temporary view under its
name, so later steps scan it by name and the write cuts the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import incremental

RAW, STAGING, MARTS = "raw", "staging", "marts"


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def materialize(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Rebuild ``name`` in ``layer`` in full and register it by name."""
        path = self.path(layer, name)
        df.write.mode("overwrite").parquet(path)
        return self.register(self.spark.read.parquet(path), name)

    def materialize_staged(self, df: DataFrame, name: str, date_col: str) -> DataFrame:
        """Rebuild a month-partitioned staged table in full and register it."""
        path = self.path(STAGING, name)
        incremental.write_staged(df, path, date_col)
        return self.register(incremental.read_staged(self.spark, path, df.schema), name)

    def register(self, df: DataFrame, name: str) -> DataFrame:
        df.createOrReplaceTempView(name)
        return df

    def table(self, name: str) -> DataFrame:
        return self.spark.table(name)
