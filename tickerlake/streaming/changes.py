"""Tables that a stream or a nightly job keeps up to date batch by batch.

Each batch adds the complete new rows of the keys it touched; readers take,
for each key, the rows of the latest batch that has any. From time to time all
current rows are merged into one folder, so the number of folders stays small.
A batch that is run again after a stop writes the same folder anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


class ChangeTable:
    """Rows by ``keys`` under ``path``, written by one stream and read by anyone."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, merge_every: int = 50) -> None:
        self.spark, self.path, self.keys, self.merge_every = spark, path.rstrip("/"), keys, merge_every
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        self._written: list[tuple[int, str]] = []  # folders of this run that a merge will replace
        self._last_merge = -1

    def _complete(self, kind: str) -> dict[int, str]:
        """Finished folders of one kind by their batch number."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = [f.getPath().getParent() for f in found]
        return {int(f.getName().split("=")[1]): f.toString() for f in folders}

    def _current(self, before: int | None = None, merging: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """Current rows with their batch, as ``read`` describes; ``merging`` leaves out merges from that batch on."""
        merged = {n: p for n, p in self._complete("merged").items()
                  if (before is None or n < before) and (merging is None or n < merging)}
        base = max(merged, default=-1)
        paths = [p for n, p in self._complete("batch").items() if n > base and (before is None or n < before)]
        if merged:
            paths.append(merged[base])
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        latest = F.max(BATCH).over(Window.partitionBy(*self.keys))
        return rows.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest")

    def read(self, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """All current rows, or those from before a batch. ``among`` holds values of some key columns
        and limits the result to them before anything is sorted."""
        return self._current(before=before, among=among).select(*self.columns)

    def has_batches(self, before: int) -> bool:
        """Whether any batch before this one was stored."""
        return any(n < before for kind in ("batch", "merged") for n in self._complete(kind))

    def add(self, changed: DataFrame, batch: int) -> DataFrame:
        """Store the new rows of every key that ``batch`` touched, and return them read back."""
        self._write(changed.select(*self.columns, F.lit(batch).cast("long").alias(BATCH)), "batch", batch)
        if (batch + 1) % self.merge_every == 0:
            self._write(self._current(before=batch + 1, merging=batch), "merged", batch)
            self._clear(self._last_merge)
            self._last_merge = batch
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch}").select(*self.columns)

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        path = f"{self.path}/{kind}={batch}"
        rows.write.mode("overwrite").parquet(path)
        self._written.append((batch, path))

    def _clear(self, upto: int) -> None:
        """Delete folders of this run that the merge at ``upto`` replaced. The newest merge's own
        sources stay until the next one, for readers that have just listed them."""
        jvm = self.spark.sparkContext._jvm
        for batch, path in self._written:
            if batch < upto or (batch == upto and "/batch=" in path):
                place = jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        self._written = [(b, p) for b, p in self._written if b > upto or (b == upto and "/merged=" in p)]
