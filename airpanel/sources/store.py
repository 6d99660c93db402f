"""A restartable clean-readings table fed by batches of raw readings.

The table is a folder of segments, one per merged batch, plus a commit log.
Merging a batch cleans it, writes its segment (overwriting any half-written
attempt of the same batch) and only then records the batch in the log.
Readers see committed segments only and resolve each (city, device, second)
to its winning reading, so:

* a batch that fails midway leaves the visible table unchanged;
* re-applying a committed batch after a stop is skipped, and re-applying an
  uncommitted one simply rewrites its segment;
* the result equals cleaning the union of all batches, whatever the batch
  sizes, because the winner rule (latest ``received_at``, then larger ``id``)
  is associative and ignores exact repeats.

``compact`` rewrites the committed segments as one, keeping reads cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators.readings import CLEAN_COLUMNS, clean_readings, latest_per_key
from airpanel.session import path_exists


class CleanReadingsStore:
    """Clean readings kept as committed segments under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _segments(self) -> str:
        return f"{self.path}/segments"

    @property
    def _log(self) -> str:
        return f"{self.path}/commits"

    def committed(self) -> list[int]:
        """Ids of committed batches, ascending (one small row per batch)."""
        if not path_exists(self.spark, self._log):
            return []
        rows = self.spark.read.parquet(self._log).select("batch_id").distinct().collect()
        return sorted(int(r.batch_id) for r in rows)

    def last_committed(self) -> int | None:
        """The highest committed batch id, for a restart to resume after."""
        done = self.committed()
        return done[-1] if done else None

    def upsert(self, raw_batch: DataFrame, batch_id: int) -> bool:
        """Merge a batch of raw readings; returns False when it was already merged."""
        if batch_id in self.committed():
            return False
        clean = clean_readings(raw_batch)
        clean.write.mode("overwrite").parquet(f"{self._segments}/batch_id={int(batch_id)}")
        (self.spark.createDataFrame([(int(batch_id),)], "batch_id long")
         .withColumn("committed_at", F.current_timestamp())
         .write.mode("overwrite").parquet(f"{self._log}/batch={int(batch_id)}"))
        return True

    def table(self) -> DataFrame:
        """The clean readings as of the last committed batch."""
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], clean_readings(
                self.spark.createDataFrame([], _raw_schema())).schema)
        segs = self.spark.read.parquet(self._segments).where(F.col("batch_id").isin(done))
        return latest_per_key(segs, ["city", "node_id", "ts"], ["received_at", "id"]).select(*CLEAN_COLUMNS)

    def compact(self, into_batch_id: int) -> None:
        """Rewrite all committed segments as one segment under a new, higher batch id."""
        merged = self.table()
        target = f"{self._segments}/batch_id={int(into_batch_id)}"
        merged.write.mode("overwrite").parquet(target)
        (self.spark.createDataFrame([(int(into_batch_id),)], "batch_id long")
         .withColumn("committed_at", F.current_timestamp())
         .write.mode("overwrite").parquet(f"{self._log}/batch={int(into_batch_id)}"))


def _raw_schema():
    from airpanel.sources.tables import SENSOR_READINGS
    return SENSOR_READINGS
