"""API landings as a stream, merged into the post history one complete day at a time.

Each micro-batch is staged under its batch id (rewriting a replayed batch
gives the same files).  A snapshot day is complete once rows of a day two
days later have arrived, since late pages land at most a day after their
snapshot; when the stream is caught up every staged day is complete.
Complete days are merged in order into a ``HistoryStore``, whose loads are
committed one by one and skipped when seen again, so stopping and
restarting never merges a day twice nor skips one.

Rows that land after their day was merged correct that day: the history is
written anew with the day as all its rows now say, and goes on from there.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.plans import api
from hirescope.plans.common import load_datetime, prepare
from hirescope.plans.store import HistoryStore, _from_epoch
from hirescope.sources import raw
from hirescope.sources.io import child_numbers, path_exists
from hirescope.sources.schemas import API_POST_ROW


class SnapshotMerger:
    """Stages streamed API rows and merges complete days into a post history."""

    def __init__(self, spark: SparkSession, workdir: str, lateness_days: int = 1):
        self.spark = spark
        self.workdir = workdir
        self.staging = os.path.join(workdir, "staging")
        self.lateness = lateness_days

    def _store(self, number: int) -> HistoryStore:
        return HistoryStore(self.spark, os.path.join(self.workdir, "history", str(number)), ["id"])

    def _current(self) -> tuple[int, HistoryStore]:
        """The newest history that is whole: a correction that was stopped lacks the last load."""
        stores = [(n, self._store(n)) for n in child_numbers(self.spark, os.path.join(self.workdir, "history")) or [0]]
        return max(stores, key=lambda s: (max(s[1].loads(), default=0), s[0]))

    @property
    def store(self) -> HistoryStore:
        return self._current()[1]

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("snapshot_date").parquet(os.path.join(self.staging, f"batch={batch_id}"))

    def staged(self) -> DataFrame | None:
        if not path_exists(self.spark, self.staging):
            return None
        return self.spark.read.parquet(self.staging)

    def _base_rows(self, rows: DataFrame, day: dt.date) -> DataFrame:
        clean = api.clean_snapshots(rows.where(F.col("snapshot_date") == F.lit(day)).drop("batch"))
        bad = clean.where("_conflict").select("id").take(1)
        if bad:
            raise ValueError(f"id {bad[0][0]} has two different rows on {day}")
        return api.base_api_posts(clean.drop("_conflict")).drop("snapshot_date")

    def merge_complete(self, final: bool = False) -> list[dt.date]:
        """Merge, in order, every staged day that is complete and not merged yet; merged days aren't read."""
        rows = self.staged()
        if rows is None:
            return []
        store = self.store
        done = [_from_epoch(x).date() for x in store.loads()]
        days = sorted(r[0] for r in rows.where(~F.col("snapshot_date").isin(done)).select("snapshot_date").distinct().collect())
        newest = max([*days, *done], default=None)
        merged = []
        for day in days:
            if not final and day > newest - dt.timedelta(days=self.lateness + 1):
                break
            store.apply(self._base_rows(rows, day), load_datetime(day), unique=True)
            merged.append(day)
        return merged

    def correct_merged(self, batch_id: int) -> list[dt.date]:
        """Correct the merged days of which this batch brought rows; doing so again changes nothing."""
        rows = self.staged()
        store = self.store
        done = [_from_epoch(x).date() for x in store.loads()]
        if not done:
            return []
        late = sorted(r[0] for r in rows.where((F.col("batch") == batch_id) & F.col("snapshot_date").isin(done))
                      .select("snapshot_date").distinct().collect())
        for day in late:
            number = max(child_numbers(self.spark, os.path.join(self.workdir, "history"))) + 1
            store = store.correct_day(self._base_rows(rows, day), load_datetime(day), self._store(number).root)
        return late

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.stage(batch, batch_id)
        self.correct_merged(batch_id)
        self.merge_complete()


def run_snapshot_stream(spark: SparkSession, source: str, workdir: str, max_files: int | None = None,
                        close: bool = False) -> HistoryStore:
    """Read landings as a stream until caught up, merging complete days.

    The last days stay staged, since more of their rows may land.  ``close``
    says that the source has ended, and merges them too.
    """
    prepare(spark)
    merger = SnapshotMerger(spark, workdir)
    reader = spark.readStream.schema(API_POST_ROW)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    q = (reader.parquet(source).writeStream.foreachBatch(merger.on_batch)
         .option("checkpointLocation", os.path.join(workdir, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    if close:
        merger.merge_complete(final=True)
    return merger.store


def api_snapshot_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Post history built from the API landings read as a stream."""
    workdir = workspace.fresh_dir(spark, "api_stream")
    store = run_snapshot_stream(spark, raw.stream_path(root, "api_posts"), workdir, close=True)
    return store.read().select("id", "StartDate", "EndDate", "IsActive", "IngestionDate")
