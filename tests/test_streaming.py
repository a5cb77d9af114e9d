"""Streaming jobs: equal to the batch answer, and restarts add nothing twice."""

import os

import pytest
from pyspark.sql import functions as F
from hirescope.sources import raw


def _land_in_chunks(spark, root, folder, chunks=3):
    """Copy the page table into a landing folder in several files, oldest pages first."""
    pages = raw.market_pages(spark, root).withColumn("_n", F.ntile(chunks).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("page_id")))
    for i in range(1, chunks + 1):
        pages.where(F.col("_n") == i).drop("_n").coalesce(1).write.mode("append").parquet(folder)


def test_snapshot_stream_equals_history_and_restarts_cleanly(spark, small, tmp_path):
    from pyspark.sql import Window

    from hirescope.plans import api
    from hirescope.streaming.snapshots import run_snapshot_stream

    landing = str(tmp_path / "landing")
    rows = api.landed_posts(spark, small).withColumn("_n", F.ntile(6).over(Window.orderBy("fetched_at", "id")))
    for i in range(1, 7):
        rows.where(F.col("_n") == i).drop("_n").coalesce(1).write.mode("append").parquet(landing)
    work = str(tmp_path / "work")
    store = run_snapshot_stream(spark, landing, work, max_files=1, close=True)
    cols = ["id", "StartDate", "EndDate", "IsActive", "IngestionDate"]
    streamed = store.read().select(*cols)
    want = api.api_posts_history(spark, small).select(*cols)
    assert streamed.exceptAll(want).count() == 0 and want.exceptAll(streamed).count() == 0
    loads = store.loads()
    again = run_snapshot_stream(spark, landing, work, max_files=1, close=True)
    assert again.loads() == loads
    assert again.read().select(*cols).exceptAll(want).count() == 0


def test_late_rows_correct_merged_days(spark, small, tmp_path):
    """Some posts of two early days land after everything else, when their days are merged."""
    from hirescope.plans import api
    from hirescope.streaming.snapshots import run_snapshot_stream

    landing, rows = str(tmp_path / "landing"), api.landed_posts(spark, small)
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    late = F.col("snapshot_date").isin(days[1], days[3]) & (F.col("id") % 4 == 0)
    for part in (rows.where(~late), rows.where(late)):
        part.coalesce(1).write.mode("append").parquet(landing)
        store = run_snapshot_stream(spark, landing, str(tmp_path / "work"), close=True)
    cols = ["id", "StartDate", "EndDate", "IsActive", "IngestionDate"]
    streamed, want = store.read().select(*cols), api.api_posts_history(spark, small).select(*cols)
    assert streamed.exceptAll(want).count() == 0 and want.exceptAll(streamed).count() == 0
