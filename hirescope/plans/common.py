"""Shared pieces of the daily jobs: load times, day lists, session settings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import workspace

# Name of each source system, as the base tables and the warehouse label rows.
SOURCE_CARDS = "Dev.bg"
SOURCE_LISTINGS = "Zaplata.bg"
SOURCE_API = "Noblehire.io"

LOAD_HOUR = 5


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on.

    UTC session time; adaptive execution (coalesces small shuffle partitions
    and splits skewed ones at run time); no constraint propagation, whose
    cost grows steeply with the width of the history tables' projections;
    files of several days written side by side, with no sort of the wide
    rows by day; and bounded Arrow batches for the HTML parsing workers.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")
    # Fetched pages run to tens of kilobytes; smaller Arrow batches keep a
    # Python worker's batch of pages to tens of megabytes.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def load_time(day: Column | str) -> Column:
    """The daily load time of a snapshot day: 05:00:00 UTC that day."""
    d = F.col(day) if isinstance(day, str) else day
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(LOAD_HOUR), F.lit(0), F.lit(0), F.lit("UTC"))


def load_time_sql(day_col: str = "snapshot_date") -> str:
    """``load_time`` as a SQL expression of a day column."""
    d = f"`{day_col}`"
    return f"make_timestamp(year({d}), month({d}), day({d}), {LOAD_HOUR}, 0, 0, 'UTC')"


def utc_midnight(day: Column | str) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (the jobs run with the session zone set to UTC)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(t)


def load_datetime(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, LOAD_HOUR, tzinfo=dt.timezone.utc)


def distinct_days(spark: SparkSession, scope: str, name: str, df: DataFrame, col: str = "snapshot_date") -> list[dt.date]:
    """The sorted distinct days of a table (a short list: one entry per day)."""
    return workspace.memo_value(
        spark, scope, "days:" + name,
        lambda: sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None))


def run_parallel(fns: list[Callable[[], object]], workers: int = 6) -> list:
    """Run independent Spark jobs from a few driver threads at once; results in order."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(fn) for fn in fns]]
