"""Intermediate tables in the shared folder, and broadcasts behind a check of their size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import workspace

#: A table of at most this many narrow rows (some tens of megabytes) may be broadcast.
BROADCAST_ROWS = 500_000


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which driver and executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or workspace.checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: cuts the lineage and survives lost executors."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame) -> DataFrame:
    """A stored narrow table, marked for broadcast when it has few enough rows; else joins shuffle it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
