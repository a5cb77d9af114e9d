"""Readers of the three raw inputs, by folder.

A folder holds ``api_posts``, ``board_pages`` and ``market_pages`` as Parquet.
Readers return lazy scans; Catalyst prunes columns and pushes filters into
them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _path(root: str, name: str) -> str:
    direct = os.path.join(root, f"{name}.parquet")
    return direct if os.path.exists(direct) or "://" in root else os.path.join(root, name)


def api_posts(spark: SparkSession, root: str) -> DataFrame:
    """Landed job API posts: one row per post per page fetched; columns are those of all files together."""
    return spark.read.option("mergeSchema", True).parquet(_path(root, "api_posts"))


def board_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched HTML pages of the two job boards."""
    return spark.read.parquet(_path(root, "board_pages"))


def market_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched stock-quote and coin pages, in arrival order."""
    return spark.read.parquet(_path(root, "market_pages"))


def stream_path(root: str, name: str) -> str:
    """Where a file stream reads a table: its landing folder, or a glob naming its single file.

    File streams list a folder (or glob) for new files; a table stored as one
    file is named through a one-choice glob so the stream can read it.
    """
    path = _path(root, name)
    if os.path.isdir(path):
        return path
    folder, file = os.path.split(path)
    return os.path.join(folder, "{" + file + "}")
