"""Readers and writers of landed, base and warehouse tables.

Snapshots are Parquet folders partitioned by ``snapshot_date``; landed API
records are JSON under ``yyyy/MM/dd`` day folders.  Writes of one day never
touch other days.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def child_numbers(spark: SparkSession, path: str) -> list[int]:
    """The folders in ``path`` that are named by a number, in order; none if it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(int(n) for n in names if n.isdigit())


def day_folder(root: str, day: dt.date) -> str:
    """``root/yyyy/MM/dd`` for a landed day."""
    return os.path.join(root, f"{day:%Y}", f"{day:%m}", f"{day:%d}")


def scan_json(spark: SparkSession, root: str, day: dt.date, schema: T.StructType | None = None) -> DataFrame:
    """Read one landed day of JSON records, with the declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(day_folder(root, day))


def write_snapshot(df: DataFrame, root: str, mode: str = "overwrite", day_col: str = "snapshot_date") -> None:
    """Write rows as Parquet partitioned by day.

    ``overwrite`` replaces only the days present in ``df``; ``error`` fails if
    any of those days already exists and writes nothing.  Other days are left
    untouched in both modes.
    """
    spark = df.sparkSession
    if mode not in ("overwrite", "error"):
        raise ValueError("mode must be 'overwrite' or 'error'")
    if mode == "error" and path_exists(spark, root):
        days = [r[0] for r in df.select(day_col).distinct().collect()]
        taken = [d for d in days if path_exists(spark, os.path.join(root, f"{day_col}={d}"))]
        if taken:
            raise FileExistsError(f"snapshot days already written under {root}: {sorted(taken)}")
    (df.write.mode("overwrite" if mode == "overwrite" else "append").option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col).parquet(root))


def write_raw_json(df: DataFrame, root: str, day: dt.date, overwrite: bool = False) -> str:
    """Land one day of records as JSON under ``root/yyyy/MM/dd``.

    Fails if the day's folder exists unless ``overwrite``.  Timestamps keep
    their microseconds.
    """
    target = day_folder(root, day)
    df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").mode("overwrite" if overwrite else "errorifexists").json(target)
    return target


def save_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create or replace a named Parquet table, optionally stored at ``path``."""
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def define_tables(
    spark: SparkSession,
    db: str,
    root: str,
    specs: Sequence[tuple[str, T.StructType, str, Sequence[str]]],
    drop: bool = False,
) -> list[str]:
    """Create (or drop) a database and typed Parquet tables at fixed locations.

    ``specs`` holds ``(table, schema, comment, not_null_columns)``.  Returns the
    qualified table names.
    """
    names = [f"{db}.{t}" for t, _, _, _ in specs]
    if drop:
        for n in names:
            spark.sql(f"DROP TABLE IF EXISTS {n}")
        spark.sql(f"DROP DATABASE IF EXISTS {db}")
        return names
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}'")
    for table, schema, comment, not_null in specs:
        cols = []
        for f in schema.fields:
            nn = " NOT NULL" if f.name in not_null else ""
            cols.append(f"`{f.name}` {f.dataType.simpleString()}{nn}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {db}.{table} ({', '.join(cols)}) USING parquet "
            f"LOCATION '{os.path.join(root, table)}' COMMENT '{comment}'"
        )
    return names


def days_between(first: dt.date, last: dt.date) -> Iterable[dt.date]:
    d = first
    while d <= last:
        yield d
        d += dt.timedelta(days=1)


def bucketed_table(spark: SparkSession, path: str, columns: str, key: str, buckets: int) -> str:
    """The name of a Parquet table at ``path`` whose files are bucketed by ``key``; it is created if need be.

    A join on the key reads such a table without shuffling it.  A session that
    doesn't know the table yet registers what lies at ``path``, so ``buckets``
    must be the number it was written with.
    """
    name = "hirescope_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return name
