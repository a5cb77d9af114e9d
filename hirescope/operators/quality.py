"""Data-quality checks.

Each check returns a DataFrame of violations or a one-row verdict and leaves
the data alone; ``raise_if_any`` turns a non-empty result into an error, as a
load that must stop would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """A check failed; the load must stop."""


def raise_if_any(violations: DataFrame, what: str, sample: int = 5) -> DataFrame:
    """Raise when ``violations`` has rows; otherwise return it unchanged."""
    rows = violations.take(sample)
    if rows:
        raise DataQualityError(f"{what}: {len(rows)}+ violations, e.g. {[r.asDict() for r in rows]}")
    return violations


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "Count") -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) > 1))


def check_not_null(df: DataFrame, cols: Sequence[str], table: str = "") -> DataFrame:
    """One row per required column with its NULL count and a verdict (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (ColumnName, NullRows)").select(
        F.lit(table).alias("TargetTable"), "ColumnName",
        F.col("NullRows").cast("bigint").alias("NullRows"),
        (F.col("NullRows") == 0).alias("Passed"),
    )


def check_expected_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Fields present but not expected (with their non-NULL counts), and expected but absent.

    Names compare exactly.  One scan counts every unexpected column.
    """
    spark = df.sparkSession
    present = df.columns
    unexpected = [c for c in present if c not in expected]
    missing = [c for c in expected if c not in present]
    schema = "Field string, Status string, NonNullRows bigint"
    parts = []
    if unexpected:
        counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in unexpected])
        stack = ", ".join(f"'{c}', `{c}`" for c in unexpected)
        parts.append(counts.selectExpr(f"stack({len(unexpected)}, {stack}) as (Field, NonNullRows)")
                     .select("Field", F.lit("unexpected").alias("Status"),
                             F.col("NonNullRows").cast("bigint").alias("NonNullRows")))
    if missing:
        parts.append(spark.createDataFrame([(c, "missing", None) for c in missing], schema))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_empty(spark: SparkSession, root: str, days: Sequence[dt.date], day_col: str = "snapshot_date") -> DataFrame:
    """Per day: whether the landed snapshot has that day, its rows, and the verdict.

    One grouped scan of the day column; days with no partition read 0 rows.
    """
    from hirescope.sources.io import path_exists

    day_df = spark.createDataFrame([(d,) for d in days], f"{day_col} date")
    if path_exists(spark, root):
        counts = spark.read.parquet(root).groupBy(day_col).agg(F.count(F.lit(1)).alias("Rows"))
    else:
        counts = spark.createDataFrame([], f"{day_col} date, Rows bigint")
    return (day_df.join(counts, day_col, "left")
            .select(day_col,
                    F.col("Rows").isNotNull().alias("Exists"),
                    F.coalesce("Rows", F.lit(0)).cast("bigint").alias("Rows"))
            .withColumn("Passed", F.col("Exists") & (F.col("Rows") > 0)))
