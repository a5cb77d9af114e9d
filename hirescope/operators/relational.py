"""Projections, filters, aggregates and set operations used by the jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_lineage(df: DataFrame, source: str, run_ts: dt.datetime | Column) -> DataFrame:
    """Add a constant ``Source`` and an ``IngestionDate`` in whole seconds."""
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts.replace(microsecond=0)).cast("timestamp")
    return df.withColumns({"Source": F.lit(source), "IngestionDate": ts})


def title_case(name: str) -> str:
    """Python's ``str.title()``: upper after any non-letter, lower elsewhere."""
    return name.title()


def normalize_names(df: DataFrame, style: str = "title", prefix: str | None = None,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Rewrite every column name in one ``toDF``.

    ``title``: ``-`` to ``_`` then title case.  ``flat``: ``[i]`` to ``_i`` and
    ``.`` to ``_``.  ``prefix`` is put before non-key columns.
    """
    names = []
    for c in df.columns:
        n = c
        if style == "title":
            n = title_case(n.replace("-", "_"))
        elif style == "flat":
            n = re.sub(r"\[(\d+)\]", r"_\1", n).replace(".", "_")
        if prefix and c not in keys:
            n = prefix + n
        names.append(n)
    return df.toDF(*names)


def filter_trading_hours(df: DataFrame, ts: str, hours: tuple[int, int] = (16, 23),
                         weekdays: tuple[int, int] = (0, 5), tz: str = "Europe/Sofia") -> DataFrame:
    """Rows whose local time falls in the hour range and weekday range (Monday 0).

    Each row's own time is tested, in the exchange's time zone.
    """
    local = F.from_utc_timestamp(F.col(ts), tz)
    return df.where(F.hour(local).between(*hours) & F.weekday(local).between(*weekdays))


def pivot_counts(df: DataFrame, key: Sequence[str] | str, facet: str, values: Sequence[str] | None = None,
                 names: Mapping[str, str] | None = None) -> DataFrame:
    """One count column per facet value; a missing pair is NULL, not 0.

    Passing ``values`` avoids the extra job that would find them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = df.groupBy(*keys).pivot(facet, list(values) if values is not None else None).count()
    if names:
        out = out.select(*keys, *[F.col(f"`{v}`").alias(names.get(v, v)) for v in out.columns if v not in keys])
    return out


def join_facets(dfs: Sequence[DataFrame], on: Sequence[str] | str) -> DataFrame:
    """Full outer join of several tables on shared key columns; the key comes out coalesced.

    The company profile itself uses one pivot instead (one shuffle, not one per table).
    """
    keys = [on] if isinstance(on, str) else list(on)
    out = dfs[0]
    for df in dfs[1:]:
        out = out.join(df, keys, "full")
    return out
