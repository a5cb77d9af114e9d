"""Type-2 slowly changing history on plain Parquet.

A history holds every version of every key: the tracked values plus
``IsActive``, ``StartDate`` and ``EndDate``.  Validity is ``[StartDate,
EndDate)``; an open version has ``EndDate`` NULL.

``scd2_merge`` returns the next state of a history after one snapshot.  Only
active rows meet the snapshot in the join; closed rows never change and are
not read by it.  One pass over the join emits both the closed old version and
the new open version of a changed key (``inline`` of an array of both), so
the join runs once.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

META_COLUMNS = ("IsActive", "StartDate", "EndDate")
INGESTION = "IngestionDate"


def _ts(run_ts: dt.datetime | Column) -> Column:
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts).cast("timestamp")


def scd2_bootstrap(snapshot: DataFrame, run_ts: dt.datetime, ingestion_col: str | None = INGESTION) -> DataFrame:
    """First load: every row becomes an active version that starts at ``run_ts``."""
    cols = {"IsActive": F.lit(True), "StartDate": _ts(run_ts), "EndDate": F.lit(None).cast("timestamp")}
    if ingestion_col and ingestion_col in snapshot.columns:
        cols[ingestion_col] = _ts(run_ts)
    return snapshot.withColumns(cols)


def evolve_schema(history: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align a history and a snapshot by column name.

    Columns new in the snapshot are added to the history as NULL, so older
    versions read NULL; columns the snapshot lacks read NULL in it.  A column
    whose type changed is an error rather than a silent second column.
    """
    h_types = {f.name: f.dataType for f in history.schema.fields}
    s_types = {f.name: f.dataType for f in snapshot.schema.fields}
    for name in set(h_types) & set(s_types):
        if h_types[name] != s_types[name]:
            raise TypeError(
                f"column {name!r} changed type from {h_types[name].simpleString()} "
                f"to {s_types[name].simpleString()}"
            )
    added = {n: F.lit(None).cast(t) for n, t in s_types.items() if n not in h_types}
    if added:
        history = history.withColumns(added)
    missing = {n: F.lit(None).cast(t) for n, t in h_types.items()
               if n not in s_types and n not in META_COLUMNS}
    if missing:
        snapshot = snapshot.withColumns(missing)
    return history, snapshot


def q(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _ts_sql(run_ts: dt.datetime) -> str:
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    micros = int(round(run_ts.timestamp() * 1_000_000))
    return f"timestamp_micros({micros})"


def _view(df: DataFrame, stem: str) -> str:
    name = f"_hs_{stem}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    run_ts: dt.datetime,
    close_missing: bool = True,
    ignore: Sequence[str] = (INGESTION,),
    ingestion_col: str | None = INGESTION,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply one snapshot to a history and return the next history.

    Per key: a new or returning key opens a version; equal tracked values
    change nothing (the version keeps its ``IngestionDate``); different values
    close the active version and open a new one; a key absent from the
    snapshot has its active version closed, or left open when
    ``close_missing`` is false.  ``carry`` names history-only columns, such as
    a surrogate key, copied onto kept versions and NULL on new ones.

    Only active rows meet the snapshot in the full outer join; one pass over
    the join emits the old and the new version of each key.  They are put in an
    array by compiled code first; ``inline_outer`` spares a filter on its length,
    which would build the versions twice.  The plan is written as SQL text so
    building it costs a few calls, however wide the table.

    Keys must be non-NULL and unique in the snapshot.
    """
    spark = snapshot.sparkSession
    ts = _ts_sql(run_ts)
    hist_cols = [c for c in history.columns if c not in META_COLUMNS and c not in carry]
    data_hist = history.select(*hist_cols, *carry, *META_COLUMNS)
    data_hist, snapshot = evolve_schema(data_hist, snapshot)
    columns = [c for c in data_hist.columns if c not in META_COLUMNS and c not in carry]
    tracked = [c for c in columns if c not in keys and c not in ignore]
    h = _view(data_hist, "hist")
    sv = _view(snapshot.select(*columns), "snap")
    carry_types = {f.name: f.dataType.simpleString() for f in data_hist.schema.fields}

    # Both sides of the join by position; whether their values are equal is found once for each pair.
    of_s = {c: f"_s{i}" for i, c in enumerate(columns)}
    of_t = {c: f"_t{i}" for i, c in enumerate([*columns, *carry])}
    same = " AND ".join(f"s.{q(c)} <=> t.{q(c)}" for c in tracked) or "TRUE"
    pairs = ", ".join([*[f"s.{q(c)} AS {n}" for c, n in of_s.items()], *[f"t.{q(c)} AS {n}" for c, n in of_t.items()]])
    s_here, t_here = f"{of_s[keys[0]]} IS NOT NULL", f"{of_t[keys[0]]} IS NOT NULL"
    stays = "_same" if close_missing else f"(_same OR {of_s[keys[0]]} IS NULL)"
    old_fields = ", ".join(f"'{c}', {n}" for c, n in of_t.items())
    old_version = (f"named_struct({old_fields}, 'IsActive', {stays}, 'StartDate', _start, "
                   f"'EndDate', CASE WHEN {stays} THEN CAST(NULL AS TIMESTAMP) ELSE {ts} END)")
    new_parts = []
    for c in columns:
        new_parts.append(f"'{c}', {ts}" if ingestion_col and c == ingestion_col else f"'{c}', {of_s[c]}")
    new_parts += [f"'{c}', CAST(NULL AS {carry_types[c]})" for c in carry]
    new_version = (f"named_struct({', '.join(new_parts)}, 'IsActive', TRUE, 'StartDate', {ts}, "
                   f"'EndDate', CAST(NULL AS TIMESTAMP))")
    on = " AND ".join(f"s.{q(k)} = t.{q(k)}" for k in keys)
    out_names = ", ".join(q(c) for c in [*columns, *carry, *META_COLUMNS])
    sql = f"""
        SELECT {out_names} FROM {h} WHERE NOT `IsActive`
        UNION ALL
        SELECT {out_names} FROM (
          SELECT inline_outer(_versions) FROM (
            SELECT CASE WHEN {t_here} AND {s_here} AND NOT _same THEN array({old_version}, {new_version})
                        WHEN {t_here} THEN array({old_version})
                        WHEN {s_here} THEN array({new_version}) END AS _versions
            FROM (
              SELECT {pairs}, t.`StartDate` AS _start,
                     s.{q(keys[0])} IS NOT NULL AND t.{q(keys[0])} IS NOT NULL AND {same} AS _same
              FROM {sv} s FULL OUTER JOIN (SELECT * FROM {h} WHERE `IsActive`) t ON {on}
              WHERE s.{q(keys[0])} IS NOT NULL OR t.{q(keys[0])} IS NOT NULL
            )
          )
        )"""
    return spark.sql(sql)


def scd2_set_day(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    run_ts: dt.datetime,
    loads: Sequence[dt.datetime],
    ignore: Sequence[str] = (INGESTION,),
) -> DataFrame:
    """The history that would be there had the load at ``run_ts`` seen ``snapshot``.

    ``loads`` are the times of all loads so far.  The day may be one that no load
    has seen, or one whose rows have changed since, as pages landed late.  A key's
    state on the day before, the day and the day after decides its versions
    around the day; only keys whose state on the day changes get new versions,
    and versions that end before or begin after these three days aren't joined.
    Keys missing from ``snapshot`` count as gone that day.
    """
    before = max((t for t in loads if t < run_ts), default=None)
    after = min((t for t in loads if t > run_ts), default=None)
    history, snapshot = evolve_schema(history, snapshot)
    values = [c for c in history.columns if c not in keys and c not in META_COLUMNS]
    tracked = [c for c in values if c not in ignore]

    def holds(t: dt.datetime | None) -> Column:
        return (F.col("StartDate") <= _ts(t)) & (F.col("EndDate").isNull() | (F.col("EndDate") > _ts(t))) if t else F.lit(False)

    def version(of: Callable[[str], Column], start: Column, end: Column, ingested: Column | None = None) -> Column:
        """One row without its keys; ``of`` gives its values."""
        cells = [ingested.alias(c) if ingested is not None and c == INGESTION else of(c).alias(c) for c in values]
        return F.struct(*cells, end.isNull().alias("IsActive"), start.alias("StartDate"), end.alias("EndDate"))

    near = history.where(holds(before) | holds(run_ts) | holds(after))
    row = F.struct(*values, *META_COLUMNS)
    states = near.groupBy(*keys).agg(*[F.first(F.when(holds(t), row), ignorenulls=True).alias(name)
                                       for name, t in (("_before", before), ("_now", run_ts), ("_after", after))])
    both = states.join(snapshot.select(*keys, F.struct(*values).alias("_day")), list(keys), "full")

    def same(a: str, b: str) -> Column:
        """Whether two states exist and have equal tracked values, NULLs equal."""
        equal = [F.col(f"{a}.`{c}`").eqNullSafe(F.col(f"{b}.`{c}`")) for c in tracked]
        return reduce(and_, equal, F.col(a).isNotNull() & F.col(b).isNotNull())

    now, later = _ts(run_ts), _ts(after) if after else F.lit(None).cast("timestamp")
    as_was = same("_now", "_day") | (F.col("_now").isNull() & F.col("_day").isNull())
    end = F.when(same("_day", "_after"), F.col("_after.EndDate")).otherwise(later)
    field = lambda state: lambda c: F.col(f"{state}.`{c}`")
    rewritten = F.array(
        F.when(F.col("_before").isNotNull(), version(
            field("_before"), F.col("_before.StartDate"), F.when(same("_before", "_day"), end).otherwise(now))),
        F.when(F.col("_day").isNotNull() & ~same("_before", "_day"), version(field("_day"), now, end, now)),
        F.when(F.col("_after").isNotNull() & ~same("_day", "_after"), version(field("_after"), later, F.col("_after.EndDate"), later)))
    kept = F.array_distinct(F.array("_before", "_now", "_after"))
    corrected = both.select(*keys, F.explode(F.filter(F.when(as_was, kept).otherwise(rewritten), lambda v: v.isNotNull())).alias("_v"))
    far = history.where(~F.coalesce(holds(before) | holds(run_ts) | holds(after), F.lit(False)))
    return far.unionByName(corrected.select(*keys, "_v.*"))


#: Surrogate keys are numbered in ranges of natural ids that hold about this many rows each.
#: One task sorts a range with all its columns, so a day of many posts needs several.
RANGE_ROWS = 50_000


def id_ranges(ids: DataFrame, id_col: str, rows: int = RANGE_ROWS) -> list[float]:
    """Ids that cut ``ids`` into ranges of about ``rows`` rows, wherever the ids lie; none for fewer rows."""
    parts = -(-ids.count() // rows)
    if parts < 2:
        return []
    shares = [k / parts for k in range(1, parts)]
    return sorted({float(c) for c in ids.agg(F.percentile_approx(id_col, shares, max(10_000, 10 * parts))).first()[0]})


def _in_ranges(df: DataFrame, id_col: str, cuts: Sequence[float]) -> DataFrame:
    """Add ``_range``, the number of the range that holds the row's id, in id order."""
    if not cuts:
        return df.withColumn("_range", F.lit(0.0))
    return Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=id_col, outputCol="_range").transform(df)


def number_new_versions(df: DataFrame, key_col: str, id_col: str, start: int, cuts: Sequence[float] = ()) -> DataFrame:
    """Fill NULL ``key_col`` values with ``start + 1, start + 2, ...`` in ``id_col`` order.

    For histories where each load inserts at most one version per integral
    natural id.  New rows are counted within the ranges between ``cuts`` (see
    ``id_ranges``) and offset by the new rows of earlier ranges.  The table of
    offsets has one row per range, so it is broadcast.
    """
    b = _in_ranges(df, id_col, cuts).withColumn("_sk_new", F.col(key_col).isNull().cast("bigint"))
    running = Window.partitionBy("_range").orderBy(id_col, "_sk_new").rowsBetween(Window.unboundedPreceding, 0)
    numbered = b.withColumn("_sk_rn", F.sum("_sk_new").over(running))
    sizes = b.groupBy("_range").agg(F.sum("_sk_new").alias("_sk_n"))
    offsets = sizes.select("_range", (F.sum("_sk_n").over(Window.orderBy("_range")) - F.col("_sk_n")).alias("_sk_off"))
    keyed = numbered.join(F.broadcast(offsets), "_range").withColumn(
        key_col, F.coalesce(F.col(key_col), (F.lit(start) + F.col("_sk_off") + F.col("_sk_rn")).cast("bigint")))
    return keyed.drop("_range", "_sk_new", "_sk_rn", "_sk_off")


def dense_number(df: DataFrame, key_col: str, group_col: str, id_col: str, start: int = 0,
                 cuts: Sequence[float] = ()) -> DataFrame:
    """Number every row ``start + 1, ...`` in ``(group_col, id_col)`` order.

    ``id_col`` must be integral and unique within each ``group_col`` value
    (for versions: one version per key and load).  Rows are numbered within
    their group and range of ids (see ``id_ranges``) and offset by the sizes of
    earlier ones, a table of one row per group and range, which is broadcast.
    """
    b = _in_ranges(df, id_col, cuts)
    numbered = b.withColumn("_dn_rn", F.row_number().over(Window.partitionBy(group_col, "_range").orderBy(id_col)))
    sizes = b.groupBy(group_col, "_range").agg(F.count(F.lit(1)).alias("_dn_n"))
    offsets = sizes.select(group_col, "_range", (F.sum("_dn_n").over(Window.orderBy(group_col, "_range"))
                                                 - F.col("_dn_n")).alias("_dn_off"))
    return (numbered.join(F.broadcast(offsets), [group_col, "_range"])
            .withColumn(key_col, (F.lit(start) + F.col("_dn_off") + F.col("_dn_rn")).cast("bigint"))
            .drop("_range", "_dn_rn", "_dn_off"))


def scd2_rebuild(
    snapshots: DataFrame,
    keys: Sequence[str],
    day_col: str = "snapshot_date",
    close_missing: bool = True,
    ignore: Sequence[str] = (INGESTION,),
    load_time: str | None = None,
    days: DataFrame | None = None,
    ingestion_col: str | None = INGESTION,
) -> DataFrame:
    """The history that loading every day's snapshot in order would leave, in one pass.

    ``snapshots`` holds all days' rows, one per key and day.  A version is a
    run of snapshot days on which the key is present with equal tracked
    values (NULLs equal); with ``close_missing`` a day without the key ends
    the run, otherwise only a change does.  The run's first day gives
    ``StartDate`` (and ``IngestionDate``); the load that ended it gives
    ``EndDate``; a run still open after the last load is active.
    ``load_time`` is a SQL expression of ``day_col`` giving its load time
    (default: the day at midnight); ``days`` lists the load days (default:
    those in ``snapshots``).  The result also has ``_load_index``, the
    1-based load that opened each version.

    One shuffle by key and one sort per key replace a merge per day, so a
    backfill over many days costs about as much as a single day's merge.
    """
    spark = snapshots.sparkSession
    values = [c for c in snapshots.columns if c != day_col and c not in keys]
    tracked = [c for c in values if c not in ignore]
    sv = _view(snapshots, "snaps")
    dv = _view((days if days is not None else snapshots).select(day_col).distinct(), "days")
    d = q(day_col)
    lt = load_time or f"CAST({d} AS TIMESTAMP)"
    kq = ", ".join(q(k) for k in keys)
    prev_struct = "named_struct(" + ", ".join(f"'{c}', {q(c)}" for c in tracked) + ")" if tracked else "NULL"
    same = " AND ".join(f"{q(c)} <=> _prev.{q(c)}" for c in tracked) or "TRUE"
    starts = f"_prev_d IS NULL OR NOT ({same})"
    if close_missing:
        starts += " OR _prev_d <> _d - 1"
    vals = "named_struct(" + ", ".join(f"'{c}', {q(c)}" for c in values) + ")" if values else "NULL"
    end_index = "CASE WHEN _end_seen < _last THEN _end_seen + 1 END" if close_missing else "_next_start"
    cols = []
    for c in values:
        cols.append(f"st._t AS {q(c)}" if ingestion_col and c == ingestion_col else f"_vals.{q(c)} AS {q(c)}")
    sql = f"""
        WITH day_index AS (
          SELECT {d}, row_number() OVER (ORDER BY {d}) AS _d, {lt} AS _t FROM {dv}
        ),
        last_day AS (SELECT max(_d) AS _last FROM day_index),
        marked AS (
          SELECT *, lag(_d) OVER w AS _prev_d, lag({prev_struct}) OVER w AS _prev
          FROM (SELECT /*+ BROADCAST(di) */ s.*, di._d FROM {sv} s JOIN day_index di USING ({d}))
          WINDOW w AS (PARTITION BY {kq} ORDER BY _d)
        ),
        runs AS (
          SELECT *, sum(CASE WHEN {starts} THEN 1 ELSE 0 END)
                      OVER (PARTITION BY {kq} ORDER BY _d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _v
          FROM marked
        ),
        versions AS (
          SELECT {kq}, _v, min(_d) AS _start, max(_d) AS _end_seen, min_by({vals}, _d) AS _vals
          FROM runs GROUP BY {kq}, _v
        ),
        bounded AS (
          SELECT /*+ BROADCAST(l) */ v.*, lead(_start) OVER (PARTITION BY {kq} ORDER BY _v) AS _next_start, l._last
          FROM versions v CROSS JOIN last_day l
        )
        SELECT /*+ BROADCAST(st), BROADCAST(en) */ {", ".join("b." + q(k) for k in keys)},
               {", ".join(cols)},
               en._t IS NULL AS `IsActive`, st._t AS `StartDate`, en._t AS `EndDate`, b._start AS `_load_index`
        FROM (SELECT *, {end_index} AS _end FROM bounded) b
        JOIN day_index st ON st._d = b._start
        LEFT JOIN day_index en ON en._d = b._end
    """
    return spark.sql(sql)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns to new values where ``predicate`` is true."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def load_audit(history: DataFrame, load_times: DataFrame | None = None) -> DataFrame:
    """Versions opened and closed at each load time, read from the history itself.

    ``load_times`` (one ``LoadTime`` column) adds loads that changed nothing
    as zero rows.
    """
    events = history.select(
        F.explode(F.array(
            F.struct(F.col("StartDate").alias("LoadTime"), F.lit(1).alias("o"), F.lit(0).alias("c")),
            F.struct(F.col("EndDate").alias("LoadTime"), F.lit(0).alias("o"), F.lit(1).alias("c")),
        )).alias("e")
    ).select("e.*").where(F.col("LoadTime").isNotNull())
    counts = events.groupBy("LoadTime").agg(F.sum("o").cast("bigint").alias("Opened"),
                                            F.sum("c").cast("bigint").alias("Closed"))
    if load_times is None:
        return counts
    return (load_times.join(counts, "LoadTime", "left")
            .select("LoadTime", F.coalesce("Opened", F.lit(0)).cast("bigint").alias("Opened"),
                    F.coalesce("Closed", F.lit(0)).cast("bigint").alias("Closed")))
