"""A type-2 history kept on plain Parquet, one folder per load.

Layout: ``root/load=<epoch seconds>/IsActive=<true|false>/``.  A load writes
the active versions after it and the versions it closed; closed versions are
written exactly once and never rewritten.  The full history is every load's
closed part plus the last load's active part, so each daily merge reads only
the previous active set and the day's snapshot: its cost follows the
snapshot, not the length of the history.

A load is committed when its folder has ``_SUCCESS``.  Re-running a committed
load is a no-op, which makes a stopped run safe to start again; a run time
earlier than the last committed load is refused.  Each load also records its
counts (``_stats.json``: opened, closed, largest surrogate key) so reports
and the next load's key numbering need not scan the data again.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.operators import history as H
from hirescope.operators.quality import DataQualityError, raise_if_any
from hirescope.sources.io import bucketed_table


@dataclass
class LoadReport:
    load_time: dt.datetime
    skipped: bool


def _epoch(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp())


def _from_epoch(e: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(e, tz=dt.timezone.utc)


class HistoryStore:
    """A history table at ``root`` keyed on ``keys``.

    ``surrogate_key`` names a bigint column numbered for each inserted version
    (never reused; needs a single integral key); ``close_missing`` false keeps
    keys absent from a snapshot active.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], surrogate_key: str | None = None,
                 close_missing: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.surrogate_key = surrogate_key
        self.close_missing = close_missing
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # --- listing -------------------------------------------------------
    def loads(self) -> list[int]:
        """Committed load times (epoch seconds), oldest first.

        A load is committed by its counts, which are written once its keys are
        checked; one that failed its check or was stopped before is written anew.
        """
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("load=") and self._fs.exists(self._Path(st.getPath(), "_stats.json")):
                out.append(int(name[len("load="):]))
        return sorted(out)

    def _part(self, load: int, active: bool) -> str:
        return os.path.join(self.root, f"load={load}", f"IsActive={'true' if active else 'false'}")

    def _read_parts(self, parts: list[str]) -> DataFrame | None:
        parts = [p for p in parts if self._fs.exists(self._Path(p))]
        if not parts:
            return None
        reader = self.spark.read.option("basePath", self.root)
        if len(parts) > 1:
            reader = reader.option("mergeSchema", "true")
        df = reader.parquet(*parts)
        return df.withColumn("IsActive", F.col("IsActive").cast("boolean")).drop("load")

    def _order(self, df: DataFrame) -> DataFrame:
        meta = list(H.META_COLUMNS)
        first = [self.surrogate_key] if self.surrogate_key else []
        rest = [c for c in df.columns if c not in meta and c not in first]
        return df.select(*first, *rest, *meta)

    def read(self, through: int | None = None) -> DataFrame | None:
        """The whole history (as of load ``through``, default the last)."""
        loads = [x for x in self.loads() if through is None or x <= through]
        if not loads:
            return None
        parts = [self._part(x, False) for x in loads] + [self._part(loads[-1], True)]
        df = self._read_parts(parts)
        return None if df is None else self._order(df)

    def active(self) -> DataFrame | None:
        """The active versions; where their files are bucketed by key, a join on the keys doesn't shuffle them."""
        loads = self.loads()
        if not loads:
            return None
        df = self._read_parts([self._part(loads[-1], True)])
        if df is None:
            return None
        buckets = (self.read_stats(loads[-1]) or {}).get("buckets")
        if buckets:
            columns = ", ".join(f"{H.q(f.name)} {f.dataType.simpleString()}" for f in df.schema if f.name != "IsActive")
            table = bucketed_table(self.spark, self._part(loads[-1], True), columns, ", ".join(map(H.q, self.keys)), buckets)
            df = self.spark.table(table).withColumn("IsActive", F.lit(True))
        return self._order(df)

    def _write_load(self, rows: DataFrame, load: int) -> int | None:
        """Write a load's versions; returns the number of buckets of its files, if they have any.

        Versions with surrogate keys are numbered in ranges of ids, which needs a
        shuffle anyway, so they aren't bucketed.
        """
        path, writer = os.path.join(self.root, f"load={load}"), rows.write.mode("overwrite").partitionBy("IsActive")
        if self.surrogate_key:
            writer.parquet(path)
            return None
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"hirescope_load_{uuid.uuid4().hex}"  # only tables can be written in buckets; the files stay when it goes
        writer.bucketBy(buckets, *self.keys).option("path", path).saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")
        return buckets

    # --- per-load counts ----------------------------------------------
    def _stats_path(self, load: int):
        return self._Path(os.path.join(self.root, f"load={load}", "_stats.json"))

    def write_stats(self, load: int, stats: dict) -> None:
        out = self._fs.create(self._stats_path(load), True)
        out.write(bytearray(json.dumps(stats).encode()))
        out.close()

    def read_stats(self, load: int) -> dict | None:
        p = self._stats_path(load)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream))
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def load_report(self, load: int) -> dict:
        """Everything a committed load recorded: opened, closed, active, snapshot, missing, extra, max key."""
        return self.read_stats(load) or {}

    def load_stats(self, load: int) -> tuple[int, int]:
        """(opened, closed) versions of one committed load."""
        stats = self.read_stats(load)
        if stats is None:
            stats = self._measure(load, None, _from_epoch(load))
        return int(stats["opened"]), int(stats["closed"])

    def _measure(self, load: int, snapshot: DataFrame | None, run_ts: dt.datetime) -> dict:
        """One grouped pass over the new load and the snapshot keys.

        Gives the reconciliation of active keys with snapshot keys (as
        multisets), versions opened and closed, and the largest surrogate key.
        """
        rows = self._read_parts([self._part(load, True), self._part(load, False)])
        sk = self.surrogate_key
        ts = F.lit(run_ts).cast("timestamp")
        parts = []
        if rows is not None:
            parts.append(rows.select(
                *self.keys, F.col("IsActive").cast("int").alias("_a"), F.lit(0).alias("_s"),
                (F.col(sk) if sk else F.lit(None).cast("bigint")).alias("_k"),
                (F.col("StartDate") == ts).cast("int").alias("_o"), (~F.col("IsActive")).cast("int").alias("_c")))
        if snapshot is not None:
            parts.append(snapshot.select(
                *self.keys, F.lit(0).alias("_a"), F.lit(1).alias("_s"), F.lit(None).cast("bigint").alias("_k"),
                F.lit(0).alias("_o"), F.lit(0).alias("_c")))
        if not parts:
            return {"active": 0, "snapshot": 0, "missing": 0, "extra": 0, "opened": 0, "closed": 0, "max_key": None}
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        per_key = u.groupBy(*self.keys).agg(
            F.sum("_a").alias("na"), F.sum("_s").alias("ns"), F.max("_k").alias("mk"),
            F.sum("_o").alias("no"), F.sum("_c").alias("nc"))
        r = per_key.agg(
            F.coalesce(F.sum("na"), F.lit(0)).alias("active"),
            F.coalesce(F.sum("ns"), F.lit(0)).alias("snapshot"),
            F.coalesce(F.sum(F.greatest(F.col("ns") - F.col("na"), F.lit(0))), F.lit(0)).alias("missing"),
            F.coalesce(F.sum(F.greatest(F.col("na") - F.col("ns"), F.lit(0))), F.lit(0)).alias("extra"),
            F.coalesce(F.sum("no"), F.lit(0)).alias("opened"),
            F.coalesce(F.sum("nc"), F.lit(0)).alias("closed"),
            F.max("mk").alias("max_key"),
        ).first().asDict()
        return {k: (None if v is None else int(v)) for k, v in r.items()}

    # --- writing -------------------------------------------------------
    def _max_key(self, loads: list[int]) -> int:
        if not self.surrogate_key or not loads:
            return 0
        stats = self.read_stats(loads[-1])
        if stats is not None and stats.get("max_key") is not None:
            return int(stats["max_key"])
        hist = self.read()
        m = None if hist is None else hist.agg(F.max(self.surrogate_key)).first()[0]
        return int(m or 0)

    def check_keys(self, snapshot: DataFrame) -> None:
        """Reject a snapshot of distinct rows with a NULL key or a key on two of them (one grouped pass)."""
        null_key = F.lit(False)
        for k in self.keys:
            null_key = null_key | F.col(k).isNull()
        bad = (snapshot.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("Count"))
               .where((F.col("Count") > 1) | null_key))
        raise_if_any(bad, f"NULL or repeated merge key {self.keys} in the snapshot for {self.root}")

    def apply(self, snapshot: DataFrame, run_ts: dt.datetime, edit: Callable[[DataFrame], DataFrame] | None = None,
              unique: bool = False) -> LoadReport:
        """Merge one snapshot at ``run_ts`` and commit it as a new load.

        Keys are checked non-NULL and unique first, unless the caller built
        the snapshot unique by construction (``unique``).  ``edit`` rewrites
        the previous active set first (a correction between loads).  After
        writing, active keys are reconciled with the snapshot's (when missing
        keys close) and a mismatch raises.
        """
        load = _epoch(run_ts)
        loads = self.loads()
        if load in loads:
            return LoadReport(run_ts, skipped=True)
        if loads and load < loads[-1]:
            raise ValueError(f"run time {run_ts} is earlier than the last load {_from_epoch(loads[-1])}")
        if not unique:  # stored, as the check, the merge and the counts each read it
            path = workspace.fresh_dir(self.spark, "distinct_snapshot")
            snapshot.distinct().write.parquet(path)
            snapshot = self.spark.read.schema(snapshot.schema).parquet(path)
            self.check_keys(snapshot)
        prev = self.active()
        if prev is not None and edit is not None:
            prev = edit(prev)
        carry = [self.surrogate_key] if self.surrogate_key else []
        if prev is None:
            nxt = H.scd2_bootstrap(snapshot, run_ts)
            if self.surrogate_key:
                nxt = nxt.withColumn(self.surrogate_key, F.lit(None).cast("bigint"))
        else:
            nxt = H.scd2_merge(prev, snapshot, self.keys, run_ts, close_missing=self.close_missing, carry=carry)
        if self.surrogate_key:
            ids = snapshot.select(self.keys[0])
            cuts = H.id_ranges(ids if prev is None else ids.unionByName(prev.select(self.keys[0])), self.keys[0])
            nxt = H.number_new_versions(nxt, self.surrogate_key, self.keys[0], self._max_key(loads), cuts)
        # Counts of the load are observed while it is written, with no extra pass.
        seen = Observation(f"load_{load}")
        ts = F.lit(run_ts).cast("timestamp")
        nxt = nxt.observe(
            seen,
            F.count_if(F.col("StartDate") == ts).alias("opened"),
            F.count_if(~F.col("IsActive")).alias("closed"),
            F.count_if(F.col("IsActive")).alias("active"),
            (F.max(self.surrogate_key) if self.surrogate_key else F.lit(None).cast("bigint")).alias("max_key"),
        )
        buckets = self._write_load(nxt, load)
        stats = {k: (None if v is None else int(v)) for k, v in seen.get.items()} | {"buckets": buckets}
        if self.close_missing:
            stats.update(self._reconcile(load, snapshot))
            if stats["missing"] or stats["extra"]:
                raise DataQualityError(
                    f"active keys of {self.root} differ from the snapshot at {run_ts}: "
                    f"missing {stats['missing']}, extra {stats['extra']}")
        if self.surrogate_key:  # closed rows of earlier loads may hold larger keys than this load's rows
            stats["max_key"] = max(stats["max_key"] or 0, self._max_key(loads))
        self.write_stats(load, stats)
        return LoadReport(run_ts, skipped=False)

    def correct_day(self, snapshot: DataFrame, run_ts: dt.datetime, target: str) -> HistoryStore:
        """This history with the load at ``run_ts`` as ``snapshot`` says, written as a new store at ``target``.

        For a day that was missed, or whose rows changed after its load.  The
        keys valid that day must then be the snapshot's.  This store stays as it
        is, so a stopped correction is simply started again with a new ``target``.
        """
        if self.surrogate_key or not self.close_missing:
            raise ValueError("only histories without surrogate keys that close missing keys can be corrected")
        loads = self.loads()
        times = sorted({*loads, _epoch(run_ts)})
        whole = H.scd2_set_day(self.read(), snapshot, self.keys, run_ts, [_from_epoch(x) for x in loads])
        # Each load's folder holds the versions that it closed, the last one's the active versions too.
        whole.withColumn("load", F.coalesce(F.unix_timestamp("EndDate"), F.lit(times[-1]))).write.partitionBy("load", "IsActive").parquet(target)
        new = HistoryStore(self.spark, target, self.keys)
        rows = self.spark.read.parquet(target)
        at = F.lit(run_ts).cast("timestamp")
        then = rows.where((F.col("StartDate") <= at) & (F.col("EndDate").isNull() | (F.col("EndDate") > at)))
        differ = then.select(*self.keys).exceptAll(snapshot.select(*self.keys)).unionByName(
            snapshot.select(*self.keys).exceptAll(then.select(*self.keys)))
        raise_if_any(differ, f"keys valid at {run_ts} that aren't the snapshot's, or the reverse")
        audit = H.load_audit(rows).select(F.unix_timestamp("LoadTime").alias("load"), "Opened", "Closed")
        counts = {r.load: r for r in audit.collect()}  # a row for each load
        active = 0
        for load in times:
            opened, closed = (counts[load].Opened, counts[load].Closed) if load in counts else (0, 0)
            active += opened - closed
            new.write_stats(load, {"opened": opened, "closed": closed, "active": active, "snapshot": active, "missing": 0,
                                   "extra": 0, "max_key": None})
        return new

    def _reconcile(self, load: int, snapshot: DataFrame) -> dict:
        """Active keys after a load against the snapshot's keys, as multisets, in one grouped pass."""
        active = self._read_parts([self._part(load, True)])
        a = (active.select(*self.keys, F.lit(1).alias("_a"), F.lit(0).alias("_s")) if active is not None
             else None)
        s = snapshot.select(*self.keys, F.lit(0).alias("_a"), F.lit(1).alias("_s"))
        u = s if a is None else a.unionByName(s)
        per_key = u.groupBy(*self.keys).agg(F.sum("_a").alias("na"), F.sum("_s").alias("ns"))
        r = per_key.agg(
            F.coalesce(F.sum("ns"), F.lit(0)).alias("snapshot"),
            F.coalesce(F.sum(F.greatest(F.col("ns") - F.col("na"), F.lit(0))), F.lit(0)).alias("missing"),
            F.coalesce(F.sum(F.greatest(F.col("na") - F.col("ns"), F.lit(0))), F.lit(0)).alias("extra"),
        ).first().asDict()
        return {k: int(v) for k, v in r.items()}
