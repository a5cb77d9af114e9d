"""The star schema: twelve type-2 dimensions, two static dimensions and the post fact.

All twelve dimensions follow one recipe, driven by ``DIMENSIONS``: project a
day's cleaned API posts (one row per post id, or per company id), merge it
into the dimension's history with surrogate keys for inserted versions, and
reconcile active ids with the day's ids.  The fact holds natural ids, not
surrogate keys, and only ever appends rows it has not stored before.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import workspace
from hirescope.functions import address_tail, date_key, strip_html, team_size_bucket
from hirescope.operators import nested
from hirescope.operators.history import dense_number, id_ranges, scd2_rebuild
from hirescope.operators.quality import DataQualityError, check_not_null, raise_if_any
from hirescope.plans import api
from hirescope.plans.common import (
    SOURCE_API,
    SOURCE_CARDS,
    SOURCE_LISTINGS,
    load_datetime,
    load_time,
    load_time_sql,
    prepare,
    run_parallel,
)
from hirescope.plans.store import HistoryStore, _epoch, _from_epoch
from hirescope.sources.io import bucketed_table, path_exists, save_table

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)
API_SOURCE_KEY = 3


def _slots(arr: str, n: int, name: str, field: str | None = None, cast: str | None = None) -> list[Column]:
    out = []
    for i in range(n):
        v = F.get(F.col(arr), i)
        if field is not None:
            v = v.getField(field)
        if cast is not None:
            v = v.try_cast(cast)
        out.append(v.alias(f"{name}{i}"))
    return out


def _activities() -> list[Column]:
    out = []
    for i in range(7):
        item = F.get(F.col("activities"), i)
        out += [item["timePercents"].try_cast("int").alias(f"ActivitiesTimePercent{i}"),
                item["title"].alias(f"Activities{i}")]
    return out


def _values() -> list[Column]:
    out = []
    for i in range(8):
        item = F.get(F.col("company.values"), i)
        out += [item["title"].alias(f"ValuesTitle{i}"), item["text"].alias(f"ValuesText{i}")]
    return out


def _junk() -> list[Column]:
    flags = [("BusinessTraveling", "businessTraveling"), ("CustomerFacing", "customerFacing"),
             ("FullyRemote", "fullyRemote"), ("OfferingStock", "offeringStock")]
    ints = [("HomeOfficeDays", "homeOfficeDays"), ("SalaryMax", "salaryMax"), ("SalaryMin", "salaryMin"),
            ("TeamSizeMax", "teamSizeMax"), ("TeamSizeMin", "teamSizeMin")]
    texts = [("Description", "description"), ("HomeOfficePer", "homeOfficePer"), ("JobType", "jobType"),
             ("MainDatabase", "mainDatabase"), ("PrimaryLanguage", "primaryLanguage"),
             ("ProductDescription", "productDescription"), ("Role", "role"), ("SalaryCurrency", "salaryCurrency"),
             ("SalaryPeriod", "salaryPeriod"), ("SecondaryLanguage", "secondaryLanguage"),
             ("SecondaryPlatform", "secondaryPlatform"), ("Seniority", "seniority"), ("Slug", "slug"),
             ("TeamLeadName", "teamLeadName"), ("TeamLeadRole", "teamLeadRole"), ("Title", "title")]
    out = [F.col(s).alias(n) for n, s in flags]
    out += [F.col(s).try_cast("int").alias(n) for n, s in ints]
    for n, s in texts:
        c = strip_html(s) if s in ("description", "productDescription") else F.col(s)
        out.append(c.alias(n))
    return out


def _locations() -> list[Column]:
    out = [F.col("companyId").alias("CompanyId"), F.lit(SOURCE_API).alias("SourceSystem")]
    for i in range(4):
        loc = F.get(F.col("locations"), i)
        g = nested.parse_geocode(loc["address"])
        out += [
            loc["comment"].alias(f"LocationComment{i}"),
            loc["founded"].try_cast("int").alias(f"LocationFounded{i}"),
            team_size_bucket(loc["teamSize"]).alias(f"LocationTeamSize{i}"),
            address_tail(g["formatted_address"], g["geometry"]["location_type"]).alias(f"LocationAddress{i}"),
            g["geometry"]["location"]["lat"].alias(f"Latitude{i}"),
            g["geometry"]["location"]["lng"].alias(f"Longitude{i}"),
        ]
    return out


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    by_company: bool
    attributes: Callable[[], list[Column]]

    @property
    def key(self) -> str:
        return f"{self.name}Key"

    @property
    def id(self) -> str:
        return f"{self.name}Id"


# The twelve history dimensions: name, whether keyed by company (else by post), attributes.
DIMENSIONS = [
    DimensionSpec("Activities", False, _activities),
    DimensionSpec("Awards", True, lambda: _slots("company.awards", 9, "Awards", "title")),
    DimensionSpec("Benefits", False, lambda: _slots("benefits", 19, "Benefits", "title")),
    DimensionSpec("Company", True, lambda: [
        F.col("company.brand").alias("CompanyName"), F.col("company.overview").alias("Overview"),
        F.col("company.product").alias("Product"), F.col("company.public").alias("IsPublic"),
        F.col("company.slug").alias("CompanySlug")]),
    DimensionSpec("HiringProcess", False, lambda: _slots("hiringProcessSteps", 6, "HiringProcessSteps")),
    DimensionSpec("Junk", False, _junk),
    DimensionSpec("Location", False, _locations),
    DimensionSpec("Perks", True, lambda: _slots("company.perks", 15, "Perks", "text")),
    DimensionSpec("Requirements", False, lambda: _slots("requirements", 16, "Requirements", "title")),
    DimensionSpec("Responsibilities", False, lambda: _slots("responsibilities", 16, "Responsibilities", "title")),
    DimensionSpec("Tools", False, lambda: _slots("tools", 16, "Tools")),
    DimensionSpec("Values", True, _values),
]
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}


def dimension_snapshot(spec: DimensionSpec, posts: DataFrame, keep_day: bool = False) -> DataFrame:
    """A dimension's rows of cleaned posts: natural id, source system, attributes, load time."""
    nat = F.col("company.id") if spec.by_company else F.col("id")
    attrs = spec.attributes()
    if spec.name != "Location":
        attrs = [F.lit(SOURCE_API).alias("SourceSystem"), *attrs]
    day = [F.col("snapshot_date")] if keep_day else []
    rows = posts.select(*day, nat.alias(spec.id), *attrs, load_time("snapshot_date").alias("IngestionDate"))
    return rows.distinct() if spec.by_company and not keep_day else rows


def warehouse_root(spark: SparkSession, root: str) -> str:
    return workspace.table_path(spark, root, "warehouse")


class FactStore:
    """Append-only fact table, one folder per load, committed by the load's counts.

    Beside it lies a narrow table with a hash of every stored row, bucketed by
    post id.  A load finds out which of its rows are new from that table alone
    and never reads the fact.  The hashes carry the number of the run that wrote
    them; those of a run that was stopped before its commit don't count.
    """

    VALUE_COLUMNS = ["JobPostId", "DatePosted", "SourceSystemId", "ActivitiesId", "BenefitsId", "HiringProcessId",
                     "LocationId", "RequirementsId", "ResponsibilitiesId", "ToolsId", "JunkId", "AwardsId",
                     "CompanyId", "PerksId", "ValuesId"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.loads_store = HistoryStore(spark, root, ["JobPostId"])

    def loads(self) -> list[int]:
        return self.loads_store.loads()

    def read(self, through: int | None = None) -> DataFrame | None:
        loads = [x for x in self.loads() if through is None or x <= through]
        parts = [os.path.join(self.root, f"load={x}") for x in loads]
        parts = [p for p in parts if path_exists(self.spark, p) and self._has_rows(p)]
        if not parts:
            return None
        return self.spark.read.parquet(*parts).select("JobPostKey", *self.VALUE_COLUMNS)

    def _has_rows(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return any(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(p))

    def apply(self, current: DataFrame, run_ts: dt.datetime) -> bool:
        """Append the rows of ``current`` not already stored; returns False if the load was done before.

        New rows are keyed after the largest stored key (recorded by the
        previous load), in post-id order; a post has one row per day, so ids
        are unique within a load and bounded buckets number them.
        """
        load = _epoch(run_ts)
        loads = self.loads()
        if load in loads:
            return False
        if loads and load < loads[-1]:
            raise ValueError(f"run time {run_ts} is earlier than the last fact load")
        earlier = [self.loads_store.read_stats(x) for x in loads]
        buckets = earlier[-1]["buckets"] if earlier else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        hashes = self.hash_table(buckets)
        current = current.select(*self.VALUE_COLUMNS, self.row_hash()).distinct()
        new = self.unknown_rows(current, hashes, [stats["run"] for stats in earlier])
        start = (earlier[-1]["max_key"] or 0) if earlier else 0
        keyed = dense_number(new.withColumn("_load", F.lit(load)), "JobPostKey", "_load", "JobPostId", start,
                             id_ranges(current.select("JobPostId"), "JobPostId"))
        seen = Observation(f"fact_{load}")
        keyed = keyed.select("JobPostKey", *self.VALUE_COLUMNS, "RowHash").observe(
            seen, F.count(F.lit(1)).alias("rows"), F.max("JobPostKey").alias("max_key"))
        keyed.write.mode("overwrite").parquet(os.path.join(self.root, f"load={load}"))
        stats = {k: (None if v is None else int(v)) for k, v in seen.get.items()}
        if stats["max_key"] is None:
            stats["max_key"] = start
        run = secrets.randbits(62)
        if stats["rows"]:
            added = self.spark.read.parquet(os.path.join(self.root, f"load={load}"))
            added.select("JobPostId", "RowHash", F.lit(run)).write.insertInto(hashes)
        self.loads_store.write_stats(load, {**stats, "run": run, "buckets": buckets})
        return True

    def hash_table(self, buckets: int) -> str:
        return bucketed_table(self.spark, f"{self.root}_hashes", "JobPostId bigint, RowHash bigint, Run bigint", "JobPostId", buckets)

    def row_hash(self) -> Column:
        """A hash of the row's numbers in which a NULL differs from any number."""
        return F.expr(f"xxhash64(concat_ws(',', {', '.join(f'nvl(string({c}), \"-\")' for c in self.VALUE_COLUMNS)}))").alias("RowHash")

    def unknown_rows(self, current: DataFrame, hashes: str, runs: list[int]) -> DataFrame:
        """The rows of ``current``, which has their hashes, that none of these runs has stored."""
        known = self.spark.table(hashes).where(F.col("Run").isin(runs)).select(F.col("JobPostId").alias("_post"), F.col("RowHash").alias("_hash"))
        # The post id is the only join key, as the table is bucketed by it alone; the hashes are compared within a post.
        same = (F.col("JobPostId") == F.col("_post")) & (F.col("RowHash").bitwiseXOR(F.col("_hash")) == 0)
        return current.join(known, same, "left_anti")

    def load_count(self, load: int) -> int:
        stats = self.loads_store.read_stats(load)
        if stats is not None:
            return int(stats["rows"])
        p = os.path.join(self.root, f"load={load}")
        return self.spark.read.parquet(p).count() if self._has_rows(p) else 0


def fact_rows(base_day: DataFrame) -> DataFrame:
    """Fact rows of a day's base posts: natural ids for every dimension, date key, source."""
    return fact_rows_with(base_day, [])


def fact_rows_with(base_day: DataFrame, extra: list[str]) -> DataFrame:
    """``fact_rows`` keeping ``extra`` columns of the input."""
    post_ids = ["ActivitiesId", "BenefitsId", "HiringProcessId", "LocationId", "RequirementsId",
                "ResponsibilitiesId", "ToolsId", "JunkId"]
    company_ids = ["AwardsId", "CompanyId", "PerksId", "ValuesId"]
    return base_day.select(
        F.col("id").alias("JobPostId"),
        date_key(F.to_date("postedAt_Timestamp")).alias("DatePosted"),
        F.lit(API_SOURCE_KEY).alias("SourceSystemId"),
        *[F.col("id").alias(c) for c in post_ids],
        *[F.col("companyId").alias(c) for c in company_ids],
        *extra,
    )


def daily_root(spark: SparkSession, root: str) -> str:
    """Where the scheduled loads go when no warehouse folder is given."""
    return os.path.join(warehouse_root(spark, root), "daily")


def daily_store(spark: SparkSession, warehouse: str, spec: DimensionSpec) -> HistoryStore:
    return HistoryStore(spark, os.path.join(warehouse, f"dim_{spec.name.lower()}"), [spec.id], surrogate_key=spec.key)


def daily_fact_store(spark: SparkSession, warehouse: str) -> FactStore:
    return FactStore(spark, os.path.join(warehouse, "fact_posts"))


def _parallel(fns: list[Callable[[], object]], workers: int = 6) -> list:
    return run_parallel(fns, workers)


def load_day(spark: SparkSession, root: str, day: dt.date, warehouse: str, accepted: Collection[str] = api.UNUSED_FIELDS) -> None:
    """The scheduled load of one day: check its fields, clean it, load the twelve dimensions, then the fact.

    Only that day's landed rows are read.  Dimensions are independent and load
    side by side; the fact waits for all of them.  Each table's load commits on
    its own, so a stopped run continues where it stopped and never applies a day
    twice.
    """
    run_ts = load_datetime(day)
    cleaned = os.path.join(warehouse, "clean")
    base = api.clean_day(spark, root, day, cleaned, accepted)
    clean = api.cleaned_day(spark, cleaned, day)

    def one(spec: DimensionSpec):
        return lambda: daily_store(spark, warehouse, spec).apply(
            dimension_snapshot(spec, clean), run_ts, unique=not spec.by_company)

    _parallel([one(spec) for spec in DIMENSIONS])
    daily_fact_store(spark, warehouse).apply(fact_rows(base), run_ts)


def run_daily_loads(spark: SparkSession, root: str, warehouse: str | None = None,
                    accepted: Collection[str] = api.UNUSED_FIELDS) -> str:
    """Load every landed day that ``warehouse`` lacks, in order; returns the folder.

    The scheduler must not start a second run on the same folder.

    The folder alone says what is done, so a new process given the same one
    loads only new days and resumes a day that was stopped halfway.  A field that is
    missing or new stops the loads until ``accepted`` names it.
    """
    prepare(spark)
    warehouse = warehouse or daily_root(spark, root)
    days = sorted(r[0] for r in api.landed_posts(spark, root).select("snapshot_date").distinct().collect())
    done = set(daily_fact_store(spark, warehouse).loads())
    for day in days:
        if _epoch(load_datetime(day)) not in done:
            load_day(spark, root, day, warehouse, accepted)
    return warehouse


def reconcile_versions(history: DataFrame, snapshots: DataFrame, id_col: str, last_index: int) -> DataFrame:
    """Per load, active ids after it against that day's ids, from a rebuilt history.

    Each version is active after loads ``_load_index`` up to the one before
    its end; those (load, id) pairs are compared with the snapshot's in one
    grouped pass.
    """
    active = history.select(
        F.explode(F.sequence(F.col("_load_index"),
                             F.coalesce(F.col("_end_index") - 1, F.lit(last_index)))).alias("_d"),
        F.col(id_col).alias("_id"), F.lit(1).alias("_a"), F.lit(0).alias("_s"))
    snap = snapshots.select("_d", F.col(id_col).alias("_id"), F.lit(0).alias("_a"), F.lit(1).alias("_s"))
    per = active.unionByName(snap).groupBy("_d", "_id").agg(F.sum("_a").alias("na"), F.sum("_s").alias("ns"))
    return per.groupBy("_d").agg(
        F.sum(F.greatest(F.col("ns") - F.col("na"), F.lit(0))).alias("Missing"),
        F.sum(F.greatest(F.col("na") - F.col("ns"), F.lit(0))).alias("Extra"))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Rows that several steps read, computed once."""
    path = workspace.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _company_snapshots(spec: DimensionSpec, rows: DataFrame) -> DataFrame:
    """One row per company and day; a company with two different rows on a day stops the load."""
    distinct = _written(rows.distinct(), f"{spec.name}_snapshots")
    bad = distinct.groupBy("snapshot_date", spec.id).count().where("count > 1")
    raise_if_any(bad, f"company ids with two different {spec.name} rows on one day")
    return distinct


def build_dimension(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    """A dimension after every daily load, rebuilt in one pass over all days.

    Equals loading the days one by one: versions, validity, and surrogate
    keys numbered in (load, natural id) order.  Active ids after each load
    are reconciled with that day's ids before the table is written.
    """
    def build(path: str) -> None:
        clean = api.posts_clean(spark, root)
        rows = dimension_snapshot(spec, clean, keep_day=True)
        if spec.by_company:
            rows = _company_snapshots(spec, rows)
        # Numbering reads the versions twice; without this, every post would be projected and shuffled twice.
        hist = _written(scd2_rebuild(rows, [spec.id], load_time=load_time_sql()), f"{spec.name}_versions")
        days = api.api_days(spark, root)
        keyed = dense_number(hist, spec.key, "_load_index", spec.id, cuts=id_ranges(rows.select(spec.id), spec.id))
        keyed.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        index = spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], "snapshot_date date, _d int")
        ends = stored.join(F.broadcast(index.select(F.col("_d").alias("_end_index"),
                                                    load_time("snapshot_date").alias("EndDate"))), "EndDate", "left")
        snaps = rows.join(F.broadcast(index), "snapshot_date").select("_d", spec.id)
        bad = reconcile_versions(ends, snaps, spec.id, len(days)).where("Missing > 0 OR Extra > 0").take(1)
        if bad:
            raise DataQualityError(f"Dim{spec.name}: active ids differ from the day's ids: {bad[0].asDict()}")

    prepare(spark)
    df = workspace.materialize(spark, root, f"dim_{spec.name.lower()}", build)
    return df.drop("_load_index").select(spec.key, spec.id, *[c for c in df.columns
                                                              if c not in (spec.key, spec.id, "_load_index")])


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact after every daily load, in one pass: each distinct row at its first load."""
    def build(path: str) -> None:
        base = api.api_posts_base(spark, root)
        days = api.api_days(spark, root)
        index = spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], "snapshot_date date, _load_index int")
        facts = fact_rows_with(base.join(F.broadcast(index), "snapshot_date"), ["_load_index"])
        first = facts.groupBy(*FactStore.VALUE_COLUMNS).agg(F.min("_load_index").alias("_load_index"))
        keyed = dense_number(first, "JobPostKey", "_load_index", "JobPostId", cuts=id_ranges(base.select(F.col("id")), "id"))
        keyed.select("JobPostKey", *FactStore.VALUE_COLUMNS).write.mode("overwrite").parquet(path)

    prepare(spark)
    return workspace.materialize(spark, root, "fact_posts", build)


def build_warehouse(spark: SparkSession, root: str) -> None:
    """Build all twelve dimensions (side by side) and the fact."""
    _parallel([(lambda spec=spec: build_dimension(spark, root, spec)) for spec in DIMENSIONS])
    build_fact(spark, root)


def dimension_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return build_dimension(spark, root, DIMENSION_BY_NAME[name])


def _dim_query(name: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return dimension_table(spark, root, name)
    query.__name__ = f"dim_{name.lower()}"
    query.__doc__ = f"The {name} type-2 dimension after every daily load."
    return query


dim_activities = _dim_query("Activities")
dim_awards = _dim_query("Awards")
dim_benefits = _dim_query("Benefits")
dim_company = _dim_query("Company")
dim_hiring_process = _dim_query("HiringProcess")
dim_junk = _dim_query("Junk")
dim_locations = _dim_query("Location")
dim_perks = _dim_query("Perks")
dim_requirements = _dim_query("Requirements")
dim_responsibilities = _dim_query("Responsibilities")
dim_tools = _dim_query("Tools")
dim_values = _dim_query("Values")


def run_fact_loads(spark: SparkSession, root: str) -> FactStore:
    """Append each day's fact rows in order: rows already stored are skipped, new ones get keys.

    The table is apart from the scheduled load's, whose fact waits for its dimensions.
    """
    def run() -> FactStore:
        prepare(spark)
        store = FactStore(spark, os.path.join(warehouse_root(spark, root), "fact_posts"))
        base = api.api_posts_base(spark, root)
        for day in api.api_days(spark, root):
            store.apply(fact_rows(base.where(F.col("snapshot_date") == F.lit(day))), load_datetime(day))
        return store
    return workspace.memo_value(spark, root, "fact_loaded", run)


def fact_posts(spark: SparkSession, root: str) -> DataFrame:
    """The append-only post fact after every daily load, loaded by daily appends."""
    return run_fact_loads(spark, root).read()


# --- static dimensions ----------------------------------------------------

def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day with its keys, names and flags (Sunday is day 1 of ``DayOfWeek``)."""
    d = F.col("CalendarDate")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
                                 .alias("CalendarDate"))
    return days.select(
        date_key(d).alias("DateKey"), d,
        F.year(d).alias("CalendarYear"), F.date_format(d, "MMMM").alias("CalendarMonth"),
        F.month(d).alias("MonthOfYear"), F.date_format(d, "EEEE").alias("CalendarDay"),
        F.dayofweek(d).alias("DayOfWeek"), (F.weekday(d) + 1).alias("DayOfWeekStartMonday"),
        F.when(F.weekday(d) < 5, "Y").otherwise("N").alias("IsWeekDay"),
        F.dayofmonth(d).alias("DayOfMonth"),
        F.when(F.last_day(d) == d, "Y").otherwise("N").alias("IsLastDayOfMonth"),
        F.dayofyear(d).alias("DayOfYear"), F.weekofyear(d).alias("WeekOfYearIso"),
        F.quarter(d).alias("QuarterOfYear"),
    )


def _database(spark: SparkSession, root: str) -> str:
    db = "hirescope_" + os.path.basename(os.path.dirname(warehouse_root(spark, root)))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{os.path.join(warehouse_root(spark, root), 'catalog')}'")
    return db


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension, saved as a named table and read back."""
    prepare(spark)
    db = _database(spark, root)
    name = f"{db}.dim_date"
    workspace.memo_value(spark, root, "dim_date", lambda: save_table(
        calendar(spark), name, os.path.join(warehouse_root(spark, root), "dim_date")) or True)
    return spark.table(name)


SOURCE_SYSTEMS_SCHEMA = T.StructType([
    T.StructField("SourceSystemKey", T.IntegerType(), False),
    T.StructField("SourceSystemName", T.StringType(), False),
])


def source_systems(spark: SparkSession) -> DataFrame:
    """The three feeds of the warehouse with their keys."""
    rows = [(1, SOURCE_CARDS), (2, SOURCE_LISTINGS), (3, SOURCE_API)]
    return spark.createDataFrame(rows, SOURCE_SYSTEMS_SCHEMA)


def dim_source_system(spark: SparkSession, root: str) -> DataFrame:
    """The source-system dimension, saved as a named table and read back."""
    prepare(spark)
    db = _database(spark, root)
    name = f"{db}.dim_source_system"
    workspace.memo_value(spark, root, "dim_source_system", lambda: save_table(
        source_systems(spark), name, os.path.join(warehouse_root(spark, root), "dim_source_system")) or True)
    return spark.table(name)


# --- views and reports ----------------------------------------------------

def current_views(spark: SparkSession, root: str) -> DataFrame:
    """Create a current view per dimension (active rows) and one over the fact; list their rows."""
    build_warehouse(spark, root)
    parts = []
    for spec in DIMENSIONS:
        view = f"current_{spec.name.lower()}"
        dimension_table(spark, root, spec.name).where(F.col("IsActive")).createOrReplaceTempView(view)
        parts.append(spark.table(view).select(F.lit(spec.name).alias("Dimension"),
                                              F.col(spec.id).alias("NaturalId"), "IngestionDate"))
    build_fact(spark, root).createOrReplaceTempView("current_fact_posts")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Open posts per posting month and seniority, with salary figures.

    Open posts have an active Junk row; each takes its fact row with the
    greatest posting date, placed in the calendar.  The calendar is a fixed
    11,323-row table, so it is broadcast; the other joins are keyed on the
    post id.
    """
    junk = dimension_table(spark, root, "Junk").where(F.col("IsActive"))
    fact = build_fact(spark, root)
    latest = fact.groupBy("JobPostId").agg(F.max("DatePosted").alias("DatePosted"))
    cal = dim_date(spark, root).select("DateKey", "CalendarYear", "MonthOfYear")
    rows = (junk.select(F.col("JunkId").alias("JobPostId"), "Seniority", "SalaryMin", "SalaryMax")
            .join(latest, "JobPostId")
            .join(F.broadcast(cal), F.col("DatePosted") == F.col("DateKey"), "left"))
    return rows.groupBy("CalendarYear", "MonthOfYear", "Seniority").agg(
        F.count(F.lit(1)).alias("OpenPosts"),
        F.count("SalaryMin").alias("WithSalary"),
        F.avg("SalaryMin").alias("AvgSalaryMin"),
        F.avg("SalaryMax").alias("AvgSalaryMax"),
        F.min("SalaryMin").alias("MinSalaryMin"),
        F.max("SalaryMax").alias("MaxSalaryMax"),
    )


def daily_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily loads in order and report versions opened and closed per day and table."""
    warehouse = run_daily_loads(spark, root)
    rows = []
    for load in daily_fact_store(spark, warehouse).loads():
        day = _from_epoch(load).date()
        for spec in DIMENSIONS:
            opened, closed = daily_store(spark, warehouse, spec).load_stats(load)
            rows.append((day, spec.name, opened, closed))
        rows.append((day, "Fact", daily_fact_store(spark, warehouse).load_count(load), 0))
    return spark.createDataFrame(rows, "snapshot_date date, TargetTable string, Opened bigint, Closed bigint")


def warehouse_null_check(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """NULL counts of the warehouse's required columns after all loads."""
    build_warehouse(spark, root)
    parts = []
    for spec in DIMENSIONS:
        parts.append(check_not_null(dimension_table(spark, root, spec.name), [spec.key, spec.id], f"Dim{spec.name}"))
    parts.append(check_not_null(dim_source_system(spark, root), ["SourceSystemKey", "SourceSystemName"], "DimSourceSystem"))
    parts.append(check_not_null(dim_date(spark, root), ["DateKey", "CalendarDate"], "DimDate"))
    parts.append(check_not_null(build_fact(spark, root), ["JobPostKey", "JobPostId"], "FctPosts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if fail:
        raise_if_any(out.where(~F.col("Passed")), "NULL in required warehouse column")
    return out


def table_specs(spark: SparkSession, root: str) -> list[tuple[str, T.StructType, str, list[str]]]:
    """The thirteen typed warehouse tables: twelve history dimensions and the fact.

    Schemas are those the loads produce; surrogate and natural ids are
    declared NOT NULL.
    """
    specs = []
    for spec in DIMENSIONS:
        schema = _dimension_schema(spark, spec)
        specs.append((f"dim_{spec.name.lower()}", schema, f"Type-2 {spec.name} dimension from the job API",
                      [spec.key, spec.id]))
    fact_schema = T.StructType([T.StructField("JobPostKey", T.LongType(), False)]
                               + [T.StructField(c, T.IntegerType() if c in ("DatePosted", "SourceSystemId") else T.LongType())
                                  for c in FactStore.VALUE_COLUMNS])
    specs.append(("fct_posts", fact_schema, "Append-only job post fact keyed by natural ids", ["JobPostKey", "JobPostId"]))
    return specs


def _dimension_schema(spark: SparkSession, spec: DimensionSpec) -> T.StructType:
    from hirescope.sources.schemas import API_POST_ROW

    empty = spark.createDataFrame([], API_POST_ROW)
    snap = dimension_snapshot(spec, empty)
    fields = [T.StructField(spec.key, T.LongType())] + list(snap.schema.fields) + [
        T.StructField("IsActive", T.BooleanType()), T.StructField("StartDate", T.TimestampType()),
        T.StructField("EndDate", T.TimestampType())]
    return T.StructType(fields)


def define_tables(spark: SparkSession, root: str, drop: bool = False) -> DataFrame:
    """Create the warehouse database and its thirteen typed tables at fixed locations (or drop them).

    Returns one row per table with its location, comment and column count, as the catalog reports them.
    """
    from hirescope.sources.io import define_tables as create

    prepare(spark)
    db = "hirescope_wh_" + os.path.basename(os.path.dirname(warehouse_root(spark, root)))
    location = os.path.join(warehouse_root(spark, root), "tables")
    specs = table_specs(spark, root)
    names = create(spark, db, location, specs, drop=drop)
    if drop:
        return spark.createDataFrame([(n, None, None, None) for n in names],
                                     "TableName string, Location string, Comment string, Columns int")
    rows = []
    for n, (table, schema, comment, _) in zip(names, specs):
        rows.append((n, os.path.join(location, table), comment, len(spark.table(n).columns)))
    return spark.createDataFrame(rows, "TableName string, Location string, Comment string, Columns int")
