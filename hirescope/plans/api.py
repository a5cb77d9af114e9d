"""The job API feed: clean daily snapshots, base table and post history.

Landed rows are one per post per page fetched, so a post can appear twice in
a day (a repeated row, or again on the next page) and some pages land a day
late.  Cleaning keys every row by ``(snapshot_date, id)``: copies collapse,
late pages count for their snapshot day, and an id with two different rows in
one day stops the job.

The feed may gain fields.  A new scalar field becomes a column of the base table
and of the history, where older versions read NULL.  The scheduled load of a day
first compares the day's fields with the expected ones and stops at a difference
that nobody has accepted yet.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import workspace
from hirescope.functions import fill_posted_at, row_fingerprint, strip_html
from hirescope.operators.history import INGESTION, META_COLUMNS, scd2_bootstrap, scd2_set_day
from hirescope.operators.quality import DataQualityError, check_expected_columns
from hirescope.plans.common import SOURCE_API, distinct_days, load_datetime, load_time, prepare
from hirescope.plans.store import HistoryStore
from hirescope.sources import raw
from hirescope.sources.schemas import API_POST_ROW, BASE_POST_SCALARS

IGNORED_FETCH_FIELDS = ("page_no", "fetched_at")
POST_FIELDS = [f for f in API_POST_ROW.fieldNames() if f not in IGNORED_FETCH_FIELDS]
BASE_COLUMNS = ["snapshot_date", "id", *BASE_POST_SCALARS, "postedAt_Timestamp", "Source", "IngestionDate"]
# Fields that some output reads.
EXPECTED_FIELDS = ["id", "snapshot_date", "page_no", "fetched_at", *BASE_POST_SCALARS, "activities", "benefits", "requirements",
                   "responsibilities", "hiringProcessSteps", "tools", "locations", "company"]
#: Fields of the feed that no output needs.
UNUSED_FIELDS = ("teamLeadImage", "productImages")
_OWN_COLUMNS = {c.lower() for c in (*API_POST_ROW.fieldNames(), *BASE_COLUMNS, *META_COLUMNS)}


def landed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Landed API rows: the declared columns with their types, then any new fields as they came."""
    df = raw.api_posts(spark, root)
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in API_POST_ROW.fields]
    new = [c for c in df.columns if c not in API_POST_ROW.fieldNames()]
    clash = [c for c in new if c.lower() in _OWN_COLUMNS]
    if clash:
        raise DataQualityError(f"new API fields that have the name of another column: {clash}")
    return df.select(*declared, *[F.col(f"`{c}`") for c in new])


def check_day_fields(day_rows: DataFrame, accepted: Collection[str]) -> list[str]:
    """The unexpected fields that hold values in a day's landed rows.

    Raises unless every difference from EXPECTED_FIELDS, a field missing or
    unexpected, is named in ``accepted``.  Only unexpected columns are read.
    """
    found = check_expected_columns(day_rows, EXPECTED_FIELDS).where("Status = 'missing' OR NonNullRows > 0").collect()
    refused = [f"{r.Field} ({r.Status})" for r in found if r.Field not in accepted]
    if refused:
        raise DataQualityError(f"API fields changed; accept them to load the day: {sorted(refused)}")
    return [r.Field for r in found if r.Status == "unexpected"]


#: So many repeated keys of posts, eight bytes each, are broadcast at most.
MOST_REPEATED = 2_000_000


def clean_snapshots(landed: DataFrame) -> DataFrame:
    """One row per ``(snapshot_date, id)``; ``_conflict`` marks ids with two different rows.

    Most posts land once a day, and their rows stay where they were read.  Only
    those whose key comes again are shuffled and compared, unless the repeated
    keys are too many to broadcast.
    """
    content = [c for c in landed.columns if c not in ("snapshot_date", "id", *IGNORED_FETCH_FIELDS)]
    # Two keys with one hash are compared as well, but each for itself.
    key = F.xxhash64("snapshot_date", "id")
    path = workspace.fresh_dir(landed.sparkSession, "repeated_posts")
    landed.groupBy(key.alias("_post_key")).count().where("count > 1").select("_post_key").write.parquet(path)
    repeated = landed.sparkSession.read.schema("_post_key long").parquet(path)
    if repeated.count() > MOST_REPEATED:
        return _one_copy(landed, content)
    keyed = landed.withColumn("_post_key", key)
    once = keyed.join(F.broadcast(repeated), "_post_key", "left_anti").select("snapshot_date", "id", *[F.col(f"`{c}`") for c in content],
                                                                       F.lit(False).alias("_conflict"))
    return once.unionByName(_one_copy(keyed.join(F.broadcast(repeated), "_post_key", "left_semi"), content))


def _one_copy(landed: DataFrame, content: list[str]) -> DataFrame:
    """Any row of each ``(snapshot_date, id)``; the least and greatest fingerprint tell whether its copies differ."""
    fp = row_fingerprint(content)
    agg = landed.groupBy("snapshot_date", "id").agg(
        F.min(fp).alias("_fmin"), F.max(fp).alias("_fmax"),
        F.any_value(F.struct(*[F.col(f"`{c}`") for c in content])).alias("_row"),
    )
    return agg.select("snapshot_date", "id", "_row.*", (F.col("_fmin") != F.col("_fmax")).alias("_conflict"))


def posts_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily snapshots with every nested field, stored by day.

    Fails when an id has two different rows on one day.
    """
    prepare(spark)

    def build(path: str) -> None:
        # Conflicts are counted while the table is written, with no second pass.
        seen = Observation("conflicts")
        clean = clean_snapshots(landed_posts(spark, root)).observe(seen, F.count_if("_conflict").alias("n"))
        clean.write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
        if seen.get["n"]:
            bad = spark.read.parquet(path).where("_conflict").select("snapshot_date", "id").take(5)
            raise DataQualityError(f"ids with two different rows in one day: {[tuple(r) for r in bad]}")

    return _with_new_fields(workspace.materialize(spark, root, "posts_clean", build), POST_FIELDS)


def _with_new_fields(df: DataFrame, known: list[str]) -> DataFrame:
    """The known columns in order, then those that the feed has gained."""
    return df.select(*known, *[F.col(f"`{c}`") for c in df.columns if c not in known and c != "_conflict"])


def base_api_posts(clean: DataFrame, *more: Column) -> DataFrame:
    """Flat base rows: scalar fields, readable descriptions, a posting time, lineage, new scalar fields, and ``more`` columns."""
    ingested = load_time("snapshot_date")
    cols: list[Column] = [F.col("snapshot_date"), F.col("id")]
    for c in BASE_POST_SCALARS:
        cols.append(strip_html(c).alias(c) if c in ("description", "productDescription") else F.col(c))
    cols += [
        fill_posted_at("postedAt", ingested).alias("postedAt_Timestamp"),
        F.lit(SOURCE_API).alias("Source"),
        ingested.alias("IngestionDate"),
    ]
    cols += [F.col(f"`{f.name}`") for f in clean.schema if f.name not in POST_FIELDS
             and not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    return clean.select(*cols, *more)


def api_posts_base(spark: SparkSession, root: str) -> DataFrame:
    """Daily base table of API posts, written by day and read back."""
    clean = posts_clean(spark, root)

    def build(path: str) -> None:
        base_api_posts(clean).write.mode("overwrite").partitionBy("snapshot_date").parquet(path)

    return _with_new_fields(workspace.materialize(spark, root, "api_posts_base", build), BASE_COLUMNS)


def api_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Snapshot days of the feed, oldest first."""
    return distinct_days(spark, root, "api", posts_clean(spark, root))


def _history(spark: SparkSession, root: str, name: str, close_missing: bool) -> HistoryStore:
    base = api_posts_base(spark, root)
    store = HistoryStore(spark, workspace.table_path(spark, root, name), ["id"], close_missing=close_missing)
    for day in api_days(spark, root):
        snap = base.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        store.apply(snap, load_datetime(day), unique=True)
    return store


def api_posts_history_store(spark: SparkSession, root: str) -> HistoryStore:
    return workspace.memo_value(spark, root, "store:api_posts_history",
                                lambda: _history(spark, root, "api_posts_history", True))


def api_posts_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of API posts keyed on id, one load per snapshot day.

    New source columns are taken in as they appear; each load reconciles
    active ids with the day's ids.
    """
    return api_posts_history_store(spark, root).read()


def backfill_missed_day(spark: SparkSession, root: str, missed: dt.date = dt.date(2026, 5, 8)) -> DataFrame:
    """The post history after a day that was missed is merged in its place, between days already loaded.

    All other days are loaded first, as if the crawl of ``missed`` had failed.
    """
    base = api_posts_base(spark, root)
    store = HistoryStore(spark, workspace.fresh_dir(spark, "history_with_gap"), ["id"])

    def rows(day: dt.date) -> DataFrame:
        return base.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")

    days = api_days(spark, root)
    for day in days:
        if day != missed:
            store.apply(rows(day), load_datetime(day), unique=True)
    if missed in days:
        store = store.correct_day(rows(missed), load_datetime(missed), workspace.fresh_dir(spark, "history_filled"))
    return store.read()


def api_posts_bitemporal(spark: SparkSession, root: str) -> DataFrame:
    """What each daily load believed about every post: versions with the time from and to which they were known.

    A load sees the rows fetched by the end of its day.  It merges its own day and
    corrects earlier days whose pages landed since the last load; a version that
    the load changes stops being known, and what replaces it starts.  Corrections
    compare and store one hash in place of a post's long texts and other values.
    """
    prepare(spark)
    span, shown = ["id", "StartDate", "EndDate"], ["title", "seniority", "salaryMin", "salaryMax"]
    base = api_posts_base(spark, root)
    values = row_fingerprint([F.col(f"`{c}`") for c in base.columns if c not in ("snapshot_date", "id", INGESTION)])
    rows = base.select("snapshot_date", "id", *shown, values.alias("_values"))
    # Copies of a row are equal, so a post's row of a day is known from its first copy on.
    landing = landed_posts(spark, root).groupBy("snapshot_date", "id").agg(F.min(F.to_date("fetched_at")).alias("landed_on"))
    path = workspace.fresh_dir(spark, "posts_by_landing")
    rows.join(landing, ["snapshot_date", "id"]).write.partitionBy("snapshot_date").parquet(path)
    posts = spark.read.parquet(path)
    days = defaultdict(list)  # each load day, with the days of which it brought pages
    for r in posts.select("landed_on", "snapshot_date").distinct().collect():
        days[r.landed_on].append(r.snapshot_date)
    history, known, loads = None, None, set()
    for today in sorted(days):
        for day in sorted(days[today]):
            snapshot = posts.where((F.col("snapshot_date") == F.lit(day)) & (F.col("landed_on") <= F.lit(today))).drop("snapshot_date", "landed_on")
            at = load_datetime(day)
            history = scd2_bootstrap(snapshot, at) if history is None else scd2_set_day(history, snapshot, ["id"], at, sorted(loads))
            loads.add(at)
        path = workspace.fresh_dir(spark, "history_known")
        history.write.parquet(path)
        history = spark.read.parquet(path)
        seen = history.select(*span, *shown)
        now, never = F.lit(load_datetime(today)).cast("timestamp"), F.lit(None).cast("timestamp")
        if known is None:
            known = seen.select(*span, now.alias("KnownFrom"), never.alias("KnownTo"), *shown)
        else:
            same = [F.col(f"k.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*span, *shown]]
            pairs = known.where("KnownTo IS NULL").alias("k").join(seen.alias("s"), reduce(and_, same), "full")
            here, there = F.col("s.id").isNotNull(), F.col("k.id").isNotNull()
            open_now = pairs.select(
                *[F.coalesce(f"k.{c}", f"s.{c}").alias(c) for c in span], F.coalesce("k.KnownFrom", now).alias("KnownFrom"),
                F.when(there & ~here, now).alias("KnownTo"), *[F.coalesce(f"k.{c}", f"s.{c}").alias(c) for c in shown])
            known = known.where("KnownTo IS NOT NULL").unionByName(open_now)
        path = workspace.fresh_dir(spark, "versions_known")
        known.write.parquet(path)
        known = spark.read.parquet(path)
    return known


def api_posts_upsert_history(spark: SparkSession, root: str) -> DataFrame:
    """As ``api_posts_history``, but posts missing from a day stay active."""
    store = workspace.memo_value(spark, root, "store:api_posts_upsert_history",
                                 lambda: _history(spark, root, "api_posts_upsert_history", False))
    return store.read()


def history_row_corrections(spark: SparkSession, root: str, through: dt.date = dt.date(2026, 5, 11),
                            delete_modulus: int = 5, fill_seniority: str = "senior") -> DataFrame:
    """Correct the post history by hand, then keep loading.

    The history is loaded through ``through``; active rows of posts whose id is
    divisible by ``delete_modulus`` are deleted and a NULL seniority on active
    rows is set to ``fill_seniority``; the later snapshots are then merged as
    usual, so deleted posts still listed come back as new versions.
    """
    from hirescope.operators.history import delete_where, update_where

    base = api_posts_base(spark, root)
    days = api_days(spark, root)
    path = workspace.table_path(spark, root, f"api_posts_corrected_{through:%Y%m%d}")
    store = HistoryStore(spark, path, ["id"])

    def correct(active: DataFrame) -> DataFrame:
        kept = delete_where(active, F.col("IsActive") & (F.col("id") % delete_modulus == 0))
        return update_where(kept, F.col("IsActive") & F.col("seniority").isNull(),
                            {"seniority": F.lit(fill_seniority)})

    for day in days:
        snap = base.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        if day <= through:
            store.apply(snap, load_datetime(day))
        else:
            first_after = all(d <= through for d in days if d < day)
            store.apply(snap, load_datetime(day), edit=correct if first_after else None)
    return store.read()


def purge_closed_versions(spark: SparkSession, root: str,
                          cutoff: dt.datetime = dt.datetime(2026, 5, 9, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Delete closed versions that ended before ``cutoff``; open versions stay.

    The purged history is written and read back.
    """
    from hirescope.operators.history import delete_where

    hist = api_posts_history(spark, root)

    def build(p: str) -> None:
        delete_where(hist, F.col("EndDate") < F.lit(cutoff).cast("timestamp")).write.mode("overwrite").parquet(p)

    return workspace.materialize(spark, root, f"api_posts_purged_{int(cutoff.timestamp())}", build).select(*hist.columns)


def _stored_day(spark: SparkSession, target: str, table: str, day: dt.date) -> DataFrame:
    """One stored day with the columns that its own files have."""
    root = os.path.join(target, table)
    return spark.read.option("basePath", root).parquet(os.path.join(root, f"snapshot_date={day}"))


def cleaned_day(spark: SparkSession, target: str, day: dt.date) -> DataFrame:
    """One day of ``clean_day``'s posts with every nested field."""
    return _with_new_fields(_stored_day(spark, target, "posts_clean", day), POST_FIELDS)


def clean_day(spark: SparkSession, root: str, day: dt.date, target: str, accepted: Collection[str] = UNUSED_FIELDS) -> DataFrame:
    """Clean one landed day into ``target/posts_clean`` and ``target/api_posts_base``.

    For the daily schedule: only that day's landed rows are read and only
    that day's partitions are replaced, so a rerun of the day is harmless and
    other days stay untouched.  ``accepted`` names the fields that may be missing
    or new; any other difference stops the load before it writes anything.  A
    new field becomes a column from the first day that has values for it.
    Returns the day's base rows.
    """
    from hirescope.sources.io import write_snapshot

    prepare(spark)
    of_day = F.col("snapshot_date") == F.lit(day)
    new = check_day_fields(raw.api_posts(spark, root).where(of_day), accepted)
    landed = landed_posts(spark, root).where(of_day)
    landed = landed.drop(*[c for c in landed.columns if c not in API_POST_ROW.fieldNames() and c not in new])
    seen = Observation(f"conflicts_{day:%Y%m%d}")
    clean = clean_snapshots(landed).observe(seen, F.count_if("_conflict").alias("n"))
    checked = workspace.fresh_dir(spark, "clean_day")
    clean.write.parquet(checked)
    if seen.get["n"]:  # the stored day stays as it was
        raise DataQualityError(f"{seen.get['n']} ids with two different rows on {day}")
    write_snapshot(spark.read.parquet(checked), os.path.join(target, "posts_clean"), "overwrite")
    write_snapshot(base_api_posts(cleaned_day(spark, target, day)), os.path.join(target, "api_posts_base"), "overwrite")
    return _with_new_fields(_stored_day(spark, target, "api_posts_base", day), BASE_COLUMNS)
