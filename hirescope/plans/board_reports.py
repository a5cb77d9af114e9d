"""Reports across the page tables and the three boards."""

from __future__ import annotations

import html
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import workspace
from hirescope.functions import composite_id, loose_name_key
from hirescope.operators import extract as X
from hirescope.plans import api, boards
from hirescope.plans.common import prepare, run_parallel, utc_date
from hirescope.sources import io, raw


def page_context(spark: SparkSession, root: str) -> DataFrame:
    """What every fetched page is, from its URL, over both page tables."""
    prepare(spark)
    cols = ["SourceTable", "page_id", "url", "Kind", "Department", "PageNo", "FacetCategory", "FacetValue",
            "Symbol", "Coin"]
    board = X.page_context(raw.board_pages(spark, root).select("page_id", "url"), "board_pages")
    market = X.page_context(raw.market_pages(spark, root).select("page_id", "url"), "market_pages")
    return board.select(*cols).unionByName(market.select(*cols)).distinct()


def page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Record counts of card, facet and listing pages with their URL fields, stored once."""
    prepare(spark)
    return workspace.materialize(
        spark, root, "page_result_counts",
        lambda p: X.count_page_results(raw.board_pages(spark, root)).write.mode("overwrite").parquet(p))


def page_result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of records on every card, facet and listing page, empty pages included."""
    return page_counts(spark, root).select("page_id", "snapshot_date", "Kind", "url", "Results")


def pages_before_first_empty(spark: SparkSession, root: str) -> DataFrame:
    """Per listing (card department or the salary board) and day: first empty page, pages before it."""
    counts = page_counts(spark, root).where(F.col("Kind").isin("cards", "listings"))
    counts = counts.withColumn("Listing", F.when(F.col("Kind") == "cards", F.col("Department")).otherwise("listings"))
    return X.pages_before_first_empty(counts, ["snapshot_date", "Listing"])


def all_board_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of all three boards conformed to one id, posting date and source system key."""
    cards = boards.resolve_card_dates(spark, root).select(
        composite_id(["Link", "Department"]).alias("JobPostId"), "DatePosted", F.lit(1).alias("SourceSystemKey"))
    listings = boards.resolve_listing_dates(spark, root).select(
        F.col("JobId").alias("JobPostId"), F.col("ResolvedDate").alias("DatePosted"), F.lit(2).alias("SourceSystemKey"))
    posts = api.api_posts_base(spark, root).select(
        F.col("id").cast("string").alias("JobPostId"), utc_date("postedAt_Timestamp").alias("DatePosted"),
        F.lit(3).alias("SourceSystemKey"))
    return (cards.unionByName(listings).unionByName(posts)
            .where(F.col("JobPostId").isNotNull()).distinct())


@F.pandas_udf(T.StringType())
def decode_entities(text: pd.Series) -> pd.Series:
    """Text with every HTML character reference replaced by its character; null stays."""
    return text.map(html.unescape, na_action="ignore")


def cross_board_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company names found on at least two boards, compared loosely (case and spacing).

    Names from pages were decoded with the page; those of the API still hold entities.
    """
    cards = boards.card_posts_base(spark, root).select(F.col("Company").alias("name"), F.lit(1).alias("board"))
    listings = boards.listing_posts_base(spark, root).select(F.col("Company").alias("name"), F.lit(2).alias("board"))
    brands = api.posts_clean(spark, root).select(F.col("company.brand").alias("name")).distinct()
    posts = brands.select(decode_entities("name").alias("name"), F.lit(3).alias("board"))
    names = (cards.unionByName(listings).unionByName(posts)
             .select(loose_name_key("name").alias("NameKey"), "board")
             .where(F.col("NameKey").isNotNull() & (F.col("NameKey") != "")))
    per = names.groupBy("NameKey").agg(
        F.max((F.col("board") == 1).cast("int")).cast("boolean").alias("OnCards"),
        F.max((F.col("board") == 2).cast("int")).cast("boolean").alias("OnListings"),
        F.max((F.col("board") == 3).cast("int")).cast("boolean").alias("OnApi"))
    boards_count = F.col("OnCards").cast("int") + F.col("OnListings").cast("int") + F.col("OnApi").cast("int")
    return per.withColumn("Boards", boards_count).where(F.col("Boards") >= 2)


def board_post_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Posts seen, new and gone per board and day.

    Each (board, post, day) is paired with the board's next crawl day in one
    grouped pass, so each day sees who was there the day before.
    """
    cards = boards.card_posts_base(spark, root).select(
        "snapshot_date", F.lit("cards").alias("Board"), F.to_json(F.struct("Link", "Department")).alias("post"))
    listings = boards.listing_posts_base(spark, root).where(F.col("JobId").isNotNull()).select(
        "snapshot_date", F.lit("listings").alias("Board"), F.col("JobId").alias("post"))
    posts = api.api_posts_base(spark, root).select(
        "snapshot_date", F.lit("api").alias("Board"), F.col("id").cast("string").alias("post"))
    seen = cards.unionByName(listings).unionByName(posts).distinct()
    days = seen.select("Board", "snapshot_date").distinct()
    nxt = days.withColumn("next_day", F.lead("snapshot_date").over(Window.partitionBy("Board").orderBy("snapshot_date")))
    today = seen.select("Board", "snapshot_date", "post", F.lit(1).alias("t"), F.lit(0).alias("y"))
    yesterday = (seen.join(F.broadcast(nxt), ["Board", "snapshot_date"]).where(F.col("next_day").isNotNull())
                 .select("Board", F.col("next_day").alias("snapshot_date"), "post", F.lit(0).alias("t"), F.lit(1).alias("y")))
    per = today.unionByName(yesterday).groupBy("Board", "snapshot_date", "post").agg(
        F.max("t").alias("t"), F.max("y").alias("y"))
    out = per.groupBy("snapshot_date", "Board").agg(
        F.count_if(F.col("t") == 1).alias("Posts"),
        F.count_if((F.col("t") == 1) & (F.col("y") == 0)).alias("NewPosts"),
        F.count_if((F.col("t") == 0) & (F.col("y") == 1)).alias("GonePosts"))
    return out.join(days, ["Board", "snapshot_date"]).select(
        "snapshot_date", "Board", *[F.col(c).cast("bigint") for c in ("Posts", "NewPosts", "GonePosts")])


def raw_snapshot_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write each base entity as Parquet partitioned by day and read the stored days back.

    Days are written with ``overwrite`` (replacing only the days written);
    writing an existing day again in ``error`` mode is refused and leaves
    the stored day untouched.
    """
    prepare(spark)
    target = target or workspace.fresh_dir(spark, "snapshots")
    entities = {
        "card_posts": boards.card_posts_base(spark, root),
        "company_profile": boards.company_profile_base(spark, root),
        "listing_posts": boards.listing_posts_base(spark, root),
        "api_posts": api.api_posts_base(spark, root),
    }
    for name, df in entities.items():
        io.write_snapshot(df, os.path.join(target, name), "overwrite")
    first_day = api.api_days(spark, root)[0]
    try:
        io.write_snapshot(entities["api_posts"].where(F.col("snapshot_date") == F.lit(first_day)),
                          os.path.join(target, "api_posts"), "error")
        raise AssertionError("writing an existing day in error mode must fail")
    except FileExistsError:
        pass
    out = None
    for name in entities:
        part = (spark.read.parquet(os.path.join(target, name)).groupBy("snapshot_date")
                .agg(F.count(F.lit(1)).cast("bigint").alias("Rows"))
                .select(F.lit(name).alias("Entity"), "snapshot_date", "Rows"))
        out = part if out is None else out.unionByName(part)
    return out


def history_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """After each daily load of every history: active keys against the day's keys.

    The counts are those each load measured and checked when it ran; a load
    whose keys did not match stopped with an error.
    """
    from hirescope.plans.common import load_datetime
    from hirescope.plans.store import _epoch

    builders = {
        "card_posts": lambda: boards.daily_history(spark, root, "card_posts_history",
                                                   boards.card_posts_base(spark, root), ["Link", "Department"]),
        "company_profile": lambda: boards.daily_history(spark, root, "company_profile_history",
                                                        boards.company_profile_base(spark, root), ["Company"]),
        "listing_posts": lambda: boards.daily_history(spark, root, "listing_posts_history",
                                                      boards.listing_snapshots(spark, root), ["JobId"]),
        "api_posts": lambda: api.api_posts_history_store(spark, root),
    }
    # The four histories are independent; their daily loads run side by side.
    stores = dict(zip(builders, run_parallel(list(builders.values()), workers=4)))
    day_lists = {
        "card_posts": boards.distinct_days(spark, root, "card_posts_history", boards.card_posts_base(spark, root)),
        "company_profile": boards.distinct_days(spark, root, "company_profile_history",
                                                boards.company_profile_base(spark, root)),
        "listing_posts": boards.distinct_days(spark, root, "listing_posts_history", boards.listing_snapshots(spark, root)),
        "api_posts": api.api_days(spark, root),
    }
    rows = []
    for name, store in stores.items():
        for day in day_lists[name]:
            stats = store.load_report(_epoch(load_datetime(day)))
            missing, extra = stats.get("missing", 0), stats.get("extra", 0)
            rows.append((name, day, stats.get("active"), stats.get("snapshot"), missing, extra,
                         missing == 0 and extra == 0))
    return spark.createDataFrame(rows, "History string, snapshot_date date, ActiveKeys bigint, SnapshotKeys bigint, "
                                       "Missing bigint, Extra bigint, Passed boolean")
