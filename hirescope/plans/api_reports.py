"""Reports over the job API feed and its post history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import workspace
from hirescope.functions import fill_posted_at, row_fingerprint
from hirescope.operators import nested
from hirescope.operators.history import INGESTION, load_audit
from hirescope.operators.quality import check_expected_columns, check_not_empty, raise_if_any
from hirescope.plans import api
from hirescope.plans.api_lists import geocodes
from hirescope.plans.common import load_time, prepare, utc_date
from hirescope.sources import io, raw
from hirescope.sources.schemas import API_POST, API_POST_ROW

# Output name and path of every list field whose longest length is reported.
LIST_FIELDS = {
    "Activities": "activities",
    "Benefits": "benefits",
    "Requirements": "requirements",
    "Responsibilities": "responsibilities",
    "HiringProcessSteps": "hiringProcessSteps",
    "Tools": "tools",
    "Locations": "locations",
    "Awards": "company.awards",
    "Perks": "company.perks",
    "Values": "company.values",
    "CompanyLocations": "company.locations",
}


def duplicate_post_keys(spark: SparkSession, root: str) -> DataFrame:
    """Post ids landed more than once on a day, with total and distinct row counts.

    Distinct rows ignore the page and fetch time; they are counted by content
    fingerprint inside one aggregation keyed by ``(snapshot_date, id)``.
    """
    prepare(spark)
    landed = api.landed_posts(spark, root)
    content = [c for c in api.POST_FIELDS if c not in ("snapshot_date", "id")]
    return (landed.groupBy("snapshot_date", "id")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.count_distinct(row_fingerprint(content)).alias("DistinctRows"))
            .where(F.col("Rows") > 1)
            .select("snapshot_date", "id", F.col("Rows").cast("bigint"), F.col("DistinctRows").cast("bigint")))


def max_array_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Longest list of each list field per snapshot day, in one aggregate."""
    prepare(spark)
    landed = api.landed_posts(spark, root)
    return nested.max_array_sizes(landed, LIST_FIELDS, by=["snapshot_date"])


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day: landed rows, distinct posts, late rows, and history versions after that day's load.

    Active and total versions after each load are read off the final history
    (a version is active after load t if it started by t and had not ended),
    so no per-day state is replayed.
    """
    prepare(spark)
    landed = api.landed_posts(spark, root)
    raw_counts = landed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("RawRows"),
        F.count_distinct("id").alias("Posts"),
        F.count_if(utc_date("fetched_at") > F.col("snapshot_date")).alias("LateRows"),
    )
    hist = api.api_posts_history(spark, root).select("StartDate", "EndDate")
    days = raw_counts.select("snapshot_date", load_time("snapshot_date").alias("t"))
    # Each version adds one to every load time in [StartDate, EndDate): count by
    # start and end events and take running sums over the (few) load times.
    starts = hist.groupBy(F.col("StartDate").alias("t")).agg(F.count(F.lit(1)).alias("s"))
    ends = hist.where(F.col("EndDate").isNotNull()).groupBy(F.col("EndDate").alias("t")).agg(F.count(F.lit(1)).alias("e"))
    timeline = (days.join(starts, "t", "left").join(ends, "t", "left")
                .withColumn("s", F.coalesce("s", F.lit(0))).withColumn("e", F.coalesce("e", F.lit(0))))
    running = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    versions = timeline.select(
        "snapshot_date",
        F.sum("s").over(running).alias("TotalVersions"),
        (F.sum("s").over(running) - F.sum("e").over(running)).alias("ActiveVersions"),
    )
    return (raw_counts.join(versions, "snapshot_date")
            .select("snapshot_date", *[F.col(c).cast("bigint").alias(c) for c in
                                       ("RawRows", "Posts", "LateRows", "ActiveVersions", "TotalVersions")]))


def _normalized_tool(c) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^(?U)\s+|(?U)\s+$", ""))


def latest_rows(df: DataFrame, key: str = "id", order: str = "snapshot_date") -> DataFrame:
    """The row of each key with the greatest ``order`` value, in one keyed aggregation."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
              .select(key, "_r.*"))


def tool_demand_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts asking for each tool per posting month, tool names compared loosely.

    Each post counts with its tools and posting time from the last day it is
    listed; tool texts are trimmed and lower-cased, empty ones dropped.
    """
    prepare(spark)
    clean = api.posts_clean(spark, root)
    posts = clean.select("snapshot_date", "id", "tools",
                         fill_posted_at("postedAt", load_time("snapshot_date")).alias("posted"))
    last = latest_rows(posts)
    tools = last.select("id", F.trunc(utc_date("posted"), "month").alias("Month"), F.explode("tools").alias("t"))
    tools = tools.select("id", "Month", _normalized_tool(F.col("t")).alias("Tool")).where(F.col("Tool") != "")
    return (tools.groupBy("Month", "Tool").agg(F.count_distinct("id").cast("bigint").alias("Posts"))
            .select(F.col("Month").cast("date").alias("Month"), "Tool", "Posts"))


def post_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """How long each post stays listed, how often it changes and how often it vanished."""
    prepare(spark)
    hist = api.api_posts_history(spark, root)
    days = api.api_posts_base(spark, root).select("id", "snapshot_date").distinct()
    day_index = days.select("snapshot_date").distinct().withColumn(
        "n", F.dense_rank().over(Window.orderBy("snapshot_date")))
    listed = days.join(F.broadcast(day_index), "snapshot_date")
    w = Window.partitionBy("id").orderBy("n")
    runs = listed.withColumn("gap", F.when((F.col("n") - F.lag("n").over(w)) > 1, 1).otherwise(0))
    per_day = runs.groupBy("id").agg(
        F.max("snapshot_date").alias("LastSeen"),
        F.count(F.lit(1)).cast("int").alias("DaysListed"),
        F.sum("gap").cast("int").alias("Gaps"),
    )
    per_version = hist.groupBy("id").agg(
        F.min("StartDate").alias("FirstSeen"),
        F.count(F.lit(1)).cast("int").alias("Versions"),
        F.max(F.col("IsActive").cast("int")).cast("boolean").alias("IsOpen"),
    )
    return per_version.join(per_day, "id").select("id", "FirstSeen", "LastSeen", "DaysListed", "Versions", "Gaps", "IsOpen")


def salary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a post's advertised salary between consecutive versions."""
    prepare(spark)
    hist = api.api_posts_history(spark, root).select("id", "StartDate", "salaryMin", "salaryMax")
    w = Window.partitionBy("id").orderBy("StartDate")
    prev = hist.select(
        "id", "StartDate", "salaryMin", "salaryMax",
        F.lag("salaryMin").over(w).alias("OldSalaryMin"),
        F.lag("salaryMax").over(w).alias("OldSalaryMax"),
        F.lag("StartDate").over(w).alias("_prev"),
    )
    changed = F.col("_prev").isNotNull() & ~(F.col("salaryMin").eqNullSafe(F.col("OldSalaryMin"))
                                             & F.col("salaryMax").eqNullSafe(F.col("OldSalaryMax")))
    return prev.where(changed).select(
        "id", F.col("StartDate").alias("ChangedAt"), "OldSalaryMin", "OldSalaryMax",
        F.col("salaryMin").alias("NewSalaryMin"), F.col("salaryMax").alias("NewSalaryMax"))


def company_hiring_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per company: brand, posts ever, posts open on the last day, median salary floor."""
    prepare(spark)
    clean = api.posts_clean(spark, root).select(
        "snapshot_date", "id", F.col("company.id").alias("CompanyId"),
        F.col("company.brand").alias("brand"), "salaryMin")
    last_day = clean.agg(F.max("snapshot_date").alias("last_day"))
    brand_day = clean.groupBy("CompanyId", "snapshot_date").agg(F.min("brand").alias("brand"))
    brands = brand_day.groupBy("CompanyId").agg(F.max_by("brand", "snapshot_date").alias("Brand"))
    last_rows = latest_rows(clean.select("id", "snapshot_date", "CompanyId", "salaryMin"))
    medians = last_rows.groupBy("CompanyId").agg(F.median("salaryMin").alias("MedianSalaryMin"))
    counts = (clean.crossJoin(F.broadcast(last_day))
              .groupBy("CompanyId").agg(
                  F.count_distinct("id").alias("TotalPosts"),
                  F.count_distinct(F.when(F.col("snapshot_date") == F.col("last_day"), F.col("id"))).alias("OpenPosts")))
    return (counts.join(brands, "CompanyId", "left").join(medians, "CompanyId", "left")
            .select("CompanyId", "Brand", F.col("TotalPosts").cast("bigint"), F.col("OpenPosts").cast("bigint"),
                    F.col("MedianSalaryMin").cast("double")))


def approx_distinct_tools(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tools and posts per day (HyperLogLog++, mergeable partials)."""
    prepare(spark)
    landed = api.landed_posts(spark, root).select("snapshot_date", "id", "tools")
    ids = landed.groupBy("snapshot_date").agg(F.approx_count_distinct("id", rsd).alias("DistinctPosts"))
    tools = (landed.select("snapshot_date", F.explode("tools").alias("t"))
             .select("snapshot_date", _normalized_tool(F.col("t")).alias("t"))
             .groupBy("snapshot_date").agg(F.approx_count_distinct("t", rsd).alias("DistinctTools")))
    return (ids.join(tools, "snapshot_date", "left")
            .select("snapshot_date", F.coalesce("DistinctTools", F.lit(0)).cast("bigint").alias("DistinctTools"),
                    F.col("DistinctPosts").cast("bigint")))


def approx_salary_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Estimated salary-floor quartiles per seniority over the latest snapshot."""
    prepare(spark)
    base = api.api_posts_base(spark, root)
    last = base.agg(F.max("snapshot_date").alias("d"))
    rows = base.join(F.broadcast(last), base.snapshot_date == last.d).where(F.col("salaryMin").isNotNull())
    q = F.percentile_approx(F.col("salaryMin").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy(F.col("seniority").alias("Seniority"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("Posts"), q.alias("q"))
            .select("Seniority", "Posts", F.col("q")[0].alias("P25"), F.col("q")[1].alias("P50"),
                    F.col("q")[2].alias("P75")))


def geocode_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed address fields of every post location, one row per location slot."""
    prepare(spark)
    clean = api.posts_clean(spark, root).select("snapshot_date", "id", "locations")
    slots = clean.select("snapshot_date", "id", F.posexplode("locations").alias("Slot", "loc"))
    located = nested.join_geocode(slots, F.col("loc.address"), geocodes(spark, root))
    parsed = located.select("snapshot_date", "id", F.col("Slot").cast("int"), F.col("Geocode").alias("g"))
    valid = F.col("g").isNotNull() & (
        F.col("g.address_components").isNotNull() | F.col("g.formatted_address").isNotNull()
        | F.col("g.geometry").isNotNull() | F.col("g.place_id").isNotNull() | F.col("g.types").isNotNull())
    locality = F.get(F.filter("g.address_components", lambda c: F.array_contains(c["types"], "locality")), 0)
    return parsed.select(
        "snapshot_date", "id", "Slot",
        F.when(valid, F.col("g.formatted_address")).alias("FormattedAddress"),
        F.when(valid, F.col("g.place_id")).alias("PlaceId"),
        F.when(valid, F.col("g.geometry.location_type")).alias("LocationType"),
        F.when(valid, F.col("g.geometry.location.lat").try_cast("double")).alias("Latitude"),
        F.when(valid, F.col("g.geometry.location.lng").try_cast("double")).alias("Longitude"),
        F.when(valid, F.size("g.address_components")).cast("int").alias("Components"),
        F.when(valid, locality["long_name"]).alias("Locality"),
        F.when(valid, F.col("g.geometry.bounds").isNotNull()).alias("HasBounds"),
    )


# Nested fields compared whole when classifying post changes.
CHANGE_LIST_FIELDS = ["activities", "benefits", "requirements", "responsibilities", "hiringProcessSteps", "tools",
                      "locations", "company"]


def post_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Each post on each day after the first: new, changed, removed or unchanged.

    Compares the base columns and the post's lists and company (whole, but for
    images and icons) with the previous snapshot day, NULLs equal.  A row's
    hash stands for its content and meets that of the next day in one grouping,
    so no wide row is shuffled.
    """
    prepare(spark)
    clean = api.posts_clean(spark, root)
    clean = clean.withColumn("company", nested.without_fields(F.col("company"), clean.schema["company"].dataType, {"icon", "images"}))
    rows = api.base_api_posts(clean, *[F.col(c) for c in CHANGE_LIST_FIELDS]).drop(INGESTION)
    content = row_fingerprint([c for c in rows.columns if c not in ("snapshot_date", "id")])
    days = api.api_days(spark, root)
    following = F.create_map(*[F.lit(d) for pair in zip(days, days[1:] + [None]) for d in pair])
    seen = rows.select("id", F.explode(F.array(
        F.struct(F.col("snapshot_date").alias("day"), content.alias("now"), F.lit(None).cast("bigint").alias("before")),
        F.struct(following[F.col("snapshot_date")].alias("day"), F.lit(None).cast("bigint").alias("now"), content.alias("before")),
    )).alias("s")).select("id", "s.*").where(F.col("day") > F.lit(days[0]))
    change = (F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "removed")
              .when(F.col("now") == F.col("before"), "unchanged").otherwise("changed"))
    return (seen.groupBy("day", "id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
            .select(F.col("day").alias("snapshot_date"), "id", change.alias("Change")))


def history_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Versions opened and closed by each daily load of the post history."""
    prepare(spark)
    hist = api.api_posts_history(spark, root)
    loads = api.api_posts_base(spark, root).select(load_time("snapshot_date").alias("LoadTime")).distinct()
    return load_audit(hist, loads)


def raw_api_landing(spark: SparkSession, root: str, landing: str | None = None, overwrite: bool = False) -> DataFrame:
    """Land each day's API records as JSON day folders, read them back with the declared schema.

    Returns rows and distinct posts read back per day.
    """
    prepare(spark)
    landed = api.landed_posts(spark, root)
    target = landing or workspace.fresh_dir(spark, "raw_api_landing")
    days = api.api_days(spark, root)
    for day in days:
        io.write_raw_json(landed.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date"),
                          target, day, overwrite=overwrite)
    row_schema = API_POST_ROW.fromJson({"type": "struct", "fields": [
        f.jsonValue() for f in API_POST_ROW.fields if f.name != "snapshot_date"]})
    back = None
    for day in days:
        df = io.scan_json(spark, target, day, row_schema).withColumn("snapshot_date", F.lit(day))
        back = df if back is None else back.unionByName(df)
    return back.groupBy("snapshot_date").agg(F.count(F.lit(1)).cast("bigint").alias("Rows"),
                                             F.count_distinct("id").cast("bigint").alias("Posts"))


def raw_snapshot_check(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Whether each day from the first snapshot to the day after the last landed with rows.

    The day after the last snapshot has not landed yet and fails.
    """
    prepare(spark)
    days = api.api_days(spark, root)
    checked = list(io.days_between(days[0], days[-1] + dt.timedelta(days=1)))
    landed_root = workspace.materialize(
        spark, root, "landed_by_day",
        lambda p: api.landed_posts(spark, root).write.mode("overwrite").partitionBy("snapshot_date").parquet(p),
        reader=lambda p: p)
    out = check_not_empty(spark, landed_root, checked)
    if fail:
        raise_if_any(out.where(~F.col("Passed")), "raw snapshot missing or empty")
    return out


def api_schema_drift(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """API fields nothing consumes (with non-NULL counts) and expected fields that are missing."""
    prepare(spark)
    landed = raw.api_posts(spark, root)
    out = check_expected_columns(landed, api.EXPECTED_FIELDS)
    if fail:
        raise_if_any(out, "API schema drift")
    return out


# List families flattened one at a time: sibling lists flattened together would
# multiply (a post with 20 benefits and 70 tools gives 1,400 rows for those two alone).
FLATTEN_FAMILIES = ["activities", "benefits", "requirements", "responsibilities", "hiringProcessSteps", "tools",
                    "locations", "productImages", "company"]


def flatten_api_posts(spark: SparkSession, root: str) -> DataFrame:
    """API posts flattened until no struct or array remains, one list family per pass.

    Each family (a post list, or the company with its nested lists) is
    flattened with the post's day and id: struct fields become columns,
    array elements become rows, and an empty or NULL list keeps one row.
    The families are stacked by name with a ``Family`` column, so the row
    count is the sum of the families' rows rather than their product.  The
    family ``post`` holds the scalar fields, one row for each post and day.
    """
    prepare(spark)
    clean = api.posts_clean(spark, root)
    scalars = [f.name for f in clean.schema if not isinstance(f.dataType, (T.StructType, T.ArrayType))]
    out = clean.select(*scalars).withColumn("Family", F.lit("post"))
    for family in FLATTEN_FAMILIES:
        if family == "company":
            for sub in ["awards", "images", "locations", "perks", "values"]:
                part = clean.select("snapshot_date", "id", F.col("company.id").alias("company_id"),
                                    F.col(f"company.{sub}").alias(f"company_{sub}"))
                flat = nested.flatten_all(part).withColumn("Family", F.lit(f"company.{sub}"))
                out = out.unionByName(flat, allowMissingColumns=True)
            scalars = clean.select("snapshot_date", "id", *[F.col(f"company.{c}").alias(f"company_{c}") for c in
                                                             ("id", "brand", "overview", "product", "public", "slug")])
            out = out.unionByName(scalars.withColumn("Family", F.lit("company")), allowMissingColumns=True)
            continue
        part = clean.select("snapshot_date", "id", family)
        flat = nested.flatten_all(part).withColumn("Family", F.lit(family))
        out = out.unionByName(flat, allowMissingColumns=True)
    return out


def unwrap_api_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per element of each response's ``elements`` array, read with the API schema.

    Other columns of ``pages`` are kept; repeated elements stay.
    """
    schema = T.StructType([T.StructField("elements", T.ArrayType(API_POST))])
    others = [c for c in pages.columns if c != body_col]
    return (pages.select(*others, F.from_json(F.col(body_col), schema).alias("_r"))
            .select(*others, F.inline("_r.elements")))


def tool_salary_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each tool pays: monthly BGN salary floors of the last day's posts asking for it.

    Tools compare loosely (trimmed, lower-cased); a post counts once per tool.
    Per tool: posts asking for it, posts with a monthly BGN floor, and the
    exact median and mean of those floors.  Grouped by tool with map-side
    partial aggregation, so a very common tool never gathers its posts in
    one task.
    """
    prepare(spark)
    clean = api.posts_clean(spark, root)
    last = clean.agg(F.max("snapshot_date").alias("d"))
    day = clean.join(F.broadcast(last), clean.snapshot_date == last.d).select("id", "tools", "salaryMin",
                                                                               "salaryPeriod", "salaryCurrency")
    tools = (day.select("id", F.explode("tools").alias("t"), "salaryMin", "salaryPeriod", "salaryCurrency")
             .select("id", _normalized_tool(F.col("t")).alias("Tool"), "salaryMin", "salaryPeriod", "salaryCurrency")
             .where(F.col("Tool") != "").dropDuplicates(["id", "Tool"]))
    monthly = F.when((F.col("salaryPeriod") == "month") & (F.col("salaryCurrency") == "BGN")
                     & (F.col("salaryMin") > 0), F.col("salaryMin"))
    return tools.groupBy("Tool").agg(
        F.count(F.lit(1)).alias("Posts"),
        F.count(monthly).alias("WithSalary"),
        F.median(monthly).alias("MedianSalaryMin"),
        F.avg(monthly).alias("AvgSalaryMin"),
    )
