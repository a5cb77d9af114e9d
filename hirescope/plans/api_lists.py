"""Base tables and histories of the API's lists, widened into numbered columns.

Six post lists (activities, benefits, hiring steps, requirements,
responsibilities, tools), three company lists (awards, perks, values), the
company with its geocoded offices, and the post's geocoded locations.  Lists
stay nested until the final projection; every width comes from one
aggregate over the data (``max_array_sizes``), so a later day with a longer
list widens the table and its history takes in the new columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.functions import fill_posted_at
from hirescope.operators import nested
from hirescope.operators.history import scd2_rebuild
from hirescope.operators.quality import raise_if_any
from hirescope.plans import api
from hirescope.plans.common import SOURCE_API, load_datetime, load_time, load_time_sql, prepare, run_parallel
from hirescope.plans.store import HistoryStore
from hirescope.sources.schemas import GEOCODE

# Post lists: entity name, array column, struct fields to keep (None for plain strings).
JOB_LISTS = {
    "jobActivities": ("activities", ["timePercents", "title"]),
    "jobBenefits": ("benefits", ["title"]),
    "jobHiringProcess": ("hiringProcessSteps", None),
    "jobRequirements": ("requirements", ["title"]),
    "jobResponsibilities": ("responsibilities", ["title"]),
    "jobTools": ("tools", None),
}

# Company lists: entity name, array column, struct fields taken as their own widened arrays.
COMPANY_LISTS = {
    "companyAwards": ("company.awards", ["title"]),
    "companyPerks": ("company.perks", ["text", "title"]),
    "companyValues": ("company.values", ["text", "title"]),
}

LOCATION_FIELDS = ["comment", "founded", "id", "teamSize"]


def geocodes(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary of all office addresses in the feed, parsed once and stored."""
    def build(path: str) -> None:
        clean = api.posts_clean(spark, root)
        offices = [clean.select(F.explode(c).alias("l")).select("l.address") for c in ("locations", "company.locations")]
        nested.geocode_dictionary(offices[0].unionByName(offices[1])).write.mode("overwrite").parquet(path)
    return workspace.materialize(spark, root, "geocodes", build)


def _widths(spark: SparkSession, root: str) -> dict[str, int]:
    """Longest list of every list field over all days, found in one aggregate."""
    def compute() -> dict[str, int]:
        clean = api.posts_clean(spark, root)
        cols = {n: p for n, (p, _) in {**JOB_LISTS, **COMPANY_LISTS}.items()}
        cols["locations"] = "locations"
        cols["company.locations"] = "company.locations"
        row = nested.max_array_sizes(clean, cols).first().asDict()
        parsed = geocodes(spark, root).select(F.col("Geocode").alias("g"))
        sizes = parsed.agg(
            F.coalesce(F.max(F.size("g.types")), F.lit(0)).alias("types"),
            F.coalesce(F.max(F.size("g.address_components")), F.lit(0)).alias("components"),
            F.coalesce(F.max(F.aggregate("g.address_components", F.lit(0),
                                         lambda acc, c: F.greatest(acc, F.coalesce(F.size(c["types"]), F.lit(0))))),
                       F.lit(0)).alias("component_types"),
        ).first().asDict()
        row.update({f"geo_{k}": max(int(v or 0), 0) for k, v in sizes.items()})
        return {k: int(v or 0) for k, v in row.items()}
    return workspace.memo_value(spark, root, "list_widths", compute)


def _posted_at():
    return fill_posted_at("postedAt", load_time("snapshot_date")).alias("postedAt_Timestamp")


def _lineage(df: DataFrame) -> DataFrame:
    return df.withColumns({"Source": F.lit(SOURCE_API), "IngestionDate": load_time("snapshot_date")})


def job_list_table(clean: DataFrame, entity: str, width: int) -> DataFrame:
    """One post list widened: ``id, companyId, postedAt_Timestamp``, then ``<list>_<i>[_<field>]``."""
    col, fields = JOB_LISTS[entity]
    df = clean.select("snapshot_date", "id", "companyId", _posted_at(), col)
    wide = nested.widen_array(df, col, width, fields=fields).drop(col)
    return _lineage(wide)


def company_list_table(clean: DataFrame, entity: str, width: int) -> DataFrame:
    """One company list per day and distinct company: ``companyId``, then ``company_<list>_<field>_<i>``."""
    col, fields = COMPANY_LISTS[entity]
    companies = clean.select("snapshot_date", F.col("company.id").alias("companyId"),
                             F.col(col).alias(col.replace(".", "_")))
    wide = nested.widen_array_fields(companies, col.replace(".", "_"), fields, width).drop(col.replace(".", "_"))
    return _lineage(wide).distinct()


def _geocoded_slots(df: DataFrame, col: str, width: int, w: dict[str, int]) -> DataFrame:
    """Widen a list of locations with parsed addresses; every slot's address becomes columns too."""
    out = nested.widen_array(df, col, width, fields=LOCATION_FIELDS)
    for i in range(width):
        out = nested.geocode_columns(out, F.get(F.col(col), i)["address"], f"{col}_{i}_address", types_width=w["geo_types"],
                                     comp_width=w["geo_components"], comp_types_width=w["geo_component_types"])
    return out.drop(col)


def company_table(clean: DataFrame, w: dict[str, int], addresses: DataFrame, width: int | None = None) -> DataFrame:
    """Distinct companies per day: brand, overview, product, public flag, slug and geocoded offices."""
    companies = clean.select(
        "snapshot_date", F.col("company.id").alias("companyId"), F.col("company.brand").alias("brand"),
        F.col("company.overview").alias("overview"), F.col("company.product").alias("product"),
        F.col("company.public").alias("public"), F.col("company.slug").alias("slug"),
        F.col("company.locations").alias("company_locations")).distinct()
    slots = w["company.locations"] if width is None else width
    return _lineage(_geocoded_slots(nested.join_list_geocodes(companies, "company_locations", addresses), "company_locations", slots, w))


def locations_table(clean: DataFrame, w: dict[str, int], addresses: DataFrame, width: int | None = None) -> DataFrame:
    """Every post's office locations per day, widened per slot and geocoded."""
    df = clean.select("snapshot_date", "id", "companyId", _posted_at(), "locations")
    slots = w["locations"] if width is None else width
    return _lineage(_geocoded_slots(nested.join_list_geocodes(df, "locations", addresses), "locations", slots, w))


def _check_one_row(df: DataFrame, key: str, what: str) -> DataFrame:
    bad = df.groupBy("snapshot_date", key).count().where("count > 1")
    raise_if_any(bad, f"{what}: two different rows for one {key} on a day")
    return df


def _daily_widths(spark: SparkSession, root: str) -> dict[str, dict]:
    """Longest list of each list field per day (one aggregate; one small row per day)."""
    def compute() -> dict[str, dict]:
        clean = api.posts_clean(spark, root)
        cols = {n: p for n, (p, _) in {**JOB_LISTS, **COMPANY_LISTS}.items()}
        cols.update({"companyGeneral": "company.locations", "companyLocations": "locations"})
        rows = nested.max_array_sizes(clean, cols, by=["snapshot_date"]).collect()
        return {r["snapshot_date"]: {k: int(v or 0) for k, v in r.asDict().items() if k != "snapshot_date"}
                for r in rows}
    return workspace.memo_value(spark, root, "daily_list_widths", compute)


def _stored_by_day(spark: SparkSession, root: str, entity: str,
                   build: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """A list table written day by day, each day as wide as its own longest list.

    Days are written side by side and read back with their schemas merged,
    so a day with a longer list adds columns that earlier days read as NULL.
    """
    def write(path: str) -> None:
        clean = api.posts_clean(spark, root)
        widths = _daily_widths(spark, root)

        def one(day):
            rows = clean.where(F.col("snapshot_date") == F.lit(day))
            out = build(rows, widths[day][entity]).drop("snapshot_date")
            return lambda: out.write.mode("overwrite").parquet(os.path.join(path, f"snapshot_date={day}"))
        run_parallel([one(day) for day in sorted(widths)], workers=4)

    return workspace.materialize(spark, root, f"base_{entity}", write,
                                 reader=lambda p: spark.read.option("mergeSchema", "true").parquet(p))


def base_tables(spark: SparkSession, root: str, group: str) -> dict[str, DataFrame]:
    """The stored base tables of one group: ``job``, ``company_lists``, ``company`` or ``locations``."""
    prepare(spark)
    w = _widths(spark, root)
    if group == "job":
        builders = {e: (lambda e=e: _stored_by_day(spark, root, e, lambda rows, width: job_list_table(rows, e, width)))
                    for e in JOB_LISTS}
        return dict(zip(builders, run_parallel(list(builders.values()), workers=3)))
    if group == "company_lists":
        builders = {e: (lambda e=e: _stored_by_day(spark, root, e, lambda rows, width: _check_one_row(
            company_list_table(rows, e, width), "companyId", e))) for e in COMPANY_LISTS}
        return dict(zip(builders, run_parallel(list(builders.values()), workers=3)))
    if group == "company":
        return {"companyGeneral": _stored_by_day(spark, root, "companyGeneral", lambda rows, width: _check_one_row(
            company_table(rows, w, geocodes(spark, root), width), "companyId", "companyGeneral"))}
    if group == "locations":
        return {"companyLocations": _stored_by_day(spark, root, "companyLocations",
                                                   lambda rows, width: locations_table(rows, w, geocodes(spark, root), width))}
    raise ValueError(group)


def _summary(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per stored table and day, with the number of list slots that day (one grouped pass per table)."""
    widths = _daily_widths(spark, root)
    slots = spark.createDataFrame([(e, d, w[e]) for d, w in widths.items() for e in tables],
                                  "Entity string, snapshot_date date, Slots int")
    out = None
    for entity, df in tables.items():
        part = df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(entity).alias("Entity"), "snapshot_date", F.col("Rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out.join(slots, ["Entity", "snapshot_date"], "left")


def api_job_lists_base(spark: SparkSession, root: str) -> DataFrame:
    """Build the six widened post-list base tables; report rows and width per table and day."""
    return _summary(spark, root, base_tables(spark, root, "job"))


def api_company_lists_base(spark: SparkSession, root: str) -> DataFrame:
    """Build the award, perk and value base tables per distinct company; report rows and width."""
    return _summary(spark, root, base_tables(spark, root, "company_lists"))


def api_company_base(spark: SparkSession, root: str) -> DataFrame:
    """Daily base table of distinct companies with widened, geocoded offices."""
    return base_tables(spark, root, "company")["companyGeneral"]


def api_locations_base(spark: SparkSession, root: str) -> DataFrame:
    """Daily base table of every post's widened, geocoded office locations."""
    return base_tables(spark, root, "locations")["companyLocations"]


def list_history(spark: SparkSession, root: str, entity: str, base: DataFrame, key: str) -> DataFrame:
    """Start- and end-dated history of one base table, rebuilt in one pass over its days.

    Columns a later day adds read NULL on earlier days, so only keys with a
    value there open a new version, as a daily merge taking in new columns would.
    """
    def write(path: str) -> None:
        scd2_rebuild(base, [key], load_time=load_time_sql()).drop("_load_index").write.mode("overwrite").parquet(path)
    return workspace.materialize(spark, root, f"history_{entity}", write)


def _history_summary(histories: dict[str, DataFrame], key: str) -> DataFrame:
    out = None
    for entity, h in histories.items():
        part = h.agg(
            F.count(F.lit(1)).alias("Versions"), F.count_if("IsActive").alias("ActiveVersions"),
            F.count_distinct(key).alias("Keys")).select(
            F.lit(entity).alias("Entity"), F.col("Versions").cast("bigint"), F.col("ActiveVersions").cast("bigint"),
            F.col("Keys").cast("bigint"), F.lit(len(h.columns)).alias("Columns"))
        out = part if out is None else out.unionByName(part)
    return out


def api_job_lists_history(spark: SparkSession, root: str) -> DataFrame:
    """Histories of the six post-list tables keyed on post id; versions per table."""
    bases = base_tables(spark, root, "job")
    hist = {e: list_history(spark, root, e, b, "id") for e, b in bases.items()}
    return _history_summary(hist, "id")


def api_company_history(spark: SparkSession, root: str) -> DataFrame:
    """Histories of the company table and its three list tables keyed on company id."""
    bases = {**base_tables(spark, root, "company"), **base_tables(spark, root, "company_lists")}
    hist = {e: list_history(spark, root, e, b, "companyId") for e, b in bases.items()}
    return _history_summary(hist, "companyId")


def places(spark: SparkSession, root: str) -> DataFrame:
    """Every address of the feed with the key of its place, a digest of all parts of the parsed address, and the parts that reports show.

    The key is NULL for an address without any part; differently written addresses with equal parts have one.
    """
    def build(path: str) -> None:
        g = F.col("Geocode")
        known = F.coalesce(*[F.when(g[f].isNotNull(), True) for f in GEOCODE.fieldNames()])
        geocodes(spark, root).select(
            "AddressKey", F.when(known, F.unhex(F.md5(F.to_json(g, {"ignoreNullFields": "false"})))).alias("PlaceKey"),
            g["formatted_address"].alias("FormattedAddress"), g["place_id"].alias("PlaceId"),
            g["geometry"]["location_type"].alias("LocationType"),
            g["geometry"]["location"]["lat"].try_cast("double").alias("Latitude"),
            g["geometry"]["location"]["lng"].try_cast("double").alias("Longitude")).write.mode("overwrite").parquet(path)
    return workspace.materialize(spark, root, "places", build)


def _offices(locations: str) -> Column:
    """A post's locations; one without any value is NULL."""
    fields = ["id", "comment", "founded", "teamSize", "address"]
    return F.transform(locations, lambda x: F.when(
        F.coalesce(*[F.when(x[f].isNotNull(), True) for f in fields]), F.struct(*[x[f].alias(f) for f in fields])))


def api_locations_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the posts' office locations, one row for each version and office.

    Each day is merged with one column per office slot; a day whose longest
    list is longer adds columns.  Active ids are checked against the day's.  A
    version without offices has one row without a slot.  The merges compare and
    store the keys of places, which stand for all parts of an address; the parts
    are joined at the end.
    """
    prepare(spark)
    clean = api.posts_clean(spark, root)
    widths = {r[0]: max(1, r[1] or 0) for r in clean.groupBy("snapshot_date").agg(F.max(F.size("locations"))).collect()}
    known = places(spark, root)
    keys = known.select("AddressKey", F.col("PlaceKey").alias("Geocode"))
    store = HistoryStore(spark, workspace.table_path(spark, root, "api_locations_history"), ["id"])
    for day in sorted(widths):
        posts = clean.where(F.col("snapshot_date") == F.lit(day)).select("id", "companyId", "postedAt", "locations")
        posts = nested.join_list_geocodes(posts, "locations", keys).withColumn("o", _offices("locations"))
        slots = [F.get("o", F.lit(i)).alias(f"location_{i}") for i in range(widths[day])]
        store.apply(posts.select("id", "companyId", "postedAt", *slots), load_datetime(day), unique=True)
    history = store.read()
    offices = F.array_compact(F.array(*[
        F.when(F.col(f"location_{i}").isNotNull(), F.struct(F.lit(i).alias("Slot"), F.col(f"location_{i}").alias("o")))
        for i in range(max(widths.values()))]))
    rows = history.select("id", "companyId", F.explode_outer(offices).alias("s"), "IsActive", "StartDate", "EndDate")
    office, shown = F.col("s.o"), ["FormattedAddress", "PlaceId", "LocationType", "Latitude", "Longitude"]
    located = rows.withColumn("PlaceKey", office["address"]).join(
        known.where("PlaceKey IS NOT NULL").select("PlaceKey", *shown).distinct(), "PlaceKey", "left")
    return located.select(
        "id", "companyId", F.col("s.Slot").alias("Slot"), office["id"].alias("LocationId"), office["comment"].alias("Comment"),
        office["founded"].alias("Founded"), office["teamSize"].alias("TeamSize"), *shown, "IsActive", "StartDate", "EndDate")
