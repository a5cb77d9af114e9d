"""The two HTML job boards: card posts, job descriptions, company facets and listings.

Extraction (the only Python step) runs once per input and is stored by crawl
day; every base table, history and report reads the stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.functions import date_labels, row_hash_key, url_segment
from hirescope.operators import extract as X
from hirescope.operators.quality import duplicate_keys, raise_if_any
from hirescope.operators.relational import add_lineage, normalize_names, pivot_counts
from hirescope.plans.common import SOURCE_CARDS, SOURCE_LISTINGS, distinct_days, load_datetime, load_time, prepare
from hirescope.plans.store import HistoryStore
from hirescope.sources import raw

CARD_COLUMNS = ["Company", "Department", "Link", "Location", "Salary", "Title", "Uploaded", "Source", "IngestionDate"]
LISTING_COLUMNS = ["JobId", "JobLink", "Company", "JobTitle", "Location", "MaxSalary", "MinSalary", "DatePosted",
                   "JobOfferType", "Source", "IngestionDate"]

# Stored facet values of the company profile, in column order: locations,
# headquarters, IT employee counts, company activity, paid leave, work hours.
FACET_VALUES = [
    "locationsofia", "locationplovdiv", "locationvarna", "locationburgas", "locationruse",
    "v-balgaria", "v-chuzhbina",
    "employees_1-9", "employees_10-30", "employees_31-70", "employees_70",
    "produktovi-kompanii", "it-konsultirane", "survis-kompanii", "vnedrjavane-na-softuerni-sistemi",
    "dni_20", "dni_21-25", "dni_25",
    "iztsyalo-guvkavo", "chastichno-guvkavo", "fiksirano",
]


def facet_column(value: str) -> str:
    """Profile column name of a stored facet value: ``-`` to ``_`` then title case."""
    return value.replace("-", "_").title()


PROFILE_COUNTS = [facet_column(v) for v in FACET_VALUES]


def _stored(spark: SparkSession, root: str, name: str, build_df) -> DataFrame:
    def build(path: str) -> None:
        build_df().write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    return workspace.materialize(spark, root, name, build)


# --- job cards -----------------------------------------------------------

def extracted_cards(spark: SparkSession, root: str) -> DataFrame:
    """Raw card records of every card page, stored by crawl day."""
    prepare(spark)
    return _stored(spark, root, "cards_extracted", lambda: X.extract_job_cards(raw.board_pages(spark, root)))


def card_rows(spark: SparkSession, root: str) -> DataFrame:
    """Card rows before the key check: title-cased names, lineage, whole-row duplicates removed."""
    cards = extracted_cards(spark, root).drop("page_id")
    named = normalize_names(cards, "title").withColumnRenamed("Snapshot_Date", "snapshot_date")
    lined = add_lineage(named, SOURCE_CARDS, load_time("snapshot_date"))
    return lined.select("snapshot_date", *CARD_COLUMNS).distinct()


def card_key_check(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """(Link, Department) keys repeated within a day after whole-row deduplication."""
    dup = duplicate_keys(card_rows(spark, root), ["snapshot_date", "Link", "Department"])
    if fail:
        raise_if_any(dup, "repeated card key (Link, Department)")
    return dup.select("snapshot_date", "Link", "Department", F.col("Count").cast("bigint"))


def card_posts_base(spark: SparkSession, root: str) -> DataFrame:
    """Daily base table of card posts, unique on (Link, Department) per day, stored by day."""
    def build() -> DataFrame:
        rows = card_rows(spark, root)
        card_key_check(spark, root, fail=True)
        return rows
    return _stored(spark, root, "card_posts_base", build).select("snapshot_date", *CARD_COLUMNS)


def card_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Description text of each fetched job detail page, per crawl day."""
    prepare(spark)
    return X.extract_job_descriptions(raw.board_pages(spark, root)).distinct()


def card_row_hash(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 hash key of every base card row's content; fails on a NULL content column."""
    base = card_posts_base(spark, root)
    cols = ["Company", "Department", "Link", "Location", "Salary", "Title", "Uploaded", "Source"]
    out = base.select("snapshot_date", "Link", "Department", row_hash_key(cols).alias("RowHash"))
    raise_if_any(out.where(F.col("RowHash").isNull()), "NULL content column in card rows")
    return out


def trailing_calendar(days: DataFrame, style: str, months: int = 11, include_today: bool = False) -> DataFrame:
    """For each as-of day, every date strictly inside the trailing window with its label.

    ``days`` has one ``snapshot_date`` column; the result has at most about
    366 rows per as-of day, so its size follows the number of days, never the
    number of posts.
    """
    d = F.col("snapshot_date")
    last = d if include_today else F.date_sub(d, 1)
    cal = days.select("snapshot_date", F.explode(F.sequence(F.date_add(F.add_months(d, -months), 1), last)).alias("Date"))
    return cal.select("snapshot_date", "Date", date_labels("Date", style).alias("Label"))


def resolve_dates(rows: DataFrame, label: F.Column, style: str, out: str) -> DataFrame:
    """Give each row the date whose trailing-window label equals ``label``; NULL when none."""
    days = rows.select("snapshot_date").distinct()
    cal = trailing_calendar(days, style)
    keyed = rows.withColumn("_label", label)
    return (keyed.join(F.broadcast(cal), (keyed.snapshot_date == cal.snapshot_date) & (keyed._label == cal.Label), "left")
            .select(*[keyed[c] for c in rows.columns], cal.Date.alias(out)))


def resolve_card_dates(spark: SparkSession, root: str) -> DataFrame:
    """Full date of each card's Bulgarian day-month upload label, within the trailing eleven months."""
    base = card_posts_base(spark, root).select("snapshot_date", "Link", "Department", "Uploaded")
    label = F.regexp_replace(F.replace(F.col("Uploaded"), F.lit("."), F.lit("")), r"(?U)^\s+|\s+$", "")
    return resolve_dates(base, label, "bg", "DatePosted")


# --- company facets ------------------------------------------------------

def company_facets(spark: SparkSession, root: str) -> DataFrame:
    """Every company link on facet pages, with its category, stored value and premium flag."""
    prepare(spark)
    return _stored(spark, root, "company_facets", lambda: X.extract_company_facets(raw.board_pages(spark, root))) \
        .select("snapshot_date", "Company", "Category", "FacetValue", "IsPremium")


def premium_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies on location pages flagged premium or non-premium per day and location."""
    return X.flag_premium_companies(company_facets(spark, root))


def company_profile_base(spark: SparkSession, root: str) -> DataFrame:
    """One row per company and day with a count per facet value (NULL when none), stored by day.

    One pivot over the facet links with the 21 known values passed in, so no
    job is spent finding them and no joins stitch facets together.
    """
    def build() -> DataFrame:
        rows = company_facets(spark, root).where(F.col("Company").isNotNull())
        names = {v: facet_column(v) for v in FACET_VALUES}
        prof = pivot_counts(rows, ["snapshot_date", "Company"], "FacetValue", FACET_VALUES, names)
        return add_lineage(prof, SOURCE_CARDS, load_time("snapshot_date"))
    return _stored(spark, root, "company_profile_base", build).select(
        "snapshot_date", "Company", *[F.col(c).cast("bigint") for c in PROFILE_COUNTS], "Source", "IngestionDate")


# --- listings ------------------------------------------------------------

def listing_posts_base(spark: SparkSession, root: str) -> DataFrame:
    """Daily base table of the salary board's listings, with integer salaries and job ids."""
    prepare(spark)

    def build() -> DataFrame:
        rows = X.extract_listing_rows(raw.board_pages(spark, root))
        rows = X.extract_date_location(X.extract_salary_range(rows))
        rows = rows.withColumn("JobId", url_segment("JobLink", 6))
        rows = add_lineage(rows, SOURCE_LISTINGS, load_time("snapshot_date"))
        return rows.select("snapshot_date", *LISTING_COLUMNS).distinct()
    return _stored(spark, root, "listing_posts_base", build).select("snapshot_date", *LISTING_COLUMNS)


def resolve_listing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Full date of each listing's English day-month label, within the trailing eleven months."""
    base = listing_posts_base(spark, root).where(F.col("JobId").isNotNull()).select("snapshot_date", "JobId", "DatePosted")
    return resolve_dates(base, F.col("DatePosted"), "en", "ResolvedDate")


# --- histories -----------------------------------------------------------

def daily_history(spark: SparkSession, root: str, name: str, base: DataFrame, keys: list[str]) -> HistoryStore:
    """Load a history from a day-partitioned base table, one load per day in order."""
    def run() -> HistoryStore:
        store = HistoryStore(spark, workspace.table_path(spark, root, name), keys)
        for day in distinct_days(spark, root, name, base):
            snap = base.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
            store.apply(snap, load_datetime(day))
        return store
    return workspace.memo_value(spark, root, "store:" + name, run)


def card_posts_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of card posts keyed on (Link, Department)."""
    return daily_history(spark, root, "card_posts_history", card_posts_base(spark, root), ["Link", "Department"]).read()


def company_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of company profiles keyed on the company name."""
    return daily_history(spark, root, "company_profile_history", company_profile_base(spark, root), ["Company"]).read()


def listing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Listing base rows that can be keyed: NULL job ids are left out."""
    return listing_posts_base(spark, root).where(F.col("JobId").isNotNull())


def listing_posts_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of listings keyed on the job id."""
    return daily_history(spark, root, "listing_posts_history", listing_snapshots(spark, root), ["JobId"]).read()

