"""Extraction jobs over tables of fetched pages.

Pages are classified from their URL with native expressions; only pages of
the wanted kind, with only the columns needed, reach Python.  HTML is parsed
on the executors inside ``mapInArrow`` (Arrow batches, one parse per page)
and every cleaning step after it is a native expression.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hirescope.functions import display_number
from hirescope.operators import html as _html

cloudpickle.register_pickle_by_value(_html)

# URL shapes of the page kinds, matched on the path (and query) of a fetched page.
CARDS_URL = r"/company/jobs/([^/?#]+)/?\?_paged=(\d+)"
DETAIL_URL = r"/job/[^/?#]+"
FACET_URL = r"/company/([^/?#]+)/([^/?#]+)/?\?_paged=(\d+)"
LISTINGS_URL = r"[?&]page=(\d+)"
QUOTE_URL = r"/quote/([^/?#]+)"
COIN_URL = r"/currencies/([^/?#]+)/?"


def _trim(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def page_context(pages: DataFrame, source_table: str | None = None) -> DataFrame:
    """What each page is, from its URL: kind, department, page number, facet, symbol or coin.

    Adds ``Kind`` (cards, detail, facet, listings, quote, coin or other) and
    the URL fields that apply; the others are NULL.
    """
    u = F.col("url")
    kind = (F.when(u.rlike(CARDS_URL), "cards").when(u.rlike(DETAIL_URL), "detail")
            .when(u.rlike(FACET_URL), "facet").when(u.rlike(LISTINGS_URL), "listings")
            .when(u.rlike(QUOTE_URL), "quote").when(u.rlike(COIN_URL), "coin").otherwise("other"))
    k = F.col("Kind")

    def field(of: str, pattern: str, group: int) -> Column:
        return F.when(k == of, F.regexp_extract(u, pattern, group))

    cols = {
        "Department": field("cards", CARDS_URL, 1),
        "PageNo": F.coalesce(field("cards", CARDS_URL, 2), field("facet", FACET_URL, 3),
                             field("listings", LISTINGS_URL, 1)).try_cast("int"),
        "FacetCategory": field("facet", FACET_URL, 1),
        "FacetValue": field("facet", FACET_URL, 2),
        "Symbol": field("quote", QUOTE_URL, 1),
        "Coin": field("coin", COIN_URL, 1),
    }
    pages = pages.withColumn("Kind", kind)
    out = pages.withColumns(cols)
    if source_table is not None:
        out = out.withColumn("SourceTable", F.lit(source_table))
    return out


def crawl_pages(pages: DataFrame, kind: str, once_per_day: bool = False) -> DataFrame:
    """Pages of one kind with their crawl day (UTC date of ``fetched_at``).

    ``once_per_day`` keeps one fetch per URL and day (the earliest page id),
    for pages whose repeated fetches must not count twice.
    """
    ctx = page_context(pages).where(F.col("Kind") == kind)
    ctx = ctx.withColumn("snapshot_date", F.to_date(F.col("fetched_at")))
    if once_per_day:
        first = (ctx.groupBy("url", "snapshot_date")
                 .agg(F.min_by(F.struct(*[c for c in ctx.columns if c not in ("url", "snapshot_date")]),
                               F.col("page_id")).alias("_p")))
        ctx = first.select("url", "snapshot_date", "_p.*")
    return ctx


def _map_records(pages: DataFrame, kind: str, keep: list[str], fields: T.StructType, per_page: bool = False) -> DataFrame:
    keep_schema = [pages.schema[c] for c in keep]
    schema = T.StructType(keep_schema + list(fields.fields))
    arrow_schema = to_arrow_schema(schema)
    body = _html.per_page_batches if per_page else _html.explode_batches
    fn = functools.partial(body, kind=kind, keep=keep, fields=fields.fieldNames(), schema=arrow_schema)
    cols = list(dict.fromkeys(keep + ["html"] + (["Kind"] if per_page and kind is None else [])))
    return pages.select(*cols).mapInArrow(fn, schema)


CARD_FIELDS = T.StructType([T.StructField(n, T.StringType()) for n in
                            ("title", "company", "location", "uploaded", "salary", "link")])


def extract_job_cards(pages: DataFrame) -> DataFrame:
    """One row per job card: title, company, location, uploaded, salary text, link, department.

    A missing field is ``Unknown``; the salary is the badge text before
    ``лв.`` (keeping its trailing space).
    """
    cards = crawl_pages(pages, "cards").withColumnRenamed("Department", "department")
    return _map_records(cards, "cards", ["snapshot_date", "page_id", "department"], CARD_FIELDS)


def extract_job_descriptions(pages: DataFrame) -> DataFrame:
    """(snapshot_date, Link, JobDescription) for each detail page holding a listing block."""
    details = crawl_pages(pages, "detail", once_per_day=True)
    fields = T.StructType([T.StructField("JobDescription", T.StringType())])
    out = _map_records(details, "detail", ["snapshot_date", "url"], fields)
    return out.select("snapshot_date", F.col("url").alias("Link"), "JobDescription")


# Facet values as the company profile stores them, from the URL value.
def facet_value(category: Column, value: Column) -> Column:
    """Stored facet value: ``employees_<v>`` for employee counts, ``dni_<n>`` for paid leave."""
    return (F.when(category == "it-employees", F.concat(F.lit("employees_"), value))
            .when(category == "paid-leave", F.concat(F.lit("dni_"), F.regexp_replace(value, r"-dni$", "")))
            .otherwise(value))


def extract_company_facets(pages: DataFrame) -> DataFrame:
    """One row per company link on facet pages: day, company, category, stored value, premium flag.

    Each URL counts once per crawl day; a company linked twice on a page gives two rows.
    """
    facets = crawl_pages(pages, "facet", once_per_day=True)
    fields = T.StructType([T.StructField("Company", T.StringType()), T.StructField("IsPremium", T.BooleanType())])
    out = _map_records(facets, "facet", ["snapshot_date", "FacetCategory", "FacetValue"], fields)
    return out.select(
        "snapshot_date", "Company", F.col("FacetCategory").alias("Category"),
        facet_value(F.col("FacetCategory"), F.col("FacetValue")).alias("FacetValue"), "IsPremium")


def flag_premium_companies(facet_rows: DataFrame) -> DataFrame:
    """Location facet companies per day as ``premium`` or ``non-premium``.

    Premium if any link of that exact name on that location page that day is
    a premium link.  A keyed aggregation, so a company listed on many pages
    never meets a single task.
    """
    sel = facet_rows.where(F.col("Category") == "select")
    return (sel.groupBy("snapshot_date", "FacetValue", "Company")
            .agg(F.max(F.col("IsPremium").cast("int")).alias("p"))
            .select("snapshot_date", "FacetValue", "Company",
                    F.when(F.col("p") == 1, "premium").otherwise("non-premium").alias("Subscription")))


def count_page_results(pages: DataFrame) -> DataFrame:
    """Records on every card, facet and listing page; 0 for empty pages."""
    ctx = page_context(pages).where(F.col("Kind").isin("cards", "facet", "listings"))
    ctx = ctx.withColumn("snapshot_date", F.to_date(F.col("fetched_at")))
    keep = ["page_id", "snapshot_date", "Kind", "url", "Department", "PageNo", "FacetCategory", "FacetValue"]
    fields = T.StructType([T.StructField("Results", T.LongType())])
    return _map_records(ctx, None, keep, fields, per_page=True)


def pages_before_first_empty(counts: DataFrame, by: list[str]) -> DataFrame:
    """Per group: the first page with no results and the number of distinct pages before it.

    Repeated fetches of a page count once.  Without an empty page every page
    is kept and ``FirstEmptyPage`` is NULL.
    """
    first = counts.groupBy(*by).agg(F.min(F.when(F.col("Results") == 0, F.col("PageNo"))).alias("FirstEmptyPage"))
    pages = counts.select(*by, "PageNo").distinct()
    kept = (pages.join(first, by)
            .groupBy(*by, "FirstEmptyPage")
            .agg(F.count_if(F.col("FirstEmptyPage").isNull() | (F.col("PageNo") < F.col("FirstEmptyPage")))
                 .alias("PagesKept")))
    return kept.select(*by, F.col("FirstEmptyPage").cast("int"), F.col("PagesKept").cast("bigint"))


LISTING_FIELDS = T.StructType([
    T.StructField("JobOfferType", T.StringType()),
    T.StructField("JobLink", T.StringType()),
    T.StructField("JobTitle", T.StringType()),
    T.StructField("Company", T.StringType()),
    T.StructField("InfoLines", T.ArrayType(T.StringType())),
])


def extract_listing_rows(pages: DataFrame) -> DataFrame:
    """One row per listing item: offer type, link, title, company and its info lines."""
    listings = crawl_pages(pages, "listings", once_per_day=True)
    return _map_records(listings, "listings", ["snapshot_date", "page_id"], LISTING_FIELDS)


def _digits_only(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+$"), c).try_cast("int")


def extract_salary_range(rows: DataFrame, info_col: str = "InfoLines") -> DataFrame:
    """``MinSalary`` and ``MaxSalary`` from the second-last info line.

    Min: without ``Salary from:``, the text before the first ``to``.  Max:
    without ``BGN``, the text after the last ``to``.  Each trimmed and NULL
    unless all ASCII digits.
    """
    line = F.try_element_at(F.col(info_col), F.lit(-2))
    lo = _trim(F.substring_index(F.replace(line, F.lit("Salary from:"), F.lit("")), "to", 1))
    hi = _trim(F.substring_index(F.replace(line, F.lit("BGN"), F.lit("")), "to", -1))
    return rows.withColumns({"MinSalary": _digits_only(lo), "MaxSalary": _digits_only(hi)})


def extract_date_location(rows: DataFrame, info_col: str = "InfoLines") -> DataFrame:
    """``DatePosted`` and ``Location``: parts 0 and 1 of the last info line split on commas."""
    parts = F.split(F.try_element_at(F.col(info_col), F.lit(-1)), ",")
    return rows.withColumns({"DatePosted": _trim(F.get(parts, 0)), "Location": _trim(F.get(parts, 1))})


def extract_stock_quotes(pages: DataFrame) -> DataFrame:
    """(page_id, Symbol, Price, Change, QuotedAt) per quote page; price and change as text."""
    quotes = page_context(pages).where(F.col("Kind") == "quote")
    fields = T.StructType([T.StructField("Price", T.StringType()), T.StructField("Change", T.StringType())])
    out = _map_records(quotes, "quote", ["page_id", "Symbol", "fetched_at"], fields, per_page=True)
    return out.select("page_id", "Symbol", "Price", "Change", F.col("fetched_at").alias("QuotedAt"))


def extract_coin_stats(pages: DataFrame) -> DataFrame:
    """Eight numbers per coin page, read from the statistics block's cells by position."""
    coins = page_context(pages).where(F.col("Kind") == "coin")
    fields = T.StructType([T.StructField("cells", T.ArrayType(T.StringType())),
                           T.StructField("spans", T.ArrayType(T.StringType()))])
    out = _map_records(coins, "coin", ["page_id", "Coin", "fetched_at"], fields, per_page=True)
    def cell(i: int) -> Column:
        return F.get(F.col("cells"), i)

    def span(i: int) -> Column:
        return F.get(F.col("spans"), i)

    low_high = F.split(cell(2), "/")
    return out.select(
        "page_id", "Coin", F.col("fetched_at").alias("FetchedAt"),
        display_number(cell(0)).alias("Price"),
        display_number(span(2), signed=True).alias("Change24h"),
        display_number(F.get(low_high, 0)).alias("Low24h"),
        display_number(F.get(low_high, 1)).alias("High24h"),
        display_number(span(7)).alias("Volume24h"),
        display_number(cell(4)).alias("VolumeMarketCap"),
        display_number(F.replace(cell(5), F.lit("%"), F.lit(""))).alias("Dominance"),
        display_number(F.replace(cell(6), F.lit("#"), F.lit(""))).try_cast("int").alias("Rank"),
    )
