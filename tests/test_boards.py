"""Board jobs checked against brute-force readings of the same pages."""

import re
from collections import Counter

from pyspark.sql import functions as F

from hirescope.plans import board_reports, boards
from hirescope.sources import raw

CARD = re.compile(r'<div class="job-list-item"')
FACET = re.compile(r'<a class="mini-company-item[" ]')
LISTING = re.compile(r'<ul class="listItem"')


def test_page_counts_match_regex_counts(spark, small):
    pages = {r.page_id: r.html for r in raw.board_pages(spark, small).collect()}
    for r in board_reports.page_result_counts(spark, small).collect():
        pattern = {"cards": CARD, "facet": FACET, "listings": LISTING}[r.Kind]
        assert r.Results == len(pattern.findall(pages[r.page_id])), r.url


def test_card_rows_per_day_match_page_cards(spark, small):
    pages = raw.board_pages(spark, small).where(F.col("url").contains("/company/jobs/")).collect()
    links = Counter()
    for p in pages:
        for href in re.findall(r'class="overlay-link ab-trigger" href="([^"]+)"', p.html):
            dept = re.search(r"/company/jobs/([^/?#]+)", p.url).group(1)
            links[(p.fetched_at.date(), href, dept)] += 1
    base = boards.card_posts_base(spark, small).where(F.col("Link") != "Unknown")
    got = {(r.snapshot_date, r.Link, r.Department) for r in base.collect()}
    assert got == set(links)


def test_premium_flag_is_any_premium_link(spark, small):
    facets = boards.company_facets(spark, small).where(F.col("Category") == "select").collect()
    want = {}
    for r in facets:
        key = (r.snapshot_date, r.FacetValue, r.Company)
        want[key] = want.get(key, False) or r.IsPremium
    got = {(r.snapshot_date, r.FacetValue, r.Company): r.Subscription == "premium"
           for r in boards.premium_companies(spark, small).collect()}
    assert got == want


def test_profile_counts_equal_facet_rows(spark, small):
    facets = boards.company_facets(spark, small).where(F.col("Company").isNotNull()).collect()
    counts = Counter((r.snapshot_date, r.Company, boards.facet_column(r.FacetValue)) for r in facets)
    for r in boards.company_profile_base(spark, small).collect():
        for col in boards.PROFILE_COUNTS:
            assert r[col] == (counts.get((r.snapshot_date, r.Company, col)) or None)


def test_first_empty_page(spark, small):
    counts = board_reports.page_counts(spark, small).where(F.col("Kind") == "cards").collect()
    by = {}
    for r in counts:
        by.setdefault((r.snapshot_date, r.Department), {})[r.PageNo] = r.Results
    got = {(r.snapshot_date, r.Listing): (r.FirstEmptyPage, r.PagesKept)
           for r in board_reports.pages_before_first_empty(spark, small).where(F.col("Listing") != "listings").collect()}
    for key, pages in by.items():
        empty = [p for p, n in pages.items() if n == 0]
        first = min(empty) if empty else None
        kept = len([p for p in pages if first is None or p < first])
        assert got[key] == (first, kept)


def test_board_histories_equal_one_pass_rebuild(spark, small):
    from hirescope.operators.history import scd2_rebuild
    from hirescope.plans.common import load_time_sql

    cases = [
        (boards.card_posts_history, boards.card_posts_base, ["Link", "Department"]),
        (boards.listing_posts_history, boards.listing_snapshots, ["JobId"]),
        (boards.company_profile_history, boards.company_profile_base, ["Company"]),
    ]
    for history, base, keys in cases:
        daily = history(spark, small)
        rebuilt = scd2_rebuild(base(spark, small), keys, load_time=load_time_sql()).select(*daily.columns)
        assert daily.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(daily).count() == 0, history.__name__
