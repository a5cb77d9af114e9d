"""Values of base tables, dimensions and reports, read from the raw rows and pages in plain Python."""

import calendar
import datetime as dt
import html
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirescope.plans import api, api_lists, board_reports, boards
from hirescope.plans import warehouse as W
from hirescope.sources import io
from hirescope.sources.schemas import API_POST_ROW

POSTS_SOURCE = "Noblehire.io"


@pytest.fixture(scope="module")
def posts(small):
    """The landed post of each (day, id)."""
    return {(r["snapshot_date"], r["id"]): r for r in pq.read_table(f"{small}/api_posts.parquet").to_pylist()}


@pytest.fixture(scope="module")
def pages(small):
    return pq.read_table(f"{small}/board_pages.parquet").to_pylist()


def stripped(text):
    return text and re.sub("<[^<>]*>", "", text).replace("&nbsp;", "").replace("&amp;", "")


def whole(value):
    """Text or number as an int that fits 32 bits, or None."""
    try:
        value = int(str(value).strip())
    except ValueError:
        return None
    return value if -2**31 <= value < 2**31 else None


def answer(text):
    """A geocoder answer; broken ones are empty."""
    try:
        return json.loads(text or "") or {}
    except ValueError:
        return {}


def numbered(name, items, n):
    return {f"{name}{i}": items[i] if i < len(items or []) else None for i in range(n)}


def of(items, field):
    return [x and x[field] for x in items or []]


def team_size(text):
    if text is None:
        return "Other"
    text = text.replace(" ", "") if "-" in text else text
    if "-" in text:
        return text
    if not re.fullmatch(r"\s*\d+\s*", text):
        return "Not Available"
    n = int(text)
    return next((name for low, top, name in ((1, 10, "2-10"), (11, 50, "11-50"), (51, 200, "51-200"), (201, 1000, "201-1000")) if low <= n <= top), "1000+")


def place(loc):
    """Address text and coordinates of an office."""
    found = answer(loc["address"])
    text, geometry = found.get("formatted_address"), found.get("geometry") or {}
    if text and geometry.get("location_type") in ("ROOFTOP", "RANGE_INTERPOLATED", "GEOMETRIC_CENTER"):
        text = ",".join(text.split(",")[-2:])
    point = geometry.get("location") or {}
    return text, point.get("lat"), point.get("lng")


def junk(p):
    flags = ["businessTraveling", "customerFacing", "fullyRemote", "offeringStock"]
    ints = ["homeOfficeDays", "salaryMax", "salaryMin", "teamSizeMax", "teamSizeMin"]
    texts = ["homeOfficePer", "jobType", "mainDatabase", "primaryLanguage", "role", "salaryCurrency", "salaryPeriod", "secondaryLanguage",
             "secondaryPlatform", "seniority", "slug", "teamLeadName", "teamLeadRole", "title"]
    out = {f: p[f] for f in flags + texts} | {f: whole(p[f]) for f in ints}
    out |= {f: stripped(p[f]) for f in ("description", "productDescription")}
    return {f[0].upper() + f[1:]: v for f, v in out.items()}


def offices(p):
    out = {"CompanyId": p["companyId"]}
    for i in range(4):
        loc = p["locations"][i] if i < len(p["locations"] or []) else None
        text, lat, lng = place(loc) if loc else (None, None, None)
        out |= {f"LocationComment{i}": loc and loc["comment"], f"LocationFounded{i}": whole(loc["founded"]) if loc else None,
                f"LocationAddress{i}": text, f"Latitude{i}": lat, f"Longitude{i}": lng}
    return out


BY_POST = {
    "Activities": lambda p: numbered("Activities", of(p["activities"], "title"), 7)
    | numbered("ActivitiesTimePercent", [whole(x) for x in of(p["activities"], "timePercents")], 7),
    "Benefits": lambda p: numbered("Benefits", of(p["benefits"], "title"), 19),
    "HiringProcess": lambda p: numbered("HiringProcessSteps", p["hiringProcessSteps"], 6),
    "Junk": junk,
    "Location": offices,
    "Requirements": lambda p: numbered("Requirements", of(p["requirements"], "title"), 16),
    "Responsibilities": lambda p: numbered("Responsibilities", of(p["responsibilities"], "title"), 16),
    "Tools": lambda p: numbered("Tools", p["tools"], 16),
}
BY_COMPANY = {
    "Awards": lambda c: numbered("Awards", of(c["awards"], "title"), 9),
    "Company": lambda c: {"CompanyName": c["brand"], "Overview": c["overview"], "Product": c["product"], "IsPublic": c["public"],
                          "CompanySlug": c["slug"]},
    "Perks": lambda c: numbered("Perks", of(c["perks"], "text"), 15),
    "Values": lambda c: numbered("ValuesTitle", of(c["values"], "title"), 8) | numbered("ValuesText", of(c["values"], "text"), 8),
}


def same(a, b):
    """Equal values; coordinates are numbers on one side and text on the other."""
    if isinstance(b, (int, float)) and isinstance(a, str):
        return float(a) == float(b)
    return a == b


@pytest.mark.parametrize("name", [*BY_POST, *BY_COMPANY])
def test_dimension_says_of_each_day_what_the_feed_said(spark, small, posts, name):
    want = {}
    for (day, i), p in posts.items():
        key, row = (i, BY_POST[name](p)) if name in BY_POST else (p["company"]["id"], BY_COMPANY[name](p["company"]))
        want[day, key] = row
    days, seen = sorted({d for d, _ in want}), 0
    for r in W.dimension_table(spark, small, name).collect():
        assert r.SourceSystem == POSTS_SOURCE
        for day in days:
            at = dt.datetime(day.year, day.month, day.day, 5)
            if r.StartDate <= at and (r.EndDate is None or r.EndDate > at):
                expected = want[day, r[f"{name}Id"]]
                wrong = {c: (r[c], v) for c, v in expected.items() if not same(r[c], v)}
                assert not wrong, (day, r[f"{name}Id"])
                seen += 1
    assert seen == len(want)


def test_team_sizes_of_offices(spark, small, posts):
    got = W.dimension_table(spark, small, "Location").where("IsActive").collect()
    last = max(d for d, _ in posts)
    for r in got:
        for i, loc in enumerate((posts[last, r.LocationId]["locations"] or [])[:4]):
            if loc:
                assert r[f"LocationTeamSize{i}"] == team_size(loc["teamSize"]), loc["teamSize"]


def test_widened_post_lists_hold_the_feeds_values(spark, small, posts):
    tables = api_lists.base_tables(spark, small, "job")
    for entity, (column, fields) in api_lists.JOB_LISTS.items():
        rows = tables[entity].collect()
        assert len(rows) == len(posts), entity
        for r in rows:
            row, items = r.asDict(), posts[r.snapshot_date, r.id][column] or []
            want = {f"{column}_{i}" + (f"_{f}" if f else ""): x[f] if f else x for i, x in enumerate(items) for f in fields or [None]}
            got = {c: v for c, v in row.items() if c.startswith(f"{column}_") and v is not None}
            assert got == {c: v for c, v in want.items() if v is not None}, entity


def test_widened_company_lists_hold_the_feeds_values(spark, small, posts):
    companies = {(d, p["company"]["id"]): p["company"] for (d, _), p in posts.items()}
    tables = api_lists.base_tables(spark, small, "company_lists")
    for entity, (path, fields) in api_lists.COMPANY_LISTS.items():
        name = path.split(".")[1]
        rows = tables[entity].collect()
        assert len(rows) == len(companies), entity
        for r in rows:
            items = companies[r.snapshot_date, r.companyId][name] or []
            want = {f"company_{name}_{f}_{i}": x[f] for i, x in enumerate(items) for f in fields if x[f] is not None}
            assert {c: v for c, v in r.asDict().items() if c.startswith("company_") and v is not None} == want, entity


@pytest.mark.parametrize("group, entity, prefix", [("locations", "companyLocations", "locations"), ("company", "companyGeneral", "company_locations")])
def test_geocoded_offices_hold_the_feeds_values(spark, small, posts, group, entity, prefix):
    by_company = group == "company"
    want = {(d, p["company"]["id"] if by_company else i): p["company"]["locations"] if by_company else p["locations"] for (d, i), p in posts.items()}
    rows = api_lists.base_tables(spark, small, group)[entity].collect()
    assert len(rows) == len(want)
    for r in rows:
        for i, loc in enumerate(want[r.snapshot_date, r.companyId if by_company else r.id] or []):
            found = answer(loc["address"])
            box = ((found.get("geometry") or {}).get("viewport") or {}).get("northeast") or {}
            parts = found.get("address_components") or []
            at = f"{prefix}_{i}_"
            assert [r[at + f] for f in ("comment", "founded", "id", "teamSize")] == [loc[f] for f in ("comment", "founded", "id", "teamSize")]
            assert (r[at + "address_formatted_address"], r[at + "address_place_id"]) == (found.get("formatted_address"), found.get("place_id"))
            assert same(r[at + "address_viewport_northeast_latitude"], box.get("lat"))
            assert [r[f"{at}address_address_components_array_{k}_short_name"] for k in range(len(parts))] == [c["short_name"] for c in parts]


def listing_rows(pages):
    """Every listing of every page, by regular expressions."""
    out = set()
    for p in pages:
        if "salarylistings" not in p["url"]:
            continue
        day = p["fetched_at"].date()
        for item in re.findall(r'<ul class="listItem">(.*?)</ul>', p["html"], re.S):
            part = dict(re.findall(r'<li class="(c\d)">(.*?)</li>', item, re.S))
            link = re.search(r'<a href="([^"]*)">(.*?)</a>', part.get("c2", ""), re.S)
            lines = [x.strip() for x in html.unescape(re.sub("<[^>]*>", "", re.sub(r"<br ?/?>", "\n", part.get("c2", "")))).split("\n") if x.strip()]
            dated = re.search(r"(\d\d \w+), ([^,]+)", lines[-1]) if lines else None
            pay = re.search(r"Salary from: (\d+) to (\d+) BGN", part.get("c2", ""))
            offer = re.search(r'title="([^"]*)"', part.get("c1", ""))
            out.add((day, link and link[1].split("/")[6], link and html.unescape(link[2]), html.unescape(part["c4"]) if "c4" in part else None,
                     pay and int(pay[1]), pay and int(pay[2]), dated and dated[1], dated and dated[2].strip(), offer and offer[1]))
    return out


def test_listings_hold_the_pages_values(spark, small, pages):
    got = {tuple(r) for r in boards.listing_posts_base(spark, small).select(
        "snapshot_date", "JobId", "JobTitle", "Company", "MinSalary", "MaxSalary", "DatePosted", "Location", "JobOfferType").collect()}
    assert {r for r in got if r[6]} == {r for r in listing_rows(pages) if r[6]} and len(got) > 30


def within_eleven_months(day, as_of):
    month = as_of.month - 11 + 12 * (as_of.month <= 11)
    year = as_of.year - (as_of.month <= 11)
    first = dt.date(year, month, min(as_of.day, calendar.monthrange(year, month)[1]))
    return first < day < as_of


def test_labels_get_the_date_of_the_last_eleven_months(spark, small):
    months = {"bg": "ян фев мар апр май юни юли авг сеп окт ное дек".split(), "en": list(calendar.month_name)[1:]}
    cards = [(r.snapshot_date, r.Uploaded, r.DatePosted, "bg") for r in boards.resolve_card_dates(spark, small).collect()]
    listings = [(r.snapshot_date, r.DatePosted, r.ResolvedDate, "en") for r in boards.resolve_listing_dates(spark, small).collect()]
    resolved = 0
    for as_of, label, got, style in cards + listings:
        parts = (label or "").replace(".", "").strip().split(" ") if style == "bg" else (label or "").split(" ")
        want = None
        if len(parts) == 2 and parts[1] in months[style]:
            for year in (as_of.year, as_of.year - 1):
                day = dt.date(year, months[style].index(parts[1]) + 1, int(parts[0]))
                want = want or (day if within_eleven_months(day, as_of) else None)
        assert got == want, (as_of, label)
        resolved += want is not None
    assert resolved > 50


def test_posts_of_all_boards(spark, small, posts):
    want = set()
    for r in boards.resolve_card_dates(spark, small).collect():
        want.add((r.Link + r.Department, r.DatePosted, 1))
    for r in boards.resolve_listing_dates(spark, small).collect():
        want.add((r.JobId, r.ResolvedDate, 2))
    for (day, i), p in posts.items():
        posted = p["postedAt"]
        want.add((str(i), (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=posted)).date() if posted is not None else day - dt.timedelta(1), 3))
    got = [tuple(r) for r in board_reports.all_board_posts(spark, small).select("JobPostId", "DatePosted", "SourceSystemKey").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_page_urls_tell_what_a_page_is(spark, small):
    patterns = {"cards": r"https://devboard.example/company/jobs/(?P<Department>[^/]+)/\?_paged=(?P<PageNo>\d+)",
                "detail": r"https://devboard.example/job/.*",
                "facet": r"https://devboard.example/company/(?P<FacetCategory>[^/]+)/(?P<FacetValue>[^/]+)/\?_paged=(?P<PageNo>\d+)",
                "listings": r"https://salarylistings.example/.*page=(?P<PageNo>\d+)",
                "quote": r".*/quote/(?P<Symbol>[^/]+)", "coin": r".*/currencies/(?P<Coin>[^/]+)/"}
    fields = ["Department", "PageNo", "FacetCategory", "FacetValue", "Symbol", "Coin"]
    kinds = set()
    for r in board_reports.page_context(spark, small).collect():
        kind, found = next(((k, m) for k, p in patterns.items() if (m := re.fullmatch(p, r.url))), ("other", None))
        parts = found.groupdict() if found else {}
        assert (r.Kind, *[r[f] for f in fields]) == (kind, *[int(parts[f]) if f == "PageNo" and f in parts else parts.get(f) for f in fields])
        kinds.add(kind)
    assert kinds >= set(patterns)


def test_landed_json_reads_back_as_it_was(spark, small, tmp_path):
    landed = api.landed_posts(spark, small)
    day = landed.agg(F.max("snapshot_date")).first()[0]
    rows = landed.where(F.col("snapshot_date") == F.lit(day))
    folder = io.write_raw_json(rows, str(tmp_path), day)
    assert folder.endswith(f"/{day:%Y/%m/%d}")
    back = io.scan_json(spark, str(tmp_path), day, API_POST_ROW).select(*rows.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
    with pytest.raises(Exception, match="exist"):
        io.write_raw_json(rows, str(tmp_path), day)
    first = json.loads(next((tmp_path / f"{day:%Y/%m/%d}").glob("part-*")).read_text().splitlines()[0])
    assert first["id"] in {r.id for r in rows.select("id").collect()}
