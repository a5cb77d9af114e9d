"""API jobs checked against brute-force computations over the same rows."""

import datetime as dt
import json
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.operators import nested
from hirescope.operators.history import scd2_rebuild
from hirescope.plans import api, api_lists, api_reports
from hirescope.plans.common import load_time_sql
from hirescope.sources.schemas import API_POST_ROW


def test_history_daily_merges_equal_one_pass_rebuild(spark, small):
    daily = api.api_posts_history(spark, small)
    rebuilt = scd2_rebuild(api.api_posts_base(spark, small), ["id"], load_time=load_time_sql()).drop("_load_index")
    a = daily.select(*daily.columns)
    b = rebuilt.select(*daily.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_history_equals_rebuild(spark, small):
    daily = api.api_posts_upsert_history(spark, small)
    rebuilt = scd2_rebuild(api.api_posts_base(spark, small), ["id"], close_missing=False,
                           load_time=load_time_sql()).drop("_load_index")
    assert daily.exceptAll(rebuilt.select(*daily.columns)).count() == 0


def test_approx_distinct_within_five_percent(spark, small):
    rows = api.landed_posts(spark, small).select("snapshot_date", "id", "tools").collect()
    tools, ids = defaultdict(set), defaultdict(set)
    for r in rows:
        ids[r.snapshot_date].add(r.id)
        for t in r.tools or []:
            if t is not None:
                tools[r.snapshot_date].add(t.strip().lower())
    for r in api_reports.approx_distinct_tools(spark, small).collect():
        assert abs(r.DistinctPosts - len(ids[r.snapshot_date])) <= 0.05 * len(ids[r.snapshot_date])
        assert abs(r.DistinctTools - len(tools[r.snapshot_date])) <= 0.05 * max(len(tools[r.snapshot_date]), 1)


def test_post_change_detection_against_python(spark, small):
    lists = api.posts_clean(spark, small).select("snapshot_date", "id", *api_reports.CHANGE_LIST_FIELDS)
    base = api.api_posts_base(spark, small).drop("IngestionDate").join(lists, ["snapshot_date", "id"]).collect()
    by_day = defaultdict(dict)
    for r in base:
        d = r.asDict()
        if d["company"]:
            d["company"] = {k: v if k not in ("awards", "perks", "values") or v is None else
                            [x and {n: y for n, y in x.asDict().items() if n != "icon"} for x in v]
                            for k, v in d["company"].asDict().items() if k != "images"}
        by_day[d.pop("snapshot_date")][d["id"]] = d
    days = sorted(by_day)
    want = set()
    for prev, cur in zip(days, days[1:]):
        for i in set(by_day[prev]) | set(by_day[cur]):
            if i not in by_day[prev]:
                want.add((cur, i, "new"))
            elif i not in by_day[cur]:
                want.add((cur, i, "removed"))
            else:
                want.add((cur, i, "unchanged" if by_day[prev][i] == by_day[cur][i] else "changed"))
    got = {tuple(r) for r in api_reports.post_change_detection(spark, small).collect()}
    assert got == want


def test_snapshot_row_counts_against_history(spark, small):
    hist = api.api_posts_history(spark, small).select("StartDate", "EndDate").collect()
    for r in api_reports.snapshot_row_counts(spark, small).collect():
        t = dt.datetime(r.snapshot_date.year, r.snapshot_date.month, r.snapshot_date.day, 5)
        assert r.TotalVersions == sum(1 for h in hist if h.StartDate <= t)
        assert r.ActiveVersions == sum(1 for h in hist if h.StartDate <= t and (h.EndDate is None or h.EndDate > t))


def test_geocode_fields_handle_broken_json(spark, small):
    out = api_reports.geocode_fields(spark, small)
    bad = out.where(F.col("FormattedAddress").isNull())
    assert bad.where(F.col("HasBounds").isNotNull() | F.col("Components").isNotNull()).count() == 0
    assert out.where(F.col("Latitude").isNotNull()).count() > 0


def test_tool_salary_summary_against_python(spark, small):
    import statistics

    clean = api.posts_clean(spark, small)
    last = max(r[0] for r in clean.select("snapshot_date").distinct().collect())
    posts = clean.where(F.col("snapshot_date") == last).collect()
    per_tool = defaultdict(dict)
    for p in posts:
        for t in p.tools or []:
            key = (t or "").strip().lower()
            if key:
                ok = p.salaryPeriod == "month" and p.salaryCurrency == "BGN" and (p.salaryMin or 0) > 0
                per_tool[key][p.id] = p.salaryMin if ok else None
    got = {r.Tool: r for r in api_reports.tool_salary_summary(spark, small).collect()}
    assert set(got) == set(per_tool)
    for tool, ids in per_tool.items():
        sal = [v for v in ids.values() if v is not None]
        assert got[tool].Posts == len(ids) and got[tool].WithSalary == len(sal)
        assert got[tool].MedianSalaryMin == (statistics.median(sal) if sal else None)


def test_list_history_takes_in_columns_like_daily_merges(spark, small, tmp_path):
    import os

    from hirescope import workspace
    from hirescope.plans import api_lists
    from hirescope.plans.common import load_datetime
    from hirescope.plans.store import HistoryStore

    bases = api_lists.base_tables(spark, small, "job")
    folder = workspace.table_path(spark, small, "base_jobTools")
    widths = {d: w["jobTools"] for d, w in api_lists._daily_widths(spark, small).items()}
    assert len(set(widths.values())) > 1
    store = HistoryStore(spark, str(tmp_path / "tools"), ["id"])
    for day in sorted(widths):
        snap = spark.read.parquet(os.path.join(folder, f"snapshot_date={day}"))
        assert len([c for c in snap.columns if c.startswith("tools_")]) == widths[day]
        store.apply(snap, load_datetime(day))
    daily = store.read()
    rebuilt = api_lists.list_history(spark, small, "jobTools", bases["jobTools"], "id").select(*daily.columns)
    assert daily.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(daily).count() == 0


def test_clean_day_matches_the_all_days_build(spark, small, tmp_path):
    days = api.api_days(spark, small)
    target = str(tmp_path / "base")
    for day in days[:2]:
        got = api.clean_day(spark, small, day, target)
        want = api.api_posts_base(spark, small).where(F.col("snapshot_date") == F.lit(day))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = api.clean_day(spark, small, days[0], target)
    assert spark.read.parquet(f"{target}/api_posts_base").count() == (
        api.api_posts_base(spark, small).where(F.col("snapshot_date").isin(days[:2])).count())
    assert again.count() > 0


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    """Two days of posts, made up for the tests: one gains an office, one has none, one leaves."""
    address = json.dumps({"formatted_address": "Main St 1", "place_id": "p1", "geometry": {"location": {"lat": 42.5, "lng": 23}}})
    first = {"id": 5, "address": address, "comment": None, "founded": "1999", "teamSize": "10"}
    second = {"id": 6, "address": "{broken", "comment": "new", "founded": None, "teamSize": None}
    empty = {"id": None, "address": "", "comment": None, "founded": None, "teamSize": None}
    a, b = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    company = {"id": 9, "brand": "A &amp; B", "awards": [{"icon": "i", "title": "t"}]}
    rows = [(1, a, [first]), (1, b, [first, second]), (2, a, None), (2, b, [empty]), (3, a, [first]), (4, a, []), (4, b, [])]
    posts = [{"id": i, "snapshot_date": d, "companyId": 9, "postedAt": 1, "title": "Cook", "locations": where,
              "company": {**company, "awards": [{"icon": str(d), "title": "t"}]}} for i, d, where in rows]
    folder = str(tmp_path_factory.mktemp("posts"))
    spark.createDataFrame(posts, API_POST_ROW).write.parquet(f"{folder}/api_posts.parquet")
    return folder


def test_locations_history_adds_offices(spark, two_days):
    got = sorted((r.id, r.StartDate.day, r.Slot is not None and r.Slot, r.LocationId, r.FormattedAddress, r.Latitude, r.IsActive)
                 for r in api_lists.api_locations_history(spark, two_days).collect())
    assert got == [(1, 1, 0, 5, "Main St 1", 42.5, False), (1, 2, 0, 5, "Main St 1", 42.5, True), (1, 2, 1, 6, None, None, True),
                   (2, 1, False, None, None, None, True), (3, 1, 0, 5, "Main St 1", 42.5, False), (4, 1, False, None, None, None, True)]


def test_locations_history_keeps_addresses_apart(spark, two_days):
    """Merges handle a key for each address, not its dozens of parts."""
    api_lists.api_locations_history(spark, two_days)
    stored = spark.read.option("mergeSchema", "true").parquet(workspace.table_path(spark, two_days, "api_locations_history"))
    assert stored.schema["location_0"].dataType["address"].dataType.simpleString() == "binary"


def test_places_are_told_apart_by_all_parts(spark, tmp_path):
    """Made-up addresses: two spellings of one answer, one that differs in a part no report shows, and broken ones."""
    texts = ['{"place_id": "a", "types": ["x"]}', '{"types":["x"],"place_id":"a"}', '{"place_id": "a", "types": ["y"]}', "{}", "{broken", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "address string")
    nested.geocode_dictionary(rows).write.parquet(str(tmp_path / "g"))
    with patch.object(api_lists, "geocodes", lambda *_: spark.read.parquet(str(tmp_path / "g"))):
        found = api_lists.places(spark, str(tmp_path))
        keys = {t: found.where(F.col("AddressKey") == F.unhex(F.md5(F.lit(t)))).first().PlaceKey for t in texts}
    assert keys[texts[0]] == keys[texts[1]] != keys[texts[2]] and None not in (keys[texts[0]], keys[texts[2]])
    assert [keys[t] for t in texts[3:]] == [None] * 3


def test_icons_do_not_change_a_post(spark, two_days):
    got = {r.id: r.Change for r in api_reports.post_change_detection(spark, two_days).collect()}
    assert got == {1: "changed", 2: "changed", 3: "removed", 4: "unchanged"}
    flat = api_reports.flatten_api_posts(spark, two_days).where("Family = 'post'")
    assert [r.title for r in flat.collect()] == ["Cook"] * 7


def test_backfilled_history_equals_the_plain_one(spark, small):
    want, got = api.api_posts_history(spark, small), api.backfill_missed_day(spark, small)
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    absent = api.backfill_missed_day(spark, small, dt.date(2020, 1, 1)).select(*want.columns)
    assert absent.exceptAll(want).count() == 0 and want.exceptAll(absent).count() == 0


def test_bitemporal_history_against_one_rebuild_for_each_load(spark, small):
    """Every load's belief, from a history built anew of the rows fetched so far."""
    got = [tuple(r) for r in api.api_posts_bitemporal(spark, small).select("id", "StartDate", "EndDate", "title", "KnownFrom", "KnownTo").collect()]
    landed = api.landed_posts(spark, small)
    days = sorted(r[0] for r in landed.select(F.to_date("fetched_at")).distinct().collect())
    for day in (days[0], days[4], days[-2], days[-1]):
        rows = landed.where(F.to_date("fetched_at") <= F.lit(day))
        base = api.base_api_posts(api.clean_snapshots(rows).drop("_conflict"))
        want = scd2_rebuild(base, ["id"], load_time=load_time_sql()).select("id", "StartDate", "EndDate", "title")
        now = dt.datetime(day.year, day.month, day.day, 5)
        held = [r[:4] for r in got if r[4] <= now and (r[5] is None or r[5] > now)]
        assert sorted(map(repr, held)) == sorted(repr(tuple(r)) for r in want.collect()), day


def test_bitemporal_corrections_leave_out_texts_but_see_their_changes(spark, tmp_path):
    """Two days of posts, made up for the test: only the description of the first post changes."""
    posts = [{"id": i, "snapshot_date": dt.date(2026, 5, day), "fetched_at": dt.datetime(2026, 5, day, 4), "postedAt": 1, "title": "Cook",
              "description": text} for i, day, text in ((1, 1, "old"), (1, 2, "new"), (2, 1, "same"), (2, 2, "same"))]
    spark.createDataFrame(posts, API_POST_ROW).write.parquet(str(tmp_path / "api_posts.parquet"))
    with patch.object(api, "scd2_set_day", wraps=api.scd2_set_day) as corrected:
        got = api.api_posts_bitemporal(spark, str(tmp_path)).where("KnownTo IS NULL").collect()
    assert sorted((r.id, r.StartDate.day, r.EndDate and r.EndDate.day) for r in got) == [(1, 1, 2), (1, 2, None), (2, 1, None)]
    history, snapshot = corrected.call_args.args[:2]
    assert "title" in history.columns and "description" not in [*history.columns, *snapshot.columns]


def test_each_distinct_address_is_parsed_once(spark, small):
    import pyarrow.parquet as pq

    texts = {loc["address"] for p in pq.read_table(f"{small}/api_posts.parquet").to_pylist()
             for loc in [*(p["locations"] or []), *(p["company"]["locations"] or [])] if loc and loc["address"] is not None}
    assert api_lists.geocodes(spark, small).count() == len(texts)
    for table in (api_reports.geocode_fields(spark, small), api_lists.locations_table(api.posts_clean(spark, small), api_lists._widths(spark, small),
                                                                                      api_lists.geocodes(spark, small))):
        assert "from_json" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_lists_keep_their_gaps_when_addresses_join(spark):
    from hirescope.operators import nested

    kind = "k int, locations array<struct<address string, comment string>>"  # made up for the test
    good = '{"place_id": "p"}'
    rows = [(1, [(good, "a"), None, ("{broken", "b"), (None, "c")]), (2, None), (3, []), (4, [(good, "a"), None, ("{broken", "b"), (None, "c")])]
    df = spark.createDataFrame(rows, kind)
    words = nested.geocode_dictionary(df.select(F.explode("locations").alias("l")).select("l.address"))
    got = {r.k: r.locations and [(x.comment, x.address and x.address.place_id) for x in r.locations]
           for r in nested.join_list_geocodes(df, "locations", words).collect()}
    full = [("a", "p"), (None, None), ("b", None), ("c", None)]
    assert got == {1: full, 2: None, 3: None, 4: full}


def test_repeated_addresses_and_lists_are_not_sorted(spark):
    from hirescope.operators import nested

    df = spark.createDataFrame([(1, "{}"), (2, "{}")], "k int, address string")
    assert "SortAggregate" not in nested.geocode_dictionary(df)._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_posts_are_shuffled(spark, tmp_path):
    day, other = dt.date(2026, 5, 4), dt.date(2026, 5, 5)
    rows = [(day, 1, 1, "a"), (day, 2, 1, "b"), (day, 2, 2, "b"), (day, 3, 1, "c"), (day, 3, 2, "d"), (other, 1, 1, "e"),
            (day, None, 1, "f"), (day, None, 2, "f"), (other, None, 1, None)]
    path = str(tmp_path / "landed")
    spark.createDataFrame(rows, "snapshot_date date, id long, page_no int, title string").coalesce(1).write.parquet(path)
    clean = api.clean_snapshots(spark.read.parquet(path)).withColumn("part", F.spark_partition_id())
    got = {(r.snapshot_date, r.id): (r.title, r._conflict, r.part == 0) for r in clean.collect()}
    assert got.pop((day, 3))[1:] == (True, False)
    # The file is read as one partition; rows that are shuffled come in others after it.
    assert got == {(day, 1): ("a", False, True), (day, 2): ("b", False, False), (other, 1): ("e", False, True),
                   (day, None): ("f", False, False), (other, None): (None, False, True)}
    assert clean.count() == 6
