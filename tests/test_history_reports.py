"""Reports over the post history, checked against plain-Python readings of the same rows."""

import datetime as dt
from collections import defaultdict

from hirescope.plans import api, api_reports

CUTOFF = dt.datetime(2026, 5, 9)


def _versions(spark, root):
    return api.api_posts_history(spark, root).collect()


def _tracked(row):
    d = row.asDict()
    for c in ("id", "IngestionDate"):
        d.pop(c)
    return d


def test_purge_keeps_open_and_late_versions(spark, small):
    hist = _versions(spark, small)
    want = sorted((r.id, r.StartDate) for r in hist if r.EndDate is None or r.EndDate >= CUTOFF)
    got = sorted((r.id, r.StartDate) for r in api.purge_closed_versions(spark, small).collect())
    assert got == want


def test_salary_changes_between_consecutive_versions(spark, small):
    by_id = defaultdict(list)
    for r in _versions(spark, small):
        by_id[r.id].append(r)
    want = set()
    for i, vs in by_id.items():
        vs.sort(key=lambda r: r.StartDate)
        for a, b in zip(vs, vs[1:]):
            if (a.salaryMin, a.salaryMax) != (b.salaryMin, b.salaryMax):
                want.add((i, b.StartDate, a.salaryMin, a.salaryMax, b.salaryMin, b.salaryMax))
    got = {tuple(r) for r in api_reports.salary_changes(spark, small).collect()}
    assert got == want


def test_post_lifetimes(spark, small):
    hist = _versions(spark, small)
    base = api.api_posts_base(spark, small).select("id", "snapshot_date").distinct().collect()
    days = sorted({r.snapshot_date for r in base})
    seen = defaultdict(set)
    for r in base:
        seen[r.id].add(days.index(r.snapshot_date))
    got = {r.id: r for r in api_reports.post_lifetimes(spark, small).collect()}
    for i, idx in seen.items():
        idx = sorted(idx)
        mine = [v for v in hist if v.id == i]
        r = got[i]
        assert r.FirstSeen == min(v.StartDate for v in mine)
        assert r.LastSeen == days[idx[-1]] and r.DaysListed == len(idx) and r.Versions == len(mine)
        assert r.Gaps == sum(1 for a, b in zip(idx, idx[1:]) if b - a > 1)
        assert r.IsOpen == any(v.IsActive for v in mine)


def test_load_audit(spark, small):
    hist = _versions(spark, small)
    got = {r.LoadTime: (r.Opened, r.Closed) for r in api_reports.history_load_audit(spark, small).collect()}
    for t, (opened, closed) in got.items():
        assert opened == sum(1 for v in hist if v.StartDate == t)
        assert closed == sum(1 for v in hist if v.EndDate == t)


def test_row_corrections_against_model(spark, small):
    base = api.api_posts_base(spark, small).collect()
    by_day = defaultdict(dict)
    for r in base:
        d = r.asDict()
        day = d.pop("snapshot_date")
        d.pop("IngestionDate")
        by_day[day][d["id"]] = d
    days = sorted(by_day)
    through = dt.date(2026, 5, 11)
    versions = []  # [id, values, start, end]
    for day in days:
        now = dt.datetime(day.year, day.month, day.day, 5)
        if day > through and all(d <= through for d in days if d < day):
            versions = [v for v in versions if not (v[3] is None and v[0] % 5 == 0)]
            for v in versions:
                if v[3] is None and v[1]["seniority"] is None:
                    v[1] = {**v[1], "seniority": "senior"}
        snap = by_day[day]
        active = {v[0]: v for v in versions if v[3] is None}
        for i, v in active.items():
            if i not in snap or snap[i] != v[1]:
                v[3] = now
        open_ids = {v[0] for v in versions if v[3] is None}
        versions += [[i, vals, now, None] for i, vals in snap.items() if i not in open_ids]
    want = sorted((v[0], v[2], v[3], v[1]["seniority"]) for v in versions)
    got = sorted((r.id, r.StartDate, r.EndDate, r.seniority) for r in api.history_row_corrections(spark, small).collect())
    assert got == want
