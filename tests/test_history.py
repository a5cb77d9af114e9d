import datetime as dt
import random

import pytest

from hirescope.operators.history import (
    dense_number,
    id_ranges,
    load_audit,
    scd2_bootstrap,
    scd2_merge,
    scd2_rebuild,
    scd2_set_day,
)
from hirescope.plans.store import HistoryStore

SCHEMA = "k bigint, v string, IngestionDate timestamp"


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 5, tzinfo=dt.timezone.utc)


def naive(x):
    return None if x is None else x.replace(tzinfo=None)


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2], r[3] is None, r[3] or dt.datetime.min))


def model(snapshots: list[dict[int, str | None]], close_missing: bool = True):
    """Reference semantics, one load at a time, in plain Python."""
    versions = []  # [k, v, start, end]
    for i, snap in enumerate(snapshots, start=1):
        now = t(i)
        active = {row[0]: row for row in versions if row[3] is None}
        for k, row in active.items():
            if k in snap:
                if snap[k] != row[1]:
                    row[3] = now
            elif close_missing:
                row[3] = now
        still = {row[0] for row in versions if row[3] is None}
        for k, v in snap.items():
            if k not in still:
                versions.append([k, v, now, None])
    return ordered((k, v, naive(s), naive(e)) for k, v, s, e in versions)


def merged(spark, snapshots, close_missing=True):
    hist = None
    for i, snap in enumerate(snapshots, start=1):
        df = spark.createDataFrame([(k, v, naive(t(i))) for k, v in snap.items()], SCHEMA)
        if hist is None:
            hist = scd2_bootstrap(df, t(i))
        else:
            hist = scd2_merge(hist, df, ["k"], t(i), close_missing=close_missing)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return ordered((r.k, r.v, r.StartDate, r.EndDate) for r in hist.collect())


def rebuilt(spark, snapshots, close_missing=True):
    rows = [(naive(t(i)).date(), k, v, naive(t(i))) for i, snap in enumerate(snapshots, start=1) for k, v in snap.items()]
    df = spark.createDataFrame(rows, "snapshot_date date, k bigint, v string, IngestionDate timestamp")
    days = spark.createDataFrame([(naive(t(i)).date(),) for i in range(1, len(snapshots) + 1)], "snapshot_date date")
    lt = "make_timestamp(year(snapshot_date), month(snapshot_date), day(snapshot_date), 5, 0, 0, 'UTC')"
    out = scd2_rebuild(df, ["k"], close_missing=close_missing, load_time=lt, days=days)
    return ordered((r.k, r.v, r.StartDate, r.EndDate) for r in out.collect())


FOUR_LOADS = [
    {1: "a", 2: "b", 3: "c"},
    {1: "a", 2: "B", 4: "d"},
    {1: "a", 2: "BB", 3: "c", 4: None},
    {1: "a", 2: "BB", 3: "c", 4: None},
]


def test_four_load_scenario(spark):
    expected = [
        (1, "a", naive(t(1)), None),
        (2, "B", naive(t(2)), naive(t(3))),
        (2, "BB", naive(t(3)), None),
        (2, "b", naive(t(1)), naive(t(2))),
        (3, "c", naive(t(1)), naive(t(2))),
        (3, "c", naive(t(3)), None),
        (4, None, naive(t(3)), None),
        (4, "d", naive(t(2)), naive(t(3))),
    ]
    assert model(FOUR_LOADS) == ordered(expected)
    assert merged(spark, FOUR_LOADS) == model(FOUR_LOADS)
    assert rebuilt(spark, FOUR_LOADS) == model(FOUR_LOADS)


def test_upsert_keeps_missing_keys(spark):
    got = merged(spark, FOUR_LOADS, close_missing=False)
    assert [r for r in got if r[0] == 3] == [(3, "c", naive(t(1)), None)]
    assert got == model(FOUR_LOADS, close_missing=False)
    assert rebuilt(spark, FOUR_LOADS, close_missing=False) == model(FOUR_LOADS, close_missing=False)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_snapshots_merge_rebuild_and_model_agree(spark, seed):
    rng = random.Random(seed)
    snapshots = []
    for _ in range(5):
        keys = rng.sample(range(1, 9), rng.randint(0, 8))
        snapshots.append({k: rng.choice(["x", "y", None]) for k in keys})
    for close in (True, False):
        want = model(snapshots, close)
        assert merged(spark, snapshots, close) == want
        assert rebuilt(spark, snapshots, close) == want


def test_merge_keys_that_concatenate_alike_stay_apart(spark):
    a = spark.createDataFrame([("ab", "c", "v", None), ("a", "bc", "w", None)],
                              "x string, y string, v string, IngestionDate timestamp")
    hist = scd2_bootstrap(a, t(1))
    out = scd2_merge(hist, a, ["x", "y"], t(2))
    assert out.count() == 2


def test_history_store_restart_and_order(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "h"), ["k"], surrogate_key="SK")
    for i, snap in enumerate(FOUR_LOADS, start=1):
        df = spark.createDataFrame([(k, v, naive(t(i))) for k, v in snap.items()], SCHEMA)
        assert not store.apply(df, t(i)).skipped
    again = spark.createDataFrame([(1, "a", naive(t(4)))], SCHEMA)
    assert store.apply(again, t(4)).skipped
    with pytest.raises(ValueError):
        store.apply(again, t(2) - dt.timedelta(hours=1))
    hist = store.read()
    got = ordered((r.k, r.v, r.StartDate, r.EndDate) for r in hist.collect())
    assert got == model(FOUR_LOADS)
    keys = [r.SK for r in hist.orderBy("StartDate", "k").collect()]
    assert keys == list(range(1, len(keys) + 1))
    assert store.load_stats(int(t(2).timestamp())) == (2, 2)


def test_store_rejects_repeated_keys(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "h"), ["k"])
    df = spark.createDataFrame([(1, "a", None), (1, "b", None)], SCHEMA)
    with pytest.raises(Exception):
        store.apply(df, t(1))


def test_dense_number_matches_row_number(spark):
    rows = [(g, i) for g in (1, 2, 3) for i in random.Random(5).sample(range(10_000_000), 50)]
    df = spark.createDataFrame(rows, "g int, id bigint")
    got = dense_number(df, "n", "g", "id", start=100, cuts=id_ranges(df, "id", 20))
    want = {(g, i): n for n, (g, i) in enumerate(sorted(rows), start=101)}
    assert {(r.g, r.id): r.n for r in got.collect()} == want


def test_load_audit_counts_open_and_close(spark):
    hist = spark.createDataFrame(
        [(1, naive(t(1)), naive(t(2))), (1, naive(t(2)), None)], "k bigint, StartDate timestamp, EndDate timestamp")
    times = spark.createDataFrame([(naive(t(i)),) for i in (1, 2, 3)], "LoadTime timestamp")
    got = sorted(tuple(r) for r in load_audit(hist, times).collect())
    assert got == [(naive(t(1)), 1, 0), (naive(t(2)), 1, 1), (naive(t(3)), 0, 0)]


def test_merge_plan_has_one_join(spark):
    a = spark.createDataFrame([(1, "a", None)], SCHEMA)
    plan = scd2_merge(scd2_bootstrap(a, t(1)), a, ["k"], t(2))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") <= 1
    assert "Python" not in plan


def test_new_column_opens_versions_only_where_it_has_a_value(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "h"), ["k"])
    first = spark.createDataFrame([(1, "a", None), (2, "b", None)], SCHEMA)
    store.apply(first, t(1))
    second = spark.createDataFrame([(1, "a", None, "new"), (2, "b", None, None)],
                                   "k bigint, v string, IngestionDate timestamp, extra string")
    store.apply(second, t(2))
    hist = store.read()
    assert "extra" in hist.columns
    rows = ordered((r.k, r.extra, r.StartDate, r.EndDate) for r in hist.collect())
    assert rows == ordered([(1, None, naive(t(1)), naive(t(2))), (1, "new", naive(t(2)), None),
                            (2, None, naive(t(1)), None)])


def test_changed_column_type_is_refused(spark):
    from hirescope.operators.history import evolve_schema

    a = spark.createDataFrame([(1, "x")], "k bigint, v string")
    b = spark.createDataFrame([(1, 2)], "k bigint, v bigint")
    with pytest.raises(TypeError):
        evolve_schema(a, b)


@pytest.mark.parametrize("ids", [range(1, 401), [7 ** k % (1 << 62) for k in range(400)], [5] * 400])
def test_ranges_hold_few_rows_wherever_ids_lie(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    cuts = id_ranges(df, "id", 50)
    sizes = [sum(a <= i < b for i in set(ids)) for a, b in zip([float("-inf"), *cuts], [*cuts, float("inf")])]
    assert sum(sizes) == len(set(ids)) and max(sizes) <= 60
    assert id_ranges(df, "id", 400) == []


def frame(spark, snap, day):
    return spark.createDataFrame([(k, v, naive(t(day))) for k, v in snap.items()], SCHEMA)


@pytest.mark.parametrize("seed", range(4))
def test_a_corrected_day_gives_the_history_of_all_days(spark, seed):
    rng = random.Random(seed)
    loads = [{k: rng.choice(["a", "b", None]) for k in range(60) if rng.random() < 0.7} for _ in range(5)]
    day = rng.choice([1, 2, 3, 4, 5])
    for known in (None, {k: rng.choice(["a", "b", None]) for k in range(60) if rng.random() < 0.5}):  # the day was missed, or other rows came first
        hist, times = None, []
        for i, snap in enumerate(loads, start=1):
            snap = known if i == day else snap
            if snap is None:
                continue
            df = frame(spark, snap, i)
            hist = scd2_bootstrap(df, t(i)) if hist is None else scd2_merge(hist, df, ["k"], t(i))
            hist = spark.createDataFrame(hist.collect(), hist.schema)
            times.append(t(i))
        fixed = scd2_set_day(hist, frame(spark, loads[day - 1], day), ["k"], t(day), times)
        rows = fixed.collect()
        assert ordered((r.k, r.v, r.StartDate, r.EndDate) for r in rows) == model(loads)
        assert all(r.IngestionDate == r.StartDate and r.IsActive == (r.EndDate is None) for r in rows)
        again = scd2_set_day(spark.createDataFrame(rows, fixed.schema), frame(spark, loads[day - 1], day), ["k"], t(day), sorted({*times, t(day)}))
        assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_store_with_a_corrected_day_goes_on(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "gap"), ["k"])
    for i in (1, 3):
        store.apply(frame(spark, FOUR_LOADS[i - 1], i), t(i))
    fixed = store.correct_day(frame(spark, FOUR_LOADS[1], 2), t(2), str(tmp_path / "whole"))
    fixed.apply(frame(spark, FOUR_LOADS[3], 4), t(4))
    assert ordered((r.k, r.v, r.StartDate, r.EndDate) for r in fixed.read().collect()) == model(FOUR_LOADS)
    plain = HistoryStore(spark, str(tmp_path / "plain"), ["k"])
    for i, snap in enumerate(FOUR_LOADS, start=1):
        plain.apply(frame(spark, snap, i), t(i))
    assert [fixed.load_stats(x) for x in fixed.loads()] == [plain.load_stats(x) for x in plain.loads()]


def test_active_versions_are_joined_where_they_lie(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "bucketed"), ["k"])
    store.apply(frame(spark, {k: "a" for k in range(100)}, 1), t(1))
    store.apply(frame(spark, {k: "a" for k in range(50, 120)}, 2), t(2))
    merge = scd2_merge(HistoryStore(spark, store.root, ["k"]).active(), frame(spark, {1: "b"}, 3), ["k"], t(3))
    plan = merge._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1  # the day's rows alone are shuffled


def test_ids_of_a_large_day_lie_in_several_ranges(spark):
    cuts = id_ranges(spark.range(200_000), "id")
    assert len(cuts) == 3 and all(abs(c - 50_000 * k) < 1_000 for k, c in enumerate(cuts, 1))


def test_a_snapshot_is_computed_once_for_a_load(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k bigint, v string").mapInArrow(counted, "k bigint, v string")
    store = HistoryStore(spark, str(tmp_path / "h"), ["k"], surrogate_key="n")
    store.apply(rows, t(1))
    assert seen.value == 3 and sorted(r.k for r in store.read().collect()) == [1, 2]


def test_merge_compares_the_values_of_a_key_once(spark):
    """A merge builds each key's versions once: wide or nested values are neither compared nor copied again."""
    day = spark.createDataFrame([(1, "a", naive(t(1)))], SCHEMA)
    plan = scd2_merge(scd2_bootstrap(day, t(1)), day, ["k"], t(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("<=>") == 1
