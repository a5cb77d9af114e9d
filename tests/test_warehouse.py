"""The star schema: one-pass builds equal the scheduled daily loads; the report equals its SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.operators.quality import DataQualityError
from hirescope.plans import api
from hirescope.plans import warehouse as W
from hirescope.plans.common import load_datetime
from hirescope.plans.sql import statement
from hirescope.sources.schemas import API_POST_ROW
from tests.oracle import assert_same


def test_market_overview_matches_sql(spark, small):
    assert_same(W.market_overview(spark, small), small, statement("market_overview"))


def test_rebuilt_tables_equal_daily_loads(spark, small):
    report = W.daily_warehouse_load(spark, small)
    assert report.where(F.col("Opened") < 0).count() == 0
    for spec in W.DIMENSIONS:
        rebuilt = W.dimension_table(spark, small, spec.name)
        daily = W.daily_store(spark, W.daily_root(spark, small), spec).read().select(*rebuilt.columns)
        assert rebuilt.exceptAll(daily).count() == 0, spec.name
        assert daily.exceptAll(rebuilt).count() == 0, spec.name
    fact = W.build_fact(spark, small)
    daily_fact = W.daily_fact_store(spark, W.daily_root(spark, small)).read().select(*fact.columns)
    assert fact.exceptAll(daily_fact).count() == 0 and daily_fact.exceptAll(fact).count() == 0
    opened = {r.TargetTable: r.Opened for r in report.groupBy("TargetTable").agg(F.sum("Opened").alias("Opened")).collect()}
    assert opened["Fact"] == fact.count()


def test_current_views_one_active_row_per_id(spark, small):
    views = W.current_views(spark, small)
    assert views.groupBy("Dimension", "NaturalId").count().where("count > 1").count() == 0
    assert spark.table("current_junk").where(~F.col("IsActive")).count() == 0


def test_null_check_passes(spark, small):
    assert W.warehouse_null_check(spark, small).where(~F.col("Passed")).count() == 0


def test_surrogate_keys_unique(spark, small):
    for spec in W.DIMENSIONS:
        d = W.dimension_table(spark, small, spec.name)
        assert d.select(spec.key).distinct().count() == d.count()


def land(spark, small, folder, days, **columns):
    """Two days' posts, landed one after another; ``columns`` are made up and stand in the last day only."""
    landed = spark.read.parquet(f"{small}/api_posts.parquet")
    all_days = sorted(r[0] for r in landed.select("snapshot_date").distinct().collect())
    for k in days:
        landed.where(F.col("snapshot_date") == F.lit(all_days[k])).withColumns(columns if k == days[-1] else {}).write.mode(
            "append").parquet(f"{folder}/api_posts.parquet")
    return [all_days[k] for k in days]


def test_new_day_is_loaded_alone(spark, small, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    land(spark, small, tmp_path, [0])
    W.run_daily_loads(spark, str(tmp_path), warehouse)
    assert len(W.daily_fact_store(spark, warehouse).loads()) == 1
    land(spark, small, tmp_path, [1])
    W.run_daily_loads(spark, str(tmp_path), warehouse)
    stores = [W.daily_fact_store(spark, warehouse), *[W.daily_store(spark, warehouse, spec) for spec in W.DIMENSIONS]]
    assert {len(s.loads()) for s in stores} == {2}


def test_fields_stop_a_load_until_they_are_accepted(spark, small, tmp_path):
    target = str(tmp_path / "clean")
    first, last = land(spark, small, tmp_path, [0, 1], remoteScore=F.col("id") % 3, mood=F.lit(None).cast("string"))
    assert "remoteScore" not in api.clean_day(spark, str(tmp_path), first, target).columns
    with pytest.raises(DataQualityError, match="remoteScore"):
        api.clean_day(spark, str(tmp_path), last, target)
    base = api.clean_day(spark, str(tmp_path), last, target, [*api.UNUSED_FIELDS, "remoteScore"])
    assert base.columns == [*api.BASE_COLUMNS, "remoteScore"]
    assert base.where("remoteScore IS DISTINCT FROM id % 3").count() == 0 < base.count()
    landed = spark.read.parquet(f"{tmp_path}/api_posts.parquet")
    with pytest.raises(DataQualityError, match="tools .missing"):
        api.check_day_fields(landed.drop("tools"), [*api.UNUSED_FIELDS, "remoteScore"])


def test_a_new_field_reaches_the_history(spark, small, tmp_path):
    first, last = land(spark, small, tmp_path, [0, 1], remoteScore=F.when(F.col("id") % 3 > 0, F.col("id") % 3))
    history = api.api_posts_history(spark, str(tmp_path))
    assert "remoteScore" in history.columns and "remoteScore" in api.api_posts_base(spark, str(tmp_path)).columns
    old = history.where(F.to_date("StartDate") == F.lit(first))
    assert old.where("remoteScore IS NOT NULL").count() == 0 < old.count()
    assert history.where("IsActive AND remoteScore IS DISTINCT FROM nullif(id % 3, 0)").count() == 0
    plain = api.api_posts_history(spark, small).where(F.col("StartDate") <= F.lit(load_datetime(last)))
    kept = plain.where((F.to_date("StartDate") == F.lit(first)) & F.col("id").isin([r.id for r in old.where("IsActive").collect()]))
    assert kept.where("id % 3 > 0").count() == 0  # only posts without a value kept their first version


def fact_frame(spark, rows):
    """Rows of the fact, made up for the tests: (post, date, company)."""
    posts = ["ActivitiesId", "BenefitsId", "HiringProcessId", "LocationId", "RequirementsId", "ResponsibilitiesId", "ToolsId", "JunkId"]
    return spark.createDataFrame(rows, "JobPostId long, DatePosted int, CompanyId long").select(
        "JobPostId", "DatePosted", F.lit(3).alias("SourceSystemId"), *[F.col("JobPostId").alias(c) for c in posts],
        *[F.col("CompanyId").alias(c) for c in ("AwardsId", "PerksId", "ValuesId")], "CompanyId")


def test_fact_appends_only_unknown_rows_without_reading_the_fact(spark, tmp_path, monkeypatch):
    store = W.FactStore(spark, str(tmp_path / "fact"))
    times = [dt.datetime(2026, 5, d, 5, tzinfo=dt.timezone.utc) for d in range(1, 5)]
    assert store.apply(fact_frame(spark, [(1, 20260501, 7), (2, 20260501, None)]), times[0])
    monkeypatch.setattr(store, "read", lambda *a: pytest.fail("a load read the fact"))
    write = store.loads_store.write_stats
    monkeypatch.setattr(store.loads_store, "write_stats", lambda *a: (_ for _ in ()).throw(OSError("stopped before the commit")))
    with pytest.raises(OSError):
        store.apply(fact_frame(spark, [(1, 20260501, 7), (3, 20260502, 7)]), times[1])
    monkeypatch.setattr(store.loads_store, "write_stats", write)
    assert store.apply(fact_frame(spark, [(1, 20260501, 7), (1, 20260501, 8), (3, 20260502, 7), (2, 20260501, None)]), times[1])
    assert not store.apply(fact_frame(spark, [(9, 20260502, 7)]), times[1])
    assert store.apply(fact_frame(spark, [(1, 20260501, 7), (2, 20260501, None)]), times[2])
    assert store.apply(fact_frame(spark, [(2, None, None), (4, 20260501, 7)]), times[3])
    rows = W.FactStore(spark, store.root).read().select("JobPostKey", "JobPostId", "DatePosted", "CompanyId").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [
        (1, 1, 20260501, 7), (2, 2, 20260501, None), *sorted([(3, 1, 20260501, 8), (4, 3, 20260502, 7)]), (5, 2, None, None), (6, 4, 20260501, 7)]


def test_stored_hashes_are_joined_where_they_lie(spark, tmp_path):
    store = W.FactStore(spark, str(tmp_path / "fact"))
    day = fact_frame(spark, [(k, 20260501, 7) for k in range(100)])
    store.apply(day, dt.datetime(2026, 5, 1, 5, tzinfo=dt.timezone.utc))
    stats = store.loads_store.read_stats(store.loads()[0])
    table = store.hash_table(stats["buckets"])
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store.unknown_rows(day.withColumn("RowHash", store.row_hash()), table, [stats["run"]])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_dimension_numbers_stored_versions(spark, tmp_path, monkeypatch):
    """Numbering reads the versions twice, so they must be stored: posts are else compared twice as well."""
    posts = [{"id": i, "snapshot_date": dt.date(2026, 5, d), "companyId": 9, "postedAt": 1, "title": f"Cook {i}",
              "company": {"id": 9, "brand": "B"}} for i in (1, 2) for d in (4, 5)]
    spark.createDataFrame(posts, API_POST_ROW).write.parquet(str(tmp_path / "api_posts.parquet"))
    plans, number = [], W.dense_number

    def numbered(df, *args, **more):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return number(df, *args, **more)

    monkeypatch.setattr(W, "dense_number", numbered)
    rows = {name: W.dimension_table(spark, str(tmp_path), name) for name in ("Junk", "Company")}
    assert [(r.JunkKey, r.JunkId, r.Title) for r in rows["Junk"].orderBy("JunkKey").collect()] == [(1, 1, "Cook 1"), (2, 2, "Cook 2")]
    assert [(r.CompanyKey, r.CompanyId, r.CompanyName) for r in rows["Company"].collect()] == [(1, 9, "B")]
    assert len(plans) == 2 and not any("Window" in p or "Join" in p for p in plans)
