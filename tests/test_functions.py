import datetime as dt
import hashlib

from hirescope.functions import (
    address_tail,
    date_labels,
    display_number,
    epoch_millis,
    fill_posted_at,
    row_fingerprint,
    row_hash_key,
    strip_html,
    team_size_bucket,
    url_segment,
)
from hirescope.operators.extract import extract_date_location, extract_salary_range
from hirescope.operators.relational import filter_trading_hours, pivot_counts


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_strip_html_keeps_other_entities(spark):
    assert one(spark, strip_html("s"), [("<p>R&amp;D&nbsp;team &lt;3</p>",)], "s string") == ["RDteam &lt;3"]


def test_epoch_millis_and_fallback(spark):
    got = one(spark, epoch_millis("m"), [(1700000000007,)], "m bigint")
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20, 7000)]
    df = spark.createDataFrame([(None, dt.datetime(2024, 3, 1, 5))], "m bigint, ing timestamp")
    assert df.select(fill_posted_at("m", "ing")).first()[0] == dt.datetime(2024, 2, 29)


def test_url_segment(spark):
    got = one(spark, url_segment("u"), [("https://example.com/en/it/sofia/123/dev/",), ("https://example.com/en",)],
              "u string")
    assert got == ["123", None]


def test_display_number(spark):
    rows = [("$46,123.45",), ("$-1,200.50",), ("41.2%",), ("#1",), ("n/a",), (None,)]
    assert one(spark, display_number("s"), rows, "s string") == [46123.45, 1200.5, 41.2, 1.0, None, None]
    assert one(spark, display_number("s", signed=True), [("$-1,200.50",)], "s string") == [-1200.5]


def test_address_tail(spark):
    rows = [("1 Main St, Sofia, Bulgaria", "ROOFTOP"), ("1 Main St, Sofia, Bulgaria", "APPROXIMATE"),
            ("1 Main St, Sofia, Bulgaria", None), ("Sofia", "ROOFTOP")]
    got = one(spark, address_tail("a", "t"), rows, "a string, t string")
    assert got == [" Sofia, Bulgaria", "1 Main St, Sofia, Bulgaria", "1 Main St, Sofia, Bulgaria", "Sofia"]


def test_team_size_bucket(spark):
    rows = [(None,), ("11 - 50",), ("1",), ("11",), ("1000",), ("1001",), ("0",), ("1000+",), (" 5",), ("",), ("many",)]
    got = one(spark, team_size_bucket("t"), rows, "t string")
    assert got == ["Other", "11-50", "2-10", "11-50", "201-1000", "1000+", "1000+", "Not Available",
                   "Not Available", "Not Available", "Not Available"]


def test_date_labels(spark):
    rows = [(dt.date(2024, 1, 5),), (dt.date(2023, 12, 31),)]
    assert one(spark, date_labels("d", "bg"), rows, "d date") == ["5 ян", "31 дек"]
    assert one(spark, date_labels("d", "en"), rows, "d date") == ["05 January", "31 December"]


def test_fingerprint_sees_values_moving_between_columns(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a bigint, b bigint")
    a, b = [r[0] for r in df.select(row_fingerprint(["a", "b"])).collect()]
    assert a != b


def test_row_hash_key_is_null_when_an_input_is(spark):
    df = spark.createDataFrame([("x", "y"), ("x", None)], "a string, b string")
    got = [r[0] for r in df.select(row_hash_key(["a", "b"])).collect()]
    assert got[0] == hashlib.sha256("xy".encode("utf-8")).hexdigest()
    assert got[1] is None


def test_salary_and_date_location(spark):
    rows = [(["Dev", "Salary from: 2000 to 3500 BGN", "05 January, Sofia, Center"],),
            (["Dev", "Salary from: 2 000 to 3500 BGN (Gross)", "05 January"],),
            (["only one line"],), (None,)]
    df = extract_date_location(extract_salary_range(spark.createDataFrame(rows, "InfoLines array<string>")))
    got = [(r.MinSalary, r.MaxSalary, r.DatePosted, r.Location) for r in df.collect()]
    assert got == [(2000, 3500, "05 January", "Sofia"), (None, None, "05 January", None),
                   (None, None, "only one line", None), (None, None, None, None)]


def test_trading_hours(spark):
    # Saturday 23:59, Sunday 17:00 and Monday 15:59, Sofia time (UTC+3 in summer).
    rows = [(dt.datetime(2026, 5, 9, 20, 59),), (dt.datetime(2026, 5, 10, 14, 0),), (dt.datetime(2026, 5, 11, 12, 59),)]
    kept = filter_trading_hours(spark.createDataFrame(rows, "ts timestamp"), "ts").collect()
    assert [r.ts for r in kept] == [dt.datetime(2026, 5, 9, 20, 59)]


def test_pivot_counts_null_for_missing(spark):
    df = spark.createDataFrame([("c", "x"), ("c", "x")], "k string, v string")
    row = pivot_counts(df, "k", "v", ["x", "y"]).first()
    assert (row.x, row.y) == (2, None)


def test_functions_stay_native(spark):
    df = spark.createDataFrame([("a",)], "s string").select(strip_html("s"), team_size_bucket("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_join_facets_coalesces_key_and_keeps_all(spark):
    from hirescope.operators.relational import join_facets

    a = spark.createDataFrame([("x", 1)], "Company string, a bigint")
    b = spark.createDataFrame([("y", 2)], "Company string, b bigint")
    got = sorted(tuple(r) for r in join_facets([a, b], "Company").collect())
    assert got == [("x", 1, None), ("y", None, 2)]


def test_widen_and_flatten(spark):
    from hirescope.operators.nested import flatten_all, widen_array

    df = spark.createDataFrame([(1, ["a", "b"], [1, 2, 3]), (2, [], None)], "id int, s array<string>, n array<int>")
    wide = widen_array(df.select("id", "s"), "s", 2).drop("s").orderBy("id").collect()
    assert [tuple(r) for r in wide] == [(1, "a", "b"), (2, None, None)]
    flat = flatten_all(df).collect()
    assert len([r for r in flat if r.id == 1]) == 6 and [tuple(r) for r in flat if r.id == 2] == [(2, None, None)]
