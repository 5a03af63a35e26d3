"""Hand-computed cases for the scalar functions and window operators."""

import datetime as dt

import pytest

from flightpulse.functions import columns as C
from flightpulse.operators.timeseries import forward_fill, increments, level_transitions
from flightpulse.plans import bookings as B


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        (50.0, 100.0, 50.0),
        (200.0, 50.0, 300.0),
        (-20.0, 10.0, -200.0),
        (-5.0, -10.0, 50.0),
        (5.0, 0.0, 300.0),
        (-5.0, 0.0, -300.0),
        (0.0, 0.0, None),
        (None, 3.0, None),
        (3.0, None, None),
    ],
)
def test_clipped_index(spark, a, b, expected):
    got = _one(spark, C.clipped_index("a", "b"), "a double, b double", (a, b))
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize(
    "a,b,expected",
    [(110.0, 100.0, 10.0), (-20.0, 10.0, -300.0), (0.0, 0.0, None), (5.0, 0.0, None), (None, 1.0, None)],
)
def test_pct_change(spark, a, b, expected):
    got = _one(spark, C.pct_change("a", "b"), "a double, b double", (a, b))
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize(
    "purchase,travel,reason",
    [
        (dt.date(2020, 2, 29), dt.date(2021, 2, 28), None),
        (dt.date(2020, 2, 29), dt.date(2021, 3, 1), "beyond_one_year"),
        (dt.date(2020, 5, 1), None, "no_travel_date"),
        (dt.date(2020, 5, 1), dt.date(9999, 12, 31), "sentinel_date"),
        (dt.date(2020, 5, 1), dt.date(2020, 4, 30), "before_purchase"),
        (dt.date(2020, 5, 1), dt.date(2020, 5, 1), None),
    ],
)
def test_horizon_reason(spark, purchase, travel, reason):
    got = _one(spark, C.horizon_reason("p", "t"), "p date, t date", (purchase, travel))
    assert got == reason


def test_increments_show_corrections_as_null(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([5, 8, 7, 7])], "k string, d int, v long")
    got = [r["i"] for r in df.select("d", increments("v", ["k"], "d").alias("i")).orderBy("d").collect()]
    assert got == [None, 3, None, 0]


def test_forward_fill_carries_each_column(spark):
    rows = [("x", 1, None, 1.0), ("x", 2, 2.0, None), ("x", 3, None, None), ("x", 4, 3.0, 5.0)]
    df = spark.createDataFrame(rows, "k string, d int, a double, b double")
    got = [(r["a"], r["b"]) for r in forward_fill(df, ["k"], "d", ["a", "b"]).orderBy("d").collect()]
    assert got == [(None, 1.0), (2.0, 1.0), (2.0, 1.0), (3.0, 5.0)]


def test_level_transitions_skip_missing_levels(spark):
    levels = [1.0, None, 1.0, 3.0, 2.0]
    rows = [("x", i, lv, None if lv is None else f"L{int(lv)}") for i, lv in enumerate(levels)]
    df = spark.createDataFrame(rows, "k string, d int, lvl double, lab string")
    out = level_transitions(df, ["k"], "d", {"lvl": "lab"}).orderBy("d").collect()
    assert [(r["d"], r["previous_label"], r["label"], r["change"], r["difference"]) for r in out] == [
        (3, "L1", "L3", "More restrictive", 2.0),
        (4, "L3", "L2", "Less restrictive", -1.0),
    ]


def test_bulletin_cleaning_is_greedy(spark):
    text = 'a<a href="u">x</a> keep <a href="v">y</a> z'
    assert _one(spark, C.clean_bulletin_html("t"), "t string", (text,)) == 'a "u" z'




def test_monthly_baseline_is_mean_of_rows(spark):
    # Made-up history rows for the test.
    rows = [
        ("purchase", dt.date(2019, 1, 5), None, "Feb 2019", "AA", "Xland", "Yland", 10),
        ("purchase", dt.date(2019, 1, 6), None, "FEB 2019", "AA", "Xland", "Yland", 30),
        ("purchase", dt.date(2019, 1, 6), None, "2019-02", "AA", "Xland", "Yland", 1000),
    ]
    schema = (
        "basis string, purchase_date date, travel_date date, travel_month string, "
        "country_of_sale string, orig_country string, dest_country string, pax long"
    )
    out = B.monthly_baseline_expansion(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 28
    assert {r["baseline"] for r in out} == {20.0}
    assert min(r["day"] for r in out) == dt.date(2019, 2, 1)
