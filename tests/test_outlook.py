"""Forecasts use only what was known before, and correlations follow the lead; all market days are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flightpulse.plans import outlook

START = dt.date(2020, 1, 1)
SCHEMA = "market string, date date, pax long, requests long, " + ", ".join(f"{c} double" for c in outlook.LEVELS)


@pytest.fixture(scope="module")
def panel(spark):
    """Sixty markets over 40 weeks whose passengers follow the searches of two weeks earlier."""
    rng = random.Random(1)
    rows = []
    for m in range(60):
        searched = [rng.randint(0, 9) * (m % 4) for _ in range(280)]
        for i in range(280):
            if rng.random() < 0.9:
                pax = searched[i - 14] if i >= 14 else None
                rows.append((f"M{m}", START + dt.timedelta(days=i), pax, searched[i], 1.0, None, float(i % 50), 3.0, 2.0, 2.0, 50.0 + i, 0.1))
    return spark.createDataFrame(rows, SCHEMA)


def forecasts(panel):
    return {(r["market"], r["week"]): r for r in outlook.market_demand_forecast(panel).collect()}


def test_held_out_values_change_no_forecast(panel):
    held_out = F.col("date") >= F.lit(dt.date(2020, 9, 7))
    later = panel.withColumns({c: F.when(held_out, F.col(c) * 7 + 3).otherwise(F.col(c)) for c in panel.columns[2:]})
    a, b = forecasts(panel), forecasts(later)
    # 280 days from a Wednesday end on a Tuesday: the last whole week starts on 28 September.
    assert {week for _, week in a} == {dt.date(2020, 9, 7) + dt.timedelta(weeks=i) for i in range(4)}
    assert len(a) == 240 and a.keys() == b.keys()
    assert all(a[k]["forecast"] == b[k]["forecast"] >= 0 and a[k]["baseline"] == b[k]["baseline"] for k in a)
    assert any(a[k]["pax"] != b[k]["pax"] for k in a)
    assert sum(abs(r["forecast"] - r["pax"]) for r in a.values()) <= 1.05 * sum(abs(r["baseline"] - r["pax"]) for r in a.values())


def test_short_panels(panel):
    assert outlook.market_demand_forecast(panel.where("false")).count() == 0
    assert outlook.market_demand_forecast(panel.where(F.col("date") < F.lit(START + dt.timedelta(days=30)))).count() == 0
    few = forecasts(panel.where(F.col("date") < F.lit(START + dt.timedelta(days=50))))
    assert few and all(r["forecast"] >= 0 for r in few.values())


def test_correlation_peaks_at_the_true_lead(panel):
    found = outlook.leading_indicator_strength(panel).where("market in ('M1', 'M2')").collect()
    by = {(r["market"], r["signal"], r["lead_weeks"]): r for r in found}
    for market in ("M1", "M2"):
        assert max(range(9), key=lambda lead: by[market, "requests", lead]["correlation"]) == 2
        assert by[market, "new_cases_1", 0]["correlation"] is None and by[market, "new_cases_1", 0]["weeks"] == 41
        assert (market, "new_cases_2", 0) not in by
        # Means of 0.1 differ only by rounding.
        assert by[market, "containment_health_index_2", 3]["correlation"] is None


def test_correlations_shuffle_the_panel_once(panel):
    plan = outlook.leading_indicator_strength(panel)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
