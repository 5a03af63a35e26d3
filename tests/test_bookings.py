"""Both booking tables on a few made-up bookings, with every expected value worked out by hand."""

import datetime as dt

import pytest

from flightpulse import jobs
from flightpulse.plans import bookings as B

COUNTRIES = "code_2 string, code_3 string, country string, continent_code string, continent string, region string, population_2020 long"
LOOKUPS = "list_name string, entry_no int, key_text string, key_value double, code string, label string"
DELTAS = (
    "source_file string, purchase_date date, travel_date date, country_of_sale string, "
    "orig_country string, dest_country string, pax long"
)
HISTORY = (
    "basis string, purchase_date date, travel_date date, travel_month string, country_of_sale string, "
    "orig_country string, dest_country string, pax long"
)
ROUTE = ("AA", "Aland", "Beland")


@pytest.fixture
def feeds(spark):
    """Deltas, history, lookups and countries: one route, a leap day and a monthly baseline."""
    leap, year_on = dt.date(2020, 2, 29), dt.date(2021, 2, 28)
    deltas = [
        ("Tickets_purchased_1.tsv", leap, dt.date(2020, 3, 15), *ROUTE, 1),
        ("Tickets_purchased_1.tsv", leap, dt.date(2020, 3, 15), *ROUTE, 2),
        ("Tickets_purchased_2.tsv", year_on, dt.date(2021, 3, 20), *ROUTE, 5),
    ]
    history = [
        ("purchase", dt.date(2019, 3, 1), None, "Apr 2019", *ROUTE, 10),
        ("purchase", None, None, "Apr 2019", *ROUTE, 20),
        ("purchase", dt.date(2019, 12, 31), None, "Jan 2020", *ROUTE, 4),
    ]
    lookups = [("booking_alias", i, name, None, code, None) for i, (name, code) in enumerate([("Aland", "AA"), ("Beland", "BB")])]
    countries = [(c, c + c[0], name, "EU", "Europe", "North", 1) for c, name in (("AA", "Aland"), ("BB", "Beland"))]
    return (
        spark.createDataFrame(deltas, DELTAS),
        spark.createDataFrame(history, HISTORY),
        spark.createDataFrame(lookups, LOOKUPS),
        spark.createDataFrame(countries, COUNTRIES),
    )


def test_purchases_meet_the_year_before_and_stop_at_the_last_purchase_day(feeds):
    rows = B.bookings_by_purchase_date(*feeds).collect()
    assert {(str(r["purchase_date"]), str(r["travel_month"]), r["pax"], r["pax_prev_year"]) for r in rows} == {
        ("2019-03-01", "2019-04-01", 10, 0),
        ("2019-12-31", "2020-01-01", 4, 0),
        ("2020-02-29", "2020-03-01", 3, 0),
        ("2020-03-01", "2020-04-01", 0, 10),
        ("2020-12-31", "2021-01-01", 0, 4),
        # 29 February 2020 counts on 28 February 2021.
        ("2021-02-28", "2021-03-01", 5, 3),
    }
    assert len(rows) == 6


def test_trips_meet_the_monthly_mean_and_then_the_year_before(feeds):
    rows = B.bookings_by_travel_date(*feeds).collect()
    # The mean of 10 and 20 stands for each day of April, the booking without a purchase day included.
    april = {(f"2020-04-{day:02}", 0, 15.0) for day in range(1, 31)}
    assert {(str(r["travel_date"]), r["pax"], r["pax_prev_year"]) for r in rows} == april | {
        ("2020-03-15", 3, 0.0),
        ("2021-03-15", 0, 3.0),
        ("2021-03-20", 5, 0.0),
    }
    assert len(rows) == 33


def test_bookings_and_searches_are_each_shuffled_once_for_demand(spark, smoke_dir):
    plan = jobs.route_demand(spark, smoke_dir)._jdf.queryExecution().executedPlan().toString()
    # Joining both sides deals out no rows again.
    assert "Exchange hashpartitioning(date#" not in plan
