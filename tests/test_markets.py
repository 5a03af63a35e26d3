"""Market keys and names follow code order, whatever the direction of the route."""

import datetime as dt
import re

from flightpulse import jobs
from flightpulse.plans import bookings as B

COUNTRIES = "code_2 string, code_3 string, country string, continent_code string, continent string, region string, population_2020 long"
CAPACITY = (
    "feed string, carrier string, service_date date, dep_country_code string, arr_country_code string, "
    "sched_flight_count long, cancellation_count long, frequency long, seats_total long"
)


def test_border_status_reads_bookings_from_one_written_copy(spark, smoke_dir):
    assert not [f for f in jobs.market_border_status(spark, smoke_dir).inputFiles() if "ticket_deltas" in f]


def test_bookings_are_shuffled_once_for_sums_by_market(spark, smoke_dir):
    plan = jobs.market_series(spark, smoke_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    # Only the monthly baseline of trips is still dealt by point of sale.
    assert all("travel_month" in keys and "_code" in keys for keys in dealt if "country_of_sale" in keys)
    assert sum("country_of_sale" in keys for keys in dealt) == 1


def test_market_days_stay_in_place_for_country_attributes(spark, smoke_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.market_panel(spark, smoke_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_bookings_of_a_route_and_day_become_one_row_in_place(spark):
    # Made-up bookings for the test.
    countries = spark.createDataFrame([("AA", "AAA", "Aland", "EU", "Europe", "North", 1), ("BB", "BBB", "Beland", "EU", "Europe", "North", 1)], COUNTRIES)
    day, months = dt.date(2021, 1, 20), [dt.date(2021, m, 1) for m in (2, 3)]
    rows = [(day, pos, *ends, month, 2, 1) for pos in ("AA", "BB") for month in months for ends in (("AA", "BB"), ("BB", "AA"))]
    rows += [(day, "AA", "AA", "AA", months[0], 5, 0), (day, "AA", "AA", "AA", months[0], -5, 0)]
    parts = spark.createDataFrame(rows, "purchase_date date, country_of_sale string, orig_code string, dest_code string, travel_month date, c long, p long")
    routes = B.by_route(B.booked(parts, B.PURCHASE_KEY, countries, by_market=True), "purchase_date", countries)
    found = {tuple(r) for r in routes.select("orig_code", "dest_code", "pax", "pax_prev_year", "travel_type").collect()}
    assert found == {("AA", "BB", 8, 4, "Continental"), ("BB", "AA", 8, 4, "Continental")} and routes.count() == 2
    assert routes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(purchase_date") == 1
