"""Jobs without a fixed output, checked against what they are for on small made-up inputs."""

import datetime as dt

from flightpulse.plans import capacity as C
from flightpulse.plans import checks as H

COUNTRIES = "code_2 string, code_3 string, country string, continent_code string, continent string, region string, population_2020 long"
CAPACITY = (
    "feed string, carrier string, service_date date, dep_country_code string, arr_country_code string, "
    "sched_flight_count long, cancellation_count long, frequency long, seats_total long"
)


def test_monthly_schedules_fill_missing_route_months_with_zero(spark):
    # Made-up schedule rows: route A-B in January and March, route B-C in February.
    rows = [
        ("schedule", "c1", dt.date(2020, 1, 5), "AA", "BB", None, None, 10, 1000),
        ("schedule", "c2", dt.date(2020, 1, 20), "AA", "BB", None, None, 5, 500),
        ("schedule", "c1", dt.date(2020, 3, 2), "AA", "BB", None, None, 7, 700),
        ("schedule", "c1", dt.date(2020, 2, 2), "BB", "CC", None, None, 3, None),
        ("counts", "c1", dt.date(2020, 2, 2), "BB", "CC", 9, 1, None, None),
        ("schedule", "c1", dt.date(2020, 2, 2), None, "CC", None, None, 99, 99),
    ]
    out = C.monthly_schedule_daily_routes(spark.createDataFrame(rows, CAPACITY)).collect()
    assert len(out) == 2 * (31 + 29 + 31)
    by = {(r["dep_country_code"], r["date"]): (r["flights"], r["seats"]) for r in out}
    assert by[("AA", dt.date(2020, 1, 31))] == (15, 1500)
    assert by[("AA", dt.date(2020, 2, 14))] == (0, 0)
    assert by[("BB", dt.date(2020, 2, 29))] == (3, 0)
    assert by[("AA", dt.date(2020, 3, 1))] == (7, 700)


def test_market_scorecard_agrees_with_the_demand_scorecard(spark, smoke_dir):
    from flightpulse import jobs

    full = jobs.market_scorecard(spark, smoke_dir)
    demand = jobs.market_demand_scorecard(spark, smoke_dir)
    cols = ["market", "indexed_on", "pax", "pax_prev", "requests_prev", "trips_delta", "flights_pct"]
    assert full.count() > 0
    left = full.select(*cols)
    mismatched = left.exceptAll(demand.select(*cols).join(left.select("market", "indexed_on"), ["market", "indexed_on"]))
    assert mismatched.count() == 0


def test_policy_key_check_fails_on_a_repeated_national_key(spark):
    import pytest
    from pyspark.errors import PySparkException

    from flightpulse.plans.policy import policy_key_check

    schema = (
        "country_name string, country_code string, region_name string, date_code int, "
        "c7_internal_movement double, c8_international_travel double, containment_health_index double"
    )
    # Made-up tracker rows for the test: one national key twice.
    policy = spark.createDataFrame(
        [("Aland", "AAA", None, 20200101, 1.0, 1.0, 10.0), ("Aland", "AAA", None, 20200101, 2.0, 1.0, 10.0),
         ("Aland", "AAA", "North", 20200101, 1.0, 1.0, 10.0)],
        schema,
    )
    countries = spark.createDataFrame([("AA", "AAA", "Aland", "EU", "Europe", "North", 1)], COUNTRIES)
    report = policy_key_check(policy, countries, fail_on_national_duplicates=False).collect()
    assert [(r["rows"], r["national_rows"], r["duplicate_keys"], r["mapped"]) for r in report] == [(3, 2, 1, True)]
    with pytest.raises(PySparkException):
        policy_key_check(policy, countries).collect()


def test_alias_conflicts_can_fail_for_lists_in_use(spark):
    import pytest
    from pyspark.errors import PySparkException

    from flightpulse.plans.checks import alias_conflicts

    schema = "list_name string, entry_no int, key_text string, key_value double, code string, label string"
    # Made-up alias entries for the test: one name with two codes, one with an unknown code.
    lookups = spark.createDataFrame(
        [("booking_alias", 1, "Aland", None, "AA", None), ("booking_alias", 2, "Aland", None, "BB", None),
         ("case_alias", 3, "Zland", None, "ZZ", None), ("case_alias", 4, "Bland", None, "BB", None)],
        schema,
    )
    countries = spark.createDataFrame(
        [("AA", "AAA", "Aland", "EU", "Europe", "North", 1), ("BB", "BBB", "Bland", "EU", "Europe", "North", 1)],
        COUNTRIES,
    )
    rows = sorted((r["list_name"], r["key_text"], tuple(r["codes"]), r["unknown"]) for r in alias_conflicts(lookups, countries).collect())
    assert rows == [("booking_alias", "Aland", ("AA", "BB"), False), ("case_alias", "Zland", ("ZZ",), True)]
    with pytest.raises(PySparkException):
        alias_conflicts(lookups, countries, fail_for=("case_alias",)).collect()


def test_overlapping_files_group_only_repeated_records(spark):
    # Made-up feed: b repeats three rows of a, one of them without any value; c repeats only its own row.
    rows = [("a", "x", 1), ("a", "x", 1), ("a", None, 1), ("a", None, None), ("a", "y", 2), ("b", "x", 1), ("b", None, 1), ("b", None, None), ("b", "1", None), ("c", "z", 3), ("c", "z", 3)]
    feed = spark.createDataFrame(rows, "source_file string, name string, amount long")
    kept = {tuple(r) for r in H.repeated_rows(feed, ["name", "amount"]).collect()}
    repeated = {r for r in rows if sum(r[1:] == other[1:] for other in rows) > 1}
    assert kept >= repeated
    assert not kept & {("a", "y", 2), ("b", "1", None)}
    found = H.overlapping_files({"made_up": feed}).collect()
    assert [tuple(r) for r in found] == [("made_up", "a", "b", 5, 4, 3, 0.75)]
    assert H.overlapping_files({"made_up": feed.limit(0)}).collect() == []
