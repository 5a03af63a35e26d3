"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every job reads the landed Parquet tables it needs (``<root>/<table>.parquet``)
through :class:`~flightpulse.sources.tables.Landing` and returns a lazy
DataFrame; nothing is collected.  Jobs that keep state (ingests, stored
tables, exports) write below the shared work folder named by
``spark.checkpoint.dir``, in a folder derived from the input root so that a
rerun over the same landing zone continues the same state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.plans import bookings as B
from flightpulse.plans import capacity as C
from flightpulse.plans import checks as H
from flightpulse.plans import cases as K
from flightpulse.plans import country as N
from flightpulse.plans import demand as D
from flightpulse.plans import indicators as E
from flightpulse.plans import interest as I
from flightpulse.plans import markets as M
from flightpulse.plans import network as W
from flightpulse.plans import outlook as O
from flightpulse.plans import policy as P
from flightpulse.plans import restrictions as R
from flightpulse.plans import searches as S
from flightpulse.sources import drops as X
from flightpulse.sources import ingest as G
from flightpulse.sources import payloads as Y
from flightpulse.sources.store import Product, publish, read_parts, replace_parts, stored_parts
from flightpulse.sources.tables import Landing, materialize, run_dir, work_dir


def state_dir(spark: SparkSession, job: str, root: str) -> str:
    """Stable state folder of ``job`` for the landing zone at ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/{job}/{tag}"


# ----------------------------------------------------------------- bookings


def booking_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows with both route ends resolved to code, canonical name and region."""
    t = Landing(spark, root)
    return B.booking_name_resolution(t.ticket_deltas, t.lookups, t.countries)


def booking_horizon_check(spark: SparkSession, root: str) -> DataFrame:
    """Ticket delta rows flagged inside or outside the booking horizon, with the reason."""
    return B.booking_horizon_check(Landing(spark, root).ticket_deltas)


def ticket_delta_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land new ticket delta files into the curated booking fact (with quarantine) and return the fact."""
    t = Landing(spark, root)
    target = state_dir(spark, "ticket_delta_ingest", root)
    G.ingest_files(
        spark,
        B.delta_rows(t.ticket_deltas),
        target,
        keep=lambda rows: B.curated_ticket_fact(rows).withColumn("purchase_month", F.trunc("purchase_date", "month")),
        reject=B.quarantined_tickets,
        month_col="purchase_month",
    )
    fact = G.committed(spark, target, "fact")
    if fact is None:
        return B.curated_ticket_fact(t.ticket_deltas.limit(0))
    return fact.groupBy(*B.FACT_KEY).agg(F.sum("pax").cast("long").alias("pax"))


def bookings_by_purchase_date(spark: SparkSession, root: str) -> DataFrame:
    """Passengers and prior-year passengers per purchase day, POS, route and travel month."""
    t = Landing(spark, root)
    return B.bookings_by_purchase_date(t.ticket_deltas, t.ticket_history, t.lookups, t.countries)


def bookings_by_travel_date(spark: SparkSession, root: str) -> DataFrame:
    """Passengers and a prior-year baseline per travel day, POS and route."""
    t = Landing(spark, root)
    return B.bookings_by_travel_date(t.ticket_deltas, t.ticket_history, t.lookups, t.countries)


def history_delta_splice(spark: SparkSession, root: str) -> DataFrame:
    """Booking history and current deltas joined at one cut by purchase day."""
    t = Landing(spark, root)
    return B.history_delta_splice(t.ticket_deltas, t.ticket_history)


def monthly_baseline_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Daily 2019 booking baseline per route from monthly history."""
    return B.monthly_baseline_expansion(Landing(spark, root).ticket_history)


def late_delta_audit(spark: SparkSession, root: str) -> DataFrame:
    """Delta files holding rows that arrived more than a week after purchase."""
    return B.late_delta_audit(Landing(spark, root).ticket_deltas)


def unmapped_names_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticket-feed country names that resolve to no code, with their volume."""
    t = Landing(spark, root)
    return B.unmapped_names_report(t.ticket_deltas, t.ticket_history, t.lookups)


def booking_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of a travel month's passengers by weeks before departure."""
    t = Landing(spark, root)
    return B.booking_curve(t.ticket_deltas, t.lookups, t.countries)


def domestic_share_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of domestic passengers per origin country and purchase month."""
    return B.domestic_share_by_country_month(bookings_by_purchase_date(spark, root))


def weekly_recovery_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Weekly passengers against the prior year by origin region."""
    return B.weekly_recovery_by_region(bookings_by_purchase_date(spark, root), Landing(spark, root).countries)


def monthly_bookings_vs_prior_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly passengers against the prior year by origin region and travel type."""
    return B.monthly_bookings_vs_prior_year(bookings_by_purchase_date(spark, root), Landing(spark, root).countries)


# ----------------------------------------------------------------- searches


def location_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Complete search rows with both location codes mapped to countries."""
    t = Landing(spark, root)
    return S.location_resolution(t.flight_searches, t.locations)


def search_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land new search files into the curated search fact (with quarantine) and return the fact."""
    t = Landing(spark, root)
    target = state_dir(spark, "search_file_ingest", root)
    G.ingest_files(
        spark,
        S.search_files(t.flight_searches),
        target,
        keep=lambda rows: S.curated_search_fact(rows).withColumn("request_month", F.trunc("request_date", "month")),
        reject=S.quarantined_searches,
        month_col="request_month",
    )
    fact = G.committed_sums(spark, target, S.SEARCH_FACT_KEY, "requests", "request_month")
    return S.curated_search_fact(t.flight_searches.limit(0)) if fact is None else fact


def search_demand(spark: SparkSession, root: str) -> DataFrame:
    """Search requests per request day, POS, country route and travel month."""
    t = Landing(spark, root)
    return S.search_demand(t.flight_searches, t.locations, t.countries)


def search_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Search requests by time to departure, outbound week and request month."""
    t = Landing(spark, root)
    return S.search_lead_time(t.flight_searches, t.locations)


def route_demand(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and searches side by side per day, POS, route and travel month."""
    t = Landing(spark, root)
    return D.route_demand(bookings_by_purchase_date(spark, root), search_demand(spark, root), t.countries)


def route_demand_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the months of stored route demand whose input changed since the last run, and return the stored table."""
    t = Landing(spark, root)
    feeds = (t.ticket_deltas, t.ticket_history, t.flight_searches, t.lookups, t.locations, t.countries)
    target = state_dir(spark, "route_demand", root)
    notes = D.input_notes(*feeds)
    months = D.months_to_renew(stored_parts(spark, target).notes, notes)
    if months:
        rows = D.demand_of_months(months, notes, *feeds).withColumn("month", F.trunc("date", "month"))
        replace_parts(spark, rows, target, "month", {str(m) for m in months}, notes)
    return read_parts(spark, target, D.STORED_DEMAND)


def raw_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land new raw ticket and search files into one curated demand fact (with quarantine) and return the fact."""
    files = X.feed_files(Landing(spark, root).feed_files)
    target = state_dir(spark, "raw_file_ingest", root)
    G.ingest_files(
        spark,
        files,
        target,
        keep=lambda rows: X.demand(rows).withColumn("month", F.trunc("day", "month")),
        reject=X.rejected,
        month_col="month",
    )
    fact = G.committed(spark, target, "fact")
    if fact is None:
        return X.demand(files.limit(0))
    return fact.groupBy(*X.DEMAND_KEY).agg(F.sum("amount").cast("long").alias("amount"))


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Alias-list names that map to several codes or to unknown codes (a report; it does not fail)."""
    t = Landing(spark, root)
    return H.alias_conflicts(t.lookups, t.countries)


def alias_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Country codes that feed names without an alias probably mean."""
    booked = unmapped_names_report(spark, root).groupBy("name").agg(F.sum("rows").alias("rows"))
    counted = unmapped_case_names(spark, root).select(F.lit("case_alias").alias("list_name"), F.col("country_region").alias("name"), "rows")
    names = booked.select(F.lit("booking_alias").alias("list_name"), "name", "rows").unionByName(counted)
    return H.alias_proposals(names, Landing(spark, root).lookups)


def overlapping_files(spark: SparkSession, root: str) -> DataFrame:
    """Ticket and search files that repeat each other's rows."""
    t = Landing(spark, root)
    return H.overlapping_files({"tickets": t.ticket_deltas, "searches": t.flight_searches})


# ----------------------------------------------------------------- capacity


def route_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancellations, prior-year values, frequency and seats per country route and day."""
    t = Landing(spark, root)
    return C.route_capacity(t.flight_capacity, t.countries)


def country_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Origin-side flights and cancellations per country and day, by travel type."""
    return C.country_capacity(route_capacity(spark, root))


def endpoint_totals(spark: SparkSession, root: str) -> DataFrame:
    """Flights and cancellations per country and day at both route ends."""
    return C.endpoint_totals(Landing(spark, root).flight_capacity)


def travel_type_classification(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct capacity route classified domestic, continental or intercontinental."""
    t = Landing(spark, root)
    return C.travel_type_classification(t.flight_capacity, t.countries)


def cancellation_rate_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cancellation share by origin region and travel type with the prior-year share."""
    return C.cancellation_rate_by_region_month(route_capacity(spark, root), Landing(spark, root).countries)


def capacity_densify(spark: SparkSession, root: str) -> DataFrame:
    """Every observed schedule route on every observed day, zero-filled."""
    return C.capacity_densify(Landing(spark, root).flight_capacity)


def monthly_schedule_daily_routes(spark: SparkSession, root: str) -> DataFrame:
    """Monthly scheduled flights and seats per route carried to each day, zero-filled."""
    return C.monthly_schedule_daily_routes(Landing(spark, root).flight_capacity)


def connection_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Searched country routes without direct flights, per month and country that could link them."""
    return W.connection_opportunities(search_demand(spark, root), Landing(spark, root).flight_capacity)


def country_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Countries that each country reaches per month, by number of flights."""
    return W.country_reachability(Landing(spark, root).flight_capacity)


# ----------------------------------------------------------------- cases


def case_series(spark: SparkSession, root: str) -> DataFrame:
    """Country daily cumulative counts with new cases and new deaths."""
    return K.case_series(Landing(spark, root).case_reports)


def case_rates(spark: SparkSession, root: str) -> DataFrame:
    """Country case series with codes and per-capita rates."""
    t = Landing(spark, root)
    return K.case_rates(t.case_reports, t.lookups, t.countries)


def daily_increments(spark: SparkSession, root: str) -> DataFrame:
    """Daily increase of each province's cumulative counts."""
    return K.daily_increments(Landing(spark, root).case_reports)


def unmapped_case_names(spark: SparkSession, root: str) -> DataFrame:
    """Case-feed country names without a case alias, with their latest confirmed count."""
    t = Landing(spark, root)
    return K.unmapped_case_names(t.case_reports, t.lookups)


def imported_case_risk(spark: SparkSession, root: str) -> DataFrame:
    """Expected infected passengers per route and week."""
    return K.imported_case_risk(bookings_by_travel_date(spark, root), case_rates(spark, root))


# ----------------------------------------------------------------- interest


def search_interest_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per geography and day with one interest column per topic."""
    return I.search_interest_panel(Landing(spark, root).interest_series)


def topic_interest(spark: SparkSession, root: str) -> DataFrame:
    """The coronavirus topic's interest stacked over geographies."""
    return I.topic_interest(Landing(spark, root).interest_series)


def interest_export_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """Write each topic's interest series as a headered CSV folder named by its geography grain."""
    return I.export_interest_by_grain(Landing(spark, root).interest_series, run_dir(spark, "interest_export"))


# ----------------------------------------------------------------- policy


def policy_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily national policy levels and index with both country codes and level labels."""
    t = Landing(spark, root)
    return P.policy_series(t.policy_tracker, t.countries, t.lookups)


def policy_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """National policy values carried forward over missing values."""
    return P.policy_forward_fill(Landing(spark, root).policy_tracker)


def policy_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Policy tracker key validation per country code; fails on repeated national keys."""
    t = Landing(spark, root)
    return P.policy_key_check(t.policy_tracker, t.countries)


def policy_codebook_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every tracker row with a label per policy level column."""
    t = Landing(spark, root)
    return P.policy_codebook_labels(t.policy_tracker, t.lookups)


def policy_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each tightening or easing of a policy level per country."""
    t = Landing(spark, root)
    return P.policy_changes(t.policy_tracker, t.countries, t.lookups)


def policy_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Bookings against the prior year in the four weeks before and after each policy change."""
    # Purchases are read for their span and their daily sums: write them once.
    purchases = materialize(bookings_by_purchase_date(spark, root).select("orig_code", "purchase_date", "pax", "pax_prev_year"))
    return P.policy_change_impact(policy_changes(spark, root), policy_series(spark, root), purchases)


# ----------------------------------------------------------------- payloads


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot of every payload source as of the default day."""
    return Y.snapshot_as_of(Landing(spark, root).landed_payloads).select("payload_id", "source", "snapshot_date")


def sdmx_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every SDMX-JSON payload as one row per series and observation."""
    return Y.sdmx_decode(Landing(spark, root).landed_payloads)


def indicator_lags(spark: SparkSession, root: str) -> DataFrame:
    """Indicator values with the values one and twelve rows earlier in their series."""
    return E.indicator_lags(Landing(spark, root).landed_payloads)


def economic_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Monthly employment, leading indicator and price series per country with lags."""
    t = Landing(spark, root)
    return E.economic_indicators(t.landed_payloads, t.countries)


def border_matrix_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every border matrix payload as rows per snapshot, origin and destination."""
    t = Landing(spark, root)
    return R.border_matrix_decode(t.landed_payloads, t.lookups)


def border_matrix_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current border status per directed pair with the previous snapshot's status."""
    t = Landing(spark, root)
    return R.border_matrix_changes(t.landed_payloads, t.lookups, t.countries)


def border_closures_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Per destination, counts of origin pairs by border status in the current matrix."""
    return R.border_closures_by_destination(border_matrix_changes(spark, root))


def border_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each change of border status per directed pair across all snapshots."""
    t = Landing(spark, root)
    return R.border_status_timeline(t.landed_payloads, t.lookups)


def airport_restrictions(spark: SparkSession, root: str) -> DataFrame:
    """Airport notices of the current snapshot with country codes."""
    t = Landing(spark, root)
    return R.airport_restrictions(t.landed_payloads, t.countries)


def airport_closure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country, closed, no-traffic and noticed airports in the current snapshot."""
    return R.airport_closure_summary(airport_restrictions(spark, root))


def entry_bulletin_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest day's entry bulletins with cleaned text and numeric level."""
    return R.entry_bulletin_latest(Landing(spark, root).entry_bulletins)


def entry_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each new entry bulletin added to or removed from a country's rules."""
    return R.entry_rule_changes(Landing(spark, root).entry_bulletins)


def bulletin_map_decode(spark: SparkSession, root: str) -> DataFrame:
    """The bulletin map as per-country entry text and restriction level."""
    return R.bulletin_map_decode(Landing(spark, root).landed_payloads)


def restriction_pages(spark: SparkSession, root: str) -> DataFrame:
    """Country restriction rows extracted from the landed pages."""
    t = Landing(spark, root)
    return R.restriction_pages(t.landed_payloads, t.lookups)


# ----------------------------------------------------------------- country panel


def _country_panel(spark: SparkSession, root: str, purchases: DataFrame) -> DataFrame:
    return N.country_measures(
        purchases,
        bookings_by_travel_date(spark, root),
        search_demand(spark, root),
        case_rates(spark, root),
        search_interest_panel(spark, root),
        policy_series(spark, root),
        country_capacity(spark, root),
    )


def _compared_countries(spark: SparkSession, root: str, measures: list[str]) -> DataFrame:
    # Purchases are read several times (anchor day, last purchase day, panel): write them once.
    purchases = materialize(bookings_by_purchase_date(spark, root))
    return N.country_scorecard(
        _country_panel(spark, root, purchases),
        Landing(spark, root).countries,
        border_closures_by_destination(spark, root),
        N.anchor(purchases, search_interest_panel(spark, root)),
        measures,
    )


def country_panel(spark: SparkSession, root: str) -> DataFrame:
    """Seven-way daily country panel."""
    # Purchases are read twice (last purchase day, then the panel): write them once.
    return _country_panel(spark, root, materialize(bookings_by_purchase_date(spark, root))).select(*N.PANEL_COLUMNS)


def full_country_panel(spark: SparkSession, root: str) -> DataFrame:
    """The daily country panel with every measure, flows split by travel type, and policy labels."""
    return _country_panel(spark, root, materialize(bookings_by_purchase_date(spark, root))).select(*N.FULL_PANEL_COLUMNS)


def anchor_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest day on which a country has coronavirus interest and purchases."""
    return N.anchor_date(bookings_by_purchase_date(spark, root), search_interest_panel(spark, root))


def weekly_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """Mean new cases in the last week to the anchor day, indexed on the week before."""
    anchor_day = N.anchor(bookings_by_purchase_date(spark, root), search_interest_panel(spark, root))
    return N.weekly_new_cases(case_rates(spark, root), anchor_day)


def country_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per country, last-week indices against the pre-crisis and previous weeks."""
    return _compared_countries(spark, root, N.SCORECARD_MEASURES)


def full_country_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The country scorecard with an index for every measure of the full panel but case counts."""
    return N.with_geography(_compared_countries(spark, root, N.INDEXED_MEASURES), Landing(spark, root).countries)


def change_points(spark: SparkSession, root: str) -> DataFrame:
    """Change-point flags in every country's daily series of each panel measure."""
    return N.change_points(materialize(country_panel(spark, root)))


def annotated_country_panel(spark: SparkSession, root: str) -> DataFrame:
    """The country panel with change-point flags and geography."""
    return N.annotated_country_panel(materialize(country_panel(spark, root)), Landing(spark, root).countries)


# ----------------------------------------------------------------- markets


def market_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every directed capacity route with its market key and name."""
    t = Landing(spark, root)
    return M.market_keys(t.flight_capacity, t.countries)


def _market_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    tickets = (t.ticket_deltas, t.ticket_history, t.lookups, t.countries)
    purchases = B.bookings_by_purchase_date(*tickets, by_market=True)
    searches = S.search_demand(t.flight_searches, t.locations, t.countries, by_market=True)
    demand = M.market_demand(purchases, searches, t.countries)
    trips = B.bookings_by_travel_date(*tickets, by_market=True)
    return M.market_totals(demand, trips, C.route_capacity(t.flight_capacity, t.countries), t.countries)


def _market_attributes(spark: SparkSession, root: str) -> DataFrame:
    # Written once: both ends of a market read them, and their size is known then.
    return materialize(
        M.country_day_attributes(case_rates(spark, root), search_interest_panel(spark, root), M.filled_policy(policy_series(spark, root)))
    )


def _compared_market_days(spark: SparkSession, root: str) -> tuple[DataFrame, Column]:
    """The market days the scorecards compare, and their anchor day."""
    # The totals are read several times (demand span, anchor day, then the compared rows): write them once.
    days = M.panel_days(materialize(_market_totals(spark, root)))
    anchor_day = M.market_anchor(days, search_interest_panel(spark, root))
    return M.compared_days(days, anchor_day), anchor_day


def market_series(spark: SparkSession, root: str) -> DataFrame:
    """Demand, trips and capacity rolled up to markets per day."""
    return M.market_series(_market_totals(spark, root))


def market_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily market panel with cases, interest and policy at both ends."""
    # The series is read twice (its demand span, then its rows): write it once.
    days = M.panel_days(materialize(market_series(spark, root)))
    return M.market_panel(M.with_both_ends(days, _market_attributes(spark, root)))


def market_demand_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per market, last week's demand and capacity against two baselines."""
    return M.market_demand_scorecard(*_compared_market_days(spark, root))


def market_policy_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per market, policy on the anchor day against two baseline days."""
    days, anchor_day = _compared_market_days(spark, root)
    return M.market_policy_scorecard(M.with_both_ends(days, _market_attributes(spark, root)), anchor_day)


def market_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per market, 25 measures and the policy fields against two baselines."""
    days, anchor_day = _compared_market_days(spark, root)
    return M.market_scorecard(materialize(M.with_both_ends(days, _market_attributes(spark, root))), anchor_day)


def market_border_status(spark: SparkSession, root: str) -> DataFrame:
    """Per market, last week's passengers with the border status both ways."""
    # Bookings are read twice (each market's last day, then its last week): write them once.
    bookings = materialize(market_series(spark, root).select("market", "date", "pax"))
    return M.market_border_status(bookings, border_matrix_changes(spark, root))


def search_to_booking_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Searches per booked passenger by market and month."""
    return M.search_to_booking_ratio(market_series(spark, root))


def market_border_history(spark: SparkSession, root: str) -> DataFrame:
    """Every market day with its bookings and the border status valid on that day both ways."""
    t = Landing(spark, root)
    matrices = Y.of_source(t.landed_payloads, "border_matrix")
    return M.market_border_history(market_panel(spark, root), matrices, R.border_cells(matrices, t.lookups), t.countries)


def leading_indicator_strength(spark: SparkSession, root: str) -> DataFrame:
    """How strongly weekly signals foreshadow each market's bookings, by weeks of lead."""
    return O.leading_indicator_strength(market_panel(spark, root))


def market_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each market's passengers in the last four weeks, forecast from the weeks before."""
    return O.market_demand_forecast(materialize(market_panel(spark, root)))


# ----------------------------------------------------------------- releases


def products(spark: SparkSession, root: str) -> dict[str, Product]:
    """The country and market panels and both full scorecards, from one reading of the feeds."""
    t = Landing(spark, root)
    tickets = (t.ticket_deltas, t.ticket_history, t.lookups, t.countries)
    # No product tells points of sale or travel months apart: flows are stored per day and route.
    purchases = materialize(B.by_route(B.bookings_by_purchase_date(*tickets, by_market=True), "purchase_date", t.countries))
    trips = materialize(B.by_route(B.bookings_by_travel_date(*tickets, by_market=True), "travel_date", t.countries))
    searches = materialize(S.search_demand(t.flight_searches, t.locations, t.countries, key=S.ROUTE_DAY).drop("orig_name", "dest_name"))
    routes = materialize(C.route_capacity(t.flight_capacity, t.countries).drop("orig_name", "dest_name"))
    rates = materialize(K.case_rates(t.case_reports, t.lookups, t.countries))
    interest = materialize(I.search_interest_panel(t.interest_series))
    policy = materialize(P.policy_series(t.policy_tracker, t.countries, t.lookups))
    closures = R.border_closures_by_destination(R.border_matrix_changes(t.landed_payloads, t.lookups, t.countries))

    measures = N.country_measures(purchases, trips, searches, rates, interest, policy, C.country_capacity(routes))
    countries = materialize(measures.select(*N.FULL_PANEL_COLUMNS))
    scores = N.country_scorecard(countries, t.countries, closures, N.anchor(purchases, interest), N.INDEXED_MEASURES)

    totals = materialize(M.market_totals(M.market_demand(purchases, searches, t.countries), trips, routes, t.countries))
    attributes = materialize(M.country_day_attributes(rates, interest, M.filled_policy(policy)))
    days = M.panel_days(totals)
    anchor_day = M.market_anchor(days, interest)
    # Only the panel needs both ends of every day; the scorecard reads its few weeks twice.
    compared = materialize(M.with_both_ends(M.compared_days(days, anchor_day), attributes))
    return {
        "country_panel": Product(N.annotated_country_panel(countries, t.countries), ("country_code", "date"), "date"),
        "country_scorecard": Product(N.with_geography(scores, t.countries), ("country_code", "indexed_on")),
        "market_panel": Product(M.market_panel(M.with_both_ends(days, attributes)), ("market", "date"), "date"),
        "market_scorecard": Product(M.market_scorecard(compared, anchor_day), ("market", "indexed_on")),
    }


def product_release(spark: SparkSession, root: str) -> DataFrame:
    """Build both panels and both scorecards and publish them together; one row per product."""
    released = publish(spark, products(spark, root), state_dir(spark, "product_release", root))
    return released.select("product", "rows", "entities", "first_date", "last_date")
