"""What foreshadows a market's bookings, and a forecast made from it.

Both jobs start from the daily market panel, summed or averaged to weeks from
Monday to Sunday: one aggregation whose result has a row per market and week.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import week_start
from flightpulse.operators.geography import small
from flightpulse.sources.tables import materialize

# Averaged to weeks at both ends of a market; passengers and requests are summed.
LEVELS = [f"{m}_{k}" for m in ("new_cases", "interest_coronavirus", "c8_international_travel", "containment_health_index") for k in (1, 2)]
SIGNALS = ["requests", *LEVELS]
MOST_LEAD_WEEKS = 8
# A series whose values differ by less than this share of their size does not vary.
ROUNDING = 1e-9

HELD_OUT_WEEKS = 4
# How far forecasts may move from the recent mean towards the model, to be chosen by a backtest.
TRUST = (0.0, 0.25, 0.5, 0.75, 1.0)
# Past weeks that a situation needs for a median of its own, and the smallest move that counts as one.
LEAST_WEEKS = 50
NOTICED = 0.05


def weekly(panel: DataFrame) -> DataFrame:
    """Passengers, requests and mean levels per market and week with any panel row.

    The days of a market are brought together first, so that whatever follows per market needs no other shuffle.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("pax", "requests")]
    return panel.repartition("market").groupBy("market", week_start("date").alias("week")).agg(*sums, *[F.avg(c).alias(c) for c in LEVELS])


def leading_indicator_strength(panel: DataFrame) -> DataFrame:
    """How each weekly signal correlates with a market's passengers some weeks later.

    One row per market, signal and lead of 0 to 8 weeks with at least one pair
    of weeks.  The passengers of later weeks are looked up within a market, whose weeks are
    together already, so the panel is shuffled only once.
    """
    def later(lead: int) -> Column:
        that_week = Window.partitionBy("market").orderBy(F.unix_date("week").cast("long")).rangeBetween(7 * lead, 7 * lead)
        return F.struct(F.lit(lead).alias("lead_weeks"), F.max("pax").over(that_week).cast("double").alias("later_pax"))

    weeks = weekly(panel).withColumn("later", F.array(*[later(n) for n in range(MOST_LEAD_WEEKS + 1)]))
    pairs = weeks.select("market", *SIGNALS, F.inline("later")).where(F.col("later_pax").isNotNull())

    def strength(signal: str) -> Column:
        value = F.col(signal).cast("double")
        paired = F.when(value.isNotNull(), F.col("later_pax"))
        varies = reduce(
            lambda a, b: a & b,
            [F.max(c) - F.min(c) > ROUNDING * F.greatest(F.abs(F.max(c)), F.abs(F.min(c))) for c in (value, paired)],
        )
        pearson = F.try_divide(F.covar_pop(value, paired), F.stddev_pop(value) * F.stddev_pop(paired))
        enough = F.when((F.count(value) >= 3) & varies, pearson)
        return F.struct(F.lit(signal).alias("signal"), F.count(value).alias("weeks"), enough.alias("correlation")).alias(signal)

    by_lead = pairs.groupBy("market", "lead_weeks").agg(*[strength(s) for s in SIGNALS])
    return by_lead.select("market", "lead_weeks", F.explode(F.array(*SIGNALS)).alias("x")).where("x.weeks > 0").select(
        "market", "x.signal", "lead_weeks", "x.weeks", "x.correlation"
    )


def whole_weeks(panel: DataFrame) -> list[dt.date]:
    """The Mondays of all weeks that lie wholly between the panel's first and last day."""
    first, last = panel.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return []
    monday = first + dt.timedelta(days=-first.weekday() % 7)
    return [monday + dt.timedelta(weeks=i) for i in range(((last - monday).days + 1) // 7)]


def origins(weeks: DataFrame, mondays: list[dt.date]) -> DataFrame:
    """What is known of every market at the end of each of the given weeks, weeks without rows included.

    ``base`` is the mean passengers of the last four weeks and ``scale`` its size for comparisons
    between markets; ``size`` is its order of magnitude.  The :data:`MOVES` say whether the last
    weeks rose (1), fell (-1) or stayed (0) against those before.
    """
    markets = weeks.select("market").distinct()
    grid = markets.select("market", F.explode(F.sequence(F.lit(mondays[0]), F.lit(mondays[-1]), F.expr("interval 7 days"))).alias("week"))
    filled = grid.join(weeks, ["market", "week"], "left").fillna(0)
    recent = Window.partitionBy("market").orderBy("week").rowsBetween(-3, 0)
    before = Window.partitionBy("market").orderBy("week").rowsBetween(-7, -4)
    ends = {name: (F.col(f"{name}_1") + F.col(f"{name}_2")) / 2 for name in ("new_cases", "interest_coronavirus", "c8_international_travel", "containment_health_index")}
    means = filled.withColumns(ends).withColumns(
        {f"{when}_{c}": F.avg(c).over(w) for c in ("pax", "requests", *ends) for when, w in (("now", recent), ("then", before))}
    )
    scale = F.greatest(F.col("now_pax"), F.lit(0)) + 1
    moves = {
        "last_week": (F.col("pax") - F.col("now_pax")) / scale,
        "month_before": (F.col("then_pax") - F.col("now_pax")) / scale,
        "searches": (F.col("now_requests") - F.col("then_requests")) / (F.abs("now_requests") + F.abs("then_requests") + 1),
        "cases": F.log1p(F.greatest("now_new_cases", F.lit(0))) - F.log1p(F.greatest("then_new_cases", F.lit(0))),
        "interest": (F.col("now_interest_coronavirus") - F.col("then_interest_coronavirus")) / 100,
        "travel_level": F.col("now_c8_international_travel") - F.col("then_c8_international_travel"),
        "policy_index": (F.col("now_containment_health_index") - F.col("then_containment_health_index")) / 100,
    }
    def direction(x: Column) -> Column:
        return F.when(x > NOTICED, 1).when(x < -NOTICED, -1).otherwise(0)

    size = F.floor(F.log2(4 * scale)).cast("int")
    return means.where(F.col("then_pax").isNotNull()).select(
        "market", "week", F.col("now_pax").alias("base"), scale.alias("scale"), size.alias("size"), *[direction(moves[name]).alias(name) for name in MOVES]
    )


MOVES = ["last_week", "month_before", "searches", "cases", "interest", "travel_level", "policy_index"]


def ahead(known: DataFrame) -> DataFrame:
    """Each origin once for every week to forecast, which replaces its own."""
    return known.withColumn("week", F.explode(F.transform(F.sequence(F.lit(1), F.lit(HELD_OUT_WEEKS)), lambda n: F.date_add("week", n * 7))))


def with_move(rows: DataFrame, known: DataFrame, weeks: DataFrame, last: dt.date) -> DataFrame:
    """``rows`` with ``move``, by how much of its scale a market will leave its base, learned from weeks up to ``last``.

    It is the median of what markets of that size did in the same situation, or in any where the situation is rare.
    """
    # Origins as far apart as forecasts reach: every past week is forecast once.
    spaced = known.where(F.datediff(F.lit(last), "week") % (7 * HELD_OUT_WEEKS) == 0)
    past = ahead(spaced).where(F.col("week") <= F.lit(last)).join(weeks.select("market", "week", "pax"), ["market", "week"], "left")
    moved = (F.coalesce("pax", F.lit(0)) - F.col("base")) / F.col("scale")
    median = F.percentile_approx(moved, 0.5, 1000)
    situations = materialize(past.groupBy("size", *MOVES).agg(F.count(F.lit(1)).alias("n"), median.alias("of_situation")))
    sizes = materialize(past.groupBy("size").agg(median.alias("of_size")))
    found = rows.join(small(situations.where(F.col("n") >= LEAST_WEEKS)), ["size", *MOVES], "left").join(small(sizes), "size", "left")
    return found.withColumn("move", F.coalesce("of_situation", "of_size", F.lit(0.0)))


def forecast(trust: float) -> Column:
    return F.greatest(F.col("base") + trust * F.col("move") * F.col("scale"), F.lit(0.0))


def market_demand_forecast(panel: DataFrame) -> DataFrame:
    """Passengers of the last four whole weeks per market, forecast from the weeks before them.

    The model learns from all markets and past weeks how far passengers typically leave their recent
    mean, given its size and the latest moves of bookings, searches, cases, interest and policy.  How far to
    trust it is settled by forecasting the last four weeks of the learning time from what was known before.
    ``baseline`` is the recent mean itself.  Medians make the absolute error small, so markets with few
    passengers are mostly forecast at 0.
    """
    mondays = whole_weeks(panel)
    learning, held_out = mondays[:-HELD_OUT_WEEKS], mondays[-HELD_OUT_WEEKS:]
    columns = "market string, week date, pax long, baseline double, forecast double"
    if not learning:
        return panel.sparkSession.createDataFrame([], columns)
    weeks = materialize(weekly(panel.where(F.col("date").between(F.lit(mondays[0]), F.lit(mondays[-1] + dt.timedelta(days=6))))))
    past = weeks.where(F.col("week") <= F.lit(learning[-1]))
    last_four = past.where(F.col("week") > F.lit(learning[-1] - dt.timedelta(weeks=4)))
    means = last_four.groupBy("market").agg((F.sum("pax") / 4).alias("baseline"))
    rows = past.select("market").distinct().join(means, "market", "left").fillna(0.0)
    rows = rows.withColumn("week", F.explode(F.lit(held_out))).join(weeks.select("market", "week", "pax"), ["market", "week"], "left").fillna(0)

    known = materialize(origins(past, learning))
    now = with_move(ahead(known.where(F.col("week") == F.lit(learning[-1]))), known, past, learning[-1])
    earlier = learning[-1] - dt.timedelta(weeks=HELD_OUT_WEEKS)
    tried = with_move(ahead(known.where(F.col("week") == F.lit(earlier))), known, past, earlier)
    results = tried.join(past.select("market", "week", "pax"), ["market", "week"], "left").fillna(0, ["pax"])
    errors = results.agg(*[F.sum(F.abs(forecast(t) - F.col("pax"))) for t in TRUST]).first()
    trust = min(zip(errors, TRUST, strict=True))[1] if errors[0] is not None else 0.0
    found = now.select("market", "week", forecast(trust).alias("forecast"))
    joined = rows.join(small(found), ["market", "week"], "left")
    return joined.select("market", "week", "pax", "baseline", F.coalesce("forecast", F.greatest("baseline", F.lit(0.0))).alias("forecast"))


# Reference SQL (DuckDB dialect) over the landed tables, used to test the correlations above.


def _leading_indicator_strength_sql() -> str:
    from flightpulse.plans.markets import MARKET_PANEL_SQL

    signals = " UNION ALL ".join(f"SELECT market, week, '{s}' AS signal, CAST({s} AS DOUBLE) AS value FROM w" for s in SIGNALS)
    return f"""
WITH w AS (
    SELECT market, CAST(date_trunc('week', date) AS DATE) AS week, COALESCE(SUM(pax), 0) AS pax,
           COALESCE(SUM(requests), 0) AS requests, {', '.join(f'AVG({c}) AS {c}' for c in LEVELS)}
    FROM ({MARKET_PANEL_SQL}) GROUP BY ALL
),
p AS (
    SELECT s.market, signal, lead_weeks, value, CAST(w.pax AS DOUBLE) AS pax
    FROM ({signals}) s CROSS JOIN (SELECT CAST(unnest(range({MOST_LEAD_WEEKS + 1})) AS INTEGER) AS lead_weeks) l
    JOIN w ON w.market = s.market AND w.week = s.week + 7 * lead_weeks
    WHERE value IS NOT NULL
)
SELECT market, signal, lead_weeks, count(*) AS weeks,
       CASE WHEN count(*) >= 3 AND max(pax) > min(pax) AND max(value) - min(value) > 1e-9 * greatest(abs(max(value)), abs(min(value)))
            THEN corr(value, pax) END AS correlation
FROM p GROUP BY ALL
"""


LEADING_INDICATOR_STRENGTH_SQL = _leading_indicator_strength_sql()
