"""flightpulse: Spark jobs that track air-travel demand and its recovery from a shock.

The library turns landed feeds (ticket bookings, flight searches, flight capacity,
case counts, search interest, travel policy, border rules and economic indicators)
into daily country and market panels, year-over-year comparisons, change logs,
change-point flags and before-and-after scorecards.  Every job is a plain function
that takes DataFrames (or a :class:`~flightpulse.sources.tables.Landing` zone) and
returns a DataFrame, so Catalyst plans the whole chain at once.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
