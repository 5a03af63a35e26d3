"""Every job with a reference SQL statement gives the same rows as DuckDB on it,
on the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import pytest

import compare
from flightpulse.streaming import totals as T


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "table,totals,sql",
    [
        ("ticket_deltas", T.ticket_totals, T.TICKET_STREAM_TOTALS_SQL),
        ("flight_searches", T.search_totals, T.SEARCH_STREAM_TOTALS_SQL),
    ],
)
def test_running_totals_match_reference_sql(spark, data, table, totals, sql):
    root = compare.data_dir(data)
    result = compare.diff(totals(spark.read.parquet(f"{root}/{table}.parquet")), compare.duck(root), sql)
    assert result is None, result
