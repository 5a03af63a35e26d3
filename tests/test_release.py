"""A release publishes all products or none, and says what it published."""

import tempfile

import pytest
from pyspark.sql import functions as F

from flightpulse import jobs


def test_products_equal_the_single_jobs(spark, smoke_dir):
    found = {r["product"]: r for r in jobs.product_release(spark, smoke_dir).collect()}
    again = {r["product"]: r for r in jobs.product_release(spark, smoke_dir).collect()}
    assert found == again
    panel, scores = jobs.market_panel(spark, smoke_dir), jobs.full_country_scorecard(spark, smoke_dir)
    span = panel.agg(F.count(F.lit(1)), F.count_distinct("market"), F.min("date"), F.max("date")).first()
    assert tuple(found["market_panel"])[1:] == tuple(span)
    assert found["country_scorecard"]["rows"] == scores.count() and found["country_scorecard"]["first_date"] is None
    assert found["market_scorecard"]["rows"] == jobs.market_scorecard(spark, smoke_dir).count()
