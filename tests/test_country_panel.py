"""The country panel sums purchases once, though it reads them twice."""

from flightpulse import jobs


def test_panel_reads_purchases_from_a_written_copy(spark, smoke_dir):
    assert [f for f in jobs.country_panel(spark, smoke_dir).inputFiles() if "/materialized/" in f]
