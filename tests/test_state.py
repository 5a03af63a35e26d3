"""Stored state: file-ledger ingest counts every file once; merges by key commit atomically."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from flightpulse.plans import bookings as B
from flightpulse.plans import searches as S
from flightpulse.sources import ingest as G


def _ingest(spark, rows, target):
    G.ingest_files(
        spark,
        B.delta_rows(rows),
        target,
        keep=lambda r: B.curated_ticket_fact(r).withColumn("purchase_month", F.trunc("purchase_date", "month")),
        reject=B.quarantined_tickets,
        month_col="purchase_month",
    )
    fact = G.committed(spark, target, "fact")
    return fact.groupBy(*B.FACT_KEY).agg(F.sum("pax").alias("pax"))


def test_ingest_in_arrivals_equals_one_pass_and_reruns_change_nothing(spark, smoke_dir):
    deltas = spark.read.parquet(f"{smoke_dir}/ticket_deltas.parquet")
    expected = B.curated_ticket_fact(deltas)
    target = tempfile.mkdtemp(prefix="ingest-")
    files = sorted(r[0] for r in deltas.select("source_file").distinct().collect())
    first = deltas.where(F.col("source_file") < files[len(files) // 2])
    _ingest(spark, first, target)
    # A stopped run leaves an uncommitted batch folder behind; readers ignore it.
    first.limit(5).write.parquet(os.path.join(target, "fact", "batch=stopped", "purchase_month=2020-01-01"))
    _ingest(spark, deltas, target)
    again = _ingest(spark, deltas, target)
    assert again.exceptAll(expected).count() == 0
    assert expected.exceptAll(again).count() == 0
    quarantine = G.committed(spark, target, "quarantine")
    assert quarantine.count() == B.quarantined_tickets(deltas).count()


def test_only_months_of_several_batches_are_summed_again(spark):
    # Made-up searches: the second file adds to June and brings July, and repeats a row.
    columns = "source_file string, pos string, date_request int, request_outbound_date int, request_origin string, request_destination string, number_of_requests long"
    first = [("a", "AA", 20210607, 20210703, "X", "Y", 4), ("a", "AA", 20210501, 20210703, "X", "Y", 1), ("a", None, 20210501, 20210703, "X", "Y", 9)]
    second = [("b", "AA", 20210607, 20210704, "X", "Y", 3), ("b", "AA", 20210607, 20210704, "X", "Y", 3), ("b", "BB", 20210701, 20210704, "X", "Y", 2)]
    target = tempfile.mkdtemp(prefix="ingest-")

    def landed(rows):
        G.ingest_files(
            spark,
            spark.createDataFrame(rows, columns),
            target,
            keep=lambda r: S.curated_search_fact(r).withColumn("month", F.trunc("request_date", "month")),
            reject=S.quarantined_searches,
            month_col="month",
        )
        return G.committed_sums(spark, target, S.SEARCH_FACT_KEY, "requests", "month")

    def rows_of(fact):
        return sorted((r["request_date"].isoformat(), r["pos"], r["requests"]) for r in fact.collect())

    assert G.committed_sums(spark, target, S.SEARCH_FACT_KEY, "requests", "month") is None
    once = landed(first)
    assert rows_of(once) == [("2021-05-01", "AA", 1), ("2021-06-07", "AA", 4)]
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().toString().replace("Aggregate [batch", "")
    both = landed(first + second)
    assert rows_of(both) == [("2021-05-01", "AA", 1), ("2021-06-07", "AA", 10), ("2021-07-01", "BB", 2)]
    assert both.schema == once.schema


def test_a_stopped_ledger_write_records_nothing(spark, smoke_dir):
    deltas = spark.read.parquet(f"{smoke_dir}/ticket_deltas.parquet")
    target = tempfile.mkdtemp(prefix="ingest-")
    deltas.select("source_file").distinct().withColumn("batch", F.lit("stopped")).write.parquet(f"{target}/ledger/stopped")
    os.remove(f"{target}/ledger/stopped/_SUCCESS")
    got, expected = _ingest(spark, deltas, target), B.curated_ticket_fact(deltas)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_baseline_keeps_history_without_a_purchase_day(spark):
    rows = [("purchase", None, None, "Mar 2019", "ES", "Spain", "Italy", 10), ("purchase", "2019-01-02", None, "Mar 2019", "ES", "Spain", "Italy", 20)]
    history = spark.createDataFrame(rows, "basis string, purchase_date string, travel_date string, travel_month string, country_of_sale string, orig_country string, dest_country string, pax long")
    got = B.monthly_baseline_expansion(history.withColumn("purchase_date", F.to_date("purchase_date"))).collect()
    assert len(got) == 31 and {r["baseline"] for r in got} == {15.0}
