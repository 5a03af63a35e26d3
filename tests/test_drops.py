"""Raw files are read by their own headers; all files are made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from flightpulse.sources import drops
from flightpulse.sources import ingest

HEAD = "Purchase Date\tTravel_Date\tCountry of Sale\tOrig Country\tDest Country\tPax"
FILES = [
    (1, "tickets", "Tickets_purchased_1.tsv", f"{HEAD}\n2020-01-02\t2020-03-05\tES\tSpain\tItaly\t2\n2020-01-02\t2020-03-09\tES\tSpain\tItaly\t\n\n2020-01-02\tsoon\tES\tSpain\tItaly\t9"),
    (2, "tickets", "Tickets_purchased 2.tsv", 'Pax\tNote\tDest_Country\tOrig_Country\tCountry_of_Sale\tTravel_Date\tPurchase_Date\r\n3\tx\t"Italy"\t"Spain"\t"ES"\t"2020-03-31"\t"2020-01-02"\r\n1\tx\tItaly\tSpain\tNA\t2020-03-31\t2020-01-02\r\n'),
    (3, "tickets", "Tickets purchased 3.tsv", f"{HEAD}\n2020-01-02\t2020-03-05\tES\tSpain\tItaly\t100"),
    (4, "tickets", "Tickets_purchased_4.tsv", "Purchase Date\tTravel Date\n2020-01-02\t2020-03-05"),
    (5, "searches", "searches_1.csv", 'number_of_request,pos,date_request,request_outbound_date,request_origin,request_destination\n4,FR,20200102,20200401,"CDG","X,Y"\n5,FR,20200102,20201332,CDG,FCO\n6,,20200102,20200401,CDG,FCO'),
    (6, "searches", "historical_backfill.csv", "pos,date_request,request_outbound_date,request_origin,request_destination,number_of_requests\nFR,20200102,20200401,CDG,FCO,100"),
    (7, "searches", "searches_2.csv", None),
]
DAY, MARCH, APRIL = dt.date(2020, 1, 2), dt.date(2020, 3, 1), dt.date(2020, 4, 1)
DEMAND = [
    ("searches", DAY, "FR", "CDG", "X,Y", APRIL, 4),
    ("tickets", DAY, "ES", "Spain", "Italy", MARCH, 5),
    ("tickets", DAY, "NA", "Spain", "Italy", MARCH, 1),
]


def landed(spark):
    return drops.feed_files(spark.createDataFrame(FILES, "file_id long, folder string, file_name string, content string"))


def fact(spark, files, target):
    ingest.ingest_files(spark, files, target, keep=lambda rows: drops.demand(rows).withColumn("month", F.trunc("day", "month")), reject=drops.rejected, month_col="month")
    return sorted(tuple(r) for r in ingest.committed(spark, target, "fact").groupBy(*drops.DEMAND_KEY).agg(F.sum("amount")).collect())


def test_columns_are_found_by_name(spark):
    assert sorted(tuple(r) for r in drops.demand(landed(spark)).collect()) == DEMAND


def test_order_of_arrival_and_reruns_change_nothing(spark):
    files, target = landed(spark), tempfile.mkdtemp(prefix="drops-")
    fact(spark, files.where("file_id in (2, 5)"), target)
    assert fact(spark, files, target) == fact(spark, files, target) == DEMAND
    reasons = sorted((r["source_file"], r["reason"]) for r in ingest.committed(spark, target, "quarantine").collect())
    assert [(f, r.split(",")[0]) for f, r in reasons] == [
        ("1", "no_travel_date"), ("4", "no column Country_of_Sale"), ("5", "null_column"), ("5", "null_column"), ("7", "no column pos"),
    ]
