"""Payload decoders on small made-up payloads, including ragged and partial documents."""

import datetime as dt
import json

from pyspark.sql import functions as F

from flightpulse.sources import payloads as P

SCHEMA = "payload_id long, source string, snapshot_date date, payload string"
DAY = dt.date(2021, 6, 1)


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sdmx(dims, series, months):
    return json.dumps(
        {
            "header": {"id": "made-up"},
            "dataSets": [{"series": {k: {"observations": obs} for k, obs in series.items()}}],
            "structure": {
                "dimensions": {
                    "series": [{"name": n, "values": [{"id": v, "name": v} for v in vals]} for n, vals in dims],
                    "observation": [{"name": "Time", "values": [{"id": m, "name": m} for m in months]}],
                }
            },
        }
    )


def test_sdmx_round_trip_with_three_and_four_dimensions(spark):
    four = _sdmx(
        [("Subject", ["S1", "S2"]), ("Country", ["Aland", "Bland"]), ("Measure", ["M1"]), ("Frequency", ["Monthly"])],
        {"1:0:0:0": {"0": [1.5, None], "2": [None, None]}, "0:1:0:0": {"1": [2.5]}},
        ["Jan-2020", "Feb-2020", "Mar-2020"],
    )
    three = _sdmx(
        [("Subject", ["Lead"]), ("Country", ["Aland"]), ("Frequency", ["Monthly"])],
        {"0:0:0": {"1": [7.0]}},
        ["Jan-2020", "Feb-2020"],
    )
    rows = [(1, "sdmx_prices", DAY, four), (2, "sdmx_leading", DAY, three), (3, "border_matrix", DAY, "{}")]
    out = P.sdmx_decode(_frame(spark, rows)).collect()
    got = sorted((r["payload_id"], r["subject"], r["country"], r["measure"], r["frequency"], r["month"], r["value"]) for r in out)
    assert got == [
        (1, "S1", "Bland", "M1", "Monthly", dt.date(2020, 2, 1), 2.5),
        (1, "S2", "Aland", "M1", "Monthly", dt.date(2020, 1, 1), 1.5),
        (1, "S2", "Aland", "M1", "Monthly", dt.date(2020, 3, 1), None),
        (2, "Lead", "Aland", None, "Monthly", dt.date(2020, 2, 1), 7.0),
    ]


def test_border_matrix_cells(spark):
    body = {
        "ARRIVAL_ISO3": ["AAA", "BBB", "CCC"],
        "AAA": ["0-0", "2-1,3", "1-2"],
        "BBB": ["3-0", "1-3,1"],
    }
    payload = "var RestrictionMatrix = " + json.dumps(body) + ";"
    labels = F.create_map(*[F.lit(x) for x in ("1", "Quarantine", "2", "Test", "3", "Visa")])
    out = P.border_matrix_decode(_frame(spark, [(9, "border_matrix", DAY, payload)]), labels).collect()
    got = sorted((r["origin_iso3"], r["destination_iso3"], r["border"], r["restrictions"], r["rule_count"]) for r in out)
    assert got == [
        ("AAA", "AAA", "Open", None, 0),
        ("AAA", "BBB", "Open", None, 0),
        ("BBB", "AAA", "Closed", "Quarantine\n\nVisa", 2),
        ("BBB", "BBB", "Restricted", "Visa\n\nQuarantine", 2),
        ("CCC", "AAA", "Restricted", "Test", 1),
    ]


def test_airport_notices_join_messages_in_document_order(spark):
    doc = [
        {"airportCode": "XA", "countryCode": "AAA", "NoTraffic": False, "Closed": True,
         "notams": json.dumps({"message": {"b": "first", "a": "second"}})},
        {"airportCode": "XB", "countryCode": "BBB", "NoTraffic": True, "Closed": False},
    ]
    out = P.airport_notices_decode(_frame(spark, [(4, "airport_notices", DAY, json.dumps(doc))])).collect()
    got = sorted((r["airport_code"], r["closed"], r["no_traffic"], r["notams"]) for r in out)
    assert got == [("XA", True, False, "first\n\nsecond"), ("XB", False, True, None)]


def test_restriction_page_rows(spark):
    cls = P.PAGE_ROW_CLASS
    html = (
        f'<div><div class="{cls}"><div> Aland </div><div>Open</div><div>2021-07-01</div></div>'
        f'<div class="other"><div>skip</div></div>'
        f'<div class="{cls}">' + "".join(f"<div> c{i} &amp; d </div>" for i in range(9)) + "</div></div>"
    )
    out = P.restriction_page_rows(_frame(spark, [(5, "restriction_page", DAY, html)])).orderBy("row_no").collect()
    assert [(r["country"], r["borders"], r["proposed_end_date"], r["last_edit"]) for r in out] == [
        ("Aland", "Open", "2021-07-01", None),
        ("c0 & d", "c1 & d", "c2 & d", "c7 & d"),
    ]


def test_restriction_rows_have_direct_child_blocks_only(spark):
    html = f'<div class="{P.PAGE_ROW_CLASS}"><span><div>wrapped</div></span><div>Aland<br><div>in it</div></div><p>between<div>Open</div></div><div>after</div>'
    out = P.restriction_page_rows(_frame(spark, [(6, "restriction_page", DAY, html)])).collect()
    assert [(r["country"], r["borders"], r["proposed_end_date"]) for r in out] == [("Alandin it", "Open", None)]


def test_snapshot_as_of_keeps_all_rows_of_the_newest_day(spark):
    rows = [
        (1, "a", dt.date(2021, 6, 1), "x"),
        (2, "a", dt.date(2021, 6, 20), "x"),
        (3, "a", dt.date(2021, 6, 20), "x"),
        (4, "b", dt.date(2021, 3, 1), "x"),
        (5, "a", dt.date(2021, 7, 1), "x"),
    ]
    out = P.snapshot_as_of(_frame(spark, rows), dt.date(2021, 6, 30)).collect()
    assert sorted(r["payload_id"] for r in out) == [2, 3]
