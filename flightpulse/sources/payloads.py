"""Decoders for landed payloads: SDMX-JSON cubes, border matrices, airport
notices, bulletin maps and restriction pages.

Payloads land as rows of ``landed_payloads`` (``payload_id``, ``source``,
``snapshot_date``, ``payload`` text).  Each decoder is a Spark job over those
rows: JSON is parsed with ``from_json`` and exploded with native functions,
so many payloads decode in parallel.  Only the HTML restriction pages need
Python, through ``mapInPandas`` with the standard library's HTML parser.
"""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightpulse.functions.shipping import ship_by_value
from flightpulse.operators.geography import latest_map

# Days a snapshot stays current: the newest snapshot within this many days up to the as-of day.
LOOKBACK_DAYS = 60
DEFAULT_AS_OF = dt.date(2021, 6, 30)


def of_source(payloads: DataFrame, source: str) -> DataFrame:
    return payloads.where(F.col("source") == source)


def snapshot_as_of(payloads: DataFrame, as_of: dt.date = DEFAULT_AS_OF, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Per source, the rows of the newest snapshot in ``[as_of - (lookback - 1), as_of]``.

    All rows of that day are kept; a source with no snapshot in the window gives no rows.
    """
    lo = as_of - dt.timedelta(days=lookback - 1)
    window = payloads.where(F.col("snapshot_date").between(F.lit(lo), F.lit(as_of)))
    return newest_snapshot(window)


def newest_snapshot(payloads: DataFrame) -> DataFrame:
    """Per source, the rows of its newest snapshot day.

    A subquery reads the newest day of every source from two narrow columns,
    so payload texts are filtered where they are read and never shuffled.
    """
    days = latest_map(payloads, "source", "snapshot_date", "snapshot_date")
    return payloads.where(F.col("snapshot_date") == F.try_element_at(days, F.col("source")))


# ---------------------------------------------------------------- SDMX-JSON

_NAMED = T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]))
_DIMENSION = T.StructType([T.StructField("name", T.StringType()), T.StructField("values", _NAMED)])
SDMX_SCHEMA = T.StructType(
    [
        T.StructField(
            "dataSets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "series",
                            T.MapType(
                                T.StringType(),
                                T.StructType(
                                    [
                                        T.StructField(
                                            "observations", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))
                                        )
                                    ]
                                ),
                            ),
                        )
                    ]
                )
            ),
        ),
        T.StructField(
            "structure",
            T.StructType(
                [
                    T.StructField(
                        "dimensions",
                        T.StructType(
                            [
                                T.StructField("series", T.ArrayType(_DIMENSION)),
                                T.StructField("observation", T.ArrayType(_DIMENSION)),
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)
# Series dimensions read from an SDMX key, by dimension name.
SDMX_SERIES_FIELDS = {"subject": "Subject", "country": "Country", "measure": "Measure", "frequency": "Frequency"}


def _value_names(dims: Column, key: Column) -> Column:
    """Map of dimension name to the value name its key position selects."""
    parts = F.split(key, ":")
    names = F.transform(
        dims,
        lambda d, i: F.get(d["values"], F.get(parts, i).cast("int"))["name"],
    )
    return F.map_from_arrays(F.transform(dims, lambda d: d["name"]), names)


def sdmx_decode(payloads: DataFrame, prefix: str = "sdmx_") -> DataFrame:
    """One row per series and observation of every SDMX-JSON payload whose source starts with ``prefix``.

    Key positions resolve to their dimension's value names; a three-dimension
    payload has no Measure (NULL).  The observation key resolves to the Time
    value, parsed from ``Mon-yyyy`` to the first day of the month, and the
    value is element 0 of the observation array.
    """
    parsed = payloads.where(F.col("source").startswith(prefix)).select(
        "payload_id", "source", "snapshot_date", F.from_json("payload", SDMX_SCHEMA).alias("doc")
    )
    dims = F.col("doc.structure.dimensions.series")
    times = F.get(F.col("doc.structure.dimensions.observation"), 0)["values"]
    # Names and times are looked up inside the document, so no row carries a copy of its lists.
    named = F.transform(
        F.map_entries(F.get(F.col("doc.dataSets"), 0)["series"]),
        lambda entry: F.struct(
            _value_names(dims, entry["key"]).alias("names"),
            F.transform(
                F.map_entries(entry["value"]["observations"]),
                lambda o: F.struct(F.get(times, o["key"].cast("int"))["name"].alias("time"), F.get(o["value"], 0).alias("value")),
            ).alias("observations"),
        ),
    )
    series = parsed.select("payload_id", "source", "snapshot_date", F.explode(named).alias("s"))
    observations = series.select(
        "payload_id",
        "source",
        "snapshot_date",
        *[F.try_element_at("s.names", F.lit(v)).alias(k) for k, v in SDMX_SERIES_FIELDS.items()],
        F.explode("s.observations").alias("o"),
    )
    return observations.select(
        "payload_id",
        "source",
        "snapshot_date",
        *SDMX_SERIES_FIELDS,
        F.try_to_date("o.time", "MMM-yyyy").alias("month"),
        F.col("o.value").alias("value"),
    )


# ---------------------------------------------------------------- border matrix

# Border status by the leading digit of a matrix cell.
BORDER_STATUS = {"0": "Open", "1": "Restricted", "2": "Closed", "3": "Open"}
MATRIX_PREFIX = "var RestrictionMatrix ="


def border_matrix_decode(payloads: DataFrame, labels: Column) -> DataFrame:
    """One row per snapshot, origin and destination of every border matrix payload.

    ``ARRIVAL_ISO3`` lists the origins; every other key is a destination whose
    array aligns with it by position (a shorter array covers its first
    origins).  A cell ``b-r1,r2`` gives the border status and the rule
    numbers (``0`` means none), whose labels join with a blank line.
    ``labels`` maps a rule's number to its label.
    """
    body = F.replace(F.replace(F.col("payload"), F.lit(MATRIX_PREFIX), F.lit("")), F.lit(";"), F.lit(""))
    parsed = of_source(payloads, "border_matrix").select(
        "payload_id", "snapshot_date", F.from_json(body, "map<string,array<string>>").alias("m")
    )
    dests = parsed.select(
        "payload_id",
        "snapshot_date",
        F.col("m")["ARRIVAL_ISO3"].alias("origins"),
        F.explode(F.map_filter("m", lambda k, v: k != F.lit("ARRIVAL_ISO3"))).alias("destination_iso3", "cells"),
    )
    # Each cell meets its origin inside the arrays, so no row carries a copy of the origins.
    placed = F.transform(
        F.slice("cells", 1, F.size("origins")),
        lambda cell, i: F.struct(F.get("origins", i).alias("origin_iso3"), cell.alias("cell")),
    )
    cells = dests.select("payload_id", "snapshot_date", "destination_iso3", F.inline(placed)).withColumn("labels", labels)
    status = F.create_map(*[x for k, v in BORDER_STATUS.items() for x in (F.lit(k), F.lit(v))])
    split_at = F.instr("cell", "-")
    border_code = F.when(split_at > 0, F.substring("cell", 1, split_at - 1)).otherwise(F.col("cell"))
    rules_text = F.when(split_at > 0, F.expr("substring(cell, instr(cell, '-') + 1)"))
    numbers = F.filter(F.split(rules_text, ","), lambda r: (F.trim(r) != F.lit("0")) & (F.trim(r) != F.lit("")))
    rule_names = F.filter(F.transform(numbers, lambda r: F.try_element_at("labels", F.trim(r))), lambda x: x.isNotNull())
    out = cells.select(
        "payload_id",
        "snapshot_date",
        "origin_iso3",
        "destination_iso3",
        F.try_element_at(status, F.trim(border_code)).alias("border"),
        rule_names.alias("rule_labels"),
        F.size(F.coalesce(numbers, F.array().cast("array<string>"))).alias("rule_count"),
    )
    return out.withColumn(
        "restrictions", F.when(F.size("rule_labels") > 0, F.array_join("rule_labels", "\n\n"))
    )


# ---------------------------------------------------------------- airport notices

NOTICE_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("airportCode", T.StringType()),
            T.StructField("airportName", T.StringType()),
            T.StructField("cityName", T.StringType()),
            T.StructField("countryCode", T.StringType()),
            T.StructField("countryName", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("NoTraffic", T.BooleanType()),
            T.StructField("Closed", T.BooleanType()),
            T.StructField("notams", T.StringType()),
        ]
    )
)


def airport_notices_decode(payloads: DataFrame) -> DataFrame:
    """One row per airport of airport notice payloads; notices joined by a blank line."""
    rows = of_source(payloads, "airport_notices").select(
        "payload_id", F.explode(F.from_json("payload", NOTICE_SCHEMA)).alias("a")
    )
    message = F.from_json(F.col("a.notams"), "struct<message:map<string,string>>")["message"]
    return rows.select(
        "payload_id",
        F.col("a.airportCode").alias("airport_code"),
        F.col("a.airportName").alias("airport_name"),
        F.col("a.cityName").alias("city_name"),
        F.col("a.countryCode").alias("country_iso3"),
        F.col("a.countryName").alias("country_name"),
        F.col("a.latitude").alias("latitude"),
        F.col("a.longitude").alias("longitude"),
        F.col("a.NoTraffic").alias("no_traffic"),
        F.col("a.Closed").alias("closed"),
        F.when(F.col("a.notams").isNotNull(), F.array_join(F.map_values(message), "\n\n")).alias("notams"),
    )


# ---------------------------------------------------------------- bulletin map

BULLETIN_MAP_SCHEMA = "struct<values:map<string,struct<gdp:string,gdpAdjusted:int>>>"


def bulletin_map_decode(payloads: DataFrame) -> DataFrame:
    """One row per country of the bulletin map payloads: HTML text and restriction level."""
    return of_source(payloads, "bulletin_map").select(
        "payload_id",
        F.explode(F.from_json("payload", BULLETIN_MAP_SCHEMA)["values"]).alias("country_code", "v"),
    ).select("payload_id", "country_code", F.col("v.gdp").alias("html"), F.col("v.gdpAdjusted").alias("level"))


# ---------------------------------------------------------------- restriction pages

# Class of the page blocks that hold one country's restrictions.
PAGE_ROW_CLASS = "notion-selectable notion-page-block notion-collection-item"
PAGE_FIELDS = (
    "country",
    "borders",
    "proposed_end_date",
    "restricted_countries",
    "entry_restrictions",
    "entry_requirements",
    "sources",
    "last_edit",
)
PAGE_SCHEMA = T.StructType(
    [T.StructField("payload_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in PAGE_FIELDS]
)


# HTML tags that have no end tag.
NEVER_CLOSED = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr")


class _RowCollector(HTMLParser):
    """Collects, per row block, the text of its first direct child divs."""

    def __init__(self, width: int):
        super().__init__(convert_charrefs=True)
        self.width = width
        self.rows: list[list[str | None]] = []
        # Open tags with their part on the page: 'row', 'cell' or 'inside'.
        self.stack: list[tuple[str, str]] = []
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag in NEVER_CLOSED:
            return
        part = "inside"
        if tag == "div":
            # A new block ends an open paragraph.
            while self.stack and self.stack[-1] == ("p", "inside"):
                self.stack.pop()
            if dict(attrs).get("class") == PAGE_ROW_CLASS:
                part = "row"
                self.rows.append([])
            elif self.stack and self.stack[-1][1] == "row":
                part = "cell"
                self.cell = []
        self.stack.append((tag, part))

    def handle_endtag(self, tag):
        # An end tag also ends what was left open within; without a start it means nothing.
        ended = None
        while ended != tag and any(open_tag == tag for open_tag, _ in self.stack):
            ended, part = self.stack.pop()
            if part == "cell":
                if len(self.rows[-1]) < self.width:
                    self.rows[-1].append("".join(self.cell or []).strip())
                self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def _page_rows(batches):
    width = len(PAGE_FIELDS)
    for pdf in batches:
        out = []
        for pid, html in zip(pdf["payload_id"], pdf["payload"]):
            parser = _RowCollector(width)
            parser.feed(html or "")
            parser.close()
            for n, cells in enumerate(parser.rows):
                cells = cells + [None] * (width - len(cells))
                out.append([pid, n, *cells])
        yield pd.DataFrame(out, columns=["payload_id", "row_no", *PAGE_FIELDS])


def restriction_page_rows(payloads: DataFrame) -> DataFrame:
    """One row per country block of every restriction page payload, in page order (``row_no``)."""
    pages = of_source(payloads, "restriction_page").select("payload_id", "payload")
    return pages.mapInPandas(_page_rows, PAGE_SCHEMA)


# Python workers may not have this package installed; ship this module with the functions.
ship_by_value(__name__)


SDMX_DECODE_SQL = """
WITH p AS (
    SELECT payload_id, source, snapshot_date, CAST(payload AS JSON) AS j FROM landed_payloads
    WHERE starts_with(source, 'sdmx_')
),
d AS (
    SELECT payload_id, source, snapshot_date,
           from_json(json_extract(j, '$.structure.dimensions.series'),
                     '[{"name": "VARCHAR", "values": [{"id": "VARCHAR", "name": "VARCHAR"}]}]') AS dims,
           from_json(json_extract(j, '$.structure.dimensions.observation[0].values'),
                     '[{"id": "VARCHAR", "name": "VARCHAR"}]') AS times,
           json_extract(j, '$.dataSets[0].series') AS series
    FROM p
),
s AS (
    SELECT *, list_transform(dims, lambda x: x.name) AS dim_names, unnest(json_keys(series)) AS skey FROM d
),
o AS (
    SELECT *, string_split(skey, ':') AS parts,
           json_extract(series, '$."' || skey || '".observations') AS obs
    FROM s
),
v AS (SELECT *, unnest(json_keys(obs)) AS okey FROM o)
SELECT payload_id, source, snapshot_date,
       CASE WHEN list_position(dim_names, 'Subject') IS NULL THEN NULL ELSE dims[list_position(dim_names, 'Subject')]."values"[CAST(parts[list_position(dim_names, 'Subject')] AS INTEGER) + 1].name END AS subject, CASE WHEN list_position(dim_names, 'Country') IS NULL THEN NULL ELSE dims[list_position(dim_names, 'Country')]."values"[CAST(parts[list_position(dim_names, 'Country')] AS INTEGER) + 1].name END AS country, CASE WHEN list_position(dim_names, 'Measure') IS NULL THEN NULL ELSE dims[list_position(dim_names, 'Measure')]."values"[CAST(parts[list_position(dim_names, 'Measure')] AS INTEGER) + 1].name END AS measure, CASE WHEN list_position(dim_names, 'Frequency') IS NULL THEN NULL ELSE dims[list_position(dim_names, 'Frequency')]."values"[CAST(parts[list_position(dim_names, 'Frequency')] AS INTEGER) + 1].name END AS frequency,
       CAST(try_strptime(times[CAST(okey AS INTEGER) + 1].name, '%b-%Y') AS DATE) AS month,
       TRY_CAST(json_extract_string(obs, '$."' || okey || '"[0]') AS DOUBLE) AS value
FROM v
"""
