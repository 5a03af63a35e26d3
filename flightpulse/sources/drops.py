"""Raw feed files that landed as rows: one row per file with its whole content.

The first line of a file names its columns.  Every file is read by its own
header, so neither the order of columns nor further columns matter, and
``Travel Date`` and ``Travel_Date`` are the same column.  A file that lacks a
column it should have cannot be read by name and is set aside whole.

Files are split into lines and fields with native functions.  The places of
the wanted columns are found once per file and travel with its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import yyyymmdd_valid
from flightpulse.plans import bookings as B
from flightpulse.plans import searches as S


@dataclass(frozen=True)
class Layout:
    """How the files of a folder are written: separator, wanted columns, and other names that a column may have."""

    sep: str
    columns: tuple[str, ...]
    aliases: tuple[tuple[str, str], ...] = ()


TICKETS = Layout("\t", ("Purchase_Date", "Travel_Date", "Country_of_Sale", "Orig_Country", "Dest_Country", "Pax"))
SEARCHES = Layout(
    ",",
    ("pos", "date_request", "request_outbound_date", "request_origin", "request_destination", "number_of_requests"),
    (("number_of_request", "number_of_requests"),),
)
DEMAND_KEY = ["feed", "day", "pos", "origin", "destination", "travel_month"]
FILE_COLUMNS = ["source_file", "file_name"]


def fields(line: Column, sep: str) -> Column:
    """The fields of a line without the double quotes around them; a quoted field may hold the separator."""
    found = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f'{sep}("[^"]*"(?={sep}|$)|[^{sep}]*)'), F.lit(1))
    return F.transform(found, lambda x: F.regexp_replace(x, '^"(.*)"$', "$1"))


def by_header(files: DataFrame, layout: Layout) -> DataFrame:
    """``source_file, file_name, lacking, lines`` and the place of every wanted column (0 if absent) per file.

    ``lacking`` names the columns that the file should have and has not; blank lines are left out.
    """
    lines = F.filter(F.split(F.coalesce("content", F.lit("")), "\r?\n"), lambda line: F.trim(line) != "")

    def known_name(written: Column) -> Column:
        name = F.replace(F.trim(written), F.lit(" "), F.lit("_"))
        return F.coalesce(*[F.when(name == other, usual) for other, usual in layout.aliases], name)

    head = F.transform(fields(F.coalesce(F.get("lines", F.lit(0)), F.lit("")), layout.sep), known_name)
    read = files.select(*FILE_COLUMNS, lines.alias("lines")).withColumn("head", head)
    return read.select(
        *FILE_COLUMNS,
        F.array_except(F.array(*map(F.lit, layout.columns)), "head").alias("lacking"),
        F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))).alias("lines"),
        *[F.array_position("head", name).cast("int").alias(f"at_{name}") for name in layout.columns],
    )


def records(files: DataFrame, layout: Layout) -> DataFrame:
    """Every record of the complete files as text columns; an empty or missing field is NULL."""
    lines = by_header(files, layout).where(F.size("lacking") == 0)
    split = lines.select(*FILE_COLUMNS, *[f"at_{c}" for c in layout.columns], F.explode("lines").alias("line")).withColumn(
        "fields", fields(F.col("line"), layout.sep)
    )
    return split.select(*FILE_COLUMNS, *[F.nullif(F.get("fields", F.col(f"at_{c}") - 1), F.lit("")).alias(c) for c in layout.columns])


def ticket_files(files: DataFrame) -> DataFrame:
    return files.where((F.col("folder") == "tickets") & F.col("file_name").startswith(B.DELTA_PREFIX))


def search_files(files: DataFrame) -> DataFrame:
    return files.where((F.col("folder") == "searches") & F.col("file_name").endswith(".csv") & (F.col("file_name") != S.BACKFILL_FILE))


def feed_files(files: DataFrame) -> DataFrame:
    """The ticket and search files that count, known to the ledger by their id."""
    wanted = ticket_files(files).unionByName(search_files(files))
    return wanted.withColumn("source_file", F.col("file_id").cast("string"))


def ticket_records(files: DataFrame) -> DataFrame:
    """Typed rows of the ticket files; dates and numbers that cannot be read are NULL."""
    rows = records(ticket_files(files), TICKETS)
    return rows.select(
        *FILE_COLUMNS,
        F.try_to_date("Purchase_Date", "yyyy-MM-dd").alias("purchase_date"),
        F.try_to_date("Travel_Date", "yyyy-MM-dd").alias("travel_date"),
        F.col("Country_of_Sale").alias("country_of_sale"),
        F.col("Orig_Country").alias("orig_country"),
        F.col("Dest_Country").alias("dest_country"),
        F.col("Pax").try_cast("long").alias("pax"),
    )


def search_records(files: DataFrame) -> DataFrame:
    """Typed rows of the search files; dates and numbers that cannot be read are NULL."""
    rows = records(search_files(files), SEARCHES)

    def day(name: str) -> Column:
        number = F.col(name).try_cast("int")
        return F.when(yyyymmdd_valid(number), number).alias(name)

    return rows.select(
        *FILE_COLUMNS,
        "pos",
        day("date_request"),
        day("request_outbound_date"),
        "request_origin",
        "request_destination",
        F.col("number_of_requests").try_cast("long").alias("number_of_requests"),
    )


def demand(files: DataFrame) -> DataFrame:
    """Passengers and requests of all files per feed, day, point of sale, places as written and travel month."""
    tickets = B.curated_ticket_fact(ticket_records(files), prefix="")
    searches = S.curated_search_fact(search_records(files))
    stacked = tickets.select(F.lit("tickets"), *B.FACT_KEY, "pax").union(searches.select(F.lit("searches"), *S.SEARCH_FACT_KEY, "requests"))
    return stacked.toDF(*DEMAND_KEY, "amount")


def rejected(files: DataFrame) -> DataFrame:
    """What the demand fact leaves out, with a reason: whole files that lack a column, and single records."""
    whole = [
        by_header(of(files), layout).where(F.size("lacking") > 0).select(*FILE_COLUMNS, F.lit(None).cast("string").alias("record"), F.concat(F.lit("no column "), F.array_join("lacking", ", ")).alias("reason"))
        for of, layout in ((ticket_files, TICKETS), (search_files, SEARCHES))
    ]
    single = [
        rows.select(*FILE_COLUMNS, F.to_json(F.struct(*[c for c in rows.columns if c not in (*FILE_COLUMNS, "reason")])).alias("record"), "reason")
        for rows in (B.quarantined_tickets(ticket_records(files), prefix=""), S.quarantined_searches(search_records(files)))
    ]
    return whole[0].unionByName(whole[1]).unionByName(single[0]).unionByName(single[1])


# Reference SQL (DuckDB dialect) over the landed table, used to test the demand fact.

RAW_FILE_INGEST_SQL = r"""
WITH files AS (
    SELECT file_id, folder, CASE folder WHEN 'tickets' THEN chr(9) ELSE ',' END AS sep,
           list_filter(string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)), lambda x: trim(x) <> '') AS lines
    FROM feed_files
    WHERE (folder = 'tickets' AND starts_with(file_name, 'Tickets_purchased'))
       OR (folder = 'searches' AND file_name LIKE '%.csv' AND file_name <> 'historical_backfill.csv')
),
heads AS (
    SELECT *, list_transform(string_split(lines[1], sep), lambda x:
        CASE trim(x, '"') WHEN 'number_of_request' THEN 'number_of_requests' ELSE replace(trim(x, '"'), ' ', '_') END) AS head
    FROM files
),
rows AS (
    SELECT folder, head, list_transform(string_split(line, sep), lambda x: nullif(trim(x, '"'), '')) AS v
    FROM (SELECT folder, head, sep, unnest(lines[2:]) AS line FROM heads)
),
tickets AS (
    SELECT TRY_CAST(v[list_position(head, 'Purchase_Date')] AS DATE) AS day, v[list_position(head, 'Country_of_Sale')] AS pos,
           v[list_position(head, 'Orig_Country')] AS origin, v[list_position(head, 'Dest_Country')] AS destination,
           TRY_CAST(v[list_position(head, 'Travel_Date')] AS DATE) AS travel, TRY_CAST(v[list_position(head, 'Pax')] AS BIGINT) AS amount
    FROM rows WHERE folder = 'tickets' AND len(list_intersect(head, ['Purchase_Date', 'Travel_Date', 'Country_of_Sale', 'Orig_Country', 'Dest_Country', 'Pax'])) = 6
),
searches AS (
    SELECT CAST(try_strptime(v[list_position(head, 'date_request')], '%Y%m%d') AS DATE) AS day, v[list_position(head, 'pos')] AS pos,
           v[list_position(head, 'request_origin')] AS origin, v[list_position(head, 'request_destination')] AS destination,
           CAST(try_strptime(v[list_position(head, 'request_outbound_date')], '%Y%m%d') AS DATE) AS travel,
           TRY_CAST(v[list_position(head, 'number_of_requests')] AS BIGINT) AS amount
    FROM rows WHERE folder = 'searches' AND len(list_intersect(head, ['pos', 'date_request', 'request_outbound_date', 'request_origin', 'request_destination', 'number_of_requests'])) = 6
),
kept AS (
    SELECT 'tickets' AS feed, day, pos, origin, destination, CAST(date_trunc('month', travel) AS DATE) AS travel_month, COALESCE(amount, 0) AS amount
    FROM tickets
    WHERE travel >= day AND travel < DATE '2100-01-01' AND travel <= CAST(day + INTERVAL 1 YEAR AS DATE)
    UNION ALL
    SELECT 'searches', day, pos, origin, destination, CAST(date_trunc('month', travel) AS DATE), amount
    FROM searches
    WHERE amount IS NOT NULL AND date_trunc('month', travel) >= date_trunc('month', day)
      AND date_trunc('month', travel) <= CAST(day + INTERVAL 1 YEAR AS DATE)
)
SELECT feed, day, pos, origin, destination, travel_month, CAST(SUM(amount) AS BIGINT) AS amount
FROM kept WHERE pos IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
"""
