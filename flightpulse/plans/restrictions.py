"""Border rules, airport notices and entry bulletins.

Border matrices, airport notices, bulletin maps and restriction pages land as
payload snapshots; the jobs here pick the snapshot that is current as of a
day, decode it and attach country codes.  Entry bulletins land as a table of
HTML texts, of which the latest day counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import clean_bulletin_html, html_text, restriction_level_code, restriction_level_label
from flightpulse.operators.geography import alias_map, latest_map, small, with_travel_type
from flightpulse.sources import payloads as P

DEFAULT_AS_OF = P.DEFAULT_AS_OF


def border_rules(lookups: DataFrame) -> DataFrame:
    """Border rule codebook: ``key_text`` (the rule's number) and ``label``."""
    return lookups.where(F.col("list_name") == "border_rule")


def border_matrix_decode(payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every border matrix payload as one row per snapshot, origin and destination."""
    decoded = P.border_matrix_decode(payloads, latest_map(border_rules(lookups), "key_text", "label", "entry_no"))
    return decoded.select(
        "payload_id", "snapshot_date", "origin_iso3", "destination_iso3", "border", "restrictions", "rule_count"
    )


def border_cells(payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Decoded matrix cells, one per snapshot day and pair: the higher payload wins a shared day."""
    decoded = P.border_matrix_decode(payloads, latest_map(border_rules(lookups), "key_text", "label", "entry_no"))
    w = Window.partitionBy("snapshot_date", "origin_iso3", "destination_iso3").orderBy(F.col("payload_id").desc())
    return decoded.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def border_status_timeline(payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each change of border status per directed pair across all matrix snapshots.

    The pair's first snapshot emits a row with a NULL previous status; a pair
    missing from a snapshot is skipped rather than treated as a change.
    """
    pairs = border_cells(payloads, lookups)
    w = Window.partitionBy("origin_iso3", "destination_iso3").orderBy("snapshot_date")
    marked = pairs.withColumns({"previous_border": F.lag("border").over(w), "_n": F.row_number().over(w)})
    changed = marked.where((F.col("_n") == 1) | ~F.col("border").eqNullSafe(F.col("previous_border")))
    return changed.select("origin_iso3", "destination_iso3", "snapshot_date", "previous_border", "border")


def border_matrix_changes(
    payloads: DataFrame, lookups: DataFrame, countries: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Border status per directed pair in the current snapshot, with the previous snapshot's status.

    Current: the newest matrix snapshot day within the look-back window up to
    ``as_of``; previous: the newest snapshot day before it.  ``rule_flags``
    lists, in codebook order, the rule labels present in the cell.
    """
    matrices = P.of_source(payloads, "border_matrix")
    current_day = P.snapshot_as_of(matrices, as_of).agg(F.max("snapshot_date")).scalar()
    previous_day = matrices.where(F.col("snapshot_date") < current_day).agg(F.max("snapshot_date")).scalar()
    pairs = border_cells(matrices, lookups)
    current = pairs.where(F.col("snapshot_date") == current_day)
    previous = pairs.where(F.col("snapshot_date") == previous_day).select(
        F.col("origin_iso3").alias("_o"), F.col("destination_iso3").alias("_d"), F.col("border").alias("border_previous")
    )
    joined = current.join(
        previous, (current.origin_iso3 == previous._o) & (current.destination_iso3 == previous._d), "left"
    )
    first = border_rules(lookups).where(F.col("label").isNotNull()).groupBy("label").agg(F.min("entry_no").alias("entry_no"))
    ordered = first.agg(F.array_sort(F.collect_list(F.struct("entry_no", "label")))["label"]).scalar()
    flags = F.filter("ordered", lambda label: F.array_contains(F.col("rule_labels"), label))
    codes = countries.select(F.col("code_3").alias("_c3"), F.col("code_2").alias("_c2"))
    with_o = joined.join(small(codes), joined.origin_iso3 == codes._c3, "left").withColumnRenamed("_c2", "origin_code").drop("_c3")
    with_d = with_o.join(small(codes), with_o.destination_iso3 == codes._c3, "left").withColumnRenamed("_c2", "destination_code").drop("_c3")
    typed = with_travel_type(with_d.withColumn("ordered", ordered).withColumn("rule_flags", flags), countries, "origin_code", "destination_code")
    return typed.select(
        "snapshot_date",
        "origin_iso3",
        "destination_iso3",
        "origin_code",
        "destination_code",
        "border",
        "border_previous",
        "restrictions",
        "rule_flags",
        "travel_type",
    )


def border_closures_by_destination(changes: DataFrame) -> DataFrame:
    """Per destination, counts of origin pairs by border status that carry restrictions."""
    with_rules = F.col("restrictions").isNotNull()
    return changes.groupBy("destination_iso3").agg(
        F.count(F.when(with_rules & (F.col("border") == "Closed"), 1)).alias("border_closures"),
        F.count(F.when(with_rules & (F.col("border") == "Restricted"), 1)).alias("restricted"),
        F.count(F.when(with_rules & (F.col("border") == "Open"), 1)).alias("open"),
    )


def airport_restrictions(payloads: DataFrame, countries: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Airport notices of the current notice snapshot with two- and three-letter codes."""
    current = P.snapshot_as_of(P.of_source(payloads, "airport_notices"), as_of)
    notices = P.airport_notices_decode(current)
    codes = countries.select(F.col("code_3").alias("_c3"), F.col("code_2").alias("country_code"))
    return notices.join(small(codes), notices.country_iso3 == codes._c3, "left").drop("_c3")


def airport_closure_summary(airports: DataFrame) -> DataFrame:
    """Per country, counts of airports, closed and no-traffic airports and airports with notices."""
    return airports.groupBy("country_iso3").agg(
        F.max("country_code").alias("country_code"),
        F.count(F.lit(1)).alias("airports"),
        F.count(F.when(F.col("closed"), 1)).alias("closed"),
        F.count(F.when(F.col("no_traffic"), 1)).alias("no_traffic"),
        F.count(F.when(F.col("notams").isNotNull(), 1)).alias("with_notices"),
    )


def entry_bulletin_latest(bulletins: DataFrame) -> DataFrame:
    """Bulletins of the latest update day with cleaned text and a numeric level.

    Rows without text drop first; then every row whose update day equals the
    latest such day in the whole table is kept.
    """
    rows = bulletins.where(F.col("latest_regulations").isNotNull())
    latest = rows.agg(F.max(F.to_date("updated"))).scalar()
    return rows.where(F.to_date("updated") == latest).select(
        "country_code",
        "updated",
        "restriction_level",
        restriction_level_code("restriction_level").alias("level"),
        clean_bulletin_html("latest_regulations").alias("details"),
        F.col("latest_regulations").alias("details_html"),
    )


def bulletin_map_decode(payloads: DataFrame) -> DataFrame:
    """Per country of the bulletin map: entry HTML, plain text, level and level label."""
    rows = P.bulletin_map_decode(payloads)
    return rows.select(
        "payload_id",
        "country_code",
        "html",
        html_text("html").alias("text"),
        "level",
        restriction_level_label("level").alias("label"),
    )


def restriction_pages(payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Country restriction rows extracted from the landed pages, with country codes."""
    rows = P.restriction_page_rows(payloads)
    aliases = alias_map(lookups, "page_alias")
    joined = rows.join(small(aliases), rows.country == aliases.alias_name, "left")
    return joined.select(
        "payload_id", *P.PAGE_FIELDS, F.col("alias_code").alias("country_code")
    )


def entry_rule_changes(bulletins: DataFrame) -> DataFrame:
    """What each new entry bulletin added to or removed from a country's entry rules, line by line.

    All rows of a country with the same time form one version, the set of their lines in
    plain text.  The first version emits nothing.
    """
    def plain(line: Column) -> Column:
        text = F.regexp_replace(F.replace(line, F.lit("&#32;"), F.lit(" ")), "<[^>]*>", "")
        return F.trim(F.regexp_replace(text, r"\s+", " "))

    lines = F.transform(F.split("latest_regulations", "<br/>"), plain)
    texts = bulletins.where(F.col("latest_regulations").isNotNull()).select("country_code", "updated", F.filter(lines, lambda line: line != "").alias("lines"))
    versions = texts.groupBy("country_code", "updated").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))
    by_time = Window.partitionBy("country_code").orderBy("updated")
    steps = versions.withColumns({"previous_updated": F.lag("updated").over(by_time), "before": F.lag("lines").over(by_time)}).where("previous_updated is not null")
    both = F.create_map(F.lit("added"), F.array_except("lines", "before"), F.lit("removed"), F.array_except("before", "lines"))
    changed = steps.select("country_code", "updated", "previous_updated", F.explode(both).alias("change", "lines"))
    return changed.withColumn("line", F.explode("lines")).drop("lines")


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

SNAPSHOT_AS_OF_SQL = """
WITH w AS (
    SELECT * FROM landed_payloads WHERE snapshot_date BETWEEN DATE '2021-06-30' - INTERVAL 59 DAY AND DATE '2021-06-30'
)
SELECT payload_id, source, snapshot_date FROM w
WHERE snapshot_date = (SELECT max(snapshot_date) FROM w w2 WHERE w2.source = w.source)
"""

ENTRY_BULLETIN_LATEST_SQL = """
WITH r AS (SELECT * FROM entry_bulletins WHERE latest_regulations IS NOT NULL)
SELECT country_code, updated, restriction_level,
       CAST(CASE restriction_level WHEN 'Partially Restrictive' THEN 1 WHEN 'Totally Restrictive' THEN 2
            WHEN 'Not Restrictive' THEN 3 END AS INTEGER) AS level,
       regexp_replace(replace(replace(replace(latest_regulations, '<br/>', chr(10)), '&#32;', ' '), '<a href=', ' '),
                      '(?s)>.*</a>', '') AS details,
       latest_regulations AS details_html
FROM r WHERE CAST(updated AS DATE) = (SELECT max(CAST(updated AS DATE)) FROM r)
"""

AIRPORT_RESTRICTIONS_SQL = """
WITH w AS (
    SELECT * FROM landed_payloads
    WHERE source = 'airport_notices' AND snapshot_date BETWEEN DATE '2021-06-30' - INTERVAL 59 DAY AND DATE '2021-06-30'
),
cur AS (SELECT * FROM w WHERE snapshot_date = (SELECT max(snapshot_date) FROM w)),
a AS (
    SELECT payload_id, unnest(from_json(payload, '[{"airportCode":"VARCHAR","airportName":"VARCHAR","cityName":"VARCHAR",
        "countryCode":"VARCHAR","countryName":"VARCHAR","latitude":"DOUBLE","longitude":"DOUBLE","NoTraffic":"BOOLEAN",
        "Closed":"BOOLEAN","notams":"VARCHAR"}]')) AS a
    FROM cur
),
n AS (SELECT *, json_extract(a.notams, '$.message') AS msg FROM a)
SELECT n.payload_id, a.airportCode AS airport_code, a.airportName AS airport_name, a.cityName AS city_name,
       a.countryCode AS country_iso3, a.countryName AS country_name, a.latitude, a.longitude,
       a.NoTraffic AS no_traffic, a.Closed AS closed,
       CASE WHEN a.notams IS NOT NULL THEN array_to_string(
           list_transform(json_keys(msg), lambda k: json_extract_string(msg, '$."' || k || '"')), chr(10) || chr(10)) END AS notams,
       c.code_2 AS country_code
FROM n LEFT JOIN countries c ON a.countryCode = c.code_3
"""

AIRPORT_CLOSURE_SUMMARY_SQL = f"""
SELECT country_iso3, max(country_code) AS country_code, count(*) AS airports,
       count(*) FILTER (WHERE closed) AS closed, count(*) FILTER (WHERE no_traffic) AS no_traffic,
       count(notams) AS with_notices
FROM ({AIRPORT_RESTRICTIONS_SQL}) GROUP BY country_iso3
"""

BORDER_MATRIX_DECODE_SQL = """
WITH p AS (
    SELECT payload_id, snapshot_date,
           CAST(replace(replace(payload, 'var RestrictionMatrix =', ''), ';', '') AS JSON) AS j
    FROM landed_payloads WHERE source = 'border_matrix'
),
d AS (
    SELECT payload_id, snapshot_date, j, from_json(json_extract(j, '$.ARRIVAL_ISO3'), '["VARCHAR"]') AS origins,
           unnest(json_keys(j)) AS dest
    FROM p
),
c AS (
    SELECT payload_id, snapshot_date, origins, dest,
           from_json(json_extract(j, '$."' || dest || '"'), '["VARCHAR"]') AS cells
    FROM d WHERE dest <> 'ARRIVAL_ISO3'
),
x AS (
    SELECT payload_id, snapshot_date, origins, dest, unnest(cells) AS cell, generate_subscripts(cells, 1) AS i FROM c
),
r AS (
    SELECT *,
           list_filter(string_split(CASE WHEN strpos(cell, '-') > 0 THEN substr(cell, strpos(cell, '-') + 1) END, ','),
                       lambda v: trim(v) <> '0' AND trim(v) <> '') AS numbers,
           trim(CASE WHEN strpos(cell, '-') > 0 THEN substr(cell, 1, strpos(cell, '-') - 1) ELSE cell END) AS b
    FROM x WHERE i <= len(origins)
),
rules AS (SELECT key_text, label FROM lookups WHERE list_name = 'border_rule'),
named AS (
    SELECT r.payload_id, r.snapshot_date, r.origins[r.i] AS origin_iso3, r.dest AS destination_iso3, r.b,
           COALESCE(len(r.numbers), 0) AS rule_count,
           (SELECT list(rules.label ORDER BY n.pos) FROM unnest(r.numbers) WITH ORDINALITY AS n(num, pos)
            JOIN rules ON rules.key_text = trim(n.num)) AS labels
    FROM r
)
SELECT payload_id, snapshot_date, origin_iso3, destination_iso3,
       CASE b WHEN '0' THEN 'Open' WHEN '3' THEN 'Open' WHEN '1' THEN 'Restricted' WHEN '2' THEN 'Closed' END AS border,
       CASE WHEN len(labels) > 0 THEN array_to_string(labels, chr(10) || chr(10)) END AS restrictions,
       CAST(rule_count AS INTEGER) AS rule_count
FROM named
"""

# Decoded matrix cells, one per snapshot day and pair; the higher payload wins a shared day.
DECODED_PAIRS_SQL = f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, origin_iso3, destination_iso3 ORDER BY payload_id DESC) AS rn
    FROM ({BORDER_MATRIX_DECODE_SQL})
) WHERE rn = 1
"""

BORDER_STATUS_TIMELINE_SQL = f"""
SELECT origin_iso3, destination_iso3, snapshot_date, previous_border, border FROM (
    SELECT *, lag(border) OVER w AS previous_border, row_number() OVER w AS n
    FROM ({DECODED_PAIRS_SQL})
    WINDOW w AS (PARTITION BY origin_iso3, destination_iso3 ORDER BY snapshot_date)
) WHERE n = 1 OR border IS DISTINCT FROM previous_border
"""

BORDER_MATRIX_CHANGES_SQL = f"""
WITH pairs AS ({DECODED_PAIRS_SQL}),
cur_day AS (
    SELECT max(snapshot_date) AS d FROM landed_payloads
    WHERE source = 'border_matrix' AND snapshot_date BETWEEN DATE '2021-06-30' - INTERVAL 59 DAY AND DATE '2021-06-30'
),
prev_day AS (
    SELECT max(snapshot_date) AS d FROM landed_payloads
    WHERE source = 'border_matrix' AND snapshot_date < (SELECT d FROM cur_day)
),
ordered AS (SELECT list(label ORDER BY entry_no) AS labels FROM lookups WHERE list_name = 'border_rule')
SELECT c.snapshot_date, c.origin_iso3, c.destination_iso3, o.code_2 AS origin_code, d.code_2 AS destination_code,
       c.border, p.border AS border_previous, c.restrictions,
       list_filter((SELECT labels FROM ordered),
                   lambda l: list_contains(string_split(c.restrictions, chr(10) || chr(10)), l)) AS rule_flags,
       CASE WHEN o.code_2 = d.code_2 THEN 'Domestic'
            WHEN o.region IS NOT NULL AND o.region = d.region THEN 'Continental'
            ELSE 'Intercontinental' END AS travel_type
FROM pairs c
LEFT JOIN pairs p ON p.snapshot_date = (SELECT d FROM prev_day)
                 AND p.origin_iso3 = c.origin_iso3 AND p.destination_iso3 = c.destination_iso3
LEFT JOIN countries o ON c.origin_iso3 = o.code_3
LEFT JOIN countries d ON c.destination_iso3 = d.code_3
WHERE c.snapshot_date = (SELECT d FROM cur_day)
"""

BORDER_CLOSURES_BY_DESTINATION_SQL = f"""
SELECT destination_iso3,
       count(*) FILTER (WHERE restrictions IS NOT NULL AND border = 'Closed') AS border_closures,
       count(*) FILTER (WHERE restrictions IS NOT NULL AND border = 'Restricted') AS restricted,
       count(*) FILTER (WHERE restrictions IS NOT NULL AND border = 'Open') AS open
FROM ({BORDER_MATRIX_CHANGES_SQL}) GROUP BY destination_iso3
"""

BULLETIN_MAP_DECODE_SQL = """
WITH p AS (SELECT payload_id, json_extract(CAST(payload AS JSON), '$.values') AS v FROM landed_payloads WHERE source = 'bulletin_map'),
k AS (SELECT payload_id, v, unnest(json_keys(v)) AS country_code FROM p),
e AS (
    SELECT payload_id, country_code,
           json_extract_string(v, '$."' || country_code || '".gdp') AS html,
           TRY_CAST(json_extract_string(v, '$."' || country_code || '".gdpAdjusted') AS INTEGER) AS level
    FROM k
),
t AS (
    SELECT *, replace(replace(replace(replace(replace(replace(
               regexp_replace(regexp_replace(html, '(?i)<br\\s*/?>', chr(10), 'g'), '<[^>]*>', '', 'g'),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#32;', ' '), '&amp;', '&') AS raw_text
    FROM e
)
SELECT payload_id, country_code, html, regexp_replace(raw_text, '^\\s+|\\s+$', '', 'g') AS text, level,
       CASE level WHEN 1 THEN 'Partially Restrictive' WHEN 2 THEN 'Totally Restrictive' WHEN 3 THEN 'Not Restrictive' END AS label
FROM t
"""

ENTRY_RULE_CHANGES_SQL = r"""
WITH l AS (
    SELECT country_code, updated, trim(regexp_replace(regexp_replace(replace(line, '&#32;', ' '), '<[^>]*>', '', 'g'), '\s+', ' ', 'g')) AS line
    FROM (SELECT country_code, updated, unnest(string_split(latest_regulations, '<br/>')) AS line FROM entry_bulletins WHERE latest_regulations IS NOT NULL)
),
v AS (
    SELECT country_code, updated, lag(updated) OVER (PARTITION BY country_code ORDER BY updated) AS previous_updated
    FROM (SELECT DISTINCT country_code, updated FROM entry_bulletins WHERE latest_regulations IS NOT NULL)
)
SELECT DISTINCT v.*, 'added' AS change, line FROM v JOIN l USING (country_code, updated)
WHERE previous_updated IS NOT NULL AND line <> ''
  AND NOT EXISTS (FROM l b WHERE b.country_code = v.country_code AND b.updated = v.previous_updated AND b.line = l.line)
UNION ALL
SELECT DISTINCT v.*, 'removed', line FROM v JOIN l ON l.country_code = v.country_code AND l.updated = v.previous_updated
WHERE line <> '' AND NOT EXISTS (FROM l b WHERE b.country_code = v.country_code AND b.updated = v.updated AND b.line = l.line)
"""
