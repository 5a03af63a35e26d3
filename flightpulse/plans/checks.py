"""Validation jobs over the lookup lists and the landed files.

Alias lists map the names each feed writes to two-letter country codes.  A
name with several codes, or a code that is not a known country, makes
lookups ambiguous or lossy; a name that no alias matches loses its rows.  The
reports here list such names, with the codes that a misspelt one probably
means, so they can be fixed at the source.  Files that repeat each other's
rows would be counted twice and are reported as well.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.operators.geography import small
from flightpulse.sources.tables import materialize

ALIAS_LISTS = ("booking_alias", "case_alias", "page_alias")


def alias_conflicts(lookups: DataFrame, countries: DataFrame, lists=ALIAS_LISTS, fail_for=()) -> DataFrame:
    """Names of the alias lists that map to several codes or to a code missing from countries.

    ``codes`` is the sorted array of the name's distinct non-NULL codes;
    ``unknown`` is true when some code is NULL or not a country code.  The
    job fails when a row belongs to one of the lists in ``fail_for`` (the
    lists the calling pipeline is about to use).
    """
    known = countries.select(F.col("code_2").alias("_k")).distinct()
    rows = lookups.where(F.col("list_name").isin(*lists)).select("list_name", "key_text", "code")
    marked = rows.join(small(known), rows.code == known._k, "left").withColumn(
        "_unknown", F.col("code").isNull() | F.col("_k").isNull()
    )
    grouped = marked.groupBy("list_name", "key_text").agg(
        F.array_sort(F.collect_set("code")).alias("codes"),
        F.countDistinct("code").alias("_n"),
        F.max(F.col("_unknown").cast("int")).alias("_u"),
    )
    out = grouped.where((F.col("_n") > 1) | (F.col("_u") == 1)).select(
        "list_name", "key_text", "codes", (F.col("_u") == 1).alias("unknown")
    )
    if fail_for:
        guard = F.when(
            F.col("list_name").isin(*fail_for),
            F.raise_error(F.concat(F.lit("alias list has conflicting names: "), F.col("list_name"))),
        ).otherwise(F.lit(True))
        out = out.where(guard.cast("boolean"))
    return out


def plain(name: Column) -> Column:
    """A name in lower case without accents, with single spaces and none at the ends."""

    @F.pandas_udf("string")
    def simplified(names: pd.Series) -> pd.Series:
        def letters(text: str) -> str:
            return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))

        return names.map(lambda n: None if n is None else " ".join(letters(n).split()))

    return simplified(name)


def with_letters_left_out(names: DataFrame, text: str, most: Column) -> DataFrame:
    """``names`` once for each distinct ``key`` that ``text`` becomes without up to ``most`` (at most 2) of its letters."""

    def shorter(x: Column) -> Column:
        places = F.when(F.length(x) > 0, F.sequence(F.lit(1), F.length(x))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(x, F.lit(1), i - 1), F.substr(x, i + 1)))

    none = F.array(F.col(text))
    one = F.when(most >= 1, shorter(F.col(text))).otherwise(none)
    two = F.when(most >= 2, F.flatten(F.transform("_one", shorter))).otherwise(none)
    spread = names.withColumn("_one", F.array_distinct(one)).withColumn("_two", two)
    return spread.withColumn("key", F.explode(F.array_distinct(F.concat(none, "_one", "_two")))).drop("_one", "_two")


def alias_proposals(names: DataFrame, lookups: DataFrame, most: int = 2) -> DataFrame:
    """Country codes that names without an alias probably mean, allowing for small misspellings.

    ``names`` has ``list_name, name, rows``.  Two texts within ``most`` edits of each other become
    equal when each loses at most as many letters.  So names meet the aliases they may mean in a
    join by such shortened texts, and only those are compared.  An edit distance counts if
    it is at most a fifth of the name's length.
    """
    named = materialize(names.withColumn("plain", plain(F.col("name"))))
    allowed = F.least(F.lit(most), F.floor(F.length("plain") / 5).cast("int"))
    wanted = with_letters_left_out(named.select("list_name", "plain").distinct(), "plain", allowed)
    listed = lookups.where(F.col("list_name").isin(*ALIAS_LISTS)).select("list_name", plain(F.col("key_text")).alias("alias"), "code").distinct()
    known = with_letters_left_out(materialize(listed), "alias", F.lit(most))
    near = (
        wanted.join(known, ["list_name", "key"])
        .select("list_name", "plain", "alias", "code")
        .distinct()
        .withColumn("distance", F.levenshtein("plain", "alias"))
        .where(F.col("distance") <= allowed)
    )
    by_distance = near.groupBy("list_name", "plain", "distance").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    nearest = by_distance.groupBy("list_name", "plain").agg(F.min("distance").alias("distance"), F.min_by("codes", "distance").alias("codes"))
    return named.join(nearest, ["list_name", "plain"], "left").select(
        "list_name", "name", "rows", "distance", F.coalesce("codes", F.array().cast("array<string>")).alias("codes")
    )


def repeated_rows(rows: DataFrame, record: list[str]) -> DataFrame:
    """The rows whose ``record`` occurs more than once, and possibly a few others.

    Most records occur once.  Counting their hashes finds them with far smaller groups than
    counting the records.  Different records of equal hash are kept, so no repeated one is lost.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*record))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    # Each hash comes once, so the hashed side stays small even if a record is very frequent.
    return hashed.join(repeated.hint("shuffle_hash"), "_hash", "left_semi").drop("_hash")


def overlapping_files(feeds: dict[str, DataFrame], least: float = 0.1, apart_from: tuple[str, ...] = ("source_file", "loaded_at")) -> DataFrame:
    """Pairs of files of one feed that share at least ``least`` of the smaller file's rows.

    Rows are the same if they agree in every column but those in ``apart_from``; a
    record that is ``a`` times in one file and ``b`` times in the other is shared
    ``min(a, b)`` times.  Records in the same files as often count together
    before pairs of files are formed, so a file landed twice costs one pair per such pattern, not one per record.
    """
    found = []
    for feed, rows in feeds.items():
        record = [c for c in rows.columns if c not in apart_from]
        counted = repeated_rows(rows, record).groupBy(*record, "source_file").agg(F.count(F.lit(1)).alias("n"))
        places = counted.groupBy(*record).agg(F.array_sort(F.collect_list(F.struct("source_file", "n"))).alias("files")).where(F.size("files") > 1)
        patterns = places.groupBy("files").agg(F.count(F.lit(1)).alias("records"))
        pairs = patterns.select("files", "records", F.posexplode("files").alias("at", "a")).select(
            "a", "records", F.explode(F.slice("files", F.col("at") + 2, F.size("files"))).alias("b")
        )
        shared = pairs.groupBy(F.col("a.source_file").alias("file_a"), F.col("b.source_file").alias("file_b")).agg(
            F.sum(F.least("a.n", "b.n") * F.col("records")).alias("shared_rows")
        )
        sizes = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        for end in ("a", "b"):
            shared = shared.join(small(sizes.toDF(f"file_{end}", f"rows_{end}")), f"file_{end}")
        found.append(shared.withColumns({"feed": F.lit(feed), "share": F.col("shared_rows") / F.least("rows_a", "rows_b")}))
    stacked = found[0]
    for more in found[1:]:
        stacked = stacked.unionByName(more)
    return stacked.where(F.col("share") >= least).select("feed", "file_a", "file_b", "rows_a", "rows_b", "shared_rows", "share")


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

ALIAS_CONFLICTS_SQL = """
SELECT list_name, key_text, list_sort(list_distinct(list(code))) AS codes,
       bool_or(code IS NULL OR code NOT IN (SELECT code_2 FROM countries)) AS unknown
FROM lookups
WHERE list_name IN ('booking_alias', 'case_alias', 'page_alias')
GROUP BY list_name, key_text
HAVING count(DISTINCT code) > 1 OR bool_or(code IS NULL OR code NOT IN (SELECT code_2 FROM countries))
"""


def _alias_proposals_sql() -> str:
    from flightpulse.plans.bookings import UNMAPPED_NAMES_REPORT_SQL
    from flightpulse.plans.cases import UNMAPPED_CASE_NAMES_SQL

    def plain_sql(column: str) -> str:
        return f"trim(regexp_replace(strip_accents(lower({column})), '\\s+', ' ', 'g'))"

    return f"""
WITH n AS (
    SELECT 'booking_alias' AS list_name, name, CAST(SUM(rows) AS BIGINT) AS rows FROM ({UNMAPPED_NAMES_REPORT_SQL}) GROUP BY name
    UNION ALL
    SELECT 'case_alias', country_region, rows FROM ({UNMAPPED_CASE_NAMES_SQL})
),
d AS (
    SELECT n.*, code, levenshtein({plain_sql('name')}, {plain_sql('key_text')}) AS distance
    FROM n JOIN lookups USING (list_name)
    WHERE levenshtein({plain_sql('name')}, {plain_sql('key_text')}) <= least(2, length({plain_sql('name')}) // 5)
),
b AS (SELECT list_name, name, min(distance) AS distance FROM d GROUP BY ALL)
SELECT n.list_name, n.name, n.rows, CAST(b.distance AS INTEGER) AS distance,
       coalesce((SELECT list_sort(list(DISTINCT code)) FROM d WHERE d.list_name = n.list_name AND d.name = n.name AND d.distance = b.distance AND code IS NOT NULL), []) AS codes
FROM n LEFT JOIN b ON n.list_name = b.list_name AND n.name = b.name
"""


ALIAS_PROPOSALS_SQL = _alias_proposals_sql()


def _overlapping_files_sql() -> str:
    feeds = {
        "tickets": ("ticket_deltas", "purchase_date, travel_date, country_of_sale, orig_country, dest_country, pax"),
        "searches": ("flight_searches", "pos, date_request, request_outbound_date, request_origin, request_destination, number_of_requests"),
    }
    parts = [
        f"""
SELECT '{feed}' AS feed, a.source_file AS file_a, b.source_file AS file_b, sa.n AS rows_a, sb.n AS rows_b, SUM(least(a.n, b.n)) AS shared_rows
FROM (SELECT source_file, md5(to_json(({record}))) AS record, count(*) AS n FROM {table} GROUP BY ALL) a
JOIN (SELECT source_file, md5(to_json(({record}))) AS record, count(*) AS n FROM {table} GROUP BY ALL) b ON a.record = b.record AND a.source_file < b.source_file
JOIN (SELECT source_file, count(*) AS n FROM {table} GROUP BY ALL) sa ON sa.source_file = a.source_file
JOIN (SELECT source_file, count(*) AS n FROM {table} GROUP BY ALL) sb ON sb.source_file = b.source_file
GROUP BY ALL"""
        for feed, (table, record) in feeds.items()
    ]
    return f"""
SELECT feed, file_a, file_b, rows_a, rows_b, CAST(shared_rows AS BIGINT) AS shared_rows, shared_rows / least(rows_a, rows_b) AS share
FROM ({' UNION ALL '.join(parts)}) WHERE shared_rows >= 0.1 * least(rows_a, rows_b)
"""


OVERLAPPING_FILES_SQL = _overlapping_files_sql()
