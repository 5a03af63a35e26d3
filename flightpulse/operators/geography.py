"""Lookups from feed names, location codes and codebooks to countries and labels.

Dimensions here (countries, alias lists, locations, codebooks) are fixed-size
lookup tables, so they are broadcast to the fact side.  :func:`small`
checks the optimizer's size estimate before hinting, and leaves the join to a
shuffle when a dimension is unexpectedly large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import travel_type

# Largest estimated size (bytes) of a side we hint to broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimized plan (no job runs)."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return BROADCAST_LIMIT_BYTES + 1


def small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is under ``limit``."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def countries_dim(countries: DataFrame) -> DataFrame:
    """One row per two-letter code with the canonical name and geography."""
    return countries.select("code_2", "code_3", "country", "continent", "region", "population_2020")


def alias_map(lookups: DataFrame, list_name: str) -> DataFrame:
    """``alias_name -> alias_code`` of one alias list, one row per name.

    Copies are dropped; if a name were listed with several codes the latest
    entry wins, so a lookup never multiplies fact rows.
    """
    rows = lookups.where(F.col("list_name") == list_name).select("entry_no", "key_text", "code").dropDuplicates()
    w = Window.partitionBy("key_text").orderBy(F.col("entry_no").desc())
    return (
        rows.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select(F.col("key_text").alias("alias_name"), F.col("code").alias("alias_code"))
    )


def resolve_names(
    df: DataFrame,
    aliases: DataFrame,
    countries: DataFrame,
    ends: dict[str, str],
) -> DataFrame:
    """Resolve feed country names to code, canonical name and region per route end.

    ``ends`` maps a name column to an output prefix, e.g. ``{"orig_country": "orig"}``
    adds ``orig_code``, ``orig_name`` and ``orig_region``.  Names match exactly;
    unmatched, NULL or ``'0'`` names give NULL in all three columns.  The two
    small dimensions are joined first, then broadcast to each end.
    """
    dim = small(
        aliases.join(countries_dim(countries), aliases.alias_code == F.col("code_2"), "left").select(
            "alias_name", "alias_code", F.col("country").alias("_name"), F.col("region").alias("_region")
        )
    )
    out = df
    for column, prefix in ends.items():
        d = dim.select(
            F.col("alias_name").alias(f"_{prefix}_key"),
            F.col("alias_code").alias(f"{prefix}_code"),
            F.col("_name").alias(f"{prefix}_name"),
            F.col("_region").alias(f"{prefix}_region"),
        )
        cond = (out[column] == d[f"_{prefix}_key"]) & (out[column] != F.lit("0"))
        out = out.join(d, cond, "left").drop(f"_{prefix}_key")
    return out


def attach_country(
    df: DataFrame,
    countries: DataFrame,
    code_col: str,
    fields: dict[str, str],
    key: str = "code_2",
) -> DataFrame:
    """Left-join country attributes by code; ``fields`` maps dimension column to output name."""
    dim = countries.select(F.col(key).alias("_k"), *[F.col(s).alias(t) for s, t in fields.items()])
    return df.join(small(dim), df[code_col] == F.col("_k"), "left").drop("_k")


def with_travel_type(
    df: DataFrame,
    countries: DataFrame,
    orig_code: str,
    dest_code: str,
    out: str = "travel_type",
    key: str = "code_2",
    names: tuple[str, str] | None = None,
) -> DataFrame:
    """Add the route's travel type from the regions of both codes.

    With ``names`` also adds the two canonical country names under those column names.
    """
    of = {"region": "_ro"}
    df_ = {"region": "_rd"}
    if names:
        of["country"] = names[0]
        df_["country"] = names[1]
    o = attach_country(df, countries, orig_code, of, key)
    both = attach_country(o, countries, dest_code, df_, key)
    return both.withColumn(out, travel_type(orig_code, dest_code, "_ro", "_rd")).drop("_ro", "_rd")


def location_countries(locations: DataFrame) -> DataFrame:
    """``loc_code -> loc_country`` for search location codes, one row per code.

    An airport code wins over a multi-airport city code; locations with a
    NULL code match nothing.  Repeated rows of one kind collapse to one
    (the smallest country code, so the choice is deterministic).
    """
    by_kind = (
        locations.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.min(F.when(F.col("kind") == "airport", F.col("iso_country"))).alias("_airport"),
            F.min(F.when(F.col("kind") == "city", F.col("iso_country"))).alias("_city"),
        )
    )
    return by_kind.select(
        F.col("code").alias("loc_code"), F.coalesce("_airport", "_city").alias("loc_country")
    ).where(F.col("loc_country").isNotNull())


def resolve_locations(df: DataFrame, locations: DataFrame, ends: dict[str, str]) -> DataFrame:
    """Map location code columns to country codes; ``ends`` maps column to output name."""
    dim = small(location_countries(locations))
    out = df
    for column, name in ends.items():
        d = dim.select(F.col("loc_code").alias(f"_{name}_k"), F.col("loc_country").alias(name))
        out = out.join(d, out[column] == d[f"_{name}_k"], "left").drop(f"_{name}_k")
    return out


def latest_map(rows: DataFrame, key: str, value: str, order: str) -> Column:
    """``key -> value`` of a lookup list as one map, read by a one-row subquery; the latest entry wins for a repeated key."""
    last = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max_by(value, order).alias("value"))
    return last.agg(F.map_from_entries(F.collect_list(F.struct("key", "value")))).scalar()
