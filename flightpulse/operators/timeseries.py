"""Window operators over per-entity time series.

Every window here is partitioned by an entity key (country, province,
series) and ordered by date, so Spark shuffles once by the entity and sorts
within each partition; no window runs over the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_entity(keys, order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())


def increments(value: str, keys, order: str) -> Column:
    """Value minus the previous row's value in the entity; NULL on the first row,
    when either value is NULL, or when the difference is negative (a correction)."""
    d = F.col(value) - F.lag(value).over(by_entity(keys, order))
    return F.when(d >= 0, d)


def forward_fill(df: DataFrame, keys, order: str, cols) -> DataFrame:
    """Carry the last non-NULL value forward per entity, each column on its own; adds no rows."""
    w = by_entity(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def with_row_lags(df: DataFrame, keys, order: str, value: str, offsets: dict[str, int]) -> DataFrame:
    """Add the values ``n`` rows earlier in each series (rows, not calendar steps)."""
    w = by_entity(keys, order)
    return df.withColumns({name: F.lag(value, n).over(w) for name, n in offsets.items()})


def level_transitions(
    df: DataFrame,
    keys,
    order: str,
    indicators: dict[str, str],
    more: str = "More restrictive",
    less: str = "Less restrictive",
) -> DataFrame:
    """One row per change of an ordinal level within each entity and indicator.

    ``indicators`` maps a level column to its label column.  Rows whose level
    or label is NULL are skipped; the first remaining row emits nothing; every
    later row whose level differs from the previous remaining row emits the
    previous and new labels, the direction and the signed difference.
    """
    stacked = df.select(
        *keys,
        order,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(level).alias("indicator"), F.col(level).cast("double").alias("level"), F.col(label).alias("label"))
                    for level, label in indicators.items()
                ]
            )
        ).alias("x"),
    ).select(*keys, order, "x.indicator", "x.level", "x.label")
    present = stacked.where(F.col("level").isNotNull() & F.col("label").isNotNull())
    w = Window.partitionBy(*keys, "indicator").orderBy(order)
    with_prev = present.withColumns(
        {"previous_level": F.lag("level").over(w), "previous_label": F.lag("label").over(w)}
    )
    changed = with_prev.where(F.col("previous_level").isNotNull() & (F.col("level") != F.col("previous_level")))
    return changed.select(
        *keys,
        order,
        "indicator",
        "previous_label",
        "label",
        F.when(F.col("level") > F.col("previous_level"), F.lit(more)).otherwise(F.lit(less)).alias("change"),
        (F.col("level") - F.col("previous_level")).alias("difference"),
    )
