"""Projections that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from chartreach.functions.sql import identifier


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression once per row regardless of downstream use.

    Catalyst inlines an expression into every filter and join condition that references it, repeating the pattern
    matching that dominates a raw text scan. A generator acts as an optimization barrier. Filters on other columns
    are still pushed down to the scan, but the new columns are not pruned, so request only those you need.
    """
    temp_names = {name: f"_new_{name}" for name in columns}
    generated_df = rows.select(
        "*", inline(array(struct(*columns.values()))).alias(*temp_names.values())
    )
    source_names = {**{name: name for name in rows.columns}, **temp_names}
    return generated_df.selectExpr(
        *(
            f"{identifier(old)} AS {identifier(new)}"
            for new, old in source_names.items()
        )
    )
