"""Aggregation-based deduplication, so that duplicates of a hot key are combined map-side before the shuffle."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_col: str = "feed_seq") -> DataFrame:
    """Return the row with the lowest ``order_col`` for each non-null key. Tied rows must be exact duplicates."""
    agg_exprs = (
        F.min_by(name, order_col).alias(name) for name in df.columns if name != key
    )
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*agg_exprs)


def deduplicate_by(df: DataFrame, key_cols: Collection[str]) -> DataFrame:
    """Deduplicate on ``key_cols``, treating nulls as equal. Every other column takes its minimum value."""
    return df.groupBy(*key_cols).agg(
        *(F.min(name).alias(name) for name in df.columns if name not in key_cols)
    )
