"""Exact medians from value counts. Spark's ``median`` would hold every distinct value in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.operators.ordering import with_running_totals


def exact_median(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``median``, ignoring nulls and NaNs and averaging the middle two values for even counts."""
    counts = df.filter(_is_not_null_or_nan(value_col)).groupBy(*by, value_col).count()
    median_rows = with_running_totals(counts, [value_col], ["count"], by).filter(
        _contains_median()
    )
    return median_rows.groupBy(*by).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )


def integer_median(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``exact_median`` truncated to an integer, without sorting the values. Suits measures like years or days.

    Values are bucketed by their integer part. The middle two either fall in the same bucket, which gives
    the result, or are the maximum of one bucket and the minimum of the next.
    """
    counts = (
        df.filter(_is_not_null_or_nan(value_col))
        .groupBy(
            *by,
            (F.col(value_col) > 0).alias("positive"),
            F.col(value_col).try_cast("int").alias("whole")
        )
        .agg(
            *alias_all(
                count=F.count("*"), lowest=F.min(value_col), highest=F.max(value_col)
            )
        )
    )
    window = Window.partitionBy(*by)
    median_buckets = counts.withColumns(
        {
            "running_count": F.sum("count").over(window.orderBy("lowest")),
            "total_count": F.sum("count").over(window),
        }
    ).filter(_contains_median())
    return median_buckets.groupBy(*by).agg(
        ((F.min("highest") + F.max("lowest")) / 2).try_cast("int").alias("median")
    )


def _is_not_null_or_nan(value_col: str) -> Column:
    return F.col(value_col).isNotNull() & ~F.isnan(value_col)


def _contains_median() -> Column:
    running_count = F.col("running_count")
    total_count = F.col("total_count")
    return (2 * running_count >= total_count) & (
        2 * (running_count - F.col("count")) <= total_count
    )
