"""Column expressions for monetary amounts and ratios.

Amounts use decimal types, so sums do not depend on partitioning. Rounded ratios use integer
division on the exact operands, so ties are always rounded consistently.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: Column) -> Column:
    """Cast an amount to ``MONEY_TYPE``, rounding to two decimal places with ties away from zero."""
    return amount.cast(MONEY_TYPE)


def sum_where(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching the optional ``condition``, or return 0 if there are none."""
    filtered_amount = (
        amount if condition is None else F.when(condition, as_column(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def sum_money_where(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Return ``sum_where`` cast to ``MONEY_TYPE``."""
    return to_money(sum_where(amount, condition))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if the denominator is zero."""
    return ratio(as_column(numerator) * 100, denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 2
) -> Column:
    """Divide integers or decimals exactly and round ties away from zero. Return null if the denominator is zero."""
    return _divide_half_up(numerator, denominator, 10**decimals) / 10**decimals


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 2
) -> Column:
    """Return the ratio as a percentage, with the same rounding as ``rounded_ratio``."""
    return _divide_half_up(numerator, denominator, 10 ** (decimals + 2)) / 10**decimals


def _divide_half_up(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Round ``scale * numerator / denominator`` to the nearest integer.

    Truncating the quotient after one extra digit is safe because half-up rounding depends only on that digit.
    """
    scaled_numerator = as_column(numerator) * F.lit(Decimal(10 * scale))
    tenths = F.call_function(
        "div", scaled_numerator, F.nullif(as_column(denominator), F.lit(0))
    )
    return F.call_function("div", F.round(tenths, -1), F.lit(10))
