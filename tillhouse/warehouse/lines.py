"""Clean and price order lines. Batch, incremental and streaming jobs share these transformations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, is_completed
from tillhouse.functions.numbers import to_money
from tillhouse.functions.text import recode
from tillhouse.functions.times import parse_timestamp, year_month
from tillhouse.operators.duplicates import deduplicate_by
from tillhouse.operators.lookup import Traffic, lookup_join
from tillhouse.operators.rules import Rules, filter_valid_rows
from tillhouse.settings import CHANNELS, RETURNED
from tillhouse.sources.schemas import CLEAN_LINES_SCHEMA, ORDER_FIELDS


def clean_lines(raw_df: DataFrame, traffic: Traffic | None = None) -> DataFrame:
    """Return deduplicated, valid lines with normalized channel names, a parsed timestamp and a return flag."""
    return valid_lines(deduplicate_lines(raw_df, traffic)).select(*CLEAN_LINES_SCHEMA)


def filter_through_date(raw_df: DataFrame, end_date: date) -> DataFrame:
    """Keep raw rows dated on or before ``end_date``. Dates are compared as strings to avoid parsing."""
    return raw_df.filter(
        F.replace(F.left("order_timestamp", F.lit(10)), F.lit("/"), F.lit("-"))
        <= end_date.isoformat()
    )


def with_order_time(raw_df: DataFrame) -> DataFrame:
    """Add the parsed timestamp as ``ordered_at`` (null if invalid), leaving the raw feed fields unchanged."""
    return raw_df.withColumn("ordered_at", parse_timestamp("order_timestamp"))


def with_compact_order_time(raw_df: DataFrame) -> DataFrame:
    """Add ``ordered_at`` and replace the raw timestamp string with a flag to reduce shuffle size.

    The flag records whether the string contained slashes, the only information that parsing loses.
    """
    return with_order_time(raw_df).withColumn(
        "order_timestamp", F.col("order_timestamp").contains("/")
    )


def deduplicate_lines(raw_df: DataFrame, traffic: Traffic | None = None) -> DataFrame:
    """Deduplicate rows on all raw feed fields and add ``ordered_at``.

    Duplicates are rare, so map-side aggregation would hold a whole input split in memory for no benefit. It is only
    used when an order key is hot, as happens with a heavily duplicated row. Colocating an order's lines also
    improves compression.

    The parsed timestamp passes through the aggregation, so downstream filters use its value instead of reparsing it.
    Requiring a non-null ``feed_seq`` keeps the shuffle identical in all branches of a query, so Spark can reuse it.
    """
    traffic = traffic or Traffic(raw_df, ["order_id"])
    if not traffic.hot_keys("order_id"):
        raw_df = raw_df.repartition(
            traffic.partitions(), "order_id", "customer_id", "order_timestamp"
        )
    return drop_replayed_lines(with_order_time(raw_df))


def drop_replayed_lines(
    parsed_lines: DataFrame, derived_columns: Sequence[str] = ()
) -> DataFrame:
    """Run the aggregation step of ``deduplicate_lines``.

    ``derived_columns`` are added to the deduplication key, so they must be fully determined by the raw feed fields.
    """
    return deduplicate_by(parsed_lines, [*ORDER_FIELDS, *derived_columns]).filter(
        F.col("feed_seq").isNotNull()
    )


def line_rules() -> Rules:
    """Return the validation rules for order lines. Requires the ``ordered_at`` column."""
    return {
        "fields_present": all_not_null(
            "order_id", "customer_id", "product_id", "order_status"
        ),
        "timestamp_valid": F.col("ordered_at").isNotNull(),
        "quantity_nonzero": _abs_quantity() > 0,
        "price_nonnegative": F.col("unit_price") >= 0,
        "discount_range": F.col("discount_percent").between(0, 1),
    }


def valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Keep the lines that pass validation and normalize them. Requires ``ordered_at``; extra columns pass through."""
    order_date = F.col("ordered_at").cast("date")
    normalized_columns = {
        "order_timestamp": F.col("ordered_at"),
        "channel": recode(
            "channel", {channel.name: channel.spellings for channel in CHANNELS}
        ),
        "quantity": _abs_quantity(),
        "order_date": order_date,
        "order_year_month": year_month(order_date),
        "is_return": (F.col("order_status") == RETURNED) | (F.col("quantity") < 0),
    }
    return (
        filter_valid_rows(parsed_lines, line_rules())
        .withColumns(normalized_columns)
        .drop("ordered_at")
    )


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add gross revenue, discount, net revenue and realized net revenue, none of which need the product catalog."""
    gross_revenue = F.col("gross_revenue")
    return (
        lines.withColumn(
            "gross_revenue", to_money(F.col("quantity") * F.col("unit_price"))
        )
        .withColumn(
            "discount_amount", to_money(gross_revenue * F.col("discount_percent"))
        )
        .withColumn("net_revenue", to_money(gross_revenue - F.col("discount_amount")))
        .withColumn("realized_net_revenue", _realized_amount("net_revenue"))
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add revenue, cost and margin columns. Requires the ``unit_cost`` column."""
    return (
        with_revenue(lines)
        .withColumn("cogs", to_money(F.col("quantity") * F.col("unit_cost")))
        .withColumn("realized_cogs", _realized_amount("cogs"))
        .withColumn(
            "realized_gross_margin",
            to_money(F.col("realized_net_revenue") - F.col("realized_cogs")),
        )
    )


def find_line_hot_keys(lines: DataFrame) -> Traffic:
    """Return hot key statistics for the order, customer and product IDs of raw or cleaned lines."""
    return Traffic(lines, ["order_id", "customer_id", "product_id"])


def price_lines(
    lines: DataFrame,
    products: DataFrame,
    traffic: Traffic | None = None,
    spread_by: str = "feed_seq",
    product_attributes: Sequence[str] = (),
) -> DataFrame:
    """Add catalog cost, revenue and margin. Each line keeps its own price; cost is null for unmatched products.

    See ``lookup_join`` for ``traffic`` and ``spread_by``. ``product_attributes`` are added in the same join.
    """
    costs_df = products.select("product_id", "unit_cost", *product_attributes)
    joined_df = lookup_join(lines, costs_df, "product_id", "left", spread_by, traffic)
    return with_amounts(joined_df).select(
        *lines.columns,
        "unit_cost",
        "gross_revenue",
        "discount_amount",
        "net_revenue",
        "cogs",
        "realized_net_revenue",
        "realized_cogs",
        "realized_gross_margin",
        *product_attributes,
    )


def _abs_quantity() -> Column:
    """Return the absolute quantity, or null for the minimum 32-bit integer, whose absolute value overflows."""
    return F.abs(F.col("quantity").cast("bigint")).try_cast("int")


def _realized_amount(amount_column: str) -> Column:
    return to_money(F.when(is_completed(), F.col(amount_column)).otherwise(0))
