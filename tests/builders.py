"""Test data builders for valid feed rows with overridable defaults. All names and addresses are synthetic."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.operators.frames import create_empty_table
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.schemas import (
    LANDED_SCHEMAS,
    MALFORMED_LINES_SCHEMA,
    Schema,
    to_ddl,
)
from tillhouse.warehouse.clean import CleanTables, build_clean_tables
from tillhouse.warehouse.star import Star, build_star_view

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_product(product_id: str | None = "P1", **overrides: object) -> dict:
    defaults = {
        "product_name": "Kettle",
        "category": "Kitchen & Dining",
        "subcategory": "Cookware",
        "unit_price": "20.00",
        "unit_cost": "8.00",
        "supplier_lead_time_days": 4.0,
    }
    return {"product_id": product_id, **defaults, **overrides}


def make_customer(customer_id: str | None = "C1", **overrides: object) -> dict:
    defaults = {
        "first_name": "Ona",
        "last_name": "Verlin",
        "email": "ona@shop.example",
        "age": 40.0,
        "income_bracket": "middle",
        "region": "Harbour Coast",
        "acquisition_channel": "Search Ads",
        "acquisition_date": "2024-01-01",
        "loyalty_tier": "Silver",
    }
    return {"customer_id": customer_id, **defaults, **overrides}


def make_order_line(
    order_id: str | None = "O1",
    at: str | None = "2025-06-15 12:00:00",
    **overrides: object
) -> dict:
    defaults = {
        "customer_id": "C1",
        "channel": "Web",
        "payment_method": "Gift Card",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": "20.00",
        "discount_percent": "0",
        "shipping_cost": "4.99",
        "order_status": "Completed",
        "delivery_days": 3,
    }
    return {"order_id": order_id, "order_timestamp": at, **defaults, **overrides}


def make_arrow_table(rows: Sequence[dict], schema: Schema) -> pa.Table:
    def coerce(value: object, sql_type: str) -> object:
        return (
            Decimal(value)
            if value is not None and sql_type.startswith("decimal")
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [coerce(row[name], dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in schema.items()
        }
    )


def make_landed_table(feed: str, rows: Sequence[dict]) -> pa.Table:
    """Build a landed feed table, adding ``feed_seq`` and ``received_at`` to rows that do not set them."""
    landed_rows = [
        {"feed_seq": index, "received_at": datetime(2025, 6, 16), **row}
        for index, row in enumerate(rows, 1)
    ]
    return make_arrow_table(landed_rows, LANDED_SCHEMAS[feed])


def make_feed_df(spark: SparkSession, feed: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_landed_table(feed, rows), to_ddl(LANDED_SCHEMAS[feed])
    )


def make_clean_tables(
    spark: SparkSession,
    lines: Sequence[dict],
    customers: Sequence[dict] = (),
    products: Sequence[dict] = (),
) -> CleanTables:
    """Build clean tables from order lines, generating the referenced customers and products unless provided."""
    customers = customers or [
        make_customer(key) for key in dict.fromkeys(row["customer_id"] for row in lines)
    ]
    products = products or [
        make_product(key) for key in dict.fromkeys(row["product_id"] for row in lines)
    ]
    raw_dfs = (
        make_feed_df(spark, "products", products),
        make_feed_df(spark, "customers", customers),
        make_feed_df(spark, "orders", lines),
    )
    return build_clean_tables(
        Feeds(*raw_dfs, create_empty_table(spark, MALFORMED_LINES_SCHEMA))
    )


def make_star(
    spark: SparkSession,
    lines: Sequence[dict],
    customers: Sequence[dict] = (),
    products: Sequence[dict] = (),
) -> Star:
    return build_star_view(make_clean_tables(spark, lines, customers, products))


def collect_by_key(df: DataFrame, key_col: str) -> dict[object, Row]:
    return {row[key_col]: row for row in df.collect()}


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())
