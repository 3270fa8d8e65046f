"""Explicit schemas, as mappings from column name to Spark SQL type. Readers never use schema inference."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The columns of the three feeds, in file order.
PRODUCT_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "subcategory": "string",
    "unit_price": "decimal(12,2)",
    "unit_cost": "decimal(12,2)",
    "supplier_lead_time_days": "double",
}
CUSTOMER_FIELDS = {
    "customer_id": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "age": "double",
    "income_bracket": "string",
    "region": "string",
    "acquisition_channel": "string",
    "acquisition_date": "string",
    "loyalty_tier": "string",
}
ORDER_FIELDS = {
    "order_id": "string",
    "customer_id": "string",
    "order_timestamp": "string",
    "channel": "string",
    "payment_method": "string",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "discount_percent": "decimal(5,4)",
    "shipping_cost": "decimal(12,2)",
    "order_status": "string",
    "delivery_days": "int",
}
FEED_FIELDS = {
    "products": PRODUCT_FIELDS,
    "customers": CUSTOMER_FIELDS,
    "orders": ORDER_FIELDS,
}

# Landed feeds add each row's sequence number within the feed and its arrival timestamp.
LANDED_SCHEMAS = {
    feed: {"feed_seq": "bigint", **fields, "received_at": "timestamp_ntz"}
    for feed, fields in FEED_FIELDS.items()
}

CSV_LINES_SCHEMA = {
    "line_id": "bigint",
    "feed_name": "string",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}
MALFORMED_LINES_SCHEMA = {
    "feed_name": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

SCORECARD_SCHEMA = {
    "term_name": "string",
    "feature_name": "string",
    "match_value": "string",
    "weight": "double",
}

CLEAN_PRODUCTS_SCHEMA = {
    "product_id": "string",
    "feed_seq": "bigint",
    "product_name": "string",
    "category": "string",
    "subcategory": "string",
    "unit_price": "decimal(12,2)",
    "unit_cost": "decimal(12,2)",
    "supplier_lead_time_days": "int",
    "standard_margin": "decimal(12,2)",
    "standard_margin_rate": "decimal(6,4)",
}

CUSTOMER_ATTRIBUTES = {
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "age": "int",
    "age_group": "string",
    "income_bracket": "string",
    "region": "string",
    "acquisition_channel": "string",
    "acquisition_date": "date",
    "loyalty_tier": "string",
}
CLEAN_CUSTOMERS_SCHEMA = {
    "customer_id": "string",
    "feed_seq": "bigint",
    **CUSTOMER_ATTRIBUTES,
}

CLEAN_LINES_SCHEMA = {
    "feed_seq": "bigint",
    **ORDER_FIELDS,
    "order_timestamp": "timestamp_ntz",
    "order_date": "date",
    "order_year_month": "string",
    "is_return": "boolean",
}
PRICED_LINES_SCHEMA = {
    **CLEAN_LINES_SCHEMA,
    "unit_cost": "decimal(12,2)",
    "gross_revenue": "decimal(18,2)",
    "discount_amount": "decimal(18,2)",
    "net_revenue": "decimal(18,2)",
    "cogs": "decimal(18,2)",
    "realized_net_revenue": "decimal(18,2)",
    "realized_cogs": "decimal(18,2)",
    "realized_gross_margin": "decimal(18,2)",
}

MART_PRODUCT_ATTRIBUTES = {
    name: CLEAN_PRODUCTS_SCHEMA[name]
    for name in (
        "product_name",
        "category",
        "subcategory",
        "standard_margin_rate",
        "supplier_lead_time_days",
    )
}
MART_SCHEMA = {
    **PRICED_LINES_SCHEMA,
    **CUSTOMER_ATTRIBUTES,
    **MART_PRODUCT_ATTRIBUTES,
    "customer_tenure_days_at_order": "int",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
