"""Build the star schema: four dimension tables plus the order and order item fact tables."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import run_concurrently
from tillhouse.operators.lookup import Traffic, lookup_join
from tillhouse.settings import CALENDAR, Period
from tillhouse.sources.schemas import PRICED_LINES_SCHEMA
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.clean import CleanTables

# Primary key of each table in the star schema.
TABLE_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_channel": "channel_key",
    "dim_date": "date_key",
    "fact_orders": "order_key",
    "fact_order_items": "item_key",
}


@dataclass(frozen=True)
class Star:
    """The star schema tables and the date range covered by ``dim_date``.

    ``traffic`` identifies the hot order, customer and product keys so that joins can handle skew.
    """

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_channel: DataFrame
    dim_date: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame
    calendar: Period
    traffic: Traffic

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The tables keyed by name."""
        return {name: getattr(self, name) for name in TABLE_KEYS}

    def describe(self, df: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Add any requested attributes that belong to the date or channel dimension to ``df``.

        Both dimensions are broadcast: they have one row per calendar day or channel, regardless of fact table size.
        """
        for dimension, join_key in (
            (self.dim_date, "date_key"),
            (self.dim_channel, "channel_key"),
        ):
            columns_to_add = [
                name
                for name in dimension.columns
                if name in attributes and name not in df.columns
            ]
            if columns_to_add:
                df = df.join(
                    F.broadcast(dimension.select(join_key, *columns_to_add)), join_key
                )
        return df

    def items_with(self, product_attributes: Collection[str]) -> DataFrame:
        """Return ``fact_order_items`` enriched with the requested ``dim_product`` columns."""
        items = self.fact_order_items
        columns_to_add = [
            name for name in product_attributes if name not in items.columns
        ]
        if not columns_to_add:
            return items
        return lookup_join(
            items,
            self.dim_product.select("product_key", *columns_to_add),
            "product_key",
            traffic=self.traffic,
        )


def build_star_view(
    clean_tables: CleanTables, calendar: Period = CALENDAR, stored: bool = False
) -> Star:
    """Build the star schema using natural keys in place of surrogate keys.

    Reports only join on and count keys, so results match those from ``build_star`` without the four global sorts
    needed for sequential keys. For a single report, keep the view lazy so that only the data it reads is computed.
    For multiple reports, set ``stored`` to materialize it in scratch storage. Items retain any product attributes
    already present on the lines.
    """
    spark = clean_tables.lines.sparkSession
    maybe_materialize = materialize if stored else lambda df, compact=False: df
    clean_tables = replace(
        clean_tables,
        customers=maybe_materialize(clean_tables.customers),
        products=maybe_materialize(clean_tables.products),
    )
    loadable_lines = maybe_materialize(
        facts.filter_loadable_lines(
            facts.with_dimension_keys(clean_tables, calendar, whole=stored)
        ),
        compact=True,
    )
    orders = maybe_materialize(
        facts.roll_up_orders(loadable_lines), compact=True
    ).withColumn("order_key", F.col("order_id"))
    items = loadable_lines.withColumns(
        {"item_key": F.col("feed_seq"), "order_key": F.col("order_id")}
    )
    customers = clean_tables.customers.withColumn("customer_key", F.col("customer_id"))
    products = clean_tables.products.withColumn("product_key", F.col("product_id"))
    product_attributes = [
        name
        for name in dimensions.PRODUCT_COLUMNS
        if name in clean_tables.lines.columns and name not in PRICED_LINES_SCHEMA
    ]
    return Star(
        dim_customer=customers.select(*dimensions.CUSTOMER_COLUMNS),
        dim_product=products.select(*dimensions.PRODUCT_COLUMNS),
        dim_channel=dimensions.dim_channel(spark),
        dim_date=dimensions.dim_date(spark, calendar),
        fact_orders=orders.select(*facts.ORDER_COLUMNS),
        fact_order_items=items.select(*facts.ITEM_COLUMNS, *product_attributes),
        calendar=calendar,
        traffic=clean_tables.traffic.known_as(
            order_key="order_id", customer_key="customer_id", product_key="product_id"
        ),
    )


def build_star(
    clean_tables: CleanTables, calendar: Period = CALENDAR
) -> tuple[Star, DataFrame]:
    """Return the star schema with sequential surrogate keys, and the orphan lines excluded from it.

    Customer, product and item keys are assigned in load order, and order keys by ``order_id``.
    """
    spark = clean_tables.lines.sparkSession
    customers, products = run_concurrently(
        spark,
        [
            lambda: dimensions.dim_customer(clean_tables.customers),
            lambda: dimensions.dim_product(clean_tables.products),
        ],
    )
    numbered_lines = facts.assign_item_keys(
        facts.with_dimension_keys(
            clean_tables, calendar, customers, products, whole=True
        )
    )
    orders, items = facts.build_fact_tables(numbered_lines, clean_tables.traffic)
    channels = dimensions.dim_channel(spark)
    dates = dimensions.dim_date(spark, calendar)
    star = Star(
        customers,
        products,
        channels,
        dates,
        orders,
        items,
        calendar,
        find_item_hot_keys(items),
    )
    return star, facts.filter_orphan_lines(numbered_lines)


def find_item_hot_keys(items: DataFrame) -> Traffic:
    """Return hot key statistics for the order, customer and product keys of a materialized ``fact_order_items``."""
    return Traffic(items, ["order_key", "customer_key", "product_key"])
