"""Build the cleaned product, customer and order line tables, and the denormalized mart that joins them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Traffic, lookup_join
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.schemas import (
    CUSTOMER_ATTRIBUTES,
    MART_SCHEMA,
    MART_PRODUCT_ATTRIBUTES,
    ORDER_FIELDS,
    PRICED_LINES_SCHEMA,
)
from tillhouse.warehouse.customers import clean_customers
from tillhouse.warehouse.lines import (
    clean_lines,
    filter_through_date,
    find_line_hot_keys,
    price_lines,
    valid_lines,
    with_amounts,
    with_compact_order_time,
    drop_replayed_lines,
)
from tillhouse.warehouse.products import clean_products


class _LineSource(NamedTuple):
    """Unmaterialized order lines and the raw rows they are derived from."""

    lines: DataFrame
    raw: DataFrame


@dataclass(frozen=True)
class CleanTables:
    """Valid products, valid customers, and the valid order lines priced with those products.

    When the lines are not materialized, ``traffic`` is based on the raw order feed, so joins can detect hot
    customer and product keys without running the cleaning twice.
    """

    products: DataFrame
    customers: DataFrame
    lines: DataFrame
    traffic: Traffic | None = None
    origin: _LineSource | None = None

    def __post_init__(self) -> None:
        if self.traffic is None:
            object.__setattr__(self, "traffic", find_line_hot_keys(self.lines))


def build_clean_tables(
    feeds: Feeds, product_attributes: Sequence[str] = (), end_date: date | None = None
) -> CleanTables:
    """Clean the product, customer and order feeds without materializing them.

    ``product_attributes`` are added to the lines in the pricing join, which avoids a second join. Lines after
    ``end_date`` are filtered out before the deduplication shuffle.
    """
    orders = (
        feeds.orders
        if end_date is None
        else filter_through_date(feeds.orders, end_date)
    )
    products = clean_products(feeds.products)
    customers = clean_customers(feeds.customers)
    return build_clean_tables_from_dimensions(
        products,
        customers,
        orders,
        find_line_hot_keys(feeds.orders),
        product_attributes,
    )


def build_clean_tables_from_dimensions(
    products: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    traffic: Traffic,
    product_attributes: Sequence[str] = (),
) -> CleanTables:
    """Build ``CleanTables`` from raw orders and already cleaned products and customers."""
    lines = price_lines(
        clean_lines(orders, traffic),
        products,
        traffic,
        product_attributes=product_attributes,
    )
    return CleanTables(products, customers, lines, traffic, _LineSource(lines, orders))


def join_dimensions(
    clean_tables: CleanTables,
    customers: DataFrame,
    products: DataFrame | None = None,
    how: str = "left",
    whole: bool = True,
) -> DataFrame:
    """Join the order lines to ``customers`` and ``products``, which must each have one row per ID.

    Set ``whole`` when most columns will be read. Unmaterialized lines then need two shuffles instead of three: the
    raw rows are joined to products first, and deduplication shares a shuffle with the customer join. Deduplicating
    first is cheaper for queries that read few columns, and for feeds with a hot order key, whose duplicates need
    partial aggregation before the shuffle.
    """
    traffic = clean_tables.traffic
    origin = clean_tables.origin

    def join_products(lines: DataFrame) -> DataFrame:
        return (
            lines
            if products is None
            else lookup_join(lines, products, "product_id", how, traffic=traffic)
        )

    if (
        not whole
        or origin is None
        or origin.lines is not clean_tables.lines
        or traffic.hot_keys("order_id")
    ):
        return lookup_join(
            join_products(clean_tables.lines),
            customers,
            "customer_id",
            how,
            traffic=traffic,
        )

    raw_df = with_compact_order_time(origin.raw.select("feed_seq", *ORDER_FIELDS))
    costs_df = clean_tables.products.select(
        "product_id",
        "unit_cost",
        *clean_tables.lines.drop(*PRICED_LINES_SCHEMA).columns
    )
    partitioned_df = (
        join_products(lookup_join(raw_df, costs_df, "product_id", traffic=traffic))
        .withColumn("_part", traffic.salt("customer_id", spread_by="order_id"))
        .repartition(traffic.partitions(), "customer_id", "_part")
    )
    derived_columns = partitioned_df.drop(*raw_df.columns).columns
    priced_df = with_amounts(
        valid_lines(
            drop_replayed_lines(partitioned_df, ["ordered_at", *derived_columns])
        )
    )
    priced_df = priced_df.select(
        *dict.fromkeys([*clean_tables.lines.columns, *derived_columns])
    )
    return lookup_join(
        priced_df, customers, "customer_id", how, traffic=traffic, salted_by="_part"
    ).drop("_part")


def build_analytical_mart(
    clean_tables: CleanTables, keep_orphans: bool = False
) -> DataFrame:
    """Return order lines with their customer and product attributes and the customer's tenure at order time.

    Lines with no matching customer or product are dropped, unless ``keep_orphans`` is set, in which case the
    missing attributes are null.
    """
    customers = clean_tables.customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    products = clean_tables.products.select("product_id", *MART_PRODUCT_ATTRIBUTES)
    joined_df = join_dimensions(
        clean_tables, customers, products, "left" if keep_orphans else "inner"
    )
    return joined_df.withColumn(
        "customer_tenure_days_at_order", F.datediff("order_date", "acquisition_date")
    ).select(*MART_SCHEMA)
