"""Read the three raw feeds from landed Parquet tables or CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_empty_table, union_all
from tillhouse.sources import csv_feeds, files
from tillhouse.sources.schemas import LANDED_SCHEMAS, MALFORMED_LINES_SCHEMA
from tillhouse.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Feeds:
    """The raw feeds in their landed schemas, plus the malformed lines from any CSV feeds."""

    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    malformed_lines: DataFrame


def read_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read a feed from ``raw_<feed>.parquet`` if it exists, otherwise from its well-formed CSV records."""
    df, _ = _read_feed_with_malformed_lines(spark, input_dir, feed)
    return df


def read_feeds(spark: SparkSession, input_dir: str) -> Feeds:
    """Read all three feeds, resolving each source as in ``read_feed``."""
    results_by_feed = {
        feed: _read_feed_with_malformed_lines(spark, input_dir, feed)
        for feed in LANDED_SCHEMAS
    }
    malformed_df = union_all(lines for _, lines in results_by_feed.values())
    return Feeds(
        **{feed: df for feed, (df, _) in results_by_feed.items()},
        malformed_lines=malformed_df,
    )


def _read_feed_with_malformed_lines(
    spark: SparkSession, input_dir: str, feed: str
) -> tuple[DataFrame, DataFrame]:
    if files.exists(spark, table_path(input_dir, f"raw_{feed}")):
        return read_table(
            spark, input_dir, f"raw_{feed}", LANDED_SCHEMAS[feed]
        ), create_empty_table(spark, MALFORMED_LINES_SCHEMA)
    parsed_df = csv_feeds.parse_feed(spark, input_dir, feed)
    return csv_feeds.to_landed_rows(parsed_df, feed), csv_feeds.malformed_lines(
        parsed_df, feed
    )
