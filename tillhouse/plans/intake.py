"""Ingest CSV feeds into typed landing tables and quarantine malformed lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.functions.numbers import sum_where
from tillhouse.operators.frames import run_concurrently, union_all
from tillhouse.sources import csv_feeds
from tillhouse.sources.schemas import FEED_FIELDS
from tillhouse.sources.tables import write_table


def run_intake(
    spark: SparkSession, input_dir: str, landing_dir: str, after_position: int = 0
) -> DataFrame:
    """Write ``raw_products``, ``raw_customers``, ``raw_orders`` and ``malformed_lines``; return ``intake_log``.

    The log accounts for every line of every file. Business rules are not applied at this stage, so an invalid
    date still counts as well-formed text. See ``csv_feeds.read_lines`` for the expected layout of ``input_dir``.

    For an incremental load, pass the previous load's maximum ``feed_seq`` as ``after_position``.
    """
    parsed_dfs = run_concurrently(
        spark,
        [partial(csv_feeds.parse_feed, spark, input_dir, feed) for feed in FEED_FIELDS],
    )
    feeds = dict(zip(FEED_FIELDS, parsed_dfs))
    outputs = {
        "intake_log": union_all(
            _summarize_files(lines, feed) for feed, lines in feeds.items()
        ),
        "malformed_lines": union_all(
            csv_feeds.malformed_lines(lines, feed) for feed, lines in feeds.items()
        ),
        **{
            f"raw_{feed}": csv_feeds.to_landed_rows(lines, feed, after_position)
            for feed, lines in feeds.items()
        },
    }
    intake_log, *_ = run_concurrently(
        spark,
        [partial(write_table, df, landing_dir, name) for name, df in outputs.items()],
    )
    return intake_log


def _summarize_files(parsed_df: DataFrame, feed: str) -> DataFrame:
    is_record = csv_feeds.is_record()
    is_malformed = F.col("is_malformed")
    null_field_count = sum(
        F.col(name).isNull().cast("int") for name in FEED_FIELDS[feed]
    )
    return parsed_df.groupBy(F.lit(feed).alias("feed_name"), "file_name").agg(
        *alias_all(
            total_lines=F.count("*"),
            skipped_lines=F.count_if(~is_record),
            malformed_lines=F.count_if(is_record & is_malformed),
            parsed_lines=F.count_if(is_record & ~is_malformed),
            null_fields=sum_where(null_field_count, is_record & ~is_malformed),
        )
    )
