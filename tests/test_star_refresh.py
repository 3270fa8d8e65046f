"""Test that an incremental star refresh matches a full load of the same rows and keeps surrogate keys stable."""

from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import make_feed_df
from tillhouse.operators import lookup
from tillhouse.sources.schemas import LANDED_SCHEMAS

GENERATED_COLUMNS = (
    "customer_key",
    "product_key",
    "order_key",
    "item_key",
    "created_at",
)


def make_feed_batch(spark, **rows_by_feed):
    return {
        name: make_feed_df(spark, name, rows_by_feed.get(name, []))
        for name in LANDED_SCHEMAS
    }


@pytest.mark.parametrize("words", [1, 2**20])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    strained_spark, monkeypatch, words
):
    monkeypatch.setattr(lookup, "_FILTER_WORDS", words)
    df = strained_spark.range(1_000)
    keys_df = strained_spark.range(0, 2_000, 3).selectExpr("int(id) AS id")
    assert sorted(
        row.id for row in lookup.bloom_semi_join(df, keys_df).collect()
    ) == list(range(0, 1_000, 3))
