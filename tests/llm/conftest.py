"""Fixture for capturing the physical plans that an operator executes."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def all_plans(spark, monkeypatch, capsys) -> Callable[[DataFrame], str]:
    """Provide a function that returns a DataFrame's plan plus those of all writes and collects since its last call."""
    df_class = type(spark.range(1))
    original_write = df_class.write.fget
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or original_write(df))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: df.explain() or original_collect(df)
    )
    return lambda df: df.explain() or capsys.readouterr().out
