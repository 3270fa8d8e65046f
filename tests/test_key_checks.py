"""Tests that bitmap-based key checks return the same results as count-based checks."""

import pytest

from tillhouse.operators import rules
from tillhouse.operators.frames import create_small_table

PARENT_KEYS = [-32_768, -1, 0, 1, 32_768, 32_769, 2**40]


def keys(spark, values):
    return create_small_table(spark, [(value,) for value in values], "key bigint")


def test_valid_keys_skip_count_based_fallback(spark, monkeypatch):
    monkeypatch.delattr(rules, "check_unique")
    monkeypatch.delattr(rules, "check_foreign_key")
    parent_df = keys(spark, PARENT_KEYS)
    child_df = keys(spark, PARENT_KEYS[1:] * 2)
    assert rules.check_dense_unique(parent_df, "key", "rule") == ("rule", 7, 0)
    assert rules.check_dense_foreign_key(child_df, parent_df, "key", "rule") == (
        "rule",
        12,
        0,
    )


@pytest.mark.parametrize(
    ("values", "not_unique", "orphans"),
    [([1, 1, 0], 2, 0), ([1, None], 1, 1), ([2, 2, 1], 2, 2), ([2**50, 1], 0, 1)],
)
def test_key_violations_are_counted_exactly(spark, values, not_unique, orphans):
    child_df = keys(spark, values)
    parent_df = keys(spark, [*PARENT_KEYS, None])
    assert rules.check_dense_unique(child_df, "key", "rule") == (
        "rule",
        len(values),
        not_unique,
    )
    assert rules.check_dense_foreign_key(child_df, parent_df, "key", "rule") == (
        "rule",
        len(values),
        orphans,
    )
