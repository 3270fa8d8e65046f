"""Data quality checks with named rules. A rule is a boolean column; a row violates it when it is false or null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.functions.columns import all_of, is_false_or_null, alias_all
from tillhouse.functions.numbers import sum_where

Rules = Mapping[str, Column]


class DataQualityError(ValueError):
    """Raised when data violates a rule that must fail the job."""


def filter_valid_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that satisfy every rule."""
    return rows.filter(all_of(rules.values()))


def filter_rejected_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with the violated rule names in a comma-separated ``reason``."""
    reason = F.concat_ws(
        ",", *(F.when(is_false_or_null(rule), name) for name, rule in rules.items())
    )
    return rows.filter(is_false_or_null(all_of(rules.values()))).withColumn(
        "reason", reason
    )


def count_violations(
    rows: DataFrame, rules: Rules, position: str | None = None
) -> DataFrame:
    """Return ``rule_name``, ``checked_rows`` and ``violations`` for each rule, in a single pass.

    If a ``position`` column is given, ``first_<position>`` identifies the first violating row.
    """
    results = []
    for name, rule in rules.items():
        fields = alias_all(
            rule_name=F.lit(name),
            checked_rows=F.count("*"),
            violations=F.count_if(is_false_or_null(rule)),
        )
        if position is not None:
            fields.append(
                F.min(F.when(is_false_or_null(rule), F.col(position))).alias(
                    f"first_{position}"
                )
            )
        results.append(F.struct(*fields))
    return rows.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def check_unique(
    rows: DataFrame, key: str, rule_name: str, also: Column | None = None
) -> DataFrame:
    """Count the rows that have a null or duplicate key, or that violate the additional rule ``also``."""
    is_violation = F.lit(False) if also is None else is_false_or_null(also)
    key_counts = rows.groupBy(key).agg(
        *alias_all(count=F.count("*"), broken=F.count_if(is_violation))
    )
    is_invalid_key = F.col(key).isNull() | (F.col("count") > 1)
    return _summarize_check(
        key_counts,
        rule_name,
        F.when(is_invalid_key, F.col("count")).otherwise(F.col("broken")),
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, rule_name: str
) -> DataFrame:
    """Count the child rows whose key is null or missing from the parent. Aggregates by key first to avoid skew."""
    all_keys = child.select(key, F.lit(True).alias("is_child")).union(
        parent.select(key, F.lit(False))
    )
    key_counts = all_keys.groupBy(key).agg(
        *alias_all(count=F.count_if("is_child"), is_orphan=F.bool_and("is_child"))
    )
    return _summarize_check(
        key_counts,
        rule_name,
        F.when(F.col("is_orphan") | F.col(key).isNull(), F.col("count")),
    )


def check_dense_unique(
    rows: DataFrame, key: str, rule_name: str
) -> tuple[str, int, int]:
    """Return the ``check_unique`` result as a tuple.

    Integer keys are shuffled as bitmaps, falling back to per-key counts only if there are duplicates or nulls.
    """
    if _is_integral(rows, key):
        buckets = _key_bitmaps(rows, key)
        row_count, distinct_count = buckets.agg(
            sum_where("count"), sum_where(F.bitmap_count("keys"))
        ).first()
        if row_count == distinct_count:
            return rule_name, row_count, 0
    return tuple(check_unique(rows, key, rule_name).first())


def check_dense_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, rule_name: str
) -> tuple[str, int, int]:
    """Return the ``check_foreign_key`` result as a tuple.

    Integer keys are compared as bitmaps, falling back to per-key counts only if there are orphans or nulls.
    """
    if _is_integral(child, key) and _is_integral(parent, key):
        is_child = F.col("is_child")
        bitmap_or = F.bitmap_or_agg
        child_bitmaps = _key_bitmaps(child, key).withColumn("is_child", F.lit(True))
        all_bitmaps = child_bitmaps.union(
            _key_bitmaps(parent, key).withColumn("is_child", F.lit(False))
        )
        is_covered = F.col("bucket").isNotNull() & (
            bitmap_or("keys") == bitmap_or(F.when(~is_child, F.col("keys")))
        )
        buckets = all_bitmaps.groupBy("bucket").agg(
            *alias_all(count=sum_where("count", is_child), is_covered=is_covered)
        )
        row_count, unverified_count = buckets.agg(
            sum_where("count"),
            sum_where("count", is_false_or_null(F.col("is_covered"))),
        ).first()
        if not unverified_count:
            return rule_name, row_count, 0
    return tuple(check_foreign_key(child, parent, key, rule_name).first())


def require_no_violations(results: DataFrame, dataset_name: str) -> None:
    """Raise a ``DataQualityError`` listing any violated rules in ``results``, which has one row per rule."""
    failed_rules = results.filter(F.col("violations") > 0).collect()
    if failed_rules:
        details = ", ".join(
            sorted(f"{row.rule_name} ({row.violations} rows)" for row in failed_rules)
        )
        raise DataQualityError(f"{dataset_name} failed validation: {details}")


def _is_integral(rows: DataFrame, key: str) -> bool:
    return isinstance(rows.schema[key].dataType, IntegralType)


def _key_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` and a bitmap of ``keys`` for each ``bucket`` of consecutive key values."""
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(key))
    return rows.groupBy(F.bitmap_bucket_number(key).alias("bucket")).agg(
        *alias_all(count=F.count("*"), keys=bitmap)
    )


def _summarize_check(
    key_counts: DataFrame, rule_name: str, violations: Column
) -> DataFrame:
    return key_counts.agg(
        *alias_all(
            rule_name=F.lit(rule_name),
            checked_rows=sum_where("count"),
            violations=sum_where(violations),
        )
    )
