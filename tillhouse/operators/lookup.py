"""Skew-aware many-to-one joins.

The stores' walk-in account and the best-selling products are hot keys: a plain shuffle join would
send all of a hot key's order lines to a single task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, case_when

# A key is hot if its rows alone would fill this fraction of an average shuffle partition.
_HOT_PARTITION_SHARE = 0.25

# Salts are hash-partitioned, so the load only balances with several salts per partition.
_SALTS_PER_PARTITION = 16
_MIN_SALTS = 4_096

# The sketch tracks several times more keys than it reports, within Spark's limits.
_SKETCH_CAPACITY_FACTOR = 8
_FEWEST_TRACKED, _MOST_TRACKED = 2_048, 1_000_000
_PARTITIONS_PER_SKETCH = 256

# This many wide rows take about 100 MB in a task's hash table.
_ROWS_PER_PARTITION = 300_000

# Maximum size of the ``bloom_semi_join`` filter, in 64-bit words. With ten million keys it still rejects
# 90% of non-matching rows.
_FILTER_WORDS = 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Traffic:
    """Key frequency statistics for a large table, computed lazily in a single scan for all ``keys``."""

    rows: DataFrame
    keys: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    _hot: dict[str, dict] = field(default_factory=dict, repr=False)
    _sizes: list[int] = field(default_factory=list, repr=False)

    def known_as(self, **aliases: str) -> "Traffic":
        """Return a copy with aliases for the key columns, sharing the same cached scan."""
        return replace(self, aliases=aliases)

    def hot_keys(self, key: str) -> dict[object, float]:
        """Return the key values that would skew a shuffle, mapped to their estimated fraction of rows.

        There are at most four per shuffle partition, regardless of table size.
        """
        self._scan()
        return self._hot[self.aliases.get(key, key)]

    def without_hot(self, key: str) -> "Traffic":
        """Return a copy with no hot values for ``key``, for use once their rows have been filtered out."""
        self._scan()
        return replace(self, _hot={**self._hot, self.aliases.get(key, key): {}})

    def partitions(self, copies: float = 1) -> int:
        """Return a partition count that keeps all cores busy and bounds the rows per task.

        ``copies`` is the average fan-out per row; the input rows per task are reduced by that factor.
        """
        self._scan()
        spark = self.rows.sparkSession
        min_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        return max(
            min_partitions, ceil(copies * sum(self._sizes) / _ROWS_PER_PARTITION)
        )

    def salts(self, key: str, value: ColumnOrName | None = None) -> Column:
        """Return the number of salt buckets for this ``value`` of the key, which is 1 unless it is hot."""
        total_salts = max(
            get_shuffle_partitions(self.rows.sparkSession) * _SALTS_PER_PARTITION,
            _MIN_SALTS,
        )
        values_by_salt_count = defaultdict(list)
        for hot_value, share in self.hot_keys(key).items():
            values_by_salt_count[2 ** ceil(log2(share * total_salts))].append(hot_value)
        column = as_column(key if value is None else value)
        cases = [
            (column.isin(values), salt_count)
            for salt_count, values in sorted(values_by_salt_count.items())
        ]
        return case_when(cases, 1) if cases else F.lit(1)

    def salt(self, key: str, spread_by: ColumnOrName) -> Column:
        """Return each row's salt bucket. Rows with a null key are salted too."""
        return F.pmod(
            F.hash(F.xxhash64(spread_by)),
            F.nvl2(key, self.salts(key), F.lit(2**31 - 1)),
        )

    def _scan(self) -> None:
        if not self._hot:
            self._hot.update(self._sketch())

    def _sketch(self) -> dict[str, dict]:
        """Find hot keys, merging frequent-items sketches per partition group so no single task receives them all."""
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        hot_share = _HOT_PARTITION_SHARE / num_partitions
        top_k = min(ceil(1 / hot_share), _MOST_TRACKED)
        capacity = min(
            max(top_k * _SKETCH_CAPACITY_FACTOR, _FEWEST_TRACKED), _MOST_TRACKED
        )
        sketches = self.rows.groupBy(
            F.spark_partition_id() % ceil(num_partitions / _PARTITIONS_PER_SKETCH)
        ).agg(
            F.count("*").alias("_size"),
            *(
                F.call_function(
                    "approx_top_k", key, F.lit(top_k), F.lit(capacity)
                ).alias(key)
                for key in self.keys
            ),
        )
        # A key that is hot overall must be hot in at least one group.
        candidates = (
            F.filter(key, lambda item: item["count"] >= F.col("_size") * hot_share)
            for key in self.keys
        )
        summaries = sketches.select("_size", *candidates).collect()

        self._sizes[:] = [summary[0] for summary in summaries]
        total_rows = sum(self._sizes)
        hot_keys = {}
        for index, key in enumerate(self.keys, start=1):
            shares = defaultdict(float)
            for summary in summaries:
                for value, count in summary[index]:
                    shares[value] += count / total_rows
            hot_keys[key] = {
                value: share
                for value, share in shares.items()
                if value is not None and share >= hot_share
            }
        return hot_keys


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    spread_by: ColumnOrName = "feed_seq",
    traffic: Traffic | None = None,
    salted_by: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with one or a few rows per ``key``, salting hot keys.

    Each hot key is salted in proportion to its share of the facts, and only the dimension rows for those keys
    are replicated. Facts with a null key never match and are salted too. The optimizer decides whether the
    dimension is small enough to broadcast.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: A column that varies among facts with the same key. Hashing it makes the salt deterministic,
            so a retried task sends every row to the same partition.
        traffic: Key frequency statistics, from a DataFrame that is cheaper to scan than ``facts``.
        salted_by: A column holding ``traffic.salt``. Facts partitioned by the key and this column are not reshuffled.
    """
    traffic = traffic or Traffic(facts, [key])
    salts = F.explode(F.sequence(F.lit(0), traffic.salts(key, "_key") - 1))
    salted_dim = dimension.withColumnRenamed(key, "_key").withColumn("_salt", salts)
    # Keep the salt as an expression so a second lookup on the same key reuses the existing partitioning.
    salt = traffic.salt(key, spread_by) if salted_by is None else F.col(salted_by)
    return facts.join(
        salted_dim, (F.col(key) == F.col("_key")) & (salt == F.col("_salt")), how
    ).drop("_key", "_salt")


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys`` on all columns of ``keys``, which is scanned twice.

    A bounded-size Bloom filter drops most non-matching rows before the exact join shuffles them.
    """
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in keys.columns))
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftrightunsigned(key_hash, shift).cast("int") % 64,
        )
        for shift in (40, 48, 56)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), may_match, "left_semi").join(
        keys, keys.columns, "left_semi"
    )
