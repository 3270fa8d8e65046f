"""Bloom filter cascade: an exact membership test over a known universe of keys, as a native column expression.

The first filter stores the member keys. The second stores the first filter's false positives from the universe,
the third stores the members that are false positives of the second, and so on until a filter has no false positives
(Larisch et al., CRLite, 2017). Size grows with the number of members, but only logarithmically with the universe.
"""

import json
from dataclasses import dataclass
from math import ceil, log, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize, release


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words. Each key sets ``n_hashes`` bits, and ``level`` salts the hash."""

    level: int
    n_hashes: int
    words: list[int]

    def may_contain(self, key: Column) -> Column:
        """Return true for every inserted key. False positives are possible."""
        # The optimizer constant-folds the JSON into a single array literal.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _probe_position(
                key, self.level, probe, len(self.words)
            )
            return F.bit_get(F.get(words, word_index), bit_index) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store member and non-member keys."""

    filters: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Test whether the key is a member. The result is exact for members and for all keys in the universe."""
        is_member = F.lit(False)
        for bloom_filter in reversed(self.filters):
            is_member = bloom_filter.may_contain(key) & ~is_member
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, first_error_rate: float | None = None
) -> BloomCascade:
    """Build a cascade from two DataFrames with a non-null ``key`` column. They may contain duplicates and overlap.

    The filters are collected to the driver, so the caller must bound the number of members. The universe is only
    scanned. By default the first filter yields fewer false positives than there are members, which minimizes the
    total cascade size; each subsequent filter has a false positive rate of 0.5.
    """
    n_members = members.count()
    if n_members == 0:
        return BloomCascade([])
    if first_error_rate is None:
        first_error_rate = n_members / (sqrt(2) * max(universe.count(), 1))
    filters = [_build_filter(members, n_members, 0, min(first_error_rate, 0.5))]

    hits = universe.filter(filters[0].may_contain(F.col("key"))).select(
        "key", F.lit(False).alias("is_listed")
    )
    labeled = (
        hits.union(members.select("key", F.lit(True)))
        .groupBy("key")
        .agg(F.bool_or("is_listed").alias("listed"))
    )
    first_false_positives = materialize(labeled.filter(~F.col("listed")).select("key"))
    false_positives = first_false_positives
    previous_keys = members
    while n_false_positives := false_positives.count():
        filters.append(
            _build_filter(false_positives, n_false_positives, len(filters), 0.5)
        )
        false_positives, previous_keys = (
            previous_keys.filter(filters[-1].may_contain(F.col("key"))),
            false_positives,
        )
    release(first_false_positives)
    return BloomCascade(filters)


def _build_filter(
    keys: DataFrame, n_keys: int, level: int, error_rate: float
) -> BloomFilter:
    n_hashes = ceil(-log2(error_rate))
    words = [0] * ceil(n_keys * n_hashes / log(2) / 64)
    probes = keys.select(
        "key", F.explode(F.sequence(F.lit(1), F.lit(n_hashes))).alias("probe")
    )
    word_index, bit_index = _probe_position(
        F.col("key"), level, F.col("probe"), len(words)
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    for index, bits in probes.groupBy(word_index).agg(F.bit_or(mask)).collect():
        words[index] = bits
    return BloomFilter(level, n_hashes, words)


def _probe_position(
    key: Column, level: int, probe: Column, n_words: int
) -> tuple[Column, Column]:
    """Return the word index and the bit index within that word for one probe of a key."""
    key_hash = F.xxhash64(key, F.lit(level), probe)
    return (F.shiftrightunsigned(key_hash, 6) % n_words).cast(
        "int"
    ), key_hash.bitwiseAND(63).cast("int")
