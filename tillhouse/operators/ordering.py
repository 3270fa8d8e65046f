"""Row numbers, running totals and ntiles over a global ordering.

An unpartitioned window would send every row through a single task. These operators range-partition
by the sort key, process each partition independently, and globally order only one summary row per
partition. Range bounds are sampled, so the partitioned data is materialized before it is read
again. The sort key must be unique: this makes results deterministic and lets rows that share a
frequent value span multiple partitions.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, alias_all
from tillhouse.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    compact: bool = False,
) -> DataFrame:
    """Add a 1-based ``row_number`` over the whole table. ``compact`` is passed to ``materialize``."""
    return number_range_partitioned_rows(
        df.repartitionByRange(*order_by), order_by, output_col, compact
    )


def number_range_partitioned_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    compact: bool = False,
) -> DataFrame:
    """Number rows like ``with_global_row_number``, for input already range-partitioned by the sort key."""
    sorted_df = df.sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        compact=compact,
    )
    # Collects one row per shuffle partition, regardless of table size.
    partition_stats = (
        materialized_df.groupBy("_range").agg(F.count("*"), F.max("_serial")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    last_row_number = 0
    for partition_id, row_count, max_serial in sorted(partition_stats):
        last_row_number += row_count
        offsets[partition_id] = last_row_number - max_serial
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_range")
    )
    return materialized_df.select(
        *df.columns, (F.col("_serial") + offset).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amount_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<amount>`` (including the current row) and ``total_<amount>`` within each group.

    Large groups span multiple range partitions. The amount columns must not contain nulls.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    join_key = F.struct("_range", *by).alias("_piece")

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = materialized_df.groupBy("_range", *by).agg(
        *(F.sum(amount).alias(amount) for amount in amount_cols)
    )
    offsets = subtotals.select(
        join_key,
        F.count("*").over(group_window).alias("_pieces"),
        *(
            F.sum(amount).over(preceding_window).alias(f"_earlier_{amount}")
            for amount in amount_cols
        ),
        *(
            F.sum(amount).over(group_window).alias(f"_total_{amount}")
            for amount in amount_cols
        ),
    )
    # Only a partition's first and last groups can cross its bounds, so this broadcasts at most two rows per partition.
    boundary_offsets = F.broadcast(offsets.filter(F.col("_pieces") > 1))

    local_window = Window.partitionBy("_range", *by)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for amount in amount_cols:
        totals[f"running_{amount}"] = F.sum(amount).over(running_window) + F.coalesce(
            f"_earlier_{amount}", F.lit(0)
        )
        totals[f"total_{amount}"] = F.coalesce(
            f"_total_{amount}", F.sum(amount).over(local_window)
        )
    return (
        materialized_df.select("*", join_key)
        .join(boundary_offsets, "_piece", "left")
        .select(*df.columns, *alias_all(**totals))
    )


def with_ntiles(
    df: DataFrame, metrics: Mapping[str, Column], tie_breaker: str, num_tiles: int
) -> DataFrame:
    """Add a global ``ntile`` column per metric, ordered by the metric ascending and then ``tie_breaker``.

    A single sort of a narrow projection finds the last row of each tile for all metrics. Rows are then
    compared against these few boundaries, which avoids a join back to the input.
    """
    df = materialize(df)
    row_count = df.count()
    base_size, remainder = divmod(row_count, num_tiles)
    tile_ends = [
        tile * base_size + min(tile, remainder)
        for tile in range(1, min(num_tiles, row_count))
    ]
    boundary_positions = [
        index * row_count + end for index in range(len(metrics)) for end in tile_ends
    ]

    unpivoted_df = df.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit"), tie_breaker
    )
    boundaries = (
        with_global_row_number(unpivoted_df, unpivoted_df.columns)
        .filter(F.col("position").isin(boundary_positions))
        .collect()
    )

    def assign_tile(index: int, metric: Column) -> Column:
        exceeds_boundary = (
            (metric > boundary.merit)
            | (
                (metric == boundary.merit)
                & (F.col(tie_breaker) > boundary[tie_breaker])
            )
            for boundary in boundaries
            if boundary.measure == index
        )
        return sum((condition.cast("int") for condition in exceeds_boundary), F.lit(1))

    return df.withColumns(
        {
            name: assign_tile(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def with_approximate_ntiles(
    df: DataFrame, metrics: Mapping[str, Column], num_tiles: int, accuracy: int
) -> DataFrame:
    """Add tiles like ``with_ntiles``, using approximate quantiles instead of a sort. Equal values share a tile.

    Each cut point has a rank error of at most ``1 / accuracy`` of the rows.
    """
    df = materialize(df)
    quantiles = [tile / num_tiles for tile in range(1, num_tiles)]
    cut_points = df.agg(
        *(
            F.percentile_approx(metric, quantiles, accuracy).alias(name)
            for name, metric in metrics.items()
        )
    )
    cut_points = cut_points.first()
    return df.withColumns(
        {
            name: sum(
                ((metric > cut).cast("int") for cut in cut_points[name] or ()), F.lit(1)
            )
            for name, metric in metrics.items()
        }
    )
