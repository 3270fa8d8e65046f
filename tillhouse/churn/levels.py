"""Per-level values for categorical inputs, stored in a lookup table because cardinality grows with the data.

The payment method can contain free text, so levels are never collected to the driver. The optimizer broadcasts a
small table once for all inputs. A large table is joined once per input, and adaptive query execution splits the
partitions skewed by frequent levels.
"""

import json
from collections.abc import Iterable

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import fill_unknown


def indicator_name(column: Column, level: Column) -> Column:
    """Build the name of a level's one-hot indicator, such as ``region=High Plains``."""
    return F.concat(column, F.lit("="), level)


def with_level_values(
    df: DataFrame, lookup_df: DataFrame, input_cols: Iterable[str], value_col: str
) -> DataFrame:
    """Add ``_<input>_<value_col>`` from a lookup table with one row per ``input_name``. Unmatched levels get null."""
    for name in input_cols:
        values_df = lookup_df.select(
            F.col("input_name").alias("_level"),
            F.col(value_col).alias(f"_{name}_{value_col}"),
        )
        df = df.join(
            values_df,
            indicator_name(F.lit(name), fill_unknown(name)) == F.col("_level"),
            "left",
        ).drop("_level")
    return df


class LevelIndexer(Transformer, MLReadable, MLWritable):
    """Adds ``_<input>_index``, the index of each level among that input's one-hot encoded levels.

    Levels without an indicator share one extra index at the end. ``table`` maps each indicator's ``input_name`` to
    its vector ``slot``.
    """

    spans = Param(
        Params._dummy(),
        "spans",
        "first slot and number of slots by input, as JSON",
        TypeConverters.toString,
    )
    table: DataFrame

    @classmethod
    def of(cls, table: DataFrame, spans: dict[str, tuple[int, int]]) -> "LevelIndexer":
        """Create the stage from a materialized indicator table."""
        stage = cls()
        stage.set(stage.spans, json.dumps(spans))
        stage.table = table
        return stage

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``."""
        return _LevelIndexerReader(cls)

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _LevelIndexerWriter(self)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spans = json.loads(self.getOrDefault(self.spans))
        index_cols = (
            F.coalesce(F.col(f"_{name}_slot") - first_slot, F.lit(num_slots))
            .cast("double")
            .alias(
                f"_{name}_index",
                metadata={"ml_attr": {"type": "nominal", "num_vals": num_slots + 1}},
            )
            for name, (first_slot, num_slots) in spans.items()
        )
        return with_level_values(dataset, self.table, spans, "slot").select(
            *dataset.columns, *index_cols
        )


class _LevelIndexerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/data")


class _LevelIndexerReader(DefaultParamsReader):
    def load(self, path: str) -> LevelIndexer:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/data")
        return stage
