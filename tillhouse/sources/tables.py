"""Read and write named tables in a folder: ``<name>.parquet`` for the jobs and ``<name>.csv`` for external tools."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.schemas import Schema, to_ddl

# RFC 4180 quoting. An empty field is null, and "" is an empty string.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# A low compression level gives most of the size reduction at twice the speed of the default.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def table_path(folder: str, name: str) -> str:
    """Return a table's Parquet path."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table, applying ``schema`` if given. Raise ``FileNotFoundError`` if the table is missing."""
    path = table_path(folder, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"Table '{name}' is missing: nothing is stored at {path}"
        )
    if schema is None:
        return spark.read.parquet(path)
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(path)
        .select(*(f"`{column}`" for column in schema))
    )


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back, so downstream steps do not recompute it."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(
        table_path(folder, name), compression="zstd"
    )
    return read_table(rows.sparkSession, folder, name, dict(rows.dtypes))


def write_csv(rows: DataFrame, folder: str, name: str, gzip: bool = False) -> None:
    """Overwrite a CSV export: a folder of UTF-8 part files, optionally gzipped, each with a header."""
    rows.write.mode("overwrite").options(
        **_CSV_DIALECT, **(_GZIP_OPTIONS if gzip else {})
    ).csv(f"{folder}/{name}.csv")


def read_csv(spark: SparkSession, folder: str, name: str, schema: Schema) -> DataFrame:
    """Read a CSV export written by ``write_csv``, preserving its values exactly."""
    # Spark also reads "" as null unless nullValue is set to a different string.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(to_ddl(schema)).options(**_CSV_DIALECT)
    return reader.csv(
        f"{folder}/{name}.csv", multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    )


def write_table_and_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    gzip: bool = False,
) -> DataFrame:
    """Write a DataFrame as Parquet and CSV, computing it only once, and return the Parquet table."""
    table_df = write_table(rows, folder, name, partition_by)
    write_csv(table_df, folder, name, gzip)
    return table_df
