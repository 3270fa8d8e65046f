"""Read and parse feeds delivered as CSV files.

Files are read as text and then split, because Spark's CSV reader tolerates errors that ingestion must report:
it drops empty lines, accepts stray quotes and rounds numbers that do not fit their column type.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of, is_false_or_null, alias_all
from tillhouse.sources import files
from tillhouse.sources.schemas import (
    CSV_LINES_SCHEMA,
    FEED_FIELDS,
    LANDED_SCHEMAS,
    Schema,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table, table_path

LINE_ARCHIVE = "raw_csv_lines"

# Matches a quoted or unquoted field. Possessive quantifiers avoid backtracking and stack overflow on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def read_lines(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read a feed's raw lines as ``line_id``, ``file_name``, ``line_no``, ``line_text`` and ``received_at``.

    Reads the CSV files in ``<feed>/`` or ``raw_<feed>.csv``, falling back to the archive table, which
    stores delivered files with one row per line.
    """
    for path in (f"{input_dir}/{feed}", f"{input_dir}/raw_{feed}.csv"):
        if files.exists(spark, path):
            return _read_numbered_lines(spark, path)
    if not files.exists(spark, table_path(input_dir, LINE_ARCHIVE)):
        raise FileNotFoundError(f"The {feed} feed is missing from {input_dir}")
    archive_df = read_table(spark, input_dir, LINE_ARCHIVE, CSV_LINES_SCHEMA).filter(
        F.col("feed_name") == feed
    )
    return archive_df.drop("feed_name").withColumn(
        "received_at", F.lit(None).cast("timestamp_ntz")
    )


def is_record() -> Column:
    """Return a predicate that excludes file headers and empty lines."""
    return (
        (F.col("line_no") != 1)
        & F.col("line_text").isNotNull()
        & (F.col("line_text") != "")
    )


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``line_text`` into typed columns and add an ``is_malformed`` flag.

    A line is malformed if it has the wrong number of fields, a stray quote, or a number that its column type
    cannot represent exactly. All its fields are then null. Empty fields become null; whitespace is not trimmed.
    """
    terminated_line = F.concat("line_text", F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(schema)}}}\z"
    )
    split_df = lines.withColumn(
        "_cells",
        F.when(
            is_well_formed,
            F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")),
        ),
    )
    unquoted_df = split_df.withColumns(
        {name: _unquote(F.get("_cells", index)) for index, name in enumerate(schema)}
    )

    has_valid_numbers = all_of(
        _fits_type(F.col(name), sql_type)
        for name, sql_type in schema.items()
        if sql_type != "string"
    )
    flagged_df = unquoted_df.withColumn(
        "is_malformed",
        is_false_or_null(F.col("_cells").isNotNull() & has_valid_numbers),
    )
    typed_columns = {
        name: F.when(~F.col("is_malformed"), F.col(name).try_cast(sql_type))
        for name, sql_type in schema.items()
    }
    return flagged_df.select(
        *lines.columns, *alias_all(**typed_columns), "is_malformed"
    )


def to_landed_rows(parsed_df: DataFrame, feed: str, seq_offset: int = 0) -> DataFrame:
    """Convert well-formed records from ``parse_lines`` to the landed schema, with ``feed_seq`` in file order."""
    records = parsed_df.filter(is_record() & ~F.col("is_malformed"))
    return records.withColumn("feed_seq", F.col("line_id") + seq_offset).select(
        *LANDED_SCHEMAS[feed]
    )


def malformed_lines(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the malformed records from ``parse_lines`` with their feed, file name, line number and raw text."""
    records = parsed_df.filter(is_record() & F.col("is_malformed"))
    return records.select(
        F.lit(feed).alias("feed_name"),
        "file_name",
        F.col("line_no").cast("bigint"),
        "line_text",
    )


def parse_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Parse every line of a feed and materialize the result for reuse."""
    return materialize(
        parse_lines(read_lines(spark, input_dir, feed), FEED_FIELDS[feed])
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and number them within each file and across files in name order, without a global sort.

    A large file is read in blocks by many tasks. Each task numbers its own lines, and only the list of
    blocks is sorted to compute their offsets.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            *alias_all(
                block=F.struct("_metadata.file_path", "_metadata.file_block_start"),
                serial=F.monotonically_increasing_id(),
                file_name=F.url_decode(
                    F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
                ),
                line_text="value",
                received_at=F.col("_metadata.file_modification_time").cast(
                    "timestamp_ntz"
                ),
            )
        )
    )
    block_stats = lines.groupBy("block").agg(
        *alias_all(size=F.count("*"), last_serial=F.max("serial"))
    )
    block_offsets = block_stats.select(
        "block",
        *alias_all(
            in_feed=F.sum("size").over(Window.orderBy("block")) - F.col("last_serial"),
            in_file=F.sum("size").over(
                Window.partitionBy("block.file_path").orderBy("block")
            )
            - F.col("last_serial"),
        ),
    )
    return lines.join(block_offsets, "block").select(
        (F.col("serial") + F.col("in_feed")).alias("line_id"),
        "file_name",
        (F.col("serial") + F.col("in_file")).alias("line_no"),
        "line_text",
        "received_at",
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _fits_type(text: Column, sql_type: str) -> Column:
    """Check that ``text`` is null or a plain number that can be cast to ``sql_type`` without rounding."""
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", sql_type):
        fraction_pattern = rf"(?:\.[0-9]{{1,{decimal_match[1]}}}+0*+)?"
    else:
        fraction_pattern = r"(?:\.[0-9]++)?" if sql_type == "double" else ""
    return text.isNull() | (
        text.rlike(rf"\A-?[0-9]++{fraction_pattern}\z")
        & text.try_cast(sql_type).isNotNull()
    )
