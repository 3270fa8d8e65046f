"""Helpers for comparing Spark results with DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.queries import sql

RAW_TABLES = (
    "raw_products",
    "raw_customers",
    "raw_orders",
    "raw_csv_lines",
    "churn_scorecard",
)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        # Parquet column statistics exclude NaN, so the optimizer could wrongly assume a column has no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table in RAW_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
                )
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_matches_reference(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the named reference query."""
    assert_same_table(result.toArrow(), run_reference_sql(query_name, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal within floating-point tolerance, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\n--- differs from ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs on {len(mismatches)} rows, first {mismatches[:3]}"
            )
