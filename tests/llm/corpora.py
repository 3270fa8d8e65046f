"""Helpers for building and inspecting small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_small_table

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "lang_pred",
    "kept",
    "keep_id",
    "name",
    "row",
    "key",
    "document",
    "position",
    "size",
    "taken",
    "draw",
    "spans",
    "item_ids",
    "n_words",
    "node",
    "weight",
    "host",
    "path",
    "rule",
    "verdict",
    "page",
    "part",
    "a.b",
)


def random_text(n_words: int, seed: object) -> str:
    """Generate a text of random words that are almost all distinct."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuéß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with placeholders containing ``tag``."""
    words = text.split()
    for position in positions:
        words[position] = f"other{tag}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows and add all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_small_table(spark, list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_tuples(
    df: DataFrame, columns: Sequence[str] = ("*",)
) -> list[tuple]:
    """Collect the selected columns as tuples, sorted with nulls last."""
    return sort_rows_null_safe(df.select(*columns).collect())


def sort_rows_null_safe(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
