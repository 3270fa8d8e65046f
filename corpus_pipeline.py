"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage consumes the full output of the previous one. ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage handles nulls, empty and long texts, duplicate rows and empty input,
and passes extra columns through regardless of their names.

Run ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`` to write the result to the ``training_mix`` table.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from tillhouse.llm.queries import SOURCE_WEIGHTS, training_sample
from tillhouse.session import build_session
from tillhouse.sources.scratch import create_scratch_folder, temporary_copies
from tillhouse.sources.tables import read_table, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the ``labels`` table. Null text is treated as empty."""
    return quality.drop_low_quality(
        docs, quality.fit_quality(training_sample(spark, sf_dir, "quality"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ID. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity on 5-word shingles). Texts with no words are all kept."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a 10-word sequence from a benchmark item, or an entire shorter item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix, with one row per text chunk assigned to a shard block. Texts with no words are never sampled."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS).withColumn(
        "n_chars", F.length("text").cast("long")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    current_dir = None
    for name, stage in STAGES:
        previous_dir = current_dir
        current_dir = create_scratch_folder(spark)
        with temporary_copies():
            docs = write_table(stage(spark, docs, sf_dir), current_dir.path, name)
        if previous_dir is not None:
            previous_dir.remove()
    return docs


def main() -> None:
    """Build the training mix from the tables in data_dir and write it to out_dir."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args()
    write_table(run(build_session(), args.data_dir), args.out_dir, "training_mix")


if __name__ == "__main__":
    main()
