"""Queries that run each corpus operator with production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.llm import (
    chat,
    decontamination,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    quality,
    substring_dedup,
    toxicity,
    url_filter,
)
from tillhouse.llm.labelled import LabelledSample, draw_sample
from tillhouse.llm.minhash import SimilaritySettings
from tillhouse.operators.frames import create_small_table
from tillhouse.sources.tables import read_table

SOURCE_WEIGHTS = mixing.cyclic_weights([1, 2, 3])

# Each rule is (verdict, host, path).
URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and return each one with its group's smallest id and size."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant reply spans, excluding those that are a prefix of another."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    documents = read_table(spark, data_dir, "documents")
    profiles = language.learn_profiles(documents.filter(~is_held_out()))
    predictions = language.identify_languages(
        documents.select("doc_id", "text"), profiles
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic using a model fitted on the training split."""
    model = toxicity.fit_toxicity(training_sample(spark, data_dir, "toxic"))
    return _select_predictions(
        toxicity.score_toxicity(read_table(spark, data_dir, "documents"), model)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for a corpus-sized mix with at most three epochs per source."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).documents.drop("draw")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES``, and allow or block verdict."""
    rules = create_small_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality using a model fitted on the training split."""
    model = quality.fit_quality(training_sample(spark, data_dir, "quality"))
    return _select_predictions(
        quality.score_quality(read_table(spark, data_dir, "documents"), model)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining text."""
    return substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        *alias_all(
            n_removed=_total_span_length("start", "end"),
            n_spans=F.size("spans").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        documents, SimilaritySettings(shingle_words=3, threshold=0.85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        *alias_all(
            n_hit=_total_span_length("first_word", "end_word"),
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
            contaminated=F.size("spans") > 0,
        ),
    )


def is_held_out() -> Column:
    """Return true for the 25% of documents held out from training. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def training_sample(spark: SparkSession, data_dir: str, label: str) -> LabelledSample:
    """Return a bounded sample of the documents in the training split that have a value for ``label``."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return draw_sample(read_table(spark, data_dir, "documents"), labels, label)


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _total_span_length(start_field: str, end_field: str) -> Column:
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span[end_field] - span[start_field],
    )
