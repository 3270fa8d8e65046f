"""Benchmark decontamination with an FM-index for each shard of the training corpus.

Each task splits its documents into shards of words and indexes each shard. A vectorized backward search locates all
sliding windows of the benchmark items, and the matches in each document are merged into spans to remove. Words are
compared by value, never by hash, and the corpus is not shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    merge_spans,
    offsets,
    concat_ranges,
    group_records_by_owner,
)
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.tasks import MAX_BATCH_BYTES, map_text_batches, text_or_empty
from tillhouse.llm.words import PUNCTUATION_TABLE, split_words
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.scratch import materialize, release

_SPANS_TYPE = (
    "array<struct<first_word:long,end_word:long,first_byte:long,end_byte:long>>"
)
_MATCHES_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


@dataclass(frozen=True)
class SearchSettings:
    """Phrase length and batching settings for the contamination search.

    Attributes:
        window: Number of consecutive words in a phrase. A shorter item is treated as a single phrase.
        shard_words: Number of words per index shard. Shards overlap so that matches across a boundary are found.
        block_bytes: Target size of the benchmark blocks sent to tasks. Items are never split, so a block may exceed
            it. Each additional block costs another pass over the corpus.
    """

    window: int = 10
    shard_words: int = 1 << 18
    block_bytes: int = 8 << 20


@dataclass(frozen=True)
class _BenchmarkPhrases:
    """Sliding windows over benchmark items: ``starts`` and ``lengths`` slice ``words``, which index ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Add ``n_words``, the merged ``spans`` that match benchmark phrases, and the sorted ``item_ids`` of the matches.

    Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. Each span is the half-open range
    from ``first_word`` to ``end_word``, with equivalent UTF-8 byte offsets. Matches never cross document boundaries.

    Null and empty texts have no words, in both the corpus and the benchmark (``item_id``, ``text``). Long documents
    are indexed across multiple shards. Items with a null id produce spans but are omitted from ``item_ids``, which is
    deduplicated. Rows are processed independently, so duplicates are preserved and empty input gives empty output. An
    empty benchmark matches nothing. Existing columns with the output names are overwritten; all others pass through.
    """
    empty_matches = {
        "spans": F.array().cast(_SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    result = checkpoint = documents.withColumns(empty_matches)
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, settings.block_bytes)
    ):
        if block_index:
            result = materialize(result)
            release(checkpoint)
            checkpoint = result
        search = partial(
            _search_texts, _extract_phrases(items, settings.window), settings
        )
        matches = map_text_batches(
            result,
            search,
            _MATCHES_SCHEMA,
            F.col("spans"),
            max_bytes=2 * MAX_BATCH_BYTES,
        )
        item_ids = F.sort_array(
            F.array_union("item_ids", F.array_compact(matches["item_ids"]))
        )
        result = result.withColumns(
            {
                "n_words": matches["n_words"],
                "spans": matches["spans"],
                "item_ids": item_ids,
            }
        )
    return result


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, preserving the input schema."""
    annotated = find_contamination(
        documents.select("text", F.struct("*").alias("row")), benchmark, settings
    )
    return annotated.filter(F.size("spans") == 0).select("row.*")


def remove_contaminated_spans(documents: DataFrame) -> DataFrame:
    """Remove the ``spans`` added by ``find_contamination`` from each ``text``. Texts without spans are unchanged."""

    def remove_spans(texts: Sequence[bytes], spans: pa.ListArray) -> list[bytes]:
        cleaned = []
        for text, doc_spans in zip(texts, spans.to_pylist()):
            starts, ends = [0, *(span["end_byte"] for span in doc_spans)], [
                *(span["first_byte"] for span in doc_spans),
                None,
            ]
            cleaned.append(
                b"".join(text[start:end] for start, end in zip(starts, ends))
            )
        return cleaned

    cleaned_text = map_text_batches(
        documents, remove_spans, "binary", F.col("spans")
    ).cast("string")
    return documents.withColumn(
        "text", F.when(F.size("spans") > 0, cleaned_text).otherwise(F.col("text"))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items in size-bounded blocks. An empty benchmark yields one empty block."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    item_bytes = F.length("text") + F.octet_length(F.nvl("item_id", F.lit(""))) + 1
    with_sizes = items.withColumns({"bytes": item_bytes, "digest": F.sha2("text", 256)})
    block = F.floor((F.col("running_bytes") - F.col("bytes")) / block_bytes)
    with_blocks = with_running_totals(
        with_sizes, ["item_id", "digest"], ["bytes"]
    ).withColumn("block", block)
    for block_id in sorted(
        row.block for row in with_blocks.select("block").distinct().collect()
    ) or [0]:
        yield with_blocks.filter(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _extract_phrases(items: pa.Table, window: int) -> _BenchmarkPhrases:
    words = split_words(items["text"].to_pylist(), PUNCTUATION_TABLE)
    encoded = words.strings().dictionary_encode()
    lengths = np.minimum(words.counts(), window)
    n_windows = np.where(lengths > 0, words.counts() - lengths + 1, 0)
    return _BenchmarkPhrases(
        vocabulary=encoded.dictionary,
        words=encoded.indices.to_numpy(),
        starts=concat_ranges(words.bounds[:-1], n_windows),
        lengths=np.repeat(lengths, n_windows),
        items=np.repeat(np.arange(len(items)), n_windows),
        item_ids=items["item_id"].to_pylist(),
    )


def _search_texts(
    phrases: _BenchmarkPhrases,
    settings: SearchSettings,
    texts: Sequence[bytes],
    earlier: pa.ListArray,
) -> pa.Array:
    """Search a batch of texts and merge the matches with the spans found for earlier benchmark blocks."""
    words = split_words(texts, PUNCTUATION_TABLE)
    tokens = words.strings()
    previous_spans = earlier.flatten()
    doc_indices = np.repeat(np.arange(len(texts)), earlier.value_lengths().to_numpy())
    matches = [
        (
            doc_indices,
            previous_spans.field("first_word").to_numpy(),
            previous_spans.field("end_word").to_numpy(),
        )
    ]
    items_by_doc = [set() for _ in texts]

    for shard_start in range(0, len(tokens), settings.shard_words):
        shard = tokens[
            shard_start : shard_start + settings.shard_words + settings.window - 1
        ]
        for source_items, length, positions in _find_phrase_occurrences(phrases, shard):
            doc_indices = (
                np.searchsorted(words.bounds, shard_start + positions, side="right") - 1
            )
            is_within_doc = (
                shard_start + positions + length <= words.bounds[doc_indices + 1]
            )
            doc_indices = doc_indices[is_within_doc]
            starts = shard_start + positions[is_within_doc] - words.bounds[doc_indices]
            matches.append((doc_indices, starts, starts + length))
            for doc_index in set(doc_indices.tolist()):
                items_by_doc[doc_index].update(source_items)

    doc_indices, starts, ends = merge_spans(*map(np.concatenate, zip(*matches)))
    spans = group_records_by_owner(
        doc_indices,
        len(texts),
        first_word=starts,
        end_word=ends,
        first_byte=words.starts[words.bounds[doc_indices] + starts]
        - words.origins[doc_indices],
        end_byte=words.ends[words.bounds[doc_indices] + ends - 1]
        - words.origins[doc_indices],
    )
    item_ids = pa.array(
        [[phrases.item_ids[item] for item in items] for items in items_by_doc],
        pa.list_(pa.string()),
    )
    return pa.StructArray.from_arrays(
        [words.counts(), spans, item_ids], ["n_words", "spans", "item_ids"]
    )


def _find_phrase_occurrences(
    phrases: _BenchmarkPhrases, shard: pa.Array
) -> Iterator[tuple[set[int], int, np.ndarray]]:
    """Return the source items, length and start positions of each distinct phrase found in a shard."""
    encoded = shard.dictionary_encode()
    index = FMIndex(encoded.indices.to_numpy() + 1)
    symbols = (
        pc.index_in(phrases.vocabulary, encoded.dictionary).fill_null(-1).to_numpy() + 1
    )
    first_rows, counts = index.search(
        symbols[phrases.words], phrases.starts, phrases.lengths
    )

    items_by_phrase = {}
    matched = np.flatnonzero(counts)
    for *phrase, item in zip(
        *(
            array[matched].tolist()
            for array in (first_rows, counts, phrases.lengths, phrases.items)
        )
    ):
        items_by_phrase.setdefault(tuple(phrase), set()).add(item)
    first_rows, counts, lengths = (
        np.array(list(items_by_phrase), np.int64).reshape(-1, 3).T
    )
    positions = index.locate(concat_ranges(first_rows, counts))
    return zip(
        items_by_phrase.values(), lengths, np.split(positions, offsets(counts)[1:])
    )
