"""Exact substring deduplication, based on the longest common prefixes (LCP) of adjacent sorted suffixes.

A window is a substring of ``min_bytes`` bytes. Suffixes are sorted by ``column_bwt``, whose cost is quadratic in
string length, so it indexes many independent collections of fragments instead of whole documents:

1. Select a content-defined anchor for each window, half the window's length. Equal windows get equal anchors, and
   consecutive windows that share an anchor form a fragment. Duplicates therefore only occur within an anchor group.
2. Drop anchors that occur only once. Deduplicate identical fragments and keep a count, so that a text with a million
   copies is indexed once. Both steps use only 128 bits of hashes, not the text.
3. Split skewed anchor groups, which have too many distinct fragments for one task, by extending the anchor.
4. Partition the distinct fragments by anchor and index them. A window is a duplicate if its LCP with an adjacent
   suffix covers the whole window, or if its fragment's count is greater than one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.functions.columns import alias_all
from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    merge_spans,
    offsets,
    group_records_by_owner,
)
from tillhouse.llm.column_bwt import build_index
from tillhouse.llm.tasks import map_text_batches, short_lived_shuffles, text_or_empty
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import Traffic, lookup_join, get_shuffle_partitions
from tillhouse.sources.scratch import materialize, create_scratch_folder, release

# A fragment's windows begin at consecutive byte offsets from ``start``; ``lead`` is the anchor's offset within it.
_FRAGMENTS_TYPE = (
    "array<struct<start:int,windows:int,lead:int,anchor:long,fingerprint:long>>"
)
_SPANS_TYPE = "array<struct<start:int,end:int>>"

# The text hash distinguishes rows with the same doc_id.
_DOCUMENT_KEY = ("doc_id", "text_hash")

_WINDOWS_PER_CHUNK = 1 << 16
_NARROWING_FACTOR = 5

# Bytes 0xFD to 0xFF never occur in valid UTF-8. In malformed text, 0xFE and 0xFF are treated as 0xFD.
_ANCHOR_MARKER = b"\xfe"
_MARKER_REPLACEMENT_TABLE = bytes.maketrans(b"\xfe\xff", b"\xfd\xfd")


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Minimum match length and index settings for substring deduplication.

    Attributes:
        min_bytes: Window length in bytes.
        collection_size: Target number of fragments per index. An anchor group can be this large and is never split
            across collections, so a collection holds fewer than twice this number.
        work_uri: Directory for intermediate index files, which must be writable by PyArrow from every task.
            Defaults to a new directory in the shared scratch space.
    """

    min_bytes: int = 200
    collection_size: int = 16_384
    work_uri: str | None = None

    @property
    def anchor_places(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.min_bytes // 2 + 1

    @property
    def anchor_bytes(self) -> int:
        """Anchor length in bytes."""
        return self.min_bytes - self.anchor_places + 1


def remove_repeated_substrings(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that also occurs at another position in any document.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open ranges [``start``, ``end``), and the
    remaining bytes as ``kept``, which may be cut mid-character. All occurrences are removed, including overlapping
    ones. Windows never cross document boundaries and are matched against the original input, not the output.

    Null text is treated as empty, and text shorter than a window is unchanged. Long texts are fragmented like any
    other. Each input row produces one output row, even with a null or duplicate id; duplicate rows match each other.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = _with_document_key(documents)
    joined_df = _join_with_texts(texts, _find_repeated_spans(texts, settings), "left")
    deduped_col = map_text_batches(
        joined_df,
        _remove_spans,
        f"spans {_SPANS_TYPE}, kept binary",
        F.nvl("spans", F.array().cast(_SPANS_TYPE)),
    )
    result_df = joined_df.select(
        "doc_id",
        *alias_all(n_bytes=F.octet_length("text").cast("long"), cut=deduped_col),
    )
    return result_df.select("doc_id", "n_bytes", "cut.*")


def _with_document_key(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"),
        *alias_all(text_hash=F.xxhash64(text_or_empty()), text=text_or_empty()),
    )


def _join_with_texts(
    texts: DataFrame, per_document_df: DataFrame, how: str
) -> DataFrame:
    join_key = F.struct(*_DOCUMENT_KEY)
    return texts.withColumn("document", join_key).join(
        per_document_df.withColumn("document", join_key).drop(*_DOCUMENT_KEY),
        "document",
        how,
    )


def _find_repeated_spans(
    texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Materialize the unmerged ``spans`` to remove from each document that contains a duplicate window."""
    spark = texts.sparkSession
    with short_lived_shuffles(spark):
        fragments = _find_shared_anchor_fragments(texts, settings)
        distinct_fragments = _deduplicate_fragments(
            fragments.withColumn("copies", F.lit(1))
        )
        traffic = Traffic(fragments, ["anchor", "fingerprint"])
        candidates = materialize(
            _with_fragment_bytes(
                _get_candidate_fragments(distinct_fragments, traffic), texts, settings
            )
        )
        materialized_dfs = [fragments, distinct_fragments, candidates]
        span_dfs = [
            _duplicate_fragment_spans(fragments, distinct_fragments, traffic, settings)
        ]
        unskewed_dfs = []

        is_skewed = F.col("rivals") > settings.collection_size
        band_size = settings.anchor_places
        while not candidates.filter(is_skewed).isEmpty():
            unskewed_dfs.append(candidates.filter(~is_skewed))
            band_size = ceil(band_size / _NARROWING_FACTOR)
            fragments = _split_into_bands(
                candidates.filter(is_skewed), band_size, settings
            )
            distinct_fragments = _deduplicate_fragments(fragments)
            traffic = Traffic(fragments, ["anchor", "fingerprint"])
            candidates = materialize(
                _get_candidate_fragments(distinct_fragments, traffic)
            )
            materialized_dfs += [distinct_fragments, candidates]
            span_dfs.append(
                _duplicate_fragment_spans(
                    fragments, distinct_fragments, traffic, settings
                )
            )

        work_dir = create_scratch_folder(spark)
        all_candidates = union_all([*unskewed_dfs, candidates]).select(
            *_DOCUMENT_KEY, "start", "lead", "anchor", "copies", "bytes"
        )
        index_spans = (
            all_candidates.repartition(get_shuffle_partitions(spark), "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(
                    _find_duplicate_spans, settings, settings.work_uri or work_dir.uri
                ),
                "doc_id long, text_hash long, start int, end int",
            )
        )
        span = F.struct("start", "end")
        document_spans = materialize(
            union_all([*span_dfs, index_spans])
            .groupBy(*_DOCUMENT_KEY)
            .agg(F.collect_list(span).alias("spans"))
        )
    release(*materialized_dfs)
    work_dir.remove()
    return document_spans


def _find_shared_anchor_fragments(
    texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Materialize the fragments whose anchor occurs more than once."""
    fragments_col = map_text_batches(
        texts, partial(_extract_fragments, settings), _FRAGMENTS_TYPE
    )
    fragments = materialize(texts.select(*_DOCUMENT_KEY, F.inline(fragments_col)))
    shared_anchors = (
        fragments.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    candidates = materialize(
        lookup_join(
            fragments, shared_anchors, "anchor", "left_semi", _fragment_position_hash()
        )
    )
    release(fragments)
    return candidates


def _fragment_position_hash() -> Column:
    return F.xxhash64(*_DOCUMENT_KEY, "start")


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Materialize one row per distinct fragment, with its occurrence count in ``copies``."""
    key_cols = ("anchor", "fingerprint")
    value_cols = (
        name for name in fragments.columns if name not in (*key_cols, "copies")
    )
    grouped = fragments.withColumn("place", _fragment_position_hash()).groupBy(
        *key_cols
    )
    return materialize(
        grouped.agg(
            F.sum("copies").alias("copies"),
            *(F.min_by(n, "place").alias(n) for n in value_cols),
        )
    )


def _duplicate_fragment_spans(
    fragments: DataFrame,
    distinct_fragments: DataFrame,
    traffic: Traffic,
    settings: SubstringDedupSettings,
) -> DataFrame:
    """Return the spans of all fragments that occur more than once."""
    duplicates = distinct_fragments.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("anchor").alias("copied_anchor")
    )
    return (
        lookup_join(
            fragments,
            duplicates,
            "fingerprint",
            "inner",
            _fragment_position_hash(),
            traffic,
        )
        .filter(F.col("anchor") == F.col("copied_anchor"))
        .select(
            *_DOCUMENT_KEY,
            "start",
            (F.col("start") + F.col("windows") + settings.min_bytes - 1).alias("end"),
        )
    )


def _get_candidate_fragments(
    distinct_fragments: DataFrame, traffic: Traffic
) -> DataFrame:
    """Return the distinct fragments that need indexing, with their anchor group's size in ``rivals``.

    A group needs indexing if it has several distinct fragments and at least one is not yet a known duplicate.
    """
    anchor_stats = distinct_fragments.groupBy("anchor").agg(
        *alias_all(rivals=F.count("*"), fewest=F.min("copies"))
    )
    candidate_anchors = anchor_stats.filter(
        (F.col("rivals") > 1) & (F.col("fewest") == 1)
    ).drop("fewest")
    return lookup_join(
        distinct_fragments, candidate_anchors, "anchor", "inner", "fingerprint", traffic
    ).drop("fingerprint")


def _with_fragment_bytes(
    fragments: DataFrame, texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Add each fragment's ``bytes``, reading each document only once."""

    def slice_fragments(
        batch_texts: Sequence[bytes], starts: pa.ListArray, window_counts: pa.ListArray
    ) -> list[list[bytes]]:
        return [
            [
                text[start : start + count + settings.min_bytes - 1]
                for start, count in zip(doc_starts, doc_window_counts)
            ]
            for text, doc_starts, doc_window_counts in zip(
                batch_texts, starts.to_pylist(), window_counts.to_pylist()
            )
        ]

    fragment_struct = F.struct(
        *(name for name in fragments.columns if name not in _DOCUMENT_KEY)
    )
    joined_df = _join_with_texts(
        texts,
        fragments.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_list(fragment_struct).alias("wanted")
        ),
        "inner",
    )
    with_bytes_df = joined_df.withColumn(
        "bytes",
        map_text_batches(
            joined_df,
            slice_fragments,
            "array<binary>",
            F.col("wanted.start"),
            F.col("wanted.windows"),
        ),
    )
    return with_bytes_df.select(
        *_DOCUMENT_KEY, F.inline(F.arrays_zip("wanted", "bytes"))
    ).select(*_DOCUMENT_KEY, "wanted.*", "bytes")


def _split_into_bands(
    fragments: DataFrame, band_size: int, settings: SubstringDedupSettings
) -> DataFrame:
    """Split fragments into bands of ``band_size`` windows, based on the anchor's offset within each window.

    Equal windows fall into the same band. The bytes shared by all windows of a band become its new, longer anchor.
    """
    anchor_offset = F.col("lead")
    num_windows = F.col("windows")
    bands = F.sequence(
        F.floor((anchor_offset - num_windows + 1) / band_size),
        F.floor(anchor_offset / band_size),
    )
    new_anchor_offset = (anchor_offset - F.col("band") * band_size).cast("int")
    first_window = F.greatest(new_anchor_offset - band_size + 1, F.lit(0))
    last_window = F.least(new_anchor_offset, num_windows - 1)
    band_bytes = F.substring(
        "bytes", first_window + 1, last_window - first_window + settings.min_bytes
    )
    return fragments.withColumn("band", F.explode(bands)).select(
        *_DOCUMENT_KEY,
        "copies",
        *alias_all(
            start=F.col("start") + first_window,
            windows=last_window - first_window + 1,
            lead=new_anchor_offset - first_window,
            anchor=F.xxhash64(
                "anchor",
                "band",
                F.substring(
                    "bytes", new_anchor_offset + 1, settings.min_bytes - band_size + 1
                ),
            ),
            fingerprint=F.xxhash64(band_bytes),
            bytes=band_bytes,
        ),
    )


def _extract_fragments(
    settings: SubstringDedupSettings, texts: Sequence[bytes]
) -> pa.ListArray:
    """Return the list of fragments for each text."""
    data = b"".join([*texts, bytes(8)])
    text_offsets = offsets([len(text) for text in texts])
    num_windows = max(text_offsets[-1] - settings.min_bytes + 1, 0)
    anchor_starts = np.empty(num_windows, np.int32)
    for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        chunk_size = min(_WINDOWS_PER_CHUNK, num_windows - chunk_start)
        anchor_starts[chunk_start : chunk_start + chunk_size] = _select_anchors(
            data, chunk_start, chunk_size, settings
        )

    # Windows that start between ``window_limits`` and the next text offset run past the end of their text.
    window_limits = np.maximum(
        text_offsets[1:] - settings.min_bytes + 1, text_offsets[:-1]
    )
    boundaries = np.sort(
        np.concatenate(
            [np.flatnonzero(run_start_mask(anchor_starts)), text_offsets, window_limits]
        )
    )
    boundaries = boundaries[run_start_mask(boundaries)]
    text_ids = np.searchsorted(text_offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < window_limits[text_ids]
    text_ids = text_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchor_starts = anchor_starts[starts]

    def hash_ranges(
        range_starts: np.ndarray, range_ends: np.ndarray, seed: int
    ) -> np.ndarray:
        digests = [
            xxh3_64_intdigest(data[start:end], seed)
            for start, end in zip(range_starts.tolist(), range_ends.tolist())
        ]
        return np.array(digests, np.uint64).view(np.int64)

    return group_records_by_owner(
        text_ids,
        len(texts),
        start=starts - text_offsets[text_ids],
        windows=ends - starts,
        lead=anchor_starts - starts,
        anchor=hash_ranges(anchor_starts, anchor_starts + settings.anchor_bytes, 0),
        fingerprint=hash_ranges(starts, ends + settings.min_bytes - 1, 1),
    )


def _select_anchors(
    data: bytes, start: int, num_windows: int, settings: SubstringDedupSettings
) -> np.ndarray:
    """Return each window's anchor position: the leftmost one whose prefix has the minimum hash (the minimizer)."""
    num_positions = settings.anchor_places
    prefixes = np.ndarray(
        num_windows + num_positions - 1, "<u8", data, offset=start, strides=(1,)
    )
    excess_bits = np.uint64(8 * max(8 - settings.anchor_bytes, 0))
    minimizers = prefixes * (GOLDEN_RATIO_64 << excess_bits) & np.uint64(
        0xFFFFFFFF << 32
    )
    minimizers |= np.arange(start, start + len(minimizers), dtype=np.uint64)
    covered = 1
    while covered < num_positions:
        step = min(covered, num_positions - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return minimizers.astype(np.uint32)


def _find_duplicate_spans(
    settings: SubstringDedupSettings, work_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index fragments sorted by anchor and yield the duplicate spans within those that occur only once."""
    for fragments in _rebatch_by_anchor(batches, settings.collection_size):
        strings, window_length = _compress_anchors(
            fragments["bytes"].to_pylist(), fragments["lead"].to_pylist(), settings
        )
        index = build_index(strings, window_length, work_uri)
        is_single_copy = np.repeat(fragments["copies"].to_numpy() == 1, index.lengths)
        duplicate_windows = np.flatnonzero(
            is_single_copy & (index.longest_repeats() >= window_length)
        )
        fragment_offsets = offsets(index.lengths)
        fragment_ids = (
            np.searchsorted(fragment_offsets, duplicate_windows, side="right") - 1
        )
        starts = (
            duplicate_windows
            - fragment_offsets[fragment_ids]
            + fragments["start"].to_numpy()[fragment_ids]
        )
        fragment_ids, starts, ends = merge_spans(
            fragment_ids, starts, starts + settings.min_bytes
        )
        spans = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        yield from pa.table(
            {name: fragments[name].take(fragment_ids) for name in _DOCUMENT_KEY} | spans
        ).to_batches()


def _compress_anchors(
    fragments: Sequence[bytes],
    anchor_offsets: Sequence[int],
    settings: SubstringDedupSettings,
) -> tuple[list[bytes], int]:
    """Replace each anchor with a marker and a short id, and return the fragments and the new window length.

    Every window contains the anchor and therefore exactly one marker, so equal windows stay equal and distinct ones
    stay distinct. This saves a third of the index construction rounds and two thirds of the work.
    """
    digit_shifts = range(0, len(fragments).bit_length(), 7)
    anchor_codes, strings = {}, []
    for fragment, anchor_offset in zip(fragments, anchor_offsets):
        fragment = fragment.translate(_MARKER_REPLACEMENT_TABLE)
        anchor = fragment[anchor_offset : anchor_offset + settings.anchor_bytes]
        if anchor not in anchor_codes:
            anchor_codes[anchor] = _ANCHOR_MARKER + bytes(
                len(anchor_codes) >> shift & 127 for shift in digit_shifts
            )
        strings.append(
            fragment[:anchor_offset]
            + anchor_codes[anchor]
            + fragment[anchor_offset + settings.anchor_bytes :]
        )
    return strings, settings.min_bytes - settings.anchor_bytes + len(
        _ANCHOR_MARKER
    ) + len(digit_shifts)


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, each ending at the first anchor boundary at or after ``target_size`` rows."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        anchors = table["anchor"].to_numpy()
        while len(anchors) > target_size and anchors[target_size - 1] != anchors[-1]:
            end = np.searchsorted(anchors, anchors[target_size - 1], side="right")
            yield table[:end]
            table, anchors = table[end:], anchors[end:]
        pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _remove_spans(
    texts: Sequence[bytes], unmerged_spans: pa.ListArray
) -> pa.StructArray:
    """Return each text's merged spans and the bytes that remain after removing them."""
    text_ids = np.repeat(
        np.arange(len(texts)), unmerged_spans.value_lengths().to_numpy()
    )
    text_ids, starts, ends = merge_spans(
        text_ids, *(field.to_numpy() for field in unmerged_spans.flatten().flatten())
    )
    spans = group_records_by_owner(text_ids, len(texts), start=starts, end=ends)
    span_offsets, starts, ends = (
        spans.offsets.to_pylist(),
        starts.tolist(),
        ends.tolist(),
    )
    deduped_texts = [
        b"".join(
            text[start:end]
            for start, end in zip([0, *ends[lo:hi]], [*starts[lo:hi], None])
        )
        for text, lo, hi in zip(texts, span_offsets, span_offsets[1:])
    ]
    return pa.StructArray.from_arrays(
        [spans, pa.array(deduped_texts, pa.binary())], ["spans", "kept"]
    )
