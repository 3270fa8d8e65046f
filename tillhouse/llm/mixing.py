"""Mix data sources to target weights using Sainte-Laguë apportionment.

Each source is treated as a stream of words: its documents are shuffled with a seed, repeated for every allowed epoch,
and split into fixed-size blocks. Each source's target is divided by 1, 3, 5 and so on, and output slots are allocated
in descending order of these quotients. Every prefix of that order is itself a valid apportionment, so splitting it
into shards gives each shard integer quotas close to the target proportions. A source fills its slots with blocks in a
seeded order, and exhausts one epoch before starting the next.

Planning scans the text once, to count words. All later steps run on narrow, range-partitioned rows, so neither a very
large source nor a very large number of sources ends up in a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.llm.exact_dedup import normalized_text
from tillhouse.llm.tasks import text_or_empty
from tillhouse.operators.lookup import Traffic, lookup_join
from tillhouse.operators.ordering import with_global_row_number, with_running_totals
from tillhouse.sources.scratch import materialize

MAX_BLOCK_WORDS = 2_048

# A piece is the part of a document within one block. It has an output position, a source epoch and a word range.
PIECE_FIELDS = ("shard", "slot", "epoch", "first_word", "n_words")

_BLOCKS_PER_SOURCE = 1_024
_NUMBERS_PER_TASK = 65_536


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    Attributes:
        share: Output size as a multiple of the total input word count.
        max_epochs: Maximum number of times a word may be sampled.
        block_words: Words per block. Defaults to ``MAX_BLOCK_WORDS``, reduced if needed to give the average source
            about a thousand blocks, which keeps the error from rounding to whole blocks near 0.1% of its target.
        blocks_per_shard: Number of blocks per shard.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int | None = None
    blocks_per_shard: int = 1_024
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by ``plan_mix``.

    Attributes:
        documents: ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (words sampled, including
            repeats), ``source``, the sampled ``pieces``, and ``draw`` (the document's shuffle key within its source).
        quotas: The number of ``blocks`` per ``shard`` and ``source``.
    """

    documents: DataFrame
    quotas: DataFrame
    block_words: int


def cyclic_weights(cycle: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that assigns the given weights round-robin by source index."""
    return lambda _, index: F.get(F.lit(list(cycle)), (index % len(cycle)).cast("int"))


def plan_mix(
    documents: DataFrame,
    weight_fn: Callable[[Column, Column], Column],
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Assign document word ranges to each block of each shard.

    ``weight_fn`` maps a source and its index (in code point order, nulls last) to a weight. Targets are proportional
    to weight, but capped at ``max_epochs`` times the source size, with the excess redistributed to the other sources.

    Sizes count words delimited by ASCII whitespace. Null or empty text has size zero and is never sampled. Long text
    spans multiple blocks and may be partially sampled. A null source is treated as its own source; sources with a null
    or non-positive weight are not sampled. Ties between quotients go to the earlier source. Rows are deduplicated on
    id, source and text, and a null id is treated like any other id. Other columns are ignored, and empty input
    produces an empty mix.
    """
    doc_sizes = _sizes(documents, settings.seed)
    source_sizes = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    numbered = with_global_row_number(
        source_sizes, [F.col("source").asc_nulls_last()], "source_no"
    )
    weight = F.greatest(
        weight_fn(F.col("source"), F.col("source_no") - 1).cast("double"), F.lit(0.0)
    )
    sources = _with_targets(numbered.withColumn("weight", weight), settings)

    total_words, n_sources = sources.agg(
        F.sum("target"), F.count_if(F.col("target") > 0)
    ).first()
    total_words = round(total_words or 0)
    auto_block_words = total_words // (max(n_sources, 1) * _BLOCKS_PER_SOURCE)
    block_words = settings.block_words or min(max(auto_block_words, 1), MAX_BLOCK_WORDS)
    total_blocks = round(total_words / block_words)

    # Rounding can free up half a block per source, and a source gains at most its proportional share of those.
    max_blocks = (
        F.ceil(F.col("target") / max(total_words, 1) * (total_blocks + n_sources / 2))
        + 1
    )
    available_blocks = F.ceil(F.col("source_size") * settings.max_epochs / block_words)
    active_sources = sources.filter(F.col("target") > 0).withColumn(
        "bids", F.least(max_blocks, available_blocks)
    )
    n_epochs = F.least(
        F.ceil(F.try_divide(F.col("bids") * block_words, "source_size")),
        F.lit(settings.max_epochs),
    )
    active_sources = active_sources.withColumn("epochs", n_epochs)

    slots = _apportion_blocks(active_sources, total_blocks, settings.blocks_per_shard)
    selected_blocks = slots.drop("source").join(
        _order_source_blocks(active_sources, block_words, settings.seed),
        ["source_no", "turn"],
    )
    traffic = Traffic(doc_sizes, ["source_key"])
    running_sizes = with_running_totals(
        doc_sizes.filter(F.col("size") > 0),
        ["draw", "doc_id"],
        ["size"],
        ["source_key"],
    )
    doc_offsets = lookup_join(
        running_sizes,
        active_sources.drop("source"),
        "source_key",
        "inner",
        "draw",
        traffic,
    )
    doc_pieces = _compute_document_pieces(
        doc_offsets, selected_blocks, block_words, settings.max_epochs
    )

    targets = sources.select("source_key", "source_size", "target")
    planned = (
        lookup_join(doc_sizes, targets, "source_key", "inner", "draw", traffic)
        .withColumn("document", _document_key())
        .join(doc_pieces, "document", "left")
        .withColumns(
            {"taken": F.nvl("taken", F.lit(0)), "pieces": F.nvl("pieces", F.array())}
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "pieces",
            "draw",
        )
    )
    return MixPlan(
        planned,
        slots.groupBy("shard", "source").agg(F.count("*").alias("blocks")),
        block_words,
    )


def mix_documents(
    documents: DataFrame,
    weight_fn: Callable[[Column, Column], Column],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Apply ``plan_mix`` and return one row per document piece per block, with repeats as separate rows.

    ``text`` is sliced to the piece's words, including trailing whitespace; a piece covering the whole document keeps
    the original text. The ``PIECE_FIELDS`` columns are added or replaced, and all others pass through.
    """
    planned = plan_mix(documents, weight_fn, settings).documents.filter(
        F.col("taken") > 0
    )
    rows = documents.select(
        "doc_id", *alias_all(draw=_shuffle_hash(settings.seed), row=F.struct("*"))
    ).select(_document_key(), "row")
    duplicate_rank = F.row_number().over(
        Window.partitionBy("document").orderBy(F.col("row").cast("string"))
    )
    has_partial_piece = F.array_min("pieces.n_words") < F.col("size")
    pieces = (
        rows.join(planned.select(_document_key(), "size", "pieces"), "document")
        .withColumn("repeat", duplicate_rank)
        .filter(F.col("repeat") == 1)
        .withColumn(
            "words",
            F.when(
                has_partial_piece, F.regexp_extract_all("row.text", F.lit(r"\S+\s*"), 0)
            ),
        )
        .select("row", "size", "words", F.inline("pieces"))
    )
    excerpt = F.array_join(
        F.slice("words", F.col("first_word") + 1, F.col("n_words")), ""
    )
    row = F.col("row").withField(
        "text",
        F.when(F.col("n_words") < F.col("size"), excerpt).otherwise(F.col("row.text")),
    )
    for name in PIECE_FIELDS:
        row = row.withField(name, F.col(name))
    return pieces.select(row.alias("row")).select("row.*")


def _shuffle_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", _null_safe_source_key(), text_or_empty())


def _null_safe_source_key() -> Column:
    """Return a non-null join key for ``source``, so that null sources also match."""
    return F.nvl(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _document_key() -> Column:
    return F.struct("doc_id", "draw").alias("document")


def _sizes(documents: DataFrame, seed: int) -> DataFrame:
    """Materialize per-document word counts. Counting spaces in normalized text avoids allocating a string per word."""
    normalized = documents.select(
        "doc_id",
        F.col("source").cast("string"),
        *alias_all(
            source_key=_null_safe_source_key(),
            draw=_shuffle_hash(seed),
            text=F.trim(normalized_text()),
        ),
    )
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    size = F.when(F.col("text") == "", 0).otherwise(n_spaces + 1).cast("long")
    return materialize(normalized.withColumn("size", size).drop("text").distinct())


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: the source's weight times a common level, capped at the source's ceiling.

    As the level rises, sources saturate in order of ceiling / weight. Each source gives a candidate level by assuming
    that exactly the preceding sources are saturated. A wrong assumption underestimates the level, so the true level is
    the maximum candidate.
    """
    budget = settings.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    ceiling = F.col("source_size") * settings.max_epochs
    weighted = sources.filter(F.col("weight") > 0).withColumn("ceiling", ceiling)
    cumulative = with_running_totals(
        weighted,
        [F.try_divide("ceiling", "weight"), "source_no"],
        ["ceiling", "weight"],
    )
    remaining_words = budget - (F.col("running_ceiling") - F.col("ceiling"))
    remaining_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(ceiling.cast("double"), F.col("weight") * level)
    )


def _apportion_blocks(
    sources: DataFrame, total_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to the top ``total_blocks`` quotients. ``turn`` counts from 0 per source."""
    candidates = _explode_range(
        sources.select("source_no", "source", "target", "bids"), F.col("bids"), "turn"
    )
    quotient = F.col("target") / (2 * F.col("turn") + 1)
    ranked = with_global_row_number(
        candidates.withColumn("quotient", quotient),
        [F.desc("quotient"), "source_no", "turn"],
    )
    rank = F.col("position") - 1
    return ranked.filter(rank < total_blocks).select(
        "source_no",
        "source",
        "turn",
        *alias_all(
            shard=_int_div(rank, blocks_per_shard), slot=rank % blocks_per_shard
        ),
    )


def _order_source_blocks(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Map each source's ``turn`` to a ``block``, ordering blocks by starting epoch and then by seeded hash."""
    n_blocks = F.ceil(F.col("epochs") * F.col("source_size") / block_words)
    blocks = _explode_range(sources, n_blocks, "block").select(
        "source_no",
        "block",
        _int_div(F.col("block") * block_words, F.col("source_size")).alias("epoch"),
        F.xxhash64(F.lit(seed), "source_key", "block").alias("lot"),
        F.lit(1).alias("turns"),
    )
    ranked = with_running_totals(
        blocks, ["epoch", "lot", "block"], ["turns"], ["source_no"]
    )
    return ranked.select(
        "source_no", "block", (F.col("running_turns") - 1).alias("turn")
    )


def _compute_document_pieces(
    doc_offsets: DataFrame,
    selected_blocks: DataFrame,
    block_words: int,
    max_epochs: int,
) -> DataFrame:
    """Collect the word ranges where each document overlaps the selected blocks. Blocks may cross epoch boundaries."""
    epochs = F.sequence(F.lit(0), F.least("epochs", F.lit(max_epochs - 1)))
    end = F.col("epoch") * F.col("source_size") + F.col("running_size")
    start = end - F.col("size")
    overlaps = doc_offsets.withColumn("epoch", F.explode(epochs)).withColumn(
        "block",
        F.explode(
            F.sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
        ),
    )
    piece_start = F.greatest(start, F.col("block") * block_words)
    piece_end = F.least(end, (F.col("block") + 1) * block_words)
    word_range_cols = alias_all(
        first_word=piece_start - start, n_words=piece_end - piece_start
    )
    pieces = overlaps.select(
        _document_key(), "source_no", "block", "epoch", *word_range_cols
    )
    return (
        pieces.join(selected_blocks, ["source_no", "block"])
        .groupBy("document")
        .agg(
            *alias_all(
                taken=F.sum("n_words"),
                pieces=F.sort_array(F.collect_list(F.struct(*PIECE_FIELDS))),
            )
        )
    )


def _explode_range(rows: DataFrame, count: Column, name: str) -> DataFrame:
    """Explode each source row into one row per integer in ``[0, count)``, spreading large ranges across tasks."""
    chunk_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(_NUMBERS_PER_TASK)))
    indices = F.explode(
        F.sequence("first", F.least(F.col("first") + _NUMBERS_PER_TASK, count) - 1)
    )
    return (
        rows.withColumn("first", chunk_starts)
        .repartition("source_no", "first")
        .withColumn(name, indices)
        .drop("first")
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
