"""Chat formatting with deduplication of cumulative snapshots.

Chat services often log the full history after every reply, so one conversation appears many times at increasing
lengths. A rolling hash identifies every prefix of every conversation. A conversation whose full hash matches a
proper prefix of another is a snapshot; an anti-join removes these, and only the maximal conversations are rendered.

Deduplication uses only hashes. Text is shuffled once, to group turns by conversation. For skewed conversations that
are too large for one task, turns are first joined to their positions so that they can be partitioned by part.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.llm.tasks import short_lived_shuffles, text_or_empty
from tillhouse.operators.lookup import Traffic, lookup_join
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.scratch import materialize, create_scratch_path, temporary_copies
from tillhouse.sources.tables import write_table

UNKNOWN_ROLE = "unknown"

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening, role, separator, text, closing and gap. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"

    def defuse(self, content: Column) -> Column:
        """Escape the template's markers with a zero-width space so that content cannot inject a turn."""
        for marker in filter(None, (self.opening, self.closing)):
            content = F.replace(
                content,
                F.lit(marker),
                F.lit(marker[0] + _ZERO_WIDTH_SPACE + marker[1:]),
            )
        return content


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Render the maximal conversations from a DataFrame of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, the rendered ``text``, and ``loss_spans``: the
    ``[start, end)`` character ranges of the trained role's messages, including their closing marker. Very long
    conversations are split into multiple parts, so they never have to fit in a single row or task.

    Turns are compared by role and text; turn numbers only determine order. Duplicate conversations keep the smallest
    ID and are counted in ``n_copies``. Null text is treated as empty, a null role becomes ``unknown``, null turn
    numbers sort last, and turns with a null ``conv_id`` are dropped. Duplicate rows count once. Ties on turn number
    are broken by digest. Other columns are ignored, and empty input produces empty output.
    """
    spark = turns.sparkSession
    keyed_turns = _with_turn_keys(turns)
    key_stats = Traffic(keyed_turns, ["conv_id"])
    is_hot = key_stats.salts("conv_id") > 1
    with short_lived_shuffles(spark), temporary_copies():
        prefixes = compute_prefix_hashes(turns)
        candidates = prefixes.filter(is_hot | (F.col("position") == 1)).drop("prefix")
        positions = lookup_join(
            candidates,
            find_maximal_conversations(prefixes),
            "conv_id",
            "inner",
            "position",
            key_stats,
        )
        positions = write_table(positions, create_scratch_path(spark), "places")
    return _render_conversations(
        _partition_turns(keyed_turns, positions, is_hot, turns_per_part), template
    )


def compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's ``position`` out of ``n_turns`` and the rolling hash of the ``prefix`` ending there.

    Each prefix hash is the previous one plus a 120-bit digest of the turn and its position. Because it is a running
    sum, it can be computed in chunks, so even a single huge conversation is distributed across many tasks.
    """
    turn_order = [F.col("key.turn").asc_nulls_last(), F.col("key.digest")]
    keys = (
        _with_turn_keys(turns)
        .select("conv_id", "key")
        .distinct()
        .withColumn("turns", F.lit(1))
    )
    numbered = with_running_totals(keys, turn_order, ["turns"], ["conv_id"]).select(
        "conv_id", "key", *alias_all(position="running_turns", n_turns="total_turns")
    )
    positional_hash = F.sha2(F.concat_ws(":", "position", F.hex("key.digest")), 256)
    hash_cols = {
        name: F.conv(F.substring(positional_hash, first_digit, 15), 16, 10).cast(
            "decimal(28,0)"
        )
        for name, first_digit in (("high", 1), ("low", 16))
    }
    hash_sums = with_running_totals(
        numbered.withColumns(hash_cols), ["position"], list(hash_cols), ["conv_id"]
    )
    return materialize(
        hash_sums.select(
            *numbered.columns, F.struct("running_high", "running_low").alias("prefix")
        )
    )


def find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations that are not a proper prefix of another.

    Takes the output of ``compute_prefix_hashes``. Both sides of the join are deduplicated by hash first, so a
    greeting shared by most conversations does not become a hot key.
    """
    is_last = F.col("position") == F.col("n_turns")
    convs = (
        prefixes.filter(is_last)
        .groupBy("prefix")
        .agg(*alias_all(conv_id=F.min("conv_id"), n_copies=F.count("*")))
    )
    proper_prefixes = prefixes.filter(~is_last).select("prefix").distinct()
    return convs.join(proper_prefixes, "prefix", "left_anti").select(
        "conv_id", "n_copies"
    )


def _turn_digest() -> Column:
    """Return a 128-bit hash of a turn's role and text."""
    return F.unhex(
        F.substring(
            F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256), 1, 32
        )
    )


def _with_turn_keys(turns: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .select(
            "conv_id",
            *alias_all(
                turn=F.col("turn").cast("long"), role=role, text=text_or_empty()
            ),
        )
        .withColumn("key", F.struct("conv_id", "turn", _turn_digest().alias("digest")))
    )


def _partition_turns(
    keyed_turns: DataFrame, positions: DataFrame, is_hot: Column, turns_per_part: int
) -> DataFrame:
    """Return the distinct turns of maximal conversations with ``position`` and ``part``, partitioned by ``stretch``.

    The ``stretch`` partition key identifies an entire conversation, or one part of a hot (skewed) conversation.
    ``positions`` contains the first turn of each maximal conversation and every turn of the hot ones.
    """

    def partition_key(turns_before: Column) -> Column:
        return F.struct(
            "conv_id", turns_before.cast("long").alias("turns_before")
        ).alias("stretch")

    content_cols = ("turn", "role", "text")
    offset_in_part = (F.col("position") - 1) % turns_per_part
    positions = positions.select(
        "*", partition_key(F.col("position") - 1 - offset_in_part)
    )
    regular_turns = keyed_turns.filter(~is_hot).select(
        partition_key(F.lit(0)), *content_cols
    )
    hot_turns = (
        keyed_turns.filter(is_hot)
        .dropDuplicates(["key"])
        .join(positions, "key")
        .select("stretch", *content_cols)
    )
    turn_window = Window.partitionBy("stretch").orderBy(
        F.asc_nulls_last("turn"), _turn_digest()
    )
    return (
        regular_turns.unionByName(hot_turns)
        .repartition("stretch")
        .join(
            positions.filter(offset_in_part == 0).select(
                "stretch", "n_turns", "n_copies"
            ),
            "stretch",
        )
        .distinct()
        .withColumn(
            "position", F.col("stretch.turns_before") + F.row_number().over(turn_window)
        )
        .withColumn("part", F.floor((F.col("position") - 1) / turns_per_part))
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    part_keys = ("stretch", "part")
    body = F.concat(template.defuse(F.col("text")), F.lit(template.closing))
    header = F.concat(
        F.lit(template.opening),
        template.defuse(F.col("role")),
        F.lit(template.separator),
    )
    rendered_turns = turns.select(
        *part_keys,
        "n_turns",
        "n_copies",
        "position",
        F.concat(header, body, F.lit(template.gap)).alias("piece"),
        F.when(F.col("role") == template.trained_role, F.length(body)).alias(
            "trained_chars"
        ),
    )
    end_offset = F.sum(F.length("piece")).over(
        Window.partitionBy(*part_keys).orderBy("position")
    ) - len(template.gap)
    loss_span = F.struct(
        *alias_all(start=F.col("end") - F.col("trained_chars"), end="end")
    )
    return (
        rendered_turns.withColumn("end", end_offset)
        .groupBy(*part_keys, "n_turns", "n_copies")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "piece")))["piece"], ""
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("trained_chars").isNotNull(), loss_span))
            ).alias("loss_spans"),
        )
        .select("stretch.conv_id", "part", "n_turns", "n_copies", "text", "loss_spans")
    )
