"""Exact deduplication by deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id (its ``name``).
Adjacent ids are then paired and the pairs assigned ids in the same way, halving each sequence until one id remains.
Ids come from comparing content, so two texts share an identity if and only if they are equal: hash collisions cannot
merge them. The text is shuffled only once, and no sorted row is larger than a block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.llm.tasks import short_lived_shuffles, text_or_empty
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import Traffic, lookup_join, get_shuffle_partitions
from tillhouse.sources.scratch import materialize, release

BLOCK_CHARS = 8_192

_BUCKETS_PER_PARTITION = 64
_MAX_LEVELS = 32

# The digest only distinguishes rows with the same doc_id. It is not used to decide whether texts are duplicates.
_DOCUMENT_KEY = ("doc_id", "text_sha256")


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, the common case."""
    return F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Group documents by whitespace-normalized text and mark the smallest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the normalized text.

    Null texts are treated as empty, and all empty texts form one group. Long texts are compared in full. Rows with
    the same id count as one document if their normalized texts match, and as separate documents otherwise. Non-null
    ids take precedence over null ids. Other columns are ignored, and empty input gives empty output.
    """
    identities = assign_text_identities(documents, block_chars)
    groups = identities.groupBy("identity").agg(
        *alias_all(keep_id=F.min("doc_id"), group_size=F.count("*"))
    )
    return lookup_join(
        identities, groups, "identity", "inner", spread_by="doc_id"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return the full rows kept by ``find_exact_duplicates``, breaking ties by the smallest row cast to a string."""
    kept_keys = (
        find_exact_duplicates(documents, block_chars)
        .filter("kept")
        .select(F.struct(*_DOCUMENT_KEY).alias("document"))
    )
    join_key = F.struct("doc_id", F.sha2(normalized_text(), 256).alias("text_sha256"))
    rows = documents.select(*alias_all(document=join_key, row=F.struct("*"))).join(
        kept_keys, "document", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(F.col("row").cast("string"))
    )
    return (
        rows.withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .select("row.*")
    )


def assign_text_identities(
    documents: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Assign each document an integer ``identity``, shared only by documents with the same normalized text.

    Identities are not comparable across calls.
    """
    with short_lived_shuffles(documents.sparkSession):
        levels = [_assign_symbol_ids(_split_into_blocks(documents, block_chars))]
        max_width = levels[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_width - 1).bit_length()):
            levels.append(
                _assign_symbol_ids(
                    _pair_adjacent_ids(levels[-1].filter(F.col("width") > 1))
                )
            )
        # Equal texts have the same number of blocks, so they reduce to a single id at the same level.
        level_identities = (
            ids.filter(F.col("width") == 1).select(
                *_DOCUMENT_KEY, (F.col("name") * _MAX_LEVELS + level).alias("identity")
            )
            for level, ids in enumerate(levels)
        )
        identities = materialize(union_all(level_identities).distinct())
    release(*levels)
    return identities


def _split_into_blocks(documents: DataFrame, block_chars: int) -> DataFrame:
    """Split each text into blocks, the symbols of the lowest level. An empty text produces one empty block."""
    with_blocks = documents.select("doc_id", normalized_text().alias("text")).select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{block_chars}}}|\A\z"), 0).alias(
            "blocks"
        ),
    )
    with_width = with_blocks.withColumn("width", F.size("blocks"))
    return with_width.select(
        *_DOCUMENT_KEY,
        "width",
        F.posexplode_outer("blocks").alias("position", "symbol"),
    )


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the symbols of the next level. An unpaired last id is padded with null."""
    pair_ids = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    next_level_cols = alias_all(
        width=F.shiftright(F.col("width") + 1, 1), position=F.shiftright("position", 1)
    )
    return symbol_ids.groupBy(*_DOCUMENT_KEY, *next_level_cols).agg(
        F.array(*pair_ids).alias("symbol")
    )


def _assign_symbol_ids(symbols: DataFrame) -> DataFrame:
    """Materialize an id for each symbol, derived from its bucket and its dense rank within that bucket.

    Hot symbols are salted across buckets and so initially get several ids. One representative row per bucket retains
    the symbol in ``witness``, which is used to map all of its ids to the smallest one.
    """
    hashed = symbols.withColumn("mark", F.xxhash64("symbol"))
    traffic = Traffic(hashed, ["mark"])
    n_salts = traffic.salts("mark")
    n_buckets = get_shuffle_partitions(symbols.sparkSession) * _BUCKETS_PER_PARTITION
    bucket = F.pmod(
        F.xxhash64("mark", F.pmod(F.xxhash64("doc_id", "position"), n_salts)),
        F.lit(n_buckets),
    )

    window = Window.partitionBy("bucket").orderBy("symbol")
    symbol_id = F.dense_rank().over(window).cast("long") * n_buckets + F.col("bucket")
    is_representative = (n_salts > 1) & (
        F.rank().over(window) == F.row_number().over(window)
    )
    symbol_ids = materialize(
        hashed.withColumn("bucket", bucket).select(
            *_DOCUMENT_KEY,
            "width",
            "position",
            *alias_all(
                name=symbol_id, witness=F.when(is_representative, F.col("symbol"))
            ),
        )
    )
    if not traffic.hot_keys("mark"):
        return symbol_ids

    id_groups = (
        symbol_ids.filter(F.col("witness").isNotNull())
        .groupBy("witness")
        .agg(F.collect_list("name").alias("names"))
    )
    # Safe to broadcast: one row per salt in use, which scales with the shuffle partition count, not the corpus size.
    id_mapping = F.broadcast(
        id_groups.select(
            F.array_min("names").alias("least"), F.explode("names").alias("name")
        )
    )
    canonical_ids = materialize(
        symbol_ids.join(id_mapping, "name", "left").select(
            *_DOCUMENT_KEY, "width", "position", F.nvl("least", "name").alias("name")
        )
    )
    release(symbol_ids)
    return canonical_ids
