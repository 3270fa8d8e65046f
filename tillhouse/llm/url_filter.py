"""URL allowlist and blocklist filtering using Bloom filter cascades instead of a join.

Each URL generates one candidate key (host suffix plus path prefix) per distinct rule shape. The cascade stores the
rule keys and is built against the candidate keys of all pages, so lookups are exact and run map-side. Pages are
never shuffled, so even a host that accounts for a third of them causes no skew.
"""

import string
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.llm.bloom_cascade import build_cascade
from tillhouse.operators.ordering import with_global_row_number
from tillhouse.sources.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_MATCH_SCHEMA = "struct<length:int,host_length:int,key:string,blocks:boolean>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` (if any), and the ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    extends from there to a ``?`` or ``#``. A rule (``verdict``, ``host``, ``path``) matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match wins, with ties broken by the longer host.
    A rule listed as both allow and block is treated as block. If no rule matches, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A null rule path is treated
    as empty. Rules with a missing host, an unknown verdict, a ``/`` in the host, or a non-empty path that does not
    start with ``/`` are ignored. Rows are classified independently, regardless of length, so duplicates are preserved
    and empty input produces empty output. Existing columns with these four names are overwritten; all others pass
    through.

    A cascade uses about four bytes per rule. Lists longer than ``rules_per_pass`` are applied in multiple passes.
    """
    numbered_rules = with_global_row_number(_prepare_rules(rules), ["key"])
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    classified_df = pages.select(
        *alias_all(
            page=F.struct("*"),
            host=_lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            best=F.lit(None).cast(_RULE_MATCH_SCHEMA),
        )
    )
    previous_df = classified_df
    for pass_index in range(ceil(numbered_rules.count() / rules_per_pass)):
        if pass_index:
            classified_df = materialize(classified_df)
            release(previous_df)
            previous_df = classified_df
        pass_rules = numbered_rules.filter(
            F.floor((F.col("position") - 1) / rules_per_pass) == pass_index
        )
        classified_df = classified_df.withColumn(
            "best", F.greatest("best", _best_matching_rule(classified_df, pass_rules))
        )

    verdict = (
        F.when(F.col("best").isNull(), default)
        .when(F.col("best.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    page = (
        F.col("page").withField("host", F.col("host")).withField("path", F.col("path"))
    )
    page = page.withField("rule", F.col("best.key")).withField("verdict", verdict)
    return classified_df.select(page.alias("page")).select("page.*")


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule key, with its shape: the number of host labels and the path length."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & ((path == "") | path.startswith("/"))
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return (
        rules.filter(is_valid)
        .groupBy(
            *alias_all(
                key=F.concat(host, path),
                labels=F.size(F.split(host, r"\.")),
                path_chars=F.length(path),
            )
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )


def _best_matching_rule(pages: DataFrame, rules: DataFrame) -> Column:
    """Return each page's best matching rule, or null. Uses one cascade for all rule keys and one for block rules."""
    shapes_json = rules.agg(
        F.to_json(F.collect_set(F.struct("labels", "path_chars")))
    ).first()[0]

    def build_candidate(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.struct(
            *alias_all(
                host_length=F.length(domain),
                key=F.concat(domain, F.left("path", shape["path_chars"])),
            )
        )

    candidates = F.transform(
        F.from_json(F.lit(shapes_json), "array<struct<labels:int,path_chars:int>>"),
        build_candidate,
    )
    rule_cascade = build_cascade(
        rules.select("key"), pages.select(F.explode(candidates["key"]).alias("key"))
    )
    block_cascade = build_cascade(
        rules.filter("blocks").select("key"), rules.select("key")
    )

    def to_rule_match(candidate: Column) -> Column:
        key = candidate["key"]
        return F.struct(
            F.length(key), candidate["host_length"], key, block_cascade.contains(key)
        ).cast(_RULE_MATCH_SCHEMA)

    return F.array_max(
        F.transform(
            F.filter(
                candidates, lambda candidate: rule_cascade.contains(candidate["key"])
            ),
            to_rule_match,
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
