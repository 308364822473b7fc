"""Weighted source mixing into shards that are each an unbiased sample of the mix.

1. Each source gets a target word count. Its documents are concatenated in a seeded order, repeating
   over epochs until the target is reached. This stream is split into blocks, whose count is the source's quota.
2. Recursive multivariate hypergeometric sampling splits the quotas across shards.
3. Each shard takes its own range of every source's permuted blocks and shuffles their documents.

Documents are never split: each belongs to the block where it starts, and is included if its midpoint
falls before the target. A source therefore misses its target by at most half a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from logflow.errors import ConfigError, require_positive
from logflow.functions.columns import case_when
from logflow.llm.hypergeometric import split_quotas
from logflow.llm.permutation import permute_index, int_div
from logflow.llm.tables import join_results, named, deduplicate_by_id
from logflow.llm.words import word_count
from logflow.operators.ordering import row_index, running_sum, with_running_aggregates
from logflow.operators.skew import salted_join
from logflow.storage.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix and their shard assignments."""

    given: DataFrame
    """The input, deduplicated by id."""
    sizes: DataFrame
    """One row per document: ``doc_id``, ``size`` in words, and its source's ``source_size`` and ``target``."""
    draws: DataFrame
    """One row per sample: ``doc_id``, zero-based ``epoch``, ``shard``, and a contiguous ``slot`` within the shard."""

    def documents(self) -> DataFrame:
        """Return each sample's input row with ``epoch``, ``shard`` and ``slot``, replacing same-named columns."""
        return join_results(self.given, self.draws)

    def in_order(self) -> DataFrame:
        """Return each sample's unmodified input row, partitioned by shard and sorted by slot within each shard."""
        rows = self.given.select(
            "doc_id", struct(*map(named, self.given.columns)).alias("row")
        )
        sharded = rows.join(self.draws, "doc_id").repartition("shard")
        return sharded.sortWithinPartitions("shard", "slot").select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    min_shards: int = 16,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (0 if unlisted), or a sequence cycled over the
    sources in code point order. Targets are capped at ``max_epochs`` times the source size, and the excess
    is redistributed by weight. Shards hold at most ``shard_blocks`` blocks of ``block_words`` words.

    A null source is treated as a regular source and sorts last. Null and empty texts have size 0 and are
    never sampled. Identical texts are not deduplicated, and empty input produces an empty mix. Null and
    duplicate ids are handled as in :func:`~logflow.llm.tables.deduplicate_by_id`.
    """
    require_positive(
        max_epochs=max_epochs,
        block_words=block_words,
        shard_blocks=shard_blocks,
        min_shards=min_shards,
    )
    weight = _source_weight(weights)
    if not share > 0:
        raise ConfigError(f"share must be above 0, not {share}")
    documents = deduplicate_by_id(documents)
    # Prefix the names so that null can be encoded as a join key that sorts after all of them.
    source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))
    sizes = materialize(
        documents.select(
            "doc_id", source_key.alias("source"), word_count(col("text")).alias("size")
        )
    )

    sources = _with_targets(
        _aggregate_sources(sizes).withColumn("weight", weight), share, max_epochs
    )
    sources = sources.withColumn("quota", ceil(col("target") / block_words))
    sources = materialize(
        with_running_aggregates(
            sources, order=["source_no"], quota_end=running_sum("quota")
        )
    )
    total_blocks = sources.agg(F.sum("quota")).first()[0] or 0

    num_shards = max(min_shards, math.ceil(total_blocks / shard_blocks))
    samples = _sample_document_epochs(sizes, sources, max_epochs, block_words, seed)
    # Force a sort-merge join: Spark estimates only one block per source and would otherwise broadcast the blocks.
    sharded = samples.join(
        _assign_blocks_to_shards(sources, total_blocks, num_shards, seed).hint("merge"),
        ["source_no", "block"],
    )
    sizes_with_targets = salted_join(
        sizes, sources, "source", "doc_id", counted_in="documents"
    )
    return MixPlan(
        documents,
        sizes_with_targets.select("doc_id", "size", "source_size", "target"),
        _shuffle_within_shards(sharded, seed),
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not any(values) or not all(0 <= value < math.inf for value in values):
        raise ConfigError(
            "weights must be finite and not negative, and one must be above 0"
        )
    if not isinstance(weights, Mapping):
        return get(lit(values), (col("source_no") % len(values)).cast("int"))
    conditions = (
        col("source") == ("-" if name is None else f"+{name}") for name in weights
    )
    return coalesce(case_when(zip(conditions, values), "double"), lit(0.0))


def _aggregate_sources(sizes: DataFrame) -> DataFrame:
    """Return per-source totals, numbered in sort order. ``source_end`` is the inclusive cumulative word count."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    numbered = with_running_aggregates(
        materialize(totals),
        order=["source"],
        source_no=row_index(),
        source_end=running_sum("source_size"),
    )
    return materialize(numbered)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    weight = col("weight")
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _sample_document_epochs(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return one row per sampled (document, epoch) pair, with its ``block`` index in the source's stream."""
    non_empty = sizes.filter("size > 0").withColumn(
        "lot", xxhash64(lit(seed), "doc_id")
    )
    with_offsets = with_running_aggregates(
        non_empty, order=["source", "lot", "doc_id"], end=running_sum("size")
    )
    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    start = (
        col("end")
        - col("size")
        - col("source_end")
        + (col("epoch") + 1) * col("source_size")
    )
    return (
        salted_join(with_offsets, sources, "source", "doc_id", counted_in="documents")
        .withColumn("epoch", epochs)
        .filter(start + col("size") / 2 < col("target"))
        .select(
            "doc_id", "epoch", "source_no", int_div(start, block_words).alias("block")
        )
    )


def _assign_blocks_to_shards(
    sources: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Return one row per source block with its assigned ``shard``."""
    quotas = sources.selectExpr(
        "source_no", "quota", "quota_end - quota AS begin", "quota_end AS end"
    )
    draw_indices = explode(sequence("offset", col("offset") + col("blocks") - 1))
    block = permute_index(col("turn"), col("quota"), xxhash64(lit(seed), "source_no"))
    allocations = split_quotas(quotas, total_blocks, num_shards, seed)
    return allocations.withColumn("turn", draw_indices).select(
        "source_no", block.alias("block"), "shard"
    )


def _shuffle_within_shards(samples: DataFrame, seed: int) -> DataFrame:
    """Assign each sample a seeded random ``slot`` in its shard. Shard size is bounded, so one task can sort it."""
    window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", "doc_id"), "doc_id", "epoch"
    )
    return samples.select(
        "doc_id",
        "epoch",
        "shard",
        (row_number().over(window) - 1).cast("bigint").alias("slot"),
    )
