"""Random allocation of source blocks to shards, using only block counts.

If all blocks are shuffled and split in two, the per-source counts in the first half follow a multivariate
hypergeometric distribution. Sampling those counts directly and recursing down to single shards gives
the same distribution as a full shuffle. Source quotas and shard sizes are met exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from logflow.functions.columns import let
from logflow.session import shuffle_partitions

# Outcomes more than _TAIL_CUTOFF * (stddev + 2) from the mean have a combined probability
# that is negligible in double precision.
_TAIL_CUTOFF = 10
_LEVELS_PER_STAGE = 4


def split_quotas(
    quotas: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split each source's blocks across shards whose sizes differ by at most one block.

    ``quotas`` has one row per source, covering the range [``begin``, ``end``) of the ``total_blocks``. The
    result has its remaining columns plus ``shard``, a positive ``blocks`` count, and ``offset``, the number
    of blocks assigned to earlier shards. Each tree node is stored as one row per source and is never grouped.
    """

    def count_blocks_before(shard: Column) -> Column:
        return shard.cast("bigint") * (total_blocks // num_shards) + least(
            shard, lit(total_blocks % num_shards)
        )

    # Each tree node covers the shards in [shard, stop) and indexes its own blocks from 0.
    shard, stop, begin, end, offset = map(
        col, ("shard", "stop", "begin", "end", "offset")
    )
    middle = shiftright(shard + stop + 1, 1)
    size = count_blocks_before(stop) - count_blocks_before(shard)
    left_size = count_blocks_before(middle) - count_blocks_before(shard)
    node_seed = xxhash64(lit(seed), shard, stop)
    left_bounds = transform(
        array(begin, end),
        lambda position: _count_draws_before(
            position, size, left_size, node_seed, total_blocks
        ),
    )

    def build_children(left: Column) -> Column:
        right_offset = offset + left[1] - left[0]
        return array(
            _record(
                shard=shard, stop=middle, begin=left[0], end=left[1], offset=offset
            ),
            _record(
                shard=middle,
                stop=stop,
                begin=begin - left[0],
                end=end - left[1],
                offset=right_offset,
            ),
        )

    source_cols = quotas.drop("begin", "end").columns
    children = inline(let(left_bounds, build_children))
    nodes = quotas.withColumns(
        {"shard": lit(0), "stop": lit(num_shards), "offset": lit(0).cast("bigint")}
    )
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            # Rows are small but expensive to compute, so parallelism must not depend on data size.
            nodes = nodes.repartition(shuffle_partitions(nodes), *source_cols, "shard")
        nodes = nodes.filter(end > begin).select(*source_cols, children)
    return nodes.filter(end > begin).select(
        *source_cols, "shard", (end - begin).alias("blocks"), "offset"
    )


def _count_draws_before(
    position: Column,
    population: Column,
    draws: Column,
    seed: Column,
    max_population: int,
) -> Column:
    """Count the sampled indices below ``position`` when sampling ``draws`` of ``population`` items without replacement.

    Draws are split between the two halves of the range, then recursively within the half containing
    ``position``. Each split is seeded by its range, so all rows see the same sample.
    """

    def bisect_range(state: Column, _: Column) -> Column:
        start, length, range_draws, draws_before = (
            state[name] for name in ("start", "length", "picks", "before")
        )
        half = shiftright(length, 1)

        def select_half(lower_draws: Column) -> Column:
            lower = _record(
                start=start, length=half, picks=lower_draws, before=draws_before
            )
            upper = _record(
                start=start + half,
                length=length - half,
                picks=range_draws - lower_draws,
                before=draws_before + lower_draws,
            )
            return when(position < start + half, lower).otherwise(upper)

        lower_half_draws = sample_hypergeometric(
            length, half, range_draws, xxhash64(seed, start, length)
        )
        return when(start == position, state).otherwise(
            let(lower_half_draws, select_half)
        )

    zero = lit(0).cast("bigint")
    initial_state = _record(start=zero, length=population, picks=draws, before=zero)
    iterations = sequence(lit(0), lit(max_population.bit_length()))
    return when(position >= population, draws).otherwise(
        aggregate(iterations, initial_state, bisect_range)["before"]
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample from Hypergeometric(``population``, ``successes``, ``draws``), deterministically for a given ``seed``.

    Uses single-pass weighted reservoir sampling over the outcomes. This needs only the ratio of successive
    probabilities and ``mass``, the cumulative probability divided by that of the current outcome.
    """
    mean = draws * (successes / population)
    max_deviation = _TAIL_CUTOFF * (
        sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 2
    )
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(seed, outcome), 11) / float(1 << 53)
        pmf_ratio = try_divide(outcome + 1, successes - outcome) * try_divide(
            population - successes - draws + outcome + 1, draws - outcome
        )
        sample = when(uniform * state["mass"] < 1, outcome).otherwise(state["pick"])
        return _record(pick=sample, mass=1 + state["mass"] * pmf_ratio)

    return aggregate(
        sequence(lower_bound, upper_bound),
        _record(pick=lower_bound, mass=lit(1.0)),
        update_reservoir,
    )["pick"]


def _record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
