"""Keyed pseudorandom permutation of an integer range of any size, computed independently per row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from logflow.functions.columns import let

FEISTEL_ROUNDS = 8


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))


def permute_index(index: Column, domain_size: Column, key: Column) -> Column:
    """Map ``index`` to its position in the permutation of ``[0, domain_size)`` determined by ``key``.

    A Feistel network permutes the range rounded up to the next perfect square. Out-of-range results
    are permuted again until they are in range (cycle walking). The number of steps is bounded by the
    number of out-of-range values, and only about ``2 / sqrt(domain_size)`` of all indices need any.
    """

    def permute_with_radix(radix: Column) -> Column:
        def cycle_walk_step(position: Column, _: Column) -> Column:
            return when(position < domain_size, position).otherwise(
                _feistel(position, radix, key)
            )

        def cycle_walk(position: Column) -> Column:
            out_of_range_values = sequence(domain_size, radix * radix - 1)
            return when(position < domain_size, position).otherwise(
                aggregate(out_of_range_values, position, cycle_walk_step)
            )

        return let(_feistel(index.cast("bigint"), radix, key), cycle_walk)

    return let(ceil(sqrt(domain_size)), permute_with_radix)


def _feistel(index: Column, radix: Column, key: Column) -> Column:
    """Apply a Feistel network to two base-``radix`` digits, alternately adding a hash of one to the other."""

    def apply_round(value: Column, round_number: Column) -> Column:
        left, right = int_div(value, radix), value % radix
        return (
            right * radix
            + (left + pmod(xxhash64(key, round_number, right), radix)) % radix
        )

    return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), index, apply_round)
