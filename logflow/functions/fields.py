"""Column functions for dynamic message fields and tags.

Fields are stored in ``pairs``, an array of (name, value) structs in insertion order. Setting a field
appends a pair. The last pair for a name takes precedence, and a null or empty value means "unset".
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    get,
    inline,
    lit,
    map_from_entries,
    reverse,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from logflow.functions.columns import let, to_column
from logflow.functions.text import empty_to_null

PAIRS_TYPE = "array<struct<name:string,value:string>>"


def get_last_value(name: str, pairs: Column | str = "pairs") -> Column:
    """Return the last value for ``name``, which may be empty, or null if no pair matches."""
    return find_last_by_name(name, pairs)["value"]


def find_last_by_name(name: str, entries: Column | str) -> Column:
    """Return the last struct in the array with the given ``name``."""
    # Avoid a lambda so the lookup supports codegen. With no match, the index is out of bounds and yields null.
    entries = to_column(entries)
    reverse_position = array_position(reverse(entries["name"]), name)
    return get(entries, (array_size(entries) - reverse_position).cast("int"))


def field(name: str, pairs: Column | str = "pairs") -> Column:
    """Return the field's value, or null if it is unset."""
    return empty_to_null(get_last_value(name, pairs))


def pair(name: Column, value: Column) -> Column:
    return struct(name.alias("name"), value.alias("value"))


def to_pairs(values: Mapping[str, Column]) -> Column:
    return array(*(pair(lit(name), value) for name, value in values.items())).cast(
        PAIRS_TYPE
    )


def merge_pairs(*pair_arrays: Column | str) -> Column:
    """Concatenate pair arrays so that later ones take precedence. Null arrays are treated as empty."""
    return concat(*(coalesce(pair_array, array()) for pair_array in pair_arrays))


def deduplicate_pairs(pairs: Column | str, *, keep_empty: bool = True) -> Column:
    """Return the last pair for each name, sorted by name. The result is never null.

    A name is dropped if it or its last value is null, or is empty when ``keep_empty`` is false.
    """
    names = to_column(pairs)["name"]
    values = to_column(pairs)["value"]
    indexed_pairs = arrays_zip(names, sequence(lit(1), array_size(pairs)), values)
    indexed_pairs = indexed_pairs.cast(
        "array<struct<name:string,number:int,value:string>>"
    )

    def is_valid(text: Column) -> Column:
        return text.isNotNull() if keep_empty else text != ""

    def keep_last_per_name(sorted_pairs: Column) -> Column:
        def should_keep(p: Column, i: Column) -> Column:
            is_last = ~p["name"].eqNullSafe(get(sorted_pairs, i + 1)["name"])
            return is_valid(p["name"]) & is_valid(p["value"]) & is_last

        return F.filter(sorted_pairs, should_keep)

    # Lambdas run in interpreted mode, so skip them in the common case where no pairs need to be dropped.
    is_clean = (
        ~array_contains(values, "")
        & ~array_contains(names, "")
        & (array_size(array_distinct(names)) == array_size(pairs))
    )
    deduped_pairs = transform(
        let(sort_array(indexed_pairs), keep_last_per_name),
        lambda p: pair(p["name"], p["value"]),
    )
    return merge_pairs(when(is_clean, sort_array(pairs)).otherwise(deduped_pairs))


def set_fields(pairs: Column | str = "pairs") -> Column:
    """Return all fields that are set, sorted by name. The result is never null."""
    return deduplicate_pairs(pairs, keep_empty=False)


def pairs_to_map(pairs: str = "pairs") -> Column:
    """Return a map of all fields that are set."""
    return map_from_entries(set_fields(pairs))


def explode_pairs(pairs: str) -> Column:
    """Explode a computed pairs column into one (name, value) row per pair.

    With a bare column reference, Spark would infer a size filter and recompute the column to evaluate it.
    """
    return inline(concat(pairs))


def pairs_to_json(pairs: Column | str) -> Column:
    """Serialize pairs as a flat, single-line JSON object. Names must be unique."""
    return to_json(map_from_entries(pairs))


def merge_tags(*tag_lists: Column | str) -> Column:
    """Return the sorted, distinct, non-null tags from all lists. The result is never null."""
    sorted_tags = sort_array(
        array_distinct(concat(array(lit(None).cast("string")), merge_pairs(*tag_lists)))
    )
    # The array now starts with exactly one null. Drop it with slice, which supports codegen, unlike array_compact.
    return F.slice(sorted_tags, 2, array_size(sorted_tags))
