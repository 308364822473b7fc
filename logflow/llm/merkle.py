"""Merkle tree document fingerprints: equal roots imply equal texts, and differing subtrees locate the edits.

Leaves are newline-delimited paragraphs, grouped into sections by content-defined chunking: a section ends
at a blank line or after a paragraph whose hash meets the boundary condition. Boundaries do not depend on
position, so sections after an insertion keep their hashes. Node hashes are SHA-256, tagged with their level.

The tree schema is ``struct<root, sections: array<struct<hash, paragraphs: array<struct<hash, chars, sentences>>>>>``.
``chars`` is the paragraph length in code points, plus one for the terminator. ``sentences`` holds a short
signature per sentence, used to measure overlap between changed paragraphs. Comparing trees does not require the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logflow.errors import require_positive
from logflow.functions.columns import let

_SENTENCE_PATTERN = "[^.!?]+[.!?]*|[.!?]+"
# A sentence signature is its hash with these low bits replaced by the sentence length.
_LENGTH_MASK = (1 << 20) - 1


def build_merkle_tree(text: Column, section_paragraphs: int = 4) -> Column:
    """Build a Merkle tree with about ``section_paragraphs`` paragraphs per section. Null text is treated as empty."""
    require_positive(section_paragraphs=section_paragraphs)

    def build_signature(sentence: Column) -> Column:
        return xxhash64(sentence).bitwiseAND(~_LENGTH_MASK) + least(
            length(sentence), lit(_LENGTH_MASK)
        )

    def build_leaf(paragraph: Column) -> Column:
        signatures = transform(
            regexp_extract_all(paragraph, lit(_SENTENCE_PATTERN), 0), build_signature
        ).alias("sentences")
        return struct(
            _hash_node("paragraph", paragraph).alias("hash"),
            (length(paragraph) + 1).alias("chars"),
            signatures,
        )

    def build_section(leaves: Column) -> Column:
        return struct(
            _hash_node("section", array_join(leaves["hash"], "")).alias("hash"),
            leaves.alias("paragraphs"),
        )

    def split_into_sections(leaves: Column) -> Column:
        def is_section_end(position: Column) -> Column:
            leaf = leaves[position - 1]
            is_hash_boundary = pmod(xxhash64(leaf["hash"]), section_paragraphs) == 0
            return (position == size(leaves)) | (leaf["chars"] == 1) | is_hash_boundary

        def split_at(ends: Column) -> Column:
            starts = F.slice(array_prepend(ends, 0), 1, size(ends))
            return zip_with(
                starts,
                ends,
                lambda start, end: let(
                    F.slice(leaves, start + 1, end - start), build_section
                ),
            )

        return let(F.filter(sequence(lit(1), size(leaves)), is_section_end), split_at)

    def build_root(sections: Column) -> Column:
        return struct(
            _hash_node("document", array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = split(coalesce(text.cast("string"), lit("")), "\n")
    return let(let(transform(paragraphs, build_leaf), split_into_sections), build_root)


def fingerprint_documents(
    documents: DataFrame, section_paragraphs: int = 4
) -> DataFrame:
    """Add the Merkle ``tree`` of each ``text``, and its root hash as ``fingerprint``.

    Rows are processed independently, so null and duplicate ids are allowed, and empty input returns no rows.
    Null text is treated as empty. Other columns pass through unless they share a name with an output column.
    """
    with_tree = documents.withColumn(
        "tree", build_merkle_tree(col("text"), section_paragraphs)
    )
    return with_tree.withColumn("fingerprint", col("tree")["root"])


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' distinct sentences. Only identical texts score 1."""

    def get_signatures(tree: Column) -> Column:
        return array_distinct(
            flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
        )

    def sum_lengths(signatures: Column) -> Column:
        return _array_sum(
            transform(signatures, lambda signature: signature.bitwiseAND(_LENGTH_MASK))
        )

    def compute_dice(pair: Column) -> Column:
        root_mismatch_penalty = 2
        return (
            2
            * sum_lengths(array_intersect(pair[0], pair[1]))
            / (sum_lengths(flatten(pair)) + root_mismatch_penalty)
        )

    return when(left["root"] == right["root"], 1.0).otherwise(
        let(array(get_signatures(left), get_signatures(right)), compute_dice)
    )


def first_edit_offset(left: Column, right: Column) -> Column:
    """Return the code point offset of the first differing paragraph, or null if the trees are equal."""

    def find_first_mismatch(left_nodes: Column, right_nodes: Column) -> Column:
        mismatches = zip_with(
            left_nodes["hash"], right_nodes["hash"], lambda a, b: ~a.eqNullSafe(b)
        )
        return (array_position(mismatches, True) - 1).cast("int")

    def compute_offset(section_index: Column) -> Column:
        left_leaves, right_leaves = (
            get(tree["sections"], section_index)["paragraphs"] for tree in (left, right)
        )
        offset_in_section = _array_sum(
            F.slice(left_leaves, 1, find_first_mismatch(left_leaves, right_leaves))[
                "chars"
            ]
        )
        section_start = _array_sum(
            flatten(F.slice(left["sections"], 1, section_index)["paragraphs"])["chars"]
        )
        return section_start + coalesce(offset_in_section, lit(0))

    return when(
        left["root"] != right["root"],
        let(find_first_mismatch(left["sections"], right["sections"]), compute_offset),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a paragraph-level diff of two corpus versions, each with ``doc_id`` and ``tree`` columns.

    The result has ``doc_id``, ``change`` (removed or added), and the paragraph's zero-based ``section`` and
    its ``start`` and ``length`` in code points within that version. Documents with equal roots and sections
    present in both versions are skipped, so moved text is not reported. If a paragraph's occurrence count
    changed, its last occurrences in the changed sections are reported. Ids that are null or present in only
    one version produce no rows. Ids must be unique.
    """
    versions = before.selectExpr("doc_id", "tree AS old").join(
        after.selectExpr("doc_id", "tree AS new"), "doc_id"
    )
    changed_versions = versions.filter("old.root != new.root").selectExpr(
        "doc_id",
        "stack(2, 'removed', old.sections, 'added', new.sections) AS (change, sections)",
    )
    sections = changed_versions.select(
        "doc_id", "change", posexplode("sections").alias("section", "node")
    )
    section_start = _exclusive_prefix_sum(
        _array_sum(col("node.paragraphs.chars")), ["doc_id", "change"], "section"
    )
    changed_sections = _find_unmatched_nodes(
        sections.withColumn("start", section_start)
    )

    leaves = changed_sections.select(
        "doc_id",
        "change",
        "section",
        "start",
        posexplode("node.paragraphs").alias("nth", "node"),
    )
    start = col("start") + _exclusive_prefix_sum(
        col("node.chars"), ["doc_id", "change", "section"], "nth"
    )
    edits = _find_unmatched_nodes(leaves.withColumn("start", start))
    return edits.select(
        "doc_id", "change", "section", "start", (col("node.chars") - 1).alias("length")
    )


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes with no counterpart in the document's other version (a multiset difference by hash)."""
    hash_window = Window.partitionBy("doc_id", "node.hash")
    version_window = Window.partitionBy("doc_id", "node.hash", "change")
    is_extra = row_number().over(version_window.orderBy("start")) > count("*").over(
        hash_window
    ) - count("*").over(version_window)
    return nodes.withColumn("is_extra", is_extra).filter("is_extra").drop("is_extra")


def _exclusive_prefix_sum(
    value: Column, partition_cols: list[str], order_col: str
) -> Column:
    return (
        F.sum(value).over(Window.partitionBy(*partition_cols).orderBy(order_col))
        - value
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _hash_node(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256)
